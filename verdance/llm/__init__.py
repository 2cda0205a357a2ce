"""Prepare text corpora for language-model training: scoring, filtering, deduplication, mixing and sharding.

Each operator has its own module. ``kernels`` contains the NumPy routines they run on bounded-size blocks, and
``queries`` applies every operator to the corpus tables. Nothing else in the library depends on this package.
"""
