"""Spark jobs for vegetation monitoring from Landsat-7, Landsat-8 and Sentinel-2 scenes."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so helpers are serialized with each task and executors need only NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
