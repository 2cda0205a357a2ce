"""Preconfigured queries that run each job against a folder of input tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Any output is written to a new folder
under ``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB SQL queries for the tests.
"""
