"""Predefined jobs that run on a market data directory.

Every job is a function ``(spark, data_dir)`` that returns a DataFrame. Jobs that write output
also accept a ``workspace`` directory, which defaults to a new directory in the cluster's shared scratch
space. Jobs that can be expressed in plain SQL have a DuckDB reference query of the same name in
``sql/``, and the tests compare the two results.
"""
