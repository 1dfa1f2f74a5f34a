"""Predefined jobs that run on a directory of input tables.

Each job takes a SparkSession, the input directory and optional keyword arguments, and returns a DataFrame.
Jobs that persist data write to ``output``, which defaults to a new directory under ``spark.checkpoint.dir``;
the input directory is never modified. The corresponding ``*_sql`` module holds equivalent SQL queries,
which the tests use as reference implementations.
"""
