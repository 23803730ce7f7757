"""Batch jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write tables also take an ``output`` directory, which defaults to a new directory under
the cluster's shared directory. Each ``*_sql`` module holds DuckDB reference queries that
independently validate the results of the corresponding jobs.
"""
