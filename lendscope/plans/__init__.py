"""Batch jobs over the lender's tables.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``output_dir``. Each ``*_sql`` module provides DuckDB SQL reference implementations of the jobs in the matching
module, which the tests compare against the Spark results.
"""
