"""Batch jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write tables also take ``out_dir``; without it they write to a temporary directory that
exists for the lifetime of the Spark application. Each ``*_sql`` module is a plain DuckDB SQL
reference implementation of the matching job module, and the tests compare their results.
"""
