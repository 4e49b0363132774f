"""Predefined queries over a data directory, each a function of ``(spark, data_dir)`` that returns a DataFrame.

A streaming query runs its job over the tables and returns the job's output. Where ordering or recovery matters, the
tables are replayed in several batches, with a job restart between them. Most queries have an accompanying constant
with the equivalent DuckDB SQL; the tests compare the two results.
"""
