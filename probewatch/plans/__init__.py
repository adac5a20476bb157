"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

Queries that wrap a job write its output to scratch space and return that output, so the data
directory is never modified.
"""
