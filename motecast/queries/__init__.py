"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job write to a new location in the shared scratch directory and return the job's main
table. To keep a job's output, call the job directly with a ``Store`` or use the command line.
"""
