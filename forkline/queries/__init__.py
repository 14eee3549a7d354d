"""Predefined queries over a data directory that stores the input tables as `<table>.parquet`.

Every query is a function of `(spark, data_dir)` that returns a DataFrame. A query that wraps a job
runs it end to end, with its tables, checkpoints, models and events in a scratch directory.
"""
