"""Predefined queries that run every job and analysis against a dataset folder.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. The dataset is never modified:
queries that write use a scratch store inside ``spark.checkpoint.dir``. Each query module has a
matching ``_sql`` module with the reference DuckDB SQL used by the tests.
"""
