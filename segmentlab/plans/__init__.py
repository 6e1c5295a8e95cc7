"""Batch jobs over parcel and sales data.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that also write
tables take ``out_dir``, which defaults to a temporary directory that lasts as long as the
application. Each ``*_sql`` module provides DuckDB reference queries that independently verify
the results of the corresponding job module.
"""
