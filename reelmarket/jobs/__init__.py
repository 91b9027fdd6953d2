"""Predefined jobs that run on a directory of raw tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also accept
``warehouse_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
