"""Batch jobs over the input tables, with one package per domain.

Every job is called as ``job(spark, data_dir)`` and returns a DataFrame. Jobs that write output also
accept ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
