"""Predefined reports and jobs over a folder of Parquet tables.

Each takes ``(spark, folder)`` and returns a DataFrame. Time-dependent queries take a
``run_time``, and those that write take an ``output`` folder, which defaults to a temporary folder
under ``spark.checkpoint.dir``.
"""
