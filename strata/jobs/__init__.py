"""Runnable jobs: each is ``job(spark, data_dir)`` over the feeds in ``data_dir``.

A job that writes tables does so in a fresh folder below the session's
``spark.checkpoint.dir`` and returns the resulting table as a DataFrame.
"""
