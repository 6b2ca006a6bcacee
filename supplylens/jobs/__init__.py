"""Runnable jobs: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder that holds the raw exports, one ``<table>.parquet``
dataset per table. Jobs that store results write them below the session's
shared folder (``spark.checkpoint.dir``) in a new run folder and return what
was stored, read back.
"""
