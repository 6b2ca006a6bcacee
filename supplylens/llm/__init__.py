"""Operators that prepare text for training language models.

Each module holds one operator as functions of DataFrames; ``jobs`` holds the runnable
``(spark, root)`` jobs over the tables ``documents``, ``benchmark``, ``labels``, ``pages`` and
``conversations``. Nothing else in the library depends on this package.
"""
