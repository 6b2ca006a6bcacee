"""Ordering of report output."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sort_small(df: DataFrame, *order) -> DataFrame:
    """Sort a report whose row count is bounded by a master list or a calendar.

    Such reports (one row per supplier, family, carrier, month, ...) are moved
    into one partition and sorted there: a single small exchange, without the
    sampling pass a range-partitioned sort would run first. Row-level outputs,
    which grow with the data, are never sorted this way.
    """
    return df.repartition(1).orderBy(*order)
