"""Collapse exports to one row per business entity.

Exports repeat: purchase orders are re-exported as they change, and every
table has some exact repeats. All collapsing here is an aggregation, so Spark
combines copies map-side before the shuffle and a hot key never has to be
gathered whole into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.functions.dates import parse_timestamp

#: Consecutive keys that an upserted table stores together.
BLOCK_IDS = 1_000_000


def latest_versions(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version`` value.

    Rows that tie on ``(key, version)`` are expected to be copies; should they
    differ, the greatest row by the remaining columns is kept, so the result is
    deterministic either way. The columns keep their order.
    """
    rest = [c for c in df.columns if c not in (key, version)]
    latest = F.max(F.struct(F.col(version), *[F.col(c) for c in rest])).alias("_v")
    return df.groupBy(key).agg(latest).select(key, *[f"_v.{c}" for c in [version, *rest]]).select(
        *df.columns
    )


def current_orders(purchase_orders: DataFrame) -> DataFrame:
    """Current state of each purchase order: its most recently loaded export.

    An order whose latest export is still open stays open, even when an older
    export had receipt values. Orphan ids, nulls and over-delivery are kept.
    Any subset of columns that contains ``po_id`` and ``loaded_at`` may be
    passed, which lets reports read only what they need.
    """
    return latest_versions(purchase_orders, "po_id", "loaded_at")


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop exact repeats, optionally after keeping only ``columns``.

    Used for tables whose repeated ids are exact copies (shipments, order
    lines): as long as the id is among the columns, keeping a subset and then
    dropping repeats equals dropping repeats first.
    """
    return (df.select(*columns) if columns else df).distinct()


def valid_order_lines(order_lines: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Distinct order lines whose order date parses, with ``order_date`` added.

    ``columns`` are the raw columns a report needs; ``order_item_id`` and the
    order date text are always kept, so repeats of one item collapse exactly.
    """
    keep = list(dict.fromkeys(["order_item_id", "order_date_text", *columns]))
    lines = distinct_rows(order_lines, keep)
    return lines.withColumn("order_date", parse_timestamp(F.col("order_date_text"))).where(
        F.col("order_date").isNotNull()
    )


def _block_column(key: str) -> str:
    return f"{key}_per_{BLOCK_IDS}"


def read_upserted(store, name: str, key: str) -> DataFrame | None:
    """The table that ``upsert_latest`` keeps, or None before its first run."""
    paths = store.newest_partitions(name, _block_column(key))
    return store.spark.read.parquet(*paths.values()) if paths else None


def upsert_latest(store, name: str, updates: DataFrame, key: str, version: str) -> str:
    """Merge ``updates`` into the stored table ``name``, keeping the latest row per whole-number ``key``.

    The table is stored in blocks of ``BLOCK_IDS`` consecutive keys. Only the blocks that hold a key of
    ``updates`` are read, merged and written; keys mostly grow with time, so a run costs what its updates
    span and not what the table has become. A commit covers all blocks of a run, so a run that stops half
    way leaves the table as it was, and repeating rows already seen changes nothing.
    """
    column = _block_column(key)
    block = F.coalesce(F.floor(F.col(key) / F.lit(BLOCK_IDS)), F.lit(-1)).alias(column)
    stored = store.newest_partitions(name, column)
    touched = {f"{column}={row[0]}" for row in updates.select(block).distinct().toLocalIterator()}
    paths = [path for part, path in stored.items() if part in touched]
    if paths:
        updates = store.spark.read.parquet(*paths).select(*updates.columns).unionByName(updates)
    merged = latest_versions(updates, key, version)
    return store.replace(name, merged.select("*", block), partition_by=(column,))
