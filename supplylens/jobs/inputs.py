"""De-duplicated inputs every report starts from, read with only the needed columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from supplylens.operators.dedupe import current_orders, distinct_rows, valid_order_lines
from supplylens.plans.carriers import SHIPMENT_COLUMNS
from supplylens.plans.delivery import LINE_COLUMNS
from supplylens.plans.procurement import ORDER_COLUMNS
from supplylens.sources.tables import read_table


def orders(spark: SparkSession, root: str, columns: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Current purchase orders (latest export per order) with ``columns``."""
    cols = list(dict.fromkeys(["po_id", "loaded_at", *columns]))
    return current_orders(read_table(spark, root, "purchase_orders").select(*cols))


def shipments(
    spark: SparkSession, root: str, columns: Sequence[str] = SHIPMENT_COLUMNS
) -> DataFrame:
    """One row per shipment id with ``columns`` (repeated ids are exact copies)."""
    cols = list(dict.fromkeys(["shipment_id", *columns]))
    return distinct_rows(read_table(spark, root, "shipments"), cols)


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Inventory snapshots with exact repeats removed."""
    return distinct_rows(read_table(spark, root, "inventory_snapshots"))


def lines(spark: SparkSession, root: str, columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """Valid order lines: one per item, order date parsed, with ``columns``."""
    return valid_order_lines(read_table(spark, root, "order_lines"), columns)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)
