"""Equi-joins of facts to their master tables.

No join here carries a broadcast hint: master tables are left for Spark to
size. A side under ``spark.sql.autoBroadcastJoinThreshold`` (measured from
file statistics, and again from real shuffle sizes under adaptive execution)
is broadcast; anything larger is joined by sort-merge, and adaptive skew
handling splits a hot key. Reports aggregate facts per id before joining, so
the join itself sees one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orders_with_supplier(orders: DataFrame, suppliers: DataFrame, *columns: str) -> DataFrame:
    """Inner join on ``supplier_id``; orphan orders and idle suppliers drop out."""
    return orders.join(suppliers.select("supplier_id", *columns), "supplier_id", "inner")


def with_product(df: DataFrame, products: DataFrame, *columns: str) -> DataFrame:
    """Inner join on ``product_id``; rows of unknown products drop out."""
    return df.join(products.select("product_id", *columns), "product_id", "inner")


def with_warehouse(df: DataFrame, warehouses: DataFrame, *columns: str) -> DataFrame:
    """Inner join on ``warehouse_id``; rows of unknown warehouses drop out."""
    return df.join(warehouses.select("warehouse_id", *columns), "warehouse_id", "inner")


def products_with_supplier(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Each product with its primary supplier's reliability, lead time and defects.

    Products whose primary supplier is null or unknown drop out.
    """
    s = suppliers.select(
        "supplier_id", "supplier_name", "reliability_score", "promised_lead_days", "defect_rate"
    )
    return products.join(s, F.col("primary_supplier_id") == s["supplier_id"], "inner").select(
        "product_id",
        "product_name",
        "family",
        s["supplier_id"],
        "supplier_name",
        "reliability_score",
        "promised_lead_days",
        "defect_rate",
    )
