"""Declared schemas of the raw exports.

Column names and order are those of the exports. Every column is nullable as
read; the columns a table promises to fill are listed in ``REQUIRED`` and the
column that should identify a row in ``PRIMARY_KEYS``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
COST = DecimalType(12, 3)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SUPPLIERS = _schema(
    ("supplier_id", LongType()),
    ("supplier_name", StringType()),
    ("country", StringType()),
    ("reliability_score", DoubleType()),
    ("promised_lead_days", IntegerType()),
    ("defect_rate", DoubleType()),
)

WAREHOUSES = _schema(
    ("warehouse_id", LongType()),
    ("warehouse_name", StringType()),
    ("location", StringType()),
    ("region", StringType()),
)

PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("family", StringType()),
    ("unit_cost", COST),
    ("unit_price", MONEY),
    ("gross_margin_pct", DoubleType()),
    ("primary_supplier_id", LongType()),
)

PURCHASE_ORDERS = _schema(
    ("po_id", LongType()),
    ("supplier_id", LongType()),
    ("product_id", LongType()),
    ("warehouse_id", LongType()),
    ("order_date", DateType()),
    ("promised_date", DateType()),
    ("actual_receipt_date", DateType()),
    ("qty_ordered", LongType()),
    ("qty_received", LongType()),
    ("qty_rejected", LongType()),
    ("unit_cost", COST),
    ("freight_cost", MONEY),
    ("on_time_flag", IntegerType()),
    ("days_late", IntegerType()),
    ("loaded_at", TimestampType()),
)

SHIPMENTS = _schema(
    ("shipment_id", LongType()),
    ("product_id", LongType()),
    ("warehouse_id", LongType()),
    ("carrier", StringType()),
    ("ship_date", DateType()),
    ("requested_date", DateType()),
    ("delivered_date", DateType()),
    ("qty", LongType()),
    ("revenue", MONEY),
    ("freight_cost", MONEY),
    ("on_time_flag", IntegerType()),
    ("transit_days", IntegerType()),
    ("loaded_at", TimestampType()),
)

INVENTORY_SNAPSHOTS = _schema(
    ("date_key", LongType()),
    ("warehouse_id", LongType()),
    ("product_id", LongType()),
    ("on_hand_qty", LongType()),
    ("reorder_point", LongType()),
    ("in_transit_qty", LongType()),
    ("units_sold_month", LongType()),
    ("below_reorder_flag", IntegerType()),
    ("stockout_flag", IntegerType()),
    ("inventory_value", MONEY),
)

ORDER_LINES = _schema(
    ("order_item_id", LongType()),
    ("order_id", LongType()),
    ("order_date_text", StringType()),
    ("shipping_date_text", StringType()),
    ("payment_type", StringType()),
    ("shipping_mode", StringType()),
    ("delivery_status", StringType()),
    ("late_delivery_risk", IntegerType()),
    ("days_for_shipping_real", DoubleType()),
    ("days_for_shipment_scheduled", DoubleType()),
    ("category_name", StringType()),
    ("department_name", StringType()),
    ("market", StringType()),
    ("order_region", StringType()),
    ("order_country", StringType()),
    ("order_city", StringType()),
    ("customer_id", LongType()),
    ("customer_fname", StringType()),
    ("customer_lname", StringType()),
    ("customer_email", StringType()),
    ("customer_street", StringType()),
    ("customer_zipcode", StringType()),
    ("customer_segment", StringType()),
    ("order_status", StringType()),
    ("product_card_id", LongType()),
    ("product_name", StringType()),
    ("product_price", DoubleType()),
    ("order_item_quantity", LongType()),
    ("order_item_discount", DoubleType()),
    ("sales", DoubleType()),
    ("order_profit_per_order", DoubleType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)

SCHEMAS: dict[str, StructType] = {
    "suppliers": SUPPLIERS,
    "warehouses": WAREHOUSES,
    "products": PRODUCTS,
    "purchase_orders": PURCHASE_ORDERS,
    "shipments": SHIPMENTS,
    "inventory_snapshots": INVENTORY_SNAPSHOTS,
    "order_lines": ORDER_LINES,
}

# The six tables of the star schema, in load order: dimensions, then facts.
STAR_TABLES = (
    "suppliers",
    "warehouses",
    "products",
    "purchase_orders",
    "shipments",
    "inventory_snapshots",
)

# Every raw export, the star tables plus the wide order-line file.
RAW_TABLES = STAR_TABLES + ("order_lines",)

# The column that should identify a row; no key is enforced by the files.
PRIMARY_KEYS = {
    "suppliers": "supplier_id",
    "warehouses": "warehouse_id",
    "products": "product_id",
    "purchase_orders": "po_id",
    "shipments": "shipment_id",
    "order_lines": "order_item_id",
}

# Columns each export promises to fill.
REQUIRED = {
    "suppliers": ("supplier_id", "supplier_name"),
    "warehouses": ("warehouse_id", "warehouse_name", "location"),
    "products": ("product_id", "product_name", "unit_price"),
    "purchase_orders": (
        "po_id", "supplier_id", "product_id", "order_date", "qty_ordered", "unit_cost",
        "loaded_at",
    ),
    "shipments": (
        "shipment_id", "product_id", "warehouse_id", "ship_date", "requested_date", "qty",
        "revenue", "loaded_at",
    ),
    "inventory_snapshots": (
        "date_key", "warehouse_id", "product_id", "reorder_point", "below_reorder_flag",
        "stockout_flag", "inventory_value",
    ),
    "order_lines": (
        "order_item_id", "order_id", "category_name", "customer_id", "order_country",
        "order_region", "order_item_quantity", "product_card_id", "product_name",
        "product_price",
    ),
}
