"""Star-schema report jobs: procurement, inventory, carriers and derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens.jobs import inputs
from supplylens.operators import audit, derive
from supplylens.operators.joins import products_with_supplier as join_products_suppliers
from supplylens.plans import (
    calendar,
    carriers,
    inventory,
    planning,
    procurement,
    sourcing,
    stock_flow,
)
from supplylens.sources.schemas import PRIMARY_KEYS, RAW_TABLES
from supplylens.sources.tables import table_path


def supplier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Supplier scorecard: orders, on-time, lateness, fill and reject rates per supplier."""
    return procurement.supplier_scorecard(
        inputs.orders(spark, root), inputs.table(spark, root, "suppliers")
    )


def on_time_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Inbound on-time rate by year and quarter of the order date."""
    return procurement.on_time_by_quarter(
        inputs.orders(spark, root, ("order_date", "on_time_flag"))
    )


def perfect_order_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of current purchase orders that were on time, complete and reject-free."""
    cols = ("on_time_flag", "qty_received", "qty_ordered", "qty_rejected")
    return procurement.perfect_order_rate(inputs.orders(spark, root, cols))


def inventory_health(spark: SparkSession, root: str) -> DataFrame:
    """Per family: average stock, units sold, turnover and share below reorder point."""
    return inventory.inventory_health(
        inputs.snapshots(spark, root), inputs.table(spark, root, "products")
    )


def carrier_tradeoff(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier: shipments, on-time rate, transit days and freight per unit."""
    return carriers.carrier_tradeoff(inputs.shipments(spark, root))


def stockout_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """The five products most often below their reorder point."""
    return inventory.stockout_watchlist(
        inputs.snapshots(spark, root), inputs.table(spark, root, "products")
    )


def landed_cost(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier: goods cost, freight cost and freight as a share of goods."""
    cols = ("supplier_id", "qty_ordered", "unit_cost", "freight_cost")
    return procurement.landed_cost(
        inputs.orders(spark, root, cols), inputs.table(spark, root, "suppliers")
    )


def supplier_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers ranked by name on on-time, fill and reject rates."""
    return procurement.supplier_ranking(
        inputs.orders(spark, root), inputs.table(spark, root, "suppliers")
    )


def suppliers_on_target(spark: SparkSession, root: str) -> DataFrame:
    """Which suppliers meet the 85% on-time target."""
    return procurement.suppliers_on_target(supplier_ranking(spark, root))


def overall_health(spark: SparkSession, root: str) -> DataFrame:
    """One row: perfect-order, inbound on-time and outbound on-time rates."""
    cols = ("on_time_flag", "qty_received", "qty_ordered", "qty_rejected")
    return procurement.overall_health(
        inputs.orders(spark, root, cols), inputs.shipments(spark, root, ("on_time_flag",))
    )


def family_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Per family: stock, units sold, turnover against the rounded mean, share below."""
    return inventory.family_turnover(
        inputs.snapshots(spark, root), inputs.table(spark, root, "products")
    )


def carrier_cost_service(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier: on-time rate against freight cost per unit."""
    return carriers.carrier_cost_service(inputs.shipments(spark, root))


def quarterly_on_time_trend(spark: SparkSession, root: str) -> DataFrame:
    """Inbound on-time rate per year and quarter, for the trend line."""
    return procurement.quarterly_on_time_trend(
        inputs.orders(spark, root, ("order_date", "on_time_flag"))
    )


def monthly_health_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per month: perfect-order, inbound on-time and outbound on-time rates."""
    cols = ("order_date", "on_time_flag", "qty_received", "qty_ordered", "qty_rejected")
    return procurement.monthly_health_trend(
        inputs.orders(spark, root, cols),
        inputs.shipments(spark, root, ("ship_date", "on_time_flag")),
    )


def supplier_perfect_orders(spark: SparkSession, root: str) -> DataFrame:
    """Perfect-order rate per supplier."""
    cols = ("supplier_id", "on_time_flag", "qty_received", "qty_ordered", "qty_rejected")
    return procurement.supplier_perfect_orders(
        inputs.orders(spark, root, cols), inputs.table(spark, root, "suppliers")
    )


def warehouse_monthly_stock(spark: SparkSession, root: str) -> DataFrame:
    """Per warehouse and month end: stock value, units sold, products below and out."""
    return inventory.warehouse_monthly_stock(
        inputs.snapshots(spark, root),
        inputs.table(spark, root, "products"),
        inputs.table(spark, root, "warehouses"),
    )


def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per day from the first to the last order or ship date of the exports."""
    orders = inputs.table(spark, root, "purchase_orders").select(F.col("order_date").alias("d"))
    ships = inputs.table(spark, root, "shipments").select(F.col("ship_date").alias("d"))
    bounds = orders.unionByName(ships).select(
        F.struct(F.min("d").alias("first"), F.max("d").alias("last"))
    ).scalar()
    return calendar.calendar(spark, bounds["first"], bounds["last"])


def on_time_by_calendar_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Inbound on-time rate by year and quarter, joined through the date dimension."""
    orders = inputs.orders(spark, root, ("order_date", "on_time_flag"))
    return calendar.on_time_by_calendar_quarter(orders, date_dimension(spark, root))


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Demand forecast accuracy on the final year of snapshots, per product family."""
    return planning.forecast_backtest(
        inputs.snapshots(spark, root), inputs.table(spark, root, "products")
    )


def warehouse_on_time_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Per warehouse and carrier: on-time % against the carrier's rate over all sites."""
    cols = ("warehouse_id", "carrier", "on_time_flag", "transit_days")
    return carriers.warehouse_carrier_on_time(
        inputs.shipments(spark, root, cols), inputs.table(spark, root, "warehouses")
    )


def carrier_lane_delay(spark: SparkSession, root: str) -> DataFrame:
    """Per warehouse, carrier and ship month: late share, delay and its monthly change."""
    cols = ("warehouse_id", "carrier", "ship_date", "requested_date", "delivered_date",
            "on_time_flag")
    return carriers.lane_monthly_delays(
        inputs.shipments(spark, root, cols), inputs.table(spark, root, "warehouses")
    )


def supplier_lead_time_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier and quarter: actual lead days against the promised lead days."""
    orders = inputs.orders(spark, root, ("supplier_id", "order_date", "actual_receipt_date"))
    return procurement.supplier_lead_time_drift(orders, inputs.table(spark, root, "suppliers"))


def supplier_risk_score(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier: lateness, rejects and lead-time spread combined into a risk score."""
    cols = (
        "supplier_id", "order_date", "actual_receipt_date", "qty_received", "qty_rejected",
        "on_time_flag", "days_late",
    )
    return planning.supplier_risk_score(
        inputs.orders(spark, root, cols), inputs.table(spark, root, "suppliers")
    )


def safety_stock_levels(spark: SparkSession, root: str) -> DataFrame:
    """Per product and warehouse: safety stock from demand and lead-time variability."""
    orders = inputs.orders(spark, root, ("supplier_id", "order_date", "actual_receipt_date"))
    return planning.safety_stock_levels(
        inputs.snapshots(spark, root),
        inputs.table(spark, root, "products"),
        inputs.table(spark, root, "suppliers"),
        planning.lead_time_stats(orders),
    )


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Monthly units sold per product and warehouse for the year after the history."""
    return planning.demand_forecast(inputs.snapshots(spark, root))


def approx_transit_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th-percentile transit days per carrier."""
    return carriers.approx_transit_percentiles(
        inputs.shipments(spark, root, ("carrier", "transit_days"))
    )


def product_margins(spark: SparkSession, root: str) -> DataFrame:
    """Each product's gross margin as a 0-1 fraction of its price."""
    products = inputs.table(spark, root, "products")
    return derive.with_gross_margin(products).select("product_id", "gross_margin_pct")


def po_promised_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each current order's promised date from the supplier's promised lead time."""
    orders = inputs.orders(spark, root, ("supplier_id", "order_date"))
    return derive.with_promised_date(orders, inputs.table(spark, root, "suppliers")).select(
        "po_id", "supplier_id", "order_date", "promised_lead_days", "derived_promised_date"
    )


def po_receipt_timeliness(spark: SparkSession, root: str) -> DataFrame:
    """Each current order's on-time flag and days late, recomputed from its dates."""
    orders = inputs.orders(spark, root, ("promised_date", "actual_receipt_date"))
    return derive.with_receipt_timeliness(orders).select("po_id", "on_time_flag", "days_late")


def shipment_timeliness(spark: SparkSession, root: str) -> DataFrame:
    """Each shipment's effective delivery date, on-time flag and transit days."""
    cols = ("ship_date", "requested_date", "delivered_date")
    return derive.with_delivery_timeliness(inputs.shipments(spark, root, cols)).select(
        "shipment_id", "effective_delivered_date", "on_time_flag", "transit_days"
    )


def shipment_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Each shipment's revenue recomputed from quantity and unit price, with a check."""
    ships = inputs.shipments(spark, root, ("product_id", "qty", "revenue"))
    return derive.with_revenue(ships, inputs.table(spark, root, "products")).select(
        "shipment_id", "product_id", "revenue", "matches_stored"
    )


def perfect_order_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each current order flagged perfect (1) or not (0)."""
    cols = ("on_time_flag", "qty_received", "qty_ordered", "qty_rejected")
    return derive.with_perfect_flag(inputs.orders(spark, root, cols)).select("po_id", "perfect")


def products_with_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Each product with its primary supplier's reliability, lead time and defects."""
    return join_products_suppliers(
        inputs.table(spark, root, "products"), inputs.table(spark, root, "suppliers")
    )


def snapshot_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every month end of 2023-2025 x product x warehouse, marked when a snapshot exists."""
    months = inventory.month_ends(spark, "2023-01-01", "2025-12-31")
    return inventory.snapshot_grid(
        months,
        inputs.table(spark, root, "products"),
        inputs.table(spark, root, "warehouses"),
        inputs.table(spark, root, "inventory_snapshots"),
    )


def snapshot_stock_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct snapshot's floored on-hand, below-reorder and stockout flags."""
    return derive.with_stock_flags(inputs.snapshots(spark, root)).select(
        "date_key", "warehouse_id", "product_id", "on_hand", "below_reorder_flag", "stockout_flag"
    )


def snapshot_inventory_value(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct snapshot valued at product unit cost."""
    valued = derive.with_inventory_value(
        inputs.snapshots(spark, root), inputs.table(spark, root, "products")
    )
    return valued.select("date_key", "warehouse_id", "product_id", "inventory_value")


def snapshot_reorder_points(spark: SparkSession, root: str) -> DataFrame:
    """Each product's reorder point by family."""
    return derive.with_reorder_point(inputs.table(spark, root, "products")).select(
        "product_id", "family", "reorder_point"
    )


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Ids in facts and products that have no row in their master table."""
    t = {n: inputs.table(spark, root, n) for n in (
        "suppliers", "warehouses", "products", "purchase_orders", "shipments",
        "inventory_snapshots",
    )}
    checks = [
        ("products.primary_supplier_id", t["products"], "primary_supplier_id",
         t["suppliers"], "supplier_id"),
        ("purchase_orders.supplier_id", t["purchase_orders"], "supplier_id",
         t["suppliers"], "supplier_id"),
        ("purchase_orders.product_id", t["purchase_orders"], "product_id",
         t["products"], "product_id"),
        ("shipments.product_id", t["shipments"], "product_id", t["products"], "product_id"),
        ("inventory_snapshots.product_id", t["inventory_snapshots"], "product_id",
         t["products"], "product_id"),
        ("purchase_orders.warehouse_id", t["purchase_orders"], "warehouse_id",
         t["warehouses"], "warehouse_id"),
        ("shipments.warehouse_id", t["shipments"], "warehouse_id",
         t["warehouses"], "warehouse_id"),
        ("inventory_snapshots.warehouse_id", t["inventory_snapshots"], "warehouse_id",
         t["warehouses"], "warehouse_id"),
    ]
    return audit.orphan_references(checks)


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by more than one row in tables keyed by their first column."""
    return audit.duplicate_keys(
        {name: (inputs.table(spark, root, name), key) for name, key in PRIMARY_KEYS.items()}
    )


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row count, column count and column names of each raw table, as stored."""
    return audit.table_shape({n: spark.read.parquet(table_path(root, n)) for n in RAW_TABLES})


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls and blank texts of every column of every raw table."""
    return audit.column_null_profile({n: inputs.table(spark, root, n) for n in RAW_TABLES})


def fifo_shipment_cost(spark: SparkSession, root: str) -> DataFrame:
    """Every shipment costed at what its units were bought for, first in, first out."""
    return stock_flow.fifo_shipment_cost(
        inputs.orders(spark, root, stock_flow.ORDER_COLUMNS),
        inputs.shipments(spark, root, stock_flow.SHIPMENT_COLUMNS),
    )


def stock_transfer_plan(spark: SparkSession, root: str) -> DataFrame:
    """Transfers between warehouses that cover stock below the reorder point."""
    return stock_flow.stock_transfer_plan(inputs.table(spark, root, "inventory_snapshots"))


def stock_movement_check(spark: SparkSession, root: str) -> DataFrame:
    """Booked month-end stock reconciled with goods received and shipped."""
    return stock_flow.stock_movement_check(
        inputs.table(spark, root, "inventory_snapshots"),
        inputs.orders(spark, root, stock_flow.ORDER_COLUMNS),
        inputs.shipments(spark, root, stock_flow.SHIPMENT_COLUMNS),
    )


def open_order_backlog(spark: SparkSession, root: str) -> DataFrame:
    """What each supplier still owed at every month end, and how much of it was overdue."""
    return sourcing.open_order_backlog(inputs.orders(spark, root, sourcing.BACKLOG_COLUMNS))


def shortages_by_late_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers whose overdue orders left warehouses short, and the shortages they could have prevented."""
    return sourcing.shortages_by_late_supplier(
        inputs.table(spark, root, "inventory_snapshots"),
        inputs.orders(spark, root, sourcing.OVERDUE_COLUMNS),
    )


def dual_source_shortlist(spark: SparkSession, root: str) -> DataFrame:
    """The two cheapest suppliers of every product that meet the on-time target."""
    return sourcing.dual_source_shortlist(
        inputs.orders(spark, root, sourcing.COST_COLUMNS), inputs.table(spark, root, "suppliers")
    )


def premium_freight_review(spark: SparkSession, root: str) -> DataFrame:
    """Extra cost and punctuality of each product's dearer carriers."""
    cols = ("product_id", "carrier", "qty", "freight_cost", "on_time_flag")
    return carriers.premium_freight_review(inputs.shipments(spark, root, cols))
