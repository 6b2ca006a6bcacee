"""Row-level rules that define the stored flags and derived columns.

The exports carry precomputed flags (on time, below reorder point, ...) and
derived values (margins, revenue, stock value). These operators recompute
each from its inputs, so stored values can be checked or rebuilt. All of them
are narrow: plain column expressions, or a join to a master table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens.functions.dates import date_from_key, floor_at
from supplylens.functions.rounding import round_half_even, safe_div
from supplylens.operators.joins import orders_with_supplier, with_product

# Reorder points by product family: the fast-moving family and everyone else.
FAST_FAMILY = "Fasteners"
FAST_FAMILY_REORDER_POINT = 800
DEFAULT_REORDER_POINT = 300


def gross_margin(price: Column, cost: Column) -> Column:
    """(price - cost) / price as a 0-1 fraction, 3 decimals, ties to even.

    NULL when the price is 0 or either value is NULL; negative when cost
    exceeds price. The difference is exact (decimal); the division is double.
    """
    return round_half_even(safe_div(price - cost, price), 3)


def with_gross_margin(products: DataFrame) -> DataFrame:
    return products.withColumn(
        "gross_margin_pct", gross_margin(F.col("unit_price"), F.col("unit_cost"))
    )


def with_promised_date(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Order date plus the supplier's promised lead days, as ``derived_promised_date``."""
    return orders_with_supplier(orders, suppliers, "promised_lead_days").withColumn(
        "derived_promised_date", F.date_add(F.col("order_date"), F.col("promised_lead_days"))
    )


def receipt_on_time(received: Column, promised: Column) -> Column:
    """1 when received on or before the promised date, 0 after; NULL when a date is missing."""
    return (received <= promised).cast("int")


def with_receipt_timeliness(orders: DataFrame) -> DataFrame:
    """Recompute ``on_time_flag`` and signed ``days_late`` from the two dates."""
    received, promised = F.col("actual_receipt_date"), F.col("promised_date")
    return orders.withColumns(
        {
            "on_time_flag": receipt_on_time(received, promised),
            "days_late": F.datediff(received, promised),
        }
    )


def with_delivery_timeliness(shipments: DataFrame, min_transit_days: int = 1) -> DataFrame:
    """Effective delivery date, on-time flag and transit days of each shipment.

    Delivery is never earlier than ``min_transit_days`` after shipping; NULL
    (still in transit) stays NULL, and so do the flag and transit days.
    """
    ship = F.col("ship_date")
    effective = floor_at(F.col("delivered_date"), F.date_add(ship, min_transit_days))
    return (
        shipments.withColumn("effective_delivered_date", effective)
        .withColumn(
            "on_time_flag", (F.col("effective_delivered_date") <= F.col("requested_date")).cast("int")
        )
        .withColumn("transit_days", F.datediff(F.col("effective_delivered_date"), ship))
    )


def with_revenue(shipments: DataFrame, products: DataFrame) -> DataFrame:
    """Quantity x the product's unit price, exact to the cent, and a check flag.

    ``revenue`` is replaced by the recomputed value; ``matches_stored`` tells
    whether the export carried the same amount.
    """
    joined = with_product(shipments, products, "unit_price")
    recomputed = (F.col("qty").cast("decimal(20,0)") * F.col("unit_price")).cast("decimal(38,2)")
    return joined.withColumn("_revenue", recomputed).select(
        *[c for c in joined.columns if c not in ("revenue", "unit_price")],
        F.col("_revenue").alias("revenue"),
        (F.col("_revenue") == F.col("revenue")).alias("matches_stored"),
    )


def floored_on_hand(on_hand: Column) -> Column:
    """On-hand quantity floored at 0; NULL stays NULL."""
    return floor_at(on_hand, 0)


def below_reorder(on_hand: Column, reorder_point: Column) -> Column:
    """1 when floored stock is strictly under the reorder point; NULL when unknown."""
    return (on_hand < reorder_point).cast("int")


def stocked_out(on_hand: Column) -> Column:
    """1 when floored stock is 0; NULL when unknown."""
    return (on_hand == 0).cast("int")


def with_stock_flags(snapshots: DataFrame) -> DataFrame:
    """Floored ``on_hand`` with the below-reorder and stockout flags recomputed.

    In-transit stock is ignored.
    """
    return snapshots.withColumn("on_hand", floored_on_hand(F.col("on_hand_qty"))).withColumns(
        {
            "below_reorder_flag": below_reorder(F.col("on_hand"), F.col("reorder_point")),
            "stockout_flag": stocked_out(F.col("on_hand")),
        }
    )


def stock_value(on_hand: Column, unit_cost: Column) -> Column:
    """Floored on-hand x unit cost, 2 decimals with ties to even (exact decimal)."""
    value = floored_on_hand(on_hand).cast("decimal(20,0)") * unit_cost
    return F.bround(value, 2).cast("decimal(38,2)")


def with_inventory_value(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Value each snapshot at its product's unit cost; unknown products drop out."""
    joined = with_product(snapshots, products, "unit_cost")
    return joined.withColumn(
        "inventory_value", stock_value(F.col("on_hand_qty"), F.col("unit_cost"))
    ).drop("unit_cost")


def reorder_point_for(family: Column) -> Column:
    """Reorder point of a family; exact text match, NULL family gets the default."""
    return (
        F.when(family == F.lit(FAST_FAMILY), F.lit(FAST_FAMILY_REORDER_POINT))
        .otherwise(F.lit(DEFAULT_REORDER_POINT))
        .cast("long")
    )


def with_reorder_point(products: DataFrame) -> DataFrame:
    return products.withColumn("reorder_point", reorder_point_for(F.col("family")))


def perfect_order(on_time: Column, received: Column, ordered: Column, rejected: Column) -> Column:
    """1 for an on-time, complete (over-delivery passes), reject-free order; else 0.

    Any NULL among the inputs makes the order not perfect, so open orders are 0.
    """
    ok = (on_time == 1) & (received >= ordered) & (rejected == 0)
    return F.when(ok, F.lit(1)).otherwise(F.lit(0))


def perfect_flag() -> Column:
    """``perfect_order`` over the standard purchase-order columns."""
    return perfect_order(
        F.col("on_time_flag"), F.col("qty_received"), F.col("qty_ordered"), F.col("qty_rejected")
    )


def with_perfect_flag(orders: DataFrame) -> DataFrame:
    return orders.withColumn("perfect", perfect_flag())


def snapshot_is_valid() -> Column:
    """True when a snapshot row obeys the snapshot rules, else false (never NULL).

    The date key must be the last day of its month, floored on-hand must be
    known, and both stored flags must equal their recomputed values. Negative
    on-hand by itself is allowed.
    """
    d = date_from_key(F.col("date_key"))
    f = floored_on_hand(F.col("on_hand_qty"))
    rules = (
        (F.last_day(d) == d)
        & f.isNotNull()
        & (F.col("below_reorder_flag") == below_reorder(f, F.col("reorder_point")))
        & (F.col("stockout_flag") == stocked_out(f))
    )
    return F.coalesce(rules, F.lit(False))
