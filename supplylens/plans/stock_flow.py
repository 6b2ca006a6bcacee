"""Goods on their way through the warehouses: their cost, their movements and their balance.

Stock here is what a warehouse booked for a product on a date. Snapshots can hold several rows for
one such key, so the greatest known quantity counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylens.functions.dates import date_from_key, date_key
from supplylens.operators.derive import floored_on_hand
from supplylens.operators.unit_matching import lined_up, match_units

PLACE = ("warehouse_id", "product_id")
#: Rows of one day are divided into ranges of so many ids.
BLOCK_IDS = 1_000_000
MONEY = "decimal(38,3)"

ORDER_COLUMNS = (
    "warehouse_id", "product_id", "actual_receipt_date", "qty_received", "qty_rejected", "unit_cost",
)
SHIPMENT_COLUMNS = ("warehouse_id", "product_id", "ship_date", "qty", "revenue")


def accepted_units() -> Column:
    """Units of an order that went into stock."""
    zero = F.lit(0)
    return F.coalesce(F.col("qty_received"), zero) - F.coalesce(F.col("qty_rejected"), zero)


def _in_blocks(rows: DataFrame, day: str, number: str) -> DataFrame:
    return rows.withColumns({"day": F.col(day), "ids": F.floor(F.col(number) / F.lit(BLOCK_IDS))})


def fifo_shipment_cost(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Cost every shipment at what its units were bought for, first in, first out.

    Per warehouse and product, the n-th unit shipped costs what the order paid for the n-th unit
    received, even if that came later. ``margin`` is known only if all units have a cost. Shipments
    without units, or from an unknown warehouse, cost nothing.
    """
    received = orders.where("warehouse_id is not null and actual_receipt_date is not null").select(
        *PLACE, "po_id", "actual_receipt_date", accepted_units().alias("units"), "unit_cost"
    )
    shipped = shipments.where("warehouse_id is not null and ship_date is not null").select(
        *PLACE, "shipment_id", "ship_date", F.col("qty").alias("units")
    )
    given = lined_up(
        _in_blocks(received, "actual_receipt_date", "po_id"), PLACE, ["po_id"], ["unit_cost"], ("day", "ids")
    )
    taken = lined_up(
        _in_blocks(shipped, "ship_date", "shipment_id"), PLACE, ["shipment_id"], ["shipment_id"], ("day", "ids")
    )
    costed = match_units(given, taken, PLACE).select(
        "taken.shipment_id",
        F.col("qty").alias("costed"),
        (F.col("qty").cast("decimal(20,0)") * F.col("given.unit_cost")).cast(MONEY).alias("cost"),
        F.lit(None).cast("long").alias("qty"),
        F.lit(None).cast("decimal(18,2)").alias("revenue"),
    )
    every = shipments.select(
        "shipment_id", F.lit(0).cast("long").alias("costed"), F.lit(0).cast(MONEY).alias("cost"), "qty", "revenue"
    )
    totals = costed.unionByName(every).groupBy("shipment_id").agg(
        F.sum("costed").alias("costed_qty"),
        F.sum("cost").cast(MONEY).alias("fifo_cost"),
        F.max("qty").alias("qty"),
        F.max("revenue").alias("revenue"),
    )
    margin = F.when(F.col("costed_qty") == F.col("qty"), F.col("revenue") - F.col("fifo_cost"))
    return totals.select("shipment_id", "costed_qty", "fifo_cost", margin.cast(MONEY).alias("margin"))


def booked_stock(snapshots: DataFrame) -> DataFrame:
    """Stock (floored at 0, null if unknown) and reorder point per date, warehouse and product."""
    return (
        snapshots.groupBy("date_key", *PLACE)
        .agg(F.max("on_hand_qty").alias("on_hand_qty"), F.max("reorder_point").alias("reorder_point"))
        .select("date_key", *PLACE, floored_on_hand(F.col("on_hand_qty")).alias("stock"), "reorder_point")
    )


def stock_transfer_plan(snapshots: DataFrame) -> DataFrame:
    """Transfers that fill stock below the reorder point from stock above it elsewhere.

    Per date and product, the largest surplus serves the largest shortage first; ties go to the lower
    warehouse id. No giver falls below its reorder point and no receiver rises above it. Groups are as
    large as the list of warehouses, so they need no blocks.
    """
    keys = ("date_key", "product_id")
    stock = booked_stock(snapshots).withColumn("over", F.col("stock") - F.col("reorder_point"))

    def side(units: Column) -> DataFrame:
        rows = stock.select(*keys, "warehouse_id", units.alias("units"))
        return lined_up(rows, keys, [F.desc("units"), "warehouse_id"], ["warehouse_id"])

    moved = match_units(side(F.col("over")), side(-F.col("over")), keys, block_units=None)
    return moved.select(
        *keys,
        F.col("given.warehouse_id").alias("from_warehouse_id"),
        F.col("taken.warehouse_id").alias("to_warehouse_id"),
        "qty",
    )


def stock_movement_check(snapshots: DataFrame, orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Month-end stock against the stock one month earlier and the goods moved in between.

    ``unexplained_qty`` is what receipts and shipments don't explain: shrinkage or a booking error.
    A month end without a snapshot one month earlier has no row. The three facts are summed together
    per warehouse, product and month, so each is shuffled once and none is joined.
    """
    none = F.lit(None).cast("long")
    day = date_from_key(F.col("date_key"))
    booked = snapshots.where(day == F.last_day(day)).select(
        *PLACE, day.alias("month"), F.lit(1).alias("booked"), F.col("on_hand_qty").alias("closing_qty"),
        none.alias("received"), none.alias("shipped"),
    )
    received = orders.where("warehouse_id is not null and actual_receipt_date is not null").select(
        *PLACE, F.last_day("actual_receipt_date").alias("month"), F.lit(None).cast("int").alias("booked"),
        none.alias("closing_qty"), accepted_units().alias("received"), none.alias("shipped"),
    )
    shipped = shipments.where("warehouse_id is not null and ship_date is not null").select(
        *PLACE, F.last_day("ship_date").alias("month"), F.lit(None).cast("int").alias("booked"),
        none.alias("closing_qty"), none.alias("received"), F.col("qty").alias("shipped"),
    )
    months = (
        booked.unionByName(received)
        .unionByName(shipped)
        .groupBy(*PLACE, "month")
        .agg(
            F.max("booked").alias("booked"),
            F.max("closing_qty").alias("closing_qty"),
            F.coalesce(F.sum("received"), F.lit(0)).alias("received_qty"),
            F.coalesce(F.sum("shipped"), F.lit(0)).alias("shipped_qty"),
        )
        .where("booked = 1")
    )
    before = Window.partitionBy(*PLACE).orderBy("month")
    paired = months.withColumns(
        {"opening_qty": F.lag("closing_qty").over(before), "previous": F.lag("month").over(before)}
    ).where(F.col("previous") == F.last_day(F.add_months("month", -1)))
    explained = F.col("opening_qty") + F.col("received_qty") - F.col("shipped_qty")
    return paired.select(
        date_key(F.col("month")).alias("date_key"),
        *PLACE,
        "opening_qty",
        "received_qty",
        "shipped_qty",
        "closing_qty",
        (F.col("closing_qty") - explained).alias("unexplained_qty"),
    )
