"""Delivery promises: what could be kept, and what it costs to break them."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplylens.functions.dates import year_month
from supplylens.functions.rounding import safe_div


def realistic_delivery_windows(lines: DataFrame, share: float = 0.85) -> DataFrame:
    """The shortest promise in whole days that ``share`` of a mode's deliveries to a market keep.

    Lines are counted per number of days, and the quantile is read off these counts. Counts add up
    across tasks and days, so lines are never sorted and the result is exact.
    """
    keys = ("shipping_mode", "market")
    counts = (
        lines.where("days_for_shipping_real is not null")
        .groupBy(*keys, F.ceil("days_for_shipping_real").cast("int").alias("days"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("days_for_shipment_scheduled").alias("scheduled"),
            F.count("days_for_shipment_scheduled").alias("n_scheduled"),
            F.sum("late_delivery_risk").alias("late"),
            F.count("late_delivery_risk").alias("n_late"),
        )
    )
    group = Window.partitionBy(*keys)
    up_to = group.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    kept = F.sum("lines").over(up_to) >= F.sum("lines").over(group) * F.lit(Decimal(str(share)))
    return (
        counts.withColumn("kept", kept)
        .groupBy(*keys)
        .agg(
            F.sum("lines").alias("lines"),
            safe_div(F.sum("scheduled"), F.sum("n_scheduled")).alias("avg_scheduled_days"),
            (safe_div(F.sum("late"), F.sum("n_late")) * 100.0).alias("late_pct"),
            F.min(F.when(F.col("kept"), F.col("days"))).alias("window_days"),
        )
    )


def late_first_order_retention(lines: DataFrame, days: int = 90) -> DataFrame:
    """How many customers order again within ``days``, by month and lateness of their first order.

    Only the two earliest orders of a customer matter, so only those are kept: already before the
    shuffle, and without joining orders to themselves. Customers whose time isn't over are left out.
    """
    orders = lines.groupBy("customer_id", "order_id").agg(
        F.min(F.to_date("order_date")).alias("date"),
        F.coalesce(F.max(F.col("late_delivery_risk") == 1), F.lit(False)).alias("late"),
    )
    earliest = Window.partitionBy("customer_id").orderBy("date", "order_id")
    two = orders.withColumn("place", F.row_number().over(earliest)).where("place <= 2")
    customers = two.groupBy("customer_id").agg(
        F.min(F.when(F.col("place") == 1, F.struct("date", "late"))).alias("first"),
        F.min(F.when(F.col("place") == 2, F.col("date"))).alias("second"),
    )
    last = lines.select(F.to_date(F.max("order_date"))).scalar()
    returned = F.coalesce(F.date_diff("second", "first.date") <= days, F.lit(False))
    return (
        customers.where(F.date_diff(last, "first.date") >= days)
        .groupBy(year_month(F.col("first.date")).alias("cohort_month"), F.col("first.late").alias("first_order_late"))
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(returned).alias("returned"))
        .withColumn("return_rate", safe_div(F.col("returned"), F.col("customers")))
    )
