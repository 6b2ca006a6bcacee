"""Inbound purchase-order reports.

Two families of reports live here. The KPI pack (scorecard, quarterly on-time,
perfect-order rate, landed cost) rounds half away from zero and computes rates
as ``100 x count / rows``. The chart reports (ranking, on-target, overall
health, quarterly trend) round half to even and take means of flags that skip
NULLs. The same KPI can therefore differ between the two by a tie or by how
NULL flags count; both forms are kept on purpose.

Every per-supplier report aggregates orders per ``supplier_id`` first and joins
suppliers afterwards, so the join sees one row per supplier however skewed the
order volume is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supplylens.functions.dates import year_month
from supplylens.functions.ordering import sort_small
from supplylens.functions.rounding import (
    flag_sum,
    mean_pct,
    pct,
    round_half_even,
    round_half_up,
    safe_div,
)
from supplylens.operators.derive import perfect_flag

# Columns of current orders that the reports read.
ORDER_COLUMNS = (
    "po_id", "supplier_id", "order_date", "actual_receipt_date", "qty_ordered",
    "qty_received", "qty_rejected", "unit_cost", "freight_cost", "on_time_flag",
    "days_late", "loaded_at",
)


def supplier_scorecard(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier id: orders, on-time %, mean lateness when late, fill and reject %.

    Orders of unknown suppliers drop out. Worst on-time first.
    """
    per_supplier = orders.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("pos"),
        flag_sum(F.col("on_time_flag")).alias("_on_time"),
        F.avg(F.when(F.col("days_late") > 0, F.col("days_late"))).alias("_late_days"),
        F.sum("qty_received").alias("_received"),
        F.sum("qty_ordered").alias("_ordered"),
        F.sum("qty_rejected").alias("_rejected"),
    )
    named = per_supplier.join(
        suppliers.select("supplier_id", "supplier_name", "country"), "supplier_id"
    )
    return named.select(
        "supplier_id",
        "supplier_name",
        "country",
        "pos",
        round_half_up(pct(F.col("_on_time"), F.col("pos")), 1).alias("on_time_pct"),
        round_half_up(F.col("_late_days"), 1).alias("avg_days_late_when_late"),
        round_half_up(pct(F.col("_received"), F.col("_ordered")), 1).alias("fill_rate_pct"),
        round_half_up(pct(F.col("_rejected"), F.col("_received")), 2).alias("reject_pct"),
    ).transform(sort_small, "on_time_pct", "supplier_id")


def on_time_by_quarter(orders: DataFrame) -> DataFrame:
    """Inbound on-time % per year and quarter of the order date; chronological."""
    return (
        orders.groupBy(
            F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter")
        )
        .agg(F.count(F.lit(1)).alias("pos"), flag_sum(F.col("on_time_flag")).alias("_on_time"))
        .select(
            "year",
            "quarter",
            "pos",
            round_half_up(pct(F.col("_on_time"), F.col("pos")), 1).alias("on_time_pct"),
        )
        .transform(sort_small, "year", "quarter")
    )


def perfect_order_rate(orders: DataFrame) -> DataFrame:
    """One row: share of orders that were perfect, and the number of orders."""
    return orders.agg(
        round_half_up(pct(F.sum(perfect_flag()), F.count(F.lit(1))), 1).alias("perfect_order_pct"),
        F.count(F.lit(1)).alias("total_pos"),
    )


def landed_cost(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier id: goods cost, freight cost and freight as % of goods.

    Goods cost is ordered quantity x the order's own unit cost. Sums are exact
    decimals; the share uses the unrounded sums. Highest share first.
    """
    per_supplier = orders.groupBy("supplier_id").agg(
        F.sum(F.col("qty_ordered").cast("decimal(20,0)") * F.col("unit_cost")).alias("_goods"),
        F.sum("freight_cost").alias("_freight"),
    )
    named = per_supplier.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id")
    return named.select(
        "supplier_id",
        "supplier_name",
        round_half_up(F.col("_goods"), 0).alias("goods_cost"),
        round_half_up(F.col("_freight"), 0).alias("freight_cost"),
        round_half_up(pct(F.col("_freight"), F.col("_goods")), 1).alias("freight_pct_of_goods"),
    ).transform(sort_small, F.desc("freight_pct_of_goods"), "supplier_id")


def supplier_perfect_orders(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier id: orders, perfect orders and perfect-order %; worst first."""
    per_supplier = orders.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("pos"), F.sum(perfect_flag()).cast("long").alias("perfect_pos")
    )
    named = per_supplier.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id")
    return named.select(
        "supplier_id",
        "supplier_name",
        "pos",
        "perfect_pos",
        round_half_up(pct(F.col("perfect_pos"), F.col("pos")), 1).alias("perfect_order_pct"),
    ).transform(sort_small, "perfect_order_pct", "supplier_id")


def _per_supplier_name(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Order totals per supplier name: summed per id first, then merged by name."""
    per_id = orders.groupBy("supplier_id").agg(
        F.count("po_id").alias("pos"),
        F.sum("on_time_flag").alias("_on_time"),
        F.count("on_time_flag").alias("_flagged"),
        F.sum("qty_received").alias("_received"),
        F.sum("qty_ordered").alias("_ordered"),
        F.sum("qty_rejected").alias("_rejected"),
    )
    named = per_id.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id").where(
        F.col("supplier_name").isNotNull()
    )
    return named.groupBy("supplier_name").agg(
        F.sum("pos").alias("pos"),
        *[
            F.sum(c).alias(c)
            for c in ("_on_time", "_flagged", "_received", "_ordered", "_rejected")
        ],
    )


def supplier_ranking(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier name (namesakes merge): orders, on-time, fill and reject %.

    Chart form: means of non-null flags, sums with NULL as 0, ties to even.
    Best on-time first.
    """
    g = _per_supplier_name(orders, suppliers)
    zero = F.lit(0)
    received = F.coalesce(F.col("_received"), zero)
    return g.select(
        "supplier_name",
        F.col("pos").cast("long").alias("pos"),
        round_half_even(safe_div(F.col("_on_time"), F.col("_flagged")) * 100.0, 1).alias(
            "on_time_pct"
        ),
        round_half_even(
            safe_div(received, F.coalesce(F.col("_ordered"), zero)) * 100.0, 1
        ).alias("fill_rate_pct"),
        round_half_even(
            safe_div(F.coalesce(F.col("_rejected"), zero), received) * 100.0, 2
        ).alias("reject_pct"),
    ).transform(sort_small, F.desc("on_time_pct"), "supplier_name")


def suppliers_on_target(ranking: DataFrame, target: float = 85.0) -> DataFrame:
    """Mark suppliers whose rounded on-time % meets the target (the chart colour)."""
    return ranking.select(
        "supplier_name", "on_time_pct", (F.col("on_time_pct") >= F.lit(target)).alias("meets_target")
    )


def overall_health(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """One row: perfect-order %, inbound on-time % and outbound on-time %.

    The two facts are aggregated separately into one partial row each, then
    merged by a global aggregate, so the result is always exactly one row.
    """
    inbound = orders.agg(
        (F.avg(perfect_flag().cast("double")) * 100.0).alias("perfect_order_pct"),
        mean_pct(F.col("on_time_flag")).alias("inbound_on_time_pct"),
        F.lit(None).cast("double").alias("outbound_on_time_pct"),
    )
    outbound = shipments.agg(
        F.lit(None).cast("double").alias("perfect_order_pct"),
        F.lit(None).cast("double").alias("inbound_on_time_pct"),
        mean_pct(F.col("on_time_flag")).alias("outbound_on_time_pct"),
    )
    cols = ("perfect_order_pct", "inbound_on_time_pct", "outbound_on_time_pct")
    return inbound.unionByName(outbound).agg(
        *[round_half_even(F.max(c), 1).alias(c) for c in cols]
    )


def quarterly_on_time_trend(orders: DataFrame) -> DataFrame:
    """Inbound on-time % per year and quarter for the trend line; ties to even."""
    return (
        orders.groupBy(
            F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter")
        )
        .agg(round_half_even(mean_pct(F.col("on_time_flag")), 1).alias("on_time_pct"))
        .transform(sort_small, "year", "quarter")
    )


def monthly_health_trend(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per month: orders, perfect-order %, inbound on-time %, shipments, outbound on-time %.

    Orders count in the month of their order date and shipments in the month
    they shipped; a month with only one of them gets 0 and NULL for the other.
    """
    inbound = orders.groupBy(year_month(F.col("order_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("pos"),
        round_half_even(F.avg(perfect_flag().cast("double")) * 100.0, 1).alias(
            "perfect_order_pct"
        ),
        round_half_even(mean_pct(F.col("on_time_flag")), 1).alias("inbound_on_time_pct"),
    )
    outbound = shipments.groupBy(year_month(F.col("ship_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("shipments"),
        round_half_even(mean_pct(F.col("on_time_flag")), 1).alias("outbound_on_time_pct"),
    )
    zero = F.lit(0).cast("long")
    return (
        inbound.join(outbound, "month", "full_outer")
        .select(
            "month",
            F.coalesce(F.col("pos"), zero).alias("pos"),
            "perfect_order_pct",
            "inbound_on_time_pct",
            F.coalesce(F.col("shipments"), zero).alias("shipments"),
            "outbound_on_time_pct",
        )
        .transform(sort_small, "month")
    )


def supplier_monthly_on_time(orders: DataFrame) -> DataFrame:
    """Per supplier id and order month: orders, received orders, on time and on-time %.

    The rate is over received orders (those with a receipt date), unrounded.
    """
    return (
        orders.groupBy("supplier_id", year_month(F.col("order_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("pos"),
            F.count("actual_receipt_date").alias("received"),
            F.count_if(F.col("on_time_flag") == 1).alias("on_time"),
        )
        .withColumn("on_time_pct", pct(F.col("on_time"), F.col("received")))
    )


def supplier_lead_time_drift(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier and order quarter: actual lead days against the promised lead days.

    Only received orders count. ``drift_days`` is the mean order-to-receipt
    days minus the supplier's promised lead days (positive: slower than
    promised), and ``drift_change`` its change from the supplier's previous
    quarter with received orders (NULL for the first). Orders are aggregated
    per supplier and quarter before the master join; the previous quarter is
    a window over one supplier's few quarter rows. Ties to even, 2 decimals.
    Orders of suppliers missing from the master list drop out.
    """
    lead = F.datediff(F.col("actual_receipt_date"), F.col("order_date"))
    per_quarter = (
        orders.where(lead.isNotNull())
        .groupBy(
            "supplier_id",
            F.year("order_date").alias("year"),
            F.quarter("order_date").alias("quarter"),
        )
        .agg(F.count(F.lit(1)).alias("received_orders"), F.avg(lead).alias("_lead"))
    )
    named = per_quarter.join(
        suppliers.select("supplier_id", "supplier_name", "promised_lead_days"), "supplier_id"
    )
    drift = F.col("_lead") - F.col("promised_lead_days")
    prior = Window.partitionBy("supplier_id").orderBy("year", "quarter")
    return (
        named.withColumn("_drift", drift)
        .select(
            "supplier_id",
            "supplier_name",
            "year",
            "quarter",
            "received_orders",
            "promised_lead_days",
            round_half_even(F.col("_lead"), 2).alias("mean_lead_days"),
            round_half_even(F.col("_drift"), 2).alias("drift_days"),
            round_half_even(F.col("_drift") - F.lag("_drift").over(prior), 2).alias(
                "drift_change"
            ),
        )
        .orderBy("supplier_id", "year", "quarter")
    )
