"""Order-line delivery reports.

All reports take valid order lines (one row per order item whose order date
parses; see ``operators.dedupe.valid_order_lines``) with the raw column names.
Rates are means of the 0/1 late flag over lines where the flag is known, times
100; rounding is half to even. Grouped reports leave lines with a NULL group
value out, but they still count in shares of all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplylens.functions.dates import parse_timestamp
from supplylens.functions.ordering import sort_small
from supplylens.functions.rounding import exact_parts, exact_sum, mean_pct, round_half_even, safe_div

# Raw order-line columns the delivery reports read.
LINE_COLUMNS = (
    "order_id", "shipping_mode", "delivery_status", "late_delivery_risk",
    "days_for_shipping_real", "days_for_shipment_scheduled", "department_name", "market",
    "customer_segment", "sales", "order_profit_per_order",
)



def _late():
    return F.col("late_delivery_risk")


def _actual():
    return F.col("days_for_shipping_real")


def _scheduled():
    return F.col("days_for_shipment_scheduled")


def delivery_overview(lines: DataFrame) -> DataFrame:
    """One row: lines, on-time and late %, mean actual and scheduled days and their gap.

    The gap is the difference of the two means, so lines missing one day count
    still weigh in the other mean.
    """
    return lines.agg(
        F.count(F.lit(1)).alias("total_orders"),
        mean_pct(_late()).alias("_late"),
        F.avg(_actual()).alias("_actual"),
        F.avg(_scheduled()).alias("_scheduled"),
    ).select(
        "total_orders",
        round_half_even(F.lit(100.0) - F.col("_late"), 1).alias("on_time_pct"),
        round_half_even(F.col("_late"), 1).alias("late_pct"),
        round_half_even(F.col("_actual"), 2).alias("avg_actual_days"),
        round_half_even(F.col("_scheduled"), 2).alias("avg_scheduled_days"),
        round_half_even(F.col("_actual") - F.col("_scheduled"), 2).alias("avg_days_over_schedule"),
    )


def delivery_status_mix(lines: DataFrame) -> DataFrame:
    """Lines per non-null delivery status and share of all lines; largest first.

    Shares are taken over every line, NULL statuses included, so they can sum
    to under 100. The total is a window over the handful of aggregated rows.
    """
    counts = lines.groupBy("delivery_status").agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy())
    return (
        counts.withColumn("share_pct", round_half_even(safe_div(F.col("orders"), total) * 100.0, 1))
        .where(F.col("delivery_status").isNotNull())
        .transform(sort_small, F.desc("orders"), "delivery_status")
    )


def late_by_shipping_mode(lines: DataFrame) -> DataFrame:
    """Per shipping mode: flagged lines, late %, mean actual days; highest late first."""
    return (
        lines.where(F.col("shipping_mode").isNotNull())
        .groupBy("shipping_mode")
        .agg(
            F.count(_late()).alias("orders"),
            round_half_even(mean_pct(_late()), 1).alias("late_pct"),
            round_half_even(F.avg(_actual()), 2).alias("avg_actual_days"),
        )
        .transform(sort_small, F.desc("late_pct"), "shipping_mode")
    )


def late_by_market(lines: DataFrame) -> DataFrame:
    """Per market: flagged lines and late %; highest first."""
    return (
        lines.where(F.col("market").isNotNull())
        .groupBy("market")
        .agg(F.count(_late()).alias("orders"), round_half_even(mean_pct(_late()), 1).alias("late_pct"))
        .transform(sort_small, F.desc("late_pct"), "market")
    )


def department_performance(lines: DataFrame, k: int = 10) -> DataFrame:
    """Sales, profit and late % of the ``k`` departments with the largest sales."""
    zero = F.lit(0.0)
    return (
        lines.where(F.col("department_name").isNotNull())
        .groupBy(F.col("department_name").alias("department"))
        .agg(
            round_half_even(F.coalesce(exact_sum(F.col("sales")), zero), 0).alias("sales"),
            round_half_even(
                F.coalesce(exact_sum(F.col("order_profit_per_order")), zero), 0
            ).alias("profit"),
            round_half_even(mean_pct(_late()), 1).alias("late_pct"),
        )
        .orderBy(F.desc("sales"), "department")
        .limit(k)
    )


def late_by_year(lines: DataFrame) -> DataFrame:
    """Late % per order year; chronological."""
    return (
        lines.groupBy(F.year("order_date").alias("order_year"))
        .agg(round_half_even(mean_pct(_late()), 1).alias("late_pct"))
        .transform(sort_small, "order_year")
    )


def scheduled_vs_actual(lines: DataFrame) -> DataFrame:
    """Mean scheduled against mean actual days per shipping mode, unrounded."""
    return (
        lines.where(F.col("shipping_mode").isNotNull())
        .groupBy("shipping_mode")
        .agg(F.avg(_scheduled()).alias("avg_scheduled_days"), F.avg(_actual()).alias("avg_actual_days"))
        .transform(sort_small, "shipping_mode")
    )


def _late_rate_by_dimension(lines: DataFrame, dims: tuple[str, ...]) -> DataFrame:
    """Unrounded late % for each value of each dimension, from one pass over the lines.

    The lines are counted once per combination of values; the few combinations
    are then added up for each dimension.
    """
    counts = lines.groupBy(*dims).agg(
        F.sum(_late().cast("long")).alias("_late"), F.count(_late()).alias("_known")
    )
    members = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])
    return (
        counts.select(F.explode(members).alias("m"), "_late", "_known")
        .select("m.*", "_late", "_known")
        .where(F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg((safe_div(F.sum("_late"), F.sum("_known")) * F.lit(100.0)).alias("late_pct"))
    )


def late_rate_ranking(lines: DataFrame) -> DataFrame:
    """Unrounded late % by shipping mode and by market, lowest first within each."""
    rates = _late_rate_by_dimension(lines, ("shipping_mode", "market"))
    return rates.transform(sort_small, "dimension", F.asc_nulls_last("late_pct"), "value")


def late_rate_alerts(lines: DataFrame, threshold: float = 50.0) -> DataFrame:
    """Shipping modes and markets with their late % and whether it reaches the threshold."""
    return _late_rate_by_dimension(lines, ("shipping_mode", "market")).withColumn(
        "is_alert", F.col("late_pct") >= F.lit(threshold)
    )


def _department_sales(lines: DataFrame) -> DataFrame:
    return (
        lines.where(F.col("department_name").isNotNull())
        .groupBy(F.col("department_name").alias("department"))
        .agg(F.coalesce(exact_sum(F.col("sales")), F.lit(0.0)).alias("_sales"))
    )


def top_departments(lines: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` departments with the largest sales, in millions, smallest first."""
    top = _department_sales(lines).orderBy(F.desc("_sales"), "department").limit(k)
    millions = top.select("department", (F.col("_sales") / 1e6).alias("sales_millions"))
    return millions.transform(sort_small, "sales_millions", "department")


def executive_summary(lines: DataFrame, k: int = 6) -> DataFrame:
    """The one-page summary as long rows of (panel, label, metric, value), unrounded.

    Panels: the overall late %, scheduled against actual days per mode, late %
    per mode and per market, and the top departments by sales in millions. Lines
    are summed once to their finest groups; grouping sets of these few sums give
    all figures.
    """
    dims = ("shipping_mode", "market", "department_name")
    gid = F.grouping_id(*[F.col(d) for d in dims])
    means = {"late": _late(), "scheduled": _scheduled(), "actual": _actual()}
    finest = lines.groupBy(*dims).agg(
        *[F.sum(c.cast("double")).alias(f"_{name}") for name, c in means.items()],
        *[F.count(c).alias(f"_n_{name}") for name, c in means.items()],
        exact_parts(F.col("sales")).alias("_sales"),
    )

    def mean(name: str):
        return safe_div(F.sum(f"_{name}"), F.sum(f"_n_{name}"))

    sales = F.coalesce(F.sum("_sales").cast("double"), F.lit(0.0))
    agg = finest.groupingSets([[]] + [[d] for d in dims], *dims).agg(
        gid.alias("_gid"),
        (mean("late") * F.lit(100.0)).alias("late_pct"),
        mean("scheduled").alias("avg_scheduled_days"),
        mean("actual").alias("avg_actual_days"),
        (sales / 1e6).alias("sales_millions"),
    )

    def row(panel: str, label, metric: str) -> DataFrame:
        return F.struct(
            F.lit(panel).alias("panel"),
            label.alias("label"),
            F.lit(metric).alias("metric"),
            F.col(metric).cast("double").alias("value"),
        )

    mode, market, department = (F.col(d) for d in dims)
    largest = Window.partitionBy("_gid").orderBy(
        department.isNull(), F.desc("sales_millions"), "department_name"
    )
    ranked = agg.withColumn("_rank", F.row_number().over(largest))
    panels = (
        F.when(F.col("_gid") == 7, F.array(row("overall", F.lit("all"), "late_pct")))
        .when(
            (F.col("_gid") == 3) & mode.isNotNull(),
            F.array(
                row("schedule", mode, "avg_scheduled_days"),
                row("schedule", mode, "avg_actual_days"),
                row("late_by_mode", mode, "late_pct"),
            ),
        )
        .when((F.col("_gid") == 5) & market.isNotNull(), F.array(row("late_by_market", market, "late_pct")))
        .when(
            (F.col("_gid") == 6) & department.isNotNull() & (F.col("_rank") <= k),
            F.array(row("top_departments", department, "sales_millions")),
        )
    )
    rows = ranked.select(F.explode(panels).alias("r")).select("r.*")
    # Without any line, grouping sets have no rows, but the overall row is still there.
    overall = lines.sparkSession.range(1).select(
        F.lit("overall").alias("panel"),
        F.lit("all").alias("label"),
        F.lit("late_pct").alias("metric"),
        F.lit(None).cast("double").alias("value"),
    )
    return (
        rows.unionByName(overall)
        .groupBy("panel", "label", "metric")
        .agg(F.max("value").alias("value"))
        .transform(sort_small, "panel", "label", "metric")
    )


def quarantine_by_date_text(order_lines: DataFrame) -> DataFrame:
    """Distinct order lines whose order date does not parse, counted per raw date text.

    Each unparseable text (NULL text included) gets its line count, distinct
    orders and lowest order item id, so an export fault can be traced to the
    lines that carry it. Most lines first, then by text. The distinct-order
    count is planned as two aggregations, so even one text shared by a large
    part of the export is counted without gathering its lines in one task.
    """
    lines = order_lines.select("order_item_id", "order_id", "order_date_text").distinct()
    bad = lines.where(parse_timestamp(F.col("order_date_text")).isNull())
    return (
        bad.groupBy("order_date_text")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("order_id").alias("orders"),
            F.min("order_item_id").alias("first_order_item_id"),
        )
        .orderBy(F.desc("lines"), "order_date_text")
    )
