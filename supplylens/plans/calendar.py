"""The date dimension and its join to purchase orders.

One row per day with the calendar attributes reports slice by. The calendar is
generated from its two end dates, so its size is the length of the range, not
a function of the fact tables; orders meet it through an equi-join on the
``yyyymmdd`` key, which Spark can broadcast once it has sized the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens.functions.dates import date_key, day_name, iso_week, month_name, weekday
from supplylens.functions.ordering import sort_small
from supplylens.functions.rounding import flag_sum, pct, round_half_up

# Months of the year-end peak season in the calendar.
PEAK_MONTHS = (11, 12)


def _as_date(value) -> Column:
    return value if isinstance(value, Column) else F.to_date(F.lit(value))


def calendar(
    spark: SparkSession, start, end, peak_months: Sequence[int] = PEAK_MONTHS
) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    ``start`` and ``end`` are ISO date texts or date Columns (for instance
    scalar subqueries over a fact table). Columns: date_key, date, year,
    quarter, month, month_name, iso_week, day_name, weekday (Monday 0),
    is_weekend (Saturday and Sunday) and is_peak_season (``peak_months``).
    """
    days = F.sequence(_as_date(start), _as_date(end), F.expr("interval 1 day"))
    d = F.col("date")
    return (
        spark.range(1)
        .select(F.explode(days).alias("date"))
        .select(
            date_key(d).alias("date_key"),
            "date",
            F.year(d).alias("year"),
            F.quarter(d).alias("quarter"),
            F.month(d).alias("month"),
            month_name(d).alias("month_name"),
            iso_week(d).alias("iso_week"),
            day_name(d).alias("day_name"),
            weekday(d).alias("weekday"),
            (weekday(d) >= 5).alias("is_weekend"),
            F.month(d).isin(*peak_months).alias("is_peak_season"),
        )
    )


def orders_with_calendar(orders: DataFrame, dates: DataFrame, *columns: str) -> DataFrame:
    """Inner join of orders to the calendar on the order date's key.

    ``columns`` are the calendar attributes to attach; orders whose date lies
    outside the calendar (or is unknown) drop out.
    """
    keyed = orders.withColumn("_order_date_key", date_key(F.col("order_date")))
    cal = dates.select(F.col("date_key").alias("_order_date_key"), *columns)
    return keyed.join(cal, "_order_date_key").drop("_order_date_key")


def on_time_by_calendar_quarter(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Inbound on-time % per calendar year and quarter, through the date dimension.

    The same figures as the quarterly report, computed the star-schema way:
    orders are joined to the calendar and grouped by its attributes, so orders
    outside the calendar are left out. Rates are 100 x on-time / orders,
    rounded half away from zero; chronological.
    """
    joined = orders_with_calendar(orders, dates, "year", "quarter")
    return (
        joined.groupBy("year", "quarter")
        .agg(F.count(F.lit(1)).alias("pos"), flag_sum(F.col("on_time_flag")).alias("_on_time"))
        .select(
            "year",
            "quarter",
            "pos",
            round_half_up(pct(F.col("_on_time"), F.col("pos")), 1).alias("on_time_pct"),
        )
        .transform(sort_small, "year", "quarter")
    )
