"""Outbound carrier reports over distinct shipments.

Carrier text is grouped exactly as exported: case and trailing blanks tell
carriers apart. Freight per unit is total freight over total units (a
volume-weighted ratio, not a mean of per-shipment ratios).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supplylens.functions.dates import WHITE_SPACE, week_start, year_month
from supplylens.functions.ordering import sort_small
from supplylens.functions.rounding import (
    flag_sum,
    mean_pct,
    pct,
    round_half_even,
    round_half_up,
    safe_div,
)

# Columns of shipments that the carrier reports read.
SHIPMENT_COLUMNS = (
    "shipment_id", "carrier", "ship_date", "delivered_date", "qty", "freight_cost",
    "on_time_flag", "transit_days",
)


def carrier_tradeoff(shipments: DataFrame) -> DataFrame:
    """Per carrier (NULL is its own group): shipments, on-time %, transit, freight/unit.

    KPI-pack form, half away from zero. Cheapest first.
    """
    return (
        shipments.groupBy("carrier")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            flag_sum(F.col("on_time_flag")).alias("_on_time"),
            F.avg("transit_days").alias("_transit"),
            F.sum("freight_cost").alias("_freight"),
            F.sum("qty").alias("_qty"),
        )
        .select(
            "carrier",
            "shipments",
            round_half_up(pct(F.col("_on_time"), F.col("shipments")), 1).alias("on_time_pct"),
            round_half_up(F.col("_transit"), 1).alias("avg_transit_days"),
            round_half_up(safe_div(F.col("_freight"), F.col("_qty")), 3).alias("freight_per_unit"),
        )
        .transform(sort_small, "freight_per_unit", "carrier")
    )


def carrier_cost_service(shipments: DataFrame) -> DataFrame:
    """Per non-null carrier: on-time % against freight per unit; ties to even."""
    zero = F.lit(0)
    return (
        shipments.where(F.col("carrier").isNotNull())
        .groupBy("carrier")
        .agg(
            round_half_even(mean_pct(F.col("on_time_flag")), 1).alias("on_time_pct"),
            round_half_even(
                safe_div(
                    F.coalesce(F.sum("freight_cost"), zero), F.coalesce(F.sum("qty"), zero)
                ),
                3,
            ).alias("freight_per_unit"),
        )
        .transform(sort_small, "carrier")
    )


def carrier_weekly_on_time(shipments: DataFrame) -> DataFrame:
    """Per carrier and ship week (Monday start): shipments, delivered, on time, rate."""
    return (
        shipments.groupBy("carrier", week_start(F.col("ship_date")).alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.count("delivered_date").alias("delivered"),
            F.count_if(F.col("on_time_flag") == 1).alias("on_time"),
        )
        .withColumn("on_time_rate", safe_div(F.col("on_time"), F.col("delivered")))
    )


def approx_transit_percentiles(shipments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per non-null carrier: exact count and approximate median and p90 transit days.

    ``percentile_approx`` keeps a bounded-size summary per group and partition,
    so its cost does not grow with a carrier's volume; with the default
    accuracy its rank error is at most 1/accuracy of the group size.
    """
    q = F.percentile_approx("transit_days", [0.5, 0.9], accuracy)
    return (
        shipments.where(F.col("carrier").isNotNull() & F.col("transit_days").isNotNull())
        .groupBy("carrier")
        .agg(F.count(F.lit(1)).alias("shipments"), q.alias("_q"))
        .select(
            "carrier",
            "shipments",
            F.col("_q")[0].cast("int").alias("p50_transit_days"),
            F.col("_q")[1].cast("int").alias("p90_transit_days"),
        )
        .transform(sort_small, "carrier")
    )


def warehouse_carrier_on_time(shipments: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Per warehouse and non-null carrier: on-time % against the carrier's overall rate.

    A carrier that is late from every site is a slow carrier; one that is late
    from a single site points at that site. ``gap_pts`` is the site's on-time
    % minus the carrier's on-time % over all sites (known flags only, ties to
    even). Shipments are counted per warehouse and carrier first; the carrier
    totals are window sums over those few rows. Shipments of warehouses
    missing from the master list drop out.
    """
    per_site = (
        shipments.where(F.col("carrier").isNotNull())
        .groupBy("warehouse_id", "carrier")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.sum(F.col("on_time_flag").cast("long")).alias("_on_time"),
            F.count("on_time_flag").alias("_flagged"),
            F.avg("transit_days").alias("_transit"),
        )
    )
    carrier = Window.partitionBy("carrier")
    site_rate = safe_div(F.col("_on_time"), F.col("_flagged")) * F.lit(100.0)
    carrier_rate = (
        safe_div(F.sum("_on_time").over(carrier), F.sum("_flagged").over(carrier)) * F.lit(100.0)
    )
    rated = per_site.select(
        "warehouse_id",
        "carrier",
        "shipments",
        site_rate.alias("_site"),
        carrier_rate.alias("_carrier"),
        "_transit",
    )
    named = rated.join(warehouses.select("warehouse_id", "warehouse_name"), "warehouse_id")
    return named.select(
        "warehouse_id",
        "warehouse_name",
        "carrier",
        "shipments",
        round_half_even(F.col("_site"), 1).alias("on_time_pct"),
        round_half_even(F.col("_carrier"), 1).alias("carrier_on_time_pct"),
        round_half_even(F.col("_site") - F.col("_carrier"), 1).alias("gap_pts"),
        round_half_even(F.col("_transit"), 1).alias("avg_transit_days"),
    ).transform(sort_small, "warehouse_id", "carrier")


def lane_monthly_delays(shipments: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Per warehouse, non-null carrier and ship month: lateness of the lane over time.

    ``late_pct`` is the share of flagged shipments not on time (ties to even,
    1 decimal), ``mean_delay_days`` the mean days past the requested date of
    the shipments delivered after it, and ``late_pct_change`` the change from
    the lane's previous month with shipments (NULL for its first), so a lane
    that degrades shows before the carrier's monthly average moves. Shipments
    are counted per lane and month first; the previous month is a window over
    one lane's few month rows. Shipments of unknown warehouses drop out.
    """
    delay = F.datediff(F.col("delivered_date"), F.col("requested_date"))
    per_month = (
        shipments.where(F.col("carrier").isNotNull())
        .groupBy("warehouse_id", "carrier", year_month(F.col("ship_date")).alias("ship_month"))
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.count("delivered_date").alias("delivered"),
            F.count_if(F.col("on_time_flag") == 0).alias("_late"),
            F.count("on_time_flag").alias("_flagged"),
            F.avg(F.when(delay > 0, delay)).alias("_delay"),
        )
    )
    late_pct = safe_div(F.col("_late"), F.col("_flagged")) * F.lit(100.0)
    lane = Window.partitionBy("warehouse_id", "carrier").orderBy("ship_month")
    named = per_month.join(warehouses.select("warehouse_id", "warehouse_name"), "warehouse_id")
    return (
        named.withColumn("_late_pct", late_pct)
        .select(
            "warehouse_id",
            "warehouse_name",
            "carrier",
            "ship_month",
            "shipments",
            "delivered",
            round_half_even(F.col("_late_pct"), 1).alias("late_pct"),
            round_half_even(F.col("_delay"), 2).alias("mean_delay_days"),
            round_half_even(F.col("_late_pct") - F.lag("_late_pct").over(lane), 1).alias(
                "late_pct_change"
            ),
        )
        .orderBy("warehouse_id", "carrier", "ship_month")
    )


def premium_freight_review(shipments: DataFrame) -> DataFrame:
    """What each product's dearer carriers cost beyond its cheapest one, and the punctuality gained.

    Carrier names that differ in case or outer white space are one carrier; shipments without a carrier
    or freight cost are left out. Shipments are summed per product and carrier first, so that a
    product's cheapest carrier is found among a few rows. Ties go to the first name.
    """
    name = F.lower(F.btrim("carrier", F.lit(WHITE_SPACE)))
    per_carrier = (
        shipments.where(F.col("freight_cost").isNotNull() & (name != ""))
        .groupBy("product_id", name.alias("carrier"))
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.sum("qty").alias("units"),
            F.sum("freight_cost").alias("freight"),
            round_half_up(mean_pct(F.col("on_time_flag")), 1).alias("on_time_pct"),
        )
        .where("units > 0")
        .withColumn("freight_per_unit", safe_div(F.col("freight"), F.col("units")))
    )
    cheapest = F.min(F.struct("freight_per_unit", "carrier", "on_time_pct")).over(
        Window.partitionBy("product_id")
    )
    extra = F.col("freight").cast("double") - F.col("units") * F.col("cheapest.freight_per_unit")
    zero = F.lit(0.0)
    return per_carrier.withColumn("cheapest", cheapest).select(
        "product_id",
        "carrier",
        "shipments",
        "units",
        "freight_per_unit",
        "on_time_pct",
        F.when(F.col("carrier") == F.col("cheapest.carrier"), zero)
        .otherwise(round_half_up(extra, 2) + zero)  # adding 0 turns a negative zero into 0
        .alias("extra_freight"),
        (round_half_up(F.col("on_time_pct") - F.col("cheapest.on_time_pct"), 1) + zero).alias("on_time_gain"),
    )
