"""Stock reports over month-end inventory snapshots.

Snapshots are averaged, never summed, for stock levels. "Turnover" divides all
units sold by the mean stock of a single snapshot row; it is not an annual
rate and grows with the number of months, products and warehouses covered.
Per-family and per-warehouse reports first aggregate per product (or per
product and warehouse), then join the small master tables and combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.functions.dates import date_key
from supplylens.functions.ordering import sort_small
from supplylens.functions.rounding import flag_sum, pct, round_half_even, round_half_up, safe_div
from supplylens.operators.derive import below_reorder, floored_on_hand, stocked_out


def _per_product(snapshots: DataFrame) -> DataFrame:
    """Additive snapshot totals per product, the input of every family report."""
    return snapshots.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("on_hand_qty").alias("_on_hand_sum"),
        F.count("on_hand_qty").alias("_on_hand_n"),
        F.sum("units_sold_month").alias("_sold"),
        F.sum("below_reorder_flag").alias("_below"),
        F.count("below_reorder_flag").alias("_below_n"),
    )


def _per_family(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    per_product = _per_product(snapshots).join(products.select("product_id", "family"), "product_id")
    return per_product.groupBy("family").agg(
        *[
            F.sum(c).alias(c)
            for c in ("_rows", "_on_hand_sum", "_on_hand_n", "_sold", "_below", "_below_n")
        ]
    )


def inventory_health(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Per family (NULL family is its own group): stock, sales, turnover, % below reorder.

    KPI-pack form: half away from zero; turnover uses the unrounded mean.
    Highest turnover first.
    """
    g = _per_family(snapshots, products)
    mean_on_hand = safe_div(F.col("_on_hand_sum"), F.col("_on_hand_n"))
    return g.select(
        "family",
        round_half_up(mean_on_hand, 0).alias("avg_on_hand"),
        F.col("_sold").cast("long").alias("units_sold"),
        round_half_up(safe_div(F.col("_sold"), mean_on_hand), 1).alias("turnover_ratio"),
        round_half_up(pct(F.coalesce(F.col("_below"), F.lit(0)), F.col("_rows")), 1).alias(
            "pct_below_reorder"
        ),
    ).transform(sort_small, F.desc("turnover_ratio"), "family")


def family_turnover(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Per non-null family: stock, sales, turnover against the rounded mean, % below.

    Chart form: ties to even, units sold with NULL as 0, mean of flags.
    Highest turnover first.
    """
    g = _per_family(snapshots, products).where(F.col("family").isNotNull())
    avg_on_hand = round_half_even(safe_div(F.col("_on_hand_sum"), F.col("_on_hand_n")), 0)
    sold = F.coalesce(F.col("_sold"), F.lit(0)).cast("long")
    return g.select(
        "family",
        avg_on_hand.alias("avg_on_hand"),
        sold.alias("units_sold"),
        round_half_even(safe_div(sold, avg_on_hand), 1).alias("turnover"),
        round_half_even(safe_div(F.col("_below"), F.col("_below_n")) * 100.0, 1).alias(
            "pct_below_reorder"
        ),
    ).transform(sort_small, F.desc("turnover"), "family")


def stockout_watchlist(snapshots: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products most often below reorder point (share of snapshot rows).

    Ties on the rounded share go to the lower product id. Top-k is a sorted
    limit, which Spark runs as a per-partition top-k and a final merge.
    """
    per_product = snapshots.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("snapshots"), flag_sum(F.col("below_reorder_flag")).alias("_below")
    )
    named = per_product.join(products.select("product_id", "product_name", "family"), "product_id")
    return (
        named.select(
            "product_id",
            "product_name",
            "family",
            "snapshots",
            round_half_up(pct(F.col("_below"), F.col("snapshots")), 1).alias("pct_below_reorder"),
        )
        .orderBy(F.desc("pct_below_reorder"), "product_id")
        .limit(k)
    )


def warehouse_monthly_stock(
    snapshots: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Per warehouse and month end: rows, stock value, units sold, products below / out.

    Stock value is floored on-hand x unit cost summed exactly, then rounded to
    cents with ties to even. Rows with unknown on-hand count in neither flag.
    """
    f = floored_on_hand(F.col("on_hand_qty"))
    valued = snapshots.join(products.select("product_id", "unit_cost"), "product_id")
    per_key = valued.groupBy("warehouse_id", "date_key").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.sum(f.cast("decimal(20,0)") * F.col("unit_cost")).alias("_value"),
        F.sum("units_sold_month").alias("units_sold"),
        F.count_if(below_reorder(f, F.col("reorder_point")) == 1).alias("below_reorder"),
        F.count_if(stocked_out(f) == 1).alias("stockouts"),
    )
    named = per_key.join(warehouses.select("warehouse_id", "warehouse_name"), "warehouse_id")
    return named.select(
        "warehouse_id",
        "warehouse_name",
        "date_key",
        "snapshots",
        F.bround(F.col("_value"), 2).cast("decimal(38,2)").alias("stock_value"),
        "units_sold",
        "below_reorder",
        "stockouts",
    ).transform(sort_small, "warehouse_id", "date_key")


def month_ends(spark, start: str, end: str) -> DataFrame:
    """Last day of each month from the month of ``start`` through that of ``end``."""
    first = F.trunc(F.to_date(F.lit(start)), "month")
    last = F.trunc(F.to_date(F.lit(end)), "month")
    months = F.sequence(first, last, F.expr("interval 1 month"))
    return (
        spark.range(1)
        .select(F.explode(months).alias("month"))
        .select(F.last_day("month").alias("date"))
        .select(date_key(F.col("date")).alias("date_key"), "date")
    )


def snapshot_grid(
    month_end_keys: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    snapshots: DataFrame,
) -> DataFrame:
    """Every month end x product x warehouse, marked when a snapshot exists.

    The grid is a full product of the three lists by definition. Products are
    the distributed side; the month list and the warehouse master list are
    combined first. Spark sizes that combination from its statistics and
    ships it to every product partition when it is under the broadcast
    threshold, else it plans a distributed product. Snapshot keys outside the
    grid add no rows.
    """
    calendar = month_end_keys.select("date_key").crossJoin(warehouses.select("warehouse_id"))
    grid = products.select("product_id").crossJoin(calendar)
    present = (
        snapshots.select("date_key", "product_id", "warehouse_id")
        .distinct()
        .withColumn("has_snapshot", F.lit(True))
    )
    return grid.join(present, ["date_key", "product_id", "warehouse_id"], "left").select(
        "date_key",
        "product_id",
        "warehouse_id",
        F.coalesce(F.col("has_snapshot"), F.lit(False)).alias("has_snapshot"),
    )
