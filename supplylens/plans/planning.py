"""Supply planning: supplier risk, safety stock and a seasonal demand forecast.

These answer the follow-up questions the KPI reports raise: which suppliers
to watch, how much buffer stock each product needs at each warehouse, and how
much demand to expect in the coming months, the year-end peak in particular.

Every result is an aggregate per supplier, per product or per product and
warehouse. Means and standard deviations are partial aggregates, so no series
is ever gathered into one task, and population figures (the spread of a
factor over all suppliers, the last month of history) are one-row scalar
subqueries that Spark evaluates once and inlines as constants.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supplylens.functions.ordering import sort_small
from supplylens.functions.rounding import round_half_even, safe_div

# Mean length of a month in days (365.25 / 12), to put lead days in months.
DAYS_PER_MONTH = 30.4375

# Weights of the supplier risk factors; the score is their weighted mean.
RISK_WEIGHTS = (
    ("late_share", 0.4),
    ("mean_days_late", 0.2),
    ("reject_share", 0.2),
    ("lead_days_stddev", 0.2),
)

# Lowest scores of the high and medium risk tiers.
HIGH_RISK = 60.0
MEDIUM_RISK = 30.0


def lead_days() -> Column:
    """Days from order to actual receipt; NULL while an order is not received."""
    return F.datediff(F.col("actual_receipt_date"), F.col("order_date"))


def lead_time_stats(orders: DataFrame) -> DataFrame:
    """Per supplier: received orders and the mean and sample spread of lead days."""
    return orders.groupBy("supplier_id").agg(
        F.count(lead_days()).alias("received_orders"),
        F.avg(lead_days()).alias("lead_days_mean"),
        F.stddev_samp(lead_days()).alias("lead_days_stddev"),
    )


def _unit_scale(df: DataFrame, factors: list[str]) -> DataFrame:
    """Add ``<factor>_scaled``: each factor min-max scaled over all rows to 0-1.

    The minima and maxima come from one scalar subquery. A factor that has one
    value across all rows scales to 0; an unknown factor stays NULL.
    """
    bounds = df.select(
        F.struct(
            *[F.min(f).alias(f"{f}_lo") for f in factors],
            *[F.max(f).alias(f"{f}_hi") for f in factors],
        )
    ).scalar()
    with_bounds = df.withColumn("_bounds", bounds)
    scaled = [
        F.coalesce(
            safe_div(
                F.col(f) - F.col(f"_bounds.{f}_lo"),
                F.col(f"_bounds.{f}_hi") - F.col(f"_bounds.{f}_lo"),
            ),
            F.when(F.col(f).isNotNull(), F.lit(0.0)),
        ).alias(f"{f}_scaled")
        for f in factors
    ]
    return with_bounds.select(*df.columns, *scaled)


def supplier_risk_score(
    orders: DataFrame,
    suppliers: DataFrame,
    weights: tuple[tuple[str, float], ...] = RISK_WEIGHTS,
) -> DataFrame:
    """Per supplier: risk factors, a 0-100 risk score and a tier; riskiest first.

    Factors, from current purchase orders:

    * ``late_share``: share of flagged orders not on time (1 - on-time rate);
    * ``mean_days_late``: mean lateness in days, early and on-time orders as 0;
    * ``reject_share``: rejected over received units;
    * ``lead_days_stddev``: sample standard deviation of order-to-receipt days.

    A supplier without orders falls back on its master record: 1 - its
    reliability score for the late share and its defect rate for the reject
    share; its other factors stay unknown. Each factor is scaled to 0-1 over
    all suppliers, and the score is 100 x the weighted mean of the known
    scaled factors, so the riskiest supplier on every factor scores 100.
    Tiers: ``high`` from 60, ``medium`` from 30, else ``low``; no known factor
    gives no score. Orders of suppliers missing from the master list drop out.
    """
    late = F.col("days_late")
    per_supplier = orders.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("pos"),
        F.avg(F.col("on_time_flag").cast("double")).alias("_on_time"),
        F.avg(F.when(late > 0, late).when(late.isNotNull(), F.lit(0)).cast("double")).alias(
            "mean_days_late"
        ),
        F.sum("qty_rejected").alias("_rejected"),
        F.sum("qty_received").alias("_received"),
        F.avg(lead_days()).alias("lead_days_mean"),
        F.stddev_samp(lead_days()).alias("lead_days_stddev"),
    )
    master = suppliers.select(
        "supplier_id", "supplier_name", "country", "reliability_score", "defect_rate"
    )
    factors = master.join(per_supplier, "supplier_id", "left").select(
        "supplier_id",
        "supplier_name",
        "country",
        F.coalesce(F.col("pos"), F.lit(0)).alias("pos"),
        "reliability_score",
        "defect_rate",
        F.coalesce(F.lit(1.0) - F.col("_on_time"), F.lit(1.0) - F.col("reliability_score")).alias(
            "late_share"
        ),
        "mean_days_late",
        F.coalesce(safe_div(F.col("_rejected"), F.col("_received")), F.col("defect_rate")).alias(
            "reject_share"
        ),
        "lead_days_mean",
        "lead_days_stddev",
    )
    names = [name for name, _ in weights]
    scaled = _unit_scale(factors, names)
    weighted = sum(
        (F.coalesce(F.col(f"{n}_scaled") * F.lit(w), F.lit(0.0)) for n, w in weights),
        F.lit(0.0),
    )
    known = sum(
        (F.when(F.col(f"{n}_scaled").isNotNull(), F.lit(w)).otherwise(0.0) for n, w in weights),
        F.lit(0.0),
    )
    score = safe_div(weighted * F.lit(100.0), F.when(known > 0, known))
    return (
        scaled.withColumn("_score", score)
        .select(
            "supplier_id",
            "supplier_name",
            "country",
            "pos",
            "reliability_score",
            "defect_rate",
            round_half_even(F.col("late_share"), 4).alias("late_share"),
            round_half_even(F.col("mean_days_late"), 2).alias("mean_days_late"),
            round_half_even(F.col("reject_share"), 4).alias("reject_share"),
            round_half_even(F.col("lead_days_mean"), 2).alias("lead_days_mean"),
            round_half_even(F.col("lead_days_stddev"), 2).alias("lead_days_stddev"),
            round_half_even(F.col("_score"), 1).alias("risk_score"),
            F.when(F.col("_score") >= HIGH_RISK, "high")
            .when(F.col("_score") >= MEDIUM_RISK, "medium")
            .when(F.col("_score").isNotNull(), "low")
            .alias("risk_tier"),
        )
        .transform(sort_small, F.desc_nulls_last("risk_score"), "supplier_id")
    )


def normal_quantile(service_level: float) -> float:
    """Standard normal z for a cycle service level such as 0.95 (z = 1.645)."""
    if not 0.0 < service_level < 1.0:
        raise ValueError(f"service level must lie strictly between 0 and 1: {service_level}")
    return NormalDist().inv_cdf(service_level)


def safety_stock_levels(
    snapshots: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    lead_times: DataFrame,
    service_level: float = 0.95,
) -> DataFrame:
    """Per product and warehouse: demand and lead-time statistics and safety stock.

    Monthly demand is the units sold in each month-end snapshot. Lead time is
    that of the product's primary supplier: observed order-to-receipt days
    (``lead_times``, from ``lead_time_stats``) when at least one order was
    received, else the supplier's promised lead days with no spread. With d
    and sd the mean and sample standard deviation of monthly demand, and L and
    sL the mean and standard deviation of lead time in months,

        safety stock = z x sqrt(L x sd^2 + d^2 x sL^2)

    which is z x sd x sqrt(L) when lead time does not vary; z is the standard
    normal quantile of ``service_level``. The suggested reorder point adds the
    expected demand over the lead time, d x L. Both are rounded up to whole
    units, and are NULL when fewer than two months of demand are known or the
    lead time is unknown. ``current_reorder_point`` is that of the latest
    snapshot. Snapshots of products missing from the master list drop out.
    """
    z = normal_quantile(service_level)
    demand = snapshots.groupBy("product_id", "warehouse_id").agg(
        F.count("units_sold_month").alias("demand_months"),
        F.avg("units_sold_month").alias("_d"),
        F.stddev_samp("units_sold_month").alias("_sd"),
        F.max(F.struct("date_key", "reorder_point")).getField("reorder_point").alias(
            "current_reorder_point"
        ),
    )
    received = lead_times.where(F.col("received_orders") > 0)
    lead = (
        suppliers.select("supplier_id", "promised_lead_days")
        .join(received, "supplier_id", "left")
        .select(
            F.col("supplier_id").alias("primary_supplier_id"),
            F.coalesce(F.col("lead_days_mean"), F.col("promised_lead_days").cast("double")).alias(
                "_lead"
            ),
            F.when(F.col("lead_days_mean").isNotNull(), F.coalesce("lead_days_stddev", F.lit(0.0)))
            .when(F.col("promised_lead_days").isNotNull(), F.lit(0.0))
            .alias("_lead_sd"),
        )
    )
    product_lead = products.select(
        "product_id", "product_name", "family", "primary_supplier_id"
    ).join(lead, "primary_supplier_id", "left")
    joined = demand.join(product_lead, "product_id")
    months = F.col("_lead") / F.lit(DAYS_PER_MONTH)
    months_sd = F.col("_lead_sd") / F.lit(DAYS_PER_MONTH)
    demand_part = months * F.col("_sd") * F.col("_sd")
    lead_part = F.col("_d") * F.col("_d") * months_sd * months_sd
    variance = demand_part + lead_part
    safety = F.lit(z) * F.sqrt(variance)
    return joined.select(
        "product_id",
        "warehouse_id",
        "product_name",
        "family",
        F.col("primary_supplier_id").alias("supplier_id"),
        "demand_months",
        round_half_even(F.col("_d"), 2).alias("mean_monthly_demand"),
        round_half_even(F.col("_sd"), 2).alias("demand_stddev"),
        round_half_even(F.col("_lead"), 2).alias("lead_days"),
        round_half_even(F.col("_lead_sd"), 2).alias("lead_days_stddev"),
        F.ceil(safety).cast("long").alias("safety_stock"),
        F.ceil(safety + F.col("_d") * months).cast("long").alias("suggested_reorder_point"),
        "current_reorder_point",
    )


def month_index(key: Column) -> Column:
    """Months since year 0 of a ``yyyymmdd`` key: year x 12 + month - 1."""
    return (key / 10000).cast("long") * 12 + (key / 100).cast("long") % 100 - 1


def month_end_key(index: Column) -> Column:
    """``yyyymmdd`` key of the last day of a month given by ``month_index``."""
    first = F.make_date((index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1))
    return F.date_format(F.last_day(first), "yyyyMMdd").cast("long")


def demand_forecast(snapshots: DataFrame, horizon: int = 12, level_months: int = 12) -> DataFrame:
    """Forecast units sold per product, warehouse and month after the history ends.

    The forecast for a future month is level x seasonal index:

    * level: the series' mean monthly units over the last ``level_months``
      months of the whole history (a full year keeps it free of season);
    * seasonal index: the product's mean units in that calendar month over its
      mean units in all months, pooled across warehouses and years so that a
      peak seen at any site counts; 1 when the month was never observed.

    The ``horizon`` forecast months follow the last month-end in the
    snapshots. A series with no known units in the level window gets a NULL
    forecast. Rows with unknown units sold count in no mean.
    """
    if horizon < 1 or level_months < 1:
        raise ValueError("horizon and level_months must be at least 1")
    units = F.col("units_sold_month").cast("double")
    dated = snapshots.select(
        "product_id", "warehouse_id", month_index(F.col("date_key")).alias("_m"), units.alias("_u")
    )
    last = dated.select(F.max("_m")).scalar()
    recent = F.when(F.col("_m") > F.col("_last") - level_months, F.col("_u"))
    # One pass over the snapshots: per series and calendar month, all units
    # and those inside the level window.
    monthly = (
        dated.withColumn("_last", last)
        .groupBy("product_id", "warehouse_id", (F.col("_m") % 12).alias("_cal"))
        .agg(
            F.sum("_u").alias("_sum"),
            F.count("_u").alias("_n"),
            F.sum(recent).alias("_recent_sum"),
            F.count(recent).alias("_recent_n"),
            F.max("_last").alias("_last"),
        )
    )
    # The product's twelve seasonal indices, as one array per row, from
    # window sums over the product's rows (at most warehouses x 12 of them).
    product = Window.partitionBy("product_id")
    base = safe_div(F.sum("_sum").over(product), F.sum("_n").over(product))
    indices = F.array(
        *[
            safe_div(
                safe_div(
                    F.sum(F.when(F.col("_cal") == c, F.col("_sum"))).over(product),
                    F.sum(F.when(F.col("_cal") == c, F.col("_n"))).over(product),
                ),
                base,
            )
            for c in range(12)
        ]
    )
    # Rows are now clustered by product, so this roll-up needs no shuffle.
    series = (
        monthly.withColumn("_indices", indices)
        .groupBy("product_id", "warehouse_id")
        .agg(
            F.sum("_n").alias("history_months"),
            safe_div(F.sum("_recent_sum"), F.sum("_recent_n")).alias("_level"),
            F.max("_last").alias("_last"),
            F.any_value("_indices").alias("_indices"),
        )
    )
    forecast = series.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("months_ahead")
    ).withColumn("_target", F.col("_last") + F.col("months_ahead"))
    index = F.coalesce(F.get(F.col("_indices"), F.col("_target") % 12), F.lit(1.0))
    return forecast.select(
        "product_id",
        "warehouse_id",
        month_end_key(F.col("_target")).alias("date_key"),
        "months_ahead",
        "history_months",
        round_half_even(F.col("_level"), 2).alias("level"),
        round_half_even(index, 4).alias("seasonal_index"),
        round_half_even(F.col("_level") * index, 1).alias("forecast_units"),
    )


def forecast_backtest(
    snapshots: DataFrame, products: DataFrame, holdout_months: int = 12, level_months: int = 12
) -> DataFrame:
    """Score ``demand_forecast`` on the last ``holdout_months`` of history, per family.

    The forecast is rebuilt from the snapshots before the held-out months and
    compared with every held-out snapshot of the same product, warehouse and
    month (both values known). Per family (NULL family its own row):

    * ``wape``: sum of absolute errors over actual units;
    * ``bias``: forecast units minus actual units, over actual units;
    * ``flat_wape``: the same error for the level alone (no seasonal index),
      so that ``wape`` below ``flat_wape`` means the season adds accuracy.

    Snapshots of products missing from the master list drop out.
    """
    if holdout_months < 1:
        raise ValueError("holdout_months must be at least 1")
    month = month_index(F.col("date_key"))
    last = snapshots.select(F.max(month)).scalar()
    cut = snapshots.withColumn("_cut", last - holdout_months)
    history = cut.where(month <= F.col("_cut")).drop("_cut")
    actual = F.col("units_sold_month").cast("double").alias("_a")
    held_out = cut.where(month > F.col("_cut")).select(
        "product_id", "warehouse_id", "date_key", actual
    )
    forecast = demand_forecast(history, horizon=holdout_months, level_months=level_months)
    compared = (
        held_out.join(forecast, ["product_id", "warehouse_id", "date_key"])
        .where(F.col("_a").isNotNull() & F.col("forecast_units").isNotNull())
        .select(
            "product_id",
            "warehouse_id",
            "_a",
            F.col("forecast_units").alias("_f"),
            F.col("level").alias("_flat"),
        )
    )
    per_product = compared.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_a").alias("_actual"),
        F.sum("_f").alias("_forecast"),
        F.sum(F.abs(F.col("_f") - F.col("_a"))).alias("_err"),
        F.sum(F.abs(F.col("_flat") - F.col("_a"))).alias("_flat_err"),
    )
    per_family = (
        per_product.join(products.select("product_id", "family"), "product_id")
        .groupBy("family")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.sum("_n").alias("compared"),
            F.sum("_actual").alias("_actual"),
            F.sum("_forecast").alias("_forecast"),
            F.sum("_err").alias("_err"),
            F.sum("_flat_err").alias("_flat_err"),
        )
    )
    return per_family.select(
        "family",
        "products",
        "compared",
        round_half_even(F.col("_actual"), 1).alias("actual_units"),
        round_half_even(F.col("_forecast"), 1).alias("forecast_units"),
        round_half_even(safe_div(F.col("_err"), F.col("_actual")), 4).alias("wape"),
        round_half_even(safe_div(F.col("_forecast") - F.col("_actual"), F.col("_actual")), 4).alias(
            "bias"
        ),
        round_half_even(safe_div(F.col("_flat_err"), F.col("_actual")), 4).alias("flat_wape"),
    ).transform(sort_small, "family")
