"""Late-delivery risk of order lines, learned as smoothed late rates.

The delivery reports show that lateness depends mostly on the shipping mode,
then on the promised schedule, the market and the product. The risk of a line
is the late rate of the lines that share its shipping mode, scheduled days,
market and product, estimated level by level: each level's rate is shrunk
toward the rate of the level above it by ``prior_lines`` pseudo-lines, so a
cell seen a few times stays near its parent, and a cell never seen takes its
parent's rate outright.

Learning is one rollup aggregation of the labelled lines, which yields every
level and the overall rate at once; sums are combined map-side, so a hot
cell is never gathered in one task. Scoring joins new lines to the four small
rate tables; Spark decides per table whether to broadcast it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens.functions.measures import LATE, SCHEDULED
from supplylens.functions.rounding import round_half_even

# Line attributes the risk is learned from, coarsest first.
RISK_KEYS = ("shipping_mode", SCHEDULED, "market", "product_card_id")

# Strength of a parent rate in a cell's estimate, in lines.
PRIOR_LINES = 20.0


def late_rate_tables(
    history: DataFrame, keys: Sequence[str] = RISK_KEYS, prior_lines: float = PRIOR_LINES
) -> tuple[Column, list[DataFrame]]:
    """(overall rate, one rate table per level) learned from lines with a known late flag.

    Level ``i`` is keyed by the first ``i`` keys and holds ``_rate{i}``, the
    smoothed late rate. NULL key values form cells of their own.
    """
    labelled = history.where(F.col(LATE).isNotNull()).select(
        *keys, F.col(LATE).cast("double").alias("_y")
    )
    n_keys = len(keys)
    # Lines are summed once to their finest cells. A rollup of these gives every
    # level, with grouping_id telling which trailing keys were rolled up.
    cells = labelled.groupBy(*keys).agg(F.sum("_y").alias("_late"), F.count(F.lit(1)).alias("_n"))
    sums = cells.rollup(*keys).agg(
        F.sum("_late").alias("_late"),
        F.sum("_n").alias("_n"),
        F.grouping_id(*keys).alias("_gid"),
    )

    def level_sums(i: int) -> DataFrame:
        rolled_up = (1 << (n_keys - i)) - 1
        return sums.where(F.col("_gid") == rolled_up).select(*keys[:i], "_late", "_n")

    overall = level_sums(0).select(F.col("_late") / F.col("_n")).scalar()
    w = F.lit(float(prior_lines))
    tables: list[DataFrame] = []
    parent: DataFrame | None = None
    for i in range(1, n_keys + 1):
        level = list(keys[:i])
        cells = level_sums(i)
        if parent is None:
            prior = overall
            joined = cells
        else:
            up = parent.select(
                *[F.col(k).alias(f"_p_{k}") for k in level[:-1]], F.col(f"_rate{i - 1}")
            )
            cond = [cells[k].eqNullSafe(up[f"_p_{k}"]) for k in level[:-1]]
            joined = cells.join(up, cond).drop(*[f"_p_{k}" for k in level[:-1]])
            prior = F.col(f"_rate{i - 1}")
        rate = (F.col("_late") + w * prior) / (F.col("_n") + w)
        table = joined.select(*level, rate.alias(f"_rate{i}"))
        tables.append(table)
        parent = table
    return overall, tables


def score_late_risk(
    history: DataFrame,
    new_lines: DataFrame,
    keys: Sequence[str] = RISK_KEYS,
    prior_lines: float = PRIOR_LINES,
) -> DataFrame:
    """``new_lines`` with ``late_risk``: the finest smoothed rate that matches each line.

    A line matches a level when all of that level's keys match (NULL matching
    NULL); with no match at any level it gets the overall late rate.
    """
    overall, tables = late_rate_tables(history, keys, prior_lines)
    scored = new_lines
    for i, table in enumerate(tables, start=1):
        level = list(keys[:i])
        t = table.select(*[F.col(k).alias(f"_t{i}_{k}") for k in level], f"_rate{i}")
        cond = [scored[k].eqNullSafe(t[f"_t{i}_{k}"]) for k in level]
        scored = scored.join(t, cond, "left").drop(*[f"_t{i}_{k}" for k in level])
    risk = F.coalesce(*[F.col(f"_rate{i}") for i in range(len(tables), 0, -1)], overall)
    return scored.withColumn("late_risk", risk).drop(
        *[f"_rate{i}" for i in range(1, len(tables) + 1)]
    )


def late_delivery_model(lines: DataFrame, holdout_months: int = 3) -> DataFrame:
    """Learn late risk from all but the last ``holdout_months`` and score those months.

    ``lines`` are valid order lines with ``order_date``. Lines ordered before
    the first day of the hold-out (counted back from the month of the latest
    order) teach the rates; every line from that day on is scored as a new
    line, next to its actual late flag. Risk is rounded to 4 decimals, ties
    to even.
    """
    if holdout_months < 1:
        raise ValueError("holdout_months must be at least 1")
    latest = lines.select(F.max("order_date")).scalar()
    start = F.add_months(F.trunc(latest, "month"), -(holdout_months - 1))
    cut = lines.withColumn("_start", start)
    history = cut.where(F.col("order_date") < F.col("_start")).drop("_start")
    new = cut.where(F.col("order_date") >= F.col("_start")).drop("_start")
    scored = score_late_risk(history, new)
    return scored.select(
        "order_item_id",
        "order_id",
        "order_date",
        *RISK_KEYS,
        round_half_even(F.col("late_risk"), 4).alias("late_risk"),
        LATE,
    )
