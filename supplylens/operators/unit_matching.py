"""Match units given with units taken, one by one and in order.

Goods received pay for goods shipped (first in, first out), and surplus stock fills shortages. In
both, the n-th unit on one side belongs to the n-th unit on the other. Rows hold ranges of units, so
the ranges of both sides are laid on one axis and cut at every boundary. Going along the axis, each
boundary starts a new pair of the latest giver and the latest taker. That needs one pass over the
boundaries instead of a range join, and gives at most as many pairs as there are rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.operators.running import greatest, total, with_running

#: A block of the unit axis, in units.
BLOCK_UNITS = 1_000_000


def lined_up(
    rows: DataFrame, keys: Sequence[str], order: Sequence, item: Sequence[str], blocks: Sequence[str] = ()
) -> DataFrame:
    """Place the ``units`` of each row behind those of the rows before it.

    Returns ``keys`` and ``range``, a struct of ``start``, ``stop`` (exclusive) and the columns ``item``.
    Rows without positive ``units`` take no place and are left out.
    """
    placed = with_running(rows.where("units > 0"), keys, order, blocks, stop=total("units"))
    return placed.select(
        *keys, F.struct((F.col("stop") - F.col("units")).alias("start"), "stop", *item).alias("range")
    )


def match_units(
    given: DataFrame, taken: DataFrame, keys: Sequence[str], block_units: int | None = BLOCK_UNITS
) -> DataFrame:
    """Per pair of a giver and a taker that share units: ``keys``, ``given``, ``taken`` and ``qty``.

    Both frames come from ``lined_up``. Units beyond the other side's total are left over. The axis is
    handled in blocks of ``block_units``; None suits groups of bounded size.
    """
    events = given.select(
        *keys, "range.start", F.lit(0).alias("side"), F.col("range").alias("given"),
        F.lit(None).cast(taken.schema["range"].dataType).alias("taken"),
    ).unionByName(
        taken.select(
            *keys, "range.start", F.lit(1).alias("side"),
            F.lit(None).cast(given.schema["range"].dataType).alias("given"), F.col("range").alias("taken"),
        )
    )
    blocks = []
    if block_units:
        blocks = ["block"]
        events = events.withColumn("block", F.floor(F.col("start") / F.lit(block_units)))
    pairs = with_running(
        events, keys, ("start", "side"), blocks, giver=greatest("given"), taker=greatest("taken")
    )
    qty = F.least("giver.stop", "taker.stop") - F.col("start")
    return (
        pairs.where(F.col("giver").isNotNull() & F.col("taker").isNotNull())
        .select(*keys, F.col("giver").alias("given"), F.col("taker").alias("taken"), qty.alias("qty"))
        .where("qty > 0")
    )
