"""Running totals and running maxima over groups of any size.

A plain window gathers each group in one task, which a hot product of a busy warehouse would
overwhelm. Here rows of a group are first divided into ordered blocks. Each block is summed on its
own, the few block sums are accumulated, and what came before a block is added to the running values
inside it. No task holds more rows than one block or one level of block sums.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylens.session import staged


@dataclass(frozen=True)
class Running:
    """``aggregate`` runs over the values of a column; ``combine`` joins what two stretches gave."""

    column: str
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(column: str) -> Running:
    """Sum of ``column`` up to and including each row."""
    return Running(column, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def greatest(column: str) -> Running:
    """Greatest non-null value of ``column`` up to and including each row."""
    return Running(column, F.max, F.greatest)


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: Sequence[str] = (),
    **values: Running,
) -> DataFrame:
    """Add a running value per name in ``values``, within ``keys`` and along ``order``.

    ``blocks`` are columns that divide a group from coarse to fine and sort as ``order`` does (such as
    a date and a range of ids). With them, ``keys`` and ``blocks`` must not be null, and the rows are
    written to the session's shared folder first, as they are read once per level of blocks. Without
    them each group is one window, for groups of bounded size.
    """
    group = [*keys, *blocks]
    within = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    own = {name: v.aggregate(F.col(v.column)).over(within) for name, v in values.items()}
    if not blocks:
        return rows.withColumns(own)
    rows = staged(rows, "running")
    sums = rows.groupBy(*group).agg(*[v.aggregate(v.column).alias(n) for n, v in values.items()])
    before = _before_each_block(sums, keys, blocks, values).withColumnsRenamed(
        {name: f"_before_{name}" for name in values}
    )
    joined = rows.withColumns(own).join(before, group)
    return joined.withColumns(
        {name: v.combine(F.col(f"_before_{name}"), F.col(name)) for name, v in values.items()}
    ).drop(*[f"_before_{name}" for name in values])


def _before_each_block(
    sums: DataFrame, keys: Sequence[str], blocks: Sequence[str], values: dict[str, Running]
) -> DataFrame:
    """What all earlier blocks of the same group add up to, for every block."""
    *outer, last = blocks
    earlier = Window.partitionBy(*keys, *outer).orderBy(last).rowsBetween(Window.unboundedPreceding, -1)
    found = sums.select(
        *keys, *blocks, *[v.aggregate(F.col(n)).over(earlier).alias(n) for n, v in values.items()]
    )
    if not outer:
        return found
    coarse = sums.groupBy(*keys, *outer).agg(*[v.aggregate(n).alias(n) for n, v in values.items()])
    further = _before_each_block(coarse, keys, outer, values).withColumnsRenamed(
        {name: f"_outer_{name}" for name in values}
    )
    return found.join(further, [*keys, *outer]).select(
        *keys,
        *blocks,
        *[v.combine(F.col(f"_outer_{n}"), F.col(n)).alias(n) for n, v in values.items()],
    )
