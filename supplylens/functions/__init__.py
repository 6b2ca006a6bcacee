"""Column-level helpers shared by every report."""

from supplylens.functions.rounding import (
    mean_pct,
    pct,
    round_half_even,
    round_half_up,
    safe_div,
)

from supplylens.functions.ordering import sort_small

__all__ = ["mean_pct", "pct", "round_half_even", "round_half_up", "safe_div", "sort_small"]
