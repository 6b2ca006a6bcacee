"""Quality rules: text statistics, fixed base rules and a learned decision list.

All statistics come from Spark's own expressions over the words and lines of whole texts. The decision
list is learned by sequential covering: conditions ``statistic <= t`` or ``> t`` are added to a rule while
they make it purer on one half of the labelled documents, the last ones are dropped again while that
helps on the other half, and documents that a rule covers are set aside before the next rule. Learning
needs only the number of documents per combination of statistic ranges, so one aggregation over all
labelled documents feeds it. The result is an ordered conditional expression that people can read.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[ \t-\r]+"
WINDOW = 5
#: Statistics that rules may use, as SQL over the columns of ``text_statistics``.
RATIOS = {
    "mean_word_chars": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "marks_per_word": "n_marks / n_words",
    "upper_share": "n_upper / word_chars",
    "repeated_share": "n_repeat_words / n_words",
    "dup_lines": "double(n_dup_lines)",
}
#: Thresholds lie half-way between neighbouring ones of these quantiles.
SHARES = (0.02, 0.1, 0.5, 0.85, 0.95, 0.99)


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that quality rules use, all long.

    Words are split at ASCII white space. ``n_repeat_words`` counts words inside any run of five words
    that the text has twice or more; ``n_dup_lines`` counts lines with a word that equal an earlier line.
    A null or empty text has zeros. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    words = documents.select(
        "doc_id",
        F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"[^!?]+", "")).cast("long").alias("n_marks"),
        F.length(F.regexp_replace(text, r"[^A-Z]+", "")).cast("long").alias("n_upper"),
    )
    counted = words.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.aggregate("words", F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
        "n_symbols",
        "n_marks",
        "n_upper",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("codes"),
    )
    run = F.transform(
        F.sequence(F.lit(0), F.size("codes") - WINDOW),
        lambda i: F.xxhash64(*(F.get("codes", i + k) for k in range(WINDOW))),
    )
    runs = counted.withColumn("runs", F.when(F.size("codes") >= WINDOW, run)).drop("codes")
    placed = F.sort_array(F.transform("runs", lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    runs = runs.withColumn("placed", F.when(repeats, placed)).drop("runs")
    twice = F.filter(
        "placed",
        lambda r, k: (r.x == F.get("placed", k - 1).x) | (r.x == F.get("placed", k + 1).x),
    )
    twice = runs.withColumn("twice", F.sort_array(F.transform(twice, lambda r: r.i))).drop("placed")
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last"))
    covered = F.aggregate(
        "twice",
        start,
        lambda s, i: F.struct((s.n + F.least(F.lit(WINDOW), i - s.last)).alias("n"), i.alias("last")),
        lambda s: s.n,
    )
    return twice.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("twice")


def base_failed() -> Column:
    """Too short, or more than a fifth of the words repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """``ratio > threshold``, or ``<=`` unless ``above``."""

    ratio: str
    threshold: float
    above: bool

    def column(self) -> Column:
        value = F.expr(RATIOS[self.ratio])
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def learn_rules(
    statistics: DataFrame, labels: DataFrame, min_precision: float = 0.8, max_rules: int = 8
) -> list[Rule]:
    """Rules that find low quality (label 0) among documents that pass the base rules.

    ``labels`` has ``doc_id`` and ``quality``. Without
    labelled documents of low quality there are no rules.
    """
    known = labels.where("quality is not null").select("doc_id", "quality")
    known = statistics.where(~base_failed()).join(known, "doc_id")
    known = known.select("doc_id", "quality", *(F.expr(x).alias(name) for name, x in RATIOS.items()))
    cuts = known.agg(*(F.percentile_approx(name, list(SHARES), 1000).alias(name) for name in RATIOS)).first()
    steps = {name: sorted(set(cuts[name] or [])) for name in RATIOS}
    cuts = {name: [(a + b) / 2 for a, b in zip(own, own[1:], strict=False)] for name, own in steps.items()}
    ranges = [
        sum((F.col(name) > cut).cast("int") for cut in cuts[name]) if cuts[name] else F.lit(0)
        for name in RATIOS
    ]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("part")
    cells = known.groupBy(part, "quality", F.array(*ranges).alias("cell")).count().collect()
    grow, prune = Counter(), Counter()
    for row in cells:
        (grow if row.part else prune)[tuple(row.cell), int(row.quality == 0)] += row["count"]
    return cover(grow, prune, cuts, min_precision, max_rules)


def cover(
    grow: Counter, prune: Counter, cuts: dict[str, list[float]], min_precision: float, max_rules: int
) -> list[Rule]:
    """Sequential covering over counts by (cell, is low quality)."""
    names = list(RATIOS)
    tests = [
        (Condition(name, cut, above), names.index(name), k)
        for name in names
        for k, cut in enumerate(cuts[name])
        for above in (False, True)
    ]

    def holds(test: tuple[Condition, int, int], cell: tuple[int, ...]) -> bool:
        return (cell[test[1]] > test[2]) == test[0].above

    def count(cells: Counter, rule: list) -> tuple[int, int]:
        inside = [(low, n) for (cell, low), n in cells.items() if all(holds(t, cell) for t in rule)]
        return sum(n for low, n in inside if low), sum(n for low, n in inside if not low)

    def worth(low: int, good: int) -> float:
        return (low - good) / max(1, low + good)

    rules: list[Rule] = []
    while len(rules) < max_rules:
        rule: list = []
        low, good = count(grow, rule)
        while good and low:
            def gain(test, rule=rule, low=low, good=good) -> float:
                p, n = count(grow, [*rule, test])
                return p * (math.log2(p / (p + n)) - math.log2(low / (low + good))) if p else 0.0

            best = max(tests, key=gain, default=None)
            if best is None or gain(best) <= 1e-9:
                break
            rule.append(best)
            low, good = count(grow, rule)
        while len(rule) > 1 and worth(*count(prune, rule[:-1])) >= worth(*count(prune, rule)):
            rule.pop()
        low, good = (a + b for a, b in zip(count(grow, rule), count(prune, rule), strict=True))
        if not rule or low < 3 or low + 1 < min_precision * (low + good + 2):
            break
        rules.append(tuple(test[0] for test in rule))
        for cells in (grow, prune):
            for key in [key for key in cells if all(holds(test, key[0]) for test in rule)]:
                del cells[key]
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True to keep a document: the base rules first, then the first learned rule that applies."""
    keep = F.when(base_failed(), False)
    for rule in rules:
        every = F.lit(True)
        for condition in rule:
            every = every & condition.column()
        keep = keep.when(every, False)
    return keep.otherwise(True)
