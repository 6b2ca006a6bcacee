"""Spelling variants: group words that differ by one letter under their most frequent form.

All pairs of words one insertion, deletion or replacement apart are found exactly by pivotal grams. A
word's two-letter grams are put in one order for all words, rarest first. Its prefix are the three
rarest, among which two disjoint ones always exist; dynamic programming picks the rarest such pair as
its pivots. One edit can't hurt both pivots, and of two words so close one has an unhurt pivot that is
also in the prefix of the other.

The edit then lies on one side of the shared gram, so the words agree in everything from the gram to the
other end, and on the edited side in the nearer or the farther half. Words are joined on these
letters, over half of the word, and on lengths that differ by one at most, which is what the position
limits of the gram amount to. Candidates are verified by their edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens.llm.storage import checkpointed, stored

#: Letters of the Latin alphabet with those of its first supplement. Two of them make at most 13,456 grams.
RUN = "[A-Za-z\\u00C0-\\u00FF]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_LETTERS = 6
MIN_COUNT = 5
#: A form is at least so many times as frequent as its variant.
MIN_RATIO = 5
GRAM = 2
PREFIX = 2 * GRAM - 1
PIVOTS = 2


def runs_of_letters(text: Column) -> Column:
    """All maximal runs of letters in a text, with A-Z in lower case; empty for a null text."""
    lower = F.translate(text, CAPITALS, CAPITALS.lower())
    return F.coalesce(F.regexp_extract_all(lower, F.lit(RUN), F.lit(0)), F.array().cast("array<string>"))


def document_runs(documents: DataFrame) -> DataFrame:
    """(``doc_id``, ``word``): every run of letters of the documents, as often as it occurs."""
    return documents.select("doc_id", F.explode(runs_of_letters(F.col("text"))).alias("word"))


def count_words(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(``word``, ``n``) of all long enough and frequent enough words; null words don't count."""
    long = words.where(F.char_length("word") >= min_letters)
    return long.groupBy("word").agg(F.count("word").alias("n")).where(F.col("n") >= min_count)


def pivots(grams: Sequence[tuple[int, int]], many: int = PIVOTS) -> list[int]:
    """Positions of ``many`` disjoint grams with the smallest sum of ranks, from (position, rank) pairs.

    Goes through the grams by position and keeps, for each number of picks, the cheapest choice so far.
    """
    best: list[list[tuple[int, list[int]]]] = [[(0, [])]]  # best[i][k]: of the first i grams, k picked
    grams = sorted(grams)
    for i, (place, rank) in enumerate(grams):
        apart = max((j + 1 for j in range(i) if grams[j][0] + GRAM <= place), default=0)
        row = list(best[i])
        for k, (cost, chosen) in enumerate(best[apart][:many], 1):
            new = (cost + rank, [*chosen, place])
            if k == len(row):
                row.append(new)
            elif new < row[k]:
                row[k] = new
        best.append(row)
    return best[-1][many][1]


def shared_parts(word: str, at: int, length: int) -> Iterator[str]:
    """What a word shares with a pivot's word of ``length`` letters one edit away, if the gram ``at`` is unhurt.

    Either all up to the gram's end and half of the rest, or all from its start and half of what
    precedes it. Halves follow from the length of the pivot's word, so both words name the same parts.
    """
    end = at + GRAM
    rest, before = length - end, at + length - len(word)
    if rest >= 0:
        half = rest // 2
        yield f"<{word[: end + half]}"
        if half:
            yield f"<{word[:end]}|{word[-half:]}"
    if before >= 0:
        half = before // 2
        yield f">{word[at - half :]}"
        if half:
            yield f">{word[:half]}|{word[at:]}"


def _parts(batches: Iterator[pa.RecordBatch], ranks: dict[str, int]) -> Iterator[pa.RecordBatch]:
    """(word, part, length, pivot) for each gram of a prefix.

    Pivots are given once with the word's own length, prefix grams with each length that a close word may
    have.
    """
    for batch in batches:
        rows = []
        for word in batch.column(0).to_pylist():
            order = sorted((ranks[word[k : k + GRAM]], k) for k in range(len(word) - GRAM + 1))[:PREFIX]
            chosen = pivots([(k, rank) for rank, k in order])
            for _, k in order:
                for length in (len(word) - 1, len(word), len(word) + 1):
                    parts = list(shared_parts(word, k, length))
                    rows += [(word, part, length, False) for part in parts]
                    if k in chosen and length == len(word):
                        rows += [(word, part, length, True) for part in parts]
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        kinds = (pa.string(), pa.string(), pa.int32(), pa.bool_())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["word", "part", "length", "pivot"]
        )


def near_words(words: DataFrame) -> DataFrame:
    """(``word``, ``near``): all ordered pairs of different words with an edit distance of one.

    ``words`` holds distinct words of at least four letters of ``RUN``.
    """
    places = F.sequence(F.lit(1), F.char_length("word") - (GRAM - 1))
    grams = words.select(F.explode(F.transform(places, lambda k: F.substring("word", k, GRAM))).alias("gram"))
    counted = grams.groupBy("gram").count().orderBy("count", "gram").collect()  # as many as pairs of letters
    ranks = {row.gram: k for k, row in enumerate(counted)}
    parts = stored(
        words.select("word").mapInArrow(
            lambda it: _parts(it, ranks), "word string, part string, length int, pivot boolean"
        ),
        "word-parts",
    )
    pivot = parts.where("pivot").select("part", "length", "word")
    prefix = parts.where("not pivot").select("part", "length", F.col("word").alias("near"))
    met = pivot.join(prefix, ["part", "length"]).where(
        (F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1)
    )
    both = F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))
    return met.select(F.inline(both)).distinct()


def spelling_variants(counts: DataFrame, min_ratio: int = MIN_RATIO) -> DataFrame:
    """Per word of ``counts`` (``word``, ``n``): ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``n_near`` counts the words one edit away. ``form`` is the most frequent of them (ties: the first in
    code-point order) if it is ``min_ratio`` times as frequent as the word, else null. ``root`` is where
    forms lead in the end; counts grow along the way, so there are no circles. An empty table gives an
    empty result; other columns are ignored.
    """
    counts = checkpointed(counts.select("word", "n"))
    near = near_words(counts).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(
        F.count("near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    variant = -F.col("best.less") >= min_ratio * F.col("n")
    found = checkpointed(
        counts.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(variant, F.col("best.near")).alias("form"),
            F.when(variant, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each step doubles how far a root has been followed
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        roots = checkpointed(
            roots.join(onward, "root", "left").select(
                "word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")
            )
        )
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
