"""Spelling variants against a comparison of all pairs of words. All words are made up."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from supplylens.llm.spelling import count_words, document_runs, near_words, pivots, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def vocabulary(seed: int, size: int = 500) -> list[str]:
    """Words of few letters, many of them close to each other, some with one letter throughout."""
    r = random.Random(seed)
    words = {"a" * n for n in range(4, 9)} | {"ab" * 500, "ab" * 500 + "a"}
    while len(words) < size:
        word = "".join(r.choices("abcé", k=r.randint(4, 9)))
        k = r.randrange(len(word))
        words |= {word, word[:k] + r.choice("abz") + word[k:], word[:k] + r.choice("abz") + word[k + 1 :]}
    return sorted(words)


def test_near_words_match_all_pairs(spark):
    for seed in range(3):
        words = vocabulary(seed)
        found = near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()
        expected = {(a, b) for a, b in itertools.permutations(words, 2) if one_edit(a, b)}
        assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_pivots_are_the_cheapest_disjoint_grams():
    r = random.Random(4)
    for _ in range(500):
        grams = [(place, r.randrange(50)) for place in r.sample(range(12), 3)]
        ranks = dict(grams)
        pairs = [p for p in itertools.combinations(sorted(ranks), 2) if p[1] - p[0] >= 2]
        assert sum(ranks[k] for k in pivots(grams)) == min(ranks[a] + ranks[b] for a, b in pairs)


def test_variants_lead_to_their_root(spark):
    counts = [("aaabbbcc", 900), ("aaabbbc", 100), ("aaabbb", 20), ("aaabbd", 4), ("zzabbbc", 1), ("aaabbbcd", 900),
              ("unlike", 7), ("aaabbbce", 400)]
    found = spelling_variants(spark.createDataFrame(counts, "word string, n long").withColumn("form", F.lit("own")))
    rows = {r.word: tuple(r)[1:] for r in found.collect()}
    assert rows["aaabbd"] == ("aaabbb", "aaabbbcc", 4, 1, 20)
    assert rows["aaabbbc"] == ("aaabbbcc", "aaabbbcc", 100, 4, 900)  # the tie goes to the first word
    assert rows["aaabbbce"] == (None, "aaabbbce", 400, 3, None)
    assert rows["unlike"] == (None, "unlike", 7, 0, None)
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).isEmpty()


def test_words_of_odd_documents(spark):
    texts = [None, "", "Étage étage ETAGES x1étages", "ÉTAGE" * 30_000, "日本 étages_étages"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("word", F.lit("own"))
    counts = count_words(document_runs(table), 5, 1).collect()
    assert {r.word: r.n for r in counts} == {
        "Étage": 1, "étage": 1, "etages": 1, "étages": 3, "ÉTAGE".replace("TAGE", "tage") * 30_000: 1}
