"""Quality classifier: held-out accuracy, and its optimiser against plain subgradient steps. Texts are made up."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from supplylens.llm.quality_classifier import hinge_weights, learn_quality, score_quality


def test_good_and_bad_texts_are_told_apart(spark):
    rng = np.random.default_rng(2)

    def text(good: bool) -> str:
        words = [f"wo{x}" for x in rng.integers(0, 999, rng.integers(5, 120))]
        if not good:
            spoil = rng.integers(3)
            words = [f"{w}$$%" for w in words] if spoil == 0 else [w.upper() for w in words] if spoil == 1 else np.repeat(words, 6)
        return " ".join(words)

    rows = [(k, text(k % 5 > 0), int(k % 5 > 0)) for k in range(2000)]
    odd = [(-1, None, None), (-2, "", 0), (-3, "ab " * 200_000, None), (-4, "\x00é", 1), (-5, "a", None)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, quality int")
    table = table.withColumns({"score": F.lit("own"), "label": F.lit(3), "held": F.lit(0)})
    found = score_quality(table, learn_quality(table, table.where("doc_id % 4 > 0")))
    held = found.where("doc_id >= 0 and doc_id % 4 = 0").collect()
    assert sum(r.predicted == (r.doc_id % 5 > 0) for r in held) >= 0.97 * len(held)
    assert found.count() == len(rows + odd) and found.where("score is null or score not between 0 and 1").isEmpty()
    same = learn_quality(table, table.where("quality = 1"))
    assert score_quality(table, same).select("score").distinct().count() == 1
    assert score_quality(table.limit(0), learn_quality(table.limit(0), table.limit(0))).isEmpty()


def test_weights_minimise_the_hinge_loss():
    rng = np.random.default_rng(3)
    texts = [np.unique(rng.integers(0, 40, 8)) for _ in range(80)]
    labels = np.array([int(x[0] < 3 or rng.random() < 0.2) for x in texts])
    scale = rng.normal(size=40)
    rows = np.zeros((80, 41))
    for row, x in zip(rows, texts, strict=True):
        row[x] = scale[x] / np.sqrt(len(x))
        row[40] = 1
    cost = 80 / (2 * np.where(labels == 1, labels.sum(), 80 - labels.sum()))
    sign = 2.0 * labels - 1

    def loss(w: np.ndarray) -> float:
        return w @ w / 2 + (cost * np.maximum(0, 1 - sign * (rows @ w))).sum()

    w = np.zeros(41)
    best = loss(w)
    for step in range(1, 20_000):
        w = w - (w - ((cost * sign * (sign * (rows @ w) < 1)) @ rows)) / (step + 10)
        best = min(best, loss(w))
    weights, bias = hinge_weights(texts, labels, scale)
    assert loss(np.r_[weights, bias]) <= 1.02 * best
