"""Quality classifier: a linear support vector machine on n-grams scaled by naive Bayes.

A text is described by which n-grams it holds: every three bytes in a row, case kept, and words that
repeat the one or two words before them. Each n-gram is scaled by the log ratio of its frequencies in
good and in bad texts, which makes telling n-grams large before any weight is learned. Weights then
minimise the hinge loss by dual coordinate descent. A logistic curve, fitted to labelled texts that the
weights weren't learned from, turns the sum into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.llm.sampling import labelled_sample
from supplylens.llm.toxicity import fit_logistic
from supplylens.llm.words import NOT_SPACE, find_words, mixed, text_slices

#: Labelled documents to learn from: three quarters for the weights, the rest for the probability.
MAX_DOCUMENTS = 8_000
#: N-grams are told apart by so many bits of their hash.
BITS = 18
SMOOTHING = 1.0
PENALTY = 1.0
PASSES = 12


@dataclass
class QualityModel:
    weights: np.ndarray  # of each n-gram bucket, naive Bayes ratio included
    bias: float = 0.0
    slope: float = 1.0
    middle: float = 0.0

    def margin(self, grams: np.ndarray) -> float:
        """Sum of the weights of a text's distinct n-grams, relative to the length of its vector."""
        return float(self.weights[grams].sum() / max(1.0, np.sqrt(len(grams)))) + self.bias


def _grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Distinct n-gram buckets of each text."""
    offsets = offsets - offsets[0]
    codes = np.zeros(len(data), np.uint64)
    wide = data.astype(np.uint64)
    codes[:-2] = (wide[:-2] << np.uint64(16)) | (wide[1:-1] << np.uint64(8)) | wide[2:]
    codes = (mixed(codes + np.uint64(3)) >> np.uint64(64 - BITS)).astype(np.int64)
    words = find_words(data, offsets, NOT_SPACE, fold=False)
    hashes = words.span_hash(words.start, words.end)
    for k in range(len(offsets) - 1):
        own = hashes[words.first[k] : words.first[k + 1]]
        again = own[1:] == own[:-1]
        repeats = [0] * bool(again.any()) + [1] * bool((again[1:] & again[:-1]).any())
        yield np.unique(np.r_[codes[offsets[k] : max(offsets[k], offsets[k + 1] - 2)], np.array(repeats, np.int64)])


def _sample_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, data, offsets in text_slices(batch.column(0)):
            grams = [x.astype(np.int32).tobytes() for x in _grams(data, offsets)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams, pa.binary()), batch.column(1).slice(low, high - low).cast(pa.int64())], ["grams", "label"]
            )


def naive_bayes_ratios(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Log ratio of each n-gram's share among good texts to that among bad ones."""
    shares = []
    for label in (1, 0):
        own = [x for x, y in zip(texts, labels, strict=True) if y == label]
        count = SMOOTHING + np.bincount(np.concatenate(own or [np.zeros(0, np.int64)]), minlength=1 << BITS)
        shares.append(np.log(count / (len(own) + 2 * SMOOTHING)))
    return shares[0] - shares[1]


def hinge_weights(texts: list[np.ndarray], labels: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias with the least squared length plus hinge loss, by dual coordinate descent.

    Each step solves for the multiplier of one text exactly, between 0 and the penalty; rarer labels get
    a larger penalty, so that both count alike.
    """
    rng = np.random.default_rng(1)
    weights, bias, alpha = np.zeros(len(scale)), 0.0, np.zeros(len(texts))
    sign = np.where(labels == 1, 1.0, -1.0)
    most = PENALTY * len(labels) / (2 * np.where(labels == 1, max(1, labels.sum()), max(1, (1 - labels).sum())))
    rows = [scale[x] / max(1.0, np.sqrt(len(x))) for x in texts]
    square = np.array([row @ row + 1 for row in rows])
    for _ in range(PASSES):
        for k in rng.permutation(len(texts)):
            gradient = sign[k] * (weights[texts[k]] @ rows[k] + bias) - 1
            new = min(max(alpha[k] - gradient / square[k], 0.0), most[k])
            if new != alpha[k]:
                step = (new - alpha[k]) * sign[k]
                weights[texts[k]] += step * rows[k]
                bias += step
                alpha[k] = new
    return weights, bias


def learn_quality(
    documents: DataFrame, labels: DataFrame, label: str = "quality", max_documents: int = MAX_DOCUMENTS
) -> QualityModel:
    """Learn from at most about ``max_documents`` rows of ``labels`` (``doc_id``, 1 for good and 0 for bad).

    Only the distinct n-grams of these texts go to the driver. Copies of a text count once. If all labels
    are equal or there are none, every text gets the same score.
    """
    sample = labelled_sample(documents, labels, label, max_documents)
    own = F.xxhash64("text")
    found = (
        sample.groupBy(own.alias("text_hash")).agg(F.min_by("text", "label").alias("text"), F.min("label").alias("label"))
        .select("text", "label", (F.pmod("text_hash", F.lit(4)) == 0).cast("int").alias("held"))
    )
    rows = []
    for held in (0, 1):
        part = found.where(F.col("held") == held).select("text", "label")
        rows.append(part.mapInArrow(_sample_grams, "grams binary, label long").collect())
    texts, held = ([np.frombuffer(r.grams, np.int32).astype(np.int64) for r in part] for part in rows)
    marks, held_marks = (np.array([r.label for r in part], np.int64) for part in rows)
    model = QualityModel(np.zeros(1 << BITS))
    if not 0 < marks.sum() < len(marks):
        known = np.r_[marks, held_marks]
        model.bias = 2.0 * known.mean() - 1 if len(known) else 0.0
        return model
    ratios = naive_bayes_ratios(texts, marks)
    weights, model.bias = hinge_weights(texts, marks, ratios)
    model.weights = weights * ratios
    if len(held):
        margins = np.array([model.margin(x) for x in held])
        size = max(float(np.abs(margins).mean()), 1e-9)
        slope, middle = fit_logistic(margins / size, held_marks.astype(float))
        model.slope, model.middle = slope / size, middle * size
    return model


def _score(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, data, offsets in text_slices(batch.column(1)):
            margins = np.array([model.margin(x) for x in _grams(data, offsets)])
            score = 1 / (1 + np.exp(-np.clip(model.slope * (margins - model.middle), -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(low, high - low), pa.array(score)], ["doc_id", "score"]
            )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Per document: ``doc_id``, ``score`` (0 to 1, higher for good texts) and ``predicted`` (1 from 0.5).

    Null and empty texts hold no n-gram, so they all get the score of the bias. Other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = documents.select("doc_id", "text").mapInArrow(
        lambda it: _score(it, model), f"doc_id {kind}, score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
