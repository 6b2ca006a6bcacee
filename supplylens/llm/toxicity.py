"""Toxicity: find every passage of a document whose words lean significantly to toxic text.

A word's score is its log-odds between toxic and other labelled documents, with a Dirichlet prior in
proportion to its overall frequency. Words too rare to be learned on their own take the score of
their first bytes, which catches inflected and compounded forms. The log-odds are shrunk by how far
chance alone would carry them, so a few labels give a short, cautious lexicon and many a long one. Words
that toxic texts hardly prefer are left out, however sure that is; all others share one negative
score, low enough for clean text to lose score as it goes on.

A document is then scanned once for its maximal-scoring segments (the linear-time algorithm of
Ruzzo and Tompa). By extreme-value statistics, a segment of score S is expected about
``n exp(-lambda S)`` times by chance in ``n`` words, so ``lambda S - ln n`` compares passages of
long and short documents; a logistic curve fitted to labelled documents that the lexicon was not
learned from turns it into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens.llm.sampling import labelled_sample
from supplylens.llm.storage import checkpointed
from supplylens.llm.words import ALPHANUMERIC, Words, find_words, shingle_hashes, text_slices

#: Lengths of the stems, in bytes, that score words the lexicon doesn't hold; longest first.
STEMS = (6, 5, 4)
STEM_SALT = np.uint64(0x5851F42D4C957F2D)
#: Labelled documents to learn from: half for the lexicon, half for the calibration.
MAX_DOCUMENTS = 12_000
PRIOR_DOCUMENTS = 50.0
#: Standard deviations that chance may explain.
CHANCE = 3.0
#: Words of the lexicon are at least so many times as frequent in toxic texts.
MIN_TIMES = 3.0
#: Evidence that settles the matter, in natural logarithms of the odds.
CERTAIN = 30.0
PASSAGES = "array<struct<first:long,last:long,score:double>>"


@dataclass
class ToxicLexicon:
    keys: np.ndarray  # sorted hashes of words and, salted, of stems
    scores: np.ndarray
    other: float = -0.02  # score of every other word
    scale: float = 1.0  # lambda of the extreme-value distribution
    slope: float = 1.0
    middle: float = 0.0
    without: float = 0.01  # probability for documents without any positive word

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Score of each hash, 0 where it isn't in the lexicon."""
        if not len(self.keys):
            return np.zeros(len(hashes))
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, self.scores[at], 0.0)

    def positive(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the words that lean to toxic text."""
        score = self.lookup(words.span_hash(words.start, words.end))
        for stem in STEMS:
            long = np.flatnonzero((score == 0) & (words.end - words.start > stem))
            score[long] = self.lookup(stem_hashes(words, long, stem))
        at = np.flatnonzero(score > 0)
        return at, score[at]


def stem_hashes(words: Words, which: np.ndarray, stem: int) -> np.ndarray:
    start = words.start[which]
    return words.span_hash(start, start + stem) ^ STEM_SALT


def maximal_segments(
    places: np.ndarray, scores: np.ndarray, other: float
) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (first word, last word + 1, score).

    ``places`` are the words with positive ``scores``; each word between them scores ``other``,
    which is negative. Every segment starts and ends with a positive word, and none can be
    lengthened, joined or split to a higher score.
    """
    segments: list[tuple[int, int, float, float]] = []  # first, last, sum before, sum up to its end
    total, after = 0.0, 0
    for place, score in zip(places.tolist(), scores.tolist(), strict=True):
        total += other * (place - after)
        new = (place, place + 1, total, total + score)
        total, after = total + score, place + 1
        while True:
            k = len(segments) - 1
            while k >= 0 and segments[k][2] >= new[2]:
                k -= 1
            if k < 0 or segments[k][3] >= new[3]:
                segments.append(new)
                break
            new = (segments[k][0], new[1], segments[k][2], new[3])
            del segments[k:]
    return [(first, last, high - low) for first, last, low, high in segments]


def _evidence(segments: list[tuple[int, int, float]], n_words: int, scale: float) -> float:
    """Sum of what significant segments exceed chance by; of the best one if none is significant."""
    over = [scale * score - math.log(n_words) for _, _, score in segments]
    return sum(x for x in over if x > 0) or max(over)


def _token_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(token, label, family) once for each token of a document, and once for token 0.

    The family is the smallest hash of three words in a row, which near copies mostly share.
    """
    for batch in batches:
        label = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
        for low, high, data, offsets in text_slices(batch.column(0)):
            words = find_words(data, offsets, ALPHANUMERIC)
            hashes = words.span_hash(words.start, words.end)
            stems = np.zeros((len(STEMS), len(hashes)), np.uint64)
            for k, stem in enumerate(STEMS):
                long = np.flatnonzero(words.end - words.start > stem)
                stems[k, long] = stem_hashes(words, long, stem)
            for row in range(high - low):
                own = slice(words.first[row], words.first[row + 1])
                tokens = np.unique(hashes[own])
                if not len(tokens):
                    continue
                family = shingle_hashes(hashes[own], min(3, len(hashes[own]))).min()
                tokens = np.r_[np.uint64(0), tokens, np.setdiff1d(stems[:, own], [np.uint64(0)])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(tokens.view(np.int64)),
                        pa.array(np.full(len(tokens), label[low + row])),
                        pa.array(np.full(len(tokens), family).view(np.int64)),
                    ],
                    ["token", "label", "family"],
                )


def _sample_rows(
    batches: Iterator[pa.RecordBatch], lexicon: ToxicLexicon
) -> Iterator[pa.RecordBatch]:
    """(label, words, positive words, places, scores) of each labelled document."""
    for batch in batches:
        for low, high, data, offsets in text_slices(batch.column(0)):
            words = find_words(data, offsets, ALPHANUMERIC)
            at, score = lexicon.positive(words)
            cut = np.searchsorted(at, words.first)
            places = [at[a:b] - f for a, b, f in zip(cut[:-1], cut[1:], words.first, strict=False)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(1).slice(low, high - low).cast(pa.int64()),
                    pa.array(np.diff(words.first)),
                    pa.array(places, pa.list_(pa.int64())),
                    pa.array([score[a:b] for a, b in zip(cut[:-1], cut[1:], strict=True)], pa.list_(pa.float64())),
                ],
                ["label", "n_words", "places", "scores"],
            )


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and middle of a logistic curve, by Newton steps with a weak pull to slope 1.

    Evidence beyond ``CERTAIN`` counts as that much, so that a few wrong labels can't bend the curve.
    """
    x = np.clip(x, -CERTAIN, CERTAIN)

    def loss(at: np.ndarray) -> float:
        z = at[0] * x + at[1]
        return float((np.logaddexp(0, z) - y * z).sum() + (at[0] - 1) ** 2 / 2 + 0.005 * at[1] ** 2)

    at = np.array([0.1, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-(at[0] * x + at[1])))
        w = p * (1 - p)
        gradient = np.array([((p - y) * x).sum() + (at[0] - 1), (p - y).sum() + 0.01 * at[1]])
        hessian = np.array([[(w * x * x).sum() + 1, (w * x).sum()], [(w * x).sum(), w.sum() + 0.01]])
        step = np.linalg.solve(hessian, gradient)
        while loss(at - step) > loss(at) and np.abs(step).max() > 1e-6:
            step = step / 2
        at = at - step
        if np.abs(step).max() <= 1e-6:
            break
    slope = max(float(at[0]), 1e-3)
    return slope, float(-at[1] / slope)


def learn_toxicity(
    documents: DataFrame, labels: DataFrame, label: str = "toxic", max_documents: int = MAX_DOCUMENTS
) -> ToxicLexicon:
    """Learn from at most about ``max_documents`` rows of ``labels`` (``doc_id``, 0 or 1).

    Without any toxic label nothing is toxic. Copies of one text count about once.
    """
    sample = labelled_sample(documents, labels, label, max_documents)
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    tokens = sample.where(half == 0).select("text", "label")
    counts = checkpointed(
        tokens.mapInArrow(_token_rows, "token long, label long, family long")
        .distinct()
        .groupBy("token")
        .agg(F.sum("label").alias("toxic"), F.count("label").alias("all"))
    )
    whole = counts.where("token = 0").first()
    families, total = (whole.toxic, whole["all"]) if whole else (0, 0)
    others = max(1, total - families)
    prior = F.lit(PRIOR_DOCUMENTS) * F.col("all") / F.lit(max(1, total))
    toxic, other = F.col("toxic"), F.col("all") - F.col("toxic")
    odds = F.log((toxic + prior) / (families + PRIOR_DOCUMENTS)) - F.log((other + prior) / (others + PRIOR_DOCUMENTS))
    rate = min(max(families, 1) / max(total, 2), 0.99)

    def surprise(count: Column, expected: Column) -> Column:
        return F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)

    # Twice this sum is the squared number of standard deviations, also for small counts.
    deviance = 2 * (surprise(toxic, F.col("all") * rate) + surprise(other, F.col("all") * (1 - rate)))
    rows = (
        counts.where("token <> 0 and toxic >= 3")
        .select("token", odds.alias("odds"), (1 - CHANCE**2 / deviance).alias("kept"))
        .where((F.col("odds") >= math.log(MIN_TIMES)) & (F.col("kept") > 0))
        .select("token", (F.col("odds") * F.col("kept")).alias("score"))
        .collect()
    )
    keys = np.array([row.token for row in rows], np.int64).view(np.uint64)
    order = np.argsort(keys)
    lexicon = ToxicLexicon(keys[order], np.array([row.score for row in rows], float)[order])
    held = sample.where(half == 1).select("text", "label")
    rows = held.mapInArrow(
        lambda it: _sample_rows(it, lexicon),
        "label long, n_words long, places array<long>, scores array<double>",
    ).collect()
    calibrate(lexicon, [(r.label, r.n_words, np.array(r.places), np.array(r.scores)) for r in rows])
    return lexicon


def calibrate(lexicon: ToxicLexicon, rows: list[tuple[int, int, np.ndarray, np.ndarray]]) -> None:
    """Set what turns segments into a probability, from documents with known labels."""
    n = {k: sum(r[1] for r in rows if r[0] == k) + 1 for k in (0, 1)}
    hits = {k: sum(len(r[2]) for r in rows if r[0] == k) + 0.5 for k in (0, 1)}
    share = {k: min(0.5, hits[k] / n[k]) for k in (0, 1)}
    background = np.concatenate([r[3] for r in rows if r[0] == 0] or [np.zeros(0)])
    background = background if len(background) else np.array([3.0])
    gain = share[0] * background.mean() / (1 - share[0])
    lexicon.other = min(math.log((1 - share[1]) / (1 - share[0])), -2 * gain)

    def excess(scale: float) -> float:
        up = share[0] * np.exp(np.minimum(scale * background, 500)).mean()
        return up + (1 - share[0]) * math.exp(scale * lexicon.other) - 1

    # The expected score is negative, so the sum falls below 1 before it grows beyond all bounds.
    low, high = 0.0, 1.0
    while excess(high) < 0:
        low, high = high, 2 * high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    lexicon.scale = high
    bare = [r[0] for r in rows if not len(r[2])]
    lexicon.without = min(0.4, (sum(bare) + 0.5) / (len(bare) + 10))
    found = [r for r in rows if len(r[2])]
    if found:
        x = [_evidence(maximal_segments(r[2], r[3], lexicon.other), r[1], lexicon.scale) for r in found]
        lexicon.slope, lexicon.middle = fit_logistic(np.array(x), np.array([r[0] for r in found], float))


def _score(batches: Iterator[pa.RecordBatch], lexicon: ToxicLexicon) -> Iterator[pa.RecordBatch]:
    passage = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())]))
    for batch in batches:
        for low, high, data, offsets in text_slices(batch.column(1)):
            words = find_words(data, offsets, ALPHANUMERIC)
            at, scores = lexicon.positive(words)
            cut = np.searchsorted(at, words.first)
            out = np.full(high - low, lexicon.without)
            passages = [[] for _ in range(low, high)]
            for row in np.flatnonzero(np.diff(cut)):
                own = slice(cut[row], cut[row + 1])
                n_words = int(words.first[row + 1] - words.first[row])
                segments = maximal_segments(at[own] - words.first[row], scores[own], lexicon.other)
                x = lexicon.slope * (_evidence(segments, n_words, lexicon.scale) - lexicon.middle)
                out[row] = 1 / (1 + math.exp(-min(max(x, -30.0), 30.0)))
                passages[row] = [
                    {"first": a, "last": b, "score": s}
                    for a, b, s in segments
                    if lexicon.scale * s > math.log(n_words)
                ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(low, high - low), pa.array(out), pa.array(passages, passage)],
                ["doc_id", "score", "passages"],
            )


def score_toxicity(documents: DataFrame, lexicon: ToxicLexicon) -> DataFrame:
    """Per document: ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 from 0.5) and ``passages``.

    ``passages`` are the significant segments as [first, last) word positions. Null and empty
    texts have none and get the score of texts without any toxic word. Other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = documents.select("doc_id", "text").mapInArrow(
        lambda it: _score(it, lexicon), f"doc_id {kind}, score double, passages {PASSAGES}"
    )
    return scored.select(
        "doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages"
    )
