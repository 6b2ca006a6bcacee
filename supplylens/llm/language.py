"""Language identification of code-switched text with a linear-chain conditional random field.

Each line of a document is a chain of words. A word's features are its affixes, the n-grams inside it
and the word itself (the lexicon), all hashed into one table of weights. Learned transition weights
say how likely the language is to change between neighbouring words. Forward-backward gives each
word's probability of each language given its whole line; a document's language is the one that most
of its words speak, and its score is that share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.llm.sampling import hash_share
from supplylens.llm.words import ALPHANUMERIC, Words, find_words, mixed, runs, text_slices

FEATURES = 1 << 17
#: Bounds of the sample that the model is fitted to.
MAX_DOCUMENTS = 2_000
MAX_CHARS = 2_000_000
UNKNOWN = "und"


def word_features(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the words ``which``, one word after another, and how many each has."""
    start, end = words.start[which], words.end[which]
    size = end - start
    found, owner = [words.span_hash(start, end)], [np.arange(len(which))]
    for n in (1, 2, 3):
        long = np.flatnonzero(size >= n)
        for kind, at in ((10 + n, start[long]), (20 + n, end[long] - n)):
            found.append(words.span_hash(at, at + n) + np.uint64(kind))
            owner.append(long)
    for n in (2, 3, 4):
        count = np.maximum(size - n + 1, 0)
        at = runs(start, count)
        found.append(words.span_hash(at, at + n) + np.uint64(30))
        owner.append(np.repeat(np.arange(len(which)), count))
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    features = (mixed(np.concatenate(found)) % np.uint64(FEATURES)).astype(np.int64)
    return features[order], np.bincount(owner, minlength=len(which))


def chains(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and number of words of each line that has words."""
    line = np.searchsorted(np.flatnonzero(words.data == 10), words.start)
    text = words.text_of_word
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return first, np.diff(np.r_[first, len(line)])


def forward_backward(
    emission: np.ndarray, transition: np.ndarray, first: np.ndarray, length: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each word's label probabilities given its chain, and the expected transition counts.

    All chains advance together, longest first. Words are laid out by their place in the chain, so each
    step works on neighbouring rows. Rows are rescaled every few steps, which changes no ratio.
    """
    order = np.argsort(-length, kind="stable")
    size = length[order]
    active = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), side="left")
    begin = np.cumsum(active) - active
    place = runs(np.zeros(len(size), np.int64), size)
    rank = np.repeat(np.arange(len(size)), size)
    word = runs(first[order], size)
    at = begin[place] + rank
    local = np.empty((len(at), emission.shape[1]))
    local[at] = np.exp(emission - emission.max(axis=1, keepdims=True, initial=-np.inf))[word] + 1e-12
    moves = np.exp(transition)
    ahead, back = local.copy(), np.ones_like(local)
    steps = list(zip(begin[:-1].tolist(), begin[1:].tolist(), active[1:].tolist(), strict=True))
    for t, (last, now, k) in enumerate(steps):
        rows = ahead[now : now + k]
        rows *= ahead[last : last + k] @ moves
        if t % 8 == 0:
            rows /= rows.sum(axis=1, keepdims=True)
    for t, (now, after, k) in enumerate(reversed(steps)):
        rows = back[now : now + k]
        np.matmul(local[after : after + k] * back[after : after + k], moves.T, out=rows)
        if t % 8 == 0:
            rows /= rows.sum(axis=1, keepdims=True)
    both = ahead * back
    both /= both.sum(axis=1, keepdims=True)
    out = np.empty_like(both)
    out[word] = both[at]
    later = place > 0
    to = at[later]
    x, y = ahead[begin[place[later] - 1] + rank[later]], local[to] * back[to]
    z = ((x @ moves) * y).sum(axis=1, keepdims=True)
    return out, moves * ((x / z).T @ y)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # feature x language
    transition: np.ndarray

    def emission(self, words: Words) -> np.ndarray:
        """Score of each language for each word; equal words are looked up once."""
        _, which, same = np.unique(
            words.span_hash(words.start, words.end), return_index=True, return_inverse=True
        )
        features, count = word_features(words, which)
        begin = np.cumsum(count) - count
        if not len(which):
            return np.zeros((0, len(self.languages)))
        return np.add.reduceat(self.weights[features], begin, axis=0)[same].astype(float)

    def shares(self, words: Words) -> np.ndarray:
        """Share of each language in each text, by words; rows of zeros for texts without words."""
        marginal, _ = forward_backward(self.emission(words), self.transition, *chains(words))
        total = np.zeros((len(marginal) + 1, len(self.languages)))
        np.cumsum(marginal, axis=0, out=total[1:])
        out = total[words.first[1:]] - total[words.first[:-1]]
        return np.clip(out / np.maximum(np.diff(words.first), 1)[:, None], 0, 1)


def fit(
    texts: list[str], labels: list[str], epochs: int = 6, parts: int = 12, rate: float = 0.3
) -> LanguageModel:
    """Fit by adaptive gradient steps on the likelihood of the documents' languages."""
    languages = sorted(set(labels))
    if len(languages) < 2:
        return LanguageModel(languages or [UNKNOWN], np.zeros((FEATURES, 1), np.float32), np.zeros((1, 1)))
    data = [text.encode() for text in texts]
    offsets = np.cumsum([0, *map(len, data)])
    words = find_words(np.frombuffer(b"".join(data), np.uint8), offsets, ALPHANUMERIC)
    _, which, same = np.unique(
        words.span_hash(words.start, words.end), return_index=True, return_inverse=True
    )
    features, count = word_features(words, which)
    begin = np.cumsum(count) - count
    gold = np.array([languages.index(x) for x in labels])[words.text_of_word]
    first, length = chains(words)
    n = len(languages)
    weights, transition = np.zeros((FEATURES, n)), np.zeros((n, n))
    seen, moved = np.full((FEATURES, n), 1e-2), np.full((n, n), 1.0)
    part = np.random.default_rng(7).permutation(len(first)) % parts
    for _ in range(epochs):
        for k in range(parts):
            own = part == k
            at = runs(first[own], length[own])
            if not len(at):
                continue
            size = length[own]
            begins = np.cumsum(size) - size
            distinct, back = np.unique(same[at], return_inverse=True)
            ids = features[runs(begin[distinct], count[distinct])]
            edges = np.cumsum(count[distinct]) - count[distinct]
            emission = np.add.reduceat(weights[ids], edges, axis=0)[back]
            marginal, pairs = forward_backward(emission, transition, begins, size)
            marginal[np.arange(len(at)), gold[at]] -= 1
            for j in range(n):
                by_word = np.bincount(back, marginal[:, j], len(distinct))
                step = np.bincount(ids, np.repeat(by_word, count[distinct]), FEATURES)
                step = step / len(at) * 100 + 1e-4 * weights[:, j]
                seen[:, j] += step**2
                weights[:, j] -= rate * step / np.sqrt(seen[:, j])
            inside = np.ones(len(at), bool)
            inside[begins] = False
            pairs -= np.bincount(gold[at][inside] * (n + 1), minlength=n * n).reshape(n, n)
            step = pairs / len(at) * 100 + 0.1 * transition
            moved += step**2
            transition -= rate * step / np.sqrt(moved)
    return LanguageModel(languages, weights.astype(np.float32), transition)


def learn_languages(
    labelled: DataFrame, max_documents: int = MAX_DOCUMENTS, max_chars: int = MAX_CHARS
) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of a bounded sample, with equal quotas for each language.

    About ``max_documents`` documents or ``max_chars`` characters are used, whichever is less. Rows
    with a null text or language are left out.
    """
    known = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"), F.sum(F.length("text")).alias("chars"))
    sizes = sizes.orderBy(F.desc("n"), "lang").limit(max_documents).collect()
    quota = 1 / max(1, len(sizes))
    share = F.lit(0.0)
    for row in sizes:
        part = min(1.0, quota * max_documents / row.n, quota * max_chars / max(1, row.chars))
        share = F.when(F.col("lang") == row.lang, part).otherwise(share)
    rows = known.where(hash_share("text") < share).select("text", "lang").collect()
    rows = sorted(set((row.text, row.lang) for row in rows))
    return fit([text for text, _ in rows], [lang for _, lang in rows])


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    names = pa.array(model.languages)
    for batch in batches:
        for low, high, data, offsets in text_slices(batch.column(1)):
            shares = model.shares(find_words(data, offsets, ALPHANUMERIC))
            best = shares.argmax(axis=1)
            places = np.arange(len(shares) + 1, dtype=np.int32) * len(names)
            keys = names.take(pa.array(np.tile(np.arange(len(names)), len(shares))))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(low, high - low),
                    names.take(pa.array(best)),
                    pa.array(shares[np.arange(len(best)), best]),
                    pa.MapArray.from_arrays(pa.array(places), keys, pa.array(shares.ravel())),
                ],
                ["doc_id", "lang_pred", "score", "shares"],
            )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: ``doc_id``, ``lang_pred``, ``score`` and ``shares`` of all languages.

    A null text or one without any letter is ``und`` with score 0. Other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    texts = documents.select("doc_id", F.when(lettered, F.col("text")).alias("text"))
    found = texts.mapInArrow(
        lambda it: _predict(it, model),
        f"doc_id {kind}, lang_pred string, score double, shares map<string,double>",
    )
    known = F.col("score") > 0
    return found.select(
        "doc_id", F.when(known, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"), "score", "shares"
    )
