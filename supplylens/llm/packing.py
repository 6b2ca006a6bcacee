"""Best-fit packing: fill training sequences of fixed length with whole documents.

Documents are turned into token ids, closed with an end token, and only cut if they are longer than a
sequence. Pieces are then placed by the sum-of-squares rule: each goes where the sum of the squared
numbers of open sequences per remaining gap becomes smallest. That keeps gaps of many different
sizes open, so that later pieces find one that they fill exactly. Longer pieces go first, and a new
sequence is opened only if no open one has room.

Placing needs lengths only, so just one small row for each piece is shuffled. Pieces are dealt at
random into groups of about ``GROUP_PIECES``, packed independently; a group leaves only its last
few sequences unfilled, which for that size is a small fraction of a percent.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.llm.storage import checkpointed
from supplylens.llm.words import NOT_SPACE, find_words, runs, text_slices

CAPACITY = 2048
END = 0
GROUP_PIECES = 200_000
#: Different words whose ids each worker keeps, about 100 bytes each.
KNOWN_WORDS = 1_000_000


class WordEncoder:
    """Token ids of texts for a tokenizer that never joins text across white space.

    Each different word is encoded once and looked up from then on. A comma or full stop after an
    ASCII letter counts as a word of its own, as the tokenizer splits there too.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that end a run of letters
        self.closes[[k for word, k in vocabulary.items() if word.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.start = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        letters = np.fromiter(map(str.isalpha, words), bool, len(words))
        order = np.r_[np.flatnonzero(letters), np.flatnonzero(~letters)]
        keys = keys[order]
        plain = [words[k] for k in order[: letters.sum()]]
        new, count = self._encode_plain(plain)
        rest = [words[k] for k in order[letters.sum() :]]
        ids = [x.ids for x in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
        new = np.concatenate([new, *(np.array(own, np.uint32) for own in ids)])
        count = np.r_[count, np.fromiter(map(len, ids), np.int64, len(ids))]
        start = np.cumsum(count) - count + len(self.ids)
        order = np.argsort(keys)
        keys, start, count = keys[order], start[order], count[order]
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.start = np.insert(self.start, at, start)
        self.count = np.insert(self.count, at, count)
        self.ids = np.concatenate([self.ids, new])

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for words made of letters only, encoded as one text.

        Each such word is one run of letters, so its last id is the only one that closes a run.
        """
        if not words:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        text = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0]
        ids = np.array(text.ids, np.uint32)
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) == len(words):
            return ids, np.diff(np.r_[0, ends])
        if len(words) == 1:
            return ids, np.array([len(ids)])
        half = len(words) // 2  # a letter that lower-casing turns into several characters
        left, right = self._encode_plain(words[:half]), self._encode_plain(words[half:])
        return np.concatenate([left[0], right[0]]), np.concatenate([left[1], right[1]])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and how many each text has."""
        words = find_words(data, offsets, NOT_SPACE, fold=False)
        last = data[words.end - 1]
        before = data[np.maximum(words.end - 2, 0)] | 0x20
        cut = (words.end - words.start > 1) & ((last == 0x2C) | (last == 0x2E))
        cut &= (before >= 0x61) & (before <= 0x7A)
        place = np.arange(len(cut)) + np.cumsum(cut) - cut
        total = len(cut) + int(cut.sum())
        start, end = np.zeros(total, np.int64), np.zeros(total, np.int64)
        start[place], end[place] = words.start, words.end - cut
        start[place[cut] + 1], end[place[cut] + 1] = words.end[cut] - 1, words.end[cut]
        first = np.r_[0, np.cumsum(cut)][words.first] + words.first
        keys, which, same = np.unique(
            words.span_hash(start, end), return_index=True, return_inverse=True
        )
        if len(self.keys) > KNOWN_WORDS:
            self.forget()
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        new = np.flatnonzero(~known)
        if len(new):
            text = data.tobytes()
            spans = zip(start[which[new]].tolist(), end[which[new]].tolist(), strict=True)
            self._learn(keys[new], [text[a:b].decode() for a, b in spans])
            at = np.searchsorted(self.keys, keys)
        at = at[same]
        count = self.count[at]
        total = np.r_[0, np.cumsum(count)]
        return self.ids[runs(self.start[at], count)], np.diff(total[first])


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This process's encoder for a tokenizer file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def _pieces(batches: Iterator[pa.RecordBatch], path: str, capacity: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(path).encode
    for batch in batches:
        for low, high, data, offsets in text_slices(batch.column(1)):
            ids, count = encode(data, offsets)
            texts = np.arange(len(count))
            closed = np.full(len(ids) + len(count), END, "<u4")
            closed[np.arange(len(ids)) + np.repeat(texts, count)] = ids
            count = count + 1
            pieces = -(-count // capacity)
            text = np.repeat(texts, pieces)
            piece = runs(np.zeros(len(pieces), np.int64), pieces)
            start = piece * capacity
            length = np.minimum(count[text] - start, capacity)
            begin = (np.cumsum(count) - count)[text] + start
            view = memoryview(closed).cast("B")
            crc = [zlib.crc32(view[4 * a : 4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(low, high - low).take(pa.array(text)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(start),
                    pa.array(length),
                    pa.array(crc, pa.int64()),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Per piece of a document: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    ``tokenizer`` is the path of a tokenizer file that every worker can read. Every document ends
    with the id ``END``, so a null or empty text is one piece of length 1.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        lambda it: _pieces(it, tokenizer, capacity),
        f"doc_id {kind}, piece int, start long, length long, ids_crc32 long",
    )


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each length, placed in the given order.

    Putting a piece of length s into a gap g changes the sum of squares by
    2 (N[g - s] - N[g]) + 2, where N counts the open sequences by gap; a piece that fills its gap adds
    no new square. A sequence is opened only if no gap is large enough. The smallest gap wins ties.
    """
    number = np.zeros(capacity + 1, np.int64)
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    closed, used = 1 << 60, 0
    for k, s in enumerate(lengths.tolist()):
        change = np.where(number[s:] > 0, 2 * (number[: capacity + 1 - s] - number[s:]) + 2, closed)
        change[0] -= number[s] > 0
        best = int(change.argmin())
        if change[best] < closed >> 1:
            gap = best + s
            own = by_gap[gap].pop()
            number[gap] -= 1
        else:
            own, gap, used = used, capacity, used + 1
        bins[k], offsets[k] = own, capacity - gap
        if gap > s:
            by_gap[gap - s].append(own)
            number[gap - s] += 1
    return bins, offsets


def _packed(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    order = np.argsort(-pieces["length"].to_numpy(), kind="stable")
    pieces = pieces.iloc[order]
    bins, offsets = sum_of_squares(pieces["length"].to_numpy(), capacity)
    group = pieces.pop("group").astype("int64")
    return pieces.assign(sequence_id=group * (1 << 32) + bins, offset=offsets)


def pack_documents(
    documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Every piece with its ``sequence_id`` and ``offset`` there; see :func:`token_pieces`."""
    pieces = checkpointed(token_pieces(documents, tokenizer, capacity))
    groups = max(1, round(pieces.count() / group_pieces))
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("group").applyInPandas(
        lambda own: _packed(own, capacity), f"{fields}, sequence_id long, offset long"
    )
