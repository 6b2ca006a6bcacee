"""Benchmark decontamination: find passages of benchmark items inside documents.

An item is contained window by window: a window is ``WINDOW`` consecutive words of the item, or the
whole item if it has fewer. Whether a document holds a window is a set-containment join on
shingles, done as a prefix-filtered join: a document that holds the window holds all its shingles,
so joining on the single rarest one finds every occurrence. The place of that shingle in the
window fixes where the occurrence would have to begin; it must fit into the document, and its words
are compared one by one.

Both sides are tables, so neither the benchmark nor the documents pass through one process. Two summaries of
the benchmark are sent to every task, and their size is fixed: how often shingles occur, counted in
``COUNT_BITS`` slots, and a bitmap of the shingles to join on, which lets nearly all other shingles of
the documents stay where they are. Both only save work; a shared slot or bit changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplylens.llm.storage import checkpointed, stored, with_ids, without_ids
from supplylens.llm.words import (
    ALPHANUMERIC,
    find_words,
    runs,
    shingle_hashes,
    text_slices,
)

WINDOW = 13
SHINGLE = 4
#: Slots of shingle counts (8 MB) and bits of the bitmap of joined shingles (16 MB), as powers of two.
COUNT_BITS, FILTER_BITS = 20, 27
#: No task joins more than about this share of all shingles that may begin a match.
HOT_PARTS = 1000
HITS = "array<struct<key:long,at:long,before:long,words:binary>>"


def _slot(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64)


def _binary(hashes: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.Array:
    """Word hashes from ``start`` on, ``length`` of them, as bytes; one value for each start."""
    data = np.ascontiguousarray(hashes[runs(start, length)])
    offsets = np.r_[0, np.cumsum(length * 8)].astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    ).cast(pa.binary())


def _item_words(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, word hashes) of each text that has words."""
    for low, _, data, offsets in text_slices(column):
        words = find_words(data, offsets, ALPHANUMERIC)
        hashes = words.span_hash(words.start, words.end)
        for row in np.flatnonzero(np.diff(words.first)):
            yield low + int(row), hashes[words.first[row] : words.first[row + 1]]


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, own in _item_words(batch.column(1)):
            slots = _slot(shingle_hashes(own, min(SHINGLE, len(own))), COUNT_BITS)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(slots, return_counts=True)], ["slot", "n"])


def _windows(
    batches: Iterator[pa.RecordBatch], slots: np.ndarray, counts: np.ndarray, window: int
) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(1 << COUNT_BITS, np.int64)
    seen[slots] = counts
    for batch in batches:
        for row, own in _item_words(batch.column(1)):
            length = min(window, len(own))
            size = min(SHINGLE, length)
            shingles = shingle_hashes(own, size)
            rarity = seen[_slot(shingles, COUNT_BITS)]
            place = np.lib.stride_tricks.sliding_window_view(rarity, length - size + 1).argmin(axis=1)
            start = np.arange(len(place))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.full(len(place), row))),
                    pa.array(np.full(len(place), size)),
                    pa.array(shingles[start + place].view(np.int64)),
                    pa.array(place.astype(np.int64)),
                    _binary(own, start, np.full(len(place), length)),
                ],
                ["item", "size", "key", "place", "words"],
            )


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each different window once: ``size`` of its shingles, the rarest one (``key``) and its ``place``,
    the hashes of its ``words`` and the ``items`` that hold it. Items without an id have an empty one."""
    item = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item")
    texts = benchmark.select(item, "text").where("text is not null")
    counted = texts.mapInArrow(_count_shingles, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    counted = counted.toArrow()
    slots, counts = (np.asarray(counted.column(k), np.int64) for k in range(2))
    found = texts.mapInArrow(
        lambda it: _windows(it, slots, counts, window), "item string, size long, key long, place long, words binary"
    )
    return found.groupBy("size", "key", "place", "words").agg(F.collect_set("item").alias("items"))


def _bitmaps(windows: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By size of shingle: which 64-bit parts of the bitmap have bits, and those bits."""
    slot = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - FILTER_BITS}) & 63 as int))")
    parts = windows.groupBy("size", F.shiftright(slot, 6).alias("part")).agg(F.bit_or(bit).alias("bits")).toArrow()
    size, part, bits = (np.asarray(parts.column(k), np.int64) for k in range(3))
    return {int(x): (part[size == x], bits[size == x].view(np.uint64)) for x in np.unique(size)}


def _scan(
    batches: Iterator[pa.RecordBatch], bitmaps: dict[int, tuple[np.ndarray, np.ndarray]], window: int
) -> Iterator[pa.RecordBatch]:
    """Words of each text, and its shingles that may belong to a window, with the words around them."""
    joined = {size: np.zeros(1 << (FILTER_BITS - 6), np.uint64) for size in bitmaps}
    for size, (part, bits) in bitmaps.items():
        joined[size][part] = bits
    for batch in batches:
        for low, high, data, offsets in text_slices(batch.column(2)):
            words = find_words(data, offsets, ALPHANUMERIC)
            hashes = words.span_hash(words.start, words.end)
            text = words.text_of_word
            found = [np.zeros((4, 0), np.int64)]
            for size, bitmap in joined.items():
                keys = shingle_hashes(hashes, size)
                slot = _slot(keys, FILTER_BITS)
                at = np.flatnonzero((bitmap[slot >> 6] >> (slot & 63).astype(np.uint64)) & np.uint64(1))
                at = at[at + size <= words.first[text[at] + 1]]
                length = window if size == SHINGLE else size
                begin = np.maximum(words.first[text[at]], at - (length - size))
                end = np.minimum(words.first[text[at] + 1], at + length)
                found.append(np.stack([at, keys[at].view(np.int64), begin, end]))
            at, keys, begin, end = (found := np.concatenate(found, axis=1))[:, np.argsort(found[0], kind="stable")]
            hits = pa.StructArray.from_arrays(
                [pa.array(keys), pa.array(at - words.first[text[at]]), pa.array(at - begin), _binary(hashes, begin, end - begin)],
                ["key", "at", "before", "words"],
            )
            first = np.searchsorted(text[at], np.arange(high - low + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(low, high - low),
                    batch.column(1).slice(low, high - low),
                    pa.array(np.diff(words.first), pa.int64()),
                    pa.ListArray.from_arrays(pa.array(first), hits),
                ],
                ["row", "doc_id", "n_words", "hits"],
            )


def _matches(hits: DataFrame, windows: DataFrame) -> DataFrame:
    """(``row``, ``first``, ``last``, ``items``) of each occurrence of a window.

    Shingles that hold more than a thousandth of all hits are dealt over several tasks; there are at most a
    thousand of them, so their list can be sent to every task.
    """
    counts = checkpointed(hits.groupBy("key").agg(F.count("*").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    hot = counts.where(F.col("n") * HOT_PARTS > total)
    hot = F.broadcast(hot.select("key", F.ceil(F.col("n") * HOT_PARTS / F.lit(total or 1)).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    hits = hits.join(hot, "key", "left").withColumn("part", F.pmod(F.xxhash64("row", "at"), parts))
    windows = windows.join(hot, "key", "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    windows = windows.select("key", F.col("part").cast("long"), "place", F.col("words").alias("window"), "items")
    same = "before >= place and substring(words, cast(8 * (before - place) + 1 as int), length(window)) = window"
    return (
        hits.drop("parts")
        .join(windows, ["key", "part"])
        .where(same)
        .selectExpr("row", "at - place as first", "at - place + length(window) div 8 as last", "items")
    )


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``spans`` of words found in the benchmark, ``items``.

    Words are lower-cased in A-Z and made of letters, digits and non-ASCII characters. ``spans`` are
    [first, last) word positions that do not overlap; ``items`` are the ids of items with an
    occurring window, as text. A null or empty text has no words and no hits; null or empty items
    never hit; an empty benchmark gives every document no hits. Rows with a missing or repeated
    ``doc_id`` are judged one by one. Other columns are ignored.
    """
    windows = checkpointed(benchmark_windows(benchmark, window))
    bitmaps = _bitmaps(windows)
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = rows.mapInArrow(
        lambda it: _scan(it, bitmaps, window), f"row long, doc_id {kind}, n_words long, hits {HITS}"
    )
    rows = stored(rows, "benchmark-hits")
    found = _matches(rows.select("row", F.inline("hits")), windows)
    in_order = Window.partitionBy("row").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.coalesce(F.col("first") > reached, F.lit(True)).cast("long")
    spans = (
        found.withColumn("fresh", fresh)
        .withColumn("span", F.sum("fresh").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("row", "span")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.collect_set("items").alias("items"))
        .groupBy("row")
        .agg(
            F.array_sort(F.collect_list(F.struct("first", "last"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.flatten(F.collect_list("items"))))).alias("items"),
        )
    )
    spans = stored(spans, "benchmark-spans")
    rows = rows.select("row", "doc_id", "n_words")
    hit = with_ids(rows, spans, key="row").join(spans, "row")
    clean = without_ids(rows, spans, key="row").select(
        "*",
        F.expr("cast(array() as array<struct<first:long,last:long>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    return hit.unionByName(clean).drop("row")


def contamination(
    documents: DataFrame, benchmark: DataFrame, percent: int = 5, **options: int
) -> DataFrame:
    """Hits per document with counts and a verdict.

    A document is contaminated when at least ``percent`` of its words lie inside a window found.
    ``items_sha256`` digests the sorted item ids, joined by commas (of no items: the empty text).
    """
    hits = benchmark_hits(documents, benchmark, **options)
    n_hit = F.expr("aggregate(spans, 0L, (n, x) -> n + x.last - x.first)")
    return hits.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias("contaminated"),
        "spans",
        "items",
    )
