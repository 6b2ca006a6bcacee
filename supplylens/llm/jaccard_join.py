"""N-gram Jaccard join: find all documents whose shingle sets are similar, exactly.

Candidates come from a prefix filter. All shingles are put in one order, rare ones first. Of two similar
sets, neither lacks more than a fixed share of its shingles in the other, so each set is indexed by just as many
of its first shingles as it may lack, and one more: two similar sets always have one of these in common.
The order rests on how often shingles occur, counted in ``COUNT_BITS`` slots. Shingles that share a slot
share its count, which costs a few more candidates but never loses any. Passages that many texts
repeat come last in the order, so they hardly ever bring unrelated texts together.

Sets that share a signature are not compared pair by pair. First each is compared with one hub of its
group, which joins most near copies at the price of one comparison each. Components that are still
apart then meet: first each with the closest set outside, then, as long as any pair is left
out, with more of them. A parity bitmap of each set rules out most false
candidates; the rest are verified on the shingles of the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.llm.components import connected_components
from supplylens.llm.storage import checkpointed, stored, with_ids
from supplylens.llm.words import NOT_SPACE, find_words, mixed, shingle_hashes, text_slices

SHINGLE = 4
PERCENT = 85
#: Candidate pairs of a signature group that a task holds before it drops all but the closest.
PAIRS_HELD = 1_000_000
#: How many times more pairs of a component are compared in each further round.
MORE_PAIRS = 16
#: Slots in which shingles are counted (1 MB), as a power of two.
COUNT_BITS = 18


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; of all its words if it has fewer than ``size``."""
    words = find_words(data, offsets, NOT_SPACE)
    hashes = words.span_hash(words.start, words.end)
    shingles = shingle_hashes(hashes, size)
    out = []
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if high - low >= size:
            out.append(np.unique(shingles[low : high - size + 1]))
        else:
            out.append(shingle_hashes(hashes[low:high], high - low) if high > low else hashes[:0])
    return out


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _count_shingles(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    """(slot, n) once per task."""
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column(0)):
            words = find_words(data, offsets, NOT_SPACE)
            found = shingle_hashes(words.span_hash(words.start, words.end), shingle)
            counts += np.bincount(_slot(found), minlength=len(counts))
    slots = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], ["slot", "n"])


def shingle_counts(texts: DataFrame, shingle: int) -> np.ndarray:
    """How often the shingles of each slot occur in all texts."""
    found = texts.select("text").mapInArrow(lambda it: _count_shingles(it, shingle), "slot long, n long")
    found = found.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNT_BITS, np.uint32)
    counts[np.asarray(found.column(0), np.int64)] = np.minimum(np.asarray(found.column(1), np.int64), (1 << 32) - 1)
    return counts


def signatures(shingles: np.ndarray, percent: int, counts: np.ndarray | None = None) -> np.ndarray:
    """Signatures of a sorted set; two similar sets share at least one.

    These are its rarest shingles by ``counts``, the smallest ones without.
    """
    lacking = len(shingles) * (100 - percent) // 100
    if counts is not None:
        shingles = shingles[np.argsort(counts[_slot(shingles)], kind="stable")]
    return shingles[: lacking + 1]


def parity_bits(shingles: np.ndarray) -> bytes:
    """Bitmap with a bit flipped by each shingle; a power of two, about four bits for each in small sets.

    Above 512 bits, one for each is enough, as differences of large sets stand out more clearly.

    Two bitmaps differ in at most as many bits as the sets in shingles.
    """
    count = max(16, len(shingles))
    size = max(min(512, 1 << (4 * count - 1).bit_length()), 1 << (count - 1).bit_length())
    place = (mixed(shingles) >> np.uint64(20)) % np.uint64(size)
    flips = np.bincount(place.astype(np.int64), minlength=size) & 1
    return np.packbits(flips.astype(np.uint8)).tobytes()


def may_be_similar(a: bytes, b: bytes, n_a: int, n_b: int, percent: int) -> bool:
    """False if sizes or bitmaps prove that the sets are not similar."""
    if 100 * min(n_a, n_b) < percent * max(n_a, n_b):
        return False
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    while len(x) > len(y):  # places modulo half the size: the halves fold onto each other
        x = x[: len(x) // 2] ^ x[len(x) // 2 :]
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    differ = int(np.bitwise_count(x ^ y).sum())
    return differ * (100 + percent) <= (n_a + n_b) * (100 - percent)


def _named_sets(batch: pa.RecordBatch, shingle: int) -> Iterator[tuple[int, int, list, list]]:
    """(first row, last row + 1, sets, names of the sets) of slices of a batch; empty sets have no name."""
    for low, high, data, offsets in text_slices(batch.column(1)):
        own = shingle_sets(data, offsets, shingle)
        yield low, high, own, [int(mixed(x).sum().view(np.int64)) if len(x) else None for x in own]


def _sketches(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    """One row per document."""
    for batch in batches:
        for low, high, own, names in _named_sets(batch, shingle):
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(low, high - low),
                    pa.array([len(x) for x in own], pa.int64()),
                    pa.array(names, pa.int64()),
                    pa.array([parity_bits(x) for x in own], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set", "bits"],
            )


def _signed(
    batches: Iterator[pa.RecordBatch], shingle: int, percent: int, counts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """(signature, set), mostly once for equal sets of a task.

    These rows are many times as large as the sketches, so they go straight to the shuffle.
    """
    seen: set[int] = set()
    for batch in batches:
        for _, _, own, names in _named_sets(batch, shingle):
            for name, x in zip(names, own, strict=True):
                if name is None or name in seen:
                    continue
                seen.add(name)
                found = signatures(x, percent, counts).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(np.full(len(found), name))], ["signature", "set"]
                )
            if len(seen) > 1_000_000:
                seen.clear()


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(signature, hub, set) for rows sorted by signature and set: each set but the first, its hub."""
    last = hub = previous = None
    for batch in batches:
        signature, own = (batch.column(k).to_numpy() for k in (0, 1))
        if not len(own):
            continue
        new = np.r_[signature[0] != last, signature[1:] != signature[:-1]]
        first = np.maximum.accumulate(np.where(new, np.arange(len(own)), -1))
        hubs = np.where(first >= 0, own[first], 0 if hub is None else hub)
        repeated = np.r_[not new[0] and own[0] == previous, ~new[1:] & (own[1:] == own[:-1])]
        keep = ~repeated & (own != hubs)
        last, hub, previous = signature[-1], hubs[-1], own[-1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(signature[keep]), pa.array(hubs[keep]), pa.array(own[keep])],
            ["signature", "hub", "set"],
        )


def _closest(pairs: np.ndarray, most: int) -> tuple[np.ndarray, bool]:
    """Pairs that are among the ``most`` closest of either component, and whether any was left out.

    Rows are (set, set, component, component, difference).
    """
    keep = np.zeros(len(pairs), bool)
    for side in (2, 3):
        order = np.lexsort((pairs[:, 1], pairs[:, 0], pairs[:, 4], pairs[:, side]))
        own = pairs[order, side]
        rank = np.arange(len(own)) - np.searchsorted(own, own)
        keep[order] |= rank < most
    return pairs[keep], not keep.all()


def _met(group: pa.Table, percent: int, most: int) -> tuple[np.ndarray, bool]:
    """Pairs of a group's sets in different components that may be similar by size and bitmap."""
    own, component, size = (group.column(k).to_numpy() for k in (1, 2, 3))
    bits = [np.frombuffer(x.as_py(), np.uint64) for x in group.column(4)]
    width = min(map(len, bits))
    bits = np.stack([np.bitwise_xor.reduce(x.reshape(-1, width), axis=0) for x in bits])
    order = np.argsort(size, kind="stable")
    own, component, size, bits = own[order], component[order], size[order], bits[order]
    reach = np.searchsorted(size, size * 100 // percent, side="right")
    found, held, cut = [np.zeros((0, 5), np.int64)], 0, False
    for k in range(len(own) - 1):
        rest = slice(k + 1, reach[k])
        differ = np.bitwise_count(bits[k] ^ bits[rest]).sum(axis=1, dtype=np.int64)
        near = differ * (100 + percent) <= (size[k] + size[rest]) * (100 - percent)
        at = np.flatnonzero(near & (component[rest] != component[k]))
        other = k + 1 + at
        same = np.ones(len(at), np.int64)
        found.append(np.stack([own[k] * same, own[other], component[k] * same, component[other], differ[at]], axis=1))
        held += len(at)
        if held > PAIRS_HELD:
            pairs, left_out = _closest(np.concatenate(found), most)
            found, held, cut = [pairs], 0, cut or left_out
    pairs, left_out = _closest(np.concatenate(found), most)
    return np.sort(pairs[:, :2], axis=1), cut or left_out


def _meetings(batches: Iterator[pa.RecordBatch], percent: int, most: int) -> Iterator[pa.RecordBatch]:
    """Pairs (``a``, ``b``) from rows sorted by signature; a group may span several batches.

    ``cut`` marks pairs of a group that has more.
    """

    def pairs(groups: list[pa.Table]) -> pa.RecordBatch:
        met = [np.zeros((0, 3), np.int64)]
        for group in groups:
            found, cut = _met(group, percent, most)
            met.append(np.column_stack([found, np.full(len(found), cut)]))
        met = np.unique(np.concatenate(met), axis=0)
        return pa.RecordBatch.from_arrays(
            [pa.array(met[:, 0]), pa.array(met[:, 1]), pa.array(met[:, 2] > 0)], ["a", "b", "cut"]
        )

    held: list[pa.RecordBatch] = []
    for batch in batches:
        signature = batch.column(0).to_numpy()
        if not len(signature):
            continue
        cut = np.flatnonzero(signature[1:] != signature[:-1]) + 1
        groups = []
        if held and held[-1].column(0)[-1].as_py() != signature[0]:
            groups.append(pa.Table.from_batches(held))
            held = []
        edges = [0, *cut.tolist(), len(signature)]
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            held.append(batch.slice(low, high - low))
            if high < len(signature):
                groups.append(pa.Table.from_batches(held))
                held = []
        yield pairs(groups)
    if held:
        yield pairs([pa.Table.from_batches(held)])


def _likely(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b, n_a, n_b = (batch.column(name).to_pylist() for name in ("bits_a", "bits_b", "n_a", "n_b"))
        keep = [may_be_similar(*x, percent) for x in zip(a, b, n_a, n_b, strict=True)]
        yield batch.select(["a", "b", "doc_a", "doc_b"]).filter(pa.array(keep, pa.bool_()))


def _similar(batches: Iterator[pa.RecordBatch], shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    def sets(column: pa.Array) -> Iterator[np.ndarray]:
        for _, _, data, offsets in text_slices(column):
            yield from shingle_sets(data, offsets, shingle)

    for batch in batches:
        keep = []
        for x, y in zip(sets(batch.column(2)), sets(batch.column(3)), strict=True):
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= percent * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, sets: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Those of the candidate pairs (``a``, ``b``) of sets that are similar."""
    sets = with_ids(sets, pairs.select(F.explode(F.array("a", "b")).alias("set")), key="set")
    for side in ("a", "b"):
        columns = {"set": side, "doc_id": f"doc_{side}", "n_shingles": f"n_{side}", "bits": f"bits_{side}"}
        pairs = pairs.join(sets.withColumnsRenamed(columns), side)
    doc = sets.schema["doc_id"].dataType.simpleString()
    likely = checkpointed(
        pairs.mapInArrow(
            lambda it: _likely(it, percent), f"a long, b long, doc_a {doc}, doc_b {doc}"
        )
    )
    ids = likely.select(F.explode(F.array("doc_a", "doc_b")).alias("doc_id"))
    texts = with_ids(texts, ids)
    for side in ("a", "b"):
        likely = likely.join(texts.withColumnsRenamed({"doc_id": f"doc_{side}", "text": f"text_{side}"}), f"doc_{side}")
    return likely.select("a", "b", "text_a", "text_b").mapInArrow(
        lambda it: _similar(it, shingle, percent), "a long, b long"
    )


def near_duplicate_groups(
    documents: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT
) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked when 100 |A and B| >= ``percent`` |A or B| for their sets of
    ``shingle``-word runs, lower-cased in A-Z; ``component_id`` is the smallest id that links lead to.
    A text with fewer words is one shingle. A null text or one without words has no shingles and is
    linked with nothing. Ids must be unique. Other columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    doc = texts.schema["doc_id"].dataType.simpleString()
    sketches = stored(
        texts.mapInArrow(
            lambda it: _sketches(it, shingle), f"doc_id {doc}, n_shingles long, set long, bits binary"
        ),
        "sketches",
    )
    sets = checkpointed(
        sketches.where("set is not null")
        .groupBy("set")
        .agg(F.min(F.struct("doc_id", "n_shingles", "bits")).alias("own"))
        .select("set", "own.*")
    )
    counts = shingle_counts(texts, shingle)
    signed = texts.mapInArrow(lambda it: _signed(it, shingle, percent, counts), "signature long, set long")
    stars = stored(
        signed.repartition("signature")
        .sortWithinPartitions("signature", "set")
        .mapInArrow(_stars, "signature long, hub long, set long"),
        "stars",
    )
    stars = checkpointed(_with_central_hubs(stars))
    pairs = stars.select(F.col("hub").alias("a"), F.col("set").alias("b")).distinct()
    links = checkpointed(_links(pairs, sets, texts, shingle, percent))
    found = connected_components(links)
    most, cut = 1, True
    while cut:
        apart = checkpointed(_pairs_apart(stars, found, sets, percent, most))
        cut = not apart.where("cut").isEmpty()
        more = checkpointed(_links(apart.select("a", "b").distinct(), sets, texts, shingle, percent))
        if not more.isEmpty():
            links = checkpointed(links.unionByName(more).distinct())
            found = connected_components(links)
        most *= MORE_PAIRS
    return _with_component(sketches, sets, found)


def _with_central_hubs(stars: DataFrame) -> DataFrame:
    """The same groups, each with the set as its hub that shares most signatures with any others.

    Near copies differ from their original in fewer places than from each other, so the original
    shares more signatures than any copy.
    """
    hubs = stars.select("signature", F.col("hub").alias("set")).distinct()
    members = stars.select("signature", "set").unionByName(hubs)
    members = members.join(members.groupBy("set").agg(F.count("*").alias("shared")), "set")
    best = members.groupBy("signature").agg(F.max(F.struct("shared", "set")).alias("best"))
    return (
        members.join(best, "signature")
        .where("set <> best.set")
        .select("signature", F.col("best.set").alias("hub"), "set")
    )


def _pairs_apart(stars: DataFrame, found: DataFrame, sets: DataFrame, percent: int, most: int) -> DataFrame:
    """Pairs that share a signature and are in different components: the ``most`` closest of each."""
    label = found.withColumnRenamed("node", "set")
    rows = stars.join(label, "set", "left").select(
        "signature", "set", F.coalesce("component", "set").alias("component")
    )
    open_groups = (
        rows.groupBy("signature")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high")
        .select("signature")
    )
    rows = rows.join(open_groups, "signature").join(sets.drop("doc_id"), "set")
    return (
        rows.select("signature", "set", "component", "n_shingles", "bits")
        .repartition("signature")
        .sortWithinPartitions("signature")
        .mapInArrow(lambda it: _meetings(it, percent, most), "a long, b long, cut boolean")
    )


def _with_component(sketches: DataFrame, sets: DataFrame, found: DataFrame) -> DataFrame:
    """Name each component by its smallest document and hand the name to all its documents."""
    label = found.withColumnRenamed("node", "set")
    label = sets.select("set", "doc_id").join(label, "set", "left")
    label = label.withColumn("component", F.coalesce("component", "set"))
    names = label.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    names = label.select("set", "component").join(names, "component").drop("component")
    return (
        sketches.select("doc_id", "n_shingles", "set")
        .join(names, "set", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )
