"""Prefix trie of conversations: which beginnings they share, and what sharing them saves.

A node is a sequence of first turns; every conversation that begins with it is a member. A node is named
by the exclusive or of the hashes of its turns and their positions, in 128 bits, so names come from a
running aggregate over each conversation, and a node's parent is known without a join.

Totals over subtrees are rolled up in bands of fixed height. The lowest layer of each band are its gates.
First, what hangs below each gate in the next band is summed, and the gates, as a smaller tree of the
same kind, are rolled up in the same way. Then every node hands its value to its ancestors inside
its band, and gates add the finished total below them. So a node makes at most ``BAND`` rows, and a trie
of any depth takes a number of steps that grows with the depth's logarithm.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylens.llm.storage import checkpointed, stored
from supplylens.operators.running import Running, total, with_running

BAND = 8
#: Turns of one conversation are numbered in blocks of so many turn values.
BLOCK_TURNS = 100_000
ROOT = "named_struct('a', 0L, 'b', 0L)"


def xor(column: str) -> Running:
    """Exclusive or of ``column`` up to and including each row."""
    zero = F.lit(0).cast("long")
    return Running(column, F.bit_xor, lambda a, b: F.coalesce(a, zero).bitwiseXOR(F.coalesce(b, zero)))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """(``conv_id``, ``depth``, ``role``, ``text``): turns in order, from 1, with nulls as empty texts.

    Null turn numbers come first; equal ones are ordered by role and text. Turns without a ``conv_id``
    belong to no conversation and are left out.
    """
    empty = F.lit("")
    rows = turns.where("conv_id is not null").select(
        "conv_id",
        "turn",
        F.coalesce("role", empty).alias("role"),
        F.coalesce("text", empty).alias("text"),
        F.lit(1).cast("long").alias("one"),
        F.coalesce(F.floor(F.col("turn") / F.lit(BLOCK_TURNS)), F.lit(-(1 << 62))).alias("block"),
    )
    placed = with_running(rows, ["conv_id"], ["turn", "role", "text"], ["block"], depth=total("one"))
    return placed.select("conv_id", "depth", "role", "text")


def _places(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(``conv_id``, ``depth``, ``node``, ``parent``, ``size``): the nodes on the way of each conversation."""
    own = ("depth", "role", "text")
    hashed = turns.select(
        "conv_id",
        "depth",
        F.xxhash64(*own).alias("a"),
        F.xxhash64(F.lit("b"), *own).alias("b"),
        F.octet_length("text").cast("long").alias("size"),
        F.floor(F.col("depth") / F.lit(BLOCK_TURNS)).alias("block"),
    )
    run = with_running(hashed, ["conv_id"], ["depth"], ["block"], to_a=xor("a"), to_b=xor("b"))
    node = F.struct(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
    parent = F.struct(F.col("to_a").bitwiseXOR(F.col("a")).alias("a"), F.col("to_b").bitwiseXOR(F.col("b")).alias("b"))
    below = run.select("conv_id", "depth", node.alias("node"), parent.alias("parent"), "size")
    root = conversations.select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.expr(ROOT).alias("node"),
        F.lit(None).cast("struct<a:long,b:long>").alias("parent"), F.lit(0).cast("long").alias("size"),
    )
    return below.unionByName(root)


def _paths(places: DataFrame, unit: int) -> DataFrame:
    """(``node``, ``path``) of the nodes at depths divisible by ``unit``, of which ``BAND`` layers make a band.

    ``path`` leads from the gate above the node's band down to the node; that of the root is itself.
    """
    step = F.col("depth") / F.lit(unit)
    own = F.floor((step - 1) / F.lit(BAND))
    bands = F.when(F.col("depth") % (unit * BAND) == 0, F.array(own, own + 1)).otherwise(F.array(own))
    layers = places.where(F.col("depth") % unit == 0).withColumn("own", own)
    way = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return (
        layers.select("conv_id", "depth", "node", "own", F.explode(bands).alias("band"))
        .withColumn("path", F.collect_list("node").over(way))
        .where("own = band")
        .groupBy("node")
        .agg(F.any_value("path").alias("path"))
    )


def _rolled_up(places: DataFrame, values: DataFrame, names: Sequence[str], deepest: int, unit: int = 1) -> DataFrame:
    """Sums of ``names`` over the subtree of each node in ``values``, the node included."""
    if deepest < unit:  # only the root is left
        return values
    nodes = checkpointed(values.join(_paths(places, unit), "node"))
    gate = F.when(F.size("path") > 1, F.element_at("path", 1))
    below = nodes.groupBy(gate.alias("node")).agg(*[F.sum(c).alias(c) for c in names]).where("node is not null")
    gates = places.where(F.col("depth") % (unit * BAND) == 0).select("node").distinct()
    zero = F.lit(0)
    below = gates.join(below, "node", "left").select("node", *[F.coalesce(c, zero).alias(c) for c in names])
    finished = _rolled_up(places, below, names, deepest, unit * BAND).withColumnsRenamed({c: f"_{c}" for c in names})
    inside = F.when(F.size("path") > 1, F.slice("path", 2, BAND)).otherwise(F.col("path"))
    return (
        nodes.join(finished, "node", "left")
        .select(F.explode(inside).alias("node"), *[(F.col(c) + F.coalesce(f"_{c}", zero)).alias(c) for c in names])
        .groupBy("node")
        .agg(*[F.sum(c).alias(c) for c in names])
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of ``turns`` (``conv_id``, ``depth``, ``role``, ``text``), and where members end.

    ``turns`` come from ``numbered_turns``: without nulls, numbered from 1 without gaps. ``conversations``
    names all conversations if some have no turn; those are members of the root alone. Other columns are
    ignored.

    Nodes have ``node``, ``depth``, ``conv_id`` and ``parent_conv_id`` (the smallest member of the node and of
    its parent), ``n_convs``, ``n_children``, and over the whole subtree ``n_leaves`` and ``saved_bytes``: what is
    saved if each turn is kept once instead of once per member. The second table has the ``node`` at which
    each ``conv_id`` ends. Without conversations both are empty.
    """
    if conversations is None:
        conversations = turns
    places = stored(_places(turns, conversations.select("conv_id").distinct()), "conversation-places")
    nodes = checkpointed(
        places.groupBy("node").agg(
            F.any_value("depth").alias("depth"),
            F.any_value("parent").alias("parent"),
            F.any_value("size").alias("size"),
            F.min("conv_id").alias("conv_id"),
            F.count("conv_id").alias("n_convs"),
        )
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = checkpointed(
        nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
    )
    values = nodes.select(
        "node",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_bytes"),
    )
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    sums = _rolled_up(places, values, ["n_leaves", "saved_bytes"], deepest)
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    trie = nodes.join(sums, "node").join(above, "parent", "left").select(
        "node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"
    )
    ends = places.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    return trie, ends


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node from rows sorted by node and id; ids go through one by one."""
    node, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"a": node[0], "b": node[1], "digest": digest.hexdigest()}])

    for batch in batches:
        for a, b, conv in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if (a, b) != node:
                if node:
                    yield row()
                node, digest = (a, b), hashlib.sha256(str(conv).encode())
            else:
                digest.update(f",{conv}".encode())
    if node:
        yield row()


def id_digests(ends: DataFrame) -> DataFrame:
    """(``node``, ``digest``): SHA-256 of the ascending, comma-joined ids of the conversations that end at a node."""
    rows = ends.select("node.a", "node.b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    found = rows.mapInArrow(_digests, "a long, b long, digest string")
    return found.select(F.struct("a", "b").alias("node"), "digest")


def digest_of_none() -> Column:
    """The digest of nodes at which no conversation ends."""
    return F.lit(hashlib.sha256(b"").hexdigest())
