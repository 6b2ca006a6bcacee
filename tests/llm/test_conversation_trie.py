"""Prefix tries against a dictionary of all beginnings. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from supplylens.llm import conversation_trie
from supplylens.llm.conversation_trie import id_digests, numbered_turns, prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def brute(conversations: dict[int, list[tuple[str, str]]]):
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    return Counter(
        (len(n), own[0], members[n[:-1]][0] if n else None, len(own), children[n], leaves[n], saved[n])
        for n, own in members.items()
    )


def test_trie_matches_all_beginnings(spark, monkeypatch):
    r = random.Random(7)
    rows, told = [], {}
    for conv in range(60):
        length = r.choice((1, 3, 9, 20, 70))
        told[conv] = [(r.choice((None, "user")), r.choice((None, "é", "no")) if r.random() < 0.1 else "same") for _ in range(length)]
        numbers = [None, *range(length - 1)]
        rows += [(conv, n, *turn) for n, turn in zip(numbers, told[conv], strict=True)]
    r.shuffle(rows)
    told = {conv: [(role or "", text or "") for role, text in turns] for conv, turns in told.items()}
    told[99] = []
    table = spark.createDataFrame([*rows, (None, 0, "user", "lost")], TURNS).withColumn("depth", F.lit(0))
    everyone = spark.createDataFrame([(conv,) for conv in told], "conv_id long")
    monkeypatch.setattr(conversation_trie, "BLOCK_TURNS", 7)
    for band in (2, 8):
        monkeypatch.setattr(conversation_trie, "BAND", band)
        trie, ends = prefix_trie(numbered_turns(table), everyone)
        assert Counter(tuple(row)[1:] for row in trie.collect()) == brute(told)
    assert ends.count() == len(told)


def test_repeated_turns_are_ordered_by_role_and_text(spark):
    table = spark.createDataFrame([(1, 0, "b", "x"), (1, 0, "a", "y"), (1, 0, "a", "y"), (1, None, "z", "")], TURNS)
    rows = sorted(numbered_turns(table).collect(), key=lambda row: row.depth)
    assert [tuple(row) for row in rows] == [(1, 1, "z", ""), (1, 2, "a", "y"), (1, 3, "a", "y"), (1, 4, "b", "x")]


def test_digests_of_ending_conversations(spark):
    table = spark.createDataFrame([(conv, 0, "user", "hi" if conv % 2 else "ho") for conv in range(25)], TURNS)
    trie, ends = prefix_trie(numbered_turns(table))
    found = {row.conv_id: row.digest for row in trie.join(id_digests(ends), "node").collect()}
    expected = [",".join(map(str, range(first, 25, 2))) for first in (0, 1)]
    assert found == {first: hashlib.sha256(ids.encode()).hexdigest() for first, ids in enumerate(expected)}


def test_no_conversations(spark):
    trie, ends = prefix_trie(numbered_turns(spark.createDataFrame([], TURNS)))
    assert trie.isEmpty() and ends.isEmpty() and id_digests(ends).isEmpty()
