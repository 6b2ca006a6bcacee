"""Stages of the corpus pipeline on small made-up corpora."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def words(start: int, n: int = 100) -> list[str]:
    return [f"w{k}" for k in range(start, start + n)]


def test_near_copies_of_four_fifths_are_dropped(spark):
    text = words(0)
    copy = [*text[:30], "changed", *text[31:65], "changed", *text[66:]]  # 86 of 106 runs of five words
    other = [*text[:20], "x", *text[21:50], "y", *text[51:80], "z", *text[81:]]  # 81 of 111
    rows = [(3, " ".join(copy), "en"), (2, " ".join(text), "en"), (4, " ".join(words(500)), "en")]
    docs = spark.createDataFrame([*rows, (5, " ".join(other), "en")], SCHEMA)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5]


def test_rows_without_or_with_repeated_ids_are_judged_by_themselves(spark, tmp_path):
    passage = " ".join(words(0, 30))
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, passage, "en"), (None, "clean text", "en"), (7, passage, "en"), (7, "other text", "en")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.not_in_benchmark(spark, docs, str(tmp_path)).collect()
    assert sorted(r.text for r in kept) == ["clean text", "other text"]
    twice = spark.createDataFrame([*rows, (None, "clean text", "en"), (1, passage, "en")], SCHEMA)
    kept = corpus_pipeline.one_of_each_group(spark, twice, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "clean text"), (1, passage), (7, "other text")]


@pytest.mark.parametrize("lang", [None, "en"])
def test_corpus_without_languages_is_kept(spark, lang):
    docs = spark.createDataFrame([(1, "some text", lang), (None, "12 !?", lang), (3, None, lang)], SCHEMA)
    assert [r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [1]
