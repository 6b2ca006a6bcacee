"""From raw documents to packed training sequences.

Each stage is ``f(spark, docs, root) -> DataFrame`` and works on what the stage before it kept; its
result is written as Parquet and read again. Filtering stages return whole rows of ``docs`` and judge
each row by itself, also where ids are missing or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens.llm.decontamination import contamination
from supplylens.llm.jaccard_join import near_duplicate_groups
from supplylens.llm.jobs import id_part, table, tokenizer_file
from supplylens.llm.language import UNKNOWN, identify_language, learn_languages
from supplylens.llm.packing import pack_documents
from supplylens.llm.storage import checkpointed, small_batches, stored, with_ids, without_ids
from supplylens.llm.toxicity import learn_toxicity, score_toxicity

#: A document is kept if at least this share of its words is in one language.
MIN_LANGUAGE_SHARE = 0.3
#: Documents are near duplicates if they share so many percent of their runs of so many words.
NEAR_WORDS, NEAR_PERCENT = 5, 80


def as_ids(docs: DataFrame) -> DataFrame:
    """Texts with their whole row as ``doc_id``: what an operator finds out then stands beside the row."""
    plain = docs.toDF(*(f"c{k}" for k in range(len(docs.columns))))
    return plain.select(F.struct("*").alias("doc_id"), plain[docs.columns.index("text")].alias("text"))


def rows_of(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows that ``as_ids`` made ids of, with the columns of ``docs``."""
    return found.select("doc_id.*").toDF(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters or without a main language.

    If no document has a language to learn from, only those without letters are dropped.
    """
    small_batches(spark)
    model = learn_languages(docs)
    kept = F.col("score") >= MIN_LANGUAGE_SHARE
    if model.languages != [UNKNOWN]:
        kept &= F.col("lang_pred") != UNKNOWN
    return rows_of(identify_language(as_ids(docs), model).where(kept), docs)


def not_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    lexicon = learn_toxicity(docs, table(spark, root, "labels").where(id_part(5) != 0))
    return rows_of(score_toxicity(as_ids(docs), lexicon).where("predicted = 0"), docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows are told apart by id and text, as ids may be missing or repeated; missing ones come last.
    """
    missing = F.col("doc_id").isNull().alias("missing")
    key = F.struct(missing, F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    rows = docs.select(key.alias("doc_id"), "text", F.struct("*").alias("row"))
    with_words = rows.where(F.col("text").rlike(r"[^\x09-\x0D ]"))
    repeated = checkpointed(with_words.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if not repeated.isEmpty():
        once = with_ids(rows, repeated).dropDuplicates(["doc_id"])
        rows = without_ids(rows, repeated).unionByName(once)
    groups = near_duplicate_groups(rows, shingle=NEAR_WORDS, percent=NEAR_PERCENT)
    return without_ids(rows, groups.where("doc_id <> component_id")).select("row.*")


def not_in_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a benchmark contaminates."""
    found = contamination(as_ids(docs), table(spark, root, "benchmark"))
    return rows_of(found.where("not contaminated"), docs)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every document in a training sequence."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near_duplicates", one_of_each_group),
    ("decontamination", not_in_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` below ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name}")
    return docs
