"""Jobs over the text tables: each is ``f(spark, root) -> DataFrame``.

``root`` holds the tables ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``,
``quality``, ``toxic``), ``benchmark`` (``item_id``, ``text``), ``pages`` (``page_id``, ``url``, ``html``)
and ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``). Jobs that learn hold out a fixed part
of the documents by a hash of their ids and mark those rows, so that accuracy can be measured.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens.llm.decontamination import contamination
from supplylens.llm.jaccard_join import near_duplicate_groups
from supplylens.llm.language import identify_language, learn_languages
from supplylens.llm.licenses import license_notices
from supplylens.llm.main_text import extract_main_text
from supplylens.llm.packing import pack_documents
from supplylens.llm.quality import base_failed, learn_rules, text_statistics, verdict
from supplylens.llm.quality_classifier import learn_quality, score_quality
from supplylens.llm.storage import checkpointed, small_batches
from supplylens.llm.toxicity import learn_toxicity, score_toxicity
from supplylens.llm.url_filter import HostRule, judge_urls

HOST_RULES = [
    HostRule("net", "/", allow=False),
    HostRule("example.net", "/en/", allow=True),
    HostRule("example.com", "/de/", allow=False),
    HostRule("org", "/fr/", allow=True),
]
#: The number that ends a page's path is the id of the document made from the page.
DOCUMENT_NUMBER = r"/(\d{1,18})(?:\.html)?/?(?:[?#]|$)"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def id_part(parts: int) -> Column:
    """Which of ``parts`` equal parts a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its url: host rules first, then what its path template leads to.

    A page is known to be good if the document made from it is labelled so and is not toxic.
    """
    pages = table(spark, root, "pages").select("page_id", "url")
    number = F.regexp_extract("url", DOCUMENT_NUMBER, 1).try_cast("long")
    good = (F.col("quality") == 1) & ~F.coalesce(F.col("toxic") == 1, F.lit(False))
    labels = table(spark, root, "labels").select("doc_id", good.cast("int").alias("good"))
    labels = pages.select("url", number.alias("doc_id")).join(labels, "doc_id")
    return judge_urls(pages, HOST_RULES, labels)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(table(spark, root, "pages"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to keep: fixed base rules, then rules learned from labelled documents."""
    statistics = checkpointed(text_statistics(table(spark, root, "documents")))
    rules = learn_rules(statistics, table(spark, root, "labels"))
    names = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return statistics.select(*names, base_failed().alias("base_failed"), verdict(rules).alias("kept"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents."""
    return license_notices(table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles, directly or through others."""
    return near_duplicate_groups(table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of 2,048 tokens, filled with whole documents."""
    return pack_documents(table(spark, root, "documents"), tokenizer_file())


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a third of them is held out from learning."""
    documents = table(spark, root, "documents")
    model = learn_languages(documents.where(id_part(3) != 1))
    found = identify_language(documents, model)
    return found.select("doc_id", (id_part(3) == 1).alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages inside documents, and which documents they contaminate."""
    found = contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.drop("spans", "items")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a fifth of them is held out from learning."""
    documents = table(spark, root, "documents")
    lexicon = learn_toxicity(documents, table(spark, root, "labels").where(id_part(5) != 0))
    found = score_toxicity(documents, lexicon)
    return found.select("doc_id", (id_part(5) == 0).alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a third of them is held out from learning."""
    documents = table(spark, root, "documents")
    model = learn_quality(documents, table(spark, root, "labels").where(id_part(3) != 1))
    found = score_quality(documents, model)
    return found.select("doc_id", (id_part(3) == 1).alias("held_out"), "score", "predicted")
