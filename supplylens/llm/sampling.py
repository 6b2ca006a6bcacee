"""Bounded, repeatable samples of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 1 << 20


def hash_share(*columns: str) -> Column:
    """A number in [0, 1) that depends only on the values of ``columns``."""
    return F.pmod(F.xxhash64(F.lit("sample"), *columns), F.lit(STEPS)) / F.lit(float(STEPS))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, max_documents: int
) -> DataFrame:
    """(``text``, ``label``) of about ``max_documents`` labelled documents, chosen by id hash.

    The chosen labels are a few thousand rows at most and are sent to the documents, so texts are
    read once and never shuffled. Null labels are left out.
    """
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"))
    share = max_documents / max(1, known.count())
    chosen = known.where(hash_share("doc_id") < share)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").drop("doc_id")
