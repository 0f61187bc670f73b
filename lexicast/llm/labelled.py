"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int,
                    where: Column | None = None) -> DataFrame:
    """At most ``rows`` labelled documents as (doc_id, text, label).

    The sample is the ``rows`` labelled ids with the smallest hashes, so it is the
    same on every run and does not depend on the partitioning.  Only these ids
    (8 bytes each) are broadcast.  ``where`` restricts the ids that may be used,
    for example to keep a held-out fold unseen.  Null ids and labels are left out.
    """
    known = labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label")).dropna()
    if where is not None:
        known = known.where(where)
    known = known.groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds
