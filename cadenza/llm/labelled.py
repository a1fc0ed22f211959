"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """Fold number of a document: the CRC-32 of its id's decimal text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int,
                    where: Column | None = None) -> DataFrame:
    """At most ``limit`` labelled documents with the columns of ``documents`` and ``label``.

    Ids are drawn by hash, so reruns give the same sample.  Labels other than 0 and 1 and rows
    without an id are left out; an id labelled twice takes its larger label.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    if where is not None:
        usable = usable.where(where)
    chosen = (usable.groupBy("doc_id").agg(F.max(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    rows = documents.drop(label) if label in documents.columns else documents
    # At most ``limit`` ids and labels are broadcast.
    return rows.join(F.broadcast(chosen), "doc_id").withColumnRenamed("_label", label)
