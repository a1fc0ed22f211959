"""From raw documents to a training mix, in stages that are each written and read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import decontamination, line_dedup, mixing, quality_ratio, simhash
from cadenza.llm.tables import join_stored, read, stored, text_key


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"), text_key().alias("_key"))


def _where_named(docs: DataFrame, named: DataFrame, how: str) -> DataFrame:
    """Documents that have (``left_semi``) or lack (``left_anti``) their id and text key in ``named``."""
    named = stored(named.select(F.col("doc_id").alias("_id2"), F.col("text_key").alias("_key2")).distinct(), "named")
    same = F.col("_id").eqNullSafe(F.col("_id2")) & (F.col("_key") == F.col("_key2"))
    return join_stored(_keyed(docs), named, same, how, 32).select("_row.*")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    trusted = quality_ratio.trusted_documents(docs, read(spark, sf_dir, "labels"))
    packed = docs.select(F.struct("*").alias("_row"), "text")
    return quality_ratio.judge_quality(packed, trusted, keep=("_row",)).where("kept").select("_row.*")


def line_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repeated lines and passages, and documents of which nothing else is left.

    Missing and empty texts stay.
    """
    others = F.struct(F.lit(0).alias("_"), *[docs[f"`{c}`"] for c in docs.columns if c not in ("doc_id", "text")])
    left = line_dedup.dedup_lines(docs.select("doc_id", "text", others.alias("_others")))
    left = left.where("text is null or text <> '' or coalesce(dropped_lines, 0) = 0")
    return left.select(*[F.col(c) if c in ("doc_id", "text") else F.col("_others")[c].alias(c) for c in docs.columns])


def near_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: missing ids first, then the smallest id."""
    found = simhash.near_duplicates(docs).groupBy("group", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("n"))
    first = stored(found.groupBy("group").agg(F.min(F.struct("doc_id", "text_key", "n")).alias("m")).select("m.*"),
                   "group-firsts")
    kept = _where_named(docs, first, "left_semi")
    # Only rows equal in id and text are still left twice.
    return kept if first.where("n > 1").isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    found = decontamination.find_contamination(docs, read(spark, sf_dir, "benchmark"))
    return _where_named(docs, found.where("n_hit > 0"), "left_anti")


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin documents so that the sources reach their weights."""
    return mixing.mix_sources(docs, mixing.source_weights(docs))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_deduplication),
    ("near-dedup", near_deduplication),
    ("benchmark decontamination", decontaminate),
    ("source mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the training mix."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
