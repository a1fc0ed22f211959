"""Recommendation lists and the history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.messages import report_text
from cadenza.operators import recommend
from cadenza.plans.neighbour_jobs import usable_vectors
from cadenza.session import run_folder
from cadenza.sources.history import latest_history as latest_rows
from cadenza.sources.history import read_history, write_history_batch
from cadenza.sources.tables import read_table


def recommend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty recommended songs per seed, upserted into a history table keyed by seed."""
    lists = recommend.recommendation_lists(read_table(spark, data_dir, "seed_songs"),
                                           usable_vectors(spark, data_dir))
    root = run_folder(spark, "history")
    write_history_batch(lists, root, 0)
    return latest_rows(read_history(spark, root)).select("seed_id", "recommendations")


def latest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_rows(read_table(spark, data_dir, "history_log"))


def upsert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write newly computed lists as the next history batch and return the merged history.

    The stored log is read-only input; new batches go to a history folder of their own, and the
    merged view is the latest row per seed over both.  Writing the batch a second time (as a
    replayed micro-batch would) replaces the same folder, leaving the result unchanged.
    """
    log = read_table(spark, data_dir, "history_log")
    largest = log.agg(F.max("batch_id")).first()[0]
    next_batch = 0 if largest is None else largest + 1
    lists = recommend.recommendation_lists(read_table(spark, data_dir, "seed_songs"),
                                           usable_vectors(spark, data_dir))
    root = run_folder(spark, "history")
    write_history_batch(lists, root, next_batch)
    merged = log.unionByName(read_history(spark, root))
    return latest_rows(merged)


def cached_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.serve_from_history(read_table(spark, data_dir, "seed_songs"),
                                        read_table(spark, data_dir, "history_log"),
                                        usable_vectors(spark, data_dir))


def recommendation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plain-text report per seed, also written as text files."""
    latest = latest_rows(read_table(spark, data_dir, "history_log"))
    reports = latest.select("seed_id", report_text("seed_id", "recommendations").alias("report"))
    target = run_folder(spark, "reports")
    reports.select("report").write.mode("overwrite").text(target)
    return reports
