"""Catalogue analytics over triplets and plays: totals, rankings, search and counts.

All aggregations are plain ``groupBy``/``agg`` with partial aggregation before the shuffle, so
a song holding a large share of all rows sends one partial row per task.  Rankings over the
whole result use :func:`cadenza.operators.ranking.global_row_number` (distributed sort) rather
than a window without partitions, which would run in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.text import parse_count
from cadenza.operators.ranking import global_row_number

# Popularity threshold: songs with strictly more total plays are "popular".
POPULAR_MIN_TOTAL = 150
# Heavy plays: a user played the song strictly more often than this.
HEAVY_MIN_COUNT = 5


def song_totals(typed: DataFrame) -> DataFrame:
    """Per non-null song: ``total_plays`` (sum of parsed counts, 0 if none) and ``n_rows``."""
    return (typed.where(F.col("song_id").isNotNull())
            .groupBy("song_id")
            .agg(F.coalesce(F.sum("play_count"), F.lit(0)).cast("bigint").alias("total_plays"),
                 F.count(F.lit(1)).alias("n_rows")))


def popular_songs(typed: DataFrame, min_total: int = POPULAR_MIN_TOTAL,
                  limit: int | None = None) -> DataFrame:
    """Songs whose total exceeds ``min_total``, ranked by total descending then song id."""
    totals = song_totals(typed).where(F.col("total_plays") > F.lit(min_total))
    ranked = global_row_number(totals, [F.col("total_plays").desc(), F.col("song_id").asc()])
    ranked = ranked.select(F.col("rank").cast("int").alias("rank"), "song_id", "total_plays")
    return ranked.where(F.col("rank") <= limit) if limit is not None else ranked


def heavy_plays(typed: DataFrame, min_count: int = HEAVY_MIN_COUNT) -> DataFrame:
    """Triplets whose parsed count is strictly above ``min_count``; repeated rows kept."""
    return typed.where(F.col("play_count") > F.lit(min_count)).select(
        "user_id", "song_id", "play_count")


def search_songs(triplets: DataFrame, pattern: str) -> DataFrame:
    """Rows whose song id contains a case-insensitive match of the regular expression
    ``pattern``, numbered by count descending (nulls last), then user and song."""
    hits = triplets.where(F.col("song_id").isNotNull()
                          & F.col("song_id").rlike("(?iu)" + pattern)).select(
        "user_id", "song_id", parse_count("play_count").alias("play_count"))
    ranked = global_row_number(hits, [F.col("play_count").desc_nulls_last(),
                                      F.col("user_id").asc_nulls_last(),
                                      F.col("song_id").asc_nulls_last()])
    return ranked.select("rank", "user_id", "song_id", "play_count")


def top_rows_as_text(triplets: DataFrame, n: int = 3) -> DataFrame:
    """The n largest rows compared as text on user, song, then count (nulls lowest).

    ``orderBy().limit(n)`` plans as a per-task top-n followed by a merge of n rows per task.
    """
    order = [F.col(c).desc_nulls_last() for c in ("user_id", "song_id", "play_count")]
    top = triplets.orderBy(*order).limit(n)
    return global_row_number(top, order).select(
        F.col("rank").cast("int").alias("rank"), "user_id", "song_id", "play_count")


def catalog_stats(triplets: DataFrame) -> DataFrame:
    """Row count, distinct users and songs (exact) and the total of parsed counts."""
    return triplets.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("song_id").alias("n_songs"),
        F.sum(parse_count("play_count")).cast("bigint").alias("total_plays"))


def listener_counts(plays: DataFrame) -> DataFrame:
    """Per song: plays (rows) and distinct listeners."""
    return plays.groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"),
                                        F.count_distinct("user_id").alias("listeners"))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count, computed as one union of counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def preview(df: DataFrame, n: int = 100) -> None:
    """Print the schema, the row count and the first ``n`` rows untruncated."""
    df.printSchema()
    print(df.count())
    df.show(n, truncate=False)
