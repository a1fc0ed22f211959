"""Approximate statistics from mergeable sketches, computed in one aggregation pass.

* distinct counts: HyperLogLog++ (``approx_count_distinct``) with 1% relative standard error;
* heavy hitters: a frequent-items sketch (``approx_top_k``) whose size is fixed by the number of
  tracked items, not by the data;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``) with a rank error of at most
  1 / accuracy of the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
# Heavy hitters: reported songs, tracked items and the share cut (between 0.9% and 1%).
TOP_K = 200
TRACKED_ITEMS = 20_000
HEAVY_SHARE = 0.01
# Sketch size for listeners of a song, as a power of two: errors stay under about 2%.
SKETCH_BITS = 14
REPORT_SHARE = 0.0095


def catalog_estimates(plays: DataFrame) -> DataFrame:
    """Estimated distinct users and songs, and the exact number of plays."""
    return plays.agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("users"),
        F.approx_count_distinct("song_id", DISTINCT_RSD).cast("double").alias("songs"),
        F.count(F.lit(1)).cast("double").alias("plays"))


def listeners_per_song(plays: DataFrame) -> DataFrame:
    """Estimated distinct listeners of every song (at least 1)."""
    return plays.groupBy("song_id").agg(F.greatest(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS))), F.lit(1)).cast("double")
        .alias("listeners"))


def heavy_songs(plays: DataFrame, report_share: float = REPORT_SHARE) -> DataFrame:
    """Songs whose estimated share of all plays reaches ``report_share``, with the share."""
    summary = plays.agg(F.count(F.lit(1)).alias("_n"),
                        F.expr(f"approx_top_k(song_id, {TOP_K}, {TRACKED_ITEMS})").alias("_top"))
    items = summary.select("_n", F.explode("_top").alias("_t")).select(
        F.col("_t").getField("item").alias("song_id"),
        (F.col("_t").getField("count") / F.col("_n")).alias("share"))
    return items.where(F.col("share") >= F.lit(report_share))


def count_quantiles(counts: DataFrame, column: str = "play_count",
                    quantiles: tuple = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of a numeric column, one row per quantile."""
    values = counts.agg(F.percentile_approx(column, list(quantiles), QUANTILE_ACCURACY)
                        .alias("_v"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return values.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("_v").alias(column)))) \
        .select("q", F.col(column).cast("bigint").alias(column))
