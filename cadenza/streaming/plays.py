"""Running play counts from the streamed listening log.

A streaming aggregation (partial aggregation before the shuffle, state in the checkpoint) emits
the keys changed by each micro-batch with their new totals (update mode).  Each batch's changes
are written as ``batch_id=<epoch>``; the current table is the newest row per key.  No watermark
is set: late or out-of-order plays count like any other, and state keeps one entry per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.operators.ingest import counted_plays
from cadenza.streaming import run_until_caught_up


def write_changes(root: str):
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch_id={epoch}")
    return write


def run_counts(listens: DataFrame, keys: list[str], count_name: str, out: str) -> None:
    """Maintain ``count(*)`` per ``keys`` of counted plays under ``out`` until caught up."""
    counts = counted_plays(listens).groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    run_until_caught_up(counts.writeStream.outputMode("update")
                        .option("checkpointLocation", f"{out}/checkpoint")
                        .foreachBatch(write_changes(f"{out}/changes")))


def current_counts(spark: SparkSession, out: str, keys: list[str], count_name: str,
                   schema: str) -> DataFrame:
    """The newest count per key over all written batches."""
    changes = spark.read.schema(f"{schema}, batch_id long").option(
        "basePath", f"{out}/changes").parquet(f"{out}/changes")
    newest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (changes.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") == 1)
            .select(*keys, count_name))
