"""A message topic kept as a folder of text files, with a publisher and a subscriber.

The folder's own log tells the subscriber which files are complete, so half-written ones are never
read, and each side's checkpoint lets it go on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.ingest import song_messages
from cadenza.streaming import run_until_caught_up
from cadenza.streaming.plays import current_counts, write_changes
from cadenza.streaming.sources import MAX_FILES


def publish_songs(lines: DataFrame, key: str, out: str, fmt: str = "json") -> None:
    """Publish a song message for every streamed triplet line to the topic ``out/topic``."""
    messages = song_messages(lines, key).select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
    run_until_caught_up(messages.writeStream.format(fmt).outputMode("append")
                        .option("checkpointLocation", f"{out}/checkpoint/publisher").option("path", f"{out}/topic"))


def count_messages(spark: SparkSession, out: str, fmt: str = "json") -> DataFrame:
    """``song_id, messages``: how often each message value came from the topic ``out/topic`` so far."""
    messages = (spark.readStream.format(fmt).schema("key string, value string")
                .option("maxFilesPerTrigger", MAX_FILES).load(f"{out}/topic"))
    counts = messages.groupBy(F.col("value").alias("song_id")).agg(F.count(F.lit(1)).alias("messages"))
    run_until_caught_up(counts.writeStream.outputMode("update").option("checkpointLocation", f"{out}/checkpoint/subscriber")
                        .foreachBatch(write_changes(f"{out}/changes")))
    return current_counts(spark, out, ["song_id"], "messages", "song_id string, messages long")
