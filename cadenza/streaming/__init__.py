"""Structured Streaming jobs.

Every job reads a folder (or one file) of arriving Parquet files with an explicit schema, keeps
its progress and state in a checkpoint folder, and writes its outputs as per-batch folders that
a replayed micro-batch overwrites with the same rows.  ``run_until_caught_up`` drives a query with
the available-now trigger, so a job can be stopped and restarted any number of times; a restart
resumes from the checkpoint without replaying output.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Start a query that processes everything available now, then wait for it to stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def print_stream(stream, rows: int = 20) -> None:
    """Print every micro-batch of a streaming frame to the console until caught up."""
    run_until_caught_up(stream.writeStream.format("console").option("numRows", rows)
                        .option("truncate", "false"))
