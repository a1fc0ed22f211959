"""Request-message jobs: decode, encode, gate and publish results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators import recommend, requests
from cadenza.plans.neighbour_jobs import usable_vectors
from cadenza.session import cut_lineage, run_folder
from cadenza.sources.tables import read_table, write_any

# Parameters of the test request: epoch seconds of 2026-01-01T00:00:00Z and a client code.
TEST_REQUEST_TS = 1767225600
TEST_CLIENT_ID = 42


def decode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded requests; malformed messages go to a rejects table with seq and raw value."""
    valid, rejects = requests.decode_requests(read_table(spark, data_dir, "song_requests"))
    write_any(rejects, run_folder(spark, "request-rejects"), "overwrite")
    return valid


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.encode_requests(read_table(spark, data_dir, "seed_songs"),
                                    TEST_REQUEST_TS, TEST_CLIENT_ID)


def accept_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid request with the gate's decision, over the whole table at once."""
    valid, _ = requests.decode_requests(read_table(spark, data_dir, "song_requests"))
    return requests.gate_requests(valid)


def result_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One result message per accepted request whose song has a usable vector, written to the
    result sink."""
    valid, _ = requests.decode_requests(read_table(spark, data_dir, "song_requests"))
    # Used more than once below (search, messages): computed once.
    served = cut_lineage(requests.gate_requests(valid).where("accepted").select("seq", "song_id"))
    usable = usable_vectors(spark, data_dir)
    lists = recommend.recommendation_lists(served, usable)
    messages = requests.result_messages(served, lists)
    target = run_folder(spark, "result-messages")
    write_any(messages, target, "overwrite")
    return spark.read.parquet(target)
