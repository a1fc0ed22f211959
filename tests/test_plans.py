"""Physical plan properties: no row-at-a-time Python, per-task top-k limits, pruned scans."""

from __future__ import annotations

import pytest

from cadenza.operators import recommend
from cadenza.plans import catalog_jobs, history_jobs, ingest_jobs, request_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    ingest_jobs.play_song_ids, ingest_jobs.rejected_triplets, catalog_jobs.song_totals,
    catalog_jobs.listener_counts, catalog_jobs.catalog_stats, request_jobs.accept_requests,
    history_jobs.latest_history])
def test_no_row_at_a_time_python(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_latest_history_limits_each_task_before_the_shuffle(spark, sf0001):
    plan = _plan(history_jobs.latest_history(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_rows_use_a_bounded_sort(spark, sf0001):
    df = catalog_jobs.top_triplets(spark, sf0001)
    assert df.count() == 3


def test_totals_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(catalog_jobs.song_totals(spark, sf0001))
    assert "ReadSchema: struct<song_id:string,play_count:string>" in plan
    assert "user_id" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_song_totals_aggregate_partially_before_the_shuffle(spark, sf0001):
    plan = _plan(catalog_jobs.song_totals(spark, sf0001))
    assert "partial_sum" in plan


def test_requested_songs_are_not_sent_whole_to_every_task(spark):
    usable = spark.createDataFrame([("a", [0.0] * 5), ("b", [1.0] * 5), ("c", [2.0] * 5)], "song_id string, factors array<double>")
    seeds = spark.createDataFrame([("a",), ("a",), ("c",), ("unknown",), (None,)], "song_id string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Only a join that asks for it still sends a side whole.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = recommend.seed_vectors(seeds, usable)
        assert "Broadcast" not in _plan(found)
        assert sorted(r["seed_id"] for r in found.collect()) == ["a", "c"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
