"""Reports over the listening log on hand-built rows."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from cadenza.operators import reports

SCHEMA = "user_id string, ts timestamp, artist_id string, artist_name string, track_id string, track_name string"


def _plays(spark, *plays):
    return spark.createDataFrame(
        [(user, ts and datetime.fromisoformat(ts).replace(tzinfo=timezone.utc), None, "A", None, track)
         for user, ts, track in plays], SCHEMA)


def test_a_pause_longer_than_the_gap_starts_a_session(spark):
    # Invented plays: around 1970, over midnight, a pause of exactly the gap, no user, no time.
    plays = _plays(spark, ("u", "1969-12-31T23:40:00", "x"), ("u", "1970-01-01T00:10:00", "y"),
                   ("u", "1970-01-01T00:10:00", "y"), ("u", "1970-01-01T00:40:01", None),
                   (None, "2020-01-01T00:00:00", "x"), ("u", None, "x"))
    got = reports.listening_sessions(plays).select(
        "user_id", F.unix_seconds("started_at").alias("a"), F.unix_seconds("ended_at").alias("b"), "plays", "songs")
    assert {tuple(r) for r in got.collect()} == {("u", -1200, 600, 3, 2), ("u", 2401, 2401, 1, 0),
                                                 (None, 1577836800, 1577836800, 1, 0)}


def test_equal_rows_are_one_play_and_repeats(spark):
    plays = _plays(spark, *[("u", "2020-01-01T23:59:59", "x")] * 3, ("u", "2020-01-01T10:00:00", None),
                   ("u", None, "x"), ("u", None, "x"))
    got = {(str(r["day"]), r["plays"], r["repeats"]) for r in reports.double_submissions(plays).collect()}
    assert got == {("2020-01-01", 4, 2), ("None", 2, 1)}
