"""Boundary cases of parsing, validation, encodings, history and ranking, on rows built here."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from cadenza.operators import catalog, ingest
from cadenza.operators.ranking import first_n_by, global_row_number
from cadenza.sources.csv import read_triplets_csv, write_triplets_csv
from cadenza.sources.tables import SCHEMAS

TAB = "\t"


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), SCHEMAS["listen_lines"])


def test_log_lines_parsing(spark):
    ok = TAB.join(["u1", "2025-01-01T00:00:00Z", "a1", "Artist", "t1", "Song"])
    lines = [ok, ok + "\r",                                  # a trailing CR is removed
             TAB.join(["u1", "t", "a", "Artist"]),           # 4 fields: malformed
             ok + TAB + "extra",                             # 7 fields: malformed
             TAB.join(["u1", "t", "a", "", "t1", "Song"]),   # empty artist: not counted
             TAB.join(["u2", "t", "a", "NA", "t1", '"Quoted']),  # NA and a leading quote kept
             ""]
    triplets, malformed = ingest.log_lines_to_triplets(_lines(spark, lines))
    got = {(r["user_id"], r["song_id"]): r["play_count"] for r in triplets.collect()}
    assert got == {("u1", "Artist|||Song"): 2, ("u2", 'NA|||"Quoted'): 1}
    assert sorted(r["line_no"] for r in malformed.collect()) == [2, 3, 6]


def test_listens_count_repeats_and_keep_names_exact(spark):
    rows = [("u1", None, None, "A", None, "x"), ("u1", None, None, "A", None, "x"),
            ("u1", None, None, " A", None, "x"), ("u1", None, None, None, None, "x")]
    df = spark.createDataFrame(rows, SCHEMAS["listens"])
    got = {(r["user_id"], r["song_id"]): r["play_count"]
           for r in ingest.listens_to_triplets(df).collect()}
    assert got == {("u1", "A|||x"): 2, ("u1", " A|||x"): 1}
    ids = [r["song_id"] for r in ingest.play_song_ids(df).collect()]
    assert ids == ["A|||x", "A|||x", " A|||x", None]


def test_csv_round_trip_keeps_text(spark):
    # Made-up names with the characters CSV must protect.
    rows = [("u1", 'Artist, "The"|||Song\twith tab', " 5"), ("u2", "Ñandú|||Línea\nnueva", "1"),
            (None, "", "x"), ("", None, None), ("u3", '"', " ")]
    df = spark.createDataFrame(rows, SCHEMAS["triplet_rows"])
    target = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    write_triplets_csv(df, target)
    back = sorted((tuple(r) for r in read_triplets_csv(spark, target).collect()), key=repr)
    assert back == sorted(rows, key=repr)


def test_global_row_number_is_dense_and_ordered(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("v"))
    ranked = global_row_number(df, [F.col("v").desc()]).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 5001))
    assert all(r["v"] == 5000 - r["rank"] for r in ranked)


def test_first_n_by_exact_with_ties(spark):
    df = spark.createDataFrame([(i % 10, i) for i in range(100)], "k long, id long")
    got = first_n_by(df, F.col("k"), 25, tiebreak=[F.col("id")]).collect()
    assert len(got) == 25
    assert sorted(r["k"] for r in got) == [0] * 10 + [1] * 10 + [2] * 5
    assert sorted(r["id"] for r in got if r["k"] == 2) == [2, 12, 22, 32, 42]


def test_search_orders_counts_numerically(spark):
    rows = [("u", "Copper|||x", "9"), ("u", "COPPER|||y", "10"), ("u", "tin|||z", "50"),
            ("w", "copper|||q", "x")]
    got = catalog.search_songs(spark.createDataFrame(rows, SCHEMAS["triplet_rows"]), "CoPPer")
    assert [r["song_id"] for r in got.orderBy("rank").collect()] == [
        "COPPER|||y", "Copper|||x", "copper|||q"]


def test_raw_text_readers_and_console_printer(spark):
    from cadenza.sources.logs import read_plays, read_triplet_lines
    from cadenza.streaming import print_stream
    folder = tempfile.mkdtemp(prefix="raw-")
    with open(os.path.join(folder, "log.tsv"), "w") as out:
        out.write("u1\tt\ta\tArtist\tb\tSong\nbad line\nu2\tt\ta\tArtist\tb\tSong\r\n")
    rows, malformed = read_plays(spark, folder)
    assert [r["user_id"] for r in rows.orderBy("line_no").collect()] == ["u1", "u2"]
    assert [r["line"] for r in malformed.collect()] == ["bad line"]
    with open(os.path.join(folder, "log.tsv"), "w") as out:
        out.write("u\tSOX\t3\nu\tSOY\n")
    trips, rejected = read_triplet_lines(spark, folder)
    assert [tuple(r)[1:] for r in trips.collect()] == [("u", "SOX", "3")]
    assert rejected.count() == 1
    # The console sink prints from the JVM; the run must finish cleanly.
    print_stream(spark.readStream.schema("value string").text(folder))


def test_utc_month_ignores_session_time_zone(spark):
    from cadenza.operators.reports import utc_month
    df = spark.createDataFrame([("2025-01-01T02:00:00Z",)], "s string").select(
        F.to_timestamp("s").alias("ts"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(utc_month(F.col("ts"))).first()[0] == "2025-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
