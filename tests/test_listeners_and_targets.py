"""Recommendations by dot product, shared listeners, named tables and the song topic, on small rows."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from cadenza.operators import ingest, top_products
from cadenza.plans import ingest_jobs
from cadenza.plans.catalog_jobs import heavy_plays
from cadenza.sources.named import has_table, read_named, write_named


@pytest.mark.parametrize("segment", [1 << 16, 30])
def test_users_get_their_best_unplayed_songs(spark, monkeypatch, segment):
    monkeypatch.setattr(top_products, "FIRST_SEGMENT", segment)
    monkeypatch.setattr(top_products, "CHUNK", 16)
    rng = np.random.default_rng(3)
    songs = {f"s{i}é": rng.normal(0, 1 + 5 * (i % 7 == 0), 3).round(3).tolist() for i in range(200)}
    for i in range(40, 80):
        songs[f"s{i}é"] = songs["s40é"]  # Many songs at one vector tie.
    users = {f"u{i}": rng.normal(0, 1, 3).round(3).tolist() for i in range(30)} | {"zero": [0.0] * 3, "all": [1.0, 1.0, 1.0]}
    played = [(u, s) for u in users for s in rng.choice(list(songs), 15)] + [("all", s) for s in songs if s != "s3é"] + [("u1", None), (None, "s1é")]
    got = defaultdict(list)
    frames = (spark.createDataFrame(list(users.items()), "user_id string, factors array<double>"),
              spark.createDataFrame(list(songs.items()), "song_id string, factors array<double>"),
              spark.createDataFrame(played, "user_id string, song_id string"))
    for r in top_products.recommend_unplayed(*frames, 9).orderBy("user_id", "rank").collect():
        got[r["user_id"]].append((r["song_id"], r["score"]))
    heard = set(played)
    for user, u in users.items():
        best = sorted((-sum(a * b for a, b in zip(u, v)), s.encode()) for s, v in songs.items() if (user, s) not in heard)[:9]
        assert [s for s, _ in got[user]] == [s.decode() for _, s in best]
        assert [x for _, x in got[user]] == pytest.approx([-x for x, _ in best])
    assert [s for s, _ in got["all"]] in ([], ["s3é"])


def test_a_write_that_breaks_off_leaves_the_old_table(spark, tmp_path):
    target = str(tmp_path / "table")
    assert not has_table(spark, target)
    with pytest.raises(FileNotFoundError):
        read_named(spark, target)
    write_named(spark.range(3), target)
    with pytest.raises(Exception, match="broken"):
        write_named(spark.range(5).selectExpr("case when id < 4 then id else cast(raise_error('broken') as bigint) end as id"), target)
    assert read_named(spark, target).count() == 3
    write_named(read_named(spark, target).where("id > 0"), target)  # A table may be made from itself.
    write_named(spark.range(10, 12), target, "append", source="more")
    assert not write_named(spark.range(10, 12), target, "append", source="more")
    assert sorted(r["id"] for r in read_named(spark, target).collect()) == [1, 2, 10, 11]


def test_second_runs_replace_append_or_change_nothing(spark, sf0001, tmp_path):
    once = ingest_jobs.load_listening_log(spark, sf0001, str(tmp_path / "log")).count()
    assert ingest_jobs.load_listening_log(spark, sf0001, str(tmp_path / "log")).count() == once > 0
    heavy = heavy_plays(spark, sf0001, str(tmp_path / "heavy")).count()
    assert heavy_plays(spark, sf0001, str(tmp_path / "heavy")).count() == 2 * heavy > 0
    merged = sorted(ingest_jobs.merge_new_plays(spark, sf0001, str(tmp_path / "plays")).collect(), key=str)
    assert sorted(ingest_jobs.merge_new_plays(spark, sf0001, str(tmp_path / "plays")).collect(), key=str) == merged


def test_every_log_line_is_accounted_for(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/listen_lines.parquet")
    loaded = ingest_jobs.load_listening_log(spark, sf0001, str(tmp_path)).agg({"play_count": "sum"}).first()[0]
    rejected = read_named(spark, f"{tmp_path}/rejected").selectExpr("coalesce(sum(int(play_count)), 0)").first()[0]
    malformed = read_named(spark, f"{tmp_path}/malformed").count()
    rows, _ = ingest.parse_listen_lines(lines, True, ("", "NA"))
    uncounted = rows.where("user_id is null or artist_name is null or track_name is null").count()
    assert 1 + malformed + uncounted + rejected + loaded == lines.count()


def test_spellings_keep_accents_and_fold_case(spark):
    names = [("ß", " Straße"), ("ß", "STRASSE"), ("ß", "straße  "), ("t", "Iz"), ("t", "ız"), ("t", "iz"), ("t", "iz"), ("t", "\tiz"),
             ("T", "iz"), ("e", "Éa"), ("e", "éa"), ("e", "ea"), ("e", ""), (None, "x")]
    listens = spark.createDataFrame([("u", a, t) for a, t in names], "user_id string, artist_name string, track_name string")
    got = {(r["artist_name"], r["track_name"]): r["song_id"] for r in ingest.song_spellings(listens).collect()}
    assert got == {("ß", " Straße"): "ß||| Straße", ("ß", "straße  "): "ß||| Straße", ("ß", "STRASSE"): "ß|||STRASSE",
                   ("t", "Iz"): "t|||iz", ("t", "iz"): "t|||iz", ("t", "ız"): "t|||ız", ("t", "\tiz"): "t|||\tiz", ("T", "iz"): "T|||iz",
                   ("e", "Éa"): "e|||Éa", ("e", "éa"): "e|||Éa", ("e", "ea"): "e|||ea"}
