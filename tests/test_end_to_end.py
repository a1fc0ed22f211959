"""End-to-end jobs without reference SQL, checked against brute force in NumPy/Python."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import numpy as np

from cadenza.plans import mllib_jobs, model_jobs
from cadenza.sources.tables import read_table

K, REG = 5, 1.0


def _scalar_als(obs, iterations=3):
    """The constant-start recurrence: every vector keeps k equal components."""
    songs = {s: 0.5 for _, s, _ in obs}
    users = {}
    for _ in range(iterations):
        num, den = defaultdict(float), defaultdict(float)
        for u, s, r in obs:
            num[u] += r * songs[s]
            den[u] += songs[s] ** 2
        users = {u: num[u] / (K * den[u] + REG) for u in num}
        num, den = defaultdict(float), defaultdict(float)
        for u, s, r in obs:
            num[s] += r * users[u]
            den[s] += users[u] ** 2
        songs = {s: num[s] / (K * den[s] + REG) for s in num}
    return users, songs


def _nearest(seed, songs, n=20):
    scored = sorted(songs, key=lambda s: (K * (songs[s] - songs[seed]) ** 2, s))
    return scored[:n]


def _same_up_to_ties(got, want, songs, seed):
    """Lists agree once songs whose distances differ by a relative 1e-9 count as tied."""
    def dist(s):
        return K * (songs[s] - songs[seed]) ** 2
    assert len(got) == len(want)
    for a, b in zip(got, want):
        if a != b:
            assert math.isclose(dist(a), dist(b), rel_tol=1e-9, abs_tol=1e-15)


def _parse_count(text):
    if text is None:
        return None
    t = text.strip(" ")
    return int(t) if re.fullmatch(r"-?[0-9]+", t) else None


def test_recommend_for_top_songs_matches_brute_force(spark, sf0001):
    counts = defaultdict(int)
    for r in read_table(spark, sf0001, "listens").collect():
        if r["user_id"] and r["artist_name"] and r["track_name"]:
            counts[(r["user_id"], f"{r['artist_name']}|||{r['track_name']}")] += 1
    obs = [(u, s, float(c)) for (u, s), c in counts.items()
           if len(u) <= 12 and len(s) <= 59 and len(str(c)) <= 3]
    _, songs = _scalar_als(obs)
    totals = defaultdict(float)
    for _, s, r in obs:
        totals[s] += r
    seeds = sorted(totals, key=lambda s: (-totals[s], s))[:5]
    got = defaultdict(list)
    for row in model_jobs.recommend_for_top_songs(spark, sf0001).collect():
        got[(row["seed_rank"], row["seed_id"])].append((row["rank"], row["song_id"]))
    assert sorted(got) == [(i + 1, s) for i, s in enumerate(seeds)]
    for (rank, seed), rows in got.items():
        listed = [s for _, s in sorted(rows)]
        _same_up_to_ties(listed, _nearest(seed, songs), songs, seed)


def test_spark_ml_als_laws(spark, sf0001):
    rows = mllib_jobs.train_als_mllib(spark, sf0001).collect()
    ratings = np.array([r["rating"] for r in rows])
    preds = np.array([r["prediction"] for r in rows])
    assert np.isfinite(preds).all()
    assert ((ratings - preds) ** 2).mean() < ratings.var()
    assert all(r["user_id"] is not None and r["song_id"] is not None for r in rows)
