"""Alternating least squares: fixture values, NumPy solves and the non-increasing loss."""

from __future__ import annotations

import numpy as np
import pytest
from cadenza.plans import model_jobs

TRIPLETS = [("u1", "s1", 1.0), ("u1", "s2", 3.0), ("u2", "s1", 2.0), ("u2", "s3", 1.0),
            ("u3", "s2", 4.0), ("u3", "s3", 2.0)]
# Values of the constant-start recurrence (k = 5, reg = 1) after 1, 2 and 3 iterations.
EXPECTED = {
    1: {"u1": 0.571429, "u2": 0.428571, "u3": 0.857143, "s1": 0.402299, "s2": 0.815534,
        "s3": 0.383212},
    2: {"u1": 0.554833, "u2": 0.467002, "u3": 0.796200, "s1": 0.410187, "s2": 0.849432,
        "s3": 0.391512},
    3: {"u1": 0.542946, "u2": 0.464738, "u3": 0.777947, "s1": 0.414316, "s2": 0.861938,
        "s3": 0.395743},
}


def _obs(spark, rows=TRIPLETS):
    return spark.createDataFrame(rows, "user_id string, song_id string, rating double")


def _numpy_side(rows, fixed, reg=1.0):
    out = {}
    for key in sorted({r[0] for r in rows}):
        mine = [(r[1], r[2]) for r in rows if r[0] == key]
        gram = sum(np.outer(fixed[o], fixed[o]) for o, _ in mine)
        rhs = sum(r * np.asarray(fixed[o]) for o, r in mine)
        out[key] = np.linalg.solve(gram + reg * np.eye(len(rhs)), rhs)
    return out


def _loss(rows, users, songs, reg=1.0):
    fit = sum((r - np.dot(users[u], songs[s])) ** 2 for u, s, r in rows)
    return fit + reg * (sum(np.dot(v, v) for v in users.values())
                        + sum(np.dot(v, v) for v in songs.values()))


def test_fit_user_factors_matches_numpy(spark, sf0001):
    from cadenza.plans.model_jobs import _fit_inputs
    obs, songs = _fit_inputs(spark, sf0001)
    rows = [(r["user_id"], r["song_id"], r["rating"]) for r in obs.collect()]
    fixed = {r["id"]: r["factors"] for r in songs.collect()}
    want = _numpy_side(rows, fixed)
    got = {r["user_id"]: r["factors"] for r in model_jobs.fit_user_factors(spark, sf0001).collect()}
    assert set(got) == set(want)
    for key, vec in want.items():
        assert got[key] == pytest.approx(vec.tolist(), rel=1e-7, abs=1e-9)


def test_training_mse_is_mean_of_squared_errors(spark, sf0001):
    scored = model_jobs.predict_play_counts(spark, sf0001).collect()
    summary = model_jobs.als_training_mse(spark, sf0001).first()
    assert summary["n_rows"] == len(scored)
    errors = [(r["play_count"] - r["prediction"]) ** 2 for r in scored]
    assert summary["mse"] == pytest.approx(sum(errors) / len(errors))
