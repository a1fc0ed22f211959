"""Exact search for the songs with the largest predicted play counts of every user.

A prediction is the dot product of a user's and a song's vector, so it is at most the product of
their lengths.  Songs are compared in segments of falling length, and a user is done once no
song left is long enough to beat the worst one found.  Each segment meets blocks of users, whose
size is bounded, so the work needs no cross join and no table passes through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.vectors import norm
from cadenza.operators.ids import dense_ids
from cadenza.operators.ranking import global_row_number
from cadenza.session import cut_lineage

# Users in a block, songs in the first and in the largest segment, and songs scored at a time.
USER_BLOCK = 1 << 13
FIRST_SEGMENT, LARGEST_SEGMENT = 1 << 16, 1 << 20
CHUNK = 1 << 12
# Relative margin on a length for rounding.
MARGIN = 1e-9
COLUMNS = ["user_id", "factors", "songs", "scores", "done"]
STATE = "user_id string, factors array<double>, songs array<int>, scores array<double>, done boolean"


def best_products(users: pd.DataFrame, songs: pd.DataFrame, k: int, longest_left: float | None) -> pd.DataFrame:
    """Merge a segment of songs into the ``k`` best ones of each user; equal scores go by song number."""
    songs = songs.sort_values("length", ascending=False)
    numbers, lengths = songs["number"].to_numpy(np.int64), songs["length"].to_numpy()
    vectors = np.stack(songs["factors"]) if len(songs) else np.zeros((0, 1))
    place = np.argsort(numbers)
    rows = []
    for user_id, own, played, found, scores in zip(*[users[c] for c in ("user_id", "factors", "played", "songs", "scores")]):
        own = np.asarray(own)
        reach = math.sqrt(sum(x * x for x in own)) * (1 + MARGIN)
        out = np.zeros(len(numbers), bool)
        if played is not None and len(played):
            out[place[np.searchsorted(numbers, np.asarray(played), sorter=place)]] = True
        found, scores = np.asarray(found, np.int64), np.asarray(scores, float)
        for at in range(0, len(numbers), CHUNK):
            if len(scores) == k and scores[-1] > reach * lengths[at]:
                break
            part = vectors[at:at + CHUNK]
            # Added up in one order, so equal vectors have equal scores.
            new = sum(own[i] * part[:, i] for i in range(len(own)))
            least = scores[-1] if len(scores) == k else -np.inf
            near = np.flatnonzero((new >= least) & ~out[at:at + CHUNK])
            found, scores = np.concatenate([found, numbers[at:at + CHUNK][near]]), np.concatenate([scores, new[near]])
            order = np.lexsort((found, -scores))[:k]
            found, scores = found[order], scores[order]
        done = longest_left is None or len(scores) == k and scores[-1] > reach * longest_left
        rows.append((user_id, own, found.astype(np.int32), scores, bool(done)))
    return pd.DataFrame(rows, columns=COLUMNS)


def _comparison(k: int, longest_left: float | None) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    return lambda users, songs: best_products(users, songs, k, longest_left) if len(users) else pd.DataFrame(columns=COLUMNS)


def recommend_unplayed(users: DataFrame, songs: DataFrame, played: DataFrame, k: int) -> DataFrame:
    """``user_id, rank, song_id, score``: each user's ``k`` songs with the highest dot product.

    ``users`` (``user_id, factors``) and ``songs`` (``song_id, factors``) have one row per id;
    songs that ``played`` (``user_id, song_id``) lists for a user are left out.
    """
    ids = dense_ids(songs.select("song_id"), "song").select(F.col("name").alias("song_id"), F.col("idx").alias("number"))
    dims = users.select(F.size("factors")).first()
    if dims is None:
        return users.sparkSession.createDataFrame([], "user_id string, rank int, song_id string, score double")
    length = norm([F.col("factors")[i] for i in range(dims[0])])
    ranked = cut_lineage(global_row_number(songs.join(ids, "song_id").withColumn("length", length),
                                           [F.col("length").desc(), F.col("number").asc()], "place"))
    n_songs, start, size, answers = ranked.count(), 0, FIRST_SEGMENT, []
    left = users.select("user_id", "factors", F.array().cast("array<int>").alias("songs"),
                        F.array().cast("array<double>").alias("scores"))
    while start < n_songs and not left.isEmpty():
        segment = ranked.where(F.col("place").between(start + 1, start + size))
        beyond = ranked.where(F.col("place") == start + size + 1).select("length").first()
        longest_left = beyond and beyond["length"]
        # At most one entry for each song of the segment.
        heard = (played.join(segment.select("song_id", "number"), "song_id").groupBy("user_id")
                 .agg(F.collect_set("number").alias("played")))
        blocks = max(math.ceil(left.count() / USER_BLOCK), users.sparkSession.sparkContext.defaultParallelism)
        asked = left.join(heard, "user_id", "left").withColumn("block", F.pmod(F.xxhash64("user_id"), F.lit(blocks)))
        met = segment.select("number", "length", "factors", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))

        state = cut_lineage(asked.groupBy("block").cogroup(met.groupBy("block")).applyInPandas(_comparison(k, longest_left), STATE))
        answers.append(state.where("done"))
        left = state.where("not done").drop("done")
        start, size = start + size, min(4 * size, LARGEST_SEGMENT)
    found = answers[0] if answers else left.withColumn("done", F.lit(True)).limit(0)
    for more in answers[1:]:
        found = found.unionByName(more)
    pairs = found.select("user_id", F.posexplode(F.arrays_zip("songs", "scores")).alias("place", "of"))
    return (pairs.select("user_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("of.songs").alias("number"),
                         F.col("of.scores").alias("score"))
            .join(ids, "number").select("user_id", "rank", "song_id", "score"))
