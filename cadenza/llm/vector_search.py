"""Exact search for the largest inner products with a vector-approximation file.

The file holds every vector twice: in coarse cells, one byte a component, and exactly.  A search
scans the cells for bounds on each score and reads exact vectors from the best bound downwards
until no unread one can reach the results found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadenza.llm.tables import stored

CELLS = 64
# Queries that one task holds, and most vectors that it compares with them.
QUERY_BLOCK, VECTOR_BLOCK = 1 << 16, 1 << 20
# Fewest vectors worth a task of their own, and vectors compared at a time.
LEAST_BLOCK, CHUNK = 1 << 13, 1 << 13
# Exact vectors read at a time.
READ = 64


def scaled(vector: str, scale: int = 64) -> Column:
    """A vector as whole numbers: every component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: str) -> Column:
    """Whether a vector and all its components are present and finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(math.inf)))
    return F.col(vector).isNotNull() & ~F.coalesce(bad, F.lit(False))


def vector_file(vectors: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Write the approximation file for ``vec_id, vector`` (whole numbers) and return it with its grid.

    All components share cells of equal width between the smallest and the largest value.
    """
    grid = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("dims"),
                       F.min(F.array_min("vector")).alias("low"), F.max(F.array_max("vector")).alias("high")).first()
    low, high = grid["low"] or 0, grid["high"] or 0
    width = (high - low) // CELLS + 1
    cells = F.transform("vector", lambda x: F.floor((x - low) / width).cast("tinyint"))
    made = stored(vectors.select("vec_id", "vector", cells.alias("cells")), "vector-file")
    return made, {"n": grid["n"], "dims": max(grid["dims"] or 0, 1), "low": low, "width": width}


def matrix(column: pa.Array, dims: int, dtype: type) -> np.ndarray:
    """Rows of a list column; positions beyond the end of a short one are zero."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), dims), dtype)
    out[np.arange(dims) < lengths[:, None]] = values
    return out


class Best:
    """The ``k`` best scores of each query so far; equal scores go by vector id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.floats = vectors.astype(np.float32)
        self.scores = [np.zeros(0, np.int64)] * len(ids)
        self.found = [np.zeros(0, np.int64)] * len(ids)

    def scan(self, ids: np.ndarray, centres: np.ndarray, radius: np.ndarray, exact: np.ndarray) -> None:
        """Compare all queries with vectors in cells around ``centres``, at most ``radius`` away."""
        slack = 4e-7 * (centres.shape[1] + 2)  # Rounding of single-precision sums.
        reach = np.abs(self.floats) @ radius
        reach += slack * (np.abs(self.floats) @ (np.abs(centres).max(0, initial=0) + radius)) + 1e-3
        for start in range(0, len(self.ids), 256):
            middles = self.floats[start:start + 256] @ centres.T
            for q, middle in enumerate(middles, start):
                self._read(q, middle, reach[q], ids, exact)

    def _read(self, q: int, middle: np.ndarray, reach: float, ids: np.ndarray, exact: np.ndarray) -> None:
        k, scores, found = self.k, self.scores[q], self.found[q]
        middle[ids == self.ids[q]] = -np.inf
        least = scores[-1] if len(scores) == k else np.finfo(np.float32).min
        if len(middle) > k:  # At least k vectors score the k-th best lower bound or more.
            least = max(least, np.partition(middle, -k)[-k] - reach)
        near = np.flatnonzero(middle + reach >= least)
        near = near[np.argsort(-middle[near], kind="stable")]
        for at in range(0, len(near), READ):
            if len(scores) == k and middle[near[at]] + reach < scores[-1]:
                break
            rows = near[at:at + READ]
            scores = np.concatenate([scores, exact[rows] @ self.vectors[q]])
            found = np.concatenate([found, ids[rows]])
            order = np.lexsort((found, -scores))[:k]
            scores, found = scores[order], found[order]
        self.scores[q], self.found[q] = scores, found

    def rows(self) -> pa.RecordBatch:
        sizes = [len(s) for s in self.scores]
        return pa.RecordBatch.from_arrays(
            [np.repeat(self.ids, sizes), *[np.concatenate([*part, np.zeros(0, np.int64)]) for part in (self.found, self.scores)]],
            names=["query_id", "vec_id", "score"])


def search(queries: DataFrame, file: DataFrame, grid: dict[str, int], k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of every query, or all if fewer.

    ``queries`` are rows of the file.  Rows with a query's id are its own and no results for it; a
    repeated query id is answered once, for its smallest vector.  Repeated rows of the file are
    results of their own.  Every block of vectors meets every block of queries in one task, so a
    task holds bounded blocks however many vectors are alike.
    """
    queries = stored(queries.groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries")
    dims, low, width = grid["dims"], grid["low"], grid["width"]
    spread = min(queries.sparkSession.sparkContext.defaultParallelism, math.ceil(grid["n"] / LEAST_BLOCK))
    vector_blocks = max(1, spread, math.ceil(grid["n"] / VECTOR_BLOCK))
    query_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))

    def block(count: int, salt: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(salt), "vec_id"), F.lit(count))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    asked = queries.select(block(query_blocks, 1).alias("q"), every(vector_blocks).alias("v"), F.lit(0).alias("side"),
                           "vec_id", "vector", F.lit(None).cast("array<tinyint>").alias("cells"))
    known = file.select(every(query_blocks).alias("q"), block(vector_blocks, 2).alias("v"), F.lit(1).alias("side"),
                        "vec_id", "vector", "cells")
    met = (asked.unionByName(known).select((F.col("q") * vector_blocks + F.col("v")).alias("pair"), "side", "vec_id",
                                           "vector", "cells")
           .repartition(vector_blocks * query_blocks, "pair").sortWithinPartitions("pair", "side"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, asked, best, waiting = None, [], None, []

        def compare() -> None:
            ids, cells, exact = (np.concatenate(part) for part in zip(*waiting))
            waiting.clear()
            radius = np.full(dims, (width - 1) / 2, np.float32)
            best.scan(ids, cells * np.float32(width) + np.float32(low + (width - 1) / 2), radius, exact)

        for batch in batches:
            keys = batch["pair"].to_numpy() * 2 + batch["side"].to_numpy()
            starts = np.flatnonzero(np.diff(keys, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                part = batch.slice(start, end - start)
                ids, exact = part["vec_id"].to_numpy(), matrix(part["vector"], dims, np.int64)
                if keys[start] // 2 != pair:
                    if waiting:
                        compare()
                    if best:
                        yield best.rows()
                    pair, asked, best = keys[start] // 2, [], None
                if keys[start] % 2 == 0:
                    asked.append((ids, exact))
                    continue
                if asked:
                    best, asked = Best(*(np.concatenate(p) for p in zip(*asked)), k), []
                if best:
                    waiting.append((ids, matrix(part["cells"], dims, np.float32), exact))
                    if sum(len(w[0]) for w in waiting) >= CHUNK:
                        compare()
        if waiting:
            compare()
        if best:
            yield best.rows()

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.mapInArrow(scan, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
