"""Seeded sampling and random splits that do not depend on partitioning.

Every draw is a hash of the seed and the row's identity columns (its content and its number among
equal rows, see :func:`numbered_copies`), so the same seed picks the same rows on any cluster
layout, and repeated identical rows are drawn separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.hashing import row_hash, unit_interval
from cadenza.functions.text import parse_count
from cadenza.operators.joins import join_small
from cadenza.operators.ranking import first_n_by
from cadenza.session import cut_lineage

# Equal rows that are numbered at a time.
COPY_BLOCK = 1 << 16
# How much larger than the sample the pool is from which an exact sample is picked.
POOL = 2.0
# Most hashes of drawn rows that are sent to every task.
HASHES_SENT = 1 << 22


def numbered_copies(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``, which numbers equal rows from 1.

    Equal rows are counted, which combines them before the shuffle, and then written out again in
    blocks, so a row repeated very often never gathers in one task's memory.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    blocks = counted.withColumn("_from", F.explode(F.sequence(F.lit(1), F.col("_n"), F.lit(COPY_BLOCK))))
    last = F.least(F.col("_n"), F.col("_from") + F.lit(COPY_BLOCK - 1))
    return blocks.select(*df.columns, F.explode(F.sequence("_from", last)).alias(name))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, identity: list[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.where(unit_interval(seed, "sample", identity) < F.lit(float(fraction)))


def random_split(df: DataFrame, parts: int, seed: int, identity: list[str],
                 name: str = "split") -> DataFrame:
    """Tag each row with a split number in ``0..parts-1``, each equally likely."""
    u = unit_interval(seed, "split", identity)
    return df.withColumn(name, F.least(F.floor(u * F.lit(parts)).cast("int"), F.lit(parts - 1)))


def exact_sample(df: DataFrame, n: int, seed: int, identity: list[str], total: int | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, uniformly without replacement; ``total`` is the number of rows, if known.

    Rows are ranked by a seeded 64-bit hash of their identity.  A pool of the rows with the smallest
    hashes is stored once; the n-th smallest is found there with histogram passes (only bucket counts
    reach the driver).  A pool that turns out too small is drawn again, larger.
    """
    key = row_hash(seed, "exact", identity)
    total = df.count() if total is None else total
    share = POOL * n / total if total else 1.0
    while share < 1.0:
        pool = cut_lineage(df.where(key < F.lit(int(share * 2 ** 64) - 2 ** 63)))
        if pool.count() >= n:
            return first_n_by(pool, key, n, tiebreak=[F.col(c) for c in identity])
        share *= 2
    return first_n_by(df, key, n, tiebreak=[F.col(c) for c in identity])


def exact_rows(df: DataFrame, content: Column, n: int, seed: int, total: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows of ``df``, drawn by ``content``, a hash of the whole row.

    Only the hashes are counted, numbered and drawn; whole rows are read again for those drawn.
    Different rows may share a hash: they are then numbered one after another.
    """
    hashes = numbered_copies(df.select(content.alias("_content")), "_copy")
    drawn = cut_lineage(exact_sample(hashes, n, seed, ["_content", "_copy"], total).select("_content", "_copy"))
    rows = join_small(df.withColumn("_content", content), drawn.select("_content").distinct(), "_content", "left_semi", HASHES_SENT)
    counted = rows.groupBy("_content", *df.columns).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_content").orderBy(*df.columns).rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (placed.join(drawn, "_content").where((F.col("_copy") > F.col("_before")) & (F.col("_copy") <= F.col("_before") + F.col("_n")))
            .select(*df.columns))


def sample_ids(ids: DataFrame, n: int, seed: int, identity: list[str]) -> DataFrame:
    """About ``n`` rows: each kept with probability ``min(1, n / rows)``."""
    total = ids.count()
    fraction = 1.0 if total == 0 else min(1.0, n / total)
    return ids.where(unit_interval(seed, "seeds", identity) < F.lit(fraction))


def split_totals(split: DataFrame, parts: int) -> DataFrame:
    """Per split: sum of parsed counts (0 if none) and row count; every split listed."""
    sums = split.groupBy("split").agg(
        F.coalesce(F.sum(parse_count("play_count")), F.lit(0)).cast("bigint").alias("plays"),
        F.count(F.lit(1)).alias("rows"))
    all_parts = split.sparkSession.range(parts).select(F.col("id").cast("int").alias("split"))
    return all_parts.join(sums, "split", "left").select(
        "split", F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
