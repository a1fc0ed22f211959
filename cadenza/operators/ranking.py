"""Global ordering helpers that never funnel a whole table through one task.

``global_row_number`` numbers rows 1..N in a total order: Spark range-partitions and sorts the
rows, each row's position inside its partition comes from ``monotonically_increasing_id`` (whose
low 33 bits count rows within the partition), and partition offsets come from a count per
partition, a table whose size is bounded by the number of partitions.

``first_n_by`` keeps the rows holding the n smallest values of a long column, finding the
threshold with a few histogram passes; only bucket counts (at most ``buckets`` numbers per pass)
reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import cut_lineage

_LOCAL_BITS = 33


def global_row_number(df: DataFrame, order_by: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` (bigint, 1..N) numbering the rows in the total order ``order_by``.

    Rows that tie on every ordering column get distinct, arbitrary numbers.
    """
    part = F.spark_partition_id().cast("bigint")
    ordered = (df.orderBy(*order_by)
               .withColumn("_part", part)
               .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(part, _LOCAL_BITS)))
    ordered = cut_lineage(ordered)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: a size bound that does not grow with the data volume.
    numbered = ordered.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1)).drop(
        "_part", "_local", "_offset")


def _bucket_counts(df: DataFrame, key: Column, lo: int, hi: int, width: int) -> list[tuple[int, int]]:
    exact = F.col("_k").cast("decimal(21,0)")
    bucket = F.floor((exact - F.lit(lo).cast("decimal(21,0)")) / F.lit(width).cast("decimal(21,0)"))
    rows = (df.select(key.alias("_k"))
            .where(F.col("_k").between(F.lit(lo), F.lit(hi)))
            .groupBy(bucket.cast("bigint").alias("_b"))
            .agg(F.count(F.lit(1)).alias("_n"))
            .collect())
    return sorted((int(r["_b"]), int(r["_n"])) for r in rows)


def nth_smallest(df: DataFrame, key: Column, n: int, buckets: int = 1 << 16) -> tuple[int, int] | None:
    """The n-th smallest (1-based, counting repeats) non-null value of a long expression.

    Returns ``(value, k)`` where ``k`` is the rank of the n-th row among the rows holding
    ``value`` (so ``n - k`` rows hold a smaller value), or None when there are fewer than n values.
    """
    stats = df.select(key.alias("_k")).agg(F.count("_k").alias("n"), F.min("_k").alias("lo"),
                                           F.max("_k").alias("hi")).first()
    if n < 1 or int(stats["n"]) < n:
        return None
    lo, hi = int(stats["lo"]), int(stats["hi"])
    target = n
    while hi > lo:
        width = -(-(hi - lo + 1) // buckets)
        seen = 0
        for bucket, count in _bucket_counts(df, key, lo, hi, width):
            if seen + count >= target:
                lo, hi = lo + bucket * width, min(hi, lo + bucket * width + width - 1)
                target -= seen
                break
            seen += count
    return lo, target


def first_n_by(df: DataFrame, key: Column, n: int, tiebreak: list[Column] | None = None) -> DataFrame:
    """Exactly min(n, rows with a non-null key) rows with the smallest ``key`` values.

    Rows tied on the threshold value are chosen by ``tiebreak`` ascending.
    """
    if n < 1:
        return df.limit(0)
    found = nth_smallest(df, key, n)
    if found is None:
        return df.where(key.isNotNull())
    threshold, need = found
    below = df.where(key < F.lit(threshold))
    ties = df.where(key == F.lit(threshold))
    if tiebreak:
        ties = ties.orderBy(*tiebreak)
    return below.unionByName(ties.limit(need))
