"""Seeded pseudo-random draws that depend only on a row's identity, not on partitioning.

A draw is a 64-bit xxHash of the seed, a salt and the identity columns, so the same seed and
rows give the same sample or split however the data is split into tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2 ** 53)


def row_hash(seed: int, salt: str, cols: list) -> Column:
    """Signed 64-bit hash of (seed, salt, identity columns); uniform over all longs."""
    parts = [F.lit(int(seed)).cast("bigint"), F.lit(salt)] + [F.col(c) if isinstance(c, str) else c
                                                             for c in cols]
    return F.xxhash64(*parts)


def unit_interval(seed: int, salt: str, cols: list) -> Column:
    """A uniform draw in [0, 1) from the top 53 bits of :func:`row_hash`."""
    h = row_hash(seed, salt, cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)
