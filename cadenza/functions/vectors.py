"""Expressions over factor vectors stored as ``array<double>``.

Distances and dot products are written element by element for a fixed length, which keeps them
inside whole-stage code generation (no lambda functions).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_k_usable(factors, k: int) -> Column:
    """The first ``k`` values of a factor list, or null when the list is null, shorter than
    ``k`` or holds a null among those values."""
    factors = _col(factors)
    head = F.slice(factors, 1, k)
    return F.when(factors.isNotNull() & (F.size(factors) >= k)
                  & (F.size(F.array_compact(head)) == k), head)


def elements(vector, k: int) -> list[Column]:
    """The ``k`` elements of an array column as separate columns (0-based)."""
    vector = _col(vector)
    return [vector.getItem(i) for i in range(k)]


def _sum(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, cols)


def squared_distance(a: list[Column], b: list[Column]) -> Column:
    """Squared Euclidean distance between two vectors given element-wise, summed left to right."""
    return _sum([(x - y) * (x - y) for x, y in zip(a, b)])


def dot(a: list[Column], b: list[Column]) -> Column:
    """Dot product of two vectors given element-wise, summed left to right."""
    return _sum([x * y for x, y in zip(a, b)])


def norm(a: list[Column]) -> Column:
    """Euclidean norm of a vector given element-wise."""
    return F.sqrt(dot(a, a))
