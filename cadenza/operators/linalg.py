"""Small dense linear algebra as column expressions.

``solve_spd`` solves ``(G + reg * I) x = b`` for a symmetric positive-definite ``k x k`` system
held in the columns of each row, by a Cholesky factorization.  Every factor entry becomes its
own column, one stage at a time, so the generated code stays linear in the number of entries
and the work stays inside Spark's generated code (no Python per row).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def gram_name(i: int, j: int) -> str:
    """Column holding entry (i, j), i >= j, of a per-row symmetric matrix."""
    return f"_G{max(i, j)}_{min(i, j)}"


def rhs_name(i: int) -> str:
    return f"_b{i}"


def _sum(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, cols) if cols else F.lit(0.0)


def solve_spd(df: DataFrame, k: int, reg: float, out: str = "factors") -> DataFrame:
    """Add ``out`` (array of k doubles) solving ``(G + reg I) x = b`` per row.

    ``df`` holds ``gram_name(i, j)`` for i >= j and ``rhs_name(i)``; these and the helper columns
    are dropped from the result.
    """
    def L(i, j):
        return F.col(f"_L{i}_{j}")

    cur = df
    for j in range(k):
        diag = F.col(gram_name(j, j)) + F.lit(float(reg)) - _sum([L(j, m) * L(j, m) for m in range(j)])
        cur = cur.withColumn(f"_L{j}_{j}", F.sqrt(diag))
        below = {f"_L{i}_{j}": (F.col(gram_name(i, j)) - _sum([L(i, m) * L(j, m) for m in range(j)]))
                 / L(j, j) for i in range(j + 1, k)}
        if below:
            cur = cur.withColumns(below)
    for i in range(k):
        y = (F.col(rhs_name(i)) - _sum([L(i, m) * F.col(f"_y{m}") for m in range(i)])) / L(i, i)
        cur = cur.withColumn(f"_y{i}", y)
    for i in reversed(range(k)):
        x = (F.col(f"_y{i}") - _sum([L(m, i) * F.col(f"_x{m}") for m in range(i + 1, k)])) / L(i, i)
        cur = cur.withColumn(f"_x{i}", x)
    cur = cur.withColumn(out, F.array(*[F.col(f"_x{i}") for i in range(k)]))
    helpers = ([gram_name(i, j) for i in range(k) for j in range(i + 1)]
               + [rhs_name(i) for i in range(k)]
               + [f"_L{i}_{j}" for i in range(k) for j in range(i + 1)]
               + [f"_y{i}" for i in range(k)] + [f"_x{i}" for i in range(k)])
    return cur.drop(*helpers)


def normal_equation_sums(vec: Column, rating: Column, k: int) -> list[Column]:
    """Aggregates of one ``agg``: the Gram sums sum(v_i v_j) and the right-hand sums
    sum(r v_i), named for :func:`solve_spd`."""
    v = [vec.getItem(i) for i in range(k)]
    gram = [F.sum(v[i] * v[j]).alias(gram_name(i, j)) for i in range(k) for j in range(i + 1)]
    rhs = [F.sum(rating * v[i]).alias(rhs_name(i)) for i in range(k)]
    return gram + rhs
