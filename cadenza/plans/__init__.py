"""Named end-to-end jobs.  Each takes ``(spark, data_dir)``, reads the input tables stored as
``<data_dir>/<table>.parquet`` and returns its result as a DataFrame.  Jobs that write tables
(triplet store, CSV exports, model and history tables) write them under a fresh folder in the
shared checkpoint location; :mod:`cadenza.operators` holds the reusable pieces with explicit
targets.  Reference SQL for the jobs whose result can be stated in SQL lies beside this module
as ``<job>.sql`` files (DuckDB dialect, one view per input table)."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Reference SQL of every job that has one, keyed by job name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
