"""Column expressions shared by the jobs.  All are built-in Spark SQL functions (JVM side)."""

from cadenza.functions.text import (SONG_SEPARATOR, parse_count, song_id, strip_one_cr,
                                    strip_control, split_tabs, non_empty)
from cadenza.functions.vectors import (first_k_usable, squared_distance, dot, norm)
from cadenza.functions.hashing import row_hash, unit_interval

__all__ = [
    "SONG_SEPARATOR", "parse_count", "song_id", "strip_one_cr", "strip_control", "split_tabs",
    "non_empty", "first_k_usable", "squared_distance", "dot", "norm", "row_hash", "unit_interval",
    
]
