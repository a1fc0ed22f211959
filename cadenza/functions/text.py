"""Text parsing expressions: song ids, play counts and tab-separated log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Joins artist and track into a song id: "<artist>|||<track>".
SONG_SEPARATOR = "|||"

# A play count is an optional minus sign and ASCII digits once surrounding spaces are removed.
_COUNT_PATTERN = r"\A-?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def non_empty(c) -> Column:
    """True when the text is neither null nor the empty string."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def song_id(artist, track) -> Column:
    """Song id from artist and track names, exactly as stored; null if either is null or empty."""
    artist, track = _col(artist), _col(track)
    return F.when(non_empty(artist) & non_empty(track),
                  F.concat(artist, F.lit(SONG_SEPARATOR), track))


def parse_count(c) -> Column:
    """Parse a count text as a 64-bit integer; null when it is not a whole number or overflows.

    Only spaces (code 32) are trimmed; tabs or other characters make the text invalid.
    """
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(_COUNT_PATTERN), trimmed.try_cast("bigint"))


def strip_one_cr(c) -> Column:
    """Remove a single trailing carriage return, nothing else."""
    c = _col(c)
    return F.when(c.endswith(F.lit("\r")), c.substr(F.lit(1), F.length(c) - F.lit(1))).otherwise(c)


def strip_control(c) -> Column:
    """Remove leading and trailing characters whose code is 32 or below."""
    return F.regexp_replace(_col(c), r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def split_tabs(c) -> Column:
    """Split a line on tab characters, keeping empty fields (also trailing ones)."""
    return F.split(_col(c), "\t", -1)
