"""From raw listening logs to ``(user, song, count)`` triplets.

Parsing is done on text lines with ``split``; a line is valid only with the exact number of
tab-separated fields, quotes are literal and nothing is treated as a header.  Counting is one
``groupBy`` whose partial aggregation runs before the shuffle, so a very popular song or user
only sends one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.text import non_empty, song_id, split_tabs, strip_control, strip_one_cr

LISTEN_FIELDS = ("user_id", "ts", "artist_id", "artist_name", "track_id", "track_name")
TRIPLET_FIELDS = ("user_id", "song_id", "play_count")


def play_song_ids(listens: DataFrame) -> DataFrame:
    """One row per play: ``user_id`` and ``song_id`` (null when artist or track is missing)."""
    return listens.select("user_id", song_id("artist_name", "track_name").alias("song_id"))


def counted_plays(listens: DataFrame) -> DataFrame:
    """Plays that count: user, artist and track all present and non-empty."""
    return (listens.where(non_empty("user_id") & non_empty("artist_name") & non_empty("track_name"))
            .select("user_id", song_id("artist_name", "track_name").alias("song_id")))


def count_plays(plays: DataFrame) -> DataFrame:
    """Triplets: plays per ``(user_id, song_id)``; every repeated play counts."""
    return plays.groupBy("user_id", "song_id").agg(F.count(F.lit(1)).alias("play_count"))


def listens_to_triplets(listens: DataFrame) -> DataFrame:
    return count_plays(counted_plays(listens))


def split_lines(lines: DataFrame, n_fields: int) -> tuple[DataFrame, DataFrame]:
    """Split ``(line_no, line)`` rows on tabs after removing one trailing carriage return.

    Returns ``(valid, malformed)``: valid rows carry ``line_no`` and a ``fields`` array of exactly
    ``n_fields`` texts; malformed rows keep ``line_no``, ``line`` and their field count.
    """
    parts = lines.select("line_no", "line", split_tabs(strip_one_cr("line")).alias("fields"))
    ok = F.size("fields") == n_fields
    valid = parts.where(ok).select("line_no", "fields")
    malformed = parts.where(~ok).select("line_no", "line", F.size("fields").alias("n_fields"))
    return valid, malformed


def parse_listen_lines(lines: DataFrame, skip_first: bool = False,
                       missing: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Six-field log lines as listen rows (time kept as text) and the malformed lines.

    With ``skip_first`` the line with the smallest number is a header and left out.  Fields that
    are exactly one of the ``missing`` texts become null.
    """
    if skip_first:
        header = lines.agg(F.min("line_no")).first()[0]
        lines = lines.where(F.col("line_no") > header) if header is not None else lines
    valid, malformed = split_lines(lines, len(LISTEN_FIELDS))

    def field(i: int):
        text = F.col("fields")[i]
        return F.when(~text.isin(*missing), text) if missing else text

    rows = valid.select("line_no", *[field(i).alias(name) for i, name in enumerate(LISTEN_FIELDS)])
    return rows, malformed


def log_lines_to_triplets(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Triplets from raw log lines, and the quarantined malformed lines."""
    rows, malformed = parse_listen_lines(lines)
    return listens_to_triplets(rows), malformed


def parse_triplet_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Three-field triplet lines as text ``(line_no, user_id, song_id, play_count)`` rows, and
    the rejected lines."""
    valid, rejected = split_lines(lines, len(TRIPLET_FIELDS))
    rows = valid.select("line_no", *[F.col("fields")[i].alias(name)
                                     for i, name in enumerate(TRIPLET_FIELDS)])
    return rows, rejected


def song_messages(lines: DataFrame, key: str = "song") -> DataFrame:
    """Song messages from raw triplet lines: the second field, trimmed of characters with code
    32 or below, under a constant key.  Lines with fewer than two fields give no message."""
    fields = split_tabs("line")
    return (lines.where(F.size(fields) >= 2)
            .select("line_no", F.lit(key).alias("msg_key"),
                    strip_control(fields[1]).alias("msg_value")))


def song_spellings(listens: DataFrame) -> DataFrame:
    """``artist_name, track_name, song_id, plays`` for every spelling of a song among counted plays.

    Spellings with the same artist, and track names equal but for outer spaces and letter case, are
    one song, named by its most played spelling.
    """
    counted = listens.where(non_empty("user_id") & non_empty("artist_name") & non_empty("track_name"))
    spellings = (counted.groupBy("artist_name", "track_name").agg(F.count(F.lit(1)).alias("plays"))
                 .withColumn("_song", F.lower(F.trim("track_name"))))
    best = spellings.groupBy("artist_name", "_song").agg(
        F.min(F.struct(-F.col("plays"), "track_name"))["track_name"].alias("_best"))
    return spellings.join(best, ["artist_name", "_song"]).select(
        "artist_name", "track_name", song_id("artist_name", "_best").alias("song_id"), "plays")
