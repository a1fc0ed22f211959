"""Reports over the catalogue: each user's favourite songs, monthly plays and ingest quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.messages import decode_request_value
from cadenza.functions.text import non_empty, parse_count, song_id, split_tabs, strip_one_cr
from cadenza.functions.vectors import first_k_usable
from cadenza.operators.validate import fits_limits

# Songs kept per user by the favourites report.
USER_TOP = 10
# Longest pause within a listening session.
SESSION_GAP_MINUTES = 30


def user_top_songs(triplets: DataFrame, n: int = USER_TOP) -> DataFrame:
    """Each user's ``n`` most played songs: parsed counts summed per (user, song), ranked by
    plays descending then song id.  ``row_number() <= n`` keeps a per-task top-n before the
    shuffle, so a user with a huge history does not gather all of it in one task."""
    plays = (triplets.select("user_id", "song_id", parse_count("play_count").alias("n"))
             .where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull()
                    & F.col("n").isNotNull())
             .groupBy("user_id", "song_id").agg(F.sum("n").cast("bigint").alias("plays")))
    order = Window.partitionBy("user_id").orderBy(F.col("plays").desc(), F.col("song_id"))
    return (plays.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("user_id", F.col("rank").cast("int").alias("rank"), "song_id", "plays"))


def utc_month(ts) -> F.Column:
    """``yyyy-MM`` of a timestamp in UTC, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM")


def monthly_song_plays(listens: DataFrame) -> DataFrame:
    """Counted plays per song and calendar month (UTC); plays without a time have month null."""
    counted = listens.where(non_empty("user_id") & non_empty("artist_name")
                            & non_empty("track_name"))
    return counted.groupBy(utc_month(F.col("ts")).alias("month"),
                           F.concat("artist_name", F.lit("|||"), "track_name").alias("song_id")) \
        .agg(F.count(F.lit(1)).alias("plays"))


def double_submissions(listens: DataFrame) -> DataFrame:
    """Plays per UTC day and how many of them repeat another row in every column.

    Of n equal rows one is the play and n - 1 are repeats; rows without a time have day null.
    """
    day = F.to_date(F.to_utc_timestamp("ts", F.current_timezone()))
    return (listens.groupBy(*listens.columns).agg(F.count(F.lit(1)).alias("_n"))
            .groupBy(day.alias("day")).agg(F.sum("_n").alias("plays"), F.sum(F.col("_n") - 1).alias("repeats")))


def listening_sessions(listens: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Each user's plays in sessions: a pause longer than ``gap_minutes`` starts a new one.

    Plays are first merged into time slots as long as the gap.  Two plays in one slot always share
    a session, so only slots are put in order, however often a user played.
    """
    gap = gap_minutes * 60_000_000
    micros = F.unix_micros("ts")
    song = F.when(non_empty("user_id") & non_empty("artist_name") & non_empty("track_name"),
                  song_id("artist_name", "track_name"))
    plays = (listens.where(F.col("ts").isNotNull())
             .groupBy("user_id", (micros - F.pmod(micros, F.lit(gap))).alias("slot"), song.alias("song_id"))
             .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n")))
    slots = plays.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    before = F.lag("last").over(in_order)
    starts = F.when(before.isNull() | (F.unix_micros("first") - F.unix_micros(before) > gap), F.col("first"))
    sessions = (slots.withColumn("_start", starts)
                .select(F.col("user_id").alias("_user"), F.col("slot").alias("_slot"),
                        F.last("_start", ignorenulls=True).over(in_order).alias("started_at")))
    same = F.col("user_id").eqNullSafe(F.col("_user")) & (F.col("slot") == F.col("_slot"))
    return (plays.join(sessions, same).groupBy("user_id", "started_at")
            .agg(F.max("last").alias("ended_at"), F.sum("n").alias("plays"),
                 F.count_distinct("song_id").alias("songs")))


def _outcomes(df: DataFrame, source: str, outcome) -> DataFrame:
    return df.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(source).alias("source"), "outcome", "rows")


def ingest_quality(listen_lines: DataFrame, triplet_lines: DataFrame, triplet_rows: DataFrame,
                   song_requests: DataFrame, song_vectors: DataFrame,
                   fm_examples: DataFrame) -> DataFrame:
    """Rows per outcome of every ingest check, one row per (source, outcome) that occurs."""
    log_fields = split_tabs(strip_one_cr("line"))
    log = F.when(F.size(log_fields) != 6, "malformed").when(
        non_empty(log_fields[0]) & non_empty(log_fields[3]) & non_empty(log_fields[5]),
        "counted").otherwise("not counted")
    trip_fields = split_tabs(strip_one_cr("line"))
    trip = F.when(F.size(trip_fields) == 3, "accepted").otherwise("rejected")
    rows = (F.when(~fits_limits(), "length")
            .when(parse_count("play_count").isNull(), "count").otherwise("ok"))
    ts, _ = decode_request_value("msg_value")
    req = F.when(F.col("msg_key").isNotNull() & ts.isNotNull(), "valid").otherwise("malformed")
    vec = (F.when(first_k_usable("factors", 5).isNotNull(), "usable")
           .when(F.col("factors").isNull(), "null list")
           .when(F.size("factors") < 5, "too short").otherwise("null value"))
    ex = F.when(F.size("indices") == F.size("values"), "accepted").otherwise("rejected")
    parts = [_outcomes(listen_lines, "listen_lines", log),
             _outcomes(triplet_lines, "triplet_lines", trip),
             _outcomes(triplet_rows, "triplet_rows", rows),
             _outcomes(song_requests, "song_requests", req),
             _outcomes(song_vectors, "song_vectors", vec),
             _outcomes(fm_examples, "fm_examples", ex)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
