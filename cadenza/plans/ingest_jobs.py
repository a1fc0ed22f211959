"""Ingest jobs: logs and raw lines to triplets, CSV exports, the validated triplet store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.text import parse_count
from cadenza.operators import catalog, ingest, validate
from cadenza.operators.ranking import first_n_by
from cadenza.session import cut_lineage, run_folder
from cadenza.sources.csv import read_triplets_csv, write_triplets_csv
from cadenza.sources.named import has_table, read_named, write_named
from cadenza.sources.tables import TABLE_NAMES, read_table, write_any

# Size of the development subset cut from the head of the raw triplet dump.
HEAD_LINES = 200_000


def listens_to_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per user and song from the structured log, written to the triplet table."""
    triplets = ingest.listens_to_triplets(read_table(spark, data_dir, "listens"))
    target = run_folder(spark, "triplets")
    write_any(triplets, target, "overwrite")
    return spark.read.parquet(target)


def play_song_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play as ``(user_id, song_id)``; the song id is null when a name is missing."""
    return ingest.play_song_ids(read_table(spark, data_dir, "listens"))


def log_lines_to_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tab-separated log lines to triplets; malformed lines go to a quarantine table and the
    triplets are exported as CSV with header ``user,song,count``."""
    lines = read_table(spark, data_dir, "listen_lines")
    triplets, malformed = ingest.log_lines_to_triplets(lines)
    out = run_folder(spark, "log-lines")
    write_any(malformed, f"{out}/malformed", "overwrite")
    write_any(triplets, f"{out}/triplets", "overwrite")
    stored = spark.read.parquet(f"{out}/triplets")
    write_triplets_csv(stored, f"{out}/triplets_csv")
    return stored


def _triplet_lines_to_csv(spark: SparkSession, lines: DataFrame, name: str) -> DataFrame:
    rows, rejected = ingest.parse_triplet_lines(lines)
    out = run_folder(spark, name)
    write_any(rejected, f"{out}/rejected", "overwrite")
    write_any(rows, f"{out}/rows", "overwrite")
    stored = spark.read.parquet(f"{out}/rows")
    # Range-partitioned sort: the CSV part files follow line order.
    write_triplets_csv(stored.orderBy("line_no"), f"{out}/csv")
    return stored


def triplet_lines_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw triplet lines to one CSV data set; lines without three fields are rejected."""
    return _triplet_lines_to_csv(spark, read_table(spark, data_dir, "triplet_lines"), "triplet-csv")


def triplet_lines_head_to_csv(spark: SparkSession, data_dir: str, n: int = HEAD_LINES) -> DataFrame:
    """The first ``n`` raw triplet lines (smallest line numbers) to CSV, as a development
    subset; rejected lines among them are not replaced by later ones."""
    lines = read_table(spark, data_dir, "triplet_lines")
    head = first_n_by(lines, F.col("line_no"), n)
    return _triplet_lines_to_csv(spark, head, "triplet-head-csv")


def triplets_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write triplets as CSV with a header and read them back as text, unchanged."""
    rows = read_table(spark, data_dir, "triplet_rows")
    target = run_folder(spark, "triplets-csv")
    write_triplets_csv(rows, target)
    return read_triplets_csv(spark, target)


def load_triplets(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Replace the triplet store with the rows within the length limits; rejected rows are
    reported with their field lengths.  Both tables lie in ``out``."""
    rows = read_table(spark, data_dir, "triplet_rows")
    out = out or run_folder(spark, "triplet-store")
    write_named(validate.load_rejects(rows), f"{out}/rejected")
    write_named(validate.valid_triplets(rows), f"{out}/triplets")
    return read_named(spark, f"{out}/triplets")


def load_listening_log(spark: SparkSession, data_dir: str, out: str | None = None, skip_first: bool = True,
                       missing: tuple[str, ...] = ("", "NA")) -> DataFrame:
    """Load a raw log export into the triplet table at ``out/triplets``, replacing what it held.

    Malformed lines go to ``out/malformed``, triplets over the length limits to ``out/rejected``.
    """
    out = out or run_folder(spark, "listening-log")
    rows, malformed = ingest.parse_listen_lines(read_table(spark, data_dir, "listen_lines"), skip_first, missing)
    counted = cut_lineage(ingest.listens_to_triplets(rows))
    as_text = counted.withColumn("play_count", F.col("play_count").cast("string"))
    write_named(malformed, f"{out}/malformed")
    write_named(validate.load_rejects(as_text), f"{out}/rejected")
    write_named(validate.valid_triplets(as_text).withColumn("play_count", F.col("play_count").cast("long")), f"{out}/triplets")
    return read_named(spark, f"{out}/triplets")


def merge_song_spellings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every spelling of a song with the id they share; triplets by that id are written to ``out``."""
    listens = read_table(spark, data_dir, "listens")
    spellings = cut_lineage(ingest.song_spellings(listens))
    # Plays are counted by spelling first, so a song with many plays is a few rows in the join.
    by_user = listens.where("user_id <> ''").groupBy("user_id", "artist_name", "track_name").agg(F.count(F.lit(1)).alias("n"))
    triplets = (by_user.join(spellings.drop("plays"), ["artist_name", "track_name"])
                .groupBy("user_id", "song_id").agg(F.sum("n").alias("play_count")))
    write_named(triplets, out or run_folder(spark, "merged-triplets"))
    return spellings


def merge_new_plays(spark: SparkSession, data_dir: str, out: str | None = None, log: str = "listens") -> DataFrame:
    """Add the plays of a new log to the triplet table at ``out/triplets``, which starts as the stored one.

    A log that the table already has, by its name ``log``, changes nothing.  Stored rows that cannot
    take part are reported in ``out/rejected``.
    """
    out = out or run_folder(spark, "merged-plays")
    target = f"{out}/triplets"
    if has_table(spark, target):
        stored = read_named(spark, target)
    else:
        rows = read_table(spark, data_dir, "triplet_rows")
        typed = validate.typed_triplets(rows)
        stored = typed.where("user_id is not null and song_id is not null and play_count is not null")
        usable = F.col("user_id").isNotNull() & F.col("song_id").isNotNull() & parse_count("play_count").isNotNull()
        write_named(rows.where(~usable), f"{out}/rejected")
    new = ingest.listens_to_triplets(read_table(spark, data_dir, "listens"))
    merged = stored.unionByName(new).groupBy("user_id", "song_id").agg(F.sum("play_count").alias("play_count"))
    write_named(merged, target, source=log)
    return read_named(spark, target)


def rejected_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing the length limits or holding a count that is not a whole number."""
    return validate.rejected_triplets(read_table(spark, data_dir, "triplet_rows"))


def typed_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triplets with a numeric count; rows whose count does not parse are reported."""
    rows = read_table(spark, data_dir, "triplet_rows")
    write_any(validate.unparsed_counts(rows), run_folder(spark, "unparsed-counts"), "overwrite")
    return validate.typed_triplets(rows)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every input table."""
    return catalog.row_counts({name: read_table(spark, data_dir, name) for name in TABLE_NAMES})
