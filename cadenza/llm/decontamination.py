"""Benchmark passages in documents, by a prefix-filtered join on rare shingles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.tables import ascii_lower, join_stored, stored, text_key

WINDOW_WORDS, SHINGLE_WORDS = 10, 3
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.coalesce(F.array_remove(F.split(text, BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def _shingles(words: str, size: int) -> Column:
    """Hashes of all runs of ``size`` words, by position."""
    run = [lambda i, k=k: F.get(F.col(words), i + k) for k in range(1, size)]
    return F.transform(F.col(words), lambda w, i: F.xxhash64(F.lit(size), w, *[f(i) for f in run]))


def benchmark_windows(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``item_id, words``: all runs of ``window`` words of every item, or its words if it has fewer."""
    words = items.select(F.col("item_id"), _words(ascii_lower(F.col("text"))).alias("_w")).where(F.size("_w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("_w") - window + 1, F.lit(1)))
    return (words.select("item_id", "_w", F.explode(starts).alias("_s"))
            .select("item_id", F.slice("_w", F.col("_s"), F.lit(window)).alias("words")).distinct())


def find_contamination(documents: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Benchmark windows that occur word for word in each document.

    The shingles of a window are ordered by how often they occur in all documents.  A text that
    holds the window must hold its rarest shingle, so only that one is joined.  Its position must
    leave room for the whole window, and then all words are compared.

    Returns ``doc_id, text_key, n_words, n_hit`` (words inside any occurrence), ``item_ids`` (as sorted text)
    and ``hits`` (start, size and item), one row per input row.  Missing texts and texts without
    words have no hits; equal rows get equal results; other columns are not looked at.
    """
    docs = documents.select(F.col("doc_id").alias("_id"), text_key().alias("_key"), "text")
    windows = stored(benchmark_windows(items, window), "windows")
    # Shingles of short items are as short as the item.
    sizes = [r[0] for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE_WORDS))).distinct().collect()]
    found = docs.select("_id", "_key", _words(ascii_lower(F.col("text"))).alias("_w"))
    plain = windows.select("*", F.col("words").alias("_w"))

    def runs(rows: DataFrame, keep: list[str], size: int) -> DataFrame:
        return rows.select(*keep, F.size("_w").alias("_n"), F.posexplode(_shingles("_w", size)).alias("_at", "_run")
                           ).where(F.col("_at") <= F.col("_n") - size)

    def all_runs(rows: DataFrame, keep: list[str], own: bool) -> DataFrame | None:
        out = None
        for size in sizes:
            part = rows.where(F.least(F.size("_w"), F.lit(SHINGLE_WORDS)) == size) if own else rows
            part = runs(part, keep, size)
            out = part if out is None else out.unionByName(part)
        return out

    counted = docs.select("_id", "_key", F.size(_words(F.col("text"))).cast("long").alias("n_words"))
    empty = F.array().cast("array<struct<start:int,size:int,item_id:string>>")
    if not sizes:
        return counted.select(F.col("_id").alias("doc_id"), F.col("_key").alias("text_key"), "n_words", F.lit(0).cast("long").alias("n_hit"),
                              F.array().cast("array<string>").alias("item_ids"), empty.alias("hits"))
    item_runs = stored(all_runs(plain, ["item_id", "words"], True), "window-shingles")
    vocabulary = stored(item_runs.select("_run").distinct(), "shingles")
    # Texts are cut into shingles once; only shingles of the benchmark are kept, with their places.
    met = stored(join_stored(all_runs(found, ["_id", "_key"], False), vocabulary, "_run", "inner"), "met-shingles")
    counts = met.groupBy("_run").agg(F.count(F.lit(1)).alias("_times"))
    rarest = (item_runs.join(stored(counts, "shingle-counts"), "_run")
              .groupBy("item_id", "words").agg(F.count(F.lit(1)).alias("_present"), F.max("_n").alias("_size"),
                                               F.min(F.struct("_times", "_at", "_run")).alias("_r"))
              # A window with a shingle that no document holds cannot occur.
              .where(F.col("_present") == F.col("_size") - F.least("_size", F.lit(SHINGLE_WORDS)) + 1)
              .select("item_id", "words", "_size", F.col("_r._at").alias("_offset"), F.col("_r._run").alias("_run")))
    start = F.col("_at") - F.col("_offset")
    places = (join_stored(met, stored(rarest, "rarest-shingles"), "_run", "inner", 512)
              .where((start >= 0) & (start + F.col("_size") <= F.col("_n")))
              .groupBy("_id", "_key").agg(F.collect_set(F.struct(start.alias("start"), F.col("_size").alias("size"),
                                                                 F.col("item_id").cast("string").alias("item_id"),
                                                                 "words")).alias("_places")))
    places = stored(places.withColumnsRenamed({"_id": "_id2", "_key": "_key2"}), "places")
    same = F.col("_id").eqNullSafe(F.col("_id2")) & (F.col("_key") == F.col("_key2"))
    texts = (join_stored(docs, places, same, "inner", 4096)
             .select("_id2", "_key2", "_places", F.array(_words(ascii_lower(F.col("text")))).alias("_texts")))
    # As an element of an array, the split text is bound once for all its places.
    right = F.flatten(F.transform("_texts", lambda w: F.filter(
        "_places", lambda p: F.slice(w, p["start"] + 1, p["size"]) == p["words"])))
    verified = F.transform(right, lambda p: F.struct(p["start"].alias("start"), p["size"].alias("size"),
                                                     p["item_id"].alias("item_id")))
    hits = stored(texts.select("_id2", "_key2", verified.alias("hits")).where(F.size("hits") > 0)
                  .dropDuplicates(["_id2", "_key2"]), "hits")
    words_hit = F.array_distinct(F.flatten(F.transform(
        "hits", lambda h: F.sequence(h["start"], h["start"] + h["size"] - 1))))
    return (join_stored(counted, hits, same, "left", 512).withColumn("hits", F.coalesce("hits", empty))
            .select(F.col("_id").alias("doc_id"), F.col("_key").alias("text_key"), "n_words",
                    F.size(words_hit).cast("long").alias("n_hit"),
                    F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item_id"]))).alias("item_ids"), "hits"))
