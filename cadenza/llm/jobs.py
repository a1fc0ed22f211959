"""Jobs over whole tables: each takes ``(spark, data_dir)`` and returns one row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import (collocations, decontamination, fill_in_middle, html_text, licenses, line_dedup, mixing,
                         quality_ratio, rule_ensemble, simhash, toxicity, url_filter, vector_search)
from cadenza.llm.labelled import fold
from cadenza.llm.tables import read

# Host and path rules, and what they decide; of those that fit, the longest wins.
HOST_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
              "net/fr/": "block"}
PREDICT_FROM = 0.3


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL: host rules first, then general globs."""
    hosts = [url_filter.host_rule(r, HOST_RULES[r]) for r in sorted(HOST_RULES, key=len, reverse=True)]
    return url_filter.judge_urls(read(spark, data_dir, "pages"), hosts + url_filter.GENERAL_RULES)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix of 150% of the corpus."""
    documents = read(spark, data_dir, "documents")
    plan = mixing.plan_mixture(documents, mixing.source_weights(documents))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                       "source", "copies")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and labels in every document."""
    found = licenses.scan_licenses(read(spark, data_dir, "documents"))
    base = F.filter("matches", lambda m: m["phrase"].isin(*licenses.PHRASES))
    labels = {name: F.array_join(F.array_sort(F.array_distinct(F.transform(m, lambda x: x["label"]))), ",")
              for name, m in (("base_labels", base), ("labels", F.col("matches")))}
    starts = F.transform(base, lambda m: m["start"])
    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels["base_labels"].alias("base_labels"), labels["labels"].alias("labels"),
                        F.coalesce(F.array_max(F.transform("matches", lambda m: m["rarity"])), F.lit(0.0)).alias("score"),
                        "matches")


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus."""
    return line_dedup.dedup_lines(read(spark, data_dir, "documents")).select("doc_id", "text", "dropped_lines")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = html_text.extract_text(read(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "path")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one in four is held out from learning."""
    documents, held_out = read(spark, data_dir, "documents"), fold("doc_id", 4) == 2
    net, thresholds = toxicity.fit_toxicity(documents, read(spark, data_dir, "labels"), ~held_out)
    scored = toxicity.score_toxicity(documents, net, thresholds)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted"), "toxic")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    documents = read(spark, data_dir, "documents")
    trusted = quality_ratio.trusted_documents(documents, read(spark, data_dir, "labels"))
    return quality_ratio.judge_quality(documents, trusted)


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat a passage of the benchmark."""
    found = decontamination.find_contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "item_ids")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; one in five is held out from learning."""
    documents, held_out = read(spark, data_dir, "documents"), fold("doc_id", 5) == 0
    offset, rules = rule_ensemble.fit_quality(documents, read(spark, data_dir, "labels"), ~held_out)
    return rule_ensemble.score_quality(documents, offset, rules).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted"))


def cut_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rewritten for filling in the middle, as digests of the result and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(read(spark, data_dir, "documents"))
    digests = {"output_sha256": F.col("output"), "restored_sha256": fill_in_middle.restore(F.col("output"), F.col("form"))}
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       *[F.sha2(text.cast("binary"), 256).alias(name) for name, text in digests.items()])


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty largest inner products of every twentieth embedding with all others."""
    rows = read(spark, data_dir, "embeddings").where(F.col("vec_id").isNotNull() & vector_search.usable("embedding"))
    file, grid = vector_search.vector_file(rows.select("vec_id", vector_search.scaled("embedding").alias("vector")))
    return vector_search.search(file.where("vec_id % 20 = 0"), file, grid, 20)


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of every language."""
    return collocations.collocations(read(spark, data_dir, "documents"))
