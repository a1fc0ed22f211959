"""Mixing sources to target weights by repeating and thinning documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.tables import ASCII_SPACE, join_stored, stored, text_key
from cadenza.operators.ranking import global_row_number

WEIGHT_CYCLE = (3, 1, 2)


def n_words(text: str = "text") -> Column:
    """Number of words between ASCII white space; 0 for a missing text."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), ASCII_SPACE), "")
    return F.size(words).cast("long")


def source_weights(documents: DataFrame, source: str = "source",
                   cycle: tuple[int, ...] = WEIGHT_CYCLE) -> DataFrame:
    """``source, weight``: sources in code-point order, the missing one last, weigh in turns."""
    names = documents.select(F.col(source).alias("source")).distinct()
    ranked = global_row_number(names, [F.col("source").asc_nulls_last()], "_rank")
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return ranked.select("source", F.get(weights, ((F.col("_rank") - 1) % len(cycle)).cast("int"))
                         .alias("weight"))


def source_targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to ``source, source_size, weight``.

    All targets together are ``share`` times all sizes, in proportion to the weights.  No target
    passes ``most`` times its source's size; what that leaves over goes to the others by weight.
    ``share`` may not exceed ``most``.
    """
    if share > most:
        raise ValueError("the sources cannot hold this share under this limit")
    limit, level, full = F.col("source_size") * F.lit(float(most)), 0.0, -1
    while True:
        # A source is full where its weight's part of the mix passes its limit.
        above = F.col("weight") * F.lit(level) >= limit
        got = sizes.agg(F.sum("source_size").alias("all"), F.sum(F.when(above, limit)).alias("capped"),
                        F.sum(F.when(~above, F.col("weight"))).alias("open"),
                        F.count(F.when(above, 1)).alias("full")).first()
        if not got["open"] or got["full"] == full:
            break
        full = got["full"]
        level = ((got["all"] or 0) * share - (got["capped"] or 0.0)) / got["open"]
    return sizes.withColumn("target", F.least(F.col("weight") * F.lit(level), limit))


def plan_mixture(documents: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0,
                 seed: int = 0, text: str = "text", source: str = "source",
                 doc_id: str = "doc_id") -> DataFrame:
    """How often the mix takes each document.

    A source's rate is its target over its size.  Each document is taken floor(rate) times, and
    once more with probability equal to the fraction, drawn from a hash of seed, id and text.

    Returns one row per document: ``doc_id, text_key, source, size, source_size, target, copies``.
    A missing text has size 0, a missing source is a source of its own, and a source without words
    has rate 0.  Equal rows share one draw.  Columns beyond the three named are not looked at.
    """
    sized = documents.select(F.col(doc_id).alias("doc_id"), text_key(text).alias("text_key"),
                             F.col(source).alias("source"), n_words(text).alias("size"))
    sized = stored(sized, "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = stored(totals.join(weights.withColumnRenamed("source", "_source"),
                                F.col("source").eqNullSafe(F.col("_source"))).drop("_source"),
                    "mix-sources")
    targets = (source_targets(totals, share, most)
               .select(F.col("source").alias("_source"), "source_size", "target"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = F.xxhash64(F.lit(seed), "doc_id", "text_key")
    unit = F.shiftrightunsigned(draw, 11).cast("double") / F.lit(float(1 << 53))
    rate = F.least(rate, F.lit(float(most)))
    copies = F.floor(rate) + (unit < rate - F.floor(rate)).cast("long")
    return (join_stored(sized, targets, F.col("source").eqNullSafe(F.col("_source")), "inner", 256)
            .select("doc_id", "text_key", "source", "size", "source_size", "target",
                    copies.cast("long").alias("copies")))


def mix_sources(documents: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0,
                seed: int = 0) -> DataFrame:
    """The mixed corpus: each document as often as :func:`plan_mixture` takes it.

    Keeps all columns of ``documents``, whatever their names.
    """
    plan = plan_mixture(documents, weights, share, most, seed)
    # Equal rows have equal plans; one of them is enough to join with.
    plan = stored(plan.where("copies > 0").select("doc_id", "text_key", "copies").distinct(), "mix-plan")
    packed = documents.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"),
                              text_key().alias("_key"))
    same = F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_key") == F.col("text_key"))
    taken = join_stored(packed, plan, same, "inner")
    return (taken.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy"))
            .select("_row.*"))
