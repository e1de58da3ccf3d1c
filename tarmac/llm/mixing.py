"""Mixing sources to target weights with nested hash thresholds.

Every source gets a share of the corpus by weight.  A source takes whole
passes over its documents and, for the rest of its share, the documents whose
hash lies below a threshold.  Thresholds come from histograms of words by
source and leading hash digits; only the bucket in which a source's budget
ends is looked at again with the next digits.  No rows are sorted, and the
choice depends only on the documents themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.checkpoints import checkpointed

WEIGHTS = (5.0, 2.0, 1.0)
MAX_PASSES = 3
#: Bits of a hash digit; a document's hash has two digits.
DIGIT_BITS = 12
#: A table of sources up to this length is sent to every task.
BROADCAST_SOURCES = 100_000


def measured(documents: DataFrame, seed: int = 42) -> DataFrame:
    """Add ``size`` (words), ``hash`` and a never-null ``source_key`` to each row, in a struct.

    Returns (source_key, size, hash, row) with the whole input row in ``row``,
    so that columns of any name pass through.  Words are runs of anything but
    ASCII white space; a null text has none.
    """
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return documents.select(
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("source_key"),
        F.coalesce(words, F.lit(0)).cast("bigint").alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 2 * DIGIT_BITS)).alias("hash"),
        F.struct("*").alias("row"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """Per source its size and target: (source_key, source_size, target).

    ``sizes`` has source_key and size.  Sources in code-point order, null last,
    carry the weights in turn, and together share as many words as there are.
    A target ends at ``max_passes`` times its source; the excess goes to the
    others by weight until none is above.  That is the level at which the sum
    of min(limit, level x weight) reaches the total, found by going through
    the sources in order of limit / weight.  The windows run over one row per
    source.
    """
    in_order = (F.col("source_key") == "", F.col("source_key"))
    totals = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(*in_order)) - 1
    weighted = (totals
                .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                   (rank % len(weights) + 1).cast("int")))
                .withColumn("limit", (F.col("source_size") * max_passes).cast("double"))
                .withColumn("full_at", F.col("limit") / F.col("weight")))
    by_limit = Window.orderBy("full_at", *in_order)
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = weighted.withColumn(
        "level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        / F.sum("weight").over(onward))
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    return levels.select("source_key", "source_size",
                         F.least("limit", F.coalesce(level, F.lit(0.0)) * F.col("weight")).alias("target"))


def _digit_end(histogram: DataFrame) -> DataFrame:
    """Where each source's budget ends in its histogram.

    ``histogram`` has source_key, left, digit and words.  Returns source_key,
    ``digit`` (the first that no longer fits; null if all fit) and ``left``,
    the budget that remains before it.
    """
    upto = F.sum("words").over(Window.partitionBy("source_key").orderBy("digit"))
    return (histogram.withColumn("upto", upto).groupBy("source_key").agg(
        F.min(F.when(F.col("upto") > F.col("left"), F.col("digit"))).alias("digit"),
        (F.first("left") - F.coalesce(F.max(F.when(F.col("upto") <= F.col("left"), F.col("upto"))), F.lit(0)))
        .alias("left")))


def _search(candidates: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source the hash below which its candidates fit the budget, and what is left of it."""
    high, low = F.shiftright("hash", DIGIT_BITS), F.col("hash").bitwiseAND((1 << DIGIT_BITS) - 1)
    leading = _digit_end(candidates.groupBy("source_key", high.alias("digit")).agg(F.sum("size").alias("words"))
                         .join(budgets, "source_key"))
    boundary = leading.where("digit IS NOT NULL").withColumnRenamed("digit", "high")
    trailing = _digit_end(
        candidates.withColumn("high", high).join(boundary, ["source_key", "high"])
        .groupBy("source_key", "left", low.alias("digit")).agg(F.sum("size").alias("words")))
    return leading.join(trailing.select("source_key", F.col("digit").alias("low"), F.col("left").alias("rest")),
                        "source_key", "left").select(
        "source_key",
        F.coalesce(F.shiftleft("digit", DIGIT_BITS) + F.coalesce("low", F.lit(1 << DIGIT_BITS)),
                   F.lit(1 << 2 * DIGIT_BITS)).alias("below"),
        F.coalesce("rest", "left").alias("left"))


def _is_chosen() -> Column:
    """Whether any search found room for the document."""
    return F.exists("searches", lambda found: (F.col("size") <= found["largest"]) & (F.col("hash") > found["above"])
                    & (F.col("hash") < found["below"]))


def plan_mixture(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                 max_passes: int = MAX_PASSES) -> DataFrame:
    """One row per source: its size, target, whole passes and hash thresholds.

    ``sizes`` has source_key, size and hash.  The budget after whole passes is
    searched for until no document fits any more: one that overruns it is left
    out, and the next search goes on behind it with documents that are small
    enough.  Those before it are taken or too large, for budgets only shrink.
    """
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = checkpointed(
        source_targets(sizes, weights, max_passes).withColumn("whole_passes", passes.cast("bigint"))
        .withColumn("left", F.floor(F.col("target") - F.col("whole_passes") * F.col("source_size")))
        .withColumn("searches", F.expr("CAST(array() AS array<struct<largest: bigint, above: bigint, below: bigint>>)")))
    above = F.coalesce(F.try_element_at("searches", F.lit(-1))["below"], F.lit(-1)).cast("bigint")
    while True:
        candidates = (with_plan(sizes, plan).where((F.col("hash") > above) & (F.col("size") <= F.col("left")))
                      .select("source_key", "size", "hash"))
        if candidates.isEmpty():
            return plan
        found = _search(candidates, plan.select("source_key", "left")).withColumnRenamed("left", "rest")
        plan = checkpointed(plan.join(found, "source_key", "left").select(
            "source_key", "source_size", "target", "whole_passes", F.coalesce("rest", "left").alias("left"),
            F.when(F.col("below").isNull(), F.col("searches")).otherwise(F.array_append("searches", F.struct(
                F.col("left").alias("largest"), above.alias("above"), F.col("below").cast("bigint").alias("below"))))
            .alias("searches")))


def with_plan(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Join every row to its source's plan; a short plan is sent to every task."""
    short = plan.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    return sizes.join(F.broadcast(plan) if short else plan, "source_key")


def passes_taken(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``passes``: how often the mix takes each document."""
    return with_plan(sizes, plan).withColumn("passes", F.col("whole_passes") + _is_chosen().cast("bigint"))


def mix_documents(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The mixed corpus: each row of ``documents`` as often as the mix takes it.

    Needs doc_id, text and source; all columns are returned.  Rows with an
    equal id and text are taken alike; an empty text has no words and goes
    with its hash; an empty table gives an empty mix.  The same documents give
    the same mix in any order and partitioning.
    """
    rows = measured(documents)
    plan = plan_mixture(checkpointed(rows.select("source_key", "size", "hash")), weights)
    return (passes_taken(rows, plan).where("passes > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("passes").cast("int")))).select("row.*"))


def mixture_report(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Per document its size, its source's size and target, and the words taken from it."""
    sizes = checkpointed(measured(documents.select("doc_id", "text", "source"))
                         .select("row.doc_id", "source_key", "size", "hash"))
    return passes_taken(sizes, plan_mixture(sizes, weights)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("passes")).alias("taken"))


def run_source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to the default weights."""
    return mixture_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
