"""A Merkle manifest of a dataset: one digest for all records, and a proof for each.

Records are leaves, numbered in order within their tree.  Every node carries
the interval of leaf numbers that it covers: a node lies above a leaf if its
interval contains the leaf's, and what a parent's interval has beyond a node's
own are the node's siblings.  A leaf's proof is the digests of the siblings of
all nodes above it; with them, anyone can recompute the root from the leaf.

Levels are dealt into bands of ``BAND_LEVELS``, and the nodes of a band into
buckets below one node of the next band.  A node or leaf finds what lies above
it by joining its bucket alone, band by band, so no join has a hot key: a
bucket holds at most 64 leaves however many records a tree has.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.checkpoints import checkpointed

BAND_LEVELS = 6
#: Leaves that one task sorts.
NUMBERED_TOGETHER = 200_000


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record, each field as its length in bytes, a colon and its text, or ``-`` if null."""
    def written(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add ``place``, each leaf's number from 0 in its tree by ``key`` and digest, and the tree's ``size``.

    Leaves are sorted in ranges; a range's leaves are numbered within it, and
    the counts of the ranges before it are added.
    """
    leaves = checkpointed(leaves)
    order = ["tree", "key", "digest"]
    dealt = checkpointed(leaves.repartitionByRange(leaves.count() // NUMBERED_TOGETHER + 1, *order).sortWithinPartitions(*order)
                         .withColumn("id", F.monotonically_increasing_id())
                         .withColumn("range", F.spark_partition_id()))
    ranges = dealt.groupBy("tree", "range").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = ranges.select("tree", "range", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return (dealt.join(starts, ["tree", "range"]).withColumn("place", F.col("id") + F.col("shift"))
            .drop("id", "range", "shift"))


def _parents(digests: Column) -> Column:
    """Digests of the next level: of every two neighbours, and of the last one alone if it has none."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / 2).cast("int")), lambda i: F.sha2(
        F.concat(F.get(digests, 2 * i), F.coalesce(F.get(digests, 2 * i + 1), F.lit(""))), 256))


def _with_siblings(digests: Column, level: Column, width: int) -> Column:
    """The nodes of one level of a bucket: interval of leaves, and the digests of the siblings before and after."""
    span = F.call_function("shiftleft", F.lit(width), level)
    start = F.col("bucket") * (width << BAND_LEVELS)

    def node(digest: Column, i: Column) -> Column:
        low = start + i * span
        high, parent_low = F.least("size", low + span), low - low % (2 * span)
        parent_high = F.least("size", parent_low + 2 * span)
        return F.struct(low.alias("low"), high.alias("high"),
                        F.when(parent_low < low, F.get(digests, i - 1)).otherwise("").alias("before"),
                        F.when(high < parent_high, F.get(digests, i + 1)).otherwise("").alias("after"))

    return F.transform(digests, node)


def _bucketed(nodes: DataFrame, band: int) -> DataFrame:
    """Buckets of one band, from the nodes (tree, size, place, digest) of its lowest level.

    ``digests`` are those nodes, ``nodes`` all nodes below the bucket's top,
    lowest first, and ``top`` is the digest of the top.  A tree that is no
    higher than this band ends in its root, which bands above pass on.
    """
    depth = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    found = F.array_sort(F.collect_list(F.struct("place", "digest")))
    grouped = (nodes.groupBy("tree", "size", F.shiftright("place", BAND_LEVELS).alias("bucket"))
               .agg(F.transform(found, lambda node: node["digest"]).alias("digests"))
               .withColumn("height", F.greatest(F.lit(0), F.least(F.lit(BAND_LEVELS), depth - BAND_LEVELS * band))))
    levels = F.aggregate(F.array_repeat(F.lit(0), F.col("height")), F.array("digests"),
                         lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))))
    below = F.transform(F.slice("levels", F.lit(1), F.col("height")),
                        lambda digests, level: _with_siblings(digests, level, 1 << BAND_LEVELS * band))
    return grouped.withColumn("levels", levels).select(
        "tree", "size", "bucket", "digests", F.flatten(below).alias("nodes"), F.element_at("levels", -1)[0].alias("top"))


def _path(low: Column, high: Column) -> Column:
    """Siblings on the way up from an interval: those of the bucket's nodes that contain it, then those above the bucket."""
    above = F.filter("nodes", lambda node: (node["low"] <= low) & (high <= node["high"]))
    return F.concat(F.transform(above, lambda node: F.struct(node["before"], node["after"])), "path")


@dataclass(frozen=True)
class Trees:
    """Numbered leaves, and the bands of nodes above them, lowest first."""

    leaves: DataFrame
    bands: list[DataFrame]

    @classmethod
    def grow(cls, leaves: DataFrame) -> Trees:
        """Build one tree over the ``leaves`` (tree, key, digest, ...) of each ``tree``."""
        leaves = checkpointed(_numbered(leaves))
        largest = leaves.agg(F.max("size")).first()[0] or 1
        nodes, bands = leaves.select("tree", "size", "place", "digest"), []
        for band in range(max(1, -(-(largest - 1).bit_length() // BAND_LEVELS))):
            bands.append(checkpointed(_bucketed(nodes, band)))
            nodes = bands[-1].select("tree", "size", F.col("bucket").alias("place"), F.col("top").alias("digest"))
        return cls(leaves, bands)

    def roots(self) -> DataFrame:
        """The root (tree, digest) of every tree."""
        return self.bands[-1].select("tree", F.col("top").alias("digest"))

    def proofs(self, above: DataFrame) -> DataFrame:
        """Add to every leaf its ``path``, the siblings from the leaf to the root and then those of ``above``.

        ``above`` has a path and ``roots`` for every tree, which the leaves receive.
        """
        tops = above.withColumn("bucket", F.lit(0).cast("bigint"))
        for band in reversed(range(1, len(self.bands))):
            width = F.lit(1 << BAND_LEVELS * band).cast("bigint")
            low = F.col("place") * width
            tops = (self.bands[band].join(tops, ["tree", "bucket"]).select("*", F.posexplode("digests"))
                    .withColumn("place", F.shiftleft("bucket", BAND_LEVELS) + F.col("pos"))
                    .select("tree", F.col("place").alias("bucket"), "roots", _path(low, F.least("size", low + width)).alias("path")))
        buckets = self.bands[0].join(tops, ["tree", "bucket"]).select("tree", "bucket", "nodes", "path", "roots")
        return (self.leaves.withColumn("bucket", F.shiftright("place", BAND_LEVELS)).join(buckets, ["tree", "bucket"])
                .withColumn("path", _path(F.col("place"), F.col("place") + 1)).drop("bucket", "nodes"))


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and the siblings in its proof lead to."""
    return F.aggregate(path, digest, lambda below, siblings: F.sha2(F.concat(siblings["before"], below, siblings["after"]), 256))


def prove_records(leaves: DataFrame) -> DataFrame:
    """Put ``leaves`` (tree, key, digest, ...) under one root and prove each.

    The roots of all trees, in order of their names, are the leaves of the
    last one.  Returns the columns of ``leaves`` with ``path`` (siblings from
    the leaf up, structs of the digests before and after) and ``roots`` (that
    of its tree, then that of all).  Null keys come first; repeated leaves are
    leaves of their own; an empty table gives an empty result.
    """
    trees = Trees.grow(leaves)
    whole = Trees.grow(trees.roots().select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"))
    nothing = F.expr("CAST(array() AS array<struct<before: string, after: string>>)")
    below_root = whole.proofs(whole.roots().select("tree", F.array("digest").alias("roots"), nothing.alias("path")))
    return trees.proofs(below_root.select(F.col("key").alias("tree"), F.concat(F.array("digest"), "roots").alias("roots"), "path"))


def manifest_report(documents: DataFrame) -> DataFrame:
    """Digests and proofs of ``documents``, and which of them would pass after some were changed.

    Every document is a leaf, in a tree of its lang.  To show that proofs
    find changes, about one document in seven is checked as if its n_chars
    were greater by one.  Returns doc_id, leaf, subroot (of its lang), root
    (of all), proof_sha256 (of the siblings from leaf to root),
    folded_root (recomputed from the document as checked) and verified.  Nulls are
    part of the digest and differ from empty texts; a document without n_chars
    is checked unchanged; other columns are ignored.
    """
    def digest(n_chars: Column) -> Column:
        return record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = documents.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), F.col("doc_id").alias("key"),
        digest(F.col("n_chars")).alias("digest"), F.when(changed, digest(F.col("n_chars").cast("bigint") + 1)).alias("changed"))
    return prove_records(leaves).select(
        F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"),
        F.sha2(F.array_join(F.transform("path", lambda siblings: F.concat(siblings["before"], siblings["after"])), ""), 256)
        .alias("proof_sha256"), folded(F.coalesce("changed", "digest"), F.col("path")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def run_manifest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document of the dataset."""
    return manifest_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
