"""Exact copies of texts, found by a stream that remembers every text it has seen.

The stream keeps one entry for each different text: its digest, the smallest
doc_id, where that document lies and how many there are.  Entries never
expire and live on disk, so a copy is found however much later it arrives, and
a restarted stream goes on where it stopped.  An equal digest is a hit, not
yet a copy: the bytes of both texts are compared before a document is dropped.

A text may have copies in a third of all documents.  Digests that occur that
often are few, whatever the table, and are broadcast; comparisons with one
original are dealt over several tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.session import job_dir

#: A digest is frequent if it has more than one in so many of all documents.
FREQUENT_SHARE = 1_000
#: Documents that are compared with one copy of their original.
COMPARED_TOGETHER = 10_000
#: Size of the table of bits that tells most texts without copies, in words of 64 bits.
FILTER_WORDS = 1 << 16
#: State on disk; without allocating in advance, which would take megabytes for every partition of a small state.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space; null as empty."""
    # Single spaces, by far the most frequent runs, are no match.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def digest_of(text: Column) -> Column:
    """The digest that stands for a normalised text."""
    return F.sha2(text, 256)


def _located(documents: DataFrame) -> DataFrame:
    """doc_id, file and row of every document with its normalised text and digest."""
    return documents.select(
        F.col("doc_id").cast("bigint"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"),
        normalised(F.col("text")).alias("text")).withColumn("digest", digest_of(F.col("text")))


def remember_texts(spark: SparkSession, path: str, schema: StructType, state_dir: str) -> DataFrame:
    """Stream the files at ``path`` that ``state_dir`` does not know yet into its state, and return all of it.

    One row for each digest: ``first`` (the document with the smallest
    doc_id, null last: doc_id, file and row) and ``n``, the documents that have it.
    """
    own = spark.newSession()
    for name, value in (_STATE_STORE | {"spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions")}).items():
        own.conf.set(name, value)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "file", "row"))
    seen = _located(own.readStream.schema(schema).parquet(path)).groupBy("digest").agg(first.alias("first"), F.count(F.lit(1)).alias("n"))
    (seen.writeStream.format("noop").outputMode("update").option("checkpointLocation", state_dir)
     .trigger(availableNow=True).start().awaitTermination())
    # The state is read once, by the session with its settings.
    entries = job_dir(spark, "remembered_texts", uuid.uuid4().hex)
    own.read.format("statestore").load(state_dir).select(
        "key.digest", F.col("value.min").alias("first"), F.col("value.count").alias("n")).write.parquet(entries)
    return spark.read.parquet(entries)


def _with_entries(rows: DataFrame, entries: DataFrame, documents: int) -> DataFrame:
    """Add ``first`` and ``n`` of its digest to every row; rows without an entry are dropped.

    Frequent digests, at most ``FREQUENT_SHARE``, are broadcast, and their
    rows then pass the join of the others under keys of their own.
    """
    frequent = F.col("n") > documents // FREQUENT_SHARE
    few = entries.where(frequent).select("digest", F.struct("first", "n").alias("often"))
    others = entries.where(~frequent).select(F.col("digest").alias("key"), F.struct("first", "n").alias("seldom"))
    key = F.when(F.col("often").isNull(), F.col("digest")).otherwise(F.concat_ws(":", "file", "row"))
    return (rows.join(F.broadcast(few), "digest", "left").withColumn("key", key).join(others, "key", "left")
            .withColumn("entry", F.coalesce("often", "seldom")).where("entry IS NOT NULL")
            .select(*rows.columns, "entry.first", "entry.n"))


def _is_first() -> Column:
    return (F.col("file") == F.col("first.file")) & (F.col("row") == F.col("first.row"))


def _may_have_copies(entries: DataFrame) -> Column:
    """False only for digests of one document, so that few of their texts are sent anywhere.

    A table of bits, of one size whatever the corpus, marks the digests that
    occur more than once.
    """
    place = F.pmod(F.xxhash64("digest"), F.lit(64 * FILTER_WORDS))
    word, bit = F.floor(place / 64).cast("int"), (place % 64).cast("int")
    marked = (entries.where("n > 1").groupBy(word.alias("word"))
              .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))).collect())
    words = ["0"] * FILTER_WORDS
    for number, bits in marked:
        words[number] = str(bits)
    return F.call_function("getbit", F.get(F.split(F.lit(",".join(words)), ",").cast("array<bigint>"), word), bit) == 1


def _false_hits(rows: DataFrame, entries: DataFrame, documents: int) -> DataFrame:
    """Digests of rows whose text is not that of the document first seen with the same digest."""
    hits = _with_entries(rows.where(_may_have_copies(entries)), entries.where("n > 1"), documents).withColumn("parts", F.col("n") / COMPARED_TOGETHER + 1)
    originals = hits.where(_is_first()).select(
        "digest", F.col("text").alias("original"), F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1)).alias("part"))
    copies = hits.where(~_is_first()).select("digest", "text", F.pmod(F.xxhash64("file", "row"), F.col("parts").cast("int")).cast("int").alias("part"))
    return copies.join(originals, ["digest", "part"]).where("text <> original").select("digest").distinct()


def find_copies(spark: SparkSession, path: str, state_dir: str) -> DataFrame:
    """Group the documents (doc_id, text) in the Parquet files at ``path`` by equal text.

    Texts are equal if they differ in white space alone.  Returns one row per
    document: doc_id, keep_id (the smallest doc_id of its group), group_size,
    kept (true for one row of each group) and text_sha256 (of the normalised
    text).  Null texts count as empty.  Documents without a doc_id are copies
    like others but stay only where no other has their text; rows that repeat a
    doc_id are documents of their own; an empty table gives an empty result; other
    columns are ignored.

    ``state_dir`` holds what the stream remembers; with the same folder a later
    call reads only new files into it.  ``path`` must be a folder or a pattern.
    """
    documents = spark.read.parquet(path)
    entries = remember_texts(spark, path, documents.select("doc_id", "text").schema, state_dir)
    rows = _located(documents)
    total = entries.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    doubtful = _false_hits(rows, entries, total)
    if doubtful.isEmpty():
        found = _with_entries(rows.drop("text"), entries, total)
    else:
        # Different texts with one digest, which no digest rules out, are told apart by the texts themselves.
        first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "file", "row")).alias("first")
        unclear = rows.join(doubtful, "digest", "left_semi")
        exact = unclear.groupBy("digest", "text").agg(first, F.count(F.lit(1)).alias("n"))
        found = (_with_entries(rows.drop("text"), entries.join(doubtful, "digest", "left_anti"), total)
                 .unionByName(unclear.join(exact, ["digest", "text"]).drop("text")))
    return found.select("doc_id", F.col("first.doc_id").alias("keep_id"), F.col("n").alias("group_size"), _is_first().alias("kept"),
                        F.col("digest").alias("text_sha256"))


def run_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by equal text."""
    # A pattern that only this table fits, for a stream reads no single file.
    return find_copies(spark, f"{data_dir}/documents.{{parquet}}", job_dir(spark, "exact_copies", uuid.uuid4().hex))
