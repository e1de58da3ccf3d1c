"""Near-duplicate texts by the distance of their fingerprints.

A fingerprint has one bit per hash bit: 1 where more than half of the text's
shingle hashes have it.  Texts are linked when their fingerprints differ in
few bits, and each group of linked texts is one class.

With at most two differing bits, one half of the fingerprint differs in one
bit at most.  Each distinct fingerprint is therefore indexed by its halves
with one bit deleted, every bit in turn; fingerprints that share such a
variant are candidates, found by an equality join and verified.  Where very
many fingerprints share a variant they are not compared with each other: they
are linked through the words at a distance of one bit from them, which two
fingerprints share exactly when they differ in two bits or fewer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.checkpoints import checkpointed
from tarmac.llm.components import connected_components

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_DISTANCE = 2
#: Fingerprints that share a variant are compared pairwise up to this number.
COMPARED_PAIRWISE = 32


def shingle_hashes(text: bytes, words: int, seed: int = HASH_SEED) -> np.ndarray:
    """XXH64 of every run of ``words`` words, repeats included.

    Words are separated by ASCII white space, and A-Z are lower-cased.  A text
    with fewer words is one shingle, a text without words has none.
    """
    found = text.lower().split()
    if not found:
        return np.empty(0, np.uint64)
    runs = zip(*(found[start:] for start in range(words)), strict=False) if len(found) >= words else [found]
    digest = xxhash.xxh64_intdigest
    return np.array([digest(b" ".join(run), seed) for run in runs], np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """The signed 64-bit word with the bits that over half of ``hashes`` have."""
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return (doc_id, fingerprint) with the fingerprint as a signed 64-bit integer.

    Null and empty texts have fingerprint 0.
    """
    def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [majority_bits(shingle_hashes(text.as_py(), shingle_words)) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())],
                                             ["doc_id", "fingerprint"])

    texts = documents.select(F.col("doc_id").cast("bigint"),
                             F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(fold, "doc_id bigint, fingerprint bigint")


def _half_variants(classes: DataFrame) -> DataFrame:
    """Each fingerprint under its two halves with one bit deleted, 64 variants.

    A variant packs the half's remaining bits, the deleted position and which
    half it is.
    """
    variants = [f"(shiftrightunsigned(fingerprint, {32 * half}) & {0xFFFFFFFF & ~(1 << bit)}L) "
                f"| {(half * 32 + bit) << 32}L" for half in (0, 1) for bit in range(32)]
    return classes.selectExpr("fingerprint", "member", f"explode(array({', '.join(variants)})) AS variant")


def _links_by_comparison(variants: DataFrame, max_distance: int) -> DataFrame:
    """Verified links between fingerprints that share one of ``variants``."""
    one, two = variants.alias("one"), variants.alias("two")
    return (one.join(two, F.expr(
        "one.variant = two.variant AND one.fingerprint < two.fingerprint "
        f"AND bit_count(one.fingerprint ^ two.fingerprint) <= {max_distance}"))
        .select("one.member", F.col("two.member").alias("other")))


def _links_by_neighbours(classes: DataFrame, max_distance: int) -> DataFrame:
    """Links that connect all fingerprints within ``max_distance``, 65 rows for each at most.

    Two bits: all fingerprints around a word are linked to the smallest of
    them.  One bit: to the fingerprint that is the word, if there is one.
    """
    flips = ", ".join(["fingerprint", *(f"fingerprint ^ shiftleft(1L, {bit})" for bit in range(64))])
    around = classes.selectExpr("fingerprint", "member", f"explode(array({flips})) AS word")
    anchor = "member" if max_distance == 2 else "if(word = fingerprint, member, NULL)"
    anchors = (around.groupBy("word").agg(F.expr(f"min({anchor})").alias("other"), F.count(F.lit(1)).alias("n"))
               .where("n > 1 AND other IS NOT NULL"))
    return around.join(anchors, "word").where("member <> other").select("member", "other")


def link_fingerprints(classes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (member, other) between distinct fingerprints, enough to connect every group.

    ``classes`` has one row per distinct fingerprint and a ``member`` id that
    stands for it.
    """
    if max_distance not in (1, 2):
        raise ValueError("halves differ in one bit at most only for distances of 1 or 2")
    variants = _half_variants(classes)
    shared = checkpointed(variants.join(
        variants.groupBy("variant").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "variant"))
    crowded = shared.where(F.col("n") > COMPARED_PAIRWISE).select("fingerprint", "member").distinct()
    return (_links_by_comparison(shared.where(F.col("n") <= COMPARED_PAIRWISE), max_distance)
            .unionByName(_links_by_neighbours(crowded, max_distance)))


def near_duplicate_classes(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                           max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group ``documents`` (doc_id, text) by the distance of their fingerprints.

    Returns doc_id, fingerprint (signed integer) and component_id, the
    smallest doc_id that links lead to, the document itself included.  Texts
    without words have fingerprint 0 and are linked like any other.  Repeated
    rows come back as often as they occur; a null doc_id stays in no group and
    has a null component_id; an empty table gives an empty result.
    """
    found = checkpointed(fingerprints(documents, shingle_words))
    classes = checkpointed(found.where("doc_id IS NOT NULL").groupBy("fingerprint")
                           .agg(F.min("doc_id").alias("member")))
    components = connected_components(link_fingerprints(classes, max_distance))
    named = (classes.join(components, classes["member"] == components["node"], "left")
             .select("fingerprint", F.coalesce("component", "member").alias("component_id")))
    return found.join(named, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def keep_one_of_each(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                     max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``documents`` without near duplicates: of each group the smallest doc_id stays.

    All columns are returned.  Rows that share a doc_id are one document, and
    rows without a doc_id stay.
    """
    dropped = (near_duplicate_classes(documents, shingle_words, max_distance)
               .where("doc_id <> component_id").select(F.col("doc_id").alias("dropped_id")).distinct())
    return documents.join(dropped, documents["doc_id"] == dropped["dropped_id"], "left_anti")


def run_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hexadecimal digits."""
    groups = near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
