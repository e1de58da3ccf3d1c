"""Document fingerprints that estimate likeness and containment.

A fingerprint keeps every shingle hash below a fixed fraction of the hash
range, the same for all texts.  It grows with its text, so a short text can be
found inside a long one, and the fingerprint of several texts is the union of
theirs.  A very short text may keep no hash; then there is nothing to compare
and no estimate.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.simhash import shingle_hashes

SHINGLE_WORDS = 5
#: One hash in so many is kept.
SCALE = 4
#: Documents in an interval of ids, and the most intervals.
INTERVAL_DOCUMENTS, MOST_INTERVALS = 1_000, 10_000
_TOP = 1 << 64


@dataclass(frozen=True)
class Sketch:
    """All distinct shingle hashes in the lowest ``1 / SCALE`` of the hash range, in ascending order."""

    hashes: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> Sketch:
        hashes = shingle_hashes(text, SHINGLE_WORDS)
        return cls(np.unique(hashes[hashes < np.uint64(_TOP // SCALE)]))

    def merge(self, other: Sketch) -> Sketch:
        """The sketch of both texts together."""
        return Sketch(np.union1d(self.hashes, other.hashes))

    def _common(self, other: Sketch) -> int:
        return len(np.intersect1d(self.hashes, other.hashes, assume_unique=True))

    def likeness(self, other: Sketch) -> float | None:
        """Estimated share of common shingles among all of both; None if neither text kept any."""
        common = self._common(other)
        every = len(self.hashes) + len(other.hashes) - common
        return common / every if every else None

    def contained_in(self, other: Sketch) -> float | None:
        """Estimated share of this text's shingles that the other has too; None if this text kept none."""
        return self._common(other) / len(self.hashes) if len(self.hashes) else None

    def __str__(self) -> str:
        """The hashes, 16 hexadecimal digits each."""
        return self.hashes.astype(">u8").tobytes().hex()

    @classmethod
    def parse(cls, text: str) -> Sketch:
        return cls(np.frombuffer(bytes.fromhex(text), ">u8").astype(np.uint64))


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return (doc_id, fingerprint) for ``documents`` (doc_id, text), whole texts, null as empty."""
    def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [str(Sketch.of(text.as_py())) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())],
                                             ["doc_id", "fingerprint"])

    return _texts(documents).mapInArrow(fold, "doc_id bigint, fingerprint string")


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("bigint"),
                            F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def _with_successors(documents: DataFrame) -> DataFrame:
    """Deal (doc_id, text) into intervals of ids, each ending with the row that follows it.

    Returns interval, follows (true for that extra row), doc_id and text,
    sorted within partitions.  The first document follows the last.  A null
    doc_id comes before all others.  Only limits and first ids of the
    intervals, at most ``MOST_INTERVALS``, reach the Spark driver.
    """
    texts = _texts(documents).withColumn("position", F.coalesce("doc_id", F.lit(-(1 << 63))))
    count = min(MOST_INTERVALS, texts.count() // INTERVAL_DOCUMENTS + 1)
    cuts = [i / count for i in range(1, count)] or [0.5]
    limits = np.unique(np.array(texts.agg(F.percentile_approx("position", cuts, 100 * count)).first()[0] or [], np.int64))

    @F.pandas_udf("bigint")
    def interval_of(position: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits, position.to_numpy(), side="right"))

    dealt = texts.withColumn("interval", interval_of("position"))
    firsts = [row["position"] for row in dealt.groupBy("interval").agg(F.min("position").alias("position"))
              .orderBy("interval").collect()]
    before = np.searchsorted(limits, np.array(firsts[-1:] + firsts[:-1], np.int64), side="right")
    extra = documents.sparkSession.createDataFrame(
        [(first, int(interval)) for first, interval in zip(firsts, before, strict=True)],
        "position bigint, interval bigint")
    following = texts.join(F.broadcast(extra), "position").withColumn("follows", F.lit(True))
    return (dealt.withColumn("follows", F.lit(False)).unionByName(following)
            .repartition(len(firsts) // 2 + 1, "interval").sortWithinPartitions("interval", "follows", "position", "text")
            .select("interval", "follows", "doc_id", "text"))


_EDITS = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                    ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                    ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _edit_row(doc_id: int | None, text: str, sketch: Sketch, next_text: str, next_sketch: Sketch) -> tuple:
    """Compare a document with its next one, and with its own text ending in the next one's beginning."""
    replaced = len(text) // 4
    edited = (text[:len(text) - replaced] + next_text[:replaced]).encode()
    edited_sketch = Sketch.of(edited)

    def likeness(other: Sketch, same: bool) -> float:
        estimate = sketch.likeness(other)
        return float(same) if estimate is None else estimate

    return (doc_id, len(text), hashlib.sha256(edited).hexdigest(), str(sketch), str(edited_sketch),
            likeness(edited_sketch, text.encode() == edited), likeness(next_sketch, text == next_text))


def edit_likeness(documents: DataFrame) -> DataFrame:
    """How fingerprints tell an edited copy from another text, for every document.

    The edited text has its last quarter of code points (rounded down)
    replaced by the first as many of the next document by doc_id.  Returns
    doc_id, n_chars, edited_sha256, both fingerprints, ``near_edited`` (likeness
    to the edited text) and ``near_next`` (likeness to the next document).
    Where neither text is long enough for an estimate, equal texts have
    likeness 1 and others 0.  Null texts count as empty; rows with an equal doc_id follow each other by
    text; a single document is its own next; an empty table gives an empty
    result; other columns are ignored.
    """
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for interval, follows, doc_id, content in zip(*batch.columns, strict=True):
                if last and last[1] and last[0] == interval:
                    continue
                content = content.as_py()
                text, sketch = content.decode(), Sketch.of(content)
                if last and last[0] == interval:
                    rows.append(_edit_row(*last[2:], text, sketch))
                last = (interval, follows.as_py(), doc_id.as_py(), text, sketch)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), _EDITS, strict=True)],
                    schema=_EDITS)

    return _with_successors(documents).mapInArrow(
        compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")


def run_edit_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and its edited text."""
    return edit_likeness(spark.read.parquet(f"{data_dir}/documents.parquet"))
