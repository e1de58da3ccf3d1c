"""The documents that share the rarest words with a query, best first.

Documents are indexed where they are read, in blocks of some thousand, for
the terms of the queries alone; no posting is shuffled.  Once the counts over
all blocks are known, each block is searched on its own.  A query reads the
lists of its terms side by side, from their greatest contribution down, and
keeps for every document the score found so far and the most that its unread
terms could add.  It stops when no other document can reach the best ones and
their scores are final.  Only the best of each block are compared in the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.checkpoints import checkpointed

TOP = 10
#: Documents in a block, and about how many bytes of queries are searched at once.
BLOCK_DOCUMENTS, QUERY_BYTES = 10_000, 16_000_000
#: Postings read from every list at first; each further read is twice as long.
FIRST_READ = 512
#: Each byte as a term has it: A-Z in lower case, and a space for ASCII characters that are neither letters nor digits.
_TERMS = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)).lower()
_NO_ID = -(1 << 63)


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a text, repeats included: runs of digits, letters and characters beyond ASCII, A-Z in lower case."""
    return text.translate(_TERMS).split()


_BLOCK = pa.schema([("documents", pa.int64()), ("tokens", pa.int64()), ("terms", pa.list_(pa.int32())), ("found", pa.list_(pa.int32())),
                    ("ids", pa.binary()), ("lengths", pa.binary()), ("places", pa.binary()), ("times", pa.binary())])
_BLOCK_COLUMNS = ("documents bigint, tokens bigint, terms array<int>, found array<int>, "
                  "ids binary, lengths binary, places binary, times binary")


def _block(ids: list[int | None], lengths: list[int], postings: list[tuple[int, int, int]]) -> pa.RecordBatch:
    """One row for the (term, place of the document, times) in a block, ordered by term."""
    table = np.array(postings, np.int32).reshape(-1, 3)
    terms, places, times = table[np.argsort(table[:, 0], kind="stable")].T
    held, found = np.unique(terms, return_counts=True)
    row = (sum(map(bool, lengths)), sum(lengths), held, found.astype(np.int32),
           np.array([_NO_ID if doc_id is None else doc_id for doc_id in ids], "<i8").tobytes(),
           np.array(lengths, "<i8").tobytes(), places.tobytes(), times.tobytes())
    return pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, _BLOCK, strict=True)], schema=_BLOCK)


def index_blocks(documents: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Index ``documents`` (doc_id, text) for the terms of ``vocabulary``, a row for each block."""
    numbers = {term: number for number, term in enumerate(vocabulary)}

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, postings = [], [], []
        for batch in batches:
            for doc_id, text in zip(*batch.columns, strict=True):
                words = terms_of(text.as_py())
                postings += [(numbers[term], len(ids), times) for term, times in Counter(words).items() if term in numbers]
                ids.append(doc_id.as_py())
                lengths.append(len(words))
                if len(ids) == BLOCK_DOCUMENTS:
                    yield _block(ids, lengths, postings)
                    ids, lengths, postings = [], [], []
        if ids:
            yield _block(ids, lengths, postings)

    texts = documents.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(index, _BLOCK_COLUMNS)


class Block:
    """The lists of one block, with every posting's contribution to a score."""

    def __init__(self, row: dict, weights: dict[int, int], documents: int, tokens: int) -> None:
        self.ids, lengths = (np.frombuffer(row[name], "<i8") for name in ("ids", "lengths"))
        self._places, self._times = (np.frombuffer(row[name], np.int32) for name in ("places", "times"))
        self._length_terms = 8 * (10 + 90 * lengths * documents // max(tokens, 1))
        self._weights, self._lists = weights, {}
        ends = np.cumsum(row["found"], dtype=np.int64)
        self._parts = {term: slice(end - n, end) for term, n, end in zip(row["terms"], row["found"], ends.tolist(), strict=True)}

    def list_of(self, term: int) -> tuple[np.ndarray, np.ndarray] | None:
        """Documents that hold a term and what it adds to their scores, greatest first."""
        if term not in self._lists and term in self._parts:
            places, times = self._places[self._parts[term]], self._times[self._parts[term]].astype(np.int64)
            added = self._weights[term] * (1_000_000_000 * times // (1000 * times + self._length_terms[places]))
            order = np.argsort(-added, kind="stable")
            self._lists[term] = places[order], added[order]
        return self._lists.get(term)

    def best(self, terms: list[int], top: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``top`` documents, equal scores by id, found by reading no further than needed."""
        lists = [found for found in map(self.list_of, terms) if found is not None]
        lowest, read, step = np.zeros(len(self.ids), np.int64), 0, FIRST_READ
        while True:
            highest = np.zeros_like(lowest)
            for places, added in lists:
                lowest[places[read:read + step]] += added[read:read + step]
                if read + step < len(added):
                    # What the next posting adds, no unread document can exceed.
                    highest += added[read + step]
                    highest[places[:read + step]] -= added[read + step]
            read, step = read + step, 2 * step
            highest += lowest
            bar = np.partition(lowest, -top)[-top] if len(lowest) > top else 0
            rivals = np.flatnonzero(highest >= max(bar, 1))
            if (highest[rivals] == lowest[rivals]).all():
                chosen = rivals[np.lexsort((self.ids[rivals], -lowest[rivals]))[:top]]
                return self.ids[chosen], lowest[chosen]


def _search_group(documents: DataFrame, queries: list[Row], top: int) -> DataFrame:
    """The best documents of every block for each of ``queries``."""
    wanted: dict = {}
    for row in queries:
        wanted.setdefault(row["item_id"], set()).update(terms_of((row["text"] or "").encode()))
    vocabulary = sorted(set().union(*wanted.values()))
    numbers = {term: number for number, term in enumerate(vocabulary)}
    items = [(item, sorted(numbers[term] for term in terms)) for item, terms in wanted.items() if terms]
    blocks = checkpointed(index_blocks(documents, vocabulary))
    count, tokens = blocks.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    # One number for each term of the queries, whatever the corpus.
    held = (blocks.select(F.explode(F.arrays_zip("terms", "found")).alias("term")).groupBy("term.terms").agg(F.sum("term.found")).collect())
    weights = {term: math.floor(1000 * math.log((2 * count + 2) / (2 * found + 1))) for term, found in held}

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, weights, count, tokens)
                for item, terms in items:
                    ids, scores = block.best(terms, top)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([item] * len(ids), pa.int64()), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)],
                        ["item_id", "doc_id", "score"])

    return blocks.mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")


def search_documents(documents: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` of all ``documents`` (doc_id, text) for each of ``queries`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score.  A term counts more the
    fewer documents hold it, the more often it occurs and the shorter the
    document is.  Equal scores are ranked by ascending doc_id, null first; a
    document without any term of the query is never returned, so a query may
    find fewer.  Rows with an equal item_id are one query; repeated documents
    are documents of their own; null and empty texts have no terms; empty
    tables give an empty result; other columns are ignored.

    Queries are read in groups of some megabytes, each a pass over the texts.
    """
    queries = queries.select(F.col("item_id").cast("bigint"), "text")
    groups = (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    group = F.pmod(F.xxhash64("item_id"), F.lit(groups))
    found = [_search_group(documents, queries.where(group == number).collect(), top) for number in range(groups)]
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_first())
    return (reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def run_benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents nearest to each benchmark item."""
    return search_documents(*(spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark")))
