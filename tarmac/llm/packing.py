"""Packing tokenized documents into fixed-length sequences with little padding.

Documents are cut into whole windows and a remainder.  Which remainders share
a window is decided on the histogram of their lengths alone, which has at most
as many rows as a window has tokens however large the corpus is: for the
longest remaining length, a subset-sum search over bitsets finds the other
lengths that bring the window closest to capacity, and that filling is
repeated as often as the lengths last.  Pieces then find their place by their
rank among the pieces of equal length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.checkpoints import checkpointed

WINDOW = 4096
END_OF_DOCUMENT = 2
TOKENIZER_FILE = "word_bpe_49k.json"
#: Distinct words whose ids a Python worker keeps.
CACHED_WORDS = 800_000
#: Words encoded and documents cut at once; encodings take far more room than their ids.
_ENCODED_TOGETHER, _CUT_TOGETHER = 1_000, 100
#: A control character that is a token of its own, set between words that are encoded as one text.
_MARK = "\x01"
#: Pieces of one length are ranked in groups of about this many.
RANKED_TOGETHER = 100_000


#: ASCII punctuation between a letter or digit and white space.
_ENDING = re.compile(rb"([0-9a-z])([!-/:-@\[-`{-~]+)(?=\s|\Z)")


def plain_words(text: bytes) -> list[bytes]:
    """The words of a text as few different ones: A-Z in lower case, and punctuation that ends a word apart from it.

    Tokenizers that ignore case and never join letters with punctuation give
    them the same ids.  Texts with special tokens, which are written in lower
    case, or with combining accents, which join some small letters only, stay as they are.
    """
    return (text if b"<|" in text or b"\xcc" in text else _ENDING.sub(rb"\1 \2", text.lower())).split()


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordIds:
    """Token ids of texts, as little-endian unsigned 32-bit bytes.

    For tokenizers that split at white space and drop it, the ids of a text
    are those of its words one after another, so every distinct word is
    encoded once.  Other tokenizers are refused.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer, self._ids = Tokenizer.from_str(tokenizer_json), {}
        mark, marked = self._encode(_MARK), self._encode(f"a {_MARK} b")
        if len(mark) != 1 or marked.tolist() != [*self._encode("a"), *mark, *self._encode("b")]:
            raise ValueError("the tokenizer does not split texts at white space")
        self._mark = mark[0]
        sample = "Abc, DEF... X9) it's"
        same = self._encode(sample).tolist() == self._encode(" ".join(word.decode() for word in plain_words(sample.encode()))).tolist()
        self._words = plain_words if same else bytes.split

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[bytes]) -> None:
        """Encode words as one text, which is far faster than one by one, and cut its ids at the marks between them."""
        ids = self._encode(f" {_MARK} ".join(word.decode() for word in words))
        marks, data = 4 * np.flatnonzero(ids == self._mark), ids.tobytes()
        cuts = map(slice, [0, *(marks + 4).tolist()], [*marks.tolist(), len(data)])
        self._ids.update(zip(words, map(data.__getitem__, cuts), strict=True))

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        split = list(map(self._words, texts))
        missing = list(set().union(*split).difference(self._ids))
        plain = [word for word in missing if _MARK.encode() not in word]
        for start in range(0, len(plain), _ENCODED_TOGETHER):
            self._learn(plain[start:start + _ENCODED_TOGETHER])
        for word in set(missing).difference(plain):
            self._ids[word] = self._encode(word.decode()).tobytes()
        joined = [b"".join(map(self._ids.__getitem__, words)) for words in split]
        if len(self._ids) > CACHED_WORDS:
            # The words met first are mostly the frequent ones; later ones make way.
            for word in missing:
                del self._ids[word]
        return joined


@lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str) -> WordIds:
    """The ids that a Python worker keeps from one task to the next."""
    return WordIds(tokenizer_json)


_PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())])


def cut_pieces(documents: DataFrame, tokenizer_path: str | None = None, end_id: int = END_OF_DOCUMENT,
               window: int = WINDOW, keep_ids: bool = False) -> DataFrame:
    """Tokenize ``documents`` (doc_id, text) and cut each into pieces of at most ``window`` ids.

    A document's ids are those of its text, then ``end_id``; a null text
    counts as empty.  Returns doc_id, start, length, ids_crc32, doc_tokens
    and ids (little-endian unsigned 32-bit; null unless ``keep_ids``).
    """
    tokenizer_json = Path(tokenizer_path or default_tokenizer()).read_text(encoding="utf-8")
    end, width = np.array([end_id], "<u4").tobytes(), 4 * window

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = _word_ids(tokenizer_json)
        for batch in batches:
            for part in (batch.slice(start, _CUT_TOGETHER) for start in range(0, batch.num_rows, _CUT_TOGETHER)):
                rows = []
                for doc_id, ids in zip(part.column(0).to_pylist(), word_ids(part.column(1).to_pylist()), strict=True):
                    ids += end
                    for start in range(0, len(ids), width):
                        piece = ids[start:start + width]
                        rows.append((doc_id, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4,
                                     piece if keep_ids else None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), _PIECES, strict=True)],
                    schema=_PIECES)

    texts = documents.select(F.col("doc_id").cast("bigint"),
                             F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(cut, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, "
                                 "doc_tokens bigint, ids binary")


def fullest_window(counts: Counter[int], window: int) -> Counter[int]:
    """The longest length and the others that fill a window best, as a multiset.

    Bit ``s`` of ``reachable`` tells whether some of the lengths looked at so
    far add up to ``s``.  Repeats of a length are tried in powers of two, and
    the steps are walked back from the best sum.
    """
    longest = max(counts)
    room = window - longest
    reachable, mask, steps = 1, (1 << room + 1) - 1, []
    for length in sorted(counts, reverse=True):
        if length > room or reachable >> room & 1:
            continue
        left, times = min(counts[length] - (length == longest), room // length), 1
        while left > 0 and not reachable >> room & 1:
            times = min(times, left)
            steps.append((reachable, length, times))
            reachable |= reachable << length * times & mask
            left, times = left - times, 2 * times
    chosen, total = Counter({longest: 1}), reachable.bit_length() - 1
    for before, length, times in reversed(steps):
        if not before >> total & 1:
            chosen[length] += times
            total -= length * times
    return chosen


def plan_windows(counts: dict[int, int], window: int = WINDOW) -> list[tuple[int, Counter[int]]]:
    """Place every piece: how often to repeat each filling of a window."""
    left, plan = Counter(counts), []
    while left:
        chosen = fullest_window(left, window)
        repeats = min(left[length] // times for length, times in chosen.items())
        plan.append((repeats, chosen))
        for length, times in chosen.items():
            left[length] -= repeats * times
        left = +left
    return plan


class Places:
    """Finds sequence and offset of the n-th piece of a length."""

    def __init__(self, plan: list[tuple[int, Counter[int]]]) -> None:
        runs: dict[int, list[tuple[int, int, int, int]]] = {}
        ranked, sequence = Counter(), 0
        for repeats, chosen in plan:
            offset = 0
            for length, times in sorted(chosen.items(), reverse=True):
                runs.setdefault(length, []).append((ranked[length], times, sequence, offset))
                ranked[length] += repeats * times
                offset += length * times
            sequence += repeats
        self._runs = {length: np.array(found, np.int64).T for length, found in runs.items()}

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequences, offsets = np.empty_like(ranks), np.empty_like(ranks)
        for length in np.unique(lengths):
            here = lengths == length
            first, times, sequence, offset = self._runs[int(length)]
            run = np.searchsorted(first, ranks[here], side="right") - 1
            nth = ranks[here] - first[run]
            sequences[here] = sequence[run] + nth // times[run]
            offsets[here] = offset[run] + nth % times[run] * length
        return sequences, offsets


def _ranked(pieces: DataFrame) -> DataFrame:
    """Add ``rank``: each piece's number, from 0, among all pieces of its length.

    A length is ranked in groups by hash, whose sizes are added up first, so
    that no task holds all pieces of a frequent length.
    """
    groups = max(1, -(-pieces.count() // RANKED_TOGETHER)) * 16
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (grouped.groupBy("length", "group").agg(F.count(F.lit(1)).alias("n"))
              .select("length", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    within = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "start", "ids_crc32")) - 1
    return (grouped.withColumn("within", within).join(firsts, ["length", "group"])
            .withColumn("rank", F.col("first") + F.col("within")).drop("group", "within", "first"))


def pack_documents(documents: DataFrame, tokenizer_path: str | None = None, end_id: int = END_OF_DOCUMENT,
                   window: int = WINDOW, keep_ids: bool = False) -> DataFrame:
    """Pack ``documents`` (doc_id, text) into sequences of at most ``window`` tokens.

    Returns one row per piece: doc_id, start (the document's ids before it),
    length, ids_crc32, doc_tokens, sequence_id, offset (in the sequence,
    without gaps from 0) and, with ``keep_ids``, its ids.  Null and empty
    texts hold their end token; repeated rows are packed as often as they
    occur; other columns are ignored; an empty table gives an empty result.
    """
    pieces = checkpointed(cut_pieces(documents, tokenizer_path, end_id, window, keep_ids))
    # At most ``window`` rows, whatever the corpus.
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = Places(plan_windows(counts, window))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences, offsets = places.find(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
            columns = [batch.column(name) for name in _PIECES.names[:-1]]
            kept = [batch.column("ids")] if keep_ids else []
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequences), pa.array(offsets), *kept],
                [*_PIECES.names[:-1], "sequence_id", "offset", *["ids"] * keep_ids])

    return _ranked(pieces).mapInArrow(
        place, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
               "sequence_id bigint, offset bigint" + ", ids binary" * keep_ids)


def run_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4,096 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
