"""Toxic documents, found by a small recurrent network over words.

Each word is read both as a word and by its character trigrams, so inflected
and unseen forms of a word are understood.  A bidirectional gated recurrent
layer runs over overlapping windows of a text, attention pools the words of a
window, and the most toxic window speaks for the document.  The network is
trained here from labelled documents; tasks then score whole texts in
batches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.checkpoints import checkpointed

#: Words in a window, and from one window to the next.
WINDOW, STEP = 48, 32
#: Hidden units of each direction, and numbers that stand for a word and for its characters.
HIDDEN, WORD_DIMS, CHAR_DIMS = 8, 8, 8
WORD_BUCKETS, TRIGRAM_BUCKETS = 1 << 13, 1 << 13
#: Labelled documents of each class that the network learns from at most, chosen by hash.
TRAINED_PER_CLASS = 1_500
#: Bytes of text that the chosen documents of a class have at most, all together.
TRAINED_BYTES_PER_CLASS = 128 << 20
TRAINING_STEPS, BATCH_DOCUMENTS, BATCH_WINDOWS = 500, 64, 6
#: Distinct words that a Python worker keeps ready.
CACHED_WORDS = 300_000
#: Words whose windows go through the network at once, a multiple of STEP.
_SCORED_TOGETHER = 2_048 * STEP
_SEPARATORS = bytes(code if code > 127 or chr(code).isalnum() else 32 for code in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words: runs of ASCII letters and digits and all other letters."""
    return text.translate(_SEPARATORS).lower().split()


def windows_of(length: int) -> np.ndarray:
    """First words of overlapping windows that cover ``length`` words; one for an empty text."""
    return np.arange(0, max(1, length - WINDOW + STEP), STEP)


@dataclass
class WordShapes:
    """Hash buckets of words: one for each word, and one for each of its trigrams."""

    words: np.ndarray
    trigrams: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, words: list[bytes]) -> WordShapes:
        """``words`` must not be empty, nor any word in it."""
        chars = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
        inner = np.flatnonzero(chars[1:-1] != 32)
        mixed = (chars[inner] * 0x9E3779B1 ^ chars[inner + 1] * 0x85EBCA6B ^ chars[inner + 2] * 0xC2B2AE35)
        mixed = (mixed ^ mixed >> 15) * np.uint32(0x2C1B3C6D)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        return cls(np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % WORD_BUCKETS,
                   (mixed >> 16).astype(np.int64) % TRIGRAM_BUCKETS, np.cumsum(lengths) - lengths)

    def vectors(self, word_table: np.ndarray, trigram_table: np.ndarray) -> np.ndarray:
        """Word numbers and the mean of the trigram numbers, side by side."""
        lengths = np.diff(self.starts, append=len(self.trigrams))
        chars = np.add.reduceat(trigram_table[self.trigrams], self.starts, axis=0) / lengths[:, None]
        return np.concatenate([word_table[self.words], chars], axis=1).astype(word_table.dtype)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """The recurrent network; ``weights`` are arrays by name.

    Arrays of the recurrent layer have one entry for each direction.  The
    gates of a step are update, reset and candidate, in this order.
    """

    def __init__(self, weights: dict[str, np.ndarray]) -> None:
        self.weights = weights

    @classmethod
    def fresh(cls, seed: int) -> Network:
        random, dims = np.random.default_rng(seed), WORD_DIMS + CHAR_DIMS
        shapes = {"word": (WORD_BUCKETS, WORD_DIMS), "trigram": (TRIGRAM_BUCKETS, CHAR_DIMS),
                  "input": (2, dims, 3 * HIDDEN), "state": (2, HIDDEN, 3 * HIDDEN), "bias": (2, 1, 3 * HIDDEN),
                  "attention": (2 * HIDDEN,), "output": (2 * HIDDEN,), "offset": (1,)}
        scales = {"word": 0.1, "trigram": 0.3, "input": dims ** -0.5, "state": HIDDEN ** -0.5, "output": 0.3}
        return cls({name: (random.standard_normal(shape) * scales.get(name, 0.0)).astype(np.float32)
                    for name, shape in shapes.items()})

    def gates(self, vectors: np.ndarray) -> np.ndarray:
        """What each word adds to the gates of both directions: (2, words, 3 x hidden)."""
        return vectors @ self.weights["input"] + self.weights["bias"]

    def run(self, gates: np.ndarray, windows: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Logits of ``windows``, which hold rows of ``gates``; row -1 stands for no word.

        ``trace`` receives what the backward pass needs.
        """
        count, length = windows.shape
        state = np.zeros((2, count, HIDDEN), gates.dtype)
        outputs = np.empty((length, count, 2 * HIDDEN), gates.dtype)
        state_weights, given = self.weights["state"], np.empty((2, count, 3 * HIDDEN), gates.dtype)
        words = np.ascontiguousarray(windows.T)
        complete = (words >= 0).all(axis=1)
        for step in range(length):
            at = words[step], words[length - 1 - step]
            for way in (0, 1):
                np.take(gates[way], at[way], axis=0, out=given[way], mode="wrap")
            recurrent = state @ state_weights
            opened = _sigmoid(given[..., :2 * HIDDEN] + recurrent[..., :2 * HIDDEN])
            update, reset = opened[..., :HIDDEN], opened[..., HIDDEN:]
            candidate = np.tanh(given[..., 2 * HIDDEN:] + reset * recurrent[..., 2 * HIDDEN:])
            following, present = candidate + update * (state - candidate), np.True_
            if not (complete[step] and complete[length - 1 - step]):
                present = (np.stack(at) >= 0)[..., None]
                following = np.where(present, following, state)
            if trace is not None:
                trace.append((at, state, recurrent, update, reset, candidate, present))
            state = following
            outputs[step, :, :HIDDEN] = state[0]
            outputs[length - 1 - step, :, HIDDEN:] = state[1]
        energy = np.where(words >= 0, outputs @ self.weights["attention"], -1e9)
        share = np.exp(energy - energy.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", share, outputs)
        if trace is not None:
            trace.append((outputs, share, pooled))
        return pooled @ self.weights["output"] + self.weights["offset"][0]

    def gradients(self, error: np.ndarray, trace: list, vectors: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the weights after the tables, and of ``vectors``, for d loss / d logit."""
        weights = self.weights
        outputs, share, pooled = trace.pop()
        length = len(outputs)
        found = {"output": error @ pooled, "offset": np.array([error.sum()], np.float32)}
        by_pooled = error[:, None] * weights["output"]
        by_energy = share * (np.einsum("tnh,nh->tn", outputs, by_pooled) - (pooled * by_pooled).sum(axis=1))
        found["attention"] = np.einsum("tn,tnh->h", by_energy, outputs)
        by_outputs = share[..., None] * by_pooled + by_energy[..., None] * weights["attention"]
        by_gates = np.zeros((2, len(vectors), 3 * HIDDEN), np.float32)
        found["state"] = np.zeros_like(weights["state"])
        by_state = np.zeros_like(trace[0][1])
        for step in range(length - 1, -1, -1):
            at, state, recurrent, update, reset, candidate, present = trace[step]
            by_state = by_state + np.stack([by_outputs[step, :, :HIDDEN], by_outputs[length - 1 - step, :, HIDDEN:]])
            active = np.where(present, by_state, 0)
            by_candidate = active * (1 - update) * (1 - candidate * candidate)
            by_update = active * (state - candidate) * update * (1 - update)
            by_reset = by_candidate * recurrent[..., 2 * HIDDEN:] * reset * (1 - reset)
            by_given = np.concatenate([by_update, by_reset, by_candidate], axis=2)
            by_recurrent = np.concatenate([by_update, by_reset, by_candidate * reset], axis=2)
            found["state"] += state.transpose(0, 2, 1) @ by_recurrent
            for way in (0, 1):
                np.add.at(by_gates[way], at[way], by_given[way])
            by_state = np.where(present, active * update, by_state) + by_recurrent @ weights["state"].transpose(0, 2, 1)
        found["input"] = vectors.T @ by_gates
        found["bias"] = by_gates.sum(axis=1, keepdims=True)
        return found, (by_gates @ weights["input"].transpose(0, 2, 1)).sum(axis=0)


class _Adam:
    """Adaptive steps for every weight."""

    def __init__(self, weights: dict[str, np.ndarray]) -> None:
        self.mean = {name: np.zeros_like(value) for name, value in weights.items()}
        self.square = {name: np.zeros_like(value) for name, value in weights.items()}
        self.steps = 0

    def apply(self, weights: dict[str, np.ndarray], gradients: dict[str, np.ndarray], rate: float) -> None:
        self.steps += 1
        for name, gradient in gradients.items():
            self.mean[name] += 0.1 * (gradient - self.mean[name])
            self.square[name] += 0.01 * (gradient * gradient - self.square[name])
            unbiased = self.mean[name] / (1 - 0.9 ** self.steps)
            weights[name] -= rate * unbiased / (np.sqrt(self.square[name] / (1 - 0.99 ** self.steps)) + 1e-6)


def _window_rows(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Word rows of windows, -1 past the end of the text."""
    at = starts[:, None] + np.arange(WINDOW)
    return np.where(at < len(words), np.append(words, -1)[np.minimum(at, len(words))], -1)


def _read(network: Network, vocabulary: np.ndarray, windows: np.ndarray) -> tuple[WordShapes, np.ndarray, np.ndarray]:
    """Shapes and vectors of the words in ``windows``, and the windows as rows of them."""
    used, rows = np.unique(np.append(windows, -1), return_inverse=True)
    shapes = WordShapes.of(list(vocabulary[used[1:]]))
    return (shapes, shapes.vectors(network.weights["word"], network.weights["trigram"]),
            rows[:-1].reshape(windows.shape) - 1)


def train(texts: list[bytes], toxic: np.ndarray, seed: int = 7) -> Network:
    """Fit the network so that the most toxic window of a text tells its label.

    Every step draws as many texts of either class and some windows of each,
    and corrects the window with the highest logit.
    """
    network, random = Network.fresh(seed), np.random.default_rng(seed)
    ids: dict[bytes, int] = {}
    sequences = [np.array([ids.setdefault(word, len(ids)) for word in words_of(text)], np.int64) for text in texts]
    classes = [np.flatnonzero(toxic == label) for label in (0, 1)]
    if not ids or not all(map(len, classes)):
        return network
    vocabulary, adam = np.array(list(ids), object), _Adam(network.weights)
    for step in range(TRAINING_STEPS):
        chosen = np.concatenate([random.choice(members, BATCH_DOCUMENTS // 2) for members in classes])
        drawn = [random.permutation(windows_of(len(sequences[i])))[:BATCH_WINDOWS] for i in chosen]
        windows = np.concatenate([_window_rows(sequences[i], starts) for i, starts in zip(chosen, drawn, strict=True)])
        if (windows < 0).all():
            continue
        _, vectors, rows = _read(network, vocabulary, windows)
        logits = network.run(network.gates(vectors), rows)
        firsts = np.cumsum([0] + [len(starts) for starts in drawn])
        top = [first + np.argmax(logits[first:end]) for first, end in zip(firsts, firsts[1:], strict=False)]
        if (windows[top] < 0).all():
            continue
        shapes, vectors, rows = _read(network, vocabulary, windows[top])
        trace: list = []
        logits = network.run(network.gates(vectors), rows, trace)
        error = ((_sigmoid(logits) - toxic[chosen]) / len(chosen)).astype(np.float32)
        gradients, by_vectors = network.gradients(error, trace, vectors)
        for name, columns in (("word", slice(0, WORD_DIMS)), ("trigram", slice(WORD_DIMS, None))):
            gradients[name] = np.zeros_like(network.weights[name])
            rows, values = shapes.words, by_vectors[:, columns]
            if name == "trigram":
                lengths = np.diff(shapes.starts, append=len(shapes.trigrams))
                rows, values = shapes.trigrams, np.repeat(values / lengths[:, None], lengths, axis=0)
            np.add.at(gradients[name], rows, values.astype(np.float32))
        adam.apply(network.weights, gradients, 0.01 * (1 - step / TRAINING_STEPS) + 0.0005)
    return network


class Scorer:
    """Finds the highest window logit of texts; words seen before are kept ready."""

    def __init__(self, network: Network) -> None:
        self.network = network
        self._clear()

    def _clear(self) -> None:
        self._rows: dict[bytes, int] = {}
        self._gates = np.zeros((2, CACHED_WORDS, 3 * HIDDEN), np.float32)

    def _learn(self, words: Iterable[bytes]) -> None:
        new = list(set(words).difference(self._rows))
        if new:
            first = len(self._rows)
            shapes = WordShapes.of(new)
            vectors = shapes.vectors(self.network.weights["word"], self.network.weights["trigram"])
            self._gates[:, first:first + len(new)] = self.network.gates(vectors)
            self._rows.update(zip(new, range(first, first + len(new)), strict=True))

    def __call__(self, texts: Iterable[bytes]) -> np.ndarray:
        """Highest logit of each text, over all of its windows."""
        best: list[float] = []
        parts: list[tuple[int, list[bytes]]] = []
        waiting = 0
        for number, text in enumerate(texts):
            best.append(-np.inf)
            words = words_of(text)
            for start in range(0, max(1, len(words) - WINDOW + STEP), _SCORED_TOGETHER):
                # A long text is scored in parts that overlap as its windows do.
                parts.append((number, words[start:start + _SCORED_TOGETHER + WINDOW - STEP]))
                waiting += len(parts[-1][1])
                if waiting >= _SCORED_TOGETHER:
                    self._score(parts, best)
                    parts, waiting = [], 0
        self._score(parts, best)
        return np.array(best)

    def _score(self, parts: list[tuple[int, list[bytes]]], best: list[float]) -> None:
        """Raise ``best`` to the highest logits of parts of texts."""
        if not parts:
            return
        words = [word for _, part in parts for word in part]
        if len(self._rows) + len(words) > CACHED_WORDS:
            self._clear()
        self._learn(words)
        rows = np.fromiter(map(self._rows.__getitem__, words), np.int64, len(words))
        ends = np.cumsum([len(part) for _, part in parts])
        windows = [_window_rows(rows[end - len(part):end], windows_of(len(part)))
                   for end, (_, part) in zip(ends, parts, strict=True)]
        logits = self.network.run(self._gates, np.concatenate(windows))
        firsts = np.cumsum([0] + [len(found) for found in windows[:-1]])
        for (number, _), logit in zip(parts, np.maximum.reduceat(logits, firsts).tolist(), strict=True):
            best[number] = max(best[number], logit)


@dataclass
class ToxicityModel:
    """A trained network, and the line that turns its highest logit into a log-odds."""

    network: Network
    slope: float
    offset: float

    def scores(self, texts: Iterable[bytes], scorer: Scorer) -> np.ndarray:
        return _sigmoid(self.slope * scorer(texts).clip(-30, 30) + self.offset)


def calibrate(logits: np.ndarray, toxic: np.ndarray, prior: float) -> tuple[float, float]:
    """Slope and offset of a logistic fit, with classes weighted to the share ``prior`` of toxic texts."""
    share = toxic.mean() if len(toxic) else 0.0
    if not 0 < share < 1:
        return 1.0, 0.0
    weight = np.where(toxic == 1, prior / share, (1 - prior) / (1 - share)) / len(toxic)
    features = np.stack([logits, np.ones_like(logits)], axis=1)
    # Targets just short of certain keep the line finite where the classes part cleanly.
    aims = np.where(toxic == 1, 1 - 1 / (toxic.sum() + 2), 1 / (len(toxic) - toxic.sum() + 2))
    line = np.array([0.5, 0.0])
    for _ in range(100):
        guess = _sigmoid(features @ line)
        slope = features.T @ (weight * (guess - aims)) + 1e-6 * line
        curve = (features * (weight * guess * (1 - guess))[:, None]).T @ features + 1e-6 * np.eye(2)
        line = line - np.clip(np.linalg.solve(curve, slope), -0.3, 0.3)
    return float(max(line[0], 0.05)), float(line[1])


def within_budget(sizes: Iterable[tuple[int, int, int]], budget: int) -> list[int]:
    """Ranks of the (class, rank, bytes) that fit ``budget`` for each class, lowest ranks first."""
    left, fitting = {}, []
    for label, rank, size in sorted(sizes):
        if size <= left.setdefault(label, budget):
            left[label] -= size
            fitting.append(rank)
    return fitting


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on documents (doc_id, text) that ``labels`` (doc_id, toxic) marks with 0 or 1.

    At most ``TRAINED_PER_CLASS`` documents of each class are used, chosen by
    a hash of their id, and of these only as many as have
    ``TRAINED_BYTES_PER_CLASS`` together, so that the sample fits the Spark
    driver however long texts are.  A fifth of them is kept from training to
    calibrate the scores.  Without both classes every score is one half.
    """
    known = (labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
             .select("doc_id", F.col("toxic").cast("int").alias("toxic")))
    counts = dict(known.groupBy("toxic").count().collect())
    rank = F.xxhash64("doc_id")
    chosen = [known.where(F.col("toxic") == label).orderBy(rank, "doc_id").limit(TRAINED_PER_CLASS) for label in (0, 1)]
    # Two bounded samples: small enough to send to every task.
    sample = checkpointed(documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
                          .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("text", "toxic", rank.alias("rank")))
    sizes = sample.groupBy("toxic", "rank").agg(F.sum(F.octet_length("text")).alias("size")).collect()
    fitting = within_budget([(row["toxic"], row["rank"], row["size"]) for row in sizes], TRAINED_BYTES_PER_CLASS)
    rows = sample.where(F.col("rank").isin(fitting)).select("text", "toxic", "rank").collect()
    rows.sort(key=lambda row: (row["rank"], row["text"]))
    texts, toxic = [bytes(row["text"]) for row in rows], np.array([row["toxic"] for row in rows], np.int64)
    held = np.arange(len(rows)) % 5 == 0
    network = train([text for text, out in zip(texts, held, strict=True) if not out], toxic[~held])
    logits = Scorer(network)([text for text, out in zip(texts, held, strict=True) if out])
    prior = counts.get(1, 0) / max(1, sum(counts.values()))
    return ToxicityModel(network, *calibrate(logits, toxic[held], prior))


def add_score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (row, score): every input row in a struct, and how likely its text is toxic.

    Whole texts are scored; a null text counts as empty, and an empty text has
    the score of a window without words.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(model.network)
        for texts in batches:
            yield pd.Series(model.scores(texts, scorer))

    return documents.select(F.struct("*").alias("row"),
                            score(F.coalesce("text", F.lit("")).cast("binary")).alias("score"))


def _held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all ``documents`` after training on the labels of four fifths of them.

    Returns doc_id, held_out (whether the document's label was out of bounds
    for training), score (0 to 1) and predicted (1 from a score of one half).
    Repeated rows are scored alike; null texts count as empty; an empty table
    gives an empty result; other columns are ignored.
    """
    model = fit_toxicity(documents, labels.where(~_held_out(F.col("doc_id"))))
    return add_score(documents.select("doc_id", "text"), model).select(
        "row.doc_id", F.coalesce(_held_out(F.col("row.doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those scored one half or more; all columns are returned."""
    model = fit_toxicity(documents, labels.where(~_held_out(F.col("doc_id"))))
    return add_score(documents, model).where("score < 0.5").select("row.*")


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document."""
    return score_toxicity(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/labels.parquet"))
