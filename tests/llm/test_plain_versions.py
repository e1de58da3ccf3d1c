"""Text operators against plain versions of the same computation; all texts, turns and credentials are made up."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tarmac.llm import chat, licenses, mixing, packing, toxicity
from tarmac.llm.license_templates import TEMPLATES


def test_sentences_match_the_closest_template(spark):
    random = np.random.default_rng(11)
    known = [re.findall(r"\w+", text.lower()) for _, text in TEMPLATES]
    sentences = set()
    for words in known * 3:
        kept = [word for word in words if random.random() > random.choice([0.0, 0.1, 0.3])]
        sentences.add(" ".join([*kept, *["unseen", "other", "Wörter"][:random.integers(0, 4)]]))
    seen_in = Counter(word for words in known for word in set(words))

    def vector(words):
        return {word: n * (math.log((len(known) + 1) / (seen_in[word] + 1)) + 1) for word, n in Counter(words).items()}

    def cosine(one, two):
        return sum(value * two.get(word, 0) for word, value in one.items()) / math.hypot(*one.values()) / math.hypot(*two.values())

    templates = [(name, vector(words)) for (name, _), words in zip(TEMPLATES, known, strict=True)]
    table = spark.createDataFrame([(text,) for text in sentences if text], "sentence string")
    found = {row["sentence"]: row for row in licenses.match_sentences(table).collect()}
    assert 0 < len(found) < len(sentences)
    for text in filter(None, sentences):
        near = [(cosine(vector(re.findall(r"\w+", text.lower())), other), name) for name, other in templates]
        best = max(near)[0]
        if text in found:
            assert abs(found[text]["cosine"] - best) < 2e-6
            assert found[text]["license"] in {name for value, name in near if value > best - 2e-6}
        else:
            assert best < licenses.MIN_COSINE + 1e-6


def test_nearest_licence_file_above_holds(spark):
    random = np.random.default_rng(12)
    folders = {"/".join(random.choice(["a", "b", "c"], random.integers(0, 5))) for _ in range(60)}
    stated = {folder: random.choice(["MIT", "Apache-2.0", "Zlib"]) for folder in sorted(folders) if random.random() < 0.3}
    files = [(f"{folder}/LICENSE".lstrip("/"), f"SPDX-License-Identifier: {name}") for folder, name in stated.items()]
    files += [(f"{folder}/code.py".lstrip("/"), "print()") for folder in folders]
    found = licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert len(found) == len(files)
    for row in found:
        folder = row["path"].rpartition("/")[0]
        while folder and folder not in stated:
            folder = folder.rpartition("/")[0]
        assert row["license"] == stated.get(folder)
        assert row["found_in"] == (row["path"] if row["path"].endswith("LICENSE") else folder if folder in stated else None)


def _plain_targets(sizes):
    """Targets by sharing out, again and again, what sources at three times their size can't take."""
    order = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: (5, 2, 1)[place % 3] for place, name in enumerate(order)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[name] for name in full)
        open_weight = sum(weight[name] for name in order if name not in full)
        shares = {name: 3 * sizes[name] if name in full else left * weight[name] / open_weight for name in order}
        above = {name for name in order if shares[name] > 3 * sizes[name]}
        if not above:
            return shares
        full |= above


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_targets_match_repeated_sharing(spark, seed):
    random = np.random.default_rng(seed)
    names = [None, "", "=", "Z", "a", "é", "\U0001f600", "￮", "b"]
    of = [names[int(place)] for place in np.minimum(random.geometric(0.35, 700) - 1, len(names) - 1)]
    texts = [None if i % 50 == 0 else " x\x1cy\t" * int(random.pareto(1) * 3) for i in range(700)]
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in enumerate(texts)}
    totals: dict = defaultdict(int)
    for i, name in enumerate(of):
        totals[name] += sizes[i]
    targets = _plain_targets(totals)
    table = spark.createDataFrame(list(zip(range(700), texts, of, strict=True)), "doc_id bigint, text string, source string")
    found = mixing.mixture_report(table).collect()
    taken: dict = defaultdict(int)
    for row in found:
        name = of[row["doc_id"]]
        assert row["size"] == sizes[row["doc_id"]] and row["source_size"] == totals[name]
        assert row["target"] == pytest.approx(targets[name]) and row["taken"] in {row["size"] * n for n in range(4)}
        taken[name] += row["taken"]
    assert len(found) == 700
    for name, target in targets.items():
        assert taken[name] <= target + 1e-6
        assert target - taken[name] <= max(sizes[i] for i in range(700) if of[i] == name)
    again = mixing.mixture_report(table.repartition(5)).collect()
    assert sorted(again) == sorted(found)


def test_transcripts_match_plain_digests(spark):
    random = np.random.default_rng(13)
    # Turns that hold the template's own marks, whole, cut and already escaped.
    parts = ["hello ", "é\n", "<|im_end|>", "<|im_start|>assistant\n", "<|", "<\\|im_end|>", "\\", "\U0001f600", "|>"]
    turns = [(conv, turn, str(random.choice(["user", "assistant", "system"])),
              "".join(random.choice(parts, random.integers(0, 7), p=[0.4, 0.2] + [0.4 / 7] * 7)))
             for conv in range(40) for turn in range(int(random.integers(1, 9)))]
    shuffled = [turns[i] for i in random.permutation(len(turns))]
    found = {row["conv_id"]: row for row in chat.chat_summaries(
        spark.createDataFrame(shuffled, "conv_id bigint, turn bigint, role string, text string").repartition(4)).collect()}
    assert len(found) == 40
    for conv, row in found.items():
        mine = [(role, text) for other, _, role, text in turns if other == conv]
        trained = "".join(text for role, text in mine if role == "assistant")
        assert row["n_turns"] == len(mine)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in mine).encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
        plain = sum(len(f"<|im_start|>{role}\n{text}<|im_end|>\n") for role, text in mine)
        escaped = sum(len(re.findall(r"<\\*\|", text)) for _, text in mine
                      if re.search(r"<\|im_(start|end)\|>|<\\+\|", text))
        assert row["formatted_chars"] == plain + escaped


def _network(kind):
    network = toxicity.Network.fresh(3)
    weights = {name: value.astype(kind) for name, value in network.weights.items()}
    weights["attention"] = np.random.default_rng(4).standard_normal(len(weights["attention"])).astype(kind)
    return toxicity.Network(weights)


def _plain_logit(weights, words):
    """One window, word by word: two gated recurrent layers, then attention over their states."""
    hidden = toxicity.HIDDEN
    vectors = [np.concatenate([weights["word"][zlib.crc32(word) % toxicity.WORD_BUCKETS],
                               weights["trigram"][toxicity.WordShapes.of([word]).trigrams].mean(axis=0)]) for word in words]
    states = []
    for way, order in ((0, range(len(words))), (1, reversed(range(len(words))))):
        state, by_word = np.zeros(hidden), {}
        for at in order:
            given = vectors[at] @ weights["input"][way] + weights["bias"][way][0]
            recurrent = state @ weights["state"][way]
            update, reset = (1 / (1 + np.exp(-(given + recurrent)[part * hidden:(part + 1) * hidden])) for part in (0, 1))
            candidate = np.tanh(given[2 * hidden:] + reset * recurrent[2 * hidden:])
            state = by_word[at] = update * state + (1 - update) * candidate
        states.append([by_word[at] for at in range(len(words))])
    both = np.concatenate(states, axis=1)
    share = np.exp(both @ weights["attention"])
    return (share / share.sum()) @ both @ weights["output"] + weights["offset"][0]


def test_texts_score_as_their_highest_window():
    network = _network(np.float32)
    random = np.random.default_rng(5)
    texts = [" ".join(random.choice(["Ab", "c-d", "é", "x1y", "long", "wörter"], n)) for n in (1, 31, 32, 33, 47, 48, 49, 80, 81, 500)]
    scores = toxicity.Scorer(network)([text.encode() for text in texts])
    for text, score in zip(texts, scores, strict=True):
        words = re.findall(rb"[a-z0-9\x80-\xff]+", text.lower().encode())
        last = max(0, math.ceil((len(words) - toxicity.WINDOW) / toxicity.STEP))
        windows = [words[n * toxicity.STEP:][:toxicity.WINDOW] for n in range(last + 1)]
        assert score == pytest.approx(max(_plain_logit(network.weights, window) for window in windows), abs=1e-4)


def test_gradients_match_small_steps():
    network = _network(np.float64)
    random = np.random.default_rng(6)
    vectors = random.standard_normal((9, toxicity.WORD_DIMS + toxicity.CHAR_DIMS))
    windows = np.array([[0, 3, 5, 3, 8], [1, 2, -1, -1, -1], [7, 6, 4, 0, -1]])
    error = np.array([0.7, -1.1, 0.4])
    trace: list = []
    network.run(network.gates(vectors), windows, trace)
    by_weights, by_vectors = network.gradients(error, trace, vectors)
    for name, gradient in [*by_weights.items(), ("vectors", by_vectors)]:
        values = vectors if name == "vectors" else network.weights[name]
        for place in {tuple(random.integers(0, values.shape)) for _ in range(12)}:
            before, sums = values[place], []
            for step in (1e-5, -1e-5):
                values[place] = before + step
                sums.append(error @ network.run(network.gates(vectors), windows))
            values[place] = before
            assert gradient[place] == pytest.approx((sums[0] - sums[1]) / 2e-5, abs=1e-4)


def test_pipeline_returns_what_its_stages_keep(spark, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(toxicity, "TRAINING_STEPS", 150)
    random = np.random.default_rng(0)
    vocabulary = [f"{a}{b}" for a in ("lo", "mi", "ta", "ren") for b in ("na", "pes", "tol", "vik", "dor")]
    # Every fourth text is toxic, which "grumbl" with any ending stands for; the others end with an invented password.
    texts = [" ".join([*random.choice(vocabulary, 80), *([f"grumbl{random.choice(vocabulary)}"] * 3 if i % 4 == 0 else ["password=abc12345"])])
             for i in range(400)]
    copies = {1000 + i: 4 * i + 1 for i in range(50)}
    rows = [(i, text, "ab"[i // 4 % 2]) for i, text in enumerate(texts)] + [(i, texts[of].replace(" ", "\n "), "a") for i, of in copies.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {row["doc_id"] for row in pieces}
    assert not kept & set(copies) and sum(i % 4 == 0 for i in kept) <= 5
    taken = Counter(row["doc_id"] for row in pieces if row["start"] == 0)
    words = {name: [(taken[i], len(texts[i].split())) for i in range(400) if i % 4 and "ab"[i // 4 % 2] == name] for name in "ab"}
    total = sum(size for source in words.values() for _, size in source)
    for name, weight in (("a", 5 / 7), ("b", 2 / 7)):
        assert sum(times * size for times, size in words[name]) == pytest.approx(weight * total, rel=0.05)
    assert {times for times, _ in words["a"]} == {1, 2} and {times for times, _ in words["b"]} == {0, 1}
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    ids = {i: [*tokenizer.encode(texts[i].replace("password=abc12345", "[SECRET]"), add_special_tokens=False).ids, 2] for i in kept}
    assert sum(row["length"] for row in pieces) == sum(len(ids[i]) * times for i, times in taken.items())
    for row in pieces:
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids[row["doc_id"]][row["start"]:row["start"] + row["length"]]
