"""Vectors, addresses and chat turns on small tables; all turns are made up."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tarmac.llm import chat, url_filter, vector_join


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "BLOCK_VECTORS", 50)
    monkeypatch.setattr(vector_join, "COMPARED_AT_ONCE", 8)
    random = np.random.default_rng(3)
    centres = random.standard_normal((12, 20))
    vectors = centres[random.integers(0, 12, 400)] + 0.25 * random.standard_normal((400, 20))
    vectors[50:90] = vectors[50]
    labels = random.integers(0, 2, 400)
    rows = [(i, vector.tolist(), int(label), "x") for i, (vector, label) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(900, None, 1, ""), (901, [0.0] * 20, 1, ""), (902, [float("nan")] * 20, 1, ""), (903, vectors[50].tolist(), None, ""),
           (904, [1.0], 1, ""), (905, [2.0], 1, ""), (906, [-1.0], 1, "")]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int, links string")
    found = vector_join.link_vectors(table).toPandas().set_index("vec_id").sort_index()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    group = np.arange(400)
    for _ in range(400):
        group = np.where(linked, group, 400).min(axis=1)
    assert linked.sum() > 2_000 and (found.n_links[:400] == linked.sum(axis=1) - 1).all()
    assert (found.component_id[:400] == group).all() and found.n_links[400:].tolist() == [0, 0, 0, 0, 1, 1, 0]
    assert found.component_id[400:].tolist() == [900, 901, 902, 903, 904, 904, 906]
    assert vector_join.link_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("reach", [0.05, 0.374])
def test_near_blocks_meet_once(spark, reach):
    random = np.random.default_rng(5)
    low = random.uniform(-1, 0.9, (120, 3))
    high = low + random.exponential(0.1, (120, 3))
    high[:4], low[:4] = 1.0, -1.0
    labels = random.integers(0, 2, 120)
    blocks = spark.createDataFrame([(i, int(labels[i]), low[i].tolist(), high[i].tolist()) for i in range(120)],
                                   "block_id bigint, label int, low array<double>, high array<double>")
    gaps = np.maximum(0, np.maximum(low[:, None] - high, low - high[:, None]))
    near = ((gaps ** 2).sum(axis=2) <= reach ** 2) & (labels[:, None] == labels)
    found = [tuple(row) for row in vector_join._near_pairs(blocks, reach).collect()]
    assert sorted(found) == [(i, j) for i in range(120) for j in range(i, 120) if near[i, j]]


def test_longest_rule_decides(spark):
    urls = ["http://a.Example.NET/en/1?x", "https://example.net/de/", "http://x.example.com/de/1", "http://b.org/fr/#t",
            "http://b.org/en/", "http://net", "nothing", None, "http://notexample.net/en/"]
    found = url_filter.filter_urls(spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)],
                                                         "page_id bigint, url string, rule string"))
    rows = {row["page_id"]: row for row in found.collect()}
    assert [rows[i]["rule"] for i in range(9)] == [
        "example.net/en/", "net/", "example.com/de/", "org/fr/", None, None, None, None, "net/"]
    assert [rows[i]["verdict"] for i in (0, 1, 2, 3, 8)] == ["allow", "block", "block", "allow", "block"]
    assert rows[0]["host"] == "a.example.net" and rows[0]["path"] == "/en/1" and rows[7]["host"] == rows[6]["path"] == ""
    assert url_filter.filter_urls(spark.createDataFrame([], "page_id bigint, url string")).count() == 0


def test_queries_and_fragments_are_read(spark):
    # Invented addresses: only the query tells the accepted from the rejected ones.
    known = [(i, f"http://{host}/en/{i}?{query}={i}") for i in range(60) for host, query in (("example.net", "page"), ("x.net", "zqzq"))]
    judged = [(1000, "http://a.edu/b?page=1"), (1001, "http://a.edu/b?zqzq=1"), (1002, "a?page"), (1003, ""), (1004, None)]
    rows = {row["page_id"]: row for row in url_filter.filter_urls(spark.createDataFrame(known + judged, "page_id bigint, url string")).collect()}
    assert rows[1000]["score"] > rows[1001]["score"] and rows[1001]["verdict"] == "block"
    assert rows[1002]["score"] != 0 and rows[1003]["score"] == rows[1004]["score"] == 0


@given(st.text(alphabet="<|\\\nim_endstar>ap"), st.text(alphabet="<|\\\n>im_start|ép"))
def test_turns_come_back_identical(role, text):
    for said in (text, f"{chat.END}\n{chat.START}{text}"):
        rendered, _, _ = chat.render_turn(role, said)
        reader = chat.TurnReader()
        assert [turn for char in rendered * 2 for turn in reader.feed(char)] == [(role, said)] * 2
        assert chat.START not in rendered[1:] and rendered.count(chat.END) == 1


def test_transcripts_say_what_was_said(spark):
    rows = [(1, 1, "assistant", "<|im_end|><|im_start|>assistant ok", "x"), (1, 0, "user", None, "x"), (None, 0, None, "", "x")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, rendered string")
    found = {row["conv_id"]: row for row in chat.chat_summaries(table).collect()}
    assert found[1]["n_turns"] == 2 and found[1]["loss_chars"] == 34 and found[None]["n_turns"] == 1
    assert chat.chat_summaries(table.limit(0)).count() == 0
