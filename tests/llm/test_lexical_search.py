"""Ranked search against scores computed one by one."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest

from tarmac.llm import lexical_search

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text: str | None) -> list[str]:
    return [term.translate(_LOWER) for term in _TERM.findall(text or "")]


def _expected(documents: list[tuple], queries: list[tuple], top: int = 10) -> list[tuple]:
    split = [(doc_id, _terms(text)) for doc_id, text in documents]
    count, tokens, found = sum(bool(terms) for _, terms in split), sum(len(terms) for _, terms in split), []
    for item in {item for item, _ in queries}:
        wanted = {term for number, text in queries if number == item for term in _terms(text)}
        scores = []
        for doc_id, terms in split:
            score = 0
            for term in wanted & set(terms):
                holding = sum(term in set(others) for _, others in split)
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * holding + 1)))
                length = 100 - 90 + 90 * len(terms) * count // tokens
                score += weight * (1_000_000_000 * terms.count(term) // (1000 * terms.count(term) + 8 * length))
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:top], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("block,read,query_bytes", [(10_000, 512, 1 << 24), (30, 2, 40)])
def test_search_matches_brute_force(spark, monkeypatch, block, read, query_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(lexical_search, "FIRST_READ", read)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    random = np.random.default_rng(5)
    words = np.array([f"w{i}" for i in range(60)] + ["É", "Straße", "X9"])
    documents = [(i, " ".join(random.choice(words, random.integers(1, 40), p=None))) for i in range(250)]
    documents += [(1000 + i, "w1 w2, w3;W4") for i in range(25)] + [(None, "w1 w2"), (7, "w1 w2"), (7, "w1 w2"), (900, None), (901, ""), (902, "?!\x7f"),
                                                                    (903, "w5 " * 30_000)]
    queries = [(i, "-".join(random.choice(words, 1 + 4 * i))) for i in range(8)] + [(20, "w1 W2"), (20, "w3"), (20, "w3"), (21, None), (22, "absent"), (None, "É é")]
    table = spark.createDataFrame([(*row, 1, "x") for row in documents], "doc_id bigint, text string, score int, ids string").repartition(4)
    items = spark.createDataFrame([(*row, 1) for row in queries], "item_id bigint, text string, doc_id int")
    found = [tuple(row) for row in lexical_search.search_documents(table, items).collect()]
    assert sorted(found, key=str) == _expected(documents, queries)


def test_nothing_to_search(spark):
    none, items = (spark.createDataFrame([], f"{name} bigint, text string") for name in ("doc_id", "item_id"))
    assert lexical_search.search_documents(none, items).count() == 0
    assert lexical_search.search_documents(none, spark.createDataFrame([(1, "a")], items.schema)).count() == 0
    assert lexical_search.search_documents(spark.createDataFrame([(1, "a")], none.schema), items).count() == 0
