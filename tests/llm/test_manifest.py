"""The manifest against a plain recursive hash tree."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from tarmac.llm import manifest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, path string, size int"


def _h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row: tuple, more: int = 0) -> str:
    doc_id, text, lang, source, n_chars = row[:5]
    fields = (doc_id, source, lang, None if n_chars is None else n_chars + more, text)
    return _h(*("-" if field is None else f"{len(str(field).encode())}:{field}" for field in fields))


def _tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and for each leaf its siblings before and after, level by level."""
    paths, above = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for path, i in zip(paths, above, strict=True):
            pair = leaves[i // 2 * 2:i // 2 * 2 + 2]
            path.append(("".join(pair[:i % 2]), "".join(pair[i % 2 + 1:])))
        leaves = [_h(*leaves[i:i + 2]) for i in range(0, len(leaves), 2)]
        above = [i // 2 for i in above]
    return leaves[0], paths


def _expected(rows: list[tuple]) -> list[tuple]:
    langs = sorted({row[2] for row in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((row for row in rows if row[2] == lang), key=lambda row: (row[0] is not None, row[0], _leaf(row)))
        trees[lang] = own, *_tree([_leaf(row) for row in own])
    root, upper = _tree([trees[lang][1] for lang in langs])
    found = []
    for lang, top in zip(langs, upper, strict=True):
        for row, path in zip(trees[lang][0], trees[lang][2], strict=True):
            changed = row[0] is not None and row[4] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0
            folded = _leaf(row, int(changed))
            for before, after in path + top:
                folded = _h(before, folded, after)
            found.append((row[0], _leaf(row), trees[lang][1], root, _h(*(a + b for a, b in path + top)), folded, not changed))
    return found


@pytest.mark.parametrize("sizes", [(1,), (2, 1), (3, 64, 65), (1, 200, 7, 130, 1)])
def test_manifest_matches_a_plain_tree(spark, monkeypatch, sizes):
    monkeypatch.setattr(manifest, "NUMBERED_TOGETHER", 40)
    langs = [None, "", "de", "é", "fr"]
    rows = [(1000 * tree + i * i, f"text {i}" if i % 5 else None, langs[tree], "web" if i % 3 else None, i if i % 4 else None, "x", 9)
            for tree, size in enumerate(sizes) for i in range(size)]
    found = [tuple(row) for row in manifest.manifest_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()]
    assert sorted(found) == sorted(_expected(rows))


def test_trees_of_several_bands_match(spark, monkeypatch):
    rows = [(i, str(i), "en", "s", 1, "", 0) for i in range(9_000)]
    found = [tuple(row) for row in manifest.manifest_report(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(found) == _expected(rows)


def test_odd_rows_are_leaves(spark):
    rows = [(None, None, None, None, None, None, None), (None, "a", None, None, 1, None, None), (5, "é" * 10_000, "x", "", 3, "", 1),
            (5, "é" * 10_000, "x", "", 3, "", 1), (5, "", "x", "", 0, "", 1)]
    found = [tuple(row) for row in manifest.manifest_report(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(found, key=str) == sorted(_expected(rows), key=str)
    assert manifest.manifest_report(spark.createDataFrame([], SCHEMA)).count() == 0
