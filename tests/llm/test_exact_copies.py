"""Exact copies against grouping the texts in plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tarmac.llm import exact_copies

SCHEMA = "doc_id bigint, text string, n bigint, first string, file string, digest int"
LONG = "word " * 50_000


def _rows(texts):
    return [(doc_id, text, 1, "x", None, 2) for doc_id, text in texts]


TEXTS = [(5, "a b"), (3, "a \t\n b"), (9, "a b "), (1, None), (2, ""), (4, " "), (8, "\x0b"), (6, LONG), (7, LONG + " "), (10, LONG), (11, "a\x1cb"),
         (12, "a b"), (None, "a b"), (None, "alone"), (13, "same"), (13, "same"), *((100 + i, "often") for i in range(300)),
         *((1000 + i, f"once {i}") for i in range(200))]


def _expected(texts):
    groups = defaultdict(list)
    for doc_id, text in texts:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    return sorted(((doc_id, min((i for i in ids if i is not None), default=None), len(ids), hashlib.sha256(text.encode()).hexdigest())
                   for text, ids in groups.items() for doc_id in ids), key=str), len(groups)


@pytest.mark.parametrize("weak", [False, True])
def test_copies_match_plain_grouping(spark, scratch, monkeypatch, weak):
    """Also with a digest that takes different texts for one, which the comparison of their bytes must tell apart."""
    monkeypatch.setattr(exact_copies, "COMPARED_TOGETHER", 50)
    monkeypatch.setattr(exact_copies, "FREQUENT_SHARE", 10)
    if weak:
        monkeypatch.setattr(exact_copies, "digest_of", lambda text: F.substring(text, 1, 1))
    spark.createDataFrame(_rows(TEXTS), SCHEMA).repartition(3).write.parquet(f"{scratch}/in")
    found = exact_copies.find_copies(spark, f"{scratch}/in", f"{scratch}/state").collect()
    expected, groups = _expected(TEXTS)
    columns = slice(0, 3) if weak else slice(0, 4)
    assert sorted((tuple(row[name] for name in ("doc_id", "keep_id", "group_size", "text_sha256"))[columns] for row in found), key=str) == sorted(
        (row[columns] for row in expected), key=str)
    kept = [row for row in found if row["kept"]]
    assert len(kept) == groups and all(row["doc_id"] == row["keep_id"] for row in kept)


def test_later_files_meet_what_is_remembered(spark, scratch):
    spark.createDataFrame(_rows(TEXTS[:10]), SCHEMA).write.parquet(f"{scratch}/in")
    assert exact_copies.find_copies(spark, f"{scratch}/in", f"{scratch}/state").count() == 10
    spark.createDataFrame(_rows(TEXTS[10:] + [(0, "a b")]), SCHEMA).write.mode("append").parquet(f"{scratch}/in")
    found = {(row["doc_id"], row["keep_id"], row["group_size"]) for row in exact_copies.find_copies(spark, f"{scratch}/in", f"{scratch}/state").collect()}
    assert found == {row[:3] for row in _expected([*TEXTS, (0, "a b")])[0]}


def test_empty_table_has_no_copies(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/in")
    assert exact_copies.find_copies(spark, f"{scratch}/in", f"{scratch}/state").count() == 0
