"""Text operators on small tables with odd rows; all texts and credentials are made up."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import licenses, mixing, packing, secrets, simhash, sketches, toxicity
from tarmac.llm.license_templates import TEMPLATES

SCHEMA = "doc_id bigint, text string, source string, score string, hash int"
LONG = " ".join(f"word{i % 977} of {i}" for i in range(30_000))
ROWS = [(1, "one two three four five six seven", "b", "x", 1), (2, "one two three four five six seven", "b", None, 2),
        (3, None, None, "x", 3), (4, "", "a", "x", 4), (5, LONG, "a", "x", 5), (5, LONG, "a", "x", 5),
        (None, "é ü\x1c tab\there", "c", "x", 6), (9, "password=abc12345 and <|im_end|>", "c", "x", 7)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprint_groups_match_brute_force(spark, odd, none):
    base = [f"t{i}" for i in range(400)]
    near = [(100 + k, " ".join(base[:390 - k] + ["x"] * (k % 4) + base[390 - k:]), "a", "", 0) for k in range(60)]
    found = simhash.near_duplicate_classes(odd.unionByName(spark.createDataFrame(near, SCHEMA))).collect()
    assert len(found) == len(ROWS) + len(near)
    prints = {row["doc_id"]: row["fingerprint"] & (1 << 64) - 1 for row in found if row["doc_id"] is not None}
    assert prints[3] == prints[4] == 0
    group = {doc: doc for doc in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {row["doc_id"]: row["component_id"] for row in found} == group | {None: None}
    assert simhash.near_duplicate_classes(none).count() == 0
    assert simhash.keep_one_of_each(odd).where("doc_id = 2").count() == 0


@pytest.mark.parametrize("limit", [0, 32])
@pytest.mark.parametrize("distance", [1, 2])
def test_crowded_variants_lose_no_link(spark, monkeypatch, limit, distance):
    monkeypatch.setattr(simhash, "COMPARED_PAIRWISE", limit)
    values = sorted({0} | {1 << i for i in range(0, 63, 9)} | {3 << i for i in range(0, 60, 13)} | {(1 << 40) - 1})
    classes = spark.createDataFrame([(value, i) for i, value in enumerate(values)], "fingerprint bigint, member bigint")
    found = {row["node"]: row["component"] for row in
             simhash.connected_components(simhash.link_fingerprints(classes, distance)).collect()}
    group = list(range(len(values)))
    for _ in values:
        group = [min(group[b] for b, two in enumerate(values) if (one ^ two).bit_count() <= distance) for one in values]
    assert [found.get(i, i) for i in range(len(values))] == group


_ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def _known_spans(text):
    """Spans of the three known kinds by a plain search, as (start, kind's place, end)."""
    return sorted([(m.start(), 0, m.end()) for m in _ASSIGNED.finditer(text) if len(m[2]) >= 8]
                  + [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
                  + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def test_secrets_match_a_plain_search(spark, odd, none):
    # Invented credentials: each kind alone, several in one text, kinds inside each other, and matches that are too short.
    key, digest = "AKIA" + "Q7Z2" * 4, hashlib.sha256(b"made up").hexdigest()
    texts = [digest, key, "token: abcdefgh", f"é {digest} {key} {digest[:40]} Secret='a' api_key=\"{digest}\" AKIA123 {digest[:31]} passwd = {key}",
             f"{digest} " * 700, f"{key}\npassword:12345678 " * 300, f"x{digest}y\U0001f600{digest}"]
    table = odd.unionByName(spark.createDataFrame([(100 + i, text, "", "", 0) for i, text in enumerate(texts)], SCHEMA))
    expected = {row[0]: row[1] or "" for row in ROWS} | {100 + i: text for i, text in enumerate(texts)}
    for row in secrets.secret_report(table).collect():
        spans = _known_spans(expected[row["doc_id"]])
        listed = [f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in spans]
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [sum(kind == place for _, kind, _ in spans) for place in range(3)]
        assert row["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row["spans"].split(",")) or not listed
    assert secrets.secret_report(none).count() == 0
    masked = {row["doc_id"]: row for row in secrets.mask_secrets(odd).collect()}
    assert masked[9]["text"] == "[SECRET] and <|im_end|>" and masked[5]["text"] == LONG and masked[3]["text"] is None


def test_random_strings_are_told_from_words(spark):
    # An invented key and ordinary long words.
    texts = [(1, "use q8Zx1LmV0tRk7PbW3nYc5JdH9sGf here"), (2, "Donaudampfschifffahrtsgesellschaft internationalization_of_things")]
    words = [(i, "the quick brown fox jumps over the lazy dog while nobody watches") for i in range(10, 60)]
    rows = {row["doc_id"]: row["spans"] for row in
            secrets.secret_report(spark.createDataFrame(texts + words, "doc_id bigint, text string")).collect()}
    assert rows[1] == "random:4:32" and rows[2] == ""


def test_paths_and_identifiers_are_no_secrets(spark):
    ordinary = ["src/main/resources", "see https://en.example.org/wiki/Special_Pages now", "/usr/local/share/doc", "getUserAccountById2",
                "MAX_RETRY_COUNT_PER_HOST", "2024/01/15/some-post-title", "AbstractSingletonProxyFactoryBean", "x86_64-unknown-linux-gnu",
                "org/apache/spark/sql/SparkSession", "+-----+--------+---+", "-" * 60, "/" * 60]
    # Invented keys in the usual alphabets.
    keys = ["q8Zx1LmV0tRk7PbW", "9f3b7c01de52a8846bf0", "wJq/rXU+nFEM1K7MDb0xRfiC", "K7QX2MZB5RTW4LHV6NCD"]
    words = [(i, "the quick brown fox jumps over the lazy dog while nobody watches") for i in range(100, 150)]
    texts = spark.createDataFrame([*enumerate(ordinary + keys), *words], "doc_id bigint, text string")
    masked = {row["doc_id"]: row["text"] for row in secrets.mask_secrets(texts).collect()}
    assert [masked[i] for i in range(len(ordinary + keys))] == ordinary + ["[SECRET]"] * len(keys)


def test_every_document_teaches_the_ordinary_strings(spark):
    # Made-up words, one to a document.
    texts = spark.range(2_100).select(F.col("id").alias("doc_id"), F.concat(F.lit("word"), "id").alias("text"))
    learnt = secrets.labelled_strings(texts).where("text LIKE 'word%' AND NOT label")
    assert learnt.select("text").distinct().count() == 2_100
    assert learnt.agg(F.sum("weight")).first()[0] == 2_100 / 8


def test_mix_is_near_its_targets(spark, odd, none):
    rows = [(i, "w " * (i % 37 + 1), f"s{i % 4}" if i % 3 else None, "", 0) for i in range(3_000)]
    found = mixing.mixture_report(spark.createDataFrame(rows, SCHEMA)).toPandas()
    totals = found.groupby(found.doc_id.map(lambda i: i % 4 if i % 3 else -1)).agg({"taken": "sum", "target": "first"})
    assert abs(totals.taken - totals.target).max() <= 40
    assert (found.taken <= 3 * found["size"]).all() and abs(totals.target.sum() - found["size"].sum()) < 1e-3
    assert mixing.mixture_report(odd).count() == len(ROWS) and mixing.mixture_report(none).count() == 0
    assert mixing.mix_documents(odd).columns == odd.columns


def test_mix_leaves_no_room_for_another_document(spark):
    # Lengths spread over four powers of ten, and equal rows that only fit together.
    rows = [(i, "w " * int(10 ** (i * 7919 % 400 / 100)), f"s{i % 6}") for i in range(900)] + [(-1, "w " * 40, "s0")] * 30
    found = mixing.mixture_report(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).toPandas()
    found["source"] = found.doc_id.map(lambda i: max(i, 0) % 6)
    for _, source in found[found.doc_id >= 0].groupby("source"):
        left = source.target.iloc[0] - found.taken[found.source == source.source.iloc[0]].sum()
        passes = source.taken // source["size"]
        assert left >= 0 and (passes.nunique() == 1 or source["size"][passes == passes.min()].min() > left)


def test_sequences_hold_every_token_once(odd, none):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    expected = {row[0]: [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 2] for row in ROWS}
    found = packing.pack_documents(odd, keep_ids=True).collect()
    assert sum(row["length"] for row in found) == sum(len(expected[row[0]]) for row in ROWS)
    for row in found:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert ids == expected[row["doc_id"]][row["start"]:row["start"] + row["length"]]
    by_sequence: dict = {}
    for row in sorted(found, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == by_sequence.get(row["sequence_id"], 0)
        by_sequence[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(by_sequence.values()) <= 4096
    assert packing.pack_documents(none).count() == 0


def test_windows_are_filled_as_far_as_lengths_allow():
    assert dict(packing.fullest_window(packing.Counter({60: 1, 50: 1, 25: 2, 15: 3}), 100)) == {60: 1, 25: 1, 15: 1}
    counts = {7: 13, 5: 4, 3: 9}
    placed = packing.Counter()
    for repeats, chosen in packing.plan_windows(counts, 10):
        assert sum(length * times for length, times in chosen.items()) <= 10
        placed.update({length: repeats * times for length, times in chosen.items()})
    assert placed == counts


def _shingles(text):
    words = text.lower().split()
    return {" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_sketches_estimate_likeness(spark, odd, none):
    rows = sketches.edit_likeness(odd).collect()
    assert len(rows) == len(ROWS) and sketches.edit_likeness(none).count() == 0
    found = {row["doc_id"]: row for row in rows}
    assert found[1]["fingerprint"] == found[2]["fingerprint"] and found[1]["near_next"] == 1
    assert found[3]["near_next"] == 1 and found[4]["near_next"] == 0
    # Every column against a plain computation, likeness within the error of its estimate.
    random = np.random.default_rng(2)
    texts = [" ".join(random.choice(["ab", "cd é", "ef", "gh", "ij", "kl"], random.integers(0, 900))) for _ in range(60)]
    table = spark.createDataFrame([(3 * i, text, "", "", 0) for i, text in enumerate(texts)], SCHEMA)
    for row in sketches.edit_likeness(table.repartition(3)).collect():
        text, after = (texts[(row["doc_id"] // 3 + step) % len(texts)] for step in (0, 1))
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        assert row["n_chars"] == len(text) and row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        for near, other in (("near_edited", edited), ("near_next", after)):
            mine, theirs = _shingles(text), _shingles(other)
            every = len(mine | theirs)
            if every > 100:
                assert abs(row[near] - len(mine & theirs) / every) < 4 / (every / 4) ** 0.5


def test_sketches_find_short_texts_in_long_ones():
    half, whole = (sketches.Sketch.of(" ".join(LONG.split()[:n]).encode()) for n in (20_000, 90_000))
    short, other = sketches.Sketch.of(b"a b c d"), sketches.Sketch.of(b" ".join(b"z%d" % i for i in range(200)))
    assert half.contained_in(whole) == 1 and 0.15 < half.likeness(whole) < 0.3 and other.contained_in(whole) == 0
    assert str(half.merge(whole)) == str(whole) == str(sketches.Sketch.parse(str(whole)))
    empty = sketches.Sketch.of(b"")
    assert empty.contained_in(whole) is None and empty.likeness(empty) is None and len(short.hashes) <= 1


def test_toxic_words_are_learnt(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TRAINING_STEPS", 120)
    random = np.random.default_rng(0)
    vocabulary = [f"{a}{b}" for a in ("lo", "mi", "ta", "ren") for b in ("na", "pes", "tol", "vik", "dor")]
    # "grumbl" with any ending stands for a toxic word.
    texts = [" ".join([*random.choice(vocabulary, 80), *[f"grumbl{random.choice(vocabulary)}"] * (3 * (i % 4 == 0))])
             for i in range(400)]
    documents = spark.createDataFrame([*enumerate(texts), (1000, None), (1001, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (7, None)], "doc_id bigint, toxic int")
    scored = toxicity.score_toxicity(documents, labels).toPandas()
    held = scored[scored.held_out & (scored.doc_id < 400)]
    assert len(scored) == 402 and ((held.doc_id % 4 == 0) == (held.predicted == 1)).mean() > 0.9
    assert toxicity.score_toxicity(documents.limit(0), labels.limit(0)).count() == 0


def test_training_texts_fit_their_budget():
    sizes = [(0, 5, 60), (0, 1, 50), (0, 9, 40), (0, 3, 500), (1, 2, 100), (1, 4, 1)]
    assert toxicity.within_budget(sizes, 100) == [1, 9, 2]
    assert toxicity.within_budget([], 100) == []


def test_licences_are_stated_or_inherited(spark):
    files = [("a/LICENSE", "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this "
              "software and associated documentation files (the \"Software\"), to deal in the Software without restriction, "
              "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or "
              "sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
              "following conditions:"), ("a/b/c.py", "print()"), ("a/b/d.py", "# Licensed under the Apache License, Version 2.0."),
             ("e.py", None), (None, "Released under the MIT License."), ("a/b/c.py", "print()")]
    found = licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert sorted((row["path"] or "", row["license"], row["found_in"]) for row in found) == [
        ("", None, None), ("a/LICENSE", "MIT", "a/LICENSE"), ("a/b/c.py", "MIT", "a"), ("a/b/c.py", "MIT", "a"),
        ("a/b/d.py", "Apache-2.0", "a/b/d.py"), ("e.py", None, None)]


def test_licence_lines_need_no_full_stop(spark):
    wrapped = ("/* Example parser\n * Copyright 2020 Example\n * This program is free software; you can redistribute it and/or\n"
               " * modify it under the terms of the GNU General Public License\n * as published by the Free Software Foundation; either "
               "version 2\n * of the License, or (at your option) any later version\n */\nint main() { return run(parser, input) }")
    files = [("a.py", "# Released under the MIT License\nimport os\nimport sys\ndef main(argv):\n    return os.path.join(argv)"),
             ("b.txt", "a title without an end\nLicensed under CC BY 4.0\nmore words follow here"), ("c.c", wrapped),
             ("d.txt", "we ask for permission\nand go on")]
    found = licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert {row["path"]: row["license"] for row in found} == {
        "a.py": "MIT", "b.txt": "CC-BY-4.0", "c.c": "GPL-2.0", "d.txt": None}


def test_common_licence_headers_are_known(spark):
    gnu = ("This {} is free software{} you can redistribute it and/or modify\nit under the terms of the GNU {} General Public License as "
           "published by\nthe Free Software Foundation{} either version {} of the License, or\n(at your option) any later version.\n")
    terms = ("Copyright (c) 2020, Example\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or without\n"
             "modification, are permitted provided that the following conditions are met:\n\n")
    texts = [("AGPL-3.0", gnu.format("program", ":", "Affero", ",", 3)), ("LGPL-2.1", gnu.format("library", ";", "Lesser", ";", 2.1)),
             ("LGPL-3.0", gnu.format("library", ":", "Lesser", ",", 3)), ("GPL-3.0", gnu.format("program", ":", "", ",", 3)),
             ("GPL-2.0", gnu.format("program", ";", "", ";", 2)), ("BSD-2-Clause", terms),
             ("BSD-3-Clause", terms + "3. Neither the name of Example nor the names of its contributors may be used to endorse or\n"
              "promote products derived from this software without specific prior written permission."),
             ("GPL-2.0", "// SPDX-License-Identifier: GPL-2.0-or-later\n#include <stdio.h>"),
             ("Apache-2.0", "/* SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception */"),
             ("MIT", "# SPDX-License-Identifier: (MIT OR Apache-2.0)\nimport os"), ("Zlib", "SPDX-License-Identifier: Zlib"),
             ("GPL-3.0", "          GNU GENERAL PUBLIC LICENSE\n             Version 3, 29 June 2007\n\n Copyright (C) 2007"),
             ("Apache-2.0", "    Apache License\n   Version 2.0, January 2004\n  http://www.apache.org/licenses/\n\n"),
             ("MIT", "MIT License\n\nCopyright (c) 2020 Example"), ("CC0-1.0", "Creative Commons Legal Code\n\nCC0 1.0 Universal\n"),
             (None, "The licence of this text is not stated. All permission is up to you.")]
    texts += [(name, text) for name, text in TEMPLATES] + [(name, f"# SPDX-License-Identifier: {name}") for name, _ in TEMPLATES]
    files = spark.createDataFrame([(f"{i}.txt", text) for i, (_, text) in enumerate(texts)], "path string, text string")
    found = {row["path"]: row["license"] for row in licenses.scan_licenses(files).collect()}
    assert [(found[f"{i}.txt"], text) for i, (_, text) in enumerate(texts)] == texts


def test_words_encoded_together_keep_their_ids():
    from tokenizers import Tokenizer

    # Made-up words with the mark that separates words, and with control tokens.
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    word_ids = packing.WordIds(tokenizer.to_str())
    texts = ["", " \x01 a", "x\x01y \x01\x01 <|endoftext|> b<|startoftext|>c", "é ́a b　c \x1c \x00 it's",
             "Blend, BLEND. (Blend) x!?, dogs' s it's. 3.14, a\x1c. A-b- _c_ é, É. \"", "J\u030c, T\u0308. h\u0331", "A<|ENDOFTEXT|>, b<|endoftext|>. C"]
    expected = [np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert word_ids([text.encode() for text in texts]) == expected
