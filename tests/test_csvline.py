"""The CSV line splitter against Python's csv module on generated lines."""

from __future__ import annotations

import csv

from hypothesis import given, settings
from hypothesis import strategies as st

from tarmac.functions.csvline import split_fields

# Fields drawn from a small alphabet rich in delimiters and quotes.
_plain = st.text(alphabet="ab 1.-,", max_size=6).filter(lambda t: '"' not in t and "," not in t)
_quoted = st.text(alphabet='ab ,"1', max_size=6).map(lambda t: '"' + t.replace('"', '""') + '"')
_line = st.lists(st.one_of(_plain, _quoted), min_size=1, max_size=8).map(",".join)


@settings(max_examples=60, deadline=None)
@given(st.lists(_line, min_size=1, max_size=40))
def test_split_matches_python_csv(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: list(r.f) for r in df.select("i", split_fields("line").alias("f")).collect()}
    for i, line in enumerate(lines):
        expected = next(csv.reader([line])) if line else []
        assert got[i] == expected, line


# Made-up damaged lines: text after a closing quote, quotes that are never
# closed, a very long quoted field and Windows line ends.
_DAMAGED = ['"a,b"c,d', '"a,b', 'x,"a"b"c,d', '"a""b,c', '"' + "long, " * 20_000 + '",end', "a,0\r", ',"']


def test_damaged_lines_split_as_csv_does(spark):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(_DAMAGED)], "i int, line string")
    got = {r.i: list(r.f) for r in df.select("i", split_fields("line").alias("f")).collect()}
    for i, line in enumerate(_DAMAGED):
        assert got[i] == next(csv.reader([line])), line[:40]
