"""Raw-line splitting, validation, audits and line reports.

Checked against DuckDB reference queries and against a brute-force pass
with Python's csv module over the same lines.
"""

from __future__ import annotations

import csv
import os
import re

import pytest

from tarmac.operators.lines import (judge_delay_lines, judge_route_lines, route_row_columns,
                                    validated_lines)
from tarmac.plans import lines
from tests.compare import assert_same_bag, duck_tables, rows_of_duck, rows_of_spark

CASES = [
    (lines.run_csv_scan_lines, lines.CSV_SCAN_LINES_DUCKDB),
    (lines.run_route_line_audit, lines.ROUTE_LINE_AUDIT_DUCKDB),
    (lines.run_delay_line_audit, lines.DELAY_LINE_AUDIT_DUCKDB),
    (lines.run_validate_route_lines, lines.VALIDATE_ROUTE_LINES_DUCKDB),
    (lines.run_validate_delay_lines, lines.VALIDATE_DELAY_LINES_DUCKDB),
    (lines.run_carrier_report_tolerant, lines.CARRIER_REPORT_TOLERANT_DUCKDB),
    (lines.run_airport_ranking_complete, lines.AIRPORT_RANKING_COMPLETE_DUCKDB),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,oracle", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder, job, oracle):
    data_dir = os.path.join(data_root, folder)
    con = duck_tables(data_dir, ["route_lines", "delay_lines"])
    assert_same_bag(rows_of_spark(job(spark, data_dir)), rows_of_duck(con, oracle))


_DEC = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")
_INT = re.compile(r"^[+-]?[0-9]+$")


def _route_outcome(line):
    f = next(csv.reader([line])) if line else []
    if line.startswith("fl_date"):
        return "header"
    if len(f) < 9:
        return "short"
    if any(f[i] and not _DEC.match(f[i]) for i in (6, 7)):
        return "bad_delay"
    if f[8] and not _INT.match(f[8]):
        return "bad_flag"
    return "accepted"


def _delay_outcome(line):
    f = next(csv.reader([line])) if line else []
    if f and f[0] == "op_unique_carrier":
        return "header"
    if len(f) < 5:
        return "short"
    if any(f[i] == "" for i in (2, 3, 4)):
        return "incomplete"
    if any(not _DEC.match(f[i]) for i in (2, 3, 4)):
        return "bad_number"
    return "accepted"


@pytest.mark.parametrize("table,judge,brute", [
    ("route_lines", judge_route_lines, _route_outcome),
    ("delay_lines", judge_delay_lines, _delay_outcome),
])
def test_outcomes_match_python_csv(spark, data_root, table, judge, brute):
    df = spark.read.parquet(os.path.join(data_root, "odd", f"{table}.parquet"))
    got = {(r.file_name, r.line_no): r.outcome
           for r in judge(df).select("file_name", "line_no", "outcome").collect()}
    expected = {(r.file_name, r.line_no): brute(r.line) for r in df.collect()}
    assert got == expected
    assert {"header", "short", "accepted"} <= set(got.values())


LINE_CASES = [
    # Invented route lines covering headers, blanks, quotes and bad fields.
    ("fl_date,month,op_unique_carrier", "header"),
    ("2024-01-05,1,XA,10,AAA,BBB,,,,,500", "accepted"),
    ('2024-01-05,1,XA,10,AAA,"B,B",20.0,30.0,0,,500', "accepted"),
    ("2024-01-05,1,XA,10,AAA,BBB,20,30,", "accepted"),
    ("2024-01-05,1,XA,10,AAA,BBB,20,30", "short"),
    ("2024-01-05,1,XA,10,AAA,BBB,20,30,0,,500,extra", "accepted"),
    ("2024-01-05,1,XA,10,AAA,BBB,oops,30,0,,500", "bad_delay"),
    ("2024-01-05,1,XA,10,AAA,BBB,20,30,1.0,,500", "bad_flag"),
    ("", "short"),
]


def test_route_edge_lines(spark):
    df = spark.createDataFrame([("f.csv", i, l) for i, (l, _) in enumerate(LINE_CASES)],
                               "file_name string, line_no long, line string")
    got = [r.outcome for r in judge_route_lines(df).orderBy("line_no").collect()]
    assert got == [o for _, o in LINE_CASES]
    report = {(r.op_unique_carrier, r.origin): r
              for r in lines.carrier_report_tolerant(df).collect()}
    xa = report[("XA", "AAA")]
    assert xa.num_flights == 4 and xa.min_arr_delay == 0.0 and xa.max_arr_delay == 30.0
    assert xa.months_active == [1]


DELAY_CASES = [
    # Invented delay lines: a header, a float flag, a blank key, blanks and a short line.
    ("op_unique_carrier,origin,dep_delay,arr_delay,cancelled", "header"),
    ("XA,AAA,20,30,1.0", "accepted"),
    ("XA,,20,30,0", "accepted"),
    ("XA,AAA,,,1", "incomplete"),
    ("XA,AAA,20,30,", "incomplete"),
    ("XA,AAA,20", "short"),
    ("XA,AAA,12,5,30,0", "accepted"),
    ("XA,AAA,oops,5,0", "bad_number"),
]


def test_delay_edge_lines(spark):
    df = spark.createDataFrame([("f.csv", i, l) for i, (l, _) in enumerate(DELAY_CASES)],
                               "file_name string, line_no long, line string")
    got = [r.outcome for r in judge_delay_lines(df).orderBy("line_no").collect()]
    assert got == [o for _, o in DELAY_CASES]


# The ten invented edge rows as delay-extract lines (decimals already stripped).
EDGE_DELAY_LINES = ["op_unique_carrier,origin,dep_delay,arr_delay,cancelled",
                    "XA,AAA,20,30,0", "XA,AAA,-5,-10,0", "XB,AAA,10,5,0", "XB,AAA,10,5,0",
                    "XC,AAA,60,40,0", "XC,AAA,,,1", "XC,AAA,30,,0", "XA,BBB,8,12,0",
                    "XB,BBB,,,1", "XA,,4,-0,0"]


def test_complete_ranking_golden_table(spark):
    df = spark.createDataFrame([("d.csv", i + 1, l) for i, l in enumerate(EDGE_DELAY_LINES)],
                               "file_name string, line_no long, line string")
    got = sorted((tuple(r) for r in lines.airport_ranking_complete(df).collect()),
                 key=lambda r: (r[0] or "", r[7]))
    assert got == [
        (None, "XA", 1, 4.0, 0.0, 0.0, 0.0, 1),
        ("AAA", "XA", 2, 10.0, 15.0, 0.0, -10.0, 1),
        ("AAA", "XB", 2, 10.0, 5.0, 0.0, -10.0, 2),
        ("AAA", "XC", 1, 60.0, 40.0, 0.0, 40.0, 3),
        ("BBB", "XA", 1, 8.0, 12.0, 0.0, 0.0, 1),
    ]


def test_validation_writes_accepted_and_quarantine_in_one_table(spark, scratch):
    df = spark.createDataFrame([("f.csv", i, l) for i, (l, _) in enumerate(LINE_CASES)],
                               "file_name string, line_no long, line string")
    rows = validated_lines(judge_route_lines(df), route_row_columns)
    path = lines.write_validated(rows, scratch)
    accepted = lines.read_accepted(spark, path, route_row_columns, rows.schema)
    rejected = lines.read_quarantine(spark, path, rows.schema)
    expected_rejects = {(i, o) for i, (_, o) in enumerate(LINE_CASES) if o not in ("accepted", "header")}
    assert {(r.line_no, r.reason) for r in rejected.collect()} == expected_rejects
    assert accepted.count() == sum(o == "accepted" for _, o in LINE_CASES)
    headers_only = spark.createDataFrame([("h.csv", 1, "fl_date,month")], df.schema)
    empty_rows = validated_lines(judge_route_lines(headers_only), route_row_columns)
    empty_path = lines.write_validated(empty_rows, scratch)
    assert lines.read_accepted(spark, empty_path, route_row_columns, empty_rows.schema).count() == 0
