"""Streaming reports and ingests over files the test lands itself.

The rows are made up for the test: two monthly files plus a late file that
re-sends a segment with changed delays.  The streams consume one file per
batch; a second run after more files land must continue, not restart.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pyarrow.parquet as pq
import pytest

from tarmac.operators.lines import judge_route_lines, route_row_columns, typed_route_rows
from tarmac.plans import carrier, ranking
from tarmac.schema import LANDED_SCHEMA, LINES_SCHEMA
from tarmac.session import job_dir
from tarmac.streaming.ingest import read_ingest_quarantine, run_route_lines_ingest
from tarmac.streaming.reports import (STATE_PARTITIONS, latest_published, run_airport_ranking_stream,
                                      run_carrier_report_stream)

_T0 = dt.datetime(2024, 2, 3)


def _segment(month, carrier_code, origin, dep, arr, cancelled, source, late=False):
    return (dt.date(2024, month, 5), month, 5, carrier_code, "10.0", origin, "A, AA", "BBB",
            "B, BB", dep, arr, cancelled, None, 500.0, source,
            _T0 + dt.timedelta(days=31 * (month + (2 if late else 0))))


FILES = {
    "ontime_2024_01.csv": [_segment(1, "XA", "AAA", 20.0, 30.0, 0, "ontime_2024_01.csv"),
                           _segment(1, "XB", "AAA", 5.0, -3.0, 0, "ontime_2024_01.csv"),
                           _segment(1, "XB", None, 1.0, 1.0, None, "ontime_2024_01.csv")],
    "ontime_2024_02.csv": [_segment(2, "XA", "AAA", None, None, 1, "ontime_2024_02.csv"),
                           _segment(2, "XC", "BBB", 12.9, 40.5, 0, "ontime_2024_02.csv")],
    # A late file: a January flight re-sent with changed delays.
    "ontime_2024_03.csv": [_segment(1, "XA", "AAA", 25.0, 35.0, 0, "ontime_2024_03.csv", late=True),
                           _segment(3, "XC", "BBB", -4.0, 2.0, 0, "ontime_2024_03.csv")],
}


def _land(spark, landing, names, first_index):
    os.makedirs(landing, exist_ok=True)
    for i, name in enumerate(names, start=first_index):
        path = os.path.join(landing, f"{name}.parquet")
        pq.write_table(spark.createDataFrame(FILES[name], LANDED_SCHEMA).toArrow(), path)
        os.utime(path, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))


@pytest.fixture()
def base(spark):
    path = job_dir(spark, "stream-tests", uuid.uuid4().hex[:12])
    return path[len("file:"):] if path.startswith("file:") else path


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_reports_continue_after_restart(spark, base):
    names = list(FILES)
    landing = os.path.join(base, "landing")
    _land(spark, landing, names[:1], 0)
    first = run_carrier_report_stream(spark, landing, f"{base}/pub", f"{base}/ckpt")
    assert {r.num_flights for r in first.collect()} == {1}
    _land(spark, landing, names[1:], 1)
    final = run_carrier_report_stream(spark, landing, f"{base}/pub", f"{base}/ckpt")
    everything = spark.createDataFrame([row for rows in FILES.values() for row in rows], LANDED_SCHEMA)
    assert _bag(final) == _bag(carrier.carrier_report(everything))
    ranked = run_airport_ranking_stream(spark, landing, f"{base}/pub2", f"{base}/ckpt2")
    assert _bag(ranked) == _bag(ranking.airport_ranking(everything))
    # Nothing new: the latest published report stays as it is.
    again = run_carrier_report_stream(spark, landing, f"{base}/pub", f"{base}/ckpt")
    assert _bag(again) == _bag(final)
    assert _bag(latest_published(spark, f"{base}/pub")) == _bag(final)


@pytest.mark.parametrize("job", [run_carrier_report_stream, run_airport_ranking_stream])
def test_state_is_kept_by_few_tasks(spark, base, job):
    _land(spark, os.path.join(base, "landing"), list(FILES), 0)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        assert job(spark, f"{base}/landing", f"{base}/pub", f"{base}/ckpt").count() > 0
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([name for name in os.listdir(f"{base}/ckpt/state/0") if name.isdigit()]) == STATE_PARTITIONS


def test_ingest_lands_each_line_once(spark, base):
    # Invented extract lines: a header, good rows, a short row and a bad delay.
    files = {
        "route_extract_000000.csv": ["fl_date,month,op_unique_carrier", "2024-01-05,1,XA,10,AAA,BBB,5,6,0,,500",
                                     "2024-01-05,1,XA,10,AAA"],
        "route_extract_000001.csv": ["2024-01-06,1,XB,11,AAA,BBB,oops,6,0,,500",
                                     '2024-01-07,1,"X,C",12,AAA,BBB,,,,,'],
    }
    landing = os.path.join(base, "lines")
    os.makedirs(landing, exist_ok=True)
    for i, (name, lines) in enumerate(files.items()):
        rows = [(name, n + 1, line) for n, line in enumerate(lines)]
        path = os.path.join(landing, f"{name}.parquet")
        pq.write_table(spark.createDataFrame(rows, LINES_SCHEMA).toArrow(), path)
        os.utime(path, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))
        table = run_route_lines_ingest(spark, landing, f"{base}/t", f"{base}/c")
    everything = spark.createDataFrame(
        [(name, n + 1, line) for name, lines in files.items() for n, line in enumerate(lines)],
        LINES_SCHEMA)
    assert _bag(table) == _bag(typed_route_rows(judge_route_lines(everything)))
    assert table.count() == 2
    rejected = read_ingest_quarantine(spark, f"{base}/t", judge_route_lines, route_row_columns)
    assert sorted((r.line_no, r.reason) for r in rejected.collect()) == [(1, "bad_delay"), (3, "short")]
    # The table is read by its own log: no commit record of each batch is listed or collected.
    assert os.path.isdir(f"{base}/t/_spark_metadata") and not [name for name in os.listdir(f"{base}/t") if name.startswith("batch-")]


def test_empty_landing_gives_empty_reports(spark, base):
    landing = os.path.join(base, "empty")
    os.makedirs(landing, exist_ok=True)
    report = run_carrier_report_stream(spark, landing, f"{base}/p", f"{base}/c")
    assert report.count() == 0 and "months_active" in report.columns
    ranked = run_airport_ranking_stream(spark, landing, f"{base}/p2", f"{base}/c2")
    assert ranked.count() == 0 and "rank" in ranked.columns


def test_old_files_are_read_after_newer_ones(spark, scratch):
    landing = os.path.join(scratch, "landing")
    for number, age_days in ((1, 0), (2, 30)):
        rows = spark.createDataFrame([(f"route_extract_{number}.csv", 1, "too,short")], LINES_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(landing)
        for name in os.listdir(landing):
            path = os.path.join(landing, name)
            if age_days and name.endswith(".parquet") and spark.read.parquet(path).first()["file_name"].endswith("2.csv"):
                old = os.path.getmtime(path) - age_days * 86_400
                os.utime(path, (old, old))
        run_route_lines_ingest(spark, landing, os.path.join(scratch, "table"), os.path.join(scratch, "state"))
    found = read_ingest_quarantine(spark, os.path.join(scratch, "table"), judge_route_lines, route_row_columns)
    assert {row["file_name"] for row in found.collect()} == {"route_extract_1.csv", "route_extract_2.csv"}
