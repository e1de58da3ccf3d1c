"""Profiles and duplicate-key operators against DuckDB reference queries."""

from __future__ import annotations

import os

import pytest

from tarmac.operators.quality import column_profile, duplicate_row_count
from tarmac.plans import quality
from tests.compare import assert_same_bag, duck_tables, rows_of_duck, rows_of_spark

CASES = [
    (quality.run_table_shape, quality.TABLE_SHAPE_DUCKDB, False),
    (quality.run_null_profile, quality.NULL_PROFILE_DUCKDB, False),
    (quality.run_column_profile, quality.COLUMN_PROFILE_DUCKDB, True),
    (quality.run_column_profile_text, quality.COLUMN_PROFILE_TEXT_DUCKDB, True),
    (quality.run_duplicate_segment_count, quality.DUPLICATE_SEGMENT_COUNT_DUCKDB, False),
    (quality.run_duplicate_flight_count, quality.DUPLICATE_FLIGHT_COUNT_DUCKDB, False),
    (quality.run_duplicate_segment_rows, quality.DUPLICATE_SEGMENT_ROWS_DUCKDB, False),
    (quality.run_multi_segment_flights, quality.MULTI_SEGMENT_FLIGHTS_DUCKDB, False),
    (quality.run_origin_value_counts, quality.ORIGIN_VALUE_COUNTS_DUCKDB, True),
    (quality.run_late_rows_per_file, quality.LATE_ROWS_PER_FILE_DUCKDB, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,oracle,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder, job, oracle, ordered):
    data_dir = os.path.join(data_root, folder)
    con = duck_tables(data_dir, ["flight_segments", "segment_text"])
    expected = rows_of_duck(con, oracle)
    got = rows_of_spark(job(spark, data_dir))
    if ordered and job is not quality.run_origin_value_counts:
        assert_same_bag(got, expected)
        assert [r[0] for r in got] == [r[0] for r in expected]
    else:
        assert_same_bag(got, expected, ordered=ordered)


def test_approximate_profile_within_bound(spark, small_dir):
    seg = spark.read.parquet(os.path.join(small_dir, "flight_segments.parquet"))
    exact = {r.column_name: r.unique_values for r in column_profile(seg).collect()}
    approx = {r.column_name: r.unique_values
              for r in quality.run_column_profile_approx(spark, small_dir).collect()}
    assert exact.keys() == approx.keys()
    for name, e in exact.items():
        assert abs(approx[name] - e) <= max(1, 0.10 * e), name


def test_duplicates_law_on_doubled_rows(spark, small_dir):
    seg = spark.read.parquet(os.path.join(small_dir, "flight_segments.parquet"))
    doubled = seg.unionAll(seg)
    key = ["fl_date", "op_unique_carrier", "op_carrier_fl_num", "origin_city_name", "dest_city_name"]
    assert duplicate_row_count(doubled, key).collect()[0][0] == 2 * seg.count()


def test_empty_table_profile(spark):
    empty = spark.createDataFrame([], "a string, b int")
    rows = column_profile(empty).collect()
    assert [(r.column_name, r.null_count, r.unique_values) for r in rows] == [("a", 0, 0), ("b", 0, 0)]
    assert duplicate_row_count(empty, ["a"]).collect()[0][0] == 0
