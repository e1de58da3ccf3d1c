"""Single-step jobs against DuckDB reference queries, and the CSV sink round trip."""

from __future__ import annotations

import os

import pytest

from tarmac.plans import carrier, steps
from tests.compare import assert_same_bag, duck_tables, rows_of_duck, rows_of_spark

CASES = [(getattr(steps, f"run_{name}"), getattr(steps, f"{name.upper()}_DUCKDB"), name)
         for name in ["project_columns", "drop_header_lines", "drop_malformed_rows",
                      "drop_incomplete_rows", "join_group_baseline", "group_count",
                      "group_min_max", "group_mean", "group_rate", "group_distinct_set",
                      "two_level_means", "distinct_profile", "rank_in_group",
                      "position_in_group", "sort_rows", "strip_decimals", "parse_numbers",
                      "fill_missing_zero", "clamp_non_negative", "baseline_difference",
                      "round_metrics"]]
ORDERED = {"sort_rows"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,oracle,name", CASES, ids=[c[2] for c in CASES])
def test_matches_duckdb(spark, data_root, folder, job, oracle, name):
    data_dir = os.path.join(data_root, folder)
    con = duck_tables(data_dir, ["flight_segments", "segment_text", "route_lines"])
    got = rows_of_spark(job(spark, data_dir))
    expected = rows_of_duck(con, oracle)
    assert_same_bag(got, expected, ordered=name in ORDERED and folder == "sf0.01")


def test_csv_sink_round_trip(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    back = steps.run_csv_sink(spark, data_dir)
    report = carrier.carrier_report(spark.read.parquet(os.path.join(data_dir, "flight_segments.parquet")))
    expected = {(r.op_unique_carrier, r.origin): (r.num_flights, r.min_arr_delay, r.max_arr_delay,
                                                  r.avg_arr_delay, r.cancellation_rate,
                                                  " ".join(map(str, r.months_active)))
                for r in report.collect()}
    got = {(r.op_unique_carrier, r.origin): (int(r.num_flights), int(r.min_arr_delay),
                                             int(r.max_arr_delay), float(r.avg_arr_delay),
                                             None if r.cancellation_rate is None
                                             else float(r.cancellation_rate),
                                             r.months_active or "")
           for r in back.collect()}
    assert got == expected
