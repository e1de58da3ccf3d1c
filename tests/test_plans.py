"""Plan shape: single scans, pruned columns, pushed filters, no Python."""

from __future__ import annotations

import io
import os
import re
from contextlib import redirect_stdout

import pytest

from tarmac.operators.lines import judge_route_lines, typed_route_rows
from tarmac.operators.quality import column_profile, duplicate_key_rows, duplicate_row_count
from tarmac.operators.resize import replicate_rows
from tarmac.plans import carrier, ranking
from tarmac.schema import SEGMENT_KEY

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def _plan(df) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def _nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.M))


def _scans(plan: str) -> int:
    return _nodes(plan, "Scan parquet")


@pytest.fixture()
def segments(spark, small_dir):
    return spark.read.parquet(os.path.join(small_dir, "flight_segments.parquet"))


def test_ranking_scans_once_and_prunes(segments):
    plan = _plan(ranking.airport_ranking(segments))
    assert _scans(plan) == 1
    assert "PushedFilters: [IsNotNull(origin)]" in plan
    assert ("ReadSchema: struct<op_unique_carrier:string,origin:string,dep_delay:double,"
            "arr_delay:double,cancelled:int>") in plan
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_quadruple_copy_is_one_scan(segments):
    plan = _plan(carrier.carrier_report(replicate_rows(segments, 4)))
    assert _scans(plan) == 1 and "Generate" in plan


def test_reports_use_hash_aggregation_on_fact_rows(segments):
    plan = _plan(carrier.carrier_report(segments))
    # The month set is collected only in the roll-up of the monthly sums.
    assert _nodes(plan, "ObjectHashAggregate") == 2 and _nodes(plan, "HashAggregate") == 2


@pytest.mark.parametrize("build", [
    lambda s, seg, lines: ranking.airport_ranking(seg),
    lambda s, seg, lines: carrier.carrier_report(seg),
    lambda s, seg, lines: carrier.carrier_report_sql(s, seg),
    lambda s, seg, lines: column_profile(seg),
    lambda s, seg, lines: duplicate_row_count(seg, SEGMENT_KEY),
    lambda s, seg, lines: typed_route_rows(judge_route_lines(lines)),
])
def test_no_python_in_plans(spark, small_dir, segments, build):
    lines = spark.read.parquet(os.path.join(small_dir, "route_lines.parquet"))
    plan = _plan(build(spark, segments, lines))
    assert not any(node in plan for node in PYTHON_NODES)


def test_lines_are_split_once(spark, small_dir):
    lines = spark.read.parquet(os.path.join(small_dir, "route_lines.parquet"))
    plan = _plan(typed_route_rows(judge_route_lines(lines)))
    tree = plan.split("\n\n")[0]
    assert "Generate" in tree
    details = [block for block in plan.split("\n\n") if "regexp_extract_all" in block]
    assert len(details) == 1 and "Generate" in details[0]


def test_duplicate_rows_join_can_spill_beyond_the_broadcast_limit(spark, segments):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(duplicate_key_rows(segments, SEGMENT_KEY))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
