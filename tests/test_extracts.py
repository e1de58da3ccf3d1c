"""Extract preparation from raw text rows and the end-to-end reports."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tarmac.plans import extracts
from tarmac.sources.committed import ensure_committed, find_committed
from tests.compare import assert_same_bag, duck_tables, rows_of_duck, rows_of_spark

CASES = [
    (extracts.run_prepare_route_extract, extracts.PREPARE_ROUTE_EXTRACT_DUCKDB),
    (extracts.run_prepare_delay_extract, extracts.PREPARE_DELAY_EXTRACT_DUCKDB),
    (extracts.run_carrier_report_end_to_end, extracts.CARRIER_REPORT_END_TO_END_DUCKDB),
    (extracts.run_airport_ranking_end_to_end, extracts.AIRPORT_RANKING_END_TO_END_DUCKDB),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,oracle", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder, job, oracle):
    data_dir = os.path.join(data_root, folder)
    con = duck_tables(data_dir, ["segment_text"])
    assert_same_bag(rows_of_spark(job(spark, data_dir)), rows_of_duck(con, oracle))


def test_stripping_rules(spark):
    # Invented raw text values covering decimals, tokens, spaces and junk.
    rows = [("2024-01-05", "1", "XA", "4744.0", "AAA", "BBB", "-3.7", "-0.5", "1.0", "NA", "1229.0"),
            ("bad", " 2", "XA", "4744", "", "N/A", " 12.0", "12,5", "0", "B", "oops"),
            (None, "x", "nan", "1.5", "null", "CCC", "", "None", "2.5", "", "12")]
    cols = ["fl_date", "month", "op_unique_carrier", "op_carrier_fl_num", "origin", "dest",
            "dep_delay", "arr_delay", "cancelled", "cancellation_code", "distance"]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    got = [tuple(r) for r in extracts.prepare_route_extract(raw).collect()]
    assert got[0] == (dt.date(2024, 1, 5), 1, "XA", "4744", "AAA", "BBB", -3, 0, 1, None, 1229)
    assert got[1] == (None, 2, "XA", "4744", None, None, 12, None, 0, "B", None)
    assert got[2] == (None, None, None, "1", None, "CCC", None, None, None, None, 12)


def test_committed_output_is_reused_and_partial_ignored(spark, scratch):
    root = os.path.join(scratch, "out")
    # A data folder without a commit record is a partial write: it is ignored.
    spark.range(3).write.parquet(os.path.join(root, "data-partial"))
    assert find_committed(spark, root) is None
    built = []

    def build():
        built.append(1)
        return spark.range(5)

    first, made = ensure_committed(spark, root, build)
    again, made_again = ensure_committed(spark, root, build)
    assert made and not made_again and built == [1]
    assert first == again and first.num_rows == 5
    assert first.read(spark).count() == 5
