"""Very large and very small numbers keep their weight in the reports over raw lines."""

from __future__ import annotations

from tarmac.plans.lines import airport_ranking_complete, carrier_report_tolerant
from tarmac.schema import LINES_SCHEMA


def test_large_and_small_delays_count(spark):
    lines = ["AA,XYZ,100000000000000000,1,0", "BB,XYZ,0.0000004,1,0", "CC,XYZ,0,1,0", "DD,XYZ,1,1,1", "DD,XYZ,1,1,0",
             "DD,XYZ,1,1,0"]
    rows = spark.createDataFrame([("delay_extract_000001.csv", i + 2, line) for i, line in enumerate(lines)], LINES_SCHEMA)
    found = {row["carrier" if "carrier" in row else "op_unique_carrier"]: row for row in
             airport_ranking_complete(rows).collect()}
    assert [name for name, row in sorted(found.items(), key=lambda item: item[1]["rank"])] == ["CC", "BB", "DD", "AA"]
    assert found["AA"]["avg_dep_delay"] == 1e17
    assert found["DD"]["cancellation_rate"] == 0.3333


def _lines(spark, lines):
    return spark.createDataFrame([("f.csv", i + 2, line) for i, line in enumerate(lines)], LINES_SCHEMA)


def test_means_that_differ_in_the_twelfth_decimal_are_ranked(spark):
    found = airport_ranking_complete(_lines(spark, [
        "AA,XYZ,7.000000000002,1,0", "BB,XYZ,7.000000000001,1,0", "CC,XYZ,7,1,0", "CC,XYZ,7.000000000003,1,0",
        "ZZ,FAR,12345678901234567890,1,0", "YY,FAR,12345678901234567889,1,0"])).collect()
    assert [row["carrier"] for row in sorted(found, key=lambda row: (row["origin"], row["rank"]))] == ["YY", "ZZ", "BB", "CC", "AA"]
    assert {row["avg_dep_delay"] for row in found if row["origin"] == "FAR"} == {1.2345678901234567e19}


def test_no_number_is_too_large(spark):
    found = {row["carrier"]: row for row in airport_ranking_complete(_lines(spark, [
        f"AA,XYZ,{'9' * 20},1,0", f"AA,XYZ,{'9' * 20},1,0", f"BB,XYZ,1{'0' * 40},1,{'9' * 30}", "CC,XYZ,3,1,0"])).collect()}
    assert [found[name]["rank"] for name in ("CC", "AA", "BB")] == [1, 2, 3]
    assert found["AA"]["avg_dep_delay"] == 1e20 and found["BB"]["avg_dep_delay"] == 1e40 and found["BB"]["cancellation_rate"] == 1e30


def test_large_flags_are_not_read_as_zero(spark):
    report = carrier_report_tolerant(_lines(spark, ["2024-01-01,1,AA,1,XYZ,ABC,1,2,3000000000", "2024-01-01,1,AA,1,XYZ,ABC,1,2,"]))
    assert report.first()["cancellation_rate"] == 1.5e9
