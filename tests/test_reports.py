"""Carrier reports and airport rankings against DuckDB reference queries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tarmac.plans import carrier, ranking
from tests.compare import assert_same_bag, duck_tables, rows_of_duck, rows_of_spark

CASES = [
    (carrier.run_carrier_report, carrier.CARRIER_REPORT_DUCKDB),
    (carrier.run_carrier_report_sql, carrier.CARRIER_REPORT_DUCKDB),
    (carrier.run_carrier_totals, carrier.CARRIER_TOTALS_DUCKDB),
    (carrier.run_carrier_route_report, carrier.CARRIER_ROUTE_REPORT_DUCKDB),
    (carrier.run_carrier_airport_monthly_report, carrier.CARRIER_AIRPORT_MONTHLY_REPORT_DUCKDB),
    (carrier.run_carrier_report_quadruple, carrier.CARRIER_REPORT_QUADRUPLE_DUCKDB),
    (carrier.run_carrier_report_observed, carrier.CARRIER_REPORT_OBSERVED_DUCKDB),
    (ranking.run_airport_ranking, ranking.AIRPORT_RANKING_DUCKDB),
    (ranking.run_airport_ranking_sql, ranking.AIRPORT_RANKING_SQL_DUCKDB),
    (ranking.run_airport_ranking_quadruple, ranking.AIRPORT_RANKING_QUADRUPLE_DUCKDB),
    (ranking.run_airport_ranking_skip_missing, ranking.AIRPORT_RANKING_SKIP_MISSING_DUCKDB),
    (ranking.run_airport_ranking_positions, ranking.AIRPORT_RANKING_POSITIONS_DUCKDB),
    (ranking.run_airport_delay_means, ranking.AIRPORT_DELAY_MEANS_DUCKDB),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,oracle", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder, job, oracle):
    data_dir = os.path.join(data_root, folder)
    con = duck_tables(data_dir, ["flight_segments"])
    assert_same_bag(rows_of_spark(job(spark, data_dir)), rows_of_duck(con, oracle))


def test_preview_is_first_ten_in_key_order(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    con = duck_tables(data_dir, ["flight_segments"])
    got = rows_of_spark(carrier.run_carrier_report_preview(spark, data_dir))
    assert len(got) == 10
    assert_same_bag(got, rows_of_duck(con, carrier.CARRIER_REPORT_PREVIEW_DUCKDB), ordered=True)


def test_sql_form_equals_dataframe_form(spark, small_dir):
    seg = spark.read.parquet(os.path.join(small_dir, "flight_segments.parquet"))
    a = carrier.carrier_report(seg)
    b = carrier.carrier_report_sql(spark, seg)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    r = ranking.airport_ranking(seg).drop("airport_avg_dep_delay")
    s = ranking.airport_ranking_sql(spark, seg)
    assert r.exceptAll(s).count() == 0 and s.exceptAll(r).count() == 0


def test_ranking_laws(spark, small_dir):
    seg = spark.read.parquet(os.path.join(small_dir, "flight_segments.parquet"))
    r = ranking.airport_ranking(seg)
    worst = (r.groupBy("origin")
             .agg(F.abs(F.sum(F.col("num_flights") * F.col("dep_delay_diff"))).alias("s"))
             .agg(F.max("s")).collect()[0][0])
    assert worst < 1e-6
    positions = ranking.airport_ranking_positions(seg)
    gaps = (positions.groupBy("origin")
            .agg(F.count("*").alias("n"), F.max("rank").alias("m"), F.min("rank").alias("lo"))
            .where("n != m OR lo != 1").count())
    assert gaps == 0


EDGE_ROWS = [
    # Invented rows: an early flight, a fractional delay, an exact repeat, a
    # rank tie, cancellations, a missing arrival, an all-cancelled group and
    # a missing origin.
    ("2024-01-05", 1, "XA", "10.0", "AAA", 20.0, 30.0, 0),
    ("2024-02-05", 2, "XA", "10.0", "AAA", -5.0, -10.0, 0),
    ("2024-01-06", 1, "XB", "20.0", "AAA", 10.9, 5.0, 0),
    ("2024-01-06", 1, "XB", "20.0", "AAA", 10.9, 5.0, 0),
    ("2024-03-07", 3, "XC", "30.0", "AAA", 60.0, 40.0, 0),
    ("2024-10-07", 10, "XC", "30.0", "AAA", None, None, 1),
    ("2024-03-08", 3, "XC", "30.0", "AAA", 30.0, None, 0),
    ("2024-01-05", 1, "XA", "10.0", "BBB", 8.0, 12.0, 0),
    ("2024-04-09", 4, "XB", "21.0", "BBB", None, None, 1),
    ("2024-05-10", 5, "XA", "11.0", None, 4.0, -0.5, 0),
]


@pytest.fixture()
def edge(spark):
    schema = ("fl_date string, month int, op_unique_carrier string, op_carrier_fl_num string, "
              "origin string, dep_delay double, arr_delay double, cancelled int")
    return spark.createDataFrame(EDGE_ROWS, schema)


def test_edge_carrier_report(edge):
    got = {(r[0], r[1]): tuple(r[2:]) for r in carrier.carrier_report(edge).collect()}
    assert got[("XA", None)] == (1, 0, 0, 0.0, 0.0, [5])
    assert got[("XA", "AAA")] == (2, 0, 30, 15.0, 0.0, [1, 2])
    assert got[("XB", "BBB")] == (1, 0, 0, 0.0, 1.0, [4])
    assert got[("XC", "AAA")][:3] == (3, 0, 40)
    assert got[("XC", "AAA")][3] == pytest.approx(40 / 3)
    assert got[("XC", "AAA")][5] == [3, 10]


def test_edge_observed_skips_missing(edge):
    got = {(r[0], r[1]): tuple(r[2:]) for r in carrier.carrier_report_observed(edge).collect()}
    assert got[("XB", "BBB")] == (1, None, None, None, 1.0)
    assert got[("XC", "AAA")] == (3, 40.0, 40.0, 40.0, pytest.approx(1 / 3))


def test_edge_ranking(edge):
    got = {(r.origin, r.op_unique_carrier): r for r in ranking.airport_ranking(edge).collect()}
    assert (None, "XA") not in got
    assert got[("AAA", "XA")]["rank"] == 1 and got[("AAA", "XB")]["rank"] == 1
    assert got[("AAA", "XC")]["rank"] == 3
    assert got[("AAA", "XC")].airport_avg_dep_delay == pytest.approx(130 / 7)
    assert got[("BBB", "XB")]["rank"] == 1 and got[("BBB", "XA")]["rank"] == 2


def test_edge_positions(edge):
    got = {(r.origin, r.carrier): r for r in ranking.airport_ranking_positions(edge).collect()}
    assert got[(None, "XA")]["rank"] == 1
    assert got[("AAA", "XA")]["rank"] == 1 and got[("AAA", "XB")]["rank"] == 2
    assert got[("AAA", "XC")].avg_dep_delay == 60.0
    assert got[("AAA", "XA")].dep_delay_diff == -10.0
