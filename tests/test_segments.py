"""Versions of segments, and what missing and repeated rows do to the reports."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from tarmac.operators import versions
from tarmac.plans import distortions, extracts, segments
from tarmac.schema import LANDED_SCHEMA, SEGMENT_KEY
from tarmac.sources.files import write_csv
from tests.compare import assert_same_bag, duck_tables, rows_of_duck, rows_of_spark

CASES = [
    (segments.run_latest_segment_versions, segments.LATEST_SEGMENT_VERSIONS_DUCKDB),
    (segments.run_stopover_flights, segments.STOPOVER_FLIGHTS_DUCKDB),
    (segments.run_trusted_segments, segments.TRUSTED_SEGMENTS_DUCKDB),
    (distortions.run_monthly_rank_changes, distortions.MONTHLY_RANK_CHANGES_DUCKDB),
    (distortions.run_missing_rule_comparison, distortions.MISSING_RULE_COMPARISON_DUCKDB),
    (distortions.run_carrier_report_restatement, distortions.CARRIER_REPORT_RESTATEMENT_DUCKDB),
    (distortions.run_carrier_network_ranking, distortions.CARRIER_NETWORK_RANKING_DUCKDB),
    (distortions.run_airport_monthly_disruption, distortions.AIRPORT_MONTHLY_DISRUPTION_DUCKDB),
    (distortions.run_airport_delay_periods, distortions.AIRPORT_DELAY_PERIODS_DUCKDB),
    (extracts.run_extract_value_audit, extracts.EXTRACT_VALUE_AUDIT_DUCKDB),
]
START = dt.datetime(2024, 2, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,oracle", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder, job, oracle):
    data_dir = os.path.join(data_root, folder)
    con = duck_tables(data_dir, ["flight_segments", "segment_text"])
    assert_same_bag(rows_of_spark(job(spark, data_dir)), rows_of_duck(con, oracle))


def landed(spark, *rows):
    """Invented segments: each row names the columns that differ from the usual values."""
    usual = {"fl_date": dt.date(2024, 1, 5), "month": 1, "op_unique_carrier": "XA", "op_carrier_fl_num": "10.0", "origin": "AAA",
             "origin_city_name": "A", "dest": "BBB", "dest_city_name": "B", "source_file": "f1", "loaded_at": START}
    return spark.createDataFrame([tuple((usual | row).get(name) for name in LANDED_SCHEMA.names) for row in rows], LANDED_SCHEMA)


def test_latest_version_is_whole_and_null_is_smallest(spark):
    later = START + dt.timedelta(days=30)
    rows = landed(spark, {"dep_delay": 5.0, "arr_delay": 7.0}, {"loaded_at": later, "source_file": "f0", "arr_delay": 1.0},
                  {"op_carrier_fl_num": "11", "source_file": "f2"}, {"op_carrier_fl_num": "11", "dep_delay": 9.0},
                  {"op_carrier_fl_num": None, "cancelled": 0}, {"op_carrier_fl_num": None}, {"op_carrier_fl_num": None, "month": None, "cancelled": 1},
                  {"op_carrier_fl_num": "12"}, {"op_carrier_fl_num": "12"})
    latest = segments.latest_segment_versions(rows)
    found = {row["op_carrier_fl_num"]: row for row in latest.collect()}
    assert found["10.0"]["dep_delay"] is None and found["10.0"]["arr_delay"] == 1.0 and found["11"]["source_file"] == "f2"
    assert found[None]["month"] == 1 and found[None]["cancelled"] == 0 and len(found) == latest.count() == 4
    assert segments.latest_segment_versions(rows.limit(0)).count() == 0


@pytest.mark.parametrize("job", [segments.latest_segment_versions, segments.trusted_segments, segments.stopover_flights])
def test_versions_are_sorted_in_small_tasks(spark, job):
    """Rows are dealt by key before any task sorts them."""
    plan = job(landed(spark, {}))._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and plan.rindex("Sort [") < plan.rindex("REPARTITION_BY_NUM")


@pytest.mark.parametrize("job", [segments.latest_segment_versions, segments.trusted_segments, segments.stopover_flights])
def test_more_segments_make_more_tasks(spark, monkeypatch, job):
    """Every shuffle has tasks by the number of rows, so that none of them grows with the table."""
    monkeypatch.setattr(versions, "ROWS_PER_TASK", 2)
    plan = job(landed(spark, *[{}] * 5))._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), (\w+)", plan) == [("3", "REPARTITION_BY_NUM")] * 2
    assert plan.count("Exchange") == 2


@pytest.mark.parametrize("job", [segments.latest_segment_versions, segments.trusted_segments, segments.stopover_flights])
def test_rows_are_sent_once_unless_a_key_repeats_very_often(spark, monkeypatch, job):
    """Made-up segments: twenty numbers, then one of them and a missing carrier forty times more."""
    rows = [{"op_carrier_fl_num": str(n), "dest_city_name": city} for n in range(20) for city in "BC"]
    often = [{"op_carrier_fl_num": "3", "arr_delay": float(n)} for n in range(40)] + [{"op_unique_carrier": None, "arr_delay": float(n)} for n in range(40)]
    monkeypatch.setattr(versions, "ROWS_PER_TASK", 20)
    hot = landed(spark, *rows, *often)
    found = rows_of_spark(job(hot))
    monkeypatch.setattr(versions, "ROWS_PER_TASK", 1000)
    once = job(hot)
    assert once._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert_same_bag(found, rows_of_spark(once))
    if job is segments.trusted_segments:
        assert {row["num_landed_rows"] for row in once.collect()} == {1, 41}


def test_only_spaces_or_decimals_make_no_key(spark):
    """Values are told to be empty without being cleaned; both ways must agree."""
    rows = landed(spark, *({"op_carrier_fl_num": value} for value in (None, "", " ", "   ", ".0", "  .5", " 7  .0", "7 ", "\t")))
    assert {row["op_carrier_fl_num"]: row["num_landed_rows"] for row in segments.trusted_segments(rows).collect()} == {"7": 2, "\t": 1}
    refused = segments.quarantined_segments(rows)
    assert refused.count() == 6 and {row["reason"] for row in refused.collect()} == {"missing op_carrier_fl_num"}


def test_latest_versions_keep_their_laws(spark, data_root):
    rows = spark.read.parquet(os.path.join(data_root, "odd", "flight_segments.parquet"))
    latest = segments.latest_segment_versions(rows)
    assert latest.count() == rows.select(*SEGMENT_KEY).distinct().count()
    assert latest.exceptAll(rows).count() == 0
    again = segments.latest_segment_versions(latest)
    assert again.exceptAll(latest).count() == latest.exceptAll(again).count() == 0
    assert distortions.carrier_report_restatement(rows).agg(F.sum("latest_num_flights")).first()[0] == latest.count()


def test_only_flights_of_two_chained_segments_are_rejoined(spark):
    def leg(number, start, end, **values):
        return {"op_carrier_fl_num": number, "origin_city_name": start, "dest_city_name": end, **values}

    rows = landed(spark, leg("1.0", "S", "Z", dep_delay=3.0), leg("1", "A", "S", arr_delay=-2.0), leg("1", "A", "S", source_file="f0"),
                  leg("2", "A", "B"), leg("3", "A", "B"), leg("3", "B", "C"), leg("3", "C", "D"), leg("4", "A", "B"), leg("4", "B", "A"),
                  leg("5", "A", "B"), leg("5", "C", "D"), leg(None, "A", "B"), leg(None, "B", "C"), leg("6", "A", "A"), leg("6", "A", "B"))
    found = {row["flight_number"]: tuple(row)[3:] for row in segments.stopover_flights(rows).collect()}
    assert found == {"1": ("A", "S", "Z", None, -2.0, 3.0, None), "6": ("A", "A", "B", None, None, None, None)}


def test_quarantine_and_trusted_rows_account_for_all(spark, data_root):
    rows = spark.read.parquet(os.path.join(data_root, "odd", "flight_segments.parquet"))
    trusted, refused = segments.trusted_segments(rows), segments.quarantined_segments(rows)
    assert trusted.agg(F.sum("num_landed_rows")).first()[0] + refused.count() == rows.count()
    assert refused.drop("reason").exceptAll(rows).count() == 0
    plain = trusted.drop("num_landed_rows")
    assert segments.clean_segments(plain).exceptAll(plain).count() == 0
    odd = landed(spark, {"op_unique_carrier": " ", "fl_date": None}, {"origin_city_name": " New   York, NY "})
    assert segments.quarantined_segments(odd).first()["reason"] == "missing fl_date, op_unique_carrier"
    assert segments.trusted_segments(odd).first()["origin_city_name"] == "New York, NY"


def test_rank_changes_cross_gaps_and_add_up(spark, small_dir):
    rows = landed(spark, {"month": 1, "dep_delay": 9.0}, {"month": 1, "op_unique_carrier": None}, {"month": 4, "dep_delay": -3.0},
                  {"month": 4, "op_unique_carrier": None}, {"month": None}, {"origin": None})
    found = {(row["op_unique_carrier"], row["month"]): (row["rank"], row["previous_month"], row["rank_change"])
             for row in distortions.monthly_rank_changes(rows).collect()}
    assert found == {("XA", 1): (2, None, None), (None, 1): (1, None, None), ("XA", 4): (1, 1, -1), (None, 4): (1, 1, 0)}
    table = distortions.run_monthly_rank_changes(spark, small_dir)
    sums = table.groupBy("origin", "op_unique_carrier").agg(
        F.coalesce(F.sum("rank_change"), F.lit(0)).alias("moved"), F.max_by("rank", "month").alias("last"), F.min_by("rank", "month").alias("first"))
    assert sums.where("moved <> last - first").count() == 0


def test_counts_and_means_keep_their_laws(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    audit = extracts.run_extract_value_audit(spark, data_dir)
    rows = spark.read.parquet(os.path.join(data_dir, "segment_text.parquet")).count()
    assert audit.count() == 11 and audit.where(f"missing_count + lost_count + kept_count <> {rows}").count() == 0
    assert distortions.run_missing_rule_comparison(spark, data_dir).where("avg_zero > avg_skip").count() == 0
    network = distortions.run_carrier_network_ranking(spark, data_dir)
    assert abs(network.agg(F.sum(F.col("num_flights") * F.col("dep_delay_diff"))).first()[0]) < 1e-6
    periods = distortions.run_airport_delay_periods(spark, data_dir)
    joined = periods.alias("a").join(periods.alias("b"), F.expr(
        "a.origin = b.origin AND a.start_date < b.start_date AND b.start_date <= date_add(a.end_date, 1)"))
    assert joined.count() == 0


def test_missing_rules_scan_once(spark, small_dir):
    plan = distortions.run_missing_rule_comparison(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan


def test_study_reads_csv_files(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    write_csv(spark.read.parquet(os.path.join(data_dir, "segment_text.parquet")), f"{scratch}/csv")
    con = duck_tables(data_dir, ["segment_text"])
    assert_same_bag(rows_of_spark(extracts.study_from_csv(spark, f"{scratch}/csv")), rows_of_duck(con, extracts.STUDY_FROM_CSV_DUCKDB))
