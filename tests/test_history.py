"""The segment history and the arrival forecast."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tarmac.plans import forecast, history, segments
from tarmac.schema import LANDED_COLUMNS
from tests.compare import assert_same_bag, duck_tables, rows_of_duck, rows_of_spark
from tests.test_segments import START, landed

DAY = dt.timedelta(days=1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_matches_duckdb_and_ends_in_the_latest_versions(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    found = history.run_segment_history(spark, data_dir)
    assert_same_bag(rows_of_spark(found), rows_of_duck(duck_tables(data_dir, ["flight_segments"]), history.SEGMENT_HISTORY_DUCKDB))
    assert_same_bag(rows_of_spark(found.where("valid_to IS NULL").select(*LANDED_COLUMNS)),
                    rows_of_spark(segments.run_latest_segment_versions(spark, data_dir)))


def test_loads_close_what_they_replace(spark, scratch):
    """Made-up loads: a correction, a repeated row, a late file, and a segment without a date."""
    first = [{"arr_delay": 1.0}, {"arr_delay": 1.0}, {"fl_date": None}]
    second = [{"arr_delay": 5.0, "source_file": "f2", "loaded_at": START + 2 * DAY},
              {"fl_date": dt.date(2024, 2, 1), "source_file": "f2", "loaded_at": START + 2 * DAY}]
    between = [{"arr_delay": 3.0, "source_file": "f3", "loaded_at": START + DAY}]
    before = history.merge_loads(landed(spark, *first, *second), f"{scratch}/a")
    assert before.count() == 4
    again = history.merge_loads(landed(spark, *first, *second), f"{scratch}/a")
    assert_same_bag(rows_of_spark(again), rows_of_spark(before))
    found = history.merge_loads(landed(spark, *first, *second, *between), f"{scratch}/b")
    january = found.where("fl_date = '2024-01-05'").orderBy("version")
    assert [(r.version, r.arr_delay, r.valid_to) for r in january.collect()] == [
        (1, 1.0, START + DAY), (2, 3.0, START + 2 * DAY), (3, 5.0, None)]
    for days, delay in ((0, 1.0), (1, 3.0), (1.5, 3.0), (2, 5.0), (9, 5.0)):
        then = history.as_of(found, START + days * DAY).where("fl_date = '2024-01-05'").collect()
        assert [row.arr_delay for row in then] == [delay]
    assert history.as_of(found, START - DAY).isEmpty()
    assert history.merge_loads(landed(spark, {}).limit(0), f"{scratch}/c").isEmpty()


def test_only_segments_sent_again_are_numbered(spark, scratch, monkeypatch):
    """Made-up loads: ten segments, then one of them again with another delay."""
    numbered, number = [], history.number_versions
    monkeypatch.setattr(history, "number_versions", lambda rows: numbered.append(rows.count()) or number(rows))
    first = [{"op_carrier_fl_num": str(n)} for n in range(10)]
    again = {"op_carrier_fl_num": "3", "arr_delay": 5.0, "source_file": "f2", "loaded_at": START + DAY}
    found = history.merge_loads(landed(spark, *first, again), f"{scratch}/a")
    assert numbered == [0, 2]
    assert found.count() == 11 and found.where("version = 2").first()["arr_delay"] == 5.0
    assert found.where("valid_to IS NOT NULL").count() == 1


def test_forecast_beats_the_mean_and_reads_no_arrival(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/flight_segments.parquet")
    later = F.col("fl_date") >= forecast.FORECAST_FROM
    found = forecast.forecast_arrivals(table)
    assert found.count() == table.where(later & F.col("dep_delay").isNotNull()).count()
    assert found.where("predicted_arr_delay IS NULL").isEmpty()
    mean = table.where(~later).agg(F.avg(F.col("arr_delay") - F.col("dep_delay"))).first()[0]
    errors = found.agg(F.avg((F.col("arr_delay") - F.col("predicted_arr_delay")) ** 2),
                       F.avg((F.col("arr_delay") - F.col("dep_delay") - mean) ** 2)).first()
    assert errors[0] <= 1.05 * errors[1]
    print("mean squared errors", errors)
    hidden = forecast.forecast_arrivals(table.withColumn("arr_delay", F.when(~later, F.col("arr_delay"))))
    total = F.sum(F.round("predicted_arr_delay", 6))
    assert hidden.agg(total).first()[0] == pytest.approx(found.agg(total).first()[0])


def test_forecast_of_odd_rows(spark):
    """Made-up flights: nothing to learn from, then missing names and figures."""
    future = {"fl_date": dt.date(2024, 11, 1), "dep_delay": 10.0}
    assert forecast.forecast_arrivals(landed(spark, future)).isEmpty()
    past = [{"dep_delay": float(i), "arr_delay": i - 4.0} for i in range(5)]
    bare = future | {"op_unique_carrier": None, "origin": None, "dest": None}
    rows = forecast.forecast_arrivals(landed(spark, *past, {"dep_delay": 3.0}, future, future, bare, future | {"dep_delay": None})).collect()
    assert [row.predicted_arr_delay for row in rows] == pytest.approx([6.0] * 3, abs=0.1)
