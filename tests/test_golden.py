"""Golden results on the ten invented edge rows: profile, duplicate keys, resizing."""

from __future__ import annotations

import datetime as dt

import pytest

from tarmac.operators.quality import column_profile, duplicate_row_count
from tarmac.operators.resize import replicate_rows, sample_exact
from tarmac.plans.quality import late_rows_per_file
from tarmac.plans.ranking import airport_ranking_positions
from tarmac.schema import FLIGHT_KEY, RAW_COLUMNS, SEGMENT_KEY

D = dt.date
# Invented rows: an early flight, a fractional delay, an exact repeat, a rank
# tie, cancellations, a missing arrival, a two-leg flight, an all-cancelled
# group, a missing origin, a two-digit month and city names with commas.
ROWS = [
    (D(2024, 1, 5), 1, 5, "XA", "10.0", "AAA", "Alpha, AL", "BBB", "Beta, BE", 20.0, 30.0, 0, None, 500.0),
    (D(2024, 2, 5), 2, 5, "XA", "10.0", "AAA", "Alpha, AL", "BBB", "Beta, BE", -5.0, -10.0, 0, None, 500.0),
    (D(2024, 1, 6), 1, 6, "XB", "20.0", "AAA", "Alpha, AL", "BBB", "Beta, BE", 10.9, 5.0, 0, None, 500.0),
    (D(2024, 1, 6), 1, 6, "XB", "20.0", "AAA", "Alpha, AL", "BBB", "Beta, BE", 10.9, 5.0, 0, None, 500.0),
    (D(2024, 3, 7), 3, 7, "XC", "30.0", "AAA", "Alpha, AL", "CCC", "Gamma, GA", 60.0, 40.0, 0, None, 800.0),
    (D(2024, 10, 7), 10, 7, "XC", "30.0", "AAA", "Alpha, AL", "CCC", "Gamma, GA", None, None, 1, "B", 800.0),
    (D(2024, 3, 8), 3, 8, "XC", "30.0", "AAA", "Alpha, AL", "CCC", "Gamma, GA", 30.0, None, 0, None, 800.0),
    (D(2024, 1, 5), 1, 5, "XA", "10.0", "BBB", "Beta, BE", "CCC", "Gamma, GA", 8.0, 12.0, 0, None, 300.0),
    (D(2024, 4, 9), 4, 9, "XB", "21.0", "BBB", "Beta, BE", "AAA", "Alpha, AL", None, None, 1, "A", 500.0),
    (D(2024, 5, 10), 5, 10, "XA", "11.0", None, None, "CCC", "Gamma, GA", 4.0, -0.5, 0, None, 300.0),
]
SCHEMA = ("fl_date date, month int, day_of_month int, op_unique_carrier string, "
          "op_carrier_fl_num string, origin string, origin_city_name string, dest string, "
          "dest_city_name string, dep_delay double, arr_delay double, cancelled int, "
          "cancellation_code string, distance double")


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_profile_first_rows(edge):
    rows = [tuple(r) for r in column_profile(edge).collect()]
    assert len(rows) == len(RAW_COLUMNS)
    assert rows[:5] == [("cancellation_code", 8, 80.0, 2, 20.0), ("arr_delay", 3, 30.0, 6, 60.0),
                        ("dep_delay", 2, 20.0, 7, 70.0), ("origin", 1, 10.0, 2, 20.0),
                        ("origin_city_name", 1, 10.0, 2, 20.0)]


def test_duplicate_keys(edge):
    assert duplicate_row_count(edge, FLIGHT_KEY).collect()[0][0] == 4
    assert duplicate_row_count(edge, SEGMENT_KEY).collect()[0][0] == 2


def test_resized_sizes(spark, edge):
    ids = spark.createDataFrame([(i, *r) for i, r in enumerate(ROWS)], "row_id int, " + SCHEMA)
    sizes = [sample_exact(ids, f, 42, ["row_id"])[1] for f in (0.25, 0.5)]
    assert sizes == [2, 5]
    assert [replicate_rows(edge, k).count() for k in (2, 4)] == [20, 40]


def test_late_rows_per_file(spark):
    # Invented landed rows: on time, one and three months late, undated.
    rows = [(D(2024, 3, 2), "ontime_2024_03.csv"), (D(2024, 2, 28), "ontime_2024_03.csv"),
            (D(2023, 12, 31), "ontime_2024_03.csv"), (None, "ontime_2024_03.csv"),
            (D(2024, 4, 1), "ontime_2024_04.csv")]
    got = {r.source_file: tuple(r)[1:] for r in
           late_rows_per_file(spark.createDataFrame(rows, "fl_date date, source_file string")).collect()}
    assert got["ontime_2024_03.csv"] == (D(2024, 3, 1), 4, 2, 3, 1)
    assert got["ontime_2024_04.csv"] == (D(2024, 4, 1), 1, 0, 0, 0)


def test_rates_keep_four_places_and_halves_go_to_even(spark):
    # Invented flights: one of three cancelled, one of seven, and means of 0.125 and 0.375 minutes.
    rows = [("XA", "AAA", float(i == 0), 0.0, int(i == 0)) for i in range(3)]
    rows += [("XB", "BBB", 0.0, 0.0, int(i == 0)) for i in range(7)]
    rows += [("XC", "CCC", float(i == 0), 3.0 * (i == 0), 0) for i in range(8)]
    table = spark.createDataFrame(rows, "op_unique_carrier string, origin string, dep_delay double, "
                                        "arr_delay double, cancelled int")
    got = {r.origin: (r.avg_dep_delay, r.avg_arr_delay, r.cancellation_rate)
           for r in airport_ranking_positions(table).collect()}
    assert got == {"AAA": (0.33, 0.0, 0.3333), "BBB": (0.0, 0.0, 0.1429), "CCC": (0.12, 0.38, 0.0)}
