"""Delimited readers and the declared flights table over files the test writes.

All rows are made up for the test.  They cover quoted commas, doubled
quotes, non-ASCII text, spaces that must be kept, missing-value tokens, a
header repeated inside a file and a row that does not fit the layout.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tarmac.schema import RAW_COLUMNS
from tarmac.sources import tables
from tarmac.sources.files import read_csv_inferred, read_csv_strings, write_csv
from tarmac.sources.tables import list_landed_files, load_flights_table

HEADER = ",".join(RAW_COLUMNS)


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")


def test_strings_reader_keeps_text_and_nulls_tokens(spark, scratch):
    path = os.path.join(scratch, "raw", "part.csv")
    _write(path, [
        HEADER,
        '2024-01-05,1,5,Q7 ,4744.0,AAA,"Vèxsül, PZ",BBB,"Say ""hi"", QA", 12.0,NA,0,,1229.0',
        "2024-01-06,N/A,6,q7,4744,AAA,x,BBB,y,null,-3.7,1.0,B,",
    ])
    rows = read_csv_strings(spark, os.path.dirname(path)).collect()
    assert rows[0].op_unique_carrier == "Q7 " and rows[0].origin_city_name == "Vèxsül, PZ"
    assert rows[0].dest_city_name == 'Say "hi", QA' and rows[0].dep_delay == " 12.0"
    assert rows[0].arr_delay is None and rows[0].cancellation_code is None
    assert rows[1].month is None and rows[1].dep_delay is None and rows[1].cancelled == "1.0"
    assert rows[1].distance is None


def test_inferred_reader_round_trips_written_rows(spark, scratch):
    rows = [(dt.date(2024, 1, 5), 1, 5, "Q7 ", "4744.0", "AAA", "Vèxsül, PZ", "BBB", 'a "b", c',
             12.0, -3.5, 0, None, 1229.0),
            (dt.date(2024, 2, 6), None, 6, "q7", "4744", None, "x", "BBB", None,
             None, 4.0, 1, "B", 300.0)]
    schema = ("fl_date date, month int, day_of_month int, op_unique_carrier string, "
              "op_carrier_fl_num string, origin string, origin_city_name string, dest string, "
              "dest_city_name string, dep_delay double, arr_delay double, cancelled int, "
              "cancellation_code string, distance double")
    path = os.path.join(scratch, "inferred")
    write_csv(spark.createDataFrame(rows, schema), path)
    back = read_csv_inferred(spark, path)
    types = dict(back.dtypes)
    assert types["fl_date"] == "date" and types["op_carrier_fl_num"] == "double"
    assert types["month"] == "int" and types["cancelled"] == "int"
    got = sorted(tuple(r) for r in back.select(*RAW_COLUMNS).collect())
    assert got[0][3] == "Q7 " and got[0][6] == "Vèxsül, PZ" and got[0][8] == 'a "b", c'
    assert got[1][4] == 4744.0 and got[1][1] is None and got[1][5] is None


def test_declared_table_loads_each_file_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _write(os.path.join(landing, "ontime_2024_01.csv"), [
        HEADER,
        "2024-01-05,1,5,Q7,4744.0,AAA,a,BBB,b,12.0,-3.5,0,,1229.0",
        HEADER,
        "2024-01-06,oops,6,Q7,4744.0,AAA,a,BBB,b,1,2,0,,3",
    ])
    _write(os.path.join(landing, "ontime_2024_02.csv"), [
        HEADER,
        "2024-02-05,2,5,X4,10,CCC,c,DDD,d,,,1,B,500.0",
    ])
    location = os.path.join(scratch, "table")
    table = load_flights_table(spark, "flights_sources_test", location, landing)
    rows = sorted(tuple(r) for r in table.collect())
    assert rows == [("2024-01-05", 1, "Q7", "4744.0", "AAA", "BBB", 12.0, -3.5, 0, None, 1229.0),
                    ("2024-02-05", 2, "X4", "10", "CCC", "DDD", None, None, 1, "B", 500.0)]
    quarantined = spark.read.parquet(os.path.join(scratch, "table_quarantine", "*", "*"))
    assert quarantined.count() == 1
    again = load_flights_table(spark, "flights_sources_test", location, landing)
    assert again.count() == 2
    spark.sql("DROP TABLE flights_sources_test")
    fresh = load_flights_table(spark, "flights_sources_test", location, landing)
    assert fresh.count() == 2
    spark.sql("DROP TABLE flights_sources_test")


def test_table_load_keeps_no_rows_between_its_outputs(spark, scratch, monkeypatch):
    landing = os.path.join(scratch, "landing")
    _write(os.path.join(landing, "a.csv"), [HEADER, "2024-01-05,1,5,Q7,4744.0,AAA,a,BBB,b,12.0,-3.5,0,,1229.0"])
    kept = []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda rows, *_: kept.append(rows) or rows)
    assert load_flights_table(spark, "flights_unkept_test", os.path.join(scratch, "table"), landing).count() == 1
    assert not kept
    spark.sql("DROP TABLE flights_unkept_test")


def test_only_files_with_rejected_rows_are_parsed_for_the_quarantine(spark, scratch, monkeypatch):
    """Made-up files: one that fits, one with only a header, one with a row that does not fit."""
    landing, location, split = os.path.join(scratch, "landing"), os.path.join(scratch, "table"), tables.declared_rows
    fits = "2024-01-05,1,5,Q7,4744.0,AAA,a,BBB,b,12.0,-3.5,0,,1229.0"
    _write(os.path.join(landing, "a.csv"), [HEADER, fits, HEADER, fits])
    _write(os.path.join(landing, "b.csv"), [HEADER])
    unread = spark.range(1).select(F.raise_error(F.lit("parsed again")).cast("string").alias("fl_date"))
    monkeypatch.setattr(tables, "declared_rows", lambda *given: (split(*given)[0], unread))
    assert load_flights_table(spark, "flights_parsed_test", location, landing).count() == 2
    monkeypatch.undo()
    _write(os.path.join(landing, "c.csv"), [HEADER, fits, "2024-01-06,oops,6,Q7,4744.0,AAA,a,BBB,b,1,2,0,,3"])
    assert load_flights_table(spark, "flights_parsed_test", location, landing).count() == 3
    log = {row["file_name"]: row for row in spark.read.json(f"{location}_loads").collect()}
    assert {name: (row["num_rows"], spark.read.parquet(row["quarantine"]).count()) for name, row in log.items()} == {
        "a.csv": (2, 0), "b.csv": (0, 0), "c.csv": (1, 1)}
    spark.sql("DROP TABLE flights_parsed_test")


def test_landed_files_come_in_landing_order(spark, scratch):
    landing = os.path.join(scratch, "landing")
    for age, name in enumerate(["a.csv", "c.csv/part-1.csv", "c.csv/part-0.csv", "b.csv"]):
        path = os.path.join(landing, name)
        _write(path, [HEADER])
        os.utime(path, (1_700_000_000 - 60 * age,) * 2)
    assert list_landed_files(spark, landing) == [(name, f"{landing}/{name}") for name in ("b.csv", "c.csv", "a.csv")]
