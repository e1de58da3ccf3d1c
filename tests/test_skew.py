"""Results stay whole and exact when one key holds a third of all rows.

The rows are made up for the test: a hot airport, carrier and segment key
carry a third of the table, with NULL keys, repeats and missing delays mixed
in.  Results are compared with a brute-force pandas computation, with the
adaptive skew-join split forced on.
"""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest

from tarmac.operators.quality import duplicate_key_rows, duplicate_row_count, multi_row_keys
from tarmac.plans import carrier, ranking
from tarmac.schema import FLIGHT_KEY, LANDED_SCHEMA, SEGMENT_KEY

ROWS = 3000


def _rows():
    rng = random.Random(7)
    out = []
    for i in range(ROWS):
        hot = i % 3 == 0
        out.append((
            dt.date(2024, 1, 1) if hot else dt.date(2024, 1 + i % 12, 1 + i % 28),
            None if i % 97 == 0 else 1 + i % 12,
            1 + i % 28,
            "Q7" if hot else rng.choice(["K3", "X4", None, "q7"]),
            "100.0" if hot else str(rng.randint(1, 40)),
            "HUB" if hot else rng.choice(["AAA", "BBB", None, "hub"]),
            "Hub City, HC" if hot else rng.choice(["A, AA", "B, BB", None]),
            rng.choice(["AAA", "BBB", "CCC"]),
            "Dest, DD" if hot else rng.choice(["C, CC", None]),
            None if i % 31 == 0 else float(rng.randint(-20, 120)) + rng.choice([0.0, 0.5]),
            None if i % 29 == 0 else float(rng.randint(-30, 150)),
            None if i % 53 == 0 else int(i % 17 == 0),
            None, 500.0,
            f"ontime_2024_{1 + i % 12:02d}.csv",
            dt.datetime(2024, 2, 1),
        ))
    return out


@pytest.fixture(scope="module")
def skewed(spark):
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = _rows()
    yield spark.createDataFrame(rows, LANDED_SCHEMA).repartition(6), pd.DataFrame(
        rows, columns=LANDED_SCHEMA.fieldNames())
    for key in ("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes",
                "spark.sql.autoBroadcastJoinThreshold"):
        spark.conf.unset(key)


def _clamp(series):
    return series.apply(lambda v: 0 if pd.isna(v) or v < 1 else int(v))


def _key_sizes(pdf, key):
    return pdf.fillna({c: "<null>" for c in key}).astype({c: str for c in key}).groupby(
        key, dropna=False)[key[0]].transform("size")


def test_duplicate_counts_under_skew(skewed):
    df, pdf = skewed
    for key in (SEGMENT_KEY, FLIGHT_KEY):
        sizes = _key_sizes(pdf, key)
        assert duplicate_row_count(df, key).collect()[0][0] == int((sizes > 1).sum())
    rows = duplicate_key_rows(df, SEGMENT_KEY)
    sizes = _key_sizes(pdf, SEGMENT_KEY)
    assert rows.count() == int((sizes > 1).sum())
    assert rows.agg({"key_rows": "max"}).collect()[0][0] == int(sizes.max()) >= ROWS // 3
    groups = multi_row_keys(df, FLIGHT_KEY, ["origin_city_name", "dest_city_name"])
    assert groups.agg({"num_rows": "sum"}).collect()[0][0] == int(
        (_key_sizes(pdf, FLIGHT_KEY) > 1).sum())


def test_reports_under_skew(skewed):
    df, pdf = skewed
    pdf = pdf.assign(d=_clamp(pdf.arr_delay), dep=_clamp(pdf.dep_delay))
    report = {(r.op_unique_carrier, r.origin): r for r in carrier.carrier_report(df).collect()}
    hot = pdf[(pdf.op_unique_carrier == "Q7") & (pdf.origin == "HUB")]
    row = report[("Q7", "HUB")]
    assert row.num_flights == len(hot) == ROWS // 3
    assert row.avg_arr_delay == pytest.approx(hot.d.mean())
    assert row.max_arr_delay == hot.d.max()
    assert row.months_active == sorted(hot.month.dropna().astype(int).unique().tolist())
    assert sum(r.num_flights for r in report.values()) == ROWS
    ranks = {(r.origin, r.op_unique_carrier): r for r in ranking.airport_ranking(df).collect()}
    hub = pdf[pdf.origin == "HUB"]
    assert ranks[("HUB", "Q7")].airport_avg_dep_delay == pytest.approx(hub.dep.mean())
    assert ranks[("HUB", "Q7")]["rank"] == 1
