"""Differential tests on random landed tables with tiny value domains.

The rows are made up for the test.  Small domains make ties between carrier
means, NULL keys, repeated rows and hot keys common, so shared ranks, gapless
positions and NULL handling are exercised far more than in the fixed tables.
Every job is compared with its DuckDB reference query over the same file.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from tarmac.plans import carrier, quality, ranking, steps
from tarmac.schema import LANDED_SCHEMA
from tests.compare import assert_same_bag, duck_tables, rows_of_duck, rows_of_spark

JOBS = [
    (carrier.run_carrier_report, carrier.CARRIER_REPORT_DUCKDB),
    (carrier.run_carrier_report_sql, carrier.CARRIER_REPORT_DUCKDB),
    (carrier.run_carrier_report_observed, carrier.CARRIER_REPORT_OBSERVED_DUCKDB),
    (carrier.run_carrier_totals, carrier.CARRIER_TOTALS_DUCKDB),
    (carrier.run_carrier_route_report, carrier.CARRIER_ROUTE_REPORT_DUCKDB),
    (ranking.run_airport_ranking, ranking.AIRPORT_RANKING_DUCKDB),
    (ranking.run_airport_ranking_sql, ranking.AIRPORT_RANKING_SQL_DUCKDB),
    (ranking.run_airport_ranking_skip_missing, ranking.AIRPORT_RANKING_SKIP_MISSING_DUCKDB),
    (ranking.run_airport_ranking_positions, ranking.AIRPORT_RANKING_POSITIONS_DUCKDB),
    (quality.run_column_profile, quality.COLUMN_PROFILE_DUCKDB),
    (quality.run_duplicate_segment_rows, quality.DUPLICATE_SEGMENT_ROWS_DUCKDB),
    (quality.run_multi_segment_flights, quality.MULTI_SEGMENT_FLIGHTS_DUCKDB),
    (steps.run_position_in_group, steps.POSITION_IN_GROUP_DUCKDB),
    (ranking.run_airport_delay_means, ranking.AIRPORT_DELAY_MEANS_DUCKDB),
    (carrier.run_carrier_report_preview, carrier.CARRIER_REPORT_PREVIEW_DUCKDB),
    (quality.run_late_rows_per_file, quality.LATE_ROWS_PER_FILE_DUCKDB),
]


def _rows(seed: int, n: int = 400):
    rng = random.Random(seed)

    def maybe(value, p=0.1):
        return None if rng.random() < p else value

    rows = []
    for _ in range(n):
        month = rng.choice([1, 2, 3])
        delay = rng.choice([-5.0, 0.0, 0.5, 3.0, 6.0, 12.9, 30.0])
        rows.append((
            maybe(dt.date(2024, month, rng.choice([1, 2]))), maybe(month, 0.05), 1,
            maybe(rng.choice(["Q7", "K3", "Q7 ", "q7"])), maybe(rng.choice(["1.0", "1", "2.0"])),
            maybe(rng.choice(["HUB", "HUB", "HUB", "AAA", "aaa"])), maybe(rng.choice(["A, AA", "B, BB"])),
            rng.choice(["BBB", "CCC"]), maybe(rng.choice(["C, CC", "D, DD"])),
            maybe(delay), maybe(rng.choice([-3.0, 0.0, 6.0, 12.0])), maybe(rng.choice([0, 0, 1])),
            None, 100.0, f"ontime_2024_0{month}.csv", dt.datetime(2024, month + 1, 2)))
    rows += rows[: n // 10]
    return rows


@pytest.fixture(scope="module", params=[3, 11, 29])
def random_dir(request, spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp(f"random-{request.param}"))
    df = spark.createDataFrame(_rows(request.param), LANDED_SCHEMA)
    df.coalesce(2).write.parquet(os.path.join(folder, "flight_segments.parquet"))
    return folder


@pytest.mark.parametrize("job,oracle", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_random_tables_match_duckdb(spark, random_dir, job, oracle):
    con = duck_tables(random_dir, ["flight_segments"])
    assert_same_bag(rows_of_spark(job(spark, random_dir)), rows_of_duck(con, oracle))
