"""The command-line runner and empty inputs."""

from __future__ import annotations

import os

import pytest

from tarmac import cli
from tarmac.operators.quality import column_profile, duplicate_key_rows, table_shape
from tarmac.operators.resize import sample_exact
from tarmac.plans import carrier, ranking
from tarmac.schema import LANDED_SCHEMA, SEGMENT_KEY


def test_jobs_are_discovered():
    names = cli.jobs()
    assert {"carrier_report", "airport_ranking", "column_profile", "sample_exact"} <= set(names)


def test_runs_a_job_and_writes_its_result(spark, data_root, scratch):
    out = os.path.join(scratch, "out")
    cli.main(["airport_delay_means", os.path.join(data_root, "sf0.001"), out])
    assert spark.read.parquet(out).count() > 0


@pytest.mark.parametrize("build", [
    carrier.carrier_report, ranking.airport_ranking, ranking.airport_ranking_positions,
    lambda df: duplicate_key_rows(df, SEGMENT_KEY),
])
def test_empty_input_gives_empty_report(spark, build):
    empty = spark.createDataFrame([], LANDED_SCHEMA)
    assert build(empty).count() == 0


def test_empty_input_shapes(spark):
    empty = spark.createDataFrame([], LANDED_SCHEMA)
    assert table_shape(empty).collect()[0] == (0, 16)
    assert column_profile(empty).count() == 16
    ids = empty.select("*", empty.fl_date.cast("string").alias("_a"), empty.month.alias("_b"))
    sample, size = sample_exact(ids, 0.25, 42, ["_a", "_b"])
    assert size == 0 and sample.count() == 0


def test_writes_csv_with_header(spark, data_root, scratch):
    out = os.path.join(scratch, "csv")
    cli.main(["table_shape", os.path.join(data_root, "sf0.001"), out, "--format", "csv"])
    back = spark.read.option("header", True).csv(out).collect()
    assert len(back) == 1 and back[0].num_columns == "16"
