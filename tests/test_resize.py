"""Replication and seeded sampling: sizes, sub-bags and repeatability."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tarmac.operators.resize import exact_sample_size, replicate_rows, sample_exact
from tarmac.plans import carrier, ranking, study
from tarmac.sources.files import read_with_row_identity
from tests.compare import duck_tables, rows_of_duck, rows_of_spark


def _seg_path(data_root, folder="sf0.01"):
    return os.path.join(data_root, folder, "flight_segments.parquet")


def _is_sub_bag(sample, full) -> bool:
    return sample.exceptAll(full).count() == 0


def test_replicate_multiplies_every_row(spark, data_root):
    seg = spark.read.parquet(_seg_path(data_root, "odd"))
    out = replicate_rows(seg, 4)
    assert out.count() == 4 * seg.count()
    assert out.exceptAll(seg.unionAll(seg).unionAll(seg).unionAll(seg)).count() == 0
    assert seg.unionAll(seg).unionAll(seg).unionAll(seg).exceptAll(out).count() == 0
    assert out.schema == seg.schema


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_exact_size_and_sub_bag(spark, data_root, folder):
    seg = spark.read.parquet(_seg_path(data_root, folder))
    n = seg.count()
    sample = study.run_sample_exact(spark, os.path.join(data_root, folder))
    assert sample.count() == exact_sample_size(n, 0.25)
    assert _is_sub_bag(sample, seg)
    assert sample.columns == seg.columns


def test_sample_exact_repeatable_across_partitionings(spark, data_root, monkeypatch):
    path = _seg_path(data_root)
    first = study.resized_copy(spark, path, 0.25)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        second = study.resized_copy(spark, path, 0.25)
        assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_sample_exact_boundary_refinement(spark, data_root):
    path = _seg_path(data_root, "odd")
    rows = spark.read.parquet(path)
    sample, size = sample_exact(read_with_row_identity(spark, path), 0.5, 7, study.ROW_ID)
    assert size == exact_sample_size(rows.count(), 0.5) == sample.count()
    assert _is_sub_bag(sample, rows)


def test_sample_exact_edges(spark):
    df = spark.range(10).select(F.lit("f").alias("file"), F.col("id"))
    for fraction, expected in [(0.0, 0), (1.0, 10), (0.25, 2), (0.35, 4)]:
        sample, size = sample_exact(df, fraction, 42, ["file", "id"])
        assert size == expected == sample.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_fraction_bounds(spark, data_root, folder):
    seg = spark.read.parquet(_seg_path(data_root, folder))
    sample = study.run_sample_fraction(spark, os.path.join(data_root, folder))
    n, r = seg.count(), sample.count()
    assert abs(r - 0.25 * n) <= 5 * math.sqrt(0.1875 * n)
    assert _is_sub_bag(sample, seg)
    per_carrier_n = {row[0]: row[1] for row in seg.groupBy("op_unique_carrier").count().collect()}
    per_carrier_r = {row[0]: row[1] for row in sample.groupBy("op_unique_carrier").count().collect()}
    for carrier, cn in per_carrier_n.items():
        assert abs(per_carrier_r.get(carrier, 0) - 0.25 * cn) <= 5 * math.sqrt(0.1875 * cn)
    again = study.run_sample_fraction(spark, os.path.join(data_root, folder))
    assert again.exceptAll(sample).count() == 0 and sample.exceptAll(again).count() == 0


@pytest.mark.parametrize("job,oracle,tables", [
    (study.run_resize_dataset, study.RESIZE_DATASET_DUCKDB, ["flight_segments"]),
    (study.run_prepare_study_inputs, study.PREPARE_STUDY_INPUTS_DUCKDB, ["segment_text"]),
    (study.run_replicate_rows, study.REPLICATE_ROWS_DUCKDB, ["flight_segments"]),
], ids=["resize_dataset", "prepare_study_inputs", "replicate_rows"])
def test_counts_match_duckdb(spark, data_root, job, oracle, tables):
    data_dir = os.path.join(data_root, "sf0.01")
    con = duck_tables(data_dir, tables)
    got = sorted(rows_of_spark(job(spark, data_dir)), key=repr)
    expected = sorted(rows_of_duck(con, oracle), key=repr)
    assert got == expected


def test_resize_restart_reuses_complete_copies(spark, data_root, scratch):
    path = _seg_path(data_root, "odd")
    first = study.write_resized_copies(spark, path, scratch)
    again = study.write_resized_copies(spark, path, scratch)
    assert first == again
    quarter = first["quarter"].read(spark)
    assert quarter.schema == spark.read.parquet(path).schema


def test_report_laws_under_replication_and_repartitioning(spark, data_root):
    seg = spark.read.parquet(_seg_path(data_root, "odd"))
    base = carrier.carrier_report(seg)
    tripled = carrier.carrier_report(replicate_rows(seg, 3))
    scaled = base.withColumn("num_flights", F.col("num_flights") * 3)
    assert tripled.exceptAll(scaled).count() == 0 and scaled.exceptAll(tripled).count() == 0
    shuffled = carrier.carrier_report(seg.repartition(7))
    assert shuffled.exceptAll(base).count() == 0 and base.exceptAll(shuffled).count() == 0
    rank = ranking.airport_ranking(seg).drop("num_flights")
    rank3 = ranking.airport_ranking(replicate_rows(seg, 3)).drop("num_flights")
    assert rank.exceptAll(rank3).count() == 0 and rank3.exceptAll(rank).count() == 0


def test_row_identity_is_unique_across_partition_folders(spark, scratch):
    path = os.path.join(scratch, "parted")
    # Two partition folders whose part files share a name.
    spark.range(40).select((F.col("id") % 2).alias("p"), "id").write.partitionBy("p").parquet(path)
    rows = read_with_row_identity(spark, path)
    assert rows.select("_row_file", "_row_index").distinct().count() == 40
    sample, size = sample_exact(rows, 0.5, 42, study.ROW_ID)
    assert size == 20 == sample.count()
