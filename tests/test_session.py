"""The shared work folder and input fingerprints."""

from __future__ import annotations

import os

from tarmac.session import input_fingerprint, job_dir, shared_dir


def test_shared_dir_follows_the_setting(spark):
    configured = (spark.conf.get("spark.checkpoint.dir", None)
                  or spark.sparkContext.getCheckpointDir()).rstrip("/")
    assert shared_dir(spark) == configured
    assert job_dir(spark, "a", "/b/") == f"{configured}/a/b"


def test_fingerprint_changes_with_the_input(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.range(5).write.parquet(path)
    first = input_fingerprint(spark, path)
    assert first == input_fingerprint(spark, path)
    spark.range(7).write.mode("append").parquet(path)
    assert input_fingerprint(spark, path) != first
