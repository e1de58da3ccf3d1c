"""Committed outputs: replayed batches count once, partial attempts never."""

from __future__ import annotations

import os
import time

from tarmac.sources.committed import find_committed, latest_per_output, write_committed


def test_replayed_batch_resolves_to_its_newest_attempt(spark, scratch):
    write_committed(spark.range(3), os.path.join(scratch, "batch=0000000000"))
    write_committed(spark.range(5), os.path.join(scratch, "batch=0000000001"))
    time.sleep(0.01)
    # The same batch written again, as after a failure before its checkpoint.
    replay = write_committed(spark.range(5), os.path.join(scratch, "batch=0000000001"))
    # A partial attempt: data without a commit record.
    spark.range(100).write.parquet(os.path.join(scratch, "batch=0000000002", "data-partial"))
    rows = sorted((r.output.rsplit("/", 1)[-1], r.num_rows)
                  for r in latest_per_output(spark, scratch).collect())
    assert rows == [("batch=0000000000", 3), ("batch=0000000001", 5)]
    newest = {r.output.rsplit("/", 1)[-1]: r.data for r in latest_per_output(spark, scratch).collect()}
    assert newest["batch=0000000001"] == replay.data
    assert find_committed(spark, os.path.join(scratch, "batch=0000000002")) is None


def test_no_commits_yet(spark, scratch):
    assert latest_per_output(spark, os.path.join(scratch, "nothing")).count() == 0


def test_empty_output_commits_zero_rows(spark, scratch):
    done = write_committed(spark.range(0), os.path.join(scratch, "empty"))
    assert done.num_rows == 0 and done.read(spark).count() == 0
