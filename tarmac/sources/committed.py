"""Outputs that are either complete or absent.

A job that may be stopped and restarted writes each output as a new data
folder and, only after the write succeeded, a small commit record naming
that folder and its row count.  Readers follow the newest commit record and
ignore data folders without one, so a partial write left by a stop is never
read, and a rerun rebuilds only the outputs that have no commit record.
Nothing is deleted: an abandoned partial folder stays for inspection.

Layout below an output folder ``root``::

    root/data-<run>/      Parquet part files of one attempt
    root/commit-<run>/    one JSON record: data folder, row count, time
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

_COMMIT_SCHEMA = "data string, num_rows bigint, committed_at timestamp"


@dataclass(frozen=True)
class Committed:
    """A complete output: its data folder and row count."""

    data: str
    num_rows: int

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.data)


def find_committed(spark: SparkSession, root: str) -> Committed | None:
    """The newest committed output below ``root``, or None when there is none."""
    try:
        records = (spark.read.schema(_COMMIT_SCHEMA).json(f"{root.rstrip('/')}/commit-*")
                   .orderBy("committed_at", ascending=False).limit(1).collect())
    except AnalysisException:
        return None
    if not records:
        return None
    return Committed(records[0]["data"], int(records[0]["num_rows"]))


def write_committed(df: DataFrame, root: str, partition_by: list[str] | None = None) -> Committed:
    """Write ``df`` as a new attempt below ``root`` and commit it.

    ``partition_by`` writes the attempt as a partitioned folder.
    """
    spark = df.sparkSession
    run = uuid.uuid4().hex[:12]
    data = f"{root.rstrip('/')}/data-{run}"
    # The row count is observed while writing, so no second job reads it back.
    written = Observation(f"written_{run}")
    writer = df.observe(written, F.count(F.lit(1)).alias("rows")).write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(data)
    num_rows = int(written.get["rows"])
    record = spark.createDataFrame(
        [(data, num_rows, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], _COMMIT_SCHEMA)
    record.coalesce(1).write.json(f"{root.rstrip('/')}/commit-{run}")
    return Committed(data, num_rows)


def ensure_committed(spark: SparkSession, root: str,
                     build: Callable[[], DataFrame]) -> tuple[Committed, bool]:
    """Return the committed output below ``root``, building it if absent.

    The second value tells whether this call built it.  Errors from
    ``build`` or the write propagate: no partial result is ever committed.
    """
    found = find_committed(spark, root)
    if found is not None:
        return found, False
    return write_committed(build(), root), True


def latest_per_output(spark: SparkSession, parent: str) -> DataFrame:
    """The newest commit record of every output folder directly below ``parent``.

    Returns one row per committed output: ``output`` (its folder), ``data``
    and ``num_rows``.  Outputs without a commit record are absent.  The
    records are small (one per output), so this reads no data files.
    """
    try:
        records = spark.read.schema(_COMMIT_SCHEMA).json(f"{parent.rstrip('/')}/*/commit-*")
    except AnalysisException:
        return spark.createDataFrame([], "output string, data string, num_rows bigint")
    newest = Window.partitionBy("output").orderBy(F.col("committed_at").desc(), F.col("data").desc())
    return (records.withColumn("output", F.regexp_extract("data", r"^(.*)/data-[^/]+$", 1))
            .withColumn("_n", F.row_number().over(newest)).where("_n = 1")
            .select("output", "data", "num_rows"))
