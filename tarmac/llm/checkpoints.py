"""Cutting lineage through the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tarmac.session import shared_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, written once to the shared checkpoint folder and read from there.

    Later stages and reruns of lost tasks read the files, so nothing before
    this point is computed twice and row order within partitions is frozen.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)
