"""Choosing one version of rows that were sent more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Rows that one task sorts.  More rows make more tasks, not larger ones.
ROWS_PER_TASK = 250_000


def even_tasks(rows: DataFrame) -> int:
    """How many tasks share ``rows`` at ``ROWS_PER_TASK`` each; counting a Parquet table reads only its file footers."""
    return max(1, -(-rows.count() // ROWS_PER_TASK))


def latest_versions(rows: DataFrame, key: Sequence[str], newest: Sequence[str], count: str | None = None,
                    tasks: int | None = None, together: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``, whole and unchanged: the greatest by ``newest``, then by all columns in table order.

    NULL key values are equal to each other.  When comparing, NULL is the
    smallest value and text compares by code point.  Identical rows give one.
    ``count`` names an extra column with the number of rows per key.

    A maximum of rows with text is found by sorting, and a task that reads a
    well-compressed file would sort many millions of rows at once.  So the rows
    are dealt over small tasks by key, and sorted there.  Each row is sent once,
    unless its task would get far more rows than the others, as with a key that
    was sent very often.  The rows of such tasks are first dealt by the task that
    read them too, and reduced to one per key there, before a key's remaining rows
    meet.  One pass over the key counts the rows of each task beforehand.

    All steps share the rows over ``tasks``, by default as many as
    :func:`even_tasks` finds for them.  The result is dealt by ``together``,
    some of the key's columns, where rows equal in those are grouped next.
    """
    compared = [*newest, *(name for name in rows.columns if name not in {*newest, *key})]
    latest, number = F.max(F.struct(*compared)).alias("_latest"), F.count(F.lit(1)).alias("_n")
    tasks, dealt_by = tasks or even_tasks(rows), together or key
    task = F.pmod(F.hash(*dealt_by), F.lit(tasks))
    crowded = F.col("n") > ROWS_PER_TASK * 5 // 4
    shares = (rows.groupBy(task.alias("task")).agg(F.count(F.lit(1)).alias("n"))
              .agg(F.collect_list(F.when(crowded, F.col("task"))).alias("crowded"), F.count_if(~crowded).alias("others")).first())

    def even(part: DataFrame) -> DataFrame:
        return part.repartition(tasks, *dealt_by).groupBy(*key).agg(latest, number)

    def spread(part: DataFrame) -> DataFrame:
        first = part.withColumn("_read_by", F.spark_partition_id()).repartition(tasks, *key, "_read_by").groupBy(*key, "_read_by").agg(latest, number)
        return first.repartition(tasks, *dealt_by).groupBy(*key).agg(F.max("_latest").alias("_latest"), F.sum("_n").alias("_n"))

    if not shares["crowded"]:
        found = even(rows)
    elif not shares["others"]:
        found = spread(rows)
    else:
        found = even(rows.where(~task.isin(shares["crowded"]))).unionByName(spread(rows.where(task.isin(shares["crowded"]))))
    return found.select(*(F.col(name if name in key else f"_latest.{name}") for name in rows.columns), *([F.col("_n").alias(count)] if count else []))
