"""Run one job by name and write its result.

    spark-submit --py-files tarmac.zip -m tarmac JOB DATA_DIR OUTPUT [--format parquet]

``DATA_DIR`` is the folder of Parquet tables the job reads; ``OUTPUT`` is
where its result is written (overwritten as a whole).  Jobs that keep
restartable state (extracts, resized copies) keep it below
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans import carrier, extracts, lines, quality, ranking, steps, study


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job that reads a folder of tables, by name."""
    found = {}
    for module in (carrier, ranking, lines, quality, extracts, study, steps):
        for name in dir(module):
            if name.startswith("run_"):
                found[name[len("run_"):]] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="tarmac", description="Run one tarmac job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder holding the Parquet tables")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tarmac-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    writer = result.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.output)
