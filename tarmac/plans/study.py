"""Scaling-study datasets: samples and replicated copies of the inputs.

The study runs each report on five sizes of the same data: a quarter and a
half (exact-size random sub-bags, seed 42), the data itself, and a double
and quadruple (every row repeated).  Copies keep the input schema.  Each
copy is a committed output (:mod:`tarmac.sources.committed`), checked
separately, so a stopped run rebuilds only the copies that are missing or
were left partial.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.resize import replicate_rows, sample_exact, sample_fraction
from tarmac.plans.carrier import carrier_report, carrier_report_sql
from tarmac.plans.extracts import materialize_extract
from tarmac.plans.ranking import airport_ranking, airport_ranking_sql
from tarmac.schema import table_path
from tarmac.session import input_fingerprint, job_dir
from tarmac.sources.committed import Committed, ensure_committed
from tarmac.sources.files import read_with_row_identity

SEED = 42
ROW_ID = ["_row_file", "_row_index"]
# Resized copies: name and size factor; factors below 1 are exact samples.
COPIES = [("quarter", 0.25), ("half", 0.5), ("double", 2), ("quadruple", 4)]


def resized_copy(spark: SparkSession, path: str, factor: float, seed: int = SEED) -> DataFrame:
    """A copy of the Parquet table at ``path`` resized by ``factor``."""
    if factor < 1:
        sample, _ = sample_exact(read_with_row_identity(spark, path), factor, seed, ROW_ID)
        return sample
    return replicate_rows(spark.read.parquet(path), int(factor))


def write_resized_copies(spark: SparkSession, path: str, out_root: str,
                         copies=COPIES, seed: int = SEED) -> dict[str, Committed]:
    """Write every resized copy of ``path`` below ``out_root`` unless already complete."""
    done = {}
    for name, factor in copies:
        done[name], _ = ensure_committed(spark, f"{out_root.rstrip('/')}/{name}",
                                         lambda f=factor: resized_copy(spark, path, f, seed))
    return done


def resize_dataset(spark: SparkSession, path: str, out_root: str) -> DataFrame:
    """Write the four copies of a table and report ``(copy, num_rows)``."""
    done = write_resized_copies(spark, path, out_root)
    return spark.createDataFrame([(name, c.num_rows) for name, c in done.items()],
                                 "copy string, num_rows bigint")


def prepare_study_inputs(spark: SparkSession, raw_path: str, out_root: str) -> DataFrame:
    """Both extracts of the raw rows and their four copies each, with row counts."""
    counts = []
    for kind in ("route", "delay"):
        extract = materialize_extract(spark, raw_path, kind)
        counts.append((kind, extract.num_rows))
        done = write_resized_copies(spark, extract.data, f"{out_root.rstrip('/')}/{kind}")
        counts += [(f"{kind}_{name}", c.num_rows) for name, c in done.items()]
    return spark.createDataFrame(counts, "dataset string, num_rows bigint")


# ---------------------------------------------------------------- jobs

def run_replicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed segments with every row repeated four times, from one scan."""
    return replicate_rows(spark.read.parquet(table_path(data_dir, "flight_segments")), 4)


def run_sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed row kept with probability one quarter, seed 42."""
    rows = read_with_row_identity(spark, table_path(data_dir, "flight_segments"))
    return sample_fraction(rows, 0.25, SEED, ROW_ID)


def run_sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly a quarter of the landed rows (halves to even), chosen with seed 42."""
    rows = read_with_row_identity(spark, table_path(data_dir, "flight_segments"))
    sample, _ = sample_exact(rows, 0.25, SEED, ROW_ID)
    return sample


def run_resize_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write quarter, half, double and quadruple copies of the landed segments; report row counts."""
    path = table_path(data_dir, "flight_segments")
    out_root = job_dir(spark, "resized", input_fingerprint(spark, path))
    return resize_dataset(spark, path, out_root)


def run_prepare_study_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both extracts of the raw rows and four resized copies of each; report row counts."""
    path = table_path(data_dir, "segment_text")
    out_root = job_dir(spark, "study", input_fingerprint(spark, path))
    return prepare_study_inputs(spark, path, out_root)


# ------------------------------------------------------- DuckDB oracles

REPLICATE_ROWS_DUCKDB = "SELECT f.* FROM flight_segments f, range(4)"
RESIZE_DATASET_DUCKDB = (
    "SELECT * FROM (VALUES ('quarter', (SELECT CAST(round_even(0.25 * COUNT(*), 0) AS BIGINT) "
    "FROM flight_segments)), ('half', (SELECT CAST(round_even(0.5 * COUNT(*), 0) AS BIGINT) "
    "FROM flight_segments)), ('double', (SELECT 2 * COUNT(*) FROM flight_segments)), "
    "('quadruple', (SELECT 4 * COUNT(*) FROM flight_segments))) AS t(copy, num_rows)"
)


def _study_rows(kind: str) -> str:
    n = "(SELECT COUNT(*) FROM segment_text)"
    return (f"('{kind}', {n}), ('{kind}_quarter', CAST(round_even(0.25 * {n}, 0) AS BIGINT)), "
            f"('{kind}_half', CAST(round_even(0.5 * {n}, 0) AS BIGINT)), "
            f"('{kind}_double', 2 * {n}), ('{kind}_quadruple', 4 * {n})")


PREPARE_STUDY_INPUTS_DUCKDB = (
    f"SELECT dataset, CAST(num_rows AS BIGINT) AS num_rows FROM (VALUES {_study_rows('route')}, "
    f"{_study_rows('delay')}) AS t(dataset, num_rows)"
)


def scaling_study(spark: SparkSession, raw_path: str, out_root: str) -> DataFrame:
    """Run both reports on the five sizes through the DataFrame and SQL forms.

    The study inputs are prepared first (restartable).  Each run executes the
    report to Spark's ``noop`` sink, so the whole plan runs but nothing is
    written, after one warm-up run per size.  Returns one row per run:
    report, form, dataset, input rows and elapsed seconds.  Times depend on
    the cluster and are not repeatable results.
    """
    prepare_study_inputs(spark, raw_path, out_root)
    forms = {
        ("carrier_report", "route"): {"dataframe": carrier_report,
                                      "sql": lambda df: carrier_report_sql(spark, df)},
        ("airport_ranking", "delay"): {"dataframe": airport_ranking,
                                       "sql": lambda df: airport_ranking_sql(spark, df)},
    }
    results = []
    for (report, kind), by_form in forms.items():
        extract = materialize_extract(spark, raw_path, kind)
        sizes = [(kind, extract)]
        copies = write_resized_copies(spark, extract.data, f"{out_root.rstrip('/')}/{kind}")
        sizes += [(f"{kind}_{name}", c) for name, c in copies.items()]
        for dataset, committed in sizes:
            rows = committed.read(spark)
            by_form["dataframe"](rows).write.format("noop").mode("overwrite").save()
            for form, build in by_form.items():
                start = time.perf_counter()
                build(rows).write.format("noop").mode("overwrite").save()
                results.append((report, form, dataset, committed.num_rows,
                                time.perf_counter() - start))
    return spark.createDataFrame(
        results, "report string, form string, dataset string, num_rows bigint, seconds double")


def run_scaling_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time both reports on five sizes of the extracts through the DataFrame and SQL forms."""
    path = table_path(data_dir, "segment_text")
    out_root = job_dir(spark, "study", input_fingerprint(spark, path))
    return scaling_study(spark, path, out_root)
