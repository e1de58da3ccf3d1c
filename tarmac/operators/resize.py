"""Resizing tables for scaling runs: replication and seeded sampling.

Replication repeats every row with a generator, so a fourfold copy costs
one scan instead of the four scans of a self-union.

Sampling decisions come from a seeded 64-bit hash of columns that identify
each row (see :func:`tarmac.sources.files.read_with_row_identity`).  The
hash does not depend on partitioning or row order, so the same input and
seed select the same rows on any cluster, and identical copies of a row are
sampled independently.  The exact sampler finds the n-th smallest hash with
count histograms over successive 16-bit digits of the hash: each pass
shuffles at most 65,536 small rows, and only rows with an equal hash are left
to order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DIGIT_BITS = 16


def replicate_rows(df: DataFrame, k: int) -> DataFrame:
    """Every row repeated exactly ``k`` times, in one scan of the input."""
    if k < 0:
        raise ValueError("k must be non-negative")
    copy = "_tarmac_copy"
    return (df.select("*", F.explode(F.array_repeat(F.lit(0), k)).alias(copy))
            .drop(copy))


def sample_hash(id_columns: Sequence[str], seed: int) -> Column:
    """Seeded signed 64-bit hash of the row-identity columns."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in id_columns])


def unit_interval(h: Column) -> Column:
    """Map a 64-bit hash to a uniform double in [0, 1) from its top 53 bits."""
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def sample_fraction(df: DataFrame, fraction: float, seed: int,
                    id_columns: Sequence[str] | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    With ``id_columns`` every stored row has its own draw; without them the
    draw is a hash of all columns, so exact copies are kept or dropped
    together.  The identity columns are not part of the output.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    ids = list(id_columns) if id_columns else list(df.columns)
    kept = df.where(unit_interval(sample_hash(ids, seed)) < F.lit(fraction))
    return kept.drop(*id_columns) if id_columns else kept


def exact_sample_size(n: int, fraction: float) -> int:
    """``round(fraction * n)`` with halves to even, as Python's ``round`` does."""
    return int(round(fraction * n))


def _lexicographic_le(columns: Sequence[Column], values: Sequence) -> Column:
    """``(c1, c2, ...) <= (v1, v2, ...)`` in lexicographic order (no NULLs)."""
    def build(i: int) -> Column:
        c, v = columns[i], F.lit(values[i])
        if i == len(columns) - 1:
            return c <= v
        return (c < v) | ((c == v) & build(i + 1))
    return build(0)


def sample_exact(df: DataFrame, fraction: float, seed: int,
                 id_columns: Sequence[str]) -> tuple[DataFrame, int]:
    """Exactly ``round(fraction * N)`` rows chosen without replacement.

    ``id_columns`` must identify every row uniquely and hold no NULLs.  The
    chosen rows are those with the smallest (hash, identity) keys.  Returns
    the sample (identity columns dropped) and its size.  The search runs a
    few small aggregation jobs; their results (at most 65,536 rows each) are
    the only data brought to the Spark driver.
    """
    ids = list(id_columns)
    h = sample_hash(ids, seed)
    keyed = df.select(h.alias("_h"), *ids)
    total = None
    below = 0
    prefix_filter: Column | None = None
    shift = 64
    target = None
    while True:
        shift -= _DIGIT_BITS
        digit = F.shiftright(F.col("_h"), shift)
        scope = keyed if prefix_filter is None else keyed.where(prefix_filter)
        counts = sorted(scope.groupBy(digit.alias("d")).count().collect())
        if total is None:
            total = sum(r["count"] for r in counts)
            target = exact_sample_size(total, fraction)
            if target == 0:
                return df.where(F.lit(False)).drop(*ids), 0
            if target == total:
                return df.drop(*ids), total
        boundary = None
        for row in counts:
            if below + row["count"] >= target:
                boundary = row
                break
            below += row["count"]
        prefix_filter = digit == F.lit(boundary["d"])
        if shift == 0:
            break
    order = [F.col("_h")] + [F.col(c) for c in ids]
    cut = (keyed.where(prefix_filter).orderBy(*order)
           .offset(target - below - 1).limit(1).collect()[0])
    cut_values = [cut["_h"]] + [cut[c] for c in ids]
    chosen = df.where(_lexicographic_le([h] + [F.col(c) for c in ids], cut_values))
    return chosen.drop(*ids), target
