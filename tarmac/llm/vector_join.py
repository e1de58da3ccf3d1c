"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a cosine of at least ``c`` are at most sqrt(2 - 2c) apart,
and no further apart on any orthogonal axes.  Vectors are put in the order of
the grid cells, as wide as that distance, in which they lie on the leading
principal axes.  The ordered sequence is cut into blocks that know their
extent.  Pairs of blocks that are provably too distant are skipped; the others
are halved again and again, skipping distant halves, until short intervals are
compared by their products.

Equal vectors are compared once and counted as often as they occur.  Blocks
return links per vector and the fewest links that connect them, never all
pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.checkpoints import checkpointed
from tarmac.llm.components import connected_components

MIN_COSINE = 0.93
#: Principal axes that make up a block's extent, and those that order the sequence.
EXTENT_AXES, ORDER_AXES = 16, 4
BLOCK_VECTORS = 512
#: Intervals this short are compared without halving them again.
COMPARED_AT_ONCE = 64
#: Leading axes whose cells spread blocks over tasks, and shares that the blocks of a cell are dealt into.
MEETING_AXES, SHARES = 2, 16
#: Slack for rounding when distances on the axes are compared.
_SLACK = 1e-9


def vector_classes(vectors: DataFrame) -> DataFrame:
    """One row per label and distinct usable vector: class_id (smallest vec_id), label, values, copies.

    Null and zero vectors and those with null or infinite components or NaN
    are no candidates, nor are rows without a label.
    """
    usable = vectors.select(F.col("vec_id").cast("bigint"), "label",
                            F.col("embedding").cast("array<double>").alias("values")).where(
        F.col("label").isNotNull() & (F.size("values") > 0)
        & F.forall("values", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        & F.exists("values", lambda x: x != 0))
    return usable.groupBy("label", "values").agg(F.min("vec_id").alias("class_id"), F.count(F.lit(1)).alias("copies"))


def _unit(values: pa.Array, dims: int) -> np.ndarray:
    matrix = np.asarray(values.flatten(), np.float64).reshape(-1, dims)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def principal_axes(classes: DataFrame, dims: int, axes: int = EXTENT_AXES) -> np.ndarray:
    """Leading principal axes (dims x axes) of all unit vectors of ``dims`` components.

    Tasks add up second moments; dims x dims sums reach the Spark driver.
    """
    def moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            unit = _unit(batch.column(0), dims)
            total += unit.T @ unit
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dims * dims)), pa.array(total.ravel())], ["cell", "total"])

    sums = (classes.where(F.size("values") == dims).select("values").mapInArrow(moments, "cell bigint, total double")
            .groupBy("cell").agg(F.sum("total")).orderBy("cell").collect())
    _, vectors = np.linalg.eigh(np.array([row[1] for row in sums]).reshape(dims, dims))
    return vectors[:, ::-1][:, :axes]


def _blocks(classes: DataFrame, dims: int, axes: np.ndarray, reach: float) -> DataFrame:
    """The ordered sequence cut into blocks: block_id, label, low, high (extent) and members.

    ``members`` holds ids, copies, unit vectors and positions on the axes.
    """
    leading = axes[:, :ORDER_AXES]

    @F.pandas_udf("array<int>")
    def cells(values: pd.Series) -> pd.Series:
        unit = _unit(pa.array(values), dims)
        return pd.Series(list(np.floor(unit @ leading / reach).astype(np.int32)))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label")
            ends = [i for i in range(1, batch.num_rows) if labels[i] != labels[i - 1]] + [batch.num_rows]
            start = 0
            for end in ends:
                for first in range(start, end, BLOCK_VECTORS):
                    part = batch.slice(first, min(BLOCK_VECTORS, end - first))
                    unit = _unit(part.column("values"), dims)
                    at = unit @ axes
                    yield pa.RecordBatch.from_pydict({
                        "block_id": part.column("class_id").slice(0, 1), "label": part.column("label").slice(0, 1),
                        "low": [at.min(axis=0)], "high": [at.max(axis=0)],
                        "ids": [part.column("class_id").to_pylist()], "copies": [part.column("copies").to_pylist()],
                        "unit": [unit.tobytes()]})
                start = end

    ordered = (classes.where(F.size("values") == dims).withColumn("cells", cells("values"))
               .repartitionByRange("label", "cells", "class_id").sortWithinPartitions("label", "cells", "class_id")
               .select("label", "class_id", "copies", "values"))
    label_type = dict(classes.dtypes)["label"]
    return ordered.mapInArrow(
        cut, f"block_id bigint, label {label_type}, low array<double>, high array<double>, "
             "ids array<bigint>, copies array<bigint>, unit binary")


def near_intervals(one: np.ndarray, two: np.ndarray, reach: float, same: bool) -> Iterator[tuple[slice, slice]]:
    """Short intervals of two sequences of positions that may hold vectors within ``reach``.

    Intervals are halved, the longer first, and pairs whose extents lie
    further apart are skipped.  With ``same``, both are one sequence and each
    pair of intervals comes once.
    """
    waiting = [(0, len(one), 0, len(two))]
    while waiting:
        a, b, c, d = waiting.pop()
        if same and c < a:
            continue
        left, right = one[a:b], two[c:d]
        gap = np.maximum(0, np.maximum(left.min(axis=0) - right.max(axis=0), right.min(axis=0) - left.max(axis=0)))
        if gap @ gap > reach * reach + _SLACK:
            continue
        if max(b - a, d - c) <= COMPARED_AT_ONCE:
            yield slice(a, b), slice(c, d)
        elif same and (a, b) == (c, d):
            middle = (a + b) // 2
            waiting += [(a, middle, a, middle), (a, middle, middle, b), (middle, b, middle, b)]
        elif b - a >= d - c:
            waiting += [(a, (a + b) // 2, c, d), ((a + b) // 2, b, c, d)]
        else:
            waiting += [(a, b, c, (c + d) // 2), (a, b, (c + d) // 2, d)]


def _smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """Per row of a symmetric link matrix, the smallest row it is connected to."""
    names = np.arange(len(linked))
    while True:
        lower = np.minimum(names, np.where(linked, names, len(names)).min(axis=1, initial=len(names)))
        lower = np.minimum(lower, lower[lower])
        if (lower == names).all():
            return names
        names = lower


def compare_blocks(one: np.ndarray, two: np.ndarray, axes: np.ndarray, min_cosine: float, same: bool) -> np.ndarray:
    """Which unit vectors of two blocks link, as a matrix."""
    reach = float(np.sqrt(2 - 2 * min_cosine))
    linked = np.zeros((len(one), len(two)), bool)
    for rows, columns in near_intervals(one @ axes, two @ axes, reach, same):
        linked[rows, columns] = one[rows] @ two[columns].T >= min_cosine
    if same:
        linked |= linked.T
        np.fill_diagonal(linked, False)
    return linked


def _compare(pairs: DataFrame, dims: int, axes: np.ndarray, min_cosine: float) -> DataFrame:
    """Links per vector (``other`` null) and connecting links (``links`` null) of block pairs."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(batch.num_rows):
                row = {name: batch.column(name)[pair] for name in batch.schema.names}
                same = row["block_id"] == row["other_id"]
                one, two = (np.frombuffer(row[name].as_buffer(), np.float64).reshape(-1, dims)
                            for name in ("unit", "other_unit"))
                ids, other_ids, copies, other_copies = (
                    row[name].values.to_numpy() for name in ("ids", "other_ids", "copies", "other_copies"))
                linked = compare_blocks(one, two, axes, min_cosine, same)
                counted = [(ids, linked @ other_copies)] + ([] if same else [(other_ids, linked.T @ copies)])
                if not same:
                    ids = np.concatenate([ids, other_ids])
                    linked = np.block([[np.zeros((len(one), len(one)), bool), linked],
                                       [linked.T, np.zeros((len(two), len(two)), bool)]])
                root = _smallest_reachable(linked)
                bound = root != np.arange(len(root))
                nodes = np.concatenate([*(found[links > 0] for found, links in counted), ids[bound]])
                links = np.concatenate([links[links > 0] for _, links in counted])
                empty = np.zeros(len(nodes) - len(links), np.int64)
                others = np.concatenate([np.zeros(len(links), np.int64), ids[root[bound]]])
                is_link = np.arange(len(nodes)) >= len(links)
                yield pa.RecordBatch.from_arrays([
                    pa.array(nodes), pa.array(np.concatenate([links, empty]), mask=is_link),
                    pa.array(others, mask=~is_link)], ["node", "links", "other"])

    return pairs.mapInArrow(compare, "node bigint, links bigint, other bigint")


def _cells(name: str, reach: float, ahead: int = 0) -> list[Column]:
    """Grid cells, on the leading axes, of the corner ``name`` of a block's extent; slightly wider than ``reach``."""
    return [F.floor(F.coalesce(F.get(name, F.lit(axis)), F.lit(0.0)) / (reach + 1e-6)).cast("int") + ahead
            for axis in range(MEETING_AXES)]


def _near_pairs(blocks: DataFrame, reach: float) -> DataFrame:
    """Pairs of blocks of a label, itself included, whose extents are within ``reach``.

    Blocks meet in the grid cells that one of them covers and the other covers
    or borders on, so distant blocks never meet.  Of several common cells the
    lowest counts.  Extents of one side are dealt over ``SHARES`` within a
    cell, and the other side has a copy for each, so a hot label or a crowded
    cell is no single task's work.
    """
    extents = blocks.select("block_id", "label", "low", "high")

    def covered(first: list[Column], last: list[Column]) -> list[Column]:
        return [F.sequence(low, high) for low, high in zip(first, last, strict=True)]

    def placed(rows: DataFrame, sides: list[Column], share: Column) -> DataFrame:
        """A copy of each row for every cell and share."""
        rows = rows.select("*", share.alias("share"))
        for axis, side in enumerate(sides):
            rows = rows.select("*", F.explode(side).alias(f"cell_{axis}"))
        return rows

    one = placed(extents, covered(_cells("low", reach), _cells("high", reach)),
                 F.pmod(F.xxhash64("block_id"), F.lit(SHARES)).cast("int"))
    two = placed(extents, covered(_cells("low", reach, -1), _cells("high", reach, 1)),
                 F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))).select(
        F.col("block_id").alias("other_id"), "label", F.col("low").alias("other_low"), F.col("high").alias("other_high"),
        "share", *(f"cell_{axis}" for axis in range(MEETING_AXES)))
    gaps = F.zip_with(F.zip_with("low", "other_high", lambda a, b: a - b),
                      F.zip_with("other_low", "high", lambda a, b: a - b), lambda a, b: F.greatest(a, b, F.lit(0.0)))
    distance = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    met = one.join(two, ["label", "share", *(f"cell_{axis}" for axis in range(MEETING_AXES))]).where(
        (F.col("block_id") <= F.col("other_id")) & (distance <= reach * reach + _SLACK))
    for axis, (low, other_low) in enumerate(zip(_cells("low", reach), _cells("other_low", reach, -1), strict=True)):
        met = met.where(F.col(f"cell_{axis}") == F.greatest(low, other_low))
    return met.select("block_id", "other_id")


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link vectors of one label by cosine and group them.

    ``vectors`` has vec_id, embedding (an array of numbers) and label.
    Returns one row per vector: vec_id, n_links (other vectors with an equal
    label and a cosine of at least ``min_cosine``), component_id (smallest
    vec_id that links lead to, itself included) and kept (whether that is the
    vector itself).  Vectors that are null, zero, or hold null or non-finite
    components link with nothing, nor do those without a label or of another
    length.  Repeated rows link with each other; an empty table gives an empty
    result; other columns are ignored.
    """
    classes = checkpointed(vector_classes(vectors))
    reach = float(np.sqrt(2 - 2 * min_cosine))
    found = classes.sparkSession.createDataFrame([], "node bigint, links bigint, other bigint")
    for (dims,) in classes.select(F.size("values")).distinct().collect():
        axes = principal_axes(classes, dims)
        blocks = checkpointed(_blocks(classes, dims, axes, reach))
        left = blocks.select("block_id", "ids", "copies", "unit")
        right = blocks.select(F.col("block_id").alias("other_id"), F.col("ids").alias("other_ids"),
                              F.col("copies").alias("other_copies"), F.col("unit").alias("other_unit"))
        pairs = _near_pairs(blocks, reach).join(left, "block_id").join(right, "other_id")
        found = found.unionByName(_compare(pairs, dims, axes, min_cosine))
    found = checkpointed(found)
    components = connected_components(found.where("other IS NOT NULL").select("node", "other"))
    counts = found.where("links IS NOT NULL").groupBy("node").agg(F.sum("links").alias("links"))
    named = (classes.join(counts, F.col("class_id") == counts["node"], "left").drop("node")
             .join(components, F.col("class_id") == components["node"], "left")
             .select("label", "values", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "class_id").alias("component")))
    rows = vectors.select(F.col("vec_id").cast("bigint"), "label", F.col("embedding").cast("array<double>").alias("values"))
    component = F.coalesce("component", "vec_id")
    return rows.join(named, ["label", "values"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))


def run_vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all embeddings of equal label with a cosine of 0.93 or more."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
