"""Connected components of a link table, by alternating star contraction.

Every round replaces each node's links by links to the smallest node in its
neighbourhood, first among larger neighbours and then among smaller ones.
The number of links never grows and the number of rounds is logarithmic, also
for long chains.  A hub's neighbours are reduced by a minimum before the
shuffle; its links are only ever joined to that one minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.checkpoints import checkpointed


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Per ``node``, the smaller of itself and its smallest ``other``."""
    return (links.groupBy("node").agg(F.min("other").alias("low"))
            .select("node", F.least("node", "low").alias("low")))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("node", "other").unionByName(
        links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (both.join(_smallest_neighbour(both), "node").where("other > node")
            .select(F.col("other").alias("node"), F.col("low").alias("other")))


def _small_star(links: DataFrame) -> DataFrame:
    joined = links.join(_smallest_neighbour(links), "node")
    return (joined.select(F.explode(F.array(
        F.struct(F.col("other").alias("node"), F.col("low").alias("other")),
        F.struct(F.col("node"), F.col("low").alias("other")))).alias("link"))
        .select("link.*").where("node > other").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) for every linked node.

    ``links`` has two columns of node ids (bigint) in any order, repeats
    allowed; links of a node to itself and links with a null end are ignored.
    ``component`` is the smallest node id reachable.  Nodes without links are
    absent, and an empty link table gives an empty result.
    """
    first, second = (F.col(f"`{name}`") for name in links.columns)
    current = checkpointed(
        links.select(F.greatest(first, second).alias("node"), F.least(first, second).alias("other"),
                     (first != second).alias("real"))
        .where("real").select("node", "other").distinct())
    state = None
    while True:
        summary = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if summary == state or not summary[0]:
            break
        state = summary
        current = checkpointed(_small_star(_large_star(current)))
    return (current.select("node", F.col("other").alias("component"))
            .unionByName(current.select(F.col("other").alias("node"), F.col("other").alias("component")))
            .distinct())
