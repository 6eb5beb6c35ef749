"""Connected components of an undirected graph given as an edge table.

The edge table is rewritten until it is a forest of stars whose centres are
the smallest nodes of their components. Each round links every node's larger
neighbours to its smallest one, then does the same for its smaller neighbours
(alternating "large star" and "small star" steps). The number of rounds grows
with the logarithm of the longest path, not with the path itself, and the loop
ends only when a round changes nothing. Every step is a grouped minimum and a
join, and each round is checkpointed to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import work_root


#: Edges for each task of a round.
TASK_EDGES = 100_000


def _link_to_smallest(pairs: DataFrame, lower: bool) -> DataFrame:
    """Link the neighbours ``v`` of each node ``u`` to the smallest node among them and ``u``.

    With ``lower`` the pairs hold smaller neighbours only and ``u`` itself is
    linked too; otherwise only neighbours larger than ``u`` are linked.
    """
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = pairs.join(smallest, "u")
    if lower:
        out = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            smallest.select("u", F.col("m").alias("v"))
        )
    else:
        out = linked.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.where(F.col("u") != F.col("v")).distinct()


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")
    ).first()
    return row.n, row.h


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``; component is the smallest node it reaches.

    ``edges`` has columns ``src`` and ``dst``. Edges with a NULL end are
    ignored; a self-loop makes its node a component of its own unless other
    edges link it. An empty edge table gives an empty result.
    """
    work_root(edges.sparkSession)
    ends = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    larger = ends.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct().checkpoint()
    loops = larger.where(F.col("u") == F.col("v"))
    current = larger.where(F.col("u") != F.col("v"))
    before = _state(current)
    while before[0]:
        # Every task leaves files in each shuffle of a round, so few edges get few tasks.
        current = current.coalesce(before[0] // TASK_EDGES + 1)
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        current = _link_to_smallest(_link_to_smallest(both, lower=False), lower=True).checkpoint()
        after = _state(current)
        if after == before:
            break
        before = after
    members = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = current.select(F.col("v").alias("node")).unionByName(loops.select(F.col("u").alias("node"))).distinct()
    alone = centres.join(members.select("node"), "node", "left_anti")
    return members.unionByName(alone.select("node", F.col("node").alias("component")))
