"""Connected components of a graph given as edges, by random-order contraction.

Each round every node joins the neighbour (or itself) that comes first in an
order drawn anew for the round, and the edges are rewritten between the nodes
joined. The expected number of nodes falls by a constant factor per round,
whatever the shape of the graph; each round is a few joins and partial
aggregations, and is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortwright.session import written_table


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a long, b long).

    ``component`` is one node of the component, the same for all its nodes.
    """
    edges = written_table(edges.where("a <> b").select("a", "b").distinct(), "edges")
    labels = None
    turn = 0
    while not edges.isEmpty():
        turn += 1
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("h"), c.alias("node"))
        joined = written_table(
            both.groupBy("a")
            .agg(F.min(rank(F.col("b"))).alias("least"))
            .select(F.col("a").alias("node"), F.least("least", rank(F.col("a")))["node"].alias("to")),
            "joined",
        )
        if labels is None:
            labels = joined.select("node", F.col("to").alias("component"))
        else:
            step = joined.select(F.col("node").alias("component"), "to")
            labels = labels.join(step, "component", "left").select(
                "node", F.coalesce("to", "component").alias("component")
            )
        edges = (
            edges.join(joined.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(joined.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
        edges = written_table(edges, "edges")
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return written_table(labels, "components")
