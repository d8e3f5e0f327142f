"""Deal rows into shards of equal size with a consistent-hash ring and bounded loads.

Every shard has many nodes on a ring of hash values, at places that depend on
that shard alone, and a key belongs to the next node clockwise. A full shard
takes no more: keys beyond its bound go on clockwise to the next node whose
shard has room. Bounds add up to the number of rows and differ by one at most,
so counts do too. Another shard only adds nodes, so apart from the keys that it
takes over and some of those beyond a bound, all keys stay.

Only counts decide where keys overflow, so the plan for the whole ring is made
from one count per cell (a part of the arc before a node), a number fixed by
the parameters.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sortwright.llm.text import mix
from sortwright.session import written_table

#: Nodes of each shard, and cells that the keys of an arc are dealt to.
VIRTUAL_NODES, CELLS = 64, 16


def ring_nodes(shards: int, virtual_nodes: int) -> tuple[list[float], list[int]]:
    """The places of all nodes in ascending order, and the shard of each."""
    shard = np.repeat(np.arange(shards, dtype=np.uint64), virtual_nodes)
    node = np.tile(np.arange(1, virtual_nodes + 1, dtype=np.uint64), shards)
    places, first = np.unique(mix((shard << np.uint64(32)) + node).view(np.int64).astype(float), return_index=True)
    return places.tolist(), shard[first].tolist()


def ring_plan(counts: dict[tuple[int, int], int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each cell go: (arc, cell, first row, shard, first slot) for each run of rows."""
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    slot = [0] * shards
    plan = []

    def put(arc: int, cell: int, begin: int, rows: int, shard: int) -> int:
        taken = min(rows, room[shard])
        if taken:
            plan.append((arc, cell, begin, shard, slot[shard]))
            slot[shard] += taken
            room[shard] -= taken
        return taken

    over = []
    for (arc, cell), rows in sorted(counts.items()):
        taken = put(arc, cell, 0, rows, owners[arc])
        if taken < rows:
            over.append((arc, cell, taken, rows - taken))
    for arc, cell, begin, rows in over:
        step = arc
        while rows:
            step = (step + 1) % len(owners)
            taken = put(arc, cell, begin, rows, owners[step])
            begin, rows = begin + taken, rows - taken
    return sorted(plan)


def sharded(
    rows: DataFrame, key: str, shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = CELLS, grown: int | None = None
) -> DataFrame:
    """``rows`` with ``shard`` (int) and ``slot`` (long, gapless from 0 in each shard).

    Shard counts differ by one at most. Null keys share one place on the ring.
    Rows with equal keys spread over the arc's cells and may part at a bound.
    With ``grown``, ``grown_shard`` (int) is each row's shard if there were so many.
    Columns with the names of those added are replaced.
    """
    given = [c for c in rows.columns if c not in ("shard", "slot", *["grown_shard"] * (grown is not None))]
    placed = written_table(
        rows.select(F.struct(*given).alias("_given"), F.xxhash64(F.col(key)).cast("double").alias("_place"))
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_cell", F.pmod(F.xxhash64("_row"), F.lit(cells)).cast("int")),
        "ring",
    )
    dealt = _dealt(placed, placed, shards, virtual_nodes, "_now")
    added = [F.col("_now.shard").alias("shard"), F.col("_now.slot").alias("slot")]
    if grown is not None:
        dealt = _dealt(dealt, placed, grown, virtual_nodes, "_grown")
        added.append(F.col("_grown.shard").alias("grown_shard"))
    return dealt.select(*(F.col("_given")[c].alias(c) for c in given), *added)


def _dealt(rows: DataFrame, placed: DataFrame, shards: int, virtual_nodes: int, name: str) -> DataFrame:
    """``rows`` with a struct of shard and slot; ``placed`` has the same rows and is cheap to count."""
    places, owners = ring_nodes(shards, virtual_nodes)
    bucket = Bucketizer(splits=[-np.inf, *places, np.inf], inputCol="_place", outputCol="_bucket")

    def with_arc(df: DataFrame) -> DataFrame:
        # beyond the last node the ring goes on to the first
        return bucket.transform(df).withColumn("_arc", (F.col("_bucket") % len(owners)).cast("int")).drop("_bucket")

    counts = {(r["_arc"], r["_cell"]): r["count"] for r in with_arc(placed).groupBy("_arc", "_cell").count().collect()}
    plan = placed.sparkSession.createDataFrame(
        _by_cell(ring_plan(counts, owners, shards)), "_arc int, _cell int, _runs array<struct<begin: long, shard: int, slot: long>>"
    )
    rank = F.row_number().over(Window.partitionBy("_arc", "_cell").orderBy("_row")) - F.lit(1)
    run = F.element_at(F.filter("_runs", lambda r: r["begin"] <= F.col("_rank")), -1)
    return (
        with_arc(rows)
        .withColumn("_rank", rank.cast("long"))
        .join(F.broadcast(plan), ["_arc", "_cell"])
        .withColumn("_run", run)
        .withColumn(name, F.struct("_run.shard", (F.col("_run.slot") + F.col("_rank") - F.col("_run.begin")).alias("slot")))
        .drop("_arc", "_rank", "_runs", "_run")
    )


def _by_cell(plan: list[tuple[int, int, int, int, int]]) -> list[tuple[int, int, list[tuple[int, int, int]]]]:
    out: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
    for arc, cell, begin, shard, slot in plan:
        out.setdefault((arc, cell), []).append((begin, shard, slot))
    return [(arc, cell, runs) for (arc, cell), runs in out.items()]
