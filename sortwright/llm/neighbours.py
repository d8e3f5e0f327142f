"""Nearest neighbours by cosine with vantage-point trees, one per shard.

Every vector is indexed. A shard's tree splits its vectors at the median
distance from a vantage point; by the triangle inequality a side can be
skipped if the vantage point's distance from the query differs from the split
by more than the query's current k-th distance. ``factor`` multiplies that
distance: 1 gives exact results, less skips more. Distances are between unit
vectors, where they order like cosines. All queries of a block go down the tree
together, so each visited node is one matrix product.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors under a leaf; vectors of a shard; queries searched together.
LEAF, SHARD_VECTORS, QUERY_BLOCK = 256, 50_000, 20_000
#: Slack for rounding, in distances between unit vectors.
_SLACK = 1e-6
#: Cosines that agree to so many decimals tie.
DECIMALS = 12
_NONE = np.iinfo(np.int64).min


class Node(NamedTuple):
    rows: np.ndarray | None
    vantage: int = -1
    split: float = 0.0
    inner: "Node | None" = None
    outer: "Node | None" = None


def build(unit: np.ndarray, rows: np.ndarray, rng: np.random.Generator) -> Node:
    """A tree over ``rows`` of ``unit``; vectors at the split distance are inner."""
    if len(rows) <= LEAF:
        return Node(rows)
    vantage = int(rng.choice(rows))
    far = _distance(unit[rows], unit[vantage])
    split = float(np.median(far))
    inner = far <= split
    if inner.all():
        return Node(rows)
    return Node(None, vantage, split, build(unit, rows[inner], rng), build(unit, rows[~inner], rng))


def _distance(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (vectors @ point)))


class Search:
    """The k best of each query so far; of equal cosines, those of the first rows of the index.

    Each is held as one number that orders by rounded cosine, then by row.
    """

    def __init__(self, unit: np.ndarray, queries: np.ndarray, k: int, factor: float):
        self.unit, self.queries, self.k, self.factor = unit, queries, k, factor
        self.scale = min(10.0**DECIMALS, 2.0**61 / len(unit))
        self.held = np.full((len(queries), k), _NONE)

    def radius(self, asks: np.ndarray) -> np.ndarray:
        worst = self.held[asks, -1]
        cosine = (worst // len(self.unit) - 1) / self.scale
        return np.where(worst > _NONE, np.sqrt(np.maximum(0, 2 - 2 * np.maximum(cosine, -1))), np.inf)

    def found(self) -> tuple[np.ndarray, np.ndarray]:
        """Queries and the rows found for them."""
        query, place = np.nonzero(self.held > _NONE)
        return query, len(self.unit) - 1 - self.held[query, place] % len(self.unit)

    def visit(self, node: Node, asks: np.ndarray) -> None:
        if not len(asks):
            return
        if node.rows is not None:
            for begin in range(0, len(asks), 2048):
                self._leaf(node.rows, asks[begin : begin + 2048])
            return
        far = _distance(self.queries[asks], self.unit[node.vantage])
        near_inner = far <= node.split
        self.visit(node.inner, asks[near_inner])
        self.visit(node.outer, asks[~near_inner])
        reach = np.abs(far - node.split) <= self.factor * self.radius(asks) + _SLACK
        self.visit(node.outer, asks[near_inner & reach])
        self.visit(node.inner, asks[~near_inner & reach])

    def _leaf(self, rows: np.ndarray, asks: np.ndarray) -> None:
        cosine = np.rint(self.scale * (self.queries[asks] @ self.unit[rows].T)).astype(np.int64)
        both = np.concatenate((self.held[asks], cosine * len(self.unit) + (len(self.unit) - 1 - rows)), axis=1)
        self.held[asks] = np.sort(np.partition(both, -self.k, axis=1)[:, -self.k :], axis=1)[:, ::-1]


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    flat = flat.combine_chunks() if isinstance(flat, pa.ChunkedArray) else flat
    return flat.flatten().to_numpy().astype(np.float64).reshape(len(flat), -1)


def search_shard(ids: np.ndarray, vectors: np.ndarray, ask_ids: np.ndarray, asks: np.ndarray, k: int, factor: float):
    """(query, id, cosine) of the k nearest rows of one shard to each query, but for the query's own row.

    Equal vectors are one entry of the tree, with their smallest ids. Entries
    are in the order of these, so that ties go to the smaller id.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    distinct, first, entry = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
    by_id = np.argsort(first)
    distinct, entry = distinct[by_id], np.argsort(by_id)[entry.ravel()]
    by_entry = np.argsort(entry, kind="stable")
    begin = np.concatenate(([0], np.cumsum(np.bincount(entry))))
    norm = np.sqrt((distinct * distinct).sum(axis=1))
    unit = distinct / norm[:, None]
    ask_norm = np.sqrt((asks * asks).sum(axis=1))
    # a query may find its own row and nothing else in an entry, so one entry more is kept
    search = Search(unit, asks / ask_norm[:, None], min(k + 1, len(distinct)), factor)
    search.visit(build(unit, np.arange(len(distinct)), np.random.default_rng(4)), np.arange(len(asks)))
    query, entries = search.found()
    cosine = (distinct[entries] * asks[query]).sum(axis=1) / (norm[entries] * ask_norm[query])
    size = np.minimum(begin[entries + 1] - begin[entries], k + 1)
    row = by_entry[np.arange(size.sum()) + np.repeat(begin[entries] - np.cumsum(size) + size, size)]
    query, cosine = np.repeat(query, size), np.repeat(cosine, size)
    other = ids[row] != ask_ids[query]
    query, row, cosine = query[other], row[other], cosine[other]
    order = np.lexsort((ids[row], -np.round(cosine, DECIMALS), query))
    query, row, cosine = query[order], row[order], cosine[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    top = place < k
    return ask_ids[query[top]], ids[row[top]], cosine[top]


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 5,
    factor: float = 1.0,
    shard_vectors: int = SHARD_VECTORS,
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` rows of ``vectors`` nearest to each row of ``queries``.

    ``score`` is the cosine in double precision; ties (to 12 decimals) go to the smaller id. A
    row is not its own neighbour (rows with the query's id are skipped).
    Vectors that are null, empty, zero or hold null or non-finite components,
    and rows without an id, take no part, nor do candidates of another length
    than the query. With fewer candidates than ``k``, all are returned.
    """

    def usable(df: DataFrame) -> DataFrame:
        v = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
        return v.where(F.col("id").isNotNull() & (F.size("v") > 0) & ~F.exists("v", bad) & F.exists("v", lambda x: x != 0))

    base, asks = usable(vectors), usable(queries)
    shards = max(1, -(-base.count() // shard_vectors))
    blocks = max(1, -(-asks.count() // QUERY_BLOCK))
    row = F.xxhash64("id", F.monotonically_increasing_id())
    base = base.select("*", F.size("v").alias("width"), F.pmod(row, F.lit(shards)).alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(False).alias("ask"))
    asks = asks.dropDuplicates(["id", "v"]).select("*", F.size("v").alias("width"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.lit(True).alias("ask"))

    def search(table: pa.Table) -> pa.Table:
        asking = table["ask"].to_numpy()
        ids, both = table["id"].to_numpy(), _vectors(table["v"])
        if asking.all() or not asking.any():
            return pa.table({"query_id": ids[:0], "id": ids[:0], "score": np.zeros(0)})
        found = search_shard(ids[~asking], both[~asking], ids[asking], both[asking], k, factor)
        return pa.table(dict(zip(("query_id", "id", "score"), found)))

    found = base.union(asks).groupBy("width", "shard", "block").applyInArrow(search, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", DECIMALS)), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
