"""Near-duplicate documents by exact Jaccard similarity of their word n-grams.

Two documents link when their sets of ``width``-word shingles overlap by at
least ``percent`` hundredths of their union. The join is a T-occurrence
search: a partner of a set of n shingles must share at least T = n * percent /
100 of them, so it must turn up T times among the inverted lists of those
shingles. Short lists are merged and counted; long ones are only probed, by
binary search, for the candidates that the short ones left.

How it is dealt over a cluster:

* Shingles that occur in one document only can't help anybody reach T. They
  are found first (see ``exchange``), and documents left with fewer than T
  shared shingles are done.
* Documents with equal sets become one entry.
* Entries that share a shingle of their prefixes (the rarest shingles, of which
  linked sets must have one in common) form clusters; no link leaves a cluster.
* Clusters are cut into blocks of bounded size. Each block is searched on its
  own, then the few entries outside a cluster's main component are searched
  against its other blocks. Pairs already known to be connected are not
  compared, and a block returns one link per merge, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sortwright.llm import text as tx
from sortwright.llm.components import connected_components
from sortwright.llm.exchange import Shared, spread, with_shared_hashes
from sortwright.session import in_small_batches, written_table

#: Shared shingles that one block holds (32 MB of them).
BLOCK_SHINGLES = 4_000_000
#: A list this many times longer than the candidate list is probed instead of merged.
PROBE_RATIO = 32


def shingle_sets(texts: list[str | None], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ordered by text, and the text of each."""
    hashes, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for begin, run in tx.slices(texts):
        w = tx.words(run, lower=True)
        h, doc = tx.windows(w.hashes, w.first, width)
        order = np.argsort(h)
        order = order[np.argsort(doc[order], kind="stable")]
        h, doc = h[order], doc[order]
        new = np.ones(len(h), bool)
        new[1:] = (h[1:] != h[:-1]) | (doc[1:] != doc[:-1])
        hashes.append(h[new])
        rows.append(doc[new] + begin)
    return np.concatenate(hashes), np.concatenate(rows)


def least_overlap(sizes, percent: int):
    """The fewest common shingles with which a set of this size can have a partner."""
    return -(-sizes * percent // 100)


def shingled(docs: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """(id, n_shingles, set_id, shared): one row per document.

    ``set_id`` names the set (null if empty). ``shared`` holds the shingles
    that other documents have too, rarest first, if they are enough for a partner.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def hashes_of(rows: pa.Table):
        return shingle_sets(rows["text"].to_pylist(), width)[0], None

    def finish(rows: pa.Table, shared: Shared) -> pa.Table:
        hashes, doc = shingle_sets(rows["text"].to_pylist(), width)
        size = np.bincount(doc, minlength=rows.num_rows)
        sums = np.zeros(rows.num_rows, np.uint64)
        np.add.at(sums, doc, tx.mix(hashes))
        keys, at, hit = shared.find(hashes)
        keys, doc, level = keys[hit], doc[hit], shared.level[at[hit]] if len(shared.keys) else at[hit]
        count = np.bincount(doc, minlength=rows.num_rows)
        ends = np.cumsum(count)
        held: list[bytes | None] = [None] * rows.num_rows
        for i in np.flatnonzero((count >= least_overlap(size, percent)) & (size > 0)):
            own = slice(ends[i] - count[i], ends[i])
            held[i] = keys[own][np.lexsort((keys[own], level[own]))].tobytes()
        empty = size == 0
        set_id = pa.array(tx.mix(sums + size.astype(np.uint64)).view(np.int64), mask=empty)
        return pa.table({"id": rows["id"], "n_shingles": size, "set_id": set_id, "shared": pa.array(held, pa.binary())})

    # the type itself, not its name, which would lose what parts of a struct are never null
    schema = StructType().add("id", docs.schema["id"].dataType).add("n_shingles", "long").add("set_id", "long").add("shared", "binary")
    return with_shared_hashes(docs, "text", hashes_of, finish, schema)


class _Forest:
    """Union-find over the entries of a block, with every label kept current."""

    def __init__(self, n: int):
        self.label = np.arange(n)
        self.members = {i: [i] for i in range(n)}

    def join(self, a: int, b: int) -> None:
        a, b = self.label[a], self.label[b]
        if len(self.members[a]) < len(self.members[b]):
            a, b = b, a
        moved = self.members.pop(b)
        self.label[moved] = a
        self.members[a] += moved


def _counted(entries: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``n`` entries turn up, in order, and how often. A few take no time in proportion to ``n``."""
    if len(entries) * 16 < n:
        return np.unique(entries, return_counts=True)
    times = np.bincount(entries, minlength=n)
    found = np.flatnonzero(times)
    return found, times[found]


def _times(found: np.ndarray, entries: np.ndarray, n: int) -> np.ndarray:
    """How often each of ``found`` (in order) turns up among ``entries``."""
    if len(entries) * 16 >= n:
        return np.bincount(entries, minlength=n)[found]
    place = np.minimum(np.searchsorted(found, entries), len(found) - 1)
    return np.bincount(place[found[place] == entries], minlength=len(found))


def search_block(sizes: np.ndarray, sets: list[np.ndarray], percent: int, queries: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect whatever is connected among ``sets``: one for each merge.

    ``sizes`` are the full set sizes; ``sets`` hold the shared shingles. With
    ``queries`` (a mask), only pairs with at least one query are searched.
    """
    n = len(sets)
    lens = np.fromiter(map(len, sets), np.int64, n)
    flat = np.concatenate(sets) if n else np.zeros(0, np.uint64)
    _, term = np.unique(flat, return_inverse=True)
    owner = np.repeat(np.arange(n), lens)
    order = np.argsort(term, kind="stable")
    posting = owner[order]
    begin = np.concatenate(([0], np.cumsum(np.bincount(term)))) if len(term) else np.zeros(1, np.int64)
    # (term, entry) pairs in one sorted array: a probe of any list is one binary search here
    pair = term[order] * np.int64(n) + posting
    at = np.concatenate(([0], np.cumsum(lens)))
    forest, links = _Forest(n), []
    for x in range(n):
        if queries is not None and not queries[x]:
            continue
        need = int(least_overlap(sizes[x], percent))
        own = term[at[x] : at[x + 1]]
        if len(own) < need:
            continue
        length = begin[own + 1] - begin[own]
        own = own[np.argsort(length, kind="stable")]
        # a partner misses at most len - need of the lists, so it is in one of the shortest len - need + 1
        head = own[: len(own) - need + 1]
        found, merged = _counted(np.concatenate([posting[begin[t] : begin[t + 1]] for t in head]), n)
        label = forest.label
        keep = label[found] != label[x]
        if queries is None:
            keep &= found < x
        least = -(-percent * (sizes[found] + sizes[x]) // (100 + percent))
        keep &= np.minimum(sizes[found], sizes[x]) >= least
        found, least, count = found[keep], least[keep], merged[keep]
        if not len(found):
            continue
        rest = own[len(head) :]
        length = begin[rest + 1] - begin[rest]
        short = length <= PROBE_RATIO * len(found)
        if short.any():
            count = count + _times(found, np.concatenate([posting[begin[t] : begin[t + 1]] for t in rest[short]]), n)
        long = rest[~short]
        for done in range(0, len(long), 16):
            alive = count + (len(long) - done) >= least
            found, least, count = found[alive], least[alive], count[alive]
            if not len(found):
                break
            probe = (long[done : done + 16, None] * np.int64(n) + found).ravel()
            place = np.minimum(np.searchsorted(pair, probe), len(pair) - 1)
            count = count + (pair[place] == probe).reshape(-1, len(found)).sum(axis=0)
        for y in found[count >= least]:
            if label[y] != label[x]:
                links.append((x, int(y)))
                forest.join(x, y)
    return links


def _links(entries: DataFrame, percent: int) -> DataFrame:
    """Search each block of ``entries`` (block, set_id, n_shingles, shared, query)."""

    def search(table: pa.Table) -> pa.Table:
        ids = table["set_id"].to_numpy()
        sizes = table["n_shingles"].to_numpy()
        asks = table["query"].to_numpy()
        order = np.lexsort((ids, sizes))
        raw = table["shared"]
        sets = [np.frombuffer(raw[int(i)].as_buffer(), np.uint64) for i in order]
        links = search_block(sizes[order], sets, percent, None if asks.all() else asks[order])
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": ids[order][pairs[:, 0]], "b": ids[order][pairs[:, 1]]})

    return entries.groupBy("block").applyInArrow(search, "a long, b long")


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """(shingle, set_id) for the rarest shingles, one of which linked sets must share."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            need = least_overlap(b["n_shingles"].to_numpy(), percent)
            heads = [np.frombuffer(x.as_buffer(), np.int64) for x in b["shared"]]
            heads = [h[: len(h) - t + 1] for h, t in zip(heads, need)]
            yield pa.record_batch(
                {
                    "shingle": np.concatenate(heads) if heads else np.zeros(0, np.int64),
                    "set_id": np.repeat(b["set_id"].to_numpy(), [len(h) for h in heads]),
                }
            )

    return in_small_batches(sets).select("set_id", "n_shingles", "shared").mapInArrow(cut, "shingle long, set_id long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 75,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id that links reach, the row's own
    included. A-Z are folded to lower case. Texts without words (null, empty,
    white space) have no shingles and no links; fewer than ``width`` words
    count as one shingle. Rows with a null id take part, but never name a
    component. Repeated rows link like any equal texts. Other columns are ignored.
    """
    found = written_table(shingled(docs, id_col, text_col, width, percent), "shingled")
    sets = found.where("shared is not null").groupBy("set_id").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("shared").alias("shared")
    )
    sets = written_table(sets, "sets")
    heads = _prefixes(sets, percent)
    common = heads.groupBy("shingle").agg(F.min("set_id").alias("b"), F.max("set_id").alias("c")).where("b <> c")
    clusters = connected_components(
        heads.join(common.select("shingle", "b"), "shingle").select(F.col("set_id").alias("a"), "b")
    )
    placed = sets.join(clusters.withColumnRenamed("node", "set_id"), "set_id").withColumnRenamed("component", "cluster")
    weight = F.octet_length("shared") / 8
    sizes = placed.groupBy("cluster").agg(
        F.ceil(F.sum(weight) / block_shingles).alias("blocks"), F.sum(weight).alias("weight"), F.min("set_id").alias("pivot")
    )
    placed = written_table(placed.join(sizes.select("cluster", "blocks", "pivot"), "cluster"), "clustered")
    total = placed.agg(F.sum(weight)).first()[0] or 0
    parallel = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bins = max(parallel, int(2 * total // block_shingles) + 1)

    # Every block of a cluster also gets its pivot, which ties the blocks' main components together.
    slot = F.when(F.col("set_id") == F.col("pivot"), F.expr("sequence(0L, blocks - 1)")).otherwise(
        F.array(F.pmod(spread("set_id"), F.col("blocks")))
    )
    dealt = placed.withColumn("slot", F.explode(slot))
    dealt = dealt.withColumn("block", F.pmod(spread("cluster", "slot"), F.lit(bins))).withColumn("query", F.lit(True))
    links = _links(dealt.select("block", "set_id", "n_shingles", "shared", "query"), percent)
    merged = connected_components(links)

    wide = placed.where("blocks > 1")
    if not wide.isEmpty():
        merged = connected_components(
            merged.select(F.col("node").alias("a"), F.col("component").alias("b")).union(
                _links(_strays(wide, merged, block_shingles), percent)
            )
        )
    return _named(found, merged, id_col)


def _strays(wide: DataFrame, merged: DataFrame, block_shingles: int) -> DataFrame:
    """Entries outside their cluster's main component, beside each block of the whole cluster."""
    known = wide.join(merged.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
    main = known.groupBy("cluster", "component").count().groupBy("cluster").agg(F.max_by("component", "count").alias("main"))
    known = known.join(main, "cluster")
    stray = known.where("component <> main")
    groups = stray.groupBy("cluster").agg(
        F.ceil(F.sum(F.octet_length("shared") / 8) / block_shingles).alias("groups")
    )
    group_of = F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("groups"))
    block_of = F.pmod(F.xxhash64("set_id", F.lit(2)), F.col("blocks"))
    columns = ["set_id", "n_shingles", "shared"]
    asks = stray.join(groups, "cluster").select(
        "cluster", group_of.alias("g"), F.explode(F.expr("sequence(0L, blocks - 1)")).alias("s"), *columns, F.lit(True).alias("query")
    )
    rest = known.join(groups, "cluster").select(
        "cluster", F.explode(F.expr("sequence(0L, groups - 1)")).alias("g"), block_of.alias("s"), *columns, F.lit(False).alias("query")
    )
    both = asks.union(rest).groupBy("cluster", "g", "s", "set_id").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("shared").alias("shared"), F.max("query").alias("query")
    )
    return both.select(F.struct("cluster", "g", "s").alias("block"), *columns, "query")


def _named(found: DataFrame, merged: DataFrame, id_col: str) -> DataFrame:
    """Give every document the smallest id of its component."""
    least = found.where("set_id is not null").groupBy("set_id").agg(F.min("id").alias("least"))
    named = least.join(merged.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    by_set = named.select("set_id", "component").join(names, "component").select("set_id", "component_id")
    return found.join(by_set, "set_id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", F.when(F.col("set_id").isNull(), F.col("id"))).alias("component_id")
    )
