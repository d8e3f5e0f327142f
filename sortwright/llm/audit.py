"""How filters of a corpus interact: what each removes in every order, and its fair share.

The sets of filters that may already have run form a lattice, from none to all.
Each order of the filters is a path through it, and a step of an order is an
edge: one more filter runs. What an edge removes depends only on the edge, so a
table is counted once for each set of filters, however many orders there are.
The number of orders that take an edge is the number of paths that reach its
beginning times the number of paths that leave its end; with these weights, the
edges of a filter sum to its share over all orders (its Shapley value, times
the number of orders).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
#: All orders are listed, so their number bounds how many filters an audit takes.
MOST_FILTERS = 7


class Edge(NamedTuple):
    before: int
    filter: int
    orders: int


def lattice_edges(n: int) -> list[Edge]:
    """Every edge of the lattice over ``n`` filters, with the number of orders that take it."""
    states = range(1 << n)
    reaching, leaving = [1] + [0] * (len(states) - 1), [0] * (len(states) - 1) + [1]
    for s in states:
        for f in range(n):
            if not s >> f & 1:
                reaching[s | 1 << f] += reaching[s]
    for s in reversed(states):
        for f in range(n):
            if not s >> f & 1:
                leaving[s] += leaving[s | 1 << f]
    return [Edge(s, f, reaching[s] * leaving[s | 1 << f]) for s in states for f in range(n) if not s >> f & 1]


def later_copies(rows: DataFrame, id_col: str, key_col: str, flag: str) -> DataFrame:
    """``rows`` with the boolean ``flag``: whether a row with a smaller id has the same key.

    Rows without an id are no one's copy and make no copies. A column called
    ``flag`` is replaced.
    """
    keyed = rows.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(key_col).alias("key"))
    first = keyed.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copied = F.coalesce(F.col("id") > F.col("first"), F.lit(False))
    return keyed.join(first, "key", "left").select(*(F.col("row")[c].alias(c) for c in rows.columns if c != flag), copied.alias(flag))


def interactions(rows: DataFrame, part_col: str, filters: Sequence[str], lost: Sequence[str] = ()) -> DataFrame:
    """Audit filters over ``rows``: one row per part, order of the filters and step.

    ``filters`` names boolean columns, true where a row fails that filter (null
    counts as false); single letters make the shortest ``filter_order``.
    ``lost`` names boolean columns whose removed rows are counted as well, as
    ``<name>_lost``. Returns part, filter_order, step (from 1), kept (after the
    step), removed, redundant (failing, but removed before), unique_fails
    (failing only this filter), the ``_lost`` counts, and shapley: what the
    filter removes, summed over all orders. Parts without rows have no result.
    """
    n, everything = len(filters), (1 << len(filters)) - 1
    if not 0 < n <= MOST_FILTERS:
        raise ValueError(f"an audit takes 1 to {MOST_FILTERS} filters, not {n}")
    holds = lambda c: F.coalesce(F.col(c), F.lit(False))
    failed = sum((holds(x).cast("int") * (1 << i) for i, x in enumerate(filters)), F.lit(0))
    cells = rows.groupBy(F.col(part_col).alias("part"), failed.alias("failed")).agg(
        F.count("*").alias("rows"), *(F.sum(holds(x).cast("long")).alias(f"{x}_lost") for x in lost)
    )

    # Each edge sees the rows that pass every filter before it, and removes those that fail its own.
    edges = F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in e._asdict().items())) for e in lattice_edges(n)))
    seen = cells.select("*", F.inline(edges)).withColumn("reached", F.col("failed").bitwiseAND(F.col("before")) == 0)
    fails = F.getbit("failed", "filter") == 1
    total = lambda count, when: F.sum(F.when(F.col("reached") & when, F.col(count)).otherwise(0))
    walked = seen.groupBy("part", "before", "filter", "orders").agg(
        total("rows", ~fails).alias("kept"), total("rows", fails).alias("removed"), *(total(f"{x}_lost", fails).alias(f"{x}_lost") for x in lost)
    )

    own = Window.partitionBy("part", "filter")  # at most 2^(n-1) edges
    alone = F.expr(f"{everything} - shiftleft(1, filter)")
    walked = walked.select(
        "*",
        F.sum(F.col("removed") * F.col("orders")).over(own).alias("shapley"),
        F.sum(F.when(F.col("before") == 0, F.col("removed"))).over(own).alias("fails"),
        F.sum(F.when(F.col("before") == alone, F.col("removed"))).over(own).alias("unique_fails"),
    )
    steps = [
        (sum(1 << f for f in order[:i]), order[i], "".join(filters[f] for f in order), i + 1) for order in permutations(range(n)) for i in range(n)
    ]
    steps = rows.sparkSession.createDataFrame(steps, "before int, filter int, filter_order string, step int")
    return walked.join(F.broadcast(steps), ["before", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", (F.col("fails") - F.col("removed")).alias("redundant"),
        "unique_fails", *(f"{x}_lost" for x in lost), "shapley",
    )


def text_failures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with the flags ``A`` to ``D`` and the text's sha256 as ``text_sha256``.

    A: under 50 words; B: under 65 % of the words are distinct; C: over 5 % of
    the characters are A-Z; D: any of ``#$%&*|``. Null texts count as empty.
    Columns with these names are replaced.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    made = ["A", "B", "C", "D", "text_sha256"]
    kept = [c for c in docs.columns if c != text_col and c not in made]
    df = docs.select(F.struct(*kept).alias("row"), text.alias("text")).withColumn("words", F.array_remove(F.split("text", SPACE), ""))
    return df.select(
        *(F.col("row")[c].alias(c) for c in kept),
        (F.size("words") < 50).alias("A"),
        (100 * F.size(F.array_distinct("words")).cast("long") < 65 * F.size("words").cast("long")).alias("B"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")).cast("long") > 5 * F.char_length("text").cast("long")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D"),
        F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("text_sha256"),
    )
