"""Sorting records by key specifications, within partitions or into one total order.

Within a partition, a sort is ``sortWithinPartitions`` over the resolved key
leaves. A total order uses range partitioning: Spark samples the keys, cuts
them into contiguous ranges and sorts each range, so no task holds more than
its share. A unique tie-break taken at the input (its position) is appended to
the range key, so even a key shared by a third of all rows spreads over many
ranges; such rows are identical under the key, so the order is unchanged.

Global 1-based positions come from per-range counts: each row's range and
place in it are written into a table under the shared folder (fixing the
sampled boundaries and cutting lineage), each range is counted, and a row's
position is its range's offset plus its place inside the range. Only one count
per range reaches Spark's driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sortwright.keys import Leaf, materialize, record_from_struct, resolve
from sortwright.schema import AvroType
from sortwright.session import tasks_for, written_table

TIEBREAK = "_input_pos"
RANGE_ID = "_range_id"
RANGE_POS = "_range_pos"


def sort_orders(leaves: Sequence[Leaf]) -> list[Column]:
    return [leaf.sort_order() for leaf in leaves]


def sort_within_partitions(df: DataFrame, record: AvroType, spec) -> DataFrame:
    """Sort each partition by ``spec``; Spark's external sort spills as needed."""
    return df.sortWithinPartitions(*sort_orders(resolve(spec, record, "sort")))


def input_position(df: DataFrame, name: str = TIEBREAK) -> DataFrame:
    """Tag each row with a unique id that follows the input's order.

    The id is taken at the scan, so recomputing a lost partition yields the
    same ids.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def _place_in_partition() -> Column:
    """0-based place of a row in its partition, in the order rows flow."""
    return F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)


def ranged(
    df: DataFrame,
    orders: Sequence[Column],
    num_ranges: int | None = None,
    tiebreak: str | None = TIEBREAK,
    then=None,
) -> DataFrame:
    """Range-partition and sort ``df`` by ``orders`` (plus a unique tie-break).

    The result carries ``_range_id`` and ``_range_pos`` (0-based place inside
    the range) and is materialised as a table, so later passes see fixed ranges;
    the columns carry the order, row placement does not. ``then`` may add
    columns computed in the same pass over each sorted range. There are as many
    ranges as the rows need, unless ``num_ranges`` says otherwise.
    """
    n = num_ranges or tasks_for(df)
    keyed = df
    order_all = list(orders)
    if tiebreak is not None:
        if tiebreak not in df.columns:
            keyed = input_position(df, tiebreak)
        order_all = order_all + [F.col(tiebreak).asc()]
    out = (
        keyed.repartitionByRange(n, *order_all)
        .sortWithinPartitions(*order_all)
        .withColumn(RANGE_ID, F.spark_partition_id())
        .withColumn(RANGE_POS, _place_in_partition())
    )
    if tiebreak is not None and tiebreak not in df.columns:
        out = out.drop(tiebreak)  # the places say the order from here on
    if then is not None:
        out = then(out)
    return written_table(out, "ranges")


def range_offsets(ranged_df: DataFrame) -> list[int]:
    """Rows before each range, indexed by range id; one small row per range."""
    counts = dict(ranged_df.groupBy(RANGE_ID).count().collect())
    n = max(counts) + 1 if counts else 0
    offsets, acc = [], 0
    for i in range(n):
        offsets.append(acc)
        acc += counts.get(i, 0)
    return offsets


def offset_lookup(offsets: Sequence[int], range_id: Column) -> Column:
    if not offsets:
        return F.lit(0).cast("long")
    return F.element_at(F.array(*[F.lit(int(o)).cast("long") for o in offsets]), range_id + F.lit(1))


def with_global_position(
    df: DataFrame,
    orders: Sequence[Column],
    pos_col: str = "pos",
    num_ranges: int | None = None,
    tiebreak: str | None = TIEBREAK,
) -> DataFrame:
    """Add ``pos``, each row's 1-based place in one total order over all rows."""
    r = ranged(df, orders, num_ranges, tiebreak)
    offsets = range_offsets(r)
    pos = offset_lookup(offsets, F.col(RANGE_ID)) + F.col(RANGE_POS) + F.lit(1)
    drop = [RANGE_ID, RANGE_POS] + ([tiebreak] if tiebreak and tiebreak not in df.columns else [])
    return r.withColumn(pos_col, pos.cast("long")).drop(*drop)


def total_sort(df: DataFrame, record: AvroType | None, spec, pos_col: str = "pos",
               num_ranges: int | None = None, keep: Sequence[str] | None = None) -> DataFrame:
    """Sort all rows by ``spec`` into one total order with 1-based positions.

    With ``record`` None the DataFrame's own schema describes the record.
    ``keep`` names the columns to return; others travel only if they are keys.
    """
    if record is None:
        record = record_from_struct(df.schema)
    widened, (leaves,), hidden = materialize(df, resolve(spec, record, "sort"))
    if keep is not None:
        plain = [leaf.path for leaf in leaves if leaf.path in df.columns and leaf.path not in keep]
        widened = widened.select(*keep, *plain, *hidden)
        hidden = [*hidden, *plain]
    return with_global_position(widened, sort_orders(leaves), pos_col, num_ranges).drop(*hidden)


def range_partitions(
    df: DataFrame, record: AvroType, spec, num_ranges: int
) -> DataFrame:
    """Cut rows into at most ``num_ranges`` contiguous key ranges of the total order.

    Equal keys always share a range. Returns one row per non-empty range:
    ``range_id`` (dense, in key order), ``n_rows`` and the least and greatest key
    as structs ``first`` and ``last``.
    """
    df, (leaves,), _ = materialize(df, resolve(spec, record, "sort"))
    orders = sort_orders(leaves)
    key = F.struct(*[leaf.expr.alias(f"k{i}") for i, leaf in enumerate(leaves)])
    parts = df.repartitionByRange(num_ranges, *orders).withColumn(RANGE_ID, F.spark_partition_id())
    names = [f.name for f in record.fields]
    row = F.struct(*[F.col(c) for c in names if c in df.columns])
    summary = parts.groupBy(RANGE_ID).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min_by(row, key).alias("first"),
        F.max_by(row, key).alias("last"),
    )
    # One summary row per non-empty range (at most num_ranges) reaches the
    # driver, which numbers them densely in key order.
    rows = sorted(summary.collect(), key=lambda r: r[RANGE_ID])
    schema = T.StructType(
        [T.StructField("range_id", T.IntegerType(), False)]
        + [f for f in summary.schema.fields if f.name != RANGE_ID]
    )
    return df.sparkSession.createDataFrame(
        [(i, r["n_rows"], r["first"], r["last"]) for i, r in enumerate(rows)], schema
    )
