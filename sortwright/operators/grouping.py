"""Numbering and reducing groups of sorted records.

The core operator is the secondary sort: partition rows by fields P, sort each
partition by fields S, cut the sorted run into groups of equal G and number each
group's rows 1..n. It runs in one shuffle: rows are routed to their shard,
sorted inside it, and a window over (shard, G) numbers them, which Spark plans
on the already partitioned and sorted data without another exchange.

Groups are runs of adjacent rows. When G's fields lead S, a run is simply every
row of the shard with that G; otherwise (G not a prefix of S) the runs are found
by comparing sorted neighbours, and the result depends on the shard function
and count.

Exact copies are numbered without sorting or windows: rows are counted per
distinct value with partial aggregation, and each value is expanded back into
its copies 1..k. A value with very many copies is expanded in slices spread over
many tasks, so a group of copies as large as a third of the table never lands
in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sortwright.keys import Leaf, ascending_form, materialize, record_from_struct, resolve
from sortwright.operators.sorting import (
    RANGE_ID,
    RANGE_POS,
    TIEBREAK,
    offset_lookup,
    ranged,
    sort_orders,
)
from sortwright.schema import AvroType

SHARD = "shard"

# Copies of one value that a single task expands.
COPIES_PER_SLICE = 1 << 20


def _paths(leaves: Sequence[Leaf]) -> list[str]:
    return [leaf.path for leaf in leaves]


def _is_prefix(group: Sequence[Leaf], sort: Sequence[Leaf]) -> bool:
    g, s = _paths(group), _paths(sort)
    return len(g) <= len(s) and s[: len(g)] == g


def place_in_shards(
    df: DataFrame,
    record: AvroType,
    partition,
    num_shards: int,
    shard: Column | None = None,
) -> DataFrame:
    """Route rows to ``num_shards`` partitions and add the ``shard`` column.

    With ``shard`` given (a column of shard numbers 0..n-1, such as a record
    hash shard) row r lands in partition shard(r) exactly. Otherwise Spark's
    hash of the partition fields decides and ``shard`` is that partition's id.
    """
    return _routed(df, [leaf.expr for leaf in resolve(partition, record, "partition")], num_shards, shard)


def _routed(df: DataFrame, p_exprs: Sequence[Column], num_shards: int, shard: Column | None) -> DataFrame:
    if shard is not None:
        return df.withColumn(SHARD, shard.cast("int")).repartitionById(num_shards, F.col(SHARD))
    if p_exprs:
        placed = df.repartition(num_shards, *p_exprs)
    else:
        placed = df.repartition(num_shards, F.lit(1))
    return placed.withColumn(SHARD, F.spark_partition_id())


def secondary_sort(
    df: DataFrame,
    record: AvroType | None,
    partition,
    sort,
    group,
    num_shards: int,
    shard: Column | None = None,
    counter: str = "counter",
    counter_type: str = "int",
    ties: Sequence[str] = (),
    ranges: int | None = None,
) -> DataFrame:
    """Partition by P, sort by S inside each shard, number each run of equal G.

    Returns every input row with ``shard`` and ``counter`` (1-based place in its
    group), partitioned by shard and sorted by S inside each partition, ready to
    be written one file per shard. Rows tied under S follow the fields ``ties``;
    without those they keep no defined order.
    With ``record`` None the DataFrame's own schema describes the record.

    With ``ranges``, each shard is cut into ranges of G, that many over all
    shards, so that a large shard is sorted by many tasks; partitions then hold
    the ranges in order, and :func:`~sortwright.operators.gathering.gather_shards`
    brings each shard together. This needs G to lead S in ascending order.

    When G's fields lead S in ascending order and the shard is a column (or P
    lies inside G), a window over (shard, G) numbers rows on the partitioned,
    sorted data with no further exchange or sort. Otherwise one vectorised pass
    walks each sorted shard and numbers runs of equal G between neighbours.
    """
    if record is None:
        record = record_from_struct(df.schema)
    s_leaves = resolve(sort, record, "sort")
    g_leaves = resolve(group, record, "group")
    p_leaves = resolve(partition, record, "partition")
    s_leaves += [leaf for leaf in resolve(list(ties), record, "sort") if leaf.path not in _paths(s_leaves)]
    s_leaves, g_leaves = _ascending_group_prefix(df, s_leaves, g_leaves)
    # Rows are routed on the very columns that the window names, or Spark would shuffle again.
    df, (s_leaves, g_leaves, p_leaves), hidden = materialize(df, s_leaves, g_leaves, p_leaves)
    if ranges:
        if not g_leaves or not _is_prefix(g_leaves, s_leaves) or not all(leaf.ascending for leaf in s_leaves[: len(g_leaves)]):
            raise ValueError("shards are cut into ranges only if the group fields lead the sort fields")
        if shard is None:
            shard = F.pmod(F.hash(*[leaf.expr for leaf in p_leaves]), F.lit(num_shards))
        placed = df.withColumn(SHARD, shard.cast("int")).repartitionByRange(ranges, F.col(SHARD), *[leaf.expr for leaf in g_leaves])
    else:
        placed = _routed(df, [leaf.expr for leaf in p_leaves], num_shards, shard)
    return _number_sorted(placed, s_leaves, g_leaves, p_leaves, shard is not None, counter, counter_type).drop(*hidden)


def _ascending_group_prefix(df, s_leaves, g_leaves):
    """Rewrite sort leaves that also lead the group key so that ascending order with
    nulls first is theirs, the order in which a window sorts its partition keys."""
    if not g_leaves or not _is_prefix(g_leaves, s_leaves):
        return s_leaves, g_leaves
    s_out, g_out = list(s_leaves), list(g_leaves)
    for i in range(len(g_leaves)):
        if s_leaves[i].ascending and s_leaves[i].nulls_first is not False:
            continue
        flipped = ascending_form(df, s_leaves[i])
        if flipped is None:
            return s_leaves, g_leaves
        s_out[i] = flipped
        g_out[i] = flipped
    return s_out, g_out


def _number_sorted(placed, s_leaves, g_leaves, p_leaves, by_shard_column, counter, counter_type):
    shard = F.col(SHARD) if by_shard_column else None
    shard_order = [F.col(SHARD).asc()] if shard is not None else []
    orders = shard_order + sort_orders(s_leaves)
    sorted_rows = placed.sortWithinPartitions(*orders)
    g_paths = set(_paths(g_leaves))
    fast = (
        g_leaves
        and _is_prefix(g_leaves, s_leaves)
        and all(leaf.ascending for leaf in s_leaves[: len(g_leaves)])
        and (shard is not None or (p_leaves and set(_paths(p_leaves)) <= g_paths))
    )
    if fast:
        rest = s_leaves[len(g_leaves):]
        part = ([F.col(SHARD)] if shard is not None else []) + [leaf.expr for leaf in g_leaves]
        if rest:
            window = Window.partitionBy(*part).orderBy(*sort_orders(rest))
            return sorted_rows.withColumn(counter, F.row_number().over(window).cast(counter_type))
        # Rows of a group tie under S: count them as they flow, which needs no
        # ordering beyond the group's own and so no second sort.
        running = Window.partitionBy(*part).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return sorted_rows.withColumn(counter, F.count(F.lit(1)).over(running).cast(counter_type))
    if not g_leaves:
        place = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
        return sorted_rows.withColumn(counter, (place + F.lit(1)).cast(counter_type))
    return number_local_runs(sorted_rows, [leaf.expr for leaf in g_leaves], counter, counter_type)


RUN = "_run"


def number_local_runs(
    sorted_rows: DataFrame,
    run_key: Sequence[Column],
    counter: str = "counter",
    counter_type: str = "long",
    run_col: str | None = None,
) -> DataFrame:
    """Number rows within runs of equal ``run_key`` in each partition's row order.

    One Arrow pass per partition compares each row's key with its predecessor
    (nulls equal nulls, NaN equals NaN) and carries the open run across
    batches. ``run_col``, if given, receives the 1-based run index inside the
    partition.
    """
    key_names = [f"_rk{i}" for i in range(len(run_key))]
    keyed = sorted_rows.select("*", *[c.alias(n) for c, n in zip(run_key, key_names)])
    replaced = {counter, run_col}
    out_fields = [f for f in sorted_rows.schema.fields if f.name not in replaced]
    out_fields.append(T.StructField(counter, T.LongType(), False))
    if run_col:
        out_fields.append(T.StructField(run_col, T.LongType(), False))
    out_schema = T.StructType(out_fields)
    keep = [f.name for f in sorted_rows.schema.fields if f.name not in replaced]

    def run(batches):
        import numpy as np
        import pyarrow as pa

        last_key = None
        run_id = 0
        count = 0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            same = np.asarray(_same_as_previous(batch, key_names, last_key), dtype=bool)
            fresh = ~same
            idx = np.arange(n, dtype=np.int64)
            runs = run_id + np.cumsum(fresh, dtype=np.int64)
            run_start = np.maximum.accumulate(np.where(fresh, idx, -1))
            counters = np.where(run_start >= 0, idx - run_start + 1, count + idx + 1)
            count = int(counters[-1])
            run_id = int(runs[-1])
            last_key = tuple(batch.column(k)[n - 1].as_py() for k in key_names)
            cols = [batch.column(c) for c in keep] + [pa.array(counters, pa.int64())]
            names = list(keep) + [counter]
            if run_col:
                cols.append(pa.array(runs, pa.int64()))
                names.append(run_col)
            yield pa.RecordBatch.from_arrays(cols, names=names)

    out = keyed.mapInArrow(run, out_schema)
    if counter_type != "long":
        out = out.withColumn(counter, F.col(counter).cast(counter_type))
    return out


def _same_as_previous(batch, key_names: Sequence[str], last_key) -> list[bool]:
    """For each row, whether its key equals the previous row's key."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    n = batch.num_rows
    same = np.ones(n, dtype=bool)
    for j, name in enumerate(key_names):
        col = batch.column(name)
        first_prev = None if last_key is None else last_key[j]
        t = col.type
        if pa.types.is_primitive(t) or pa.types.is_string(t) or pa.types.is_binary(t) \
                or pa.types.is_large_string(t) or pa.types.is_large_binary(t):
            prev = pa.concat_arrays([pa.array([first_prev], type=t), col.slice(0, n - 1)])
            eq = pc.fill_null(pc.equal(col, prev), False)
            both_null = pc.and_(pc.is_null(col), pc.is_null(prev))
            eq = pc.or_(eq, both_null)
            if pa.types.is_floating(t):
                both_nan = pc.and_(pc.fill_null(pc.is_nan(col), False), pc.fill_null(pc.is_nan(prev), False))
                eq = pc.or_(eq, both_nan)
            same &= np.asarray(eq.to_numpy(zero_copy_only=False), dtype=bool)
        else:
            values = col.to_pylist()
            prev_values = [first_prev] + values[:-1]
            same &= np.array([_same_value(a, b) for a, b in zip(values, prev_values)], dtype=bool)
    if last_key is None:
        same[0] = False
    return same.tolist()


def expand_counts(
    counted: DataFrame,
    cols: Sequence[str],
    count_col: str,
    counter: str = "counter",
    start: str | None = None,
    copies_per_slice: int = COPIES_PER_SLICE,
) -> DataFrame:
    """Turn one row per value with a count k into k rows numbered start+1..start+k.

    Counts are cut into slices of at most ``copies_per_slice``, which are spread
    round the cluster before expanding, so no single task emits a hot value's
    copies alone.
    """
    base = F.col(start).cast("long") if start else F.lit(0).cast("long")
    last_slice = F.floor((F.col("_k") - 1) / copies_per_slice).cast("long")
    slices = counted.select(*cols, F.col(count_col).cast("long").alias("_k"), base.alias("_base")).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), last_slice)).alias("_slice")
    )
    first = F.col("_slice") * copies_per_slice + 1
    last = F.least(F.col("_k"), (F.col("_slice") + 1) * copies_per_slice)
    return slices.repartition(F.col("_slice"), *[F.col(c) for c in cols]).select(
        *cols, F.explode(F.sequence(F.col("_base") + first, F.col("_base") + last)).alias(counter)
    )


def number_copies(df: DataFrame, cols: Sequence[str] | None = None, counter: str = "counter",
                  counter_type: str = "int", copies_per_slice: int = COPIES_PER_SLICE) -> DataFrame:
    """Number exact copies: each distinct row of ``cols`` gets counters 1..k.

    Counting runs with map-side partial aggregation, so only one row per
    distinct value per task is shuffled; copies are then expanded back (see
    :func:`expand_counts`). No sort and no window is needed, and a value with
    very many copies never lands whole in one task.
    """
    cols = list(cols or df.columns)
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    numbered = expand_counts(counted, cols, "_n", counter, copies_per_slice=copies_per_slice)
    return numbered.withColumn(counter, F.col(counter).cast(counter_type))


def number_global_runs(
    df: DataFrame,
    orders: Sequence[Column],
    run_key: Sequence[Column],
    counter: str = "counter",
    pos_col: str = "pos",
    num_ranges: int | None = None,
) -> DataFrame:
    """Number rows inside maximal runs of equal ``run_key`` in one total order.

    Adds ``pos`` (1-based place in the total order) and ``counter`` (1-based
    place in the run). The data is range-partitioned so every task sorts its
    share; runs are numbered inside each range in the same pass, and a run that
    crosses range boundaries continues its count through a carry computed from
    one summary row per range.
    """
    key_names = [f"_runkey{i}" for i in range(len(run_key))]

    def number(ordered: DataFrame) -> DataFrame:
        keyed = ordered.select("*", *[c.alias(n) for c, n in zip(run_key, key_names)])
        return number_local_runs(keyed, [F.col(n) for n in key_names], "_local_counter", "long", RUN)

    r = ranged(df, orders, num_ranges, then=number)
    key_struct = F.struct(*[F.col(n) for n in key_names])
    summary = (
        r.groupBy(RANGE_ID)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min_by(key_struct, RANGE_POS).alias("first_key"),
            F.max_by(key_struct, RANGE_POS).alias("last_key"),
            F.max_by("_local_counter", RANGE_POS).alias("last_run_len"),
            F.max(RUN).alias("runs"),
        )
        .collect()
    )
    offsets, carries = [], []
    by_id = {row[RANGE_ID]: row for row in summary}
    n_ranges = (max(by_id) + 1) if by_id else 0
    acc = 0
    prev_key, prev_tail = None, 0
    for i in range(n_ranges):
        offsets.append(acc)
        row = by_id.get(i)
        if row is None:
            carries.append(0)
            continue
        carry = prev_tail if (prev_tail and _same_value(row["first_key"], prev_key)) else 0
        carries.append(carry)
        acc += row["n"]
        tail = row["last_run_len"] + (carry if row["runs"] == 1 else 0)
        prev_key, prev_tail = row["last_key"], tail
    pos = offset_lookup(offsets, F.col(RANGE_ID)) + F.col(RANGE_POS) + F.lit(1)
    carry_col = offset_lookup(carries, F.col(RANGE_ID))
    out = r.withColumn(pos_col, pos.cast("long")).withColumn(
        counter,
        (F.col("_local_counter") + F.when(F.col(RUN) == 1, carry_col).otherwise(F.lit(0))).cast("long"),
    )
    return out.drop(*key_names, RUN, "_local_counter", RANGE_ID, RANGE_POS, TIEBREAK)


def _same_value(a, b) -> bool:
    """Equality of collected key values where NaN equals NaN, as in grouping."""
    import math

    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b))
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(_same_value(x, y) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_same_value(a[k], b[k]) for k in a)
    return a == b


class GroupReducer:
    """User code run once per group over the group's rows in sort order.

    ``start`` makes a fresh state for a group key, ``update`` folds one chunk
    (a pandas DataFrame of consecutive rows, in order, with Arrow-backed columns) into it and ``finish``
    returns the rows to emit. Chunks arrive as Arrow batches flow, so a group
    is never held in memory whole unless the reducer keeps it.
    """

    def start(self, key: tuple):
        raise NotImplementedError

    def update(self, state, chunk):
        raise NotImplementedError

    def finish(self, key: tuple, state) -> Iterable[tuple]:
        raise NotImplementedError


def reduce_sorted_groups(
    df: DataFrame,
    record: AvroType,
    group,
    sort,
    reducer: GroupReducer,
    schema: T.StructType | str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Run ``reducer`` once per group of equal G over its rows sorted by S.

    Rows are hash-partitioned by G and sorted by (G, S) inside each partition.
    One Arrow pass per partition finds where G changes between neighbours
    (vectorised; nulls equal nulls, NaN equals NaN), hands each group's
    consecutive rows to the reducer chunk by chunk as pandas frames, and
    carries an open group across batch boundaries, so no group is ever
    collected whole.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    g_leaves = resolve(group, record, "group")
    s_leaves = resolve(sort, record, "sort")
    df_keys, (s_leaves,), _ = materialize(df, s_leaves, prefix="_sort")
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    g_names = [f"_g{i}" for i in range(len(g_leaves))]
    keyed = df_keys.select("*", *[leaf.expr.alias(name) for leaf, name in zip(g_leaves, g_names)])
    keyed = keyed.repartition(n, *g_names) if g_names else keyed.repartition(1)
    sorted_rows = keyed.sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in g_names], *sort_orders(s_leaves))
    payload = list(df.columns)
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pandas as pd
        import pyarrow as pa

        def emitted(rows: list):
            return pa.RecordBatch.from_arrays(
                [pa.array(values, f.type) for values, f in zip(zip(*rows), arrow_schema)], schema=arrow_schema
            )

        current_key, state = None, None
        for batch in batches:
            rows: list = []
            n_rows = batch.num_rows
            if n_rows == 0:
                continue
            # Arrow-backed columns keep large integers exact beside nulls.
            frame = batch.select(payload).to_pandas(types_mapper=pd.ArrowDtype)
            if g_names:
                same = np.asarray(_same_as_previous(batch, g_names, current_key), dtype=bool)
            else:
                same = np.ones(n_rows, dtype=bool)
                same[0] = current_key is not None
            starts = [int(i) for i in np.flatnonzero(~same)]
            bounds = ([0] if not starts or starts[0] != 0 else []) + starts + [n_rows]
            for lo, hi in zip(bounds, bounds[1:]):
                if lo == hi:
                    continue
                if not same[lo]:
                    if current_key is not None:
                        rows.extend(reducer.finish(current_key, state))
                    current_key = tuple(batch.column(c)[lo].as_py() for c in g_names)
                    state = reducer.start(current_key)
                state = reducer.update(state, frame.iloc[lo:hi])
            if rows:
                yield emitted(rows)
        if current_key is not None:
            rows = list(reducer.finish(current_key, state))
            if rows:
                yield emitted(rows)

    return sorted_rows.mapInArrow(run, out_schema)
