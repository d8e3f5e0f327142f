"""User reducers over sorted groups that work on many groups at once and may share a group between tasks.

:func:`~sortwright.operators.grouping.reduce_sorted_groups` calls user code for
each group. A :class:`SegmentReducer` gets a whole batch of sorted rows with the
places where groups begin, so that small groups cost no Python call each. It
can also merge the states of two neighbouring segments of a group, so that the
rows of a large group are reduced by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sortwright.operators.grouping import _same_as_previous
from sortwright.operators.sorting import TIEBREAK, input_position
from sortwright.session import parallelism, written_table


class SegmentReducer:
    """Reduces runs of sorted rows to one state each. ``state`` names the state's columns (as DDL)."""

    state: str

    def fold(self, rows, starts) -> Sequence:
        """An array of states per column of ``state``, for the segments of ``rows`` (an Arrow batch) that begin at ``starts``."""
        raise NotImplementedError

    def merge(self, left: tuple, right: tuple) -> tuple:
        """The state of two segments of a group that follow each other."""
        raise NotImplementedError


def reduce_segments(
    df: DataFrame, group: Sequence[str], orders: Sequence[Column], reducer: SegmentReducer, spread: bool = True, num_partitions: int | None = None
) -> DataFrame:
    """The group columns and the state of every group of ``df``, its rows taken in ``orders``.

    With ``spread``, tasks take ranges of (group, order), however few groups
    there are, and states of groups that cross a border are merged afterwards:
    at most two per task. Without it each group lies in one task, which saves
    writing the states when no group is large. Null group keys form a group.
    """
    keys = list(group)
    n = num_partitions or parallelism(df.sparkSession)
    order = [*(F.col(k).asc_nulls_first() for k in keys), *orders]
    if spread:
        order.append(F.col(TIEBREAK).asc())
        placed = input_position(df).repartitionByRange(n, *order)
    else:
        placed = df.repartition(n, *keys)
    key_fields = [df.schema[k] for k in keys]
    state_fields = T._parse_datatype_string(reducer.state).fields
    schema = T.StructType([*key_fields, *state_fields])

    def run(batches):
        import numpy as np
        import pyarrow as pa

        here = TaskContext.get().partitionId()
        types: list = []
        open_row, last_key, at_border = None, None, True

        def emitted(columns, borders):
            return pa.record_batch([*columns, pa.array(borders, pa.int32())], names=[*schema.names, "_border"])

        for batch in batches:
            if not batch.num_rows:
                continue
            fresh = ~np.asarray(_same_as_previous(batch, keys, last_key), bool)
            goes_on = not fresh[0]
            fresh[0] = True
            starts = np.flatnonzero(fresh)
            last_key = tuple(batch.column(k)[batch.num_rows - 1].as_py() for k in keys)
            columns = [batch.column(k).take(pa.array(starts)) for k in keys]
            columns += [x if isinstance(x, pa.Array) else pa.array(x) for x in reducer.fold(batch, starts)]
            types = types or [*(c.type for c in columns[: len(keys)]), *_arrow_types(state_fields)]
            columns = [c.cast(t) for c, t in zip(columns, types)]
            row = lambda i: tuple(c[i].as_py() for c in columns)
            if open_row is not None:
                if goes_on:
                    own = row(0)
                    open_row = (*own[: len(keys)], *reducer.merge(open_row[len(keys) :], own[len(keys) :]))
                    columns = [c.slice(1) for c in columns]
                    if not len(columns[0]):
                        continue
                yield emitted([pa.array([v], t) for v, t in zip(open_row, types)], [here if at_border else None])
                at_border = False
            open_row = row(len(columns[0]) - 1)
            closed = len(columns[0]) - 1
            if closed:
                yield emitted([c.slice(0, closed) for c in columns], [here if at_border else None] + [None] * (closed - 1))
                at_border = False
        if open_row is not None:
            yield emitted([pa.array([v], t) for v, t in zip(open_row, types)], [here])

    states = placed.sortWithinPartitions(*order).mapInArrow(run, T.StructType([*schema.fields, T.StructField("_border", T.IntegerType())]))
    if not spread:
        return states.drop("_border")

    def merged(table):
        import pyarrow as pa

        rows = [tuple(r[c] for c in schema.names) for r in table.sort_by("_border").to_pylist()]
        whole = rows[0]
        for part in rows[1:]:
            whole = (*whole[: len(keys)], *reducer.merge(whole[len(keys) :], part[len(keys) :]))
        return pa.table({c: pa.array([v], table.schema.field(c).type) for c, v in zip(schema.names, whole)})

    states = written_table(states, "segments")
    shared = states.where("_border is not null").groupBy(*keys).applyInArrow(merged, schema)
    return states.where("_border is null").drop("_border").unionAll(shared)


def _arrow_types(fields: Sequence[T.StructField]) -> list:
    from pyspark.sql.pandas.types import to_arrow_type

    return [to_arrow_type(f.dataType) for f in fields]
