"""Segment reducers: states of groups, whole or shared between tasks, against plain reductions."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sortwright.operators.segments import SegmentReducer, reduce_segments


def digits() -> SegmentReducer:
    class Digits(SegmentReducer):
        """Reads a group's values in order as one number, which no order but the right one gives."""

        state = "number string, rows bigint"

        def fold(self, rows, starts):
            values, ends = rows["v"].to_pylist(), [*starts[1:], rows.num_rows]
            return ["".join(str(v) for v in values[a:b]) for a, b in zip(starts, ends)], np.subtract(ends, starts)

        def merge(self, left, right):
            return left[0] + right[0], left[1] + right[1]

    return Digits()


@pytest.fixture()
def small_batches(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "7")
    yield
    spark.conf.set(setting, before)


@pytest.mark.parametrize("spread", [True, False])
@pytest.mark.parametrize("tasks", [1, 6])
def test_states_of_all_groups(spark, small_batches, spread, tasks):
    rng = random.Random(tasks)
    # the group "hub" holds half of all rows; some groups have one row
    rows = [(rng.choice(["hub", "hub", "hub", "a", None, "", f"g{i}"]), rng.choice([1, None]), t, t % 10) for i, t in enumerate(rng.sample(range(5000), 600))]
    df = spark.createDataFrame(rows, "g string, h int, t int, v int").repartition(3)
    got = reduce_segments(df, ["g", "h"], [F.col("t").desc()], digits(), spread, tasks).collect()
    want = defaultdict(list)
    for g, h, t, v in sorted(rows, key=lambda r: -r[2]):
        want[g, h].append(v)
    assert len(got) == len(want)
    assert {(r.g, r.h): (r.number, r.rows) for r in got} == {k: ("".join(map(str, v)), len(v)) for k, v in want.items()}


def test_a_large_group_is_shared_between_tasks(spark):
    df = spark.range(4000).select(F.lit("hub").alias("g"), (F.col("id") % 10).cast("int").alias("v"), F.spark_partition_id().alias("p"))

    class Tasks(SegmentReducer):
        state = "tasks bigint"

        def fold(self, rows, starts):
            return [np.ones(len(starts), int)]

        def merge(self, left, right):
            return (left[0] + right[0],)

    assert reduce_segments(df, ["g"], [F.col("v").asc()], Tasks(), num_partitions=8).first().tasks == 8


def test_no_rows(spark):
    df = spark.createDataFrame([], "g string, v int")
    assert reduce_segments(df, ["g"], [F.col("v").asc()], digits()).collect() == []
