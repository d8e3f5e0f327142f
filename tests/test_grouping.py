"""Numbering and reducing operators against brute-force Python on small rows built here."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import functions as F

from sortwright.keys import KeySpec, desc
from sortwright.operators.grouping import (
    GroupReducer,
    number_copies,
    number_global_runs,
    reduce_sorted_groups,
    secondary_sort,
)
from sortwright.operators.sorting import with_global_position
from sortwright.plans import weather_jobs as J

DDL = "station string, time bigint, temp int, counter int"


def _readings(n: int, seed: int):
    rnd = random.Random(seed)
    stations = ["A", "B", "C", "hub", " pad", "é"]
    # Mostly one hot station, to mimic skew; odd values included.
    rows = []
    for _ in range(n):
        s = "hub" if rnd.random() < 0.4 else rnd.choice(stations)
        rows.append((s, rnd.randint(0, 5), rnd.choice([-9999, 0, 1, 2, 3, 3]), rnd.choice([0, 0, 1])))
    return rows


def test_number_copies_matches_counts_including_sliced_values(spark):
    rows = [("x", 1)] * 37 + [("y", 2)] * 3 + [("z", 3)]
    df = spark.createDataFrame(rows, "a string, b int")
    out = number_copies(df, ["a", "b"], copies_per_slice=5).collect()
    got = defaultdict(list)
    for r in out:
        got[(r.a, r.b)].append(r.counter)
    assert {k: sorted(v) for k, v in got.items()} == {
        ("x", 1): list(range(1, 38)), ("y", 2): [1, 2, 3], ("z", 3): [1]
    }


def test_global_positions_are_a_permutation_in_order(spark):
    rows = _readings(3000, 1)
    df = spark.createDataFrame(rows, DDL)
    out = with_global_position(df, [F.col("station").asc(), F.col("time").asc(), F.col("temp").asc()], num_ranges=7)
    got = sorted((r.pos, r.station, r.time, r.temp) for r in out.collect())
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    keys = [g[1:] for g in got]
    assert keys == sorted(keys)


def test_global_runs_match_a_sequential_scan(spark):
    rows = _readings(4000, 2)
    df = spark.createDataFrame(rows, DDL)
    orders = [F.col("station").asc(), F.col("time").asc(), F.col("temp").asc()]
    out = number_global_runs(df, orders, [F.col("temp")], num_ranges=9).collect()
    got = sorted((r.pos, r.station, r.time, r.temp, r.counter) for r in out)
    expect, prev, count = [], object(), 0
    for i, (s, t, tp, _) in enumerate(sorted(rows, key=lambda r: (r[0].encode(), r[1], r[2]))):
        count = count + 1 if tp == prev else 1
        prev = tp
        expect.append((i + 1, s, t, tp, count))
    assert got == expect


def test_adjacent_runs_inside_shards_match_brute_force(spark):
    rows = _readings(2000, 3)
    df = spark.createDataFrame(rows, DDL)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        out = secondary_sort(
            df, J.WEATHER_NO_IGNORE, [], ["station", "time", "temp"], ["temp"], 1
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    got = [(r.station, r.time, r.temp, r.counter) for r in out]
    keys = [g[:3] for g in got]
    assert keys == sorted(keys, key=lambda k: (k[0].encode(), k[1], k[2]))
    prev, count = object(), 0
    for s, t, tp, c in got:
        count = count + 1 if tp == prev else 1
        prev = tp
        assert c == count


def test_secondary_sort_with_descending_field_numbers_groups(spark):
    rows = [(f1, f2, (b1, b2)) for f1 in (0, 1) for f2 in ("a", "b") for b1 in (3, 1, 2) for b2 in (0, 0)]
    df = spark.createDataFrame(rows, "foo1 int, foo2 string, foo3 struct<bar1: int, bar2: int>")
    from sortwright.plans.record_queries import FOO

    out = secondary_sort(df, FOO, ["foo2"], KeySpec.of("foo2", desc("foo1"), "foo3.bar1"), ["foo2", "foo1"], 3)
    groups = defaultdict(list)
    for r in out.collect():
        groups[(r.foo2, r.foo1)].append((r.foo3.bar1, r.counter))
    for members in groups.values():
        assert sorted(c for _, c in members) == list(range(1, len(members) + 1))
        by_counter = [b for b, _ in sorted(members, key=lambda m: m[1])]
        assert by_counter == sorted(by_counter)


def test_reduce_sorted_groups_sees_each_group_once_in_order(spark):
    class TempList(GroupReducer):
        """Collects a group's temps in the order they arrive."""

        def start(self, key):
            return []

        def update(self, state, chunk: pd.DataFrame):
            state.extend(int(t) for t in chunk["temp"])
            return state

        def finish(self, key, state):
            return [(key[0], int(key[1]), state, len(state))]

    rows = _readings(3000, 4)
    df = spark.createDataFrame(rows, DDL)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        out = reduce_sorted_groups(
            df, J.WEATHER_NO_IGNORE, ["station", "time"], ["temp"], TempList(),
            "station string, time bigint, temps array<int>, n bigint", num_partitions=4,
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = defaultdict(list)
    for s, t, tp, _ in rows:
        want[(s, t)].append(tp)
    got = {(r.station, r.time): list(r.temps) for r in out}
    assert len(out) == len(got)
    assert got == {k: sorted(v) for k, v in want.items()}
    assert Counter(r.n for r in out) == Counter(len(v) for v in want.values())


def test_plain_dataframes_need_no_schema(spark):
    from sortwright import secondary_sort as sort_groups
    from sortwright import total_sort

    df = spark.createDataFrame([("b", 2), ("a", 9), ("b", 1), ("a", 3)], "k string, v int")
    numbered = {(r.k, r.v): r.counter for r in sort_groups(df, None, ["k"], ["k", "v"], ["k"], 2).collect()}
    assert numbered == {("a", 3): 1, ("a", 9): 2, ("b", 1): 1, ("b", 2): 2}
    ranked = {r.v: r.pos for r in total_sort(df, None, KeySpec.of(desc("v"))).collect()}
    assert ranked == {9: 1, 3: 2, 2: 3, 1: 4}
