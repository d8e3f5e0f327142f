"""Sorting by key specifications against a Python comparator written from the rules."""

from __future__ import annotations

import functools
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sortwright import schema as S
from sortwright.keys import KeySpec, OrderedField, resolve
from sortwright.operators.grouping import number_global_runs

FOO = S.load("foo")
FOO_DDL = "id int, foo1 int, foo2 string, foo3 struct<bar1: int, bar2: int>"

# Strings mixing case, spaces, accents, U+FF5E and a character above U+FFFF.
TEXT = st.lists(st.sampled_from(["a", "B", " ", "\u00e9", "e\u0301", "\uff5e", "\U0001f300", "z"]), max_size=4).map("".join)
ROWS = st.lists(
    st.tuples(st.integers(-3, 3), TEXT, st.integers(0, 2), st.integers(0, 2)), min_size=1, max_size=25
)
FIELD_LISTS = st.lists(st.sampled_from(["foo1", "foo2", "foo3"]), unique=True, min_size=1, max_size=3)
BAR_LISTS = st.one_of(st.none(), st.lists(st.sampled_from(["bar1", "bar2"]), unique=True, max_size=2))


def _sign(a, b) -> int:
    return (a > b) - (a < b)


def _compare(x, y, fields, bar) -> int:
    """The rules: first differing listed field decides; strings by UTF-8 bytes;
    a nested record without a list ties; directions multiply."""
    for name, asc in fields:
        if name == "foo3":
            if bar is None:
                continue
            for bname, basc in bar:
                c = _sign(x[2][bname], y[2][bname])
                if c:
                    return c if asc == basc else -c
            continue
        a, b = (x[0], y[0]) if name == "foo1" else (x[1].encode(), y[1].encode())
        c = _sign(a, b)
        if c:
            return c if asc else -c
    return 0


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, names=FIELD_LISTS, dirs=st.lists(st.booleans(), min_size=3, max_size=3),
       bar=BAR_LISTS, bar_dirs=st.lists(st.booleans(), min_size=2, max_size=2))
def test_spec_order_matches_python_comparator(spark, rows, names, dirs, bar, bar_dirs):
    fields = [(n, d) for n, d in zip(names, dirs)]
    bar_fields = None if bar is None else [(b, d) for b, d in zip(bar, bar_dirs)]
    types = {} if bar_fields is None else {"Bar": [OrderedField(b, d) for b, d in bar_fields]}
    spec = KeySpec.of(*[OrderedField(n, d) for n, d in fields], types=types)
    data = [(i, f1, f2, (b1, b2)) for i, (f1, f2, b1, b2) in enumerate(rows)]
    df = spark.createDataFrame(data, FOO_DDL)
    leaves = resolve(spec, FOO)
    got = [(r.foo1, r.foo2, {"bar1": r.foo3.bar1, "bar2": r.foo3.bar2})
           for r in df.orderBy(*[leaf.sort_order() for leaf in leaves] + ["id"]).collect()]
    for a, b in zip(got, got[1:]):
        assert _compare(a, b, fields, bar_fields) <= 0, (a, b, fields, bar_fields)


LAYER_DDL = "id int, layers array<struct<height: int, cover: string>>"
LAYER_SCHEMA = S.parse(
    '{"type":"record","name":"Obs","fields":[{"name":"id","type":"int"},'
    '{"name":"layers","type":{"type":"array","items":{"type":"record","name":"Layer","fields":['
    '{"name":"height","type":"int"},{"name":"cover","type":"string"}]}}}]}'
)
LAYERS = st.lists(st.tuples(st.integers(-2, 2), st.sampled_from(["", "a", "ab", "b", "é", "\U0001f300"])),
                  max_size=3)


def _cmp_layers(x, y, height_asc: bool, cover_asc: bool, array_asc: bool) -> int:
    for a, b in zip(x, y):
        c = _sign(a[0], b[0])
        c = c if height_asc else -c
        if not c:
            c = _sign(a[1].encode(), b[1].encode())
            c = c if cover_asc else -c
        if c:
            return c if array_asc else -c
    c = _sign(len(x), len(y))
    return c if array_asc else -c


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(LAYERS, min_size=1, max_size=20), height_asc=st.booleans(), cover_asc=st.booleans(),
       array_asc=st.booleans())
def test_mixed_directions_inside_array_elements(spark, rows, height_asc, cover_asc, array_asc):
    spec = KeySpec.of(OrderedField("layers", array_asc),
                      types={"Layer": [OrderedField("height", height_asc), OrderedField("cover", cover_asc)]})
    df = spark.createDataFrame([(i, layers) for i, layers in enumerate(rows)], LAYER_DDL)
    leaves = resolve(spec, LAYER_SCHEMA)
    got = [[(e.height, e.cover) for e in r.layers]
           for r in df.orderBy(*[leaf.sort_order() for leaf in leaves] + ["id"]).collect()]
    for a, b in zip(got, got[1:]):
        assert _cmp_layers(a, b, height_asc, cover_asc, array_asc) <= 0, (a, b)


def test_descending_doubles_inside_arrays_put_nan_first(spark):
    schema = S.parse('{"type":"record","name":"R","fields":[{"name":"v","type":{"type":"array","items":'
                     '{"type":"record","name":"P","fields":[{"name":"x","type":"double"}]}}}]}')
    nan = float("nan")
    rows = [(1, [(1.0,)]), (2, [(nan,)]), (3, [(-0.0,)]), (4, [(0.0,)]), (5, [(2.0,)])]
    df = spark.createDataFrame(rows, "id int, v array<struct<x: double>>")
    spec = KeySpec.of("v", types={"P": [OrderedField("x", False)]})
    out = [r.id for r in df.orderBy(*[leaf.sort_order() for leaf in resolve(spec, schema)] + ["id"]).collect()]
    assert out == [2, 5, 1, 3, 4]


def test_one_run_across_every_range(spark):
    rows = [("s", i, 7, 0) for i in range(500)]
    df = spark.createDataFrame(rows, "station string, time bigint, temp int, counter int")
    out = number_global_runs(df, [F.col("time").asc()], [F.col("temp")], num_ranges=6).collect()
    assert sorted((r.pos, r.counter) for r in out) == [(i + 1, i + 1) for i in range(500)]
    assert not any(math.isnan(float(r.counter)) for r in out)


def test_python_comparator_agrees_with_rules():
    x, y = (5, "bar", {"bar1": 1, "bar2": 2}), (5, "foo", {"bar1": 1, "bar2": 2})
    assert _compare(x, y, [("foo2", True), ("foo1", True)], None) == -1
    assert _compare(x, y, [("foo2", False)], None) == 1
    order = sorted([[1, 2], [1], [], [0, 9, 9]], key=functools.cmp_to_key(
        lambda a, b: _cmp_layers([(v, "") for v in a], [(v, "") for v in b], True, True, True)))
    assert order == [[], [0, 9, 9], [1], [1, 2]]


def test_nan_runs_continue_across_ranges(spark):
    rows = [(i, float("nan") if 100 <= i < 400 else float(i % 3)) for i in range(500)]
    df = spark.createDataFrame(rows, "t bigint, x double")
    out = number_global_runs(df, [F.col("t").asc()], [F.col("x")], num_ranges=6).collect()
    got = {r.t: r.counter for r in out}
    assert [got[i] for i in range(100, 400)] == list(range(1, 301))


PAIRS = st.lists(st.tuples(st.tuples(st.integers(-3, 3), TEXT, st.integers(0, 2), st.integers(0, 2)),
                           st.tuples(st.integers(-3, 3), TEXT, st.integers(0, 2), st.integers(0, 2))),
                 min_size=1, max_size=15)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=PAIRS, names=FIELD_LISTS, dirs=st.lists(st.booleans(), min_size=3, max_size=3),
       bar=BAR_LISTS, bar_dirs=st.lists(st.booleans(), min_size=2, max_size=2))
def test_compare_records_matches_python_comparator(spark, pairs, names, dirs, bar, bar_dirs):
    from sortwright.functions.compare import compare_records

    fields = [(n, d) for n, d in zip(names, dirs)]
    bar_fields = None if bar is None else [(b, d) for b, d in zip(bar, bar_dirs)]
    types = {} if bar_fields is None else {"Bar": [OrderedField(b, d) for b, d in bar_fields]}
    spec = KeySpec.of(*[OrderedField(n, d) for n, d in fields], types=types)
    rec = "struct<foo1: int, foo2: string, foo3: struct<bar1: int, bar2: int>>"
    data = [(i, (a[0], a[1], (a[2], a[3])), (b[0], b[1], (b[2], b[3]))) for i, (a, b) in enumerate(pairs)]
    df = spark.createDataFrame(data, f"id int, x {rec}, y {rec}")
    got = {r.id: r.c for r in df.select("id", compare_records(F.col("x"), F.col("y"), FOO, spec).alias("c")).collect()}
    for i, (a, b) in enumerate(pairs):
        x = (a[0], a[1], {"bar1": a[2], "bar2": a[3]})
        y = (b[0], b[1], {"bar1": b[2], "bar2": b[3]})
        assert got[i] == _compare(x, y, fields, bar_fields), (x, y, fields, bar_fields)


def test_sort_within_partitions_and_key_expressions(spark):
    from sortwright.keys import key_exprs
    from sortwright.operators.sorting import sort_within_partitions

    df = spark.createDataFrame([(2, "b", (1, 2)), (1, "a", (1, 1)), (2, "a", (0, 0))], FOO_DDL.replace("id int, ", ""))
    out = sort_within_partitions(df.coalesce(1), FOO, KeySpec.all_fields()).collect()
    assert [(r.foo1, r.foo2) for r in out] == [(1, "a"), (2, "a"), (2, "b")]
    grouped = df.groupBy(*key_exprs(KeySpec.of("foo3", types={"Bar": ["bar1"]}), FOO)).count().collect()
    assert sorted(r["count"] for r in grouped) == [1, 2]
