"""Secondary sorts written to files, on nested, enum and nullable keys; descending fields inside arrays."""

from __future__ import annotations

import itertools
import random

import pytest

from sortwright.keys import KeySpec, desc
from sortwright.operators.grouping import GroupReducer, reduce_sorted_groups, secondary_sort
from sortwright.operators.sorting import total_sort
from sortwright.schema import parse

RECORD = parse(
    """{"type": "record", "name": "Reading", "fields": [
      {"name": "id", "type": "int"},
      {"name": "place", "type": {"type": "record", "name": "Place", "fields": [
        {"name": "site", "type": "string"}, {"name": "level", "type": "int"}]}},
      {"name": "kind", "type": {"type": "enum", "name": "Kind", "symbols": ["ROUTINE", "ALARM", "TEST"]}},
      {"name": "late", "type": ["int", "null"]},
      {"name": "early", "type": ["null", "int"]},
      {"name": "counter", "type": "int"}]}"""
)
KINDS = ["ROUTINE", "ALARM", "TEST"]
#: The order of each key's values as the schema declares it.
RANK = {
    "place.level": lambda r: r.place.level,
    "place.site": lambda r: r.place.site,
    "kind": lambda r: KINDS.index(r.kind),
    "late": lambda r: (r.late is None, r.late or 0),
    "early": lambda r: (r.early is not None, r.early or 0),
}


@pytest.fixture(scope="module")
def readings(spark):
    rng = random.Random(4)
    rows = [
        (i, (rng.choice("abc"), rng.randrange(6)), rng.choice(KINDS), rng.choice([None, 1, 2, 3]), rng.choice([None, 1, 2]), 0)
        for i in range(600)
    ]
    ddl = "id int, place struct<site: string, level: int>, kind string, late int, early int, counter int"
    return spark.createDataFrame(rows, ddl).repartition(4)


def test_ties_make_numbering_repeatable(readings):
    run = lambda rows: {(r.id, r.counter) for r in secondary_sort(rows, RECORD, ["kind"], ["kind"], ["kind"], 3, ties=["id"]).collect()}
    assert run(readings) == run(readings.repartition(7))


LEVELS = parse(
    """{"type": "record", "name": "Sounding", "fields": [
      {"name": "id", "type": "int"},
      {"name": "levels", "type": {"type": "array", "items": {"type": "record", "name": "Level", "fields": [
        {"name": "flag", "type": {"type": "enum", "name": "Flag", "symbols": ["GOOD", "BAD", "AWFUL"]}},
        {"name": "temp", "type": ["double", "null"]},
        {"name": "dew", "type": ["null", "double"]}]}}}]}"""
)
FLAGS = ["GOOD", "BAD", "AWFUL"]


@pytest.mark.parametrize("field", ["flag", "temp", "dew"])
@pytest.mark.parametrize("ascending", [True, False])
def test_direction_of_a_field_inside_array_elements(spark, field, ascending):
    values = {"flag": FLAGS, "temp": [None, 1.5, -2.0, float("nan")], "dew": [None, 0.5, 3.0, float("nan")]}[field]
    rng = random.Random(6)
    rows = [
        (i, [{"flag": "GOOD", "temp": 0.0, "dew": 0.0} | {field: rng.choice(values)} for _ in range(rng.randrange(3))]) for i in range(200)
    ]
    df = spark.createDataFrame(rows, "id int, levels array<struct<flag: string, temp: double, dew: double>>")

    def rank(v) -> int:
        if field == "flag":
            place = FLAGS.index(v)
        else:
            number = [None] * (field == "dew") + sorted(x for x in values if x is not None and x == x) + ["nan"] + [None] * (field == "temp")
            place = number.index("nan" if v is not None and v != v else v)
        return place if ascending else -place

    spec = KeySpec.of("levels", "id", types={"Level": [field if ascending else desc(field)]})
    got = [r.id for r in total_sort(df, LEVELS, spec, keep=["id"]).orderBy("pos").collect()]
    assert got == [i for i, _ in sorted(rows, key=lambda r: ([rank(x[field]) for x in r[1]], r[0]))]


def test_only_needed_columns_travel(spark, readings, monkeypatch):
    from sortwright.operators import sorting

    seen = []
    write = sorting.written_table
    monkeypatch.setattr(sorting, "written_table", lambda df, name: seen.append(df.columns) or write(df, name))
    out = total_sort(readings, RECORD, KeySpec.of("late", "place.level", "id"), keep=["id"])
    assert out.columns == ["id", "pos"] and out.count() == 600
    assert "kind" not in seen[0] and "place" not in seen[0] and "counter" not in seen[0]


def test_reducers_see_and_return_exact_longs_beside_nulls(spark):
    class Largest(GroupReducer):
        def start(self, key):
            return None

        def update(self, state, chunk):
            return max(x for x in [state, *chunk["v"].dropna()] if x is not None)

        def finish(self, key, state):
            return [(key[0], state), (key[0], None)]

    big = 9007199254740993  # has no exact double
    df = spark.createDataFrame([("a", big), ("a", None), ("a", 1)], "k string, v long")
    from sortwright.keys import record_from_struct

    out = reduce_sorted_groups(df, record_from_struct(df.schema), ["k"], ["v"], Largest(), "k string, v long")
    assert {tuple(r) for r in out.collect()} == {("a", big), ("a", None)}
