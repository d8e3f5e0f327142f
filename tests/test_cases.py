"""Hand-written cases: the four jobs on five readings, comparator signs, partitioner
hashes, and the order of every typed key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sortwright import schema as S
from sortwright.functions.compare import compare_records
from sortwright.functions.hashing import natural_key_hash, natural_key_shard, record_hash, shard_of
from sortwright.keys import KeySpec, KeySpecError, desc, resolve
from sortwright.operators.grouping import secondary_sort
from sortwright.plans import weather_jobs as J
from sortwright.sources.avro import write_avro

FOO = S.load("foo")
READINGS = [("SFO", 1, 3, 0), ("IAD", 1, 1, 0), ("SFO", 2, 1, 0), ("SFO", 1, 2, 0), ("SFO", 1, 1, 0)]
WEATHER_DDL = "station string, time bigint, temp int, counter int"


def _job_rows(spark, scratch, job):
    src = f"{scratch}/in"
    write_avro(spark.createDataFrame(READINGS, WEATHER_DDL), src, J.WEATHER_NO_IGNORE)
    out = job(spark, src, f"{scratch}/out", 1)
    return [tuple(r) for r in out.orderBy("pos").select("station", "time", "temp", "counter").collect()]


def test_default_job_numbers_exact_copies(spark, scratch):
    assert _job_rows(spark, scratch, J.default_sort_job) == [
        ("IAD", 1, 1, 1), ("SFO", 1, 1, 1), ("SFO", 1, 2, 1), ("SFO", 1, 3, 1), ("SFO", 2, 1, 1)
    ]


def test_ignores_job_numbers_station_time_groups(spark, scratch):
    rows = _job_rows(spark, scratch, J.ignores_sort_job)
    assert [(r[0], r[1], r[3]) for r in rows] == [
        ("IAD", 1, 1), ("SFO", 1, 1), ("SFO", 1, 2), ("SFO", 1, 3), ("SFO", 2, 1)
    ]
    assert sorted(r[2] for r in rows[1:4]) == [1, 2, 3]


def test_custom_job_numbers_by_temp(spark, scratch):
    assert _job_rows(spark, scratch, J.custom_sort_job) == [
        ("IAD", 1, 1, 1), ("SFO", 1, 1, 1), ("SFO", 1, 2, 2), ("SFO", 1, 3, 3), ("SFO", 2, 1, 1)
    ]


def test_composite_job_numbers_each_station(spark, scratch):
    rows = _job_rows(spark, scratch, J.composite_key_sort_job)
    assert [(r[0], r[1], r[3]) for r in rows] == [
        ("IAD", 1, 1), ("SFO", 1, 1), ("SFO", 1, 2), ("SFO", 1, 3), ("SFO", 2, 4)
    ]
    assert sorted(r[2] for r in rows[1:4]) == [1, 2, 3]


def test_default_numbering_keys_on_incoming_counter(spark):
    df = spark.createDataFrame([("A", 1, 1, 0), ("A", 1, 1, 0), ("A", 1, 1, 5)], WEATHER_DDL)
    out = J.default_numbering(df, 3).select("counter").collect()
    assert sorted(r[0] for r in out) == [1, 1, 2]


def test_groups_are_adjacent_runs_when_not_a_prefix(spark):
    df = spark.createDataFrame(READINGS, WEATHER_DDL)
    out = secondary_sort(df, J.WEATHER_NO_IGNORE, [], ["station", "time", "temp"], ["temp"], 1)
    got = [(r.station, r.time, r.temp, r.counter) for r in out.collect()]
    assert [g[3] for g in got] == [1, 2, 1, 1, 1]
    assert [g[:3] for g in got] == sorted(g[:3] for g in got)


def test_empty_group_list_numbers_the_whole_shard(spark):
    df = spark.createDataFrame(READINGS, WEATHER_DDL)
    out = secondary_sort(df, J.WEATHER_NO_IGNORE, [], ["station", "time", "temp"], [], 1)
    assert [r.counter for r in out.collect()] == [1, 2, 3, 4, 5]


def _foo(f1, f2, b1, b2):
    return (f1, f2, (b1, b2))


FOO_DDL = "foo1 int, foo2 string, foo3 struct<bar1: int, bar2: int>"
FOO_STRUCT = "struct<foo1: int, foo2: string, foo3: struct<bar1: int, bar2: int>>"

# (spec, x, y, sign ascending, sign descending); None where a direction is not stated.
COMPARATOR_CASES = [
    (["foo1"], _foo(5, "foo", 1, 2), _foo(5, "foo", 1, 2), 0, 0),
    (["foo1"], _foo(5, "foo", 1, 2), _foo(5, "bar", 2, 3), 0, None),
    (["foo1"], _foo(5, "foo", 1, 2), _foo(6, "foo", 1, 2), -1, 1),
    (["foo1"], _foo(5, "foo", 1, 2), _foo(4, "foo", 1, 2), 1, -1),
    (["foo2", "foo1"], _foo(5, "foo", 1, 2), _foo(5, "foo", 1, 2), 0, 0),
    (["foo2", "foo1"], _foo(5, "foo", 1, 2), _foo(5, "foo", 2, 3), 0, 0),
    (["foo2", "foo1"], _foo(5, "foo", 1, 2), _foo(6, "foo", 1, 2), -1, 1),
    (["foo2", "foo1"], _foo(5, "bar", 1, 2), _foo(5, "foo", 1, 2), -1, 1),
    (["foo2", "foo1"], _foo(6, "bar", 1, 2), _foo(5, "foo", 1, 2), -1, 1),
]


@pytest.mark.parametrize("fields,x,y,up,down", COMPARATOR_CASES)
def test_comparator_signs(spark, fields, x, y, up, down):
    df = spark.createDataFrame([(x, y)], f"x {FOO_STRUCT}, y {FOO_STRUCT}")
    asc_sign = compare_records(F.col("x"), F.col("y"), FOO, KeySpec.of(*fields))
    desc_sign = compare_records(F.col("x"), F.col("y"), FOO, KeySpec.of(*[desc(f) for f in fields]))
    row = df.select(asc_sign.alias("a"), desc_sign.alias("d")).first()
    assert row.a == up
    if down is not None:
        assert row.d == down


# (partition fields, x, y, same shard of ten, hash of x, hash of y)
PARTITION_CASES = [
    (KeySpec.of("foo1"), _foo(5, "foo", 1, 2), _foo(5, "foo", 1, 2), True, 36, 36),
    (KeySpec.of("foo1"), _foo(5, "foo", 1, 2), _foo(5, "bar", 2, 3), True, 36, 36),
    (KeySpec.of("foo1"), _foo(5, "foo", 1, 2), _foo(6, "foo", 1, 2), False, 36, 37),
    (KeySpec.of("foo1", "foo2"), _foo(5, "foo", 1, 2), _foo(5, "foo", 1, 2), True, 102690, 102690),
    (KeySpec.of("foo1", "foo2"), _foo(5, "foo", 1, 2), _foo(5, "foo", 2, 3), True, 102690, 102690),
    (KeySpec.of("foo1", "foo2"), _foo(5, "foo", 1, 2), _foo(5, "bar", 1, 2), False, 102690, 98415),
    (KeySpec.of("foo1", "foo2"), _foo(5, "foo", 1, 2), _foo(6, "foo", 1, 2), False, 102690, 102721),
    (KeySpec.of("foo1", "foo2"), _foo(5, "foo", 1, 2), _foo(6, "bar", 1, 2), False, 102690, 98446),
    (KeySpec.of("foo2", "foo3", types={"Bar": ["bar2"]}), _foo(5, "foo", 1, 2), _foo(5, "foo", 1, 2), True, 3149788, 3149788),
    (KeySpec.of("foo2", "foo3", types={"Bar": ["bar2"]}), _foo(5, "foo", 1, 2), _foo(5, "foo", 1, 3), False, 3149788, 3149789),
    (KeySpec.of("foo2", "foo3", types={"Bar": ["bar2"]}), _foo(5, "bar", 1, 2), _foo(5, "foo", 1, 2), False, 3017263, 3149788),
    (KeySpec.of("foo2", "foo3", types={"Bar": ["bar2"]}), _foo(5, "bar", 1, 2), _foo(5, "foo", 1, 3), False, 3017263, 3149789),
]


@pytest.mark.parametrize("spec,x,y,same,hx,hy", PARTITION_CASES)
def test_record_hash_partitioner(spark, spec, x, y, same, hx, hy):
    df = spark.createDataFrame([x, y], FOO_DDL)
    h = [r[0] for r in df.select(record_hash(FOO, spec)).collect()]
    assert h == [hx, hy]
    shards = [r[0] for r in df.select(shard_of(record_hash(FOO, spec), 10)).collect()]
    assert (shards[0] == shards[1]) == same


def test_natural_key_shards(spark):
    df = spark.createDataFrame([("SFO",), ("IAD",)], "station string")
    got = {r.station: (r.j, r.shard) for r in df.select(
        "station", natural_key_hash(F.col("station")).alias("j"), natural_key_shard(F.col("station"), 10).alias("shard")
    ).collect()}
    assert got == {"SFO": (82012, 4), "IAD": (72236, 2)}


def test_flagship_station_hash(spark):
    df = spark.createDataFrame([("SFO",)], "station string")
    row = df.select(J.station_hash(F.col("station")).alias("h"), J.station_shard(F.col("station"), 10).alias("s")).first()
    assert (row.h, row.s) == (82043, 3)


def test_declared_position_decides_not_name(spark):
    ordinal = S.load("ordinal")
    df = spark.createDataFrame([(3, 2, 1), (1, 2, 3)], "cfield1 int, bfield2 int, afield3 int")
    out = df.orderBy(*[leaf.sort_order() for leaf in resolve(KeySpec.all_fields(), ordinal)])
    assert [tuple(r) for r in out.collect()] == [(1, 2, 3), (3, 2, 1)]


def _ordered(spark, rows, ddl, schema_json, spec):
    record = S.parse(schema_json)
    df = spark.createDataFrame(rows, ddl)
    orders = [leaf.sort_order() for leaf in resolve(spec, record)] + ["id"]
    return [r.id for r in df.orderBy(*orders).collect()]


def test_unspecified_nested_record_ties(spark):
    df = spark.createDataFrame([_foo(1, "a", 9, 9), _foo(1, "a", 0, 0)], FOO_DDL)
    assert resolve(KeySpec.of("foo3"), FOO) == []
    assert df.count() == 2


def test_descending_parent_reverses_children(spark):
    rows = [(1, _foo(0, "a", 0, 3)), (2, _foo(0, "a", 0, 1)), (3, _foo(0, "a", 0, 2))]
    df = spark.createDataFrame([(i,) + r for i, r in rows], "id int, " + FOO_DDL)
    spec = KeySpec.of(desc("foo3"), types={"Bar": [desc("bar2")]})
    out = df.orderBy(*[leaf.sort_order() for leaf in resolve(spec, FOO)])
    assert [r.id for r in out.collect()] == [2, 3, 1]


def test_strings_in_utf8_and_utf16_order(spark):
    from sortwright.functions.ordering import utf16_key

    df = spark.createDataFrame([(1, "～"), (2, "\U0001f600")], "id int, s string")
    assert [r.id for r in df.orderBy("s").collect()] == [1, 2]
    assert [r.id for r in df.orderBy(utf16_key(F.col("s"))).collect()] == [2, 1]


def test_bytes_are_unsigned_and_prefix_first(spark):
    values = [bytes.fromhex(h) for h in ["80", "7F", "", "7F00", "FF"]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, b binary")
    assert [values[r.id].hex().upper() for r in df.orderBy("b").collect()] == ["", "7F", "7F00", "80", "FF"]


def test_enum_follows_declared_symbols(spark):
    schema = '{"type":"record","name":"E","fields":[{"name":"e","type":{"type":"enum","name":"ZA","symbols":["Z","A"]}}]}'
    assert _ordered(spark, [(1, "A"), (2, "Z")], "id int, e string", schema, ["e"]) == [2, 1]


def test_arrays_compare_element_wise_prefix_first(spark):
    schema = '{"type":"record","name":"R","fields":[{"name":"a","type":{"type":"array","items":"int"}}]}'
    rows = [(1, [1, 2]), (2, [1]), (3, []), (4, [0, 9, 9])]
    assert _ordered(spark, rows, "id int, a array<int>", schema, ["a"]) == [3, 4, 2, 1]


def test_three_branch_union_orders_by_branch_then_value(spark):
    schema = '{"type":"record","name":"R","fields":[{"name":"u","type":["int","null","string"]}]}'
    rows = [(1, (None, "a")), (2, None), (3, (9, None)), (4, (2, None))]
    assert _ordered(spark, rows, "id int, u struct<member0: int, member1: string>", schema, ["u"]) == [4, 3, 2, 1]


def test_nullable_union_null_position_follows_declaration(spark):
    schema = '{"type":"record","name":"R","fields":[{"name":"v","type":["int","null"]}]}'
    assert _ordered(spark, [(1, None), (2, 1)], "id int, v int", schema, ["v"]) == [2, 1]
    assert _ordered(spark, [(1, None), (2, 1)], "id int, v int", schema, [desc("v")]) == [1, 2]


def test_map_keys_are_refused_before_reading(spark):
    obs = S.load("observation")
    with pytest.raises(KeySpecError, match="attrs"):
        resolve(KeySpec.of("attrs"), obs)
    with pytest.raises(KeySpecError, match="stations"):
        resolve(KeySpec.of("stations"), obs)
    with pytest.raises(KeySpecError, match="twice"):
        resolve(KeySpec.of("time", desc("time")), obs)


def test_plain_dataframe_schema_works_as_a_record(spark):
    from sortwright.keys import record_from_struct

    df = spark.createDataFrame([(2, "b", [1]), (1, "b", [2]), (1, "a", [])], "x int, y string, z array<int>")
    record = record_from_struct(df.schema)
    out = df.orderBy(*[leaf.sort_order() for leaf in resolve(KeySpec.of("y", desc("x"), "z"), record)])
    assert [tuple(r) for r in out.collect()] == [(1, "a", []), (2, "b", [1]), (1, "b", [2])]
