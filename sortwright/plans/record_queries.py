"""Queries over Foo records (with a nested Bar), Foo pairs and Ordinal records.

They exercise key specifications: field order by declaration, mixed
directions, nested fields reached by path or by a per-type list, nested
records without a list (which tie), and the reproducible record hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortwright import schema as S
from sortwright.functions.compare import compare_records
from sortwright.functions.hashing import record_hash, shard_of
from sortwright.keys import KeySpec, desc
from sortwright.operators.grouping import number_copies, secondary_sort
from sortwright.operators.partitioning import partition_by_fields, spread_report
from sortwright.session import parallelism
from sortwright.operators.sorting import total_sort, with_global_position
from sortwright.plans import sqlparts as Q
from sortwright.plans.tables import table

FOO = S.load("foo")
ORDINAL = S.load("ordinal")
PARTS = 10

FOO_COLS = ["foo1", "foo2", "foo3"]
ORDINAL_COLS = ["cfield1", "bfield2", "afield3"]

# The three partition field lists of the record-hash checks.
HASH_SPECS = {
    "1": KeySpec.of("foo1"),
    "2": KeySpec.of("foo1", "foo2"),
    "3": KeySpec.of("foo2", "foo3", types={"Bar": ["bar2"]}),
}


def foo(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "foo_records").select(*FOO_COLS)


def ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "ordinal_records").select(*ORDINAL_COLS)


def number_foo_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number exact copies of Foo records, the nested record included."""
    return number_copies(foo(spark, data_dir), FOO_COLS)


def secondary_sort_foo_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition by foo2, sort by (foo2, foo1 descending, foo3.bar1), number within (foo2, foo1)."""
    numbered = secondary_sort(
        foo(spark, data_dir),
        FOO,
        ["foo2"],
        KeySpec.of("foo2", desc("foo1"), "foo3.bar1"),
        ["foo2", "foo1"],
        parallelism(spark),
    )
    return numbered.select(*FOO_COLS, "counter")


def _sorted_foo(spark: SparkSession, data_dir: str, spec) -> DataFrame:
    return total_sort(foo(spark, data_dir), FOO, spec).select(*FOO_COLS, "pos")


def sort_foo_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foo records in ascending order of every field, descending into Bar."""
    return _sorted_foo(spark, data_dir, KeySpec.all_fields())


def sort_foo_mixed_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foo records by foo2 ascending then foo1 descending; foo3 plays no part."""
    return _sorted_foo(spark, data_dir, KeySpec.of("foo2", desc("foo1")))


def sort_foo_nested_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foo by (foo2, foo1, foo3) with Bar by (bar2): a per-record-type specification."""
    return _sorted_foo(
        spark, data_dir, KeySpec(types={"Foo": KeySpec.of("foo2", "foo1", "foo3").fields,
                                        "Bar": KeySpec.of("bar2").fields})
    )


def sort_foo_unspecified_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foo by (foo3, foo1) with no list for Bar: foo3 ties, so foo1 alone orders."""
    return _sorted_foo(spark, data_dir, KeySpec.of("foo3", "foo1"))


def sort_foo_descending_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foo by (foo3 descending, foo1) with Bar by (bar2 descending): bar2 ends up ascending."""
    return _sorted_foo(spark, data_dir, KeySpec.of(desc("foo3"), "foo1", types={"Bar": [desc("bar2")]}))


def partition_foo_by_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition Foo records by (foo1, foo2) into ten and report each key's spread."""
    placed = partition_by_fields(foo(spark, data_dir), FOO, ["foo1", "foo2"], PARTS)
    return spread_report(placed, ["foo1", "foo2"])


def partition_foo_by_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition Foo records by (foo2, foo3.bar2) into ten and report each key's spread."""
    placed = partition_by_fields(foo(spark, data_dir), FOO, ["foo2", "foo3.bar2"], PARTS)
    return spread_report(placed, [F.col("foo2"), F.col("foo3.bar2").alias("bar2")])


def foo_record_hash_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each Foo record's record hash and shard of ten under three field lists."""
    rows = foo(spark, data_dir)
    hashes = [record_hash(FOO, spec).alias(f"h{i}") for i, spec in HASH_SPECS.items()]
    hashed = rows.select(*FOO_COLS, *hashes)
    return hashed.select(
        "*", *[shard_of(F.col(f"h{i}"), PARTS).alias(f"s{i}") for i in HASH_SPECS]
    )


def foo_pairs_same_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of Foo records, whether both land in the same shard of ten."""
    pairs = table(spark, data_dir, "foo_pairs")
    same = [
        (
            shard_of(record_hash(FOO, spec, base=F.col("x")), PARTS)
            == shard_of(record_hash(FOO, spec, base=F.col("y")), PARTS)
        ).alias(f"same{i}")
        for i, spec in HASH_SPECS.items()
    ]
    return pairs.select("pair_id", *same)


# The comparisons of the pair report, in column order.
COMPARE_SPECS = {
    "c1": KeySpec.of("foo1"),
    "c2": KeySpec.of(desc("foo1")),
    "c3": KeySpec.of("foo2", "foo1"),
    "c4": KeySpec.of(desc("foo2"), desc("foo1")),
    "c5": KeySpec.of("foo2", "foo1", "foo3", types={"Bar": ["bar2"]}),
}


def compare_foo_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign of x compared with y for each pair under five key specifications."""
    pairs = table(spark, data_dir, "foo_pairs")
    signs = [compare_records(F.col("x"), F.col("y"), FOO, spec).alias(name) for name, spec in COMPARE_SPECS.items()]
    return pairs.select("pair_id", *signs)


def number_ordinal_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number exact copies of Ordinal records and place them in one total order."""
    numbered = number_copies(ordinal(spark, data_dir), ORDINAL_COLS)
    orders = [F.col(c).asc() for c in ORDINAL_COLS + ["counter"]]
    return with_global_position(numbered, orders).select(*ORDINAL_COLS, "counter", "pos")


def sort_ordinal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal records sorted by declared field order, not by field name."""
    return total_sort(ordinal(spark, data_dir), ORDINAL, KeySpec.all_fields()).select(*ORDINAL_COLS, "pos")


# -- reference statements (DuckDB) for tests --------------------------------------------

FOO_COPIES_SQL = """
SELECT foo1, foo2, foo3, row_number() OVER (PARTITION BY foo1, foo2, foo3)::INTEGER AS counter FROM foo_records
"""

FOO_BY_ALL_FIELDS_SQL = """
SELECT foo1, foo2, foo3, row_number() OVER (ORDER BY foo1, foo2, foo3.bar1, foo3.bar2) AS pos FROM foo_records
"""

FOO1_FOO2_SPREAD_SQL = "SELECT foo1, foo2, count(*) AS n_rows, 1::BIGINT AS n_shards FROM foo_records GROUP BY foo1, foo2"

FOO2_BAR2_SPREAD_SQL = """
SELECT foo2, foo3.bar2 AS bar2, count(*) AS n_rows, 1::BIGINT AS n_shards FROM foo_records GROUP BY foo2, foo3.bar2
"""


def _foo_hashes(x: str) -> tuple[str, str, str]:
    p = f"{x}." if x else ""
    h1 = Q.signed32(Q.fold(f"{p}foo1"))
    h2 = Q.signed32(Q.fold(f"{p}foo1", Q.utf8_hash(f"{p}foo2")))
    h3 = Q.signed32(Q.fold(Q.utf8_hash(f"{p}foo2"), Q.fold(f"{p}foo3.bar2")))
    return h1, h2, h3


_H = _foo_hashes("")

FOO_RECORD_HASHES_SQL = f"""
SELECT foo1, foo2, foo3, h1::INTEGER AS h1, h2::INTEGER AS h2, h3::INTEGER AS h3,
       (abs(h1) % 10)::INTEGER AS s1, (abs(h2) % 10)::INTEGER AS s2, (abs(h3) % 10)::INTEGER AS s3
FROM (SELECT *, {_H[0]} AS h1, {_H[1]} AS h2, {_H[2]} AS h3 FROM foo_records)
"""

_HX, _HY = _foo_hashes("x"), _foo_hashes("y")

FOO_PAIR_SAME_SHARD_SQL = f"""
SELECT pair_id,
       abs({_HX[0]}) % 10 = abs({_HY[0]}) % 10 AS same1,
       abs({_HX[1]}) % 10 = abs({_HY[1]}) % 10 AS same2,
       abs({_HX[2]}) % 10 = abs({_HY[2]}) % 10 AS same3
FROM foo_pairs
"""


def _sign(a: str, b: str) -> str:
    return f"(CASE WHEN {a} < {b} THEN -1 WHEN {a} > {b} THEN 1 ELSE 0 END)"


def _first_nonzero(*signs: str) -> str:
    out = "0"
    for s in reversed(signs):
        out = f"(CASE WHEN {s} <> 0 THEN {s} ELSE {out} END)"
    return out


FOO_PAIR_COMPARISONS_SQL = f"""
SELECT pair_id,
       {_sign('x.foo1', 'y.foo1')}::INTEGER AS c1,
       (-{_sign('x.foo1', 'y.foo1')})::INTEGER AS c2,
       {_first_nonzero(_sign('x.foo2', 'y.foo2'), _sign('x.foo1', 'y.foo1'))}::INTEGER AS c3,
       (-{_first_nonzero(_sign('x.foo2', 'y.foo2'), _sign('x.foo1', 'y.foo1'))})::INTEGER AS c4,
       {_first_nonzero(_sign('x.foo2', 'y.foo2'), _sign('x.foo1', 'y.foo1'),
                       _sign('x.foo3.bar2', 'y.foo3.bar2'))}::INTEGER AS c5
FROM foo_pairs
"""

ORDINAL_COPIES_IN_ORDER_SQL = """
WITH n AS (SELECT cfield1, bfield2, afield3,
                  row_number() OVER (PARTITION BY cfield1, bfield2, afield3)::INTEGER AS counter
           FROM ordinal_records)
SELECT *, row_number() OVER (ORDER BY cfield1, bfield2, afield3, counter) AS pos FROM n
"""

ORDINAL_BY_DECLARED_ORDER_SQL = """
SELECT cfield1, bfield2, afield3, row_number() OVER (ORDER BY cfield1, bfield2, afield3) AS pos FROM ordinal_records
"""
