"""Key specifications: which fields partition, sort and group records.

A key specification lists ordered fields. It can name fields of the top record
(``"station"``), reach nested fields by dotted path (``"foo3.bar2"``) or attach a
list of fields to each record type by name, so that a nested record is ordered by
its own list wherever it appears. Three rules govern the lists:

* the first listed field that differs decides;
* a nested record whose type has no list of its own compares equal for every
  value, so it contributes nothing;
* directions multiply: a descending parent reverses its descending children.

``resolve`` walks an Avro record schema and turns a specification into a flat
list of :class:`Leaf` objects, each a Spark ``Column`` plus a direction and a
null placement. Sorting uses them as sort orders, partitioning and grouping use
the bare expressions. Typed values become comparable columns that Spark orders
natively: enums by symbol position, unions by branch position then value, arrays
element by element, strings and bytes by unsigned bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sortwright.schema import AvroType, Field


class KeySpecError(ValueError):
    """A key specification that cannot be applied to a schema."""


@dataclass(frozen=True)
class OrderedField:
    """A field name (or dotted path) and its direction."""

    name: str
    ascending: bool = True


def asc(name: str) -> OrderedField:
    return OrderedField(name, True)


def desc(name: str) -> OrderedField:
    return OrderedField(name, False)


FieldLike = Union[str, OrderedField, tuple, Column]


def _as_ordered(item: FieldLike) -> OrderedField | tuple[Column, bool]:
    if isinstance(item, OrderedField):
        return item
    if isinstance(item, str):
        return OrderedField(item, True)
    if isinstance(item, Column):
        return (item, True)
    if isinstance(item, tuple) and len(item) == 2:
        name, ascending = item
        if isinstance(name, Column):
            return (name, bool(ascending))
        return OrderedField(str(name), bool(ascending))
    raise KeySpecError(f"cannot read key field {item!r}")


@dataclass(frozen=True)
class KeySpec:
    """Ordered key fields for the top record and, optionally, per record type.

    ``mode`` is ``"fields"`` for explicit lists, ``"schema"`` to follow each
    field's ``order`` attribute (skipping ``ignore``) and ``"all"`` for every
    field ascending in declaration order.
    """

    fields: tuple = ()
    types: dict = field(default_factory=dict)
    mode: str = "fields"

    @classmethod
    def of(cls, *items: FieldLike, types: dict[str, Sequence[FieldLike]] | None = None) -> "KeySpec":
        return cls(
            tuple(_as_ordered(i) for i in items),
            {k: tuple(_as_ordered(i) for i in v) for k, v in (types or {}).items()},
        )

    @classmethod
    def schema_order(cls) -> "KeySpec":
        return cls(mode="schema")

    @classmethod
    def all_fields(cls) -> "KeySpec":
        return cls(mode="all")

    @classmethod
    def empty(cls) -> "KeySpec":
        return cls()

    def is_empty(self) -> bool:
        return self.mode == "fields" and not self.fields and not self.types


def as_spec(spec: "KeySpec | Iterable[FieldLike] | None") -> KeySpec:
    if spec is None:
        return KeySpec.empty()
    if isinstance(spec, KeySpec):
        return spec
    if isinstance(spec, (str, OrderedField, Column)):
        return KeySpec.of(spec)
    return KeySpec.of(*spec)


@dataclass(frozen=True)
class Leaf:
    """One comparable column of a resolved key."""

    expr: Column
    ascending: bool = True
    nulls_first: bool | None = None
    path: str = ""
    computed: bool = False

    def sort_order(self) -> Column:
        nulls_first = self.nulls_first
        if nulls_first is None:
            nulls_first = self.ascending
        if self.ascending:
            return self.expr.asc_nulls_first() if nulls_first else self.expr.asc_nulls_last()
        return self.expr.desc_nulls_first() if nulls_first else self.expr.desc_nulls_last()


def _record_fields(spec: KeySpec, rec: AvroType, top: bool) -> list[tuple[Field, bool]]:
    """The (field, ascending) list that orders a record under ``spec``."""
    if spec.mode == "schema":
        return [(f, f.order == "ascending") for f in rec.fields if f.order != "ignore"]
    if spec.mode == "all":
        return [(f, True) for f in rec.fields]
    listed = spec.types.get(rec.name)
    if listed is None:
        return []
    return [(_lookup(rec, of.name), of.ascending) for of in _check_list(listed, rec)]


def _lookup(rec: AvroType, name: str) -> Field:
    try:
        return rec.field(name)
    except KeyError:
        raise KeySpecError(
            f"unknown field {name!r} in record {rec.name}; fields are {rec.field_names()}"
        ) from None


def _check_list(items: Sequence, rec: AvroType) -> list[OrderedField]:
    seen: set[str] = set()
    out = []
    for of in items:
        if not isinstance(of, OrderedField):
            raise KeySpecError("per-type key lists take field names, not columns")
        if of.name in seen:
            raise KeySpecError(f"field {of.name!r} is listed twice in the key of {rec.name}")
        seen.add(of.name)
        out.append(of)
    return out


def _top(name: str, base: Column | None) -> Column:
    return F.col(name) if base is None else base.getField(name)


def _walk_path(rec: AvroType, path: str, base: Column | None = None) -> tuple[Column, AvroType]:
    parts = path.split(".")
    t = rec
    col: Column | None = None
    for i, part in enumerate(parts):
        holder = t
        if holder.kind == "union" and holder.is_nullable_union:
            holder = holder.non_null_branches()[0][1]
        if holder.kind != "record":
            raise KeySpecError(f"{'.'.join(parts[:i])!r} is not a record, so {path!r} cannot be reached")
        f = _lookup(holder, part)
        col = _top(f.name, base) if col is None else col.getField(f.name)
        t = f.type
    return col, t


def resolve(
    spec: "KeySpec | Iterable[FieldLike] | None",
    record: AvroType,
    role: str = "key",
    base: Column | None = None,
) -> list[Leaf]:
    """Resolve a specification against a record schema into comparable leaves.

    ``base`` is a struct column holding the record; by default the record's
    fields are the DataFrame's top-level columns. Raises
    :class:`KeySpecError` for unknown fields, fields listed twice, map fields
    and types whose order cannot be recovered, before any data is read.
    """
    spec = as_spec(spec)
    if record.kind != "record":
        raise KeySpecError("keys resolve against a record schema")
    if spec.mode != "fields":
        leaves: list[Leaf] = []
        for f, fasc in _record_fields(spec, record, True):
            leaves += _leaves(_top(f.name, base), f.type, fasc, spec, f.name, role)
        return leaves
    items = spec.fields
    if not items and record.name in spec.types:
        items = tuple(_check_list(spec.types[record.name], record))
    seen: set[str] = set()
    leaves = []
    for item in items:
        if isinstance(item, tuple):
            col, ascending = item
            leaves.append(Leaf(col, ascending, None, str(col), computed=True))
            continue
        if item.name in seen:
            raise KeySpecError(f"field {item.name!r} is listed twice in the {role} key")
        seen.add(item.name)
        col, t = _walk_path(record, item.name, base)
        leaves += _leaves(col, t, item.ascending, spec, item.name, role)
    return leaves


def _enum_position(col: Column, symbols: Sequence[str]) -> Column:
    from sortwright.functions.ordering import enum_position

    return enum_position(col, symbols)


def _leaves(col: Column, t: AvroType, ascending: bool, spec: KeySpec, path: str, role: str) -> list[Leaf]:
    k = t.kind
    if k == "map":
        raise KeySpecError(f"map field {path!r} cannot be a {role} key; maps are payload only")
    if k in ("boolean", "int", "long", "float", "double", "string", "bytes", "fixed", "null"):
        return [Leaf(col, ascending, None, path)]
    if k == "enum":
        return [Leaf(_enum_position(col, t.symbols), ascending, None, path, computed=True)]
    if k == "record":
        out: list[Leaf] = []
        for f, fasc in _record_fields(spec, t, False):
            out += _leaves(col.getField(f.name), f.type, ascending == fasc, spec, f"{path}.{f.name}", role)
        return out
    if k == "array":
        key = _array_key(col, t.items, spec, path, role)
        return [Leaf(key, ascending, None, path, computed=key is not col)]
    if k == "union":
        null_at = t.null_index
        others = t.non_null_branches()
        if len(others) == 1:
            (idx, inner), = others
            inner_leaves = _leaves(col, inner, ascending, spec, path, role)
            null_first_ascending = null_at < idx
            if len(inner_leaves) == 1 and inner.kind != "record":
                leaf = inner_leaves[0]
                nulls_first = null_first_ascending if ascending else not null_first_ascending
                return [Leaf(leaf.expr, leaf.ascending, nulls_first, path, leaf.computed)]
            branch = F.when(col.isNull(), F.lit(null_at)).otherwise(F.lit(idx))
            return [Leaf(branch, ascending, None, f"{path}#branch", True)] + inner_leaves
        kinds = {b.kind for _, b in others}
        if kinds in ({"int", "long"}, {"float", "double"}):
            raise KeySpecError(
                f"union field {path!r} mixes numeric branches, which Spark reads as one type; "
                "its branch cannot be recovered for ordering"
            )
        cases = None
        for j, (idx, _) in enumerate(others):
            cond = col.isNotNull() & col.getField(f"member{j}").isNotNull()
            cases = F.when(cond, F.lit(idx)) if cases is None else cases.when(cond, F.lit(idx))
        branch = cases.otherwise(F.lit(null_at if null_at is not None else -1))
        out = [Leaf(branch, ascending, None, f"{path}#branch", True)]
        for j, (_, b) in enumerate(others):
            out += _leaves(col.getField(f"member{j}"), b, ascending, spec, f"{path}.member{j}", role)
        return out
    raise KeySpecError(f"field {path!r} of type {k} cannot be a key")


_HEX = "0123456789ABCDEF"
_HEX_FLIPPED = "FEDCBA9876543210"


def _inverted(x: Column, t: AvroType, path: str, nulls_first: bool = False) -> Column:
    """A value whose ascending order is the descending order of ``x``.

    Used inside array elements, where one array column has one direction.
    """
    k = t.kind
    null_rank = (x.isNotNull() if nulls_first else x.isNull()).alias("n")
    if k in ("int", "long"):
        v = F.bitwise_not(x)
    elif k == "boolean":
        v = ~x
    elif k in ("float", "double"):
        return F.struct(null_rank, (~F.isnan(x)).alias("nan"), (-x).alias("v"))
    elif k == "enum":
        v = -x  # the leaf already holds the symbol's position
    elif k in ("string", "bytes", "fixed"):
        raw = F.encode(x, "UTF-8") if k == "string" else x
        v = F.concat(F.translate(F.hex(raw), _HEX, _HEX_FLIPPED), F.lit("G"))
    else:
        raise KeySpecError(f"descending {k} field {path!r} inside array elements is not supported")
    return F.struct(null_rank, v.alias("v"))


def _array_key(col: Column, items: AvroType, spec: KeySpec, path: str, role: str) -> Column:
    """Map an array to an array of element keys that Spark compares element-wise."""
    k = items.kind
    if k in ("boolean", "int", "long", "float", "double", "string", "bytes", "fixed"):
        return col
    if k == "map":
        raise KeySpecError(f"array of maps {path!r} cannot be a {role} key")

    def element_key(x: Column) -> Column:
        leaves = _leaves(x, items, True, spec, f"{path}[]", role)
        if not leaves:
            return F.lit(0)
        parts = []
        for i, leaf in enumerate(leaves):
            e = leaf.expr
            if not leaf.ascending:
                e = _inverted(e, _leaf_type(items, leaf, path), path, bool(leaf.nulls_first))
            elif leaf.nulls_first is False:
                e = F.struct(e.isNull().alias("n"), e.alias("v"))
            parts.append(e.alias(f"k{i}"))
        return F.struct(*parts)

    return F.transform(col, element_key)


def _leaf_type(items: AvroType, leaf: Leaf, path: str) -> AvroType:
    """The Avro type under a leaf path inside an array element."""
    rel = leaf.path[len(f"{path}[]"):].lstrip(".")
    t = items
    for part in [p for p in rel.split(".") if p]:
        if "#" in part:
            return AvroType("int")
        if t.kind == "union":
            t = t.non_null_branches()[0][1]
        if part.startswith("member") and t.kind == "union":
            t = t.non_null_branches()[int(part[6:])][1]
        else:
            t = t.field(part).type
    if t.kind == "union":
        t = t.non_null_branches()[0][1]
    return t


def sort_orders(spec, record: AvroType, role: str = "sort", base: Column | None = None) -> list[Column]:
    return [leaf.sort_order() for leaf in resolve(spec, record, role, base)]


def key_exprs(spec, record: AvroType, role: str = "group", base: Column | None = None) -> list[Column]:
    """Bare key expressions for partitioning and grouping; direction plays no part."""
    return [leaf.expr for leaf in resolve(spec, record, role, base)]


def record_from_struct(st: T.StructType, name: str = "Record") -> AvroType:
    """Describe a Spark schema as a record so plain DataFrames can use key specs.

    Nullable fields sort with nulls first ascending, Spark's default.
    """
    from sortwright.schema import Field as SField

    def conv(dt: T.DataType, nm: str) -> AvroType:
        if isinstance(dt, T.StructType):
            return AvroType(
                "record",
                name=nm,
                fields=tuple(SField(f.name, conv(f.dataType, f.name[:1].upper() + f.name[1:])) for f in dt.fields),
            )
        if isinstance(dt, T.ArrayType):
            return AvroType("array", items=conv(dt.elementType, nm + "Item"))
        if isinstance(dt, T.MapType):
            return AvroType("map", values=conv(dt.valueType, nm + "Value"))
        simple = {
            T.BooleanType: "boolean",
            T.IntegerType: "int",
            T.ShortType: "int",
            T.ByteType: "int",
            T.LongType: "long",
            T.FloatType: "float",
            T.DoubleType: "double",
            T.StringType: "string",
            T.BinaryType: "bytes",
        }
        for cls, kind in simple.items():
            if isinstance(dt, cls):
                return AvroType(kind)
        # Dates, timestamps and decimals order natively in Spark.
        return AvroType("long")

    return conv(st, name)


def materialize(df, *leaf_lists: Sequence[Leaf], prefix: str = "_key"):
    """Compute each computed or nested leaf once per row as a hidden column.

    Spark's sort evaluates sort expressions inside every comparison, so a
    derived key (an encoding, an enum position, an array transform) is worth
    computing once before the shuffle; nested fields become plain columns too,
    so that sorts and windows name the same attribute. Leaves with the same
    path share one column. Returns the widened DataFrame, the rewritten leaf lists and the
    hidden column names.
    """
    from dataclasses import replace

    names: dict[str, str] = {}
    cols = []
    out_lists = []
    for leaves in leaf_lists:
        out = []
        for leaf in leaves:
            if not leaf.computed and "." not in leaf.path:
                out.append(leaf)
                continue
            name = names.get(leaf.path)
            if name is None:
                name = f"{prefix}{len(names)}"
                names[leaf.path] = name
                cols.append(leaf.expr.alias(name))
            out.append(replace(leaf, expr=F.col(name), computed=False))
        out_lists.append(out)
    widened = df.select("*", *cols) if cols else df
    return widened, out_lists, list(names.values())


def ascending_form(df, leaf: Leaf) -> Leaf | None:
    """An ascending leaf, nulls first, whose order equals ``leaf``'s, or None.

    Integers use ``~x`` and booleans ``not x``; strings and bytes complement the
    hex digits of their bytes and append a terminator, so a longer value with
    the same prefix still comes first. Nulls keep their place. An ascending
    leaf of any type only has its nulls ranked.
    Other types (floats, structs, arrays) return None.
    """
    if leaf.ascending:
        ranked = F.struct(leaf.expr.isNull().alias("n"), leaf.expr.alias("v"))
        return Leaf(ranked, True, None, f"{leaf.path}#last", True) if leaf.nulls_first is False else leaf
    dt = df.select(leaf.expr.alias("k")).schema["k"].dataType
    x = leaf.expr
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        inv = F.bitwise_not(x)
    elif isinstance(dt, T.BooleanType):
        inv = ~x
    elif isinstance(dt, (T.StringType, T.BinaryType)):
        raw = F.encode(x, "UTF-8") if isinstance(dt, T.StringType) else x
        inv = F.concat(F.translate(F.hex(raw), _HEX, _HEX_FLIPPED), F.lit("G"))
    else:
        return None
    # A struct is never null, so the window's nulls-first ordering leaves the place of nulls alone.
    flipped = F.struct((x.isNotNull() if leaf.nulls_first else x.isNull()).alias("n"), inv.alias("v"))
    return Leaf(flipped, True, None, f"{leaf.path}#desc", True)
