"""A small model of Avro record schemas.

Spark's ``StructType`` drops facts that ordering and hashing need: each field's
``order`` attribute, enum symbol order, record type names, defaults and where
``null`` sits inside a union. Jobs therefore carry the Avro schema JSON and this
module turns it into plain Python objects that the key, hash and conform
functions walk.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from importlib import resources
from typing import Any

from pyspark.sql import types as T

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")

# Marks a field that declares no default value.
NO_DEFAULT = object()


class SchemaError(ValueError):
    """Raised for schemas this library cannot use."""


@dataclass(frozen=True)
class AvroType:
    """One Avro type. ``kind`` is a primitive name or record/enum/array/map/fixed/union."""

    kind: str
    name: str | None = None
    fields: tuple["Field", ...] = ()
    symbols: tuple[str, ...] = ()
    items: "AvroType | None" = None
    values: "AvroType | None" = None
    size: int | None = None
    branches: tuple["AvroType", ...] = ()
    json: Any = field(default=None, compare=False, hash=False, repr=False)

    def field(self, name: str) -> "Field":
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def is_nullable_union(self) -> bool:
        """A union of null and exactly one other type."""
        return self.kind == "union" and len(self.branches) == 2 and any(
            b.kind == "null" for b in self.branches
        )

    @property
    def null_index(self) -> int | None:
        for i, b in enumerate(self.branches):
            if b.kind == "null":
                return i
        return None

    def non_null_branches(self) -> list[tuple[int, "AvroType"]]:
        return [(i, b) for i, b in enumerate(self.branches) if b.kind != "null"]


@dataclass(frozen=True)
class Field:
    name: str
    type: AvroType
    order: str = "ascending"
    default: Any = NO_DEFAULT

    @property
    def has_default(self) -> bool:
        return self.default is not NO_DEFAULT


def parse(schema: str | dict | list) -> AvroType:
    """Parse Avro schema JSON (text or decoded) into an ``AvroType``."""
    if isinstance(schema, str) and schema.lstrip()[:1] in "{[":
        schema = json.loads(schema)
    named: dict[str, AvroType] = {}
    return _parse(schema, named)


def _short(name: str) -> str:
    return name.rsplit(".", 1)[-1]


def _parse(js: Any, named: dict[str, AvroType]) -> AvroType:
    if isinstance(js, str):
        if js in PRIMITIVES:
            return AvroType(js, json=js)
        if _short(js) in named:
            return named[_short(js)]
        raise SchemaError(f"unknown type name {js!r}")
    if isinstance(js, list):
        return AvroType("union", branches=tuple(_parse(b, named) for b in js), json=js)
    if not isinstance(js, dict):
        raise SchemaError(f"cannot read schema fragment {js!r}")
    kind = js.get("type")
    if isinstance(kind, (dict, list)):
        return _parse(kind, named)
    if kind in PRIMITIVES:
        return AvroType(kind, json=js)
    if kind == "record" or kind == "error":
        name = _short(js["name"])
        fields = []
        for f in js.get("fields", []):
            order = f.get("order", "ascending")
            if order not in ("ascending", "descending", "ignore"):
                raise SchemaError(f"field {f['name']!r} has unknown order {order!r}")
            fields.append(
                Field(f["name"], _parse(f["type"], named), order, f.get("default", NO_DEFAULT))
            )
        rec = AvroType("record", name=name, fields=tuple(fields), json=js)
        named[name] = rec
        return rec
    if kind == "enum":
        t = AvroType("enum", name=_short(js["name"]), symbols=tuple(js["symbols"]), json=js)
        named[t.name] = t
        return t
    if kind == "fixed":
        t = AvroType("fixed", name=_short(js["name"]), size=int(js["size"]), json=js)
        named[t.name] = t
        return t
    if kind == "array":
        return AvroType("array", items=_parse(js["items"], named), json=js)
    if kind == "map":
        return AvroType("map", values=_parse(js["values"], named), json=js)
    if isinstance(kind, str) and _short(kind) in named:
        return named[_short(kind)]
    raise SchemaError(f"unsupported schema type {kind!r}")


def to_json(t: AvroType) -> str:
    """The schema JSON text, as given, for writer and reader options."""
    return json.dumps(t.json)


def load(name: str) -> AvroType:
    """Load one of the bundled record schemas by file stem, e.g. ``weather``."""
    text = resources.files("sortwright.schemas").joinpath(f"{name}.avsc").read_text()
    return parse(text)


def spark_type(t: AvroType) -> T.DataType:
    """The Spark type that Spark's Avro reader gives for an Avro type."""
    k = t.kind
    simple = {
        "null": T.NullType(),
        "boolean": T.BooleanType(),
        "int": T.IntegerType(),
        "long": T.LongType(),
        "float": T.FloatType(),
        "double": T.DoubleType(),
        "bytes": T.BinaryType(),
        "string": T.StringType(),
        "fixed": T.BinaryType(),
        "enum": T.StringType(),
    }
    if k in simple:
        return simple[k]
    if k == "record":
        return T.StructType(
            [T.StructField(f.name, spark_type(f.type), nullable(f.type)) for f in t.fields]
        )
    if k == "array":
        return T.ArrayType(spark_type(t.items), nullable(t.items))
    if k == "map":
        return T.MapType(T.StringType(), spark_type(t.values), nullable(t.values))
    if k == "union":
        others = t.non_null_branches()
        if len(others) == 1:
            return spark_type(others[0][1])
        kinds = {b.kind for _, b in others}
        if kinds == {"int", "long"}:
            return T.LongType()
        if kinds == {"float", "double"}:
            return T.DoubleType()
        return T.StructType(
            [
                T.StructField(f"member{j}", spark_type(b), True)
                for j, (_, b) in enumerate(others)
            ]
        )
    raise SchemaError(f"no Spark type for {k}")


def nullable(t: AvroType) -> bool:
    return t.kind == "null" or (t.kind == "union" and t.null_index is not None)


def struct_type(record: AvroType) -> T.StructType:
    if record.kind != "record":
        raise SchemaError("a record schema is required")
    return spark_type(record)


def tolerant(record: AvroType) -> AvroType:
    """The record with every field also accepting null, for reading raw feeds.

    Fields keep their names, order and attributes; a field with a default gets
    ``null`` as its default instead, so a field the writer lacks still reads,
    while a lacking field without a default stays an error. Conform the rows
    to ``record`` afterwards to fill defaults and set aside incomplete rows.
    """
    js = json.loads(to_json(record))
    for f in js["fields"]:
        t = f["type"]
        if isinstance(t, list):
            if "null" not in t:
                f["type"] = ["null"] + t
        elif t != "null":
            f["type"] = ["null", t]
        if "default" in f:
            f["default"] = None
    return parse(js)
