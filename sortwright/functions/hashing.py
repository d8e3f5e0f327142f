"""Reproducible record hashes and shard numbers as Spark column expressions.

The record hash folds chosen fields in declaration order in wrapping signed
32-bit arithmetic: a record starts at 1 and becomes ``31 * h + hash(field)`` for
each field; an array folds its elements the same way. A null is 0, an enum is
its symbol position, an int is itself, a long XORs its halves, a float is its
IEEE-754 bits, a double XORs the halves of its bits, true is 1231 and false
1237, and a string folds its UTF-8 bytes read as signed bytes, ``31 * s + b``
from 0. The shard is ``|h| mod n`` with the absolute value taken in 64 bits, so
it is never negative.

Everything stays inside the JVM. Intermediate values are kept in 64-bit longs
and wrapped back into the signed 32-bit range after every step, so ANSI
overflow checks never fire. Java's ``String.hashCode`` (UTF-16 code units from 0)
is reached through ``reflect``; the UTF-8 signed-byte fold is derived from it by
hashing the string's bytes decoded as ISO-8859-1 (one char per byte, unsigned)
and correcting the bytes of 0x80 and above by 256 times the hash of a 0/1 mask
of those positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sortwright.keys import KeySpec, KeySpecError, OrderedField, as_spec
from sortwright.schema import AvroType

TWO_32 = 1 << 32
TWO_31 = 1 << 31

# Hashes that Java gives booleans: Boolean.hashCode(true) and Boolean.hashCode(false).
TRUE_HASH = 1231
FALSE_HASH = 1237


def wrap32(x: Column) -> Column:
    """Wrap a long into the signed 32-bit range, as Java int arithmetic does.

    ``x`` appears once, so folds nest linearly rather than doubling per step.
    """
    return F.pmod(x.cast("long") + F.lit(TWO_31), F.lit(TWO_32)) - F.lit(TWO_31)


def as_int(x: Column) -> Column:
    """Cast a long already in the 32-bit range to INT."""
    return x.cast("int")


def java_string_hash(s: Column) -> Column:
    """``String.hashCode``: fold UTF-16 code units by 31 from 0; null hashes to 0.

    Characters above U+FFFF count as their two surrogate units.
    """
    return F.call_function("reflect", F.lit("java.util.Objects"), F.lit("hashCode"), s).cast("long")


def utf8_signed_hash(s: Column) -> Column:
    """Fold a string's UTF-8 bytes, each read as a signed byte, ``31 * s + b`` from 0.

    An ASCII string's bytes are its UTF-16 units, so its hash is Java's string
    hash. Any other string hashes its bytes decoded as ISO-8859-1 (one char per
    unsigned byte), minus 256 times the fold of a 0/1 mark on the bytes of 0x80
    and above. The mark's fold is the fold of a 1/2 mask minus that of an
    all-ones mask, since ``translate`` cannot produce U+0000.
    """
    latin = F.decode(F.encode(s, "UTF-8"), "ISO-8859-1")
    one_two = F.translate(latin, _ASCII + _HIGH, "\u0001" * 128 + "\u0002" * 128)
    ones = F.translate(latin, _ASCII + _HIGH, "\u0001" * 256)
    high_marks = java_string_hash(one_two) - java_string_hash(ones)
    non_ascii = wrap32(java_string_hash(latin) - F.lit(256) * high_marks)
    return (
        F.when(s.isNull(), F.lit(0).cast("long"))
        .when(F.octet_length(s) == F.length(s), java_string_hash(s))
        .otherwise(non_ascii)
    )


# The 128 ASCII characters and the 128 characters U+0080..U+00FF, in code order.
_ASCII = "".join(chr(i) for i in range(0x80))
_HIGH = "".join(chr(i) for i in range(0x80, 0x100))


def long_hash(x: Column) -> Column:
    """``Long.hashCode``: low 32 bits XOR the high 32 bits; null hashes to 0."""
    folded = x.bitwiseXOR(F.shiftrightunsigned(x, 32))
    return F.coalesce(wrap32(folded), F.lit(0).cast("long"))


def float_hash(x: Column) -> Column:
    """``Float.hashCode``: the IEEE-754 single bits, NaN canonical (0x7FC00000)."""
    bits = F.call_function(
        "reflect", F.lit("java.lang.Float"), F.lit("floatToIntBits"), x.cast("float")
    ).cast("long")
    return F.when(x.isNull(), F.lit(0).cast("long")).otherwise(bits)


def double_hash(x: Column) -> Column:
    """``Double.hashCode``: XOR of the halves of the IEEE-754 double bits."""
    bits = F.call_function(
        "reflect", F.lit("java.lang.Double"), F.lit("doubleToLongBits"), x.cast("double")
    ).cast("long")
    return F.when(x.isNull(), F.lit(0).cast("long")).otherwise(long_hash(bits))


def int_hash(x: Column) -> Column:
    return F.coalesce(x.cast("long"), F.lit(0).cast("long"))


def boolean_hash(x: Column) -> Column:
    return F.when(x.isNull(), F.lit(0).cast("long")).when(x, F.lit(TRUE_HASH).cast("long")).otherwise(
        F.lit(FALSE_HASH).cast("long")
    )


def enum_hash(x: Column, symbols: Sequence[str]) -> Column:
    """An enum hashes to its symbol position from 0; null to 0."""
    pos = F.array_position(F.array(*[F.lit(s) for s in symbols]), x) - F.lit(1)
    return F.coalesce(pos.cast("long"), F.lit(0).cast("long"))


def fold(hashes: Sequence[Column], start: int = 1) -> Column:
    """Fold field hashes: ``h = 31 * h + x`` from ``start``, wrapping at each step."""
    h: Column = F.lit(start).cast("long")
    for x in hashes:
        h = wrap32(h * F.lit(31) + x)
    return h


def value_hash(col: Column, t: AvroType, spec: KeySpec, path: str = "") -> Column:
    """The record-hash contribution of one value of Avro type ``t``."""
    k = t.kind
    if k == "null":
        return F.lit(0).cast("long")
    if k in ("int",):
        return int_hash(col)
    if k == "long":
        return long_hash(col)
    if k == "float":
        return float_hash(col)
    if k == "double":
        return double_hash(col)
    if k == "boolean":
        return boolean_hash(col)
    if k == "string":
        return utf8_signed_hash(col)
    if k == "enum":
        return enum_hash(col, t.symbols)
    if k == "record":
        fields = _hash_fields(spec, t)
        inner = fold([value_hash(col.getField(f.name), f.type, spec, f"{path}.{f.name}") for f in fields])
        return F.when(col.isNull(), F.lit(0).cast("long")).otherwise(inner)
    if k == "array":
        def step(acc: Column, e: Column) -> Column:
            return wrap32(acc * F.lit(31) + value_hash(e, t.items, spec, path + "[]"))

        folded = F.aggregate(col, F.lit(1).cast("long"), step)
        return F.coalesce(folded, F.lit(0).cast("long"))
    if k == "union":
        others = t.non_null_branches()
        if len(others) == 1:
            return F.coalesce(value_hash(col, others[0][1], spec, path), F.lit(0).cast("long"))
        out: Column = F.lit(0).cast("long")
        for j, (_, b) in reversed(list(enumerate(others))):
            member = col.getField(f"member{j}")
            out = F.when(col.isNotNull() & member.isNotNull(), value_hash(member, b, spec, path)).otherwise(out)
        return out
    raise KeySpecError(f"field {path!r} of type {k} has no reproducible hash (bytes, fixed and maps)")


def _hash_fields(spec: KeySpec, rec: AvroType):
    """The fields of ``rec`` that a partition spec chooses, in declaration order."""
    if spec.mode == "all":
        return list(rec.fields)
    if spec.mode == "schema":
        return [f for f in rec.fields if f.order != "ignore"]
    listed = spec.types.get(rec.name)
    if listed is None:
        return []
    names = {of.name for of in listed}
    for n in names:
        rec.field(n)
    return [f for f in rec.fields if f.name in names]


def record_hash(record: AvroType, spec, base: Column | None = None) -> Column:
    """The record hash of each row over the fields that ``spec`` chooses.

    Fields fold in the record's declaration order whatever order the
    specification lists them in; direction plays no part. An empty
    specification hashes every row to 1. A flat list names top-level fields;
    nested records hash over the fields listed for their type. ``base`` is a
    struct column holding the record, if its fields are not top-level columns.
    """
    spec = as_spec(spec)
    if spec.mode == "fields":
        top: list[OrderedField] = []
        for item in spec.fields:
            if isinstance(item, tuple):
                raise KeySpecError("the record hash takes field names, not columns")
            if "." in item.name:
                raise KeySpecError("the record hash takes per-type field lists for nested records")
            top.append(item)
        types = dict(spec.types)
        if top:
            types[record.name] = tuple(top)
        spec = KeySpec((), types, "fields")
        for name in [of.name for of in types.get(record.name, ())]:
            try:
                record.field(name)
            except KeyError:
                raise KeySpecError(f"unknown field {name!r} in record {record.name}") from None
    fields = _hash_fields(spec, record)
    for f in fields:
        if f.type.kind == "map":
            raise KeySpecError(f"map field {f.name!r} cannot be a partition key")
    def top(name: str) -> Column:
        return F.col(name) if base is None else base.getField(name)

    return as_int(fold([value_hash(top(f.name), f.type, spec, f.name) for f in fields]))


def shard_of(h: Column, n: int) -> Column:
    """``|h| mod n`` with the absolute value taken in 64 bits, as INT."""
    return F.pmod(F.abs(h.cast("long")), F.lit(n)).cast("int")


def natural_key_hash(s: Column) -> Column:
    """The composite-key partitioner's hash of a string: its UTF-16 ``hashCode``, as INT."""
    return as_int(wrap32(java_string_hash(s)))


def natural_key_shard(s: Column, n: int) -> Column:
    """Shard of a string key: ``|j * 127| mod n``, with ``j * 127`` wrapped to 32 bits."""
    w = wrap32(java_string_hash(s) * F.lit(127))
    return shard_of(w, n)
