"""Shape raw rows to a record schema and set aside the rows that cannot be records.

A record field whose type is not a union with null must hold a value. If it
declares a default, a null there means "unset" and takes the default; if it has
no default, the row cannot be a record and is quarantined with a reason that
names every missing field in schema order. Enum fields only accept their exact
symbols: case, spaces and every character count. The same holds inside nested
records, arrays and maps, where the reason names the top-level field.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortwright.functions.ordering import is_symbol
from sortwright.schema import AvroType, nullable, spark_type


def _unfit(value: Column, t: AvroType) -> Column:
    """True for values that ``t`` cannot hold, looking into records, arrays and maps; never null."""
    branches = [b for _, b in t.non_null_branches()] if t.kind == "union" else [t]
    within = _unfit_inside(value, branches[0]) if len(branches) == 1 else None
    found = [c for c in (None if nullable(t) else value.isNull(), within) if c is not None]
    return reduce(or_, found) if found else F.lit(False)


def _unfit_inside(value: Column, t: AvroType) -> Column | None:
    """Whether a value that is not null has a part that ``t`` cannot hold; None if it cannot have one."""
    if t.kind == "enum":
        return value.isNotNull() & ~is_symbol(value, t.symbols)
    if t.kind == "record":
        parts = [_unfit(value.getField(f.name), f.type) for f in t.fields if _can_be_unfit(f.type)]
        return value.isNotNull() & reduce(or_, parts) if parts else None
    if t.kind == "array" and _can_be_unfit(t.items):
        return F.coalesce(F.exists(value, lambda x: _unfit(x, t.items)), F.lit(False))
    if t.kind == "map" and _can_be_unfit(t.values):
        return F.coalesce(F.exists(F.map_values(value), lambda x: _unfit(x, t.values)), F.lit(False))
    return None


def _can_be_unfit(t: AvroType) -> bool:
    if not nullable(t) or t.kind == "enum":
        return True
    return any(b.kind in ("enum", "record", "array", "map") for _, b in t.non_null_branches())


def _bad_reasons(record: AvroType) -> list[tuple[str, Column]]:
    reasons = []
    for f in record.fields:
        value = F.col(f.name)
        if f.has_default and not nullable(f.type):
            inside = _unfit_inside(value, f.type)  # a null takes the default
            if inside is not None:
                reasons.append((f.name, inside))
        elif _can_be_unfit(f.type):
            reasons.append((f.name, _unfit(value, f.type)))
    return reasons


def acceptable(record: AvroType) -> Column:
    """True for rows that can be stored as ``record``."""
    cond: Column = F.lit(True)
    for _, bad in _bad_reasons(record):
        cond = cond & ~bad
    return cond


def conform(df: DataFrame, record: AvroType) -> DataFrame:
    """Rows that can be records, in schema field order and types, defaults filled.

    Values are otherwise unchanged: no trimming, case folding or rounding.
    Columns that the schema lacks are dropped.
    """
    cols = []
    for f in record.fields:
        c = F.col(f.name).cast(spark_type(f.type))
        if f.has_default and not nullable(f.type):
            c = F.coalesce(c, F.lit(f.default).cast(spark_type(f.type)))
        cols.append(c.alias(f.name))
    return df.filter(acceptable(record)).select(*cols)


def quarantine(df: DataFrame, record: AvroType, keep: list[str] | None = None) -> DataFrame:
    """Rows that cannot be records, as read, with ``reason``.

    ``reason`` joins the names of the offending fields in schema order with a
    comma. A null in a field with a default is not a reason.
    """
    reasons = _bad_reasons(record)
    parts = [F.when(bad, F.lit(name)) for name, bad in reasons]
    reason = F.concat_ws(",", *parts) if parts else F.lit("")
    cols = keep if keep is not None else df.columns
    return df.filter(~acceptable(record)).select(*cols, reason.alias("reason"))
