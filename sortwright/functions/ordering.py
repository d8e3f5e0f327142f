"""Comparable forms of values whose natural Spark order is not the wanted one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf16_key(s: Column) -> Column:
    """Bytes that order strings by UTF-16 code units, as Java's ``String.compareTo``.

    Big-endian UTF-16 compares unsigned byte by byte exactly as its 16-bit
    units compare, so characters above U+FFFF (surrogates D800-DFFF) sort
    before U+E000-U+FFFF. A prefix comes first.
    """
    return F.encode(s, "UTF-16BE")


def enum_position(value: Column, symbols: Sequence[str]) -> Column:
    """1-based position of an enum symbol in its declaration; 0 for non-symbols."""
    return F.array_position(F.array(*[F.lit(x) for x in symbols]), value)


def is_symbol(value: Column, symbols: Sequence[str]) -> Column:
    """True when ``value`` is exactly one of ``symbols``; case and spaces count; false for null."""
    return F.coalesce(value.isin(*symbols), F.lit(False))
