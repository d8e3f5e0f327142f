"""Pieces of DuckDB SQL shared by the reference statements of the query modules.

The reference statements state independently what a query returns; they are
run by DuckDB over the same input tables in tests. These helpers spell out
the record hash in SQL arithmetic: 64-bit integers reduced modulo 2^32 after
each step and read back as signed 32-bit values.
"""

from __future__ import annotations

M = 4294967296


def unsigned32(expr: str) -> str:
    """``expr`` modulo 2^32, in 0 .. 2^32-1."""
    return f"((({expr}) % {M} + {M}) % {M})"


def signed32(expr: str) -> str:
    """An unsigned 32-bit value read as signed."""
    return f"(CASE WHEN ({expr}) >= 2147483648 THEN ({expr}) - {M} ELSE ({expr}) END)"


def utf8_hash(col: str) -> str:
    """A string's UTF-8 bytes, read as signed bytes, folded ``31*s + b`` from 0 (unsigned)."""
    byte = f"(('0x' || substring(hex(encode({col})), 2*i+1, 2))::INTEGER)"
    step = f"(((a*31 + (CASE WHEN b >= 128 THEN b - 256 ELSE b END)) % {M} + {M}) % {M})"
    return (
        f"list_reduce(list_transform(range(0, octet_length(encode({col}))), lambda i: {byte}), "
        f"lambda a, b: {step}, 0::BIGINT)"
    )


def fold(*hashes: str) -> str:
    """Record hash from field hashes: start at 1, ``h = 31*h + x`` (unsigned result)."""
    h = "1"
    for x in hashes:
        h = unsigned32(f"31*{h} + {x}")
    return h


def shard(signed_hash: str, n: int) -> str:
    return f"(abs({signed_hash}) % {n})"


def station_shard(col: str, n: int) -> str:
    """The flagship's shard of a station: |31 + s| mod n."""
    return shard(signed32(fold(utf8_hash(col))), n)


ACCEPTED_READINGS = (
    "SELECT station, time, temp, coalesce(counter, 0)::INTEGER AS counter FROM weather "
    "WHERE station IS NOT NULL AND time IS NOT NULL AND temp IS NOT NULL"
)

SKY_SYMBOLS = "['CLEAR', 'FEW', 'SCATTERED', 'BROKEN', 'OVERCAST', 'OBSCURED']"
SKY_POSITION = f"list_position({SKY_SYMBOLS}, sky)"
VALID_OBSERVATIONS = f"SELECT * FROM observations WHERE sky IS NOT NULL AND list_contains({SKY_SYMBOLS}, sky)"
