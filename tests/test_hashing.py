"""The string hashes against Python on arbitrary Unicode text."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sortwright.functions.hashing import java_string_hash, natural_key_hash, utf8_signed_hash


def _wrap(h: int) -> int:
    h &= 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def _fold(values) -> int:
    h = 0
    for v in values:
        h = (31 * h + v) & 0xFFFFFFFF
    return _wrap(h)


def _utf16_units(s: str):
    data = s.encode("utf-16-be", "surrogatepass")
    return [int.from_bytes(data[i:i + 2], "big") for i in range(0, len(data), 2)]


TEXTS = st.lists(st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12), min_size=1, max_size=30)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_string_hashes_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, s string")
    rows = df.select(
        "id",
        utf8_signed_hash(F.col("s")).alias("u8"),
        java_string_hash(F.col("s")).alias("u16"),
        natural_key_hash(F.col("s")).alias("j"),
    ).collect()
    for r in rows:
        s = texts[r.id]
        assert r.u8 == _fold(b - 256 if b >= 128 else b for b in s.encode("utf-8")), s
        assert _wrap(r.u16) == _fold(_utf16_units(s)), s
        assert r.j == _fold(_utf16_units(s)), s


def test_null_strings_hash_to_zero(spark):
    df = spark.createDataFrame([(None,)], "s string")
    row = df.select(utf8_signed_hash(F.col("s")).alias("h")).first()
    assert row.h == 0
