"""The Avro schema model: parsing, Spark types and the null-tolerant reader form."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from sortwright import schema as S


def test_named_types_are_reused_by_reference():
    rec = S.parse(
        '{"type":"record","name":"ns.Outer","fields":['
        '{"name":"a","type":{"type":"record","name":"ns.Inner","fields":[{"name":"x","type":"int"}]}},'
        '{"name":"b","type":"ns.Inner"},{"name":"c","type":["null","Inner"],"default":null}]}'
    )
    assert rec.name == "Outer"
    assert rec.field("b").type is rec.field("a").type
    assert rec.field("c").type.is_nullable_union and rec.field("c").has_default


def test_spark_types_follow_the_avro_reader():
    obs = S.load("observation")
    st = S.struct_type(obs)
    assert st["sky"].dataType == T.StringType()
    assert st["report"].dataType == T.StructType(
        [T.StructField("member0", T.IntegerType()), T.StructField("member1", T.StringType())]
    )
    assert st["sensor_tag"].dataType == T.BinaryType()
    assert st["wind"].nullable and not st["obs_id"].nullable


def test_tolerant_form_accepts_nulls_but_keeps_missing_fields_errors():
    weather = S.load("weather_no_ignore")
    tolerant = S.tolerant(weather)
    assert all(S.nullable(f.type) for f in tolerant.fields)
    assert tolerant.field("counter").has_default and tolerant.field("counter").default is None
    assert not tolerant.field("temp").has_default
    assert [f.order for f in S.tolerant(S.load("weather")).fields] == ["ascending", "ascending", "ignore", "ignore"]


def test_unknown_order_is_refused():
    with pytest.raises(S.SchemaError):
        S.parse('{"type":"record","name":"R","fields":[{"name":"a","type":"int","order":"sideways"}]}')
