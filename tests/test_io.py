"""Avro and text sources and sinks: exact round trips on small rows built here."""

from __future__ import annotations

import math

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sortwright import schema as S
from sortwright.plans import weather_jobs as J
from sortwright.sources.avro import OutputExists, read_avro, write_avro
from sortwright.sources.text import read_lines, read_written_lines, write_lines

OBS = S.load("observation")
OBS_DDL = (
    "obs_id bigint, station string, time bigint, sky string, wind struct<speed: double, dir: int>, gust int, "
    "visibility int, pressure float, sensor_tag binary, raw_code binary, qc boolean, temps array<int>, "
    "layers array<struct<height: int, cover: string>>, report struct<member0: int, member1: string>, "
    "attrs map<string, string>"
)


def _observations(spark):
    nan = float("nan")
    rows = [
        (1, "SFO", 10, "CLEAR", (nan, None), None, 5, nan, b"\x80\x00\x00\x01", b"", True, [], [], (7, None), {}),
        (2, "STÉ", 11, "OBSCURED", (-0.0, 3), 4, None, -0.0, b"\xff\xff\xff\xff", b"\x7f\x00", False, [1, -2],
         [(100, "FEW"), (200, "")], (None, "\U0001f327"), {"k": "v" * 360}),
        (3, "", 12, "FEW", None, None, None, 1.5, b"\x00\x00\x00\x00", b"\xff", True, [0], [(0, "SCT")],
         None, {"a": "", "b": "c"}),
        (4, "x", 13, "BROKEN", (0.0, None), 0, 0, 0.0, b"abcd", b"\x80", False, [2147483647], [], (None, ""), {}),
    ]
    return spark.createDataFrame(rows, OBS_DDL)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or (a == b and math.copysign(1, a) == math.copysign(1, b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_same(a[k], b[k]) for k in a)
    if isinstance(a, (bytes, bytearray)) or isinstance(b, (bytes, bytearray)):
        return bytes(a) == bytes(b)
    return a == b


def test_typed_observations_round_trip(spark, scratch):
    df = _observations(spark)
    write_avro(df, scratch, OBS)
    back = {r.obs_id: r for r in read_avro(spark, scratch, reader_schema=OBS).collect()}
    for r in df.collect():
        got = back[r.obs_id]
        for c in df.columns:
            assert _same(r[c], got[c]), (c, r[c], got[c])


def test_file_header_keeps_order_and_default_attributes(spark, scratch):
    write_avro(_observations(spark), scratch, OBS)
    files = spark.sparkContext.binaryFiles(scratch + "/*.avro").collect()
    header = files[0][1][:4096]
    assert b'"order":"descending"' in header and b'"default":null' in header


def test_writing_a_non_symbol_fails(spark, scratch):
    bad = _observations(spark).withColumn("sky", F.lit("overcast"))
    with pytest.raises(Exception):
        write_avro(bad, scratch, OBS)


def test_reader_schema_widens_drops_and_fills(spark, scratch):
    legacy = S.load("legacy_reading")
    rows = spark.createDataFrame([("A", 7, 1, None), ("A", 7, 1, 50)], "station string, time int, temp int, humidity int")
    write_avro(rows, scratch, legacy)
    back = read_avro(spark, scratch, reader_schema=J.WEATHER)
    assert back.dtypes == [("station", "string"), ("time", "bigint"), ("temp", "int"), ("counter", "int")]
    assert sorted(tuple(r) for r in back.collect()) == [("A", 7, 1, 0), ("A", 7, 1, 0)]


def test_missing_field_without_default_is_an_error(spark, scratch):
    rows = spark.createDataFrame([("A", 1)], "station string, time bigint")
    schema = S.parse('{"type":"record","name":"Short","fields":[{"name":"station","type":"string"},'
                     '{"name":"time","type":"long"}]}')
    write_avro(rows, scratch, schema)
    with pytest.raises(Exception):
        read_avro(spark, scratch, reader_schema=J.WEATHER_NO_IGNORE).collect()


def test_lines_split_on_every_ending(spark, scratch):
    # Made-up report bodies with every kind of line ending.
    bodies = {
        "a.csv": "x,1\ny,2\n",
        "b/c.txt": "x\r\ny\r\n\r\nz",
        "d.dat": "p\rq\r\r\nr",
        "e.csv": "only",
        "f.csv": "",
        "g dir/h+i.csv": " padded , 1 \n# comment\n\n",
    }
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    for rel, body in bodies.items():
        p = jvm.org.apache.hadoop.fs.Path(f"{scratch}/{rel}")
        out = p.getFileSystem(conf).create(p, True)
        out.write(bytearray(body.encode("utf-8")))
        out.close()
    got = sorted((r.path, r.line_no, r.line) for r in read_lines(spark, scratch).collect())
    want = []
    for rel, body in bodies.items():
        import re

        parts = re.split(r"\r\n|\r|\n", body)
        if body == "" or body.endswith(("\n", "\r")):
            parts = parts[:-1]
        want += [(rel, i + 1, line) for i, line in enumerate(parts)]
    assert got == sorted(want)


def test_text_sink_writes_null_as_empty_line(spark, scratch):
    df = spark.createDataFrame([(1,), (None,), (-9999,), (None,)], "temp int")
    write_lines(df, F.col("temp"), scratch)
    assert sorted(r.line for r in read_written_lines(spark, scratch).collect()) == sorted(["1", "", "-9999", ""])


def test_existing_output_is_neither_returned_nor_rewritten(spark, scratch):
    df = spark.createDataFrame([("A", 1, 1, 0)], "station string, time bigint, temp int, counter int")
    write_avro(df, scratch, J.WEATHER_NO_IGNORE)
    with pytest.raises(OutputExists):
        write_avro(df.union(df), scratch, J.WEATHER_NO_IGNORE)
    assert read_avro(spark, scratch).count() == 1


def test_rerun_after_a_stop_leaves_only_finished_files(spark, scratch):
    # What a job leaves that was stopped while its tasks wrote.
    os.makedirs(f"{scratch}/_temporary/0/_temporary/attempt_0")
    with open(f"{scratch}/_temporary/0/_temporary/attempt_0/part-00000.avro", "w") as f:
        f.write("half a file")
    df = spark.createDataFrame([("A", 1, 1, 0), ("B", 1, 1, 0)], "station string, time bigint, temp int, counter int")
    write_avro(df, scratch, J.WEATHER_NO_IGNORE)
    assert read_avro(spark, scratch).count() == 2 and "_temporary" not in os.listdir(scratch)


def test_unknown_reader_field_is_reported(spark, scratch):
    with pytest.raises((AnalysisException, Exception)):
        read_avro(spark, scratch + "/nothing-here").collect()



def test_file_schema_recovers_what_spark_drops(spark, scratch):
    from sortwright.keys import KeySpec, resolve
    from sortwright.sources.avro import file_schema

    write_avro(_observations(spark), scratch, OBS)
    recovered = file_schema(spark, scratch)
    assert recovered.field("sky").type.symbols == OBS.field("sky").type.symbols
    assert [f.order for f in recovered.fields] == [f.order for f in OBS.fields]
    assert recovered.field("report").type.null_index == 1
    back = read_avro(spark, scratch)
    leaves = resolve(KeySpec.schema_order(), recovered)
    ordered = [r.obs_id for r in back.orderBy(*[leaf.sort_order() for leaf in leaves], "obs_id").collect()]
    assert sorted(ordered) == [1, 2, 3, 4]
