"""Report files and soundings as sorted archives, on small rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sortwright.operators.conform import acceptable, quarantine
from sortwright.plans.report_jobs import is_filler, parsed_reading, report_sort_job
from sortwright.plans.sounding_jobs import SOUNDING, sort_soundings

LINES = {
    "KABC,100,5": ("KABC", 100, 5),
    " KABC , -100 , -5 ": ("KABC", -100, -5),
    "k\u2028,1,007": ("k\u2028", 1, 7),
    "K,1,2\u2028": None,  # the line separator is part of the temp
    "K,99999999999999999999,1": None,
    "K,1,2147483648": None,
    "K,+1,1": None,
    "K,1.0,1": None,
    "K,1": None,
    "K,1,2,3": None,
    ",1,2": None,
    "#K,1,2": None,
    " #K,1,2": ("#K", 1, 2),
    "station,time,temp": None,
    "": None,
}


def test_reading_lines(spark):
    lines = spark.createDataFrame([(line,) for line in LINES], "line string")
    got = {r.line: r.reading and tuple(r.reading) for r in lines.select("line", parsed_reading(F.col("line")).alias("reading")).collect()}
    assert got == LINES


def test_filler_lines(spark):
    lines = ["", "  ", "# note", "Station, time ,TEMP", "K,1,N/A", "K"]
    rows = spark.createDataFrame([(line,) for line in lines], "line string").where(is_filler(F.col("line"))).collect()
    assert [r.line for r in rows] == lines[:4]


def test_reports_to_archive(spark, tmp_path):
    reports = tmp_path / "in"
    (reports / "a").mkdir(parents=True)
    (reports / "a" / "x.csv").write_bytes(b"station,time,temp\r\nK,1,5\r\n\r\nK,1,N/A\r\nK,1,3")
    (reports / "y.dat").write_bytes(b"K,1,4\rK,1,3\rwhat\r")
    out = report_sort_job(spark, str(reports), str(tmp_path / "out"), str(tmp_path / "rejects"), 2)
    assert sorted(map(tuple, out.collect())) == [("K", 1, 3, 1), ("K", 1, 3, 2), ("K", 1, 4, 3), ("K", 1, 5, 4)]
    rejects = spark.read.parquet(str(tmp_path / "rejects")).collect()
    assert sorted((r.path, r.line_no, r.line) for r in rejects) == [("a/x.csv", 4, "K,1,N/A"), ("y.dat", 3, "what")]


SOUNDINGS = "sounding_id long, launch struct<site string, kind string>, slot int, levels array<struct<flag string, temp double, dew double>>"


@pytest.mark.parametrize(
    "row,reason",
    [
        ((1, ("A", "TEST"), None, []), None),
        ((1, ("A", "TEST"), 0, [("GOOD", None, None)]), None),
        ((None, ("A", "TEST"), 0, []), "sounding_id"),
        ((1, None, 0, []), "launch"),
        ((1, (None, "TEST"), 0, []), "launch"),
        ((1, ("A", "test"), 0, None), "launch,levels"),
        ((1, ("A", "TEST"), 0, [("GOOD", 1.0, 1.0), ("good", 1.0, 1.0)]), "levels"),
        ((1, ("A", "TEST"), 0, [None]), "levels"),
    ],
)
def test_nested_values_that_a_record_cannot_hold(spark, row, reason):
    rows = spark.createDataFrame([row], SOUNDINGS)
    assert rows.where(acceptable(SOUNDING)).count() == (reason is None)
    assert [r.reason for r in quarantine(rows, SOUNDING).collect()] == ([] if reason is None else [reason])


def test_levels_descend_within_a_launch_slot(spark, tmp_path):
    nan = float("nan")
    in_order = [  # made-up levels, the greatest first
        [("BAD", 1.0, 1.0)],
        [("GOOD", None, 1.0)],
        [("GOOD", nan, 1.0)],
        [("GOOD", 2.0, 1.0), ("GOOD", 0.0, 0.0)],
        [("GOOD", 2.0, 1.0)],
        [("GOOD", 2.0, None)],
        [("GOOD", -0.0, 1.0)],
        [("GOOD", 0.0, 1.0)],
        [],
    ]
    rows = [(i, ("A", "ROUTINE"), slot, levels) for slot in (6, None) for i, levels in enumerate(in_order, 100 if slot else 200)]
    out = sort_soundings(spark.createDataFrame(rows[::-1], SOUNDINGS), str(tmp_path / "out"), 3).orderBy("pos").collect()
    assert [r.sounding_id for r in out] == [r[0] for r in rows]
    assert [r.counter for r in out] == [*range(1, 10)] * 2
    assert len({r.shard for r in out}) == 1
