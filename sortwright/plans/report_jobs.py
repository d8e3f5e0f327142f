"""Raw text report files into the sorted weather archive.

A reading is a line ``station,time,temp`` with spaces allowed around each field.
Blank lines, comments (``#`` first) and headers carry no reading; any other line
is set aside with its file and line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortwright.plans.weather_jobs import DEFAULT_FILES, accepted_readings, archive_readings
from sortwright.sources.text import read_lines

#: Digits with an optional minus, up to the very end of the value.
WHOLE_NUMBER = r"^-?[0-9]+\z"
HEADER = ["station", "time", "temp"]


def _fields(line: Column) -> Column:
    return F.transform(F.split(line, ",", -1), lambda field: F.trim(field))


def parsed_reading(line: Column) -> Column:
    """The reading in a line as a struct (station, time, temp); null if the line holds none."""
    fields = _fields(line)
    station, time, temp = (F.get(fields, F.lit(i)) for i in range(3))
    time = F.when(time.rlike(WHOLE_NUMBER), time).try_cast("long")
    temp = F.when(temp.rlike(WHOLE_NUMBER), temp).try_cast("int")
    valid = ~line.startswith("#") & (F.size(fields) == 3) & (station != "") & time.isNotNull() & temp.isNotNull()
    return F.when(valid, F.struct(station.alias("station"), time.alias("time"), temp.alias("temp")))


def is_filler(line: Column) -> Column:
    """Whether a line is blank, a comment or a header."""
    header = F.transform(_fields(line), F.lower) == F.array(*[F.lit(name) for name in HEADER])
    return (F.trim(line) == "") | line.startswith("#") | header


def report_readings(spark: SparkSession, root: str) -> DataFrame:
    """The readings of every report under ``root``, repeated ones included."""
    lines = spark.read.option("recursiveFileLookup", "true").text(root)
    found = lines.select(parsed_reading(F.col("value")).alias("reading")).where("reading is not null")
    return found.select("reading.*", F.lit(0).alias("counter"))


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that are neither readings nor filler: ``path``, ``line_no`` and ``line``."""
    line = F.col("line")
    return read_lines(spark, root).where(parsed_reading(line).isNull() & ~is_filler(line))


def report_sort_job(
    spark: SparkSession, root: str, output_path: str, rejects_path: str, n: int = DEFAULT_FILES
) -> DataFrame:
    """Archive the reports' readings as ``n`` sorted Avro files and return them as written.

    Readings are numbered within each (station, time) by temp, over all files.
    ``rejects_path`` receives the rejected lines as Parquet.
    """
    rejected_lines(spark, root).write.mode("errorifexists").parquet(rejects_path)
    return archive_readings(accepted_readings(report_readings(spark, root)), output_path, n)
