"""Text files as one row per line, and lines out as text files.

Reading splits lines at LF, CR or CR LF (one ending); the ending is not part of
the line, blank lines stay as empty strings, and a final ending does not start
an extra line. Large files are split over tasks like any text input; each
line's number inside its file comes from :mod:`sortwright.sources.positions`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortwright.sources.positions import relative_path, root_path, with_file_positions


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file under ``root``: ``path`` (relative), ``line_no``, ``line``."""
    scan = spark.read.option("recursiveFileLookup", "true").text(root)
    numbered = with_file_positions(scan, pos_col="line_no", file_col="_file")
    base = root_path(spark, root)
    return numbered.select(
        relative_path(F.col("_file"), base).alias("path"),
        F.col("line_no"),
        F.col("value").alias("line"),
    )


def as_line(value: Column) -> Column:
    """A value's plain string form; null becomes an empty line."""
    return F.coalesce(value.cast("string"), F.lit(""))


def write_lines(df: DataFrame, value: Column, path: str) -> str:
    """Write one text line per row: ``value`` as a string, null as an empty line."""
    df.select(as_line(value).alias("value")).write.mode("errorifexists").text(path)
    return path


def read_written_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines written by :func:`write_lines`, one row per line."""
    return spark.read.text(path).select(F.col("value").alias("line"))
