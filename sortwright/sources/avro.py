"""Avro container files in and out.

Spark ships its Avro data source inside the SQL jar; this module reaches it by
class name, so the same code runs whether or not the short name ``avro`` is
registered on a cluster.

* :func:`read_avro` reads files from a folder tree, a glob or a list of paths,
  whatever the file names or extensions. With a reader schema, fields match by
  name, fields the reader lacks are dropped, missing fields take their
  defaults and int widens to long, following Avro's schema resolution.
* :func:`write_avro` writes a table under a declared schema, whose field
  ``order`` and ``default`` attributes reach each file's header.
* :func:`write_sorted_avro` writes a table that is already partitioned one
  shard per partition and sorted inside each: one file per shard, named
  ``part-NNNNN`` after the shard.

Writes go through Spark's commit protocol: files appear when the whole job has
succeeded, and what a stopped job left unfinished goes when the next run on the
same folder commits. A folder that already holds files is refused.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortwright.schema import AvroType, to_json

# Spark's built-in Avro data source, by class name.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


class OutputExists(RuntimeError):
    """An output folder already holds files."""


def read_avro(
    spark: SparkSession,
    path: str | Sequence[str],
    reader_schema: AvroType | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Read Avro container files as a DataFrame.

    ``path`` may be a file, a folder, a glob or a list of them. ``recursive``
    descends into nested folders. All files are read whatever their extension.
    """
    reader = spark.read.format(AVRO_FORMAT)
    if reader_schema is not None:
        reader = reader.option("avroSchema", to_json(reader_schema))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    paths = [path] if isinstance(path, str) else list(path)
    return reader.load(paths)


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def _holds_files(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a file or has more in it than a stopped job's unfinished work."""
    if not _fs_exists(spark, path):
        return False
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isFile() or any(s.getPath().getName() != "_temporary" for s in fs.listStatus(p))


def is_finished(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a finished Spark output (a ``_SUCCESS`` marker)."""
    return _fs_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_avro(df: DataFrame, path: str, record: AvroType, compression: str | None = None) -> str:
    """Write ``df`` as Avro files under the declared ``record`` schema.

    Rows whose values the schema cannot hold (such as a string that is not an
    enum symbol) make the write fail; set them aside with the conform
    operators first. Returns ``path``.
    """
    if _holds_files(df.sparkSession, path):
        raise OutputExists(f"{path} already holds files; choose another folder for this run")
    writer = df.write.format(AVRO_FORMAT).option("avroSchema", to_json(record))
    if compression:
        writer = writer.option("compression", compression)
    writer.mode("append").save(path)
    return path


def write_sorted_avro(sharded: DataFrame, path: str, record: AvroType, columns: Sequence[str] | None = None) -> str:
    """Write one file per partition of an already sharded and sorted table.

    Partition i becomes file ``part-0000i``; the rows keep their order. Only the
    record's fields are written.
    """
    cols = list(columns or [f.name for f in record.fields])
    return write_avro(sharded.select(*cols), path, record)


def shard_of_file(file_col) -> "F.Column":
    """The shard number in a ``part-NNNNN...`` file name or path."""
    return F.regexp_extract(file_col, r"part-(\d+)[^/]*$", 1).cast("int")


def file_schema(spark: SparkSession, path: str) -> AvroType:
    """The writer schema that the headers of all Avro files under ``path`` hold.

    Spark's schema for an Avro source drops field ``order`` attributes, enum
    symbols, record names and where null sits in a union; the file headers keep
    them. Only headers are read. Files with different schemas sort by different
    rules, so they raise a ValueError that names one of them.
    """
    from sortwright.schema import parse

    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    files = fs.listFiles(root, True)
    text = None
    while files.hasNext():
        status = files.next()
        if status.getPath().getName()[0] in "_." or not status.getLen():
            continue
        reader = jvm.org.apache.avro.file.DataFileStream(
            fs.open(status.getPath()), jvm.org.apache.avro.generic.GenericDatumReader()
        )
        own = reader.getSchema().toString()
        reader.close()
        if text is not None and own != text:
            raise ValueError(f"{status.getPath()} has another schema than the files before it")
        text = own
    if text is None:
        raise FileNotFoundError(f"no Avro file under {path}")
    return parse(text)
