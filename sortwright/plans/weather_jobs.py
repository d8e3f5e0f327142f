"""The weather sort jobs: read Avro readings, partition, sort, number, write sorted Avro.

Every job computes the same thing with different keys: route records to ``n``
shards by partition fields P, sort each shard by fields S, cut the sorted run
into groups of equal G, overwrite ``counter`` with each row's 1-based place in
its group, and write one sorted Avro file per shard.

=================  ==========================  ===========================  ==============
Job                P (shard function)          S                            G
=================  ==========================  ===========================  ==============
default            all fields (Spark hash)     all fields                   all fields
ignores            schema's ordered fields     station, time                station, time
custom (flagship)  station (record hash)       station, time, temp          station, time
composite key      station (natural key hash)  (station UTF-16, time)       station
=================  ==========================  ===========================  ==============

Rows missing station, time or temp cannot be records and are set aside before
the shuffle; an unset counter takes the schema default 0. The first three jobs plan
as one scan, one exchange into ranges of the shards' order, one sort and a window
that numbers rows in place. The composite-key job, whose groups have no bound,
numbers them over key ranges with a carry. Sorted rows then travel in compressed
batches to the tasks that write the files (see ``operators.gathering``).
Each returns the written files read back, with ``shard`` (file number) and
``pos`` (1-based place in the file). Output folders are published in one step
(see ``sources.publish``): a job may be stopped at any moment and run again on
the same path, and readers see the old files until the new ones are complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortwright import schema as S
from sortwright.functions.hashing import as_int, fold, natural_key_shard, shard_of, utf8_signed_hash
from sortwright.functions.ordering import utf16_key
from sortwright.keys import KeySpec
from sortwright.operators.conform import conform, quarantine
from sortwright.operators.gathering import gather_shards
from sortwright.operators.grouping import SHARD, number_global_runs, secondary_sort
from sortwright.operators.verify import file_order_pieces, file_order_report
from sortwright.sources.avro import read_avro, shard_of_file, write_sorted_avro
from sortwright.sources.positions import with_file_positions
from sortwright.session import tasks_for
from sortwright.sources.publish import publish, published_folder

WEATHER_NO_IGNORE = S.load("weather_no_ignore")
WEATHER = S.load("weather")
LEGACY_READING = S.load("legacy_reading")

FIELDS = ["station", "time", "temp", "counter"]
DEFAULT_FILES = 10


def station_hash(station: Column) -> Column:
    """The flagship's record hash over (station): ``31 + s`` wrapped to INT."""
    return as_int(fold([utf8_signed_hash(station)]))


def station_shard(station: Column, n: int) -> Column:
    """The flagship's shard: ``|station_hash| mod n``."""
    return shard_of(station_hash(station), n)


def accepted_readings(df: DataFrame, record: S.AvroType = WEATHER_NO_IGNORE) -> DataFrame:
    """Rows that are valid readings, shaped to ``record``."""
    return conform(df, record)


def quarantined_readings(df: DataFrame, record: S.AvroType = WEATHER_NO_IGNORE) -> DataFrame:
    return quarantine(df, record, keep=[c for c in FIELDS if c in df.columns])


def read_readings(spark: SparkSession, input_path: str, record: S.AvroType = WEATHER_NO_IGNORE) -> DataFrame:
    """Read Avro readings under ``record`` as the reader schema, letting incomplete
    rows through (as nulls) so that they can be set aside rather than fail the read."""
    return read_avro(spark, input_path, reader_schema=S.tolerant(record), recursive=True)


def read_sorted_output(spark: SparkSession, output_path: str, record: S.AvroType) -> DataFrame:
    """Read a job's files back: the record fields, ``shard`` and ``pos`` in its file."""
    scan = read_avro(spark, published_folder(spark, output_path), reader_schema=record)
    placed = with_file_positions(scan)
    return placed.select(*[f.name for f in record.fields], shard_of_file(F.col("file")).alias(SHARD), "pos")


# -- the numbering plans, on DataFrames ------------------------------------------------


def default_numbering(readings: DataFrame, n: int = DEFAULT_FILES) -> DataFrame:
    """Number exact copies of readings, partitioned, sorted and grouped on all fields."""
    spec = KeySpec.all_fields()
    return secondary_sort(readings, WEATHER_NO_IGNORE, spec, spec, spec, n, ranges=tasks_for(readings))


def ignores_numbering(readings: DataFrame, n: int = DEFAULT_FILES) -> DataFrame:
    """Number readings per (station, time), the Weather schema's ordered fields."""
    spec = KeySpec.schema_order()
    return secondary_sort(readings, WEATHER, spec, spec, spec, n, ties=["temp", "counter"], ranges=tasks_for(readings))


def custom_numbering(readings: DataFrame, n: int = DEFAULT_FILES) -> DataFrame:
    """The flagship: shard by station's record hash, sort by (station, time, temp),
    number within (station, time) by temp."""
    return secondary_sort(
        readings,
        WEATHER_NO_IGNORE,
        ["station"],
        ["station", "time", "temp"],
        ["station", "time"],
        n,
        shard=station_shard(F.col("station"), n),
        ranges=tasks_for(readings),
    )


def composite_key(readings: DataFrame) -> DataFrame:
    """Keep the whole record and derive the (station, time) key beside it."""
    return readings.withColumn("key", F.struct(F.col("station"), F.col("time")))


def composite_numbering(readings: DataFrame, n: int = DEFAULT_FILES) -> DataFrame:
    """Route by the station's natural-key hash, sort by the composite key with
    strings in UTF-16 order, and number each station's readings by time.

    A group is a whole station here, so readings are numbered over ranges of
    the order before they go to their files: many tasks share a large station,
    and the one that writes its file only sorts by place.
    """
    keyed = composite_key(readings).withColumn("_station", utf16_key(F.col("key.station"))).drop("key")
    order = [F.col(c).asc() for c in ("_station", "time", "temp", "counter")]
    numbered = number_global_runs(keyed, order, [F.col("_station")], pos_col="_place").drop("_station")
    sharded = numbered.withColumn("counter", F.col("counter").cast("int")).withColumn(SHARD, natural_key_shard(F.col("station"), n).cast("int"))
    return gather_shards(sharded, n, place="_place")


# -- whole jobs: Avro in, sorted Avro out ------------------------------------------------


def _run(spark, input_path, output_path, numbering, reader, writer, n):
    readings = accepted_readings(read_readings(spark, input_path, reader), reader)
    numbered = numbering(readings, n)
    if numbering is not composite_numbering:  # whose shards are whole already
        numbered = gather_shards(numbered, n)
    publish(spark, output_path, lambda folder: write_sorted_avro(numbered, folder, writer))
    return read_sorted_output(spark, output_path, writer)


def default_sort_job(spark: SparkSession, input_path: str, output_path: str, n: int = DEFAULT_FILES) -> DataFrame:
    """Partition, sort and group readings on all four fields, number exact copies, write n sorted files."""
    return _run(spark, input_path, output_path, default_numbering, WEATHER_NO_IGNORE, WEATHER_NO_IGNORE, n)


def ignores_sort_job(spark: SparkSession, input_path: str, output_path: str, n: int = DEFAULT_FILES) -> DataFrame:
    """Key readings by the Weather schema's ordered fields (station, time), number each group, write n files."""
    return _run(spark, input_path, output_path, ignores_numbering, WEATHER, WEATHER, n)


def custom_sort_job(spark: SparkSession, input_path: str, output_path: str, n: int = DEFAULT_FILES) -> DataFrame:
    """The flagship: shard by the station's record hash, sort by (station, time, temp),
    number each (station, time) group by temp, write n sorted files."""
    return _run(spark, input_path, output_path, custom_numbering, WEATHER_NO_IGNORE, WEATHER_NO_IGNORE, n)


def composite_key_sort_job(
    spark: SparkSession, input_path: str, output_path: str, n: int = DEFAULT_FILES
) -> DataFrame:
    """Route by the station's natural-key hash, sort by (station, time) in UTF-16 order,
    number each station's readings by time, write n sorted files."""
    return _run(spark, input_path, output_path, composite_numbering, WEATHER, WEATHER, n)


def legacy_custom_sort_job(
    spark: SparkSession, legacy_path: str, output_path: str, n: int = DEFAULT_FILES
) -> DataFrame:
    """The flagship over readings stored in the older layout, read through WeatherNoIgnore."""
    return _run(spark, legacy_path, output_path, custom_numbering, WEATHER_NO_IGNORE, WEATHER_NO_IGNORE, n)


def archive_readings(readings: DataFrame, output_path: str, n: int = DEFAULT_FILES) -> DataFrame:
    """Number readings as the flagship does, write ``n`` sorted files and return the readings as written."""
    spark, numbered = readings.sparkSession, gather_shards(custom_numbering(readings, n), n)
    publish(spark, output_path, lambda folder: write_sorted_avro(numbered, folder, WEATHER_NO_IGNORE))
    return read_archive(spark, output_path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The readings of an archive as last published."""
    return read_avro(spark, published_folder(spark, path), reader_schema=WEATHER_NO_IGNORE)


def mixed_layout_sort_job(
    spark: SparkSession, input_path: str, output_path: str, n: int = DEFAULT_FILES
) -> DataFrame:
    """Bring readings stored in the older and the current layout, side by side in one folder, into one archive.

    Each file is read through WeatherNoIgnore whatever its own schema: 32-bit
    times widen, humidity goes and a missing counter takes its default.
    """
    return archive_readings(accepted_readings(read_readings(spark, input_path)), output_path, n)


def layout_report(spark: SparkSession, output_path: str, record: S.AvroType = WEATHER_NO_IGNORE) -> DataFrame:
    """Per written file: rows, distinct stations and whether rows ascend by
    (station, time, temp), read back file by file.

    Order is checked split by split in the scan itself (see
    ``file_order_pieces``), so no row is shuffled; stations are counted with
    partial aggregation.
    """
    scan = read_avro(spark, published_folder(spark, output_path), reader_schema=record)
    pieces = file_order_pieces(scan, ["station", "time", "temp"])
    order = file_order_report(pieces)
    stations = scan.select(F.col("_metadata.file_path").alias("file"), "station").groupBy("file").agg(
        F.countDistinct("station").cast("long").alias("n_stations")
    )
    return order.join(stations, "file").select(
        shard_of_file(F.col("file")).alias(SHARD), "n_rows", "n_stations", "sorted"
    )
