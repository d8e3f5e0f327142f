"""The flagship numbering over reading files that keep arriving.

Readings arrive as Avro files, in arrival order, late readings included. Each
micro-batch counts its valid readings per (station, time, temp) and publishes
the counts in a folder named after the batch. A key's total is the sum over
batches, so the stream itself keeps no state but its progress: what a batch
costs depends on its own readings, not on all that came before. Within each
(station, time), temps in ascending order take consecutive counters, so a late
reading renumbers exactly its own group.

The numbered table is kept as one row per key with its count and the counters
before it. Every few batches the new counts are added to it in one exchange and
the result is published in its place. A read takes the table as it is and adds
only counts that came since; those that the table holds are never read again.

Progress lives in the checkpoint folder, so a restart after a stop resumes from
the last committed batch. A batch that Spark replays after a failure finds its
counts already published and skips the write; what a stopped write left behind
is never read. So nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sortwright.operators.conform import conform
from sortwright.operators.grouping import expand_counts
from sortwright.schema import AvroType, struct_type, tolerant
from sortwright.sources.avro import AVRO_FORMAT, to_json
from sortwright.sources.publish import publish, published_folder, published_run

GROUP = ["station", "time"]
KEY = [*GROUP, "temp"]
COUNTS = "station string, time long, temp int, n long"


def _reading_schema(record: AvroType):
    return struct_type(tolerant(record))


def _batch_writer(updates_path: str, table_path: str | None, batches_per_table: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, target = batch.sparkSession, f"{updates_path.rstrip('/')}/batch={batch_id}"
        if published_run(spark, target) is None:
            counts = batch.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
            publish(spark, target, lambda folder: counts.write.parquet(folder))
        if table_path and (batch_id + 1) % batches_per_table == 0:
            renew_table(spark, updates_path, table_path)

    return write


def start_numbering_stream(
    spark: SparkSession,
    input_path: str,
    checkpoint_path: str,
    updates_path: str,
    record: AvroType,
    files_per_trigger: int = 1,
    available_now: bool = True,
    table_path: str | None = None,
    batches_per_table: int = 8,
) -> StreamingQuery:
    """Start the stream that counts valid readings per key.

    ``input_path`` is the folder readings arrive in; ``checkpoint_path`` holds
    the stream's progress; ``updates_path`` receives one folder per micro-batch
    with the readings that it brought for each key. With ``table_path``, the
    numbered table is kept there and renewed after every ``batches_per_table``
    batches.
    """
    stream = (
        spark.readStream.format(AVRO_FORMAT)
        .schema(_reading_schema(record))
        .option("avroSchema", to_json(tolerant(record)))
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(input_path)
    )
    writer = (
        conform(stream, record)
        .writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(_batch_writer(updates_path, table_path, batches_per_table))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _finished_batches(spark: SparkSession, updates_path: str) -> dict[int, str]:
    """The folder of counts that each finished micro-batch has published."""
    root = spark._jvm.org.apache.hadoop.fs.Path(updates_path)
    found = root.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(root)
    folders = {int(name[6:]): f"{updates_path.rstrip('/')}/{name}" for name in (s.getPath().getName() for s in found) if name.startswith("batch=")}
    return {batch: published_folder(spark, folder) for batch, folder in sorted(folders.items()) if published_run(spark, folder)}


def _counted_table(spark: SparkSession, updates_path: str, table_path: str | None) -> DataFrame:
    """One row per key: its count ``n``, how many of its group come ``before``, and the last batch ``through`` which it is right."""
    batches, table, through = _finished_batches(spark, updates_path), None, None
    if table_path and published_run(spark, table_path):
        table = spark.read.parquet(published_folder(spark, table_path))
        through = table.agg(F.max("through")).first()[0]
    fresh = [folder for batch, folder in batches.items() if through is None or batch > through]
    if not fresh and table is not None:
        return table
    counts = spark.read.schema(COUNTS).parquet(*fresh) if fresh else spark.createDataFrame([], COUNTS)
    if table is not None:
        counts = counts.unionByName(table.select(*KEY, "n"))
    # whole groups meet in one exchange, which serves the sums and the places alike
    totals = counts.repartition(*GROUP).groupBy(*KEY).agg(F.sum("n").alias("n"))
    earlier = Window.partitionBy(*GROUP).orderBy("temp").rowsBetween(Window.unboundedPreceding, -1)
    numbered = totals.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return numbered.withColumn("through", F.lit(max(batches, default=None)).cast("long"))


def renew_table(spark: SparkSession, updates_path: str, table_path: str) -> None:
    """Bring the table at ``table_path`` up to date, in one step, with all finished batches."""
    base = published_run(spark, table_path)
    renewed = _counted_table(spark, updates_path, table_path)
    publish(spark, table_path, lambda folder: renewed.write.parquet(folder), replaces=base)


def numbered_table(spark: SparkSession, updates_path: str, table_path: str | None = None) -> DataFrame:
    """Every valid reading once, with its counter in its (station, time) group by temp."""
    rows = expand_counts(_counted_table(spark, updates_path, table_path), KEY, "n", "counter", start="before")
    return rows.select(*KEY, F.col("counter").cast("int"))
