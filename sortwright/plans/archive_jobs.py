"""Keeping a sorted archive of readings up to date, and saying what an update changed.

The archive is what the flagship job writes: one file per shard of stations,
each sorted by (station, time, temp), every reading numbered within its
(station, time). A delivery replaces the archive's readings of each
(station, time) that it holds and leaves all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortwright.keys import desc, record_from_struct
from sortwright.operators.gathering import gather_shards
from sortwright.operators.grouping import secondary_sort
from sortwright.plans import weather_jobs as J
from sortwright.plans.tables import table
from sortwright.session import fresh_folder, tasks_for
from sortwright.sources.avro import read_avro, write_sorted_avro
from sortwright.sources.publish import publish, published_folder, published_run

READING = ["station", "time", "temp"]


def updated_numbering(archive: DataFrame, delivery: DataFrame, n: int = J.DEFAULT_FILES) -> DataFrame:
    """The archive's readings after a delivery, in shards, sorted and numbered anew.

    Both sides meet in the one exchange that the files need anyway. In each
    (station, time) delivered readings sort first, so the group's first row says
    whether the archive's own readings stay.
    """
    both = archive.select(*READING, F.lit(0).alias("delivered")).unionAll(delivery.select(*READING, F.lit(1)))
    numbered = secondary_sort(
        both,
        record_from_struct(both.schema),
        ["station"],
        ["station", "time", desc("delivered"), "temp"],
        ["station", "time"],
        n,
        shard=J.station_shard(F.col("station"), n),
        ranges=tasks_for(both),
    )
    group = Window.partitionBy("shard", "station", "time").orderBy(F.desc("delivered"), "temp")
    return numbered.withColumn("kept", F.first("delivered").over(group)).where("delivered = kept").select(*J.FIELDS, "shard")


def update_archive(spark: SparkSession, path: str, delivery: DataFrame, n: int = J.DEFAULT_FILES) -> DataFrame:
    """Bring the archive at ``path`` up to date with ``delivery`` and return its readings.

    Rows of the delivery that are no valid readings replace nothing. The new
    archive is published in one step: a stop at any moment leaves the old one,
    and the same delivery may be applied again. If another update has been
    published meanwhile, this one raises ``DatasetChanged``.
    """
    before = published_run(spark, path)
    archive = read_avro(spark, published_folder(spark, path), reader_schema=J.WEATHER_NO_IGNORE)
    updated = gather_shards(updated_numbering(archive, J.accepted_readings(delivery), n), n)
    publish(spark, path, lambda folder: write_sorted_avro(updated, folder, J.WEATHER_NO_IGNORE), replaces=before)
    return J.read_archive(spark, path)


def changed_groups(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each (station, time) whose readings differ, with how many went and how many came.

    Equal readings of both sides pair off one to one. Counts are summed before
    any row is shuffled, so large groups of equal readings cost one row a task.
    """
    counted = before.select(*READING, F.lit(-1).alias("n")).unionAll(after.select(*READING, F.lit(1)))
    left_over = counted.groupBy(*READING).agg(F.sum("n").alias("n")).where("n <> 0")
    return left_over.groupBy("station", "time").agg(
        F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("removed"), F.sum(F.greatest("n", F.lit(0))).alias("added")
    )


def _archived(spark: SparkSession, data_dir: str, name: str) -> str:
    """A new archive of the readings kept under the older layout."""
    path = fresh_folder(spark, name)
    older = table(spark, data_dir, "legacy_readings").select("station", F.col("time").cast("long").alias("time"), "temp", F.lit(0).alias("counter"))
    J.archive_readings(older, path)
    return path


def updated_weather_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive of older readings after the weather feed has been delivered to it."""
    return update_archive(spark, _archived(spark, data_dir, "archive"), table(spark, data_dir, "weather"))


def weather_archive_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What delivering the weather feed changed in the archive of older readings, from both archives as written."""
    path = _archived(spark, data_dir, "archive")
    before = J.read_archive(spark, path)
    return changed_groups(before, update_archive(spark, path, table(spark, data_dir, "weather")))


_DELIVERED = "SELECT station, time, temp FROM weather WHERE station IS NOT NULL AND time IS NOT NULL AND temp IS NOT NULL"
_UPDATED = f"""
SELECT * FROM ({_DELIVERED}) UNION ALL
SELECT station, time::BIGINT, temp FROM legacy_readings l
WHERE NOT EXISTS (SELECT 1 FROM ({_DELIVERED}) w WHERE w.station = l.station AND w.time = l.time)
"""

UPDATED_ARCHIVE_SQL = f"""
SELECT station, time, temp, row_number() OVER (PARTITION BY station, time ORDER BY temp)::INTEGER AS counter
FROM ({_UPDATED})
"""

ARCHIVE_CHANGES_SQL = f"""
WITH b AS (SELECT station, time::BIGINT AS time, temp, count(*) AS n FROM legacy_readings GROUP BY ALL),
a AS (SELECT station, time, temp, count(*) AS n FROM ({_UPDATED}) GROUP BY ALL),
d AS (SELECT coalesce(a.station, b.station) AS station, coalesce(a.time, b.time) AS time, coalesce(a.n, 0) - coalesce(b.n, 0) AS n
      FROM a FULL JOIN b ON a.station = b.station AND a.time = b.time AND a.temp = b.temp)
SELECT station, time, sum(greatest(-n, 0))::BIGINT AS removed, sum(greatest(n, 0))::BIGINT AS added
FROM d WHERE n <> 0 GROUP BY station, time
"""
