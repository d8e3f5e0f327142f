"""Queries over the weather reading feed.

Each function takes a SparkSession and the folder holding the tables and
returns a DataFrame. The feed is dirty: rows may miss time or temp, one station
(a hub) holds a tenth of all rows, several more are hot, and rows arrive out of
time order. Every plan keeps the hot station from pinning one task unless the
output itself requires its rows together (one file per station shard).
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortwright.functions.hashing import (
    as_int,
    fold,
    long_hash,
    natural_key_hash,
    natural_key_shard,
    record_hash,
    shard_of,
    utf8_signed_hash,
)
from sortwright.functions.ordering import utf16_key
from sortwright.keys import KeySpec
from sortwright.operators.gathering import gather_shards
from sortwright.operators.grouping import number_global_runs
from sortwright.operators.partitioning import partition_by_schema, place_by_shard, spread_report
from sortwright.operators.running import running
from sortwright.operators.segments import SegmentReducer, reduce_segments
from sortwright.operators.sorting import TIEBREAK, input_position, offset_lookup, range_partitions, with_global_position
from sortwright.operators.verify import compare_blocks, compared_fields, difference_summary
from sortwright.plans import weather_jobs as J
from sortwright.plans import sqlparts as Q
from sortwright.plans.tables import table
from sortwright.session import fresh_folder, tasks_for
from sortwright.sources.avro import write_avro
from sortwright.sources.text import read_written_lines, write_lines

FILES, DAY = 10, 86_400


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "weather")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather rows that are valid WeatherNoIgnore records, unset counters as 0."""
    return J.accepted_readings(weather(spark, data_dir))


def conform_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw weather shaped to the WeatherNoIgnore record; rows that cannot be records dropped."""
    return readings(spark, data_dir)


def weather_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather rows missing station, time or temp, as read, with the missing fields named."""
    return J.quarantined_readings(weather(spark, data_dir))


def weather_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid reading with its composite (station, time) key beside it."""
    return J.composite_key(readings(spark, data_dir))


def weather_record_hash_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record hash of (station, time) under the Weather schema, and its shard of ten.

    All rows count: a null time hashes to 0.
    """
    w = weather(spark, data_dir)
    h = as_int(fold([utf8_signed_hash(F.col("station")), long_hash(F.col("time"))]))
    return w.select("station", "time", h.alias("h")).withColumn("shard", shard_of(F.col("h"), FILES))


def station_natural_key_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct station's UTF-16 hash and its shard under the composite-key partitioner."""
    stations = weather(spark, data_dir).select("station").distinct()
    return stations.select(
        "station",
        natural_key_hash(F.col("station")).alias("j"),
        natural_key_shard(F.col("station"), FILES).alias("shard"),
    )


def partition_weather_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every row by the flagship's station hash and report each station's spread."""
    placed = place_by_shard(weather(spark, data_dir), J.station_shard(F.col("station"), FILES), FILES)
    report = spread_report(placed, ["station", "shard"])
    return report.select("station", "shard", "n_rows", "n_shards")


def partition_weather_by_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition valid readings on the Weather schema's ordered fields and report the spread."""
    r = readings(spark, data_dir)
    return spread_report(partition_by_schema(r, J.WEATHER, FILES), ["station", "time"], tasks_for(r))


def _rank_stations(spark: SparkSession, data_dir: str, key) -> DataFrame:
    stations = weather(spark, data_dir).select("station").distinct().withColumn("_key", key)
    ranked = with_global_position(stations, [F.col("_key").asc()], pos_col="rank", tiebreak=None)
    return ranked.select("station", "rank")


def sort_stations_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stations ranked by unsigned UTF-8 bytes (code point order)."""
    return _rank_stations(spark, data_dir, F.col("station"))


def station_order_utf16(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stations ranked by UTF-16 code units, as Java's String order."""
    return _rank_stations(spark, data_dir, utf16_key(F.col("station")))


def _in_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings(spark, data_dir).select("station", "time", "temp", J.station_shard(F.col("station"), FILES).cast("int").alias("shard"))


def number_runs_per_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard by station hash, sort by (time, temp) inside each shard and number each
    shard's runs of equal time; stations mix inside a run.

    The time leads the sort key, so a shard's run is all its rows of that time,
    and runs rather than shards are dealt to the tasks.
    """
    run = Window.partitionBy("shard", "time").orderBy("temp")
    return _in_shards(spark, data_dir).withColumn("counter", F.row_number().over(run))


def number_adjacent_runs_per_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard by station hash, sort each shard by (station, time, temp) and number
    rows within each shard's runs of equal temp; ``pos`` is the place in the shard.

    The shards follow each other in one order that is cut into ranges, so there
    are as many tasks as the cluster takes, not one for each shard. Each shard's
    first place follows from the rows of the shards before it.
    """
    orders = [F.col(c).asc() for c in ("shard", "station", "time", "temp")]
    numbered = number_global_runs(_in_shards(spark, data_dir), orders, [F.col("shard"), F.col("temp")])
    return numbered.select("station", "time", "temp", "shard", F.col("counter").cast("int"), _place_in_shard(numbered, FILES).alias("pos"))


def _place_in_shard(ordered: DataFrame, n: int) -> Column:
    """Each row's 1-based place in its shard, from its ``pos`` in an order of all ``n`` shards."""
    sizes = {r["shard"]: r["count"] for r in ordered.groupBy("shard").count().collect()}
    before = [sum(sizes.get(s, 0) for s in range(shard)) for shard in range(n)]
    return F.col("pos") - offset_lookup(before, F.col("shard"))


def number_with_empty_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty partition and group lists: every row hashes to 1, so shard 1 holds one
    group numbered in (station, time, temp) order.

    The single group is numbered over range partitions rather than in one task.
    """
    empty_hash = record_hash(J.WEATHER_NO_IGNORE, KeySpec.empty())
    orders = [F.col("station").asc(), F.col("time").asc(), F.col("temp").asc()]
    numbered = with_global_position(readings(spark, data_dir), orders, pos_col="counter")
    return numbered.select(
        "station", "time", "temp", shard_of(empty_hash, FILES).alias("shard"), F.col("counter").cast("long")
    )


def number_adjacent_runs_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """One total (station, time, temp) order; number rows inside runs of equal temp."""
    orders = [F.col("station").asc(), F.col("time").asc(), F.col("temp").asc()]
    numbered = number_global_runs(readings(spark, data_dir), orders, [F.col("temp")])
    return numbered.select("station", "time", "temp", F.col("counter").cast("int"), "pos")


def station_running_max_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest temp so far at every reading of a station, in (time, temp) order.

    The maximum is carried over ranges of the order, so a station's readings
    spread over many tasks.
    """
    r = readings(spark, data_dir).select("station", "time", "temp")
    return running(r, ["station"], [F.col("time").asc(), F.col("temp").asc()], "temp", "running_max", how="max")


def reduce_groups_temp_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (station, time): every temp in ascending order with repeats, and the count.

    Temps are counted per (station, time, temp) with partial aggregation before
    the shuffle, so a large group ships one row per distinct temp, then the
    sorted (temp, count) pairs are expanded into the group's list.
    """
    r = readings(spark, data_dir)
    counts = r.groupBy("station", "time", "temp").agg(F.count(F.lit(1)).alias("_k"))
    grouped = counts.groupBy("station", "time").agg(
        F.sort_array(F.collect_list(F.struct("temp", "_k"))).alias("_pairs"),
        F.sum("_k").cast("long").alias("n_rows"),
    )
    temps = F.flatten(F.transform("_pairs", lambda p: F.array_repeat(p["temp"], p["_k"].cast("int"))))
    return grouped.select("station", "time", temps.alias("temps"), "n_rows")


def total_order_sort_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid readings in one global (station, time, temp, counter) order, written
    as ordered Avro files whose concatenation by file number is that order.

    Range partitioning (with an input-position tie-break) spreads the hot
    station over many files. The files are then read back: each row's global
    position is the rows of earlier files plus its place in its own file, from
    one count per file.
    """
    orders = [F.col(c).asc() for c in J.FIELDS] + [F.col(TIEBREAK).asc()]
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = input_position(readings(spark, data_dir))
    ordered = keyed.repartitionByRange(n, *orders).sortWithinPartitions(*orders)
    out = fresh_folder(spark, "total-order")
    write_avro(ordered.select(*J.FIELDS), out, J.WEATHER_NO_IGNORE)
    placed = J.read_sorted_output(spark, out, J.WEATHER_NO_IGNORE)
    counts = dict(placed.groupBy("shard").count().collect())
    before = [0, *accumulate(counts.get(f, 0) for f in range(max(counts, default=0)))]
    offset = offset_lookup(before, F.col("shard"))
    return placed.select(*J.FIELDS, (offset + F.col("pos")).cast("long").alias("pos"))


def total_order_range_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """64 balanced, contiguous (station, time, temp) ranges of the valid readings."""
    spec = KeySpec.of("station", "time", "temp")
    ranges = range_partitions(readings(spark, data_dir), J.WEATHER_NO_IGNORE, spec, 64)
    return ranges.select(
        "range_id",
        "n_rows",
        F.col("first.station").alias("first_station"),
        F.col("first.time").alias("first_time"),
        F.col("first.temp").alias("first_temp"),
        F.col("last.station").alias("last_station"),
        F.col("last.time").alias("last_time"),
        F.col("last.temp").alias("last_temp"),
    )


def temp_lines_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every reading's temp as a text line (null as an empty line), read them back."""
    out = fresh_folder(spark, "temp-lines")
    write_lines(weather(spark, data_dir), F.col("temp"), out)
    return read_written_lines(spark, out)


def flagship_layout(rows: DataFrame, n: int) -> DataFrame:
    """The layout that the flagship's ``n`` files should have, by definition.

    Readings of equal (station, time, temp) are alike once numbered, so one order
    of all shards says which row belongs at each ``pos`` of each ``shard``. It is
    cut into ranges, so no task holds a shard.
    """
    sharded = rows.select("station", "time", "temp", J.station_shard(F.col("station"), n).cast("int").alias("shard"))
    orders = [F.col(c).asc() for c in ("shard", "station", "time", "temp")]
    numbered = number_global_runs(sharded, orders, [F.col("station"), F.col("time")])
    return numbered.select("station", "time", "temp", F.col("counter").cast("int"), "shard", _place_in_shard(numbered, n).alias("pos"))


class FirstLastStep(SegmentReducer):
    """The first and last temp of a group and the largest step between neighbours."""

    state = "first_temp int, last_temp int, largest_step bigint"

    def fold(self, rows, starts):
        temps = rows["temp"].to_numpy().astype("int64")
        last = np.append(starts[1:], len(temps)) - 1
        steps = np.diff(temps, prepend=0)
        steps[starts] = 0
        return temps[starts], temps[last], pa.array(np.maximum.reduceat(steps, starts), mask=last == starts)

    def merge(self, left, right):
        steps = [s for s in (left[2], right[0] - left[1], right[2]) if s is not None]
        return left[0], right[1], max(steps)


def first_last_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (station, time), a reducer over its readings in temp order: the first and
    last temp and the largest step between neighbours (null for a single reading)."""
    r = weather(spark, data_dir).select("station", "time", "temp").dropna()
    return reduce_segments(r, ["station", "time"], [F.col("temp").asc()], FirstLastStep())


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silence of a station longer than a day: its last reading before and its first one after.

    Repeated times are dropped first, with partial aggregation; each time then
    meets the one before it, carried over ranges of (station, time).
    """
    times = weather(spark, data_dir).select("station", "time").dropna().distinct()
    seen = running(times, ["station"], [F.col("time").asc()], "time", "last_seen", itself=False)
    return seen.where("time - last_seen > 86400").select("station", "last_seen", F.col("time").alias("seen_again"))


def observations_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each observation with its station's latest weather reading at or before its time.

    Readings and observations go through one order of (station, time), readings
    first, and the last reading is carried along. Of several readings at one
    time only the highest temp takes part, so repeats cost nothing.
    """
    latest = F.struct(F.col("time"), F.max("temp").alias("temp"))
    known = weather(spark, data_dir).dropna(subset=["station", "time", "temp"]).groupBy("station", "time").agg(latest.alias("reading"))
    asked = table(spark, data_dir, "observations").select("obs_id", "station", "time")
    both = asked.withColumn("asks", F.lit(True)).unionByName(known.withColumn("asks", F.lit(False)), allowMissingColumns=True)
    found = running(both, ["station"], [F.col("time").asc(), F.col("asks").asc()], "reading", "latest")
    return found.where("asks").select("obs_id", "station", "time", F.col("latest.time").alias("reading_time"), F.col("latest.temp").alias("temp"))


def station_daily_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's mean temp of each UTC day, weighted by how long temps held.

    A temp holds until the station's next reading, a day at most. Of several
    readings at one time the (lower) middle one counts.
    """
    usable = weather(spark, data_dir).dropna(subset=["station", "time", "temp"]).where("temp <> -9999")
    middle = usable.groupBy("station", "time").agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY temp)").cast("int").alias("temp"))
    held = running(middle, ["station"], [F.col("time").desc()], "time", "next", itself=False)
    until = F.least(F.coalesce("next", F.col("time") + DAY), F.col("time") + DAY)
    day = lambda time: F.expr(f"({time} - pmod({time}, {DAY})) div {DAY}")
    spans = held.select("station", "temp", "time", until.alias("until")).withColumn("last", F.col("until") - 1)
    spans = spans.withColumn("day", F.explode(F.sequence(day("time"), day("last"))))
    seconds = F.least("until", (F.col("day") + 1) * DAY) - F.greatest("time", F.col("day") * DAY)
    daily = spans.withColumn("seconds", seconds).groupBy("station", "day").agg(
        F.sum("seconds").alias("seconds"), F.sum(F.col("seconds") * F.col("temp")).alias("total")
    )
    return daily.select("station", "day", "seconds", (F.col("total") / F.col("seconds")).alias("mean_temp"))


def verify_flagship_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the flagship numbering, write it, and check the files position by position
    against the layout they should have, on all fields and on the fields the
    Weather schema orders.

    The expected layout is worked out apart from the job (see
    ``flagship_layout``); the written one is read back file by file. One
    summary row per comparison.
    """
    numbered = gather_shards(J.custom_numbering(readings(spark, data_dir), FILES), FILES)
    out = fresh_folder(spark, "verify-flagship")
    write_avro(numbered.select(*J.FIELDS), out, J.WEATHER_NO_IGNORE)
    actual = J.read_sorted_output(spark, out, J.WEATHER_NO_IGNORE)
    expected = flagship_layout(readings(spark, data_dir), FILES)
    sets = {
        "all fields": compared_fields(J.WEATHER_NO_IGNORE, ordered_only=False),
        "ordered fields": compared_fields(J.WEATHER, ordered_only=True),
    }
    compared, agreed = compare_blocks(actual, expected, sets)
    return difference_summary(compared, list(sets), agreed)


# -- reference statements (DuckDB) for tests --------------------------------------------

FIRST_LAST_TEMPS_SQL = """
SELECT station, time, min(temp) AS first_temp, max(temp) AS last_temp, max(temp::BIGINT - before) AS largest_step
FROM (SELECT station, time, temp, lag(temp) OVER (PARTITION BY station, time ORDER BY temp) AS before
      FROM weather WHERE station IS NOT NULL AND time IS NOT NULL AND temp IS NOT NULL)
GROUP BY station, time
"""

STATION_OUTAGES_SQL = """
SELECT station, last_seen, seen_again
FROM (SELECT station, time AS last_seen, lead(time) OVER (PARTITION BY station ORDER BY time) AS seen_again
      FROM (SELECT DISTINCT station, time FROM weather WHERE station IS NOT NULL AND time IS NOT NULL))
WHERE seen_again - last_seen > 86400
"""

LATEST_READINGS_SQL = """
WITH r AS (SELECT station, time, max(temp) AS temp FROM weather
           WHERE station IS NOT NULL AND time IS NOT NULL AND temp IS NOT NULL GROUP BY station, time)
SELECT o.obs_id, o.station, o.time, r.time AS reading_time, r.temp
FROM observations o ASOF LEFT JOIN r ON o.station = r.station AND o.time >= r.time
"""

DAILY_TEMPS_SQL = """
WITH r AS (SELECT station, time, quantile_disc(temp, 0.5) AS temp FROM weather
           WHERE station IS NOT NULL AND time IS NOT NULL AND temp IS NOT NULL AND temp <> -9999 GROUP BY station, time),
h AS (SELECT *, least(coalesce(lead(time) OVER (PARTITION BY station ORDER BY time), time + 86400), time + 86400) AS until FROM r),
d AS (SELECT *, unnest(range(time // 86400, (until - 1) // 86400 + 1)) AS day FROM h),
s AS (SELECT station, day, temp, least(until, (day + 1) * 86400) - greatest(time, day * 86400) AS seconds FROM d)
SELECT station, day, sum(seconds)::BIGINT AS seconds, sum(seconds * temp)::DOUBLE / sum(seconds) AS mean_temp
FROM s GROUP BY station, day
"""

ACCEPTED = Q.ACCEPTED_READINGS

CONFORMED_READINGS_SQL = ACCEPTED

QUARANTINED_READINGS_SQL = """
SELECT station, time, temp, counter,
       concat_ws(',', CASE WHEN station IS NULL THEN 'station' END,
                      CASE WHEN time IS NULL THEN 'time' END,
                      CASE WHEN temp IS NULL THEN 'temp' END) AS reason
FROM weather WHERE station IS NULL OR time IS NULL OR temp IS NULL
"""

COMPOSITE_KEYS_SQL = f"""
SELECT station, time, temp, counter, {{'station': station, 'time': time}} AS key FROM ({ACCEPTED})
"""

_TIME_HASH = Q.unsigned32("xor(coalesce(time, 0), (coalesce(time, 0)::UBIGINT >> 32)::BIGINT)")
_WEATHER_HASH = Q.signed32(Q.fold(Q.utf8_hash("station"), _TIME_HASH))

WEATHER_RECORD_HASHES_SQL = f"""
SELECT station, time, h::INTEGER AS h, (abs(h) % 10)::INTEGER AS shard
FROM (SELECT station, time, {_WEATHER_HASH} AS h FROM weather)
"""

STATION_SPREAD_SQL = f"""
SELECT station, {Q.station_shard('station', 10)}::INTEGER AS shard, count(*) AS n_rows, 1::BIGINT AS n_shards
FROM weather GROUP BY station
"""

STATION_TIME_SPREAD_SQL = f"""
SELECT station, time, count(*) AS n_rows, 1::BIGINT AS n_shards FROM ({ACCEPTED}) GROUP BY station, time
"""

STATIONS_BY_UTF8_SQL = """
SELECT station, row_number() OVER (ORDER BY station) AS rank FROM (SELECT DISTINCT station FROM weather)
"""

SINGLE_GROUP_NUMBERING_SQL = f"""
SELECT station, time, temp, 1 AS shard, row_number() OVER (ORDER BY station, time, temp) AS counter
FROM ({ACCEPTED})
"""

SHARD_TEMP_RUN_NUMBERING_SQL = f"""
WITH s AS (SELECT station, time, temp, {Q.station_shard('station', 10)}::INTEGER AS shard FROM ({ACCEPTED})),
p AS (SELECT *, row_number() OVER (PARTITION BY shard ORDER BY station, time, temp) AS pos FROM s),
f AS (SELECT *, CASE WHEN temp = lag(temp) OVER (PARTITION BY shard ORDER BY pos) THEN 0 ELSE 1 END AS fresh FROM p),
g AS (SELECT *, sum(fresh) OVER (PARTITION BY shard ORDER BY pos) AS run FROM f)
SELECT station, time, temp, shard, row_number() OVER (PARTITION BY shard, run ORDER BY pos)::INTEGER AS counter, pos
FROM g
"""

TEMP_RUN_NUMBERING_SQL = f"""
WITH s AS (SELECT station, time, temp, row_number() OVER (ORDER BY station, time, temp) AS pos FROM ({ACCEPTED})),
f AS (SELECT *, CASE WHEN temp = lag(temp) OVER (ORDER BY pos) THEN 0 ELSE 1 END AS fresh FROM s),
g AS (SELECT *, sum(fresh) OVER (ORDER BY pos) AS run FROM f)
SELECT station, time, temp, row_number() OVER (PARTITION BY run ORDER BY pos)::INTEGER AS counter, pos FROM g
"""

RUNNING_MAX_TEMPS_SQL = f"""
SELECT station, time, temp, max(temp) OVER (PARTITION BY station ORDER BY time, temp) AS running_max
FROM ({ACCEPTED})
"""

GROUP_TEMP_SEQUENCES_SQL = f"""
SELECT station, time, list(temp ORDER BY temp) AS temps, count(*) AS n_rows FROM ({ACCEPTED}) GROUP BY station, time
"""

TOTAL_ORDER_SQL = f"""
SELECT station, time, temp, counter, row_number() OVER (ORDER BY station, time, temp, counter) AS pos
FROM ({ACCEPTED})
"""

TEMP_LINES_SQL = "SELECT coalesce(temp::VARCHAR, '') AS line FROM weather"

FLAGSHIP_NUMBERING_SQL = f"""
SELECT station, time, temp, row_number() OVER (PARTITION BY station, time ORDER BY temp)::INTEGER AS counter
FROM ({ACCEPTED})
"""

VERIFY_SUMMARY_SQL = f"""
SELECT c AS comparison, (SELECT count(*) FROM ({ACCEPTED})) AS n_positions, 0::BIGINT AS n_differences,
       NULL::INTEGER AS first_file, NULL::BIGINT AS first_pos
FROM (VALUES ('all fields'), ('ordered fields')) t(c)
"""
