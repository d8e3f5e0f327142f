"""Queries over typed observation records.

Observations carry every Avro type a key can hold: an enum (``sky``), a
nullable record (``wind``), nullable ints declared null-first and null-last,
float and double with NaN and signed zeros, fixed and variable bytes, a
boolean, an int array, an array of records, a three-branch union and a map.
Sorts follow the declared types: enums by symbol position, unions by branch
then value, nulls where the union declares them, bytes unsigned, NaN greatest.
Rows whose sky is not an exact symbol cannot be stored in the enum and are set
aside wherever the enum is a key or the record is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortwright import schema as S
from sortwright.functions.hashing import record_hash, shard_of
from sortwright.keys import KeySpec, KeySpecError, desc, materialize, resolve
from sortwright.operators.conform import acceptable
from sortwright.operators.grouping import secondary_sort
from sortwright.operators.partitioning import spread_report
from sortwright.operators.sorting import total_sort, with_global_position
from sortwright.plans import sqlparts as Q
from sortwright.plans.tables import table
from sortwright.plans.weather_jobs import station_shard
from sortwright.session import fresh_folder, parallelism
from sortwright.sources.avro import read_avro, shard_of_file, write_avro
from sortwright.sources.positions import with_file_positions

OBSERVATION = S.load("observation")
SKY = OBSERVATION.field("sky").type.symbols
PARTS = 10


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "observations").select(*OBSERVATION.field_names())


def valid_sky() -> Column:
    """True when sky is exactly one of the enum's symbols; case and spaces count.

    Written as ``IN`` so the scan can push it down; a null sky is not valid.
    """
    return F.col("sky").isin(*SKY)


def valid_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations whose sky the declared enum can hold.

    Only sky is checked, so scans still read just the columns a query uses;
    the other required fields are never null in the observation table.
    """
    return observations(spark, data_dir).filter(valid_sky())


def observations_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations whose sky is null or not exactly a declared symbol."""
    invalid = F.col("sky").isNull() | ~F.col("sky").isin(*SKY)
    return observations(spark, data_dir).filter(invalid).select("obs_id", "sky")


def observation_record_hash_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record hash over (station, sky, gust, pressure, qc, temps) and its shard of ten."""
    spec = KeySpec.of("station", "sky", "gust", "pressure", "qc", "temps")
    h = record_hash(OBSERVATION, spec)
    return valid_observations(spark, data_dir).select("obs_id", h.alias("h")).withColumn(
        "shard", shard_of(F.col("h"), PARTS)
    )


def partition_observations_by_layer_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition by the array of cloud-layer heights into ten and report each key's spread."""
    heights = F.transform("layers", lambda layer: layer["height"])
    placed = observations(spark, data_dir).withColumn("heights", heights).repartition(PARTS, "heights")
    return spread_report(placed, ["heights"])


def reduce_station_hour_skies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (station, time): the skies in symbol order (obs_id breaks ties) and the first id."""
    pos = F.array_position(F.array(*[F.lit(s) for s in SKY]), F.col("sky"))
    grouped = valid_observations(spark, data_dir).groupBy("station", "time").agg(
        F.sort_array(F.collect_list(F.struct(pos.alias("p"), F.col("obs_id"), F.col("sky")))).alias("_seq")
    )
    return grouped.select(
        "station",
        "time",
        F.transform("_seq", lambda e: e["sky"]).alias("skies"),
        F.col("_seq")[0]["obs_id"].alias("first_obs_id"),
    )


def avro_export_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the observations the declared schema can hold and read the files back."""
    out = fresh_folder(spark, "observations-export")
    write_avro(observations(spark, data_dir).filter(acceptable(OBSERVATION)), out, OBSERVATION)
    return read_avro(spark, out, reader_schema=OBSERVATION)


# Sort of the sorted sink: station, time descending, sky symbol, then obs_id.
SINK_SORT = KeySpec.of("station", desc("time"), "sky", "obs_id")


def sorted_avro_sink_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid observations as ten sorted Avro files sharded by station hash,
    then report each row's file and place in it."""
    numbered = secondary_sort(
        valid_observations(spark, data_dir),
        OBSERVATION,
        ["station"],
        SINK_SORT,
        [],
        PARTS,
        shard=station_shard(F.col("station"), PARTS),
    )
    out = fresh_folder(spark, "observations-sorted")
    write_avro(numbered.select(*OBSERVATION.field_names()), out, OBSERVATION)
    placed = with_file_positions(read_avro(spark, out, reader_schema=OBSERVATION).select("obs_id"))
    return placed.select("obs_id", shard_of_file(F.col("file")).alias("shard"), "pos")


def _sorted(df: DataFrame, spec) -> DataFrame:
    return total_sort(df, OBSERVATION, spec, keep=["obs_id"])


def sort_observations_schema_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort as the schema's order attributes say, obs_id breaking ties."""
    rows, (leaves,), derived = materialize(observations(spark, data_dir), resolve(KeySpec.schema_order(), OBSERVATION, "sort"))
    plain = [leaf.path for leaf in leaves if leaf.path in rows.columns and leaf.path != "obs_id"]
    orders = [*(leaf.sort_order() for leaf in leaves), F.col("obs_id").asc()]
    return with_global_position(rows.select("obs_id", *plain, *derived), orders).select("obs_id", "pos")


def sort_observations_numeric_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """qc, then wind speed (null wind first), then pressure, then obs_id."""
    spec = KeySpec.of("qc", "wind", "pressure", "obs_id", types={"Wind": ["speed"]})
    return _sorted(observations(spark, data_dir), spec)


def sort_observations_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """sensor_tag, then raw_code, as unsigned bytes with a prefix first, then obs_id."""
    return _sorted(observations(spark, data_dir), KeySpec.of("sensor_tag", "raw_code", "obs_id"))


def sort_observations_enum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid observations by sky symbol position, then obs_id."""
    valid = valid_observations(spark, data_dir)
    return total_sort(valid, OBSERVATION, KeySpec.of("sky", "obs_id"), keep=["obs_id", "sky"])


def sort_observations_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """temps element by element (a prefix first), then obs_id."""
    return _sorted(observations(spark, data_dir), KeySpec.of("temps", "obs_id"))


def sort_observations_array_of_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """layers element by element on height only, then obs_id."""
    spec = KeySpec.of("layers", "obs_id", types={"Layer": ["height"]})
    return _sorted(observations(spark, data_dir), spec)


def sort_observations_layers_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """layers element by element with Layer by (height ascending, cover descending), then obs_id.

    One array key cannot carry two directions, so each element's cover is
    turned into a value whose ascending order is cover's descending order.
    """
    spec = KeySpec.of("layers", "obs_id", types={"Layer": ["height", desc("cover")]})
    return _sorted(observations(spark, data_dir), spec)


def sort_observations_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """report by branch (int, null, string), then value, then obs_id."""
    return _sorted(observations(spark, data_dir), KeySpec.of("report", "obs_id"))


def sort_observations_nullable(spark: SparkSession, data_dir: str) -> DataFrame:
    """gust ascending (declared null-first), visibility descending (declared null-last), obs_id."""
    return _sorted(observations(spark, data_dir), KeySpec.of("gust", desc("visibility"), "obs_id"))


def sort_observations_composite_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """sky descending, wind (speed descending inside), temps descending, report, gust, obs_id."""
    spec = KeySpec.of(
        desc("sky"), "wind", desc("temps"), "report", "gust", "obs_id", types={"Wind": [desc("speed")]}
    )
    return _sorted(valid_observations(spark, data_dir), spec)


def observation_group_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition by station, sort by (station, time, sky, obs_id), number within (station, time)."""
    numbered = secondary_sort(
        valid_observations(spark, data_dir),
        OBSERVATION,
        ["station"],
        ["station", "time", "sky", "obs_id"],
        ["station", "time"],
        parallelism(spark),
    )
    return numbered.select("obs_id", "station", "time", "counter")


def _attempts(df: DataFrame, table_name: str, record: S.AvroType, candidates) -> DataFrame:
    """Resolve each candidate specification before touching data; run the accepted
    ones over the whole table and report what each did."""
    spark = df.sparkSession
    parts = []
    for role, label, spec in candidates:
        try:
            leaves = resolve(spec, record, role)
            err = None
        except KeySpecError as exc:
            leaves, err = None, str(exc)
        if leaves is None:
            parts.append(
                spark.createDataFrame(
                    [(table_name, role, label, False, err)],
                    "source string, role string, spec string, accepted boolean, message string",
                ).select("*", F.lit(None).cast("long").alias("n_rows"), F.lit(None).cast("long").alias("n_keys"))
            )
            continue
        keys = [leaf.expr.alias(f"k{i}") for i, leaf in enumerate(leaves)]
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            per_key.agg(
                F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_keys")
            ).select(
                F.lit(table_name).alias("source"),
                F.lit(role).alias("role"),
                F.lit(label).alias("spec"),
                F.lit(True).alias("accepted"),
                F.lit(None).cast("string").alias("message"),
                "n_rows",
                "n_keys",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reject_map_sort_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refuse attrs (a map) as a sort, group or partition key; accept it as payload.

    The accepted specification numbers all observations of each station and time
    with attrs carried along, and reports the rows, the distinct keys and the
    map entries that came through.
    """
    refused = _attempts(observations(spark, data_dir), "observations", OBSERVATION, [
        ("sort", "attrs", KeySpec.of("attrs")),
        ("group", "station, attrs", KeySpec.of("station", "attrs")),
        ("partition", "attrs", KeySpec.of("attrs")),
    ])
    key = ["station", "time"]
    rows = observations(spark, data_dir).select(*key, "obs_id", "attrs")
    numbered = secondary_sort(rows, OBSERVATION, key, [*key, "obs_id"], key, parallelism(spark))
    carried = numbered.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("counter") == 1).alias("n_keys"),
        F.coalesce(F.sum(F.size("attrs")), F.lit(0)).alias("n_entries"),
    ).select(
        F.lit("observations").alias("source"),
        F.lit("sort").alias("role"),
        F.lit("station, time (attrs as payload)").alias("spec"),
        F.lit(True).alias("accepted"),
        F.lit(None).cast("string").alias("message"),
        "*",
    )
    return refused.withColumn("n_entries", F.lit(None).cast("long")).unionByName(carried)


def validate_key_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check partition, sort and group specifications against their schemas before
    reading data: unknown fields, map fields and fields listed twice are refused.
    The accepted ones run over their whole tables."""
    from sortwright.plans.record_queries import FOO, foo

    obs_candidates = [
        ("partition", "station", KeySpec.of("station")),
        ("sort", "station, time desc, sky", KeySpec.of("station", desc("time"), "sky")),
        ("group", "station, stations", KeySpec.of("station", "stations")),
        ("sort", "wind.speed, wind.gusting", KeySpec.of("wind.speed", "wind.gusting")),
        ("sort", "attrs", KeySpec.of("attrs")),
        ("group", "time, time", KeySpec.of("time", desc("time"))),
        ("sort", "layers by height", KeySpec.of("layers", types={"Layer": ["height"]})),
    ]
    foo_candidates = [
        ("group", "foo2, foo1", KeySpec.of("foo2", "foo1")),
        ("sort", "foo3.bar3", KeySpec.of("foo3.bar3")),
        ("sort", "Foo(foo3), Bar(bar2, bar2)", KeySpec.of("foo3", types={"Bar": ["bar2", "bar2"]})),
        ("partition", "foo2, foo3.bar2", KeySpec.of("foo2", "foo3.bar2")),
        ("sort", "Foo(foo4)", KeySpec(types={"Foo": KeySpec.of("foo4").fields})),
    ]
    a = _attempts(observations(spark, data_dir), "observations", OBSERVATION, obs_candidates)
    b = _attempts(foo(spark, data_dir), "foo_records", FOO, foo_candidates)
    return a.unionByName(b)


# -- reference statements (DuckDB) for tests --------------------------------------------

VALID = Q.VALID_OBSERVATIONS
SKY_POS = Q.SKY_POSITION

INVALID_SKIES_SQL = f"SELECT obs_id, sky FROM observations WHERE sky IS NULL OR NOT list_contains({Q.SKY_SYMBOLS}, sky)"

LAYER_HEIGHT_SPREAD_SQL = """
SELECT list_transform(layers, lambda l: l.height) AS heights, count(*) AS n_rows, 1::BIGINT AS n_shards
FROM observations GROUP BY ALL
"""

STATION_HOUR_SKIES_SQL = f"""
SELECT station, time, list(sky ORDER BY {SKY_POS}, obs_id) AS skies,
       arg_min(obs_id, {SKY_POS} * 1e15 + obs_id) AS first_obs_id
FROM ({VALID}) GROUP BY station, time
"""

EXPORTED_OBSERVATIONS_SQL = VALID


def _positions(order: str, source: str = "observations", extra: str = "") -> str:
    return f"SELECT obs_id{extra}, row_number() OVER (ORDER BY {order}) AS pos FROM ({source})"


_WIND_NULL_FIRST = "CASE WHEN wind IS NULL THEN 0 ELSE 1 END"
_REPORT_BRANCH = "CASE WHEN report IS NULL THEN 1 WHEN report.member0 IS NOT NULL THEN 0 ELSE 2 END"

SCHEMA_ORDER_POSITIONS_SQL = _positions(
    f"station, time DESC, {_WIND_NULL_FIRST}, wind.speed DESC, obs_id", "SELECT * FROM observations"
)
NUMERIC_BOOLEAN_POSITIONS_SQL = _positions(
    f"qc, {_WIND_NULL_FIRST}, wind.speed, pressure, obs_id", "SELECT * FROM observations"
)
BINARY_POSITIONS_SQL = _positions("sensor_tag, raw_code, obs_id", "SELECT * FROM observations")
ENUM_POSITIONS_SQL = _positions(f"{SKY_POS}, obs_id", VALID, extra=", sky")
ARRAY_POSITIONS_SQL = _positions("temps, obs_id", "SELECT * FROM observations")
LAYER_ARRAY_POSITIONS_SQL = _positions(
    "list_transform(layers, lambda l: l.height), obs_id", "SELECT * FROM observations"
)
LAYERS_MIXED_POSITIONS_SQL = _positions(
    "list_transform(layers, lambda l: {'h': l.height, "
    "'c': translate(hex(encode(l.cover)), '0123456789ABCDEF', 'FEDCBA9876543210') || 'G'}), obs_id",
    "SELECT * FROM observations",
)
UNION_POSITIONS_SQL = _positions(
    f"{_REPORT_BRANCH}, report.member0, report.member1, obs_id", "SELECT * FROM observations"
)
NULLABLE_POSITIONS_SQL = _positions(
    "gust ASC NULLS FIRST, visibility DESC NULLS FIRST, obs_id", "SELECT * FROM observations"
)
COMPOSITE_TYPED_POSITIONS_SQL = _positions(
    f"{SKY_POS} DESC, {_WIND_NULL_FIRST}, wind.speed DESC, temps DESC, {_REPORT_BRANCH}, report.member0, "
    "report.member1, gust ASC NULLS FIRST, obs_id",
    VALID,
)

STATION_HOUR_NUMBERING_SQL = f"""
SELECT obs_id, station, time,
       row_number() OVER (PARTITION BY station, time ORDER BY {SKY_POS}, obs_id)::INTEGER AS counter
FROM ({VALID})
"""

SORTED_SINK_POSITIONS_SQL = f"""
SELECT obs_id, shard::INTEGER AS shard,
       row_number() OVER (PARTITION BY shard ORDER BY station, time DESC, {SKY_POS}, obs_id) AS pos
FROM (SELECT *, {Q.station_shard('station', 10)} AS shard FROM ({VALID}))
"""
