"""Balloon soundings as a sorted, numbered archive.

Soundings are keyed by nested and typed fields: their launch (a record with an
enum), a nullable slot and an array of level records in descending order.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortwright import schema as S
from sortwright.functions.hashing import record_hash, shard_of
from sortwright.keys import KeySpec, desc
from sortwright.operators.conform import acceptable, quarantine
from sortwright.operators.grouping import SHARD, secondary_sort
from sortwright.plans import sqlparts as Q
from sortwright.plans.tables import table
from sortwright.session import fresh_folder
from sortwright.sources.avro import read_avro, shard_of_file, write_sorted_avro
from sortwright.sources.positions import with_file_positions
from sortwright.sources.publish import publish, published_folder

SOUNDING = S.load("sounding")
DEFAULT_FILES = 10

_TYPES = {"Launch": ["site", "kind"], "Level": ["flag", "temp", "dew"]}
LAUNCH = KeySpec.of("launch", types=_TYPES)
LAUNCH_SLOT = KeySpec.of("launch", "slot", types=_TYPES)
BY_LEVELS = KeySpec.of("launch", "slot", desc("levels"), "sounding_id", types=_TYPES)


def _numbered(record: S.AvroType) -> S.AvroType:
    """The record with a ``counter`` after its own fields."""
    js = json.loads(S.to_json(record))
    js["name"] = f"Numbered{js['name']}"
    js["fields"].append({"name": "counter", "type": "int"})
    return S.parse(js)


NUMBERED_SOUNDING = _numbered(SOUNDING)


def quarantined_soundings(soundings: DataFrame) -> DataFrame:
    """Soundings that the record cannot hold, with the fields at fault."""
    return quarantine(soundings, SOUNDING)


def sort_soundings(soundings: DataFrame, output_path: str, n: int = DEFAULT_FILES) -> DataFrame:
    """Write soundings as ``n`` sorted Avro files and return each one's file and place.

    All soundings of a launch share a file. Files are sorted by launch, slot,
    levels (descending) and id; ``counter`` numbers the soundings of each launch
    and slot. Soundings that the record cannot hold are left to
    :func:`quarantined_soundings`.
    """
    numbered = secondary_sort(
        soundings.where(acceptable(SOUNDING)).select(*SOUNDING.field_names()),
        SOUNDING,
        LAUNCH,
        BY_LEVELS,
        LAUNCH_SLOT,
        n,
        shard=shard_of(record_hash(SOUNDING, LAUNCH), n),
    )
    spark = soundings.sparkSession
    publish(spark, output_path, lambda folder: write_sorted_avro(numbered, folder, NUMBERED_SOUNDING))
    written = read_avro(spark, published_folder(spark, output_path), reader_schema=NUMBERED_SOUNDING)
    placed = with_file_positions(written.select("sounding_id", "counter"))
    return placed.select("sounding_id", shard_of_file(F.col("file")).alias(SHARD), "counter", "pos")


def sorted_soundings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the table ``soundings`` in a new folder."""
    return sort_soundings(table(spark, data_dir, "soundings"), fresh_folder(spark, "soundings"))


SORTED_SOUNDINGS_SQL = f"""
WITH kinds AS (SELECT ['ROUTINE', 'SPECIAL', 'TEST'] AS kinds, ['GOOD', 'SUSPECT', 'BAD'] AS flags),
ok AS (
    SELECT sounding_id, launch.site AS site, list_position(kinds, launch.kind) - 1 AS kind, slot,
           list_transform(levels, lambda x: {{
               'flag': list_position(flags, x.flag),
               'no_temp': x.temp IS NULL, 'temp': coalesce(x.temp, 0) + 0.0::DOUBLE,
               'has_dew': x.dew IS NOT NULL, 'dew': coalesce(x.dew, 0) + 0.0::DOUBLE}}) AS levels
    FROM soundings, kinds
    WHERE sounding_id IS NOT NULL AND launch.site IS NOT NULL AND list_contains(kinds, launch.kind) AND levels IS NOT NULL
      AND len(list_filter(levels, lambda x: x IS NULL OR x.flag IS NULL OR NOT list_contains(flags, x.flag))) = 0),
placed AS (SELECT *, {Q.shard(Q.signed32(Q.unsigned32(f"992 + 31 * {Q.utf8_hash('site')} + kind")), 10)}::INTEGER AS shard FROM ok)
SELECT sounding_id, shard,
       row_number() OVER (PARTITION BY site, kind, slot ORDER BY levels DESC, sounding_id)::INTEGER AS counter,
       row_number() OVER (PARTITION BY shard ORDER BY site, kind, slot NULLS LAST, levels DESC, sounding_id) AS pos
FROM placed
"""
