"""Queries whose result is fully determined, compared with reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from sortwright.plans import archive_jobs
from sortwright.plans import observation_queries as obs
from sortwright.plans import record_queries as rec
from sortwright.plans import sounding_jobs
from sortwright.plans import weather_queries as wq
from tests.conftest import assert_same_rows

CASES = [
    (wq.conform_weather, wq.CONFORMED_READINGS_SQL),
    (wq.weather_quarantine, wq.QUARANTINED_READINGS_SQL),
    (wq.weather_composite_key, wq.COMPOSITE_KEYS_SQL),
    (wq.weather_record_hash_shard, wq.WEATHER_RECORD_HASHES_SQL),
    (wq.partition_weather_by_station, wq.STATION_SPREAD_SQL),
    (wq.partition_weather_by_schema, wq.STATION_TIME_SPREAD_SQL),
    (wq.sort_stations_utf8, wq.STATIONS_BY_UTF8_SQL),
    (wq.number_with_empty_keys, wq.SINGLE_GROUP_NUMBERING_SQL),
    (wq.number_adjacent_runs_weather, wq.TEMP_RUN_NUMBERING_SQL),
    (wq.number_adjacent_runs_per_shard, wq.SHARD_TEMP_RUN_NUMBERING_SQL),
    (wq.station_running_max_temp, wq.RUNNING_MAX_TEMPS_SQL),
    (wq.reduce_groups_temp_sequence, wq.GROUP_TEMP_SEQUENCES_SQL),
    (wq.total_order_sort_weather, wq.TOTAL_ORDER_SQL),
    (wq.temp_lines_sink, wq.TEMP_LINES_SQL),
    (wq.verify_flagship_output, wq.VERIFY_SUMMARY_SQL),
    (wq.first_last_temps, wq.FIRST_LAST_TEMPS_SQL),
    (wq.station_outages, wq.STATION_OUTAGES_SQL),
    (wq.observations_latest_reading, wq.LATEST_READINGS_SQL),
    (wq.station_daily_temps, wq.DAILY_TEMPS_SQL),
    (rec.number_foo_duplicates, rec.FOO_COPIES_SQL),
    (rec.sort_foo_all_fields, rec.FOO_BY_ALL_FIELDS_SQL),
    (rec.partition_foo_by_fields, rec.FOO1_FOO2_SPREAD_SQL),
    (rec.partition_foo_by_nested_fields, rec.FOO2_BAR2_SPREAD_SQL),
    (rec.foo_record_hash_shard, rec.FOO_RECORD_HASHES_SQL),
    (rec.foo_pairs_same_shard, rec.FOO_PAIR_SAME_SHARD_SQL),
    (rec.compare_foo_pairs, rec.FOO_PAIR_COMPARISONS_SQL),
    (rec.number_ordinal_duplicates, rec.ORDINAL_COPIES_IN_ORDER_SQL),
    (rec.sort_ordinal_records, rec.ORDINAL_BY_DECLARED_ORDER_SQL),
    (obs.observations_quarantine, obs.INVALID_SKIES_SQL),
    (obs.partition_observations_by_layer_heights, obs.LAYER_HEIGHT_SPREAD_SQL),
    (obs.reduce_station_hour_skies, obs.STATION_HOUR_SKIES_SQL),
    (obs.avro_export_observations, obs.EXPORTED_OBSERVATIONS_SQL),
    (obs.sort_observations_schema_order, obs.SCHEMA_ORDER_POSITIONS_SQL),
    (obs.sort_observations_numeric_boolean, obs.NUMERIC_BOOLEAN_POSITIONS_SQL),
    (obs.sort_observations_binary, obs.BINARY_POSITIONS_SQL),
    (obs.sort_observations_enum, obs.ENUM_POSITIONS_SQL),
    (obs.sort_observations_array, obs.ARRAY_POSITIONS_SQL),
    (obs.sort_observations_array_of_records, obs.LAYER_ARRAY_POSITIONS_SQL),
    (obs.sort_observations_union, obs.UNION_POSITIONS_SQL),
    (obs.sort_observations_layers_mixed, obs.LAYERS_MIXED_POSITIONS_SQL),
    (obs.sort_observations_nullable, obs.NULLABLE_POSITIONS_SQL),
    (obs.sort_observations_composite_typed, obs.COMPOSITE_TYPED_POSITIONS_SQL),
    (obs.observation_group_numbering, obs.STATION_HOUR_NUMBERING_SQL),
    (obs.sorted_avro_sink_observations, obs.SORTED_SINK_POSITIONS_SQL),
    (archive_jobs.updated_weather_archive, archive_jobs.UPDATED_ARCHIVE_SQL),
    (archive_jobs.weather_archive_changes, archive_jobs.ARCHIVE_CHANGES_SQL),
    (sounding_jobs.sorted_soundings, sounding_jobs.SORTED_SOUNDINGS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, duck, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), duck, sql)
