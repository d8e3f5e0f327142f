"""Queries whose rows are not fully fixed (ties may come in any order), checked by
their defining properties and against Python reimplementations."""

from __future__ import annotations

import math
import struct
from collections import defaultdict


from sortwright.plans import observation_queries as obs
from sortwright.plans import record_queries as rec
from sortwright.plans import weather_queries as wq


def _java_hash(units) -> int:
    h = 0
    for u in units:
        h = (31 * h + u) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def _utf16_units(s: str) -> list[int]:
    data = s.encode("utf-16-be")
    return [int.from_bytes(data[i:i + 2], "big") for i in range(0, len(data), 2)]


def _utf8_hash(s: str) -> int:
    return _java_hash([b - 256 if b >= 128 else b for b in s.encode("utf-8")])


def _fold(*xs: int) -> int:
    h = 1
    for x in xs:
        h = (31 * h + x) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def _positions_ok(rows, key):
    rows = sorted(rows, key=lambda r: r.pos)
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    keys = [key(r) for r in rows]
    assert keys == sorted(keys)


def test_mixed_direction_sort(spark, table_dir):
    rows = rec.sort_foo_mixed_direction(spark, table_dir).collect()
    _positions_ok(rows, lambda r: (r.foo2.encode(), -r.foo1))


def test_nested_spec_sort(spark, table_dir):
    rows = rec.sort_foo_nested_spec(spark, table_dir).collect()
    _positions_ok(rows, lambda r: (r.foo2.encode(), r.foo1, r.foo3.bar2))


def test_unspecified_nested_sort(spark, table_dir):
    rows = rec.sort_foo_unspecified_nested(spark, table_dir).collect()
    _positions_ok(rows, lambda r: r.foo1)


def test_descending_parent_sort(spark, table_dir):
    rows = rec.sort_foo_descending_parent(spark, table_dir).collect()
    _positions_ok(rows, lambda r: (r.foo3.bar2, r.foo1))


def test_secondary_sort_groups_number_by_bar1(spark, table_dir):
    groups = defaultdict(list)
    for r in rec.secondary_sort_foo_nested(spark, table_dir).collect():
        groups[(r.foo2, r.foo1)].append((r.counter, r.foo3.bar1))
    for members in groups.values():
        members.sort()
        assert [c for c, _ in members] == list(range(1, len(members) + 1))
        assert [b for _, b in members] == sorted(b for _, b in members)


def test_runs_per_shard_number_each_shard_time(spark, table_dir):
    groups = defaultdict(list)
    for r in wq.number_runs_per_shard(spark, table_dir).collect():
        assert r.shard == abs(_fold(_utf8_hash(r.station))) % 10
        groups[(r.shard, r.time)].append((r.counter, r.temp))
    for members in groups.values():
        members.sort()
        assert [c for c, _ in members] == list(range(1, len(members) + 1))
        assert [t for _, t in members] == sorted(t for _, t in members)


def test_natural_key_shards_match_java_string_hash(spark, table_dir):
    for r in wq.station_natural_key_shard(spark, table_dir).collect():
        j = _java_hash(_utf16_units(r.station))
        w = (j * 127) & 0xFFFFFFFF
        w = w - (1 << 32) if w >= 1 << 31 else w
        assert (r.j, r.shard) == (j, abs(w) % 10)


def test_utf16_station_order(spark, table_dir):
    rows = wq.station_order_utf16(spark, table_dir).collect()
    _positions_ok([type("R", (), {"pos": r.rank, "s": r.station}) for r in rows], lambda r: r.s.encode("utf-16-be"))


def test_observation_record_hash(spark, table_dir):
    symbols = ["CLEAR", "FEW", "SCATTERED", "BROKEN", "OVERCAST", "OBSCURED"]
    src = {r.obs_id: r for r in obs.valid_observations(spark, table_dir).collect()}
    for r in obs.observation_record_hash_shard(spark, table_dir).collect():
        o = src[r.obs_id]
        pressure = o.pressure
        bits = 0x7FC00000 if math.isnan(pressure) else struct.unpack(">i", struct.pack(">f", pressure))[0]
        temps = _fold(*[t or 0 for t in o.temps])
        h = _fold(_utf8_hash(o.station), symbols.index(o.sky), o.gust or 0, bits, 1231 if o.qc else 1237, temps)
        assert (r.h, r.shard) == (h, abs(h) % 10)


def test_range_partitions_are_balanced_and_disjoint(spark, table_dir):
    rows = sorted(wq.total_order_range_partitions(spark, table_dir).collect(), key=lambda r: r.range_id)
    n = wq.readings(spark, table_dir).count()
    assert sum(r.n_rows for r in rows) == n and len(rows) <= 64
    assert [r.range_id for r in rows] == list(range(len(rows)))
    keys = []
    for r in rows:
        first = (r.first_station.encode(), r.first_time, r.first_temp)
        last = (r.last_station.encode(), r.last_time, r.last_temp)
        assert first <= last
        assert r.n_rows <= 2 * n / 64 or first == last
        keys += [first, last]
    assert keys == sorted(keys)
    for a, b in zip(rows, rows[1:]):
        assert (a.last_station.encode(), a.last_time, a.last_temp) < (b.first_station.encode(), b.first_time, b.first_temp)


def test_map_keys_refused_and_payload_accepted(spark, table_dir):
    out = {r.spec: r for r in obs.reject_map_sort_key(spark, table_dir).collect()}
    assert not out["attrs"].accepted and "attrs" in out["attrs"].message
    assert not out["station, attrs"].accepted
    payload = out["station, time (attrs as payload)"]
    rows = obs.observations(spark, table_dir)
    assert payload.accepted and payload.n_rows == rows.count()
    assert payload.n_keys == rows.select("station", "time").distinct().count()
    assert payload.n_entries == rows.selectExpr("sum(size(attrs))").first()[0]


def test_key_specs_validated_before_reading(spark, table_dir):
    out = {(r.source, r.spec): r for r in obs.validate_key_specs(spark, table_dir).collect()}
    refused = {k for k, r in out.items() if not r.accepted}
    assert refused == {
        ("observations", "station, stations"),
        ("observations", "wind.speed, wind.gusting"),
        ("observations", "attrs"),
        ("observations", "time, time"),
        ("foo_records", "foo3.bar3"),
        ("foo_records", "Foo(foo3), Bar(bar2, bar2)"),
        ("foo_records", "Foo(foo4)"),
    }
    assert out[("foo_records", "foo2, foo1")].n_rows == rec.foo(spark, table_dir).count()
