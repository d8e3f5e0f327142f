"""The streaming numbering: arrivals in several steps with a stop and restart in between."""

from __future__ import annotations

from collections import defaultdict

from sortwright.plans import weather_jobs as J
from sortwright.schema import tolerant, to_json
from sortwright.sources.avro import AVRO_FORMAT
from sortwright.streaming.numbering import numbered_table, start_numbering_stream

DDL = "station string, time bigint, temp int, counter int"


def _arrive(spark, rows, folder):
    df = spark.createDataFrame(rows, DDL)
    df.coalesce(1).write.format(AVRO_FORMAT).option("avroSchema", to_json(tolerant(J.WEATHER_NO_IGNORE))).save(folder)


def test_restart_neither_loses_nor_doubles(spark, scratch):
    first = [("A", 1, 5, 0), ("A", 1, 3, None), ("B", 2, 1, 0), ("A", 1, None, 0)]
    late = [("A", 1, 4, 0), ("A", 1, 3, 0), (None, 3, 3, 0), ("B", 9, 0, 2)]
    arrivals, state, updates = f"{scratch}/in", f"{scratch}/state", f"{scratch}/updates"
    _arrive(spark, first, f"{arrivals}/a1")
    q = start_numbering_stream(spark, f"{arrivals}/*", state, updates, J.WEATHER_NO_IGNORE)
    q.awaitTermination()
    _arrive(spark, late, f"{arrivals}/a2")
    q = start_numbering_stream(spark, f"{arrivals}/*", state, updates, J.WEATHER_NO_IGNORE)
    q.awaitTermination()
    q = start_numbering_stream(spark, f"{arrivals}/*", state, updates, J.WEATHER_NO_IGNORE)
    q.awaitTermination()
    got = sorted(tuple(r) for r in numbered_table(spark, updates).collect())
    groups = defaultdict(list)
    for s, t, tp, _ in first + late:
        if s is not None and t is not None and tp is not None:
            groups[(s, t)].append(tp)
    want = sorted((s, t, tp, i + 1) for (s, t), temps in groups.items() for i, tp in enumerate(sorted(temps)))
    assert got == want


def test_stream_keeps_no_state_that_grows_with_its_keys(spark, scratch):
    _arrive(spark, [("A", 1, 5, 0), ("B", 2, 6, 0)], f"{scratch}/in/a")
    q = start_numbering_stream(spark, f"{scratch}/in/*", f"{scratch}/state", f"{scratch}/updates", J.WEATHER_NO_IGNORE)
    q.awaitTermination()
    assert q.lastProgress["numInputRows"] == 2 and not q.lastProgress["stateOperators"]
    assert numbered_table(spark, f"{scratch}/updates").count() == 2
