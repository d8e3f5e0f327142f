"""Large shards are sorted by many tasks and brought together in order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sortwright import session
from sortwright.plans import archive_jobs as archive
from sortwright.plans import weather_jobs as J

NUMBERINGS = {
    "custom": J.custom_numbering,
    "archive update": lambda rows, n: archive.updated_numbering(rows.limit(0), rows, n),
    "default": J.default_numbering,
    "ignores": J.ignores_numbering,
}


@pytest.mark.parametrize("name", NUMBERINGS)
def test_no_task_sorts_a_whole_shard(spark, monkeypatch, name):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    rows = spark.range(2000).selectExpr("'A' AS station", "id AS time", "1 AS temp", "0 AS counter")
    numbered = NUMBERINGS[name](rows, 2)
    shares = [r["count"] for r in numbered.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) >= 2000 and max(shares) < 500
