"""Published datasets: whole at any moment, whatever stops a job, and updates of an archive."""

from __future__ import annotations

import os

import pytest

from sortwright.plans import archive_jobs as A
from sortwright.plans import weather_jobs as J

READINGS = "station string, time long, temp int, counter int"


def readings(spark, *rows):
    return spark.createDataFrame([(*r, 0) for r in rows], READINGS)


def archived(spark, path):
    return sorted(map(tuple, J.read_archive(spark, path).collect()))


class Stopped(BaseException):
    """Stands for a job that is killed."""


def _die(*_, **__):
    raise Stopped


@pytest.fixture()
def archive(spark, scratch):
    J.archive_readings(readings(spark, ("A", 1, 4), ("A", 1, 9), ("A", 2, 5), ("B", 1, 1), ("B", 1, 1)), scratch, 3)
    return scratch


OLD = [("A", 1, 4, 1), ("A", 1, 9, 2), ("A", 2, 5, 1), ("B", 1, 1, 1), ("B", 1, 1, 2)]
NEW = [("A", 1, 7, 1), ("A", 1, 7, 2), ("A", 2, 5, 1), ("B", 1, 1, 1), ("B", 1, 1, 2), ("C", 1, 0, 1)]


def delivery(spark):
    return spark.createDataFrame([("A", 1, 7, None), ("A", 1, 7, 3), ("C", 1, 0, 0), ("A", 2, None, 0), (None, 1, 1, 0), ("B", None, 2, 0)], READINGS)


def test_changes_pair_off_equal_readings(spark):
    before = readings(spark, ("A", 1, 3), ("A", 1, 3), ("A", 1, 5), ("B", 1, 1), ("C", 1, 1))
    after = readings(spark, ("A", 1, 3), ("A", 1, 5), ("A", 1, 6), ("A", 1, 6), ("B", 1, 1), ("D", 1, 1))
    assert sorted(map(tuple, A.changed_groups(before, after).collect())) == [("A", 1, 1, 2), ("C", 1, 1, 0), ("D", 1, 0, 1)]
    assert A.changed_groups(before, before).count() == 0


def test_update_plans_one_exchange(spark, archive):
    plan = A.updated_numbering(J.read_archive(spark, archive), readings(spark, ("A", 1, 1)), 3)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
