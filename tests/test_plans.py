"""Plan shapes: the flagship is one exchange and one sort with no Python; scans prune."""

from __future__ import annotations

from pyspark.sql import functions as F

from sortwright import session
from sortwright.operators.sorting import ranged
from sortwright.plans import weather_jobs as J
from sortwright.plans import weather_queries as wq


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_is_one_exchange_and_one_sort(spark, data_dir):
    numbered = J.custom_numbering(wq.readings(spark, data_dir), 10)
    plan = _plan(numbered)
    assert plan.count("Exchange") == 1, plan
    assert plan.count("Sort [") == 1, plan
    assert "Python" not in plan and "ArrowEval" not in plan, plan


def test_default_and_ignores_jobs_are_one_exchange(spark, data_dir):
    for numbering in (J.default_numbering, J.ignores_numbering, J.composite_numbering):
        plan = _plan(numbering(wq.readings(spark, data_dir), 10))
        assert plan.count("Exchange") == 1, plan
        assert plan.count("Sort [") == 1, plan


def test_composite_job_has_no_window_over_a_station(spark, data_dir):
    plan = _plan(J.composite_numbering(wq.readings(spark, data_dir), 10))
    assert "Window" not in plan, plan
    assert plan.count("MapInArrow") == 2, plan  # rows reach their files in packed batches


def test_expected_layout_brings_no_shard_into_one_task(spark, data_dir):
    plan = _plan(wq.flagship_layout(wq.readings(spark, data_dir), 10))
    assert "Window" not in plan and "hashpartitioning" not in plan, plan


def test_spread_is_counted_by_as_many_tasks_as_the_rows_need(spark, data_dir, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 5000)
    report = wq.partition_weather_by_schema(spark, data_dir)
    assert report.select(F.spark_partition_id()).distinct().count() > 10


def test_ranges_follow_the_rows(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    assert ranged(spark.range(2000), [F.col("id").asc()]).select("_range_id").distinct().count() > 20


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = wq.station_natural_key_shard(spark, data_dir)
    plan = _plan(df)
    assert "ReadSchema: struct<station:string>" in plan, plan


def test_total_orders_range_partition_and_never_gather(spark, data_dir):
    from pyspark.sql import functions as F

    from sortwright.operators.sorting import input_position

    rows = input_position(wq.readings(spark, data_dir))
    orders = [F.col("station").asc(), F.col("time").asc(), F.col("_input_pos").asc()]
    plan = _plan(rows.repartitionByRange(8, *orders).sortWithinPartitions(*orders))
    assert "rangepartitioning" in plan, plan
    for query in (wq.number_with_empty_keys, wq.total_order_sort_weather, wq.number_adjacent_runs_weather):
        text = _plan(query(spark, data_dir))
        assert "SinglePartition" not in text, (query.__name__, text)


def test_copy_numbering_has_no_window_and_no_sort(spark, data_dir):
    from sortwright.plans import record_queries as rec

    plan = _plan(rec.number_foo_duplicates(spark, data_dir))
    assert "Window" not in plan and "Sort [" not in plan, plan
    assert "HashAggregate" in plan, plan


def test_order_dependent_queries_bring_no_station_into_one_task(spark, data_dir):
    for query in (wq.station_running_max_temp, wq.station_outages, wq.observations_latest_reading):
        plan = _plan(query(spark, data_dir))
        assert "Window" not in plan and "hashpartitioning" not in plan and "SinglePartition" not in plan, (query.__name__, plan)
