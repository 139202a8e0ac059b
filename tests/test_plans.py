"""Batch plans stay in the JVM and keep filters and column pruning at the scan."""

from __future__ import annotations

from inspect import signature

import pytest
from conftest import assert_same_rows, data_dir

from strider import jobs
from strider.session import job_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "name",
    ["activity_rankings", "movement_alerts", "sliding_window_alerts", "session_windows", "ranking_update_stream",
     "hopping_window_alerts", "enrich_views_current", "loader_rankings"],
)
def test_no_python_in_plan(spark, name):
    job = getattr(jobs, name)
    unwritten = {"write": False} if "write" in signature(job).parameters else {}  # or the plan would only read the output
    df = job(spark, data_dir("sf0.001"), **unwritten)
    df.count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark):
    from strider.operators import decode
    from strider.sources.logs import read_table

    views = decode.decode_views(read_table(spark, data_dir("sf0.001"), "view_log"))
    plan = views.select("user_id")._jdf.queryExecution().executedPlan().toString()
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert schema == "struct<payload:string>"
    compacted = jobs.activity_log_compaction(spark, data_dir("sf0.001"), write=False).select("record_key")
    plan = compacted._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<record_key:string>" in plan


def test_key_filter_reaches_the_scan(spark):
    df = jobs.fix_stream_from_offsets(spark, data_dir("sf0.001"), write=False).where("topic_partition = 1")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(topic_partition,1)" in plan.split("PushedFilters: ")[1].split("]")[0]


def test_lookups_read_a_stored_table(spark):
    tables, out = data_dir("sf0.001"), job_dir(spark, "stored-rankings")
    jobs.run_activity_rankings(spark, tables, out)
    for lookup, pushed in ((jobs.rankings_all, ""), (jobs.rankings_get, "EqualTo(activity_key,11)"),
                           (jobs.rankings_range, "GreaterThanOrEqual(activity_key,1)"), (jobs.rankings_count, "")):
        found = lookup(spark, tables, store_dir=out)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1 and pushed in plan.split("PushedFilters: ")[1].split("]")[0]
        assert_same_rows(found, lookup(spark, tables).toPandas())


def test_window_lookups_read_a_stored_table(spark):
    tables, out = data_dir("sf0.001"), job_dir(spark, "stored-windows")
    jobs.run_movement_alerts(spark, tables, out)
    for lookup, pushed in ((jobs.windows_all, ""), (jobs.windows_time_range, "GreaterThanOrEqual(window_start"),
                           (jobs.windows_key_range, "EqualTo(record_key,7)")):
        found = lookup(spark, tables, store_dir=out)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1 and pushed in plan.split("PushedFilters: ")[1].split("]")[0]
        assert "history" not in plan
        assert_same_rows(found, lookup(spark, tables).toPandas())


def test_window_ends_use_hash_aggregation(spark):
    for job in (jobs.window_endpoints, jobs.hopping_window_alerts, jobs.session_window_alerts):
        plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_tasks_of_hopping_windows_grow_with_the_log(spark, monkeypatch):
    from strider.plans import alerts
    from strider.sources.logs import read_table

    log = read_table(spark, data_dir("sf0.001"), "fix_log")
    expected = alerts.hopping_alerts(alerts.fix_rows(log)).toPandas()
    monkeypatch.setattr(alerts, "SLICE_ROWS", log.count() // 20)
    fixes = alerts.fix_rows(log)
    assert fixes.rows.rdd.getNumPartitions() >= 20 > int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = alerts.hopping_alerts(fixes)
    assert found.rdd.getNumPartitions() >= 20
    assert_same_rows(found, expected)
