"""Streaming and incremental jobs end with the same rows as the batch jobs,
also when input arrives in several files, repeats records, and the job is
stopped and restarted from its checkpoint in between."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from conftest import assert_same_rows, data_dir, duckdb_frame
from pyspark.sql import functions as F

from strider import jobs
from strider.plans import alerts_sql, rankings_sql
from strider.sources.logs import read_table, split_at_offsets
from strider.streaming import views
from strider.streaming.alerts import WindowStore
from strider.streaming.views import RankingStore


def _chunks(table: pa.Table, parts: int) -> list[pa.Table]:
    """Split a log into consecutive offset ranges per partition (arrival order kept)."""
    order = pc.sort_indices(table, sort_keys=[("topic_partition", "ascending"), ("log_offset", "ascending")])
    table = table.take(order)
    sizes = {}
    for p in table.column("topic_partition").to_pylist():
        sizes[p] = sizes.get(p, 0) + 1
    seen: dict[int, int] = {}
    labels = []
    for p in table.column("topic_partition").to_pylist():
        i = seen.get(p, 0)
        seen[p] = i + 1
        labels.append(min(parts - 1, i * parts // sizes[p]))
    labels_arr = pa.array(labels)
    return [table.filter(pc.equal(labels_arr, k)) for k in range(parts)]


def _staged_source(names: list[str], scale: str) -> tuple[str, dict[str, list[pa.Table]]]:
    source = tempfile.mkdtemp(prefix="strider-stream-src-")
    pieces = {}
    for name in names:
        pieces[name] = _chunks(pq.read_table(os.path.join(data_dir(scale), f"{name}.parquet")), 3)
    return source, pieces


_STAMP = [1_700_000_000]


def _put(source: str, name: str, index: int, table: pa.Table) -> None:
    """Add one file to a staged log folder.

    The file source takes files in modification-time order, so each new file
    gets a later time than every file before it, as a growing log would.
    """
    path = os.path.join(source, f"{name}-{index:03d}.parquet")
    pq.write_table(table, path)
    _STAMP[0] += 10
    os.utime(path, (_STAMP[0], _STAMP[0]))


def test_view_stream_restarts_without_loss_or_repeats(spark):
    source, pieces = _staged_source(["view_log"], "sf0.001")
    out = tempfile.mkdtemp(prefix="strider-stream-out-")
    _put(source, "view_log", 0, pieces["view_log"][0])
    _put(source, "view_log", 1, pieces["view_log"][1])
    views.view_stream_scan(spark, source, out)
    # Restart: one new file and a file repeating records already processed.
    _put(source, "view_log", 2, pieces["view_log"][2])
    _put(source, "view_log", 3, pieces["view_log"][1].slice(0, 50))
    got = views.view_stream_scan(spark, source, out)
    assert_same_rows(got, duckdb_frame(data_dir("sf0.001"), rankings_sql.VIEW_DECODE_SQL))


def test_ranking_stream_restarts_and_matches_batch(spark):
    names = ["view_log", "activity_log", "user_log"]
    source, pieces = _staged_source(names, "sf0.001")
    out = tempfile.mkdtemp(prefix="strider-stream-out-")
    for name in ("activity_log", "user_log"):
        for i, piece in enumerate(pieces[name]):
            _put(source, name, i, piece)
    _put(source, "view_log", 0, pieces["view_log"][0])
    views.activity_rankings_stream(spark, source, out)
    _put(source, "view_log", 1, pieces["view_log"][1])
    _put(source, "view_log", 2, pieces["view_log"][2])
    _put(source, "view_log", 3, pieces["view_log"][0].slice(0, 40))
    got = views.activity_rankings_stream(spark, source, out)
    assert_same_rows(got, duckdb_frame(data_dir("sf0.001"), rankings_sql.ACTIVITY_RANKINGS_SQL))


@pytest.mark.parametrize("late", ["activity_log", "user_log"])
def test_ranking_stream_with_a_late_changelog_matches_batch(spark, late):
    source, pieces = _staged_source(["view_log", "activity_log", "user_log"], "sf0.001")
    out = tempfile.mkdtemp(prefix="strider-stream-out-")
    for name, parts in pieces.items():
        for i, piece in enumerate(parts[:1] if name == late else parts):
            _put(source, name, i, piece)
    expected = duckdb_frame(data_dir("sf0.001"), rankings_sql.ACTIVITY_RANKINGS_SQL)
    assert views.activity_rankings_stream(spark, source, out).count() != len(expected)
    _put(source, late, 1, pieces[late][1])
    _put(source, late, 2, pieces[late][2])
    assert_same_rows(views.activity_rankings_stream(spark, source, out), expected)


def test_enriched_stream_matches_batch(spark):
    got = jobs.enriched_view_stream(spark, data_dir("sf0.001"))
    assert_same_rows(got, duckdb_frame(data_dir("sf0.001"), rankings_sql.ENRICH_VIEWS_AS_OF_SQL))


def test_rankings_merge_equals_rebuild_and_is_idempotent(spark):
    tables = data_dir("sf0.01")
    logs = {n: read_table(spark, tables, n) for n in ("view_log", "activity_log", "user_log")}
    cut = logs["view_log"].agg(F.percentile_approx("record_ts", 0.3)).first()[0]
    store = RankingStore(spark, tempfile.mkdtemp(prefix="strider-merge-"))
    ts = F.lit(cut).cast("timestamp")
    order = ("view_log", "activity_log", "user_log")
    assert store.merge(*(logs[n].where(F.col("record_ts") <= ts) for n in order), batch_id=0)
    before = {r["activity_id"]: r["n"] for r in store.rankings().groupBy("activity_id").agg(F.count("*").alias("n")).collect()}
    later = [logs[n].where(F.col("record_ts") > ts) for n in order]
    assert store.merge(*later, batch_id=1)
    assert not store.merge(*later, batch_id=1)
    assert_same_rows(store.rankings(), duckdb_frame(tables, rankings_sql.ACTIVITY_RANKINGS_SQL))
    after = {r["activity_id"]: r["n"] for r in store.rankings().groupBy("activity_id").agg(F.count("*").alias("n")).collect()}
    assert all(after[a] >= n for a, n in before.items())


def test_window_store_merge_equals_one_run(spark):
    tables = data_dir("odd")
    log = read_table(spark, tables, "fix_log")
    cuts = log.groupBy("topic_partition").agg(F.percentile_approx("log_offset", 0.4).alias("cut_offset"))
    below, rest = split_at_offsets(log, cuts)
    root = tempfile.mkdtemp(prefix="strider-windows-")
    store = WindowStore(spark, root)
    assert store.merge(below, 0)
    files = {f: f.stat().st_mtime_ns for f in Path(root).rglob("*.parquet")}
    assert store.merge(rest, 1)
    assert files and all(f.stat().st_mtime_ns == written for f, written in files.items())
    assert not store.merge(rest, 1)
    alerts = store.alerts()
    assert alerts.count() == alerts.select("record_key", "window_start").distinct().count()
    assert_same_rows(alerts, duckdb_frame(tables, alerts_sql.MOVEMENT_ALERTS_SQL))
    expected = duckdb_frame(tables, alerts_sql.WINDOWS_ALL_SQL)
    snap = store.snapshot().select("record_key", "window_start", "window_end", F.size("history").cast("bigint").alias("count"))
    assert_same_rows(snap, expected)


def test_consumer_from_start_offsets(spark):
    tables = data_dir("sf0.001")
    log = read_table(spark, tables, "fix_log")
    starts = log.groupBy("topic_partition").agg(F.max("log_offset").alias("start_offset")).where("topic_partition < 3")
    got = jobs.fix_stream_from_offsets(spark, tables, start_offsets=starts, write=False)
    assert got.count() == 3
    whole = jobs.fix_stream_from_offsets(spark, tables)
    assert whole.count() == log.dropDuplicates(["topic_partition", "log_offset"]).count()


def test_exact_alert_stream_restarts_and_matches_batch(spark):
    from strider.streaming import alerts

    source, pieces = _staged_source(["fix_log"], "odd")
    out = tempfile.mkdtemp(prefix="strider-stream-out-")
    _put(source, "fix_log", 0, pieces["fix_log"][0])
    alerts.exact_movement_alerts_stream(spark, source, out)
    _put(source, "fix_log", 1, pieces["fix_log"][1])
    _put(source, "fix_log", 2, pieces["fix_log"][2])
    _put(source, "fix_log", 3, pieces["fix_log"][1].slice(0, 30))
    got = alerts.exact_movement_alerts_stream(spark, source, out)
    assert got.count() == got.select("record_key", "window_start").distinct().count()
    assert_same_rows(got, duckdb_frame(data_dir("odd"), alerts_sql.MOVEMENT_ALERTS_SQL))


def test_consumer_records_its_start_and_keeps_it_on_restart(spark):
    from strider.streaming.consumer import consume

    source, pieces = _staged_source(["fix_log"], "sf0.001")
    out = tempfile.mkdtemp(prefix="strider-consumer-")
    _put(source, "fix_log", 0, pieces["fix_log"][0])
    # A new consumer with no start offsets starts at the end: it reads only later records.
    first = consume(spark, source, "fix_log", out)
    assert first.count() == 0
    _put(source, "fix_log", 1, pieces["fix_log"][1])
    _put(source, "fix_log", 2, pieces["fix_log"][0].slice(0, 20))
    again = consume(spark, source, "fix_log", out)
    expected = pa.concat_tables([pieces["fix_log"][1]])
    keys = {(p, o) for p, o in zip(expected.column("topic_partition").to_pylist(), expected.column("log_offset").to_pylist())}
    got = {(r["topic_partition"], r["log_offset"]) for r in again.collect()}
    assert got == keys and again.count() == len(keys)


def test_replayed_batch_is_skipped_and_crashed_attempt_is_invisible(spark):
    from strider.streaming.exactly_once import AppendOnce, read_output

    out = tempfile.mkdtemp(prefix="strider-sink-")
    log = read_table(spark, data_dir("sf0.001"), "view_log")
    sink = AppendOnce(out, lambda new, batch_id: {"rows": new.select("topic_partition", "log_offset")})
    sink(log, 0)
    sink(log, 0)
    # Files of an attempt that never wrote its marks, as a crash would leave them.
    log.limit(5).select("topic_partition", "log_offset").write.parquet(
        os.path.join(out, "rows", "batch_id=1", "attempt=crashed")
    )
    rows = read_output(spark, out, "rows")
    assert rows.count() == log.dropDuplicates(["topic_partition", "log_offset"]).count()
    sink(log, 1)
    assert read_output(spark, out, "rows").count() == rows.count()


def test_stored_batches_are_decoded_once(spark):
    tables = data_dir("sf0.001")
    found = views.decoded_views_sink(tempfile.mkdtemp()).transform(read_table(spark, tables, "view_log"), 0)
    fixes = WindowStore(spark, tempfile.mkdtemp())._tables(read_table(spark, tables, "fix_log"), 0)
    for table in (found["views"], found["rejects"], fixes["rejects"]):
        assert "from_json" not in table._jdf.queryExecution().toString()


def test_whole_groups_need_no_second_pass(spark):
    from strider.operators.scan import carry_last, row_slices

    rows = spark.createDataFrame([("a", 1, 5), ("a", 2, None), ("b", 3, None)], "k string, at long, v long")
    found = carry_last(row_slices(rows, ["k"], F.col("at"), "_slice"), ["k"], "_slice", ["at"], "v", "last")
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.k, r.at): r["last"] for r in found.collect()} == {("a", 1): 5, ("a", 2): 5, ("b", 3): None}
