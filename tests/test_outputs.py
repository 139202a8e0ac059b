"""Published and rendered outputs read back to the rankings and alerts they encode."""

from __future__ import annotations

import json
import struct

import pyarrow.parquet as pq
from conftest import assert_same_rows, data_dir, duckdb_frame, rows_of
from pyspark.sql import functions as F

from strider import jobs
from strider.operators import ranking
from strider.plans import alerts_sql, rankings_sql


def _rankings(tables):
    exp = duckdb_frame(tables, rankings_sql.ACTIVITY_RANKINGS_SQL)
    out = {}
    for r in exp.sort_values(["activity_id", "rank"]).itertuples():
        out.setdefault(str(r.activity_id), []).append(
            (int(r.activity_id), int(r.user_id), r.activity_name, r.user_name, float(r.view_duration))
        )
    return out


def _clean(value):
    return None if value is None or value != value else value


def test_changelog_records_and_api_bodies(spark):
    tables = data_dir("odd")
    expected = _rankings(tables)
    records = {r["record_key"]: json.loads(r["value"]) for r in jobs.rankings_changelog_export(spark, tables).collect()}
    assert set(records) == set(expected)
    for key, value in records.items():
        got = [(e["activity_id"], e["user_id"], e.get("activity_name"), e.get("user_name"), e["view_duration"])
               for e in value["statistics"]]
        assert got == [tuple(_clean(x) for x in t) for t in expected[key]]
        assert all(v is not None for e in value["statistics"] for v in e.values())
    bodies = {r["activity_key"]: json.loads(r["body"]) for r in jobs.rankings_api_json(spark, tables).collect()}
    for key, body in bodies.items():
        got = [(e["activityId"], e["userId"], e.get("activityName"), e.get("userName"), e["viewDuration"]) for e in body]
        assert got == [tuple(_clean(x) for x in t) for t in expected[key]]


def test_range_body(spark):
    tables = data_dir("sf0.001")
    expected = {k: v for k, v in _rankings(tables).items() if "1" <= k <= "2"}
    body = json.loads(jobs.rankings_range_json(spark, tables).first()["body"])
    assert set(body) == set(expected)
    empty = jobs.rankings_range_json(spark, tables, low="9", high="1").first()["body"]
    assert json.loads(empty) == {}


def test_nested_store(spark):
    tables = data_dir("sf0.001")
    expected = _rankings(tables)
    rows = jobs.rankings_store_nested(spark, tables).collect()
    assert {r["activity_key"] for r in rows} == set(expected)
    for r in rows:
        assert [e["view_duration"] for e in r["statistics"]] == [t[4] for t in expected[r["activity_key"]]]


def test_ranking_pages(spark):
    for name, size in (("sf0.001", 10), ("odd", 3)):
        tables = data_dir(name)
        pages = {}
        for r in jobs.rankings_top(spark, tables, size=size).collect():
            pages.setdefault(r["activity_key"], {})[r["page"]] = r
        expected = _rankings(tables)
        assert set(pages) == set(expected)
        for key, ranking in expected.items():
            whole = []
            for number in range(1, len(pages[key]) + 1):
                page = pages[key][number]
                assert page["entries"] == len(ranking)
                assert len(page["statistics"]) == min(size, len(ranking) - len(whole))
                whole += page["statistics"]
            assert [e["rank"] for e in whole] == list(range(1, len(ranking) + 1))
            assert [(e["user_id"], e["activity_name"], e["user_name"], e["view_duration"]) for e in whole] == [
                tuple(_clean(x) for x in entry[1:]) for entry in ranking
            ]


def test_enriched_json_and_trace(spark):
    tables = data_dir("sf0.001")
    exp = duckdb_frame(tables, rankings_sql.ENRICH_VIEWS_AS_OF_SQL)
    by_pos = {(r.topic_partition, r.log_offset): r for r in exp.itertuples()}
    for row in jobs.enriched_views_json(spark, tables, write=False).collect():
        obj = json.loads(row["json"])
        ref = by_pos[(row["topic_partition"], row["log_offset"])]
        assert obj["activity_id"] == ref.activity_id and obj["view_duration"] == ref.view_duration
        assert obj.get("user_name") == _clean(ref.user_name)
    lines = jobs.enriched_view_trace(spark, tables, write=False).collect()
    assert len(lines) == len(by_pos)
    sample = lines[0]["line"]
    assert sample.startswith("[with-users]: ") and "activityId='" in sample and "viewDuration='" in sample


def test_alert_records_and_traces(spark):
    tables = data_dir("sf0.001")
    exp = duckdb_frame(tables, alerts_sql.MOVEMENT_ALERTS_SQL)
    want = {(r.record_key, round(r.distance_m, 6)) for r in exp.itertuples()}
    records = jobs.alert_topic_export(spark, tables).collect()
    got = {(r["record_key"], round(struct.unpack(">d", bytes(r["value"]))[0], 6)) for r in records}
    assert got == want
    traced = {(r["record_key"], round(float(r["line"].rsplit(", ", 1)[1]), 6))
              for r in jobs.alert_trace(spark, tables, write=False).collect()}
    assert traced == want
    fixes = jobs.fix_trace(spark, tables, write=False)
    assert fixes.count() == len(duckdb_frame(tables, alerts_sql.FIX_EVENT_TIMES_SQL))
    assert fixes.where(~F.col("line").startswith("[geolocation]: ")).count() == 0


def test_rankings_as_of(spark):
    tables = data_dir("sf0.01")
    at = "2026-03-05T12:00:00+00:00"
    got = jobs.rankings_as_of(spark, tables, at=at)
    assert_same_rows(got, duckdb_frame(tables, rankings_sql.rankings_as_of_sql(at)))
    assert jobs.rankings_as_of(spark, tables, at="2020-01-01T00:00:00+00:00").count() == 0


def test_count_approx_is_exact_for_small_counts(spark):
    tables = data_dir("sf0.01")
    exact = jobs.rankings_count(spark, tables).first()["activities"]
    assert jobs.rankings_count_approx(spark, tables).first()["activities"] == exact
    assert rows_of(duckdb_frame(tables, rankings_sql.RANKINGS_COUNT_SQL), ["activities"]) == [(exact,)]


def test_ranking_updates_are_published_in_arrival_order(spark, tmp_path):
    published = jobs.ranking_update_stream(spark, data_dir("sf0.001"))
    columns = ["activity_id", "record_ts", "topic_partition", "log_offset"]
    files = sorted(f.removeprefix("file:") for f in published.inputFiles())
    rows = [tuple(r.values()) for f in files for r in pq.read_table(f.replace("//", "/"), columns=columns).to_pylist()]
    assert len(files) > 1 and rows and rows == sorted(rows)


def test_ranking_updates_come_in_order_before_they_are_written(spark):
    """Rankings are too large to be sorted once they are spelled out."""
    enriched = jobs.enrich_views_as_of(spark, data_dir("sf0.001"))
    stream = lambda **size: ranking.update_stream(enriched, "activity_id", ["user_id", "view_duration"], **size).collect()
    found = stream()
    places = [(r.activity_id, r.record_ts, r.topic_partition, r.log_offset) for r in found]
    assert places and places == sorted(places)
    assert all(r.ranking_size == len(r.ranking) for r in found)
    assert stream(slice_updates=3) == found
