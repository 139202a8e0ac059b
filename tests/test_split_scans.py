"""The bucketed and sliced scans give the same rows as whole-group scans.

The exported tables are small enough that default buckets and slices hold a
whole group, so these tests force tiny buckets, slices and bands, which makes
every carry across bucket edges matter.
"""

from __future__ import annotations

import random
from functools import partial

from conftest import assert_same_rows, data_dir, duckdb_frame
from pyspark.sql import functions as F

from strider.operators import enrich, windows
from strider.plans import alerts as al
from strider.plans import alerts_sql, rankings_sql
from strider.plans import rankings as rk
from strider.sources.logs import read_table


def _logs(spark, tables):
    return rk.decode_logs(
        read_table(spark, tables, "view_log"),
        read_table(spark, tables, "activity_log"),
        read_table(spark, tables, "user_log"),
    )


def test_as_of_with_short_slices(spark):
    tables = data_dir("sf0.01")
    logs = _logs(spark, tables)
    enriched = enrich.enrich_as_of(logs.accepted_views, logs.activities, logs.users, slice_seconds=900)
    assert_same_rows(enriched, duckdb_frame(tables, rankings_sql.ENRICH_VIEWS_AS_OF_SQL))


def test_ranks_with_narrow_bands(spark):
    tables = data_dir("sf0.01")
    ranked = rk.rank_activities(rk.enriched_as_of(_logs(spark, tables), slice_seconds=1800), band_seconds=2.0)
    assert_same_rows(ranked, duckdb_frame(tables, rankings_sql.ACTIVITY_RANKINGS_SQL))


def _rows(spark, tables, bucket_rows):
    return al.fix_rows(read_table(spark, tables, "fix_log"), bucket_rows=bucket_rows)


def test_stream_time_with_small_buckets(spark):
    tables = data_dir("odd")
    fr = _rows(spark, tables, bucket_rows=97)
    got = fr.rows.select(*al.TIME_COLUMNS)
    assert_same_rows(got, duckdb_frame(tables, alerts_sql.FIX_EVENT_TIMES_SQL))
    assert_same_rows(al.late_audit(fr), duckdb_frame(tables, alerts_sql.LATE_FIX_AUDIT_SQL))


def test_sessions_with_short_slices(spark):
    tables = data_dir("sf0.01")
    fr = _rows(spark, tables, bucket_rows=500)
    marked = windows.session_ids(fr.rows, slice_ms=20_000)
    got = marked.groupBy("record_key", "session_start_ms").agg(
        F.max("event_ms").alias("e"), F.count(F.lit(1)).alias("fixes")
    ).select(
        "record_key",
        F.timestamp_millis("session_start_ms").alias("session_start"),
        F.timestamp_millis("e").alias("session_end"),
        "fixes",
    )
    assert_same_rows(got, duckdb_frame(tables, alerts_sql.SESSION_WINDOWS_SQL))


def test_sliding_over_many_buckets(spark):
    tables = data_dir("sf0.01")
    fr = _rows(spark, tables, bucket_rows=500)
    live = fr.rows.where(F.col("event_ms") + 30_000 >= F.col("stream_ms"))
    w = windows.sliding_windows(live, fr.partition, fr.offset)
    closed = w.join(F.broadcast(fr.finals), fr.partition).where(F.col("final_ms") >= F.col("window_end_ms"))
    from strider.functions.geo import haversine_m

    got = closed.withColumn(
        "distance_m", haversine_m(F.col("first.lat"), F.col("first.lon"), F.col("last.lat"), F.col("last.lon"))
    ).where(F.col("distance_m") >= 1000).select(
        "record_key",
        F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis("window_end_ms").alias("window_end"),
        "distance_m",
    )
    assert_same_rows(got, duckdb_frame(tables, alerts_sql.SLIDING_WINDOW_ALERTS_SQL))


def test_sliding_windows_match_a_plain_search(spark):
    # Made-up fixes: crowded, repeated and far-apart times, with arrival out of time order.
    times = [(i * 7919) % 97 for i in range(60)] + [5, 5, 10, 11, 300, 310, 321]
    rows = [(0, "k", o, t, float(o), 0.0) for o, t in enumerate(times)]
    fixes = spark.createDataFrame(
        rows, "topic_partition int, record_key string, log_offset long, event_ms long, latitude double, longitude double"
    )
    expected = {}
    for t in times:
        for start in (t - 10, t + 1):
            inside = [o for o, u in enumerate(times) if start <= u <= start + 10]
            if inside:
                expected[start, start + 10] = min(inside), max(inside)
    found = windows.sliding_windows(fixes, "topic_partition", "log_offset", diff_ms=10).collect()
    assert len(found) == len(expected)
    assert {(r.window_start_ms, r.window_end_ms): (r.first.offset, r.last.offset) for r in found} == expected
    assert all((r.first.lat, r.last.lat) == (r.first.offset, r.last.offset) for r in found)


def test_one_hot_partition_is_spread_over_many_buckets(spark):
    from strider.operators.eventtime import offset_buckets

    # One log partition holding every record, as a hot partition would.
    rows = spark.range(0, 20_000).select(F.lit(0).alias("topic_partition"), (F.col("id") * 7).alias("log_offset"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = offset_buckets(rows, "topic_partition", "log_offset").groupBy("_bucket").count().collect()
    assert len(counts) >= 2 * tasks
    assert max(r["count"] for r in counts) <= 2 * 20_000 // len(counts)


def test_only_busy_keys_are_cut_for_the_as_of_join(spark, monkeypatch):
    rng = random.Random(3)
    view_rows = [(0, n, rng.randrange(500_000), rng.choice([1, 1, 1, 2, 3])) for n in range(60)]
    table_rows = [(0, n, rng.randrange(500_000), str(rng.randint(1, 3)), n) for n in range(20)]
    views = spark.createDataFrame(view_rows, "topic_partition int, log_offset long, s long, activity_id long")
    table = spark.createDataFrame(table_rows, "topic_partition int, log_offset long, s long, record_key string, entity_id long")
    views, table = (df.withColumn("record_ts", F.timestamp_seconds("s")).drop("s") for df in (views, table))
    table = table.withColumns({"deleted": F.lit(False), "entity_name": F.lit("a"), "reason": F.lit(None).cast("string")})
    cuts, carry = [], enrich.carry_last

    def noted(df, **kwargs):
        cuts.append({(r["_key"], r["_slice"]) for r in df.select("_key", "_slice").collect()})
        return carry(df, **kwargs)

    def found():
        rows = enrich.as_of_state(views, F.col("activity_id"), table, "state").select("log_offset", "state.entity_id").collect()
        return {r.log_offset: r.entity_id for r in rows}

    expected = {}
    for _, n, at, activity in view_rows:
        before = [(s, offset, entity) for _, offset, s, key, entity in table_rows if key == str(activity) and s <= at]
        expected[n] = max(before)[2] if before else None
    monkeypatch.setattr(enrich, "carry_last", noted)
    assert found() == expected
    assert len(cuts[0]) == 3
    monkeypatch.setattr(enrich, "row_slices", partial(enrich.row_slices, rows=30))
    assert found() == expected
    assert sorted(key for key, _ in cuts[1]) == ["1", "1", "2", "3"]
