"""Small hand-built logs for the rules that are easiest to get wrong.

All names, ids, keys and coordinates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import struct

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from strider.functions.geo import haversine_m
from strider.operators import decode
from strider.plans import alerts as al
from strider.plans import loader
from strider.plans import rankings as rk
from strider.schemas import LOG_SCHEMA, VIEW_LOG_SCHEMA

T0 = dt.datetime(2024, 1, 1, 8, 0, 0, tzinfo=dt.timezone.utc)


def ts(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def table_log(spark, rows):
    """rows: (seconds, key, payload dict or None or raw text)."""
    out = []
    for i, (sec, key, payload) in enumerate(rows):
        text = payload if isinstance(payload, str) or payload is None else json.dumps(payload)
        out.append((0, i, ts(sec), key, text))
    return spark.createDataFrame(out, LOG_SCHEMA)


def view_log(spark, rows, start: float = 1000.0):
    """rows: (activity, user, duration) in arrival order, one second apart."""
    out = []
    for i, r in enumerate(rows):
        if isinstance(r, str):
            text = r
        else:
            a, u, d = r
            text = json.dumps({"user_id": u, "activity_id": a, "view_duration": d})
        out.append((0, i, ts(start + i), None, text))
    return spark.createDataFrame(out, VIEW_LOG_SCHEMA)


def sample_tables(spark):
    activities = table_log(spark, [(0, str(i), {"id": i, "name": f"activity {i}"}) for i in (1, 2, 6)])
    users = table_log(spark, [(1, str(i), {"id": i, "name": f"user {i}"}) for i in range(1, 7)])
    return activities, users


SAMPLE_VIEWS = [
    (1, 1, 10), (1, 2, 20), (1, 3, 40), (1, 4, 50), (6, 1, 80), (6, 2, 25),
    (6, 3, 90), (6, 4, 120), (6, 5, 160), (2, 5, 89), (2, 6, 20), (2, 2, 85),
]


def ranking_of(df):
    out = {}
    for r in df.orderBy("activity_id", "rank").collect():
        out.setdefault(r["activity_id"], []).append((r["user_id"], r["view_duration"]))
    return out


def test_sample_rankings(spark):
    activities, users = sample_tables(spark)
    ranked = rk.activity_rankings(view_log(spark, SAMPLE_VIEWS), activities, users)
    assert ranking_of(ranked) == {
        1: [(4, 50), (3, 40), (2, 20), (1, 10)],
        2: [(5, 89), (2, 85), (6, 20)],
        6: [(5, 160), (4, 120), (3, 90), (1, 80), (2, 25)],
    }
    store = rk.store_rows(ranked)
    assert rk.store_count(store).first()["activities"] == 3
    assert {r["activity_key"] for r in rk.store_range(store, "1", "2").collect()} == {"1", "2"}
    assert rk.store_get(store, "3").count() == 0


def test_equal_duration_keeps_first_view_whoever_the_user(spark):
    activities, users = sample_tables(spark)
    ranked = rk.activity_rankings(view_log(spark, [(1, 1, 10), (1, 2, 10), (1, 3, 0.0), (1, 4, -0.0)]), activities, users)
    assert ranking_of(ranked) == {1: [(1, 10), (3, 0.0)]}


def test_same_user_twice_with_different_durations(spark):
    activities, users = sample_tables(spark)
    ranked = rk.activity_rankings(view_log(spark, [(1, 1, 10), (1, 1, 30)]), activities, users)
    assert ranking_of(ranked) == {1: [(1, 30), (1, 10)]}


def test_view_before_its_user_is_dropped(spark):
    activities = table_log(spark, [(0, "1", {"id": 1, "name": "a"})])
    users = table_log(spark, [(5000, "1", {"id": 1, "name": "u"})])
    logs = rk.decode_logs(view_log(spark, [(1, 1, 10)]), activities, users)
    assert rk.enriched_as_of(logs).count() == 0


def test_renames_and_deletes_apply_only_to_later_views(spark):
    activities = table_log(spark, [
        (0, "1", {"id": 1, "name": "old"}),
        (1000.5, "1", {"id": 1, "name": "new"}),
        (1001.5, "1", None),
    ])
    users = table_log(spark, [(0, "1", {"id": 1, "name": "u"})])
    logs = rk.decode_logs(view_log(spark, [(1, 1, 10), (1, 1, 20), (1, 1, 30)]), activities, users)
    names = sorted((r["view_duration"], r["activity_name"]) for r in rk.enriched_as_of(logs).collect())
    assert names == [(10, "old"), (20, "new")]


def test_table_record_at_the_same_time_as_a_view_comes_first(spark):
    activities = table_log(spark, [(1000, "1", {"id": 1, "name": "a"})])
    users = table_log(spark, [(0, "1", {"id": 1, "name": "u"})])
    logs = rk.decode_logs(view_log(spark, [(1, 1, 10)]), activities, users)
    assert rk.enriched_as_of(logs).count() == 1


def test_record_key_matches_but_payload_id_ranks(spark):
    activities = table_log(spark, [(0, "1", {"id": 9, "name": "nine"}), (0, "01", {"id": 2, "name": "x"})])
    users = table_log(spark, [(0, "1", {"id": 1, "name": "u"})])
    ranked = rk.activity_rankings(view_log(spark, [(1, 1, 10)]), activities, users)
    assert [(r["activity_id"], r["activity_name"]) for r in ranked.collect()] == [(9, "nine")]


def test_keys_compare_as_text(spark):
    activities = table_log(spark, [(0, str(i), {"id": i, "name": "a"}) for i in (1, 2, 6, 10)])
    users = table_log(spark, [(0, "1", {"id": 1, "name": "u"})])
    ranked = rk.activity_rankings(view_log(spark, [(a, 1, 5) for a in (1, 2, 6, 10)]), activities, users)
    keys = sorted(r["activity_key"] for r in rk.store_range(rk.store_rows(ranked), "1", "2").collect())
    assert keys == ["1", "10", "2"]
    assert rk.store_range(rk.store_rows(ranked), "2", "1").count() == 0


def test_update_stream_publishes_every_view(spark):
    activities, users = sample_tables(spark)
    logs = rk.decode_logs(view_log(spark, [(1, 1, 10), (1, 2, 10), (1, 3, 30)]), activities, users)
    rows = rk.ranking_update_records(rk.enriched_as_of(logs)).orderBy("log_offset").collect()
    assert [r["accepted"] for r in rows] == [True, False, True]
    assert rows[0]["ranking"] == rows[1]["ranking"]
    assert [e["view_duration"] for e in rows[2]["ranking"]] == [30, 10]
    assert [r["ranking_size"] for r in rows] == [1, 1, 2]


def test_view_rejects_and_lenient_numbers(spark):
    # Made-up payloads: quoted numbers, extra fields and several kinds of broken JSON.
    views = view_log(spark, [
        '{"user_id": "1", "activity_id": 1.0, "view_duration": "12.5", "client": "x"}',
        '{"user_id": 1, "activity_id": 1, "view_duration": null}',
        '{"user_id": 1, "activity_id": 1',
        "not json",
        "",
        '{"user_id": 1.5, "activity_id": 1, "view_duration": 3}',
        '{"user_id": true, "activity_id": 1, "view_duration": 3}',
    ])
    decoded = decode.decode_views(views)
    ok, bad = decode.split(decoded, decode.VIEW_COLUMNS)
    assert [(r["user_id"], r["activity_id"], r["view_duration"]) for r in ok.collect()] == [(1, 1, 12.5)]
    assert bad.count() == 6
    assert bad.where(F.col("reason").isNull()).count() == 0


def fix_log(spark, rows, key="k"):
    """rows: (seconds or None or raw timestamp text, lat, lon) in arrival order."""
    out = []
    for i, (t, lat, lon) in enumerate(rows):
        payload = {"latitude": lat, "longitude": lon}
        if isinstance(t, str):
            payload["timestamp"] = t
        elif t is not None:
            payload["timestamp"] = ts(t).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"
        out.append((0, i, ts(i), key, json.dumps(payload)))
    return spark.createDataFrame(out, LOG_SCHEMA)


def windows_of(spark, rows, extra=()):
    fr = al.fix_rows(fix_log(spark, list(rows) + list(extra)))
    return fr, al.summaries(fr)


def test_first_and_last_follow_arrival(spark):
    fr, s = windows_of(spark, [(100, 0, 0), (290, 0, 1), (10, 0, 2)])
    row = s.collect()[0]
    assert row["fixes"] == 3 and row["first"]["lon"] == 0 and row["last"]["lon"] == 2


def test_missing_time_takes_stream_time(spark):
    fr = al.fix_rows(fix_log(spark, [(None, 0, 0), (100, 0, 0), (50, 0, 0), (None, 0, 0)]))
    rows = fr.rows.orderBy("log_offset").collect()
    assert [r["log_offset"] for r in rows] == [1, 2, 3]
    assert rows[-1]["filled"] and rows[-1]["event_time"] == ts(100).replace(tzinfo=None)


def test_grace_edge(spark):
    _, s = windows_of(spark, [(100, 0, 0), (359.999, 0, 0), (20, 0, 5)])
    first_window = [r for r in s.collect() if r["window_start_ms"] == int(ts(0).timestamp() * 1000)][0]
    assert first_window["fixes"] == 2
    _, s = windows_of(spark, [(100, 0, 0), (360, 0, 0), (20, 0, 5)])
    first_window = [r for r in s.collect() if r["window_start_ms"] == int(ts(0).timestamp() * 1000)][0]
    assert first_window["fixes"] == 1 and first_window["closed"]


def test_trailing_windows_stay_open(spark):
    _, s = windows_of(spark, [(100, 0, 0), (300, 0, 1)])
    assert s.count() == 2 and s.where("closed").count() == 0


@pytest.mark.parametrize(
    "a,b,metres",
    [
        ((0, 0), (0, 0.008), 889.561),
        ((0, 0), (0, 0.009), 1000.756),
        ((0, 179.99), (0, -179.99), 2223.902),
        ((0, 0), (0, 180), 20015114.352),
    ],
)
def test_haversine(spark, a, b, metres):
    row = spark.range(1).select(haversine_m(F.lit(a[0]), F.lit(a[1]), F.lit(b[0]), F.lit(b[1])).alias("d")).first()
    assert abs(row["d"] - metres) < 0.001


def test_alert_threshold_and_bytes(spark):
    # 0.009 degrees of longitude on the equator is just over 1,000 m; then the window closes.
    _, s = windows_of(spark, [(10, 0, 0), (20, 0, 0.009), (20, 0, 0.009), (400, 0, 0)], extra=[(1000, 0, 0)])
    found = al.alerts(s).collect()
    assert len(found) == 1 and abs(found[0]["distance_m"] - 1000.756) < 0.001
    exact = spark.createDataFrame([Row(record_key="k", window_start=T0, distance_m=1000.0)])
    value = al.alert_values(exact).first()["value"]
    assert bytes(value).hex().upper() == "408F400000000000"
    assert struct.unpack(">d", bytes(value))[0] == 1000.0


def test_fix_rejects_and_defaults(spark):
    # Made-up payloads: extra field, quoted number, missing latitude, bad timestamps, broken JSON.
    rows = [
        (0, 0, 'x', '{"timestamp": "2024-01-01T08:00:00Z", "latitude": 1.0, "longitude": 2.0, "accuracy": 3}'),
        (0, 1, 'x', '{"timestamp": "2024-01-01T08:00:01.123456789Z", "latitude": "1.5", "longitude": 2.0}'),
        (0, 2, 'x', '{"timestamp": "2024-01-01T08:00:02Z", "longitude": 2.0}'),
        (0, 3, 'x', '{"timestamp": "2024-01-01", "latitude": 1.0, "longitude": 2.0}'),
        (0, 4, 'x', '{"timestamp": "n/a", "latitude": 1.0, "longitude": 2.0}'),
        (0, 5, 'x', '{"timestamp": "2024-01-01T08:00:02Z", "latitude": 1.0'),
        (0, 6, 'x', None),
        (0, 7, 'x', '{"timestamp": "2024-01-01T08:00:03Z", "latitude": "north", "longitude": 2.0}'),
    ]
    log = spark.createDataFrame([(p, o, T0, k, v) for p, o, k, v in rows], LOG_SCHEMA)
    ok, bad = decode.split(decode.decode_fixes(log), decode.FIX_COLUMNS)
    got = {r["log_offset"]: r for r in ok.collect()}
    assert sorted(got) == [0, 1, 2]
    assert got[1]["latitude"] == 1.5 and got[1]["event_time"] == dt.datetime(2024, 1, 1, 8, 0, 1, 123000)
    assert got[2]["latitude"] == 0.0
    assert sorted(r["log_offset"] for r in bad.collect()) == [3, 4, 5, 6, 7]
    strict_ok, strict_bad = decode.split(decode.decode_fixes(log, reject_missing_coordinates=True), decode.FIX_COLUMNS)
    assert sorted(r["log_offset"] for r in strict_ok.collect()) == [0, 1]


def test_loader_lines(spark):
    # Made-up load folder with a byte-order mark, carriage returns, blank lines and pipes in names.
    lines = [
        ("load-1/activities.json", 1, '﻿1|{"id": 1, "name": "a | b"}\r'),
        ("load-1/activities.json", 2, "   "),
        ("load-1/users.json", 1, '2|{"id": 2, "name": "u"}'),
        ("load-1/users.json", 2, '{"id": 3, "name": "no key"}'),
        ("load-1/statistic-events.json", 1, '{"user_id": 2, "activity_id": 1, "view_duration": 4.0}\r'),
        ("load-1/statistic-events.json", 2, '{"user_id": 2, "activity_id": 1, "view_duration": 4.0}'),
        ("load-1/statistic-events.json", 3, '{"user_id": 2, "activity_id": 1, "view_duration": 9.0}'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    ingested = loader.ingest(df)
    recs = {(r["file_name"], r["line_no"]): r for r in loader.records(ingested).collect()}
    assert recs[("load-1/activities.json", 1)]["record_key"] == "1"
    assert recs[("load-1/activities.json", 1)]["value"] == '{"id": 1, "name": "a | b"}'
    assert recs[("load-1/statistic-events.json", 1)]["record_key"] is None
    assert ("load-1/activities.json", 2) not in recs
    assert [r["line_no"] for r in loader.line_rejects(ingested).collect()] == [2]
    ranked = loader.rankings(ingested).orderBy("rank").collect()
    assert [(r["load"], r["activity_name"], r["view_duration"]) for r in ranked] == [
        ("load-1", "a | b", 9.0),
        ("load-1", "a | b", 4.0),
    ]


def test_update_stream_against_brute_force(spark):
    # Made-up views with many repeated durations across users and activities.
    import random

    rnd = random.Random(7)
    rows = [(rnd.choice([1, 2, 6]), rnd.randint(1, 6), float(rnd.randint(1, 12))) for _ in range(120)]
    activities, users = sample_tables(spark)
    logs = rk.decode_logs(view_log(spark, rows), activities, users)
    got = {r["log_offset"]: r for r in rk.ranking_update_records(rk.enriched_as_of(logs)).collect()}
    kept: dict[int, dict[float, int]] = {}
    for offset, (a, u, d) in enumerate(rows):
        seen = kept.setdefault(a, {})
        accepted = d not in seen
        if accepted:
            seen[d] = u
        expected = [(user, dur) for dur, user in sorted(seen.items(), key=lambda kv: -kv[0])]
        r = got[offset]
        assert r["accepted"] == accepted
        assert [(e["user_id"], e["view_duration"]) for e in r["ranking"]] == expected
        assert r["ranking_size"] == len(expected)


@pytest.mark.parametrize(
    "value,text",
    [(12.0, "12.0"), (0.5, "0.5"), (-0.0, "-0.0"), (1e7, "10000000.0"), (123456789.5, "123456789.5"),
     (1e-5, "0.00001"), (2.5e-7, "0.00000025"), (1 / 3000, "0.0003333333333333333"), (20015114.352186, "20015114.352186")],
)
def test_number_text(spark, value, text):
    from strider.functions.timefmt import double_text

    got = spark.createDataFrame([(value,)], "d double").select(double_text(F.col("d")).alias("t")).first()["t"]
    assert got == text and float(got) == value
