"""Daily figures, shared audiences, travel and versions on small rows with expectations worked out separately."""

import random
from datetime import UTC, datetime, timedelta
from itertools import combinations
from statistics import median

import pytest
from pyspark.errors import PySparkException

from conftest import data_dir
from strider import jobs
from strider.operators import decode
from strider.plans import alerts, audience

START = datetime(2026, 3, 2, tzinfo=UTC)


@pytest.fixture(scope="module")
def views():
    """Made up for the test: user 0 views every activity, activity 0 has most of the views."""
    rng = random.Random(4)
    rows = [(a, 0) for a in range(40)] + [(0, u) for u in range(1, 120)]
    rows += [(rng.randint(1, 39), rng.choice([1, 2, 3, rng.randint(4, 60)])) for _ in range(500)]
    durations = [0.0, -0.0, -1.0, 1e9, 5.0, 5.0, 7.5]
    return [(a, u, START + timedelta(hours=rng.randint(0, 50)), rng.choice(durations)) for a, u in rows]


@pytest.fixture(scope="module")
def enriched(spark, views):
    return spark.createDataFrame(views, "activity_id long, user_id long, record_ts timestamp, view_duration double")


@pytest.mark.parametrize("slice_rows", [2, 1000])
def test_daily_stats_equal_plain_figures(enriched, views, slice_rows):
    groups = {}
    for activity, user, at, duration in views:
        groups.setdefault((activity, at.date()), []).append((user, duration))
    expected = {
        key: (len(g), len({u for u, _ in g}), sum(d for _, d in g), median(d for _, d in g), max(d for _, d in g)) for key, g in groups.items()
    }
    assert {(r[0], r[1]): tuple(r)[2:] for r in audience.daily_stats(enriched, slice_rows).collect()} == expected


@pytest.mark.parametrize("least", [0.01, 0.1, 0.25, 0.5, 1.0])
@pytest.mark.parametrize("share_users", [3, 50_000])
def test_overlaps_equal_all_pairs(enriched, views, monkeypatch, least, share_users):
    monkeypatch.setattr(audience, "SHARE_USERS", share_users)
    users = {}
    for activity, user, _, _ in views:
        users.setdefault(activity, set()).add(user)
    expected = {
        (a, b, len(users[a] & users[b]), len(users[a]), len(users[b]))
        for a, b in combinations(sorted(users), 2) if len(users[a] & users[b]) / len(users[a] | users[b]) >= least
    }
    found = audience.overlaps(enriched, least).collect()
    assert {tuple(r)[:5] for r in found} == expected and len(found) == len(expected)
    assert audience.overlaps(enriched.limit(0), least).count() == 0


def test_legs_cross_midnight(spark):
    schema = "topic_partition int, log_offset long, record_ts timestamp, record_key string, payload string"
    fix = '{{"timestamp": "2026-03-0{}Z", "latitude": 0, "longitude": {}}}'
    spots = [("2T23:59:00", 0), ("3T00:01:00", 1), ("5T12:00:00", 1), ("5T12:00:01", 3)]
    log = spark.createDataFrame([(0, i, START, "k", fix.format(*s)) for i, s in enumerate(spots)], schema)
    degree = 6_371_008.7714 * 3.141592653589793 / 180
    found = {r.day.day: (r.fixes, r.path_m, r.longest_leg_m) for r in alerts.daily_travel(alerts.fix_rows(log)).collect()}
    assert found == {2: (1, 0, 0), 3: (1, *[pytest.approx(degree)] * 2), 5: (2, *[pytest.approx(2 * degree)] * 2)}


def test_strict_jobs_name_the_record_that_stops_them(spark):
    stop = jobs.strict_run_check(spark, data_dir("odd")).where("log_name = 'view_log'").collect()
    with pytest.raises(PySparkException, match="undecodable record in partition") as error:
        jobs.view_decode(spark, data_dir("odd"), strict=True)
    assert stop and any(f"partition {r.topic_partition} at offset" in str(error.value) for r in stop)
    good = spark.createDataFrame([(0, 1, START, "1", '{"id": 1}')], "topic_partition int, log_offset long, record_ts timestamp, record_key string, payload string")
    decoded = decode.decode_table_records(good)
    assert decode.strict(decoded).count() == 1 and decode.first_rejects(decoded).count() == 0
