"""The alert job against a record-by-record model, on random small logs.

The model walks each log partition in offset order exactly as the rules say:
stream time is the running maximum of event times, a fix without a time
takes it (or is dropped), fixes before 1970 are dropped, a fix is late when
its window's end plus grace is at or below stream time, a window closes when
its partition's final stream time reaches end plus grace, and first and last
fix are the earliest and latest by offset.  All fixes are made up.
"""

from __future__ import annotations

import datetime as dt
import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strider.functions.geo import EARTH_RADIUS_M
from strider.plans import alerts as al
from strider.schemas import LOG_SCHEMA

BASE_MS = 1_700_000_000_000
WINDOW, GRACE = 300_000, 60_000


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        math.radians(lon2 - lon1) / 2
    ) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(a)))


def model(records, advance=WINDOW):
    """records: (partition, offset, key, ms or None, lat, lon); copies allowed.  Windows start every ``advance`` ms."""
    distinct = {(r[0], r[1]): r for r in records}
    by_part: dict[int, list] = {}
    for r in distinct.values():
        by_part.setdefault(r[0], []).append(r)
    windows: dict[tuple, list] = {}
    finals = {}
    for part, rows in by_part.items():
        stream = None
        for p, off, key, ms, lat, lon in sorted(rows, key=lambda r: r[1]):
            if ms is not None:
                stream = ms if stream is None else max(stream, ms)
            t = ms if ms is not None else stream
            if t is None or t < 0:
                continue
            finals[part] = stream
            for start in range(t - t % advance - WINDOW + advance, t + 1, advance):
                if start + WINDOW + GRACE > stream:
                    windows.setdefault((part, key, start), []).append((off, lat, lon))
    alerts = set()
    for (part, key, start), fixes in windows.items():
        if finals[part] >= start + WINDOW + GRACE:
            first, last = min(fixes), max(fixes)
            d = haversine(first[1], first[2], last[1], last[2])
            if d >= 1000:
                alerts.add((key, start, round(d, 6)))
    return alerts


record = st.tuples(
    st.integers(0, 2),                              # partition
    st.integers(0, 60),                             # offset
    st.sampled_from(["a", "b", "c"]),               # key
    st.one_of(st.none(), st.integers(-2_000, 2_400_000), st.just(-BASE_MS - 5_000)),  # ms after base; none; pre-1970
    st.floats(-0.05, 0.05),                         # latitude
    st.floats(-0.05, 0.05),                         # longitude
)


def _payload(ms, lat, lon):
    body = {"latitude": lat, "longitude": lon}
    if ms is not None:
        body["timestamp"] = dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc).strftime(
            "%Y-%m-%dT%H:%M:%S.%f"
        )[:-3] + "Z"
    return json.dumps(body)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=60))
def test_alerts_match_model(spark, records):
    # Copies of a position must be identical rows, so the first drawn value wins.
    chosen = {}
    for p, off, key, ms, lat, lon in records:
        chosen.setdefault((p, off), (p, off, key, None if ms is None else BASE_MS + ms, lat, lon))
    rows = list(chosen.values()) + list(chosen.values())[:5]
    ts0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame(
        [(p, off, ts0, key, _payload(ms, lat, lon)) for p, off, key, ms, lat, lon in rows], LOG_SCHEMA
    ).repartition(3)
    fr = al.fix_rows(log, bucket_rows=4, reuse=False)
    found = lambda alerts: {
        (r["record_key"], int(r["window_start"].replace(tzinfo=dt.timezone.utc).timestamp() * 1000),
         round(r["distance_m"], 6))
        for r in alerts.collect()
    }
    assert found(al.alerts(al.summaries(fr))) == model(rows)
    assert found(al.hopping_alerts(fr)) == model(rows, advance=30_000)
