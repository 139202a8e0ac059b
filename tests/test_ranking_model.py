"""As-of enrichment and rankings against a direct replay, on random small logs.

The replay takes every view in arrival order, looks up the last table record
of its key at or before it (table records first on equal times), drops the
view when there is none or it is a delete, and keeps the first view of each
(activity, duration).  Slices and bands are tiny so that every carry across
slice and band edges is used.  All ids, names and times are made up.
"""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strider.operators import enrich
from strider.plans import rankings as rk
from strider.schemas import LOG_SCHEMA, VIEW_LOG_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

table_record = st.tuples(
    st.integers(0, 1),                                   # partition
    st.integers(0, 300),                                 # seconds
    st.sampled_from(["1", "2", "3", "01"]),              # record key
    st.one_of(st.none(), st.tuples(st.integers(1, 4), st.sampled_from(["x", "y", "z"]))),  # delete or (id, name)
)
view = st.tuples(
    st.integers(0, 2),                                   # partition
    st.integers(0, 300),                                 # seconds
    st.integers(1, 3),                                   # activity id
    st.integers(1, 3),                                   # user id
    st.sampled_from([0.0, -0.0, 1.0, 2.0, 2.5, 7.0]),    # duration
)


def _log(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def _table_rows(records):
    out = []
    for i, (p, sec, key, body) in enumerate(records):
        payload = None if body is None else json.dumps({"id": body[0], "name": body[1]})
        out.append((p, i, T0 + dt.timedelta(seconds=sec), key, payload))
    return out


def _state(records, key, ts):
    """Last record of ``key`` at or before ``ts`` in (time, partition, offset) order."""
    best = None
    for p, off, rts, k, payload in records:
        if k == key and rts <= ts and (best is None or (rts, p, off) > best[0]):
            best = ((rts, p, off), payload)
    return None if best is None or best[1] is None else json.loads(best[1])


def replay(acts, users, views):
    kept: dict[int, dict[float, tuple]] = {}
    for p, off, ts, _, payload in sorted(views, key=lambda v: (v[2], v[0], v[1])):
        v = json.loads(payload)
        a = _state(acts, str(v["activity_id"]), ts)
        u = _state(users, str(v["user_id"]), ts) if a else None
        if not a or not u:
            continue
        d = v["view_duration"] + 0.0
        kept.setdefault(a["id"], {}).setdefault(d, (u["id"], a["name"], u["name"]))
    out = set()
    for aid, by_d in kept.items():
        for rank, d in enumerate(sorted(by_d, reverse=True), start=1):
            uid, aname, uname = by_d[d]
            out.add((aid, rank, uid, uname, aname, d))
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(table_record, max_size=12), st.lists(table_record, max_size=12), st.lists(view, max_size=30))
def test_rankings_match_replay(spark, act_records, user_records, view_rows):
    acts, users = _table_rows(act_records), _table_rows(user_records)
    views = [
        (p, i, T0 + dt.timedelta(seconds=sec), None,
         json.dumps({"user_id": u, "activity_id": a, "view_duration": d}))
        for i, (p, sec, a, u, d) in enumerate(view_rows)
    ]
    logs = rk.decode_logs(_log(spark, views, VIEW_LOG_SCHEMA), _log(spark, acts, LOG_SCHEMA),
                          _log(spark, users, LOG_SCHEMA), reuse=False)
    enriched = enrich.enrich_as_of(logs.accepted_views, logs.activities, logs.users, slice_seconds=40)
    ranked = rk.rank_activities(enriched, band_seconds=1.5)
    got = {
        (r["activity_id"], r["rank"], r["user_id"], r["user_name"], r["activity_name"], r["view_duration"] + 0.0)
        for r in ranked.collect()
    }
    assert got == replay(acts, users, views)
