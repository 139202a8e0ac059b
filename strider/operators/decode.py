"""Decoding JSON payloads into typed rows, with a reject output.

Each decoder returns one frame holding every input record and a ``reason``
column that is null for accepted records.  :func:`split` turns it into the
accepted rows and the rejects (position, payload, reason) so that both come
from a single parse of the payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strider.functions.json_fields import is_number_text, is_object, number_value, whole_number_value, with_parsed
from strider.functions.timefmt import is_iso_instant_text, parse_iso_instant, to_millis_precision
from strider.schemas import OFFSET, PARTITION, PAYLOAD, RECORD_KEY, RECORD_TS
from strider.session import materialize

REASON = "reason"
REJECT_COLUMNS = [PARTITION, OFFSET, RECORD_TS, PAYLOAD, REASON]


def _first_failure(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check, or null when all pass."""
    expr = None
    for failed, reason in reversed(checks):
        expr = F.when(failed, F.lit(reason)) if expr is None else F.when(failed, F.lit(reason)).otherwise(expr)
    return expr


def split(decoded: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Accepted rows (``columns``) and rejects of a decoded frame."""
    accepted = decoded.where(F.col(REASON).isNull()).select(*columns)
    rejects = decoded.where(F.col(REASON).isNotNull()).select(*REJECT_COLUMNS)
    return accepted, rejects


def strict(decoded: DataFrame) -> DataFrame:
    """The same decoded records, but reading one that can't be decoded fails the job and names the record."""
    place = F.concat_ws(" ", F.lit("undecodable record in partition"), PARTITION, F.lit("at offset"), OFFSET)
    failure = F.raise_error(F.concat(place, F.lit(": "), REASON)).cast("boolean")
    return decoded.where(F.when(F.col(REASON).isNull(), F.lit(True)).otherwise(failure))


def first_rejects(decoded: DataFrame) -> DataFrame:
    """Where a strict run over each log partition would stop.

    One row per partition with an undecodable record: the first such record's
    offset and payload, and the number of records before it.
    """
    bad = decoded.where(F.col(REASON).isNotNull())
    first = materialize(bad.groupBy(PARTITION).agg(
        F.min(OFFSET).alias("_stop"), F.min_by(F.struct(PAYLOAD), OFFSET).alias("_bad")))  # one row per log partition
    before = decoded.join(F.broadcast(first.select(PARTITION, "_stop")), PARTITION).where(F.col(OFFSET) < F.col("_stop"))
    counts = before.select(PARTITION, OFFSET).distinct().groupBy(PARTITION).agg(F.count(F.lit(1)).alias("_before"))
    return first.join(counts, PARTITION, "left").select(
        PARTITION,
        F.col("_stop").alias(OFFSET),
        F.coalesce("_before", F.lit(0)).cast("bigint").alias("records_before"),
        F.col(f"_bad.{PAYLOAD}").alias(PAYLOAD),
    )


VIEW_COLUMNS = [PARTITION, OFFSET, RECORD_TS, "user_id", "activity_id", "view_duration"]


def decode_views(log: DataFrame) -> DataFrame:
    """View events: ``{"user_id", "activity_id", "view_duration"}``.

    Ids accept integers, whole-valued numbers and strings holding them; the
    duration accepts numbers and numeric strings and is kept as it is (zero,
    negative and very large durations included).
    """
    frame = with_parsed(log, PAYLOAD, ["user_id", "activity_id", "view_duration"])
    j = F.col("_j")
    user_id = whole_number_value(j["user_id"])
    activity_id = whole_number_value(j["activity_id"])
    duration = number_value(j["view_duration"])
    reason = _first_failure(
        (F.col(PAYLOAD).isNull(), "null payload"),
        (~is_object(F.col(PAYLOAD), j), "not a JSON object"),
        (j["user_id"].isNull(), "missing user_id"),
        (j["activity_id"].isNull(), "missing activity_id"),
        (j["view_duration"].isNull(), "missing view_duration"),
        (user_id.isNull(), "unreadable user_id"),
        (activity_id.isNull(), "unreadable activity_id"),
        (duration.isNull(), "unreadable view_duration"),
    )
    return frame.select(
        PARTITION,
        OFFSET,
        RECORD_TS,
        PAYLOAD,
        user_id.alias("user_id"),
        activity_id.alias("activity_id"),
        duration.alias("view_duration"),
        reason.alias(REASON),
    )


FIX_COLUMNS = [PARTITION, OFFSET, RECORD_TS, RECORD_KEY, "ts_text", "event_time", "latitude", "longitude"]


def decode_fixes(log: DataFrame, reject_missing_coordinates: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Position fixes: ``{"timestamp", "latitude", "longitude"}``.

    A missing or null coordinate becomes 0.0 unless
    ``reject_missing_coordinates`` is set, in which case such records are
    rejects.  The timestamp must be an ISO-8601 instant ending in ``Z``; a
    missing or null one leaves ``event_time`` null.  Columns named in
    ``keep`` are passed through.
    """
    frame = with_parsed(log, PAYLOAD, ["timestamp", "latitude", "longitude"])
    j = F.col("_j")
    ts_text = j["timestamp"]
    instant = parse_iso_instant(ts_text)
    lat_text, lon_text = j["latitude"], j["longitude"]
    checks = [
        (F.col(PAYLOAD).isNull(), "null payload"),
        (~is_object(F.col(PAYLOAD), j), "not a JSON object"),
        (lat_text.isNotNull() & ~is_number_text(lat_text), "unreadable latitude"),
        (lon_text.isNotNull() & ~is_number_text(lon_text), "unreadable longitude"),
        (ts_text.isNotNull() & ~is_iso_instant_text(ts_text), "timestamp is not an ISO-8601 instant"),
        (ts_text.isNotNull() & instant.isNull(), "timestamp is not a valid instant"),
    ]
    if reject_missing_coordinates:
        checks += [
            (lat_text.isNull(), "missing latitude"),
            (lon_text.isNull(), "missing longitude"),
        ]
    return frame.select(
        PARTITION,
        OFFSET,
        RECORD_TS,
        RECORD_KEY,
        PAYLOAD,
        ts_text.alias("ts_text"),
        to_millis_precision(instant).alias("event_time"),
        F.coalesce(number_value(lat_text), F.lit(0.0)).alias("latitude"),
        F.coalesce(number_value(lon_text), F.lit(0.0)).alias("longitude"),
        _first_failure(*checks).alias(REASON),
        *keep,
    )


TABLE_RECORD_COLUMNS = [PARTITION, OFFSET, RECORD_TS, RECORD_KEY, "deleted", "entity_id", "entity_name"]


def decode_table_records(log: DataFrame) -> DataFrame:
    """Changelog records of an entity table keyed by id as text.

    A null payload is a delete.  An object with a usable ``id`` sets the row
    to that id and ``name`` (text as written, null when absent).  Anything
    else is a reject and changes nothing.
    """
    frame = with_parsed(log, PAYLOAD, ["id", "name"])
    j = F.col("_j")
    entity_id = whole_number_value(j["id"])
    deleted = F.col(PAYLOAD).isNull()
    reason = F.when(deleted, F.lit(None).cast("string")).otherwise(
        _first_failure(
            (~is_object(F.col(PAYLOAD), j), "not a JSON object"),
            (j["id"].isNull(), "missing id"),
            (entity_id.isNull(), "unreadable id"),
        )
    )
    return frame.select(
        PARTITION,
        OFFSET,
        RECORD_TS,
        RECORD_KEY,
        PAYLOAD,
        deleted.alias("deleted"),
        F.when(~deleted, entity_id).alias("entity_id"),
        F.when(~deleted, j["name"]).alias("entity_name"),
        reason.alias(REASON),
    )
