"""Enriching view events with the activity and user tables.

Two ways to see a table:

* as of each view (:func:`enrich_as_of`): the version current when the view
  arrived, from the table's changelog.  A later rename or delete leaves
  earlier views alone, and a view with no live version is dropped;
* at the end of the log (:func:`enrich_current`): a plain equi-join with the
  reduced tables, as a job over fixed reference tables would do.

Views match a table record whose key equals the id written in plain decimal.
The output ids come from the matched record's payload, which can differ from
its key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strider.operators.decode import REASON
from strider.operators.scan import carry_last, row_slices
from strider.schemas import OFFSET, PARTITION, RECORD_KEY, RECORD_TS

ENRICHED_COLUMNS = [
    PARTITION,
    OFFSET,
    RECORD_TS,
    "activity_id",
    "activity_name",
    "user_id",
    "user_name",
    "view_duration",
]


def as_of_state(
    views: DataFrame,
    view_key: Column,
    table: DataFrame,
    out: str,
    slice_seconds: int | None = None,
) -> DataFrame:
    """Add ``out``: the table version current at each view, or null.

    ``table`` holds decoded changelog records (rejects already removed).  A
    version is current for a view when it is the last record of the key with
    ``record_ts`` at or before the view's; on equal times the table record
    comes first, and table records are ordered by (record_ts, partition,
    offset).  The version is a struct (deleted, entity_id, entity_name).

    Views and table records are merged into one stream per key and the last
    version is carried forward with :func:`strider.operators.scan.carry_last`,
    sliced by arrival time so that a popular key does not end up in one task.
    Only keys with very many rows are cut, unless ``slice_seconds`` gives all
    keys slices of that length.
    """
    view_rows = views.withColumn("_key", view_key.cast("string")).withColumn("_side", F.lit(1))
    table_rows = table.where(F.col(RECORD_KEY).isNotNull() & F.col(REASON).isNull()).select(
        F.col(RECORD_KEY).alias("_key"),
        RECORD_TS,
        PARTITION,
        OFFSET,
        F.lit(0).alias("_side"),
        F.struct("deleted", "entity_id", "entity_name").alias("_version"),
    )
    merged = view_rows.unionByName(table_rows, allowMissingColumns=True)
    if slice_seconds is None:
        merged = row_slices(merged, ["_key"], F.unix_seconds(RECORD_TS), "_slice")
    else:
        merged = merged.withColumn("_slice", F.floor(F.unix_seconds(RECORD_TS) / slice_seconds))
    scanned = carry_last(
        merged,
        group=["_key"],
        bucket="_slice",
        order=[RECORD_TS, "_side", PARTITION, OFFSET],
        value="_version",
        out=out,
    )
    return scanned.where(F.col("_side") == 1).drop("_key", "_side", "_slice", "_version")


def _live(state: str) -> Column:
    return F.col(state).isNotNull() & ~F.col(f"{state}.deleted")


def enrich_as_of_states(
    views: DataFrame,
    activities: DataFrame,
    users: DataFrame,
    slice_seconds: int | None = None,
    reuse: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Views with the activity and user versions current at each of them.

    Returns the views whose activity is live (with ``_activity`` and
    ``_user``) and the views whose activity is not (with ``_activity``).

    Activities are matched first; the user lookup runs only for views whose
    activity is live.  ``reuse`` (for example
    :func:`strider.session.materialize`) is applied to the activity-matched
    views, which feed both outputs.
    """
    with_activity = as_of_state(views, F.col("activity_id"), activities, "_activity", slice_seconds)
    if reuse is not None:
        with_activity = reuse(with_activity)
    live_activity = with_activity.where(_live("_activity"))
    missing_activity = with_activity.where(~_live("_activity")).withColumn("_user", F.lit(None))
    with_user = as_of_state(live_activity, F.col("user_id"), users, "_user", slice_seconds)
    return with_user, missing_activity


def enrich_as_of(views: DataFrame, activities: DataFrame, users: DataFrame,
                 slice_seconds: int | None = None,
                 reuse: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Enriched views: one row per view with live activity and user versions."""
    with_user, _ = enrich_as_of_states(views, activities, users, slice_seconds, reuse)
    return with_user.where(_live("_user")).select(
        PARTITION,
        OFFSET,
        RECORD_TS,
        F.col("_activity.entity_id").alias("activity_id"),
        F.col("_activity.entity_name").alias("activity_name"),
        F.col("_user.entity_id").alias("user_id"),
        F.col("_user.entity_name").alias("user_name"),
        "view_duration",
    )


def join_misses(views: DataFrame, activities: DataFrame, users: DataFrame,
                slice_seconds: int | None = None,
                reuse: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Views dropped by :func:`enrich_as_of`, with the table that missed."""
    with_user, missing_activity = enrich_as_of_states(views, activities, users, slice_seconds, reuse)
    columns = [PARTITION, OFFSET, RECORD_TS, "activity_id", "user_id"]
    return missing_activity.select(*columns, F.lit("activity").alias("reason")).unionByName(
        with_user.where(~_live("_user")).select(*columns, F.lit("user").alias("reason"))
    )


def enrich_current(views: DataFrame, activities: DataFrame, users: DataFrame) -> DataFrame:
    """Join views to the reduced activity and user tables (end of log).

    ``activities`` has (record_key, activity_id, activity_name) and ``users``
    (record_key, user_id, user_name).  No broadcast is forced: adaptive
    execution converts a join to broadcast when the measured table side is
    small and splits skewed view partitions otherwise.
    """
    a = activities.select(
        F.col(RECORD_KEY).alias("_akey"),
        F.col("activity_id").alias("_activity_id"),
        "activity_name",
    )
    u = users.select(F.col(RECORD_KEY).alias("_ukey"), F.col("user_id").alias("_user_id"), "user_name")
    joined = views.join(a, F.col("activity_id").cast("string") == F.col("_akey"), "inner").join(
        u, F.col("user_id").cast("string") == F.col("_ukey"), "inner"
    )
    return joined.select(
        PARTITION,
        OFFSET,
        RECORD_TS,
        F.col("_activity_id").alias("activity_id"),
        "activity_name",
        F.col("_user_id").alias("user_id"),
        "user_name",
        "view_duration",
    )
