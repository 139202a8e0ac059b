"""Streaming forms of the view decoding, the enrichment and the ranking job.

All three read logs as streams (files here, Kafka through
:func:`strider.sources.logs.kafka_log`), write through
:class:`strider.streaming.exactly_once.AppendOnce` and keep their progress
in a checkpoint, so they can be stopped and restarted at any point.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strider.operators import decode, enrich, ranking
from strider.plans import rankings as rk
from strider.schemas import LOG_SCHEMA, VIEW_LOG_SCHEMA
from strider.session import materialize
from strider.streaming.exactly_once import (
    AppendOnce, last_batch, last_marks, log_stream, read_output, run_available, write_batch,
)


def decoded_views_sink(out_dir: str) -> AppendOnce:
    """Sink writing ``views`` (accepted) and ``rejects`` per batch."""

    def transform(new: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        accepted, rejects = decode.split(materialize(decode.decode_views(new)), decode.VIEW_COLUMNS)
        return {"views": accepted, "rejects": rejects}

    return AppendOnce(out_dir, transform)


def view_stream_scan(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the view log into a decoded view table under ``out_dir``.

    Re-running with the same ``out_dir`` resumes from the checkpoint.
    """
    stream = log_stream(spark, source_dir, "view_log", VIEW_LOG_SCHEMA, files_per_batch)
    run_available(stream, decoded_views_sink(out_dir), os.path.join(out_dir, "checkpoint"))
    return read_output(spark, out_dir, "views")


def table_records_sink(out_dir: str) -> AppendOnce:
    """Sink appending decoded changelog records (rejects apart) per batch."""

    def transform(new: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        decoded = decode.decode_table_records(new)
        ok = decoded.where(F.col(decode.REASON).isNull()).select(*decode.TABLE_RECORD_COLUMNS,
                                                                 F.lit(None).cast("string").alias(decode.REASON))
        return {"records": ok, "rejects": decoded.where(F.col(decode.REASON).isNotNull()).select(*decode.REJECT_COLUMNS)}

    return AppendOnce(out_dir, transform)


def stream_table_log(spark: SparkSession, source_dir: str, table: str, out_dir: str, files_per_batch: int | None = None) -> None:
    """Keep a decoded copy of a changelog, appended once per record."""
    stream = log_stream(spark, source_dir, table, LOG_SCHEMA, files_per_batch)
    run_available(stream, table_records_sink(out_dir), os.path.join(out_dir, "checkpoint"))


def _table_records(spark: SparkSession, table_dir: str, after: int = -1) -> DataFrame:
    records = read_output(spark, table_dir, "records", after)
    if records is None:
        schema = "topic_partition int, log_offset long, record_ts timestamp, record_key string, deleted boolean, " \
                 "entity_id long, entity_name string, reason string"
        return spark.createDataFrame([], schema)
    return records


def enriched_views_sink(out_dir: str, activity_dir: str, user_dir: str) -> AppendOnce:
    """Sink enriching each batch of views with the stored changelogs (as of each view)."""

    def transform(new: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        spark = new.sparkSession
        accepted, rejects = decode.split(materialize(decode.decode_views(new)), decode.VIEW_COLUMNS)
        enriched = enrich.enrich_as_of(accepted, _table_records(spark, activity_dir), _table_records(spark, user_dir), reuse=materialize)
        return {"enriched": enriched, "rejects": rejects}

    return AppendOnce(out_dir, transform)


def enriched_view_stream(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream views through both joins into ``<out_dir>/enriched``.

    The changelogs are brought up to date first; each view then meets the
    table versions current at its arrival time, not at the time its batch ran.
    """
    activity_dir = os.path.join(out_dir, "activity_log")
    user_dir = os.path.join(out_dir, "user_log")
    stream_table_log(spark, source_dir, "activity_log", activity_dir, files_per_batch)
    stream_table_log(spark, source_dir, "user_log", user_dir, files_per_batch)
    views = log_stream(spark, source_dir, "view_log", VIEW_LOG_SCHEMA, files_per_batch)
    run_available(views, enriched_views_sink(os.path.join(out_dir, "views"), activity_dir, user_dir),
                  os.path.join(out_dir, "views", "checkpoint"))
    return read_output(spark, os.path.join(out_dir, "views"), "enriched")


# ---------------------------------------------------------------------------
# Rankings kept up to date batch by batch


CARRIED = ["user_id", "user_name", "activity_name", "view_duration"]


def _changed_activities(views: DataFrame, activities: DataFrame, new_activities: DataFrame,
                        new_users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What new table records change for ``views`` that were ranked without them.

    Returns the ids of the activities to rank anew, and all views that may
    count for them.  A view is found by the key of its activity record, but
    ranked under the id inside that record, and one id can stand under several
    keys; so the way leads from changed keys to ids and back to all their keys.
    """
    changed = None
    for records, column in ((new_activities, "activity_id"), (new_users, "user_id")):
        since = records.groupBy(F.col("record_key").alias("_key")).agg(F.min("record_ts").alias("_since"))
        met = (F.col(column).cast("string") == F.col("_key")) & (F.col("record_ts") >= F.col("_since"))
        keys = views.join(since, met, "left_semi").select(F.col("activity_id").cast("string").alias("record_key"))
        changed = keys if changed is None else changed.unionByName(keys)
    known = activities.where("record_key is not null and entity_id is not null").select("record_key", "entity_id").distinct()
    ids = materialize(known.join(changed.distinct(), "record_key", "left_semi").select("entity_id").distinct())
    keys = known.join(ids, "entity_id", "left_semi").select("record_key").distinct()
    again = views.join(keys, F.col("activity_id").cast("string") == F.col("record_key"), "left_semi")
    return ids.withColumnRenamed("entity_id", "activity_id"), again


class RankingStore:
    """Rankings kept up to date from the three logs, in whatever order these arrive.

    Everything under ``root`` is a plain Parquet folder that grows by batches:
    decoded views and table records, and for each refresh the ranking entries
    that the new records gave.  An activity that had to be ranked anew is listed
    among the refresh's ``resets``, which void its earlier entries.  Current
    rankings are an aggregation over these entries.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.view_dir, self.activity_dir, self.user_dir, self.ranking_dir = (
            os.path.join(root, name) for name in ("views", "activity_log", "user_log", "rankings")
        )
        self.sinks = {
            "activity_log": table_records_sink(self.activity_dir),
            "user_log": table_records_sink(self.user_dir),
            "view_log": decoded_views_sink(self.view_dir),
        }

    def refresh(self) -> bool:
        """Rank what was stored since the last refresh; False when there is nothing new.

        New views are enriched as of their arrival.  Table records that came in
        after views that they precede by time change those views, so the
        activities concerned are ranked anew from their stored views.
        """
        spark, folders = self.spark, (self.view_dir, self.activity_dir, self.user_dir)
        latest = tuple(last_batch(spark, folder) for folder in folders)
        views, done = read_output(spark, self.view_dir, "views"), last_marks(spark, self.ranking_dir)
        if views is None or (done and latest == (done["view_batch"], done["activity_batch"], done["user_batch"])):
            return False
        new, rebuilt = views, None
        if done:
            new = read_output(spark, self.view_dir, "views", done["view_batch"])
            if latest[1:] != (done["activity_batch"], done["user_batch"]):
                earlier = read_output(spark, self.view_dir, "views", numbered=True).where(F.col("batch_id") <= done["view_batch"]).drop("batch_id")
                rebuilt, again = _changed_activities(
                    earlier, _table_records(spark, self.activity_dir),
                    _table_records(spark, self.activity_dir, done["activity_batch"]),
                    _table_records(spark, self.user_dir, done["user_batch"]),
                )
                new = materialize(new.unionByName(again))  # the as-of join reads it several times
        enriched = enrich.enrich_as_of(new, _table_records(spark, self.activity_dir), _table_records(spark, self.user_dir), reuse=materialize)
        tables = {"entries": ranking.first_per_duration(enriched, "activity_id", CARRIED)}
        if rebuilt is not None:
            tables["resets"] = rebuilt
        marks = spark.createDataFrame([latest], "view_batch int, activity_batch int, user_batch int")
        write_batch(self.ranking_dir, done["batch_id"] + 1 if done else 0, tables, marks)
        return True

    def merge(self, view_log: DataFrame, activity_log: DataFrame, user_log: DataFrame, batch_id: int) -> bool:
        """Add one batch of the three logs and rank it; False when it was merged before."""
        for name, log in (("activity_log", activity_log), ("user_log", user_log), ("view_log", view_log)):
            self.sinks[name](log, batch_id)
        return self.refresh()

    def changed(self, after: int) -> DataFrame:
        """Ids of the activities whose rankings changed after refresh ``after``."""
        parts = [read_output(self.spark, self.ranking_dir, name, after) for name in ("entries", "resets")]
        ids = [p.select("activity_id") for p in parts if p is not None]
        return reduce(DataFrame.unionByName, ids, self.spark.createDataFrame([], "activity_id long")).distinct()

    def rankings(self, only: DataFrame | None = None) -> DataFrame:
        """Current rankings, of all activities or of those in ``only`` (column ``activity_id``)."""
        entries = read_output(self.spark, self.ranking_dir, "entries", numbered=True)
        if entries is None:
            return self.spark.createDataFrame([], "activity_id long, rank int, user_id long, user_name string, "
                                                  "activity_name string, view_duration double")
        if only is not None:
            entries = entries.join(only, "activity_id", "left_semi")
        resets = read_output(self.spark, self.ranking_dir, "resets", numbered=True)
        if resets is not None:
            since = resets.groupBy("activity_id").agg(F.max("batch_id").alias("_since"))
            entries = entries.join(since, "activity_id", "left").where(F.col("_since").isNull() | (F.col("batch_id") >= F.col("_since")))
        return rk.rank_activities(entries.drop(ranking.DURATION_KEY))


def activity_rankings_stream(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The ranking job on the three logs as streams, keeping a queryable rankings table.

    Each run first brings both changelogs up to date, then processes the
    views; rankings are refreshed after every view batch.
    """
    store = RankingStore(spark, out_dir)
    stream_table_log(spark, source_dir, "activity_log", store.activity_dir, files_per_batch)
    stream_table_log(spark, source_dir, "user_log", store.user_dir, files_per_batch)

    def update(batch: DataFrame, batch_id: int) -> None:
        store.sinks["view_log"](batch, batch_id)
        store.refresh()

    views = log_stream(spark, source_dir, "view_log", VIEW_LOG_SCHEMA, files_per_batch)
    run_available(views, update, os.path.join(store.view_dir, "checkpoint"))
    store.refresh()
    return store.rankings()
