"""Both applications as one continuous service over one feed of many topics.

The feed has one row per record with topic, partition, offset, timestamp, key
and value, as a message broker delivers it.  Every micro-batch is dealt out by
topic; new views and table records bring the rankings up to date, new fixes close
windows.  What changed is then published: the whole ranking of each activity
concerned, and each alert once.

Progress lies in plain Parquet folders and the stream's checkpoint under one
output folder, so the service can be stopped at any point.  It goes on from
there without losing or repeating anything, and topics may run ahead of each
other.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strider.plans import alerts as al
from strider.plans import rankings as rk
from strider.schemas import OFFSET, PARTITION, PAYLOAD, RANKING_ENTRY, RECORD_KEY, RECORD_TS
from strider.session import materialize
from strider.streaming.alerts import WindowStore
from strider.streaming.exactly_once import last_batch, last_marks, read_output, write_batch
from strider.streaming.views import RankingStore

RANKINGS, ALERTS = "rankings", "alerts"  # output topics
INPUT_TOPICS = {name: name for name in ("activity_log", "user_log", "view_log", "fix_log")}  # log: its topic
FEED_SCHEMA = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"


class TopicService:
    """``foreachBatch`` target that runs both applications on batches of the feed.

    ``send`` gets the records of each publication (topic, key, value) before they
    are marked as published, for example to write them to a broker.  A crash in
    between makes it get them again.  The folder ``published`` holds every record
    once in any case.
    """

    def __init__(self, spark: SparkSession, out_dir: str, topics: Mapping[str, str] = INPUT_TOPICS,
                 send: Callable[[DataFrame], None] | None = None):
        self.spark = spark
        self.topics = topics
        self.send = send
        self.published_dir = os.path.join(out_dir, "published")
        self.rankings = RankingStore(spark, out_dir)
        self.windows = WindowStore(spark, os.path.join(out_dir, "windows"))
        self.sinks = {**self.rankings.sinks, "fix_log": self.windows.merge}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for log, sink in self.sinks.items():
                sink(batch.where(F.col("topic") == self.topics[log]).select(
                    F.col("partition").alias(PARTITION),
                    F.col("offset").alias(OFFSET),
                    F.col("timestamp").alias(RECORD_TS),
                    F.col("key").cast("string").alias(RECORD_KEY),
                    F.col("value").cast("string").alias(PAYLOAD),
                ), batch_id)
        finally:
            batch.unpersist()
        self.rankings.refresh()
        self.publish()

    def publish(self) -> bool:
        """Publish what changed since the last publication; False if nothing did."""
        done = last_marks(self.spark, self.published_dir)
        refresh, window_batch = (done["refresh"], done["window_batch"]) if done else (-1, -1)
        latest = last_batch(self.spark, self.rankings.ranking_dir), last_batch(self.spark, self.windows.root)
        if latest == (refresh, window_batch):
            return False
        changed = materialize(self.rankings.changed(refresh))
        ranked = rk.ranking_changelog_records(self.rankings.rankings(only=changed))
        keys = changed.select(rk.activity_key(F.col("activity_id")).alias(RECORD_KEY))
        # An activity may have lost all its entries; its record says so.
        ranked = keys.join(ranked, RECORD_KEY, "left").select(
            F.lit(RANKINGS).alias("topic"), F.col(RECORD_KEY).cast("binary").alias("key"),
            F.coalesce("value", F.lit('{"statistics":[]}')).cast("binary").alias("value"))
        alerts = al.alert_values(self.windows.alerts(window_batch)).select(
            F.lit(ALERTS).alias("topic"), F.col(RECORD_KEY).cast("binary").alias("key"), "value")
        records = materialize(ranked.unionByName(alerts))
        if self.send is not None:
            self.send(records)
        marks = self.spark.createDataFrame([latest], "refresh int, window_batch int")
        write_batch(self.published_dir, done["batch_id"] + 1 if done else 0, {"records": (records, ["topic"])}, marks)
        return True


def run_service(feed: DataFrame, out_dir: str, to_end: bool = False, every: str = "10 seconds",
                topics: Mapping[str, str] = INPUT_TOPICS, send: Callable[[DataFrame], None] | None = None) -> StreamingQuery:
    """Run the service on a streaming ``feed``, from where it last stopped.

    It runs until the returned query is stopped, with a batch at most ``every`` so
    often; with ``to_end`` it processes what the feed holds now and returns then.
    """
    service = TopicService(feed.sparkSession, out_dir, topics, send)
    writer = feed.writeStream.foreachBatch(service).option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
    query = (writer.trigger(availableNow=True) if to_end else writer.trigger(processingTime=every)).start()
    if to_end:
        query.awaitTermination()
    return query


def topic_contents(spark: SparkSession, out_dir: str) -> DataFrame:
    """What a consumer of both output topics holds: each activity's last ranking, and all alerts of each key.

    One row per topic and key: ``statistics`` (longest first) for rankings,
    ``distances`` in metres (largest first) for alerts.
    """
    schema = "topic string, record_key string, statistics array<struct<activity_id:bigint,user_id:bigint," \
             "activity_name:string,user_name:string,view_duration:double>>, distances array<double>"
    records = read_output(spark, os.path.join(out_dir, "published"), "records", numbered=True)
    if records is None:
        return spark.createDataFrame([], schema)
    records = records.withColumn("record_key", F.col("key").cast("string"))
    last = Window.partitionBy("record_key").orderBy(F.desc("batch_id"))
    body = F.from_json(F.col("value").cast("string"), f"statistics array<{RANKING_ENTRY.simpleString()}>")
    held = records.where(F.col("topic") == RANKINGS).withColumn("_n", F.row_number().over(last)).where("_n = 1")
    held = held.select("topic", "record_key", body["statistics"].alias("statistics"), F.lit(None).cast("array<double>").alias("distances"))
    alerts = records.where(F.col("topic") == ALERTS).withColumn("distance", al.alert_distance(F.col("value")))
    alerts = alerts.groupBy("topic", "record_key").agg(F.sort_array(F.collect_list("distance"), asc=False).alias("distances"))
    return held.where(F.size("statistics") > 0).unionByName(alerts, allowMissingColumns=True)
