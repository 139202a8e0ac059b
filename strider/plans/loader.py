"""Bulk-load text files and run the jobs on each load.

A load folder holds four line files loaded in a fixed order: activities and
users (``key|{json}``), view events (bare JSON) and position fixes
(``key|{json}``).  Lines arrive as rows (file name, line number, text).  Every
load folder is its own run: its tables are loaded before its views, and its
fixes form a single partition whose arrival order is the line order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strider.operators import changelog, decode, ranking
from strider.plans import alerts as al
from strider.schemas import OFFSET, PARTITION, PAYLOAD, RECORD_KEY, RECORD_TS
from strider.sources import sinks
from strider.sources.textfiles import PLACE, read_lines

KEYED_LOGS = ("activities", "users", "geolocation-events")
VIEW_LOG = "statistic-events"
# Files of a load folder in the order they are loaded.
LOAD_ORDER = ("activities", "users", "statistic-events", "geolocation-events")


def ingest(lines: DataFrame, keep: Sequence[str] = ("line_no",)) -> DataFrame:
    """Lines as log records, with a ``reason`` for keyed lines lacking a separator.

    One trailing carriage return and a leading byte-order mark are removed;
    lines that are then empty or blank are skipped.  Keyed lines split at the
    first pipe (later pipes stay in the value); view lines are kept whole.
    The columns in ``keep``, which say where a line stands, are passed through.
    """
    text = F.regexp_replace(F.regexp_replace(F.col("line"), r"\r\z", ""), r"^\x{FEFF}", "")
    base = lines.withColumn("_text", text).where(~F.col("_text").rlike("^\\s*\\z"))
    file_part = F.regexp_extract(F.col("file_name"), "([^/]*)\\z", 1)
    log_name = F.regexp_replace(file_part, "\\.json\\z", "")
    base = base.withColumn("log_name", log_name).withColumn(
        "load", F.regexp_extract(F.col("file_name"), "^(.*)/[^/]*\\z", 1)
    )
    keyed = F.col("log_name").isin(*KEYED_LOGS)
    sep = F.instr(F.col("_text"), "|")
    return base.select(
        "file_name",
        *keep,
        "log_name",
        "load",
        F.when(keyed & (sep > 0), F.substring_index(F.col("_text"), "|", 1)).alias("record_key"),
        F.when(~keyed, F.col("_text")).when(sep > 0, F.expr("substr(_text, instr(_text, '|') + 1)")).alias("value"),
        F.when(keyed & (sep == 0), F.lit("no key separator")).alias(decode.REASON),
        F.col("line").alias("line"),
    )


INGEST_COLUMNS = ["file_name", "line_no", "log_name", "record_key", "value"]


def records(ingested: DataFrame) -> DataFrame:
    return ingested.where(F.col(decode.REASON).isNull()).select(*INGEST_COLUMNS)


def line_rejects(ingested: DataFrame) -> DataFrame:
    return ingested.where(F.col(decode.REASON).isNotNull()).select("file_name", "line_no", "line", decode.REASON)


def decode_rejects(ingested: DataFrame) -> DataFrame:
    """Lines that split cleanly but whose JSON value cannot be decoded."""
    ok = ingested.where(F.col(decode.REASON).isNull())
    parts = [
        decode.decode_table_records(_as_log(ok.where(F.col("log_name") == name))) for name in ("activities", "users")
    ] + [
        decode.decode_views(_as_log(ok.where(F.col("log_name") == VIEW_LOG))),
        decode.decode_fixes(_as_log(ok.where(F.col("log_name") == "geolocation-events"))),
    ]
    out = None
    for part in parts:
        rows = part.where(F.col(decode.REASON).isNotNull()).select(
            F.col(PARTITION).alias("load"), F.col(OFFSET).alias("line_no"), F.col(PAYLOAD).alias("value"), decode.REASON
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def _as_log(rows: DataFrame) -> DataFrame:
    """Records of one file kind in the log layout: the load folder stands in for
    the log partition and the line number for the offset."""
    return rows.select(
        F.col("load").alias(PARTITION),
        F.col("line_no").alias(OFFSET),
        F.lit(None).cast("timestamp").alias(RECORD_TS),
        F.col("record_key").alias(RECORD_KEY),
        F.col("value").alias(PAYLOAD),
    )


def _current(ok: DataFrame, log_name: str, id_name: str, name_name: str) -> DataFrame:
    rows = _as_log(ok.where(F.col("log_name") == log_name))
    decoded = decode.decode_table_records(rows).withColumn("_load_key", F.struct(F.col(PARTITION), F.col(RECORD_KEY)))
    table = changelog.current_table(decoded, id_name, name_name, key="_load_key")
    return table.select(
        F.col("_load_key.topic_partition").alias("load"),
        F.col("_load_key.record_key").alias("_key"),
        id_name,
        name_name,
    )


def rankings(ingested: DataFrame) -> DataFrame:
    """Per load folder, the ranking job with its tables loaded before its views."""
    ok = ingested.where(F.col(decode.REASON).isNull())
    activities = _current(ok, "activities", "activity_id", "activity_name").withColumnRenamed(
        "activity_id", "_activity_id"
    )
    users = _current(ok, "users", "user_id", "user_name").withColumnRenamed("user_id", "_user_id")
    views = decode.split(decode.decode_views(_as_log(ok.where(F.col("log_name") == VIEW_LOG))), decode.VIEW_COLUMNS)[0]
    views = (
        views.withColumnRenamed(PARTITION, "load")
        .withColumn("_akey", F.col("activity_id").cast("string"))
        .withColumn("_ukey", F.col("user_id").cast("string"))
    )
    enriched = views.join(activities.withColumnRenamed("_key", "_akey"), ["load", "_akey"], "inner").join(
        users.withColumnRenamed("_key", "_ukey"), ["load", "_ukey"], "inner"
    )
    enriched = enriched.select(
        F.col("load").alias(PARTITION),
        OFFSET,
        RECORD_TS,
        F.struct(F.col("load").alias("load"), F.col("_activity_id").alias("activity_id")).alias("_group"),
        F.col("_user_id").alias("user_id"),
        "user_name",
        "activity_name",
        "view_duration",
    )
    ranked = ranking.ranking(enriched, "_group", ["user_id", "user_name", "activity_name", "view_duration"])
    return ranked.select(
        F.col("_group.load").alias("load"),
        F.col("_group.activity_id").alias("activity_id"),
        "rank",
        "user_id",
        "user_name",
        "activity_name",
        "view_duration",
    )


def movement_alerts(ingested: DataFrame) -> DataFrame:
    """Per load folder, the alert job over its fix file (one partition, line order)."""
    ok = ingested.where(F.col(decode.REASON).isNull())
    fr = al.fix_rows(_as_log(ok.where(F.col("log_name") == "geolocation-events")))
    s = al.summaries(fr)
    return s.where(F.col("closed") & (F.col("distance_m") >= F.lit(al.THRESHOLD_M))).select(
        F.col(PARTITION).alias("load"),
        RECORD_KEY,
        F.timestamp_millis("window_start_ms").alias("window_start"),
        "distance_m",
    )


def load_text_files(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Append the lines of all text files in ``folder`` (``<load>/<log>.json``) to four logs, and return these.

    Loads are appended in order of their names, each file from top to bottom.
    Offsets count 0, 1, 2, ... in each log without gaps: the records of each part
    of a file are counted first, and running totals of these counts give every
    part its first offset.  The logs go to ``<out_dir>/logs``, with a folder for
    each, and lines without a separator to ``<out_dir>/rejects``.
    """
    ingested = ingest(read_lines(spark, folder), keep=PLACE)
    sinks.write_table(ingested.where(F.col(decode.REASON).isNotNull()).select("file_name", "line", decode.REASON), f"{out_dir}/rejects")
    accepted = ingested.where(F.col(decode.REASON).isNull() & F.col("log_name").isin(*LOAD_ORDER))
    part = ["log_name", "load", "path", "part_start"]
    counts = accepted.groupBy(*part).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("log_name").orderBy(*part[1:]).rowsBetween(Window.unboundedPreceding, -1)  # a row per part of a file
    starts = counts.select(*part, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    numbered = accepted.withColumn("_n", F.row_number().over(Window.partitionBy(*part).orderBy("line_id"))).join(starts, part)
    records = numbered.select(
        "log_name", (F.col("_start") + F.col("_n") - 1).alias(OFFSET), "load", RECORD_KEY, F.col("value").alias(PAYLOAD))
    sinks.write_sorted(records, f"{out_dir}/logs", ["log_name", OFFSET], partitions=["log_name"])
    return spark.read.schema(records.schema).parquet(f"{out_dir}/logs").select(*records.columns)
