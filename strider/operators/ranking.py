"""Duration rankings of enriched views.

A ranking keeps, per group (an activity, or a user), the first view of each
distinct duration in arrival order and lists the kept views longest first
with no limit.  A later view with an equal duration is ignored whoever its
user is; ``0.0`` and ``-0.0`` are the same duration.

* The first view per (group, duration) is an aggregation (``min`` of a struct
  that starts with the arrival order), so it combines on the map side and a
  busy group is reduced before its rows meet in one place.
* Ranks come from :func:`strider.operators.scan.running_count` over duration
  bands, so a group with very many distinct durations is still ranked by many
  tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strider.operators.scan import running_count
from strider.schemas import OFFSET, PARTITION, RECORD_TS

# Width in seconds of the duration bands that ranks are counted in.
DEFAULT_BAND_SECONDS = 60.0

# Views of a group whose rankings are spelled out from one copy of its entries.
UPDATE_SLICE = 256

DURATION_KEY = "_duration_key"


def duration_key(duration: Column) -> Column:
    """Grouping key of a duration: ``-0.0`` is folded into ``0.0``."""
    return F.when(duration == 0.0, F.lit(0.0)).otherwise(duration)


def first_per_duration(enriched: DataFrame, group: str, carried: Sequence[str]) -> DataFrame:
    """The first view, in arrival order, of each (group, duration).

    Returns ``group``, the duration key, the arrival columns of the kept view
    and the ``carried`` columns of that view.
    """
    arrival_first = F.struct(
        F.col(RECORD_TS).alias(RECORD_TS),
        F.col(PARTITION).alias(PARTITION),
        F.col(OFFSET).alias(OFFSET),
        *[F.col(c).alias(c) for c in carried],
    )
    kept = (
        enriched.withColumn(DURATION_KEY, duration_key(F.col("view_duration")))
        .groupBy(group, DURATION_KEY)
        .agg(F.min(arrival_first).alias("_first"))
    )
    return kept.select(
        group,
        DURATION_KEY,
        *[F.col(f"_first.{c}").alias(c) for c in [RECORD_TS, PARTITION, OFFSET, *carried]],
    )


def rank_by_duration(kept: DataFrame, group: str, band_seconds: float = DEFAULT_BAND_SECONDS) -> DataFrame:
    """Add ``rank``: 1 for the longest duration of each group, no gaps."""
    banded = kept.withColumn("_band", F.floor(-F.col(DURATION_KEY) / F.lit(band_seconds)))
    ranked = running_count(banded, [group], "_band", [F.col(DURATION_KEY).desc()], "rank")
    return ranked.drop("_band")


def ranking(enriched: DataFrame, group: str, carried: Sequence[str],
            band_seconds: float = DEFAULT_BAND_SECONDS) -> DataFrame:
    """Kept views of each group with their rank (flat form)."""
    return rank_by_duration(first_per_duration(enriched, group, carried), group, band_seconds)


def duplicate_drops(enriched: DataFrame, group: str) -> DataFrame:
    """Enriched views ignored because an earlier view of the group had their duration."""
    kept = first_per_duration(enriched, group, []).select(
        group,
        DURATION_KEY,
        F.col(PARTITION).alias("kept_topic_partition"),
        F.col(OFFSET).alias("kept_log_offset"),
    )
    views = enriched.withColumn(DURATION_KEY, duration_key(F.col("view_duration")))
    joined = views.join(kept, [group, DURATION_KEY], "inner")
    return joined.where(
        (F.col(PARTITION) != F.col("kept_topic_partition")) | (F.col(OFFSET) != F.col("kept_log_offset"))
    )


def nest(ranked: DataFrame, group: str, entry: Sequence[str], out: str) -> DataFrame:
    """One row per group holding its entries ordered by rank.

    This is the service's storage shape; the whole ranking of a group is one
    row by definition, so the flat form stays the main one.
    """
    entry_struct = F.struct(*[F.col(c).alias(c) for c in entry])
    grouped = ranked.groupBy(group).agg(
        F.sort_array(F.collect_list(F.struct(F.col("rank").alias("rank"), entry_struct.alias("e")))).alias("_l")
    )
    return grouped.select(group, F.transform("_l", lambda x: x["e"]).alias(out))


def update_stream(
    enriched: DataFrame,
    group: str,
    entry: Sequence[str],
    slice_seconds: int = 3600,
    slice_updates: int = UPDATE_SLICE,
) -> DataFrame:
    """The ranking as it stands after every enriched view, ordered by group and arrival.

    Each view gets ``accepted`` (false when an earlier view of its group had
    the same duration), ``ranking_size`` and ``ranking``: the kept entries up
    to and including this view, longest first.

    Views are numbered by arrival within their group with
    :func:`strider.operators.scan.running_count` (arrival slices of
    ``slice_seconds``, so a busy group is numbered by many tasks).  Each
    group's kept entries are sorted once, longest first, with their arrival
    numbers; the ranking after a view is that list filtered to entries that
    arrived no later than the view, which keeps the order without sorting
    per view.

    All rankings together are far larger than the views, so they are never
    shuffled or sorted.  What is put in order are slices of ``slice_updates``
    views of a group, each with one copy of the group's entries; the rankings
    are spelled out after that, one at a time.
    """
    spark = enriched.sparkSession
    kept = first_per_duration(enriched, group, []).select(
        group, DURATION_KEY, F.col(PARTITION).alias("_kp"), F.col(OFFSET).alias("_ko")
    )
    views = enriched.withColumn(DURATION_KEY, duration_key(F.col("view_duration")))
    marked = views.join(kept, [group, DURATION_KEY], "inner").withColumn(
        "accepted", (F.col(PARTITION) == F.col("_kp")) & (F.col(OFFSET) == F.col("_ko"))
    ).withColumn("_slice", F.floor(F.unix_seconds(RECORD_TS) / slice_seconds))
    numbered = running_count(marked, [group], "_slice", [RECORD_TS, PARTITION, OFFSET], "_no")
    item = F.struct(
        F.col(DURATION_KEY).alias("_d"),
        F.col("_no").alias("_no"),
        F.struct(*[F.col(c).alias(c) for c in entry]).alias("e"),
    )
    lists = numbered.where(F.col("accepted")).groupBy(group).agg(F.sort_array(F.collect_list(item), asc=False).alias("_sorted"))
    update = F.struct("_no", PARTITION, OFFSET, RECORD_TS, "accepted")
    slices = numbered.groupBy(group, F.floor(F.col("_no") / slice_updates).alias("_part")).agg(
        F.sort_array(F.collect_list(update)).alias("_updates")
    )
    so_far = F.filter("_sorted", lambda x: x["_no"] < (F.col("_part") + 1) * slice_updates)
    slices = slices.join(lists, group).select(group, "_part", "_updates", so_far["e"].alias("_all"), so_far["_no"].alias("_nos"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = slices.repartitionByRange(tasks, group, "_part").sortWithinPartitions(group, "_part")
    updates = ordered.select(group, "_all", "_nos", F.explode("_updates").alias("_u"))
    upto = F.filter(F.col("_all"), lambda x, i: F.col("_nos")[i] <= F.col("_u._no"))
    return updates.select(
        *[F.col(f"_u.{c}").alias(c) for c in (PARTITION, OFFSET, RECORD_TS)],
        group,
        F.col("_u.accepted").alias("accepted"),
        F.size(F.filter("_nos", lambda n: n <= F.col("_u._no"))).cast("int").alias("ranking_size"),
        upto.alias("ranking"),
    )
