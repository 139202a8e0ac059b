"""Who views which activity: daily figures, and activities that share their audience.

Both start from enriched views.  No activity's views or users are ever gathered
in one place: medians come from running counts over distinct durations, and
shared users are found by joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strider.operators.ranking import duration_key
from strider.operators.scan import SLICE_ROWS, row_slices, running_sum
from strider.schemas import RECORD_TS
from strider.session import materialize

SHARE_USERS = 50_000  # users of an audience that are compared at a time


def daily_stats(enriched: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Views, distinct viewers, and total, median and longest duration of each activity and UTC day.

    The median is exact: the distinct durations of a group are counted and put
    in order, and the one or two at the middle are read off the running count.
    """
    group = ["activity_id", "day"]
    day = F.date_from_unix_date(F.floor(F.unix_seconds(RECORD_TS) / 86400).cast("int"))
    views = enriched.select("activity_id", day.alias("day"), "user_id", duration_key(F.col("view_duration")).alias("duration"))
    totals = views.groupBy(*group).agg(
        F.count(F.lit(1)).alias("views"),
        F.sum("duration").alias("total_duration"),
        F.max("duration").alias("longest_duration"),
    )
    viewers = views.groupBy(*group, "user_id").agg(F.lit(1)).groupBy(*group).agg(F.count(F.lit(1)).alias("viewers"))

    counts = views.groupBy(*group, "duration").agg(F.count(F.lit(1)).alias("n"))
    # Durations spread over many orders of magnitude, so the slices are even on a logarithmic scale.
    scale = F.signum("duration") * F.log1p(F.abs("duration"))
    sliced = row_slices(counts, group, F.floor(scale * 1e9), "_slice", slice_rows)
    upto = running_sum(sliced, group, "_slice", ["duration"], "n", "upto").join(totals.select(*group, "views"), group)
    middle = [(F.col("upto") >= at) & (F.col("upto") - F.col("n") < at) for at in (F.floor((F.col("views") + 1) / 2), F.floor(F.col("views") / 2) + 1)]
    medians = upto.groupBy(*group).agg(((F.max(F.when(middle[0], F.col("duration"))) + F.max(F.when(middle[1], F.col("duration")))) / 2).alias("median_duration"))
    return totals.join(viewers, group).join(medians, group).select(
        *group, "views", "viewers", "total_duration", "median_duration", "longest_duration")


def overlaps(enriched: DataFrame, least: float = 0.1) -> DataFrame:
    """Pairs of activities whose audiences are alike: shared users divided by the users of either, at least ``least``.

    Two audiences can only be that alike if neither is much larger than the
    other, and if they share a user whom few enough activities come after in a
    common order.  Users are ordered by how many activities they view, in
    powers of two, rarest first.  So a busy user brings two activities together
    only where this user could decide the matter.  The pairs left are counted
    exactly, user by user, in shares of bounded size.
    """
    if not 0 < least <= 1:
        raise ValueError("the least similarity lies above 0 and is at most 1")
    exact = 1 - 1e-9  # allows for rounding in the filters, which may let too much through
    members = materialize(enriched.select("activity_id", "user_id").distinct())
    sizes = members.groupBy("activity_id").agg(F.count(F.lit(1)).alias("size"))
    tiers = members.groupBy("user_id").agg(F.floor(F.log2(F.count(F.lit(1)))).alias("tier"))
    ranked = members.join(tiers, "user_id")
    from_top = Window.partitionBy("activity_id").orderBy(F.desc("tier"))  # one row per power of two
    left = ranked.groupBy("activity_id", "tier").agg(F.count(F.lit(1)).alias("n"))
    left = left.select("activity_id", "tier", F.sum("n").over(from_top).alias("left")).join(sizes, "activity_id")
    # ``left``: how many users this one and all after it are, at most.
    keys = ranked.join(left, ["activity_id", "tier"]).where(F.col("left") >= F.col("size") * least * exact)
    a, b = (keys.select("user_id", *(F.col(c).alias(f"{c}_{x}") for c in ("activity_id", "size", "left"))) for x in "ab")
    needed = (F.col("size_a") + F.col("size_b")) * (least / (1 + least) * exact)
    larger = (F.col("size_a") > F.col("size_b")) | ((F.col("size_a") == F.col("size_b")) & (F.col("activity_id_a") < F.col("activity_id_b")))
    met = a.join(b, "user_id").where(
        larger & (F.col("size_b") >= F.col("size_a") * least * exact) & (F.least("left_a", "left_b") >= needed)
    ).select("activity_id_a", "activity_id_b", "size_a", "size_b").distinct()

    shares = F.ceil(F.lit(sizes.agg(F.max("size")).first()[0] or 1) / SHARE_USERS)
    lists = members.groupBy("activity_id", F.pmod(F.xxhash64("user_id"), shares).alias("share")).agg(F.collect_list("user_id").alias("users"))
    # Each pair carries the users of its smaller audience to those of the larger one.
    small = met.join(lists.select(F.col("activity_id").alias("activity_id_b"), "share", F.col("users").alias("few")), "activity_id_b")
    both = small.join(lists.withColumnRenamed("activity_id", "activity_id_a"), ["activity_id_a", "share"])
    counted = both.groupBy("activity_id_a", "activity_id_b", "size_a", "size_b").agg(
        F.sum(F.size(F.array_intersect("few", "users"))).cast("bigint").alias("shared_users"))
    similarity = F.col("shared_users") / (F.col("size_a") + F.col("size_b") - F.col("shared_users"))
    first = F.col("activity_id_a") < F.col("activity_id_b")
    return counted.withColumn("similarity", similarity).where(F.col("similarity") >= least).select(
        F.least("activity_id_a", "activity_id_b").alias("activity_a"),
        F.greatest("activity_id_a", "activity_id_b").alias("activity_b"),
        "shared_users",
        F.when(first, F.col("size_a")).otherwise(F.col("size_b")).alias("users_a"),
        F.when(first, F.col("size_b")).otherwise(F.col("size_a")).alias("users_b"),
        "similarity",
    )
