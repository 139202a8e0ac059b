"""Event-time windows over position fixes.

Fixed windows (tumbling, hopping) are epoch-aligned ``[start, start + size)``
spans keyed by (record key, start).  A fix is late for a window, and ignored
there, when ``end + grace <= stream time`` at the fix; a window is closed
when its partition's final stream time reaches ``end + grace``.  The first
and last fix of a window are its earliest and latest non-late fixes by
offset (arrival), not by event time.

Sliding and session windows are data-aligned; see :func:`sliding_windows`
and :func:`session_ids`.  Both split each key's timeline so that a key with a
large share of all fixes is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from strider.schemas import RECORD_KEY

MINUTE_MS = 60_000
WINDOW_MS = 5 * MINUTE_MS
GRACE_MS = MINUTE_MS
BLOCK_WINDOWS = 12  # length of a block of hopping windows, in windows
# What is kept of a window's first and last fix, and the column it comes from.
POINT = {"ms": "event_ms", "lat": "latitude", "lon": "longitude"}


def assign_fixed(rows: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Add ``window_start_ms`` / ``window_end_ms`` of the tumbling window that each fix falls into."""
    start = F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(size_ms))
    return rows.withColumn("window_start_ms", start).withColumn("window_end_ms", start + F.lit(size_ms))


def with_ends(groups: GroupedData, offset: str, fields: dict[str, str], *aggs: Column, merge: bool = False) -> DataFrame:
    """Aggregate ``groups`` by ``aggs`` and add ``first`` and ``last``: the rows with the least and greatest offset.

    ``fields`` names the columns to keep of those rows.  Each is aggregated by
    itself, because Spark keeps numbers, but not structs, in a hash aggregation.
    With ``merge``, the rows already have a ``first`` and a ``last``, and the
    columns are fields of these.
    """
    ends = {"first": F.min_by, "last": F.max_by}
    column = lambda end, name: F.col(f"{end}.{name}" if merge else name)
    parts = [pick(column(end, c), column(end, offset)).alias(f"_{end}_{f}") for end, pick in ends.items() for f, c in fields.items()]
    out = groups.agg(*aggs, *parts)
    structs = {end: F.struct(*[F.col(f"_{end}_{f}").alias(f) for f in fields]) for end in ends}
    return out.withColumns(structs).drop(*[f"_{end}_{f}" for end in ends for f in fields])


def with_closed(summaries: DataFrame, finals: DataFrame, partition: str, grace_ms: int) -> DataFrame:
    """Add ``final_ms`` and ``closed``: whether the partition's stream time has passed the window's end and grace."""
    return summaries.join(F.broadcast(finals), partition, "left").withColumn(
        "closed", F.coalesce(F.col("final_ms") >= F.col("window_end_ms") + F.lit(grace_ms), F.lit(False))
    )


def window_summaries(
    rows: DataFrame,
    finals: DataFrame,
    partition: str,
    offset: str,
    grace_ms: int = GRACE_MS,
    with_history: bool = False,
) -> DataFrame:
    """Per (partition, key, window): non-late fix count, first and last fix, closed.

    ``rows`` come from :func:`assign_fixed`; ``finals`` from
    :func:`strider.operators.eventtime.final_stream_time` (one row per log
    partition, broadcast).  The aggregation is keyed by window, so even a
    very busy key is spread over its many windows, and it combines partially
    before the shuffle.
    """
    live = rows.where(F.col("window_end_ms") + F.lit(grace_ms) > F.col("stream_ms"))
    aggs = [F.count(F.lit(1)).alias("fixes")]
    if with_history:
        aggs.append(
            F.collect_list(
                F.struct(
                    F.col(offset).alias("o"),
                    F.col("event_time").alias("event_time"),
                    F.col("latitude").alias("latitude"),
                    F.col("longitude").alias("longitude"),
                )
            ).alias("_points")
        )
    groups = live.groupBy(partition, RECORD_KEY, "window_start_ms", "window_end_ms")
    grouped = with_ends(groups, offset, {"offset": offset, **POINT}, *aggs)
    out = with_closed(grouped, finals, partition, grace_ms)
    if with_history:
        out = out.withColumn(
            "history",
            F.transform(
                F.sort_array("_points"),
                lambda p: F.struct(p["event_time"].alias("event_time"), p["latitude"].alias("latitude"),
                                   p["longitude"].alias("longitude")),
            ),
        ).drop("_points")
    return out


def hopping_summaries(
    rows: DataFrame,
    finals: DataFrame,
    partition: str,
    offset: str,
    size_ms: int,
    advance_ms: int,
    grace_ms: int = GRACE_MS,
    tasks: int | None = None,
) -> DataFrame:
    """:func:`window_summaries` of windows that start every ``advance_ms`` and overlap.

    Fixes are first summed up in panes of ``advance_ms``, and only panes are
    copied to the windows that hold them.  A late fix counts in the later of
    its windows alone, so a pane has one row for each first window in which its
    fixes still count: a single row where all came in time.

    Each task gets the fixes of whole blocks of windows, so they are shuffled
    once and before they are copied to windows; a fix near the end of a block
    goes to the next one too.  ``tasks`` is the number of tasks to deal the
    blocks to.
    """
    if size_ms % advance_ms:
        raise ValueError("the windows' length must be a multiple of the time between their starts")
    pane = F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(advance_ms))
    closed_start = F.col("stream_ms") - F.lit(size_ms + grace_ms)  # windows that start here or before no longer take the fix
    first_open = closed_start - F.pmod(closed_start, F.lit(advance_ms)) + F.lit(advance_ms)
    live = rows.withColumn("_pane", pane).withColumn("_from", F.greatest(F.col("_pane") - F.lit(size_ms - advance_ms), first_open))
    live = live.where(F.col("_from") <= F.col("_pane"))
    point = {"offset": offset, **POINT}
    block_ms = BLOCK_WINDOWS * size_ms
    blocks = F.explode(F.sequence(F.floor(F.col("_from") / block_ms), F.floor(F.col("_pane") / block_ms)))
    block = [partition, RECORD_KEY, "_block"]
    dealt = live.select(partition, RECORD_KEY, *point.values(), "_pane", "_from", blocks.alias("_block"))
    dealt = dealt.repartition(*([tasks] if tasks else []), *block)
    panes = with_ends(dealt.groupBy(*block, "_pane", "_from"), offset, point, F.count(F.lit(1)).alias("fixes"))
    low = F.greatest("_from", F.col("_block") * block_ms)
    high = F.least("_pane", (F.col("_block") + 1) * block_ms - advance_ms)
    starts = F.explode(F.sequence(low, high, F.lit(advance_ms).cast("bigint")))
    held = panes.select(*block, "fixes", "first", "last", starts.alias("window_start_ms"))
    groups = held.withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms)).groupBy(
        *block, "window_start_ms", "window_end_ms"
    )
    found = with_ends(groups, "offset", {f: f for f in point}, F.sum("fixes").alias("fixes"), merge=True).drop("_block")
    return with_closed(found, finals, partition, grace_ms)


def late_rows(rows: DataFrame, grace_ms: int = GRACE_MS) -> DataFrame:
    """Fixes ignored because their window had closed at their arrival."""
    return rows.where(F.col("window_end_ms") + F.lit(grace_ms) <= F.col("stream_ms"))


# ---------------------------------------------------------------------------
# Sessions


SESSION_GAP_MS = 5_000
# Length of the time slices a key's timeline is split into.
DEFAULT_SLICE_MS = 3_600_000


def session_ids(rows: DataFrame, gap_ms: int = SESSION_GAP_MS, slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Add ``session_start_ms``: start of the session each fix belongs to.

    Sessions are maximal runs of a key's fixes, sorted by event time, whose
    consecutive times differ by at most ``gap_ms``.  The lag to the previous
    fix is taken within (key, slice); the first fix of a slice looks back to
    the last fix of the key's previous non-empty slice through a one-row-per-
    slice summary, and session starts are carried across slices the same way.
    """
    sliced = rows.withColumn("_slice", F.floor(F.col("event_ms") / F.lit(slice_ms)))
    per_slice = sliced.groupBy(RECORD_KEY, "_slice").agg(F.max("event_ms").alias("_slice_max"))
    by_slice = Window.partitionBy(RECORD_KEY).orderBy("_slice")
    prev_max = per_slice.select(RECORD_KEY, "_slice", F.lag("_slice_max").over(by_slice).alias("_prev_max"))
    within = Window.partitionBy(RECORD_KEY, "_slice").orderBy("event_ms")
    flagged = (
        sliced.join(prev_max, [RECORD_KEY, "_slice"], "left")
        .withColumn("_prev", F.coalesce(F.lag("event_ms").over(within), F.col("_prev_max")))
        .withColumn("_starts", F.col("_prev").isNull() | (F.col("event_ms") - F.col("_prev") > F.lit(gap_ms)))
        .withColumn("_start_here", F.when(F.col("_starts"), F.col("event_ms")))
    )
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = flagged.withColumn("_local_start", F.max("_start_here").over(running))
    slice_start = flagged.groupBy(RECORD_KEY, "_slice").agg(F.max("_start_here").alias("_slice_start"))
    carry_w = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    carry = slice_start.select(RECORD_KEY, "_slice", F.max("_slice_start").over(carry_w).alias("_carry_start"))
    return (
        flagged.join(carry, [RECORD_KEY, "_slice"], "left")
        .withColumn("session_start_ms", F.coalesce("_local_start", "_carry_start"))
        .drop("_slice", "_prev_max", "_prev", "_starts", "_start_here", "_local_start", "_carry_start")
    )


# ---------------------------------------------------------------------------
# Sliding windows


SLIDE_MS = 30_000


def sliding_windows(rows: DataFrame, partition: str, offset: str, diff_ms: int = SLIDE_MS) -> DataFrame:
    """Distinct sliding windows of each key with their first and last fix.

    For every fix time ``t`` there is a window ``[t - diff, t]`` and, when it
    holds a fix, a window ``[t + 1, t + diff + 1]`` (both ends inclusive);
    equal bounds are one window.

    Time is cut into blocks as long as a window, so a window is the end of one
    block and the start of the next.  Running values from either side of each
    block give both parts, which costs the same per fix however close together
    a key's fixes are.
    """
    width = diff_ms + 1
    fix = F.struct(F.col(offset).alias("offset"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))

    def mark(ms: Column, point: Column, start: Column, opens: bool) -> Column:
        return F.struct(ms.alias("ms"), point.alias("point"), start.alias("window_start_ms"), F.lit(opens).alias("opens"))

    no_fix, no_window = F.when(F.lit(False), fix), F.lit(None).cast("bigint")
    starts = [F.col("event_ms") - diff_ms, F.col("event_ms") + 1]
    marks = [mark(F.col("event_ms"), fix, no_window, False)]
    for start in starts:
        marks += [mark(start, no_fix, start, True), mark(start + diff_ms, no_fix, start, False)]
    marked = rows.select(partition, RECORD_KEY, F.inline(F.array(*marks))).withColumn("_block", F.floor(F.col("ms") / width))

    block = Window.partitionBy(partition, RECORD_KEY, "_block")
    so_far = block.orderBy("ms").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = block.orderBy(F.desc("ms")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    parts = marked.select(
        partition, RECORD_KEY, "window_start_ms",
        *[F.when(F.col("opens"), end("point").over(from_here)).otherwise(end("point").over(so_far)).alias(name)
          for name, end in (("low", F.min), ("high", F.max))],
    ).where(F.col("window_start_ms").isNotNull() & F.col("low").isNotNull())
    found = parts.select(partition, RECORD_KEY, "window_start_ms", F.inline(F.array("low", "high")))
    groups = found.groupBy(partition, RECORD_KEY, "window_start_ms", (F.col("window_start_ms") + diff_ms).alias("window_end_ms"))
    return with_ends(groups, "offset", {"offset": "offset", "lat": "lat", "lon": "lon"})
