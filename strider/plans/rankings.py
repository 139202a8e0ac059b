"""The activity ranking job and the queries over its result.

Raw logs in, rankings out:

1. decode the view log (copies removed) and both changelogs, each with a
   reject output;
2. enrich every view with the activity and the user current at its arrival
   (:mod:`strider.operators.enrich`);
3. keep the first view of each (activity, duration) and rank the kept views
   longest first (:mod:`strider.operators.ranking`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strider.operators import changelog, decode, enrich, ranking
from strider.schemas import OFFSET, PARTITION, RECORD_TS
from strider.session import materialize
from strider.sources.logs import distinct_records

RANKING_COLUMNS = ["activity_id", "rank", "user_id", "user_name", "activity_name", "view_duration"]
USER_RANKING_COLUMNS = ["user_id", "rank", "activity_id", "activity_name", "user_name", "view_duration"]
STORE_COLUMNS = ["activity_key", "rank", "activity_id", "user_id", "user_name", "activity_name", "view_duration"]
ENTRY_FIELDS = ["activity_id", "user_id", "activity_name", "user_name", "view_duration"]


@dataclass
class DecodedLogs:
    """Decoded inputs of the ranking job; each frame keeps its ``reason``."""

    views: DataFrame
    activities: DataFrame
    users: DataFrame

    @property
    def accepted_views(self) -> DataFrame:
        return decode.split(self.views, decode.VIEW_COLUMNS)[0]

    def rejects(self) -> DataFrame:
        """All undecodable records of the three logs, each once, labelled by log."""
        parts = []
        for name, frame in (("view_log", self.views), ("activity_log", self.activities), ("user_log", self.users)):
            parts.append(
                distinct_records(frame.where(F.col(decode.REASON).isNotNull()).select(*decode.REJECT_COLUMNS))
                .withColumn("log", F.lit(name))
            )
        return parts[0].unionByName(parts[1]).unionByName(parts[2])


def decode_logs(view_log: DataFrame, activity_log: DataFrame, user_log: DataFrame, reuse: bool = True) -> DecodedLogs:
    """Decode the three logs.  View copies are removed here because every view
    counts once; changelog copies are harmless (equal records in equal order).

    With ``reuse`` the decoded logs are checkpointed, since each is read by
    several branches of the ranking plan.
    """
    keep = materialize if reuse else (lambda df: df)
    return DecodedLogs(
        views=keep(decode.decode_views(distinct_records(view_log))),
        activities=keep(decode.decode_table_records(activity_log)),
        users=keep(decode.decode_table_records(user_log)),
    )


def enriched_as_of(logs: DecodedLogs, slice_seconds: int | None = None,
                   reuse: bool = True) -> DataFrame:
    """Views enriched as of their arrival; checkpointed (with ``reuse``)
    because rankings read them in several branches."""
    if not reuse:
        return enrich.enrich_as_of(logs.accepted_views, logs.activities, logs.users, slice_seconds)
    return materialize(
        enrich.enrich_as_of(logs.accepted_views, logs.activities, logs.users, slice_seconds, reuse=materialize)
    )


def enriched_current(logs: DecodedLogs) -> DataFrame:
    activities = changelog.current_table(logs.activities, "activity_id", "activity_name")
    users = changelog.current_table(logs.users, "user_id", "user_name")
    return enrich.enrich_current(logs.accepted_views, activities, users)


def rank_activities(enriched: DataFrame, band_seconds: float = ranking.DEFAULT_BAND_SECONDS) -> DataFrame:
    """Flat rankings per activity: one row per kept view with its rank."""
    ranked = ranking.ranking(enriched, "activity_id", ["user_id", "user_name", "activity_name", "view_duration"],
                             band_seconds)
    return ranked.select(*RANKING_COLUMNS)


def rank_users(enriched: DataFrame, band_seconds: float = ranking.DEFAULT_BAND_SECONDS) -> DataFrame:
    """Flat rankings per user (the job grouped by user instead of activity)."""
    ranked = ranking.ranking(enriched, "user_id", ["activity_id", "activity_name", "user_name", "view_duration"],
                             band_seconds)
    return ranked.select(*USER_RANKING_COLUMNS)


def activity_rankings(view_log: DataFrame, activity_log: DataFrame, user_log: DataFrame) -> DataFrame:
    """The whole ranking job over raw logs."""
    return rank_activities(enriched_as_of(decode_logs(view_log, activity_log, user_log)))


def until(log: DataFrame, cut: Column | str) -> DataFrame:
    """Records of a log that arrived at or before ``cut``."""
    return log.where(F.col(RECORD_TS) <= (cut if isinstance(cut, Column) else F.lit(cut).cast("timestamp")))


# ---------------------------------------------------------------------------
# The rankings store: flat rows keyed by the activity id as text.


def activity_key(activity_id: Column) -> Column:
    """Store key of an activity: its id in plain decimal text."""
    return activity_id.cast("string")


def store_rows(rankings: DataFrame) -> DataFrame:
    """Rankings with their store key, in the column order of the store."""
    return rankings.withColumn("activity_key", activity_key(F.col("activity_id"))).select(*STORE_COLUMNS)


def store_pages(store: DataFrame, size: int) -> DataFrame:
    """Each activity's ranking cut into pages of ``size`` entries, so that no row grows with the ranking."""
    if size < 1:
        raise ValueError("a page holds at least one entry")
    entry = F.struct("rank", "user_id", "user_name", "activity_name", "view_duration")
    page = F.ceil(F.col("rank") / size).cast("bigint").alias("page")
    pages = store.groupBy("activity_key", page).agg(F.sort_array(F.collect_list(entry)).alias("statistics"))
    lengths = store.groupBy("activity_key").agg(F.count(F.lit(1)).alias("entries"))
    return pages.join(lengths, "activity_key").select("activity_key", "page", "entries", "statistics")


def store_get(store: DataFrame, key: str) -> DataFrame:
    """One activity's ranking by exact key; a missing key gives no rows."""
    return store.where(F.col("activity_key") == F.lit(key))


def store_range(store: DataFrame, low: str, high: str) -> DataFrame:
    """Rankings whose key lies in [low, high], comparing UTF-8 bytes.

    Spark compares strings by their UTF-8 bytes, so ``'10'`` lies between
    ``'1'`` and ``'2'`` and ``low > high`` selects nothing.
    """
    return store.where((F.col("activity_key") >= F.lit(low)) & (F.col("activity_key") <= F.lit(high)))


def store_count(store: DataFrame) -> DataFrame:
    """Number of ranked activities over the whole table."""
    return store.agg(F.countDistinct("activity_key").cast("bigint").alias("activities"))


def nested(rankings: DataFrame) -> DataFrame:
    """One row per activity key with its entries ordered by rank."""
    keyed = rankings.withColumn("activity_key", activity_key(F.col("activity_id")))
    return ranking.nest(keyed, "activity_key", ENTRY_FIELDS, "statistics")


# ---------------------------------------------------------------------------
# Per-view outputs of the enrichment.


def enriched_json(enriched: DataFrame) -> DataFrame:
    """Enriched views as snake_case JSON objects; null fields are left out."""
    body = F.to_json(F.struct(*[F.col(c) for c in ENTRY_FIELDS]))
    return enriched.select(PARTITION, OFFSET, body.alias("json"))


def ranking_update_records(enriched: DataFrame) -> DataFrame:
    """After every enriched view: its activity's whole ranking at that point."""
    stream = ranking.update_stream(enriched, "activity_id", ["user_id", "user_name", "activity_name", "view_duration"])
    return stream.select(PARTITION, OFFSET, RECORD_TS, "activity_id", "accepted", "ranking_size", "ranking")


def ranking_changelog_records(rankings: DataFrame) -> DataFrame:
    """Final ranking record per activity: key text and ``{"statistics": [...]}``."""
    nest_rows = nested(rankings)
    return nest_rows.select(
        F.col("activity_key").alias("record_key"),
        F.to_json(F.struct(F.col("statistics").alias("statistics"))).alias("value"),
    )


CAMEL_ENTRY = {
    "activityId": "activity_id",
    "userId": "user_id",
    "activityName": "activity_name",
    "userName": "user_name",
    "viewDuration": "view_duration",
}


def _camel_entries(statistics: Column) -> Column:
    return F.transform(statistics, lambda e: F.struct(*[e[snake].alias(camel) for camel, snake in CAMEL_ENTRY.items()]))


def api_bodies(rankings: DataFrame) -> DataFrame:
    """Per activity key, the service response body: a JSON array, camelCase, longest first."""
    nest_rows = nested(rankings)
    return nest_rows.select("activity_key", F.to_json(_camel_entries(F.col("statistics"))).alias("body"))


def range_body(rankings: DataFrame, low: str, high: str) -> DataFrame:
    """A key-range response body: one JSON object mapping each key to its ranking.

    Each member (``"key": [...]``) is rendered by the task that holds its
    activity; only the finished member texts are joined into the one body
    the service returns.  An empty range gives ``{}``.
    """
    keyed = rankings.withColumn("activity_key", activity_key(F.col("activity_id")))
    in_range = store_range(keyed, low, high)
    nest_rows = ranking.nest(in_range, "activity_key", ENTRY_FIELDS, "statistics")
    member_json = F.to_json(F.map_from_arrays(F.array("activity_key"), F.array(_camel_entries(F.col("statistics")))))
    members = nest_rows.select(member_json.alias("m")).select(
        F.expr("substring(m, 2, length(m) - 2)").alias("member")
    )
    body = members.agg(F.concat(F.lit("{"), F.concat_ws(",", F.collect_list("member")), F.lit("}")).alias("body"))
    return body


def enriched_trace(enriched: DataFrame, label: str = "with-users") -> DataFrame:
    """The labelled text line printed for each enriched view (user id not shown)."""
    from strider.functions.timefmt import double_text

    def shown(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("null"))

    line = F.concat(
        F.lit(f"[{label}]: "),
        F.col("activity_id").cast("string"),
        F.lit(", { activityId='"),
        shown(F.col("activity_id")),
        F.lit("', activityName='"),
        shown(F.col("activity_name")),
        F.lit("', userName='"),
        shown(F.col("user_name")),
        F.lit("', viewDuration='"),
        shown(double_text(F.col("view_duration"))),
        F.lit("'}"),
    )
    return enriched.select(PARTITION, OFFSET, line.alias("line"))
