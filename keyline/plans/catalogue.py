"""Video catalogue, user profiles, country table, posts and watch sessions.

All inputs come from the undecoded message dump (``raw_messages``): a message
is one (topic, topic_partition, log_offset) and copies count once. Values are
decoded with declared schemas; undecodable messages are quarantined.

Joins against the title table are as-of joins on the title id: a change sees
the title version that was current at its creation time, never a later one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyline.functions import columns as C
from keyline.operators import joins, scans, tables, windows
from keyline.sources import decode, sinks, topics

PROFILE_TOPIC = "user-profiles"
COUNTRY_TOPIC = "country-csv"
POST_TOPIC = "crypto-tweets"
TITLE_TOPIC = "titles"
CHANGE_TOPIC = "production-changes"
WATCH_START_TOPIC = "watch-starts"
WATCH_END_TOPIC = "watch-ends"

SEASON_LENGTH = "season_length"
# Hourly change counts with a 10-minute grace; stored windows are kept 2 days.
CHANGE_WINDOW_SECONDS = 3600
CHANGE_GRACE_SECONDS = 600
CHANGE_RETENTION_SECONDS = 2 * 24 * 3600
# Watch start and end events of one session match within 2 minutes.
WATCH_WITHIN_SECONDS = 120

PROFILE_SCHEMA = T.StructType([
    T.StructField("userId", T.StringType()), T.StructField("firstName", T.StringType()),
    T.StructField("lastName", T.StringType()), T.StructField("countryCode", T.StringType()),
    T.StructField("rating", T.StringType()), T.StructField("ts", T.LongType())])
POST_SCHEMA = T.StructType([
    T.StructField("CreatedAt", T.LongType()), T.StructField("Id", T.LongType()),
    T.StructField("Lang", T.StringType()), T.StructField("Retweet", T.BooleanType()),
    T.StructField("Text", T.StringType())])
TITLE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("title", T.StringType()),
    T.StructField("onSchedule", T.BooleanType())])
SEASON = T.StructType([T.StructField("seasonId", T.IntegerType()),
                       T.StructField("episodeCount", T.IntegerType())])
CHANGE_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()), T.StructField("titleId", T.LongType()),
    T.StructField("changeType", T.StringType()), T.StructField("before", SEASON),
    T.StructField("after", SEASON), T.StructField("createdAt", T.StringType())])
WATCH_SCHEMA = T.StructType([
    T.StructField("sessionId", T.IntegerType()), T.StructField("titleId", T.StringType()),
    T.StructField("createdAt", T.StringType())])


def raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.read_table(spark, tables_dir, "raw_messages")


def _decoded(spark: SparkSession, tables_dir: str, topic, schema) -> DataFrame:
    return decode.decode_json(decode.messages(raw(spark, tables_dir), topic), schema)


# ---------------------------------------------------------------- profiles

# A JSON number, bare or quoted; casts alone would also take texts such as "4.2d" or "NaN".
NUMBER_TEXT = r"^-?\d+(\.\d+)?([eE][+-]?\d+)?\z"


def profiles_from(msgs: DataFrame) -> DataFrame:
    v = F.col("value")
    return msgs.select(
        "topic_partition", "log_offset",
        v.userId.alias("user_id"), v.firstName.alias("first_name"),
        v.lastName.alias("last_name"), v.countryCode.alias("country_code"),
        F.when(v.rating.rlike(NUMBER_TEXT), v.rating.try_cast("double")).alias("rating"), v.ts.alias("ts"),
        F.timestamp_millis(v.ts).alias("event_time"))


def ingest_profiles_json(spark: SparkSession, tables_dir: str,
                         on_error: str = "quarantine") -> DataFrame:
    """Typed user profiles; quoted ratings are accepted, non-objects quarantined."""
    good, _ = decode.split_decoded(_decoded(spark, tables_dir, PROFILE_TOPIC, PROFILE_SCHEMA),
                                   on_error)
    return profiles_from(good)


def describe(profiles: DataFrame) -> DataFrame:
    sentence = F.concat(F.col("first_name"), F.lit(" "), F.upper("last_name"), F.lit(" from "),
                        F.col("country_code"), F.lit(" has a rating of "),
                        F.col("rating").cast("string"), F.lit(" stars. "),
                        C.rating_band("rating"))
    return profiles.select("topic_partition", "log_offset", "user_id",
                           sentence.alias("description"))


def describe_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sentence per profile: name, upper-cased surname, country, rating and its band."""
    return describe(ingest_profiles_json(spark, tables_dir))


def run_profile_descriptions(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    msgs = _decoded(spark, tables_dir, PROFILE_TOPIC, PROFILE_SCHEMA)
    good, bad = decode.split_decoded(msgs)
    return {"descriptions": sinks.write_table(describe(profiles_from(good)),
                                              f"{out_dir}/descriptions"),
            "quarantine": sinks.write_table(bad.drop("value"), f"{out_dir}/quarantine")}


# ---------------------------------------------------------------- countries

def countries_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = decode.messages(raw(spark, tables_dir), COUNTRY_TOPIC)
    parts = decode.split_delimited("msg_value")
    return (msgs.withColumn("_parts", parts)
            .withColumn("decodable", F.col("msg_value").isNull() | (F.size("_parts") == 2)))


def ingest_countries_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country messages as key, code and name; malformed lines are quarantined."""
    msgs = countries_decoded(spark, tables_dir)
    return msgs.where(F.col("decodable") & F.col("msg_value").isNotNull()).select(
        "topic_partition", "log_offset", F.col("msg_key").alias("country_key"),
        F.col("_parts")[0].alias("country_code"), F.col("_parts")[1].alias("country_name"))


def country_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live country table: latest decoded value per key; a null value deletes it."""
    msgs = countries_decoded(spark, tables_dir).where("decodable")
    shaped = msgs.select(F.col("msg_key").alias("country_key"),
                         F.col("_parts")[0].alias("country_code"),
                         F.col("_parts")[1].alias("country_name"),
                         F.col("msg_value").isNull().alias("_deleted"), *topics.ARRIVAL)
    return tables.latest_by_key(shaped, ["country_key"], topics.arrival_struct(),
                                ["country_code", "country_name"], deleted=F.col("_deleted"))


def run_country_table(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write the country table; a rerun replaces it rather than adding rows."""
    return sinks.write_table(country_table(spark, tables_dir), out_dir)


# ---------------------------------------------------------------- posts

def posts_from(msgs: DataFrame) -> DataFrame:
    v = F.col("value")
    return msgs.select("topic_partition", "log_offset", v.CreatedAt.alias("created_at"),
                       v.Id.alias("id"), v.Lang.alias("lang"), v.Retweet.alias("retweet"),
                       v.Text.alias("text"))


def ingest_posts_upper_camel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed posts from JSON with UpperCamelCase field names."""
    good, _ = decode.split_decoded(_decoded(spark, tables_dir, POST_TOPIC, POST_SCHEMA))
    return posts_from(good)


def encode_posts_upper_camel(posts: DataFrame) -> DataFrame:
    """The reverse: typed posts back to JSON with UpperCamelCase names."""
    return posts.select("topic_partition", "log_offset", decode.encode_json({
        "CreatedAt": F.col("created_at"), "Id": F.col("id"), "Lang": F.col("lang"),
        "Retweet": F.col("retweet"), "Text": F.col("text")}).alias("msg_value"))


# Prefix that marks a non-English post for translation.
TRANSLATE_PREFIX = "translate"


def normalize_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts without reposts; non-English text is marked for translation."""
    posts = ingest_posts_upper_camel(spark, tables_dir)
    kept = posts.where(~F.coalesce(F.col("retweet"), F.lit(False)))
    english = F.coalesce(F.col("lang") == "en", F.lit(False))
    text = F.when(english, F.col("text")).otherwise(F.concat(F.lit(TRANSLATE_PREFIX), "text"))
    return kept.select("topic_partition", "log_offset", "id", "created_at", "lang",
                       text.alias("text"))


# ---------------------------------------------------------------- topics

DEFAULT_MERGED_TOPICS = [WATCH_START_TOPIC, WATCH_END_TOPIC, TITLE_TOPIC]


def merge_topic_reads(spark: SparkSession, tables_dir: str,
                      topic_names: list[str] | None = None) -> DataFrame:
    """Several topics read as one stream of raw records, with the topic as a column."""
    msgs = decode.messages(raw(spark, tables_dir), topic_names or DEFAULT_MERGED_TOPICS)
    return msgs.select("topic", "topic_partition", "log_offset", "log_time", "msg_key",
                       "msg_value")


def parse_catalogue_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creation-time text of changes and watch events parsed, with a validity flag."""
    msgs = decode.messages(raw(spark, tables_dir),
                           [CHANGE_TOPIC, WATCH_START_TOPIC, WATCH_END_TOPIC])
    text = F.when(decode.is_json_object("msg_value"),
                  F.get_json_object("msg_value", "$.createdAt"))
    parsed = msgs.withColumn("created_text", text).withColumn(
        "created_at", C.parse_catalogue_time("created_text"))
    return parsed.select("topic", "topic_partition", "log_offset", "created_text", "created_at",
                         F.col("created_at").isNotNull().alias("valid"))


# ---------------------------------------------------------------- titles

def title_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title messages re-keyed by the id inside their value (null values ignored)."""
    msgs = _decoded(spark, tables_dir, TITLE_TOPIC, TITLE_SCHEMA).where("decodable")
    return msgs.select(F.col("value.id").alias("title_id"), F.col("value.title").alias("title"),
                       F.col("value.onSchedule").alias("on_schedule"), *topics.ARRIVAL)


def latest_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current catalogue entry per title id."""
    versions = title_versions(spark, tables_dir).where(F.col("title_id").isNotNull())
    return tables.latest_by_key(versions, ["title_id"], topics.arrival_struct(),
                                ["title", "on_schedule"])


def season_changes_from(msgs: DataFrame) -> DataFrame:
    v = F.col("value")
    shaped = msgs.withColumn("created_at", C.parse_catalogue_time(v.createdAt))
    kept = shaped.where(F.col("created_at").isNotNull() & (v.changeType == SEASON_LENGTH))
    return kept.select(
        "topic_partition", "log_offset", "log_time", v.uuid.alias("uuid"),
        v.titleId.alias("title_id"),
        F.coalesce(v.after.seasonId, v.before.seasonId).alias("season_id"),
        v.before.episodeCount.alias("old_episode_count"),
        v.after.episodeCount.alias("new_episode_count"), "created_at")


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    good, _ = decode.split_decoded(_decoded(spark, tables_dir, CHANGE_TOPIC, CHANGE_SCHEMA))
    return season_changes_from(good)


def season_length_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season-length changes with the season id and old and new episode counts."""
    return _changes(spark, tables_dir).drop("log_time")


def season_changes_with_titles_from(changes: DataFrame, versions: DataFrame) -> DataFrame:
    joined = joins.asof_join(
        changes, versions.where(F.col("title_id").isNotNull()), ["title_id"], "created_at",
        "log_time", topics.ARRIVAL, ["title"], F.lit(False), bucket_seconds=86400.0,
        out="_title")
    kept = joined.where(F.col("_title").isNotNull())
    return kept.select(F.col("topic_partition").alias("change_partition"),
                       F.col("log_offset").alias("change_offset"), "title_id",
                       F.col("_title.title").alias("title"), "season_id", "old_episode_count",
                       "new_episode_count", "created_at", "log_time")


def season_changes_with_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season-length changes with the title name current at each change's time."""
    return season_changes_with_titles_from(
        _changes(spark, tables_dir), title_versions(spark, tables_dir)).drop("log_time")


def season_counts_from(enriched: DataFrame, size_seconds: float = CHANGE_WINDOW_SECONDS,
                       grace_seconds: float = CHANGE_GRACE_SECONDS) -> DataFrame:
    flagged = windows.late_flags(enriched, "change_partition", "change_offset", "created_at",
                                 size_seconds, grace_seconds)
    counted = flagged.where(~F.col("is_late"))
    position = F.struct("log_time", "change_partition", "change_offset")
    return counted.groupBy("title_id", "season_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("change_count"),
        F.max_by("new_episode_count", F.when(F.col("new_episode_count").isNotNull(), position))
        .alias("episode_count"))


def season_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly season-length change counts per title and season, with the latest episode count."""
    enriched = season_changes_with_titles_from(_changes(spark, tables_dir),
                                               title_versions(spark, tables_dir))
    return season_counts_from(enriched)


def encode_season_count_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hourly count's composite key (title, season) as a JSON message key."""
    counts = season_change_counts(spark, tables_dir)
    key = F.to_json(F.struct(F.col("title_id").alias("titleId"),
                             F.col("season_id").alias("seasonId")),
                    {"ignoreNullFields": "false"})
    return counts.select("title_id", "season_id", "window_start", key.alias("msg_key"))


# ---------------------------------------------------------------- watch sessions

def watch_events(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    good, _ = decode.split_decoded(_decoded(spark, tables_dir, topic, WATCH_SCHEMA))
    return good.select("topic_partition", "log_offset",
                       F.col("value.sessionId").alias("session_id"),
                       F.col("value.titleId").alias("title_id"),
                       C.parse_catalogue_time(F.col("value.createdAt")).alias("created_at")
                       ).where(F.col("created_at").isNotNull())


def short_watch_sessions(spark: SparkSession, tables_dir: str,
                         within_seconds: float = WATCH_WITHIN_SECONDS) -> DataFrame:
    """Start and end events of one session at most 2 minutes apart."""
    starts = watch_events(spark, tables_dir, WATCH_START_TOPIC).select(
        "session_id", F.col("topic_partition").alias("start_partition"),
        F.col("log_offset").alias("start_offset"), "title_id",
        F.col("created_at").alias("s_time"))
    ends = watch_events(spark, tables_dir, WATCH_END_TOPIC).select(
        "session_id", F.col("topic_partition").alias("end_partition"),
        F.col("log_offset").alias("end_offset"), F.col("created_at").alias("e_time"))
    pairs = joins.band_join(starts, ends, ["session_id"], "s_time", "e_time", within_seconds,
                            within_seconds)
    return pairs.select("start_partition", "start_offset", "end_partition", "end_offset",
                        "title_id", "session_id")


# Ids as text, so that quoted and unquoted numbers read alike.
WATCH_REPORT_SCHEMA = T.StructType([
    T.StructField("sessionId", T.StringType()), T.StructField("titleId", T.StringType()),
    T.StructField("createdAt", T.StringType())])


def _watch_moments(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """Watch events with whole-number ids (anything else is null) and a readable time."""
    def whole(name):
        return F.when(F.col(name).rlike(r"^-?[0-9]+\z"), F.col(name).try_cast("bigint"))

    good, _ = decode.split_decoded(_decoded(spark, tables_dir, topic, WATCH_REPORT_SCHEMA))
    return good.select(whole("value.sessionId").alias("session_id"), whole("value.titleId").alias("title_id"),
                       C.parse_catalogue_time(F.col("value.createdAt")).alias("created_at")).where("created_at is not null")


def finished_at(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """(session_id, created_at, end_at) for each distinct start: the first end before the session's next start.

    Over a session's distinct moments that is the one right behind the start, if it
    is an end. Looking ahead is a segmented scan in reverse, so a session id that many
    events share spreads over many tasks.
    """
    moments = starts.select("session_id", "created_at", F.lit(0).alias("is_end")).unionByName(
        ends.select("session_id", "created_at", F.lit(1).alias("is_end"))).where("session_id is not null").distinct()
    moments = moments.withColumn("_back", -F.unix_micros("created_at"))
    seg = scans.segmented(moments, ["session_id"], F.floor(F.col("_back") / (3600 * 1_000_000)))
    position = F.struct("_back", -F.col("is_end"))
    seg = scans.carry_last(seg, ["session_id"], [F.col("_back"), -F.col("is_end")], F.struct("created_at", "is_end"), position, "next", inclusive=False)
    return seg.where((F.col("is_end") == 0) & (F.col("next.is_end") == 1)).select("session_id", "created_at", F.col("next.created_at").alias("end_at"))


def title_watch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title and UTC day: sessions started and finished, and the seconds watched."""
    starts = _watch_moments(spark, tables_dir, WATCH_START_TOPIC)
    ends = finished_at(starts, _watch_moments(spark, tables_dir, WATCH_END_TOPIC))
    # Starts of one title, session and moment finish alike: they are counted before the join.
    counted = starts.groupBy("title_id", "session_id", "created_at").agg(F.count(F.lit(1)).alias("n")).join(ends, ["session_id", "created_at"], "left")
    seconds = F.unix_timestamp("end_at") - F.unix_timestamp("created_at")
    report = counted.groupBy("title_id", F.to_date("created_at").alias("day")).agg(
        F.sum("n").alias("started"), F.coalesce(F.sum(F.when(F.col("end_at").isNotNull(), F.col("n"))), F.lit(0)).alias("finished"),
        F.coalesce(F.sum(seconds * F.col("n")), F.lit(0)).alias("watch_seconds"))
    titles = latest_titles(spark, tables_dir).select("title_id", "title")
    return report.join(titles, "title_id", "left").select("title_id", "day", "title", "started", "finished", "watch_seconds")


# ---------------------------------------------------------------- writers

def _write_pair(good: DataFrame, bad: DataFrame, out_dir: str, name: str) -> dict[str, str]:
    return {name: sinks.write_table(good, f"{out_dir}/{name}"),
            "quarantine": sinks.write_table(bad, f"{out_dir}/quarantine")}


def run_ingest_profiles(spark: SparkSession, tables_dir: str, out_dir: str,
                        on_error: str = "quarantine") -> dict[str, str]:
    """Write typed profiles and the quarantined (non-object) messages."""
    good, bad = decode.split_decoded(
        _decoded(spark, tables_dir, PROFILE_TOPIC, PROFILE_SCHEMA), on_error)
    return _write_pair(profiles_from(good), bad.drop("value"), out_dir, "profiles")


def run_ingest_countries(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write decoded countries and the malformed lines."""
    msgs = countries_decoded(spark, tables_dir)
    bad = msgs.where(~F.col("decodable")).drop("_parts").withColumn(
        "reason", F.lit("not_two_fields"))
    return _write_pair(ingest_countries_delimited(spark, tables_dir), bad, out_dir, "countries")


def run_ingest_posts(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write typed posts, their normalized form and the undecodable messages."""
    good, bad = decode.split_decoded(_decoded(spark, tables_dir, POST_TOPIC, POST_SCHEMA))
    paths = _write_pair(posts_from(good), bad.drop("value"), out_dir, "posts")
    paths["normalized"] = sinks.write_table(normalize_posts(spark, tables_dir),
                                            f"{out_dir}/normalized")
    return paths


def run_catalogue_times(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write parsed creation times; messages whose time cannot be read go to quarantine."""
    parsed = parse_catalogue_times(spark, tables_dir)
    return _write_pair(parsed.where("valid"), parsed.where(~F.col("valid")), out_dir, "times")


def run_season_length_changes(spark: SparkSession, tables_dir: str,
                              out_dir: str) -> dict[str, str]:
    """Store the season-length changes; undecodable messages and bad times go to quarantine."""
    msgs = _decoded(spark, tables_dir, CHANGE_TOPIC, CHANGE_SCHEMA)
    good, bad = decode.split_decoded(msgs)
    unreadable = good.where(C.parse_catalogue_time(F.col("value.createdAt")).isNull()) \
        .withColumn("reason", F.lit("bad_created_at"))
    return _write_pair(season_changes_from(good).drop("log_time"),
                       bad.drop("value").unionByName(unreadable.drop("value")),
                       out_dir, "season_changes")


def run_title_watch_report(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the viewing report and the watch messages that cannot be decoded."""
    _, bad = decode.split_decoded(_decoded(spark, tables_dir, [WATCH_START_TOPIC, WATCH_END_TOPIC], WATCH_REPORT_SCHEMA))
    return _write_pair(title_watch_report(spark, tables_dir), bad.drop("value"), out_dir, "watch_report")


def run_short_watch_sessions(spark: SparkSession, tables_dir: str,
                             out_dir: str) -> dict[str, str]:
    """Store the matched watch sessions."""
    return {"sessions": sinks.write_table(short_watch_sessions(spark, tables_dir),
                                          f"{out_dir}/sessions")}
