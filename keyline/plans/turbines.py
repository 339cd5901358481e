"""Wind turbines: shutdown signals, digital twins, twin expiry and report age.

Reported states pass through; a report of wind above 65 mph with power ON is
followed by a generated desired state that turns the turbine OFF. Twins keep,
per turbine, the latest desired and latest reported state; both are "last
non-null value so far" scans, segmented by arrival hour so one busy turbine is
spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions import columns as C
from keyline.operators import scans
from keyline.sources import topics

REPORTED_TOPIC = "reported-state-events"
DESIRED_TOPIC = "desired-state-events"
# Wind speed (mph) above which a running turbine is told to switch off.
SHUTDOWN_WIND_MPH = 65.0
# Twins whose latest report is this old are swept away.
TWIN_TTL_SECONDS = 7 * 24 * 3600
SEGMENT_SECONDS = 3600.0

STATE_FIELDS = ["state_time", "wind_speed_mph", "power", "state_type"]


def turbine_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.distinct_records(topics.read_table(spark, tables_dir, "turbine_states"))


def shutdown_signals_from(df: DataFrame, limit: float = SHUTDOWN_WIND_MPH) -> DataFrame:
    reported = df.where(F.col("topic") == REPORTED_TOPIC)
    copy = F.struct(F.lit(1).alias("pos"), F.col("state_time"), F.col("wind_speed_mph"),
                    F.lit("OFF").alias("power"), F.lit("DESIRED").alias("state_type"))
    same = F.struct(F.lit(0).alias("pos"), *[F.col(c) for c in STATE_FIELDS])
    trigger = (F.col("wind_speed_mph") > limit) & (F.col("power") == "ON")
    rows = F.array_compact(F.array(same, F.when(F.coalesce(trigger, F.lit(False)), copy)))
    out = reported.select("topic_partition", "log_offset", "log_time", "turbine_id",
                          F.explode(rows).alias("_s"))
    return out.select("topic_partition", "log_offset", "log_time", F.col("_s.pos").alias("pos"),
                      "turbine_id", *[F.col("_s")[c].alias(c) for c in STATE_FIELDS])


def shutdown_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reported state, each followed by an OFF desired state when wind exceeds 65 mph."""
    return shutdown_signals_from(turbine_states(spark, tables_dir)).drop("log_time")


def shutdown_episodes_from(df: DataFrame, limit: float = SHUTDOWN_WIND_MPH) -> DataFrame:
    """Episodes of high wind, from a turbine's first shutdown order until it reports OFF.

    What a report does depends only on the order or OFF report before it: an order
    behind an OFF (or behind nothing) begins an episode, an OFF behind an order ends
    one. Both lookbacks are segmented scans, so a busy turbine's reports spread over
    many tasks.
    """
    power = F.coalesce("power", F.lit(""))
    ordered = F.coalesce(F.col("wind_speed_mph") > limit, F.lit(False)) & (power == "ON")
    told = df.where((F.col("topic") == REPORTED_TOPIC) & F.col("turbine_id").isNotNull() & (ordered | (power == "OFF"))).select(
        "turbine_id", *topics.ARRIVAL, "wind_speed_mph", ordered.alias("ordered"))
    bucket, order = C.bucket_of("log_time", SEGMENT_SECONDS), topics.arrival_order()
    told = scans.carry_last(scans.segmented(told, ["turbine_id"], bucket), ["turbine_id"], order, F.col("ordered"), topics.arrival_struct(), "open", inclusive=False)
    is_open = F.coalesce("open", F.lit(False))
    told = told.where(F.col("ordered") | is_open).withColumn("begins", F.when(F.col("ordered") & ~is_open, topics.arrival_struct()))
    told = scans.carry_last(told, ["turbine_id"], order, F.col("begins"), topics.arrival_struct(), "start")
    return told.groupBy("turbine_id", "start").agg(
        F.min(F.when(~F.col("ordered"), F.col("log_time"))).alias("stopped_at"), F.count_if("ordered").alias("order_count"),
        F.max(F.when(F.col("ordered"), F.col("wind_speed_mph"))).alias("peak_wind")).select(
        F.col("start.topic_partition").alias("start_partition"), F.col("start.log_offset").alias("start_offset"), "turbine_id",
        F.col("start.log_time").alias("started_at"), "stopped_at", "order_count", "peak_wind")


def shutdown_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every high-wind episode with its orders, its peak wind and when the turbine reported OFF."""
    return shutdown_episodes_from(turbine_states(spark, tables_dir))


def twin_inputs_from(df: DataFrame) -> DataFrame:
    desired = df.where(F.col("topic") == DESIRED_TOPIC).select(
        "topic_partition", "log_offset", "log_time", F.lit(0).alias("pos"), "turbine_id",
        *STATE_FIELDS)
    return shutdown_signals_from(df).unionByName(desired)


def _state() -> Column:
    return F.struct(*[F.col(c) for c in STATE_FIELDS])


def digital_twins_from(df: DataFrame) -> DataFrame:
    inputs = twin_inputs_from(df)
    is_desired = F.col("state_type") == "DESIRED"
    order = [*topics.arrival_order(), F.col("pos")]
    position = F.struct(*topics.arrival_order(), F.col("pos"))
    seg = scans.segmented(inputs, ["turbine_id"], C.bucket_of("log_time", SEGMENT_SECONDS))
    seg = scans.carry_last_many(seg, ["turbine_id"], order, {
        "desired": F.when(is_desired, _state()),
        "reported": F.when(~F.coalesce(is_desired, F.lit(False)), _state())}, position)
    return seg.select("topic_partition", "log_offset", "pos", "turbine_id", "log_time",
                      "desired", "reported")


def digital_twins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After every input (including generated shutdowns), the turbine's desired and reported state."""
    return digital_twins_from(turbine_states(spark, tables_dir)).drop("log_time")


def final_twins_from(df: DataFrame) -> DataFrame:
    """The twin table after all input: latest desired and latest reported per turbine."""
    inputs = twin_inputs_from(df)
    is_desired = F.coalesce(F.col("state_type") == "DESIRED", F.lit(False))
    position = F.struct(*topics.arrival_order(), F.col("pos"))
    return inputs.groupBy("turbine_id").agg(
        F.max_by(F.when(is_desired, _state()), F.when(is_desired, position)).alias("desired"),
        F.max_by(F.when(~is_desired, _state()), F.when(~is_desired, position)).alias("reported"))


def _as_of(df: DataFrame, as_of: dt.datetime | None):
    if as_of is None:
        as_of = df.agg(F.max("log_time")).first()[0]
    return F.lit(as_of).cast("timestamp")


def twin_expiry(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None,
                ttl_seconds: int = TWIN_TTL_SECONDS) -> DataFrame:
    """The twins left after deleting those whose latest report is 7 or more days old."""
    df = turbine_states(spark, tables_dir)
    now = _as_of(df, as_of)
    return fresh_twins(final_twins_from(df), now, ttl_seconds).select("turbine_id", "desired", "reported")


def fresh_twins(twins: DataFrame, now: Column, ttl_seconds: int = TWIN_TTL_SECONDS) -> DataFrame:
    """Twins whose last report is younger than ``ttl_seconds``, or that never reported a readable time."""
    reported_at = C.parse_iso_utc(F.col("reported.state_time"))
    stale = (F.unix_micros(now) - F.unix_micros(reported_at)) >= ttl_seconds * 1_000_000
    return twins.where(~F.coalesce(stale, F.lit(False)))


def twin_report_age(spark: SparkSession, tables_dir: str,
                    as_of: dt.datetime | None = None) -> DataFrame:
    """Whole days since each turbine's latest reported state."""
    df = turbine_states(spark, tables_dir)
    now = _as_of(df, as_of)
    twins = final_twins_from(df).withColumn("reported_time",
                                            C.parse_iso_utc(F.col("reported.state_time")))
    return twins.where(F.col("reported_time").isNotNull()).select(
        "turbine_id", "reported_time", C.whole_days_between("reported_time", now).alias("age_days"))

