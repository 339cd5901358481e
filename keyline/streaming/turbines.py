"""Turbine twins as a streaming job, with a sweep of stale twins on the wall clock.

Every input emits its turbine's latest desired and reported state. An input waits
until all source partitions have passed its arrival; then the batch job's segmented
scan applies it. The job carries each turbine's twin. Every 5 minutes of wall-clock
time it deletes twins whose last report is 7 or more days old.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions import columns as C
from keyline.plans import turbines
from keyline.sources.topics import SCHEMAS
from keyline.streaming.held import SOURCE, HeldJob, Moment, advance, run_held_job, source_partitions, topic_streams, with_clock
from keyline.streaming.runner import StreamPaths, new_paths

SWEEP_SECONDS = 5 * 60
TWIN = "turbine_id bigint, desired struct<{0}>, reported struct<{0}>".format("state_time:string,wind_speed_mph:double,power:string,state_type:string")
STATE = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["turbine_states"])


def twin_job(now: Callable[[], float] | None = None, sweep_seconds: float = SWEEP_SECONDS) -> HeldJob:
    """Twins for each input; ``now`` is the wall clock in seconds since 1970, and without one nothing is swept."""

    def step(moment: Moment, held: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        states = held["waiting"].unionByName(moment.of("turbine_states").drop(SOURCE).select([f.name for f in SCHEMAS["turbine_states"]]))
        ready, twins = F.unix_micros("log_time") < moment.passed["turbine_states"], held["twin_states"]
        pairs = turbines.digital_twins_from(states.where(ready)).join(
            twins.select("turbine_id", F.col("desired").alias("_d"), F.col("reported").alias("_r")), "turbine_id", "left")
        pairs = pairs.select("topic_partition", "log_offset", "pos", "turbine_id", F.coalesce("desired", "_d").alias("desired"),
                             F.coalesce("reported", "_r").alias("reported"), F.lit(True).alias("done"))
        final = turbines.final_twins_from(states.where(ready)).withColumn("_new", F.lit(1)).unionByName(twins.withColumn("_new", F.lit(0)))
        latest = final.groupBy("turbine_id").agg(*[
            F.max_by(side, F.when(F.col(side).isNotNull(), F.col("_new"))).alias(side) for side in ("desired", "reported")])
        swept = held["sweeps"]
        if now is not None:
            last, clock = swept.agg(F.max("swept_at")).first()[0], now()
            if last is None or clock - last >= sweep_seconds:
                latest = turbines.fresh_twins(latest, F.timestamp_seconds(F.lit(clock)))
                swept = swept.sparkSession.createDataFrame([(clock,)], "swept_at double")
        return {"digital_twins": pairs, "waiting": states.where(~ready), "twin_states": latest, "sweeps": swept}

    return HeldJob(["turbine_states"], {
        "digital_twins": f"topic_partition int, log_offset bigint, pos int, {TWIN}, done boolean", "waiting": STATE, "twin_states": TWIN,
        "sweeps": "swept_at double"}, step, ["twin_states"])


def run_digital_twins_stream(spark: SparkSession, source_dir: str, paths: StreamPaths, partitions: Mapping[str, Sequence[int]],
                             file_globs: Mapping[str, str] | None = None, ended: bool = True, now: Callable[[], float] | None = None) -> DataFrame:
    """Apply all available turbine files to the twins; returns the pairs emitted so far."""
    return run_held_job(spark, twin_job(now), source_dir, paths, partitions, file_globs, ended=ended)


def start_digital_twins_service(spark: SparkSession, source_dir: str, paths: StreamPaths, partitions: Mapping[str, Sequence[int]],
                                every: str = "10 seconds", sweep_seconds: float = SWEEP_SECONDS):
    """Run the twin job continuously with its sweep, which comes without new input too.

    Returns the running query; the caller stops it.
    """
    stream = with_clock(topic_streams(spark, ["turbine_states"], source_dir))
    return (stream.writeStream.foreachBatch(advance(twin_job(time.time, sweep_seconds), paths, partitions))
            .option("checkpointLocation", paths.checkpoint("held")).trigger(processingTime=every).start())


def digital_twins_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twin pairs emitted by the streaming job over the turbine topic."""
    return run_digital_twins_stream(spark, tables_dir, new_paths(spark, "digital_twins_stream"), source_partitions(spark, tables_dir, ["turbine_states"]),
                                    {"turbine_states": "turbine_states.parquet"})
