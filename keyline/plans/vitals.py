"""Patient vitals: pulse counts per minute, lateness, alerts and time repair.

Input is the vital topic keyed by patient, mixing pulse and body-temperature
records. Event time is the record's ISO-8601 text; records whose text does not
parse are quarantined. Copies of one record count once.

Lateness follows the stream processor's rule per source partition: a pulse is
late when an earlier pulse of its partition already reached its window's end
plus the grace period. That running maximum is a segmented scan over offset
ranges (:func:`keyline.operators.windows.late_flags`), so one big partition is
not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.functions import columns as C
from keyline.operators import joins, scans, windows
from keyline.sources import sinks, topics

PULSE_TOPIC = "pulse-events"
TEMP_TOPIC = "body-temp-events"
# One-minute windows, a 5-second grace, more than 100 beats is high, and a
# temperature above 37.5 within 60 seconds of the minute's latest pulse alerts.
WINDOW_SECONDS = 60
GRACE_SECONDS = 5
HIGH_BPM = 100
FEVER = 37.5
VITAL_JOIN_SECONDS = 60


def vitals(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    """Distinct vital records (of one topic, if given) with their parsed event time.

    The topic filter runs before de-duplication (copies are identical rows), so
    it is pushed into the Parquet scan.
    """
    df = topics.read_table(spark, tables_dir, "vital_signs")
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return topics.distinct_records(df).withColumn("event_time", C.parse_iso_utc("time_stamp"))


def unparsable(df: DataFrame) -> DataFrame:
    """Quarantine: records whose time text does not parse."""
    return df.where(F.col("event_time").isNull()).withColumn("reason", F.lit("bad_time"))


def pulses_from(df: DataFrame) -> DataFrame:
    return df.where((F.col("topic") == PULSE_TOPIC) & F.col("event_time").isNotNull())


def flagged_pulses_from(df: DataFrame, size_seconds: float = WINDOW_SECONDS,
                        grace_seconds: float = GRACE_SECONDS) -> DataFrame:
    return windows.late_flags(pulses_from(df), "topic_partition", "log_offset", "event_time",
                              size_seconds, grace_seconds)


def late_pulse_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pulse with its one-minute window and whether it came too late to count."""
    flagged = flagged_pulses_from(vitals(spark, tables_dir, PULSE_TOPIC))
    return flagged.select("topic_partition", "log_offset", "patient_id", "window_start", "is_late")


def high_pulse_from(df: DataFrame, limit: int = HIGH_BPM,
                    size_seconds: float = WINDOW_SECONDS,
                    grace_seconds: float = GRACE_SECONDS) -> DataFrame:
    pulses = pulses_from(df)
    max_time = pulses.agg(F.max("event_time")).first()[0]
    flagged = flagged_pulses_from(df, size_seconds, grace_seconds)
    counts = (flagged.where(~F.col("is_late"))
              .groupBy("patient_id", "window_start", "window_end")
              .agg(F.count(F.lit(1)).alias("bpm"), F.max("event_time").alias("latest_pulse")))
    if max_time is None:
        return counts.limit(0)
    closed = windows.final_windows(counts, F.lit(max_time).cast("timestamp"), grace_seconds)
    return closed.where(F.col("bpm") > limit).select(
        "patient_id", "window_start", "window_end", "bpm", "latest_pulse")


def high_pulse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final pulse count per patient per closed minute, kept above 100."""
    return high_pulse_from(vitals(spark, tables_dir, PULSE_TOPIC))


def fevers_from(df: DataFrame, fever: float = FEVER) -> DataFrame:
    return df.where((F.col("topic") == TEMP_TOPIC) & F.col("event_time").isNotNull() &
                    (F.col("temperature") > fever))


def vital_alerts(spark: SparkSession, tables_dir: str,
                 within_seconds: float = VITAL_JOIN_SECONDS) -> DataFrame:
    """High-pulse minutes joined with fevers measured within 60 s of the minute's last pulse."""
    high = high_pulse_from(vitals(spark, tables_dir, PULSE_TOPIC)).select(
        "patient_id", "window_start", "bpm", "latest_pulse")
    temps = fevers_from(vitals(spark, tables_dir, TEMP_TOPIC)).select(
        "patient_id", F.col("topic_partition").alias("temp_partition"),
        F.col("log_offset").alias("temp_offset"), F.col("event_time").alias("temp_time"),
        F.struct("time_stamp", "temperature", "unit").alias("body_temp"))
    pairs = joins.band_join(high, temps, ["patient_id"], "latest_pulse", "temp_time",
                            within_seconds, within_seconds)
    return pairs.select("patient_id", "window_start", "bpm", "temp_partition", "temp_offset",
                        "body_temp")


def vital_pair_counts(spark: SparkSession, tables_dir: str,
                      within_seconds: float = VITAL_JOIN_SECONDS,
                      size_seconds: float = WINDOW_SECONDS) -> DataFrame:
    """Pulse-temperature pairs within 60 s, counted per patient per minute of the later time.

    No pair is built. At each of a patient's moments, a pulse pairs with the
    temperatures at it or in the span before it, a temperature with the pulses
    before it. Moments are summed per hour, next to the last span of the hour before.
    """
    readings = vitals(spark, tables_dir).where(F.col("event_time").isNotNull() & F.col("topic").isin(PULSE_TOPIC, TEMP_TOPIC))
    moments = readings.groupBy("patient_id", F.unix_micros("event_time").alias("_us")).agg(
        F.count_if(F.col("topic") == PULSE_TOPIC).alias("pulses"), F.count_if(F.col("topic") == TEMP_TOPIC).alias("temps"))
    span, hour = int(within_seconds * 1_000_000), max(3600, int(within_seconds) + 1) * 1_000_000
    own = moments.withColumn("_hour", F.floor(F.col("_us") / hour)).withColumn("_own", F.lit(True))
    lead_in = own.where(F.pmod("_us", F.lit(hour)) >= hour - span).withColumn("_hour", F.col("_hour") + 1).withColumn("_own", F.lit(False))
    before = Window.partitionBy("patient_id", "_hour").orderBy("_us").rangeBetween(-span, -1)

    def earlier(name):
        return F.coalesce(F.sum(name).over(before), F.lit(0))

    pairs = own.unionByName(lead_in).withColumn(
        "_pairs", F.col("pulses") * (F.col("temps") + earlier("temps")) + F.col("temps") * earlier("pulses")).where("_own and _pairs > 0")
    minute = F.window(F.timestamp_micros("_us"), f"{int(size_seconds)} seconds")
    return pairs.groupBy("patient_id", minute.alias("w")).agg(F.sum("_pairs").alias("pair_count")).select(
        "patient_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "pair_count")


def repair_vital_times(spark: SparkSession, tables_dir: str,
                       offsets_per_segment: int = 100_000) -> DataFrame:
    """Every vital record with an event time; bad times borrow the partition's latest so far."""
    df = topics.distinct_records(topics.read_table(spark, tables_dir, "vital_signs"))
    parsed = C.parse_iso_utc("time_stamp")
    valid_time = F.when(parsed >= F.lit("1970-01-01 00:00:00").cast("timestamp"), parsed)
    d = df.withColumn("_valid", valid_time)
    seg = scans.segmented(d, ["topic_partition"], F.floor(F.col("log_offset") / offsets_per_segment))
    scanned = scans.running_max(seg, ["topic_partition"], [F.col("log_offset")], F.col("_valid"),
                                "_borrow", inclusive=False)
    out = scanned.select(
        "topic_partition", "log_offset", "patient_id",
        F.coalesce("_valid", "_borrow").alias("event_time"),
        F.col("_valid").isNull().alias("repaired"))
    return out.where(F.col("event_time").isNotNull())


def run_high_pulse(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the final high-pulse minutes, the late pulses and the unparsable records."""
    v = vitals(spark, tables_dir)
    flagged = flagged_pulses_from(vitals(spark, tables_dir, PULSE_TOPIC))
    return {
        "high_pulse": sinks.write_table(high_pulse_from(vitals(spark, tables_dir, PULSE_TOPIC)),
                                        f"{out_dir}/high_pulse"),
        "late": sinks.write_table(flagged.where("is_late"), f"{out_dir}/late"),
        "quarantine": sinks.write_table(unparsable(v), f"{out_dir}/quarantine"),
    }


def run_repair_vital_times(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write repaired vital times; records with no earlier valid time go to quarantine."""
    repaired = repair_vital_times(spark, tables_dir)
    df = topics.distinct_records(topics.read_table(spark, tables_dir, "vital_signs"))
    orphans = df.join(repaired.select(*topics.RECORD_ID), topics.RECORD_ID, "left_anti")
    return {"vitals": sinks.write_table(repaired, f"{out_dir}/vitals"),
            "quarantine": sinks.write_table(orphans.withColumn("reason", F.lit("no_time")),
                                            f"{out_dir}/quarantine")}
