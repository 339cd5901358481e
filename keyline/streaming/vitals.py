"""High-pulse minutes as a streaming job that emits each closed window once.

Each micro-batch (``foreachBatch``) takes the records that no earlier one held and

1. flags late pulses: per source partition, in offset order, a pulse is late when
   an earlier one already reached its window's end plus the grace period. Each
   partition's greatest pulse time is carry-in for the next micro-batch. Flagged
   pulses are appended to a stored stream, records with unparsable times to
   quarantine;
2. stores the counts of its on-time pulses per patient and minute;
3. emits the windows that every source partition has passed, each once. No pulse
   can count there any more, however far one partition lags behind.

Every stored piece is written under the batch id, so a re-executed micro-batch
writes the same rows. When the input has ended, the windows that have closed by the
greatest pulse time but not by every source partition's are emitted too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions import columns as C
from keyline.plans import vitals
from keyline.sources import sinks
from keyline.streaming.runner import StreamPaths, new_paths, new_records, run_to_end, topic_stream

FLAGGED_SCHEMA = ("topic_partition int, log_offset bigint, patient_id bigint, event_time timestamp, "
                  "window_start timestamp, window_end timestamp, is_late boolean, batch_id bigint")
WINDOW_SCHEMA = "patient_id bigint, window_start timestamp, window_end timestamp, bpm bigint, latest_pulse timestamp"
COUNT_SCHEMA = f"{WINDOW_SCHEMA}, batch_id bigint"
REACHED_SCHEMA = "topic_partition int, max_us bigint, batch_id bigint"
EMITTED_SCHEMA = "upto_us bigint, batch_id bigint"
MICROS = 1_000_000


def _partition_times(spark: SparkSession, paths: StreamPaths, batches: int) -> DataFrame:
    """The greatest pulse time of each source partition in the first ``batches`` micro-batches."""
    stored = spark.read.schema(REACHED_SCHEMA).parquet(paths.output("reached"))
    return (stored.where(F.col("batch_id") < batches).groupBy("topic_partition")
            .agg(F.max("max_us").alias("reached_us")))


def _summed_windows(spark: SparkSession, paths: StreamPaths, limit: int, grace_seconds: int,
                    upto_us: int, after_us: int | None = None) -> DataFrame:
    """High-pulse windows whose end plus grace is at most ``upto_us`` and past ``after_us``."""
    closes = F.unix_micros("window_end") + grace_seconds * MICROS
    counts = spark.read.schema(COUNT_SCHEMA).parquet(paths.output("counts")).where(closes <= upto_us)
    if after_us is not None:
        counts = counts.where(closes > after_us)
    return (counts.groupBy("patient_id", "window_start", "window_end")
            .agg(F.sum("bpm").alias("bpm"), F.max("latest_pulse").alias("latest_pulse"))
            .where(F.col("bpm") > limit))


def update_counts(paths: StreamPaths, limit: int = vitals.HIGH_BPM,
                  size_seconds: int = vitals.WINDOW_SECONDS,
                  grace_seconds: int = vitals.GRACE_SECONDS):
    """The ``foreachBatch`` body that flags, counts and emits."""
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = new_records(batch, paths, batch_id).withColumn("event_time", C.parse_iso_utc("time_stamp"))
        sinks.append_batch(vitals.unparsable(parsed), paths.output("quarantine"), batch_id)
        flagged = vitals.flagged_pulses_from(parsed, size_seconds, grace_seconds)
        if batch_id > 0:
            passed = F.col("reached_us") >= F.unix_micros("window_end") + grace_seconds * MICROS
            flagged = flagged.join(_partition_times(spark, paths, batch_id), "topic_partition", "left").withColumn(
                "is_late", F.col("is_late") | F.coalesce(passed, F.lit(False)))
        sinks.append_batch(flagged.select("topic_partition", "log_offset", "patient_id", "event_time",
                                          "window_start", "window_end", "is_late"),
                           paths.output("flagged"), batch_id)
        pulses = spark.read.schema(FLAGGED_SCHEMA).parquet(paths.output("flagged")).where(
            F.col("batch_id") == batch_id)
        counts = (pulses.where(~F.col("is_late")).groupBy("patient_id", "window_start", "window_end")
                  .agg(F.count(F.lit(1)).alias("bpm"), F.max("event_time").alias("latest_pulse")))
        sinks.append_batch(counts, paths.output("counts"), batch_id)
        reached = pulses.groupBy("topic_partition").agg(F.max(F.unix_micros("event_time")).alias("max_us"))
        sinks.append_batch(reached, paths.output("reached"), batch_id)

        upto = _partition_times(spark, paths, batch_id + 1).agg(F.min("reached_us")).first()[0]
        after = None
        if batch_id > 0:
            emitted = spark.read.schema(EMITTED_SCHEMA).parquet(paths.output("emitted_upto"))
            after = emitted.where(F.col("batch_id") < batch_id).agg(F.max("upto_us")).first()[0]
        if upto is not None:
            sinks.append_batch(_summed_windows(spark, paths, limit, grace_seconds, upto, after),
                               paths.output("high_pulse"), batch_id)
        sinks.append_batch(spark.createDataFrame([(upto,)], "upto_us bigint"), paths.output("emitted_upto"), batch_id)
    return step


def emit_rest(spark: SparkSession, paths: StreamPaths, limit: int = vitals.HIGH_BPM, grace_seconds: int = vitals.GRACE_SECONDS) -> None:
    """Emit the windows held back for lagging source partitions, none of which sends any more."""
    last = sinks.read_batches(spark, paths.output("emitted_upto"), "upto_us bigint").agg(F.max("batch_id"), F.max("upto_us")).first()
    newest = sinks.read_batches(spark, paths.output("reached"), "topic_partition int, max_us bigint").agg(F.max("max_us")).first()[0]
    if newest is not None:
        sinks.write_batch(_summed_windows(spark, paths, limit, grace_seconds, newest, last[1]), paths.output("high_pulse_rest"), last[0])


def emitted_windows(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Every window emitted so far; those of the input's end count only while it is the end."""
    last = sinks.read_batches(spark, paths.output("emitted_upto"), "upto_us bigint").agg(F.max("batch_id")).first()[0]
    rest = sinks.read_batches(spark, paths.output("high_pulse_rest"), WINDOW_SCHEMA).where(F.col("batch_id") == F.lit(last))
    return sinks.read_batches(spark, paths.output("high_pulse"), WINDOW_SCHEMA).unionByName(rest).drop("batch_id")


def run_high_pulse_stream(spark: SparkSession, source_dir: str, paths: StreamPaths,
                          file_glob: str | None = None, max_files_per_trigger: int | None = None, ended: bool = True) -> DataFrame:
    """Process all available pulse files; returns the windows emitted so far.

    ``ended`` says that no more files will come, so windows held back for lagging
    partitions are emitted as well.
    """
    src = topic_stream(spark, source_dir, "vital_signs", file_glob, max_files_per_trigger)
    q = (src.writeStream.foreachBatch(update_counts(paths))
         .option("checkpointLocation", paths.checkpoint("high_pulse"))
         .trigger(availableNow=True).start())
    run_to_end(q)
    if ended:
        emit_rest(spark, paths)
    return emitted_windows(spark, paths)


def high_pulse_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-pulse minutes emitted by the streaming job over the vital topic."""
    return run_high_pulse_stream(spark, tables_dir, new_paths(spark, "high_pulse_stream"),
                                 file_glob="vital_signs.parquet")
