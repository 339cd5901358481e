"""Hourly season-change counts maintained from the message stream.

One streaming query over the message dump; each micro-batch (``foreachBatch``):

1. decodes the title versions and season-length changes that no earlier one held
   and appends them to stored logs;
2. counts the stored changes of the titles that it touches, with the title current at
   each change. A title or a source partition may lag by any time and still decide
   which changes count, so the counts never depend on where micro-batches are cut;
3. upserts the windows whose row differs from the stored one into the window
   table, by (title, season, window).

Every stored piece is written under the batch id, so a re-executed micro-batch
rewrites the same rows instead of adding them. Retention never decides whether a
change counts: rows carry a flag that tells whether their window is still kept.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.plans import catalogue as cat
from keyline.sources import decode, sinks, topics
from keyline.streaming.runner import StreamPaths, new_paths, new_records, run_to_end, topic_stream

WINDOW_KEY = ["title_id", "season_id", "window_start"]
COUNTS = ["window_end", "change_count", "episode_count"]
WINDOW_SCHEMA = ("title_id bigint, season_id int, window_start timestamp, window_end timestamp, "
                 "change_count bigint, episode_count int")


def _log(new: DataFrame, paths: StreamPaths, name: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Append the batch's rows to a stored log; returns the log up to this batch, and the batch's part."""
    sinks.append_batch(new, paths.output(name), batch_id)
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in new.schema)
    stored = new.sparkSession.read.schema(f"{kinds}, batch_id bigint").parquet(paths.output(name))
    return tuple(stored.where(part).drop("batch_id") for part in (F.col("batch_id") <= batch_id, F.col("batch_id") == batch_id))


def _latest_rows(spark: SparkSession, paths: StreamPaths, batches: int | None = None) -> DataFrame:
    """For each window, the row of the latest micro-batch that updated it."""
    rows = sinks.read_batches(spark, paths.output("windows"), WINDOW_SCHEMA)
    if batches is not None:
        rows = rows.where(F.col("batch_id") < batches)
    newest = Window.partitionBy(*WINDOW_KEY).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(newest)).where("_r = 1").drop("_r", "batch_id")


def update_windows(paths: StreamPaths, size_seconds: int = cat.CHANGE_WINDOW_SECONDS,
                   grace_seconds: int = cat.CHANGE_GRACE_SECONDS):
    """The ``foreachBatch`` body that keeps the stored window table current."""
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sinks.append_batch(batch.agg(F.max("log_time").alias("log_time")), paths.output("newest"), batch_id)
        wanted = batch.where(F.col("topic").isin(cat.TITLE_TOPIC, cat.CHANGE_TOPIC))
        msgs = new_records(wanted, paths, batch_id, ["topic", *topics.RECORD_ID])
        titles = decode.decode_json(msgs.where(F.col("topic") == cat.TITLE_TOPIC), cat.TITLE_SCHEMA)
        versions, new_titles = _log(titles.where("decodable").select(
            F.col("value.id").alias("title_id"), F.col("value.title").alias("title"), *topics.ARRIVAL
        ).where(F.col("title_id").isNotNull()), paths, "titles", batch_id)
        decoded = decode.decode_json(msgs.where(F.col("topic") == cat.CHANGE_TOPIC), cat.CHANGE_SCHEMA)
        changes, new_changes = _log(cat.season_changes_from(decoded.where("decodable")), paths, "changes", batch_id)
        # One row for each title of this micro-batch.
        touched = new_titles.select("title_id").union(new_changes.select("title_id")).distinct()
        changes, versions = (log.join(touched, "title_id", "left_semi") for log in (changes, versions))
        counts = cat.season_counts_from(cat.season_changes_with_titles_from(changes, versions),
                                        size_seconds, grace_seconds)
        if batch_id > 0:
            # A window whose changes all turned out late stays as a row that counts none.
            old = _latest_rows(spark, paths, batch_id).join(touched, "title_id", "left_semi").alias("old")
            new = counts.alias("new")
            same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in WINDOW_KEY]
            differs = ~(F.col("new.change_count").eqNullSafe(F.coalesce("old.change_count", F.lit(0)))
                        & F.col("new.episode_count").eqNullSafe(F.col("old.episode_count")))
            gone = F.col("new.change_count").isNull()
            counts = new.join(old, same, "full").where(differs).select(
                *[F.when(gone, F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")).alias(c)
                  for c in [*WINDOW_KEY, "window_end"]],
                F.coalesce("new.change_count", F.lit(0)).alias("change_count"), "new.episode_count")
        sinks.append_batch(counts.select(*WINDOW_KEY, *COUNTS), paths.output("windows"), batch_id)
    return step


def stored_windows(spark: SparkSession, paths: StreamPaths, as_of: datetime | None = None,
                   retention_seconds: int = cat.CHANGE_RETENTION_SECONDS) -> DataFrame:
    """The last row of every window, and whether the window is still kept at ``as_of``.

    ``as_of`` is by default the greatest log time read so far.
    """
    newest = sinks.read_batches(spark, paths.output("newest"), "log_time timestamp")
    moment: Column = F.lit(as_of).cast("timestamp") if as_of else F.max("log_time")
    windows = _latest_rows(spark, paths).where("change_count > 0")
    kept = F.unix_micros("window_start") > F.col("_as_of") - retention_seconds * 1_000_000
    return windows.crossJoin(F.broadcast(newest.agg(F.unix_micros(moment).alias("_as_of")))).select(
        *WINDOW_KEY, *COUNTS, kept.alias("retained"))


def run_season_change_counts_stream(spark: SparkSession, source_dir: str, paths: StreamPaths,
                                    file_glob: str | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    src = topic_stream(spark, source_dir, "raw_messages", file_glob, max_files_per_trigger)
    q = (src.writeStream.foreachBatch(update_windows(paths))
         .option("checkpointLocation", paths.checkpoint("season_counts"))
         .trigger(availableNow=True).start())
    run_to_end(q)
    return stored_windows(spark, paths)


def season_change_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly season-change counts kept by the streaming job over the message dump."""
    return run_season_change_counts_stream(spark, tables_dir,
                                           new_paths(spark, "season_change_counts_stream"),
                                           file_glob="raw_messages.parquet")
