"""The industry leaderboard, kept up to date while trades stream in.

The job keeps each symbol's shares and first record. A symbol belongs to the
industry of its first record, so when a lagging partition delivers an earlier one,
the symbol moves with all its shares. A micro-batch writes the lines of the
industries that its symbols are in or have left; a reader takes each industry's
latest line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.plans import trading
from keyline.sources.sinks import read_batch, read_batches, write_batch
from keyline.sources.topics import ARRIVAL, arrival_struct
from keyline.streaming.runner import StreamPaths, new_paths, new_records, run_to_end, topic_stream

VOLUMES = "symbol string, total_shares bigint, industry string, log_time timestamp, topic_partition int, log_offset bigint"
LINES = "industry string, leaderboard string"


def volumes_from(rows: DataFrame, shares: str) -> DataFrame:
    """Each symbol's shares, and the industry and place of its first record."""
    first = F.min_by(F.struct("industry", *ARRIVAL), arrival_struct()).alias("first")
    return rows.groupBy("symbol").agg(F.sum(shares).cast("bigint").alias("total_shares"), first).select("symbol", "total_shares", "first.*")


def update_leaderboard(paths: StreamPaths):
    """The ``foreachBatch`` body that adds new trades to the volumes and writes the lines that they touch."""

    def step(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, paths.output("volumes")
        new = volumes_from(new_records(batch, paths, batch_id).where("symbol is not null"), "shares").persist()
        try:
            before = read_batch(spark, folder, batch_id - 1, VOLUMES)
            write_batch(volumes_from(before.unionByName(new), "total_shares"), folder, batch_id)
            now = read_batch(spark, folder, batch_id, VOLUMES)
            changed = before.unionByName(now).join(new.select("symbol"), "symbol", "left_semi").select("industry").distinct()
            lines = trading.leaderboard_from(now.join(changed, now.industry.eqNullSafe(changed.industry), "left_semi"))
            # An industry that lost its last symbol has no line.
            write_batch(changed.alias("c").join(lines.alias("l"), F.col("c.industry").eqNullSafe(F.col("l.industry")), "left")
                        .select("c.industry", "l.leaderboard"), paths.output("leaderboard"), batch_id)
        finally:
            new.unpersist()

    return step


def stored_leaderboard(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The current line of every industry that has one."""
    lines = read_batches(spark, paths.output("leaderboard"), LINES).groupBy("industry").agg(F.max_by(F.struct("leaderboard"), "batch_id").alias("l"))
    return lines.select("industry", "l.leaderboard").where("leaderboard is not null")


def run_leaderboard_stream(spark: SparkSession, source_dir: str, paths: StreamPaths, file_glob: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    src = topic_stream(spark, source_dir, "trades", file_glob, max_files_per_trigger)
    run_to_end(src.writeStream.foreachBatch(update_leaderboard(paths)).option("checkpointLocation", paths.checkpoint("leaderboard"))
               .trigger(availableNow=True).start())
    return stored_leaderboard(spark, paths)


def industry_leaderboard_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leaderboard kept by the streaming job after all trades."""
    return run_leaderboard_stream(spark, tables_dir, new_paths(spark, "industry_leaderboard_stream"), "trades.parquet")
