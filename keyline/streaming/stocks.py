"""Stock performance as a stream, and alerts on ticks of the wall clock.

Performance rows compare a trade with the 20 before it in arrival order. A trade
waits until every source partition has passed its arrival, so that order is known;
the job keeps the last 20 trades of each symbol for the trades to come.

Alerts don't wait. A clock makes a micro-batch on every tick, with new trades or
without. Each symbol's last 21 trades are kept in arrival order, whatever order they
came in, and the latest of them is compared with the others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions import columns as C
from keyline.operators import ranking, scans
from keyline.plans import trading
from keyline.sources.sinks import read_batch, read_batches, write_batch
from keyline.sources.topics import ARRIVAL, RECORD_ID, arrival_struct
from keyline.streaming.held import SOURCE, HeldJob, Moment, read_state, run_held_job, source_partitions, topic_streams, with_clock
from keyline.streaming.runner import StreamPaths, new_paths, new_records

N = trading.LOOKBACK
TRADE = "symbol string, topic_partition int, log_offset bigint, log_time timestamp, share_price double, shares int"
FIELDS = [c.split()[0] for c in TRADE.split(", ")]
STATS = ["price_differential", "share_differential", "current_average_price", "current_average_volume"]
ALERTS = ("tick timestamp, symbol string, current_price double, current_share_volume int, price_differential double, share_differential double, "
          "current_average_price double, current_average_volume double")


def priced(trades: DataFrame) -> DataFrame:
    return trades.where("symbol is not null and share_price is not null").select(FIELDS)


def last_trades(trades: DataFrame, n: int) -> DataFrame:
    """Each symbol's last ``n`` trades in arrival order."""
    return ranking.top_k(trades, ["symbol"], [F.col(c).desc() for c in ARRIVAL], n).select(FIELDS)


def _performance(trades: DataFrame) -> DataFrame:
    return trading.performance_from(scans.segmented(trades, ["symbol"], C.bucket_of("log_time", trading.SEGMENT_SECONDS)))


def track_performance(moment: Moment, held: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The statistics of all trades whose predecessors are known by now."""
    trades, before = held["performance"].select(FIELDS).unionByName(priced(moment.of("trades"))), held["last_trades"]
    ready = F.unix_micros("log_time") < moment.passed["trades"]
    known = trades.where(ready).withColumn("done", F.lit(True)).unionByName(before.withColumn("done", F.lit(False)))
    waiting = trades.where(~ready).select(*FIELDS, *[F.lit(None).cast("double").alias(c) for c in STATS], F.lit(False).alias("done"))
    return {"performance": _performance(known).where("done").select(*FIELDS, *STATS, "done").unionByName(waiting),
            "last_trades": last_trades(known, N)}


PERFORMANCE = HeldJob(["trades"], {
    "performance": f"{TRADE}, {', '.join(f'{c} double' for c in STATS)}, done boolean", "last_trades": TRADE}, track_performance, ["last_trades"])


def run_performance_stream(spark: SparkSession, source_dir: str, paths: StreamPaths, partitions: Mapping[str, Sequence[int]],
                           file_globs: Mapping[str, str] | None = None, ended: bool = True) -> DataFrame:
    """Apply all available trade files; returns the performance row of every trade so far."""
    return run_held_job(spark, PERFORMANCE, source_dir, paths, partitions, file_globs, ended=ended)


def read_performance_state(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Each symbol's last 20 prices and share counts, oldest first, and the position of the last trade."""
    trades = read_state(spark, PERFORMANCE, paths, "last_trades").groupBy("symbol").agg(
        F.array_sort(F.collect_list(F.struct(*ARRIVAL, "share_price", F.col("shares").cast("double").alias("shares")))).alias("t"))
    last = F.element_at("t", -1)
    return trades.select("symbol", F.col("t.share_price").alias("prices"), F.col("t.shares").alias("volumes"), F.unix_micros(last["log_time"]).alias("last_us"),
                         last["topic_partition"].alias("last_partition"), last["log_offset"].alias("last_offset"))


def tick_alerts(paths: StreamPaths, threshold: float = trading.ALERT_THRESHOLD):
    """The ``foreachBatch`` body of the alert job: one micro-batch is one tick."""
    def step(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, paths.output("last_trades")
        new = new_records(batch.where("log_offset is not null"), paths, batch_id, [SOURCE, *RECORD_ID])
        write_batch(last_trades(read_batch(spark, folder, batch_id - 1, TRADE).unionByName(priced(new)), N + 1), folder, batch_id)
        row = F.struct(F.col("share_price").alias("current_price"), F.col("shares").alias("current_share_volume"), *STATS)
        latest = _performance(read_batch(spark, folder, batch_id, TRADE)).groupBy("symbol").agg(F.max_by(row, arrival_struct()).alias("p"))
        reached = (F.col("price_differential") >= threshold) | (F.col("share_differential") >= threshold)
        write_batch(latest.select(F.current_timestamp().alias("tick"), "symbol", "p.*").where(reached), paths.output("alerts"), batch_id)

    return step


def start_wallclock_alerts(spark: SparkSession, source_dir: str, paths: StreamPaths, file_globs: Mapping[str, str] | None = None, every: str = "10 seconds"):
    """Start the alert job; returns its running query, which the caller stops."""
    stream = with_clock(topic_streams(spark, ["trades"], source_dir, file_globs))
    return (stream.writeStream.foreachBatch(tick_alerts(paths)).option("checkpointLocation", paths.checkpoint("alerts"))
            .trigger(processingTime=every).start())


def run_wallclock_alerts(spark: SparkSession, source_dir: str, paths: StreamPaths, file_globs: Mapping[str, str] | None = None,
                         every: str = "10 seconds", quiet_ticks: int = 1) -> DataFrame:
    """Run the alert job until all available trades are read and ``quiet_ticks`` ticks came without new ones."""
    query = start_wallclock_alerts(spark, source_dir, paths, file_globs, every)
    try:
        quiet, seen = 0, -1
        while quiet < quiet_ticks and query.isActive:
            query.awaitTermination(0.2)
            progress = query.lastProgress
            if progress and progress["batchId"] > seen:
                seen = progress["batchId"]
                quiet = quiet + 1 if all(s["numInputRows"] == 0 for s in progress["sources"] if "FileStream" in s["description"]) else 0
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return read_batches(spark, paths.output("alerts"), ALERTS)


def stock_alerts_wallclock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts emitted on 10-second wall-clock ticks while the trade topic streams in."""
    out = run_wallclock_alerts(spark, tables_dir, new_paths(spark, "stock_alerts_wallclock"), {"trades": "trades.parquet"})
    return out.drop("batch_id")


def stock_performance_state_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The performance job's per-symbol state after all trades, read back."""
    paths = new_paths(spark, "stock_performance_state_stream")
    run_performance_stream(spark, tables_dir, paths, source_partitions(spark, tables_dir, ["trades"]), {"trades": "trades.parquet"})
    return read_performance_state(spark, paths)
