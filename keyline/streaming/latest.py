"""Each symbol's latest trade as state: every trade forwarded at once, all symbols emitted on each tick.

A tick covers the trades before it. It is emitted once every source partition has
passed it, so a lagging partition never changes a tick that is out. Trades behind
the last tick wait in a table; the others live on as their symbol's latest.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.columns import first_tick_after
from keyline.operators import ticks
from keyline.plans import trading
from keyline.sources.topics import arrival_struct
from keyline.streaming.held import END, HeldJob, Moment, run_held_job, source_partitions
from keyline.streaming.runner import new_paths

TRADE = "topic_partition int, log_offset bigint, log_time timestamp, symbol string, shares int, share_price double, transaction_timestamp timestamp"
FIELDS = [c.split()[0] for c in TRADE.split(", ")]
OUT = ["tick", "topic_partition", "log_offset", "out_key", "shares", "share_price", "transaction_timestamp"]


def latest_trades_job(every_seconds: int = trading.HOUR) -> HeldJob:
    """Ticks lie at whole multiples of ``every_seconds``."""
    width = every_seconds * ticks.MICROS

    def step(moment: Moment, held: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        new, latest = moment.of("trades").select(FIELDS), held["latest_trades"]
        trades = held["behind_tick"].unionByName(new)
        last, now = (passed["trades"] // width * width for passed in (moment.passed_before, moment.passed))
        if moment.passed["trades"] == END:  # the last tick is the first one behind all trades
            now = ticks.last_tick(trades, "log_time", every_seconds) or last
        forwarded = new.where("symbol is not null").select(F.lit(None).cast("timestamp").alias("tick"), *[
            F.concat(F.lit(trading.FORWARD_PREFIX), "symbol").alias(c) if c == "out_key" else c for c in OUT[1:]])
        if now <= last:
            return {"latest_and_forwarded": forwarded.withColumn("done", F.lit(True)), "latest_trades": latest, "behind_tick": trades}
        covered = F.unix_micros("log_time") < now
        ready = trades.where(covered & F.col("symbol").isNotNull()).withColumn("_first", first_tick_after("log_time", every_seconds))
        ready = ready.unionByName(latest.withColumn("_first", F.timestamp_micros(F.lit(last + width))))
        value = F.max_by(F.struct(*FIELDS), arrival_struct()).alias("t")
        on_tick = ticks.expand_ticks(ready.groupBy("symbol", "_first").agg(value), ["symbol"], "_first", now, every_seconds)
        snapshots = on_tick.select("tick", *[F.col("symbol").alias(c) if c == "out_key" else F.col(f"t.{c}") for c in OUT[1:]])
        return {"latest_and_forwarded": forwarded.unionByName(snapshots).withColumn("done", F.lit(True)),
                "latest_trades": ready.groupBy("symbol").agg(value).select("t.*"), "behind_tick": trades.where(~covered)}

    return HeldJob(["trades"], {
        "latest_and_forwarded": "tick timestamp, topic_partition int, log_offset bigint, out_key string, shares int, share_price double, "
                                "transaction_timestamp timestamp, done boolean",
        "latest_trades": TRADE, "behind_tick": TRADE}, step, ["latest_trades"])


def latest_trades_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forwarded trades and hourly snapshots, emitted by the streaming job over the trade topic."""
    return run_held_job(spark, latest_trades_job(), tables_dir, new_paths(spark, "latest_trades_stream"),
                        source_partitions(spark, tables_dir, ["trades"]), {"trades": "trades.parquet"}).select(OUT)


#: What the job has emitted after all input, over the view ``trades``.
LATEST_TRADES_SQL = """
WITH d AS (SELECT DISTINCT * FROM trades WHERE symbol IS NOT NULL),
ticks AS (SELECT unnest(generate_series(min(epoch_us(log_time)) // 3600000000 + 1, max(epoch_us(log_time)) // 3600000000 + 1)) * 3600000000 AS tick_us FROM trades),
hourly AS (SELECT *, epoch_us(log_time) // 3600000000 * 3600000000 AS hour FROM d
           QUALIFY row_number() OVER (PARTITION BY symbol, hour ORDER BY log_time DESC, topic_partition DESC, log_offset DESC) = 1),
lasting AS (SELECT *, lead(hour) OVER (PARTITION BY symbol ORDER BY hour) AS next_hour FROM hourly)
SELECT NULL::TIMESTAMP AS tick, topic_partition, log_offset, 'new-' || symbol AS out_key, shares, share_price, transaction_timestamp FROM d
UNION ALL
SELECT make_timestamp(tick_us), topic_partition, log_offset, symbol, shares, share_price, transaction_timestamp
FROM lasting JOIN ticks ON tick_us > hour AND (next_hour IS NULL OR tick_us <= next_hour)
"""
