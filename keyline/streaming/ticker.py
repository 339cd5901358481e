"""Trades with the ticker price current when each one arrived, from two streams.

A trade waits until every source partition of the ticker topic has passed the
trade's log time. Prices are kept from the time that all trade partitions have
passed: older ones can no longer be asked for, but for each symbol's last.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators import joins
from keyline.sources.topics import ARRIVAL
from keyline.streaming.held import HeldJob, Moment, run_held_job, source_partitions, versions_from
from keyline.streaming.runner import new_paths

TRADE = ["topic_partition", "log_offset", "log_time", "symbol", "shares", "share_price"]
PRICE = ["symbol", "price", *ARRIVAL]


def price_trades(moment: Moment, held: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Attach prices to the trades whose price is known by now; trades without a live price end here."""
    known = moment.passed["ticker_prices"]
    trades = held["priced_trades"].select(TRADE).unionByName(moment.of("trades").where("symbol is not null").select(TRADE))
    prices = held["prices"].unionByName(moment.of("ticker_prices").where("symbol is not null").select(PRICE))
    ready = F.unix_micros("log_time") < known
    priced = joins.asof_join(trades.where(ready), prices, ["symbol"], "log_time", "log_time", ARRIVAL, ["price"], F.col("price").isNull(), out="_tick")
    priced = priced.where(F.col("_tick").isNotNull() & ~F.col("_tick.deleted")).select(*TRADE, F.col("_tick.price").alias("ticker_price"))
    waiting = trades.where(~ready).withColumn("ticker_price", F.lit(None).cast("double"))
    return {"priced_trades": priced.withColumn("done", F.lit(True)).unionByName(waiting.withColumn("done", F.lit(False))),
            "prices": versions_from(prices, ["symbol"], ARRIVAL, min(known, moment.passed["trades"]))}


JOB = HeldJob(["trades", "ticker_prices"], {
    "priced_trades": "topic_partition int, log_offset bigint, log_time timestamp, symbol string, shares int, share_price double, "
                     "ticker_price double, done boolean",
    "prices": "symbol string, price double, log_time timestamp, topic_partition int, log_offset bigint"}, price_trades)


def trades_with_ticker_price_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades with their ticker price, emitted by the streaming job over both topics."""
    globs = {t: f"{t}.parquet" for t in JOB.topics}
    out = run_held_job(spark, JOB, tables_dir, new_paths(spark, "trades_with_ticker_price_stream"),
                       source_partitions(spark, tables_dir, JOB.topics), globs)
    return out.drop("log_time")
