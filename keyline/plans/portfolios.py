"""What customers hold and earn: stock positions, gains per sale, and trading around the news.

Trades are the distinct records of the trade topic. Work on one customer's or
one industry's rows in order is split by time or by share count (see
:mod:`keyline.operators.scans`), so a very active one is no single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions import columns as C
from keyline.operators import around, joins, scans
from keyline.plans import trading
from keyline.sources import topics

#: Shares that one task matches between a customer's buys and sales.
MATCHED_SHARES = 10_000_000


def _trades(spark: SparkSession, tables_dir: str, condition: str) -> DataFrame:
    return topics.distinct_records(topics.read_table(spark, tables_dir, "trades").where(condition))


def customer_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares held, money paid and received, market value and gain per customer and symbol."""
    value = F.col("share_price") * F.col("shares")

    def total(amount, bought):
        return F.coalesce(F.sum(F.when(F.col("purchase") == bought, amount)), F.lit(0))

    held = _trades(spark, tables_dir, "symbol is not null and share_price is not null").groupBy("customer_id", "symbol").agg(
        (total(F.col("shares"), True) - total(F.col("shares"), False)).alias("shares_held"),
        total(value, True).alias("bought_value"), total(value, False).alias("sold_value"))
    prices = trading.latest_ticker_prices(spark, tables_dir).select("symbol", F.col("price").alias("ticker_price"))
    names = trading.customer_names(spark, tables_dir).withColumnRenamed("full_name", "customer_name")
    market = F.col("shares_held") * F.col("ticker_price")
    return held.join(prices, "symbol", "left").join(names, "customer_id", "left").select(
        "customer_id", "symbol", "customer_name", "shares_held", "bought_value", "sold_value", "ticker_price",
        market.alias("market_value"), (market + F.col("sold_value") - F.col("bought_value")).alias("gain"))


def realized_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gain of every sale, its shares matched to the earliest ones bought and still held.

    Number a customer's bought shares of a symbol in order. A buy then owns a
    range of numbers and a sale takes the next range, so they match where their
    ranges overlap. Shares sold beyond those held match nothing and form a row
    without a buy.
    """
    keys = ["customer_id", "symbol"]
    trades = _trades(spark, tables_dir, "symbol is not null and share_price is not null and shares >= 1")
    rows = scans.segmented(trades.select(*keys, *topics.ARRIVAL, "purchase", "shares", "share_price"), keys,
                           C.bucket_of("log_time", trading.SEGMENT_SECONDS))
    buy = F.col("purchase")
    rows = scans.stock_before(rows, keys, topics.arrival_order(), F.when(buy, F.col("shares")).otherwise(0),
                              F.when(buy, 0).otherwise(F.col("shares")), "held", "bought").drop(scans.SEG)
    matched = F.when(buy, F.col("shares")).otherwise(F.least("shares", "held"))
    start = F.when(buy, F.col("bought")).otherwise(F.col("bought") - F.col("held"))
    # At the same number a buy comes before the sale that takes from it.
    ranges = rows.select(*keys, start.alias("start"), (start + matched).alias("end"), buy.cast("int").alias("is_buy"),
                         F.when(buy, 0).otherwise(F.col("shares") - matched).alias("unmatched"),
                         F.when(buy, 1).when(matched > 0, 2).otherwise(0).alias("side"),
                         F.struct("topic_partition", "log_offset", "share_price", (start + matched).alias("end")).alias("trade"))
    side = F.col("side")
    numbered = scans.carry_last_many(
        scans.segmented(ranges, keys, F.floor(F.col("start") / MATCHED_SHARES)), keys, [F.col("start"), side],
        {"buy": F.when(side == 1, F.col("trade")), "sale": F.when(side == 2, F.col("trade"))}, F.struct("start", "side"))
    shared = F.least("buy.end", "sale.end") - F.col("start")

    def row(sale, bought, shares, gain):
        none = F.lit(None)
        return F.struct(
            F.col(f"{sale}.topic_partition").alias("sale_partition"), F.col(f"{sale}.log_offset").alias("sale_offset"),
            (F.col("buy.topic_partition") if bought else none.cast("int")).alias("buy_partition"),
            (F.col("buy.log_offset") if bought else none.cast("bigint")).alias("buy_offset"),
            *keys, shares.cast("int").alias("matched_shares"), gain.cast("double").alias("gain"))

    both = F.col("buy").isNotNull() & F.col("sale").isNotNull() & (shared > 0)
    found = F.array_compact(F.array(
        F.when(both, row("sale", True, shared, shared * (F.col("sale.share_price") - F.col("buy.share_price")))),
        F.when(F.col("unmatched") > 0, row("trade", False, F.col("unmatched"), F.lit(None)))))
    return numbered.select(F.explode(found).alias("found")).select("found.*")


def news_impact(spark: SparkSession, tables_dir: str, span_seconds: int = 3600) -> DataFrame:
    """Shares traded and price change in an industry in the hour after each headline against the hour before.

    The moments at which some headline's hours start or end cut time into cells.
    Trades are summed per cell and symbol first, however many trades an hour holds.
    Running sums over an industry's cells then serve all headlines of some hours,
    so work and memory do not grow with headlines times trades.
    """
    span = F.expr(f"interval {int(span_seconds)} seconds")
    news = topics.distinct_records(topics.read_table(spark, tables_dir, "industry_news").where("headline is not null")).select(
        *topics.RECORD_ID, "industry", F.col("log_time").alias("news_time"))
    at = F.col("news_time")
    cuts = news.select("industry", F.explode(F.array(at - span, at, at + span)).alias("cell")).distinct()
    trades = _trades(spark, tables_dir, "symbol is not null and transaction_timestamp is not null and share_price > 0 and shares > 0")
    placed = joins.asof_join(trades.select("industry", "symbol", "shares", "share_price", "transaction_timestamp"), cuts, ["industry"],
                             "transaction_timestamp", "cell", ["cell"], ["cell"], F.lit(False), out="_cut")
    cells = placed.where("_cut is not null").groupBy("industry", "symbol", F.col("_cut.cell").alias("cell")).agg(
        F.sum("shares").alias("shares"), F.sum(F.col("shares") * F.col("share_price")).alias("value"))
    micros, width = int(span_seconds) * joins.MICROS, 2 * int(span_seconds) * joins.MICROS
    news = news.withColumn("moment", F.unix_micros("news_time")).withColumn("bucket", F.floor(F.col("moment") / width))
    start = F.unix_micros("cell")
    near = cells.select("industry", "symbol", "shares", "value", start.alias("at"), F.explode(
        F.sequence(F.floor((start - micros) / width), F.floor((start + micros) / width))).alias("bucket"))
    return news.groupBy("industry", "bucket").cogroup(near.groupBy("industry", "bucket")).applyInArrow(
        lambda headlines, sums: around.trading_around(headlines, sums, micros),
        "topic_partition int, log_offset bigint, industry string, news_time timestamp, volume_before bigint, volume_after bigint, price_change double")
