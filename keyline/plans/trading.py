"""Stock trades: volumes, leaderboards, counts, windows, joins and snapshots.

Input is the trade topic keyed by symbol, plus the ticker price changelog, the
company and customer-name changelogs, industry news and page clicks. Copies of
one record (same topic_partition and log_offset) count once; records with a
null symbol are dropped, and symbols compare exactly.

Aggregates are grouped aggregates with map-side partial aggregation, so the hot
symbol and the frequent customer are reduced inside each input task. Ordered
per-key work (running counts, last-20 statistics, as-of joins, sessions) goes
through the segmented scans in :mod:`keyline.operators.scans`, which split
each key by time so no single key becomes one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.functions import columns as C
from keyline.operators import joins, ranking, scans, tables, ticks, windows
from keyline.sources import sinks, topics

TOP_K = 5
# Trades per moving-average window, and the alert threshold on the percent
# differentials (compared as a percent value, as the original job does).
LOOKBACK = 20
ALERT_THRESHOLD = 0.02
HOUR = 3600
# Time-bucket width that splits hot keys in ordered scans.
SEGMENT_SECONDS = 3600.0


def _final_tick(spark: SparkSession, tables_dir: str, every_seconds: int,
                names: tuple[str, ...] = ("trades",)) -> int | None:
    """First tick after the latest append time over the whole input tables."""
    found = [ticks.last_tick(topics.read_table(spark, tables_dir, n), "log_time", every_seconds)
             for n in names]
    return max([f for f in found if f is not None], default=None)


def trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trade records with a symbol."""
    return topics.distinct_records(
        topics.read_table(spark, tables_dir, "trades").where(F.col("symbol").isNotNull()))


def _segmented_trades(spark: SparkSession, tables_dir: str, key: list[str],
                      segment: Column, extra_filter: Column | None = None) -> DataFrame:
    """Distinct trades hash-partitioned on (key, segment) for a segmented scan.

    Copies are removed before the key exchange so the partial aggregate reduces
    replays map-side; a record copied many times never piles up in one task.
    """
    df = topics.read_table(spark, tables_dir, "trades").where(F.col("symbol").isNotNull())
    if extra_filter is not None:
        df = df.where(extra_filter)
    return scans.segmented(topics.distinct_records(df), key, segment)


# ---------------------------------------------------------------- aggregates

def trade_count_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of trades per symbol."""
    return trades(spark, tables_dir).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trade_count"))


def share_volume_from(df: DataFrame) -> DataFrame:
    """Total shares per symbol; the industry comes from the symbol's first record."""
    return df.groupBy("symbol").agg(
        F.sum("shares").cast("bigint").alias("total_shares"),
        F.min_by("industry", topics.arrival_struct()).alias("industry"))


def share_volume_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total shares traded per symbol with the industry of its first trade."""
    return share_volume_from(trades(spark, tables_dir))


def top_symbols_from(volume: DataFrame, k: int = TOP_K) -> DataFrame:
    ranked = ranking.top_k(volume, ["industry"],
                           [F.col("total_shares").desc(), F.col("symbol").asc()], k)
    return ranked.select("industry", F.col("rank").cast("int").alias("rank"), "symbol",
                         "total_shares")


def top_symbols_per_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five symbols with most shares traded in each industry, as ranked rows."""
    return top_symbols_from(share_volume_by_symbol(spark, tables_dir))


def industry_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text line per industry: '1)SYM:1,234 2)...' for its top five symbols."""
    return leaderboard_from(share_volume_by_symbol(spark, tables_dir))


def leaderboard_from(volume: DataFrame) -> DataFrame:
    """Leaderboard lines from the per-symbol volume table."""
    return ranking.ranked_line(top_symbols_from(volume), ["industry"], "rank", F.col("symbol"),
                               ranking.grouped_thousands(F.col("total_shares")),
                               "leaderboard")


def industry_share_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-symbol volumes regrouped by each symbol's current industry."""
    vol = share_volume_by_symbol(spark, tables_dir)
    return vol.groupBy("industry").agg(F.sum("total_shares").cast("bigint").alias("total_shares"),
                                       F.count(F.lit(1)).alias("symbol_count"))


def customer_trade_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: total shares, total value and share-weighted average price."""
    df = topics.distinct_records(topics.read_table(spark, tables_dir, "trades")
                                 .where(F.col("share_price").isNotNull()))
    agg = df.groupBy("customer_id").agg(
        F.sum("shares").cast("bigint").alias("total_shares"),
        F.sum(F.col("share_price") * F.col("shares")).alias("total_price"))
    return agg.withColumn("average_price", F.try_divide("total_price", "total_shares"))


def symbol_trade_summary(spark: SparkSession, tables_dir: str, as_of=None,
                         recent_seconds: int = HOUR) -> DataFrame:
    """Per symbol: sum of unit prices, shares bought and sold, last trade and recency."""
    raw = topics.read_table(spark, tables_dir, "trades")
    if as_of is None:
        as_of = raw.agg(F.max("transaction_timestamp")).first()[0]
    df = topics.distinct_records(raw.where(F.col("symbol").isNotNull()))
    agg = df.groupBy("symbol").agg(
        F.sum("share_price").alias("amount"),
        F.coalesce(F.sum(F.when(F.col("purchase"), F.col("shares"))), F.lit(0))
        .cast("bigint").alias("shares_purchased"),
        F.coalesce(F.sum(F.when(~F.col("purchase"), F.col("shares"))), F.lit(0))
        .cast("bigint").alias("shares_sold"),
        F.max("transaction_timestamp").alias("last_updated"))
    as_of_col = F.lit(as_of).cast("timestamp")
    recent = (F.unix_micros(as_of_col) - F.unix_micros(F.col("last_updated"))
              <= F.lit(int(recent_seconds * 1_000_000)))
    return agg.withColumn("recently_updated", recent)


# ------------------------------------------------------------ ordered scans

def trade_count_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After every trade, the symbol's trade count so far (the count table's changes)."""
    seg = _segmented_trades(spark, tables_dir, ["symbol"],
                            C.bucket_of("log_time", SEGMENT_SECONDS))
    out = scans.running_sum(seg, ["symbol"], topics.arrival_order(), F.lit(1), "count_so_far")
    return out.select("topic_partition", "log_offset", "symbol",
                      F.col("count_so_far").cast("bigint").alias("count_so_far"))


def performance_from(seg: DataFrame, n: int = LOOKBACK) -> DataFrame:
    """Per trade with a price: the last-20 price and volume statistics.

    ``seg`` is segmented on (symbol, arrival bucket). Each row gets the last
    ``n + 1`` (price, shares) pairs up to itself, from which the moving averages
    (last ``n`` including it) and the differentials (against the ``n`` before
    it) follow with array functions.
    """
    hist = scans.last_n_values(
        seg, ["symbol"], topics.arrival_order(),
        F.struct(F.col("share_price").alias("p"), F.col("shares").cast("double").alias("s")),
        n + 1, "_hist")
    size = F.size("_hist")

    def mean_of(arr: Column, field: str) -> Column:
        return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x[field]) / F.size(arr)

    last_n = F.slice("_hist", F.greatest(size - n + 1, F.lit(1)), n)
    prev_n = F.slice("_hist", 1, n)

    def diff(field: str, current: Column) -> Column:
        return F.when(size == n + 1, (F.try_divide(current, mean_of(prev_n, field)) - 1) * 100).otherwise(0.0)

    return (hist
            .withColumn("current_average_price",
                        F.when(F.size(last_n) == n, mean_of(last_n, "p")))
            .withColumn("current_average_volume",
                        F.when(F.size(last_n) == n, mean_of(last_n, "s")))
            .withColumn("price_differential", diff("p", F.col("share_price")))
            .withColumn("share_differential", diff("s", F.col("shares").cast("double")))
            .withColumn("share_price_lookback", F.transform(last_n, lambda x: x["p"]))
            .withColumn("share_volume_lookback", F.transform(last_n, lambda x: x["s"]))
            .drop("_hist"))


def _performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    seg = _segmented_trades(spark, tables_dir, ["symbol"],
                            C.bucket_of("log_time", SEGMENT_SECONDS),
                            F.col("share_price").isNotNull())
    return performance_from(seg)


def price_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trade: mean share price of the symbol's last 20 trades including it."""
    return _performance(spark, tables_dir).select(
        "topic_partition", "log_offset", "symbol", "share_price",
        F.col("current_average_price").alias("moving_average"))


def price_percent_differential(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trade: percent difference of its price from the 20 previous prices' mean."""
    return _performance(spark, tables_dir).select(
        "topic_partition", "log_offset", "symbol", "share_price", "price_differential")


PERFORMANCE_COLS = ["current_price", "current_share_volume", "price_differential",
                    "share_differential", "current_average_price", "current_average_volume"]


def stock_performance_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, the performance state after its last trade with a price."""
    perf = _performance(spark, tables_dir)
    row = F.struct(F.col("log_time").alias("last_update"),
                   F.col("share_price").alias("current_price"),
                   F.col("shares").alias("current_share_volume"),
                   "price_differential", "share_differential", "current_average_price",
                   "current_average_volume", "share_price_lookback", "share_volume_lookback")
    last = perf.groupBy("symbol").agg(F.max_by(row, topics.arrival_struct()).alias("s"))
    return last.select("symbol", "s.*")


def stock_alerts(spark: SparkSession, tables_dir: str, every_seconds: int = HOUR,
                 threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """On each tick, symbols whose latest price or volume differential reaches the threshold."""
    perf = _performance(spark, tables_dir)
    state = F.struct(F.col("share_price").alias("current_price"),
                     F.col("shares").alias("current_share_volume"), "price_differential",
                     "share_differential", "current_average_price", "current_average_volume")
    snap = ticks.latest_per_tick(perf, ["symbol"], "log_time", topics.arrival_struct(),
                                 state, every_seconds,
                                 _final_tick(spark, tables_dir, every_seconds))
    alert = ((F.col("snapshot.price_differential") >= threshold) |
             (F.col("snapshot.share_differential") >= threshold))
    return snap.where(alert).select("tick", "symbol", *[F.col("snapshot")[c].alias(c)
                                                        for c in PERFORMANCE_COLS])


def symbol_snapshots_event_time(spark: SparkSession, tables_dir: str,
                                every_seconds: int = HOUR) -> DataFrame:
    """On each tick, every symbol seen so far with its latest trade."""
    df = trades(spark, tables_dir)
    val = F.struct("topic_partition", "log_offset", "shares", "share_price",
                   "transaction_timestamp")
    snap = ticks.latest_per_tick(df, ["symbol"], "log_time", topics.arrival_struct(), val,
                                 every_seconds, _final_tick(spark, tables_dir, every_seconds))
    return snap.select("tick", "symbol", "snapshot.*")


# Store-key prefixes of the two forwarding processors.
FORWARD_PREFIX = "new-"
NEXT_KEY_PREFIX = "[NEXT-KEY]"


def symbol_snapshots_arrival_time(spark: SparkSession, tables_dir: str,
                                  every_seconds: int = HOUR) -> DataFrame:
    """Each symbol's latest trade stored under '[NEXT-KEY]'+symbol, emitted only on ticks."""
    df = trades(spark, tables_dir)
    val = F.struct("topic_partition", "log_offset", "shares", "share_price")
    snap = ticks.latest_per_tick(df, ["symbol"], "log_time", topics.arrival_struct(), val,
                                 every_seconds, _final_tick(spark, tables_dir, every_seconds))
    return snap.select("tick", F.concat(F.lit(NEXT_KEY_PREFIX), "symbol").alias("store_key"),
                       "snapshot.*")


def forward_with_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trade forwarded at once under 'new-' + symbol."""
    return trades(spark, tables_dir).select(
        F.concat(F.lit(FORWARD_PREFIX), "symbol").alias("out_key"), "topic_partition",
        "log_offset", "shares", "share_price", "transaction_timestamp")


def cogroup_clicks_trades(spark: SparkSession, tables_dir: str,
                          every_seconds: int = HOUR) -> DataFrame:
    """On each tick, every symbol with clicks and trades so far, with all of both, in order.

    Per (symbol, first tick) each side is collected once, in arrival order;
    a symbol's lists at a tick are the concatenation of its earlier pieces.
    """
    clicks = topics.distinct_records(
        topics.read_table(spark, tables_dir, "link_clicks").where(F.col("symbol").isNotNull()))
    trd = trades(spark, tables_dir)
    last_us = _final_tick(spark, tables_dir, every_seconds, ("link_clicks", "trades"))
    c = clicks.select("symbol", "log_time", topics.arrival_struct().alias("_o"),
                      F.struct("link", "click_time").alias("_click"))
    t = trd.select("symbol", "log_time", topics.arrival_struct().alias("_o"),
                   F.struct("customer_id", "shares", "share_price", "transaction_timestamp",
                            "purchase").alias("_trade"))
    both = c.unionByName(t, allowMissingColumns=True).withColumn(
        "_first", C.first_tick_after("log_time", every_seconds))

    def ordered(field: str) -> Column:
        items = F.collect_list(F.when(F.col(field).isNotNull(),
                                      F.struct(F.col("_o").alias("o"), F.col(field).alias("v"))))
        return F.transform(F.array_sort(items), lambda x: x["v"])

    per = both.groupBy("symbol", "_first").agg(ordered("_click").alias("_c"),
                                                ordered("_trade").alias("_t"))
    if last_us is None:
        return per.limit(0).select(F.col("_first").alias("tick"), "symbol", F.col("_c").alias("clicks"), F.col("_t").alias("trades"))
    # How long a row stays current is told from the short pieces, so that no
    # operator after the cumulative lists holds more than one of them at a time.
    step = every_seconds * 1_000_000
    w = Window.partitionBy("symbol").orderBy("_first")
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    cum = per.select("symbol", F.unix_micros("_first").alias("_from"),
                     F.coalesce(F.unix_micros(F.lead("_first").over(w)) - step, F.lit(last_us)).alias("_until"),
                     F.collect_list("_c").over(so_far).alias("_c"), F.collect_list("_t").over(so_far).alias("_t"))
    both_seen = F.exists("_c", lambda x: F.size(x) > 0) & F.exists("_t", lambda x: F.size(x) > 0)
    return (cum.where(both_seen)
            .select("symbol", F.flatten("_c").alias("clicks"), F.flatten("_t").alias("trades"),
                    F.explode(F.sequence("_from", "_until", F.lit(step))).alias("_tick"))
            .select(F.timestamp_micros("_tick").alias("tick"), "symbol", "clicks", "trades"))


def cogroup_clicks_trades_capped(spark: SparkSession, tables_dir: str, every_seconds: int = HOUR) -> DataFrame:
    """Each click and trade once, on the first tick by which its symbol has both.

    That tick is the latest of the record's own first tick and the symbol's first
    click and first trade ticks. The latter are one small aggregate per symbol, so
    the report grows only with its input.
    """
    clicks = topics.read_table(spark, tables_dir, "link_clicks").where("symbol is not null")
    trades_raw = topics.read_table(spark, tables_dir, "trades").where("symbol is not null")
    seen = C.first_tick_after("log_time", every_seconds)
    both = (clicks.groupBy("symbol").agg(F.min("log_time").alias("log_time")).select("symbol", seen.alias("first_click"))
            .join(trades_raw.groupBy("symbol").agg(F.min("log_time").alias("log_time")).select("symbol", seen.alias("first_trade")), "symbol"))
    rows = topics.distinct_records(clicks).withColumn("kind", F.lit("click")).unionByName(
        topics.distinct_records(trades_raw).withColumn("kind", F.lit("trade")), allowMissingColumns=True)
    return rows.join(both, "symbol").select(
        "kind", "topic_partition", "log_offset", F.greatest(seen, "first_click", "first_trade").alias("tick"), "symbol", "log_time", "link", "click_time",
        "customer_id", "shares", "share_price", "transaction_timestamp", "purchase")


def trades_sliding_minute(spark: SparkSession, tables_dir: str,
                          span_seconds: float = 60.0) -> DataFrame:
    """Per trade, trades of its symbol in the minute up to and including it."""
    df = trades(spark, tables_dir).where(F.col("transaction_timestamp").isNotNull())
    out = windows.sliding_counts(df, ["symbol"], "transaction_timestamp", span_seconds,
                                 "trades_last_minute")
    return out.select("topic_partition", "log_offset", "symbol", "transaction_timestamp",
                      F.col("trades_last_minute").cast("bigint").alias("trades_last_minute"))


def trade_sessions(spark: SparkSession, tables_dir: str, gap_seconds: float = 15.0) -> DataFrame:
    """Trade counts per customer, symbol and industry in sessions closed by 15 s of quiet."""
    keys = ["customer_id", "symbol", "industry"]
    df = trades(spark, tables_dir)
    out = windows.sessions(df, keys, "transaction_timestamp", gap_seconds)
    return out.withColumnRenamed("event_count", "trade_count")


# -------------------------------------------------------------- windowed joins

def company_lookup_from(companies: DataFrame) -> DataFrame:
    return tables.latest_by_key(companies, ["symbol"], F.col("log_offset"),
                                ["company_name", "sector", "industry", "listed_at"],
                                deleted=F.col("company_name").isNull())


def company_lookup_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current company row per symbol; a delete row removes the symbol."""
    return company_lookup_from(topics.read_table(spark, tables_dir, "companies"))


def customer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current full name per customer; a null name deletes the customer."""
    names = topics.read_table(spark, tables_dir, "account_names")
    return tables.latest_by_key(names, ["customer_id"], topics.arrival_struct(), ["full_name"],
                                deleted=F.col("full_name").isNull())


def trade_counts_with_names(spark: SparkSession, tables_dir: str,
                            size_seconds: float = 60.0) -> DataFrame:
    """One-minute trade counts per customer, symbol and industry, with names looked up.

    Counting first shrinks the trades to one row per window before the two
    lookups, which are plain joins.
    """
    keys = ["customer_id", "symbol", "industry"]
    counts = windows.windowed_counts(trades(spark, tables_dir), keys, "transaction_timestamp",
                                     size_seconds, count_col="summary_count")
    companies = company_lookup_table(spark, tables_dir).select("symbol", "company_name")
    names = customer_names(spark, tables_dir).select(
        "customer_id", F.col("full_name").alias("customer_name"))
    out = counts.join(companies, "symbol", "left")
    out = out.join(names, "customer_id", "left")
    return out.select(*keys, "window_start", "window_end", "summary_count", "company_name",
                      "customer_name")


NEWS_SIZE_SECONDS = 5 * 60
NEWS_SLIDE_SECONDS = 30


def trade_counts_with_news(spark: SparkSession, tables_dir: str,
                           size_seconds: float = NEWS_SIZE_SECONDS,
                           slide_seconds: float = NEWS_SLIDE_SECONDS) -> DataFrame:
    """Hopping trade counts with the industry's news headline current at the window's last trade.

    The headline depends only on (industry, time of the window's last trade), and
    that time is always some trade's time. So each trade takes its own headline
    along, once, before it is counted in ten windows, and a window keeps that of
    its last trade. The as-of join runs over distinct (industry, trade time) pairs.
    """
    keys = ["customer_id", "symbol", "industry"]
    # A set of (industry, time) pairs is the same with or without copies, so
    # it comes straight from the scan without the de-duplication shuffle.
    moments = (topics.read_table(spark, tables_dir, "trades")
               .where(F.col("symbol").isNotNull() & F.col("transaction_timestamp").isNotNull())
               .select("industry", F.col("transaction_timestamp").alias("latest_trade"))
               .distinct())
    news_at = news_current_at(moments, topics.read_table(spark, tables_dir, "industry_news"))
    trd = (trades(spark, tables_dir).select(*keys, F.col("transaction_timestamp").alias("latest_trade"))
           .join(news_at, ["industry", "latest_trade"]))
    counts = windows.windowed_counts(
        trd, keys, "latest_trade", size_seconds, slide_seconds, count_col="trade_count",
        extra_aggs=[F.max("latest_trade").alias("latest_trade"), F.max_by("_news", "latest_trade").alias("_news")])
    return with_news_message(counts)


def news_current_at(moments: DataFrame, news: DataFrame) -> DataFrame:
    """Each (industry, latest_trade) with the industry's news at that time in ``_news``, if any."""
    return joins.asof_join(moments, news, ["industry"], "latest_trade", "log_time",
                           topics.ARRIVAL, ["headline"], F.col("headline").isNull(), out="_news")


def attach_news(counts: DataFrame, moments: DataFrame, news: DataFrame) -> DataFrame:
    """Window counts with the industry's headline at ``latest_trade``; no headline, no row.

    ``moments`` holds at least the counts' distinct (industry, latest_trade) pairs.
    """
    return with_news_message(counts.join(news_current_at(moments, news), ["industry", "latest_trade"]))


def with_news_message(counts: DataFrame) -> DataFrame:
    kept = counts.where(F.col("_news").isNotNull() & ~F.col("_news.deleted"))
    return kept.select("customer_id", "symbol", "industry", "window_start", "window_end",
                       F.col("trade_count").cast("bigint").alias("trade_count"), "latest_trade",
                       F.format_string("%d shares purchased %s related news [%s]",
                                       F.col("trade_count"), F.col("symbol"),
                                       F.col("_news.headline")).alias("message"))


def trades_with_ticker_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trade with the ticker price current when it arrived; no live price, no row.

    The price depends only on (symbol, arrival time), so the as-of join runs
    over the distinct pairs of the raw scan (copies do not change a set, so no
    de-duplication shuffle there) and the distinct trades pick their price up
    with an equi-join on (symbol, log_time).
    """
    trd = trades(spark, tables_dir).select("topic_partition", "log_offset", "log_time",
                                           "symbol", "shares", "share_price")
    moments = (topics.read_table(spark, tables_dir, "trades")
               .where(F.col("symbol").isNotNull()).select("symbol", "log_time").distinct())
    ticker = topics.read_table(spark, tables_dir, "ticker_prices")
    prices = joins.asof_join(moments, ticker, ["symbol"], "log_time", "log_time",
                             topics.ARRIVAL, ["price"], F.col("price").isNull(), out="_tick")
    live = prices.where(F.col("_tick").isNotNull() & ~F.col("_tick.deleted")).select(
        "symbol", "log_time", F.col("_tick.price").alias("ticker_price"))
    kept = trd.join(live, ["symbol", "log_time"])
    return kept.select("topic_partition", "log_offset", "symbol", "shares", "share_price",
                       "ticker_price")


SELF_BEFORE_SECONDS = 30 * 60
SELF_AFTER_SECONDS = 60


def trade_self_pairs(spark: SparkSession, tables_dir: str,
                     before_seconds: float = SELF_BEFORE_SECONDS,
                     after_seconds: float = SELF_AFTER_SECONDS) -> DataFrame:
    """Each trade paired with same-symbol trades from 30 min before to 1 min after it."""
    df = trades(spark, tables_dir).select("symbol", "topic_partition", "log_offset",
                                          "log_time", "customer_id")
    left = df.select("symbol", F.col("topic_partition").alias("left_partition"),
                     F.col("log_offset").alias("left_offset"), F.col("log_time").alias("l_t"),
                     F.col("customer_id").alias("l_c"))
    right = df.select("symbol", F.col("topic_partition").alias("right_partition"),
                      F.col("log_offset").alias("right_offset"), F.col("log_time").alias("r_t"),
                      F.col("customer_id").alias("r_c"))
    pairs = joins.band_join(left, right, ["symbol"], "l_t", "r_t", before_seconds, after_seconds)
    return pairs.select("symbol", "left_partition", "left_offset", "right_partition",
                        "right_offset", F.concat("l_c", "r_c").alias("customers"))


# ------------------------------------------------------------ ticker table

def latest_ticker_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current price per symbol; a null price deletes the symbol."""
    ticker = topics.read_table(spark, tables_dir, "ticker_prices")
    return tables.latest_by_key(ticker, ["symbol"], topics.arrival_struct(),
                                ["price", "log_time"], deleted=F.col("price").isNull())


def ticker_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ticker table as its stream of updates, each with the previous price."""
    ticker = topics.distinct_records(topics.read_table(spark, tables_dir, "ticker_prices"))
    out = tables.previous_value(ticker, ["symbol"], topics.arrival_order(), F.col("price"),
                                topics.arrival_struct(), C.bucket_of("log_time", SEGMENT_SECONDS),
                                "old_price")
    return out.select("topic_partition", "log_offset", "symbol", "log_time",
                      F.col("price").alias("new_price"), "old_price",
                      F.col("price").isNull().alias("is_delete"))


# ------------------------------------------------------------ daily report

def symbol_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and UTC day: trades, shares bought and sold, VWAP, clicks, company name."""
    trd = trades(spark, tables_dir).where(F.col("transaction_timestamp").isNotNull())
    t = trd.groupBy("symbol", F.to_date("transaction_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.coalesce(F.sum(F.when(F.col("purchase"), F.col("shares"))), F.lit(0))
        .cast("bigint").alias("shares_bought"),
        F.coalesce(F.sum(F.when(~F.col("purchase"), F.col("shares"))), F.lit(0))
        .cast("bigint").alias("shares_sold"),
        F.try_divide(F.sum(F.col("share_price") * F.col("shares")),
                     F.sum(F.when(F.col("share_price").isNotNull(), F.col("shares"))))
        .alias("vwap"))
    clicks = topics.distinct_records(
        topics.read_table(spark, tables_dir, "link_clicks").where(F.col("symbol").isNotNull()))
    c = clicks.groupBy("symbol", F.to_date("click_time").alias("day")).agg(
        F.count(F.lit(1)).alias("click_count"))
    both = t.join(c, ["symbol", "day"], "full_outer")
    companies = company_lookup_table(spark, tables_dir).select("symbol", "company_name")
    out = both.join(companies, "symbol", "left")
    return out.select("symbol", "day", F.coalesce("trade_count", F.lit(0)).alias("trade_count"),
                      F.coalesce("shares_bought", F.lit(0)).cast("bigint").alias("shares_bought"),
                      F.coalesce("shares_sold", F.lit(0)).cast("bigint").alias("shares_sold"),
                      "vwap", F.coalesce("click_count", F.lit(0)).alias("click_count"),
                      "company_name")


def run_industry_leaderboard(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Keep the per-symbol volume table, then write the leaderboard from it."""
    volume = sinks.write_table(share_volume_by_symbol(spark, tables_dir), f"{out_dir}/volume")
    board = leaderboard_from(spark.read.parquet(volume))
    return {"volume": volume, "leaderboard": sinks.write_table(board, f"{out_dir}/leaderboard")}
