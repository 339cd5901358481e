"""One-minute trade counts with names, as a streaming job.

Each micro-batch counts the records that no earlier one held, per customer,
symbol, industry and minute, and stores its counts under its batch id. The window
table sums them, so a trade counts once and however late it arrives, and a
re-executed batch writes the same rows. Company and customer names are looked up
when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.plans import trading
from keyline.sources import sinks
from keyline.streaming.runner import StreamPaths, new_paths, new_records, run_to_end, topic_stream

WINDOW_KEY = ["customer_id", "symbol", "industry", "window_start"]
COUNTS = "customer_id string, symbol string, industry string, window_start timestamp, window_end timestamp, summary_count bigint"


def window_counts(trades: DataFrame) -> DataFrame:
    """One-minute counts per customer, symbol and industry."""
    keys = ["customer_id", "symbol", "industry"]
    valid = trades.where(F.col("symbol").isNotNull() & F.col("transaction_timestamp").isNotNull())
    return (valid.groupBy(*keys, F.window("transaction_timestamp", "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("summary_count"))
            .select(*keys, F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "summary_count"))


def stored_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The window table: each window's counts from all micro-batches, summed."""
    rows = sinks.read_batches(spark, paths.output("counts"), COUNTS)
    return rows.groupBy(*WINDOW_KEY, "window_end").agg(F.sum("summary_count").alias("summary_count"))


def run_trade_counts_with_names_stream(spark: SparkSession, source_dir: str, tables_dir: str,
                                       paths: StreamPaths, file_glob: str | None = None
                                       ) -> DataFrame:
    """Count all available trade files, then attach the names from ``tables_dir``."""
    src = topic_stream(spark, source_dir, "trades", file_glob)

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = window_counts(new_records(batch, paths, batch_id))
        sinks.append_batch(counts, paths.output("counts"), batch_id)

    q = (src.writeStream.foreachBatch(write)
         .option("checkpointLocation", paths.checkpoint("counts"))
         .trigger(availableNow=True).start())
    run_to_end(q)
    companies = trading.company_lookup_table(spark, tables_dir).select("symbol", "company_name")
    names = trading.customer_names(spark, tables_dir).select(
        "customer_id", F.col("full_name").alias("customer_name"))
    out = stored_counts(spark, paths).join(companies, "symbol", "left")
    out = out.join(names, "customer_id", "left")
    return out.select(*WINDOW_KEY[:3], "window_start", "window_end",
                      F.col("summary_count").cast("bigint").alias("summary_count"),
                      "company_name", "customer_name")


def trade_counts_with_names_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade counts with names kept by the streaming job over the trade topic."""
    return run_trade_counts_with_names_stream(
        spark, tables_dir, tables_dir, new_paths(spark, "trade_counts_with_names_stream"),
        file_glob="trades.parquet")
