"""Operating the trade topic dump: replay, validation, audit, upsert, time stamps.

These jobs read the trade topic as records rather than as business events:
where a replay starts, which records break the topic's schema rules, how each
partition looks (copies, offset gaps), and how to load records into a stored
table so replays and reruns add nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from keyline.session import job_dir
from keyline.sources import sinks, topics

TRADE_COLUMNS = ["topic_partition", "log_offset", "log_time", "symbol", "sector", "industry",
                 "shares", "share_price", "customer_id", "transaction_timestamp", "purchase"]


def replay_from_offset(spark: SparkSession, tables_dir: str,
                       start: dict[int, int] | None = None,
                       default: str = "earliest") -> DataFrame:
    """Records from chosen start offsets per partition; others from the default.

    ``default='earliest'`` reads partitions missing from ``start`` from their
    beginning; ``'latest'`` reads nothing of them from the existing table.
    The bounds are plain filters on the record columns, so Parquet statistics
    skip row groups below the start offsets.
    """
    if default not in ("earliest", "latest"):
        raise ValueError("default must be 'earliest' or 'latest'")
    df = topics.distinct_records(topics.read_table(spark, tables_dir, "trades"))
    start = start or {}
    cond = F.lit(False)
    for part, offset in start.items():
        cond = cond | ((F.col("topic_partition") == int(part)) &
                       (F.col("log_offset") >= int(offset)))
    if default == "earliest":
        listed = [int(p) for p in start]
        cond = cond | ~F.col("topic_partition").isin(listed) if listed else F.lit(True)
    return df.where(cond).select(*TRADE_COLUMNS)


def rules():
    """The topic's schema rules as (name, failing condition), in checking order."""
    return [
        ("null_symbol", F.col("symbol").isNull()),
        ("symbol_format", F.col("symbol").isNotNull() & ~F.col("symbol").rlike(r"^[A-Z]{4}\z")),
        ("null_price", F.col("share_price").isNull()),
        ("bad_shares", F.col("shares") < 1),
        ("null_time", F.col("transaction_timestamp").isNull()),
    ]


def validated_from(df: DataFrame) -> DataFrame:
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                        for name, cond in rules()]))
    return df.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def validate_trade_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record checked against the topic's rules: valid, and the reasons if not."""
    df = topics.distinct_records(topics.read_table(spark, tables_dir, "trades"))
    return validated_from(df).select("topic_partition", "log_offset", "valid", "reasons")


def run_validation(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write valid records to ``clean`` and rejected ones, with reasons, to ``quarantine``."""
    df = validated_from(topics.distinct_records(topics.read_table(spark, tables_dir, "trades")))
    return {
        "clean": sinks.write_table(df.where("valid").select(*TRADE_COLUMNS), f"{out_dir}/clean"),
        "quarantine": sinks.write_table(df.where(~F.col("valid")).drop("valid"),
                                        f"{out_dir}/quarantine"),
    }


def audit_from(df: DataFrame) -> DataFrame:
    agg = df.groupBy("topic_partition").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("log_offset").alias("records"),
        F.min("log_offset").alias("min_offset"), F.max("log_offset").alias("max_offset"),
        F.max("log_time").alias("max_log_time"))
    return agg.select(
        "topic_partition", "rows", "records", (F.col("rows") - F.col("records")).alias("copies"),
        "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))
        .alias("missing_offsets"), "max_log_time")


def trade_topic_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: rows, distinct records, copies, offset range and gaps, latest time."""
    return audit_from(topics.read_table(spark, tables_dir, "trades"))


def run_audited_copy(spark: SparkSession, tables_dir: str, out_dir: str):
    """Pass the records on unchanged to ``out_dir`` while counting them in the same pass.

    The totals come from an ``Observation`` on the write itself; the
    per-partition audit is a separate small aggregate.
    """
    from pyspark.sql import Observation
    obs = Observation("trade_audit")
    df = topics.read_table(spark, tables_dir, "trades")
    watched = df.observe(obs, F.count(F.lit(1)).alias("rows"),
                         F.max("log_time").alias("max_log_time"))
    sinks.write_table(watched, out_dir)
    return obs.get


def stamp_arrival_time(spark: SparkSession, tables_dir: str,
                       now: dt.datetime | None = None) -> DataFrame:
    """Each trade stamped with the processing time at which the job saw it."""
    df = topics.distinct_records(topics.read_table(spark, tables_dir, "trades"))
    stamp = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    return df.select("topic_partition", "log_offset", "symbol", stamp.alias("processed_at"))


def upsert_records(spark: SparkSession, batch: DataFrame, table_dir: str,
                   batch_id: str) -> None:
    """Merge one batch into the stored table keyed by (topic_partition, log_offset).

    Only records not yet stored by *other* batches are written, into this
    batch's own ``batch_id=`` folder with dynamic partition overwrite. Loading
    the same batch again rewrites the same rows; a failed run is redone by
    loading it again. Reads of the stored table only touch the key columns.
    """
    new = topics.distinct_records(batch)
    stored = _stored_keys(spark, table_dir, batch_id)
    if stored is not None:
        new = new.join(stored, topics.RECORD_ID, "left_anti")
    (new.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table_dir))


def _stored_keys(spark: SparkSession, table_dir: str, batch_id: str) -> DataFrame | None:
    try:
        stored = spark.read.parquet(table_dir)
    except AnalysisException:
        return None
    return stored.where(F.col("batch_id") != batch_id).select(*topics.RECORD_ID)


def upsert_trade_records(spark: SparkSession, tables_dir: str,
                         table_dir: str | None = None, batch_id: str = "trades") -> DataFrame:
    """Load the trade table into a stored table that holds each record once, and return that table.

    Other batches may already have stored some of the records; loading the
    same ``batch_id`` again replaces what it stored.
    """
    table_dir = table_dir or f"{job_dir(spark, 'upsert_trade_records')}/trades"
    upsert_records(spark, topics.read_table(spark, tables_dir, "trades"), table_dir, batch_id)
    return spark.read.schema(topics.SCHEMAS["trades"]).parquet(table_dir).select(*TRADE_COLUMNS)
