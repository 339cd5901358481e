"""Running reward balances as a streaming job.

A purchase waits until every source partition has passed its arrival, so balances
run in arrival order however far a partition lags. The job carries one total for
each customer; within a micro-batch the running sum is the batch job's segmented
scan, so a frequent customer's purchases spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.plans import retail
from keyline.sources.sinks import read_batches
from keyline.sources.topics import SCHEMAS
from keyline.streaming.held import HeldJob, Moment, run_held_job, source_partitions
from keyline.streaming.runner import StreamPaths, new_paths

BALANCE = ("customer_id string, reward_key string, topic_partition int, log_offset bigint, log_time timestamp, purchase_total double, "
           "points bigint, total_points bigint")
NEEDED = ["customer_id", "first_name", "last_name", "topic_partition", "log_offset", "log_time", "price", "quantity"]
PURCHASE = ", ".join(f"{c} {SCHEMAS['purchases'][c].dataType.simpleString()}" for c in NEEDED)
QUARANTINE = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["purchases"]) + ", reason string"


def add_balances(moment: Moment, held: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Balances of the purchases whose predecessors are known by now; null cards go to quarantine at once."""
    new = moment.of("purchases")
    purchases = held["waiting"].unionByName(retail.valid_cards(new).select(NEEDED))
    ready = F.unix_micros("log_time") < moment.passed["purchases"]
    # Valid cards are what the batch job asks for; here they have been checked.
    balances = retail.reward_totals_from(purchases.where(ready).withColumn("credit_card_number", F.lit("")))
    before = held["totals"].select("customer_id", F.col("total_points").alias("_before"))
    balances = balances.join(before, "customer_id", "left").withColumn("total_points", F.col("total_points") + F.coalesce("_before", F.lit(0))).drop("_before")
    points = purchases.where(ready).select("customer_id", retail.C.reward_points(retail.C.purchase_total("price", "quantity")).alias("total_points"))
    totals = held["totals"].unionByName(points).groupBy("customer_id").agg(F.sum("total_points").alias("total_points"))
    return {"reward_totals": balances.withColumn("done", F.lit(True)), "waiting": purchases.where(~ready), "totals": totals,
            "quarantine": retail.invalid_cards(new).select([c.split()[0] for c in QUARANTINE.split(", ")])}


JOB = HeldJob(["purchases"], {"reward_totals": f"{BALANCE}, done boolean", "waiting": PURCHASE, "totals": "customer_id string, total_points bigint",
                              "quarantine": QUARANTINE}, add_balances, ["totals"])


def run_reward_totals_stream(spark: SparkSession, source_dir: str, paths: StreamPaths, partitions: Mapping[str, Sequence[int]],
                             file_globs: Mapping[str, str] | None = None, max_files_per_trigger: int | None = None, ended: bool = True) -> DataFrame:
    """Process all available purchase files; returns the reward balance table so far."""
    return run_held_job(spark, JOB, source_dir, paths, partitions, file_globs, max_files_per_trigger, ended)


def read_quarantine(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Purchases without a card number, each once."""
    return read_batches(spark, paths.output("quarantine"), QUARANTINE).drop("batch_id")


def reward_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reward balances computed by the streaming job from the purchase topic table."""
    return run_reward_totals_stream(spark, tables_dir, new_paths(spark, "reward_totals_stream"), source_partitions(spark, tables_dir, ["purchases"]),
                                    {"purchases": "purchases.parquet"}).select([c.split()[0] for c in BALANCE.split(", ")])
