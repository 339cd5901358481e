"""The retail application on JSON topics: raw purchases in, four topics of JSON messages out.

The source is whatever Spark can stream: its format, its options and where a
message's partition, offset, time and text are found are parameters. The outputs
are topics too, written as JSON lines from one read of each micro-batch.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyline.plans import retail
from keyline.session import prepare
from keyline.sources import decode
from keyline.sources.sinks import read_batches
from keyline.sources.topics import SCHEMAS
from keyline.streaming.runner import StreamPaths, new_records, run_to_end

#: Where text files keep a message's record: in the JSON object itself, next to the payload.
JSON_LINES = {"topic_partition": "try_cast(get_json_object(value, '$.topic_partition') AS int)",
              "log_offset": "try_cast(get_json_object(value, '$.log_offset') AS bigint)",
              "log_time": "try_cast(get_json_object(value, '$.log_time') AS timestamp)", "msg_value": "value"}
#: Where a Kafka source keeps it.
KAFKA = {"topic_partition": "partition", "log_offset": "offset", "log_time": "timestamp", "msg_value": "CAST(value AS string)"}

#: Times in messages, to the microsecond.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
OUTPUTS = {"masked": retail.masked_from, "patterns": retail.patterns_from, "rewards": retail.reward_records_from, "high_value": retail.high_value_from}


@dataclass(frozen=True)
class MessageSource:
    """A stream of messages: Spark's source format and options, and SQL for each record column.

    File formats with columns of their own need a ``schema``.
    """
    format: str
    options: Mapping[str, str]
    record: Mapping[str, str] = field(default_factory=lambda: JSON_LINES)
    schema: str | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        prepare(spark)
        reader = spark.readStream.format(self.format).options(**self.options)
        messages = (reader.schema(self.schema) if self.schema else reader).load()
        return messages.selectExpr(*[f"{sql} AS {name}" for name, sql in self.record.items()])


def _payload() -> T.StructType:
    """The fields of a purchase message under their wire names; times are text."""
    kinds = {f.name: f.dataType for f in SCHEMAS["purchases"].fields}
    return T.StructType([T.StructField(wire, T.StringType() if isinstance(kinds[name], T.TimestampType) else kinds[name])
                         for name, wire in retail.PURCHASE_WIRE_NAMES.items()])


def decoded_purchases(messages: DataFrame) -> DataFrame:
    """Purchase columns from (decodable) messages, beside their record columns."""
    def column(name, wire):
        value = F.col(f"value.{wire}")
        return (value.try_cast("timestamp") if name == "purchase_date" else value).alias(name)

    return messages.select("topic_partition", "log_offset", "log_time", *[column(*names) for names in retail.PURCHASE_WIRE_NAMES.items()])


def write_topics(paths: StreamPaths):
    """The ``foreachBatch`` body: each new record to its output topics, bad messages to quarantine."""

    def write(batch: DataFrame, batch_id: int) -> None:
        named = F.col("topic_partition").isNotNull() & F.col("log_offset").isNotNull()
        known = new_records(batch.where(named), paths, batch_id)
        messages = decode.decode_json(known, _payload()).persist()
        try:
            purchases = decoded_purchases(messages.where("decodable"))
            bad = batch.where(~named).withColumn("reason", F.lit("no_record_id")).unionByName(
                messages.where("not decodable").select(*batch.columns, F.lit("not_a_json_object").alias("reason"))).unionByName(
                messages.where("decodable and value.creditCardNumber is null").select(*batch.columns, F.lit("null_credit_card_number").alias("reason")))
            for name, rows in {**{name: build(purchases) for name, build in OUTPUTS.items()}, "quarantine": bad}.items():
                (rows.write.mode("overwrite").option("timestampFormat", TIME_FORMAT).option("ignoreNullFields", True)
                 .json(f"{paths.output(name)}/batch_id={batch_id}"))
        finally:
            messages.unpersist()

    return write


def read_topic(spark: SparkSession, paths: StreamPaths, name: str) -> DataFrame:
    """An output topic's messages, decoded."""
    schema = OUTPUTS[name](spark.createDataFrame([], SCHEMAS["purchases"])).schema
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    return read_batches(spark, paths.output(name), kinds, "json", timestampFormat=TIME_FORMAT).drop("batch_id")


def run_retail_json_stream(spark: SparkSession, source: MessageSource, paths: StreamPaths) -> DataFrame:
    """Process all available messages of ``source``; returns the masked purchases so far."""
    run_to_end(source.stream(spark).writeStream.foreachBatch(write_topics(paths)).option("checkpointLocation", paths.checkpoint("retail_json"))
               .trigger(availableNow=True).start())
    return read_topic(spark, paths, "masked")
