"""Decoding raw message values: JSON objects, UpperCamelCase JSON, delimited text.

The message dump keeps each value as text. Decoding applies a declared schema
with exact, case-sensitive field names; a field of the wrong JSON type becomes
null on its own. A value that is not a JSON object (truncated text, an array,
a bare number, a null value) cannot be decoded and is sent to quarantine.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_json_object(text: str | Column) -> Column:
    """True for text holding one JSON object; false for anything else or null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.json_object_keys(c).isNotNull(), F.lit(False))


def messages(raw: DataFrame, topic: str | list[str]) -> DataFrame:
    """Distinct messages of one or more topics of the dump."""
    topics = [topic] if isinstance(topic, str) else list(topic)
    df = raw.where(F.col("topic").isin(topics))
    return df.dropDuplicates(["topic", "topic_partition", "log_offset"])


def decode_json(df: DataFrame, schema: T.StructType, value_col: str = "msg_value",
                out: str = "value") -> DataFrame:
    """Add ``out`` (the decoded struct, null when undecodable) and ``decodable``."""
    ok = is_json_object(value_col)
    return (df.withColumn("decodable", ok)
            .withColumn(out, F.when(ok, F.from_json(F.col(value_col), schema))))


def split_decoded(df: DataFrame, on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """(decoded rows, quarantined rows). ``on_error='fail'`` stops the job on a bad value."""
    if on_error == "fail":
        checked = df.withColumn("decodable", F.when(
            F.col("decodable"), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("undecodable message at partition "),
                                   F.col("topic_partition").cast("string"), F.lit(" offset "),
                                   F.col("log_offset").cast("string")))))
        return checked.where("decodable"), checked.limit(0)
    if on_error != "quarantine":
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    return (df.where("decodable"),
            df.where(~F.col("decodable")).withColumn("reason", F.lit("not_a_json_object")))


def encode_json(fields: Mapping[str, Column]) -> Column:
    """JSON text of one object with the given wire names; null fields are left out."""
    return F.to_json(F.struct(*[c.alias(name) for name, c in fields.items()]),
                     {"ignoreNullFields": "true"})


def split_delimited(text: str | Column, sep: str = ",") -> Column:
    """Fields of a delimited value, split at every separator, not trimmed."""
    c = F.col(text) if isinstance(text, str) else text
    return F.split(c, sep, -1)
