"""Reading topic dumps: declared schemas, one-record-once, arrival order.

Each topic is stored as a Parquet table whose rows carry the Kafka-style record
columns ``topic_partition`` (source partition), ``log_offset`` (position in that
partition) and ``log_time`` (append time). A record read twice appears twice as
an exact copy; (``topic_partition``, ``log_offset``) names one record (plus
``topic`` for the mixed message dump). Arrival order across partitions is
(``log_time``, ``topic_partition``, ``log_offset``).

Schemas are always declared, never inferred: the readers pass them to the scan,
so Catalyst prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyline.session import prepare

RECORD_FIELDS = [
    T.StructField("log_offset", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("log_time", T.TimestampType()),
]


def _schema(*fields: tuple[str, T.DataType], record: bool = True) -> T.StructType:
    head = list(RECORD_FIELDS) if record else []
    return T.StructType(head + [T.StructField(n, t) for n, t in fields])


S, I, L, D, B, TS = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                     T.BooleanType(), T.TimestampType())

SCHEMAS: dict[str, T.StructType] = {
    "trades": _schema(("symbol", S), ("sector", S), ("industry", S), ("shares", I),
                      ("share_price", D), ("customer_id", S),
                      ("transaction_timestamp", TS), ("purchase", B)),
    "ticker_prices": _schema(("symbol", S), ("price", D)),
    "companies": T.StructType([
        T.StructField("symbol", S), T.StructField("company_name", S),
        T.StructField("sector", S), T.StructField("industry", S),
        T.StructField("listed_at", TS), T.StructField("log_offset", L)]),
    "account_names": _schema(("customer_id", S), ("full_name", S)),
    "industry_news": _schema(("industry", S), ("headline", S)),
    "link_clicks": _schema(("symbol", S), ("link", S), ("click_time", TS)),
    "purchases": _schema(("first_name", S), ("last_name", S), ("customer_id", S),
                         ("credit_card_number", S), ("item_purchased", S),
                         ("department", S), ("employee_id", S), ("quantity", I),
                         ("price", D), ("purchase_date", TS), ("zip_code", S),
                         ("store_id", S)),
    "beer_orders": _schema(("currency", S), ("total_sale", D), ("number_cases", I),
                           ("beer_type", S)),
    "vital_signs": _schema(("topic", S), ("patient_id", L), ("time_stamp", S),
                           ("temperature", D), ("unit", S)),
    "turbine_states": _schema(("topic", S), ("turbine_id", L), ("state_time", S),
                              ("wind_speed_mph", D), ("power", S), ("state_type", S)),
    "raw_messages": _schema(("topic", S), ("msg_key", S), ("msg_value", S)),
}

RECORD_ID = ["topic_partition", "log_offset"]
ARRIVAL = ["log_time", "topic_partition", "log_offset"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one topic table with its declared schema (times as UTC timestamps)."""
    prepare(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def distinct_records(df: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """Keep one row per record: copies of one record are identical rows.

    ``dropDuplicates`` is planned as a partial aggregate before its shuffle, so
    copies are reduced inside each input task; a record replayed a huge number
    of times costs at most one row per task in the exchange.
    """
    return df.dropDuplicates(list(id_cols or RECORD_ID))


def arrival_order(prefix: str = "") -> list[Column]:
    return [F.col(prefix + c) for c in ARRIVAL]


def arrival_struct(prefix: str = "") -> Column:
    """Arrival position as one comparable value, for ``max_by`` / ``min_by``."""
    return F.struct(*[F.col(prefix + c).alias(c) for c in ARRIVAL])
