"""Retail purchases: masking, patterns, rewards, correlations, exports, routes.

Input is the purchase topic (no message key). A record is one
(topic_partition, log_offset); copies are dropped first. Records without a card
number are invalid and go to a quarantine output instead of the results.

Each ``*_from`` function is a DataFrame transformation usable on a batch or a
streaming DataFrame; the ``(spark, tables_dir)`` functions read the topic table
and apply it; ``run_retail_outputs`` writes every output of one read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions import columns as C
from keyline.operators import joins, scans
from keyline.sources import sinks, topics

# Unit price a purchase must exceed to be published as high-value.
HIGH_PRICE = 5.00
# Correlation band: electronics bought from 20 minutes before to 5 seconds
# after a coffee purchase by the same customer.
CORRELATION_BEFORE_SECONDS = 20 * 60
CORRELATION_AFTER_SECONDS = 5

PURCHASE_FIELDS = ["customer_id", "first_name", "last_name", "credit_card_number",
                   "item_purchased", "department", "quantity", "price", "purchase_date",
                   "zip_code", "store_id"]


def purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct purchase records."""
    return topics.distinct_records(topics.read_table(spark, tables_dir, "purchases"))


def valid_purchases(spark: SparkSession, tables_dir: str, cond=None) -> DataFrame:
    """Distinct purchase records with a card number (and ``cond``, if given).

    Filters run before de-duplication (copies are identical rows), so Catalyst
    pushes them into the Parquet scan.
    """
    df = topics.read_table(spark, tables_dir, "purchases").where(
        F.col("credit_card_number").isNotNull())
    return topics.distinct_records(df if cond is None else df.where(cond))


def valid_cards(df: DataFrame) -> DataFrame:
    return df.where(F.col("credit_card_number").isNotNull())


def invalid_cards(df: DataFrame) -> DataFrame:
    """Quarantine: records without a card number, with the reason."""
    return (df.where(F.col("credit_card_number").isNull())
            .withColumn("reason", F.lit("null_credit_card_number")))


def masked_from(df: DataFrame) -> DataFrame:
    return valid_cards(df).select(
        "topic_partition", "log_offset", *[
            C.mask_card("credit_card_number").alias(c) if c == "credit_card_number" else F.col(c)
            for c in PURCHASE_FIELDS])


def patterns_from(df: DataFrame) -> DataFrame:
    return valid_cards(df).select(
        "topic_partition", "log_offset", "zip_code",
        F.col("item_purchased").alias("item"), F.col("purchase_date").alias("date"),
        C.purchase_total("price", "quantity").cast("double").alias("amount"))


def reward_records_from(df: DataFrame) -> DataFrame:
    total = C.purchase_total("price", "quantity")
    return valid_cards(df).select(
        "topic_partition", "log_offset", "customer_id",
        F.concat(F.col("last_name"), F.lit(","), F.col("first_name")).alias("reward_key"),
        total.alias("purchase_total"), C.reward_points(total).alias("reward_points"))


def high_value_from(df: DataFrame, min_price: float = HIGH_PRICE) -> DataFrame:
    return valid_cards(df).where(F.col("price") > min_price).select(
        C.epoch_millis("purchase_date").alias("purchase_key"),
        "topic_partition", "log_offset", "customer_id",
        C.mask_card("credit_card_number").alias("credit_card_number"),
        "item_purchased", "price", "quantity")


def retail_masked_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked purchases: every valid record with its card number masked."""
    return masked_from(valid_purchases(spark, tables_dir))


def purchase_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zip code, item, date and amount of each valid purchase."""
    return patterns_from(valid_purchases(spark, tables_dir))


def reward_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per purchase: 'last,first' reward key, purchase total and its points."""
    return reward_records_from(valid_purchases(spark, tables_dir))


def high_value_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked purchases priced above 5.00, keyed by epoch milliseconds."""
    return high_value_from(valid_purchases(spark, tables_dir, F.col("price") > HIGH_PRICE))


def encode_purchase_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-value purchase keys as 8-byte big-endian message keys."""
    hv = high_value_purchases(spark, tables_dir)
    return hv.select("topic_partition", "log_offset",
                     C.long_to_big_endian("purchase_key").alias("msg_key"),
                     F.col("purchase_key").cast("string").alias("key_text"))


def reward_totals_from(df: DataFrame, segment_seconds: float = 3600.0) -> DataFrame:
    """Running reward points per customer in arrival order.

    Copies are removed first (a map-side partial aggregate, so even a record
    replayed many times is reduced inside each input task); the running sum is
    then segmented by (customer, hour of arrival), so a very frequent customer
    is spread over as many tasks as it has active hours.
    """
    raw = topics.distinct_records(valid_cards(df))
    seg = scans.segmented(raw, ["customer_id"], C.bucket_of("log_time", segment_seconds))
    total = C.purchase_total("price", "quantity")
    shaped = seg.select(
        "customer_id", scans.SEG, "topic_partition", "log_offset", "log_time",
        F.concat(F.col("last_name"), F.lit(","), F.col("first_name")).alias("reward_key"),
        total.alias("purchase_total"), C.reward_points(total).alias("points"))
    scanned = scans.running_sum(shaped, ["customer_id"], topics.arrival_order(),
                                F.col("points"), "total_points")
    return scanned.select("customer_id", "reward_key", "topic_partition", "log_offset",
                          "log_time", "purchase_total", "points",
                          F.col("total_points").cast("bigint").alias("total_points"))


def reward_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's reward balance after every purchase, in arrival order."""
    return reward_totals_from(topics.read_table(spark, tables_dir, "purchases"))


def run_reward_totals(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the reward balance table and the quarantined null-card records."""
    raw = topics.read_table(spark, tables_dir, "purchases")
    return {
        "reward_totals": sinks.write_table(reward_totals_from(raw), f"{out_dir}/reward_totals"),
        "quarantine": sinks.write_table(invalid_cards(topics.distinct_records(raw)),
                                        f"{out_dir}/quarantine"),
    }


def department_is(name: str):
    return F.lower(F.col("department")) == name


def correlated_from(df: DataFrame, before_seconds: float = CORRELATION_BEFORE_SECONDS,
                    after_seconds: float = CORRELATION_AFTER_SECONDS) -> DataFrame:
    valid = valid_cards(df)
    coffee = valid.where(department_is("coffee")).select(
        "customer_id", F.col("topic_partition").alias("coffee_partition"),
        F.col("log_offset").alias("coffee_offset"), F.col("item_purchased").alias("c_item"),
        F.col("price").alias("c_price"), F.col("purchase_date").alias("c_time"))
    elec = valid.where(department_is("electronics")).select(
        "customer_id", F.col("topic_partition").alias("electronics_partition"),
        F.col("log_offset").alias("electronics_offset"), F.col("item_purchased").alias("e_item"),
        F.col("price").alias("e_price"), F.col("purchase_date").alias("e_time"))
    pairs = joins.band_join(coffee, elec, ["customer_id"], "c_time", "e_time",
                            before_seconds, after_seconds)
    return pairs.select(
        "customer_id", "coffee_partition", "coffee_offset", "electronics_partition",
        "electronics_offset",
        F.array_compact(F.array("c_item", "e_item")).alias("items_purchased"),
        (F.col("c_price") + F.col("e_price")).alias("total_amount"),
        F.col("c_time").alias("first_purchase_time"),
        F.col("e_time").alias("second_purchase_time"))


def correlated_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coffee purchases paired with the same customer's nearby electronics purchases."""
    wanted = department_is("coffee") | department_is("electronics")
    return correlated_from(valid_purchases(spark, tables_dir, wanted))


def purchase_time_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase time as epoch milliseconds, date, clock and date-time text (UTC)."""
    df = purchases(spark, tables_dir)
    return df.select("topic_partition", "log_offset",
                     C.epoch_millis("purchase_date").alias("epoch_millis"),
                     F.date_format("purchase_date", "yyyy-MM-dd").alias("purchase_day"),
                     F.date_format("purchase_date", "HH:mm:ss").alias("purchase_clock"),
                     F.date_format("purchase_date", "yyyy-MM-dd HH:mm:ss")
                     .alias("purchase_datetime"))


def routed_purchases_from(df: DataFrame) -> DataFrame:
    route = (F.when(department_is("coffee"), F.lit("coffee"))
             .when(department_is("electronics"), F.lit("electronics")))
    return (df.withColumn("route", route).where(F.col("route").isNotNull())
            .select("topic_partition", "log_offset", "customer_id", "department", "route"))


def route_purchases_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coffee and electronics purchases, labelled with their output route."""
    wanted = department_is("coffee") | department_is("electronics")
    df = topics.read_table(spark, tables_dir, "purchases").where(wanted)
    return routed_purchases_from(topics.distinct_records(df))


# Wire names of the purchase topic's JSON messages.
PURCHASE_WIRE_NAMES = {
    "first_name": "firstName", "last_name": "lastName", "customer_id": "customerId",
    "credit_card_number": "creditCardNumber", "item_purchased": "itemPurchased",
    "department": "department", "employee_id": "employeeId", "quantity": "quantity",
    "price": "price", "purchase_date": "purchaseDate", "zip_code": "zipCode",
    "store_id": "storeId",
}


def json_messages_from(df: DataFrame) -> DataFrame:
    valid = valid_cards(df)
    fields = []
    for col_name, wire in PURCHASE_WIRE_NAMES.items():
        if col_name == "credit_card_number":
            c = C.mask_card(col_name)
        elif col_name == "purchase_date":
            c = F.date_format(col_name, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
        else:
            c = F.col(col_name)
        fields.append(c.alias(wire))
    return valid.select("topic_partition", "log_offset",
                        F.lit(None).cast("string").alias("msg_key"),
                        F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
                        .alias("msg_value"))


def export_purchases_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked purchases as JSON messages with the topic's field names."""
    return json_messages_from(valid_purchases(spark, tables_dir))


def run_retail_outputs(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write masked purchases, patterns, rewards, high-value rows and quarantine.

    The input is read once and kept for the first two outputs; the others are
    derived from the stored masked table, which also cuts the lineage. Masking is idempotent, so deriving the high-value rows from masked cards
    gives the same text.
    """
    raw = purchases(spark, tables_dir).persist()
    paths = {
        "quarantine": sinks.write_table(invalid_cards(raw), f"{out_dir}/quarantine"),
        "masked": sinks.write_table(masked_from(raw), f"{out_dir}/masked"),
    }
    raw.unpersist()
    stored = spark.read.parquet(paths["masked"])
    paths["patterns"] = sinks.write_table(patterns_from(stored), f"{out_dir}/patterns")
    paths["rewards"] = sinks.write_table(reward_records_from(stored), f"{out_dir}/rewards")
    paths["high_value"] = sinks.write_table(high_value_from(stored), f"{out_dir}/high_value")
    return paths


def run_export_purchases_json(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the JSON messages (key and value columns) and the null-card quarantine."""
    raw = purchases(spark, tables_dir)
    return {"messages": sinks.write_table(json_messages_from(raw), f"{out_dir}/messages"),
            "quarantine": sinks.write_table(invalid_cards(raw), f"{out_dir}/quarantine")}


def run_route_purchases(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write coffee and electronics purchases to one folder per route, in one pass."""
    return {"routes": sinks.write_routes(route_purchases_by_department(spark, tables_dir),
                                         f"{out_dir}/routes")}
