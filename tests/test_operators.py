"""Decoders, stored tables and sinks on small hand-built frames."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from keyline.plans import retail, trade_topic
from keyline.sources import decode, sinks

from tables import record, write_tables


def test_decode_quarantine_and_fail(spark):
    # Made-up message values: one good object, one truncated, one array.
    df = spark.createDataFrame([('{"a": 1}',), ('{"a": ',), ('[1]',)], "msg_value string") \
        .withColumn("topic_partition", F.lit(0)).withColumn("log_offset", F.monotonically_increasing_id())
    dec = decode.decode_json(df, "a INT")
    good, bad = decode.split_decoded(dec)
    assert good.count() == 1 and bad.count() == 2
    good_fail, _ = decode.split_decoded(dec, on_error="fail")
    with pytest.raises(Exception):
        good_fail.collect()


def test_append_batch_is_idempotent(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="batch-"), "t")
    df = spark.range(3)
    sinks.append_batch(df, path, 0)
    sinks.append_batch(df, path, 1)
    sinks.append_batch(df, path, 1)          # a re-executed batch
    assert spark.read.parquet(path).count() == 6


def test_upsert_reruns_add_nothing(spark):
    rows = [record(0, i, i, symbol="ABCD", shares=1) for i in range(5)]
    d = write_tables(spark, {"trades": rows + rows[:2]})
    table = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "t")
    out = trade_topic.upsert_trade_records(spark, d, table)
    assert out.count() == 5
    batch = spark.read.parquet(os.path.join(d, "trades.parquet"))
    trade_topic.upsert_records(spark, batch, table, "again")
    trade_topic.upsert_records(spark, batch, table, "again")
    assert spark.read.parquet(table).count() == 5


def test_replay_from_offsets(spark):
    rows = [record(p, o, o, symbol="ABCD", shares=1) for p in (0, 1) for o in range(4)]
    d = write_tables(spark, {"trades": rows})
    got = trade_topic.replay_from_offset(spark, d, {0: 2}, "latest").collect()
    assert sorted((r.topic_partition, r.log_offset) for r in got) == [(0, 2), (0, 3)]
    got = trade_topic.replay_from_offset(spark, d, {0: 3}, "earliest").collect()
    assert len(got) == 5


def test_export_json_round_trip(spark):
    # Made-up purchase with a non-ASCII name and a missing zip code.
    row = record(0, 1, 1, first_name="Zoë", last_name="Ng", customer_id="CU-1",
                 credit_card_number="1111-2222-3333-4444", item_purchased="tv",
                 department="Electronics", employee_id="E", quantity=2, price=3.5,
                 purchase_date=None, zip_code=None, store_id="S")
    d = write_tables(spark, {"purchases": [row]})
    msg = json.loads(retail.export_purchases_json(spark, d).first().msg_value)
    assert msg["firstName"] == "Zoë" and msg["creditCardNumber"] == "xxxx-xxxx-xxxx-4444"
    assert "zipCode" not in msg and msg["quantity"] == 2 and msg["price"] == 3.5


def test_hopping_windows_copy_rows_only_after_the_shuffle(spark):
    from pyspark.sql import functions as F
    from keyline.operators import windows
    rows = spark.range(3).select((F.col("id") % 1).alias("k"), F.timestamp_seconds(F.col("id") * 20).alias("t"))
    counts = windows.windowed_counts(rows, ["k"], "t", 60, 30)
    found = {(r.window_start.timestamp(), r["count"]) for r in counts.select(F.col("window_start"), "count").collect()}
    assert sorted(n for _, n in found) == [1, 2, 3]
    plan = counts._jdf.queryExecution().executedPlan().toString()  # from the last operator down
    assert plan.index("Generate") < plan.index("Exchange")


def test_sessions_read_their_rows_once(spark):
    from keyline.operators import windows
    times = [0, 5, 5, 20, 36, 3590, 3601, 3610, 7195, 7205, 9000, 10795, 10810, 10826]
    rows = spark.createDataFrame([(k, t) for k in ("a", None) for t in times], "k string, s long").withColumn("t", F.timestamp_seconds("s"))
    found = windows.sessions(rows, ["k"], "t", 15)
    got = found.select("k", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "event_count").collect()
    runs = [(0, 20, 4), (36, 36, 1), (3590, 3610, 3), (7195, 7205, 2), (9000, 9000, 1), (10795, 10810, 2), (10826, 10826, 1)]
    assert sorted(map(tuple, got), key=str) == sorted([(k, *run) for k in ("a", None) for run in runs], key=str)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Union" not in plan and plan.count("Sort [") == 2
