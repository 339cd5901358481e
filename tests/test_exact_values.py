"""Hand-built rows for rules that real-looking tables seldom touch. All input is made up for the tests."""

import pytest
from pyspark.sql import functions as F

from keyline import session
from keyline.plans import catalogue, trade_topic, trading
from keyline.sources import sinks

from tables import record, write_tables


def test_a_zero_mean_gives_no_differential_and_does_not_stop_the_job(spark):
    trades = [record(0, i, i, symbol="ZERO", industry="x", sector="y", customer_id="c", purchase=True, shares=0, share_price=0.0) for i in range(22)]
    folder = write_tables(spark, {"trades": trades})
    found = trading.price_percent_differential(spark, folder).orderBy("log_offset").collect()
    assert len(found) == 22
    assert trading.stock_performance_state(spark, folder).count() == 1


@pytest.mark.parametrize("text, rating", [("4.2", 4.2), ("-1e1", -10.0), ("4.2d", None), ("NaN", None), ("n/a", None), ("5\\n", None), ("", None)])
def test_ratings_are_numbers_or_null(spark, text, rating):
    message = '{"userId": 1, "firstName": "A", "lastName": "B", "countryCode": "US", "rating": "%s", "ts": 0}' % text
    folder = write_tables(spark, {"raw_messages": [record(0, 0, 0, topic="user-profiles", msg_key="1", msg_value=message)]})
    assert catalogue.ingest_profiles_json(spark, folder).first().rating == rating


def test_a_symbol_with_a_line_end_is_rejected(spark):
    rows = spark.createDataFrame([("ABCD",), ("ABCD\n",), ("ABC",)], "symbol string")
    fails = dict(trade_topic.rules())["symbol_format"]
    assert [r[0] for r in rows.select(fails).collect()] == [False, True, True]


def test_an_empty_rerun_empties_the_table(spark, tmp_path):
    rows = spark.range(3)
    for keep in (3, 0, 2):
        sinks.write_table(rows.where(F.col("id") < keep), str(tmp_path / "t"))
        assert sinks.read_latest(spark, str(tmp_path / "t")).count() == keep


def test_job_folders_need_a_shared_folder():
    class Bare:
        class conf:
            get = staticmethod(lambda name, default=None: default)

        class sparkContext:
            getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.job_dir(Bare, "any")
