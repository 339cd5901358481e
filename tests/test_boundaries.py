"""Hand-built boundary cases: each job on a few rows whose answer is known."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keyline.functions import columns as C
from keyline.plans import beer, catalogue, retail, trading, turbines, vitals

from tables import T0, at, record, write_tables


def purchase(p, o, t, **kw):
    # Names and card numbers here are made up for the test.
    base = dict(first_name="Ann", last_name="Lee", customer_id="CU-1", employee_id="E1",
                credit_card_number="1234-5678-9012-3456", item_purchased="item",
                department="Books", quantity=1, price=1.0, purchase_date=at(t), zip_code="1",
                store_id="S1")
    base.update(kw)
    return record(p, o, t, **base)


def test_mask_card_examples(spark):
    # Made-up card numbers, in the shapes the masking rule distinguishes.
    df = spark.createDataFrame([("9123-4567-8901-2345",), ("1-2-3-4-5",), ("9123456789012345",),
                                ("1-2-3-",), ("",), (None,)], "c string")
    got = [r[0] for r in df.select(C.mask_card("c")).collect()]
    assert got == ["xxxx-xxxx-xxxx-2345", "xxxx-xxxx-xxxx-4", "xxxx", "xxxx", "xxxx", None]


def test_reward_totals_running_points_and_copies(spark):
    rows = [purchase(0, 1, 10, price=9.99, quantity=2),
            purchase(0, 1, 10, price=9.99, quantity=2),   # a copy of the same record
            purchase(1, 7, 20, price=0.99, quantity=1),
            purchase(0, 2, 30, price=5.50, quantity=3),
            purchase(0, 3, 40, credit_card_number=None, price=100.0)]
    d = write_tables(spark, {"purchases": rows})
    got = retail.reward_totals(spark, d).orderBy("log_time").collect()
    assert [(r.points, r.total_points) for r in got] == [(19, 19), (0, 19), (16, 35)]
    assert got[0].reward_key == "Lee,Ann"


def test_reward_totals_spans_many_segments(spark):
    # One customer across 40 arrival hours: the running total crosses segments.
    rows = [purchase(o % 3, o, o * 3600 + 5, price=2.0, quantity=1) for o in range(40)]
    d = write_tables(spark, {"purchases": rows})
    got = retail.reward_totals(spark, d).orderBy("log_time").collect()
    assert [r.total_points for r in got] == [2 * (i + 1) for i in range(40)]


def test_high_value_boundary(spark):
    rows = [purchase(0, 1, 1, price=5.00, quantity=3), purchase(0, 2, 2, price=5.01)]
    d = write_tables(spark, {"purchases": rows})
    assert [r.log_offset for r in retail.high_value_purchases(spark, d).collect()] == [2]


def test_correlated_purchase_bounds(spark):
    rows = [purchase(0, 1, 2000, department="Coffee", price=4.0, item_purchased="latte")]
    rows += [purchase(0, 10 + i, t, department="electronics", price=100.0, item_purchased="tv")
             for i, t in enumerate([799, 800, 2005, 2006])]
    rows += [purchase(0, 20, 2001, department=" COFFEE ", price=1.0)]
    d = write_tables(spark, {"purchases": rows})
    got = retail.correlated_purchases(spark, d).collect()
    assert sorted(r.electronics_offset for r in got) == [11, 12]
    assert {r.total_amount for r in got} == {104.0}
    assert got[0].items_purchased == ["latte", "tv"]


def test_share_volume_and_leaderboard(spark):
    def trade(o, t, sym, shares, industry):
        return record(0, o, t, symbol=sym, shares=shares, industry=industry, sector="s",
                      customer_id="c", share_price=1.0, purchase=True,
                      transaction_timestamp=at(t))
    rows = [trade(1, 1, "AAAA", 1000, "Rail"), trade(2, 2, "AAAA", 500, "Coal"),
            trade(3, 3, "BBBB", 1500, "Rail"), trade(4, 4, "CCCC", 20, "Rail")]
    d = write_tables(spark, {"trades": rows})
    vol = {r.symbol: (r.total_shares, r.industry)
           for r in trading.share_volume_by_symbol(spark, d).collect()}
    assert vol["AAAA"] == (1500, "Rail")
    board = trading.industry_leaderboard(spark, d).collect()
    assert board[0].leaderboard == "1)AAAA:1,500 2)BBBB:1,500 3)CCCC:20 "


def trade_row(o, t, price, shares=100, sym="ABCD", part=0):
    return record(part, o, t, symbol=sym, shares=shares, share_price=price, industry="i",
                  sector="s", customer_id="c", purchase=True, transaction_timestamp=at(t))


def test_moving_average_and_differential_example(spark):
    prices = [100.0] * 20 + [110.0, 90.0]
    # Arrival spread over many hours so the last-20 window crosses segments.
    rows = [trade_row(i, i * 1800, p) for i, p in enumerate(prices)]
    d = write_tables(spark, {"trades": rows})
    ma = trading.price_moving_average(spark, d).orderBy("log_offset").collect()
    assert [r.moving_average for r in ma[18:22]] == [None, 100.0, 100.5, 100.0]
    pd_ = trading.price_percent_differential(spark, d).orderBy("log_offset").collect()
    diffs = [r.price_differential for r in pd_[18:22]]
    assert diffs[:3] == [0.0, 0.0, pytest.approx(10.0)]
    assert diffs[3] == pytest.approx(-10.447761, abs=1e-6)


def test_stock_alert_ticks(spark):
    prices = [100.0] * 20 + [110.0, 90.0]
    rows = [trade_row(i, i * 60, p) for i, p in enumerate(prices)]
    rows[21]["log_time"] = at(2 * 3600 + 10)   # the fall arrives after the next tick
    d = write_tables(spark, {"trades": rows})
    alerts = trading.stock_alerts(spark, d).collect()
    ticks = sorted(r.tick for r in alerts)
    assert ticks == [T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=2)]
    assert all(r.current_price == 110.0 for r in alerts)
    state = trading.stock_performance_state(spark, d).collect()[0]
    assert state.current_price == 90.0 and len(state.share_price_lookback) == 20


def test_snapshot_prefixes(spark):
    d = write_tables(spark, {"trades": [trade_row(1, 10, 5.0)]})
    fwd = trading.forward_with_prefix(spark, d).collect()
    assert fwd[0].out_key == "new-ABCD"
    snaps = trading.symbol_snapshots_arrival_time(spark, d).collect()
    assert [(r.tick, r.store_key) for r in snaps] == [(T0 + dt.timedelta(hours=1),
                                                       "[NEXT-KEY]ABCD")]
    ev = trading.symbol_snapshots_event_time(spark, d).collect()
    assert [(r.tick, r.symbol) for r in ev] == [(T0 + dt.timedelta(hours=1), "ABCD")]


def test_cogroup_needs_both_sides(spark):
    trades = [trade_row(1, 10, 5.0, sym="AAAA"), trade_row(2, 4000, 6.0, sym="AAAA")]
    clicks = [record(0, 1, 20, symbol="AAAA", link="a", click_time=at(20)),
              record(0, 2, 30, symbol="BBBB", link="b", click_time=at(30))]
    d = write_tables(spark, {"trades": trades, "link_clicks": clicks})
    got = trading.cogroup_clicks_trades(spark, d).orderBy("tick").collect()
    assert [(r.symbol, len(r.clicks), len(r.trades)) for r in got] == [("AAAA", 1, 1),
                                                                        ("AAAA", 1, 2)]


def test_ticker_asof_join_example(spark):
    ticker = [record(0, 1, 10, symbol="X", price=1.0), record(0, 2, 20, symbol="X", price=2.0),
              record(0, 3, 30, symbol="X", price=None)]
    trades = [trade_row(10 + i, t, 9.0, sym="X") for i, t in enumerate([5, 10, 25, 35])]
    d = write_tables(spark, {"trades": trades, "ticker_prices": ticker})
    got = sorted((r.log_offset, r.ticker_price)
                 for r in trading.trades_with_ticker_price(spark, d).collect())
    assert got == [(11, 1.0), (12, 2.0)]


def test_latest_ticker_and_changes(spark):
    rows = [record(0, 1, 1, symbol="A", price=1.0), record(0, 2, 2, symbol="B", price=2.0),
            record(0, 3, 3, symbol="A", price=3.0), record(0, 4, 4, symbol="B", price=None)]
    d = write_tables(spark, {"ticker_prices": rows})
    assert [(r.symbol, r.price) for r in trading.latest_ticker_prices(spark, d).collect()] == [
        ("A", 3.0)]
    log = {r.log_offset: (r.old_price, r.is_delete)
           for r in trading.ticker_change_log(spark, d).collect()}
    assert log == {1: (None, False), 2: (None, False), 3: (1.0, False), 4: (2.0, True)}


def test_sessions_gap_rule(spark):
    rows = [trade_row(i, t, 1.0) for i, t in enumerate([0, 15, 30.001])]
    d = write_tables(spark, {"trades": rows})
    got = sorted((r.session_start, r.session_end, r.trade_count)
                 for r in trading.trade_sessions(spark, d).collect())
    assert got == [(at(0), at(15), 2), (at(30.001), at(30.001), 1)]


def test_sessions_merge_across_hours(spark):
    # One long session of trades 10 s apart over three hours.
    rows = [trade_row(i, i * 10, 1.0) for i in range(1100)]
    d = write_tables(spark, {"trades": rows})
    got = trading.trade_sessions(spark, d).collect()
    assert [(r.trade_count, r.session_end) for r in got] == [(1100, at(10990))]


def test_sliding_minute_counts_ties(spark):
    rows = [trade_row(i, t, 1.0) for i, t in enumerate([0, 30, 60, 60, 121])]
    d = write_tables(spark, {"trades": rows})
    got = {r.log_offset: r.trades_last_minute
           for r in trading.trades_sliding_minute(spark, d).collect()}
    assert got == {0: 1, 1: 2, 2: 4, 3: 4, 4: 1}


def pulse(part, off, patient, seconds, topic="pulse-events", **kw):
    text = (T0 + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"
    return record(part, off, off, topic=topic, patient_id=patient, time_stamp=text, **kw)


def test_late_pulse_example(spark):
    rows = [pulse(0, i, 1, s) for i, s in enumerate([10, 64, 20, 65, 30])]
    d = write_tables(spark, {"vital_signs": rows})
    late = {r.log_offset: r.is_late for r in vitals.late_pulse_split(spark, d).collect()}
    assert late == {0: False, 1: False, 2: False, 3: False, 4: True}


def test_high_pulse_threshold_and_fever_join(spark):
    rows = [pulse(0, i, 1, 0.5 * i) for i in range(101)]           # 101 beats in minute 0
    rows += [pulse(1, i, 2, 0.5 * i) for i in range(100)]          # 100 beats: not high
    rows += [pulse(2, 500, 1, 200)]                                 # closes minute 0
    rows += [pulse(3, 600, 1, 60, topic="body-temp-events", temperature=37.6, unit="C"),
             pulse(3, 601, 1, 61, topic="body-temp-events", temperature=37.5, unit="C")]
    d = write_tables(spark, {"vital_signs": rows})
    high = vitals.high_pulse(spark, d).collect()
    assert [(r.patient_id, r.bpm) for r in high] == [(1, 101)]
    alerts = vitals.vital_alerts(spark, d).collect()
    assert [(r.temp_offset, r.body_temp.temperature) for r in alerts] == [(600, 37.6)]


def test_repair_times_borrow_and_quarantine(spark):
    rows = [pulse(0, 1, 1, 100), pulse(0, 2, 1, 0), pulse(0, 0, 1, 50)]
    rows[1]["time_stamp"] = "yesterday"
    rows[2]["time_stamp"] = ""   # first in its partition: nothing to borrow
    d = write_tables(spark, {"vital_signs": rows})
    got = {r.log_offset: (r.event_time, r.repaired)
           for r in vitals.repair_vital_times(spark, d).collect()}
    assert got == {1: (at(100), False), 2: (at(100), True)}


def turbine(o, t, topic, wind, power, kind, turbine_id=1):
    text = (T0 + dt.timedelta(seconds=t)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return record(0, o, t, topic=topic, turbine_id=turbine_id, state_time=text,
                  wind_speed_mph=wind, power=power, state_type=kind)


def test_shutdown_and_twins(spark):
    rows = [turbine(1, 1, "reported-state-events", 65.0, "ON", "REPORTED"),
            turbine(2, 2, "reported-state-events", 65.1, "ON", "REPORTED"),
            turbine(3, 3, "reported-state-events", 80.0, "OFF", "REPORTED"),
            turbine(4, 4, "reported-state-events", None, "ON", "REPORTED")]
    d = write_tables(spark, {"turbine_states": rows})
    counts = {}
    for r in turbines.shutdown_signals(spark, d).collect():
        counts[r.log_offset] = counts.get(r.log_offset, 0) + 1
    assert counts == {1: 1, 2: 2, 3: 1, 4: 1}
    d2 = write_tables(spark, {"turbine_states": [
        turbine(1, 1, "reported-state-events", 70.0, "ON", "REPORTED")]})
    twins = turbines.digital_twins(spark, d2).orderBy("pos").collect()
    assert twins[0].desired is None and twins[0].reported.power == "ON"
    assert twins[1].desired.power == "OFF" and twins[1].reported.power == "ON"


def test_twin_expiry_and_age(spark):
    now = 30 * 86400
    rows = [turbine(1, now - 6 * 86400 - 23 * 3600, "reported-state-events", 1.0, "ON",
                    "REPORTED", turbine_id=1),
            turbine(2, now - 7 * 86400, "reported-state-events", 1.0, "ON", "REPORTED",
                    turbine_id=2),
            turbine(3, now, "desired-state-events", 1.0, "ON", "DESIRED", turbine_id=3)]
    d = write_tables(spark, {"turbine_states": rows})
    left = sorted(r.turbine_id for r in turbines.twin_expiry(spark, d).collect())
    assert left == [1, 3]
    ages = {r.turbine_id: r.age_days for r in turbines.twin_report_age(spark, d).collect()}
    assert ages == {1: 6, 2: 7}


def msg(topic, o, t, key, value, part=0):
    return record(part, o, t, topic=topic, msg_key=key, msg_value=value)


def test_profile_sentence_and_quarantine(spark):
    # Made-up profiles; the second message is deliberately truncated.
    rows = [msg("user-profiles", 1, 1, "u1",
                '{"userId":"u1","firstName":"Alice","lastName":"Smith","countryCode":"GB",'
                '"rating":"4.2","ts":1}'),
            msg("user-profiles", 2, 2, "u2", '{"userId":"u2",'),
            msg("user-profiles", 3, 3, "u3", '{"userId":"u3","FirstName":"X","rating":"n/a"}')]
    d = write_tables(spark, {"raw_messages": rows})
    got = {r.log_offset: r.description for r in catalogue.describe_profiles(spark, d).collect()}
    assert got == {1: "Alice SMITH from GB has a rating of 4.2 stars. Good", 3: None}


def test_countries_delimited_and_table(spark):
    rows = [msg("country-csv", 1, 1, "AU", "Au, Australia"), msg("country-csv", 2, 2, "X", "X"),
            msg("country-csv", 3, 3, "FR", "FR, France"), msg("country-csv", 4, 4, "FR", None)]
    d = write_tables(spark, {"raw_messages": rows})
    got = [tuple(r)[2:] for r in catalogue.ingest_countries_delimited(spark, d).collect()]
    assert sorted(got) == [("AU", "Au", " Australia"), ("FR", "FR", " France")]
    table = [tuple(r) for r in catalogue.country_table(spark, d).collect()]
    assert table == [("AU", "Au", " Australia")]


def test_posts_normalized(spark):
    # Made-up posts.
    rows = [msg("crypto-tweets", 1, 1, None, '{"Id":1,"Lang":"en","Retweet":false,"Text":"hi"}'),
            msg("crypto-tweets", 2, 2, None, '{"Id":2,"Lang":"es","Text":"hola"}'),
            msg("crypto-tweets", 3, 3, None, '{"Id":3,"Lang":"en","Retweet":true,"Text":"x"}')]
    d = write_tables(spark, {"raw_messages": rows})
    got = {r.id: r.text for r in catalogue.normalize_posts(spark, d).collect()}
    assert got == {1: "hi", 2: "translatehola"}
    enc = catalogue.encode_posts_upper_camel(catalogue.ingest_posts_upper_camel(spark, d))
    back = spark.read.json(enc.select("msg_value").rdd.map(lambda r: r[0])).collect()
    assert {r.Id for r in back} == {1, 2, 3}


def test_season_change_example_and_title_asof(spark):
    titles = [msg("titles", 1, 100, "7", '{"id":7,"title":"Old","onSchedule":true}'),
              msg("titles", 2, 5000, "7", '{"id":7,"title":"New","onSchedule":true}')]
    change = ('{"uuid":"u","titleId":7,"changeType":"season_length",'
              '"before":{"seasonId":1,"episodeCount":10},"after":{"seasonId":null,'
              '"episodeCount":12},"createdAt":"Mar 2, 2026, 1:00:00 AM"}')
    rows = titles + [msg("production-changes", 3, 3700, "7", change)]
    d = write_tables(spark, {"raw_messages": rows})
    ch = catalogue.season_length_changes(spark, d).collect()[0]
    assert (ch.season_id, ch.old_episode_count, ch.new_episode_count) == (1, 10, 12)
    enriched = catalogue.season_changes_with_titles(spark, d).collect()
    assert [r.title for r in enriched] == ["Old"]


def test_catalogue_time_pattern(spark):
    df = spark.createDataFrame([("Jan 5, 2023, 1:02:03 PM",), ("Jan 5, 2023, 1:02:03 PM",),
                                ("2023-01-05",)], "t string")
    got = [r[0] for r in df.select(C.parse_catalogue_time("t")).collect()]
    assert got == [dt.datetime(2023, 1, 5, 13, 2, 3)] * 2 + [None]


def test_beer_routes(spark):
    rows = [record(0, 1, 1, currency="EURO", total_sale=100.0, number_cases=1, beer_type="a"),
            record(0, 2, 2, currency="POUNDS", total_sale=100.0, number_cases=1, beer_type="a"),
            record(0, 3, 3, currency="DOLLARS", total_sale=10.005, number_cases=1, beer_type="a"),
            record(0, 4, 4, currency="euro", total_sale=1.0, number_cases=1, beer_type="a")]
    d = write_tables(spark, {"beer_orders": rows})
    got = {r.log_offset: (r.route, r.total_sale)
           for r in beer.route_beer_orders(spark, d).collect()}
    assert got == {1: ("international", 91.74), 2: ("international", 77.35),
                   3: ("domestic", 10.005)}


def test_currency_rounding_uses_exact_binary_value(spark):
    df = spark.createDataFrame([(2.675 * 1.09, "EURO")], "a double, c string")
    exact = 2.675 * 1.09 / 1.09
    expected = float(f"{exact:.2f}")
    assert df.select(C.convert_to_dollars("a", "c")).first()[0] == expected
