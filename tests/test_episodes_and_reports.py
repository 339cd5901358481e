"""Small hand-built cases for episodes, viewing reports and the report of new clicks and trades."""

import json

from keyline.plans import catalogue, trading, turbines
from keyline.plans.turbines import REPORTED_TOPIC

from tables import at, record, write_tables


def reports(turbine, *states, every=1, start=0, topic=REPORTED_TOPIC):
    return [record(turbine, i, start + i * every, topic=topic, turbine_id=turbine, state_time="x", wind_speed_mph=wind, power=power, state_type="REPORTED")
            for i, (wind, power) in enumerate(states)]


def test_episodes_open_and_end(spark):
    rows = reports(1, (70.0, "ON"), (50.0, "ON"), (80.0, "ON"), (90.0, "OFF"), (66.0, "ON"))
    rows += reports(2, (90.0, "OFF"), (None, "ON"), (65.0, "ON"), (99.0, "on"))
    # One busy turbine whose episodes run over many hours, and copies.
    rows += reports(3, *[(70.0 + i, "ON") for i in range(9)], (1.0, "OFF"), (1.0, "OFF"), (71.0, "ON"), every=5000)
    tables = write_tables(spark, {"turbine_states": rows + rows[:7]})
    found = {(r.start_partition, r.start_offset): tuple(r)[2:] for r in turbines.shutdown_episodes(spark, tables).collect()}
    assert found == {
        (1, 0): (1, at(0), at(3), 2, 80.0), (1, 4): (1, at(4), None, 1, 66.0),
        (3, 0): (3, at(0), at(45000), 9, 78.0), (3, 11): (3, at(55000), None, 1, 71.0)}
    orders = turbines.shutdown_signals(spark, tables).where("pos = 1").count()
    assert orders == sum(row[3] for row in found.values())


def watch(topic, offset, session, title, second):
    created = f"Mar 2, 2026, {1 + second // 3600}:{second // 60 % 60:02d}:{second % 60:02d} AM"
    value = {"sessionId": session, "titleId": title, "createdAt": created}
    return record(0, offset, offset, topic=topic, msg_key=str(session), msg_value=json.dumps(value))


def test_each_start_takes_the_first_end_before_the_next_start(spark):
    starts = [watch("watch-starts", i, *row) for i, row in enumerate([
        (7, "5", 0), ("7", 5, 100), (8, None, 0), (8, None, 0), ("x", 5, 0), (9, 6, 0), (9, 6, 7300)])]
    ends = [watch("watch-ends", i, *row) for i, row in enumerate([(7, 9, 40), (7, 9, 60), (7, 9, 130), (8, 9, 0), ("x", 5, 1), (9, 6, 7300)])]
    title = record(0, 0, 0, topic="titles", msg_key="5", msg_value='{"id": 5, "title": "Five", "onSchedule": true}')
    bad = record(0, 99, 0, topic="watch-starts", msg_key="1", msg_value="{cut")
    tables = write_tables(spark, {"raw_messages": [*starts, *ends, title, bad, starts[0]]})
    found = {r.title_id: (r.title, r.started, r.finished, r.watch_seconds) for r in catalogue.title_watch_report(spark, tables).collect()}
    assert found == {5: ("Five", 3, 2, 70), None: (None, 2, 2, 0), 6: (None, 2, 1, 0)}


def test_new_clicks_and_trades_come_once(spark):
    minute = 60
    clicks = [record(0, i, t * minute, symbol="AAAA", link="l", click_time=at(0)) for i, t in enumerate([10, 70, 180])]
    trades = [record(0, 0, 80 * minute, symbol="AAAA", shares=1, customer_id="CU-1"), record(0, 1, 0, symbol="BBBB", shares=1, customer_id="CU-1")]
    tables = write_tables(spark, {"link_clicks": clicks + clicks[:1], "trades": trades})
    found = trading.cogroup_clicks_trades_capped(spark, tables).collect()
    hours = {(r.kind, r.log_offset): (r.tick - at(0)).total_seconds() / 3600 for r in found}
    assert hours == {("click", 0): 2, ("click", 1): 2, ("trade", 0): 2, ("click", 2): 4} and len(found) == 4
    # A symbol's rows up to a tick are what the repeated lists hold there.
    for row in trading.cogroup_clicks_trades(spark, tables).collect():
        assert len(row.clicks) == sum(r.kind == "click" and r.tick <= row.tick for r in found)
        assert len(row.trades) == sum(r.kind == "trade" and r.tick <= row.tick for r in found)
