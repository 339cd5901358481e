"""Small hand-built cases for positions, gains, news, loyalty, trips and the message intake."""

import random
from collections import deque

import pytest

from keyline.plans import portfolios

from tables import at, record, write_tables

MINUTE = 60


def trade(offset, purchase, shares, price, symbol="AAAA", customer="CU-1", second=None, **more):
    second = offset if second is None else second
    return record(0, offset, second, symbol=symbol, customer_id=customer, purchase=purchase, shares=shares, share_price=price,
                  transaction_timestamp=at(second), industry="Toys", **more)


def test_position_and_gain_of_a_customer(spark):
    rows = [trade(0, True, 100, 10.0), trade(1, False, 40, 12.0), trade(2, True, 5, None), trade(3, True, 5, 1.0, symbol="BBBB")]
    tables = write_tables(spark, {"trades": rows + rows[:1], "ticker_prices": [record(0, 0, 0, symbol="AAAA", price=11.0)],
                                  "account_names": [record(0, 0, 0, customer_id="CU-1", full_name="Old, Name"), record(0, 1, 1, customer_id="CU-1")]})
    found = {r.symbol: tuple(r)[2:] for r in portfolios.customer_positions(spark, tables).collect()}
    assert found == {"AAAA": (None, 60, 1000, 480, 11, 660, 140), "BBBB": (None, 5, 5, 0, None, None, None)}


def matched_by_queue(trades):
    """Gains by a plain queue of buys for each customer and symbol."""
    held, out = {}, []
    for t in trades:
        queue = held.setdefault((t["customer_id"], t["symbol"]), deque())
        if t["purchase"]:
            queue.append([t["log_offset"], t["shares"], t["share_price"]])
            continue
        left = t["shares"]
        while left and queue:
            taken = min(left, queue[0][1])
            out.append((t["log_offset"], queue[0][0], taken, taken * (t["share_price"] - queue[0][2])))
            left, queue[0][1] = left - taken, queue[0][1] - taken
            if not queue[0][1]:
                queue.popleft()
        if left:
            out.append((t["log_offset"], None, left, None))
    return out


def test_sales_take_the_earliest_shares_held(spark, monkeypatch):
    monkeypatch.setattr(portfolios, "MATCHED_SHARES", 50)  # many segments for one customer
    example = [trade(0, True, 100, 10.0), trade(1, True, 50, 12.0), trade(2, False, 120, 15.0), trade(3, False, 60, 11.0)]
    chance = random.Random(5)
    many = [trade(10 + i, chance.random() < 0.5, chance.randint(1, 40), float(chance.randint(1, 9)), chance.choice(["CCCC", "DDDD"]),
                  customer="CU-2", second=i * 700) for i in range(400)]
    tables = write_tables(spark, {"trades": example + many + many[:50]})
    found = [(r.sale_offset, r.buy_offset, r.matched_shares, r.gain) for r in portfolios.realized_gains(spark, tables).collect()]
    assert {r for r in found if r[0] < 10} == {(2, 0, 100, 500.0), (2, 1, 20, 60.0), (3, 1, 30, -30.0), (3, None, 30, None)}
    assert sorted(found, key=repr) == sorted(matched_by_queue(example + many), key=repr)


def test_prices_around_a_headline(spark):
    hour = 3600
    rows = [trade(0, True, 1, 99.0, second=9 * hour - 1), trade(1, True, 3, 10.0, second=9 * hour), trade(2, True, 2, 11.0, second=10 * hour),
            trade(3, True, 7, 50.0, "BBBB", second=11 * hour - 1), trade(4, True, 7, 50.0, second=11 * hour)]
    news = [record(0, 0, 10 * hour, industry="Toys", headline="h"), record(0, 1, 10 * hour, industry="Toys"), record(0, 2, 0, industry="Tea", headline="quiet")]
    found = {r.log_offset: tuple(r)[4:] for r in portfolios.news_impact(spark, write_tables(spark, {"trades": rows, "industry_news": news})).collect()}
    assert found == {0: (3, 9, pytest.approx(10)), 2: (0, 0, None)}


def test_many_headlines_share_running_sums(spark):
    rows = [trade(i, True, 1 + i % 7, 5.0 + i % 11, symbol=f"S{i % 5}", second=i * 97 % 30_000) for i in range(300)]
    news = [record(0, i, i * 613 % 30_000, industry="Toys", headline="h") for i in range(60)]
    report = portfolios.news_impact(spark, write_tables(spark, {"trades": rows, "industry_news": news}))
    # The one join carries the last cut of an hour into the next; headlines are not joined with trades.
    assert report._jdf.queryExecution().executedPlan().toString().count("Join ") == 1
    want = {}
    for headline in news:
        moment, sums = headline["log_time"], {}
        for row in rows:
            side = (row["transaction_timestamp"] - moment).total_seconds() // 3600
            if side in (-1, 0):
                shares, value = sums.get((row["symbol"], side), (0, 0))
                sums[row["symbol"], side] = shares + row["shares"], value + row["shares"] * row["share_price"]
        mean = {key: value / shares for key, (shares, value) in sums.items()}
        changes = [(mean[s, 0] / mean[s, -1] - 1) * 100 for s, side in mean if side == 0 and (s, -1) in mean]
        volumes = [sum(shares for (_, at_side), (shares, _) in sums.items() if at_side == side) for side in (-1, 0)]
        want[headline["log_offset"]] = *volumes, pytest.approx(sum(changes) / len(changes)) if changes else None
    assert {r.log_offset: tuple(r)[4:] for r in report.collect()} == want


def bought(offset, minute, item, customer="c", department="Toys", card="1111-2222-3333-4444", price=1.5, log_minute=None):
    return record(0, offset, (minute if log_minute is None else log_minute) * MINUTE, customer_id=customer, item_purchased=item, department=department,
                  credit_card_number=card, price=price, quantity=2, purchase_date=at(minute * MINUTE), first_name="A", last_name=f"B{offset}")
