"""Reports against results worked out by hand on small shops made up for the tests."""

import datetime
from collections import Counter
from decimal import Decimal

from builders import make_tables, typed
from orderlens import schemas
from orderlens.operators import baskets, churn, demand, prices, returning, revenue


def money(text):
    return None if text is None else Decimal(text)


def result(df):
    return [tuple(r) for r in df.collect()]


def changes(spark, rows):
    return spark.createDataFrame(typed(rows, date_cols=(1,), money_cols=(2,)), schemas.PRICE_CHANGES)


PRICED = [(1, "A", "X", 10), (2, "B", "X", None), (3, "C", "X", 7)]
DATED = [(1, None, "2024-01-05"), (2, None, "2024-01-20"), (3, None, "2024-02-01"), (4, None, None)]
SOLD = [(1, 1, 1, 2), (2, 2, 1, 1), (3, 3, 1, 3), (4, 4, 1, 1), (5, 2, 2, 4), (6, 3, 3, None), (7, 1, 3, 1)]


def test_revenue_at_sale_price(spark):
    t = make_tables(spark, [], PRICED, DATED, SOLD)
    rows = [
        (1, "2024-01-10", 8), (1, "2024-01-10", 8), (1, "2024-02-01", None), (1, "2024-02-02", 99),
        (2, "2024-01-20", 5), (3, "2024-03-01", 1), (77, "2023-01-01", 3),
    ]
    # order 1 predates all changes; the change without a price leaves 8 valid on 1 February
    assert result(prices.monthly_revenue_at_sale_price(t, changes(spark, rows))) == [
        (None, money("10.00"), money("10.00"), money("0.00")),
        ("2024-01", money("55.00"), money("37.00"), money("18.00")),
        ("2024-02", money("24.00"), money("30.00"), money("-6.00")),
    ]
    same = prices.monthly_revenue_at_sale_price(t, changes(spark, []))
    assert [r[1] for r in result(same)] == [r[1] for r in result(revenue.monthly_revenue(t))]


def test_regions_tell_missing_places_from_subtotals(spark):
    people = [(1, "A", "Oslo", "N", None), (2, "B", None, "N", None), (3, "C", "Oslo", None, None), (4, "D", None, None, None)]
    orders = [(1, 1, "2024-01-01"), (2, 1, None), (3, 2, "2024-01-01"), (4, 3, "2024-01-01"), (5, 9, "2024-01-01")]
    t = make_tables(spark, people, [(1, "A", "X", 10), (2, "B", "X", None)], orders,
                    [(1, 1, 1, 1), (2, 2, 1, 2), (3, 3, 2, 1), (4, 4, 1, 4), (5, 5, 1, 9), (5, 5, 1, 9)])
    assert Counter(result(revenue.revenue_by_region(t))) == Counter([
        ("city", "N", "Oslo", 1, 2, money("30.00")),
        ("city", "N", None, 1, 1, None),
        ("city", None, "Oslo", 1, 1, money("40.00")),
        ("state", "N", None, 2, 3, money("30.00")),
        ("state", None, None, 1, 1, money("40.00")),
        ("total", None, None, 3, 4, money("70.00")),
    ])
    assert result(revenue.revenue_by_region(t.with_table("order_items", t.order_items.limit(0)))) == []


def test_products_bought_together(spark):
    # baskets {1,2}, {1,2}, {1}, {3}: 2 baskets hold both 1 and 2, and 2 * 4 / (3 * 2) = 4/3
    t = make_tables(spark, [], [(p, "P", "X", 1) for p in (1, 2, 3)], [(o, None, None) for o in (1, 2, 3, 4)],
                    [(1, 1, 1, 1), (2, 1, 2, 1), (3, 2, 2, 5), (4, 2, 1, 0), (5, 2, 1, 3), (6, 3, 1, 1), (7, 4, 3, 1), (8, 4, 9, 1)])
    ((a, b, n, lift),) = result(baskets.products_bought_together(t))
    assert (a, b, n, round(lift, 4)) == (1, 2, 2, 1.3333)


def test_baskets_larger_than_a_block_lose_no_pair(spark):
    held = spark.createDataFrame([(o, p) for o, n in ((1, 40), (2, 3), (3, 1)) for p in range(n)], "order_id long, product_id long")
    found = Counter(result(baskets.basket_pairs(held, block=7)))
    assert found == Counter((a, b) for n in (40, 3, 1) for a in range(n) for b in range(a + 1, n))


def shop_with_leavers(spark, after=()):
    """Sixty customers who buy monthly; every third stops at a different time."""
    orders = []
    for customer in range(60):
        last = 24 if customer % 3 else 6 + customer // 4
        orders += [(customer, datetime.date(2022, 7, 1) + datetime.timedelta(days=30 * m + customer % 20)) for m in range(last)]
    orders += list(after)
    rows = [(i, c, str(d)) for i, (c, d) in enumerate(orders)]
    return make_tables(spark, [(c, "N", None, None, None) for c in range(60)], [(1, "A", "X", 1)], rows,
                       [(i, i, 1, 1) for i in range(len(rows))])


def test_churn_is_learnt_from_earlier_outcomes_only(spark):
    stays = [(c, datetime.date(2024, 7, 20)) for c in range(60) if c % 3]
    seen = {r.customer_id: r for r in churn.churn_prediction(shop_with_leavers(spark, stays), "2024-06-25").collect()}
    assert {c for c, r in seen.items() if r.churned} == {c for c in range(60) if c % 3 == 0}
    assert min(seen[c].churn_probability for c in range(0, 60, 3)) > max(r.churn_probability for c, r in seen.items() if c % 3)
    unseen = churn.churn_prediction(shop_with_leavers(spark), "2024-06-25").collect()
    assert all(r.churned and abs(r.churn_probability - seen[r.customer_id].churn_probability) < 1e-9 for r in unseen)


def test_churn_without_earlier_cases(spark):
    t = make_tables(spark, [(1, "A", None, None, None)], [(1, "A", "X", 1)], [(1, 1, "2024-06-01"), (2, 1, None)], [(1, 1, 1, 1), (2, 2, 1, 1)])
    assert result(churn.churn_prediction(t, "2024-06-30")) == [(1, True, 0.5)]
    assert result(churn.churn_prediction(t, "2024-05-30")) == []


def days_of(*days):
    return [(i, customer, day) for i, (customer, day) in enumerate(days)]


def shop(spark, orders, customers=4, price=10):
    people = [(c, "N", None, None, None) for c in range(1, customers)]
    return make_tables(spark, people, [(1, "A", "X", price)], orders, [(i, i, 1, 1) for i, _, _ in orders])


def date(text):
    return datetime.date.fromisoformat(text)


def test_buying_spells_end_after_sixty_days(spark):
    # 60 days after 1 January is 1 March in the leap year 2024, and 61 days after that is 1 May
    orders = days_of((1, "2024-01-01"), (1, "2024-03-01"), (1, "2024-03-01"), (1, "2024-05-01"), (1, None), (2, "2023-03-01"), (2, "2023-04-30"), (9, "2024-01-01"))
    got = result(returning.customer_buying_spells(shop(spark, orders)))
    assert Counter(got) == Counter([
        (1, date("2024-01-01"), date("2024-03-01"), 3, money("30.00")), (1, date("2024-05-01"), date("2024-05-01"), 1, money("10.00")),
        (2, date("2023-03-01"), date("2023-04-30"), 2, money("20.00")),
    ])


def test_time_to_next_purchase(spark):
    # cases that end after 2 and 5 days, and one that stays open for 3
    orders = days_of((1, "2024-01-01"), (1, "2024-01-03"), (1, "2024-01-20"), (2, "2024-01-01"), (2, "2024-01-01"), (2, "2024-01-06"), (3, "2024-01-07"), (3, "2024-01-12"))
    got = result(returning.time_to_next_purchase(shop(spark, orders), "2024-01-10"))
    assert [(*r[:3], round(r[3], 4)) for r in got] == [(2, 3, 1, 0.6667), (5, 1, 1, 0.0)]


def test_revenue_change_drivers(spark):
    # customer 1 buys in January, twice in February and once in May; 2 in January and May; 9 is not registered
    orders = days_of((1, "2024-01-01"), (2, "2024-01-02"), (1, "2024-02-01"), (1, "2024-02-02"), (9, "2024-02-02"), (1, "2024-05-01"), (2, "2024-05-01"), (3, "2024-05-01"), (3, None))
    got = result(returning.revenue_change_drivers(shop(spark, orders)))
    assert [(r[0], *map(int, r[1:])) for r in sorted(got)] == [
        ("2024-01", 20, 20, 0, 0, 0, 0, 0), ("2024-02", 10, 0, 0, 10, 0, -10, 10), ("2024-05", 0, 10, 10, 0, -10, 0, -10),
    ]


def test_demand_forecast_looks_back_only(spark):
    past = [(None, f"20{y}-{m:02d}-15") for y in (22, 23) for m in range(1, 13)] + [(None, f"2024-{m:02d}-15") for m in range(1, 7)]
    alone = result(demand.product_demand_forecast(shop(spark, days_of(*past)), "2024-06-30"))
    later = result(demand.product_demand_forecast(shop(spark, days_of(*past, (None, "2024-07-01"), (None, "2024-09-30"), (None, "2024-10-01"))), "2024-06-30"))
    assert later == [(1, alone[0][1], 2)] and alone[0][2] == 0 and 2.5 < alone[0][1] < 3.5
    assert result(demand.product_demand_forecast(shop(spark, days_of((None, "2024-07-01"))), "2024-06-30")) == [(1, 0.0, 1)]
