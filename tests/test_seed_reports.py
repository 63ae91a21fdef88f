"""Results over the small made-up shop, worked out by hand."""

from decimal import Decimal as D

from builders import make_tables
from orderlens.operators import customers, products, quality, revenue, rfm

AS_OF = "2024-05-01"


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_revenue_and_growth_skip_months_without_sales(seed):
    assert rows(revenue.mom_growth(seed)) == [
        ("2024-01", D("182.00"), None, None),
        ("2024-02", D("82.50"), D("182.00"), D("-54.67")),
        ("2024-04", D("283.00"), D("82.50"), D("243.03")),
    ]


def test_top_products_by_month(seed):
    assert sorted(rows(products.top_products_by_month(seed))) == [
        ("2024-01", "Garden", "Spade", D("61.00"), 2),
        ("2024-01", "Home", "Lamp", D("41.00"), 3),
        ("2024-01", "Home", "Rug", D("80.00"), 1),
        ("2024-02", "Garden", "Hose", D("62.00"), 1),
        ("2024-02", "Home", "Lamp", D("20.50"), 2),
        ("2024-04", "Garden", "Hose", D("31.00"), 3),
        ("2024-04", "Home", "Lamp", D("61.50"), 2),
        ("2024-04", "Home", "Rug", D("160.00"), 1),
    ]


def test_lifetime_value_and_tiers(seed):
    assert rows(customers.customer_lifetime_value(seed)) == [
        ("Bo", D("383.00")), ("Cy", D("62.00")), ("Di", D("61.50")), ("Ada", D("41.00"))
    ]
    tiers = {name: tier for name, _, tier in rows(customers.customer_value_tiers(seed))}
    assert tiers == {"Bo": "High Value", "Cy": "High Value", "Di": "Mid Value", "Ada": "Low Value"}


def test_rfm_scores_and_both_rule_sets(seed):
    found = {tuple(r)[:1] + tuple(r)[2:] for r in rfm.rfm_segments(seed, AS_OF).collect()}
    assert found == {
        (11, 117, 1, D("41.00"), 4, 2, 4, "At Risk Customers"),
        (12, 22, 3, D("383.00"), 1, 1, 1, "New Customers"),
        (13, 80, 1, D("62.00"), 3, 3, 2, "Regular Customers"),
        (14, 29, 1, D("61.50"), 2, 4, 3, "Regular Customers"),
    }
    aligned = {r.customer_id: r.customer_segment for r in rfm.rfm_segments_aligned(seed, AS_OF).collect()}
    assert aligned == {11: "At Risk Customers", 12: "Loyal Customers", 13: "Regular Customers", 14: "Regular Customers"}


def test_all_time_rankings_and_churn(seed):
    assert sorted(rows(products.top_products(seed))) == [
        ("Garden", "Hose", D("93.00"), 3), ("Home", "Lamp", D("123.00"), 2), ("Home", "Rug", D("240.00"), 1)
    ]
    assert sorted(rows(products.top_categories(seed))) == [("Garden", D("184.50"), 2), ("Home", D("363.00"), 1)]
    assert [r.customer_id for r in rfm.churn_risk_customers(seed, AS_OF).collect()] == [11]


def test_by_id_variants_match_their_functions(seed):
    assert rows(customers.customer_lifetime_value(seed, by="id")) == rows(
        customers.customer_lifetime_value_by_id(seed)
    )
    assert sorted(rows(products.top_products_by_month(seed, by="id"))) == sorted(
        rows(products.top_products_by_month_by_id(seed))
    )


def test_category_shares(seed):
    assert sorted((m, c, share) for m, c, _, share in rows(revenue.category_share_by_month(seed))) == [
        ("2024-01", "Garden", D("33.52")),
        ("2024-01", "Home", D("66.48")),
        ("2024-02", "Garden", D("75.15")),
        ("2024-02", "Home", D("24.85")),
        ("2024-04", "Garden", D("21.73")),
        ("2024-04", "Home", D("78.27")),
    ]


def test_repeat_purchase_gap(seed):
    assert sorted(rows(rfm.repeat_purchase_gap(seed, AS_OF))) == [
        (11, None, 117, None), (12, 40.0, 22, 0.55), (13, None, 80, None), (14, None, 29, None)
    ]


def test_orphans(spark):
    shop = make_tables(spark, products=[(1, "Lamp", "Home", 20)], orders=[(5, 9, None), (6, None, None)],
                       items=[(1, 5, 1, 1), (2, 7, 1, 1), (2, 7, 1, 1), (3, 7, 2, 1), (4, None, None, 1)])
    assert sorted(rows(quality.foreign_key_violations(shop))) == [
        ("order_headers.customer_id", 5, 9, 1),
        ("order_items.order_id", 2, 7, 2),
        ("order_items.order_id", 3, 7, 1),
        ("order_items.product_id", 3, 2, 1),
    ]
