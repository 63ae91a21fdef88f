"""Edge cases the seed data does not cover."""

import itertools
from decimal import Decimal

from pyspark.sql import functions as F

from builders import make_tables
from orderlens.operators import customers, lines, products, quality, revenue, rfm
from orderlens.operators.ranking import global_ntile, window_ntile

CAT = [(1, "Sam", None, None, None)]


def one_product(price=100):
    return [(10, "P", "Cat", price)]


def test_score_grid_label_counts(spark):
    grid = spark.createDataFrame(list(itertools.product(range(1, 5), repeat=3)), "r int, f int, m int")
    for rules in ("literal", "aligned"):
        labelled = grid.select(rfm.segment_label(F.col("r"), F.col("f"), F.col("m"), rules).alias("s"))
        counts = {r.s: r["count"] for r in labelled.groupBy("s").count().collect()}
        assert counts == {
            "Loyal Customers": 4,
            "New Customers": 4,
            "At Risk Customers": 16,
            "High Value Customers": 9,
            "Regular Customers": 31,
        }


def test_rule_direction(spark):
    cells = spark.createDataFrame([(1, 1, 1), (1, 4, 4), (2, 3, 4)], "r int, f int, m int")
    for rules, expected in [
        ("literal", ["New Customers", "Loyal Customers", "High Value Customers"]),
        ("aligned", ["Loyal Customers", "New Customers", "Regular Customers"]),
    ]:
        got = [r[0] for r in cells.select(rfm.segment_label(F.col("r"), F.col("f"), F.col("m"), rules)).collect()]
        assert got == expected


def test_tied_tiles_and_fewer_rows_than_tiles(spark):
    tied = spark.createDataFrame([(i, 5) for i in range(1, 7)], "id long, v int")
    got = global_ntile(tied, 4, [F.col("v").desc(), F.col("id").asc()], "t").orderBy("id")
    assert [r.t for r in got.collect()] == [1, 1, 2, 2, 3, 4]
    two = spark.createDataFrame([(1, 1), (2, 2)], "id long, v int")
    got = global_ntile(two, 4, [F.col("v").asc(), F.col("id").asc()], "t").orderBy("id")
    assert [r.t for r in got.collect()] == [1, 2]


def test_global_ntile_matches_window_ntile_for_many_sizes(spark):
    for n in (0, 1, 3, 7, 40, 997):
        for k in (3, 4, 10):
            df = spark.range(n).select(F.col("id"), (F.col("id") * 7919 % 13).alias("v"))
            order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
            a = global_ntile(df, k, order, "t", num_ranges=5).select("id", "t")
            b = window_ntile(df, k, order, "t2").select("id", "t2")
            assert a.join(b, "id").where("t != t2").count() == 0
            assert a.count() == n


def test_future_order_gives_negative_recency(spark):
    t = make_tables(spark, CAT, one_product(), [(1, 1, "2024-01-10")], [(1, 1, 10, 1)])
    assert rfm.rfm_base(t, "2024-01-07").collect()[0].recency == -3


def test_exact_half_growth_rounds_away_from_zero(spark):
    for cents_a, cents_b, expected in [(20000, 20001, "0.01"), (20000, 19999, "-0.01")]:
        t = make_tables(
            spark,
            CAT,
            [(10, "A", "C", Decimal(cents_a) / 100), (11, "B", "C", Decimal(cents_b) / 100)],
            [(1, 1, "2023-01-05"), (2, 1, "2023-02-05")],
            [(1, 1, 10, 1), (2, 2, 11, 1)],
        )
        growth = revenue.mom_growth(t).collect()[1].mom_growth_percent
        assert growth == Decimal(expected)


def test_large_amount_does_not_overflow(spark):
    t = make_tables(spark, CAT, one_product(100000), [(1, 1, "2023-01-05")], [(1, 1, 10, 100000)])
    assert revenue.monthly_revenue(t).collect()[0].revenue == Decimal("10000000000.00")


def test_namesakes_merge_by_name_only(spark):
    custs = [(1, "Sam", None, None, None), (2, "Sam", None, None, None)]
    prods = [(10, "A", "C", 100), (11, "B", "C", 50)]
    t = make_tables(spark, custs, prods, [(1, 1, "2023-01-05"), (2, 2, "2023-01-06")], [(1, 1, 10, 1), (2, 2, 11, 1)])
    assert [tuple(r) for r in customers.customer_lifetime_value(t).collect()] == [("Sam", Decimal("150.00"))]
    assert customers.customer_lifetime_value_by_id(t).count() == 2
    assert rfm.rfm_base(t, "2023-02-01").count() == 2


def test_same_product_name_merges_in_monthly_top(spark):
    prods = [(10, "Phone", "Mobile", 30), (11, "Phone", "Mobile", 40)]
    t = make_tables(spark, CAT, prods, [(1, 1, "2023-01-05")], [(1, 1, 10, 1), (2, 1, 11, 1)])
    got = products.top_products_by_month(t).collect()
    assert [(r.product_name, r.revenue) for r in got] == [("Phone", Decimal("70.00"))]


def test_rank_ties_keep_more_than_n_rows(spark):
    revenues = [90, 90, 70, 50, 50, 10]
    prods = [(10 + i, f"P{i}", "C", v) for i, v in enumerate(revenues)]
    items = [(i + 1, 1, 10 + i, 1) for i in range(len(revenues))]
    t = make_tables(spark, CAT, prods, [(1, 1, "2023-01-05")], items)
    ranks = sorted(r.top_rnk for r in products.top_products_by_month(t).collect())
    assert ranks == [1, 1, 2, 3, 3]


def test_month_gap_uses_previous_row(spark):
    prods = [(10, "A", "C", 100), (11, "B", "C", 150)]
    t = make_tables(spark, CAT, prods, [(1, 1, "2023-11-05"), (2, 1, "2024-01-05")], [(1, 1, 10, 1), (2, 2, 11, 1)])
    got = revenue.mom_growth(t).collect()
    assert [r.month for r in got] == ["2023-11", "2024-01"]
    assert got[1].mom_growth_percent == Decimal("50.00")


def test_zero_previous_month_gives_null_growth(spark):
    prods = [(10, "A", "C", 100), (11, "B", "C", 80)]
    t = make_tables(spark, CAT, prods, [(1, 1, "2023-01-05"), (2, 1, "2023-02-05")], [(1, 1, 10, 0), (2, 2, 11, 1)])
    got = revenue.mom_growth(t).collect()
    assert got[0].revenue == Decimal("0.00") and got[1].mom_growth_percent is None


def test_empty_order_and_non_buyer_are_ignored(spark):
    custs = [(1, "A", None, None, None), (2, "B", None, None, None)]
    orders = [(1, 1, "2023-01-05"), (2, 1, "2023-03-05")]
    t = make_tables(spark, custs, one_product(), orders, [(1, 1, 10, 1)])
    base = rfm.rfm_base(t, "2023-04-01").collect()
    assert [(r.customer_id, r.recency, r.frequency) for r in base] == [(1, 86, 1)]
    assert [r.customer_id for r in customers.non_buying_customers(t).collect()] == [2]
    assert [r.order_id for r in quality.orders_without_lines(t).collect()] == [2]


def test_anonymous_order_counts_in_revenue_only(spark):
    t = make_tables(spark, CAT, one_product(), [(1, None, "2023-01-05")], [(1, 1, 10, 1)])
    assert revenue.monthly_revenue(t).collect()[0].revenue == Decimal("100.00")
    assert rfm.rfm_base(t, "2023-02-01").count() == 0
    assert quality.foreign_key_violations(t).count() == 0
    rec = quality.revenue_reconciliation(t).collect()[0]
    assert rec.anonymous_revenue == Decimal("100.00") and rec.total_by_id == Decimal("0.00")


def test_null_date_month_sorts_first(spark):
    prods = [(10, "A", "C", 10), (11, "B", "C", 20)]
    t = make_tables(spark, CAT, prods, [(1, 1, None), (2, 1, "2023-01-05")], [(1, 1, 10, 1), (2, 2, 11, 1)])
    got = revenue.mom_growth(t).collect()
    assert [r.month for r in got] == [None, "2023-01"]
    assert got[1].mom_growth_percent == Decimal("100.00")


def test_null_price_gives_null_monetary_last_in_spend_order(spark):
    custs = [(1, "A", None, None, None), (2, "B", None, None, None)]
    prods = [(10, "A", "C", None), (11, "B", "C", 5)]
    t = make_tables(spark, custs, prods, [(1, 1, "2023-01-05"), (2, 2, "2023-01-06")], [(1, 1, 10, 1), (2, 2, 11, 1)])
    base = {r.customer_id: r for r in rfm.rfm_scores(t, "2023-02-01").collect()}
    assert base[1].frequency == 1 and base[1].monetary is None
    assert base[1].m_score == 2 and base[2].m_score == 1


def test_names_compare_exactly(spark):
    custs = [(1, "Zoe", None, None, None), (2, "zoe", None, None, None)]
    orders = [(1, 1, "2023-01-05"), (2, 2, "2023-01-05")]
    t = make_tables(spark, custs, one_product(), orders, [(1, 1, 10, 1), (2, 2, 10, 1)])
    assert customers.customer_lifetime_value(t).count() == 2


def test_no_data_keeps_schemas(spark):
    t = make_tables(spark)
    for df in [
        revenue.mom_growth(t),
        products.top_products_by_month(t),
        customers.customer_value_tiers(t),
        rfm.rfm_segments(t, "2023-01-01"),
        lines.sales_lines(t),
    ]:
        assert df.count() == 0 and len(df.columns) > 0


def test_type_violations_of_loosely_typed_rows(spark):
    # Made-up rows as a file without the fixed schema would deliver them.
    items = spark.createDataFrame(
        [(1.0, 10.0, 5.0, 1.5), (2.0, 10.0, 5.0, 2147483648.0), (3.0, 10.0, 5.0, 2.0)],
        "order_item_id double, order_id double, product_id double, quantity double",
    )
    got = sorted(tuple(r) for r in quality.type_violations(items, "order_items").collect())
    assert got == [(1, "quantity", "unparsable"), (2, "quantity", "out_of_range")]
    customers = spark.createDataFrame(
        [("1", "n" * 51, None, None, "2023-01-10"), ("2", "Ann", None, None, "2023-02-30")],
        "customer_id string, customer_name string, city string, state string, signup_date string",
    )
    got = sorted(tuple(r) for r in quality.type_violations(customers, "customers").collect())
    assert got == [(1, "customer_name", "too_long"), (2, "signup_date", "unparsable")]


def test_scores_leave_one_copy_of_their_rows(spark):
    kept = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(spark.sparkContext.getCheckpointDir())
    files = kept.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = lambda: files.getContentSummary(kept).getLength() if files.exists(kept) else 0
    value = F.xxhash64("id")
    base = spark.range(100_000).select(
        F.col("id").alias("customer_id"), *[F.pmod(value, F.lit(n)).alias(c) for c, n in (("recency", 900), ("frequency", 9), ("monetary", 9**9))]
    )
    before = size()
    scored = rfm.add_scores(base)
    left = size() - before
    assert scored.groupBy("m_score").count().where("count = 25000").count() == 4
    # four numbers of eight bytes in each row, and what places the row
    assert left < 100_000 * 8 * 6
