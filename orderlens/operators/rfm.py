"""Recency, frequency, monetary (RFM) scoring and segmentation.

Per registered customer with at least one customer line:

* recency: days from the latest order date among its lines to ``as_of``
  (negative for orders dated after ``as_of``),
* frequency: distinct orders among its lines (orders without lines count
  nowhere),
* monetary: summed line amounts.

Scores are quartiles over all customers where 1 is best on all three:
recency ascending (NULL first), frequency descending, monetary descending
(NULL last), ties broken by ``customer_id``.  They are exact ``NTILE(4)``
tiles computed by ``global_ntile`` across range partitions.

Two label rule sets are offered.  ``literal`` applies the rules as written,
which read a score of 4 as best for frequency and spend although 4 is the
worst; ``aligned`` reads 1 as best throughout.  The at-risk rule is the same
in both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import money_sum, percent_of
from orderlens.operators.lines import (
    counted_orders,
    customer_month_totals,
    customer_names,
    customer_totals,
    order_totals,
)
from orderlens.operators.ranking import approx_tiles, frozen, global_ntiles
from orderlens.sources.tables import OrderTables

AT_RISK = "At Risk Customers"


def _literal_rules(r: Column, f: Column, m: Column) -> list[tuple[str, Column]]:
    return [
        ("Loyal Customers", (r == 1) & (f >= 3) & (m >= 3)),
        ("New Customers", (r == 1) & (f == 1)),
        (AT_RISK, (r >= 3) & (f <= 2)),
        ("High Value Customers", m == 4),
    ]


def _aligned_rules(r: Column, f: Column, m: Column) -> list[tuple[str, Column]]:
    return [
        ("Loyal Customers", (r == 1) & (f <= 2) & (m <= 2)),
        ("New Customers", (r == 1) & (f == 4)),
        (AT_RISK, (r >= 3) & (f <= 2)),
        ("High Value Customers", m == 1),
    ]


RULE_SETS = {"literal": _literal_rules, "aligned": _aligned_rules}
DEFAULT_SEGMENT = "Regular Customers"

RFM_COLUMNS = ["customer_id", "customer_name", "recency", "frequency", "monetary"]
SCORE_COLUMNS = ["r_score", "f_score", "m_score"]


def _as_of_column(as_of) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(str(as_of)).cast("date")


def segment_label(r: Column, f: Column, m: Column, rules: str = "literal") -> Column:
    """First matching label of the rule set, else 'Regular Customers'."""
    expr = None
    for label, cond in RULE_SETS[rules](r, f, m):
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(DEFAULT_SEGMENT))


def rfm_base(t: OrderTables, as_of=None) -> DataFrame:
    """customer_id, customer_name, recency, frequency, monetary as of ``as_of``
    (a date, 'yyyy-MM-dd' text, or None for today)."""
    return rfm_base_of(customer_totals(t), as_of)


def rfm_base_of(totals: DataFrame, as_of=None) -> DataFrame:
    """rfm_base from per-customer totals."""
    return totals.select(
        "customer_id",
        "customer_name",
        F.datediff(_as_of_column(as_of), F.col("last_order_date")).alias("recency"),
        "frequency",
        "monetary",
    )


def repeat_purchase_gap(t: OrderTables, as_of=None) -> DataFrame:
    """customer_id, median_gap_days, days_since_last, gap_ratio: is a customer later than usual?

    Gaps are the days between consecutive order dates of a customer's counted
    lines; orders of one day count as one.  A ratio above 1 means that more
    time than usual has passed since the last order.  With fewer than two
    dates there is no median and no ratio.  The window holds a customer's
    distinct order dates, which the calendar bounds.
    """
    dates = counted_orders(t).where(F.col("customer_id").isNotNull()).select("customer_id", "order_date").distinct()
    before = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    buyers = (
        dates.withColumn("_gap", F.datediff("order_date", before))
        .groupBy("customer_id")
        .agg(F.percentile("_gap", F.lit(0.5)).alias("median_gap_days"), F.max("order_date").alias("_last"))
        .withColumn("days_since_last", F.datediff(_as_of_column(as_of), F.col("_last")))
    )
    return buyers.join(customer_names(t), "customer_id").select(
        "customer_id",
        "median_gap_days",
        "days_since_last",
        (F.col("days_since_last") / F.col("median_gap_days")).alias("gap_ratio"),
    )


def score_orders() -> dict[str, list[Column]]:
    """Total orderings behind the three scores (best first)."""
    return {
        "r_score": [F.col("recency").asc_nulls_first(), F.col("customer_id").asc()],
        "f_score": [F.col("frequency").desc_nulls_last(), F.col("customer_id").asc()],
        "m_score": [F.col("monetary").desc_nulls_last(), F.col("customer_id").asc()],
    }


def add_scores(base: DataFrame, partition_by=()) -> DataFrame:
    """Add r_score, f_score, m_score quartiles (within ``partition_by`` groups)."""
    return global_ntiles(base, 4, score_orders(), partition_by=partition_by)


def rfm_scores(t: OrderTables, as_of=None) -> DataFrame:
    """rfm_base columns plus r_score, f_score, m_score (1 best on all three)."""
    return rfm_scores_of(rfm_base(t, as_of))


def rfm_scores_of(base: DataFrame) -> DataFrame:
    """rfm_scores from rfm_base rows."""
    return add_scores(base).select(*RFM_COLUMNS, *SCORE_COLUMNS)


def rfm_segments(t: OrderTables, as_of=None, rules: str = "literal") -> DataFrame:
    """rfm_scores columns plus customer_segment under ``rules``."""
    return rfm_segments_of(rfm_scores(t, as_of), rules)


def rfm_segments_of(scores: DataFrame, rules: str = "literal") -> DataFrame:
    """rfm_segments from rfm_scores rows."""
    return scores.withColumn(
        "customer_segment", segment_label(F.col("r_score"), F.col("f_score"), F.col("m_score"), rules)
    )


def rfm_segments_aligned(t: OrderTables, as_of=None) -> DataFrame:
    """RFM segments with label rules that read score 1 as best throughout."""
    return rfm_segments(t, as_of, rules="aligned")


def churn_risk_customers(t: OrderTables, as_of=None) -> DataFrame:
    """Customers labelled at risk, highest spend first (same under both rule sets)."""
    return churn_risk_of(rfm_segments(t, as_of))


def churn_risk_of(segments: DataFrame) -> DataFrame:
    """At-risk rows of rfm_segments, highest spend first."""
    return segments.where(F.col("customer_segment") == AT_RISK).orderBy(F.col("monetary").desc_nulls_last())


def rfm_segment_summary(t: OrderTables, as_of=None) -> DataFrame:
    """customer_segment, n_customers, total_monetary, avg_recency, avg_frequency."""
    return rfm_segments(t, as_of).groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("n_customers"),
        money_sum(F.col("monetary")).alias("total_monetary"),
        F.avg(F.col("recency").cast("double")).alias("avg_recency"),
        F.avg(F.col("frequency").cast("double")).alias("avg_frequency"),
    )


def rfm_score_grid(t: OrderTables, as_of=None) -> DataFrame:
    """r_score, f_score, m_score, n_customers, total_monetary per occurring triple."""
    return rfm_scores(t, as_of).groupBy(*SCORE_COLUMNS).agg(
        F.count(F.lit(1)).alias("n_customers"),
        money_sum(F.col("monetary")).alias("total_monetary"),
    )


def approx_rfm_scores(t: OrderTables, as_of=None, accuracy: int = 10000) -> DataFrame:
    """rfm_base columns plus quartile scores from approximate cut points.

    Equal metric values share a score and a better value never gets a worse
    score; a score can differ from the exact one by at most one, near a
    quartile boundary.  No sort of the customer base is needed.
    """
    base = frozen(rfm_base(t, as_of))
    scored = approx_tiles(
        base,
        4,
        [
            ("recency", "r_score", False, True),
            ("frequency", "f_score", True, False),
            ("monetary", "m_score", True, False),
        ],
        accuracy,
    )
    return scored.select(*RFM_COLUMNS, *SCORE_COLUMNS)


def _month_ends(first: str, last: str) -> tuple[dt.date, dt.date]:
    f = dt.date.fromisoformat(str(first)).replace(day=1)
    la = dt.date.fromisoformat(str(last)).replace(day=1)
    return f, la


def rfm_monthly_snapshots(
    t: OrderTables, first: str = "2021-01-31", last: str = "2024-12-31", rules: str = "literal"
) -> DataFrame:
    """RFM segments as they stood at each month end from ``first`` to ``last``.

    For snapshot date d, only customer lines dated on or before d count
    (NULL dates never do) and recency is measured to d.  Built without one
    job per snapshot: customer lines are rolled up per customer and month,
    each customer gets one row per snapshot month from its first purchase on
    (at most the number of snapshots), running totals over that short
    per-customer series give every snapshot's metrics, and the quartiles are
    tiled within each snapshot date by ``global_ntiles``.
    """
    first_month, last_month = _month_ends(first, last)
    lo = F.lit(first_month.isoformat()).cast("date")
    hi = F.lit(last_month.isoformat()).cast("date")
    months = customer_month_totals(t).where(F.col("month_start").isNotNull())
    monthly = (
        months.withColumn("_m", F.greatest(F.col("month_start"), lo))
        .where(F.col("_m") <= hi)
        .groupBy("customer_id", "_m")
        .agg(
            F.max("last_order_date").alias("_last"),
            F.sum("n_orders").alias("_orders"),
            money_sum(F.col("amount")).alias("_spend"),
        )
    )
    starts = monthly.groupBy("customer_id").agg(F.min("_m").alias("_from"))
    every_month = F.sequence(F.col("_from"), hi, F.expr("INTERVAL 1 MONTH"))
    grid = starts.select("customer_id", F.explode(every_month).alias("_m"))
    series = grid.join(monthly, ["customer_id", "_m"], "left")
    upto = Window.partitionBy("customer_id").orderBy("_m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    snapshot = F.last_day(F.col("_m"))
    base = series.select(
        snapshot.alias("snapshot_date"),
        "customer_id",
        F.datediff(snapshot, F.max("_last").over(upto)).alias("recency"),
        F.sum("_orders").over(upto).alias("frequency"),
        F.sum("_spend").over(upto).cast("decimal(24,2)").alias("monetary"),
    )
    # Names are attached once, after tiling: the three range sorts and their
    # checkpoints carry only ids and metrics.
    scored = add_scores(base, partition_by=["snapshot_date"]).join(customer_names(t), "customer_id")
    return scored.select(
        "snapshot_date",
        *RFM_COLUMNS,
        *SCORE_COLUMNS,
        segment_label(F.col("r_score"), F.col("f_score"), F.col("m_score"), rules).alias("customer_segment"),
    )


def rfm_snapshots_at(t: OrderTables, dates, rules: str = "literal") -> DataFrame:
    """rfm_segments as they stood on each of a few ``dates``.

    For date d only customer lines dated on or before d count (NULL dates
    never do) and recency is measured to d.  Each per-order total is
    repeated once for every listed date on or after its order date -- at
    most ``len(dates)`` copies -- then rolled up per date and customer, and
    the quartiles are tiled within each date in one grouped pass.  Columns:
    snapshot_date, then the rfm_segments columns.  For a long, regular
    series of month ends, ``rfm_monthly_snapshots`` is cheaper.
    """
    days = F.array(*[F.lit(str(d)).cast("date") for d in sorted({str(d) for d in dates})])
    orders = order_totals(t).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    dated = orders.select(
        "customer_id",
        "order_date",
        "amount",
        F.explode(F.filter(days, lambda d: d >= F.col("order_date"))).alias("snapshot_date"),
    )
    per_customer = dated.groupBy("snapshot_date", "customer_id").agg(
        F.max("order_date").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        money_sum(F.col("amount")).alias("monetary"),
    )
    names = t.customers.select("customer_id", "customer_name").dropDuplicates(["customer_id"])
    base = per_customer.join(names, "customer_id").select(
        "snapshot_date",
        "customer_id",
        "customer_name",
        F.datediff(F.col("snapshot_date"), F.col("_last")).alias("recency"),
        "frequency",
        "monetary",
    )
    scored = add_scores(base, partition_by=["snapshot_date"])
    return scored.select(
        "snapshot_date",
        *RFM_COLUMNS,
        *SCORE_COLUMNS,
        segment_label(F.col("r_score"), F.col("f_score"), F.col("m_score"), rules).alias("customer_segment"),
    )


def rfm_segment_transitions(t: OrderTables, start: str = "2024-06-30", end: str = "2024-12-31") -> DataFrame:
    """from_segment, to_segment, n_customers: segment moves from ``start`` to ``end``.

    Both snapshots come from one pass (``rfm_snapshots_at``).  A customer
    absent at ``start`` has a NULL from_segment.
    """
    both = rfm_snapshots_at(t, [start, end])
    day = F.col("snapshot_date")
    before = both.where(day == F.lit(start).cast("date")).select(
        "customer_id", F.col("customer_segment").alias("from_segment")
    )
    after = both.where(day == F.lit(end).cast("date")).select(
        "customer_id", F.col("customer_segment").alias("to_segment")
    )
    return (
        after.join(before, "customer_id", "left")
        .groupBy("from_segment", "to_segment")
        .agg(F.count(F.lit(1)).alias("n_customers"))
    )


def segment_revenue_share(t: OrderTables, as_of, months: int = 12, rules: str = "literal") -> DataFrame:
    """What each RFM segment is worth: its customers' share of recent revenue.

    Segments are rfm_segments as of ``as_of``.  Recent revenue is the spend
    of customer lines dated after ``as_of`` minus ``months`` months and on or
    before ``as_of``.  One row per segment present: customer_segment,
    n_customers, recent_revenue (0 when its customers bought nothing in the
    window; NULL amounts skipped), share_percent (recent_revenue x 100 / the
    total over all segments, exact, two decimals; NULL when the total is 0).

    Recent spend is rolled up per customer from per-order totals before it
    meets the segment table, and the share's total is a window over the
    handful of segment rows.
    """
    day = _as_of_column(as_of)
    start = F.add_months(day, -months)
    recent = (
        order_totals(t)
        .where(F.col("customer_id").isNotNull() & (F.col("order_date") > start) & (F.col("order_date") <= day))
        .groupBy("customer_id")
        .agg(money_sum(F.col("amount")).alias("_recent"))
    )
    segments = rfm_segments(t, as_of, rules).select("customer_id", "customer_segment")
    per_segment = (
        segments.join(recent, "customer_id", "left")
        .groupBy("customer_segment")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.coalesce(money_sum(F.col("_recent")), F.lit(0).cast("decimal(24,2)")).alias("recent_revenue"),
        )
    )
    total = F.sum("recent_revenue").over(Window.partitionBy())
    return per_segment.select(
        "customer_segment",
        "n_customers",
        "recent_revenue",
        percent_of(F.col("recent_revenue"), total).alias("share_percent"),
    )
