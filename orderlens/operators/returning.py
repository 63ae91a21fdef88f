"""When customers come back: spells of regular buying, the time to the second purchase, and
what customers who come, grow, shrink and leave do to revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import money_sum, month_label
from orderlens.operators.lines import customer_month_totals, customer_names, order_totals
from orderlens.schemas import MONEY
from orderlens.sources.tables import OrderTables


def buying_days(t: OrderTables) -> DataFrame:
    """customer_id, order_date, n_orders, spend of each day on which a registered customer bought."""
    dated = order_totals(t).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    days = dated.groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("n_orders"), money_sum(F.col("amount")).alias("spend")
    )
    return days.join(customer_names(t).select("customer_id"), "customer_id", "left_semi")


def customer_buying_spells(t: OrderTables, max_gap: int = 60) -> DataFrame:
    """customer_id, first_day, last_day, n_orders, spend of every spell of regular buying.

    A spell is a run of a customer's order dates in which neighbours lie at
    most ``max_gap`` days apart, as long as possible.  Orders are summed per
    day first, so a customer with a large share of all orders brings one row
    per day.  Days are compared without a time zone, so that clock changes
    lengthen no gap, and the window closes half a day after the last day that
    could continue it.
    """
    spell = F.session_window(F.col("order_date").cast("timestamp_ntz"), f"{max_gap} days 12 hours")
    return (
        buying_days(t)
        .groupBy("customer_id", spell)
        .agg(
            F.min("order_date").alias("first_day"),
            F.max("order_date").alias("last_day"),
            F.sum("n_orders").alias("n_orders"),
            money_sum(F.col("spend")).alias("spend"),
        )
        .drop("session_window")
    )


def time_to_next_purchase(t: OrderTables, as_of: str) -> DataFrame:
    """n_days, n_at_risk, n_returned, share_not_returned: who has not bought again after n days.

    Each customer is a case that starts on the first buying day and ends on
    the second.  Cases without a second day stay open and count as at risk
    until ``as_of`` (the Kaplan-Meier estimate), so recent customers don't
    pass for lost ones.  The last step works on one row per number of days.
    """
    until = F.lit(as_of).cast("date")
    of_customer = Window.partitionBy("customer_id").orderBy("order_date")
    first_two = (
        buying_days(t)
        .where(F.col("order_date") <= until)
        .withColumn("_nth", F.row_number().over(of_customer))
        .where(F.col("_nth") <= 2)
    )
    cases = first_two.groupBy("customer_id").agg(
        F.min("order_date").alias("_first"), F.max("order_date").alias("_last"), (F.count(F.lit(1)) > 1).alias("_ended")
    )
    lasted = F.datediff(F.when(F.col("_ended"), F.col("_last")).otherwise(until), "_first")
    per_day = cases.groupBy(lasted.alias("n_days")).agg(
        F.count(F.lit(1)).alias("_cases"), F.count_if("_ended").alias("n_returned")
    )
    longer = Window.orderBy(F.col("n_days").desc())
    at_risk = per_day.withColumn("n_at_risk", F.sum("_cases").over(longer)).where(F.col("n_returned") > 0)
    stayed = F.product(1 - F.col("n_returned") / F.col("n_at_risk")).over(Window.orderBy("n_days"))
    return at_risk.select("n_days", "n_at_risk", "n_returned", stayed.alias("share_not_returned"))


DRIVERS = ["new_customers", "returned", "grown", "shrunk", "lost", "unassigned"]


def revenue_change_drivers(t: OrderTables) -> DataFrame:
    """month, change and the six parts it consists of, for every month with counted lines.

    change is the month's revenue less that of the previous month with
    sales.  Its parts: spend of customers who had never bought (new_customers)
    or not in the previous month (returned), increases and decreases of those
    who bought in both (grown, shrunk), spend of the previous month's
    customers who stayed away (lost, negative), and the change in revenue
    from orders without a registered customer (unassigned).  Missing amounts
    count as zero and undated orders are ignored.
    """
    amount = F.coalesce("amount", F.lit(0)).cast(MONEY)
    revenue = (
        order_totals(t)
        .where(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("month_start"))
        .agg(F.coalesce(money_sum(F.col("amount")), F.lit(0)).cast(MONEY).alias("revenue"))
    )
    # one row per month
    by_month = Window.orderBy("month_start")
    months = revenue.select(
        "month_start", "revenue", F.lag("month_start").over(by_month).alias("_before"), F.lead("month_start").over(by_month).alias("_after")
    )
    spend = customer_month_totals(t).where(F.col("month_start").isNotNull()).select("customer_id", "month_start", amount.alias("spend"))
    of_customer = Window.partitionBy("customer_id").orderBy("month_start")
    own = spend.join(months.drop("revenue"), "month_start").select(
        "*",
        F.lag("month_start").over(of_customer).alias("_last"),
        F.lag("spend").over(of_customer).alias("_last_spend"),
        F.lead("month_start").over(of_customer).alias("_next"),
    )
    stayed = F.col("_last") == F.col("_before")
    step = F.col("spend") - F.col("_last_spend")
    here = own.select(
        "month_start",
        "spend",
        F.when(F.col("_last").isNull(), F.col("spend")).alias("new_customers"),
        F.when(F.col("_last").isNotNull() & ~stayed, F.col("spend")).alias("returned"),
        F.when(stayed & (step > 0), step).alias("grown"),
        F.when(stayed & (step < 0), step).alias("shrunk"),
        F.lit(None).cast(MONEY).alias("lost"),
    )
    left = own.where(F.col("_after").isNotNull() & ~F.coalesce(F.col("_next") == F.col("_after"), F.lit(False)))
    nothing = [F.lit(None).cast(MONEY).alias(c) for c in ("spend", *DRIVERS[:4])]
    gone = left.select(F.col("_after").alias("month_start"), *nothing, (-F.col("spend")).alias("lost"))
    sums = here.unionByName(gone).groupBy("month_start").agg(
        *(F.sum(c).cast(MONEY).alias(c) for c in ("spend", *DRIVERS[:5]))
    )
    zero = lambda c: F.coalesce(c, F.lit(0)).cast(MONEY)
    joined = months.join(sums, "month_start", "left").withColumn("_others", zero(F.col("revenue") - zero(F.col("spend"))))
    change = {c: zero(F.col(c) - F.coalesce(F.lag(c).over(by_month), F.lit(0))) for c in ("revenue", "_others")}
    return joined.select(
        month_label(F.col("month_start")).alias("month"),
        change["revenue"].alias("change"),
        *(zero(F.col(c)).alias(c) for c in DRIVERS[:5]),
        change["_others"].alias("unassigned"),
    )
