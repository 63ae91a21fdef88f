"""Which customers will stop buying, learnt from how earlier customers went on.

A *case* is one customer on one day: what they had bought by then, and whether they bought
again within the horizon.  The model is a logistic regression over the cases of earlier days
whose horizon had passed by the report date.  It then rates every customer's case on the
report date itself, whose outcome it has not seen.
"""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.lines import counted_orders, customer_names
from orderlens.operators.ranking import checkpoint_dir_of
from orderlens.sources.tables import OrderTables

HORIZON = 92
#: So many earlier days are learnt from, one horizon apart.
PERIODS = 6
FEATURES = ["silence", "age", "orders", "recent_orders", "year_orders", "usual_gap", "overdue", "month_orders"]


def purchases(t: OrderTables) -> DataFrame:
    """customer_id, order_date, n_orders: days on which registered customers bought."""
    orders = counted_orders(t.with_table("orders", t.orders.dropDuplicates(["order_id"])))
    orders = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    days = orders.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("n_orders"))
    return days.join(customer_names(t).select("customer_id"), "customer_id", "left_semi")


def cases(days: DataFrame, cutoffs: list[datetime.date], horizon: int) -> DataFrame:
    """customer_id, cutoff, churned and the FEATURES of every customer who had bought by a cutoff.

    Each purchase day is dealt to the cutoffs that may see it and aggregated
    there; partial aggregation leaves a customer with a large share of all
    orders one row per task and cutoff.
    """
    seen = days.withColumn("cutoff", F.explode(F.array(*(F.lit(c) for c in cutoffs))))
    ago = F.datediff("cutoff", "order_date")
    seen = seen.withColumn("_ago", ago).where(F.col("_ago") >= -horizon)
    before = F.col("_ago") >= 0

    def orders_within(n_days: int | None = None) -> Column:
        inside = before if n_days is None else before & (F.col("_ago") < n_days)
        return F.coalesce(F.sum(F.when(inside, F.col("n_orders"))), F.lit(0)).cast("double")

    facts = seen.groupBy("customer_id", "cutoff").agg(
        F.coalesce(F.max(~before), F.lit(False)).alias("_returned"),
        F.min(F.when(before, F.col("_ago"))).cast("double").alias("_silence"),
        F.max(F.when(before, F.col("_ago"))).cast("double").alias("_age"),
        F.count(F.when(before, F.lit(1))).cast("double").alias("_days"),
        orders_within().alias("_orders"),
        orders_within(horizon).alias("_recent"),
        orders_within(365).alias("_year"),
        orders_within(30).alias("_month"),
    )
    gap = (F.col("_age") - F.col("_silence") + 30) / F.col("_days")
    return facts.where(F.col("_silence").isNotNull()).select(
        "customer_id",
        "cutoff",
        (~F.col("_returned")).alias("churned"),
        F.log1p("_silence").alias("silence"),
        F.log1p("_age").alias("age"),
        F.log1p("_orders").alias("orders"),
        F.log1p("_recent").alias("recent_orders"),
        F.log1p("_year").alias("year_orders"),
        F.log1p(gap).alias("usual_gap"),
        F.log1p(F.col("_silence") / gap).alias("overdue"),
        F.log1p("_month").alias("month_orders"),
    )


def churn_prediction(t: OrderTables, as_of: str, horizon: int = HORIZON, periods: int = PERIODS) -> DataFrame:
    """customer_id, churned, churn_probability for every customer who had bought by ``as_of``.

    churned is true without a purchase in the ``horizon`` days after ``as_of``.
    churn_probability is learnt from up to ``periods`` earlier days whose
    outcome was known by ``as_of``; no later purchase enters it.  Without
    earlier cases, every customer gets 0.5; with a single outcome among them,
    that outcome.
    """
    checkpoint_dir_of(t.orders)
    day = datetime.date.fromisoformat(as_of)
    days = purchases(t).checkpoint(eager=True)
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features").transform
    earlier = [day - datetime.timedelta(days=horizon * k) for k in range(1, periods + 1)]
    known = cases(days.where(F.col("order_date") <= F.lit(day)), earlier, horizon).checkpoint(eager=True)
    rated = cases(days, [day], horizon)
    n_cases, n_churned = known.agg(F.count(F.lit(1)), F.count_if("churned")).first()
    if n_churned in (0, n_cases):
        constant = n_churned / n_cases if n_cases else 0.5
        return rated.select("customer_id", "churned", F.lit(constant).cast("double").alias("churn_probability"))
    label = F.col("churned").cast("double")
    model = LogisticRegression(labelCol="label", regParam=1e-4).fit(assemble(known.withColumn("label", label)))
    chance = vector_to_array(F.col("probability"))[1]
    return model.transform(assemble(rated)).select("customer_id", "churned", chance.alias("churn_probability"))
