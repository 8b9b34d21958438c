"""Which known customers will stop buying: a classifier that learns from earlier months."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import utc_day
from tillroll.sources.storage import stored_lookup

#: A customer without a purchase in so many days has left.
QUIET_DAYS = 60

MEASURES = ["recency", "tenure", "orders", "recent_orders", "spend", "products", "gap", "overdue"]


def behaviour(history: DataFrame, day: dt.date, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Each known customer's behaviour before ``day``, and whether they bought in the days after it.

    Sales from ``day`` on only decide ``churned``. Lines are summed up per invoice first, so orders are
    counted without keeping every customer's products beside every invoice.
    """
    sale, cut = utc_day("InvoiceDate"), F.lit(day)
    past = sale < cut
    near = past & (sale >= F.date_sub(cut, 90))
    after = ~past & (sale < F.date_add(cut, quiet_days))
    known = history.where(F.col("CustomerID").isNotNull())
    invoices = known.groupBy("CustomerID", "InvoiceNo").agg(
        F.max(F.when(past, sale)).alias("last"),
        F.min(F.when(past, sale)).alias("first"),
        F.max(near).alias("near"),
        F.sum(F.when(past, F.col("total_price"))).alias("spend"),
        F.max(after).alias("after"),
    )
    numbered = F.col("InvoiceNo").isNotNull()
    customers = invoices.groupBy("CustomerID").agg(
        F.datediff(cut, F.max("last")).alias("recency"),
        F.datediff(cut, F.min("first")).alias("tenure"),
        F.count_if(numbered & F.col("last").isNotNull()).alias("orders"),
        F.count_if(numbered & F.col("near")).alias("recent_orders"),
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"),
        (F.count_if("after") == 0).cast("int").alias("churned"),
    )
    products = known.where(past).groupBy("CustomerID").agg(F.approx_count_distinct("StockCode").alias("products"))
    grouped = customers.join(products, "CustomerID")
    gap = (F.col("tenure") - F.col("recency")) / F.greatest(F.col("orders") - 1, F.lit(1))
    return (
        grouped.where("orders > 0")
        .withColumn("gap", F.when(F.col("orders") > 1, gap).otherwise(F.col("tenure")))
        .withColumn("overdue", F.col("recency") / (F.col("gap") + 1))
    )


def churn_chances(history: DataFrame, day: dt.date, learn_from: Sequence[dt.date], quiet_days: int = QUIET_DAYS) -> DataFrame:
    """The chance that each customer known on ``day`` buys nothing in the ``quiet_days`` after it.

    Learned from the behaviour before, and the purchases after, each of the days ``learn_from``;
    all of these windows must end by ``day``. Returns ``CustomerID``, the measures the chance rests
    on, ``churn_chance``, and ``churned``: what the history says happened, 1 if it ends before.
    """
    if max(learn_from) + dt.timedelta(quiet_days) > day:
        raise ValueError("the model would learn from the days it has to predict")

    def measured(d: dt.date) -> DataFrame:
        found = behaviour(history, d, quiet_days)
        # Counts and sums span several orders of magnitude.
        return found.withColumns({f"log_{m}": F.log1p(F.greatest(F.col(m), F.lit(0))) for m in MEASURES})

    inputs = [f"log_{m}" for m in MEASURES]
    vectors = VectorAssembler(inputCols=inputs, outputCol="features")
    # Fitting reads its input several times: it is stored, one row per customer and day.
    learned = stored_lookup(reduce(DataFrame.unionByName, [measured(d) for d in learn_from]), "behaviour")
    model = LogisticRegression(labelCol="churned", regParam=0.01).fit(vectors.transform(learned))
    # The fitted formula, written out: it needs no function that travels to the tasks.
    terms = [F.lit(float(weight)) * F.col(c) for weight, c in zip(model.coefficients, inputs)]
    odds = F.exp(reduce(Column.__add__, terms, F.lit(float(model.intercept))))
    return measured(day).select("CustomerID", *MEASURES, (odds / (1 + odds)).alias("churn_chance"), "churned")
