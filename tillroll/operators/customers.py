"""Customer analytics over the deduplicated history: RFM, scores, segments, cohorts.

Per-customer work is grouped by customer first; a hot customer (a wholesaler with a
tenth of all lines, or the guest group) collapses in partial aggregation. Windows run
only over per-customer-per-day rows, which are bounded by the calendar, never over a
customer's raw lines. Ranks among all customers use :mod:`tillroll.operators.ranking`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_label, utc_day
from tillroll.functions.money import line_amount, money_sum, to_money
from tillroll.operators.ranking import rank_by_value


def rfm(history: DataFrame, snapshot_date: dt.date, keep_exact: bool = False) -> DataFrame:
    """Recency, frequency and monetary value per customer over the whole history.

    All lines without a customer form one row with a NULL CustomerID. With
    ``keep_exact`` the exact decimal spend is kept as ``_spend`` for further sums.
    """
    snap = F.lit(snapshot_date)
    per_customer = history.groupBy("CustomerID").agg(
        F.max("InvoiceDate").alias("_last_ts"),
        F.count_distinct("InvoiceNo").alias("frequency_orders"),
        money_sum(line_amount()).alias("_spend"),
    )
    last_day = utc_day("_last_ts")
    cols = [
        "CustomerID",
        snap.alias("snapshot_date"),
        last_day.alias("last_order_date"),
        F.datediff(snap, last_day).alias("recency_days"),
        "frequency_orders",
        to_money(F.col("_spend"), None).alias("monetary_value"),
    ]
    if keep_exact:
        cols.append("_spend")
    return per_customer.select(*cols)


def _share_score(rank: Column, n: Column, buckets: int) -> Column:
    return (F.lit(1) + F.floor(F.lit(buckets) * (rank - 1) / n)).cast("int")


def rfm_scores(known_rfm: DataFrame) -> DataFrame:
    """Score known customers 1-5 on recency, frequency and spend by rank (5 is best)."""
    n = known_rfm.select(F.count(F.lit(1))).scalar()
    scored = rank_by_value(known_rfm, "recency_days", worse_is_larger=True, name="_rr")
    scored = rank_by_value(scored, "frequency_orders", worse_is_larger=False, name="_fr")
    scored = rank_by_value(scored, "monetary_value", worse_is_larger=False, name="_mr")
    r, f, m = (_share_score(F.col(c), n, 5) for c in ("_rr", "_fr", "_mr"))
    return scored.select(
        "CustomerID",
        "recency_days",
        "frequency_orders",
        "monetary_value",
        r.alias("r_score"),
        f.alias("f_score"),
        m.alias("m_score"),
    ).withColumn("rfm_code", F.concat_ws("", "r_score", "f_score", "m_score"))


def segment(r: Column, f: Column) -> Column:
    """Named segment of a customer from the first matching score rule."""
    return (
        F.when((r >= 4) & (f >= 4), "champions")
        .when(f >= 4, "loyal")
        .when((r >= 4) & (f <= 2), "new")
        .when((r <= 2) & (f >= 3), "at_risk")
        .when(r <= 2, "lost")
        .otherwise("regular")
    )


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Customers, revenue and mean recency per named segment."""
    seg = scores.withColumn("segment", segment(F.col("r_score"), F.col("f_score")))
    return seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        to_money(F.sum(F.col("monetary_value").cast("decimal(38,6)"))).alias("revenue"),
        F.avg("recency_days").alias("avg_recency_days"),
    )


def spend_deciles(known_rfm_exact: DataFrame) -> DataFrame:
    """Customers and revenue share per spending decile (decile 1 = top spenders)."""
    n = known_rfm_exact.select(F.count(F.lit(1))).scalar()
    total = known_rfm_exact.select(F.sum("_spend")).scalar()
    # Here a larger spend ranks first: rank = 1 + customers with strictly larger spend.
    ranked = rank_by_value(known_rfm_exact, "monetary_value", worse_is_larger=True, name="_rank")
    dec = ranked.withColumn("decile", _share_score(F.col("_rank"), n, 10))
    per = dec.groupBy("decile").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_spend").alias("_rev"),
        F.min("monetary_value").alias("min_spend"),
    )
    return per.select(
        "decile",
        "customers",
        to_money(F.col("_rev")).alias("revenue"),
        (F.col("_rev").cast("double") / total.cast("double")).alias("share"),
        "min_spend",
    )


def _known(history: DataFrame) -> DataFrame:
    return history.where(F.col("CustomerID").isNotNull())


def cohort_retention(history: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort active in each later month."""
    known = _known(history).select("CustomerID", utc_day("InvoiceDate").alias("_day"))
    active = known.select("CustomerID", F.trunc("_day", "month").alias("_month")).distinct()
    first = active.groupBy("CustomerID").agg(F.min("_month").alias("_cohort"))
    joined = active.join(first, "CustomerID")
    offset = (
        (F.year("_month") - F.year("_cohort")) * 12 + (F.month("_month") - F.month("_cohort"))
    ).cast("int")
    counts = joined.groupBy("_cohort", offset.alias("month_offset")).agg(F.count(F.lit(1)).alias("customers"))
    sizes = first.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "_cohort").select(
        month_label("_cohort").alias("cohort_month"),
        "month_offset",
        "customers",
        "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
    )


def purchase_intervals(history: DataFrame) -> DataFrame:
    """Orders per customer and the gaps in days between consecutive orders.

    The mean gap telescopes to (last day - first day) / (orders - 1). The longest gap
    is taken over the customer's distinct order days (same-day orders add a gap of 0),
    so the window runs over at most one row per customer and calendar day.
    """
    orders = _known(history).groupBy("CustomerID", "InvoiceNo").agg(utc_day(F.min("InvoiceDate")).alias("_day"))
    days = orders.groupBy("CustomerID", "_day").agg(F.count(F.lit(1)).alias("_orders"))
    w = Window.partitionBy("CustomerID").orderBy("_day")
    gaps = days.withColumn("_gap", F.datediff(F.lead("_day").over(w), F.col("_day")))
    per = gaps.groupBy("CustomerID").agg(
        F.sum("_orders").alias("orders"),
        F.min("_day").alias("first_order_day"),
        F.max("_day").alias("last_order_day"),
        F.max("_gap").alias("_max_gap"),
    )
    many = F.col("orders") > 1
    return per.select(
        "CustomerID",
        "orders",
        "first_order_day",
        "last_order_day",
        F.when(many, F.datediff("last_order_day", "first_order_day") / (F.col("orders") - 1)).alias("mean_gap_days"),
        F.when(many, F.coalesce("_max_gap", F.lit(0))).cast("int").alias("max_gap_days"),
    )


def new_vs_returning_daily(history: DataFrame) -> DataFrame:
    """Per day: first-time and returning customers and the revenue of each group."""
    per_day = _known(history).groupBy("CustomerID", utc_day("InvoiceDate").alias("date")).agg(
        money_sum(line_amount()).alias("_rev")
    )
    first = per_day.groupBy("CustomerID").agg(F.min("date").alias("_first"))
    joined = per_day.join(first, "CustomerID")
    is_new = F.col("date") == F.col("_first")
    return joined.groupBy("date").agg(
        F.count_if(is_new).alias("new_customers"),
        F.count_if(~is_new).alias("returning_customers"),
        to_money(F.sum(F.when(is_new, F.col("_rev")))).alias("new_revenue"),
        to_money(F.sum(F.when(~is_new, F.col("_rev")))).alias("returning_revenue"),
    ).select(
        "date",
        "new_customers",
        "returning_customers",
        F.coalesce("new_revenue", F.lit(0.0)).alias("new_revenue"),
        F.coalesce("returning_revenue", F.lit(0.0)).alias("returning_revenue"),
    )


def home_country(history: DataFrame) -> DataFrame:
    """Each customer's most common country, number of country spellings and lines."""
    counts = _known(history).groupBy("CustomerID", "Country").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("CustomerID").agg(
        F.min(F.struct((-F.col("n")).alias("_neg"), F.col("Country").alias("_c")))["_c"].alias("home_country"),
        F.count(F.lit(1)).alias("countries"),
        F.sum("n").alias("lines"),
    )
