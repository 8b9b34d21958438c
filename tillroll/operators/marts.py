"""Gold marts of one cleaned batch.

Three of the marts share one shape, a sales summary: lines with a negative amount are
left out, then revenue (exact sum, rounded half up to 2 decimals), distinct invoices,
units and distinct customers are taken per group. The fourth mart is customer RFM,
which keeps every line. All of them are plain grouped aggregates, so Spark runs a
partial aggregate before every shuffle and a hot group (the guest customer, a big
country) shrinks to one row per task before it moves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import utc_day
from tillroll.functions.money import line_amount, money_sum, to_money

# Named measures of a sales summary.
MEASURES = {
    "revenue": lambda: to_money(money_sum(F.col("_amount"))).alias("revenue"),
    "orders": lambda: F.count_distinct("InvoiceNo").alias("orders"),
    "qty": lambda: F.sum("Quantity").cast("bigint").alias("qty"),
    "customers": lambda: F.count_distinct("CustomerID").alias("customers"),
}


def with_amount(df: DataFrame) -> DataFrame:
    """Add ``_amount``: the exact 6-decimal line amount."""
    return df.withColumn("_amount", line_amount("Quantity", "UnitPrice"))


def exclude_negative_amounts(df: DataFrame) -> DataFrame:
    """Drop lines whose amount is negative or unknown (returns are removed, not netted)."""
    return df.where(F.col("Quantity") * F.col("UnitPrice") >= 0)


def sales_summary(silver: DataFrame, by: list[Column | str], measures: list[str]) -> DataFrame:
    """Group non-negative lines by ``by`` and compute the named ``measures``."""
    lines = with_amount(exclude_negative_amounts(silver))
    return lines.groupBy(*by).agg(*[MEASURES[m]() for m in measures])


def daily_revenue(silver: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Revenue, distinct invoices and distinct customers per UTC invoice day.

    ``per`` adds leading group columns, e.g. the batch date to build the mart of
    every batch in one pass.
    """
    by = [*per, utc_day("InvoiceDate").alias("date")]
    return sales_summary(silver, by, ["revenue", "orders", "customers"])


def top_products(silver: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Revenue, units and distinct customers per (StockCode, Description); no limit."""
    return sales_summary(silver, [*per, "StockCode", "Description"], ["revenue", "qty", "customers"])


def country_performance(silver: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Revenue, distinct invoices and distinct customers per Country as written."""
    return sales_summary(silver, [*per, "Country"], ["revenue", "orders", "customers"])


def customer_rfm(silver: DataFrame, snapshot_date: dt.date | str | None, per: tuple[str, ...] = ()) -> DataFrame:
    """Recency, frequency and monetary value per customer as of ``snapshot_date``.

    Every line counts (no amount filter, no date cut-off); all lines without a customer
    form one row with a NULL CustomerID. Recency is negative for orders after the
    snapshot. With ``snapshot_date=None`` the snapshot is each row's batch date and
    the batch is a group column, giving the mart of every batch at once.
    """
    if snapshot_date is None:
        per = tuple(dict.fromkeys([*per, "ingest_date"]))
        snap = F.col("ingest_date")
    else:
        d = snapshot_date if isinstance(snapshot_date, dt.date) else dt.date.fromisoformat(snapshot_date)
        snap = F.lit(d)
    per_customer = with_amount(silver).groupBy(*per, "CustomerID").agg(
        F.max("InvoiceDate").alias("_last_ts"),
        F.count_distinct("InvoiceNo").alias("frequency_orders"),
        money_sum(F.col("_amount")).alias("_spend"),
    )
    last_day = utc_day("_last_ts")
    return per_customer.select(
        *per,
        "CustomerID",
        snap.alias("snapshot_date"),
        last_day.alias("last_order_date"),
        F.datediff(snap, last_day).alias("recency_days"),
        "frequency_orders",
        to_money(F.col("_spend"), None).alias("monetary_value"),
    )


# Sort order of each mart when it is written as a single file: (column, descending).
_MART_ORDER = {
    "daily_revenue": [("date", False)],
    "top_products": [("revenue", True), ("StockCode", False), ("Description", False)],
    "country_performance": [("revenue", True), ("Country", False)],
    "customer_rfm": [("CustomerID", False)],
}


def mart_order(mart: str) -> list[Column]:
    """Sort order of a mart's single-file output; ties broken by the group keys."""
    return [F.col(c).desc() if desc else F.col(c).asc() for c, desc in _MART_ORDER[mart]]
