"""Sales analytics over the deduplicated history: products, countries, invoices, time.

Line amounts are exact 6-decimal decimals; lines with a negative amount are left out
where the reports say so. Grouped reports rely on Spark's partial aggregation; per-day
windows run over one row per calendar day (bounded by the time span, not the data).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import iso_weekday, month_label, utc_day, utc_hour
from tillroll.functions.money import AMOUNT_TYPE, line_amount, money_sum, to_money
from tillroll.functions.text import description_key
from tillroll.operators import marts
from tillroll.sources.storage import stored_lookup


def _sales(history: DataFrame) -> DataFrame:
    """History lines with their amount, negative amounts excluded; an amount too large to hold is NULL."""
    return marts.with_amount(marts.exclude_negative_amounts(history))


def monthly_country_rollup(history: DataFrame) -> DataFrame:
    """Revenue, invoices and customers per (month, country), per month and in total."""
    lines = _sales(history).withColumn("month", month_label(utc_day("InvoiceDate")))
    # One row per invoice and customer first: the rollup copies every row it is given several times.
    invoices = lines.groupBy("month", "Country", "InvoiceNo", "CustomerID").agg(money_sum(F.col("_amount")).alias("_amount"))
    rolled = invoices.rollup("month", "Country").agg(
        to_money(money_sum(F.col("_amount"))).alias("revenue"),
        F.count_distinct("InvoiceNo").alias("orders"),
        F.count_distinct("CustomerID").alias("customers"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(level.alias("level"), "month", "Country", "revenue", "orders", "customers")


def country_month_pivot(history: DataFrame, year: int = 2023) -> DataFrame:
    """One row per country: revenue of each month of ``year`` as m01..m12, and the total."""
    day = utc_day("InvoiceDate")
    lines = _sales(history).where(F.year(day) == year).withColumn("_m", F.month(day))
    per_month = lines.groupBy("Country", "_m").agg(money_sum(F.col("_amount")).alias("_rev"))
    months = [to_money(F.max(F.when(F.col("_m") == m, F.col("_rev")))).alias(f"m{m:02d}") for m in range(1, 13)]
    return per_month.groupBy("Country").agg(*months, to_money(money_sum(F.col("_rev"))).alias("total"))


def _product_totals(history: DataFrame, by: list[str]) -> DataFrame:
    return _sales(history).groupBy(*by).agg(
        money_sum(F.col("_amount")).alias("_rev"),
        F.sum("Quantity").cast("bigint").alias("qty"),
        F.count_distinct("CustomerID").alias("customers"),
    )


def top_products_per_country(history: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue in each country."""
    totals = _sales(history).groupBy("Country", "StockCode").agg(
        money_sum(F.col("_amount")).alias("_rev"), F.sum("Quantity").cast("bigint").alias("qty")
    )
    w = Window.partitionBy("Country").orderBy(F.col("_rev").desc(), F.col("StockCode").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("Country", F.col("rank").cast("int"), "StockCode", to_money(F.col("_rev")).alias("revenue"), "qty")


def top_n_products(history: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` best-selling products by revenue with their share of all revenue."""
    # The window runs over one row for each product of the catalogue.
    everything = F.sum("_rev").over(Window.partitionBy())
    totals = _product_totals(history, ["StockCode"]).withColumn("_grand", everything)
    top = totals.orderBy(F.col("_rev").desc(), F.col("StockCode").asc()).limit(n)
    w = Window.orderBy(F.col("_rev").desc(), F.col("StockCode").asc())
    # The window runs over the n rows left after the top-n limit.
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "StockCode",
        to_money(F.col("_rev")).alias("revenue"),
        "qty",
        "customers",
        (F.col("_rev").cast("double") / F.col("_grand").cast("double")).alias("share"),
    )


def invoice_totals(history: DataFrame) -> DataFrame:
    """One row per invoice: customer, country, time, lines, units and value."""
    return marts.with_amount(history).groupBy("InvoiceNo").agg(
        F.min("CustomerID").alias("CustomerID"),
        F.min("Country").alias("Country"),
        F.min("InvoiceDate").alias("invoice_time"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("Quantity").cast("bigint").alias("units"),
        to_money(money_sum(F.col("_amount"))).alias("value"),
    )


def basket_size_distribution(invoices: DataFrame) -> DataFrame:
    """How many invoices have each number of lines, with mean value and units."""
    return invoices.groupBy("lines").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.avg("value").alias("avg_value"),
        F.avg("units").alias("avg_units"),
    )


def weekday_hour_profile(history: DataFrame) -> DataFrame:
    """Lines, invoices and revenue per ISO weekday and UTC hour."""
    lines = marts.with_amount(history)
    return lines.groupBy(
        iso_weekday(utc_day("InvoiceDate")).alias("weekday"), utc_hour("InvoiceDate").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("InvoiceNo").alias("invoices"),
        to_money(money_sum(F.col("_amount"))).alias("revenue"),
    )


def product_lifecycle(history: DataFrame) -> DataFrame:
    """Per product: first and last sale day, active days, lines, units, revenue, descriptions."""
    lines = marts.with_amount(history).withColumn("_day", utc_day("InvoiceDate"))
    return lines.groupBy("StockCode").agg(
        F.min("_day").alias("first_day"),
        F.max("_day").alias("last_day"),
        F.count_distinct("_day").alias("active_days"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("Quantity").cast("bigint").alias("units"),
        to_money(money_sum(F.col("_amount"))).alias("revenue"),
        F.count_distinct("Description").alias("descriptions"),
    )


def price_changes(history: DataFrame) -> DataFrame:
    """Days on which a product's usual price differs from its previous sale day."""
    counts = history.groupBy("StockCode", utc_day("InvoiceDate").alias("date"), "UnitPrice").agg(
        F.count(F.lit(1)).alias("n")
    )
    day_price = counts.groupBy("StockCode", "date").agg(
        F.min(F.struct((-F.col("n")).alias("_neg"), F.col("UnitPrice").alias("_p")))["_p"].alias("price")
    )
    w = Window.partitionBy("StockCode").orderBy("date")
    prev = day_price.select(
        "StockCode",
        "date",
        F.lag("price").over(w).alias("old_price"),
        F.col("price").alias("new_price"),
        F.datediff("date", F.lag("date").over(w)).alias("days_since"),
    )
    return prev.where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("new_price")))


def revenue_moving_average(daily: DataFrame) -> DataFrame:
    """Daily revenue with a 7-calendar-day sum and mean and a running total.

    ``daily`` has one row per day (bounded by the calendar); sums are exact over the
    rounded daily values.
    """
    rev = F.col("revenue").cast("decimal(38,2)")
    day_no = F.unix_date("date")
    w7 = Window.orderBy(day_no).rangeBetween(-6, 0)
    run = Window.orderBy(day_no).rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "date",
        "revenue",
        F.sum(rev).over(w7).cast("double").alias("revenue_7d"),
        (F.sum(rev).over(w7).cast("double") / 7).alias("avg_7d"),
        F.sum(rev).over(run).cast("double").alias("cumulative_revenue"),
    )


def daily_revenue_anomalies(daily: DataFrame, window_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose revenue is more than ``threshold`` standard deviations from the mean of
    the preceding ``window_days`` trading days (days with sales)."""
    w = Window.orderBy("date").rowsBetween(-window_days, -1)
    stats = daily.select(
        "date",
        "revenue",
        F.count("revenue").over(w).alias("_n"),
        F.avg("revenue").over(w).alias("mean_28"),
        F.stddev_pop("revenue").over(w).alias("std_28"),
    ).where(F.col("_n") == window_days)
    z = F.when(F.col("std_28") != 0, (F.col("revenue") - F.col("mean_28")) / F.col("std_28"))
    return stats.select(
        "date",
        "revenue",
        "mean_28",
        "std_28",
        z.alias("z"),
        F.coalesce(F.abs(z) > threshold, F.lit(False)).alias("anomaly"),
    )


def monthly_net_revenue(typed: DataFrame) -> DataFrame:
    """Per month: sales, cancellations, discounts, bad debt and their sum, the net revenue.

    Repeated lines count once. Negative prices count only as bad debt.
    """
    keys = ["InvoiceNo", "StockCode", "InvoiceDate", "CustomerID", "Quantity", "UnitPrice"]
    known = typed.dropna(subset=[*keys[:3], *keys[4:], "Country"]).select(*keys).distinct()
    kind = (
        F.when(F.col("InvoiceNo").startswith("C"), "cancellations")
        .when(F.col("InvoiceNo").startswith("A"), "bad_debt")
        .when(F.col("StockCode") == "DISC", "discounts")
        .otherwise("sales")
    )
    lines = known.select(month_label(utc_day("InvoiceDate")).alias("month"), kind.alias("kind"), "UnitPrice", line_amount().alias("_amount"))
    amount = F.col("_amount")
    kinds = [
        to_money(F.sum(F.when(F.col("kind") == k, amount).otherwise(0))).alias(k)
        for k in ("sales", "cancellations", "discounts", "bad_debt")
    ]
    counted = lines.where((F.col("UnitPrice") >= 0) | (F.col("kind") == "bad_debt"))
    return counted.groupBy("month").agg(*kinds, to_money(F.sum(amount)).alias("net_revenue"))


def product_dimension(history: DataFrame) -> DataFrame:
    """Each product's successive descriptions with the dates from and to which they hold.

    Spelling variants in case and spacing are one name. A day's name is the one on most of its
    lines (ties: the first in code-point order); days in a row with one name form a version.
    """
    named = history.where(F.col("Description").isNotNull()).groupBy(
        "StockCode", utc_day("InvoiceDate").alias("day"), description_key("Description").alias("name")
    )
    days = (
        named.agg(F.count(F.lit(1)).alias("n"))
        .groupBy("StockCode", "day")
        .agg(F.min(F.struct((-F.col("n")).alias("n"), "name"))["name"].alias("name"))
    )
    by_time = Window.partitionBy("StockCode").orderBy("day")
    starts = days.withColumn("before", F.lag("name").over(by_time)).where("before is null or before <> name")
    until = F.date_sub(F.lead("day").over(by_time), 1)
    return starts.select(
        "StockCode",
        F.row_number().over(by_time).cast("int").alias("version"),
        F.col("name").alias("description"),
        F.col("day").alias("valid_from"),
        until.alias("valid_to"),
        until.isNull().alias("is_current"),
    )


def under_valid_names(history: DataFrame, dimension: DataFrame) -> DataFrame:
    """``history`` with the product name that was valid on each sale's day, and its version.

    ``dimension`` is a :func:`product_dimension`. Sales are matched by code, and only the versions of
    that code are compared with the day; as versions don't overlap, no sale is repeated. A sale
    before its code's first version, or of a code without one, has no name.
    """
    versions = stored_lookup(dimension, "product_versions").select(
        F.col("StockCode").alias("_code"),
        F.col("description").alias("valid_name"),
        F.col("version").alias("name_version"),
        "valid_from",
        F.coalesce("valid_to", F.lit(dt.date.max)).alias("_until"),
    )
    day = utc_day("InvoiceDate")
    valid = (F.col("StockCode") == F.col("_code")) & (day >= F.col("valid_from")) & (day <= F.col("_until"))
    return history.join(versions, valid, "left").select(*history.columns, "valid_name", "name_version")


def batch_returns(typed_raw: DataFrame) -> DataFrame:
    """Return lines: cancellation invoices with a negative quantity and a valid price,
    each distinct raw line once across all batches."""
    return typed_raw.where(
        F.col("raw_InvoiceNo").startswith("C")
        & F.col("StockCode").isNotNull()
        & F.col("InvoiceDate").isNotNull()
        & (F.col("Quantity") < 0)
        & (F.col("UnitPrice") >= 0)
    )


def returns_by_product(returns: DataFrame, history: DataFrame) -> DataFrame:
    """Returned units and value against units sold, per product with returns."""
    amount = (F.abs(F.col("Quantity")) * F.col("UnitPrice")).try_cast(AMOUNT_TYPE)
    ret = returns.groupBy("StockCode").agg(
        (-F.sum("Quantity")).cast("bigint").alias("returned_units"),
        to_money(F.sum(amount)).alias("returned_value"),
        F.count(F.lit(1)).alias("return_lines"),
    )
    sold = history.groupBy("StockCode").agg(F.sum("Quantity").cast("bigint").alias("_sold"))
    joined = ret.join(sold, "StockCode", "left").withColumn("sold_units", F.coalesce("_sold", F.lit(0)).cast("bigint"))
    return joined.select(
        "StockCode",
        "returned_units",
        "returned_value",
        "return_lines",
        "sold_units",
        F.when(F.col("sold_units") != 0, F.col("returned_units") / F.col("sold_units")).alias("return_rate"),
    )


def match_cancellations(cancels: DataFrame, history: DataFrame) -> DataFrame:
    """Link each cancellation to the latest earlier sale of the product to the customer.

    An as-of join written as one window: cancellations and sales are merged into one
    time line per (customer, product); at equal times sales come first, ordered so the
    preferred sale (highest invoice number, then quantity, then price) is the last one
    seen; each cancellation takes the last sale seen so far.
    """
    keys = ["CustomerID", "StockCode"]
    c = cancels.select(
        *keys,
        F.col("InvoiceDate").alias("_t"),
        F.lit(1).alias("_kind"),
        F.col("InvoiceNo").alias("cancel_invoice"),
        F.col("Quantity").alias("cancel_qty"),
        F.col("UnitPrice").alias("cancel_price"),
        F.lit(None).cast("struct<inv:string,ts:timestamp,qty:int,price:double>").alias("_sale"),
    )
    s = history.where(F.col("CustomerID").isNotNull()).select(
        *keys,
        F.col("InvoiceDate").alias("_t"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast("string").alias("cancel_invoice"),
        F.lit(None).cast("int").alias("cancel_qty"),
        F.lit(None).cast("double").alias("cancel_price"),
        F.struct(
            F.col("InvoiceNo").alias("inv"),
            F.col("InvoiceDate").alias("ts"),
            F.col("Quantity").alias("qty"),
            F.col("UnitPrice").alias("price"),
        ).alias("_sale"),
    )
    w = (
        Window.partitionBy(*keys)
        .orderBy("_t", "_kind", F.col("_sale.inv").asc_nulls_first(), F.col("_sale.qty").asc_nulls_first(), F.col("_sale.price").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    merged = c.unionByName(s).withColumn("_match", F.last("_sale", ignorenulls=True).over(w))
    return merged.where(F.col("_kind") == 1).select(
        "cancel_invoice",
        "StockCode",
        "CustomerID",
        F.col("_t").alias("cancel_time"),
        "cancel_qty",
        "cancel_price",
        F.col("_match.inv").alias("sale_invoice"),
        F.col("_match.ts").alias("sale_time"),
        F.col("_match.qty").alias("sale_qty"),
    )
