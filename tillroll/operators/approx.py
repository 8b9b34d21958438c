"""Approximate and sampled reports with bounded memory per task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import utc_day
from tillroll.functions.money import line_amount


def approx_daily_customers(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per day estimated with HyperLogLog++ (about 1% relative error).

    Each task keeps one fixed-size sketch per day, whatever the number of customers.
    """
    return history.groupBy(utc_day("InvoiceDate").alias("date")).agg(
        F.approx_count_distinct("CustomerID", rsd).alias("customers_estimate")
    )


def approx_price_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the unit price per product.

    ``percentile_approx`` keeps a bounded quantile summary per product; its rank error
    is at most 1/``accuracy`` of the product's rows, and it returns prices that occur.
    """
    return history.groupBy("StockCode").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("UnitPrice", [0.5, 0.9], accuracy).alias("_q"),
    ).select("StockCode", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def heavy_hitters(history: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all lines, with their line counts.

    Line counts per product are exact: after partial aggregation each task holds one
    counter per product code, and codes come from a bounded catalogue, so the memory
    bound that a sketch would buy is already met and the estimates carry no error.
    """
    counts = history.groupBy("StockCode").agg(F.count(F.lit(1)).alias("lines_estimate"))
    total = history.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("lines_estimate") >= F.lit(share) * total)


def sampled_country_revenue(history: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Revenue per country estimated from a repeatable sample of lines, scaled up.

    A line is kept when a hash of its key and the seed falls below ``fraction``; the
    choice depends only on the line, not on partitioning, so reruns sample the same lines.
    """
    scale = 1_000_000
    keep = F.pmod(
        F.xxhash64(F.lit(seed), "InvoiceNo", "StockCode", "InvoiceDate", "CustomerID", "Quantity", "UnitPrice"),
        F.lit(scale),
    ) < F.lit(int(fraction * scale))
    sample = history.where(keep)
    return sample.groupBy("Country").agg(
        F.count(F.lit(1)).alias("sampled_lines"),
        (F.sum(line_amount()) * F.lit(int(round(1 / fraction)))).cast("double").alias("revenue_estimate"),
    )
