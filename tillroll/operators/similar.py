"""Pairs of products bought by largely the same customers.

Each product's customers are reduced to a one-permutation MinHash sketch: customers are
hashed once into buckets, and the smallest hash of each bucket is kept. Two products
share a bucket's smallest hash with a probability near their Jaccard similarity, so
joining sketches finds candidates at a cost that depends on the catalogue, not on the
number of customers. Candidates are then checked with exact counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 256
# Sampling error of a sketch is about 0.03, so pairs this far below the wanted similarity are checked too.
SLACK = 0.1


def similar_products(history: DataFrame, min_jaccard: float = 0.25, min_customers: int = 20) -> DataFrame:
    """Pairs of codes whose customer sets have a Jaccard similarity of at least ``min_jaccard``.

    Lines without a customer and products with fewer than ``min_customers`` customers
    take no part. Pairs near the limit are missed with a small chance; every reported
    similarity is exact.
    """
    bought = history.where(F.col("CustomerID").isNotNull()).select("StockCode", "CustomerID").distinct()
    sizes = bought.groupBy("StockCode").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= min_customers)
    # The pairs and their sketches are read several times; the checkpoint keeps the history from being computed again.
    bought = bought.join(sizes, "StockCode").checkpoint()
    spread = F.xxhash64("CustomerID")
    sketch = (
        bought.groupBy("StockCode", "size", F.pmod(spread, F.lit(BUCKETS)).alias("bucket"))
        .agg(F.min(spread).alias("low"))
        .withColumn("filled", F.count(F.lit(1)).over(Window.partitionBy("StockCode")))
        .checkpoint()
    )
    a, b = (sketch.select("bucket", "low", *[F.col(c).alias(f"{c}_{s}") for c in ("StockCode", "size", "filled")]) for s in "ab")
    pairs = (
        a.join(b, ["bucket", "low"])
        .where(F.col("StockCode_a") < F.col("StockCode_b"))
        # Sets of too different sizes cannot be similar enough.
        .where(F.least("size_a", "size_b") >= min_jaccard * F.greatest("size_a", "size_b"))
        .groupBy("StockCode_a", "StockCode_b", "size_a", "size_b", "filled_a", "filled_b")
        .agg(F.count(F.lit(1)).alias("shared"))
        .where(F.col("shared") >= (min_jaccard - SLACK) * F.greatest("filled_a", "filled_b"))
    )
    a_smaller = F.col("size_a") <= F.col("size_b")
    pairs = pairs.select(
        "StockCode_a", "StockCode_b", "size_a", "size_b",
        F.when(a_smaller, F.col("StockCode_a")).otherwise(F.col("StockCode_b")).alias("small"),
        F.when(a_smaller, F.col("StockCode_b")).otherwise(F.col("StockCode_a")).alias("large"),
    )
    few = bought.select(F.col("StockCode").alias("small"), "CustomerID")
    many = bought.select(F.col("StockCode").alias("large"), "CustomerID")
    jaccard = F.col("common") / (F.col("size_a") + F.col("size_b") - F.col("common"))
    return (
        pairs.join(few, "small")
        .join(many, ["large", "CustomerID"])
        .groupBy("StockCode_a", "StockCode_b", "size_a", "size_b")
        .agg(F.count(F.lit(1)).alias("common"))
        .select(F.col("StockCode_a").alias("code_a"), F.col("StockCode_b").alias("code_b"), jaccard.alias("jaccard"))
        .where(F.col("jaccard") >= min_jaccard)
    )
