"""Market-basket analysis with Spark ML's parallel FP-growth.

A basket is the set of distinct product codes of one invoice; baskets are built with a
grouped ``collect_set`` (bounded by the lines of one invoice). Most codes are never part of a
larger frequent set, yet they would fill FP-growth's trees with branches that no two baskets
share. So frequent pairs are counted first, and FP-growth mines only codes that have a partner.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.storage import shared_root


def baskets(history: DataFrame) -> DataFrame:
    return history.groupBy("InvoiceNo").agg(F.collect_set("StockCode").alias("items"))


def _only(codes: list[str]) -> Column:
    """The items of a basket that are among ``codes``, in order."""
    return F.array_sort(F.filter("items", lambda code: code.isin(codes))).alias("items")


def _partners(data: DataFrame, codes: list[str], least: int) -> list[str]:
    """Those of ``codes`` that share at least ``least`` baskets with another of them."""
    firsts = data.select(_only(codes)).select("items", F.posexplode("items").alias("at", "first"))
    rest = F.slice("items", F.col("at") + 2, F.size("items"))
    pairs = firsts.select("first", F.explode(rest).alias("second")).groupBy("first", "second").count()
    frequent = pairs.where(F.col("count") >= least)
    return [r[0] for r in frequent.select(F.explode(F.array("first", "second"))).distinct().collect()]


def _model(history: DataFrame, min_support: float, min_confidence: float) -> tuple[FPGrowthModel, DataFrame, int]:
    """The mined sets of two and more codes, the frequent codes with their counts, and the number of baskets."""
    shared_root(history.sparkSession)
    # Read by every step of the mining.
    data = baskets(history).select("items").checkpoint()
    n = data.count()
    least = math.ceil(min_support * n)
    counts = data.select(F.explode("items").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("freq"))
    # At most the average basket's size divided by the support.
    singles = counts.where(F.col("freq") >= least).collect()
    # Baskets stay when nothing is left in them: supports are shares of all baskets.
    paired = data.select(_only(_partners(data, [r["code"] for r in singles], least)))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(paired)
    return model, history.sparkSession.createDataFrame(singles, "code string, freq bigint"), n


def frequent_itemsets(history: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Every set of codes found in at least ``min_support`` of the baskets."""
    model, singles, n = _model(history, min_support, 0.0)
    sets = singles.select(F.array("code").alias("items"), "freq").unionByName(model.freqItemsets.where(F.size("items") > 1))
    return sets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("freq"),
        (F.col("freq") / n).alias("support"),
    )


def association_rules(history: DataFrame, min_support: float = 0.005, min_confidence: float = 0.2) -> DataFrame:
    """Rules 'baskets with these codes also hold that code' with confidence and lift."""
    model, *_ = _model(history, min_support, min_confidence)
    rules = model.associationRules
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        "confidence",
        "lift",
        "support",
    )
