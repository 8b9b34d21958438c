"""Spelling variants of countries, descriptions and customer numbers.

Each report first counts rows per raw spelling (a grouped aggregate whose output is
bounded by the number of distinct spellings, not by the data) and then works on those
counts. "Most common spelling, ties by the smallest" is a ``min`` over
``struct(-rows, value)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import country_key, customer_key, description_key
from tillroll.sources.storage import stored_lookup


def _most_common(value: str, rows: str = "n"):
    return F.min(F.struct((-F.col(rows)).alias("_neg"), F.col(value).alias("_v")))["_v"]


def country_variants(lines: DataFrame) -> DataFrame:
    """Every raw Country spelling with its normalized key and the key's canonical spelling."""
    counts = lines.where(F.col("Country").isNotNull()).groupBy("Country").agg(F.count(F.lit(1)).alias("rows"))
    keyed = counts.withColumn("country_key", country_key("Country"))
    w = Window.partitionBy("country_key").orderBy(F.col("rows").desc(), F.col("Country").asc())
    return keyed.select(
        "Country",
        "country_key",
        F.first("Country").over(w).alias("canonical"),
        "rows",
    )


def description_variants(lines: DataFrame) -> DataFrame:
    """Product codes sold under two or more raw descriptions."""
    counts = (
        lines.where(F.col("StockCode").isNotNull() & F.col("Description").isNotNull())
        .groupBy("StockCode", "Description")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_code = counts.groupBy("StockCode").agg(
        F.count(F.lit(1)).alias("variants"),
        F.count_distinct(description_key("Description")).alias("normalized_variants"),
        _most_common("Description").alias("top_description"),
        F.sum("n").alias("rows"),
    )
    return per_code.where(F.col("variants") >= 2)


def customer_id_variants(lines: DataFrame) -> DataFrame:
    """Customer numbers written in more than one way (e.g. '12345' and '12345.0')."""
    counts = (
        lines.where(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("customer_key", customer_key("CustomerID"))
    )
    per_key = counts.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("n").alias("rows"),
        _most_common("CustomerID").alias("main_spelling"),
    )
    return per_key.where(F.col("spellings") >= 2)


def product_names(lines: DataFrame) -> DataFrame:
    """Each product code with the raw description on most of its lines, ``product_name``."""
    counts = lines.where(F.col("StockCode").isNotNull() & F.col("Description").isNotNull()).groupBy("StockCode", "Description")
    return counts.agg(F.count(F.lit(1)).alias("n")).groupBy("StockCode").agg(_most_common("Description").alias("product_name"))


def conform(history: DataFrame, lines: DataFrame) -> DataFrame:
    """``history`` with one agreed ``country_name``, ``customer_key`` and ``product_name`` for all spellings.

    The names are those most common among the landed ``lines``. The lookup tables have one row for
    each spelling of a country and each product code, so they stay small while the history grows,
    and Spark sends them to the rows; should one be large, it splits keys that hold many rows.
    """
    countries = country_variants(lines).select("Country", F.col("canonical").alias("country_name"))
    named = history.join(stored_lookup(countries, "countries"), "Country", "left").join(
        stored_lookup(product_names(lines), "product_names"), "StockCode", "left"
    )
    return named.select(*history.columns, "country_name", customer_key("CustomerID").alias("customer_key"), "product_name")
