"""Weekly demand forecasts of many products at once.

Each product's weekly units are one array, bounded by the calendar, and the forecast is a
fold over it, so all series are smoothed side by side inside Spark's own expressions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import utc_day

#: How fast level and trend follow new weeks, and what remains of the trend a week later.
LEVEL = 0.2
TREND = 0.1
DAMPING = 0.9


def week_start(day: Column) -> Column:
    """The Monday that starts the ISO week of a date."""
    return F.date_sub(F.next_day(day, "MON"), 7)


def smoothed(series: Column) -> Column:
    """Level and trend after the last value of ``series`` (an array of double): Holt's linear smoothing, damped."""

    def state_of(level: Column, trend: Column) -> Column:
        return F.named_struct(F.lit("level"), level, F.lit("trend"), trend)

    def follow(state: Column, value: Column) -> Column:
        expected = state["level"] + DAMPING * state["trend"]
        level = LEVEL * value + (1 - LEVEL) * expected
        trend = TREND * (level - state["level"]) + (1 - TREND) * DAMPING * state["trend"]
        return state_of(level, trend)

    first = F.slice(series, 1, 4)
    start = F.aggregate(first, F.lit(0.0), lambda a, b: a + b) / F.size(first)
    rest = F.slice(series, 5, F.greatest(F.size(series), F.lit(1)))
    return F.aggregate(rest, state_of(start, F.lit(0.0)), follow)


def forecast_demand(history: DataFrame, first_week: dt.date, weeks: int = 8, products: int = 50) -> DataFrame:
    """Forecast units of the best-selling products for ``weeks`` weeks from ``first_week``, a Monday.

    Only earlier weeks are learned from: they choose the ``products`` (most units, ties by code) and
    give their series, in which a week without sales has none. Series are smoothed on a logarithmic
    scale, so one huge order doesn't drive the forecast. Returns ``StockCode``, ``week``,
    ``forecast_units`` and the ``actual_units`` that the history holds for that week.
    """
    weekly = history.groupBy("StockCode", week_start(utc_day("InvoiceDate")).alias("week")).agg(
        F.sum("Quantity").cast("bigint").alias("units")
    )
    start = F.lit(first_week)
    known = weekly.where(F.col("week") < start)
    chosen = (
        known.groupBy("StockCode")
        .agg(
            F.sum("units").alias("total"),
            F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("by_week"),
        )
        .orderBy(F.desc("total"), "StockCode")
        .limit(products)
    )
    begin = known.select(F.min("week")).first()[0] or first_week - dt.timedelta(7)
    past = F.sequence(F.lit(begin), F.date_sub(start, 7), F.expr("interval 7 days"))
    series = F.transform(past, lambda w: F.log1p(F.coalesce(F.try_element_at("by_week", w), F.lit(0)).cast("double")))
    ahead = F.sequence(F.lit(1), F.lit(weeks))
    # The damped trend adds up to less and less: d + d^2 + ... + d^k.
    reach = DAMPING * (1 - F.pow(F.lit(DAMPING), F.col("k"))) / (1 - DAMPING)
    forecast = chosen.select("StockCode", smoothed(series).alias("s"), F.explode(ahead).alias("k")).select(
        "StockCode",
        F.date_add(start, (F.col("k") - 1) * 7).alias("week"),
        F.greatest(F.lit(0.0), F.expm1(F.col("s.level") + F.col("s.trend") * reach)).alias("forecast_units"),
    )
    return forecast.join(weekly, ["StockCode", "week"], "left").select(
        "StockCode", "week", "forecast_units", F.coalesce("units", F.lit(0)).cast("bigint").alias("actual_units")
    )
