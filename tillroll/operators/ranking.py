"""Global ranks without moving every row to one task.

``rank = 1 + number of rows with a strictly worse value`` is computed from the counts
of the distinct values: the rows are first collapsed to one row per distinct value
(partial aggregation, so a value shared by a third of all rows is one row), the
distinct values are cut into ranges at approximate quantiles, a running count is
taken inside each range and the totals of the earlier ranges are added. Only the
range totals (one row per range) are broadcast. The ranks are joined back to the rows
on the value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANGES = 64


def _range_index(value: Column, bounds: list, worse_is_larger: bool) -> Column:
    """Index of the range holding ``value``; ranges are numbered from the worst end."""
    if worse_is_larger:
        parts = [F.when(value < F.lit(b), 1).otherwise(0) for b in bounds]
    else:
        parts = [F.when(value > F.lit(b), 1).otherwise(0) for b in bounds]
    out = F.lit(0)
    for p in parts:
        out = out + p
    return out


def rank_by_value(df: DataFrame, column: str, worse_is_larger: bool, name: str = "rank") -> DataFrame:
    """Add ``name`` = 1 + number of rows of ``df`` whose ``column`` is strictly worse.

    Worse means larger when ``worse_is_larger``, else smaller. Tied values share a rank.
    ``column`` must not be NULL.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    probs = [i / _RANGES for i in range(1, _RANGES)]
    # Cut points of the distinct values: at most _RANGES - 1 numbers on the driver.
    row = counts.agg(F.percentile_approx(F.col(column), probs, 1000).alias("_b")).first()
    bounds = sorted(set(row["_b"] or []))
    order = F.col(column).desc() if worse_is_larger else F.col(column).asc()
    ranged = counts.withColumn("_r", _range_index(F.col(column), bounds, worse_is_larger))
    before_in_range = F.coalesce(
        F.sum("_n").over(Window.partitionBy("_r").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    local = ranged.withColumn("_before", before_in_range)
    totals = ranged.groupBy("_r").agg(F.sum("_n").alias("_t"))
    # One row per range: the running total over earlier ranges is a tiny single-partition window.
    offsets = totals.select(
        "_r",
        F.coalesce(
            F.sum("_t").over(Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    ranks = local.join(F.broadcast(offsets), "_r").select(
        F.col(column), (F.lit(1) + F.col("_before") + F.col("_offset")).cast("bigint").alias(name)
    )
    return df.join(ranks, column)
