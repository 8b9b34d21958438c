"""Behavioural customer segments with Spark ML's k-means on standardized RFM features."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rfm_features(known_rfm: DataFrame) -> DataFrame:
    """f1 = recency, f2 = ln(1 + frequency), f3 = ln(1 + max(spend, 0)), each scaled to
    mean 0 and population standard deviation 1 over the customers."""
    raw = known_rfm.select(
        "CustomerID",
        F.col("recency_days").cast("double").alias("f1"),
        F.log1p(F.col("frequency_orders").cast("double")).alias("f2"),
        F.log1p(F.greatest(F.col("monetary_value"), F.lit(0.0))).alias("f3"),
    )
    stats = raw.agg(
        *[F.avg(f"f{i}").alias(f"m{i}") for i in (1, 2, 3)],
        *[F.stddev_pop(f"f{i}").alias(f"s{i}") for i in (1, 2, 3)],
    ).first()
    cols = []
    for i in (1, 2, 3):
        s = stats[f"s{i}"] or 1.0
        cols.append(((F.col(f"f{i}") - F.lit(stats[f"m{i}"])) / F.lit(s)).alias(f"f{i}"))
    return raw.select("CustomerID", *cols)


def _nearest(centers: list[list[float]]) -> Column:
    """The number of the center nearest to (f1, f2, f3); of two equally near, the lower one."""
    ranked = [
        F.struct(sum((F.col(f"f{i}") - x) ** 2 for i, x in enumerate(c, 1)).alias("d"), F.lit(k).alias("segment"))
        for k, c in enumerate(centers)
    ]
    return F.array_min(F.array(*ranked))["segment"]


def _settle(feats: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Assign and average in turn until no customer changes segment."""
    while True:
        assigned = feats.withColumn("segment", _nearest(centers))
        means = {r["segment"]: [r["a1"], r["a2"], r["a3"]] for r in assigned.groupBy("segment").agg(
            *[F.avg(f"f{i}").alias(f"a{i}") for i in (1, 2, 3)]
        ).collect()}
        moved = [means.get(k, c) for k, c in enumerate(centers)]
        if assigned.where(F.col("segment") != _nearest(moved)).isEmpty():
            return assigned
        centers = moved


def kmeans_segments(known_rfm: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster customers into ``k`` segments; each row carries its segment's centroid,
    taken as the mean feature vector of the segment's customers."""
    feats = rfm_features(known_rfm)
    vec = VectorAssembler(inputCols=["f1", "f2", "f3"], outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, featuresCol="features").fit(vec)
    assigned = _settle(feats, [list(map(float, c)) for c in model.clusterCenters()])
    centroids = assigned.groupBy("segment").agg(*[F.avg(f"f{i}").alias(f"c{i}") for i in (1, 2, 3)])
    # One row per segment: k rows.
    return assigned.join(F.broadcast(centroids), "segment").select("CustomerID", "segment", "c1", "c2", "c3")
