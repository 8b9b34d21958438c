"""Visits of users, kept current while their events stream in, late ones included.

Every micro-batch first joins its events to the stored ones, then forms anew the visits that
they can touch. Both steps give the same tables when a batch is repeated after a failure, so
nothing is lost or counted twice, and no event comes too late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.calendar import utc_day
from tillroll.sources.storage import finish_rewriting, read_if_present, rewrite_partitions

#: An event this long after the one before starts a new visit.
GAP = dt.timedelta(minutes=30)

VISIT_SCHEMA = "user_id bigint, visit_start timestamp, visit_end timestamp, events bigint, purchases bigint, day date"


def visits_of(events: DataFrame) -> DataFrame:
    """One row for each visit in distinct ``events``: its user, first and last time, events and purchases."""
    by_time = Window.partitionBy("user_id").orderBy("ts")
    starts = F.coalesce(F.col("ts") >= F.lag("ts").over(by_time) + F.lit(GAP), F.lit(True))
    # Events of one time belong together, whichever comes first.
    until_now = by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = events.withColumn("_new", starts.cast("int")).withColumn("_visit", F.sum("_new").over(until_now))
    return numbered.groupBy("user_id", "_visit").agg(
        F.min("ts").alias("visit_start"),
        F.max("ts").alias("visit_end"),
        F.count("*").alias("events"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
    ).drop("_visit")


class VisitStream:
    """The stored events and visits under ``root``, both by UTC day (a visit's is that of its start)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.events_path, self.visits_path = f"{root}/events", f"{root}/visits"

    def visits(self) -> DataFrame:
        stored = read_if_present(self.spark, self.visits_path, VISIT_SCHEMA)
        return (stored if stored is not None else self.spark.createDataFrame([], VISIT_SCHEMA)).drop("day")

    def process(self, batch: DataFrame, _: int) -> None:
        """Add the events of a micro-batch and correct the visits around them."""
        for path in (self.events_path, self.visits_path):
            finish_rewriting(self.spark, path)
        new = batch.where("user_id is not null and ts is not null").distinct().withColumn("day", utc_day("ts")).persist()
        # Days are few for each batch: a bounded list for the driver.
        days = [r["day"] for r in new.select("day").distinct().collect()]
        if days:
            stored = read_if_present(self.spark, self.events_path, new.schema)
            merged = new if stored is None else stored.where(F.col("day").isin(days)).unionByName(new).distinct()
            rewrite_partitions(merged, self.events_path, "day", days)
            self._correct(new)
        new.unpersist()

    def _correct(self, new: DataFrame) -> None:
        """Form anew each user's visits from the first to the last that their ``new`` events can touch."""
        touched = new.groupBy("user_id").agg(F.min("ts").alias("begin"), F.max("ts").alias("end"))
        known = read_if_present(self.spark, self.visits_path, VISIT_SCHEMA)
        if known is not None:
            # Whole visits only: stored ones end at gaps, so nothing beyond them can join.
            joins = (F.col("visit_end") > F.col("begin") - F.lit(GAP)) & (F.col("visit_start") < F.col("end") + F.lit(GAP))
            near = known.join(touched, "user_id").where(joins)
            wider = near.groupBy("user_id").agg(F.min("visit_start").alias("first"), F.max("visit_end").alias("last"))
            touched = touched.join(wider, "user_id", "left").select(
                "user_id", F.least("begin", "first").alias("begin"), F.greatest("end", "last").alias("end")
            )
        touched = touched.checkpoint()
        first, last = touched.select(utc_day(F.min("begin")), utc_day(F.max("end"))).first()
        span = F.col("day").between(F.lit(first), F.lit(last))
        events = self.spark.read.schema(new.schema).parquet(self.events_path).where(span)
        found = visits_of(events.join(touched, "user_id").where("ts between begin and end").select(*events.columns))
        found = found.withColumn("day", utc_day("visit_start"))
        days = {r["day"] for r in found.select("day").distinct().collect()}
        if known is not None:
            replaced = known.where(span).join(touched, "user_id").where("visit_end >= begin and visit_start <= end")
            days |= {r["day"] for r in replaced.select("day").distinct().collect()}
            others = known.where(F.col("day").isin(list(days))).join(touched, "user_id", "left")
            kept = others.where("begin is null or visit_end < begin or visit_start > end").select(*known.columns)
            found = found.unionByName(kept)
        rewrite_partitions(found, self.visits_path, "day", days)

    def run(self, incoming: str, schema: StructType) -> None:
        """Process all files that have arrived in ``incoming``; a restart goes on behind the last finished batch."""
        stream = self.spark.readStream.schema(schema).option("maxFilesPerTrigger", 4).parquet(incoming)
        query = (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.root}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
