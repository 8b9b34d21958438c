"""Clean landed batches continuously and keep the derived tables current.

Landed batches arrive as files in a landing folder; each line carries its batch date. A
file-source stream picks them up; each micro-batch is handled by ``foreachBatch``,
which runs plain DataFrame jobs and writes every output idempotently under the
micro-batch id, so a restart after a failure rewrites, never duplicates, that batch:

* silver: clean rows whose key was not emitted for an earlier batch (silver is partitioned
  by invoice month and holds the emitted keys without a time limit);
* quarantine: rows each batch's cleaning rejects, with the reason;
* quality: the silver suite's results per batch, and an alert row per failing check;
* daily revenue: the day rows touched by newly emitted lines, recomputed and upserted;
* hourly country revenue: rows at or after the watermark (latest invoice time of all
  earlier batches minus the allowed lateness), with late rows counted per batch;
* customer state: last invoice time, spend and first batch of each invoice, added up per
  customer when read; a micro-batch adds to the state without reading earlier lines.

A job computes only the outputs it is asked for.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_label, utc_day, utc_hour_start
from tillroll.functions.money import line_amount, money_sum, to_money
from tillroll.operators import cleaning, marts, quality
from tillroll.sources.rules import CleaningRules
from tillroll.sources.storage import read_batch, read_if_present
from tillroll.sources.suites import Check
from tillroll.sources.tables import LANDED_SCHEMA, SILVER_SCHEMA

SILVER_MONTH_SCHEMA = SILVER_SCHEMA + ", invoice_month string"

FROM_SILVER = ("silver", "daily_revenue", "customers", "hourly_country_revenue")
OUTPUTS = (*FROM_SILVER, "rejected", "quality")


class SilverStream:
    """Paths and rules of one continuous cleaning job."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: CleaningRules,
        checks: list[Check],
        lateness_hours: int = 48,
        outputs: tuple[str, ...] = OUTPUTS,
    ):
        self.spark = spark
        self.root = root
        self.rules = rules
        self.checks = checks
        self.lateness = lateness_hours
        self.outputs = outputs

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- inputs -------------------------------------------------------------------

    def run(self, landing: str) -> None:
        """Process every landed batch not yet processed, then stop (restartable)."""
        stream = self.spark.readStream.schema(LANDED_SCHEMA).parquet(landing)
        query = (
            stream.writeStream.foreachBatch(self._process)
            .option("checkpointLocation", self.path("_checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def _earlier(self, name: str, schema: str, epoch: int) -> DataFrame | None:
        """What earlier micro-batches stored; a retried one must not see its own output."""
        stored = read_if_present(self.spark, self.path(name), schema + ", epoch int")
        return stored.where(F.col("epoch") < epoch) if stored is not None else None

    # -- one micro-batch --------------------------------------------------------------

    def _process(self, batch: DataFrame, epoch: int) -> None:
        if len(self.outputs) == 1:
            return self._outputs(batch, epoch)
        # The micro-batch feeds several outputs; keep it for the duration of this call
        # (a lost copy is simply re-read from the landing files).
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._outputs(batch, epoch)
        finally:
            batch.unpersist()

    def _outputs(self, batch: DataFrame, epoch: int) -> None:
        epoch_part = f"epoch={epoch}"
        typed = cleaning.standardize(batch)
        if "rejected" in self.outputs:
            cleaning.rejected(batch, self.rules).write.mode("overwrite").parquet(self.path(f"quarantine/{epoch_part}"))
        if "quality" in self.outputs:
            results = quality.evaluate(typed, self.checks, by=["ingest_date"])
            results.write.mode("overwrite").parquet(self.path(f"quality/{epoch_part}"))
            results.where(~F.col("success")).withColumn("alert", F.format_string(
                "batch %s: check %d (%s on %s) failed with %d violations",
                F.col("ingest_date").cast("string"), "position", "expectation_type", "column_name", "unexpected",
            )).write.mode("overwrite").parquet(self.path(f"alerts/{epoch_part}"))
        if not set(self.outputs) & set(FROM_SILVER):
            return
        emitted = self._emit(typed, epoch, batch.count())
        if "hourly_country_revenue" in self.outputs:
            self._hourly(emitted, epoch)
        if "daily_revenue" in self.outputs:
            self._daily(emitted, epoch)
        if "customers" in self.outputs:
            self._customers(emitted, epoch)

    def _emit(self, typed: DataFrame, epoch: int, lines: int) -> DataFrame:
        """Store the clean ones of ``lines`` lines whose key no earlier batch had; return them read back."""
        keys = list(self.rules.dedup_keys)
        clean = typed.where(cleaning.required_present(self.rules) & cleaning.within_bounds(self.rules))
        clean = clean.withColumns({"invoice_month": month_label(utc_day("InvoiceDate")), "_new": F.lit(True)})
        seen = self._earlier("silver", SILVER_MONTH_SCHEMA, epoch)
        if seen is not None:
            # Silver lies in one folder per invoice month: only the months at hand are read.
            months = [r[0] for r in clean.select("invoice_month").distinct().collect()]
            seen = seen.where(F.col("invoice_month").isin(months)).select(*keys, F.lit(False).alias("_new"))
            lines += seen.count()
            clean = clean.unionByName(seen, allowMissingColumns=True)
        # A key that was emitted before comes first; else the earliest batch of this micro-batch wins.
        order = [F.col("_new"), F.col("ingest_date"), *cleaning.survivor_order(self.rules)]
        first = cleaning.first_of_each(clean, self.rules, (), order, lines=lines).where("_new").drop("_new")
        silver = self.path(f"silver/epoch={epoch}")
        first.write.mode("overwrite").partitionBy("invoice_month").parquet(silver)
        return read_batch(self.spark, silver, SILVER_MONTH_SCHEMA)

    def _hourly(self, emitted: DataFrame, epoch: int) -> None:
        epoch_part = f"epoch={epoch}"
        # Watermark of each batch: latest invoice time of all earlier batches minus the lateness.
        prior = self._earlier("hourly_state", "max_ts timestamp", epoch)
        prior_max = prior.select(F.max("max_ts")).first()[0] if prior is not None else None
        per_batch = emitted.groupBy("ingest_date").agg(F.max("InvoiceDate").alias("_m"))
        w = Window.orderBy("ingest_date").rowsBetween(Window.unboundedPreceding, -1)
        # One row per batch date of this micro-batch: a calendar-bounded window.
        marks = per_batch.select(
            "ingest_date",
            F.greatest(F.max("_m").over(w), F.lit(prior_max).cast("timestamp")).alias("_before"),
            "_m",
        )
        rows = emitted.join(F.broadcast(marks), "ingest_date")
        wm = F.col("_before") - F.expr(f"INTERVAL {self.lateness} HOURS")
        counted = rows.where(F.col("_before").isNull() | (F.col("InvoiceDate") >= wm))
        late = rows.where(F.col("_before").isNotNull() & (F.col("InvoiceDate") < wm))
        counted.select("InvoiceDate", "Country", "Quantity", "UnitPrice").write.mode("overwrite").parquet(
            self.path(f"hourly_rows/{epoch_part}")
        )
        late.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("late_rows")).write.mode("overwrite").parquet(
            self.path(f"late_rows/{epoch_part}")
        )
        new_max = marks.select(F.greatest(F.max("_m"), F.lit(prior_max).cast("timestamp"))).first()[0]
        self.spark.createDataFrame([(new_max,)], "max_ts timestamp").write.mode("overwrite").parquet(
            self.path(f"hourly_state/{epoch_part}")
        )

    def _daily(self, emitted: DataFrame, epoch: int) -> None:
        """Recompute the days touched by the new lines from all emitted lines of those
        days' months and upsert them into the daily revenue table."""
        days = [r[0] for r in emitted.select(utc_day("InvoiceDate")).distinct().collect()]
        if not days:
            return
        months = sorted({d.strftime("%Y-%m") for d in days})
        silver = self.spark.read.schema(SILVER_MONTH_SCHEMA).parquet(self.path("silver"))
        touched = silver.where(F.col("invoice_month").isin(months))
        fresh = marts.daily_revenue(touched).where(F.col("date").isin(days))
        fresh.write.mode("overwrite").parquet(self.path(f"daily_revenue/epoch={epoch}"))

    def _customers(self, emitted: DataFrame, epoch: int) -> None:
        """Add the new lines' part of each customer's invoices to the state."""
        part = emitted.where(F.col("CustomerID").isNotNull()).groupBy("CustomerID", "InvoiceNo").agg(
            F.max("InvoiceDate").alias("last_invoice_time"),
            money_sum(line_amount()).alias("spend"),
            F.min("ingest_date").alias("first_batch"),
        )
        part.write.mode("overwrite").parquet(self.path(f"customers/epoch={epoch}"))

    # -- outputs ------------------------------------------------------------------

    def silver(self) -> DataFrame:
        df = self.spark.read.schema(SILVER_MONTH_SCHEMA + ", epoch int").parquet(self.path("silver"))
        return df.select(*cleaning.SILVER_COLUMNS)

    def daily_revenue(self) -> DataFrame:
        """The latest version of every day row."""
        df = self.spark.read.schema("date date, revenue double, orders bigint, customers bigint, epoch int").parquet(
            self.path("daily_revenue")
        )
        w = Window.partitionBy("date").orderBy(F.col("epoch").desc())
        return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select("date", "revenue", "orders", "customers")

    def rejected(self) -> DataFrame:
        schema = ", ".join(f"{c} string" for c in cleaning.RAW_COLUMNS) + ", ingest_date date, reason string, epoch int"
        return self.spark.read.schema(schema).parquet(self.path("quarantine")).drop("epoch")

    def quality(self) -> DataFrame:
        schema = "ingest_date date, position int, expectation_type string, column_name string, unexpected bigint, success boolean, epoch int"
        return self.spark.read.schema(schema).parquet(self.path("quality")).drop("epoch")

    def customers(self) -> DataFrame:
        schema = "CustomerID string, InvoiceNo string, last_invoice_time timestamp, spend decimal(38,6), first_batch date"
        state = self.spark.read.schema(schema).parquet(self.path("customers"))
        return state.groupBy("CustomerID").agg(
            F.max("last_invoice_time").alias("last_invoice_time"),
            F.count_distinct("InvoiceNo").alias("orders"),
            to_money(money_sum(F.col("spend"))).alias("spend"),
            F.min("first_batch").alias("first_batch"),
        )

    def hourly_country_revenue(self) -> DataFrame:
        rows = self.spark.read.schema("InvoiceDate timestamp, Country string, Quantity int, UnitPrice double").parquet(
            self.path("hourly_rows")
        )
        return rows.groupBy(utc_hour_start("InvoiceDate").alias("window_start"), "Country").agg(
            F.count(F.lit(1)).alias("lines"), to_money(F.sum(line_amount())).alias("revenue")
        )

    def late_rows(self) -> DataFrame:
        late = self.spark.read.schema("ingest_date date, late_rows bigint").parquet(self.path("late_rows"))
        return late.select("ingest_date", "late_rows")


def land_in_order(lines: DataFrame, landing: str, dates: list[dt.date] | None = None) -> None:
    """Put batches into the landing folder, as arrivals. The lines are written where they are read."""
    if dates is not None:
        lines = lines.where(F.col("ingest_date").isin(dates))
    lines.write.mode("append").parquet(landing)
