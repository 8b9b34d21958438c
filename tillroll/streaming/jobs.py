"""Streaming jobs over the input tables.

Arrivals are replayed from the tables: the landed batches (or export files) are put
into a landing folder in two waves, ascending by batch date, and the stream is run
after each wave from the same checkpoint, so the second run is a restart that must
neither lose nor repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import from_utc_clock
from tillroll.plans.common import rules
from tillroll.plans.quality_jobs import suite
from tillroll.sources.storage import new_run_dir
from tillroll.sources.suites import SILVER_SUITE
from tillroll.sources.tables import export_text, invoice_lines, read_table
from tillroll.streaming.exports_stream import land_exports_stream, read_landed
from tillroll.streaming.silver_stream import OUTPUTS, SilverStream, land_in_order
from tillroll.streaming.visits import VisitStream


def _waves(df: DataFrame) -> tuple[list, list]:
    # Batch dates are one per calendar day: a bounded list for the driver.
    dates = sorted(r[0] for r in df.select("ingest_date").distinct().collect())
    half = len(dates) // 2
    return dates[:half], dates[half:]


def run_silver_stream(spark: SparkSession, tables_dir: str, outputs: tuple[str, ...] = OUTPUTS) -> SilverStream:
    root = new_run_dir(spark, "silver_stream")
    lines = invoice_lines(spark, tables_dir)
    job = SilverStream(spark, root, rules(spark, tables_dir), suite(spark, tables_dir, SILVER_SUITE), outputs=outputs)
    landing = f"{root}/landing"
    for wave in _waves(lines):
        land_in_order(lines, landing, wave)
        job.run(landing)
    return job


def stream_clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_silver_stream(spark, tables_dir, ("silver",)).silver()


def stream_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_silver_stream(spark, tables_dir, ("daily_revenue",)).daily_revenue()


def stream_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_silver_stream(spark, tables_dir, ("rejected",)).rejected()


def stream_quality_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_silver_stream(spark, tables_dir, ("quality",)).quality()


def stream_customer_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_silver_stream(spark, tables_dir, ("customers",)).customers()


def stream_hourly_country_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_silver_stream(spark, tables_dir, ("hourly_country_revenue",)).hourly_country_revenue()


def stream_land_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land export files as they arrive, in two waves with a restart in between."""
    root = new_run_dir(spark, "export_stream")
    export = export_text(spark, tables_dir)
    incoming, landing, checkpoint = f"{root}/incoming", f"{root}/landing", f"{root}/_checkpoint"
    for wave in _waves(export):
        arrivals = export.where(F.col("ingest_date").isin(wave)).repartitionByRange("ingest_date", "file_name", "line_no")
        arrivals.write.mode("append").partitionBy("ingest_date").parquet(incoming)
        land_exports_stream(spark, incoming, landing, checkpoint)
    return read_landed(spark, landing)


def stream_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of all users: the events arrive in two waves, in no order, with a restart in between."""
    root = new_run_dir(spark, "visits_stream")
    events = read_table(spark, tables_dir, "events")
    if dict(events.dtypes)["ts"] == "timestamp_ntz":
        events = events.withColumn("ts", from_utc_clock("ts"))
    job = VisitStream(spark, root)
    for wave in range(2):
        arrivals = events.where(F.pmod(F.xxhash64("event_id"), F.lit(2)) == wave)
        arrivals.write.mode("append").parquet(f"{root}/incoming")
        job.run(f"{root}/incoming", events.schema)
    return job.visits()
