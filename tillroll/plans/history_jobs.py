"""Jobs over the deduplicated history of all batches and over raw batch contents."""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_label, utc_day
from tillroll.operators import cleaning, history as hist, marts, variants
from tillroll.plans.common import rules
from tillroll.plans.sql_common import AMOUNT, CLEAN_ALL_CTE, HISTORY_CTE, TYPED_LINES_CTE, money
from tillroll.sources import storage
from tillroll.sources.rules import CleaningRules
from tillroll.sources.storage import (
    Layout,
    finish_rewriting,
    new_run_dir,
    read_if_present,
    rewrite_partitions,
    shared_root,
)
from tillroll.sources.tables import SILVER_SCHEMA, invoice_lines

HISTORY_SCHEMA = SILVER_SCHEMA + ", invoice_month string"

HISTORY_SNAPSHOT = dt.date(2024, 1, 1)


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated history of clean lines over every batch.

    It is computed once and kept in the shared folder, so reports read typed columns of a stored
    table instead of parsing and sorting all landed text. When a file of ``invoice_lines`` or a
    cleaning rule changes, a new copy is made.
    """
    lines, rule_set = invoice_lines(spark, tables_dir), rules(spark, tables_dir)
    files = lines.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    count, state = files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first()
    key = f"{count}-{state or 0:x}-{zlib.crc32(repr(rule_set).encode()):x}"
    record = f"{shared_root(spark)}/tillroll-history/{key}"
    known = read_if_present(spark, record, "path string")
    row = known.first() if known is not None else None
    if row is None:
        path = f"{new_run_dir(spark, 'history')}/history"
        hist.history(lines, rule_set, lines.count()).write.parquet(path)
        # The copy counts only from here on, so a stopped run leaves none that is incomplete.
        spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("overwrite").parquet(record)
    else:
        path = row["path"]
    return spark.read.schema(SILVER_SCHEMA).parquet(path)


def merge_batches(
    spark: SparkSession, silver: DataFrame, layout: Layout, rule_set: CleaningRules, batches_per_run: int | None = None
) -> None:
    """Upsert clean batches, in batch order, into the history table under ``layout``.

    The history is stored partitioned by invoice month. A line's key contains its
    invoice time, so a batch can only touch the months of its own lines: each run
    rewrites just those months, never the whole history. After every run the last merged
    batch is recorded; a restarted job continues with the next batch, and re-merging a
    batch is harmless. Withdrawn batches stay out.
    """
    progress_path = layout.layer("history_progress")
    finish_rewriting(spark, layout.layer("history"))
    done = _last_merged(spark, progress_path)
    pending = silver.select("ingest_date").distinct()
    if done is not None:
        pending = pending.where(F.col("ingest_date") > F.lit(done))
    # Batch dates are one per calendar day: a bounded list for the driver to schedule.
    dates = sorted(r["ingest_date"] for r in pending.collect())
    withdrawn = withdrawn_batches(spark, layout)
    kept = [d for d in dates if d not in withdrawn]
    step = batches_per_run or max(len(kept), 1)
    for i in range(0, len(kept), step):
        run = kept[i : i + step]
        merge_into_history(spark, silver.where(F.col("ingest_date").isin(run)), layout, rule_set)
        _record(spark, run[-1], progress_path)


def merge_into_history(spark: SparkSession, incoming: DataFrame, layout: Layout, rule_set: CleaningRules) -> list[str]:
    """Merge clean rows of any batches into the stored history; returns the months they touch.

    Per key, the row of the latest batch stays, so batches may arrive late, again or in
    any order with the same outcome. Months that the history does not hold yet are written at once;
    the others are computed from the history itself, so they are staged first.
    """
    incoming = incoming.withColumn("invoice_month", month_label(utc_day("InvoiceDate")))
    sizes = dict(incoming.groupBy("invoice_month").count().collect())
    months = sorted(sizes)
    if months:
        finish_rewriting(spark, layout.layer("history"))
        held = dict(stored_months(spark, layout, months).groupBy("invoice_month").count().collect())
        new = {m: n for m, n in sizes.items() if m not in held}
        if new:
            rows = hist.latest_per_key(incoming.where(F.col("invoice_month").isin(list(new))), rule_set, months=new)
            storage.replace_partitions(rows, layout.layer("history"), "invoice_month", list(new), True)
        if held:
            rows = stored_months(spark, layout, list(held)).unionByName(incoming.where(F.col("invoice_month").isin(list(held))))
            count = sum(held.values()) + sum(sizes[m] for m in held)
            replace_months(hist.latest_per_key(rows, rule_set, count), sorted(held), layout)
    return months


def stored_months(spark: SparkSession, layout: Layout, months: list[str] | None = None) -> DataFrame:
    """The stored history (of some months) with ``invoice_month``; empty if there is none yet."""
    stored = read_if_present(spark, layout.layer("history"), HISTORY_SCHEMA)
    if stored is None:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return stored if months is None else stored.where(F.col("invoice_month").isin(months))


def replace_months(rows: DataFrame, months: list[str], layout: Layout) -> None:
    """Put ``rows``, computed from the stored history, in the place of its ``months``."""
    rewrite_partitions(rows, layout.layer("history"), "invoice_month", months)


def withdrawn_batches(spark: SparkSession, layout: Layout) -> set[dt.date]:
    """Batches that were taken back and must not be merged again."""
    record = read_if_present(spark, layout.layer("withdrawn_batches"), "batch date")
    return {r["batch"] for r in record.collect()} if record is not None else set()


def _record(spark: SparkSession, batch: dt.date, path: str) -> None:
    spark.createDataFrame([(batch,)], "last_batch date").coalesce(1).write.mode("overwrite").parquet(path)


def _last_merged(spark: SparkSession, progress_path: str) -> dt.date | None:
    record = read_if_present(spark, progress_path, "last_batch date")
    row = record.first() if record is not None else None
    return row["last_batch"] if row else None


def read_history(spark: SparkSession, layout: Layout) -> DataFrame:
    return stored_months(spark, layout).select(*cleaning.SILVER_COLUMNS)


def merge_silver_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every batch, upsert the batches month by month into the history table and
    return the stored history."""
    rule_set = rules(spark, tables_dir)
    layout = Layout(new_run_dir(spark, "merge_silver_history"))
    # Clean once into silver, then merge from storage in runs of about a month of batches.
    from tillroll.plans.cleaning_jobs import clean_into_silver, read_silver

    clean_into_silver(invoice_lines(spark, tables_dir), rule_set, layout)
    merge_batches(spark, read_silver(spark, layout), layout, rule_set, batches_per_run=31)
    return read_history(spark, layout)


def restated_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue over the whole deduplicated history."""
    return marts.daily_revenue(history(spark, tables_dir))


def history_customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM per customer over the whole history at the snapshot date."""
    from tillroll.operators.customers import rfm

    return rfm(history(spark, tables_dir), HISTORY_SNAPSHOT)


def resent_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = invoice_lines(spark, tables_dir)
    return hist.resent_lines(lines, lines.count())


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.late_arrivals(cleaning.standardize(invoice_lines(spark, tables_dir)))


def batch_day_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.batch_day_coverage(cleaning.clean(invoice_lines(spark, tables_dir), rules(spark, tables_dir)))


def batch_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.batch_profile(invoice_lines(spark, tables_dir))


def country_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variants.country_variants(invoice_lines(spark, tables_dir))


def description_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variants.description_variants(invoice_lines(spark, tables_dir))


def customer_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variants.customer_id_variants(invoice_lines(spark, tables_dir))


# DuckDB statements of the same results (the tables registered as views).

MERGE_SILVER_HISTORY_SQL = f"WITH {HISTORY_CTE.strip()}\nSELECT * FROM history"

RESTATED_DAILY_REVENUE_SQL = f"""WITH {HISTORY_CTE.strip()}
SELECT CAST(InvoiceDate AS DATE) AS date, {money(f"sum({AMOUNT})")} AS revenue,
       count(DISTINCT InvoiceNo) AS orders, count(DISTINCT CustomerID) AS customers
FROM history WHERE {AMOUNT} >= 0 GROUP BY 1"""

HISTORY_CUSTOMER_RFM_SQL = f"""WITH {HISTORY_CTE.strip()}
SELECT CustomerID, DATE '2024-01-01' AS snapshot_date, CAST(max(InvoiceDate) AS DATE) AS last_order_date,
       CAST(date_diff('day', CAST(max(InvoiceDate) AS DATE), DATE '2024-01-01') AS INTEGER) AS recency_days,
       count(DISTINCT InvoiceNo) AS frequency_orders, {money(f"sum({AMOUNT})", None)} AS monetary_value
FROM history GROUP BY 1"""

RESENT_LINES_SQL = """SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       min(ingest_date) AS first_batch, max(ingest_date) AS last_batch,
       count(DISTINCT ingest_date) AS batches, count(*) AS copies
FROM invoice_lines GROUP BY ALL HAVING count(DISTINCT ingest_date) >= 2"""

LATE_ARRIVALS_SQL = f"""WITH {TYPED_LINES_CTE.strip()}
SELECT ingest_date, count(*) AS lines,
       count(*) FILTER (WHERE date_diff('day', CAST(InvoiceDate AS DATE), ingest_date) > 1) AS late_lines,
       CAST(max(date_diff('day', CAST(InvoiceDate AS DATE), ingest_date)) AS INTEGER) AS max_delay_days,
       min(CAST(InvoiceDate AS DATE)) AS oldest_invoice_day
FROM typed WHERE InvoiceDate IS NOT NULL GROUP BY 1"""

BATCH_DAY_COVERAGE_SQL = f"""WITH {CLEAN_ALL_CTE.strip()}
SELECT ingest_date, CAST(InvoiceDate AS DATE) AS invoice_day, count(*) AS lines, {money(f"sum({AMOUNT})")} AS revenue
FROM clean_all GROUP BY 1, 2"""

BATCH_PROFILE_SQL = """SELECT ingest_date, column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(value, '[ \\t\\r\\n]*')) AS blanks,
       count(DISTINCT value) AS distinct_values, CAST(min(length(value)) AS INTEGER) AS min_length,
       CAST(max(length(value)) AS INTEGER) AS max_length
FROM (SELECT ingest_date, 'InvoiceNo' AS column_name, InvoiceNo AS value FROM invoice_lines UNION ALL SELECT ingest_date, 'StockCode' AS column_name, StockCode AS value FROM invoice_lines UNION ALL SELECT ingest_date, 'Description' AS column_name, Description AS value FROM invoice_lines UNION ALL SELECT ingest_date, 'Quantity' AS column_name, Quantity AS value FROM invoice_lines UNION ALL SELECT ingest_date, 'InvoiceDate' AS column_name, InvoiceDate AS value FROM invoice_lines UNION ALL SELECT ingest_date, 'UnitPrice' AS column_name, UnitPrice AS value FROM invoice_lines UNION ALL SELECT ingest_date, 'CustomerID' AS column_name, CustomerID AS value FROM invoice_lines UNION ALL SELECT ingest_date, 'Country' AS column_name, Country AS value FROM invoice_lines)
GROUP BY 1, 2"""

COUNTRY_VARIANTS_SQL = """WITH c AS (SELECT Country, count(*) AS rows,
    lower(regexp_replace(regexp_replace(Country, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS country_key
  FROM invoice_lines WHERE Country IS NOT NULL GROUP BY Country)
SELECT Country, country_key,
       first(Country ORDER BY rows DESC, Country ASC) OVER (PARTITION BY country_key) AS canonical, rows
FROM c"""

DESCRIPTION_VARIANTS_SQL = """WITH n AS (
  SELECT StockCode, Description, count(*) AS n FROM invoice_lines WHERE StockCode IS NOT NULL AND Description IS NOT NULL GROUP BY 1, 2)
SELECT StockCode, count(*) AS variants,
       count(DISTINCT upper(regexp_replace(regexp_replace(Description, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))) AS normalized_variants,
       first(Description ORDER BY n DESC, Description) AS top_description, CAST(sum(n) AS BIGINT) AS rows
FROM n GROUP BY 1 HAVING count(*) >= 2"""

CUSTOMER_ID_VARIANTS_SQL = """WITH n AS (SELECT CustomerID, count(*) AS n FROM invoice_lines WHERE CustomerID IS NOT NULL GROUP BY 1)
SELECT regexp_replace(regexp_replace(CustomerID, '^\\s+|\\s+$', '', 'g'), '\\.0+$', '') AS customer_key, count(*) AS spellings,
       CAST(sum(n) AS BIGINT) AS rows, first(CustomerID ORDER BY n DESC, CustomerID) AS main_spelling
FROM n GROUP BY 1 HAVING count(*) >= 2"""
