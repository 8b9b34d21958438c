"""Jobs of the silver layer: typing, cleaning one or all batches, funnel and quarantine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning
from tillroll.plans.common import lines_and_batch, one_batch, rules
from tillroll.plans.sql_common import CLEAN_ALL_CTE, LATEST_BATCH, TYPED_LINES_CTE
from tillroll.sources.rules import CleaningRules
from tillroll.sources.storage import Layout, new_run_dir, read_batch, replace_partitions
from tillroll.sources.tables import SILVER_SCHEMA, invoice_lines


def typed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line typed, nothing dropped."""
    return cleaning.standardize(invoice_lines(spark, tables_dir))


def clean_and_store_batch(
    lines: DataFrame, d: dt.date, rule_set: CleaningRules, layout: Layout
) -> dict[str, int]:
    """Clean batch ``d`` and replace silver batch ``d`` with the result.

    One write is the only action. The funnel counts are observed on the same plan:
    rows read, required present and in bounds before the filter, and rows written.
    Returns the funnel as ``{stage: rows}``.
    """
    typed = cleaning.standardize(one_batch(lines, d))
    req = cleaning.required_present(rule_set)
    ok = req & cleaning.within_bounds(rule_set)
    before = Observation()
    after = Observation()
    observed = typed.observe(
        before,
        F.count(F.lit(1)).alias("read_bronze"),
        F.count_if(req).alias("after_drop_nulls"),
        F.count_if(ok).alias("after_numeric_rules"),
    )
    clean = cleaning.deduplicate(observed.where(ok), rule_set)
    clean.observe(after, F.count(F.lit(1)).alias("after_dedup")).write.mode("overwrite").parquet(layout.silver(d))
    b, a = before.get, after.get
    return {
        "read_bronze": int(b["read_bronze"]),
        "after_standardize": int(b["read_bronze"]),
        "after_drop_nulls": int(b["after_drop_nulls"]),
        "after_numeric_rules": int(b["after_numeric_rules"]),
        "after_dedup": int(a["after_dedup"]),
    }


def store_stage_counts(spark: SparkSession, counts: dict[str, int], d: dt.date, layout: Layout) -> None:
    """Record the rows left after each cleaning stage of batch ``d``, beside the batch."""
    path = f"{layout.layer('stage_counts')}/ingest_date={d.isoformat()}"
    spark.createDataFrame(list(counts.items()), "stage string, rows bigint").coalesce(1).write.mode("overwrite").json(path)


def clean_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the latest landed batch into silver and return the stored rows."""
    lines, d = lines_and_batch(spark, tables_dir)
    layout = Layout(new_run_dir(spark, "clean_batch"))
    counts = clean_and_store_batch(lines, d, rules(spark, tables_dir), layout)
    store_stage_counts(spark, counts, d, layout)
    return read_batch(spark, layout.silver(d), SILVER_SCHEMA)


def clean_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every batch cleaned on its own (lazy; deduplication never crosses batches)."""
    return cleaning.clean(invoice_lines(spark, tables_dir), rules(spark, tables_dir))


def store_silver(clean: DataFrame, layout: Layout, landed: DataFrame | None = None) -> None:
    """Write silver partitioned by batch, replacing the batches of ``clean`` and of ``landed``.

    A landed batch of which no row is clean becomes empty; all other batches stay as they are.
    """
    # Batch dates are one per calendar day: a bounded list for the driver.
    dates = [r["ingest_date"] for r in landed.select("ingest_date").distinct().collect()] if landed is not None else []
    replace_partitions(clean, layout.layer("silver"), "ingest_date", dates)


def clean_into_silver(lines: DataFrame, rule_set: CleaningRules, layout: Layout) -> None:
    """Clean every batch of ``lines`` on its own and replace these batches in silver, with one shuffle."""
    # Batch dates are one per calendar day: a bounded list for the driver.
    sizes = dict(lines.groupBy("ingest_date").count().collect())
    replace_partitions(cleaning.clean(lines, rule_set, sizes), layout.layer("silver"), "ingest_date", sizes, grouped=True)


def read_silver(spark: SparkSession, layout: Layout) -> DataFrame:
    schema = SILVER_SCHEMA.replace("ingest_date date, ", "")
    df = spark.read.schema(schema + ", ingest_date date").parquet(layout.layer("silver"))
    return df.select(*cleaning.SILVER_COLUMNS)


def clean_all_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every batch into a silver layer partitioned by batch; return it read back."""
    layout = Layout(new_run_dir(spark, "clean_all_batches"))
    clean_into_silver(invoice_lines(spark, tables_dir), rules(spark, tables_dir), layout)
    return read_silver(spark, layout)


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows left after each cleaning stage, for every batch."""
    return cleaning.funnel(invoice_lines(spark, tables_dir), rules(spark, tables_dir))


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine every dropped line with its reason, partitioned by batch; return it."""
    layout = Layout(new_run_dir(spark, "rejected_lines"))
    out = cleaning.rejected(invoice_lines(spark, tables_dir), rules(spark, tables_dir))
    path = layout.layer("quarantine")
    # Every task of the deduplication holds lines of every batch: written as they lie, each would open a file per batch.
    replace_partitions(out, path, "ingest_date")
    schema = ", ".join(f"{c} string" for c in cleaning.RAW_COLUMNS) + ", reason string, ingest_date date"
    back = spark.read.schema(schema).parquet(path)
    return back.select(*cleaning.RAW_COLUMNS, "ingest_date", "reason")


# DuckDB statements stating the same results.
TYPED_LINES_SQL = f"""WITH {TYPED_LINES_CTE.strip()}
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       ingest_date, CAST(Quantity AS DOUBLE) * UnitPrice AS total_price
FROM typed"""

CLEAN_BATCH_SQL = f"""WITH {CLEAN_ALL_CTE.strip()}
SELECT * FROM clean_all WHERE ingest_date = {LATEST_BATCH}"""

CLEAN_ALL_BATCHES_SQL = f"""WITH {CLEAN_ALL_CTE.strip()}
SELECT * FROM clean_all"""

_OK_SQL = (
    "InvoiceNo IS NOT NULL AND StockCode IS NOT NULL AND InvoiceDate IS NOT NULL AND Country IS NOT NULL "
    "AND coalesce(Quantity > 0, false) AND coalesce(UnitPrice >= 0, false)"
)
_REQ_SQL = "InvoiceNo IS NOT NULL AND StockCode IS NOT NULL AND InvoiceDate IS NOT NULL AND Country IS NOT NULL"

CLEANING_FUNNEL_SQL = f"""WITH {CLEAN_ALL_CTE.strip()},
counts AS (
  SELECT ingest_date, count(*) AS n, count(*) FILTER (WHERE {_REQ_SQL}) AS n_req,
         count(*) FILTER (WHERE {_OK_SQL}) AS n_ok FROM typed GROUP BY 1),
dedup AS (SELECT ingest_date, count(*) AS n_dedup FROM clean_all GROUP BY 1)
SELECT 'silver' AS layer, stage, ingest_date, rows FROM (
  SELECT c.ingest_date, c.n AS read_bronze, c.n AS after_standardize, c.n_req AS after_drop_nulls,
         c.n_ok AS after_numeric_rules, coalesce(d.n_dedup, 0) AS after_dedup
  FROM counts c LEFT JOIN dedup d USING (ingest_date)
) UNPIVOT (rows FOR stage IN (read_bronze, after_standardize, after_drop_nulls, after_numeric_rules, after_dedup))"""

REJECTED_LINES_SQL = f"""WITH {TYPED_LINES_CTE.strip()},
ranked AS (
  SELECT *, ({_REQ_SQL}) AS req, ({_OK_SQL}) AS ok,
    row_number() OVER (PARTITION BY ingest_date, ({_OK_SQL}), InvoiceNo, StockCode, InvoiceDate, CustomerID, Quantity, UnitPrice
      ORDER BY Description ASC NULLS LAST, Country ASC NULLS LAST, raw_InvoiceNo ASC NULLS LAST,
               raw_StockCode ASC NULLS LAST, raw_Description ASC NULLS LAST, raw_Quantity ASC NULLS LAST,
               raw_InvoiceDate ASC NULLS LAST, raw_UnitPrice ASC NULLS LAST, raw_CustomerID ASC NULLS LAST,
               raw_Country ASC NULLS LAST) AS rn
  FROM typed)
SELECT raw_InvoiceNo AS InvoiceNo, raw_StockCode AS StockCode, raw_Description AS Description,
       raw_Quantity AS Quantity, raw_InvoiceDate AS InvoiceDate, raw_UnitPrice AS UnitPrice,
       raw_CustomerID AS CustomerID, raw_Country AS Country, ingest_date,
       CASE WHEN NOT req THEN 'missing_required' WHEN NOT ok THEN 'out_of_bounds' ELSE 'duplicate' END AS reason
FROM ranked WHERE NOT ok OR rn > 1"""
