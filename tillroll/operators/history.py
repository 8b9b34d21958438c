"""The deduplicated history of invoice lines across batches, and batch-level views.

Batches overlap: a line can be re-sent in a later batch. The history keeps one row per
dedup key, the copy from the latest batch holding it. It is the same as cleaning
every batch on its own and then merging the batches in order, but computed as one
window: partitioned by the key, ordered by batch (latest first) and then by the
within-batch survivor order. That is a single shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import utc_day
from tillroll.functions.money import line_amount, money_sum, to_money
from tillroll.operators import cleaning
from tillroll.sources.rules import SHIPPED_RULES, CleaningRules
from tillroll.sources.tables import RAW_COLUMNS


def latest_per_key(
    silver: DataFrame,
    rules: CleaningRules = SHIPPED_RULES,
    count: int | None = None,
    months: Mapping[str, int] | None = None,
) -> DataFrame:
    """One row per dedup key: the row of the latest batch (then the survivor order).

    With ``count``, the number of rows, large tables are spread over more tasks. With ``months``, the
    rows of each ``invoice_month``, the result lies grouped by month; the keys contain the invoice time.
    """
    order = [F.col("ingest_date").desc(), *cleaning.survivor_order(rules)]
    return cleaning.first_of_each(silver, rules, ("invoice_month",) if months else (), order, months, count)


def history(lines: DataFrame, rules: CleaningRules = SHIPPED_RULES, count: int | None = None) -> DataFrame:
    """Landed lines (``count`` of them) of every batch -> deduplicated history of clean lines."""
    typed = cleaning.standardize(lines)
    ok = typed.where(cleaning.required_present(rules) & cleaning.within_bounds(rules))
    return latest_per_key(ok, rules, count)


def resent_lines(lines: DataFrame, count: int | None = None) -> DataFrame:
    """Raw lines (all eight text columns, NULL = NULL) delivered in more than one batch.

    One shuffle and one sort: on the last copy of a line, the running numbers are its totals.
    With ``count``, the number of lines, large tables are spread over more tasks.
    """
    copies = Window.partitionBy(*RAW_COLUMNS).orderBy("ingest_date")
    numbered = cleaning.in_tasks(lines, cleaning.INVOICE_COLUMNS, count).select(
        *RAW_COLUMNS,
        F.first("ingest_date").over(copies).alias("first_batch"),
        F.col("ingest_date").alias("last_batch"),
        F.dense_rank().over(copies).cast("bigint").alias("batches"),
        F.row_number().over(copies).cast("bigint").alias("copies"),
        F.lead(F.lit(1)).over(copies).isNull().alias("_last"),
    )
    return numbered.where(F.col("_last") & (F.col("batches") >= 2)).drop("_last")


def late_arrivals(typed: DataFrame) -> DataFrame:
    """Per batch: parsed lines, lines more than a day late, the longest delay and oldest day."""
    parsed = typed.where(F.col("InvoiceDate").isNotNull()).withColumn("_day", utc_day("InvoiceDate"))
    delay = F.datediff("ingest_date", "_day")
    return parsed.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(delay > 1).alias("late_lines"),
        F.max(delay).alias("max_delay_days"),
        F.min("_day").alias("oldest_invoice_day"),
    )


def batch_day_coverage(silver: DataFrame) -> DataFrame:
    """Which invoice days each clean batch contributes lines and revenue to."""
    return silver.groupBy("ingest_date", utc_day("InvoiceDate").alias("invoice_day")).agg(
        F.count(F.lit(1)).alias("lines"),
        to_money(money_sum(line_amount())).alias("revenue"),
    )


def batch_profile(lines: DataFrame) -> DataFrame:
    """Per batch and text column: rows, NULLs, blanks, distinct values and lengths."""
    long = lines.select(
        "ingest_date",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in RAW_COLUMNS])),
    )
    length = F.length("value")
    return long.groupBy("ingest_date", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.col("value").rlike(r"^[ \t\r\n]*\z")).alias("blanks"),
        F.count_distinct("value").alias("distinct_values"),
        F.min(length).cast("int").alias("min_length"),
        F.max(length).cast("int").alias("max_length"),
    )
