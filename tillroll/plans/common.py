"""Helpers shared by the jobs: inputs, rules and the batch a job runs for."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.rules import CleaningRules, rules_from_table
from tillroll.sources.tables import invoice_lines, read_table


def rules(spark: SparkSession, tables_dir: str) -> CleaningRules:
    """The shipped cleaning rules, as stored in the ``cleaning_rules`` table."""
    return rules_from_table(read_table(spark, tables_dir, "cleaning_rules"))


def latest_batch(lines: DataFrame) -> dt.date:
    """The most recent batch date present (the batch a daily run processes)."""
    d = lines.agg(F.max("ingest_date").alias("d")).first()["d"]
    if d is None:
        raise ValueError("no landed batches")
    return d


def lines_and_batch(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dt.date]:
    lines = invoice_lines(spark, tables_dir)
    return lines, latest_batch(lines)


def one_batch(lines: DataFrame, d: dt.date) -> DataFrame:
    """Rows of batch ``d`` only; the filter reaches the Parquet scan."""
    return lines.where(F.col("ingest_date") == F.lit(d))
