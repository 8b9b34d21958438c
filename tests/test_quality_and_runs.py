"""Funnel, quarantine, check suites, run-log reports and batch runs."""

import pytest
from pyspark.sql import functions as F

from tillroll.plans import batch_runs, cleaning_jobs


def test_funnel_never_rises(spark, odd):
    f = cleaning_jobs.cleaning_funnel(spark, odd).toPandas()
    order = {s: i for i, s in enumerate(["read_bronze", "after_standardize", "after_drop_nulls", "after_numeric_rules", "after_dedup"])}
    f["o"] = f["stage"].map(order)
    for _, g in f.sort_values("o").groupby("ingest_date"):
        rows = list(g["rows"])
        assert rows == sorted(rows, reverse=True)


def test_clean_plus_rejected_equals_raw(spark, odd):
    clean = cleaning_jobs.clean_all_batches(spark, odd).groupBy("ingest_date").count()
    rej = cleaning_jobs.rejected_lines(spark, odd).groupBy("ingest_date").count()
    raw = spark.read.parquet(f"{odd}/invoice_lines.parquet").groupBy("ingest_date").count()
    both = (
        raw.join(clean.withColumnRenamed("count", "c"), "ingest_date", "left")
        .join(rej.withColumnRenamed("count", "r"), "ingest_date", "left")
        .where(F.col("count") != F.coalesce("c", F.lit(0)) + F.coalesce("r", F.lit(0)))
    )
    assert both.count() == 0


def test_gated_run_publishes(spark, sf001):
    stages = {r.stage: r for r in batch_runs.gated_batch_run(spark, sf001).collect()}
    assert list(stages) == ["land", "clean", "validate", "publish"]
    assert stages["validate"].passed and stages["publish"].rows > 0


def test_backfill_matches_single_runs(spark, sf001):
    summary = batch_runs.backfill_batches(spark, sf001)
    funnel = cleaning_jobs.cleaning_funnel(spark, sf001)
    clean = funnel.where("stage = 'after_dedup'").select("ingest_date", F.col("rows").alias("c"))
    raw = funnel.where("stage = 'read_bronze'").select("ingest_date", F.col("rows").alias("r"))
    joined = summary.join(clean, "ingest_date").join(raw, "ingest_date")
    assert joined.count() == summary.count() == raw.count()
    assert joined.where("clean_rows != c OR raw_rows != r").count() == 0
    assert summary.where("passed AND mart_rows = 0 AND clean_rows > 0").count() == 0
