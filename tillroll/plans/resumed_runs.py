"""Continue failed and stopped batches from the stage they stopped at."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.batch_runs import run_stages
from tillroll.plans.runlog_jobs import next_stages
from tillroll.sources.rules import CleaningRules
from tillroll.sources.storage import Layout, read_if_present
from tillroll.sources.suites import Check

RUN_LOG_SCHEMA = (
    "run_id bigint, dataset string, ingest_date date, stage string, attempt int, "
    "status string, started_at timestamp, ended_at timestamp"
)


def full_log(spark: SparkSession, log: DataFrame, layout: Layout) -> DataFrame:
    """The scheduler's log of this dataset together with the stages that resumed runs recorded."""
    recorded = read_if_present(spark, layout.layer("run_log"), RUN_LOG_SCHEMA)
    both = log if recorded is None else log.unionByName(recorded)
    return both.where(F.col("dataset") == layout.dataset).dropDuplicates()


def resume_batches(
    spark: SparkSession, log: DataFrame, lines: DataFrame, rule_set: CleaningRules, checks: list[Check], layout: Layout
) -> DataFrame:
    """Run every unfinished batch from its next stage through publish, oldest batch first.

    Finished stages are not repeated; their output under ``layout`` is read as it is.
    Each stage is recorded as soon as it is done, so another restart goes on behind it.
    A batch whose suite fails publishes nothing, and the next batch goes on. Returns one
    row per batch and stage that ran.
    """
    known = full_log(spark, log, layout)
    tries = known.groupBy("ingest_date").agg(F.max("attempt").alias("tries"))
    # Batch dates are one per calendar day: a bounded list for the driver to schedule.
    pending = next_stages(known).join(tries, "ingest_date").orderBy("ingest_date").collect()
    ran = []
    for batch in pending:
        d = batch["ingest_date"]
        started = dt.datetime.now(dt.timezone.utc)
        for stage, rows, passed in run_stages(spark, lines, d, rule_set, checks, layout, batch["next_stage"]):
            ended = dt.datetime.now(dt.timezone.utc)
            record = (
                int(started.timestamp() * 1_000_000), layout.dataset, d, stage, batch["tries"] + 1,
                "success" if passed else "failed", started, ended,
            )
            spark.createDataFrame([record], RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(layout.layer("run_log"))
            ran.append((d, stage, rows, passed))
            started = ended
    return spark.createDataFrame(ran, "ingest_date date, stage string, rows bigint, passed boolean")
