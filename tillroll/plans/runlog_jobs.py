"""Jobs over the scheduler's run log: stage reliability, where to resume, missing batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.tables import invoice_lines, read_table

STAGES = ["land", "clean", "validate", "publish"]


def run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run log with records that were logged twice counted once."""
    return read_table(spark, tables_dir, "run_log").dropDuplicates()


def stage_run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, failures, stops, retried batches and duration per stage."""
    log = run_log(spark, tables_dir)
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    per_stage = log.groupBy("stage").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "failed").alias("failures"),
        F.count_if(F.col("status") == "running").alias("stopped"),
        F.avg(F.when(F.col("ended_at").isNotNull(), seconds)).alias("mean_seconds"),
        F.max(F.when(F.col("ended_at").isNotNull(), seconds)).alias("max_seconds"),
    )
    retried = (
        log.groupBy("stage", "dataset", "ingest_date")
        .agg(F.count_distinct("attempt").alias("n"))
        .groupBy("stage")
        .agg(F.count_if(F.col("n") > 1).alias("retried_batches"))
    )
    return per_stage.join(retried, "stage", "left").select(
        "stage",
        "attempts",
        "failures",
        "stopped",
        F.coalesce("retried_batches", F.lit(0)).cast("bigint").alias("retried_batches"),
        "mean_seconds",
        "max_seconds",
    )


def next_stages(log: DataFrame) -> DataFrame:
    """Per batch with unfinished work: the first stage not done, its last status and attempts."""
    latest_w = Window.partitionBy("dataset", "ingest_date", "stage").orderBy(
        F.col("attempt").desc(), F.col("started_at").desc()
    )
    per_stage = (
        log.withColumn("_rn", F.row_number().over(latest_w))
        .withColumn("_attempts", F.size(F.collect_set("attempt").over(Window.partitionBy("dataset", "ingest_date", "stage"))))
        .where(F.col("_rn") == 1)
        .select("dataset", "ingest_date", "stage", "status", "_attempts")
    )
    # One row per batch: the four stages' latest status and attempt counts side by side.
    by_batch = per_stage.groupBy("dataset", "ingest_date").agg(
        *[F.max(F.when(F.col("stage") == s, F.col("status"))).alias(f"s_{s}") for s in STAGES],
        *[F.max(F.when(F.col("stage") == s, F.col("_attempts"))).alias(f"a_{s}") for s in STAGES],
    )
    next_stage = F.coalesce(*[F.when(F.coalesce(F.col(f"s_{s}"), F.lit("")) != "success", F.lit(s)) for s in STAGES])

    def pick(prefix: str):
        return F.coalesce(*[F.when(next_stage == s, F.col(f"{prefix}_{s}")) for s in STAGES])

    return (
        by_batch.where(next_stage.isNotNull())
        .select(
            "dataset",
            "ingest_date",
            next_stage.alias("next_stage"),
            pick("s").alias("last_status"),
            F.coalesce(pick("a"), F.lit(0)).cast("int").alias("attempts"),
        )
    )


def resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where processing must resume, for each batch of the run log that is not finished."""
    return next_stages(run_log(spark, tables_dir))


def batch_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days inside the landed batch range with no batch, and whether the scheduler ran."""
    lines = invoice_lines(spark, tables_dir)
    batches = lines.select("ingest_date").distinct()
    bounds = lines.agg(F.min("ingest_date").alias("lo"), F.max("ingest_date").alias("hi"))
    # The calendar of the range: one row per day, generated from the two bounds.
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    log = read_table(spark, tables_dir, "run_log")
    logged = log.groupBy(F.col("ingest_date").alias("date")).agg(
        F.lit(True).alias("logged"),
        F.max((F.col("stage") == "land") & (F.col("status") == "success")).alias("land_succeeded"),
    )
    missing = days.join(batches, days["date"] == batches["ingest_date"], "left_anti")
    return missing.join(logged, "date", "left").select(
        "date",
        F.coalesce("logged", F.lit(False)).alias("logged"),
        F.coalesce("land_succeeded", F.lit(False)).alias("land_succeeded"),
    )


STAGE_RUN_STATS_SQL = """WITH log AS (SELECT DISTINCT * FROM run_log),
secs AS (SELECT *, CASE WHEN ended_at IS NOT NULL THEN epoch_us(ended_at) - epoch_us(started_at) END / 1e6 AS s FROM log),
retried AS (SELECT stage, count(*) FILTER (WHERE n > 1) AS retried_batches FROM (
  SELECT stage, dataset, ingest_date, count(DISTINCT attempt) AS n FROM log GROUP BY ALL) GROUP BY 1)
SELECT stage, count(*) AS attempts, count(*) FILTER (WHERE status = 'failed') AS failures,
       count(*) FILTER (WHERE status = 'running') AS stopped, any_value(r.retried_batches) AS retried_batches,
       avg(s) AS mean_seconds, max(s) AS max_seconds
FROM secs LEFT JOIN retried r USING (stage) GROUP BY stage"""

RESUME_AFTER_STOP_SQL = """WITH log AS (SELECT DISTINCT * FROM run_log),
latest AS (SELECT dataset, ingest_date, stage, status FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset, ingest_date, stage ORDER BY attempt DESC, started_at DESC) AS rn FROM log) WHERE rn = 1),
attempts AS (SELECT dataset, ingest_date, stage, count(DISTINCT attempt) AS n FROM log GROUP BY ALL),
batches AS (SELECT DISTINCT dataset, ingest_date FROM log),
stages AS (SELECT * FROM (VALUES ('land', 1), ('clean', 2), ('validate', 3), ('publish', 4)) t(stage, ord)),
grid AS (SELECT b.dataset, b.ingest_date, s.stage, s.ord, l.status, coalesce(a.n, 0) AS n
  FROM batches b CROSS JOIN stages s
  LEFT JOIN latest l ON l.dataset = b.dataset AND l.ingest_date = b.ingest_date AND l.stage = s.stage
  LEFT JOIN attempts a ON a.dataset = b.dataset AND a.ingest_date = b.ingest_date AND a.stage = s.stage),
firsts AS (SELECT *, row_number() OVER (PARTITION BY dataset, ingest_date ORDER BY ord) AS rn
  FROM grid WHERE status IS DISTINCT FROM 'success')
SELECT dataset, ingest_date, stage AS next_stage, status AS last_status, CAST(n AS INTEGER) AS attempts
FROM firsts WHERE rn = 1"""

BATCH_GAPS_SQL = """WITH r AS (SELECT min(ingest_date) AS lo, max(ingest_date) AS hi FROM invoice_lines),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM r),
missing AS (SELECT date FROM days WHERE date NOT IN (SELECT DISTINCT ingest_date FROM invoice_lines))
SELECT m.date,
  EXISTS (SELECT 1 FROM run_log l WHERE l.ingest_date = m.date) AS logged,
  EXISTS (SELECT 1 FROM run_log l WHERE l.ingest_date = m.date AND l.stage = 'land' AND l.status = 'success') AS land_succeeded
FROM missing m"""
