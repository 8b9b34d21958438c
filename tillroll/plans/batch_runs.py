"""End-to-end batch runs: land, clean, validate with the gate, publish.

``gated_batch_run`` runs one batch. ``backfill_batches`` runs every landed batch, each
batch on its own, but computes all of them at once: every step is grouped or partitioned
by the batch date, so batches never share rows. Only the results are written batch by batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import marts
from tillroll.plans import mart_jobs
from tillroll.plans.cleaning_jobs import clean_and_store_batch, clean_into_silver, read_silver
from tillroll.plans.common import lines_and_batch, one_batch, rules
from tillroll.plans.quality_jobs import WRITES_AT_ONCE, QualityGateFailed, gate, store_report, store_reports, suite
from tillroll.plans.runlog_jobs import STAGES
from tillroll.sources.rules import CleaningRules
from tillroll.sources.storage import Layout, move_new, new_run_dir, read_batch, replace_partitions, write_batch
from tillroll.sources.suites import SILVER_SUITE, Check
from tillroll.sources.tables import LANDED_SCHEMA, RAW_COLUMNS, SILVER_SCHEMA, invoice_lines

STAGE_SCHEMA = "stage string, rows bigint, passed boolean"


def run_stages(
    spark: SparkSession,
    lines: DataFrame,
    d: dt.date,
    rule_set: CleaningRules,
    checks: list[Check],
    layout: Layout,
    first: str = "land",
) -> Iterator[tuple[str, int, bool]]:
    """Land, clean, validate and (only when the suite passes) publish batch ``d``.

    Yields ``(stage, rows written, passed)`` as each stage finishes. Stages before
    ``first`` are not repeated: the run goes on from their stored output. A failed gate
    leaves any existing marts of ``d`` untouched; its report is written regardless.
    """
    todo = STAGES[STAGES.index(first) :]
    if "land" in todo:
        yield "land", write_batch(one_batch(lines, d).select(*RAW_COLUMNS, "ingest_date"), layout.landing(d)), True
    if "clean" in todo:
        landing = read_batch(spark, layout.landing(d), LANDED_SCHEMA)
        yield "clean", clean_and_store_batch(landing, d, rule_set, layout)["after_dedup"], True
    silver = read_batch(spark, layout.silver(d), SILVER_SCHEMA)
    if "validate" in todo:
        passed = gate(spark, store_report(silver, d, checks, layout))
        yield "validate", 1, passed
    else:
        passed = gate(spark, layout.report(d))
    if passed:
        yield "publish", sum(mart_jobs.publish(silver, d, layout).values()), True


def run_batch(
    spark: SparkSession,
    lines: DataFrame,
    d: dt.date,
    rule_set: CleaningRules,
    checks: list[Check],
    layout: Layout,
    raise_on_failure: bool = False,
) -> list[tuple[str, int, bool]]:
    """Run every stage of batch ``d``; returns ``(stage, rows written, passed)`` for each that ran."""
    stages = list(run_stages(spark, lines, d, rule_set, checks, layout))
    if raise_on_failure and not stages[-1][2]:
        raise QualityGateFailed(f"batch {d} failed suite {checks[0].suite_name}; report at {layout.report(d)}")
    return stages


def gated_batch_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the latest batch end to end; one row per stage that ran."""
    lines, d = lines_and_batch(spark, tables_dir)
    layout = Layout(new_run_dir(spark, "gated_batch_run"))
    stages = run_batch(spark, lines, d, rules(spark, tables_dir), suite(spark, tables_dir, SILVER_SUITE), layout)
    return spark.createDataFrame(stages, STAGE_SCHEMA)


def _count_by_batch(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("ingest_date").agg(F.count(F.lit(1)).alias(name))


def _publish_batches(spark: SparkSession, silver: DataFrame, passed: list[dt.date], layout: Layout) -> dict[dt.date, int]:
    """Publish the marts of the batches ``passed``; returns the rows of each batch's marts.

    The marts of all batches are computed together into a staging folder, split as
    :func:`~tillroll.plans.mart_jobs.store_marts` writes them. Each batch's share then moves to the
    batch's own folders. Where an earlier run left marts, they are replaced batch by batch.
    """
    dates = spark.createDataFrame([(d,) for d in passed], "ingest_date date")  # one for each calendar day
    passing = silver.join(F.broadcast(dates), "ingest_date", "left_semi")
    frames = {
        "daily_revenue": marts.daily_revenue(passing, ("ingest_date",)),
        "top_products": marts.top_products(passing, ("ingest_date",)),
        "country_performance": marts.country_performance(passing, ("ingest_date",)),
        "customer_rfm": marts.customer_rfm(passing, None),
    }
    root = new_run_dir(spark, "staged_marts")
    staged = {}
    for mart, df in frames.items():
        parts = ["ingest_date", "date"] if mart == "daily_revenue" else ["ingest_date"]
        if mart == "customer_rfm":
            df = df.repartitionByRange("ingest_date", "CustomerID")
        else:
            df = df.repartition("ingest_date").sortWithinPartitions("ingest_date", *marts.mart_order(mart))
        df.write.partitionBy(*parts).parquet(f"{root}/{mart}")
        staged[mart] = spark.read.schema(mart_jobs.MART_SCHEMAS[mart] + ", ingest_date date").parquet(f"{root}/{mart}")
    counts = reduce(DataFrame.unionAll, [df.groupBy("ingest_date").count() for df in staged.values()])
    rows = {d: 0 for d in passed} | {r[0]: r[1] for r in counts.groupBy("ingest_date").agg(F.sum("count")).collect()}

    # Marts that an earlier run published are replaced, also by empty ones.
    places = {f"{root}/{mart}/ingest_date={d}": (d, mart) for d in passed for mart in staged}
    taken: dict[dt.date, list[str]] = {}
    for source in move_new(spark, {source: layout.gold(*place) for source, place in places.items()}):
        d, mart = places[source]
        taken.setdefault(d, []).append(mart)

    def replace(d: dt.date) -> None:
        mart_jobs.store_marts({m: one_batch(staged[m], d).drop("ingest_date") for m in taken[d]}, d, layout)

    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        list(pool.map(replace, taken))
    return rows


def backfill(
    spark: SparkSession, lines: DataFrame, rule_set: CleaningRules, checks: list[Check], layout: Layout
) -> DataFrame:
    """Run the gated job for every batch in ``lines``, each batch independently.

    Every batch ends in the folders that :func:`run_batch` gives it, so single runs, the gate
    and the readers of the marts go on from a backfill. A batch without clean rows passes with
    empty marts; one whose suite fails keeps the marts it had. Returns one summary row per batch.
    """
    replace_partitions(lines.select(*RAW_COLUMNS, "ingest_date"), layout.layer("landing"), "ingest_date")
    # Other batches may lie in the same layers: they are none of this run's business.
    dates = [r["ingest_date"] for r in lines.select("ingest_date").distinct().collect()]
    landing = spark.read.schema(LANDED_SCHEMA).parquet(layout.layer("landing")).where(F.col("ingest_date").isin(dates))
    # Every batch is deduplicated on its own.
    clean_into_silver(landing, rule_set, layout)
    silver = read_silver(spark, layout).where(F.col("ingest_date").isin(dates))
    passed = store_reports(spark, silver, landing, checks, layout)
    published = _publish_batches(spark, silver, [d for d, ok in passed.items() if ok], layout)
    outcome = [(d, ok, published.get(d, 0)) for d, ok in passed.items()]
    return (
        _count_by_batch(landing, "raw_rows")
        .join(_count_by_batch(silver, "clean_rows"), "ingest_date", "left")
        .join(spark.createDataFrame(outcome, "ingest_date date, passed boolean, mart_rows bigint"), "ingest_date")
        .select("ingest_date", "raw_rows", F.coalesce("clean_rows", F.lit(0)).alias("clean_rows"), "passed", "mart_rows")
    )


def backfill_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the gated job for every landed batch; one summary row per batch."""
    layout = Layout(new_run_dir(spark, "backfill_batches"))
    summary = backfill(
        spark, invoice_lines(spark, tables_dir), rules(spark, tables_dir), suite(spark, tables_dir, SILVER_SUITE), layout
    )
    path = f"{layout.root}/backfill_summary"
    summary.write.mode("overwrite").parquet(path)
    return spark.read.schema(
        "ingest_date date, raw_rows bigint, clean_rows bigint, passed boolean, mart_rows bigint"
    ).parquet(path)
