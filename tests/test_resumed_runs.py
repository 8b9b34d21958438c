"""Stopped batches go on where they stopped. All lines and log records here are made up for the test."""

import datetime as dt

from tests.test_safe_reruns import DAY, NEXT, landed
from tillroll.plans.resumed_runs import RUN_LOG_SCHEMA, resume_batches
from tillroll.sources.rules import SHIPPED_RULES
from tillroll.sources.storage import Layout, new_run_dir
from tillroll.sources.suites import BETWEEN, Check

EMPTY = dt.date(2023, 3, 3)


def logged(spark, *records):
    """Log records from (batch, stage, status)."""
    at = dt.datetime(2023, 3, 5, tzinfo=dt.timezone.utc)
    rows = [(i, "online_retail", d, stage, 1, status, at, at) for i, (d, stage, status) in enumerate(records)]
    return spark.createDataFrame(rows, RUN_LOG_SCHEMA)


def test_a_failing_batch_publishes_nothing_and_stays_open(spark):
    layout = Layout(new_run_dir(spark, "resume_failing"))
    many = Check("made_up", 1, BETWEEN, "Quantity", min_value=3.0)
    lines = landed(spark, ("1", "2", DAY), ("2", "3", NEXT))
    log = logged(spark, (DAY, "land", "running"), (NEXT, "land", "running"))
    ran = [(r["ingest_date"], r["stage"], r["passed"]) for r in resume_batches(spark, log, lines, SHIPPED_RULES, [many], layout).collect()]
    assert ran[2:4] == [(DAY, "validate", False), (NEXT, "land", True)] and ran[-1] == (NEXT, "publish", True)
    again = resume_batches(spark, log, lines, SHIPPED_RULES, [many], layout).collect()
    assert [tuple(r) for r in again] == [(DAY, "validate", 1, False)]
