"""Repeated, stopped and failing runs leave stored data right. All lines here are made up for the test."""

import datetime as dt

import pytest

from tillroll.operators import cleaning
from tillroll.plans import cleaning_jobs, history_jobs
from tillroll.sources import storage
from tillroll.sources.rules import SHIPPED_RULES
from tillroll.sources.storage import Layout, new_run_dir
from tillroll.sources.suites import NOT_NULL, Check
from tillroll.sources.tables import LANDED_SCHEMA
from tillroll.streaming.silver_stream import SilverStream

DAY = dt.date(2023, 3, 1)
NEXT = dt.date(2023, 3, 2)
HAS_INVOICE = Check("made_up", 1, NOT_NULL, "InvoiceNo")


def landed(spark, *rows):
    """Landed lines from (invoice, quantity, batch)."""
    return spark.createDataFrame(
        [(i, "10001", "MUG", q, "3/1/2023 9:30", "2.50", "12345", "France", d) for i, q, d in rows], LANDED_SCHEMA
    )


def test_repeating_a_micro_batch_changes_nothing(spark):
    job = SilverStream(spark, new_run_dir(spark, "retry"), SHIPPED_RULES, [HAS_INVOICE])
    job._process(landed(spark, ("1", "2", DAY), ("2", "3", DAY)), 0)
    second = landed(spark, ("2", "3", NEXT), ("3", "4", NEXT))
    job._process(second, 1)
    before = sorted(r["InvoiceNo"] for r in job.silver().collect())
    job._process(second, 1)
    assert before == sorted(r["InvoiceNo"] for r in job.silver().collect()) == ["1", "2", "3"]


def test_a_batch_without_clean_rows_becomes_empty(spark):
    layout = Layout(new_run_dir(spark, "emptied"))
    lines = landed(spark, ("1", "2", DAY), ("2", "3", NEXT))
    cleaning_jobs.store_silver(cleaning.clean(lines), layout, lines)
    again = landed(spark, ("1", "n/a", DAY))
    cleaning_jobs.store_silver(cleaning.clean(again), layout, again)
    assert [(r["InvoiceNo"], r["ingest_date"]) for r in cleaning_jobs.read_silver(spark, layout).collect()] == [("2", NEXT)]


def test_a_merge_stopped_while_replacing_months_is_finished(spark, monkeypatch):
    layout = Layout(new_run_dir(spark, "merge"))
    silver = cleaning.clean(landed(spark, ("1", "2", DAY), ("2", "3", NEXT)))

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as m:
        m.setattr(storage, "replace_partitions", stop)
        with pytest.raises(OSError):
            history_jobs.merge_batches(spark, silver, layout, SHIPPED_RULES)
    history_jobs.merge_batches(spark, silver, layout, SHIPPED_RULES)
    assert sorted(r["InvoiceNo"] for r in history_jobs.read_history(spark, layout).collect()) == ["1", "2"]


def test_a_stored_month_is_finished_after_a_stopped_merge(spark, monkeypatch):
    layout = Layout(new_run_dir(spark, "merge"))
    history_jobs.merge_into_history(spark, cleaning.clean(landed(spark, ("1", "2", DAY))), layout, SHIPPED_RULES)
    with monkeypatch.context() as m:
        m.setattr(storage, "replace_partitions", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            history_jobs.merge_into_history(spark, cleaning.clean(landed(spark, ("2", "3", NEXT))), layout, SHIPPED_RULES)
    storage.finish_rewriting(spark, layout.layer("history"))
    assert sorted(r["InvoiceNo"] for r in history_jobs.read_history(spark, layout).collect()) == ["1", "2"]
