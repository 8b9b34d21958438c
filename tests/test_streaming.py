"""The streaming jobs end with the same tables as their batch counterparts."""

import datetime as dt
import re

from tillroll.operators import cleaning
from tillroll.sources import exports
from tillroll.sources.rules import SHIPPED_RULES
from tillroll.sources.storage import new_run_dir
from tillroll.sources.tables import LANDED_SCHEMA, export_text, invoice_lines
from tillroll.streaming import jobs
from tillroll.streaming.silver_stream import SilverStream, land_in_order

KEYS = ["InvoiceNo", "StockCode", "InvoiceDate", "CustomerID", "Quantity", "UnitPrice"]


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_export_stream_lands_every_line_once(spark, sf001):
    landed = jobs.stream_land_exports(spark, sf001)
    _same(landed, exports.parse_export(export_text(spark, sf001)))


def test_customer_state_and_late_rows_across_batches(spark):
    """Made-up lines: one invoice spread over two batches, and one line later than the allowed 48 hours."""
    first, second = dt.date(2023, 3, 10), dt.date(2023, 3, 11)

    def line(invoice, code, at, batch):
        return (invoice, code, "MUG", "2", at, "1.50", "12345", "France", batch)

    job = SilverStream(spark, new_run_dir(spark, "state"), SHIPPED_RULES, [], outputs=("customers", "hourly_country_revenue"))
    job._process(spark.createDataFrame([line("1", "A", "3/9/2023 9:30", first)], LANDED_SCHEMA), 0)
    later = [
        line("1", "A", "3/9/2023 9:30", second),
        line("1", "B", "3/9/2023 9:45", second),
        line("2", "A", "3/7/2023 9:30", second),
        line("3", "A", "3/7/2023 9:29", second),
    ]
    job._process(spark.createDataFrame(later, LANDED_SCHEMA), 1)
    state = job.customers().first()
    assert (state["orders"], state["spend"], state["first_batch"]) == (3, 12.0, first)
    assert state["last_invoice_time"] == dt.datetime(2023, 3, 9, 9, 45)
    hours = {r["window_start"]: (r["lines"], r["revenue"]) for r in job.hourly_country_revenue().collect()}
    assert hours == {dt.datetime(2023, 3, 9, 9): (2, 6.0), dt.datetime(2023, 3, 7, 9): (1, 3.0)}
    assert [tuple(r) for r in job.late_rows().collect()] == [(second, 1)]


def test_arrivals_are_landed_where_they_are_read(spark, sf001, tmp_path):
    lines = invoice_lines(spark, sf001)
    land_in_order(lines, str(tmp_path / "landing"))
    landed = spark.read.schema(LANDED_SCHEMA).parquet(str(tmp_path / "landing"))
    assert len(landed.inputFiles()) <= lines.rdd.getNumPartitions()
    _same(landed, lines)


def test_more_streamed_lines_are_sorted_by_more_tasks(spark, sf001, monkeypatch):
    lines = invoice_lines(spark, sf001)
    monkeypatch.setattr(cleaning, "LINES_SORTED", lines.count() // 20)
    job = SilverStream(spark, new_run_dir(spark, "spread"), SHIPPED_RULES, [], outputs=("silver",))
    job._process(lines, 0)
    tasks = {re.search(r"part-(\d+)", f)[1] for f in job.silver().inputFiles()}
    assert len(tasks) > 8
