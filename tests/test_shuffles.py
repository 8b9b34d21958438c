"""How often large tables are sorted, moved and computed on their way to storage."""

import os

import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning, history
from tillroll.plans import analytics_jobs, cleaning_jobs, history_jobs
from tillroll.sources.storage import Layout, new_run_dir, replace_partitions
from tillroll.sources.tables import invoice_lines


@pytest.mark.parametrize("job", [cleaning.clean, history.history])
def test_lines_are_moved_once_and_sorted_only_afterwards(spark, sf001, job):
    plan = job(invoice_lines(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    before, moved, after = plan.partition("Exchange")
    assert moved and "Exchange" not in after
    assert "Sort" in before and "Sort" not in after


def test_each_text_is_parsed_once(spark, sf001):
    clean = cleaning.standardize(invoice_lines(spark, sf001)).where(cleaning.required_present() & cleaning.within_bounds())
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert plan.count("M/d/yyyy H:mm") == 1


def test_rejected_lines_of_a_batch_share_a_file(spark, sf001):
    rejected = cleaning_jobs.rejected_lines(spark, sf001)
    assert len(rejected.inputFiles()) == rejected.select("ingest_date").distinct().count()


@pytest.mark.parametrize("together", [20, 250_000])
def test_silver_is_stored_with_one_shuffle(spark, sf001, monkeypatch, together):
    monkeypatch.setattr(cleaning, "LINES_TOGETHER", together)
    lines, layout = invoice_lines(spark, sf001), Layout(new_run_dir(spark, "one_shuffle"))
    sizes = dict(lines.groupBy("ingest_date").count().collect())
    plan = cleaning.clean(lines, sizes=sizes)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    cleaning_jobs.clean_into_silver(lines, cleaning.SHIPPED_RULES, layout)
    stored, expected = cleaning_jobs.read_silver(spark, layout), cleaning.clean(lines)
    assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()
    if together > max(sizes.values()):
        assert len(stored.inputFiles()) == stored.select("ingest_date").distinct().count()


def test_partitions_are_computed_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(1000).select("id", (F.col("id") % 7).cast("string").alias("part"))
    replace_partitions(rows.mapInArrow(count, rows.schema), str(tmp_path / "t"), "part")
    assert seen.value == 1000
    assert spark.read.parquet(str(tmp_path / "t")).groupBy("part").count().count() == 7


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_more_lines_are_sorted_by_more_tasks(spark, sf001, monkeypatch):
    lines = invoice_lines(spark, sf001)
    count, usual = lines.count(), history.history(lines)
    monkeypatch.setattr(cleaning, "LINES_SORTED", count // 20)
    spread = history.history(lines, count=count)
    assert f", {-(-count // (count // 20))}), REPARTITION_BY_NUM" in _plan(spread)
    assert _same_rows(spread, usual)


def test_resent_lines_are_found_with_one_shuffle(spark, sf001):
    lines = invoice_lines(spark, sf001)
    assert _plan(history.resent_lines(lines, lines.count())).count("Exchange") == 1


@pytest.mark.parametrize("job", [analytics_jobs.conformed_history, analytics_jobs.sales_under_valid_names])
def test_names_are_sent_to_the_sales(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan


def test_new_months_are_written_without_a_staged_copy(spark, sf001):
    lines, layout = invoice_lines(spark, sf001), Layout(new_run_dir(spark, "new_months"))
    silver = cleaning.clean(lines)
    history_jobs.merge_into_history(spark, silver, layout, cleaning.SHIPPED_RULES)
    assert not os.path.exists(f"{layout.layer('history')}_staging")
    assert _same_rows(history_jobs.read_history(spark, layout), history.history(lines))
    history_jobs.merge_into_history(spark, silver, layout, cleaning.SHIPPED_RULES)
    assert os.path.exists(f"{layout.layer('history')}_staging")
    assert _same_rows(history_jobs.read_history(spark, layout), history.history(lines))


def test_line_totals_are_not_moved(spark, sf001):
    for job in (cleaning.clean, history.history):
        rows = job(invoice_lines(spark, sf001))
        _, _, before_the_shuffle = _plan(rows).partition("Exchange")
        assert "UnitPrice" in before_the_shuffle and "total_price" not in before_the_shuffle
        assert rows.columns == cleaning.SILVER_COLUMNS
        assert rows.where(~F.col("total_price").eqNullSafe(F.col("Quantity") * F.col("UnitPrice"))).isEmpty()
