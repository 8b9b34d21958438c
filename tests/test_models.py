"""Learned reports beat their plain rivals on data they have not seen."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import churn
from tillroll.operators.forecast import smoothed
from tillroll.operators.lifetime import fit_purchases
from tillroll.plans import history_jobs

CUT = "2023-11-01"


@pytest.fixture(scope="module")
def sales(spark, sf01):
    """The history as rows for brute-force checks."""
    columns = ["CustomerID", "StockCode", "Quantity", F.date_format("InvoiceDate", "yyyy-MM-dd").alias("day"), "total_price"]
    return history_jobs.history(spark, sf01).select(*columns).toPandas()


def test_a_steady_series_is_continued(spark):
    made = spark.sql("select array(3d, 3d, 3d, 3d, 3d, 3d) as steady, array(2d) as short")
    row = made.select(smoothed(F.col("steady")).alias("a"), smoothed(F.col("short")).alias("b")).first()
    assert row["a"]["level"] == pytest.approx(3) and row["a"]["trend"] == pytest.approx(0) and row["b"]["level"] == 2


def test_purchase_model_finds_its_own_numbers():
    """Customers are made up by the model's own rules."""
    rng = np.random.default_rng(3)
    cases, later = [], 0
    for buy, leave in zip(rng.beta(1.5, 4, 20_000), rng.beta(1, 15, 20_000)):
        stays = min(int(rng.geometric(leave)) - 1, 40)
        bought = np.flatnonzero(rng.random(stays) < buy) + 1
        later += (bought > 30).sum()
        bought = bought[bought <= 30]
        cases.append((len(bought), bought.max(initial=0), 30))
    cases, counts = np.unique(cases, axis=0, return_counts=True)
    model = fit_purchases(cases, counts.astype(float), 10)
    assert counts @ model.expected(*cases.T, 10) == pytest.approx(later, rel=0.03)
    everything = np.array([(0, 0, 1), (1, 1, 1)])
    assert model.chances(*everything.T)[0].sum() == pytest.approx(1)


def test_orders_are_counted_without_repeating_the_lines(spark):
    """Made-up sales: one invoice on two days, one after the cut-off, one guest sale."""
    day = dt.date(2023, 6, 1)
    sales = [("1", "A", "7", 4, 5.0), ("1", "B", "7", 5, 1.0), ("2", "A", "7", 200, 2.0), ("3", "C", "7", -3, 9.0), ("4", "A", None, 1, 1.0), ("5", "A", "8", 10, 3.0)]
    rows = [(i, c, k, dt.datetime(2023, 6, 1, 12) - dt.timedelta(ago), p) for i, c, k, ago, p in sales]
    lines = spark.createDataFrame(rows, "InvoiceNo string, StockCode string, CustomerID string, InvoiceDate timestamp, total_price double")
    found = churn.behaviour(lines, day)
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
    columns = ["CustomerID", "recency", "tenure", "orders", "recent_orders", "spend", "products", "churned"]
    assert sorted(tuple(r) for r in found.select(columns).collect()) == [("7", 4, 200, 2, 1, 8.0, 2, 0), ("8", 10, 10, 1, 1, 3.0, 1, 1)]
