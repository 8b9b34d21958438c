"""What each customer will spend, from a probability model of purchases and spend.

A customer buys in any week with a chance of their own until, after some week, they are gone for
good, with another chance of their own. Over all customers, both chances follow beta
distributions (the BG/BB model). All that the model needs of a customer is in how many weeks they
bought, in which last, and since when: a few thousand different cases, whatever the number of
customers. The four numbers of the model are fitted to the counts of these cases.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import utc_day
from tillroll.functions.money import line_amount
from tillroll.operators.forecast import week_start

CASE = ["active", "last", "weeks"]


def _rising(start: float, steps: int) -> np.ndarray:
    """``log(gamma(start + k) / gamma(start))`` for k = 0 ... steps."""
    return np.concatenate([[0.0], np.cumsum(np.log(start + np.arange(steps)))])


class PurchaseModel:
    """The BG/BB model with its numbers a, b (buying) and c, d (leaving)."""

    def __init__(self, numbers: np.ndarray, weeks: int):
        a, b, c, d = numbers
        self._buys, self._skips, self._both = _rising(a, weeks + 1), _rising(b, weeks + 1), _rising(a + b, weeks + 2)
        self._stays, self._known = _rising(d, weeks + 1), _rising(c + d, weeks + 2)
        self._leaves = np.log(c)

    def _bought(self, active, weeks):
        """Log chance to buy in ``active`` given weeks of ``weeks``."""
        return self._buys[active] + self._skips[weeks - active] - self._both[weeks]

    def chances(self, active: np.ndarray, last: np.ndarray, weeks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The likelihood of each case, and the part of it in which the customer has not left."""
        stayed = np.exp(self._bought(active, weeks) + self._stays[weeks] - self._known[weeks])
        total = stayed.copy()
        for quiet in range(int((weeks - last).max(initial=0))):
            until = last + quiet
            left = until < weeks
            active_, until = active[left], until[left]
            total[left] += np.exp(self._bought(active_, until) + self._leaves + self._stays[until] - self._known[until + 1])
        return total, stayed

    def expected(self, active: np.ndarray, last: np.ndarray, weeks: np.ndarray, ahead: int) -> np.ndarray:
        """Expected weeks with a purchase among the next ``ahead``."""
        total, _ = self.chances(active, last, weeks)
        once_more = self._buys[active + 1] + self._skips[weeks - active] - self._both[weeks + 1]
        return sum(np.exp(once_more + self._stays[weeks + k] - self._known[weeks + k]) for k in range(1, ahead + 1)) / total


def fit_purchases(cases: np.ndarray, customers: np.ndarray, ahead: int) -> PurchaseModel:
    """The likeliest model for ``cases`` (active, last, weeks), by a search that halves its steps."""
    longest = int(cases[:, 2].max(initial=0)) + ahead

    def loss(logs: np.ndarray) -> float:
        total, _ = PurchaseModel(np.exp(logs), longest).chances(*cases.T)
        return -float(customers @ np.log(total))

    best, step = np.zeros(4), 1.0
    lowest = loss(best)
    while step > 0.01:
        tries = [best + sign * step * axis for axis in np.eye(4) for sign in (1, -1)]
        losses = [loss(t) if np.abs(t).max() < 7 else np.inf for t in tries]
        k = int(np.argmin(losses))
        if losses[k] < lowest - 1e-9 * abs(lowest):
            best, lowest = tries[k], losses[k]
        else:
            step /= 2
    return PurchaseModel(np.exp(best), longest)


def lifetime_value(history: DataFrame, today: dt.date, ahead: int = 13) -> DataFrame:
    """Expected spend of each known customer in the ``ahead`` weeks from ``today``, a Monday.

    Only sales before ``today`` count. Returns ``CustomerID``, ``active_weeks``, ``last_purchase``
    (the Monday of that week), ``alive`` (chance that the customer will ever buy again while the
    model's weeks go on), ``expected_weeks`` with a purchase and ``expected_spend``. The spend of a
    week with a purchase is the customer's own mean, drawn towards that of all customers the more,
    the fewer weeks it rests on.
    """
    spark = history.sparkSession
    week = week_start(utc_day("InvoiceDate"))
    weekly = (
        history.where(F.col("CustomerID").isNotNull() & (utc_day("InvoiceDate") < F.lit(today)))
        .groupBy("CustomerID", week.alias("week"))
        .agg(F.sum(line_amount()).cast("double").alias("spend"))
    )
    customers = weekly.groupBy("CustomerID").agg(
        F.count("*").alias("active_weeks"),
        F.min("week").alias("first"),
        F.max("week").alias("last_purchase"),
        F.avg("spend").alias("mean"),
        F.var_samp("spend").alias("variance"),
    )
    # The first purchase makes someone a customer; the model starts a week later.
    placed = customers.select(
        "*",
        (F.col("active_weeks") - 1).cast("int").alias("active"),
        (F.datediff("last_purchase", "first") / 7).cast("int").alias("last"),
        (F.datediff(F.lit(today), "first") / 7 - 1).cast("int").alias("weeks"),
    )
    counts = placed.groupBy(*CASE).count().collect()
    cases = np.array([[r[c] for c in CASE] for r in counts], dtype=int).reshape(-1, 3)
    model = fit_purchases(cases, np.array([r["count"] for r in counts], dtype=float), ahead)
    total, stayed = model.chances(*cases.T)
    expected = model.expected(*cases.T, ahead)
    known = [(*map(int, case), float(p), float(e)) for case, p, e in zip(cases, stayed / total, expected)]
    outlook = spark.createDataFrame(known, "active int, last int, weeks int, alive double, expected_weeks double")

    overall = customers.agg(F.avg("mean").alias("mean"), F.var_samp("mean").alias("between"), F.avg("variance").alias("within")).first()
    usual, between, within = overall["mean"] or 0.0, overall["between"] or 0.0, overall["within"] or 0.0
    # So many weeks of the customer's own weigh as much as what is known of all customers.
    prior = within / between if between > 0 else 1.0
    spend = (F.lit(prior * usual) + F.col("active_weeks") * F.col("mean")) / (F.lit(prior) + F.col("active_weeks"))
    return placed.join(F.broadcast(outlook), CASE).select(
        "CustomerID", "active_weeks", "last_purchase", "alive", "expected_weeks", (F.col("expected_weeks") * spend).alias("expected_spend")
    )
