"""Data-quality check suites as values.

A suite is an ordered list of checks. Each check names one of a fixed set of check
types; an unknown type is rejected when the suite is loaded, before any data is read.
Suites come from the ``check_suites`` table (configuration of a few dozen rows).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_NULL = "expect_column_values_to_not_be_null"
BETWEEN = "expect_column_values_to_be_between"
UNIQUE = "expect_column_values_to_be_unique"
IN_SET = "expect_column_values_to_be_in_set"
MATCH_REGEX = "expect_column_values_to_match_regex"
ROW_COUNT = "expect_table_row_count_to_be_between"

CHECK_TYPES = (NOT_NULL, BETWEEN, UNIQUE, IN_SET, MATCH_REGEX, ROW_COUNT)

SILVER_SUITE = "silver_online_retail"
GOLD_SUITES = {
    "daily_revenue": "gold_daily_revenue",
    "top_products": "gold_top_products",
    "country_performance": "gold_country_performance",
    "customer_rfm": "gold_customer_rfm",
}


class UnknownCheckType(ValueError):
    pass


@dataclass(frozen=True)
class Check:
    suite_name: str
    position: int
    expectation_type: str
    column: str | None = None
    min_value: float | None = None
    max_value: float | None = None
    strict_min: bool | None = None
    strict_max: bool | None = None
    regex: str | None = None
    value_set: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        if self.expectation_type not in CHECK_TYPES:
            raise UnknownCheckType(f"{self.suite_name}#{self.position}: unknown check {self.expectation_type!r}")
        if self.expectation_type != ROW_COUNT and not self.column:
            raise ValueError(f"{self.suite_name}#{self.position}: {self.expectation_type} needs a column")


def suite_from_table(suites: DataFrame, suite_name: str) -> list[Check]:
    """The checks of ``suite_name`` in position order."""
    rows = suites.where(F.col("suite_name") == suite_name).collect()
    checks = [
        Check(
            suite_name=r["suite_name"],
            position=int(r["position"]),
            expectation_type=r["expectation_type"],
            column=r["column_name"],
            min_value=r["min_value"],
            max_value=r["max_value"],
            strict_min=r["strict_min"],
            strict_max=r["strict_max"],
            regex=r["regex"],
            value_set=tuple(r["value_set"]) if r["value_set"] is not None else None,
        )
        for r in rows
    ]
    if not checks:
        raise ValueError(f"suite {suite_name!r} has no checks")
    return sorted(checks, key=lambda c: c.position)
