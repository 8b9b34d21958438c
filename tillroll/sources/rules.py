"""Declarative cleaning rules.

Rules are values, not code: which columns are required, which numeric lower bounds
apply and which columns form the deduplication key. They come from the
``cleaning_rules`` table (a handful of rows of configuration) or from the shipped
preset, and are turned into Spark ``Column`` predicates by
:mod:`tillroll.operators.cleaning`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BOUND_OPERATORS = ("gt", "gte", "lt", "lte")


@dataclass(frozen=True)
class Bound:
    column: str
    operator: str
    value: float

    def __post_init__(self) -> None:
        if self.operator not in _BOUND_OPERATORS:
            raise ValueError(f"unknown bound operator {self.operator!r} on {self.column}")


@dataclass(frozen=True)
class CleaningRules:
    required: tuple[str, ...]
    bounds: tuple[Bound, ...]
    dedup_keys: tuple[str, ...]
    # Columns that decide which copy of a duplicate survives: the first, ascending by
    # code point, NULLs last.
    survivor_order: tuple[str, ...] = field(default=("Description", "Country"))


# The shipped rules of the online-retail dataset.
SHIPPED_RULES = CleaningRules(
    required=("InvoiceNo", "StockCode", "InvoiceDate", "Country"),
    bounds=(Bound("Quantity", "gt", 0.0), Bound("UnitPrice", "gte", 0.0)),
    dedup_keys=("InvoiceNo", "StockCode", "InvoiceDate", "CustomerID", "Quantity", "UnitPrice"),
)


def rules_from_table(rules_table: DataFrame, dataset: str = "online_retail") -> CleaningRules:
    """Build :class:`CleaningRules` from the rows of a ``cleaning_rules`` table.

    The table is configuration of a few rows, so it is read on the driver.
    """
    rows = (
        rules_table.where(F.col("dataset") == dataset)
        .select("rule_kind", "column_name", "operator", "bound", "position")
        .collect()
    )
    rows = sorted(rows, key=lambda r: (r.rule_kind, r.position))
    required, bounds, keys = [], [], []
    for r in rows:
        if r.rule_kind == "required":
            if r.operator != "not_null":
                raise ValueError(f"required rule on {r.column_name} has operator {r.operator!r}")
            required.append(r.column_name)
        elif r.rule_kind == "bound":
            bounds.append(Bound(r.column_name, r.operator, float(r.bound)))
        elif r.rule_kind == "dedup_key":
            keys.append(r.column_name)
        else:
            raise ValueError(f"unknown rule kind {r.rule_kind!r}")
    if not keys:
        raise ValueError(f"no dedup keys for dataset {dataset!r}")
    return CleaningRules(tuple(required), tuple(bounds), tuple(keys))
