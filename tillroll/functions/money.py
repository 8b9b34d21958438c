"""Exact money arithmetic.

A line amount is Quantity x UnitPrice as a double, rounded half up to six decimals and
held as a decimal. Sums of decimals are exact, so totals do not depend on how rows are
split into partitions or in which order they are added; a total is rounded (half up)
only where it is reported and returned as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Six decimals per line; 38 digits leave room for any realistic quantity x price and
# for sums over very large histories.
AMOUNT_TYPE = DecimalType(38, 6)


def line_amount(quantity: Column | str = "Quantity", price: Column | str = "UnitPrice") -> Column:
    """Quantity x UnitPrice rounded half up to 6 decimals, as an exact decimal."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return (q * p).try_cast(AMOUNT_TYPE)


def money_sum(amount: Column) -> Column:
    """Exact sum of decimal amounts; unknown (NULL) if one is, such as an amount too large to hold."""
    return F.when(F.count_if(amount.isNull()) == 0, F.sum(amount))


def to_money(total: Column, scale: int | None = 2) -> Column:
    """Round an exact total half up to ``scale`` decimals and return it as a double.

    ``scale=None`` keeps every decimal of the exact total.
    """
    if scale is None:
        return total.cast("double")
    return F.round(total, scale).cast("double")
