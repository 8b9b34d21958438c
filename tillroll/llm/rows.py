"""Whole rows as one column, so that an operator's working columns never clash with its input's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_row() -> Column:
    """All columns of a row in one, ``row``; ``row.*`` gives them back."""
    return F.struct("*").alias("row")


def row_hash(rows: DataFrame) -> Column:
    """A hash of all values in a row but those of types that have none, such as maps."""
    plain = [c for c, kind in rows.dtypes if "map<" not in kind and "variant" not in kind]
    return F.xxhash64(*[F.col("`" + c.replace("`", "``") + "`") for c in plain])
