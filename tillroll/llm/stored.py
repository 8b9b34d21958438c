"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from tillroll.sources.storage import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return it read from there.

    This cuts the lineage, so a lost executor costs a re-read instead of the whole
    computation, and lets Spark see the table's true size when it plans a join.
    """
    path = os.path.join(new_run_dir(df.sparkSession, "llm"), name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
