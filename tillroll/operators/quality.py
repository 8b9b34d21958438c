"""Evaluating check suites with Spark aggregates, and the batch quality report.

All row-level checks of a suite are counted in one aggregate (``count_if`` per check),
optionally per group such as the batch date; a uniqueness check adds one grouped
aggregate on its column. The per-check rows are produced with ``inline`` over an array
of structs, so the result is long (one row per check) without any join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.suites import BETWEEN, IN_SET, MATCH_REGEX, NOT_NULL, ROW_COUNT, UNIQUE, Check

RESULT_COLUMNS = ["position", "expectation_type", "column_name", "unexpected", "success"]


def _outside(value: Column, check: Check) -> Column:
    """True when a value breaks the bounds of a between check (NULL bounds are open)."""
    parts = []
    if check.min_value is not None:
        lo = F.lit(float(check.min_value))
        parts.append(value <= lo if check.strict_min else value < lo)
    if check.max_value is not None:
        hi = F.lit(float(check.max_value))
        parts.append(value >= hi if check.strict_max else value > hi)
    if not parts:
        return F.lit(False)
    return reduce(lambda a, b: a | b, parts)


def violates(check: Check) -> Column:
    """Row-level predicate: the row violates ``check``. NULL values never violate
    (except for the not-null check)."""
    if check.expectation_type == NOT_NULL:
        return F.col(check.column).isNull()
    c = F.col(check.column)
    if check.expectation_type == BETWEEN:
        return c.isNotNull() & _outside(c, check)
    if check.expectation_type == IN_SET:
        return c.isNotNull() & ~c.cast("string").isin(list(check.value_set or ()))
    if check.expectation_type == MATCH_REGEX:
        return c.isNotNull() & ~c.cast("string").rlike(check.regex)
    raise ValueError(f"{check.expectation_type} is not a row-level check")


def evaluate(
    df: DataFrame, checks: list[Check], by: list[str] | None = None, groups: DataFrame | None = None
) -> DataFrame:
    """Violation counts of every check, per group ``by`` (or over the whole table).

    Returns ``by..., position, expectation_type, column_name, unexpected, success``.
    Every check is evaluated, whatever the outcome of the others. ``groups`` lists groups
    (distinct, non-NULL values of ``by``) that are reported even if they have no rows.
    """
    by = list(by or [])
    row_level = [c for c in checks if c.expectation_type not in (UNIQUE, ROW_COUNT)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(violates(c)).alias(f"_v{c.position}") for c in row_level]
    main = df.groupBy(*by).agg(*aggs)
    if groups is not None:
        main = groups.join(main, by, "left").fillna(0)

    def entry(c: Check, unexpected: Column) -> Column:
        return F.struct(
            F.lit(c.position).alias("position"),
            F.lit(c.expectation_type).alias("expectation_type"),
            F.lit(c.column).cast("string").alias("column_name"),
            unexpected.cast("bigint").alias("unexpected"),
        )

    entries = []
    for c in checks:
        if c.expectation_type == ROW_COUNT:
            entries.append(entry(c, F.when(_outside(F.col("_rows"), c), 1).otherwise(0)))
        elif c.expectation_type != UNIQUE:
            entries.append(entry(c, F.col(f"_v{c.position}")))
    parts = []
    if entries:
        parts.append(main.select(*by, F.inline(F.array(*entries))))
    for c in checks:
        if c.expectation_type == UNIQUE:
            counts = df.groupBy(*by, F.col(c.column).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
            dup_rows = F.sum(F.when(F.col("_value").isNotNull() & (F.col("_n") > 1), F.col("_n")).otherwise(0))
            repeated = counts.groupBy(*by).agg(dup_rows.alias("_u"))
            if groups is not None:
                repeated = groups.join(repeated, by, "left")
            # A table without rows has no sum.
            parts.append(repeated.select(*by, F.inline(F.array(entry(c, F.coalesce("_u", F.lit(0)))))))
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.select(
        *by,
        F.col("position").cast("int").alias("position"),
        "expectation_type",
        "column_name",
        "unexpected",
        (F.col("unexpected") == 0).alias("success"),
    )


def _kwargs(c: Check) -> Column:
    """The check's arguments as the report shows them: column, and for range checks
    the lower bound and whether it is strict."""
    is_range = c.expectation_type in (BETWEEN, ROW_COUNT)
    return F.struct(
        F.lit(c.column).cast("string").alias("column"),
        F.lit(c.min_value if is_range else None).cast("double").alias("min_value"),
        F.lit(c.strict_min if is_range else None).cast("boolean").alias("strict_min"),
    )


def report(results: DataFrame, checks: list[Check], dataset: str, batch: Column | str) -> DataFrame:
    """Fold per-check results into one report row per batch.

    ``results`` is :func:`evaluate` output with a batch column; ``batch`` is either
    that column's name (one report per batch present) or a literal date for a single
    batch, in which case ``results`` must have been evaluated over the whole table so
    that an empty batch still gets its (passing) report. Columns: dataset,
    ingest_date ('yyyy-MM-dd' text), suite_name, success and the results in position
    order, each with expectation_type, kwargs and success.
    """
    suite_name = checks[0].suite_name
    kwargs = F.element_at(
        F.array(*[_kwargs(c) for c in checks]),
        F.array_position(F.array(*[F.lit(c.position) for c in checks]), F.col("position")).cast("int"),
    )
    if isinstance(batch, str):
        results = results.withColumn("_batch", F.col(batch))
    else:
        results = results.withColumn("_batch", batch)
    items = results.select(
        "_batch",
        F.struct(F.col("position"), F.col("expectation_type"), kwargs.alias("kwargs"), F.col("success")).alias("item"),
    )
    # One list per batch of at most one entry per check: bounded by the suite, not the data.
    folded = items.groupBy("_batch").agg(F.array_sort(F.collect_list("item")).alias("_items"))
    results_col = F.transform(
        "_items",
        lambda x: F.struct(
            x["expectation_type"].alias("expectation_type"),
            x["kwargs"].alias("kwargs"),
            x["success"].alias("success"),
        ),
    )
    return folded.select(
        F.lit(dataset).alias("dataset"),
        F.date_format(F.col("_batch").cast("date"), "yyyy-MM-dd").alias("ingest_date"),
        F.lit(suite_name).alias("suite_name"),
        F.forall("_items", lambda x: x["success"]).alias("success"),
        results_col.alias("results"),
    )


def report_json(report_df: DataFrame) -> Column:
    """The report row as one JSON object (keys with NULL values are left out)."""
    return F.to_json(
        F.struct(
            F.col("dataset"),
            F.col("ingest_date"),
            F.col("suite_name"),
            F.col("success"),
            F.col("results"),
        )
    )
