"""Typing, rule filtering and deduplication of landed invoice lines (bronze -> silver).

The whole cleaning chain is one lazy plan: a projection that types the text columns,
a filter built from the declarative rules and a keyed deduplication. It contains a
single shuffle (the deduplication, hash-partitioned on the batch and the dedup key),
so it streams through any volume without collecting anything to the driver.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.parsing import finite, parse_invoice_time, parse_number
from tillroll.sources.rules import SHIPPED_RULES, Bound, CleaningRules
from tillroll.sources.tables import RAW_COLUMNS

BATCH = "ingest_date"

SILVER_COLUMNS = RAW_COLUMNS + [BATCH, "total_price"]

# Typing changes these; the other columns stay as they were landed.
PARSED_COLUMNS = ("Quantity", "InvoiceDate", "UnitPrice")

# What all lines of an invoice have in common.
INVOICE_COLUMNS = ("InvoiceNo", "InvoiceDate", "CustomerID")

#: Lines of a batch that one task gets at least before the rest goes to others.
LINES_TOGETHER = 250_000

#: Lines that a task can sort in memory. Larger sorts would go through the disk.
LINES_SORTED = 2_500_000

FUNNEL_STAGES = ["read_bronze", "after_standardize", "after_drop_nulls", "after_numeric_rules", "after_dedup"]

_RAW_PREFIX = "raw_"


def stamp_batch_date(df: DataFrame, batch_date: dt.date | str) -> DataFrame:
    """Set the batch date column to a constant (the batch a folder of rows belongs to)."""
    return df.withColumn(BATCH, F.lit(_as_date(batch_date)))


def _as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def standardize(df: DataFrame) -> DataFrame:
    """Type a landed batch: invoice time, quantity and price parsed, ``total_price`` added.

    Nothing is dropped and the text columns are untouched. Unparseable values become
    NULL instead of failing the job.
    """
    typed = with_types(df, F.col(BATCH)).select(*RAW_COLUMNS, BATCH)
    return typed.withColumn("total_price", line_total())


def line_total() -> Column:
    return F.col("Quantity") * F.col("UnitPrice")


def required_present(rules: CleaningRules = SHIPPED_RULES) -> Column:
    """True when every required column is non-NULL (blank text counts as present)."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in rules.required], F.lit(True))


def _bound(b: Bound) -> Column:
    c = F.col(b.column)
    v = F.lit(b.value)
    return {"gt": c > v, "gte": c >= v, "lt": c < v, "lte": c <= v}[b.operator]


def within_bounds(rules: CleaningRules = SHIPPED_RULES) -> Column:
    """True when every numeric bound holds; a NULL value breaks its bound."""
    return reduce(
        lambda a, b: a & b,
        [F.coalesce(_bound(b), F.lit(False)) for b in rules.bounds],
        F.lit(True),
    )


def drop_missing_required(df: DataFrame, rules: CleaningRules = SHIPPED_RULES) -> DataFrame:
    return df.where(required_present(rules))


def apply_bounds(df: DataFrame, rules: CleaningRules = SHIPPED_RULES) -> DataFrame:
    return df.where(within_bounds(rules))


def survivor_order(rules: CleaningRules = SHIPPED_RULES) -> list[Column]:
    """Order in which the first copy of a duplicate is kept: code point ascending, NULLs last."""
    return [F.col(c).asc_nulls_last() for c in rules.survivor_order]


def deduplicate(
    df: DataFrame,
    rules: CleaningRules = SHIPPED_RULES,
    per: tuple[str, ...] = (BATCH,),
    tiebreak: list[Column] | None = None,
) -> DataFrame:
    """Keep one row per dedup key within each ``per`` group; NULL keys match each other.

    A ``row_number`` window over the key keeps the first row by the survivor order.
    """
    return first_of_each(df, rules, per, [*survivor_order(rules), *(tiebreak or [])])


def in_tasks(df: DataFrame, columns: Sequence[str], lines: int | None = None) -> DataFrame:
    """``df`` with all rows that are equal in ``columns`` in one task.

    With ``lines``, the number of its rows, there are enough tasks for each to sort its share in memory.
    """
    needed = math.ceil((lines or 0) / LINES_SORTED)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(needed, *columns) if needed > usual else df.repartition(*columns)


def _by_invoice(df: DataFrame, rules: CleaningRules, lines: int | None = None) -> DataFrame:
    """``df`` with all rows of a dedup key in one task.

    The lines of an invoice go there together: they repeat most values, so the shuffle compresses well.
    """
    return in_tasks(df, [k for k in rules.dedup_keys if k in INVOICE_COLUMNS] or rules.dedup_keys, lines)


def _by_group(
    df: DataFrame, rules: CleaningRules, group: str, sizes: Mapping[object, int]
) -> tuple[DataFrame, tuple[str, ...]]:
    """``df`` with all rows of a ``group`` value in one task, and the columns that this depends on.

    A value with many lines has several pieces, each with whole invoices, and a task for each ``_piece``.
    """
    large = [value for value, lines in sizes.items() if lines > LINES_TOGETHER]
    if not large:
        return in_tasks(df, [group], sum(sizes.values())), ()
    pieces = math.ceil(max(sizes.values()) / LINES_TOGETHER)
    invoice = F.xxhash64(*([k for k in rules.dedup_keys if k in INVOICE_COLUMNS] or rules.dedup_keys))
    piece = F.when(F.col(group).isin(large), F.pmod(invoice, F.lit(pieces))).otherwise(0)
    return in_tasks(df.withColumn("_piece", piece), [group, "_piece"], sum(sizes.values())), ("_piece",)


def first_of_each(
    df: DataFrame,
    rules: CleaningRules,
    per: tuple[str, ...],
    order: list[Column],
    sizes: Mapping[object, int] | None = None,
    lines: int | None = None,
) -> DataFrame:
    """The first row by ``order`` of each dedup key within each ``per`` group.

    One shuffle and one external sort after it, so a key with many copies never has to fit in
    memory. Without the explicit shuffle Spark would also sort every input split before it.
    With ``sizes``, the lines of each value of the first ``per`` column, the result lies grouped and
    sorted by that column, so it can be stored in one folder per value without another shuffle.
    ``lines``, the number of all rows, lets each task sort its share in memory. The line total is
    computed again from quantity and price afterwards, as it would take more room than either.
    """
    columns = df.columns
    recomputed = "total_price" in columns and "total_price" not in rules.survivor_order
    df = df.drop("total_price") if recomputed else df
    placed, piece = (_by_invoice(df, rules, lines), ()) if sizes is None else _by_group(df, rules, per[0], sizes)
    w = Window.partitionBy(*per, *piece, *rules.dedup_keys).orderBy(*order)
    first = placed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return (first.withColumn("total_price", line_total()) if recomputed else first).select(*columns)


def clean(df: DataFrame, rules: CleaningRules = SHIPPED_RULES, sizes: Mapping[object, int] | None = None) -> DataFrame:
    """Landed lines -> silver lines: type, drop by the rules, deduplicate per batch.

    With ``sizes``, the lines of each batch, the result lies grouped by batch.
    """
    ok = standardize(df).where(required_present(rules) & within_bounds(rules))
    return first_of_each(ok, rules, (BATCH,), survivor_order(rules), sizes)


def with_types(df: DataFrame, *others: Column) -> DataFrame:
    """The columns ``others`` of landed lines and the eight landed columns, typed.

    Spark computes a selected column again in every filter on it. Rows that come out of ``inline``
    are finished, so each text is parsed once.
    """
    parsed = F.struct(
        parse_number("Quantity").alias("Quantity"),
        parse_invoice_time("InvoiceDate").alias("InvoiceDate"),
        parse_number("UnitPrice").alias("UnitPrice"),
    )
    texts = [c for c in RAW_COLUMNS if c not in PARSED_COLUMNS]
    return df.select(*others, *texts, F.inline(F.array(parsed))).withColumns(
        {"Quantity": F.col("Quantity").try_cast("int"), "UnitPrice": finite(F.col("UnitPrice"))}
    )


def rejection_reasons(df: DataFrame, rules: CleaningRules = SHIPPED_RULES) -> DataFrame:
    """Every landed line with the first cleaning stage that drops it, or NULL when kept.

    Returns the raw columns, the batch date and ``reason``: ``missing_required``,
    ``out_of_bounds`` or ``duplicate`` (a copy not chosen by deduplication). Kept and
    rejected rows come from the same window as :func:`clean`, so per batch they add up
    to the raw rows.
    """
    typed = with_types(df, *[F.col(c).alias(_RAW_PREFIX + c) for c in PARSED_COLUMNS], F.col(BATCH))
    req = required_present(rules)
    ok = req & within_bounds(rules)
    flagged = typed.withColumn("_ok", ok).withColumn("_req", req)
    # Ties on the survivor order are broken on the raw text, so the choice is repeatable.
    raw = {c: F.col(_RAW_PREFIX + c if c in PARSED_COLUMNS else c) for c in RAW_COLUMNS}
    raw_tiebreak = [text.asc_nulls_last() for text in raw.values()]
    w = Window.partitionBy(BATCH, "_ok", *rules.dedup_keys).orderBy(*survivor_order(rules), *raw_tiebreak)
    ranked = _by_invoice(flagged, rules).withColumn("_rn", F.row_number().over(w))
    reason = (
        F.when(~F.col("_req"), F.lit("missing_required"))
        .when(~F.col("_ok"), F.lit("out_of_bounds"))
        .when(F.col("_rn") > 1, F.lit("duplicate"))
    )
    return ranked.select(
        *[text.alias(c) for c, text in raw.items()],
        F.col(BATCH),
        reason.alias("reason"),
    )


def rejected(df: DataFrame, rules: CleaningRules = SHIPPED_RULES) -> DataFrame:
    """Quarantine: every landed line that cleaning drops, unchanged, with its reason."""
    return rejection_reasons(df, rules).where(F.col("reason").isNotNull())


def funnel(df: DataFrame, rules: CleaningRules = SHIPPED_RULES) -> DataFrame:
    """Rows left after each cleaning stage, per batch: (layer, stage, ingest_date, rows).

    Two hash aggregates: the first collapses each batch to one row per dedup key with
    the counts of its raw, required-present and in-bounds rows (partial aggregation
    runs before the shuffle, so hot keys shrink early); the second sums them per batch.
    A key counts towards ``after_dedup`` when at least one of its rows passes the rules.
    """
    typed = standardize(df)
    req = required_present(rules)
    ok = req & within_bounds(rules)
    per_key = typed.groupBy(BATCH, *rules.dedup_keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(req).alias("n_req"),
        F.count_if(ok).alias("n_ok"),
    )
    per_batch = per_key.groupBy(BATCH).agg(
        F.sum("n").alias("read_bronze"),
        F.sum("n").alias("after_standardize"),
        F.sum("n_req").alias("after_drop_nulls"),
        F.sum("n_ok").alias("after_numeric_rules"),
        F.count_if(F.col("n_ok") > 0).alias("after_dedup"),
    )
    stacked = per_batch.unpivot(BATCH, FUNNEL_STAGES, "stage", "rows")
    return stacked.select(
        F.lit("silver").alias("layer"),
        "stage",
        BATCH,
        F.col("rows").cast("bigint").alias("rows"),
    )
