"""Parsing raw CSV export lines into landed invoice lines, on the JVM.

Each export row holds one line of a CSV file. A line is split into fields with one
regular expression (``regexp_extract_all``) and each field is unquoted with
``transform``, so parsing runs inside Spark's generated code with no Python per row:

* one trailing carriage return is removed; empty lines and header lines are skipped;
* fields are separated by commas outside double quotes;
* a field that starts with a double quote ends at the next quote that is not doubled;
  the enclosing quotes are removed and each doubled quote becomes one quote;
* a quote that is never closed runs to the end of the line;
* an empty field is NULL; all other text is kept exactly, untrimmed;
* fields map in order to the eight columns; missing trailing fields are NULL and
  surplus fields are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import LANDED_SCHEMA, RAW_COLUMNS

HEADER = ",".join(RAW_COLUMNS)

# One field, led by its separating comma (the line is read with a comma in front, so
# every match is at least one character long): a closed quoted field (possessive, so a doubled quote is never taken as
# the closing one) with any text up to the next comma, an unclosed quoted field that
# runs to the end of the line, or unquoted text up to the next comma.
_FIELD = r',("(?:[^"]|"")*+"[^,]*|"[\s\S]*|[^,"][^,]*|)'
_CLOSED = r'^"((?:[^"]|"")*+)"([\s\S]*)$'

LANDED_EXPORT_COLUMNS = ["file_name", "line_no", *RAW_COLUMNS, "ingest_date"]


CSV = {"header": True, "quote": '"', "escape": '"'}


def read_csv_files(spark: SparkSession, folder: str, infer_types: bool = False) -> DataFrame:
    """The records of all CSV files under ``folder/ingest_date=<D>/``, every value as text.

    Each file starts with a header. Quoted fields keep commas, doubled quotes and line breaks;
    spaces and backslashes stay as they are, and an empty field is NULL. With ``infer_types``,
    columns whose values all allow it are numbers or times instead; text stays as it is.
    """
    reader = spark.read.option("inferSchema", True) if infer_types else spark.read.schema(LANDED_SCHEMA)
    files = reader.csv(folder, multiLine=True, lineSep="\n", encoding="UTF-8", **CSV)
    kinds = dict(files.dtypes)
    known = [F.nullif(F.col(c), F.lit("")).alias(c) if kinds[c] == "string" else F.col(c) for c in RAW_COLUMNS]
    return files.select(*known, F.col("ingest_date").cast("date").alias("ingest_date"))


def write_csv_files(lines: DataFrame, folder: str) -> None:
    """Write landed lines as CSV files under ``folder/ingest_date=<D>/``, every value unchanged."""
    lines.select(*RAW_COLUMNS, "ingest_date").write.mode("overwrite").partitionBy("ingest_date").csv(
        folder, nullValue="", emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **CSV
    )


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def is_data_line(line: Column) -> Column:
    """False for lines that are ignored: empty after removing the carriage return, or the header."""
    s = strip_cr(line)
    return (s != "") & (s != F.lit(HEADER))


def raw_fields(line: Column) -> Column:
    """The fields of a line as they appear in the text, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), strip_cr(line)), F.lit(_FIELD), 1)


def _is_unclosed(token: Column) -> Column:
    return token.startswith('"') & ~token.rlike(_CLOSED)


def _unquote(token: Column) -> Column:
    closed_inner = F.regexp_extract(token, _CLOSED, 1)
    closed_rest = F.regexp_extract(token, _CLOSED, 2)
    value = (
        F.when(~token.startswith('"'), token)
        .when(token.rlike(_CLOSED), F.concat(F.replace(closed_inner, F.lit('""'), F.lit('"')), closed_rest))
        .otherwise(F.replace(F.substr(token, F.lit(2)), F.lit('""'), F.lit('"')))
    )
    return F.when(value != "", value)


def field_values(line: Column) -> Column:
    """The unquoted field values of a line (NULL for empty fields)."""
    return F.transform(raw_fields(line), _unquote)


def parse_export(export: DataFrame) -> DataFrame:
    """Export lines -> landed invoice lines with all-text columns, unfiltered.

    One row per data line, carrying its file name, line number and batch date; repeated
    lines stay separate rows.
    """
    parsed = export.where(is_data_line(F.col("line"))).select(
        "file_name", "line_no", "ingest_date", field_values(F.col("line")).alias("_f")
    )
    return parsed.select(
        "file_name",
        "line_no",
        *[F.get(F.col("_f"), i).alias(c) for i, c in enumerate(RAW_COLUMNS)],
        "ingest_date",
    )


def _fault(tokens: Column) -> Column:
    """Why a line with these raw fields is not one clean record; NULL if it is."""
    unclosed = F.exists(tokens, _is_unclosed)
    return F.when(unclosed, "unclosed_quote").when(F.size(tokens) != len(RAW_COLUMNS), "field_count")


def well_formed(export: DataFrame) -> DataFrame:
    """The export without the lines that :func:`malformed` names."""
    return export.where(_fault(raw_fields(F.col("line"))).isNull() | ~is_data_line(F.col("line")))


def malformed(export: DataFrame) -> DataFrame:
    """Data lines that are not one clean eight-field record, with the reason.

    ``unclosed_quote`` when a quoted field is never closed, otherwise ``field_count``
    when the line does not have exactly eight fields.
    """
    tokens = export.where(is_data_line(F.col("line"))).withColumn("_t", raw_fields(F.col("line")))
    n = F.size("_t")
    reason = _fault(F.col("_t"))
    return tokens.select(
        "file_name",
        "line_no",
        "ingest_date",
        n.cast("int").alias("fields"),
        reason.alias("reason"),
        "line",
    ).where(F.col("reason").isNotNull())
