"""Reading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Columns of a landed invoice line: the eight exported fields, all text.
RAW_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

LANDED_SCHEMA = ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", ingest_date date"

SILVER_SCHEMA = (
    "InvoiceNo string, StockCode string, Description string, Quantity int, "
    "InvoiceDate timestamp, UnitPrice double, CustomerID string, Country string, "
    "ingest_date date, total_price double"
)

EXPORT_SCHEMA = "file_name string, line_no bigint, line string, ingest_date date"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def invoice_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed raw invoice lines: eight text columns and the batch date."""
    return spark.read.schema(LANDED_SCHEMA).parquet(table_path(base_dir, "invoice_lines"))


def export_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw CSV export files, one row per line."""
    return spark.read.schema(EXPORT_SCHEMA).parquet(table_path(base_dir, "export_text"))
