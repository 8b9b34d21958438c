"""DuckDB SQL that states what the silver layer is, used by the tests as an oracle.

The tables are registered as views under their own names. These fragments are
composed into one statement per query by the job modules.
"""

# A plain decimal number with optional exponent and surrounding white space.
_NUMBER = r"'\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'"
_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

TYPED_LINES_CTE = f"""
typed AS (
  SELECT
    InvoiceNo, StockCode, Description,
    CASE WHEN regexp_full_match(Quantity, {_NUMBER})
         THEN TRY_CAST(trunc(TRY_CAST({_TRIM.format(c="Quantity")} AS DOUBLE)) AS INTEGER) END AS Quantity,
    CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}')
         THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M')
         WHEN regexp_full_match(InvoiceDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') END AS InvoiceDate,
    CASE WHEN regexp_full_match(UnitPrice, {_NUMBER})
          AND isfinite(TRY_CAST({_TRIM.format(c="UnitPrice")} AS DOUBLE))
         THEN TRY_CAST({_TRIM.format(c="UnitPrice")} AS DOUBLE) END AS UnitPrice,
    CustomerID, Country, ingest_date,
    InvoiceNo AS raw_InvoiceNo, StockCode AS raw_StockCode, Description AS raw_Description,
    Quantity AS raw_Quantity, InvoiceDate AS raw_InvoiceDate, UnitPrice AS raw_UnitPrice,
    CustomerID AS raw_CustomerID, Country AS raw_Country
  FROM invoice_lines
)"""

_OK = (
    "InvoiceNo IS NOT NULL AND StockCode IS NOT NULL AND InvoiceDate IS NOT NULL AND Country IS NOT NULL "
    "AND coalesce(Quantity > 0, false) AND coalesce(UnitPrice >= 0, false)"
)

_KEYS = "InvoiceNo, StockCode, InvoiceDate, CustomerID, Quantity, UnitPrice"

SILVER_COLUMNS_SQL = (
    "InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, "
    "ingest_date, CAST(Quantity AS DOUBLE) * UnitPrice AS total_price"
)

# Every batch cleaned on its own.
CLEAN_ALL_CTE = f"""{TYPED_LINES_CTE},
clean_all AS (
  SELECT {SILVER_COLUMNS_SQL} FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ingest_date, {_KEYS}
      ORDER BY Description ASC NULLS LAST, Country ASC NULLS LAST) AS rn
    FROM typed WHERE {_OK}) WHERE rn = 1
)"""

# The deduplicated history: per key, the row of the latest batch holding it.
HISTORY_CTE = f"""{CLEAN_ALL_CTE},
history AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {_KEYS} ORDER BY ingest_date DESC) AS rn
    FROM clean_all) WHERE rn = 1
)"""

LATEST_BATCH = "(SELECT max(ingest_date) FROM invoice_lines)"

# Exact 6-decimal line amount.
AMOUNT = "CAST(Quantity * UnitPrice AS DECIMAL(38,6))"


def money(expr: str, scale: int | None = 2) -> str:
    """An exact decimal total rounded half up and returned as a double."""
    if scale is None:
        return f"CAST({expr} AS DOUBLE)"
    return f"CAST(round({expr}, {scale}) AS DOUBLE)"
