"""Reports over the deduplicated history: customers, products, countries and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import approx, cleaning, customers, marts, sales, variants
from tillroll.operators.cleaning import RAW_COLUMNS, with_types
from tillroll.plans.history_jobs import HISTORY_SNAPSHOT, RESTATED_DAILY_REVENUE_SQL, history
from tillroll.plans.sql_common import AMOUNT, HISTORY_CTE, TYPED_LINES_CTE, money
from tillroll.sources.storage import shared_root
from tillroll.sources.tables import invoice_lines


def _known_rfm(spark: SparkSession, tables_dir: str, keep_exact: bool = False) -> DataFrame:
    """RFM of known customers, checkpointed to the shared folder.

    The scores rank customers three times; the checkpoint (one row per customer) cuts
    the lineage so the history is computed once and a lost executor does not replay it.
    """
    shared_root(spark)
    rfm = customers.rfm(history(spark, tables_dir), HISTORY_SNAPSHOT, keep_exact=keep_exact)
    return rfm.where(F.col("CustomerID").isNotNull()).checkpoint()


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.rfm_scores(_known_rfm(spark, tables_dir))


def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.rfm_segments(customers.rfm_scores(_known_rfm(spark, tables_dir)))


def customer_spend_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.spend_deciles(_known_rfm(spark, tables_dir, keep_exact=True))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.cohort_retention(history(spark, tables_dir))


def purchase_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.purchase_intervals(history(spark, tables_dir))


def new_vs_returning_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.new_vs_returning_daily(history(spark, tables_dir))


def customer_home_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.home_country(history(spark, tables_dir))


def monthly_country_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.monthly_country_rollup(history(spark, tables_dir))


def country_month_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.country_month_pivot(history(spark, tables_dir))


def top_products_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.top_products_per_country(history(spark, tables_dir))


def top_n_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.top_n_products(history(spark, tables_dir))


def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.invoice_totals(history(spark, tables_dir))


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.basket_size_distribution(sales.invoice_totals(history(spark, tables_dir)))


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.weekday_hour_profile(history(spark, tables_dir))


def product_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.product_lifecycle(history(spark, tables_dir))


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.price_changes(history(spark, tables_dir))


def revenue_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.revenue_moving_average(marts.daily_revenue(history(spark, tables_dir)))


def daily_revenue_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.daily_revenue_anomalies(marts.daily_revenue(history(spark, tables_dir)))


def _typed_with_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = invoice_lines(spark, tables_dir)
    return with_types(lines, *[F.col(c).alias("raw_" + c) for c in RAW_COLUMNS], F.col("ingest_date"))


def monthly_net_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales less cancellations, discounts and bad debt."""
    return sales.monthly_net_revenue(cleaning.standardize(invoice_lines(spark, tables_dir)))


def product_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The descriptions of every product with their validity dates."""
    return sales.product_dimension(history(spark, tables_dir))


def conformed_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history with one agreed country, customer number and product name per line."""
    return variants.conform(history(spark, tables_dir), invoice_lines(spark, tables_dir))


def sales_under_valid_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale with the product name that was valid on its day."""
    lines = history(spark, tables_dir)
    return sales.under_valid_names(lines, sales.product_dimension(lines))


def returns_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns (cancellation lines, each distinct raw line once) against units sold."""
    returns = sales.batch_returns(_typed_with_raw(spark, tables_dir)).dropDuplicates(["raw_" + c for c in RAW_COLUMNS])
    return sales.returns_by_product(returns, history(spark, tables_dir))


def match_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct cancellation linked to the latest earlier sale to the same customer."""
    typed = _typed_with_raw(spark, tables_dir)
    keys = ["InvoiceNo", "StockCode", "InvoiceDate", "CustomerID", "Quantity", "UnitPrice"]
    cancels = typed.where(
        F.col("InvoiceNo").startswith("C")
        & F.col("StockCode").isNotNull()
        & F.col("CustomerID").isNotNull()
        & F.col("InvoiceDate").isNotNull()
        & (F.col("Quantity") < 0)
        & F.col("UnitPrice").isNotNull()
    ).select(*keys).dropDuplicates(keys)
    return sales.match_cancellations(cancels, history(spark, tables_dir))


def approx_daily_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_customers(history(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_price_quantiles(history(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.heavy_hitters(history(spark, tables_dir))


def sampled_country_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.sampled_country_revenue(history(spark, tables_dir))


# DuckDB statements of the same results (the tables registered as views).
_H = f"WITH {HISTORY_CTE.strip()}"

CONFORMED_HISTORY_SQL = f"""{_H}, c AS (
  SELECT Country, count(*) AS n,
         lower(regexp_replace(regexp_replace(Country, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS k
  FROM invoice_lines WHERE Country IS NOT NULL GROUP BY 1),
countries AS (SELECT Country, first(Country ORDER BY n DESC, Country) OVER (PARTITION BY k) AS country_name FROM c),
products AS (
  SELECT StockCode, first(Description ORDER BY n DESC, Description) AS product_name
  FROM (SELECT StockCode, Description, count(*) AS n FROM invoice_lines WHERE Description IS NOT NULL GROUP BY 1, 2) GROUP BY 1)
SELECT h.*, country_name,
       regexp_replace(regexp_replace(CustomerID, '^\\s+|\\s+$', '', 'g'), '\\.0+$', '') AS customer_key, product_name
FROM history h LEFT JOIN countries USING (Country) LEFT JOIN products USING (StockCode)"""

SALES_UNDER_VALID_NAMES_SQL = f"""{_H}, days AS (
  SELECT StockCode, CAST(InvoiceDate AS DATE) AS day,
         upper(regexp_replace(regexp_replace(Description, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS name, count(*) AS n
  FROM history WHERE Description IS NOT NULL GROUP BY 1, 2, 3),
named AS (SELECT StockCode, day, first(name ORDER BY n DESC, name) AS name FROM days GROUP BY 1, 2),
starts AS (SELECT * FROM (SELECT *, lag(name) OVER (PARTITION BY StockCode ORDER BY day) AS before FROM named)
  WHERE before IS NULL OR before <> name),
versions AS (SELECT StockCode, day, name, CAST(row_number() OVER (PARTITION BY StockCode ORDER BY day) AS INTEGER) AS version FROM starts)
SELECT h.*, v.name AS valid_name, v.version AS name_version
FROM history h ASOF LEFT JOIN versions v ON h.StockCode = v.StockCode AND CAST(h.InvoiceDate AS DATE) >= v.day"""

_SALES = f"(SELECT *, {AMOUNT} AS amt FROM history WHERE {AMOUNT} >= 0)"

MONTHLY_COUNTRY_ROLLUP_SQL = f"""{_H}
SELECT CAST(CASE grouping(month, Country) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level, month, Country,
       {money("sum(amt)")} AS revenue, count(DISTINCT InvoiceNo) AS orders, count(DISTINCT CustomerID) AS customers
FROM (SELECT *, strftime(InvoiceDate, '%Y-%m') AS month FROM {_SALES}) GROUP BY ROLLUP (month, Country)"""

INVOICE_TOTALS_SQL = f"""{_H}
SELECT InvoiceNo, min(CustomerID) AS CustomerID, min(Country) AS Country, min(InvoiceDate) AS invoice_time,
       count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS units, {money(f"sum({AMOUNT})")} AS value
FROM history GROUP BY 1"""

TOP_N_PRODUCTS_SQL = f"""{_H}, p AS (
  SELECT StockCode, sum(amt) AS rev, CAST(sum(Quantity) AS BIGINT) AS qty, count(DISTINCT CustomerID) AS customers
  FROM {_SALES} GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY rev DESC, StockCode) AS INTEGER) AS rank, StockCode, {money("rev")} AS revenue,
       qty, customers, CAST(rev AS DOUBLE) / CAST((SELECT sum(amt) FROM {_SALES}) AS DOUBLE) AS share
FROM p ORDER BY rev DESC, StockCode LIMIT 20"""

TOP_PRODUCTS_PER_COUNTRY_SQL = f"""{_H}, p AS (
  SELECT Country, StockCode, sum(amt) AS rev, CAST(sum(Quantity) AS BIGINT) AS qty FROM {_SALES} GROUP BY 1, 2)
SELECT Country, CAST(rank AS INTEGER) AS rank, StockCode, {money("rev")} AS revenue, qty FROM (
  SELECT *, row_number() OVER (PARTITION BY Country ORDER BY rev DESC, StockCode) AS rank FROM p) WHERE rank <= 10"""

WEEKDAY_HOUR_PROFILE_SQL = f"""{_H}
SELECT CAST(isodow(InvoiceDate) AS INTEGER) AS weekday, CAST(hour(InvoiceDate) AS INTEGER) AS hour, count(*) AS lines,
       count(DISTINCT InvoiceNo) AS invoices, {money(f"sum({AMOUNT})")} AS revenue
FROM history GROUP BY 1, 2"""

PRODUCT_LIFECYCLE_SQL = f"""{_H}
SELECT StockCode, min(CAST(InvoiceDate AS DATE)) AS first_day, max(CAST(InvoiceDate AS DATE)) AS last_day,
       count(DISTINCT CAST(InvoiceDate AS DATE)) AS active_days, count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS units,
       {money(f"sum({AMOUNT})")} AS revenue, count(DISTINCT Description) AS descriptions
FROM history GROUP BY 1"""

RFM_SCORES_SQL = f"""{_H}, r AS (
  SELECT CustomerID, CAST(date_diff('day', CAST(max(InvoiceDate) AS DATE), DATE '2024-01-01') AS INTEGER) AS recency_days,
         count(DISTINCT InvoiceNo) AS frequency_orders, {money(f"sum({AMOUNT})", None)} AS monetary_value
  FROM history WHERE CustomerID IS NOT NULL GROUP BY 1),
s AS (SELECT *,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / (SELECT count(*) FROM r)) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency_orders ASC) - 1) / (SELECT count(*) FROM r)) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary_value ASC) - 1) / (SELECT count(*) FROM r)) AS INTEGER) AS m_score
  FROM r)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code FROM s"""

CUSTOMER_SPEND_DECILES_SQL = f"""{_H}, r AS (
  SELECT CustomerID, sum({AMOUNT}) AS spend FROM history WHERE CustomerID IS NOT NULL GROUP BY 1),
d AS (SELECT *, CAST(1 + floor(10 * (rank() OVER (ORDER BY spend DESC) - 1) / (SELECT count(*) FROM r)) AS INTEGER) AS decile FROM r)
SELECT decile, count(*) AS customers, {money("sum(spend)")} AS revenue,
       CAST(sum(spend) AS DOUBLE) / CAST((SELECT sum(spend) FROM r) AS DOUBLE) AS share, min(CAST(spend AS DOUBLE)) AS min_spend
FROM d GROUP BY 1"""

PURCHASE_INTERVALS_SQL = f"""{_H}, o AS (
  SELECT CustomerID, InvoiceNo, CAST(min(InvoiceDate) AS DATE) AS day FROM history WHERE CustomerID IS NOT NULL GROUP BY 1, 2),
g AS (SELECT *, date_diff('day', lag(day) OVER (PARTITION BY CustomerID ORDER BY day), day) AS gap FROM o)
SELECT CustomerID, count(*) AS orders, min(day) AS first_order_day, max(day) AS last_order_day,
       avg(gap) AS mean_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY 1"""

NEW_VS_RETURNING_DAILY_SQL = f"""{_H}, d AS (
  SELECT CustomerID, CAST(InvoiceDate AS DATE) AS date, sum({AMOUNT}) AS rev FROM history WHERE CustomerID IS NOT NULL GROUP BY 1, 2),
f AS (SELECT CustomerID, min(date) AS first FROM d GROUP BY 1)
SELECT date, count(*) FILTER (WHERE date = first) AS new_customers, count(*) FILTER (WHERE date > first) AS returning_customers,
       coalesce({money("sum(rev) FILTER (WHERE date = first)")}, 0.0) AS new_revenue,
       coalesce({money("sum(rev) FILTER (WHERE date > first)")}, 0.0) AS returning_revenue
FROM d JOIN f USING (CustomerID) GROUP BY 1"""

CUSTOMER_HOME_COUNTRY_SQL = f"""{_H}, c AS (
  SELECT CustomerID, Country, count(*) AS n FROM history WHERE CustomerID IS NOT NULL GROUP BY 1, 2)
SELECT CustomerID, arg_min(Country, (-n, Country)) AS home_country, count(*) AS countries, sum(n) AS lines FROM c GROUP BY 1"""


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators import baskets

    return baskets.frequent_itemsets(history(spark, tables_dir))


def association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators import baskets

    return baskets.association_rules(history(spark, tables_dir))


def similar_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators import similar

    shared_root(spark)
    return similar.similar_products(history(spark, tables_dir))


def rfm_kmeans_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators import segments

    return segments.kmeans_segments(_known_rfm(spark, tables_dir))

MONTHLY_NET_REVENUE_SQL = f"""WITH {TYPED_LINES_CTE.strip()},
lines AS (SELECT DISTINCT InvoiceNo, StockCode, InvoiceDate, CustomerID, Quantity, UnitPrice FROM typed
  WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL AND Country IS NOT NULL AND InvoiceDate IS NOT NULL
    AND Quantity IS NOT NULL AND UnitPrice IS NOT NULL),
kinds AS (SELECT strftime(InvoiceDate, '%Y-%m') AS month, UnitPrice, {AMOUNT} AS amount,
    CASE WHEN InvoiceNo LIKE 'C%' THEN 'cancellations' WHEN InvoiceNo LIKE 'A%' THEN 'bad_debt'
         WHEN StockCode = 'DISC' THEN 'discounts' ELSE 'sales' END AS kind FROM lines)
SELECT month, {", ".join(f"{money(f'coalesce(sum(amount) FILTER (WHERE kind = {chr(39)}{k}{chr(39)}), 0)')} AS {k}" for k in ("sales", "cancellations", "discounts", "bad_debt"))},
       {money("sum(amount)")} AS net_revenue
FROM kinds WHERE UnitPrice >= 0 OR kind = 'bad_debt' GROUP BY 1"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""WITH invoices AS ({INVOICE_TOTALS_SQL})
SELECT lines, count(*) AS invoices, avg(value) AS avg_value, avg(units) AS avg_units FROM invoices GROUP BY 1"""

COHORT_RETENTION_SQL = f"""{_H}, k AS (
  SELECT DISTINCT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS m FROM history WHERE CustomerID IS NOT NULL),
f AS (SELECT CustomerID, min(m) AS c FROM k GROUP BY 1), s AS (SELECT c, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT strftime(c, '%Y-%m') AS cohort_month, CAST(date_diff('month', c, m) AS INTEGER) AS month_offset, count(*) AS customers,
       cohort_size, count(*) / cohort_size AS retention
FROM k JOIN f USING (CustomerID) JOIN s USING (c) GROUP BY c, m, cohort_size"""

_MONTHS = ", ".join(
    f"CAST(round(sum(amt) FILTER (WHERE month(InvoiceDate) = {m}), 2) AS DOUBLE) AS m{m:02d}" for m in range(1, 13)
)
COUNTRY_MONTH_PIVOT_SQL = f"""{_H}
SELECT Country, {_MONTHS}, {money("sum(amt)")} AS total FROM {_SALES} WHERE year(InvoiceDate) = 2023 GROUP BY 1"""

PRICE_CHANGES_SQL = f"""{_H}, n AS (
  SELECT StockCode, CAST(InvoiceDate AS DATE) AS date, UnitPrice, count(*) AS n FROM history GROUP BY 1, 2, 3),
d AS (SELECT StockCode, date, first(UnitPrice ORDER BY n DESC, UnitPrice) AS price FROM n GROUP BY 1, 2),
p AS (SELECT *, lag(price) OVER w AS old_price, lag(date) OVER w AS before FROM d WINDOW w AS (PARTITION BY StockCode ORDER BY date))
SELECT StockCode, date, old_price, price AS new_price, CAST(date - before AS INTEGER) AS days_since FROM p WHERE old_price <> price"""

REVENUE_MOVING_AVERAGE_SQL = f"""WITH r AS ({RESTATED_DAILY_REVENUE_SQL}),
x AS (SELECT date, revenue, CAST(revenue AS DECIMAL(38, 2)) AS v FROM r)
SELECT date, revenue,
       CAST(sum(v) OVER (ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS DOUBLE) AS revenue_7d,
       CAST(sum(v) OVER (ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS DOUBLE) / 7 AS avg_7d,
       CAST(sum(v) OVER (ORDER BY date) AS DOUBLE) AS cumulative_revenue
FROM x"""

DAILY_REVENUE_ANOMALIES_SQL = f"""WITH r AS ({RESTATED_DAILY_REVENUE_SQL}),
x AS (SELECT date, revenue, count(*) OVER w AS n, avg(revenue) OVER w AS mean_28, stddev_pop(revenue) OVER w AS std_28
  FROM r WINDOW w AS (ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT date, revenue, mean_28, std_28, (revenue - mean_28) / nullif(std_28, 0) AS z,
       coalesce(abs((revenue - mean_28) / nullif(std_28, 0)) > 3, false) AS anomaly
FROM x WHERE n = 28"""

_RAW = ", ".join(f"raw_{c}" for c in RAW_COLUMNS)
RETURNS_BY_PRODUCT_SQL = f"""{_H}, r AS (
  SELECT DISTINCT {_RAW}, StockCode, Quantity, UnitPrice FROM typed
  WHERE InvoiceNo LIKE 'C%' AND StockCode IS NOT NULL AND InvoiceDate IS NOT NULL AND Quantity < 0 AND UnitPrice >= 0),
s AS (SELECT StockCode, CAST(sum(Quantity) AS BIGINT) AS sold FROM history GROUP BY 1)
SELECT StockCode, CAST(-sum(Quantity) AS BIGINT) AS returned_units,
       {money("sum(CAST(abs(Quantity) * UnitPrice AS DECIMAL(38, 6)))")} AS returned_value, count(*) AS return_lines,
       coalesce(any_value(sold), 0) AS sold_units, -sum(Quantity) / nullif(coalesce(any_value(sold), 0), 0) AS return_rate
FROM r LEFT JOIN s USING (StockCode) GROUP BY 1"""

MATCH_CANCELLATIONS_SQL = f"""{_H}, c AS (
  SELECT DISTINCT InvoiceNo, StockCode, InvoiceDate, CustomerID, Quantity, UnitPrice FROM typed
  WHERE InvoiceNo LIKE 'C%' AND StockCode IS NOT NULL AND CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL
    AND Quantity < 0 AND UnitPrice IS NOT NULL),
m AS (SELECT c.*, h.InvoiceNo AS sale_invoice, h.InvoiceDate AS sale_time, h.Quantity AS sale_qty, row_number() OVER (
    PARTITION BY c.InvoiceNo, c.StockCode, c.InvoiceDate, c.CustomerID, c.Quantity, c.UnitPrice
    ORDER BY h.InvoiceDate DESC NULLS LAST, h.InvoiceNo DESC, h.Quantity DESC, h.UnitPrice DESC) AS rn
  FROM c LEFT JOIN history h ON h.CustomerID = c.CustomerID AND h.StockCode = c.StockCode AND h.InvoiceDate <= c.InvoiceDate)
SELECT InvoiceNo AS cancel_invoice, StockCode, CustomerID, InvoiceDate AS cancel_time, Quantity AS cancel_qty,
       UnitPrice AS cancel_price, sale_invoice, sale_time, sale_qty FROM m WHERE rn = 1"""

RFM_SEGMENTS_SQL = f"""WITH s AS ({RFM_SCORES_SQL})
SELECT CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'champions' WHEN f_score >= 4 THEN 'loyal'
            WHEN r_score >= 4 AND f_score <= 2 THEN 'new' WHEN r_score <= 2 AND f_score >= 3 THEN 'at_risk'
            WHEN r_score <= 2 THEN 'lost' ELSE 'regular' END AS segment,
       count(*) AS customers, {money("sum(CAST(monetary_value AS DECIMAL(38, 6)))")} AS revenue, avg(recency_days) AS avg_recency_days
FROM s GROUP BY 1"""
