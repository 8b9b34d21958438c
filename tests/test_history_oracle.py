"""History-based reports agree with DuckDB statements of the same definitions."""

import shutil

import pytest

from tillroll.plans import analytics_jobs as a, history_jobs as h
from tests.oracle import assert_same, duck

CASES = [
    (h.restated_daily_revenue, h.RESTATED_DAILY_REVENUE_SQL),
    (h.history_customer_rfm, h.HISTORY_CUSTOMER_RFM_SQL),
    (h.merge_silver_history, h.MERGE_SILVER_HISTORY_SQL),
    (h.resent_lines, h.RESENT_LINES_SQL),
    (h.late_arrivals, h.LATE_ARRIVALS_SQL),
    (h.batch_day_coverage, h.BATCH_DAY_COVERAGE_SQL),
    (h.batch_profile, h.BATCH_PROFILE_SQL),
    (h.country_variants, h.COUNTRY_VARIANTS_SQL),
    (a.basket_size_distribution, a.BASKET_SIZE_DISTRIBUTION_SQL),
    (a.cohort_retention, a.COHORT_RETENTION_SQL),
    (a.country_month_pivot, a.COUNTRY_MONTH_PIVOT_SQL),
    (a.price_changes, a.PRICE_CHANGES_SQL),
    (a.revenue_moving_average, a.REVENUE_MOVING_AVERAGE_SQL),
    (a.daily_revenue_anomalies, a.DAILY_REVENUE_ANOMALIES_SQL),
    (a.returns_by_product, a.RETURNS_BY_PRODUCT_SQL),
    (a.match_cancellations, a.MATCH_CANCELLATIONS_SQL),
    (a.rfm_segments, a.RFM_SEGMENTS_SQL),
    (h.description_variants, h.DESCRIPTION_VARIANTS_SQL),
    (h.customer_id_variants, h.CUSTOMER_ID_VARIANTS_SQL),
    (a.conformed_history, a.CONFORMED_HISTORY_SQL),
    (a.sales_under_valid_names, a.SALES_UNDER_VALID_NAMES_SQL),
    (a.monthly_country_rollup, a.MONTHLY_COUNTRY_ROLLUP_SQL),
    (a.monthly_net_revenue, a.MONTHLY_NET_REVENUE_SQL),
    (a.invoice_totals, a.INVOICE_TOTALS_SQL),
    (a.top_n_products, a.TOP_N_PRODUCTS_SQL),
    (a.top_products_per_country, a.TOP_PRODUCTS_PER_COUNTRY_SQL),
    (a.weekday_hour_profile, a.WEEKDAY_HOUR_PROFILE_SQL),
    (a.product_lifecycle, a.PRODUCT_LIFECYCLE_SQL),
    (a.rfm_scores, a.RFM_SCORES_SQL),
    (a.customer_spend_deciles, a.CUSTOMER_SPEND_DECILES_SQL),
    (a.purchase_intervals, a.PURCHASE_INTERVALS_SQL),
    (a.new_vs_returning_daily, a.NEW_VS_RETURNING_DAILY_SQL),
    (a.customer_home_country, a.CUSTOMER_HOME_COUNTRY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql, rel=1e-9)


def plan_of(df, capsys):
    df.explain("extended")
    return capsys.readouterr().out


def test_reports_read_the_stored_history_until_a_file_changes(spark, odd, tmp_path, capsys):
    for table in ("invoice_lines", "cleaning_rules"):
        shutil.copy(f"{odd}/{table}.parquet", tmp_path / f"{table}.parquet")
    tables = str(tmp_path)
    first = a.top_n_products(spark, tables)
    assert "invoice_lines" not in plan_of(first, capsys)
    days = h.history(spark, tables).inputFiles()
    assert h.history(spark, tables).inputFiles() == days
    fewer = spark.read.parquet(f"{odd}/invoice_lines.parquet").where("InvoiceNo is null or StockCode <> '10001'").limit(500)
    (tmp_path / "invoice_lines.parquet").unlink()
    fewer.write.parquet(f"{tables}/invoice_lines.parquet")
    assert 0 < h.history(spark, tables).count() <= 500


def test_estimates_stay_near_the_exact_figures(spark, odd):
    lines = h.history(spark, odd).toPandas()
    days = lines.InvoiceDate.dt.date
    exact = lines.groupby(days).CustomerID.nunique()
    found = a.approx_daily_customers(spark, odd).toPandas().set_index("date").customers_estimate
    off = (found.reindex(exact.index) - exact).abs() / exact.clip(lower=1)
    assert set(found.index) == set(exact.index) and off.max() <= 0.1 and (off <= 0.05).mean() >= 0.95
    prices = lines.groupby("StockCode").UnitPrice
    for r in a.approx_price_quantiles(spark, odd).collect():
        own = prices.get_group(r["StockCode"])
        assert r["n"] == len(own)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert (own <= v).sum() >= (q - 0.01) * len(own) and (own >= v).sum() >= (0.99 - q) * len(own) and (own == v).any()
    counts = lines.StockCode.value_counts()
    top = {r["StockCode"]: r["lines_estimate"] for r in a.approx_top_products(spark, odd).collect()}
    assert top == counts[counts >= 0.01 * len(lines)].to_dict()
    sampled = a.sampled_country_revenue(spark, odd).toPandas()
    assert 0.005 * len(lines) < sampled.sampled_lines.sum() < 0.015 * len(lines) and set(sampled.Country) <= set(lines.Country)
