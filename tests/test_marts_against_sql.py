"""Silver tables, marts and reports agree with independent DuckDB queries."""

import pytest

from ovenflow.plans import queries
from ovenflow.plans.sql import duckdb_query
from tests.compare import assert_same_bag, duckdb_over, rows_of_duckdb, rows_of_spark

LAYER_CASES = [
    ("customers", "silver_customers"),
    ("franchises", "silver_franchises"),
    ("transactions", "silver_transactions"),
    ("daily_sales", "daily_sales_by_franchise"),
    ("product_sales", "sales_by_product"),
    ("franchise_scorecard", "franchise_performance"),
    ("country_sales", "sales_by_country"),
    ("customer_value", "top_customers"),
]

ORDERED_REPORTS = [
    (queries.daily_revenue_report, "daily_revenue"),
    (queries.product_mix_report, "product_mix"),
    (queries.payment_mix_report, "payment_mix"),
    (queries.franchise_map_report, "franchise_map"),
    (queries.franchise_ranking_report, "franchise_ranking"),
    (queries.country_mix_report, "country_mix"),
    (queries.top_customers_report, "top_customer_rows"),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source_dir(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def test_kpis(spark, source_dir):
    df = queries.kpi_report(spark, source_dir)
    con = duckdb_over(source_dir)
    assert_same_bag(rows_of_spark(df), rows_of_duckdb(con, duckdb_query("kpis"), df.columns))
