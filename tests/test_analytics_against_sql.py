"""Analytical queries agree with independent DuckDB queries on clean and odd data."""

import pytest

from ovenflow.plans import locations, planning, queries
from ovenflow.plans.sql import duckdb_query
from tests.compare import assert_same_list, duckdb_over, rows_of_duckdb, rows_of_spark

BAG_CASES = [
    (queries.country_spelling_audit, "country_spellings"),
    (queries.weekday_revenue, "revenue_by_day_of_week"),
    (queries.franchise_product_mix, "franchise_product_mix"),
    (queries.payment_mix_by_country, "payment_mix_by_country"),
    (queries.customer_country_revenue, "customer_country_revenue"),
    (queries.cross_border_sales, "cross_border_sales"),
    (queries.unmatched_references, "unmatched_sales_references"),
    (queries.duplicate_sale_ids, "duplicate_transaction_ids"),
    (queries.duplicate_dimension_keys, "duplicate_dimension_keys"),
    (queries.price_total_mismatch, "price_total_mismatch"),
    (queries.coordinate_issues, "franchise_coordinate_issues"),
    (queries.review_text_profile, "review_text_profile"),
    (queries.supplier_revenue, "supplier_franchise_revenue"),
    (queries.hourly_sales_profile, "hourly_sales_profile"),
    (queries.product_monthly_prices, "product_monthly_prices"),
    (queries.repeat_customers_by_franchise, "repeat_customers_by_franchise"),
    (planning.customer_retention, "customer_retention"),
    (planning.overstatement_by_franchise, "revenue_overstatement"),
    (locations.franchise_neighbours, "franchise_neighbours"),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source_dir(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def test_nearest_shops_everywhere_on_the_globe(spark):
    # Made-up places: a shared point, a metre's difference, both sides of the date line, the poles, and none at all.
    places = [(9, 10.0, 10.0), (3, 10.0, 10.0), (4, 10.0, 10.0), (5, 0.0, 179.9999), (6, 0.0, -179.9999), (7, 90.0, 12.0), (8, 89.9999, -170.0)]
    places += [(1, 40.0, 40.0), (15, 40.00001, 40.0), (11, 40.000015, 40.0), (12, -60.0, 20.0), (12, 10.001, 10.0), (13, None, 5.0), (14, 91.0, 5.0), (None, 1.0, 1.0)]
    shops = spark.createDataFrame(places + places[:3], "franchise_id bigint, latitude double, longitude double")
    found = {r.franchise_id: (r.neighbour_id, round(r.distance_km, 3)) for r in locations.nearest_shops(shops).collect()}
    assert found == {9: (3, 0), 3: (4, 0), 4: (3, 0), 12: (3, 0.111), 5: (6, 0.022), 6: (5, 0.022), 7: (8, 0.011), 8: (7, 0.011), 1: (11, 0.002), 15: (11, 0), 11: (15, 0)}
    far_apart = shops.where("franchise_id in (1, 7) or franchise_id is null")
    assert {(r.franchise_id, r.neighbour_id) for r in locations.nearest_shops(far_apart).collect()} == {(1, 7), (7, 1)}
    assert locations.nearest_shops(shops.where("franchise_id = 12")).count() == 0


def test_monthly_revenue_in_order(spark, source_dir):
    df = queries.monthly_revenue(spark, source_dir)
    con = duckdb_over(source_dir)
    assert_same_list(rows_of_spark(df), rows_of_duckdb(con, duckdb_query("revenue_by_year_month"), df.columns))
