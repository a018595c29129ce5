"""Hand-sized fixture with every kind of dirty row, and the results it must give."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ovenflow.operators.quality import RULES_BY_TABLE, measure
from ovenflow.plans import reports
from ovenflow.plans.layers import BatchLayers
from ovenflow.sources.schemas import SOURCE_SCHEMAS


def _ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


# Made-up rows for the test: padded names, country spellings, null keys, unknown keys,
# a repeated sale id, invalid quantities and a total that rounds to zero.
FRANCHISES = [
    (1, 10, " Alpha ", "A", "D", "00001", "US", "S", 90.0, -180.0),
    (2, 10, "Beta", "B", "D", "00002", " japan ", "M", 35.6, 139.7),
    (3, 11, "Gamma", "C", "D", "00003", "UK", "L", 95.0, 0.0),
    (4, 11, None, None, None, None, None, None, None, None),
    (None, 12, "Ghost", "G", "D", "00005", "US", "S", 0.0, 0.0),
]
CUSTOMERS = [
    (10, " Ana ", "Lee", " ANA@EXAMPLE.COM ", "555-0100", "1 Road", "X", "S", "united states", "NA", 1234, "F"),
    (11, "Bo", None, "no-at", "555-0101", "2 Road", "Y", "S", "AUSTRALIA", "OC", 2000, "M"),
    (12, None, None, None, None, None, None, None, "u.s.", None, None, None),
    (None, "No", "Key", None, None, None, None, None, "USA", None, None, None),
]
SALES = [
    (100, 10, 1, _ts("2024-05-01 09:00:00"), " Bun ", 2, 3.0, 6.00, " VISA ", "9111"),
    (101, 11, 1, _ts("2024-05-01 23:59:59"), "Bun", 1, 3.01, 3.01, "visa", "9112"),
    (102, 10, 2, _ts("2024-05-02 00:00:00"), "Tart", 3, 3.0, 9.01, "amex", "9113"),
    (103, 12, 3, _ts("2024-05-02 12:00:00"), "Tart", 1, 4.0, 4.00, "cash", None),
    (103, 99, 9, _ts("2024-05-03 12:00:00"), "Bun", 1, 2.0, 2.00, "mastercard", "9114"),
    (None, 10, 1, _ts("2024-05-03 12:00:00"), "Bun", 1, 3.0, 3.00, "visa", "9115"),
    (105, 10, 1, _ts("2024-05-03 12:00:00"), "Bun", None, 3.0, 3.00, "visa", "9116"),
    (106, 10, 1, _ts("2024-05-03 12:00:00"), "Bun", 0, 3.0, 0.004, None, "9117"),
]
REVIEWS = [
    (1, 1, " Great bread ", _ts("2024-05-01 10:00:00")),
    (2, 1, "Not good", _ts("2024-05-01 11:00:00")),
    (3, 1, "Fresh buns, slow service", _ts("2024-05-02 10:00:00")),
    (None, 2, "Opens at nine", _ts("2024-05-02 11:00:00")),
    (5, 9, "12345", _ts("2024-05-03 10:00:00")),
    (6, 2, "   ", _ts("2024-05-03 11:00:00")),
    (7, 2, None, _ts("2024-05-03 12:00:00")),
]
SUPPLIERS = [(10, " Mill ", "Flour", "EU", "C", "D", "S", 1.0, 2.0, "Y")]


@pytest.fixture(scope="module")
def layers(spark):
    folder = tempfile.mkdtemp(prefix="ovenflow-golden-")
    for name, rows in [
        ("sales_franchises", FRANCHISES), ("sales_customers", CUSTOMERS), ("sales_transactions", SALES),
        ("media_customer_reviews", REVIEWS), ("sales_suppliers", SUPPLIERS),
    ]:
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return BatchLayers.over(spark, folder)


def test_silver_dimensions(layers):
    customers = layers.customers.orderBy("customer_id").collect()
    assert [c.customer_name for c in customers] == ["Ana Lee", "Bo", ""]
    assert [c.country for c in customers] == ["USA", "Australia", "USA"]
    assert customers[0].email_address == "ana@example.com"
    franchises = layers.franchises.orderBy("franchise_id").collect()
    assert [f.country for f in franchises] == ["USA", "Japan", "Uk", None]
    assert franchises[0].franchise_name == "Alpha"


def test_silver_transactions(layers):
    tx = layers.transactions
    assert tx.count() == 5
    assert tx.where(F.col("transaction_id") == 103).count() == 2
    totals = tx.agg(F.sum("quantity").alias("u"), F.sum("total_price").alias("r")).first()
    assert (totals.u, totals.r) == (8, Decimal("24.02"))
    assert "cardNumber" not in tx.columns


def test_rule_failures(layers):
    failed = {}
    for table, df in [
        ("customers", layers.projected_customers), ("franchises", layers.projected_franchises),
        ("transactions", layers.projected_transactions), ("reviews_sentiment", layers.projected_reviews),
    ]:
        failed.update({r.rule: r.failed for r in measure(df, RULES_BY_TABLE[table]).collect()})
    twice = {"valid_coordinates", "positive_quantity", "valid_payment_method"}
    never = {"valid_customer_name", "known_sentiment"}
    for rule, n in failed.items():
        assert n == (2 if rule in twice else 0 if rule in never else 1), rule
    assert len(failed) == 15


def test_marts(layers):
    daily = layers.daily_sales.collect()
    assert len(daily) == 4
    may1 = [r for r in daily if r.sale_date == dt.date(2024, 5, 1)][0]
    assert (may1.day_of_week, may1.franchise_id, may1.payment_method) == ("Wednesday", 1, "visa")
    assert (may1.total_orders, may1.total_revenue, may1.avg_ticket) == (2, Decimal("9.01"), Decimal("4.51"))

    products = {r.product: (r.total_revenue, r.revenue_pct) for r in layers.product_sales.collect()}
    assert products == {"Bun": (Decimal("11.01"), Decimal("45.84")), "Tart": (Decimal("13.01"), Decimal("54.16"))}

    ranks = {r.franchise_id: r.revenue_rank for r in layers.franchise_scorecard.collect()}
    assert ranks == {1: 1, 2: 1, 3: 2, 9: 3}

    countries = {r.country: r.revenue_pct for r in layers.country_sales.collect()}
    assert countries == {"USA": Decimal("37.51"), "Japan": Decimal("37.51"), "Uk": Decimal("16.65"), None: Decimal("8.33")}

    customers = {r.customer_id: (r.total_revenue, r.revenue_rank) for r in layers.customer_value.collect()}
    assert customers == {
        10: (Decimal("15.01"), 1), 12: (Decimal("4.00"), 2), 11: (Decimal("3.01"), 3), 99: (Decimal("2.00"), 4)
    }


def test_sentiment(layers):
    assert layers.reviews.count() == 5
    mart = {r.franchise_id: r for r in layers.franchise_sentiment.collect()}
    one = mart[1]
    assert (one.total_reviews, one.positive_pct, one.negative_pct) == (3, Decimal("33.33"), Decimal("33.33"))
    assert mart[2].neutral_reviews == 1
    assert (mart[9].unscored_reviews, mart[9].franchise_name) == (1, None)
    distribution = reports.sentiment_distribution(layers.franchise_sentiment).collect()
    assert sorted(r.sentiment for r in distribution) == ["Misto", "Negativo", "Neutro", "Positivo"]
    assert [r.reviews for r in distribution] == [1, 1, 1, 1]
    worst = reports.sentiment_worst(layers.franchise_sentiment).collect()
    assert [(r.franchise_name, r.negative_share) for r in worst] == [("Alpha", Decimal("0.333300"))]


def test_reports(layers):
    kpi = reports.kpis(layers.daily_sales).first()
    assert (kpi.total_revenue, kpi.total_orders, kpi.avg_ticket, kpi.active_franchises) == (
        Decimal("24.02"), 5, Decimal("4.80"), 4
    )
    daily = [(r.sale_date.day, r.total_revenue) for r in reports.daily_revenue(layers.daily_sales).collect()]
    assert daily == [(1, Decimal("9.01")), (2, Decimal("13.01")), (3, Decimal("2.00"))]
