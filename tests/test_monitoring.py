"""Monitoring figures against SQL and against the marts."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from ovenflow.plans import monitoring
from ovenflow.plans.layers import BatchLayers
from ovenflow.plans.sql import duckdb_query
from tests.conftest import data_root


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_late_arrivals_equal_sql(spark, size):
    folder = os.path.join(data_root(), size)
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    con.sql(f"CREATE VIEW sales_deliveries AS SELECT * FROM '{folder}/sales_deliveries.parquet'")
    rows = lambda found: sorted(((*r[:-1], r[-1] and round(r[-1], 9)) for r in found), key=str)
    assert rows(map(tuple, monitoring.late_arrivals(spark, folder).collect())) == rows(con.sql(duckdb_query("late_arrivals")).fetchall())


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_large_accounts_add_up(spark, size):
    folder = os.path.join(data_root(), size)
    days = monitoring.large_accounts_by_day(spark, folder).collect()
    sales = BatchLayers.over(spark, folder).transactions
    flagship = sales.where(F.col("franchise_id") == monitoring.FLAGSHIP_FRANCHISE).agg(F.count("*"), F.sum("total_price")).first()
    assert sum(d.total_orders for d in days) == sales.count()
    assert (sum(d.flagship_orders for d in days), sum(d.flagship_revenue for d in days)) == (flagship[0], flagship[1] or 0)
    for d in days:
        assert abs(float(d.flagship_orders_pct) - 100 * d.flagship_orders / d.total_orders) <= 0.0051


def test_classifier_agrees_with_people(spark, sf001):
    rows = monitoring.classifier_accuracy(spark, sf001).collect()
    assert [r.sentiment for r in rows] == ["positive", "negative", "neutral", "mixed"]
    assert sum(r.predicted for r in rows) <= sum(r.reviews for r in rows)
    assert sum(r.correct for r in rows) > max(r.reviews for r in rows)
