"""The order forecast: rows, independence from later sales, and accuracy."""

import datetime as dt

from pyspark.sql import functions as F

from ovenflow.plans.layers import BatchLayers
from ovenflow.plans.planning import daily_order_forecast, forecast_orders

FIRST = dt.date(2024, 7, 18)


def test_beats_the_plain_mean_and_ignores_later_sales(spark, sf001):
    sales = BatchLayers.over(spark, sf001).transactions.select("franchise_id", "transaction_date").where("franchise_id is not null").cache()
    rows = daily_order_forecast(spark, sf001).collect()
    before = sales.where(F.col("transaction_date") < F.lit(FIRST))
    plain = {r[0]: r[1] / 28 for r in before.groupBy("franchise_id").agg(F.count_if(F.col("transaction_date") >= F.lit(FIRST - dt.timedelta(28)))).collect()}
    assert len(rows) == 14 * len(plain)
    assert all(r.predicted_orders >= 0 for r in rows)
    assert sum(r.actual_orders for r in rows) == sales.where(F.col("transaction_date").between(FIRST, FIRST + dt.timedelta(13))).join(before.select("franchise_id").distinct(), "franchise_id").count()
    error = sum(abs(r.predicted_orders - r.actual_orders) for r in rows)
    assert error < sum(abs(plain[r.franchise_id] - r.actual_orders) for r in rows)
    alone = {(r.franchise_id, r.sale_date): r.predicted_orders for r in forecast_orders(before, FIRST).collect()}
    assert all(abs(alone[r.franchise_id, r.sale_date] - r.predicted_orders) < 1e-9 for r in rows)


def test_a_weekly_rhythm_is_found(spark):
    # A made-up shop sells seven times on Saturdays and once on other days; another one opened yesterday.
    days = [FIRST - dt.timedelta(n) for n in range(1, 57)]
    rows = [(1, day) for day in days for _ in range(7 if day.weekday() == 5 else 1)] + [(2, days[0]), (3, FIRST), (None, days[0]), (1, None)]
    found = {(r.franchise_id, r.sale_date.weekday()): r.expected_orders for r in forecast_orders(spark.createDataFrame(rows, "franchise_id bigint, transaction_date date"), FIRST).collect()}
    assert {key[0] for key in found} == {1, 2}
    assert abs(found[1, 5] - 7) < 0.5 and abs(found[1, 1] - 1) < 0.2
    assert forecast_orders(spark.createDataFrame([], "franchise_id bigint, transaction_date date"), FIRST).count() == 0
