"""Sales marts merged from deliveries, and what a merge shuffles."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from ovenflow.plans import gold
from ovenflow.sources.tables import fresh_target
from ovenflow.streaming import marts
from ovenflow.streaming.refresh import CLUSTERING, table_schema


@pytest.fixture(scope="module")
def sales(spark):
    """Made-up sales: repeated customers, shops and products, some without a customer or shop."""
    rows = spark.range(240).select(
        F.when(F.col("id") % 11 > 0, F.col("id") * 7 % 13).alias("customer_id"), F.when(F.col("id") % 17 > 0, F.col("id") * 5 % 9).alias("franchise_id"),
        F.concat(F.lit("tart "), F.col("id") % 4).alias("product"), (F.col("id") % 3 + 1).cast("int").alias("quantity"), (F.col("id") % 50 + 1).cast("decimal(10,2)").alias("total_price"),
        F.date_add(F.lit(dt.date(2024, 5, 1)), (F.col("id") % 6).cast("int")).alias("transaction_date"), F.col("id").alias("transaction_id"),
    )
    schema = table_schema(spark, ("silver", "transactions"))
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]).localCheckpoint()


@pytest.mark.parametrize("name", ["top_customers", "franchise_performance", "daily_sales_by_franchise"])
def test_four_deliveries_with_merged_folders_equal_one(spark, sales, name, monkeypatch):
    monkeypatch.setattr(marts, "MAX_PAIR_FOLDERS", 2)
    mart, root, stored, folders = gold.SALES_MARTS[name], fresh_target(spark, "merging").root, None, []
    cluster = sum(CLUSTERING.get(("gold", name), ((), ())), ())
    for part in range(4):
        merged, folders = marts.merged_mart(spark, mart, sales.where(F.col("transaction_id") % 4 == part), stored, folders, f"{root}/{part}", cluster)
        stored = merged.localCheckpoint()
    whole = mart.of(sales)
    assert sorted(map(str, stored.select(whole.columns).collect())) == sorted(map(str, whole.collect()))


def test_clustered_daily_sales_are_shuffled_once(spark, sales):
    key = ("gold", "daily_sales_by_franchise")
    mart, _ = marts.merged_mart(spark, gold.SALES_MARTS[key[1]], sales, None, [], "unused", sum(CLUSTERING[key], ()))
    plan = mart._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange (\w+)", plan) == ["rangepartitioning"]


@pytest.mark.parametrize("name", ["top_customers", "franchise_performance", "sales_by_product"])
def test_few_new_sales_shuffle_only_what_is_stored_about_them(spark, sales, name, monkeypatch):
    """A delivery of one customer and sales without one leave the values of other customers where they are."""
    mart, root = gold.SALES_MARTS[name], fresh_target(spark, "few").root
    late = F.coalesce(F.col("customer_id") == 3, F.lit(True)) & (F.col("transaction_id") % 2 == 0)
    stored, folders = marts.merged_mart(spark, mart, sales.where(~late), None, [], f"{root}/0")
    picked = []
    sharing = marts._sharing
    monkeypatch.setattr(marts, "_sharing", lambda known, *rest: picked.append((known.count(), (near := sharing(known, *rest)).count())) or near)
    merged, _ = marts.merged_mart(spark, mart, sales.where(late), stored.localCheckpoint(), folders, f"{root}/1", few=True)
    whole = mart.of(sales)
    assert sorted(map(str, merged.select(whole.columns).collect())) == sorted(map(str, whole.collect()))
    assert picked and picked[0][1] < picked[0][0] / 4
