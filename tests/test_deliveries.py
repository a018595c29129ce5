"""Sales that arrive in parts: new columns, merged marts, the run history and claims."""

import tempfile
import time

import pytest
from pyspark.sql import functions as F

from ovenflow.plans.gold import SALES_MARTS
from ovenflow.plans.layers import BatchLayers
from ovenflow.sources.raw import SOURCE_TABLES, sources_in
from ovenflow.sources.tables import fresh_target
from ovenflow.streaming.daily import GROUP_COLUMNS, update_daily_sales
from ovenflow.streaming.refresh import StoredTables, refresh, table_schema
from ovenflow.streaming.runs import RefreshRefused, RunExpired, claim, history
from tests.compare import assert_same_bag, rows_of_spark

SILVER = ("silver", "transactions")


def _streamed_orders(spark, target):
    stored = StoredTables.of(spark, target)
    location = update_daily_sales(spark, target, stored.location(SILVER), table_schema(spark, SILVER))
    return rows_of_spark(spark.read.parquet(location), [*GROUP_COLUMNS, "total_orders"])


def test_sales_in_two_parts(spark, sf0001, monkeypatch):
    monkeypatch.setattr("ovenflow.streaming.marts.MAX_PAIR_FOLDERS", 1)
    folder, target = tempfile.mkdtemp(prefix="ovenflow-parts-"), fresh_target(spark, "parts")
    for name in SOURCE_TABLES:
        if name != "sales_transactions":
            spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    sales = spark.read.parquet(f"{sf0001}/sales_transactions.parquet")
    late = F.coalesce(F.col("transactionID") % 3 == 0, F.lit(False))
    marts = [f"gold.{name}" for name in SALES_MARTS]
    # A made-up column that no schema declares, of a nested type and with a space in its name.
    points = F.array(F.struct(F.col("quantity").alias("points"))).alias("loyalty points")
    for part in (sales.where(~late), sales.where(late).select("*", points)):
        part.write.mode("append").parquet(f"{folder}/sales_transactions.parquet")
        refresh(spark, sources_in(folder), target, tables=marts)
    refresh(spark, sources_in(folder), target, tables=marts)

    stored = StoredTables.of(spark, target)
    bronze = stored.read(("bronze", "transactions"))
    assert bronze.columns == [*sales.columns, "loyalty points", "_ingested_at", "_source_table"]
    assert bronze.count() == sales.count()
    assert bronze.where("`loyalty points` is not null").count() == sales.where(late).count()
    assert "loyalty points" in spark.table(target.qualified("bronze", "transactions")).columns

    layers = BatchLayers.over(spark, sf0001)
    for name, mart in SALES_MARTS.items():
        expected = mart.of(layers.transactions)
        assert_same_bag(rows_of_spark(stored.read(("gold", name)), expected.columns), rows_of_spark(expected))

    runs = history(spark, target).where("layer = 'bronze' and table_name = 'transactions'").orderBy("started_at")
    assert [r.row_count for r in runs.collect()] == [sales.where(~late).count(), sales.where(late).count(), 0]

    # The streamed mart follows silver into a rebuilt version without counting sales twice.
    expected = rows_of_spark(layers.daily_sales, [*GROUP_COLUMNS, "total_orders"])
    assert_same_bag(_streamed_orders(spark, target), expected)
    refresh(spark, sources_in(folder), target, rebuild_from_scratch=[SILVER], tables=marts)
    assert_same_bag(_streamed_orders(spark, target), expected)


def test_one_run_at_a_time(spark):
    target = fresh_target(spark, "claims")
    first = claim(spark, target, max_seconds=600)
    with pytest.raises(RefreshRefused, match="already running since"):
        claim(spark, target)
    first.check()
    first.release()
    dead = claim(spark, target, max_seconds=1)
    time.sleep(1.1)
    with pytest.raises(RunExpired):
        dead.check()
    claim(spark, target).release()
