"""Deliveries with old file dates, interrupted rebuilds, hosts in other time zones; ranks and negation."""

import os
import time
from glob import glob

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ovenflow.functions.sentiment import with_sentiment
from ovenflow.operators.ranking import dense_rank_desc
from ovenflow.operators.shares import with_percent_of_total
from ovenflow.sources.raw import sources_in
from ovenflow.sources.tables import current_entries, fresh_target, record_entries
from ovenflow.streaming.refresh import STREAMING_TABLES, refresh
from tests.test_streaming import _copy_sources, _counts


def test_old_files_and_interrupted_rebuilds_keep_row_counts(spark, sf0001):
    folder = _copy_sources(spark, sf0001)
    target = fresh_target(spark, "safety")
    refresh(spark, sources_in(folder), target)
    before = _counts(spark, target)

    # A rebuild that stops after the bronze tables, then an ordinary run.
    refresh(spark, sources_in(folder), target, rebuild_from_scratch=STREAMING_TABLES, tables=["bronze"])
    refresh(spark, sources_in(folder), target)
    assert _counts(spark, target) == before

    # A delivery whose file is dated ten days before the others.
    sales = f"{folder}/sales_transactions.parquet"
    known = set(glob(f"{sales}/*.parquet"))
    spark.read.parquet(sales).limit(100).coalesce(1).write.mode("append").parquet(sales)
    for new in set(glob(f"{sales}/*.parquet")) - known:
        os.utime(new, (time.time() - 10 * 86_400,) * 2)
    for _ in range(2):
        refresh(spark, sources_in(folder), target, tables=["bronze"])
        assert _counts(spark, target)["bronze", "transactions"] == before["bronze", "transactions"] + 100


def test_later_entry_wins_whatever_the_hosts_time_zone(spark):
    target = fresh_target(spark, "zones")
    entry = {"layer": "silver", "table_name": "customers", "kind": "stream", "location": "first", "run_id": "b"}
    zone = os.environ.get("TZ")
    try:
        for name, location in (("Asia/Tokyo", "first"), ("America/Sao_Paulo", "second")):
            os.environ["TZ"] = name
            time.tzset()
            record_entries(spark, target, [entry | {"location": location}])
    finally:
        os.environ.pop("TZ") if zone is None else os.environ.update(TZ=zone)
        time.tzset()
    assert current_entries(spark, target)["silver", "customers"]["location"] == "second"


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_equal_a_plain_window(spark, reuse):
    value = F.when(F.col("id") % 1000 == 0, None).otherwise((F.xxhash64("id") % 9_000_000) / 100).cast("decimal(20,2)")
    rows = spark.range(200_000).select("id", value.alias("revenue"))
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        ranked = dense_rank_desc(rows, "revenue", "rank")
        plain = F.dense_rank().over(Window.orderBy(F.col("revenue").desc_nulls_last()))
        found = ranked.withColumn("plain", plain).agg(F.count_if(F.col("rank") != F.col("plain")), F.max("rank")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert found[0] == 0 and found[1] > 100_000


def test_percent_of_total_reads_its_input_once(spark, sf0001):
    sales = spark.read.parquet(f"{sf0001}/sales_transactions.parquet").groupBy("product").agg(F.sum(F.col("totalPrice").cast("decimal(20,2)")).cast("decimal(20,2)").alias("revenue"))
    plan = with_percent_of_total(sales, "revenue", "share")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


# Invented reviews.
@pytest.mark.parametrize(
    "text, label",
    [
        ("It was not at all fresh or tasty.", "negative"),
        ("No complaints, great bread!", "positive"),
        ("Not fresh, but friendly staff.", "mixed"),
        ("Never stale. Always warm.", "positive"),
        ("Das Brot war nicht wirklich frisch.", "negative"),
        ("!!!", None),
    ],
)
def test_negation_covers_its_clause(spark, text, label):
    assert with_sentiment(spark.createDataFrame([(text,)], "review string"), "review").first()["sentiment"] == label
