"""Physical plans: pruning and pushdown reach the scan, and the default path stays in the JVM."""

import re

from pyspark.sql import functions as F

from ovenflow.plans import reports
from ovenflow.plans.layers import BatchLayers
from ovenflow.sources.tables import fresh_target
from ovenflow.sources.raw import sources_in
from ovenflow.streaming.refresh import StoredTables, refresh


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_scan_is_pruned_and_filtered(spark, sf001):
    plan = _plan(BatchLayers.over(spark, sf001).daily_sales)
    assert "cardNumber" not in plan
    assert "IsNotNull(transactionID)" in plan


def test_default_sentiment_runs_without_python(spark, sf001):
    plan = _plan(BatchLayers.over(spark, sf001).franchise_sentiment)
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_sentiment_distribution_scans_reviews_once(spark, sf001):
    df = reports.sentiment_distribution(BatchLayers.over(spark, sf001).franchise_sentiment)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    assert len(re.findall(r"media_customer_reviews\.parquet", final)) == 1


def test_clustered_files_hold_disjoint_key_ranges(spark, sf001):
    target = fresh_target(spark, "layout")
    refresh(spark, sources_in(sf001), target)
    stored = StoredTables.of(spark, target)
    for key, col in [(("bronze", "transactions"), "franchiseID"), (("silver", "transactions"), "transaction_date")]:
        per_file = (
            stored.read(key).where(F.col(col).isNotNull())
            .groupBy(F.input_file_name().alias("f"))
            .agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
            .orderBy("lo", "hi")
            .collect()
        )
        for before, after in zip(per_file, per_file[1:]):
            assert before.hi <= after.lo, (key, before, after)
