"""The refresh job: exactly-once appends, idle reruns, rebuilds and recorded counts."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ovenflow.operators.quality import RULES_BY_TABLE, measure
from ovenflow.plans.layers import BatchLayers
from ovenflow.sources.raw import SOURCE_TABLES, sources_in
from ovenflow.sources.tables import Target, fresh_target, init_registry
from ovenflow.streaming.daily import update_daily_sales
from ovenflow.streaming.refresh import STREAMING_TABLES, StoredTables, refresh, refresh_full, table_schema
from tests.compare import assert_same_bag, rows_of_spark


def _copy_sources(spark, source_dir):
    folder = tempfile.mkdtemp(prefix="ovenflow-src-")
    for name in SOURCE_TABLES:
        spark.read.parquet(f"{source_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


def _counts(spark, target):
    stored = StoredTables.of(spark, target)
    return {k: stored.read(k).count() for k in STREAMING_TABLES}


@pytest.fixture(scope="module")
def refreshed(spark, sf0001):
    target = fresh_target(spark, "test")
    first = {(r.layer, r.table_name): r.rows_written for r in refresh(spark, sources_in(sf0001), target).collect()}
    return target, first


def test_first_run_writes_every_table(refreshed, spark, sf0001):
    target, first = refreshed
    assert len(first) == 15
    assert all(n > 0 for n in first.values())
    layers = BatchLayers.over(spark, sf0001)
    assert first[("bronze", "transactions")] == layers.raw("sales_transactions").count()
    assert first[("silver", "transactions")] == layers.transactions.count()


def test_stored_silver_equals_batch_plan(refreshed, spark, sf0001):
    target, _ = refreshed
    stored = StoredTables.of(spark, target).read(("silver", "transactions"))
    batch = BatchLayers.over(spark, sf0001).transactions
    cols = [c for c in batch.columns if c != "_ingested_at"]
    assert_same_bag(rows_of_spark(stored, cols), rows_of_spark(batch, cols))


def test_no_card_number_column_past_bronze(refreshed, spark):
    target, _ = refreshed
    stored = StoredTables.of(spark, target)
    for (layer, name), df in stored.all().items():
        if layer != "bronze":
            assert not [c for c in df.columns if c.lower().replace("_", "") == "cardnumber"], name


def test_recorded_rule_counts_equal_batch_counts(refreshed, spark, sf0001):
    target, _ = refreshed
    stored = StoredTables.of(spark, target)
    layers = BatchLayers.over(spark, sf0001)
    projected = {
        "customers": layers.projected_customers,
        "franchises": layers.projected_franchises,
        "transactions": layers.projected_transactions,
    }
    for table, df in projected.items():
        expected = {(r.rule, r.passed, r.failed) for r in measure(df, RULES_BY_TABLE[table]).collect()}
        recorded = (
            stored.metrics(("silver", table)).where(F.col("rule").isNotNull())
            .groupBy("rule").agg(F.sum("passed").alias("p"), F.sum("failed").alias("f")).collect()
        )
        assert {(r.rule, r.p, r.f) for r in recorded} == expected, table


def test_idle_rerun_adds_nothing(spark, sf0001):
    target = fresh_target(spark, "idle")
    refresh(spark, sources_in(sf0001), target)
    before = _counts(spark, target)
    second = refresh(spark, sources_in(sf0001), target).collect()
    assert all(r.rows_written == 0 for r in second if (r.layer, r.table_name) in STREAMING_TABLES)
    assert _counts(spark, target) == before


def test_appended_sales_are_added_exactly_once(spark, sf0001):
    folder = _copy_sources(spark, sf0001)
    target = fresh_target(spark, "append")
    refresh(spark, sources_in(folder), target)
    before = _counts(spark, target)
    # Made-up late sales for the test: one valid, one refund that the drop rules remove,
    # and one for a franchise the dimension does not know.
    when = dt.datetime(2024, 5, 3, 12, 0, tzinfo=dt.timezone.utc)
    extra = spark.createDataFrame(
        [
            (990000001, None, None, when, " Test Bun ", 2, 1.5, 3.0, " VISA ", "9000000000000001"),
            (990000002, None, None, when, "Test Bun", 1, 1.5, -1.5, "cash", None),
            (990000003, None, -5, when, "Test Bun", 1, 1.5, 1.5, None, None),
        ],
        sources_in(folder)["sales_transactions"].schema,
    )
    extra.write.mode("append").parquet(f"{folder}/sales_transactions.parquet")
    refresh(spark, sources_in(folder), target)
    after = _counts(spark, target)
    assert after[("bronze", "transactions")] == before[("bronze", "transactions")] + 3
    assert after[("silver", "transactions")] == before[("silver", "transactions")] + 2
    refresh(spark, sources_in(folder), target)
    assert _counts(spark, target) == after


def test_full_rebuild_of_one_dimension_replays_downstream(spark, sf0001):
    target = fresh_target(spark, "full")
    sources = sources_in(sf0001)
    refresh(spark, sources, target)
    before = _counts(spark, target)
    rows = {(r.layer, r.table_name): r.row_count for r in refresh_full(spark, sources, target, ["bronze.customers"]).collect()}
    assert ("bronze", "customers") in rows and ("silver", "customers") in rows and ("silver", "transactions") in rows
    assert ("bronze", "franchises") not in rows
    assert _counts(spark, target) == before
    entries = StoredTables.of(spark, target).entries
    assert entries[("silver", "transactions")]["generation"] == 1
    assert entries[("bronze", "franchises")]["generation"] == 0
    refresh_full(spark, sources, target, ["bronze.customers"])
    assert _counts(spark, target) == before


def test_streamed_daily_mart_equals_batch_mart(refreshed, spark, sf0001):
    target, _ = refreshed
    stored = StoredTables.of(spark, target)
    key = ("silver", "transactions")
    location = update_daily_sales(spark, target, stored.location(key), table_schema(spark, key))
    streamed = spark.read.option("recursiveFileLookup", "true").parquet(location)
    batch = BatchLayers.over(spark, sf0001).daily_sales
    assert_same_bag(rows_of_spark(streamed, batch.columns), rows_of_spark(batch))


def test_tables_are_published_with_comment_and_quality(refreshed, spark):
    target, _ = refreshed
    for layer, name in STREAMING_TABLES:
        props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {target.qualified(layer, name)}").collect()}
        assert props.get("quality") == layer
        assert spark.catalog.getTable(f"{target.database(layer)}.{name}").description


def test_two_environments_do_not_share_tables(spark, sf0001):
    root = tempfile.mkdtemp(prefix="ovenflow-envs-")
    dev, prod = Target(os.path.join(root, "dev"), "dev_"), Target(os.path.join(root, "prod"), "prod_")
    for t in (dev, prod):
        init_registry(spark, t)
    refresh(spark, sources_in(sf0001), dev, tables=["bronze"])
    assert spark.catalog.tableExists("dev_bronze.transactions")
    assert not spark.catalog.tableExists("prod_bronze.transactions")


def test_increments_give_the_same_tables_and_counts_as_one_batch(spark, sf0001):
    """Sales delivered in three parts, a refresh after each: nothing lost, nothing doubled."""
    folder = tempfile.mkdtemp(prefix="ovenflow-increments-")
    source = sources_in(sf0001)
    for name in SOURCE_TABLES:
        if name != "sales_transactions":
            source.read(spark, name).write.parquet(f"{folder}/{name}.parquet")
    sales = source.read(spark, "sales_transactions").withColumn("_part", F.pmod(F.xxhash64("transactionID", "dateTime"), F.lit(3)))
    target = fresh_target(spark, "increments")
    daily_location = None
    for part in range(3):
        sales.where(F.col("_part") == part).drop("_part").write.mode("append").parquet(f"{folder}/sales_transactions.parquet")
        refresh(spark, sources_in(folder), target)
        key = ("silver", "transactions")
        stored_now = StoredTables.of(spark, target)
        daily_location = update_daily_sales(spark, target, stored_now.location(key), table_schema(spark, key))
    refresh(spark, sources_in(folder), target)

    stored = StoredTables.of(spark, target)
    batch = BatchLayers.over(spark, sf0001)
    cols = [c for c in batch.transactions.columns if c != "_ingested_at"]
    assert_same_bag(rows_of_spark(stored.read(("silver", "transactions")), cols), rows_of_spark(batch.transactions, cols))
    expected = {(r.rule, r.passed, r.failed) for r in measure(batch.projected_transactions, RULES_BY_TABLE["transactions"]).collect()}
    recorded = (
        stored.metrics(("silver", "transactions")).where(F.col("rule").isNotNull())
        .groupBy("rule").agg(F.sum("passed").alias("p"), F.sum("failed").alias("f")).collect()
    )
    assert {(r.rule, r.p, r.f) for r in recorded} == expected
    assert stored.metrics(("silver", "transactions")).select("batch").distinct().count() == 3
    streamed_daily = spark.read.option("recursiveFileLookup", "true").parquet(daily_location)
    assert_same_bag(rows_of_spark(streamed_daily, batch.daily_sales.columns), rows_of_spark(batch.daily_sales))


def test_audits_hold_on_batch_and_stored_tables(refreshed, spark, sf0001):
    from ovenflow.plans import audits

    target, _ = refreshed
    raw_sales = sources_in(sf0001).read(spark, "sales_transactions")
    for tables in (audits.batch_tables(BatchLayers.over(spark, sf0001)), StoredTables.of(spark, target).all()):
        assert all(r.ok for r in audits.revenue_reconciliation(tables).collect())
        cards = audits.card_number_exclusion(tables, raw_sales).collect()
        assert len(cards) == 10 and all(r.card_columns == 0 and r.card_values == 0 for r in cards)
        counts = {(r.layer, r.table_name): r.row_count for r in audits.layer_counts(tables).collect()}
        assert len(counts) == 15 and min(counts.values()) > 0
    bronze = StoredTables.of(spark, target).read(("bronze", "transactions"))
    planted = audits.card_number_exclusion(
        {("silver", "leak"): bronze.select(F.col("cardNumber").alias("card_number"))}, raw_sales
    ).first()
    assert planted.card_columns == 1 and planted.card_values == bronze.where(F.col("cardNumber").isNotNull()).count()


def test_crash_after_write_does_not_duplicate_rows(spark, sf0001, monkeypatch):
    """A micro-batch that dies after writing its rows is replayed over its own folder."""
    from ovenflow.streaming import writer

    target = fresh_target(spark, "crash")
    real_store = writer._store_metrics
    calls = {"n": 0}

    def failing_once(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("simulated executor loss after the write")
        return real_store(*args, **kwargs)

    monkeypatch.setattr(writer, "_store_metrics", failing_once)
    with pytest.raises(Exception):
        refresh(spark, sources_in(sf0001), target, tables=["bronze"])
    monkeypatch.setattr(writer, "_store_metrics", real_store)
    refresh(spark, sources_in(sf0001), target)
    layers = BatchLayers.over(spark, sf0001)
    stored = StoredTables.of(spark, target)
    for name, source in [("transactions", "sales_transactions"), ("franchises", "sales_franchises"),
                         ("customers", "sales_customers"), ("suppliers", "sales_suppliers"),
                         ("reviews", "media_customer_reviews")]:
        assert stored.read(("bronze", name)).count() == layers.raw(source).count(), name
    assert stored.read(("silver", "transactions")).count() == layers.transactions.count()


def test_failing_scorer_leaves_sales_marts_refreshed(spark, sf0001):
    target = fresh_target(spark, "scorer")

    def broken_model(texts):
        raise ValueError("model unavailable")

    with pytest.raises(Exception):
        refresh(spark, sources_in(sf0001), target, scorer=broken_model)
    entries = StoredTables.of(spark, target).entries
    for mart in ("daily_sales_by_franchise", "sales_by_product", "franchise_performance",
                 "sales_by_country", "top_customers"):
        assert ("gold", mart) in entries, mart
    assert ("silver", "reviews_sentiment") not in entries
    assert StoredTables.of(spark, target).read(("gold", "sales_by_product")).count() > 0


def test_command_line_resumes_in_a_new_process(spark, sf0001):
    """A run here, then a scheduled run in a separate JVM: the second appends nothing."""
    import subprocess
    import sys

    root = tempfile.mkdtemp(prefix="ovenflow-cli-")
    refresh(spark, sources_in(sf0001), Target(f"{root}/lake", "cli_"))
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run(
        [sys.executable, "-m", "ovenflow", "refresh", "--sources", sf0001, "--root", f"{root}/lake", "--prefix", "cli_"],
        cwd=repo, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    written = {}
    for line in done.stdout.splitlines():
        cells = [c.strip() for c in line.strip().strip("|").split("|")]
        if len(cells) == 3 and cells[0] in ("bronze", "silver", "gold"):
            written[(cells[0], cells[1])] = int(cells[2])
    assert len(written) == 15
    assert all(written[k] == 0 for k in STREAMING_TABLES)
    assert written[("gold", "sales_by_product")] > 0


def test_tables_can_be_registered_in_another_catalog_namespace(refreshed, spark):
    from ovenflow.streaming.refresh import register_tables

    target, first = refreshed
    viewer = Target(target.root, "viewer_" + target.prefix)
    names = register_tables(spark, viewer)
    assert len(names) == 15
    assert spark.table(f"{viewer.database('gold')}.sales_by_product").count() == first[("gold", "sales_by_product")]


def test_idle_run_writes_no_mart_and_scores_no_review(spark, sf0001):
    folder = _copy_sources(spark, sf0001)
    target = fresh_target(spark, "unchanged")
    first = refresh(spark, sources_in(folder), target).collect()
    before = StoredTables.of(spark, target).entries

    def unused_model(texts):
        raise AssertionError("a review was scored again")

    second = refresh(spark, sources_in(folder), target, scorer=unused_model).collect()
    after = StoredTables.of(spark, target).entries
    marts = [key for key in before if key[0] == "gold"]
    assert len(marts) == 6 and all(after[key]["location"] == before[key]["location"] for key in marts)
    held = [{(r.layer, r.table_name): r.rows_written for r in rows} for rows in (first, second)]
    assert all(held[0][key] == held[1][key] > 0 for key in [*marts, ("silver", "reviews_sentiment")])

    # New sales change the sales marts only.
    sales = f"{folder}/sales_transactions.parquet"
    spark.read.parquet(sales).limit(50).write.mode("append").parquet(sales)
    refresh(spark, sources_in(folder), target, scorer=unused_model)
    last = StoredTables.of(spark, target).entries
    changed = {key[1] for key in marts if last[key]["location"] != before[key]["location"]}
    assert changed == {key[1] for key in marts} - {"sentiment_by_franchise"}


def test_run_limited_to_one_mart_leaves_out_what_it_does_not_need(spark, sf0001):
    target = fresh_target(spark, "one")
    rows = refresh(spark, sources_in(sf0001), target, tables=["gold.sentiment_by_franchise"]).collect()
    assert {f"{r.layer}.{r.table_name}" for r in rows} == {
        "bronze.reviews", "bronze.franchises", "silver.franchises", "silver.reviews_sentiment", "gold.sentiment_by_franchise",
    }
