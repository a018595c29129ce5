"""Ready-made refresh runs and checks over a source folder.

Each function refreshes a new, empty environment under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``) and answers from the stored tables, so
the answer shows what the scheduled job really stores.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenflow.operators.quality import ALL_RULES, RULES_BY_TABLE
from ovenflow.plans import audits
from ovenflow.sources.raw import sources_in
from ovenflow.sources.tables import Target, fresh_target
from ovenflow.plans.gold import MEASURE_COLUMNS
from ovenflow.sources.tables import read_stored
from ovenflow.streaming.daily import GROUP_COLUMNS, update_daily_sales
from ovenflow.streaming.refresh import (
    ALL_TABLES,
    CLUSTERING,
    STREAMING_TABLES,
    StoredTables,
    TableKey,
    refresh,
    refresh_full,
    table_schema,
)


def _refreshed(spark: SparkSession, source_dir: str, label: str) -> tuple[Target, StoredTables]:
    target = fresh_target(spark, label)
    refresh(spark, sources_in(source_dir), target)
    return target, StoredTables.of(spark, target)


def incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """One scheduled run on an empty environment: rows written per table."""
    return refresh(spark, sources_in(source_dir), fresh_target(spark, "refresh"))


def full_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """A first run, then a rebuild of all fifteen tables from scratch: rows per table."""
    target = fresh_target(spark, "rebuild")
    sources = sources_in(source_dir)
    refresh(spark, sources, target)
    return refresh_full(spark, sources, target)


def _counts(stored: StoredTables, keys) -> dict:
    frames = [
        stored.read(k).agg(F.count(F.lit(1)).alias("n")).select(F.lit(f"{k[0]}.{k[1]}").alias("k"), "n")
        for k in keys
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return {r.k: int(r.n) for r in out.collect()}


def resume_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming table sizes after a first run and after an idle second run."""
    target = fresh_target(spark, "resume")
    sources = sources_in(source_dir)
    refresh(spark, sources, target)
    first = _counts(StoredTables.of(spark, target), STREAMING_TABLES)
    refresh(spark, sources, target)
    second = _counts(StoredTables.of(spark, target), STREAMING_TABLES)
    rows = [(l, n, first[f"{l}.{n}"], second[f"{l}.{n}"]) for l, n in STREAMING_TABLES]
    return spark.createDataFrame(rows, "layer string, table_name string, rows_first bigint, rows_second bigint")


def _stored_table(spark: SparkSession, source_dir: str, layer: str, name: str) -> DataFrame:
    """One table as a run limited to it and its inputs stores it."""
    target = fresh_target(spark, "table")
    refresh(spark, sources_in(source_dir), target, tables=[f"{layer}.{name}"])
    return StoredTables.of(spark, target).read((layer, name))


def ingest_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales appended to bronze by a checkpointed stream, card numbers included."""
    return _stored_table(spark, source_dir, "bronze", "transactions")


def ingest_franchises(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_table(spark, source_dir, "bronze", "franchises")


def ingest_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_table(spark, source_dir, "bronze", "customers")


def ingest_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_table(spark, source_dir, "bronze", "suppliers")


def ingest_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_table(spark, source_dir, "bronze", "reviews")


def store_silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed customers, appended to silver under their rules."""
    return _stored_table(spark, source_dir, "silver", "customers")


def store_silver_franchises(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed franchises, appended to silver under their rules."""
    return _stored_table(spark, source_dir, "silver", "franchises")


def store_silver_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned and enriched sales, appended to silver in clustered files."""
    return _stored_table(spark, source_dir, "silver", "transactions")


def store_scored_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews with a sentiment label, each scored once."""
    return _stored_table(spark, source_dir, "silver", "reviews_sentiment")


def store_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored mart of daily sales per franchise and payment method."""
    return _stored_table(spark, source_dir, "gold", "daily_sales_by_franchise")


def store_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored mart of sales per product."""
    return _stored_table(spark, source_dir, "gold", "sales_by_product")


def store_franchise_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored scorecard of every franchise."""
    return _stored_table(spark, source_dir, "gold", "franchise_performance")


def store_country_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored mart of sales per franchise country."""
    return _stored_table(spark, source_dir, "gold", "sales_by_country")


def store_customer_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored value of every buying customer."""
    return _stored_table(spark, source_dir, "gold", "top_customers")


def store_franchise_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored review sentiment per franchise."""
    return _stored_table(spark, source_dir, "gold", "sentiment_by_franchise")


def row_counts(stored: StoredTables, keys: Iterable[TableKey]) -> DataFrame:
    """Layer, name and number of rows of the given stored tables."""
    return audits.layer_counts({key: stored.read(key) for key in keys})


def sentiment_mart_alone(spark: SparkSession, source_dir: str) -> DataFrame:
    """A run limited to the sentiment mart: the five tables it brings up to date, with their rows."""
    target = fresh_target(spark, "chosen")
    written = refresh(spark, sources_in(source_dir), target, tables=["gold.sentiment_by_franchise"])
    return row_counts(StoredTables.of(spark, target), [(r.layer, r.table_name) for r in written.collect()])


def stored_layer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each of the fifteen tables after one refresh of an empty environment."""
    _, stored = _refreshed(spark, source_dir, "counts")
    return audits.layer_counts(stored.all())


def stored_revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    _, stored = _refreshed(spark, source_dir, "reconcile")
    return audits.revenue_reconciliation(stored.all())


def stored_card_number_check(spark: SparkSession, source_dir: str) -> DataFrame:
    _, stored = _refreshed(spark, source_dir, "cards")
    raw_sales = sources_in(source_dir).read(spark, "sales_transactions")
    return audits.card_number_exclusion(stored.all(), raw_sales)


def _recorded_rule_counts(stored: StoredTables, tables: tuple[str, ...]) -> DataFrame:
    """Rule counts recorded while the silver tables were written, summed over all batches.

    Every rule of the chosen tables gets a row; a table that received no rows yet
    counts zero passes and zero failures.
    """
    spark = stored.spark
    recorded = None
    for table in tables:
        m = stored.metrics(("silver", table)).where(F.col("rule").isNotNull())
        recorded = m if recorded is None else recorded.unionByName(m)
    sums = recorded.groupBy("table_name", "rule").agg(
        F.sum("passed").cast("bigint").alias("passed"), F.sum("failed").cast("bigint").alias("failed")
    )
    rules = spark.createDataFrame(
        [(r.table, r.name, r.action) for r in ALL_RULES if r.table in tables],
        "table_name string, rule string, action string",
    )
    return rules.join(sums, ["table_name", "rule"], "left").select(
        "table_name", "rule", "action",
        F.coalesce("passed", F.lit(0)).cast("bigint").alias("passed"),
        F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
    )


def recorded_rule_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass and fail counts of all fifteen rules, as observed during one refresh."""
    _, stored = _refreshed(spark, source_dir, "rules")
    return _recorded_rule_counts(stored, tuple(RULES_BY_TABLE))


def streaming_rule_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule counts of the three streaming silver tables, summed over every increment."""
    _, stored = _refreshed(spark, source_dir, "streamrules")
    return _recorded_rule_counts(stored, ("customers", "franchises", "transactions"))


def recorded_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per silver table: rows checked and dropped as observed, rows kept as stored."""
    _, stored = _refreshed(spark, source_dir, "balance")
    frames = []
    for table in RULES_BY_TABLE:
        key = ("silver", table)
        observed = stored.metrics(key).groupBy("batch").agg(
            F.max("rows_checked").alias("c"), F.max("rows_dropped").alias("d")
        ).agg(F.sum("c").alias("rows_checked"), F.sum("d").alias("rows_dropped"))
        kept = stored.read(key).agg(F.count(F.lit(1)).alias("rows_kept"))
        frames.append(
            observed.join(kept, how="inner").select(
                F.lit(table).alias("table_name"),
                F.coalesce("rows_checked", F.lit(0)).cast("bigint").alias("rows_checked"),
                F.col("rows_kept").cast("bigint"),
                F.coalesce("rows_dropped", F.lit(0)).cast("bigint").alias("rows_dropped"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def published_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each table's layer database, quality property and comment after a refresh."""
    target, _ = _refreshed(spark, source_dir, "publish")
    rows = []
    for layer, name in ALL_TABLES:
        qualified = target.qualified(layer, name)
        props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {qualified}").collect()}
        comment = spark.catalog.getTable(f"{target.database(layer)}.{name}").description
        db_layer = target.database(layer)[len(target.prefix):]
        rows.append((db_layer, name, props.get("quality"), bool(comment and comment.strip())))
    return spark.createDataFrame(rows, "layer string, table_name string, quality string, has_comment boolean")


def clustered_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three clustered tables with their clustering keys and stored row counts."""
    _, stored = _refreshed(spark, source_dir, "cluster")
    frames = []
    for key, (keys, _) in CLUSTERING.items():
        frames.append(
            stored.read(key).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(f"{key[0]}.{key[1]}").alias("table_name"),
                F.lit(",".join(keys)).alias("cluster_keys"),
                "row_count",
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def streamed_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales per franchise and payment method, maintained by a stateful stream."""
    target, stored = _refreshed(spark, source_dir, "daily")
    key = ("silver", "transactions")
    location = update_daily_sales(spark, target, stored.location(key), table_schema(spark, key))
    schema = table_schema(spark, ("gold", "daily_sales_by_franchise"))
    return read_stored(spark, location, schema).select(*GROUP_COLUMNS, *MEASURE_COLUMNS)
