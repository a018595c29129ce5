"""Checks that the layers are complete and consistent.

The audits take the tables as DataFrames keyed by (layer, table name), so they run
the same way over stored tables after a refresh and over lazily built batch layers.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ovenflow.operators.quality import RULES_BY_TABLE, balance, drop_reasons, measure
from ovenflow.plans.layers import BatchLayers

TableKey = tuple[str, str]

# Every stored table in refresh order: five bronze, four silver, six gold.
LAYER_TABLES: tuple[TableKey, ...] = (
    ("bronze", "transactions"),
    ("bronze", "franchises"),
    ("bronze", "customers"),
    ("bronze", "suppliers"),
    ("bronze", "reviews"),
    ("silver", "customers"),
    ("silver", "franchises"),
    ("silver", "transactions"),
    ("silver", "reviews_sentiment"),
    ("gold", "daily_sales_by_franchise"),
    ("gold", "sales_by_product"),
    ("gold", "franchise_performance"),
    ("gold", "sales_by_country"),
    ("gold", "top_customers"),
    ("gold", "sentiment_by_franchise"),
)

SALES_MARTS = (
    "daily_sales_by_franchise",
    "sales_by_product",
    "franchise_performance",
    "sales_by_country",
    "top_customers",
)


def batch_tables(layers: BatchLayers) -> dict[TableKey, DataFrame]:
    """The fifteen tables of a BatchLayers, keyed like stored tables."""
    return {
        ("bronze", "transactions"): layers.bronze("sales_transactions"),
        ("bronze", "franchises"): layers.bronze("sales_franchises"),
        ("bronze", "customers"): layers.bronze("sales_customers"),
        ("bronze", "suppliers"): layers.bronze("sales_suppliers"),
        ("bronze", "reviews"): layers.bronze("media_customer_reviews"),
        ("silver", "customers"): layers.customers,
        ("silver", "franchises"): layers.franchises,
        ("silver", "transactions"): layers.transactions,
        ("silver", "reviews_sentiment"): layers.reviews,
        ("gold", "daily_sales_by_franchise"): layers.daily_sales,
        ("gold", "sales_by_product"): layers.product_sales,
        ("gold", "franchise_performance"): layers.franchise_scorecard,
        ("gold", "sales_by_country"): layers.country_sales,
        ("gold", "top_customers"): layers.customer_value,
        ("gold", "sentiment_by_franchise"): layers.franchise_sentiment,
    }


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def layer_counts(tables: Mapping[TableKey, DataFrame]) -> DataFrame:
    """Row count of every table, to catch one that is silently empty."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
            )
            for (layer, name), df in tables.items()
        ]
    )


def revenue_reconciliation(tables: Mapping[TableKey, DataFrame]) -> DataFrame:
    """Each sales mart's revenue against silver revenue, to the cent."""
    expected = tables[("silver", "transactions")].agg(
        F.sum("total_price").cast("decimal(30,2)").alias("expected")
    )
    actual = _union(
        [
            tables[("gold", mart)].agg(
                F.sum("total_revenue").cast("decimal(30,2)").alias("actual")
            ).select(F.lit(mart).alias("mart"), "actual")
            for mart in SALES_MARTS
        ]
    )
    total = expected.scalar()
    return actual.select(
        "mart",
        total.alias("expected"),
        "actual",
        total.eqNullSafe(F.col("actual")).alias("ok"),
    )


def sentiment_buckets(sentiment: DataFrame) -> DataFrame:
    """The five sentiment buckets add up to the review total, per row and overall."""
    buckets = (
        F.col("positive_reviews") + F.col("negative_reviews") + F.col("neutral_reviews")
        + F.col("mixed_reviews") + F.col("unscored_reviews")
    )
    return sentiment.agg(
        F.sum("total_reviews").cast("bigint").alias("total_reviews"),
        F.sum(buckets).cast("bigint").alias("bucket_sum"),
        F.coalesce(F.bool_and(buckets == F.col("total_reviews")), F.lit(True)).alias("ok"),
    )


def card_number_exclusion(
    tables: Mapping[TableKey, DataFrame], raw_sales: DataFrame
) -> DataFrame:
    """Per silver and gold table: card-number columns by name and rows holding a raw card number.

    The distinct string values of all tables are compared with the distinct raw card numbers
    first. Only a table that holds one of them has its rows counted, one shuffle join each.
    """
    cards = raw_sales.select(F.col("cardNumber").alias("_value")).where(F.col("_value").isNotNull()).distinct()
    # Only strings as long as some card number can equal one; the set of lengths is
    # tiny, so it is collected and used to drop almost every value before the join.
    lengths = [r[0] for r in cards.select(F.length("_value")).distinct().collect()]

    def values(df: DataFrame, *columns: Column) -> DataFrame:
        strings = [F.when(F.length(f.name).isin(lengths), F.col(f.name)) for f in df.schema.fields if isinstance(f.dataType, StringType)]
        found = F.array(*strings) if strings else F.array().cast("array<string>")
        return df.select(*columns, F.explode(found).alias("_value")).where(F.col("_value").isNotNull())

    checked = {key: df for key, df in tables.items() if key[0] != "bronze"}
    held = _union([values(df, F.lit(".".join(key)).alias("_table")) for key, df in checked.items()]).distinct()
    leaking = {r[0] for r in held.join(cards, "_value", "left_semi").select("_table").distinct().collect()}
    frames = []
    for (layer, name), df in checked.items():
        card_columns = sum(1 for c in df.columns if c.lower().replace("_", "") == "cardnumber")
        if f"{layer}.{name}" in leaking:
            hits = values(df.withColumn("_row", F.monotonically_increasing_id()), F.col("_row")).join(cards, "_value", "left_semi").agg(
                F.count_distinct("_row").cast("bigint").alias("card_values")
            )
        else:
            hits = df.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("card_values"))
        frames.append(
            hits.select(
                F.lit(layer).alias("layer"),
                F.lit(name).alias("table_name"),
                F.lit(card_columns).cast("int").alias("card_columns"),
                "card_values",
            )
        )
    return _union(frames)


def rule_metrics(layers: BatchLayers) -> DataFrame:
    """Pass and fail counts of all fifteen rules, one aggregation per silver table."""
    return _union(
        [
            measure(layers.projected_customers, RULES_BY_TABLE["customers"]),
            measure(layers.projected_franchises, RULES_BY_TABLE["franchises"]),
            measure(layers.projected_transactions, RULES_BY_TABLE["transactions"]),
            measure(layers.projected_reviews, RULES_BY_TABLE["reviews_sentiment"]),
        ]
    )


def kept_dropped_balance(layers: BatchLayers) -> DataFrame:
    """Rows checked, kept and dropped by the drop rules, per silver table."""
    return _union(
        [
            balance(layers.projected_customers, "customers", RULES_BY_TABLE["customers"]),
            balance(layers.projected_franchises, "franchises", RULES_BY_TABLE["franchises"]),
            balance(layers.projected_transactions, "transactions", RULES_BY_TABLE["transactions"]),
            balance(layers.projected_reviews, "reviews_sentiment", RULES_BY_TABLE["reviews_sentiment"]),
        ]
    )


def dropped_row_reasons(layers: BatchLayers) -> DataFrame:
    """Why rows were removed from each silver table, per combination of failed drop rules."""
    return _union(
        [
            drop_reasons(layers.projected_customers, "customers", RULES_BY_TABLE["customers"]),
            drop_reasons(layers.projected_franchises, "franchises", RULES_BY_TABLE["franchises"]),
            drop_reasons(layers.projected_transactions, "transactions", RULES_BY_TABLE["transactions"]),
        ]
    )
