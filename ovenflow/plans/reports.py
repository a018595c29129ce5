"""Dashboard reports: small, ordered answers read from the gold marts.

Limits and the minimum review count are arguments. Where a limit can cut through
ties, rows are ordered last by their entity key so the answer is repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenflow.functions.money import ratio_amount, share_from_percent
from ovenflow.operators.ranking import top_k

# Entity keys that make an ordering total when the measures tie.
FRANCHISE_KEY = ("franchise_id", "franchise_name", "city", "country", "latitude", "longitude")
CUSTOMER_KEY = ("customer_id", "customer_name", "country", "gender")


def _then_by(keys: tuple[str, ...]) -> list:
    return [F.col(k).asc_nulls_last() for k in keys]

# Display labels of the sentiment chart, in the order of the mart's count columns.
SENTIMENT_DISPLAY = (
    ("Positivo", "positive_reviews"),
    ("Negativo", "negative_reviews"),
    ("Neutro", "neutral_reviews"),
    ("Misto", "mixed_reviews"),
)


def kpis(daily: DataFrame) -> DataFrame:
    """Headline totals; the average ticket is summed revenue over summed orders."""
    totals = daily.agg(
        F.sum("total_revenue").cast("decimal(30,2)").alias("total_revenue"),
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        F.count_distinct("franchise_id").alias("active_franchises"),
    )
    return totals.select(
        "total_revenue",
        "total_orders",
        ratio_amount(F.col("total_revenue"), F.col("total_orders")).alias("avg_ticket"),
        F.col("active_franchises").cast("bigint"),
    )


def daily_revenue(daily: DataFrame) -> DataFrame:
    """Revenue and orders per day, oldest first; days without sales are absent."""
    return (
        daily.groupBy("sale_date")
        .agg(
            F.sum("total_revenue").cast("decimal(30,2)").alias("total_revenue"),
            F.sum("total_orders").cast("bigint").alias("total_orders"),
        )
        .orderBy(F.col("sale_date").asc_nulls_first())
    )


def by_product(products: DataFrame) -> DataFrame:
    return products.select(
        "product", "total_revenue", "total_units", "total_orders", "avg_ticket",
        share_from_percent(F.col("revenue_pct")).alias("revenue_share"),
    ).orderBy(F.col("total_revenue").desc(), F.col("product").asc_nulls_last())


def payment_mix(daily: DataFrame) -> DataFrame:
    return (
        daily.groupBy("payment_method")
        .agg(
            F.sum("total_revenue").cast("decimal(30,2)").alias("total_revenue"),
            F.sum("total_orders").cast("bigint").alias("total_orders"),
        )
        .orderBy(F.col("total_revenue").desc(), F.col("payment_method").asc_nulls_last())
    )


def franchise_map(scorecard: DataFrame) -> DataFrame:
    return scorecard.orderBy(F.col("total_revenue").desc(), *_then_by(FRANCHISE_KEY)).select("franchise_name", "city", "country", "latitude", "longitude", "total_revenue", "total_orders")


def franchise_ranking(scorecard: DataFrame, limit: int = 10) -> DataFrame:
    best = top_k(
        scorecard, limit, [F.col("revenue_rank").asc(), *_then_by(FRANCHISE_KEY)]
    )
    return best.select(
        "franchise_name", "city", "country", "total_revenue", "total_orders", "avg_ticket", "revenue_rank"
    )


def by_country(countries: DataFrame) -> DataFrame:
    return countries.select(
        "country", "total_revenue", "total_orders", "active_franchises", "avg_ticket",
        share_from_percent(F.col("revenue_pct")).alias("revenue_share"),
    ).orderBy(F.col("total_revenue").desc(), F.col("country").asc_nulls_last())


def sentiment_distribution(sentiment: DataFrame) -> DataFrame:
    """Four rows, one per label, from one pass over the mart; unscored reviews are left out."""
    sums = sentiment.agg(*[F.sum(col).cast("bigint").alias(label) for label, col in SENTIMENT_DISPLAY])
    return sums.unpivot(
        [], [label for label, _ in SENTIMENT_DISPLAY], "sentiment", "reviews"
    ).orderBy(F.col("reviews").desc_nulls_last(), F.col("sentiment"))


def _sentiment_shares(sentiment: DataFrame) -> DataFrame:
    return sentiment.withColumn(
        "positive_share", share_from_percent(F.col("positive_pct"))
    ).withColumn("negative_share", share_from_percent(F.col("negative_pct")))


def sentiment_by_franchise(sentiment: DataFrame) -> DataFrame:
    return (
        _sentiment_shares(sentiment)
        .orderBy(
            F.col("negative_share").desc_nulls_last(),
            F.col("total_reviews").desc(),
            F.col("franchise_id").asc_nulls_last(),
        )
        .select(
            "franchise_name", "city", "country", "total_reviews", "positive_reviews",
            "negative_reviews", "mixed_reviews", "positive_share", "negative_share",
        )
    )


def sentiment_worst(sentiment: DataFrame, limit: int = 10, min_reviews: int = 3) -> DataFrame:
    eligible = _sentiment_shares(sentiment).where(F.col("total_reviews") >= min_reviews)
    worst = top_k(
        eligible,
        limit,
        [
            F.col("negative_share").desc_nulls_last(),
            F.col("total_reviews").desc(),
            F.col("franchise_id").asc_nulls_last(),
        ],
    )
    return worst.select("franchise_name", "country", "negative_share", "total_reviews")


def top_customers(customers: DataFrame, limit: int = 15) -> DataFrame:
    best = top_k(
        customers, limit, [F.col("revenue_rank").asc(), *_then_by(CUSTOMER_KEY)]
    )
    return best.select("customer_name", "country", "total_orders", "total_revenue", "avg_ticket", "revenue_rank")
