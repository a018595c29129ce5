"""Gold: the six marts behind the dashboard.

The five sales marts read only silver transactions, so an entity without a surviving
sale has no row. Nulls form their own groups and text is grouped exactly as stored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenflow.functions.money import count_percent
from ovenflow.operators.measures import distinct_count, sales_aggregates, with_avg_ticket
from ovenflow.operators.ranking import dense_rank_desc
from ovenflow.operators.shares import with_percent_of_total

DAILY_KEYS = {
    "transaction_date": "sale_date",
    "transaction_year": "sale_year",
    "transaction_month": "sale_month",
    "transaction_day_of_week": "day_of_week",
    "franchise_id": "franchise_id",
    "franchise_name": "franchise_name",
    "franchise_city": "city",
    "franchise_country": "country",
    "payment_method": "payment_method",
}

MEASURE_COLUMNS = ("total_orders", "total_units", "total_revenue", "avg_ticket")

# Daily sales are stored clustered by sale date.
DAILY_CLUSTER_KEYS = ("sale_date",)
DAILY_CLUSTER_TIEBREAK = ("franchise_id",)


@dataclass(frozen=True)
class SalesMart:
    """A mart of sales: its keys and what it measures beside the common measures.

    ``keys`` map columns of sales to the mart's, ``distinct`` maps columns of the mart to the
    sales column whose distinct values they count, and ``dates`` names the first and last day.
    All but the columns that ``finish`` adds can be summed up from parts of the sales.
    ``sets`` says that a row's distinct values are few enough to be gathered in one place, as a
    customer's products and franchises are, but not a franchise's customers.
    """

    keys: dict[str, str]
    distinct: dict[str, str]
    dates: tuple[str, ...]
    finish: Callable[[DataFrame], DataFrame]
    sets: bool = False

    def date_range(self, columns: tuple[str, str]) -> list[Column]:
        return [pick(column).alias(name) for pick, column, name in zip((F.min, F.max), columns, self.dates)]

    def of(self, tx: DataFrame) -> DataFrame:
        """The mart over all of ``tx``."""
        summary = tx.groupBy(*[F.col(c).alias(a) for c, a in self.keys.items()]).agg(
            *sales_aggregates(),
            *[distinct_count(counted).alias(name) for name, counted in self.distinct.items()],
            *self.date_range(("transaction_date", "transaction_date")),
        )
        return self.finish(summary)


def _finish_daily(summary: DataFrame) -> DataFrame:
    return with_avg_ticket(summary).select(*DAILY_KEYS.values(), *MEASURE_COLUMNS)


def _finish_product(summary: DataFrame) -> DataFrame:
    out = with_percent_of_total(with_avg_ticket(summary), "total_revenue", "revenue_pct")
    return out.select(
        "product", "total_orders", "unique_customers", "selling_franchises", "total_units",
        "total_revenue", "avg_ticket", "revenue_pct",
    )


def _finish_franchise(summary: DataFrame) -> DataFrame:
    ranked = dense_rank_desc(with_avg_ticket(summary), "total_revenue", "revenue_rank")
    return ranked.select(
        "franchise_id", "franchise_name", "city", "country", "latitude", "longitude",
        "total_orders", "unique_customers", "total_units", "total_revenue", "avg_ticket",
        "first_sale_date", "last_sale_date", "revenue_rank",
    )


def _finish_country(summary: DataFrame) -> DataFrame:
    out = with_percent_of_total(with_avg_ticket(summary), "total_revenue", "revenue_pct")
    return out.select(
        "country", "active_franchises", "unique_customers", "total_orders", "total_units",
        "total_revenue", "avg_ticket", "revenue_pct",
    )


def _finish_customer(summary: DataFrame) -> DataFrame:
    ranked = dense_rank_desc(with_avg_ticket(summary), "total_revenue", "revenue_rank")
    return ranked.select(
        "customer_id", "customer_name", "country", "gender", "total_orders",
        "franchises_visited", "distinct_products", "total_units", "total_revenue",
        "avg_ticket", "first_purchase_date", "last_purchase_date", "revenue_rank",
    )


FRANCHISE_KEYS = {
    "franchise_id": "franchise_id", "franchise_name": "franchise_name", "franchise_city": "city",
    "franchise_country": "country", "franchise_latitude": "latitude", "franchise_longitude": "longitude",
}
CUSTOMER_KEYS = {"customer_id": "customer_id", "customer_name": "customer_name", "customer_country": "country", "customer_gender": "gender"}

SALES_MARTS = {
    "daily_sales_by_franchise": SalesMart(DAILY_KEYS, {}, (), _finish_daily),
    "sales_by_product": SalesMart({"product": "product"}, {"unique_customers": "customer_id", "selling_franchises": "franchise_id"}, (), _finish_product),
    "franchise_performance": SalesMart(FRANCHISE_KEYS, {"unique_customers": "customer_id"}, ("first_sale_date", "last_sale_date"), _finish_franchise),
    "sales_by_country": SalesMart({"franchise_country": "country"}, {"active_franchises": "franchise_id", "unique_customers": "customer_id"}, (), _finish_country),
    "top_customers": SalesMart(CUSTOMER_KEYS, {"franchises_visited": "franchise_id", "distinct_products": "product"}, ("first_purchase_date", "last_purchase_date"), _finish_customer, sets=True),
}


def daily_sales(tx: DataFrame) -> DataFrame:
    """Sales measures per day, franchise and payment method."""
    return SALES_MARTS["daily_sales_by_franchise"].of(tx)


def product_sales(tx: DataFrame) -> DataFrame:
    """Per product: measures, distinct buyers, distinct selling franchises, revenue share."""
    return SALES_MARTS["sales_by_product"].of(tx)


def franchise_scorecard(tx: DataFrame) -> DataFrame:
    """Per franchise and its location: measures, buyers, first and last sale, dense rank."""
    return SALES_MARTS["franchise_performance"].of(tx)


def country_sales(tx: DataFrame) -> DataFrame:
    """Per franchise country: active franchises, buyers, measures, revenue share."""
    return SALES_MARTS["sales_by_country"].of(tx)


def customer_value(tx: DataFrame) -> DataFrame:
    """Every buying customer: measures, franchises, products, first and last purchase, rank.

    There is deliberately no row limit; reports take the top rows.
    """
    return SALES_MARTS["top_customers"].of(tx)


SENTIMENT_COUNTS = ("positive", "negative", "neutral", "mixed")


def franchise_sentiment(reviews: DataFrame, franchises: DataFrame) -> DataFrame:
    """Review sentiment per reviewed franchise with its current name, city and country.

    Counts are taken per franchise id first (one small row per id), then joined to
    the current franchise rows, so a hot franchise never meets the join as many rows.
    Repeated franchise rows repeat that franchise's reviews, as a row-level join would.
    """
    per_id = reviews.groupBy("franchise_id").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        *[F.count_if(F.col("sentiment") == lbl).alias(f"{lbl}_reviews") for lbl in SENTIMENT_COUNTS],
        F.count_if(F.col("sentiment").isNull()).alias("unscored_reviews"),
    )
    current = franchises.select("franchise_id", "franchise_name", "city", "country")
    joined = per_id.join(current, "franchise_id", "left")
    count_cols = ["total_reviews", *[f"{l}_reviews" for l in SENTIMENT_COUNTS], "unscored_reviews"]
    grouped = joined.groupBy("franchise_id", "franchise_name", "city", "country").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in count_cols]
    )
    return grouped.select(
        "franchise_id", "franchise_name", "city", "country", *count_cols,
        count_percent(F.col("positive_reviews"), F.col("total_reviews")).alias("positive_pct"),
        count_percent(F.col("negative_reviews"), F.col("total_reviews")).alias("negative_pct"),
    )
