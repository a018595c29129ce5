"""Ready-made batch questions over a source folder.

Each function takes a SparkSession and the folder holding the raw source tables and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ovenflow.plans import analytics, audits, reports
from ovenflow.plans.layers import BatchLayers


def _layers(spark: SparkSession, source_dir: str) -> BatchLayers:
    return BatchLayers.over(spark, source_dir)


# gold marts

def daily_sales_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales measures per day, franchise and payment method."""
    return _layers(spark, source_dir).daily_sales


def product_sales_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-product measures with distinct buyers and franchises and revenue share."""
    return _layers(spark, source_dir).product_sales


def franchise_scorecard_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Franchise scorecard with location, measures and dense revenue rank."""
    return _layers(spark, source_dir).franchise_scorecard


def country_sales_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures per franchise country with revenue share."""
    return _layers(spark, source_dir).country_sales


def customer_value_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value of every buying customer with dense revenue rank."""
    return _layers(spark, source_dir).customer_value


def franchise_sentiment_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review sentiment counts and shares per reviewed franchise."""
    return _layers(spark, source_dir).franchise_sentiment


# reports

def kpi_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline totals: revenue, orders, revenue per order and active franchises."""
    return reports.kpis(_layers(spark, source_dir).daily_sales)


def daily_revenue_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chain revenue and orders per day, oldest first; days without sales are absent."""
    return reports.daily_revenue(_layers(spark, source_dir).daily_sales)


def product_mix_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product mix with revenue share, highest revenue first."""
    return reports.by_product(_layers(spark, source_dir).product_sales)


def payment_mix_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and orders per payment method, highest revenue first."""
    return reports.payment_mix(_layers(spark, source_dir).daily_sales)


def franchise_map_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every selling franchise with coordinates and sales, for a map."""
    return reports.franchise_map(_layers(spark, source_dir).franchise_scorecard)


def franchise_ranking_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best franchise rows by dense revenue rank."""
    return reports.franchise_ranking(_layers(spark, source_dir).franchise_scorecard)


def country_mix_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Franchise-country mix with revenue share, highest revenue first."""
    return reports.by_country(_layers(spark, source_dir).country_sales)


def sentiment_distribution_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews per sentiment label (four display rows); unscored reviews left out."""
    return reports.sentiment_distribution(_layers(spark, source_dir).franchise_sentiment)


def franchise_sentiment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every reviewed franchise by negative share, then review count."""
    return reports.sentiment_by_franchise(_layers(spark, source_dir).franchise_sentiment)


def worst_sentiment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten franchises with the highest negative share among those with 3+ reviews."""
    return reports.sentiment_worst(_layers(spark, source_dir).franchise_sentiment)


def top_customers_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifteen best customer rows by dense revenue rank."""
    return reports.top_customers(_layers(spark, source_dir).customer_value)


# silver tables, batch form

def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed customers: typed key, trimmed text, full name, standardized country."""
    return _layers(spark, source_dir).customers


def silver_franchises(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed franchises: typed keys, trimmed and renamed text, standardized country."""
    return _layers(spark, source_dir).franchises


def silver_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, cleaned and enriched sales without card numbers."""
    return _layers(spark, source_dir).transactions


def silver_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-empty reviews with date parts and a sentiment label."""
    return _layers(spark, source_dir).reviews


# reviews scored by a model of the user's own

def silver_reviews_with_model(spark: SparkSession, source_dir: str, model=None) -> DataFrame:
    """Scored reviews labelled by a user-supplied pandas model instead of the default.

    Without ``model`` the example :class:`EmojiAwareModel` is used.
    """
    from ovenflow.plans.custom_scoring import EmojiAwareModel

    return BatchLayers.over(spark, source_dir, scorer=model or EmojiAwareModel()).reviews


# analytics

def country_spelling_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw country spelling per dimension with its standardized value and rows."""
    layers = _layers(spark, source_dir)
    return analytics.country_spellings(layers.raw("sales_franchises"), layers.raw("sales_customers"))


def weekday_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, units, revenue and average ticket per weekday (UTC)."""
    return analytics.revenue_by_weekday(_layers(spark, source_dir).transactions)


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, units, revenue and distinct buyers per month, oldest first."""
    return analytics.revenue_by_month(_layers(spark, source_dir).transactions)


def franchise_product_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per franchise and product: sales and the product's percent of the franchise."""
    return analytics.franchise_product_mix(_layers(spark, source_dir).transactions)


def payment_mix_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per franchise country and payment method."""
    return analytics.payment_mix_by_country(_layers(spark, source_dir).transactions)


def customer_country_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by the buyer's standardized country with its share."""
    return analytics.customer_country_revenue(_layers(spark, source_dir).transactions)


def cross_border_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales where buyer and franchise countries differ, per country pair."""
    return analytics.cross_border_sales(_layers(spark, source_dir).transactions)


def unmatched_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per franchise or customer id without a dimension row."""
    layers = _layers(spark, source_dir)
    return analytics.unmatched_references(layers.transactions, layers.franchises, layers.customers)


def duplicate_sale_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale ids occurring more than once: re-deliveries versus reused ids."""
    return analytics.duplicate_sale_ids(_layers(spark, source_dir).raw("sales_transactions"))


def duplicate_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension keys with several raw rows and the sales each would repeat."""
    layers = _layers(spark, source_dir)
    return analytics.duplicate_dimension_keys(
        layers.raw("sales_franchises"), layers.raw("sales_customers"), layers.raw("sales_transactions")
    )


def price_total_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product, kept sales charged differently from quantity times list price."""
    return analytics.price_total_mismatch(_layers(spark, source_dir).transactions)


def coordinate_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Franchise rows with missing or out-of-range coordinates."""
    return analytics.coordinate_issues(_layers(spark, source_dir).franchises)


def review_text_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per franchise: raw reviews missing, empty, kept for scoring or very long."""
    return analytics.review_text_profile(_layers(spark, source_dir).raw("media_customer_reviews"))


def monthly_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scored reviews per month and sentiment label."""
    return analytics.monthly_sentiment(_layers(spark, source_dir).reviews)


def sentiment_vs_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each franchise's sales beside its review sentiment."""
    layers = _layers(spark, source_dir)
    return analytics.sentiment_vs_revenue(layers.franchise_scorecard, layers.franchise_sentiment)


def supplier_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of the franchises each supplier serves."""
    layers = _layers(spark, source_dir)
    return analytics.supplier_revenue(layers.transactions, layers.franchises, layers.raw("sales_suppliers"))


def approx_customers_by_franchise(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct buyers per franchise (2% sketch)."""
    return analytics.approx_customers_by_franchise(_layers(spark, source_dir).transactions)


def approx_customers_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct buyers per day (2% sketch)."""
    return analytics.approx_customers_by_day(_layers(spark, source_dir).transactions)


def approx_ticket_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile ticket per franchise country."""
    return analytics.approx_ticket_quantiles(_layers(spark, source_dir).transactions)


# quality and audits over batch layers

def rule_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass and fail counts of all fifteen silver rules, computed in batch."""
    return audits.rule_metrics(_layers(spark, source_dir))


def kept_dropped_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows checked, kept and dropped by the drop rules per silver table (batch)."""
    return audits.kept_dropped_balance(_layers(spark, source_dir))


def sentiment_bucket_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five sentiment buckets of the franchise mart add up to its totals."""
    return audits.sentiment_buckets(_layers(spark, source_dir).franchise_sentiment)


def hourly_sales_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, units, revenue and average ticket per UTC hour of the day."""
    return analytics.hourly_sales_profile(_layers(spark, source_dir).transactions)


def product_monthly_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product and month: sales and the range of list prices."""
    return analytics.product_monthly_prices(_layers(spark, source_dir).transactions)


def repeat_customers_by_franchise(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per franchise: buyers, repeat buyers and their percent."""
    return analytics.repeat_customers_by_franchise(_layers(spark, source_dir).transactions)


def dropped_row_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows removed from the silver tables, per table and combination of failed drop rules."""
    return audits.dropped_row_reasons(_layers(spark, source_dir))
