"""Analytical and data-profiling questions beyond the dashboard.

Each function takes the DataFrames it needs and returns a lazy DataFrame. Large
inputs are always aggregated before they are joined, so hot franchises and
customers reach a join as one pre-aggregated row each.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenflow.functions.money import count_percent, percent_of
from ovenflow.functions.text import standardize_country, trim_spaces
from ovenflow.operators.measures import distinct_count, sales_aggregates, with_avg_ticket
from ovenflow.operators.shares import with_percent_of_total

# 2^13 registers: a standard error of 1.2%, and nearly exact counts of small groups.
SKETCH_BITS = 13
# Rank accuracy of the quantile sketches (error about 1/accuracy of the group size).
QUANTILE_ACCURACY = 10_000
LONG_REVIEW_CHARS = 2_000


def country_spellings(franchises_raw: DataFrame, customers_raw: DataFrame) -> DataFrame:
    """Every raw country spelling per dimension with its standardized value and row count."""

    def spellings(df: DataFrame, source: str) -> DataFrame:
        return df.groupBy(F.col("country").alias("raw_country")).agg(
            F.count(F.lit(1)).alias("row_count")
        ).select(
            F.lit(source).alias("source"),
            "raw_country",
            standardize_country(F.col("raw_country")).alias("country"),
            "row_count",
        )

    return spellings(franchises_raw, "franchises").unionByName(spellings(customers_raw, "customers"))


def revenue_by_weekday(tx: DataFrame) -> DataFrame:
    grouped = tx.groupBy(F.col("transaction_day_of_week").alias("day_of_week")).agg(*sales_aggregates())
    return with_avg_ticket(grouped).select(
        "day_of_week", "total_orders", "total_units", "total_revenue", "avg_ticket"
    )


def revenue_by_month(tx: DataFrame) -> DataFrame:
    return (
        tx.groupBy(F.col("transaction_year_month").alias("year_month"))
        .agg(*sales_aggregates(), distinct_count("customer_id").alias("unique_customers"))
        .orderBy(F.col("year_month").asc_nulls_first())
    )


def franchise_product_mix(tx: DataFrame) -> DataFrame:
    """Per franchise and product, with the product's percent of that franchise's revenue."""
    grouped = tx.groupBy("franchise_id", "product").agg(*sales_aggregates())
    franchise_total = F.sum("total_revenue").over(Window.partitionBy("franchise_id"))
    return grouped.select(
        "franchise_id", "product", "total_orders", "total_units", "total_revenue",
        percent_of(F.col("total_revenue"), franchise_total).alias("pct_of_franchise"),
    )


def payment_mix_by_country(tx: DataFrame) -> DataFrame:
    return tx.groupBy(F.col("franchise_country").alias("country"), "payment_method").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_price").cast("decimal(20,2)").alias("total_revenue"),
    )


def customer_country_revenue(tx: DataFrame) -> DataFrame:
    grouped = tx.groupBy("customer_country").agg(
        distinct_count("customer_id").alias("buying_customers"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_price").cast("decimal(20,2)").alias("total_revenue"),
    )
    return with_percent_of_total(grouped, "total_revenue", "revenue_pct")


def cross_border_sales(tx: DataFrame) -> DataFrame:
    return (
        tx.where(
            F.col("customer_country").isNotNull()
            & F.col("franchise_country").isNotNull()
            & (F.col("customer_country") != F.col("franchise_country"))
        )
        .groupBy("customer_country", "franchise_country")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("total_price").cast("decimal(20,2)").alias("total_revenue"),
            distinct_count("customer_id").alias("buying_customers"),
        )
    )


def unmatched_references(tx: DataFrame, franchises: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales per franchise or customer id that has no silver dimension row.

    Sales are first summed per id, so each id meets the anti-join as one row.
    """

    def missing(kind: str, key: str, dim: DataFrame) -> DataFrame:
        per_id = tx.groupBy(key).agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("total_price").cast("decimal(20,2)").alias("total_revenue"),
        )
        keys = dim.select(key).where(F.col(key).isNotNull()).distinct()
        return per_id.join(keys, key, "left_anti").select(
            F.lit(kind).alias("kind"), F.col(key).alias("ref_id"), "total_orders", "total_revenue"
        )

    return missing("franchise", "franchise_id", franchises).unionByName(
        missing("customer", "customer_id", customers)
    )


def _repeats(df: DataFrame, key: str) -> DataFrame:
    """Per non-null key with two or more rows: row_count and distinct_rows (nulls equal)."""
    per_row = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(key)
        .agg(F.sum("_n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") >= 2)
    )


def duplicate_sale_ids(sales_raw: DataFrame) -> DataFrame:
    return _repeats(sales_raw, "transactionID").withColumnRenamed("transactionID", "transaction_id")


def duplicate_dimension_keys(
    franchises_raw: DataFrame, customers_raw: DataFrame, sales_raw: DataFrame
) -> DataFrame:
    def repeated(dim: DataFrame, dim_key: str, sales_key: str, label: str) -> DataFrame:
        sales = sales_raw.groupBy(F.col(sales_key).alias(dim_key)).agg(F.count(F.lit(1)).alias("sales_rows"))
        return _repeats(dim, dim_key).join(sales, dim_key, "left").select(
            F.lit(label).alias("dimension"),
            F.col(dim_key).alias("key_id"),
            "row_count",
            "distinct_rows",
            F.coalesce("sales_rows", F.lit(0)).cast("bigint").alias("sales_rows"),
        )

    return repeated(franchises_raw, "franchiseID", "franchiseID", "franchises").unionByName(
        repeated(customers_raw, "customerID", "customerID", "customers")
    )


def price_total_mismatch(tx: DataFrame) -> DataFrame:
    listed = F.col("quantity") * F.col("unit_price")
    return (
        tx.where(F.col("unit_price").isNotNull() & (listed != F.col("total_price")))
        .groupBy("product")
        .agg(
            F.count(F.lit(1)).alias("mismatch_rows"),
            F.sum(listed).cast("decimal(31,2)").alias("list_value"),
            F.sum("total_price").cast("decimal(20,2)").alias("charged"),
        )
        .withColumn("difference", (F.col("charged") - F.col("list_value")).cast("decimal(32,2)"))
    )


def coordinate_issues(franchises: DataFrame) -> DataFrame:
    lat_ok = F.col("latitude").between(-90, 90)
    lon_ok = F.col("longitude").between(-180, 180)
    issue = (
        F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("missing"))
        .when(~lat_ok & ~lon_ok, F.lit("both"))
        .when(~lat_ok, F.lit("latitude"))
        .otherwise(F.lit("longitude"))
    )
    return (
        franchises.where(~F.coalesce(lat_ok & lon_ok, F.lit(False)))
        .select("franchise_id", "franchise_name", "latitude", "longitude")
        .distinct()
        .withColumn("issue", issue)
    )


def review_text_profile(reviews_raw: DataFrame) -> DataFrame:
    text = F.col("review")
    empty = text.isNotNull() & (F.length(trim_spaces(text)) == 0)
    return reviews_raw.groupBy(F.col("franchiseID").alias("franchise_id")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(text.isNull()).alias("null_text"),
        F.count_if(empty).alias("empty_text"),
        F.count_if(text.isNotNull() & ~empty).alias("scored_rows"),
        F.count_if(F.length(text) > LONG_REVIEW_CHARS).alias("long_text"),
    )


def monthly_sentiment(reviews: DataFrame) -> DataFrame:
    label = F.col("sentiment")
    return reviews.groupBy("review_year", "review_month").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        *[F.count_if(label == l).alias(l) for l in ("positive", "negative", "neutral", "mixed")],
        F.count_if(label.isNull()).alias("unscored"),
    )


def sentiment_vs_revenue(scorecard: DataFrame, sentiment: DataFrame) -> DataFrame:
    sales = scorecard.where(F.col("franchise_id").isNotNull()).groupBy("franchise_id").agg(
        F.sum("total_revenue").cast("decimal(30,2)").alias("total_revenue"),
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        F.min("franchise_name").alias("franchise_name"),
    )
    tone = sentiment.where(F.col("franchise_id").isNotNull()).groupBy("franchise_id").agg(
        F.sum("total_reviews").cast("bigint").alias("total_reviews"),
        F.sum("negative_reviews").cast("bigint").alias("negative_reviews"),
    )
    return sales.join(tone, "franchise_id").select(
        "franchise_id", "franchise_name", "total_revenue", "total_orders", "total_reviews",
        "negative_reviews",
        count_percent(F.col("negative_reviews"), F.col("total_reviews")).alias("negative_pct"),
    )


def supplier_revenue(tx: DataFrame, franchises: DataFrame, suppliers_raw: DataFrame) -> DataFrame:
    """Revenue of the franchises each supplier serves, with the supplier's name."""
    served = (
        franchises.where(F.col("supplier_id").isNotNull())
        .select("supplier_id", "franchise_id")
        .distinct()
    )
    revenue = tx.groupBy("franchise_id").agg(F.sum("total_price").alias("_revenue"))
    per_supplier = (
        served.join(revenue, "franchise_id", "left")
        .groupBy("supplier_id")
        .agg(
            distinct_count("franchise_id").alias("franchises"),
            F.sum("_revenue").cast("decimal(20,2)").alias("total_revenue"),
        )
    )
    names = suppliers_raw.groupBy(F.col("supplierID").alias("supplier_id")).agg(
        F.min(trim_spaces("name")).alias("supplier_name"),
        F.min("ingredient").alias("ingredient"),
    )
    return per_supplier.join(names, "supplier_id", "left").select(
        "supplier_id", "supplier_name", "ingredient", "franchises", "total_revenue"
    )


def approx_customers_by_franchise(tx: DataFrame) -> DataFrame:
    return tx.groupBy("franchise_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", SKETCH_BITS)).alias("approx_customers"),
    )


def approx_customers_by_day(tx: DataFrame) -> DataFrame:
    return tx.groupBy(F.col("transaction_date").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", SKETCH_BITS)).alias("approx_customers"),
    )


def approx_ticket_quantiles(tx: DataFrame) -> DataFrame:
    q = F.percentile_approx("total_price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        tx.groupBy(F.col("franchise_country").alias("country"))
        .agg(F.count(F.lit(1)).alias("total_orders"), q.alias("_q"))
        .select(
            "country",
            "total_orders",
            F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
            F.col("_q")[2].cast("decimal(10,2)").alias("p99"),
        )
    )


def sales_by_day(tx: DataFrame) -> DataFrame:
    """Orders and revenue per sale date, the null date included."""
    return tx.groupBy(F.col("transaction_date").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_price").cast("decimal(20,2)").alias("total_revenue"),
    )


def hourly_sales_profile(tx: DataFrame) -> DataFrame:
    """Orders, units, revenue and average ticket per UTC hour of the day.

    Staffing and baking plans follow the daily rhythm of orders; the hour is taken
    from the sale instant in UTC, independent of the session time zone.
    """
    micros = F.unix_micros("transaction_ts")
    hour = F.pmod(micros, F.lit(86_400_000_000)) / F.lit(3_600_000_000)
    grouped = tx.groupBy(F.floor(hour).cast("int").alias("hour_utc")).agg(*sales_aggregates())
    return with_avg_ticket(grouped).select(
        "hour_utc", "total_orders", "total_units", "total_revenue", "avg_ticket"
    )


def product_monthly_prices(tx: DataFrame) -> DataFrame:
    """Per product and month: orders, units, revenue and the range of list prices.

    A product whose price changed within the data shows a new price band from the
    month of the change; seasonal products only appear in the months they sell.
    """
    return tx.groupBy("product", F.col("transaction_year_month").alias("year_month")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_units"),
        F.sum("total_price").cast("decimal(20,2)").alias("total_revenue"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
        distinct_count("unit_price").alias("distinct_unit_prices"),
    )


def repeat_customers_by_franchise(tx: DataFrame) -> DataFrame:
    """Per franchise: buying customers, those who bought there more than once, and their percent.

    Orders are first counted per (franchise, customer) with map-side combining, so a
    catering account with thousands of orders reaches the second step as one row.
    """
    per_pair = (
        tx.where(F.col("customer_id").isNotNull())
        .groupBy("franchise_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("_orders"))
    )
    counts = per_pair.groupBy("franchise_id").agg(
        F.count(F.lit(1)).alias("buying_customers"),
        F.count_if(F.col("_orders") >= 2).alias("repeat_customers"),
    )
    return counts.select(
        "franchise_id", "buying_customers", "repeat_customers",
        count_percent(F.col("repeat_customers"), F.col("buying_customers")).alias("repeat_pct"),
    )
