"""Figures to run the jobs by: skew, late arrivals and the classifier's accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenflow.functions.calendar import utc_date
from ovenflow.functions.money import count_percent, percent_of
from ovenflow.functions.learned_sentiment import people_labels
from ovenflow.functions.sentiment import LABELS, with_sentiment
from ovenflow.plans.layers import BatchLayers
from ovenflow.plans.silver import learned_classifier
from ovenflow.sources.raw import sources_in

FLAGSHIP_FRANCHISE = 3000
CATERING_CUSTOMER = 100_000


def large_accounts_by_day(spark: SparkSession, source_dir: str, franchise_id: int = FLAGSHIP_FRANCHISE, customer_id: int = CATERING_CUSTOMER) -> DataFrame:
    """The flagship's and the catering customer's share of each day's orders and revenue.

    These two hold the most rows of any key, so their share tells how skewed joins on
    franchise and customer are.
    """
    measures = {}
    for name, own in (("total", F.lit(True)), ("flagship", F.col("franchise_id") == franchise_id), ("catering", F.col("customer_id") == customer_id)):
        revenue = F.sum(F.when(own, F.col("total_price"))).cast("decimal(20,2)")
        measures[f"{name}_orders"] = F.count_if(own)
        measures[f"{name}_revenue"] = F.coalesce(revenue, F.lit(0).cast("decimal(20,2)"))
    sales = BatchLayers.over(spark, source_dir).transactions
    days = sales.groupBy(F.col("transaction_date").alias("sale_date")).agg(*(value.alias(name) for name, value in measures.items()))
    columns = ["sale_date", "total_orders", "total_revenue"]
    for name in ("flagship", "catering"):
        columns += [
            f"{name}_orders",
            f"{name}_revenue",
            count_percent(F.col(f"{name}_orders"), F.col("total_orders")).alias(f"{name}_orders_pct"),
            percent_of(F.col(f"{name}_revenue"), F.col("total_revenue")).alias(f"{name}_revenue_pct"),
        ]
    return days.select(*columns)


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day of arrival, the sales of earlier days and how far back they reach.

    Shows how many past days' figures a refresh changes.
    """
    log = spark.read.parquet(f"{source_dir}/sales_deliveries.parquet")
    day = lambda name: utc_date(F.col(name), log.schema[name].dataType)
    rows = log.select(day("delivered_at").alias("arrival_date"), day("dateTime").alias("sale_date"))
    late = F.col("sale_date") < F.col("arrival_date")
    days = F.when(late, F.datediff("arrival_date", "sale_date"))
    return rows.groupBy("arrival_date").agg(
        F.count("*").alias("deliveries"),
        F.count_if(late).alias("late_sales"),
        F.count_distinct(F.when(late, F.col("sale_date"))).alias("changed_days"),
        F.min(F.when(late, F.col("sale_date"))).alias("oldest_sale_date"),
        F.max(days).alias("max_days_late"),
        F.avg(days).alias("avg_days_late"),
    )


def classifier_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recall and precision of each sentiment label on hand-labelled reviews kept for testing.

    The classifier is the one that scores reviews; it has learned from the other labelled ones.
    """
    people = people_labels(spark.read.parquet(f"{source_dir}/labelled_reviews.parquet").where("split = 'test'"))
    model = learned_classifier(spark, sources_in(source_dir))
    guessed = model.label(people, "text", "guess") if model else with_sentiment(people, "text", "guess")
    pairs = guessed.groupBy("label", "guess").count()
    measures = []
    for label in LABELS:
        said, guessed = F.col("label") == label, F.col("guess") == label
        total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("count"))), F.lit(0))
        measures.append(F.struct(F.lit(label).alias("sentiment"), total(said).alias("reviews"), total(guessed).alias("predicted"), total(said & guessed).alias("correct")))
    rows = pairs.agg(F.array(*measures).alias("labels")).select(F.inline("labels"))
    return rows.select(
        "*", count_percent(F.col("correct"), F.col("reviews")).alias("recall_pct"), count_percent(F.col("correct"), F.col("predicted")).alias("precision_pct")
    )
