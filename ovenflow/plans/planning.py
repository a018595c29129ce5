"""Questions about customers' loyalty, inflated revenue and the days ahead."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenflow.functions.money import count_percent, to_money
from ovenflow.operators.quality import TRANSACTION_RULES, enforce
from ovenflow.plans.layers import BatchLayers


def retention_by_cohort(sales: DataFrame) -> DataFrame:
    """How many customers come back, by month of first purchase and months since, and what they spend.

    A customer is an id, whatever name its sales carry. Sales without customer or date don't
    count. Sales are read once and summed up by customer and month before anything else.
    """
    month = (F.year("transaction_date") * 12 + F.month("transaction_date") - 1).alias("month")
    monthly = sales.where("customer_id is not null and transaction_date is not null").groupBy("customer_id", month).agg(F.sum("total_price").alias("revenue"))
    cohorts = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    active = cohorts.groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(
        F.count("*").alias("active_customers"), F.sum("revenue").cast("decimal(20,2)").alias("total_revenue")
    )
    # All customers of a cohort bought in its own month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    label = F.date_format(F.make_date(F.expr("cast(cohort div 12 as int)"), (F.col("cohort") % 12 + 1).cast("int"), F.lit(1)), "yyyy-MM")
    return active.withColumn("cohort_customers", size).select(
        label.alias("cohort_month"), F.col("months_since").cast("int"), "cohort_customers", "active_customers",
        count_percent(F.col("active_customers"), F.col("cohort_customers")).alias("retention_pct"), "total_revenue",
    )


def revenue_overstatement(raw_sales: DataFrame, franchises: DataFrame, customers: DataFrame) -> DataFrame:
    """Per franchise, the reported orders and revenue beside those of each sale counted once.

    A sale is reported too often if it was delivered again, all columns equal, or if its
    franchise or customer id has several dimension rows, each of which repeats it. Neither is
    acted out: equal sales are counted together, and only the number of dimension rows of an
    id is joined.
    """
    typed = raw_sales.groupBy(*raw_sales.columns).agg(F.count("*").alias("deliveries")).select(
        F.col("transactionID").cast("bigint").alias("transaction_id"), F.col("franchiseID").cast("bigint").alias("franchise_id"),
        F.col("customerID").cast("bigint").alias("customer_id"), F.col("quantity").cast("int").alias("quantity"),
        to_money(F.col("totalPrice")).alias("total_price"), "deliveries",
    )
    occurring = lambda dimension, key: dimension.groupBy(key).agg(F.count("*").alias(f"{key}_rows"))
    kept = enforce(typed, TRANSACTION_RULES).join(occurring(franchises, "franchise_id"), "franchise_id", "left").join(occurring(customers, "customer_id"), "customer_id", "left")
    repeats = F.coalesce("franchise_id_rows", F.lit(1)) * F.coalesce("customer_id_rows", F.lit(1))
    times = {"reported": F.col("deliveries") * repeats, "true": F.lit(1), "redelivered": F.col("deliveries") - 1, "multiplied": F.col("deliveries") * (repeats - 1)}
    measures = []
    for name, n in times.items():
        measures += [F.sum(n).cast("bigint").alias(f"{name}_orders"), F.sum(F.col("total_price") * n.cast("bigint")).cast("decimal(20,2)").alias(f"{name}_revenue")]
    return kept.groupBy("franchise_id").agg(*measures)


#: After so many days a sale counts half as much for a forecast.
HALF_LIFE_DAYS = 28
#: The chain's weekly rhythm counts as much as so many weeks of a franchise's own.
RHYTHM_WEEKS = 20
FORECAST_DAYS = 14


def forecast_orders(sales: DataFrame, first_day: dt.date) -> DataFrame:
    """Each franchise's orders on the fourteen days from ``first_day``, as forecast and as they came.

    A franchise's own orders on the same weekday are averaged, recent weeks counting more, and
    drawn towards its daily mean under the weekly rhythm of the whole chain, which helps small
    shops. That gives ``expected_orders``. ``predicted_orders`` is the number that half of such
    days stay below, which is off by the fewest orders on average; it is a little lower. Only
    sales before ``first_day`` are used; franchises without any have no rows.
    Sales are read once, for orders per franchise and day.
    """
    daily = sales.where("franchise_id is not null and transaction_date is not null").groupBy("franchise_id", F.col("transaction_date").alias("sale_date")).agg(F.count("*").alias("orders"))
    start = F.lit(first_day)
    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    age = F.datediff(start, F.col("sale_date"))
    past = daily.where(F.col("sale_date") < start).withColumn("age", age).withColumn("turn", F.pmod(F.col("age") - 1, F.lit(7)) + 1)
    past = past.withColumn("weighted", F.col("orders") * F.pow(F.lit(decay), "age"))

    def days(oldest: Column, turn: Column | None = None) -> Column:
        """Weight of all days back to ``oldest``, or of every seventh one from ``turn`` on."""
        step, first = (1, F.lit(1)) if turn is None else (7, turn)
        count = F.greatest(F.lit(0), F.floor((oldest - first) / step) + 1)
        return F.pow(F.lit(decay), first) * (1 - F.pow(F.lit(decay**step), count)) / (1 - decay**step)

    # The chain's orders on each weekday, compared with its mean.
    chain = past.groupBy("turn").agg(F.sum("weighted").alias("weighted"), F.max("age").alias("oldest"))
    whole = Window.partitionBy(F.lit(0))
    rate = F.col("weighted") / days(F.max("oldest").over(whole), F.col("turn"))
    rhythm = chain.select("turn", rate.alias("rate")).select("turn", (F.col("rate") / (F.sum("rate").over(whole) / 7)).alias("factor"))

    own = past.groupBy("franchise_id").agg(
        F.sum("weighted").alias("weighted"), F.max("age").alias("oldest"), *[F.sum(F.when(F.col("turn") == n, F.col("weighted")).otherwise(0.0)).alias(f"turn{n}") for n in range(1, 8)]
    )
    ahead = own.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(FORECAST_DAYS - 1)))).withColumn("turn", 7 - F.col("ahead") % 7)
    on_weekday = F.get(F.array(*(f"turn{n}" for n in range(1, 8))), F.col("turn") - 1)
    usual = F.col("weighted") / days(F.col("oldest")) * F.coalesce("factor", F.lit(0.0))
    expected = (on_weekday + RHYTHM_WEEKS * usual) / (days(F.col("oldest"), F.col("turn")) + RHYTHM_WEEKS)
    forecast = ahead.join(rhythm, "turn", "left").select("franchise_id", F.date_add(start, F.col("ahead")).alias("sale_date"), expected.alias("expected_orders"))
    # The median of a Poisson distribution, by its mean.
    mean = F.col("expected_orders")
    median = F.when(mean < math.log(2), 0.0).otherwise(F.floor(mean + 1 / 3 - 0.02 / mean).cast("double"))
    return forecast.join(daily, ["franchise_id", "sale_date"], "left").select("franchise_id", "sale_date", F.coalesce("orders", F.lit(0)).alias("actual_orders"), median.alias("predicted_orders"), "expected_orders")


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of first purchase, the customers who come back in later months."""
    return retention_by_cohort(BatchLayers.over(spark, source_dir).transactions)


def overstatement_by_franchise(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each franchise's reported revenue comes from repeated sales."""
    layers = BatchLayers.over(spark, source_dir)
    return revenue_overstatement(layers.raw("sales_transactions"), layers.franchises, layers.customers)


def daily_order_forecast(spark: SparkSession, source_dir: str, first_day: dt.date = dt.date(2024, 7, 18)) -> DataFrame:
    """Each franchise's orders two weeks ahead, for baking and staffing."""
    return forecast_orders(BatchLayers.over(spark, source_dir).transactions, first_day).drop("expected_orders")
