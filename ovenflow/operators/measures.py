"""The sales measures shared by the sales marts.

``total_orders`` counts fact rows, ``total_units`` sums quantity, ``total_revenue`` is
the exact decimal sum of total_price and ``avg_ticket`` the exact mean ticket, rounded
half-up to 6 places and then to 2. Each is a plain aggregate, so Spark combines them
map-side before the shuffle and a hot franchise or customer costs one partial row
per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenflow.functions.money import mean_amount


def sales_aggregates() -> list[Column]:
    """Aggregate expressions for orders, units and revenue."""
    return [
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_units"),
        F.sum("total_price").cast("decimal(20,2)").alias("total_revenue"),
    ]


def with_avg_ticket(df: DataFrame) -> DataFrame:
    """Add avg_ticket from total_revenue and total_orders."""
    return df.withColumn("avg_ticket", mean_amount(F.col("total_revenue"), F.col("total_orders")))


def distinct_count(col: str) -> Column:
    """Exact number of distinct non-null values."""
    return F.count_distinct(F.col(col))
