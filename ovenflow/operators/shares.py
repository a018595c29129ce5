"""Share of a grand total, for results of few rows such as one per product or country."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenflow.functions.money import percent_of


def with_percent_of_total(df: DataFrame, measure: str, out_col: str) -> DataFrame:
    """Add ``out_col`` = 100 * measure / sum(measure), rounded half-up to 2 places.

    The total is a window over the aggregated rows, so the sales behind them are read once.
    """
    total = F.sum(measure).over(Window.partitionBy(F.lit(0)))
    return df.withColumn(out_col, percent_of(F.col(measure), total))
