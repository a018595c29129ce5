"""Global dense ranking and top-k without funnelling rows into one partition.

``Window.orderBy`` with no partition key moves every row to a single task. Here distinct
values fall into buckets that only their size decides, each about 1% wide. They are ranked
inside their bucket, and the number of values in all higher buckets is added. The ranks are
then joined to the rows, so rows that share a value never have to meet in one task. There
are at most some thousand buckets, whatever the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenflow.sources.tables import shared_scratch_root


def _bucket(measure: str) -> Column:
    """Grows with the value; null, which ranks last, is below all."""
    value = F.col(measure).cast("double")
    return F.coalesce((F.signum(value) * F.floor(F.log1p(F.abs(value)) * 100)).cast("int"), F.lit(-(1 << 30)))


def dense_rank_desc(df: DataFrame, measure: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``: 1 + the number of distinct ``measure`` values greater than this row's.

    Nulls rank after every value, as in ``dense_rank`` over a descending order. The rows
    are stored in the shared checkpoint folder first, so what they are made from is read
    and aggregated once.
    """
    shared_scratch_root(df.sparkSession)
    rows = df.checkpoint()
    values = rows.select(F.col(measure).alias("_value")).distinct().withColumn("_bucket", _bucket("_value"))
    sizes = values.groupBy("_bucket").agg(F.count("*").alias("_n"))
    higher = Window.orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_offset"))
    inside = F.row_number().over(Window.partitionBy("_bucket").orderBy(F.col("_value").desc_nulls_last()))
    ranks = values.withColumn("_inside", inside).join(offsets, "_bucket").select("_value", (F.col("_offset") + F.col("_inside")).cast("int").alias(rank_col))
    return rows.join(ranks, rows[measure].eqNullSafe(ranks["_value"])).select(*df.columns, rank_col)


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """First ``k`` rows in ``order``; Spark keeps a k-row heap per task, then merges."""
    return df.orderBy(*order).limit(k)
