"""Sales marts brought up to date from new sales alone.

Orders, units, revenue and dates of a mart's rows add up over deliveries, so new sales are
summed by themselves and merged with the stored mart. Distinct counts don't add up: a buyer
of today may have bought before. Each counted value is therefore stored once with its key,
and new sales raise a count by the pairs that weren't known yet. Shares, means and ranks are
computed anew from the merged rows. However sales are split into deliveries, the mart is the
same as one built from all sales.

What a mart covers is recorded together with its folder: the version of the sales table, its
last batch, and the folders of pairs. A run that fails leaves no record, so the next one
starts from the same point and counts no sale twice.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ovenflow.plans.gold import SalesMart
from ovenflow.sources.tables import read_stored
from ovenflow.streaming.writer import COMPRESSION

#: Folders of pairs a mart may gather before they are merged into one.
MAX_PAIR_FOLDERS = 24

#: New sales whose customers are sent to every executor, to pick there what is stored about them, less than 100 bytes each; more meet all that is stored by a shuffle.
MAX_BROADCAST_SALES = 2_000_000

MEASURES = ("total_orders", "total_units", "total_revenue")


def null_safe_match(left: DataFrame, right: DataFrame, columns: list[str]):
    """Whether all ``columns`` are equal on both sides, nulls included."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def covered_by(inputs: str | None, generation: int, mart: SalesMart) -> dict | None:
    """What a recorded mart covers, if it was built from this generation of the sales table and keeps its values in today's form."""
    covered = json.loads(inputs) if inputs and inputs.startswith("{") else None
    return covered if covered and covered["generation"] == generation and covered.get("sets", False) == mart.sets else None


def _sharing(known: DataFrame, new: DataFrame, column: str) -> DataFrame:
    """The ``known`` rows whose ``column`` has a value that ``new`` rows have too; they stay where they are."""
    values = new.select(F.col(column).alias("_value")).distinct()
    return known.join(F.broadcast(values), known[column].eqNullSafe(values["_value"]), "left_semi")


def _new_pairs(spark: SparkSession, mart: SalesMart, keyed: DataFrame, folders: list[str], merge: bool, new_folder: str, few: bool) -> list[DataFrame]:
    """Stores each counted value that is new to its key as a row of its own; returns them, to be counted."""
    keys, parts = list(mart.keys.values()), []
    for name, counted in mart.distinct.items():
        pairs = keyed.select(*keys, F.col(f"_sale.{counted}").alias("_counted")).where("_counted is not null").distinct()
        schema: StructType = pairs.schema
        if folders:
            known = spark.read.schema(schema).parquet(*[f"{folder}/{name}" for folder in folders])
            near = _sharing(known, keyed.select(F.col(f"_sale.{counted}").alias("_counted")), "_counted") if few else known
            pairs = pairs.join(near, null_safe_match(pairs, near, pairs.columns), "left_anti")
        new = pairs.withColumn("_new", F.lit(True))
        if merge:
            new = new.unionByName(known.withColumn("_new", F.lit(False)))
        new.write.option("compression", COMPRESSION).parquet(f"{new_folder}/{name}")
        parts.append(read_stored(spark, f"{new_folder}/{name}", new.schema).where("_new").select(*keys, F.lit(1).alias(name)))
    return parts


def _new_sets(spark: SparkSession, mart: SalesMart, measured: DataFrame, folders: list[str], merge: bool, new_folder: str, few: bool) -> DataFrame:
    """Stores the new values of each key as sets, beside its sums; returns the sums and the sets' sizes.

    So sales are shuffled once for sums and counts alike.
    """
    keys, names = list(mart.keys.values()), list(mart.distinct)
    new = measured.groupBy(*keys).agg(*_sums(mart), *[F.collect_set(f"_{name}").alias(f"_{name}") for name in names]).withColumn("_new", F.lit(True))
    schema = new.schema
    if folders:
        stored = spark.read.schema(schema).parquet(*folders)
        if few and not merge:  # a merged folder takes all that is stored
            stored = _sharing(stored, measured, keys[0])
        known = stored.groupBy(*keys).agg(*[F.flatten(F.collect_list(f"_{name}")).alias(f"_{name}") for name in names])
        unseen = [F.when(known[f"_{name}"].isNull(), new[f"_{name}"]).otherwise(F.array_except(new[f"_{name}"], known[f"_{name}"])).alias(f"_{name}") for name in names]
        new = new.join(known, null_safe_match(new, known, keys), "left").select(*[new[c] for c in schema.names if c not in {f"_{name}" for name in names}], *unseen)
        if merge:
            new = new.unionByName(known.withColumn("_new", F.lit(False)), allowMissingColumns=True)
    new.write.option("compression", COMPRESSION).parquet(new_folder)
    found = read_stored(spark, new_folder, schema).where("_new")
    return found.select(*keys, *MEASURES, *mart.dates, *[F.size(f"_{name}").alias(name) for name in names])


def _sums(mart: SalesMart) -> list[Column]:
    return [
        F.sum("total_orders").alias("total_orders"), F.sum("total_units").alias("total_units"), F.sum("total_revenue").cast("decimal(20,2)").alias("total_revenue"),
        *(mart.date_range(mart.dates) if mart.dates else []),
    ]


def merged_mart(
    spark: SparkSession, mart: SalesMart, sales: DataFrame, stored: DataFrame | None, pair_folders: list[str], new_folder: str, cluster: tuple[str, ...] = (), few: bool = False
) -> tuple[DataFrame, list[str]]:
    """The mart after ``sales``, and the folders that then hold its counted values.

    ``stored`` is the mart before them, or None if it had no sales yet. New values go to ``new_folder``.
    With ``cluster``, some of the mart's keys, its rows come partitioned by ranges of these.
    ``few`` sales, at most :data:`MAX_BROADCAST_SALES`, shuffle only the stored values they may add to.
    """
    keys = list(mart.keys.values())
    keyed = sales.select(*[F.col(c).alias(a) for c, a in mart.keys.items()], F.struct("*").alias("_sale"))
    measured = keyed.select(
        *keys, F.lit(1).cast("bigint").alias("total_orders"), F.col("_sale.quantity").cast("bigint").alias("total_units"), F.col("_sale.total_price").alias("total_revenue"),
        *[F.col("_sale.transaction_date").alias(name) for name in mart.dates], *[F.col(f"_sale.{counted}").alias(f"_{name}") for name, counted in mart.distinct.items() if mart.sets],
    )
    merge = len(pair_folders) >= MAX_PAIR_FOLDERS
    if mart.sets:
        parts = [_new_sets(spark, mart, measured, pair_folders, merge, new_folder, few)]
    else:
        parts = [measured, *_new_pairs(spark, mart, keyed, pair_folders, merge, new_folder, few)]
    if stored is not None:
        parts.append(stored.select(*keys, *MEASURES, *mart.distinct, *mart.dates))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    if cluster:
        rows = rows.repartitionByRange(*cluster)  # grouping needs no further shuffle
    summary = rows.groupBy(*keys).agg(*_sums(mart), *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in mart.distinct])
    folders = [new_folder] if merge else [*pair_folders, new_folder]
    return mart.finish(summary), folders if mart.distinct else []
