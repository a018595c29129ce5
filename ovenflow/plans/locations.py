"""Which shops lie close together, and whether they share their customers.

Points on the globe are compared as points in space, in metres from its centre, so neither the
poles nor the date line need care. Space is cut into cubes of several sizes, each four times
as wide as the last. The smallest size at which a shop finds another one in its own or an
adjoining cube bounds the distance to the nearest, so only the cubes of the next size have to
be searched. Near shops are searched for in small cubes and remote ones in large cubes, and no
two lists of shops are ever paired as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenflow.functions.money import count_percent
from ovenflow.operators.quality import FRANCHISE_RULES
from ovenflow.plans.layers import BatchLayers

EARTH_RADIUS_METRES = 6_371_000.0
SMALLEST_CUBE_METRES = 2.0
#: The largest cubes are wider than the globe.
CUBE_SIZES = 14

_AXES = ("x", "y", "z")


def _in_space(points: DataFrame) -> DataFrame:
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    x, y, z = F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude)
    return points.withColumns({axis: value * EARTH_RADIUS_METRES for axis, value in zip(_AXES, (x, y, z))})


def _cubes(points: DataFrame, sizes: Column, reach: int) -> DataFrame:
    """A row for each cube, of the given sizes, that holds a point or is within ``reach`` cubes of it."""
    sized = points.withColumn("size", F.explode(sizes))
    width = SMALLEST_CUBE_METRES * F.pow(F.lit(4.0), "size")
    for axis in _AXES:
        at = F.floor(F.col(axis) / width)
        sized = sized.withColumn(f"cube_{axis}", F.explode(F.sequence(at - reach, at + reach)) if reach else at)
    return sized


def _metres(latitude: str, longitude: str, other_latitude: str, other_longitude: str) -> Column:
    """The great-circle distance; below one metre it counts as none."""
    half = lambda one, other: F.pow(F.sin((F.radians(other) - F.radians(one)) / 2), 2)
    share = half(latitude, other_latitude) + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * half(longitude, other_longitude)
    metres = 2 * EARTH_RADIUS_METRES * F.asin(F.sqrt(F.least(share, F.lit(1.0))))
    return F.when(metres < 1, 0.0).otherwise(metres)


def nearest_shops(franchises: DataFrame) -> DataFrame:
    """Each shop's nearest other shop, as ``neighbour_id``, and its distance in km.

    A shop may have several locations; the closest ones count. Of shops at most one metre
    farther than the nearest, the smallest id is taken. Rows with invalid coordinates are left
    out, and so are shops that have none to compare with.
    """
    valid = next(rule for rule in FRANCHISE_RULES if rule.name == "valid_coordinates")
    located = franchises.where(valid.passes() & F.col("franchise_id").isNotNull()).select("franchise_id", "latitude", "longitude").distinct()
    shops = _in_space(located)
    # Of shops at one point, the two smallest ids are enough: one of them is another shop than the one that asks.
    lowest = located.groupBy("latitude", "longitude").agg(F.min("franchise_id").alias("first"))
    second = located.join(lowest, ["latitude", "longitude"]).groupBy("latitude", "longitude").agg(
        F.min("first").alias("first"), F.min(F.when(F.col("franchise_id") > F.col("first"), F.col("franchise_id"))).alias("second")
    )
    points = _in_space(second.select("latitude", "longitude", F.array_compact(F.array("first", "second")).alias("ids")))

    cube = ["size", *(f"cube_{axis}" for axis in _AXES)]
    every_size = F.sequence(F.lit(0), F.lit(CUBE_SIZES - 1))
    held = _cubes(shops, every_size, 0).groupBy(cube).agg(F.min("franchise_id").alias("least"), F.max("franchise_id").alias("greatest"))
    met = _cubes(shops, every_size, 1).join(held, cube).where("least <> franchise_id or greatest <> franchise_id")
    # Two points in adjoining cubes are less than four cubes apart, so cubes of the next size reach that far.
    searched = met.groupBy("franchise_id", "latitude", "longitude", *_AXES).agg((F.min("size") + 1).alias("next"))

    others = _cubes(points, F.sequence(F.lit(1), F.lit(CUBE_SIZES)), 0).select(
        *cube, F.col("latitude").alias("other_latitude"), F.col("longitude").alias("other_longitude"), F.explode("ids").alias("neighbour_id")
    )
    pairs = _cubes(searched, F.array("next"), 1).join(others, cube).where("neighbour_id <> franchise_id")
    metres = _metres("latitude", "longitude", "other_latitude", "other_longitude")
    near = pairs.groupBy("franchise_id", "neighbour_id").agg(F.min(metres).alias("metres"))
    nearest = near.groupBy("franchise_id").agg(F.min("metres").alias("least"))
    tied = near.join(nearest, "franchise_id").where("metres <= least + 1")
    return tied.groupBy("franchise_id").agg(F.min(F.struct("neighbour_id", "metres")).alias("n")).select("franchise_id", "n.neighbour_id", (F.col("n.metres") / 1000).alias("distance_km"))


def with_shared_customers(neighbours: DataFrame, sales: DataFrame) -> DataFrame:
    """How many customers of each shop also buy at its neighbour."""
    bought = sales.where("franchise_id is not null and customer_id is not null").select("franchise_id", "customer_id").distinct()
    there = bought.select(F.col("franchise_id").alias("neighbour_id"), "customer_id", F.lit(1).alias("shared"))
    counts = neighbours.join(bought, "franchise_id").join(there, ["neighbour_id", "customer_id"], "left").groupBy("franchise_id").agg(
        F.count("*").alias("customers"), F.count("shared").alias("shared_customers")
    )
    known = neighbours.join(counts, "franchise_id", "left").fillna(0, ["customers", "shared_customers"])
    return known.withColumn("shared_pct", count_percent(F.col("shared_customers"), F.col("customers")))


def franchise_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per shop, the nearest other one and the customers they share: where shops compete, and where there is room."""
    layers = BatchLayers.over(spark, source_dir)
    return with_shared_customers(nearest_shops(layers.franchises), layers.transactions)
