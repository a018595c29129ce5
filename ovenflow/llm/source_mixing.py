"""Mixing of sources to target weights by entropy balancing.

A corpus should take a given number of words from each source, and stay as close to the
documents at hand as that allows. Of all rates (expected copies of a document) that meet the
sources' targets, those of highest entropy tilt exponentially with a document's size: the
odds of a copy are ``exp(tilt * size)``, one tilt for each source. The tilts are the maximum
of a concave dual function, which Newton's method finds; each iteration is one aggregation.

Rates depend on nothing but source and size, so all this runs over counts of documents by
source and size. Their rates are then rounded into whole copies, from large sizes to small.
What rounding one size leaves over is passed on to the next, so a source misses its target
by about half of a small document.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenflow.llm.common import materialized

#: Documents of one source and size that share out their copies among themselves.
_CELL_ROWS = 4096
#: Tasks that share the documents of one source and size when these get their copies.
_SPLITS = 32

#: Largest distance of the expected words from a target, as a share of the source's words.
_TOLERANCE = 1e-6


def cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Adds ``weight``: the given ones in turn, over the sources by code point, null last."""
    turn = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), turn % len(weights)))


def with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Adds ``target`` to ``source_size`` and ``weight``: the words to take from each source.

    They share ``share`` times all words by weight. None is above ``max_copies`` times its
    source's size; what is above is shared among the others by weight.
    """
    limit = max_copies * F.col("source_size").cast("double")
    everything = Window.partitionBy(F.lit(0))
    by_room = everything.orderBy(limit / F.col("weight"), F.col("source"))
    before = F.coalesce(F.sum(limit).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    # Words for each unit of weight if all sources before this one are full. It grows as long
    # as the next source fills up too, and falls behind that, so the highest one holds.
    level = (share * F.sum("source_size").over(everything) - before) / open_weight
    levels = sources.withColumn("level", level)
    return levels.withColumn("target", F.least(limit, F.max("level").over(everything) * F.col("weight"))).drop("level")


def _rate(max_copies: int) -> Column:
    """Copies of a document under its source's tilt; all that are allowed without one."""
    return F.when(F.col("tilt").isNull(), float(max_copies)).otherwise(max_copies / (1 + F.exp(-F.col("tilt") * F.col("relative_size"))))


def _tilts(classes: DataFrame, sources: DataFrame, max_copies: int) -> DataFrame:
    """The sources with the ``tilt`` that meets their target; null for those taken as often as allowed.

    From a tilt of zero, Newton's steps never pass the solution: the expected words grow with
    the tilt ever more slowly above zero, and fall ever more slowly below.
    """
    full = F.col("target") >= max_copies * F.col("source_size")
    state = materialized(sources.withColumn("tilt", F.when(~full, F.lit(0.0))))
    while True:
        words = F.col("n") * F.col("size") * _rate(max_copies)
        slope = words * F.col("relative_size") * (1 - _rate(max_copies) / max_copies)
        # Sums of decimals don't depend on the order of their rows, so reruns agree.
        exact_sum = lambda value: F.sum(value.cast("decimal(38,9)")).cast("double")
        sums = classes.join(state.where("tilt is not null"), "source_key").groupBy("source_key").agg(exact_sum(words).alias("words"), exact_sum(slope).alias("slope"))
        missing = F.col("target") - F.col("words")
        moves = state.join(sums, "source_key", "left").withColumn("move", F.when(F.abs(missing) > _TOLERANCE * F.col("source_size"), F.try_divide(missing, "slope")))
        state = materialized(moves.select(*sources.columns, (F.col("tilt") + F.coalesce("move", F.lit(0.0))).alias("tilt"), F.col("move").isNotNull().alias("moved")))
        if state.where("moved").isEmpty():
            return state.drop("moved")
        state = state.drop("moved")


def _whole_copies(max_copies: int):
    def run(sizes: pd.DataFrame) -> pd.DataFrame:
        owed, copies = 0.0, []
        sizes = sizes.sort_values("size", ascending=False)
        for size, n, rate in zip(sizes["size"], sizes["n"], sizes["rate"]):
            wanted = n * rate * size + owed
            copies.append(min(max(round(wanted / size), 0), max_copies * n) if size else n)
            owed = wanted - copies[-1] * size
        return sizes.assign(copies=copies)

    return run


def plan_mixture(
    documents: DataFrame, weights: Sequence[float], share: float = 1.5, max_copies: int = 2, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """How often to take each document.

    One row per input row: the id column, ``source``, ``size`` (words), ``source_size`` and
    ``target`` (words of its source, at hand and wanted), ``rate`` (copies by the balancing)
    and ``copies``, from 0 to ``max_copies``. ``weights`` go round the sources by code point,
    null last; ``share`` is the size of the whole mixture compared with the documents.

    A null or empty text has no words and is taken once. A null source is a source. Reruns
    give equal rows, also on another cluster. Other columns are not read.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("bigint")
    source = F.col(source_col).cast("string")
    # Joins need a key that isn't null.
    key = F.concat(F.when(source.isNull(), "-").otherwise("+"), F.coalesce(source, F.lit("")))
    rows = materialized(documents.select(F.col(id_col).alias("id"), source.alias("source"), key.alias("source_key"), size.alias("size")))

    counts = materialized(rows.groupBy("source_key", "source", "size").agg(F.count("*").alias("n")))
    sources = counts.groupBy("source_key", "source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"), F.sum("n").alias("documents"))
    sources = materialized(with_targets(cycled_weights(sources, weights), share, max_copies))
    relative = F.coalesce(F.try_divide(F.col("size") * F.col("documents"), "source_size"), F.lit(0.0))
    classes = materialized(counts.join(sources.select("source_key", "documents", "source_size"), "source_key").select("source_key", "size", "n", relative.alias("relative_size")))

    tilts = _tilts(classes, sources, max_copies)
    rated = classes.join(tilts, "source_key").select("source_key", "source_size", "target", "size", "n", _rate(max_copies).alias("rate"))
    # A source has few sizes: their number is below the root of twice its words.
    whole = rated.groupBy("source_key").applyInPandas(_whole_copies(max_copies), "source_key string, source_size bigint, target double, size bigint, n bigint, rate double, copies bigint")

    # Many documents of equal source and size are dealt out to cells, each with its part of the copies.
    place = F.xxhash64("id")
    # The join splits them over several tasks, too.
    copies = materialized(whole).withColumn("split", F.explode(F.sequence(F.lit(0), F.lit(_SPLITS - 1))))
    dealt = rows.withColumn("split", F.pmod(place, F.lit(_SPLITS)).cast("int")).join(copies, ["source_key", "size", "split"])
    dealt = dealt.withColumn("cell", F.pmod(place, F.ceil(F.col("n") / _CELL_ROWS)))
    cell = Window.partitionBy("source_key", "size", "cell")
    more = F.round(F.count("*").over(cell) * (F.col("copies") % F.col("n")) / F.col("n"))
    taken = F.expr("copies div n") + F.when(F.row_number().over(cell.orderBy(place, "id")) <= more, 1).otherwise(0)
    return dealt.select(F.col("id").alias(id_col), "source", "size", "source_size", "target", "rate", taken.cast("int").alias("copies"))


def mixed_documents(documents: DataFrame, plan: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents of the mixture, each as often as ``plan`` takes it, columns as before.

    Rows that share an id are all taken as often as the plan takes the most frequent of them;
    rows without id are left out.
    """
    copies = plan.groupBy(F.col(id_col).alias("_taken_id")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    joined = documents.join(copies, documents[id_col] == F.col("_taken_id")).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return joined.select(*(documents[name] for name in documents.columns))
