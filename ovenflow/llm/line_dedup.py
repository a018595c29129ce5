"""Removal of lines that many sites repeat.

A line that stands on many different sites is boilerplate, or text copied from elsewhere;
one that a single site repeats may be its own style. Each line's spread is the number of
distinct sites that have it, estimated by HyperLogLog sketches that merge as rows are
aggregated, so a line found a billion times costs no more than one found twice. Only
lines whose estimate lies near the threshold are counted exactly. Where single occurrences
are looked up, those of one line are split over several tasks.

The document with the smallest id keeps the line, so nothing is lost altogether.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenflow.llm.common import computed_once, materialized

#: Tasks that share the occurrences of one line.
SPLITS = 32


def _line_key(line: str) -> list[Column]:
    """128 bits from two independently seeded hashes of a line without its outer blanks."""
    trimmed = F.regexp_replace(line, "^[\\x20\\x09-\\x0D]+|[\\x20\\x09-\\x0D]+$", "")
    return [F.xxhash64(trimmed).alias("key1"), F.xxhash64(F.lit(1), trimmed).alias("key2")]


def _occurrences(documents: DataFrame, id_col: str, text_col: str, site_col: str) -> DataFrame:
    """Every line with a word: its document, site, place and key. An id and a hash of the text tell documents apart."""
    texts = documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(site_col).cast("string").alias("site"), F.col(text_col).cast("string").alias("text"))
    lines = texts.select("id", "text_hash", "site", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    return lines.where(F.col("line").rlike("[^\\x20\\x09-\\x0D]")).select("id", "text_hash", "site", "place", *_line_key("line"))


def _occurrences_of(keys: DataFrame, lines: DataFrame) -> DataFrame:
    """The occurrences of the lines in ``keys``, with its columns."""
    copies = keys.withColumn("split", F.explode(F.sequence(F.lit(0), F.lit(SPLITS - 1))))
    split = F.pmod(F.xxhash64("id", "text_hash", "place"), F.lit(SPLITS)).cast("int")
    return lines.withColumn("split", split).join(copies, ["key1", "key2", "split"]).drop("split")


def widespread_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source", min_sites: int = 5, sketch_bits: int = 10) -> DataFrame:
    """Keys of the lines found on at least ``min_sites`` distinct sites, with the smallest document id that has them."""
    lines = _occurrences(documents, id_col, text_col, site_col)
    sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    spread = lines.groupBy("key1", "key2").agg(sites.alias("sites"), F.min("id").alias("first_id"))
    # Three standard errors on both sides, and at least one site.
    margin = max(1.0, 3 * 1.04 / 2 ** (sketch_bits / 2) * min_sites)
    spread = materialized(spread.where(F.col("sites") >= min_sites - margin))
    near = spread.where(F.col("sites") <= min_sites + margin).select("key1", "key2", "first_id")
    exact = _occurrences_of(near, lines).select("key1", "key2", "first_id", "site").distinct().groupBy("key1", "key2", "first_id").agg(F.count("site").alias("sites"))
    found = spread.where(F.col("sites") > min_sites + margin).union(exact.where(F.col("sites") >= min_sites).select(spread.columns))
    return materialized(found.drop("sites"))


def _with_lines_left(documents: DataFrame, id_col: str, text_col: str, site_col: str, min_sites: int) -> DataFrame:
    """Each document as the struct ``row``, with ``left`` (its text without repeated lines) and ``n_removed``."""
    spread = widespread_lines(documents, id_col, text_col, site_col, min_sites)
    found = _occurrences_of(spread, _occurrences(documents, id_col, text_col, site_col)).where("not id <=> first_id")
    removed = found.groupBy("id", "text_hash").agg(F.collect_set("place").alias("removed"))
    rows = documents.select(F.struct("*").alias("row"), F.col(id_col).alias("row_id"), F.col(text_col).cast("string").alias("text"), F.xxhash64(text_col).alias("row_hash"))
    same = F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_hash") == F.col("text_hash"))
    lines = rows.join(removed, same, "left").withColumn("lines", F.when(F.col("removed").isNotNull(), F.split("text", "\n")))
    lines = lines.withColumn("places", F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed"))
    left = F.array_join(F.transform("places", lambda place: F.get("lines", place)), "\n")
    return computed_once(lines.select("row", F.coalesce(left, "text").alias("left"), F.greatest(F.lit(0), F.size("removed")).cast("bigint").alias("n_removed")))


def deduplicated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source", min_sites: int = 5) -> DataFrame:
    """The documents without the lines that other documents keep for them.

    Returns every row with all its columns and ``n_removed_lines``, which takes the place of a
    column of that name; ``text_col`` has lost each line that stands on at least ``min_sites``
    sites, unless the document has the smallest id among those with the line. Lines are
    compared without outer blanks; blank lines stay. A null site is no site. A null text stays
    null. A null id comes after all others, and documents that share the smallest id, or all
    lack one, each keep the line.
    """
    found = _with_lines_left(documents, id_col, text_col, site_col, min_sites)
    columns = [(F.col("left") if name == text_col else F.col("row")[name]).alias(name) for name in documents.columns if name != "n_removed_lines"]
    return found.select(*columns, F.col("n_removed").alias("n_removed_lines"))


def line_removals(documents: DataFrame) -> DataFrame:
    """Per document, how many lines were removed and what is left of its text."""
    return deduplicated_lines(documents).select("doc_id", "n_removed_lines", "text")


def without_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source", min_sites: int = 5) -> DataFrame:
    """The documents after line removal, columns as before; those left without a word are gone.

    ``n_chars``, if there, counts the text anew.
    """
    found = _with_lines_left(documents, id_col, text_col, site_col, min_sites).where((F.col("n_removed") == 0) | F.col("left").rlike("[^\\x20\\x09-\\x0D]"))
    columns = {name: F.col("row")[name] for name in documents.columns}
    columns[text_col] = F.col("left")
    if "n_chars" in columns:
        columns["n_chars"] = F.length("left").cast(documents.schema["n_chars"].dataType)
    return found.select(*(value.alias(name) for name, value in columns.items()))
