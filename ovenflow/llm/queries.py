"""The corpus operators applied to a folder of tables, with production settings.

Each function takes a session and a folder that holds ``documents.parquet``,
``benchmark.parquet`` and ``pages.parquet``. Vocabularies come from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenflow.llm import byte_bpe, decontamination, line_dedup, line_quality, pseudonyms, simhash, source_mixing, token_counts, url_filter, warc

#: Site rules; the longest that fits decides.
SITE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


#: Weights of the sources of a mixture, in turn.
SOURCE_WEIGHTS = (3, 1, 2)


def rank_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many vocabulary tokens each document has, for training budgets."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), rank_path())


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat passages of benchmark items, and how many words of them."""
    return decontamination.overlap_digests(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the line and repetition rules keep, with the measures behind it."""
    return line_quality.quality_verdicts(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives and lists the records read back from them."""
    return warc.archived_pages(_table(spark, folder, "pages"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the site rules, or the models trained on them, allow each page's URL."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), SITE_RULES)


def lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' texts without lines that many sites repeat."""
    return line_dedup.line_removals(_table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document into token ids and back, with digests of both."""
    return byte_bpe.round_trip_digests(_table(spark, folder, "documents"), rank_path())


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' texts with personal numbers, dates and addresses replaced.

    The secret key comes from the environment variable PSEUDONYM_KEY. Without it a random one
    holds for this run: values stay linked within its result, and nobody can undo them.
    """
    return pseudonyms.pseudonymized(_table(spark, folder, "documents"), os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32))


def mixture_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mixture of weighted sources, half as large again as the documents, takes from each."""
    plan = source_mixing.plan_mixture(_table(spark, folder, "documents"), SOURCE_WEIGHTS, share=1.5, max_copies=2)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
