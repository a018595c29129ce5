"""From raw documents to token ids: the stages of a training corpus.

Every stage takes a session, the documents that the stage before it left, and the folder
of source tables. All but the last return documents with the same columns. Between stages
the documents are stored, so a failure repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ovenflow.llm import byte_bpe, decontamination, line_dedup, line_quality, simhash
from ovenflow.llm.queries import rank_path
from ovenflow.sources.tables import shared_scratch_root


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes menus, symbol art and notices line by line, and documents with little else."""
    return line_quality.cleaned_documents(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves lines that many sites repeat in the first document only."""
    return line_dedup.without_repeated_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    return simhash.without_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents that repeat a passage of a benchmark item."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs every text into token ids, ready for training, beside the text that they decode to."""
    return byte_bpe.encode_and_decode(docs, rank_path())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the last one's result.

    What each stage returns is stored as Parquet in the cluster's shared folder and read
    again by the next.
    """
    folder = f"{shared_scratch_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
