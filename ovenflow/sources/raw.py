"""Batch and streaming readers for the raw source tables.

A source set is a folder holding one Parquet dataset per source table, named
``<table>.parquet``; each may be a single file or a folder of part files. Streaming
file sources only accept folders, so a single-file table is streamed from its parent
folder with a glob filter on its file name.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from ovenflow.sources.schemas import SOURCE_SCHEMAS

SOURCE_TABLES = (
    "sales_transactions",
    "sales_franchises",
    "sales_customers",
    "sales_suppliers",
    "media_customer_reviews",
)


#: Files of any date are delivered data; copying tools often keep old dates.
ANY_AGE = "36500d"


@dataclass(frozen=True)
class SourceTable:
    """One raw table: its short name, storage path and qualified name for lineage."""

    name: str
    path: str
    qualified_name: str

    @property
    def schema(self):
        return SOURCE_SCHEMAS[self.name]

    def added_columns(self, spark: SparkSession) -> list[StructField]:
        """Columns that the table's files have beyond the declared ones.

        Spark reads the files' footers for this, spread over the cluster, and no rows. Files
        that give one column types that don't fit together raise an error.
        """
        try:
            found = spark.read.option("mergeSchema", "true").parquet(self.path).schema
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # nothing was delivered yet
                return []
            raise
        declared = {field.name.lower() for field in self.schema}
        return [StructField(field.name, field.dataType, True) for field in found if field.name.lower() not in declared]

    def _stream_location(self) -> tuple[str, str | None]:
        local = self.path.startswith("/") or self.path.startswith("file:")
        if local and os.path.isfile(self.path.removeprefix("file:")):
            return os.path.dirname(self.path), os.path.basename(self.path)
        return self.path, None

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path)

    def read_stream(self, spark: SparkSession, max_files_per_trigger: int | None = None, added: list[StructField] = []) -> DataFrame:
        """New rows as they are delivered, with the declared and the ``added`` columns."""
        folder, glob = self._stream_location()
        # By default the stream would skip files dated a week before the newest one.
        reader = spark.readStream.schema(StructType([*self.schema.fields, *added])).option("maxFileAge", ANY_AGE)
        if glob is not None:
            reader = reader.option("pathGlobFilter", glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(folder)


@dataclass(frozen=True)
class Sources:
    """The five raw tables of one source set, and where it keeps hand-labelled reviews, if it does."""

    tables: dict[str, SourceTable]
    labelled_reviews_path: str | None = None

    def __getitem__(self, name: str) -> SourceTable:
        return self.tables[name]

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return self.tables[name].read(spark)

    def labelled_reviews(self, spark: SparkSession) -> DataFrame | None:
        """Review texts that people labelled, to learn from (``split`` 'train') and to test with."""
        if self.labelled_reviews_path is None:
            return None
        try:
            return spark.read.parquet(self.labelled_reviews_path)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise


def sources_in(folder: str, namespace: str = "raw") -> Sources:
    """Source set whose tables are ``<folder>/<table>.parquet``.

    ``namespace`` prefixes the qualified names recorded in bronze lineage columns.
    """
    folder = folder.rstrip("/")
    return Sources(
        {
            name: SourceTable(name, f"{folder}/{name}.parquet", f"{namespace}.{name}")
            for name in SOURCE_TABLES
        },
        f"{folder}/labelled_reviews.parquet",
    )
