"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenflow.sources.tables import shared_scratch_root

#: Rows turned into Python objects at a time; bounds memory when texts are long.
SLICE_ROWS = 256


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the cluster's shared checkpoint folder.

    Later reads survive the loss of executors and do not repeat the work behind ``df``.
    """
    shared_scratch_root(df.sparkSession)
    return df.checkpoint()


def computed_once(df: DataFrame) -> DataFrame:
    """``df``, with columns that later filters can't pull apart.

    Spark evaluates a filter as early as it can, with the filtered column's expression
    written out. Where a function over an array looks at other elements of an array, that
    would compute the whole array again for every element. A generator of one row stops it.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller Arrow batches."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
