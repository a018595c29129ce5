"""Bronze: raw rows kept unchanged, plus two lineage columns.

Nothing is cast, trimmed, filtered or deduplicated, so silver can always be replayed
from bronze. ``_ingested_at`` is the processing time (in a stream, the micro-batch
time) and ``_source_table`` the qualified name of the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bronze table name for each source table.
BRONZE_TABLE_FOR_SOURCE = {
    "sales_transactions": "transactions",
    "sales_franchises": "franchises",
    "sales_customers": "customers",
    "sales_suppliers": "suppliers",
    "media_customer_reviews": "reviews",
}

# Bronze transactions are stored clustered by franchise, with sale time spreading a
# busy franchise over several files.
BRONZE_CLUSTER_KEYS = {"transactions": ("franchiseID",)}
BRONZE_CLUSTER_TIEBREAK = {"transactions": ("dateTime", "transactionID")}


LINEAGE_COLUMNS = ("_ingested_at", "_source_table")


def with_lineage(raw: DataFrame, qualified_source: str) -> DataFrame:
    """All source columns, then ``_ingested_at`` and ``_source_table``.

    Rows copied from another bronze table keep theirs.
    """
    if set(LINEAGE_COLUMNS) <= set(raw.columns):
        return raw
    return raw.select(
        "*",
        F.current_timestamp().alias("_ingested_at"),
        F.lit(qualified_source).alias("_source_table"),
    )
