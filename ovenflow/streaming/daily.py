"""Daily sales kept up to date by a stateful streaming aggregation.

Silver sales are read as a stream and aggregated per day, franchise and payment
method with no watermark, so a sale arriving weeks late still updates its own day.
Spark keeps the running count and sums per group in the checkpointed state store;
each micro-batch emits only the groups it changed (update mode), and these replace
their old rows in a new version of the mart. Averages are recomputed exactly from
the stored sums, so the result equals the batch mart.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenflow.operators.measures import sales_aggregates, with_avg_ticket
from ovenflow.plans.gold import DAILY_KEYS, MEASURE_COLUMNS
from ovenflow.sources.tables import Target, current_entries, read_stored, read_stored_stream, record_entries
from ovenflow.streaming.marts import null_safe_match

KEY = ("gold", "daily_sales_stream")
GROUP_COLUMNS = tuple(DAILY_KEYS.values())


def update_daily_sales(spark: SparkSession, target: Target, silver_location: str, silver_schema) -> str:
    """Fold all new silver sales into the streaming daily mart; returns its current folder.

    Progress and mart belong to one version of silver: after a rebuild, which gives silver a
    new folder, both start anew.
    """
    version = silver_location.rstrip("/").rpartition("/")[2]
    base = f"{target.table_root(*KEY)}/{version}"
    checkpoint = f"{target.root}/_checkpoints/{KEY[0]}/{KEY[1]}/{version}"

    def merge(updated: DataFrame, epoch_id: int) -> None:
        fresh = with_avg_ticket(updated).select(*GROUP_COLUMNS, *MEASURE_COLUMNS)
        entries = current_entries(spark, target)
        if entries.get(KEY, {}).get("checkpoint") == checkpoint:
            current = read_stored(spark, entries[KEY]["location"], fresh.schema)
            kept = current.join(fresh, null_safe_match(current, fresh, list(GROUP_COLUMNS)), "left_anti")
            merged = kept.unionByName(fresh)
        else:
            merged = fresh
        # A replayed batch may read what its first attempt wrote, so each attempt has its own folder.
        location = f"{base}/v-{epoch_id:012d}-{uuid.uuid4().hex[:8]}"
        merged.repartitionByRange(F.col("sale_date")).sortWithinPartitions("sale_date").write.mode(
            "overwrite"
        ).parquet(location)
        record_entries(
            spark,
            target,
            [{"layer": KEY[0], "table_name": KEY[1], "kind": "stream-state", "location": location,
              "checkpoint": checkpoint, "metrics": None, "generation": 0, "run_id": f"epoch-{epoch_id}"}],
        )

    sales = read_stored_stream(spark, silver_location, silver_schema)
    groups = sales.groupBy(*[F.col(c).alias(a) for c, a in DAILY_KEYS.items()]).agg(*sales_aggregates())
    query = (
        groups.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"daily sales stream failed: {query.exception()}")
    return current_entries(spark, target)[KEY]["location"]
