"""Exactly-once appends from a stream, and atomic rebuilds of stored results.

Streaming tables are written with ``foreachBatch``: every micro-batch becomes a
batch DataFrame, so joins inside it get adaptive execution (runtime broadcast of
small dimensions, splitting of hot keys) and ``observe`` counts the quality rules
while the rows are written. A micro-batch writes only its own folder
``batch-<epoch>``; a replayed epoch, which Spark re-runs with the same input after a
failure, rewrites that same folder, so no row is ever stored twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ovenflow.operators.quality import Rule, enforce, rule_observations

METRICS_SCHEMA = (
    "batch string, table_name string, rows_checked bigint, rows_dropped bigint, "
    "rule string, action string, passed bigint, failed bigint"
)

#: Stored tables are read far more often than written, and ids and card numbers shrink by a third more than with Spark's default.
COMPRESSION = "zstd"


@dataclass
class WriteStats:
    """What one refresh wrote to one table."""

    rows_written: int = 0
    rows_checked: int = 0
    rows_dropped: int = 0
    batches: list[str] = field(default_factory=list)


def side_by_side(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Orders each partition so that rows alike in ``columns`` are neighbours, which a shuffle then compresses better.

    Spark leaves out an order that nothing above a join asks for. Counting the ordered rows keeps it.
    """
    return rows.sortWithinPartitions(*columns).observe(f"ordered_{uuid.uuid4().hex}", F.count(F.lit(1)).alias("n")) if columns else rows


def _observed_write(
    df: DataFrame,
    path: str,
    table_name: str,
    rules: Sequence[Rule],
    cluster_keys: tuple[str, ...],
    tiebreak: tuple[str, ...],
    mode: str,
    complete: Callable[[DataFrame], DataFrame] | None = None,
    placed: bool = False,
    alike: Sequence[str] = (),
) -> dict:
    """Write ``df`` to ``path`` with drop rules applied, observing checks on the way.

    ``complete`` adds columns once the rows are in their clustered place, so that these are
    not shuffled; it must leave the rows where they are. ``placed`` rows are there already.
    Many rows have equal values in the ``alike`` columns, so they are shuffled side by side.

    The observation sits after the range repartition: sampling the range bounds
    re-reads the input, and counting before it would count rows twice.
    """
    out = df
    if cluster_keys and not placed:
        out = side_by_side(out, alike).repartitionByRange(*[F.col(c) for c in cluster_keys + tiebreak])
    if complete:
        out = complete(out)
    observation = Observation(f"{table_name}_{uuid.uuid4().hex}")
    out = enforce(out.observe(observation, *rule_observations(rules)), rules)
    if cluster_keys:
        out = out.sortWithinPartitions(*[F.col(c) for c in cluster_keys + tiebreak])
    out.write.mode(mode).option("compression", COMPRESSION).parquet(path)
    return observation.get


def _metric_rows(tag: str, table_name: str, rules: Sequence[Rule], observed: dict) -> list[tuple]:
    checked = int(observed.get("rows_checked") or 0)
    dropped = int(observed.get("rows_dropped") or 0)
    if not rules:
        return [(tag, table_name, checked, dropped, None, None, None, None)]
    rows = []
    for r in rules:
        passed = int(observed.get(f"passed__{r.name}") or 0)
        rows.append((tag, table_name, checked, dropped, r.name, r.action, passed, checked - passed))
    return rows


def _store_metrics(spark: SparkSession, path: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, METRICS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def append_stream(
    spark: SparkSession,
    stream: DataFrame,
    *,
    location: str,
    checkpoint: str,
    metrics_location: str,
    table_name: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    rules: Sequence[Rule] = (),
    cluster_keys: tuple[str, ...] = (),
    tiebreak: tuple[str, ...] = (),
    query_name: str | None = None,
    before_write: Callable[[], None] = lambda: None,
    complete: Callable[[DataFrame], DataFrame] | None = None,
    alike: Sequence[str] = (),
):
    """Start draining ``stream`` into ``location``; returns (query, stats).

    The trigger is ``availableNow``: everything that is there now is processed in one
    or more micro-batches, then the query stops. Call ``query.awaitTermination()``.
    ``before_write`` is called ahead of each batch; if it raises, the query ends.
    ``complete`` adds columns to the transformed rows after they were clustered.
    ``alike`` names columns whose values many rows share; it only saves space on the way.
    """
    stats = WriteStats()

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        before_write()
        tag = f"batch-{epoch_id:012d}"
        rows = transform(batch) if transform else batch
        observed = _observed_write(
            rows, f"{location}/{tag}", table_name, rules, cluster_keys, tiebreak, "overwrite", complete, alike=alike
        )
        _store_metrics(spark, f"{metrics_location}/{tag}", _metric_rows(tag, table_name, rules, observed))
        checked = int(observed.get("rows_checked") or 0)
        dropped = int(observed.get("rows_dropped") or 0)
        stats.rows_checked += checked
        stats.rows_dropped += dropped
        stats.rows_written += checked - dropped
        stats.batches.append(tag)

    writer = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start(), stats


def rebuild(
    spark: SparkSession,
    df: DataFrame,
    *,
    location: str,
    metrics_location: str,
    table_name: str,
    rules: Sequence[Rule] = (),
    cluster_keys: tuple[str, ...] = (),
    tiebreak: tuple[str, ...] = (),
    placed: bool = False,
) -> WriteStats:
    """Write a rebuilt result to a new folder; it becomes current once recorded.

    ``placed`` says that the rows are partitioned by ranges of the clustering keys already.
    """
    observed = _observed_write(df, location, table_name, rules, cluster_keys, tiebreak, "errorifexists", placed=placed)
    _store_metrics(spark, metrics_location, _metric_rows("run", table_name, rules, observed))
    checked = int(observed.get("rows_checked") or 0)
    dropped = int(observed.get("rows_dropped") or 0)
    return WriteStats(rows_written=checked - dropped, rows_checked=checked, rows_dropped=dropped)
