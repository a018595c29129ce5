"""Stored tables of one environment: layout, registry, catalog publishing and writes.

An environment (``Target``) is a storage root on a shared filesystem plus a prefix for
its databases, so two environments never share a table. Tables are Parquet:

* streaming tables (bronze and silver, scored reviews included) are appended
  one folder per micro-batch, ``<table>/gen-N/batch-<epoch>``; a full rebuild starts a
  new generation with a new checkpoint, so stored rows and stream progress are always
  replaced together and nothing is deleted;
* marts are written to a new ``run-<id>`` folder when their inputs changed, and then
  swapped in.

A small append-only registry under the root records the current folder of every
table; the Spark catalog tables (databases ``<prefix>bronze``, ``<prefix>silver``,
``<prefix>gold``, with a comment and a ``quality`` property) are pointed at it.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ovenflow.sources.raw import ANY_AGE

LAYERS = ("bronze", "silver", "gold")

REGISTRY_SCHEMA = (
    "layer string, table_name string, kind string, location string, checkpoint string, "
    "metrics string, generation int, run_id string, recorded_at timestamp, inputs string, added_columns string"
)


@dataclass(frozen=True)
class Target:
    """One environment: a storage root and a database-name prefix."""

    root: str
    prefix: str = ""

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def qualified(self, layer: str, name: str) -> str:
        return f"`{self.database(layer)}`.`{name}`"

    def table_root(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def checkpoint(self, layer: str, name: str, generation: int) -> str:
        return f"{self.root}/_checkpoints/{layer}/{name}/gen-{generation:04d}"

    def metrics(self, layer: str, name: str, tag: str) -> str:
        return f"{self.root}/_metrics/{layer}/{name}/{tag}"

    @property
    def registry(self) -> str:
        return f"{self.root}/_registry"


def shared_scratch_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    In local mode an unset folder is created under the machine's temporary folder;
    on a cluster it must be configured, because executors need a shared path.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ovenflow-checkpoints-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise ValueError("spark.checkpoint.dir must name a folder shared by all executors")


def fresh_target(spark: SparkSession, label: str) -> Target:
    """A new, empty environment under the shared checkpoint folder."""
    tag = uuid.uuid4().hex[:10]
    target = Target(root=f"{shared_scratch_root(spark)}/ovenflow-{label}-{tag}", prefix=f"{label}_{tag}_")
    init_registry(spark, target)
    return target


def init_registry(spark: SparkSession, target: Target) -> None:
    """Create the (empty) registry of a new environment."""
    spark.createDataFrame([], REGISTRY_SCHEMA).coalesce(1).write.mode("append").parquet(target.registry)


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


# registry

def current_entries(spark: SparkSession, target: Target, with_planned: bool = False) -> dict[tuple[str, str], dict]:
    """Latest registry entry per table (at most one row per table reaches the driver).

    ``with_planned`` includes versions that a rebuild has announced but not finished.
    """
    try:
        reg = spark.read.schema(REGISTRY_SCHEMA).parquet(target.registry)
        if not with_planned:
            reg = reg.where("kind <> 'planned'")
        latest = reg.groupBy("layer", "table_name").agg(
            F.max_by(F.struct(*[c for c in reg.columns]), F.struct("recorded_at", "run_id")).alias("e")
        ).select("e.*")
        rows = latest.collect()
    except AnalysisException:
        return {}
    return {(r.layer, r.table_name): r.asDict() for r in rows}


def record_entries(spark: SparkSession, target: Target, entries: list[dict]) -> None:
    if not entries:
        return
    now = dt.datetime.now(dt.timezone.utc)
    rows = [
        (e["layer"], e["table_name"], e["kind"], e["location"], e.get("checkpoint"), e.get("metrics"),
         int(e.get("generation") or 0), e["run_id"], now, e.get("inputs"), e.get("added_columns"))
        for e in entries
    ]
    spark.createDataFrame(rows, REGISTRY_SCHEMA).coalesce(1).write.mode("append").parquet(target.registry)


# catalog

def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema.fields)


def _sql_text(value: str) -> str:
    return value.replace("\\", "\\\\").replace("'", "\\'")


def publish(
    spark: SparkSession, target: Target, layer: str, name: str, location: str, schema: StructType, comment: str
) -> None:
    """Create the layer database and the table if missing, and point the table at ``location``.

    The comment and the ``quality`` property are set once and survive every refresh. Columns
    that ``schema`` has gained are added behind the others.
    """
    db = target.database(layer)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{db}` COMMENT '{layer} layer' "
        f"LOCATION '{_sql_text(target.root)}/{layer}'"
    )
    qualified = target.qualified(layer, name)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified} ({_ddl(schema)}) USING parquet "
        f"OPTIONS (recursiveFileLookup 'true') COMMENT '{_sql_text(comment)}' "
        f"TBLPROPERTIES ('quality' = '{layer}') LOCATION '{_sql_text(location)}'"
    )
    published = {name.lower() for name in spark.table(qualified).columns}
    added = StructType([field for field in schema.fields if field.name.lower() not in published])
    if added.fields:
        spark.sql(f"ALTER TABLE {qualified} ADD COLUMNS ({_ddl(added)})")
    spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{_sql_text(location)}'")
    spark.sql(f"REFRESH TABLE {qualified}")


def read_stored(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Batch read of a stored table folder (all batch or run sub-folders)."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(location)


def read_stored_stream(
    spark: SparkSession, location: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of a stored streaming table: each new file once."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(location)
