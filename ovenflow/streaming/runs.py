"""Who may refresh an environment, and what its refreshes did.

Every run first claims the environment by a file of its own in the shared storage and then
looks for claims of others. Of two runs that start together at least one sees the other, so
never do both go on; in the worst case both are refused and may be started again. A claim
ends when its run does, and at the latest after ``max_seconds``: a run that died holds nobody
up for longer, and one that outlives its claim stops before its next write.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenflow.sources.tables import Target

MAX_RUN_SECONDS = 3600

_CLAIM = "owner string, since double, until double, event string"
HISTORY = "run_id string, started_at timestamp, layer string, table_name string, kind string, generation int, row_count bigint"


class RefreshRefused(RuntimeError):
    """Another run holds the environment."""


class RunExpired(RuntimeError):
    """The run took longer than its claim lasts."""


@dataclass
class Claim:
    """A run's right to write to an environment."""

    spark: SparkSession
    folder: str
    owner: str
    since: float
    until: float

    def check(self) -> None:
        """Raises if the claim has run out; called before each write."""
        if time.time() >= self.until:
            raise RunExpired(f"the run {self.owner} took longer than {self.until - self.since:.0f} seconds and counts as dead")

    def release(self) -> None:
        self._write("released")

    def _write(self, event: str) -> None:
        rows = [(self.owner, self.since, self.until, event)]
        self.spark.createDataFrame(rows, _CLAIM).coalesce(1).write.mode("append").parquet(self.folder)


def claim(spark: SparkSession, target: Target, max_seconds: float = MAX_RUN_SECONDS) -> Claim:
    """Claims the environment, or raises :class:`RefreshRefused` and says who holds it."""
    now = time.time()
    mine = Claim(spark, f"{target.root}/_claims", uuid.uuid4().hex, now, now + max_seconds)
    mine._write("claimed")
    claims = spark.read.schema(_CLAIM).parquet(mine.folder).where(F.col("until") > now)
    held = claims.groupBy("owner", "since", "until").agg(F.count_if(F.col("event") == "released").alias("released"))
    other = held.where((F.col("released") == 0) & (F.col("owner") != mine.owner)).orderBy("since").first()
    if other:
        mine.release()
        moment = lambda seconds: dt.datetime.fromtimestamp(seconds, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S UTC")
        raise RefreshRefused(f"a refresh of {target.root} is already running since {moment(other.since)}; if it died, its claim ends at {moment(other.until)}")
    return mine


def history(spark: SparkSession, target: Target) -> DataFrame:
    """A row for each run and table it covered.

    ``row_count`` is, for ``kind`` 'appended', what the run added to a streaming table, and for
    'stored' what a rebuilt table held after it.
    """
    try:
        return spark.read.schema(HISTORY).parquet(f"{target.root}/_history")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], HISTORY)


def record_history(spark: SparkSession, target: Target, run_id: str, started_at: dt.datetime, totals: dict[tuple[str, str], tuple[str, int, int]]) -> None:
    """Adds a run. ``totals`` has each table's kind, generation and number of rows.

    What a streaming table gained is its rows less those of earlier runs in the history. So
    rows that a failed run had stored count for the run that went on from there, once.
    """
    before = history(spark, target).where("kind = 'appended'").groupBy("layer", "table_name", "generation").agg(F.sum("row_count").alias("n"))
    known = {(r.layer, r.table_name, r.generation): r.n for r in before.collect()}
    rows = [
        (run_id, started_at, *key, kind, generation, total - (known.get((*key, generation), 0) if kind == "appended" else 0))
        for key, (kind, generation, total) in totals.items()
    ]
    spark.createDataFrame(rows, HISTORY).coalesce(1).write.mode("append").parquet(f"{target.root}/_history")
