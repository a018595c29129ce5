"""The scheduled refresh job: sources through bronze and silver into the marts.

One run drains every source of what is new, appends it to the five bronze and three
streaming silver tables, merges the new sales into the five sales marts, then scores the new
reviews and rebuilds the sentiment mart, and stops. Marts whose inputs did not change
stay as they are. Scoring comes last so that a failing or slow classifier never holds
back the sales tables; its error is raised to the caller after they are stored. Rule
counts are observed while silver is written. A run can be limited to chosen tables and
what they are built from.

``refresh_full`` rebuilds chosen streaming tables from scratch (with every streaming
table downstream of them) by giving them a new generation: an empty folder and a new
checkpoint together, so old progress can never skip new rows.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import time
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from ovenflow.functions.learned_sentiment import SentimentModel, load_model
from ovenflow.operators.quality import RULES_BY_TABLE
from ovenflow.plans import bronze as bronze_plan
from ovenflow.plans import gold, silver
from ovenflow.sources.raw import Sources
from ovenflow.sources.schemas import SOURCE_SCHEMAS
from ovenflow.sources.tables import (
    Target,
    current_entries,
    init_registry,
    new_run_id,
    publish,
    read_stored,
    read_stored_stream,
    record_entries,
)
from ovenflow.streaming.marts import MAX_BROADCAST_SALES, covered_by, merged_mart
from ovenflow.streaming.runs import MAX_RUN_SECONDS, Claim, claim, record_history
from ovenflow.streaming.writer import METRICS_SCHEMA, WriteStats, append_stream, rebuild, side_by_side

TableKey = tuple[str, str]

_LINEAGE = [StructField("_ingested_at", TimestampType(), True), StructField("_source_table", StringType(), True)]

SOURCE_OF_BRONZE = {v: k for k, v in bronze_plan.BRONZE_TABLE_FOR_SOURCE.items()}

BRONZE_TABLES = ("transactions", "franchises", "customers", "suppliers", "reviews")
STREAMING_TABLES: tuple[TableKey, ...] = tuple(("bronze", t) for t in BRONZE_TABLES) + (
    ("silver", "customers"),
    ("silver", "franchises"),
    ("silver", "transactions"),
)
REBUILT_TABLES: tuple[TableKey, ...] = (
    ("gold", "daily_sales_by_franchise"),
    ("gold", "sales_by_product"),
    ("gold", "franchise_performance"),
    ("gold", "sales_by_country"),
    ("gold", "top_customers"),
    ("silver", "reviews_sentiment"),
    ("gold", "sentiment_by_franchise"),
)
ALL_TABLES: tuple[TableKey, ...] = STREAMING_TABLES + REBUILT_TABLES

# Scored reviews are appended too, so that each review is scored once.
APPENDED_TABLES: tuple[TableKey, ...] = STREAMING_TABLES + (("silver", "reviews_sentiment"),)

# What each table past bronze is built from.
INPUTS: dict[TableKey, tuple[TableKey, ...]] = {
    ("silver", "customers"): (("bronze", "customers"),),
    ("silver", "franchises"): (("bronze", "franchises"),),
    ("silver", "transactions"): (("bronze", "transactions"), ("silver", "franchises"), ("silver", "customers")),
    ("silver", "reviews_sentiment"): (("bronze", "reviews"),),
    ("gold", "daily_sales_by_franchise"): (("silver", "transactions"),),
    ("gold", "sales_by_product"): (("silver", "transactions"),),
    ("gold", "franchise_performance"): (("silver", "transactions"),),
    ("gold", "sales_by_country"): (("silver", "transactions"),),
    ("gold", "top_customers"): (("silver", "transactions"),),
    ("gold", "sentiment_by_franchise"): (("silver", "reviews_sentiment"), ("silver", "franchises")),
}

COMMENTS: dict[TableKey, str] = {
    ("bronze", "transactions"): "Raw sales as delivered, card numbers included; clustered by franchiseID.",
    ("bronze", "franchises"): "Raw franchise master data as delivered.",
    ("bronze", "customers"): "Raw customer master data as delivered.",
    ("bronze", "suppliers"): "Raw supplier master data as delivered.",
    ("bronze", "reviews"): "Raw customer reviews as delivered.",
    ("silver", "customers"): "Conformed customers with full name and standardized country.",
    ("silver", "franchises"): "Conformed franchises with standardized country.",
    ("silver", "transactions"): "Cleaned sales enriched with franchise and customer attributes, without card numbers.",
    ("silver", "reviews_sentiment"): "Non-empty reviews with date parts and a sentiment label.",
    ("gold", "daily_sales_by_franchise"): "Sales measures per day, franchise and payment method.",
    ("gold", "sales_by_product"): "Sales measures per product with revenue share.",
    ("gold", "franchise_performance"): "Franchise scorecard with dense revenue rank.",
    ("gold", "sales_by_country"): "Sales measures per franchise country with revenue share.",
    ("gold", "top_customers"): "Value of every buying customer with dense revenue rank.",
    ("gold", "sentiment_by_franchise"): "Review sentiment counts and shares per franchise.",
}

CLUSTERING: dict[TableKey, tuple[tuple[str, ...], tuple[str, ...]]] = {
    ("bronze", "transactions"): (
        bronze_plan.BRONZE_CLUSTER_KEYS["transactions"],
        bronze_plan.BRONZE_CLUSTER_TIEBREAK["transactions"],
    ),
    ("silver", "transactions"): (silver.TRANSACTION_CLUSTER_KEYS, silver.TRANSACTION_CLUSTER_TIEBREAK),
    ("gold", "daily_sales_by_franchise"): (gold.DAILY_CLUSTER_KEYS, gold.DAILY_CLUSTER_TIEBREAK),
}

# Columns whose values many sales share, as shuffled on the way to their clustered place.
ALIKE: dict[TableKey, tuple[str, ...]] = {
    ("bronze", "transactions"): ("product", "quantity", "paymentMethod"),
    ("silver", "transactions"): ("product", "customer_country", "customer_gender", "quantity", "payment_method"),
}

log = logging.getLogger(__name__)

# Files per micro-batch when draining a backlog: bounds the size of one batch job
# (about 1 TB with 100 MB files) so a failure replays one slice, not everything.
DEFAULT_MAX_FILES_PER_TRIGGER = 10_000

#: Franchises sent to every executor to meet the sales there, about 100 bytes each; more are joined by a shuffle.
MAX_BROADCAST_FRANCHISES = 1_000_000

#: Registry entry of the classifier that scores an environment's reviews.
CLASSIFIER: TableKey = ("silver", "_review_classifier")


def bronze_schema(name: str, added: str | None = None) -> StructType:
    """The source's declared columns, those it has gained (recorded as JSON), and the lineage."""
    gained = StructType.fromJson(json.loads(added)).fields if added else []
    return StructType([*SOURCE_SCHEMAS[SOURCE_OF_BRONZE[name]].fields, *gained, *_LINEAGE])


_schemas: dict[TableKey, StructType] = {}


def table_schema(spark: SparkSession, key: TableKey, entry: dict | None = None) -> StructType:
    """Schema of a stored table, derived once from the layer functions on empty input.

    With the registry ``entry`` of a bronze table, columns that its source has gained are part of it.
    """
    if entry and entry.get("added_columns"):
        return bronze_schema(key[1], entry["added_columns"])
    if key not in _schemas:
        _schemas[key] = _derive_schema(spark, key)
    return _schemas[key]


def _derive_schema(spark: SparkSession, key: TableKey) -> StructType:
    layer, name = key
    if layer == "bronze":
        return bronze_schema(name)

    def empty(bronze_name: str) -> DataFrame:
        return spark.createDataFrame([], bronze_schema(bronze_name))

    customers = silver.conform_customers(empty("customers"))
    franchises = silver.conform_franchises(empty("franchises"))
    tx = silver.enrich_transactions(empty("transactions"), franchises, customers)
    builders: dict[TableKey, Callable[[], DataFrame]] = {
        ("silver", "customers"): lambda: customers,
        ("silver", "franchises"): lambda: franchises,
        ("silver", "transactions"): lambda: tx,
        ("silver", "reviews_sentiment"): lambda: silver.score_reviews(empty("reviews")),
        ("gold", "daily_sales_by_franchise"): lambda: gold.daily_sales(tx),
        ("gold", "sales_by_product"): lambda: gold.product_sales(tx),
        ("gold", "franchise_performance"): lambda: gold.franchise_scorecard(tx),
        ("gold", "sales_by_country"): lambda: gold.country_sales(tx),
        ("gold", "top_customers"): lambda: gold.customer_value(tx),
        ("gold", "sentiment_by_franchise"): lambda: gold.franchise_sentiment(
            silver.score_reviews(empty("reviews")), franchises
        ),
    }
    return builders[key]().schema


@dataclass
class StoredTables:
    """The current stored tables of an environment, read through the registry."""

    spark: SparkSession
    target: Target
    entries: dict[TableKey, dict]

    @classmethod
    def of(cls, spark: SparkSession, target: Target) -> "StoredTables":
        return cls(spark, target, current_entries(spark, target))

    def location(self, key: TableKey) -> str:
        return self.entries[key]["location"]

    def read(self, key: TableKey) -> DataFrame:
        return read_stored(self.spark, self.location(key), table_schema(self.spark, key, self.entries[key]))

    def all(self) -> dict[TableKey, DataFrame]:
        return {key: self.read(key) for key in ALL_TABLES if key in self.entries}

    def metrics(self, key: TableKey) -> DataFrame:
        """Recorded rule counts of the table's current generation or run."""
        return read_stored(self.spark, self.entries[key]["metrics"], _schema_of(self.spark, METRICS_SCHEMA))


def _schema_of(spark: SparkSession, ddl: str) -> StructType:
    return spark.createDataFrame([], ddl).schema


def _with_downstream(keys: Iterable[TableKey]) -> set[TableKey]:
    """The chosen appended tables and those built from them."""
    out = set(keys) & set(APPENDED_TABLES)
    for key in APPENDED_TABLES:  # inputs come first in this order
        if out.intersection(INPUTS.get(key, ())):
            out.add(key)
    return out


def _with_inputs(keys: Iterable[TableKey]) -> set[TableKey]:
    """The chosen tables and all that they are built from."""
    out: set[TableKey] = set()
    todo = list(keys)
    while todo:
        key = todo.pop()
        out.add(key)
        todo.extend(INPUTS.get(key, ()))
    return out


def parse_table_names(names: Iterable[str] | None) -> set[TableKey]:
    """'layer.table' or 'layer' names (or None for all fifteen tables) as table keys."""
    if names is None:
        return set(ALL_TABLES)
    keys = set()
    for name in names:
        found = {(layer, table) for layer, table in ALL_TABLES if name in (layer, f"{layer}.{table}")}
        if not found:
            raise ValueError(f"unknown table {name!r}; use layer.table, e.g. silver.customers")
        keys |= found
    return keys


def _recorded(spark: SparkSession, metrics: str) -> tuple[int, int | None]:
    """Rows that a stored table holds by its recorded batches, and when the last batch was recorded."""
    try:
        batches = read_stored(spark, metrics, _schema_of(spark, METRICS_SCHEMA))
    except AnalysisException:  # nothing was written yet
        return 0, None
    kept = batches.groupBy("batch").agg(
        F.max(F.col("rows_checked") - F.col("rows_dropped")).alias("n"),
        F.max(F.unix_micros("_metadata.file_modification_time")).alias("at"),
    )
    rows, at = kept.agg(F.sum("n"), F.max("at")).first()
    return int(rows or 0), at


def _new_batches(spark: SparkSession, metrics: str, after: str) -> dict[str, int]:
    """Recorded batches of a streaming table behind ``after``, in order, with their rows."""
    try:
        recorded = read_stored(spark, metrics, _schema_of(spark, METRICS_SCHEMA))
    except AnalysisException:  # nothing was written yet
        return {}
    kept = F.max(F.col("rows_checked") - F.col("rows_dropped")).alias("n")
    return {row.batch: row.n for row in sorted(recorded.where(F.col("batch") > after).groupBy("batch").agg(kept).collect())}


def refresh(
    spark: SparkSession,
    sources: Sources,
    target: Target,
    *,
    rebuild_from_scratch: Iterable[TableKey] = (),
    scorer=None,
    max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
    tables: Iterable[str] | None = None,
    max_seconds: float = MAX_RUN_SECONDS,
) -> DataFrame:
    """Run one refresh; returns (layer, table_name, rows_written) for every table it covers.

    ``rows_written`` counts the rows appended to streaming tables, and the rows that
    scored reviews and marts now hold. ``tables`` ('layer.table', or 'layer' for all of
    one) limits the run to these tables and what they are built from.

    ``rebuild_from_scratch`` lists tables to replay from their whole input, with the
    tables fed by them; scored reviews and marts are then built anew as well.

    Reviews are labelled by ``scorer``; without one by the classifier that the sources'
    labelled reviews taught when the first reviews were scored, and without these by word
    lists. A new one labels new reviews only, until a rebuild.

    Only one refresh of a target runs at a time, whichever process starts it; another one is
    refused with :class:`~ovenflow.streaming.runs.RefreshRefused`. A run that takes longer than
    ``max_seconds`` counts as dead: it makes way for others and stops before its next write.
    """
    held = claim(spark, target, max_seconds)
    try:
        stats = _run(
            spark, sources, target, set(rebuild_from_scratch), scorer, max_files_per_trigger, _with_inputs(parse_table_names(tables)), held
        )
    finally:
        held.release()
    rows = [(layer, name, stats[(layer, name)]) for layer, name in ALL_TABLES if (layer, name) in stats]
    return spark.createDataFrame(rows, "layer string, table_name string, rows_written bigint")


def _run(spark, sources, target, rebuild_keys, scorer, max_files, wanted, held: Claim) -> dict[TableKey, int]:
    run_id, started_at = new_run_id(), dt.datetime.now(dt.timezone.utc)
    entries = current_entries(spark, target)
    if not entries:
        init_registry(spark, target)
    fresh = _with_downstream(rebuild_keys | {("silver", "reviews_sentiment")}) if rebuild_keys else set()
    # A version's rows and its progress through its upstream belong together. All versions
    # of a rebuild are announced before it starts, so a run after an interruption goes on
    # with every one of them instead of replaying a new upstream into an old table.
    announced = current_entries(spark, target, with_planned=True)
    generations: dict[TableKey, int] = {}
    for key in APPENDED_TABLES:
        gen = int(announced[key]["generation"]) if key in announced else 0
        if key in fresh and key in announced:
            gen += 1
        generations[key] = gen

    stats: dict[TableKey, int] = {}

    # Columns that sources have gained stay with their bronze table.
    added: dict[TableKey, str | None] = {}
    for key in APPENDED_TABLES:
        if key in wanted and key[0] == "bronze":
            kept = bronze_schema(key[1], entries.get(key, {}).get("added_columns"))
            known = {field.name.lower() for field in kept}
            gained = [field for field in kept.fields if field.name not in SOURCE_SCHEMAS[SOURCE_OF_BRONZE[key[1]]].names and field not in _LINEAGE]
            gained += [field for field in sources[SOURCE_OF_BRONZE[key[1]]].added_columns(spark) if field.name.lower() not in known]
            added[key] = StructType(gained).json() if gained else None

    def stream_entry(key: TableKey) -> dict:
        layer, name = key
        gen = generations[key]
        return {
            "layer": layer,
            "table_name": name,
            "kind": "stream",
            "location": f"{target.table_root(layer, name)}/gen-{gen:04d}",
            "checkpoint": target.checkpoint(layer, name, gen),
            "metrics": target.metrics(layer, name, f"gen-{gen:04d}"),
            "generation": gen,
            "run_id": run_id,
            "added_columns": added.get(key),
        }

    record_entries(spark, target, [stream_entry(k) | {"kind": "planned"} for k in APPENDED_TABLES if k in fresh])

    def finish(started: dict[TableKey, tuple[StreamingQuery, WriteStats]]) -> None:
        # Every stream ends before this returns or raises, so none writes after the run.
        errors = []
        for key, (query, written) in started.items():
            try:
                query.awaitTermination()
            except StreamingQueryException as error:
                errors.append(f"{key}: {error}")
            stats[key] = written.rows_written
        if errors:
            raise RuntimeError("streaming refresh failed: " + "; ".join(errors))
        swap_in([stream_entry(key) for key in started])

    def swap_in(written: list[dict]) -> None:
        held.check()
        record_entries(spark, target, written)
        for e in written:
            key = (e["layer"], e["table_name"])
            publish(spark, target, *key, e["location"], table_schema(spark, key, e), COMMENTS[key])

    clock = time.perf_counter()

    def stage_done(label: str) -> None:
        nonlocal clock
        now = time.perf_counter()
        log.info("refresh %s: %s took %.1f s", run_id, label, now - clock)
        clock = now

    def start(key: TableKey, stream: DataFrame, transform=None, rules=(), complete=None) -> tuple[StreamingQuery, WriteStats]:
        e = stream_entry(key)
        keys, tiebreak = CLUSTERING.get(key, ((), ()))
        return append_stream(
            spark, stream, location=e["location"], checkpoint=e["checkpoint"], metrics_location=e["metrics"],
            table_name=key[1], transform=transform, rules=rules, cluster_keys=keys, tiebreak=tiebreak, before_write=held.check, complete=complete, alike=ALIKE.get(key, ()),
        )

    def start_silver(bronze_name: str, name: str, transform, complete=None) -> tuple[StreamingQuery, WriteStats]:
        location = stream_entry(("bronze", bronze_name))["location"]
        stream = read_stored_stream(spark, location, bronze_schema(bronze_name), max_files)
        return start(("silver", name), stream, transform, RULES_BY_TABLE[name], complete)

    def stored(key: TableKey) -> DataFrame:
        return read_stored(spark, stream_entry(key)["location"], table_schema(spark, key))

    # 1. bronze: independent streams run side by side
    started = {}
    for name in BRONZE_TABLES:
        if ("bronze", name) in wanted:
            source = sources[SOURCE_OF_BRONZE[name]]
            gained = StructType.fromJson(json.loads(added["bronze", name])).fields if added["bronze", name] else []
            rows = bronze_plan.with_lineage(source.read_stream(spark, max_files, gained), source.qualified_name)
            started["bronze", name] = start(("bronze", name), rows)
    finish(started)
    stage_done("bronze")

    # 2. silver dimensions, side by side
    projections = {"customers": silver.project_customers, "franchises": silver.project_franchises}
    finish({
        ("silver", name): start_silver(name, name, project)
        for name, project in projections.items() if ("silver", name) in wanted
    })
    stage_done("silver dimensions")

    # 3. the sales fact, joined to the dimensions as stored right now. Sales are shuffled for
    # their customers and their clustered place only; franchises come to the sales there.
    def enrich(batch: DataFrame) -> DataFrame:
        sales = side_by_side(silver.type_transactions(batch), ("product", "quantity", "payment_method"))
        return silver.with_customers(sales, stored(("silver", "customers")))

    def enrich_wholly(batch: DataFrame) -> DataFrame:
        return silver.project_transactions(batch, stored(("silver", "franchises")), stored(("silver", "customers")))

    def complete(sales: DataFrame) -> DataFrame:
        return silver.completed_sales(sales, F.broadcast(stored(("silver", "franchises"))))

    if ("silver", "transactions") in wanted:
        few = _recorded(spark, stream_entry(("silver", "franchises"))["metrics"])[0] <= MAX_BROADCAST_FRANCHISES
        steps = (enrich, complete) if few else (enrich_wholly,)
        finish({("silver", "transactions"): start_silver("transactions", "transactions", *steps)})
        stage_done("silver transactions")

    # 4. marts whose inputs changed: sales first, then scoring and the sentiment mart
    def rebuild_mart(key: TableKey, df: DataFrame, inputs: str, placed: bool = False) -> dict:
        held.check()
        layer, name = key
        location = f"{target.table_root(layer, name)}/run-{run_id}"
        metrics = target.metrics(layer, name, f"run-{run_id}")
        keys, tiebreak = CLUSTERING.get(key, ((), ()))
        stats[key] = rebuild(
            spark, df, location=location, metrics_location=metrics, table_name=name,
            cluster_keys=keys, tiebreak=tiebreak, placed=placed,
        ).rows_written
        return {"layer": layer, "table_name": name, "kind": "rebuilt", "location": location, "checkpoint": None,
                "metrics": metrics, "generation": 0, "run_id": run_id, "inputs": inputs}

    def refresh_marts(marts: dict[TableKey, Callable[[], DataFrame]]) -> None:
        marts = {key: build for key, build in marts.items() if key in wanted}
        versions = {
            key: f"{key[1]} {generations[key]} {_recorded(spark, stream_entry(key)['metrics'])[1]}"
            for key in {i for mart in marts for i in INPUTS[mart]}
        }
        stale = {}
        for key in marts:
            inputs = ", ".join(versions[i] for i in INPUTS[key])
            if not rebuild_keys and entries.get(key, {}).get("inputs") == inputs:
                stats[key] = _recorded(spark, entries[key]["metrics"])[0]
            else:
                stale[key] = inputs
        if stale:
            # Independent reads of silver, submitted as concurrent jobs.
            with ThreadPoolExecutor(max_workers=len(stale)) as pool:
                futures = [pool.submit(rebuild_mart, key, marts[key](), inputs) for key, inputs in stale.items()]
                swap_in([f.result() for f in futures])

    sales_entry = stream_entry(("silver", "transactions"))

    def merge_new_sales(name: str) -> dict | None:
        """Brings a sales mart up to date; None if there are no new sales."""
        key, schema = ("gold", name), table_schema(spark, ("silver", "transactions"))
        entry = entries.get(key, {})
        covered = None if rebuild_keys else covered_by(entry.get("inputs"), sales_entry["generation"], gold.SALES_MARTS[name])
        batches = _new_batches(spark, sales_entry["metrics"], covered["batch"] if covered else "")
        if entry and covered and not batches:
            stats[key] = _recorded(spark, entry["metrics"])[0]
            return None
        sales = spark.read.schema(schema).parquet(*[f"{sales_entry['location']}/{batch}" for batch in batches]) if batches else spark.createDataFrame([], schema)
        before = read_stored(spark, entry["location"], table_schema(spark, key)) if covered else None
        pairs = f"{target.root}/_pairs/{name}/run-{run_id}"
        held.check()
        cluster = sum(CLUSTERING.get(key, ((), ())), ())
        mart, folders = merged_mart(spark, gold.SALES_MARTS[name], sales, before, covered["pairs"] if covered else [], pairs, cluster, few=sum(batches.values()) <= MAX_BROADCAST_SALES)
        inputs = {"generation": sales_entry["generation"], "batch": max(batches, default=""), "pairs": folders, "sets": gold.SALES_MARTS[name].sets}
        return rebuild_mart(key, mart, json.dumps(inputs), placed=bool(cluster))

    due = [name for name in gold.SALES_MARTS if ("gold", name) in wanted]
    if due:
        # Independent jobs over the new sales, submitted side by side.
        with ThreadPoolExecutor(max_workers=len(due)) as pool:
            swap_in([e for e in pool.map(merge_new_sales, due) if e])
    stage_done("sales marts")

    reviews = ("silver", "reviews_sentiment")

    @cache
    def classifier() -> SentimentModel | None:
        """The classifier of earlier reviews, or one learned now; only asked for if there are reviews to score."""
        if CLASSIFIER in entries and reviews not in fresh:
            return load_model(entries[CLASSIFIER]["location"])
        location = f"{target.root}/_models/review_classifier/run-{run_id}"
        model = silver.learned_classifier(spark, sources, location)
        if model:
            record_entries(spark, target, [{"layer": CLASSIFIER[0], "table_name": CLASSIFIER[1], "kind": "model", "location": location, "run_id": run_id}])
        return model

    if reviews in wanted:
        finish({reviews: start_silver("reviews", reviews[1], lambda batch: silver.project_reviews(batch, scorer or classifier()))})
        stats[reviews] = _recorded(spark, stream_entry(reviews)["metrics"])[0]
        stage_done("reviews scoring")
    refresh_marts({
        ("gold", "sentiment_by_franchise"): lambda: gold.franchise_sentiment(stored(reviews), stored(("silver", "franchises"))),
    })
    stage_done("sentiment mart")

    with ThreadPoolExecutor(max_workers=len(STREAMING_TABLES)) as pool:
        covered = [key for key in STREAMING_TABLES if key in stats]
        rows = dict(zip(covered, pool.map(lambda key: _recorded(spark, stream_entry(key)["metrics"])[0], covered)))
    totals = {key: ("appended", generations[key], rows[key]) if key in rows else ("stored", 0, stats[key]) for key in stats}
    held.check()
    record_history(spark, target, run_id, started_at, totals)
    return stats


def refresh_full(
    spark: SparkSession,
    sources: Sources,
    target: Target,
    tables: Iterable[str] | None = None,
    *,
    scorer=None,
    max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Rebuild the chosen tables ('layer.table', all fifteen by default) from scratch.

    Returns (layer, table_name, row_count) for every rebuilt table: the chosen
    streaming tables, the streaming tables downstream of them, and the scored reviews
    and six marts, which every rebuild computes anew.
    """
    chosen = parse_table_names(tables)
    refresh(spark, sources, target, rebuild_from_scratch=chosen, scorer=scorer, max_files_per_trigger=max_files_per_trigger)
    rebuilt = _with_downstream(chosen) | set(REBUILT_TABLES)
    stored = StoredTables.of(spark, target)
    frames = [
        stored.read(key).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(key[0]).alias("layer"), F.lit(key[1]).alias("table_name"), "row_count"
        )
        for key in ALL_TABLES
        if key in rebuilt
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def register_tables(spark: SparkSession, target: Target) -> list[str]:
    """Register every stored table of ``target`` in this session's catalog.

    Useful in a new session (a dashboard, a notebook) with Spark's in-memory
    catalog: the registry under the root says where each table currently lives.
    Returns the qualified names registered.
    """
    names = []
    for key, entry in current_entries(spark, target).items():
        if key in COMMENTS:
            publish(spark, target, key[0], key[1], entry["location"], table_schema(spark, key, entry), COMMENTS[key])
            names.append(f"{target.database(key[0])}.{key[1]}")
    return names
