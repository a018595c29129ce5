"""Named data-quality rules of the silver layer.

A rule is a row predicate on a silver table's *output* columns. ``drop`` rules remove
failing rows; ``warn`` rules keep them. Every rule is checked on every projected
row before anything is dropped, and a NULL result counts as a failure.

Counting is one aggregate over the rows (``measure``) or, while a table is being
written, a ``DataFrame.observe`` on the written rows (``rule_observations``), so the
counts never need a second read of the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DROP = "drop"
WARN = "warn"


@dataclass(frozen=True)
class Rule:
    table: str
    name: str
    action: str
    check: Callable[[], Column]

    def passes(self) -> Column:
        """True when the row passes; a NULL check result is a failure."""
        return F.coalesce(self.check(), F.lit(False))


CUSTOMER_RULES = (
    Rule("customers", "valid_customer_id", DROP, lambda: F.col("customer_id").isNotNull()),
    Rule("customers", "valid_customer_name", WARN, lambda: F.col("customer_name").isNotNull()),
    Rule(
        "customers",
        "valid_email",
        WARN,
        lambda: F.col("email_address").isNull() | F.col("email_address").contains("@"),
    ),
)

FRANCHISE_RULES = (
    Rule("franchises", "valid_franchise_id", DROP, lambda: F.col("franchise_id").isNotNull()),
    Rule("franchises", "valid_franchise_name", WARN, lambda: F.col("franchise_name").isNotNull()),
    Rule("franchises", "valid_country", WARN, lambda: F.col("country").isNotNull()),
    Rule(
        "franchises",
        "valid_coordinates",
        WARN,
        lambda: F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180),
    ),
)

# Card schemes accepted as a valid payment method, after trimming and lower-casing.
CARD_SCHEMES = ("visa", "mastercard", "amex")

TRANSACTION_RULES = (
    Rule("transactions", "valid_transaction_id", DROP, lambda: F.col("transaction_id").isNotNull()),
    Rule("transactions", "positive_quantity", DROP, lambda: F.col("quantity") > 0),
    Rule("transactions", "positive_total_price", DROP, lambda: F.col("total_price") > 0),
    Rule(
        "transactions",
        "valid_payment_method",
        WARN,
        lambda: F.col("payment_method").isin(*CARD_SCHEMES),
    ),
    Rule("transactions", "known_franchise", WARN, lambda: F.col("franchise_name").isNotNull()),
    Rule("transactions", "known_customer", WARN, lambda: F.col("customer_name").isNotNull()),
)

SENTIMENT_LABELS = ("positive", "negative", "neutral", "mixed")

REVIEW_RULES = (
    Rule("reviews_sentiment", "valid_review_id", WARN, lambda: F.col("review_id").isNotNull()),
    Rule(
        "reviews_sentiment",
        "known_sentiment",
        WARN,
        lambda: F.col("sentiment").isNull() | F.col("sentiment").isin(*SENTIMENT_LABELS),
    ),
)

RULES_BY_TABLE = {
    "customers": CUSTOMER_RULES,
    "franchises": FRANCHISE_RULES,
    "transactions": TRANSACTION_RULES,
    "reviews_sentiment": REVIEW_RULES,
}

ALL_RULES = CUSTOMER_RULES + FRANCHISE_RULES + TRANSACTION_RULES + REVIEW_RULES


def drop_rules(rules: Sequence[Rule]) -> list[Rule]:
    return [r for r in rules if r.action == DROP]


def passes_drop_rules(rules: Sequence[Rule]) -> Column:
    """True when a row passes every drop rule of ``rules``."""
    checks = [r.passes() for r in drop_rules(rules)]
    return reduce(lambda a, b: a & b, checks, F.lit(True))


def enforce(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep the rows that pass every drop rule."""
    if not drop_rules(rules):
        return df
    return df.where(passes_drop_rules(rules))


def rule_observations(rules: Sequence[Rule]) -> list[Column]:
    """Aggregates for ``observe``: rows checked, rows failing a drop rule, passes per rule."""
    return [
        F.count(F.lit(1)).alias("rows_checked"),
        F.count_if(~passes_drop_rules(rules)).alias("rows_dropped"),
        *[F.count_if(r.passes()).alias(f"passed__{r.name}") for r in rules],
    ]


def measure(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Pass and fail counts of ``rules`` over ``df`` in a single aggregation.

    Returns one row per rule: table_name, rule, action, passed, failed.
    """
    counts = df.agg(*rule_observations(rules))
    entries = [
        F.struct(
            F.lit(r.table).alias("table_name"),
            F.lit(r.name).alias("rule"),
            F.lit(r.action).alias("action"),
            F.col(f"passed__{r.name}").cast("bigint").alias("passed"),
            (F.col("rows_checked") - F.col(f"passed__{r.name}")).cast("bigint").alias("failed"),
        )
        for r in rules
    ]
    return counts.select(F.explode(F.array(*entries)).alias("m")).select("m.*")


def balance(df: DataFrame, table: str, rules: Sequence[Rule]) -> DataFrame:
    """One row: table_name, rows_checked, rows_kept, rows_dropped by the drop rules."""
    return df.agg(
        F.count(F.lit(1)).alias("rows_checked"),
        F.count_if(~passes_drop_rules(rules)).alias("rows_dropped"),
    ).select(
        F.lit(table).alias("table_name"),
        F.col("rows_checked").cast("bigint"),
        (F.col("rows_checked") - F.col("rows_dropped")).cast("bigint").alias("rows_kept"),
        F.col("rows_dropped").cast("bigint"),
    )


def drop_reasons(df: DataFrame, table: str, rules: Sequence[Rule]) -> DataFrame:
    """Rows removed by the drop rules, per combination of failed rules.

    One row per distinct set of failed drop rules: table_name, failed_rules (rule
    names joined by ',' in rule order) and row_count. The counts add up to the
    table's dropped rows, so the quarantine is accounted for exactly.
    """
    drops = drop_rules(rules)
    if not drops:
        return df.sparkSession.createDataFrame([], "table_name string, failed_rules string, row_count bigint")
    failed = F.concat_ws(",", *[F.when(~r.passes(), F.lit(r.name)) for r in drops])
    return (
        df.where(~passes_drop_rules(rules))
        .groupBy(failed.alias("failed_rules"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(table).alias("table_name"), "failed_rules", "row_count")
    )
