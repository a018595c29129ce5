"""Queries without an exact SQL answer, checked by their laws or by brute force."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ovenflow.plans import analytics, queries, reports
from ovenflow.plans.layers import BatchLayers
from ovenflow.sources.raw import sources_in
from ovenflow.sources.tables import fresh_target
from ovenflow.streaming.refresh import StoredTables, refresh
from tests.compare import duckdb_over


@pytest.fixture(scope="module")
def layers(spark, sf001):
    return BatchLayers.over(spark, sf001)


def test_bronze_round_trip_keeps_every_row(spark, sf0001):
    target = fresh_target(spark, "roundtrip")
    refresh(spark, sources_in(sf0001), target, tables=["bronze"])
    stored = StoredTables.of(spark, target)
    source = sources_in(sf0001)
    for bronze_name, source_name in [("transactions", "sales_transactions"), ("reviews", "media_customer_reviews"),
                                     ("customers", "sales_customers"), ("franchises", "sales_franchises"),
                                     ("suppliers", "sales_suppliers")]:
        raw = source.read(spark, source_name)
        kept = stored.read(("bronze", bronze_name))
        assert Counter(map(tuple, kept.select(*raw.columns).collect())) == Counter(map(tuple, raw.collect()))
        names = {r[0] for r in kept.select("_source_table").distinct().collect()}
        assert {n.split(".")[-1] for n in names} == {source_name}
        assert kept.where(F.col("_ingested_at").isNull()).count() == 0


def test_sentiment_mart_laws(layers, sf001):
    mart = layers.franchise_sentiment.collect()
    for r in mart:
        buckets = r.positive_reviews + r.negative_reviews + r.neutral_reviews + r.mixed_reviews + r.unscored_reviews
        assert buckets == r.total_reviews
    con = duckdb_over(sf001)
    expected = con.execute(
        "SELECT count(*) FROM media_customer_reviews r LEFT JOIN sales_franchises f "
        "ON r.franchiseID = f.franchiseID AND f.franchiseID IS NOT NULL "
        "WHERE r.review IS NOT NULL AND length(trim(r.review, ' ')) > 0"
    ).fetchall()[0][0]
    assert sum(r.total_reviews for r in mart) == expected
    distribution = reports.sentiment_distribution(layers.franchise_sentiment).collect()
    assert len(distribution) == 4
    assert sum(r.reviews for r in distribution) == expected - sum(r.unscored_reviews for r in mart)


def test_monthly_sentiment_totals(layers, sf001):
    rows = analytics.monthly_sentiment(layers.reviews).collect()
    for r in rows:
        assert r.positive + r.negative + r.neutral + r.mixed + r.unscored == r.total_reviews
    con = duckdb_over(sf001)
    expected = dict(
        ((y, m), n)
        for y, m, n in con.execute(
            "SELECT year(timezone('UTC', review_date)), month(timezone('UTC', review_date)), count(*) "
            "FROM media_customer_reviews WHERE review IS NOT NULL AND length(trim(review, ' ')) > 0 GROUP BY ALL"
        ).fetchall()
    )
    assert {(r.review_year, r.review_month): r.total_reviews for r in rows} == expected


def test_worst_franchises_are_the_top_of_the_order(layers):
    mart = layers.franchise_sentiment.where(F.col("total_reviews") >= 3).toPandas()
    mart["share"] = mart["negative_pct"].astype(float) / 100
    ordered = mart.sort_values(["share", "total_reviews"], ascending=[False, False])
    worst = reports.sentiment_worst(layers.franchise_sentiment).toPandas()
    assert len(worst) == min(10, len(ordered))
    assert (worst["total_reviews"] >= 3).all()
    cut = ordered.iloc[len(worst) - 1]
    for _, r in worst.iterrows():
        assert (float(r.negative_share), r.total_reviews) >= (cut.share, cut.total_reviews)
    pairs = list(zip(worst["negative_share"].astype(float), worst["total_reviews"]))
    assert pairs == sorted(pairs, reverse=True)


def test_sentiment_vs_revenue_adds_up(layers):
    joined = {r.franchise_id: r for r in analytics.sentiment_vs_revenue(layers.franchise_scorecard, layers.franchise_sentiment).collect()}
    revenue = {}
    for r in layers.franchise_scorecard.where(F.col("franchise_id").isNotNull()).collect():
        revenue[r.franchise_id] = revenue.get(r.franchise_id, 0) + r.total_revenue
    reviews = {}
    for r in layers.franchise_sentiment.where(F.col("franchise_id").isNotNull()).collect():
        reviews[r.franchise_id] = reviews.get(r.franchise_id, 0) + r.total_reviews
    assert set(joined) == set(revenue) & set(reviews)
    for k, r in joined.items():
        assert r.total_revenue == revenue[k] and r.total_reviews == reviews[k]


def _relative_errors(exact: dict, approx: dict) -> list[float]:
    assert set(exact) == set(approx)
    return [abs(approx[k] - v) / v for k, v in exact.items() if v > 0]


def test_approx_daily_buyers_within_bounds(layers):
    tx = layers.transactions
    exact = {r[0]: r[1] for r in tx.groupBy("transaction_date").agg(F.count_distinct("customer_id")).collect()}
    approx = {r.sale_date: r.approx_customers for r in analytics.approx_customers_by_day(tx).collect()}
    errors = _relative_errors(exact, approx)
    assert max(errors) <= 0.15 and sum(errors) / len(errors) <= 0.05


def test_approx_franchise_buyers_small_groups_within_five_percent(layers):
    tx = layers.transactions
    exact = {r[0]: r[1] for r in tx.groupBy("franchise_id").agg(F.count_distinct("customer_id")).collect()}
    approx = {r.franchise_id: r.approx_customers for r in analytics.approx_customers_by_franchise(tx).collect()}
    for k, v in exact.items():
        if 0 < v <= 100:
            assert abs(approx[k] - v) / v <= 0.05, k


def test_ticket_quantiles_sit_near_their_exact_positions(layers):
    tx = layers.transactions
    values: dict = {}
    for r in tx.select("franchise_country", "total_price").collect():
        values.setdefault(r.franchise_country, []).append(r.total_price)
    for r in analytics.approx_ticket_quantiles(tx).collect():
        group = sorted(values[r.country])
        n = len(group)
        assert r.total_orders == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_pos = max(1, math.ceil(q * n))
            slack = max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(group) if v == got]
            assert positions and min(abs(p - exact_pos) for p in positions) <= slack, (r.country, q)


def test_custom_model_labels_every_kept_review(spark, sf0001):
    scored = queries.silver_reviews_with_model(spark, sf0001)
    labels = {r[0] for r in scored.select("sentiment").distinct().collect()}
    assert labels <= {"positive", "negative", "neutral", "mixed", None}
    assert scored.count() == BatchLayers.over(spark, sf0001).reviews.count()

    def always_neutral(texts):
        return texts.map(lambda _: "neutral")

    own = BatchLayers.over(spark, sf0001, scorer=always_neutral).reviews
    assert {r[0] for r in own.select("sentiment").distinct().collect()} == {"neutral"}


def test_drop_reasons_account_for_every_dropped_row(spark, sf001):
    from ovenflow.plans import audits

    layers = BatchLayers.over(spark, sf001)
    dropped = {r.table_name: r.rows_dropped for r in audits.kept_dropped_balance(layers).collect()}
    reasons = audits.dropped_row_reasons(layers).collect()
    totals: dict = {}
    for r in reasons:
        totals[r.table_name] = totals.get(r.table_name, 0) + r.row_count
        assert r.failed_rules
    for table in ("customers", "franchises", "transactions"):
        assert totals.get(table, 0) == dropped[table]
    from ovenflow.operators.quality import RULES_BY_TABLE, drop_rules

    for r in reasons:
        allowed = {rule.name for rule in drop_rules(RULES_BY_TABLE[r.table_name])}
        assert set(r.failed_rules.split(",")) <= allowed, r


def test_model_with_a_load_hook_labels_reviews(spark, sf0001):
    class CountingModel:
        """A made-up model whose weights are prepared in load()."""

        def load(self):
            return lambda texts: texts.map(lambda t: "positive" if "good" in t.lower() else "neutral")

    scored = BatchLayers.over(spark, sf0001, scorer=CountingModel()).reviews
    labels = {r[0] for r in scored.select("sentiment").distinct().collect()}
    assert labels <= {"positive", "neutral"} and "positive" in labels
