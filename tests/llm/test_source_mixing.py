"""Mixtures meet their targets; odd and empty tables."""

import pytest
from pyspark.sql import functions as F

from ovenflow.llm import source_mixing
from ovenflow.llm.source_mixing import mixed_documents, plan_mixture

SCHEMA = "doc_id bigint, text string, source string"


def _targets(sizes: dict, weights: dict, total: float) -> dict:
    """Shares the total by weight, again and again, until no source has more than twice its size."""
    full: dict = {}
    while True:
        left = total - sum(full.values())
        rest = {s: left * weights[s] / sum(weights[r] for r in sizes if r not in full) for s in sizes if s not in full}
        above = {s: 2.0 * sizes[s] for s in rest if rest[s] > 2 * sizes[s]}
        if not above:
            return full | rest
        full |= above


def test_sources_meet_their_targets(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "_CELL_ROWS", 50)
    # Invented texts of 0 to 60 words; one source has a third of them, many with the same size.
    sources = ["web", "web", "web", None, "Zeitung", "b", "\U0001f950", "ä", "b"]
    rows = [(i, "word " * (7 if i % 4 == 0 else i * i % 61), sources[i % 9]) for i in range(1800)] + [(5000, None, "web"), (5001, "", "empty"), (None, "no id", "b")]
    documents = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as size", "2 as rate", "'x' as source_key")
    plan = plan_mixture(documents, (3, 1, 2)).collect()
    assert len(plan) == len(rows)

    sizes: dict = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    ordered = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    expected = _targets(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(ordered)}, 1.5 * sum(sizes.values()))
    taken = dict.fromkeys(sizes, 0)
    for row in plan:
        assert row.copies in (0, 1, 2) and row.source_size == sizes[row.source]
        assert row.target == pytest.approx(expected[row.source])
        taken[row.source] += row.size * row.copies
    for source, words in taken.items():
        # Cells of equal documents may each be off by one document.
        assert abs(words - expected[source]) <= 0.02 * sizes[source] + 10, source

    # A source's rates tilt with size, one way.
    web = sorted({(r.size, r.rate) for r in plan if r.source == "web"})
    rates = [rate for _, rate in web]
    assert rates in (sorted(rates), sorted(rates, reverse=True)) and web[0] == (0, 1.0)


def test_reruns_agree_whatever_the_partitions(spark):
    documents = spark.range(500).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a b "), (F.col("id") % 5).cast("int")).alias("text"), (F.col("id") % 3).cast("string").alias("source"))
    first = {tuple(r) for r in plan_mixture(documents, (3, 1, 2)).collect()}
    assert first == {tuple(r) for r in plan_mixture(documents.repartition(7), (3, 1, 2)).collect()}


def test_documents_are_repeated(spark):
    documents = spark.createDataFrame([(1, "a b c", "x"), (2, "d e", "y"), (3, "f", "y"), (None, "g", "x")], SCHEMA)
    plan = documents.selectExpr("doc_id", "cast(doc_id - 1 as int) as copies")
    mixed = mixed_documents(documents, plan)
    assert mixed.columns == documents.columns
    assert sorted(r.doc_id for r in mixed.collect()) == [2, 3, 3]


def test_no_documents(spark):
    assert plan_mixture(spark.createDataFrame([], SCHEMA), (3, 1, 2)).count() == 0
