"""All fifteen tables as lazy batch DataFrames over one source set.

``BatchLayers`` wires the layer functions together the way the refresh job does,
without writing anything: each property is a DataFrame plan that Catalyst prunes and
pushes down as a whole. Use it for ad-hoc questions, backfills and checks; the
scheduled job in :mod:`ovenflow.streaming.refresh` stores the same results.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ovenflow.plans import bronze, gold, silver
from ovenflow.sources.raw import Sources, sources_in


class BatchLayers:
    def __init__(self, spark: SparkSession, sources: Sources, scorer=None):
        self.spark = spark
        self.sources = sources
        self._scorer = scorer

    @classmethod
    def over(cls, spark: SparkSession, source_dir: str, scorer=None) -> "BatchLayers":
        return cls(spark, sources_in(source_dir), scorer)

    @cached_property
    def scorer(self):
        """The given model, or the one that the sources' labelled reviews teach."""
        return self._scorer or silver.learned_classifier(self.spark, self.sources)

    def raw(self, source_name: str) -> DataFrame:
        return self.sources.read(self.spark, source_name)

    def bronze(self, source_name: str) -> DataFrame:
        src = self.sources[source_name]
        return bronze.with_lineage(src.read(self.spark), src.qualified_name)

    # silver, as projected before the drop rules
    @cached_property
    def projected_customers(self) -> DataFrame:
        return silver.project_customers(self.bronze("sales_customers"))

    @cached_property
    def projected_franchises(self) -> DataFrame:
        return silver.project_franchises(self.bronze("sales_franchises"))

    @cached_property
    def projected_transactions(self) -> DataFrame:
        return silver.project_transactions(
            self.bronze("sales_transactions"), self.franchises, self.customers
        )

    @cached_property
    def projected_reviews(self) -> DataFrame:
        return silver.project_reviews(self.bronze("media_customer_reviews"), self.scorer)

    # silver tables
    @cached_property
    def customers(self) -> DataFrame:
        return silver.conform_customers(self.bronze("sales_customers"))

    @cached_property
    def franchises(self) -> DataFrame:
        return silver.conform_franchises(self.bronze("sales_franchises"))

    @cached_property
    def transactions(self) -> DataFrame:
        return silver.enrich_transactions(self.bronze("sales_transactions"), self.franchises, self.customers)

    @cached_property
    def reviews(self) -> DataFrame:
        return silver.score_reviews(self.bronze("media_customer_reviews"), self.scorer)

    # gold marts
    @cached_property
    def daily_sales(self) -> DataFrame:
        return gold.daily_sales(self.transactions)

    @cached_property
    def product_sales(self) -> DataFrame:
        return gold.product_sales(self.transactions)

    @cached_property
    def franchise_scorecard(self) -> DataFrame:
        return gold.franchise_scorecard(self.transactions)

    @cached_property
    def country_sales(self) -> DataFrame:
        return gold.country_sales(self.transactions)

    @cached_property
    def customer_value(self) -> DataFrame:
        return gold.customer_value(self.transactions)

    @cached_property
    def franchise_sentiment(self) -> DataFrame:
        return gold.franchise_sentiment(self.reviews, self.franchises)
