"""What reviews are about, found from the words they share.

Each review is a point whose coordinates are its words, rare ones weighing more, and k-means
gathers these points into topics. The model is fitted on distinct texts, each weighted by how
often it was sent, and then gives every review its topic from its words alone.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenflow.plans.layers import BatchLayers
from ovenflow.sources.tables import shared_scratch_root

#: Topics are told apart by so many of the most common words; all words count as typical ones.
VOCABULARY = 20_000
TYPICAL_WORDS = 10


def with_words(reviews: DataFrame) -> DataFrame:
    """Adds ``_words``: runs of letters of any script, in lower case."""
    return reviews.withColumn("_words", F.coalesce(F.regexp_extract_all(F.lower("review"), F.lit("(\\p{L}+)")), F.expr("cast(array() as array<string>)")))


def topic_model(texts: DataFrame, topics: int, seed: int = 7) -> PipelineModel:
    """Learns topics from ``_words`` and ``_n``, the number of reviews with these words."""
    return Pipeline(stages=[
        CountVectorizer(inputCol="_words", outputCol="_counts", vocabSize=VOCABULARY, binary=True),
        IDF(inputCol="_counts", outputCol="_weights"),
        Normalizer(inputCol="_weights", outputCol="_point"),
        KMeans(featuresCol="_point", predictionCol="_cluster", weightCol="_n", k=topics, seed=seed, maxIter=40, solver="row"),
    ]).fit(texts)


def typical_words(texts: DataFrame) -> DataFrame:
    """Per ``topic``, up to ten words that stand in a greater share of its reviews than of all others."""
    sizes = texts.groupBy("topic").agg(F.sum("_n").alias("size")).withColumn("all", F.sum("size").over(Window.partitionBy(F.lit(0))))
    found = texts.select("topic", "_n", F.explode(F.array_distinct("_words")).alias("word")).groupBy("topic", "word").agg(F.sum("_n").alias("inside"))
    everywhere = found.groupBy("word").agg(F.sum("inside").alias("total"))
    shares = found.join(everywhere, "word").join(F.broadcast(sizes), "topic").select(
        "topic", "word", (F.col("inside") / F.col("size")).alias("share"),
        F.when(F.col("all") > F.col("size"), (F.col("total") - F.col("inside")) / (F.col("all") - F.col("size"))).otherwise(0.0).alias("elsewhere"),
    )
    # Frequent in the topic and rare elsewhere; one review in a hundred more keeps chance finds down.
    typical = F.col("share") * F.log(F.col("share") / (F.col("elsewhere") + 0.01))
    best = Window.partitionBy("topic").orderBy(typical.desc(), "word")
    top = shares.where("share > elsewhere").withColumn("place", F.row_number().over(best)).where(F.col("place") <= TYPICAL_WORDS)
    return top.groupBy("topic").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]).alias("topic_words"))


def with_topics(reviews: DataFrame, topics: int = 8) -> DataFrame:
    """Adds ``topic``, from 1 to ``topics``, and ``topic_words`` to reviews with a ``review`` text.

    Reviews with the same words in the same order share a topic. Those without words have
    none. Fewer distinct texts than ``topics`` make fewer topics.
    """
    shared_scratch_root(reviews.sparkSession)
    worded = with_words(reviews)
    texts = worded.where(F.size("_words") > 0).groupBy("_words").agg(F.count("*").cast("double").alias("_n")).checkpoint()
    if texts.isEmpty():
        return reviews.withColumns({"topic": F.lit(None).cast("int"), "topic_words": F.lit(None).cast("array<string>")})
    model = topic_model(texts, topics)
    number = F.when(F.size("_words") > 0, F.col("_cluster") + 1).cast("int")
    words = typical_words(model.transform(texts).select("_words", "_n", number.alias("topic")))
    # At most one row for each topic.
    return model.transform(worded).withColumn("topic", number).join(F.broadcast(words), "topic", "left").select(*reviews.columns, "topic", "topic_words")


def review_topics(spark: SparkSession, source_dir: str, topics: int = 8) -> DataFrame:
    """Every scored review with its subject, to count complaints by subject and shop."""
    reviews = BatchLayers.over(spark, source_dir).reviews
    return with_topics(reviews.select("review_id", "franchise_id", "review", "sentiment"), topics)
