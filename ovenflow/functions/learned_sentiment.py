"""Review sentiment learned from texts that people labelled.

Two logistic regressions answer whether a text says something favourable and whether it says
something unfavourable; both together give ``mixed``, neither gives ``neutral``. They see
each word with what comes before it in its clause, so that ``not stale`` and ``stale`` count
as different words, and the polarity that the word lists of the default classifier give it,
which helps with words that few labelled texts have. Fitting and scoring run in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenflow.functions.sentiment import CLAUSE_ENDS, LABELS, Lexicon, phrase_hits, sql_array

#: Words before another one in which a negation still covers it.
_REACH = 8
_FEATURES = 4096
_ASPECTS = {"favourable": ("positive", "mixed"), "unfavourable": ("negative", "mixed")}
_LETTER = r"[\p{L}\p{M}]"


def _with_features(df: DataFrame, text_col: str, lexicon: Lexicon) -> DataFrame:
    """Adds ``_features``: the words of a text, each with its negation, and their polarities."""
    negators, ends = sql_array(lexicon.negators), sql_array(CLAUSE_ENDS)
    # "Not ... more stale" praises nothing, so "more" has a scope of its own behind a negation.
    scope = (
        f"aggregate(slice(_tokens, greatest(1, i + 1 - {_REACH}), least(i, {_REACH})), '', (s, t) -> CASE WHEN array_contains({ends}, t) THEN '' "
        f"WHEN array_contains({negators}, t) THEN 'not ' WHEN t = 'more' AND s = 'not ' THEN 'not more ' ELSE s END)"
    )
    word = "substring_index(w, ' ', -1)"
    signs = ("'-'", "'+'")
    polarity = f"CASE WHEN array_contains({sql_array(lexicon.positive)}, {word}) THEN if(w LIKE 'not %' AND w NOT LIKE 'not more %', {signs[0]}, {signs[1]}) "
    polarity += f"WHEN array_contains({sql_array(lexicon.negative)}, {word}) THEN if(w LIKE 'not %' AND w NOT LIKE 'not more %', {signs[1]}, {signs[0]}) END"
    phrases = [F.when(phrase_hits(F.col(text_col), found) > 0, sign) for found, sign in ((lexicon.positive_phrases, "+"), (lexicon.negative_phrases, "-"))]
    tokens = F.regexp_extract_all(F.lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit(rf"{_LETTER}+|[.,;:!?]"), 0)
    words = df.withColumn("_tokens", tokens).withColumn("_words", F.expr(f"transform(_tokens, (w, i) -> concat({scope}, w))"))
    every = F.concat("_words", F.expr(f"transform(_words, w -> {polarity})"), F.array(*phrases))
    return words.withColumn("_features", F.array_distinct(F.array_compact(every))).drop("_tokens", "_words")


def _hashed(df: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=_FEATURES, binary=True, inputCol="_features", outputCol="_vector").transform(df).drop("_features")


@dataclass(frozen=True)
class SentimentModel:
    """A fitted classifier: one regression for each aspect."""

    regressions: dict[str, LogisticRegressionModel]
    lexicon: Lexicon = Lexicon()

    def label(self, df: DataFrame, text_col: str, out_col: str = "sentiment") -> DataFrame:
        """Adds ``out_col``; null for a text without letters."""
        scored = _hashed(_with_features(df, text_col, self.lexicon))
        for regression in self.regressions.values():
            scored = regression.transform(scored)
        says = lambda aspect: F.col(f"_{aspect}") == 1
        both, text = says("favourable") & says("unfavourable"), F.col(text_col)
        label: Column = F.when(text.isNull() | ~text.rlike(_LETTER), F.lit(None).cast("string")).when(both, "mixed")
        label = label.when(says("favourable"), "positive").when(says("unfavourable"), "negative").otherwise("neutral")
        return scored.select(*(df[name] for name in df.columns if name != out_col), label.alias(out_col))

    def save(self, path: str) -> None:
        for aspect, regression in self.regressions.items():
            regression.save(f"{path}/{aspect}")


def load_model(path: str) -> SentimentModel:
    """A model that :meth:`SentimentModel.save` stored; the default word lists belong to it."""
    return SentimentModel({aspect: LogisticRegressionModel.load(f"{path}/{aspect}") for aspect in _ASPECTS})


def people_labels(labelled: DataFrame, text_col: str = "review", label_col: str = "sentiment") -> DataFrame:
    """``text`` and ``label`` of the rows with one of the four labels, case and outer spaces aside."""
    return labelled.select(F.col(text_col).alias("text"), F.lower(F.trim(label_col)).alias("label")).where(F.col("label").isin(*LABELS))


def fit_sentiment(examples: DataFrame, regularization: float = 0.01, iterations: int = 10, lexicon: Lexicon = Lexicon()) -> SentimentModel | None:
    """Learns from ``text`` and ``label`` of every row. None without examples for and against each aspect."""
    rows = _hashed(_with_features(examples.where("text is not null"), "text", lexicon))
    rows = rows.select("_vector", *(F.col("label").isin(*labels).cast("double").alias(f"{aspect}_label") for aspect, labels in _ASPECTS.items())).cache()
    try:
        spread = rows.agg(*(F.count_distinct(f"{aspect}_label") for aspect in _ASPECTS)).first()
        if min(spread) < 2:
            return None
        fitted = {}
        for aspect in _ASPECTS:
            columns = {"labelCol": f"{aspect}_label", "predictionCol": f"_{aspect}", "probabilityCol": f"_{aspect}_chance", "rawPredictionCol": f"_{aspect}_score"}
            fitted[aspect] = LogisticRegression(featuresCol="_vector", regParam=regularization, maxIter=iterations, **columns).fit(rows)
        return SentimentModel(fitted, lexicon)
    finally:
        rows.unpersist()
