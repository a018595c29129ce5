"""Default review sentiment classifier, evaluated in the JVM.

The classifier lower-cases the text, takes runs of letters (with combining marks) as
words, and looks each word up in small positive and negative word lists covering
English, Portuguese, Spanish, French and German. A word directly after a negator, or
one word further (``not good``, ``not very good``), counts with the opposite polarity.
Japanese has no spaces between words, so Japanese phrases are counted as substrings.

Labels: both polarities present gives ``mixed``, one gives that label, none gives
``neutral``, and text without any letters (digits, punctuation, emoji) gives NULL.

All of it is built from Spark SQL higher-order functions, so scoring runs inside the
executors' JVM without a Python worker. Lists are arguments, so a team can swap in
its own vocabulary; a model of its own plugs in through
:func:`ovenflow.plans.silver.score_reviews`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

LABELS = ("positive", "negative", "neutral", "mixed")

# Favourable words, one inflected form per entry, lower case.
POSITIVE_WORDS = (
    # English
    "good", "great", "excellent", "fresh", "delicious", "tasty", "lovely", "love", "loved",
    "loves", "perfect", "perfectly", "friendly", "cheerful", "quick", "fast", "warm",
    "welcome", "welcoming", "amazing", "awesome", "wonderful", "fantastic", "best", "nice",
    "flaky", "crispy", "crisp", "fluffy", "smile", "smiling", "helpful", "kind", "clean",
    "worth", "recommend", "recommended", "enjoyed", "enjoy", "happy", "pleasant", "superb",
    "yummy", "outstanding", "favourite", "favorite", "polite", "generous",
    # Portuguese
    "bom", "boa", "ótimo", "ótima", "excelente", "fresco", "fresca", "saboroso", "saborosa",
    "delicioso", "deliciosa", "gostoso", "gostosa", "simpático", "simpática", "rápido",
    "perfeito", "perfeita",
    # Spanish
    "bueno", "buena", "rico", "rica", "sabroso", "sabrosa", "amable", "rápida", "perfecto",
    "perfecta", "estupendo", "maravilloso",
    # French
    "bon", "bonne", "excellent", "délicieux", "délicieuse", "parfait", "parfaite", "parfaits",
    "parfaites", "frais", "fraîche", "aimable", "sympathique", "rapide", "savoureux",
    # German
    "gut", "gute", "guter", "gutes", "lecker", "frisch", "frische", "freundlich",
    "freundliche", "freundliches", "freundlicher", "schnell", "perfekt", "toll", "super",
    "köstlich", "ausgezeichnet",
)

# Unfavourable words, one inflected form per entry, lower case.
NEGATIVE_WORDS = (
    # English
    "bad", "awful", "terrible", "horrible", "stale", "slow", "soggy", "burnt", "burned",
    "dirty", "rude", "overpriced", "expensive", "cold", "dry", "wrong", "worst", "poor",
    "disappointing", "disappointed", "disgusting", "bland", "mouldy", "moldy",
    "unfriendly", "noisy", "sour", "greasy", "undercooked", "overcooked", "mistake", "hate",
    "hated", "complaint", "complaints",
    # Portuguese
    "ruim", "demorado", "demorada", "frio", "fria", "seco", "seca", "caro", "sujo",
    "suja", "péssimo", "péssima", "lento", "lenta", "mal",
    # Spanish
    "malo", "mala", "frío", "fría", "lento", "sucio", "sucia", "caro", "terrible", "pésimo",
    "pésima", "tarde",
    # French
    "mauvais", "mauvaise", "lent", "lente", "froid", "froide", "sec", "sèche",
    "cher", "chère", "décevant", "décevante", "rassis", "brûlé",
    # German
    "schlecht", "schlechte", "trocken", "trockene", "kalt", "kalte", "langsam", "leider",
    "teuer", "schmutzig", "unfreundlich", "verbrannt",
)

# Words that flip the polarity of judgements behind them in the same clause, lower case.
NEGATORS = (
    "not", "no", "never", "nothing", "hardly", "isn", "wasn", "don", "didn", "t",
    "não", "nem", "nunca", "nada", "ni", "pas", "jamais", "nicht", "kein", "keine",
    "nie",
)

# Japanese phrases counted as substrings (no word boundaries in the script).
POSITIVE_PHRASES_JA = ("親切", "おいしい", "美味しい", "新鮮", "最高", "丁寧", "素晴らしい", "好き")
NEGATIVE_PHRASES_JA = ("まずい", "遅い", "冷たい", "高い", "汚い", "残念", "ひどい", "古い")


@dataclass(frozen=True)
class Lexicon:
    """Word lists of the default classifier."""

    positive: tuple[str, ...] = POSITIVE_WORDS
    negative: tuple[str, ...] = NEGATIVE_WORDS
    negators: tuple[str, ...] = NEGATORS
    positive_phrases: tuple[str, ...] = field(default=POSITIVE_PHRASES_JA)
    negative_phrases: tuple[str, ...] = field(default=NEGATIVE_PHRASES_JA)


def sql_array(words: tuple[str, ...]) -> str:
    quoted = ", ".join("'" + w.replace("\\", "\\\\").replace("'", "\\'") + "'" for w in words)
    return f"array({quoted})" if words else "cast(array() as array<string>)"


#: Words before a judgement in which a negation still turns it round ("not at all fresh or tasty").
NEGATION_REACH = 5
#: Punctuation and words of contrast end what a negation covers.
CLAUSE_ENDS = (".", ",", ";", ":", "!", "?", "but", "however", "aber", "sondern", "mais", "pero", "sino", "mas")


def _phrase_pattern(phrases: tuple[str, ...]) -> str:
    return "|".join(phrases).replace("\\", "\\\\").replace("'", "\\'")


def phrase_hits(text: Column, phrases: tuple[str, ...]) -> Column:
    """How often any of the phrases stands in the text."""
    return F.size(F.regexp_extract_all(text, F.lit(f"({_phrase_pattern(phrases)})"), 1)) if phrases else F.lit(0)


def _unique(words: tuple[str, ...], exclude: tuple[str, ...] = ()) -> tuple[str, ...]:
    seen = set(exclude)
    out = []
    for w in words:
        if w not in seen:
            seen.add(w)
            out.append(w)
    return tuple(out)


def with_sentiment(df, text_col: str, out_col: str = "sentiment", lexicon: Lexicon = Lexicon()):
    """Add ``out_col`` with the default classifier's label of ``text_col``.

    Two helper columns (the words and their signed polarities) are computed once
    and dropped again, so the tokenizer runs once per row.
    """
    text = F.col(text_col)
    positive = _unique(lexicon.positive)
    # A word in both lists counts as positive.
    negative = _unique(lexicon.negative, exclude=positive)
    polarity_map = (
        "map_from_arrays("
        f"concat({sql_array(positive)}, {sql_array(negative)}), "
        f"concat(array_repeat(1, {len(positive)}), array_repeat(-1, {len(negative)})))"
    )
    negators = sql_array(_unique(lexicon.negators))
    clause_ends = sql_array(CLAUSE_ENDS)
    tokens = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+|[.,;:!?]"), 0)
    signed = F.expr(
        "transform(_tokens, (w, i) -> "
        f"coalesce(try_element_at({polarity_map}, w), 0) * "
        f"(CASE WHEN aggregate(slice(_tokens, greatest(1, i + 1 - {NEGATION_REACH}), least(i, {NEGATION_REACH})), false, "
        f"(negated, t) -> array_contains({negators}, t) OR (negated AND NOT array_contains({clause_ends}, t))) THEN -1 ELSE 1 END))"
    )

    pos = F.size(F.filter("_signed", lambda x: x > 0)) + phrase_hits(text, lexicon.positive_phrases)
    neg = F.size(F.filter("_signed", lambda x: x < 0)) + phrase_hits(text, lexicon.negative_phrases)
    label = (
        F.when(text.isNull() | ~text.rlike(r"[\p{L}\p{M}]"), F.lit(None).cast("string"))
        .when((pos > 0) & (neg > 0), F.lit("mixed"))
        .when(pos > 0, F.lit("positive"))
        .when(neg > 0, F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )
    return (
        df.withColumn("_tokens", tokens)
        .withColumn("_signed", signed)
        .withColumn(out_col, label)
        .drop("_tokens", "_signed")
    )
