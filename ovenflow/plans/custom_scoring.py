"""Plugging a team's own sentiment model into the review scoring.

A model is any picklable callable from a pandas Series of texts to a Series of labels
('positive', 'negative', 'neutral', 'mixed' or None). ``score_reviews(..., scorer=model)``
ships it to the executors once and applies it to Arrow batches of reviews there.

``EmojiAwareModel`` is a small example of such a model: a weighted keyword model that
also reads emoji, which the default classifier ignores.
"""

from __future__ import annotations

import re

import pandas as pd

# Example weights: keyword or emoji -> polarity weight.
EXAMPLE_WEIGHTS = {
    "good": 1.0, "great": 1.5, "excellent": 2.0, "fresh": 1.0, "delicious": 1.5,
    "friendly": 1.0, "perfect": 1.5, "lovely": 1.0, "love": 1.0, "cheerful": 1.0,
    "bad": -1.0, "awful": -2.0, "stale": -1.5, "slow": -1.0, "rude": -1.5, "dirty": -1.5,
    "soggy": -1.0, "burnt": -1.5, "overpriced": -1.0, "cold": -0.5, "wrong": -1.0,
    "\U0001F44D": 0.5, "\U0001F60B": 0.5, "\U0001F61E": -0.5,
}
EXAMPLE_NEGATORS = ("not", "no", "never")


class EmojiAwareModel:
    """Weighted keywords and emoji, with negation of the next word."""

    def __init__(self, weights: dict[str, float] = EXAMPLE_WEIGHTS, negators=EXAMPLE_NEGATORS):
        self.weights = dict(weights)
        self.negators = tuple(negators)

    def __call__(self, texts: pd.Series) -> pd.Series:
        lowered = texts.fillna("").str.lower()
        positive = pd.Series(0.0, index=texts.index)
        negative = pd.Series(0.0, index=texts.index)
        neg_prefix = "|".join(re.escape(n) for n in self.negators)
        for term, weight in self.weights.items():
            word = re.escape(term)
            plain = lowered.str.count(word)
            negated = lowered.str.count(rf"\b(?:{neg_prefix})\s+{word}") if term.isalpha() else 0
            signed = (plain - negated) * weight - negated * weight
            positive += signed.clip(lower=0)
            negative += (-signed).clip(lower=0)
        has_text = lowered.str.contains(r"[^\W\d_]", regex=True)
        labels = pd.Series("neutral", index=texts.index, dtype="object")
        labels[(positive > 0) & (negative == 0)] = "positive"
        labels[(negative > 0) & (positive == 0)] = "negative"
        labels[(positive > 0) & (negative > 0)] = "mixed"
        labels[~has_text | texts.isna()] = None
        return labels
