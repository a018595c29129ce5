"""Review topics come from the words that reviews share."""

import itertools
import re

import pytest

from ovenflow.plans import topics


def words(text):
    return tuple(re.findall(r"[^\W\d_]+", (text or "").lower()))


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def rows(request, spark):
    return topics.review_topics(spark, request.getfixturevalue(request.param)).collect()


def test_topics_cover_all_reviews_with_words(rows):
    assert all((r.topic is None) == (not words(r.review)) == (r.topic_words is None) for r in rows)
    assert {r.topic for r in rows} - {None} <= set(range(1, 9))
    of_text = {}
    for r in rows:
        assert of_text.setdefault(words(r.review), r.topic) == r.topic
    sizes = [len(list(group)) for _, group in itertools.groupby(sorted(r.topic or 0 for r in rows))]
    assert max(sizes) <= len(rows) / 2


def test_typical_words_are_commoner_inside(rows):
    listed = {(r.topic, tuple(r.topic_words)) for r in rows if r.topic}
    assert len(listed) == len({topic for topic, _ in listed})
    for topic, typical in listed:
        inside = [set(words(r.review)) for r in rows if r.topic == topic]
        outside = [set(words(r.review)) for r in rows if r.topic != topic]
        assert 0 < len(typical) <= 10
        for word in typical:
            assert sum(word in w for w in inside) / len(inside) > sum(word in w for w in outside) / len(outside)


def test_topics_share_words(rows):
    texts = sorted({(words(r.review), r.topic) for r in rows if r.topic})[::3]
    within, between = [], []
    for (one, topic), (other, its_topic) in itertools.combinations(texts, 2):
        (within if topic == its_topic else between).append(len({*one} & {*other}) / len({*one} | {*other}))
    assert sum(within) / len(within) > sum(between) / len(between)


def test_few_and_empty_reviews(spark):
    made_up = [("Slow service",), ("slow SERVICE!",), ("...",), (None,)]
    reviews = spark.createDataFrame(made_up, "review string")
    found = topics.with_topics(reviews).collect()
    assert len(found) == 4 and len({r.topic for r in found if words(r.review)}) == 1
    assert all(r.topic is None for r in found if not words(r.review))
    assert {r.topic for r in topics.with_topics(reviews.where("review is null")).collect()} == {None}
    assert topics.with_topics(reviews.limit(0)).columns == ["review", "topic", "topic_words"]
