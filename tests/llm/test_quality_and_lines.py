"""Line-first quality rules and line removal against plain Python."""

import random
import re
from collections import Counter

from ovenflow.llm import line_dedup, line_quality

# Invented texts: prose, menus, symbol art, repeats and odd white space.
TEXTS = [
    None,
    "",
    " \n\t ",
    "One two three four five six seven eight nine.",
    "The baker opens the shop at six and sells warm bread to everyone who comes by before work.\nHome | Shop | About | Contact\nCome early, as the rye loaves are gone by ten on most days.",
    "Home | Shop | About\nLogin | Cart | Help\nNews | Jobs | Press\nOne short closing sentence stands here.",
    "Wow!! Look!! Buy!! Now!! Cheap!! Pills!! Here!! Today!! Only!! Yes!!\n### $$$ %%%",
    "again and again we say the same thing " * 5,
    "  lead\x0b and\ftail \r\n" + "É漢字 #*$%&|<> word " * 3,
    "same line here now.\nsame line here now.\nsame line here now.\nother words follow in this line.",
    " ".join(f"w{i}" for i in range(30_000)) + ".",
    "a b c d e a b c d e f g h i j k l m n o p q r s t u v w x y z 1 2 3 4 5 6 7 8 9.",
]


def plain_measures(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    found = Counter(runs)
    repeated = {i + n for i, run in enumerate(runs) if found[run] > 1 for n in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed


def test_measures_equal_plain_python(spark):
    chance = random.Random(5)
    texts = TEXTS + [" ".join(chance.choices("abcdefgh", k=chance.randint(0, 40))) + chance.choice(["", "\n", "\nab cd\nab cd"]) for _ in range(200)]
    texts.append(" ".join(f"w{i % 7001}" for i in range(30_000)))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, n_words int")
    rows = {r.doc_id: r for r in line_quality.quality_verdicts(docs).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_measures(text), text
        assert not (r.kept and r.base_failed)
    assert [rows[i].kept for i in range(12)] == [False, False, False, False, True, False, False, False, False, False, True, False]


def test_cleaning_keeps_columns_and_prose(spark):
    docs = spark.createDataFrame([(i, t, "s", 0) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, source string, n_chars int")
    cleaned = line_quality.cleaned_documents(docs)
    assert cleaned.dtypes == docs.dtypes
    rows = {r.doc_id: r for r in cleaned.collect()}
    assert set(rows) == {4, 10}
    assert "Home" not in rows[4].text and rows[4].text.count("\n") == 1
    assert rows[4].n_chars == len(rows[4].text)
    assert line_quality.cleaned_documents(docs.limit(0)).count() == 0


def test_prose_may_mention_a_notice(spark):
    # Invented prose, with and without full stops, and invented notices.
    prose = " ".join(f"Sentence {i} tells of loaf w{i} and oven v{i}." for i in range(60))
    mention = " The album was released under the name Rye, and its privacy policy is a song. "
    unbroken = prose.replace(".", "") + mention.replace(".", "") + "and so it ends."
    notices = ["This text is released under the terms of a free licence.", "All rights reserved. See our terms of use and our privacy policy before you read on."]
    texts = [prose + mention + "It sold well.", unbroken, *(f"{prose}\n{notice}" for notice in notices)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id: r.text for r in line_quality.cleaned_documents(docs).collect()} == {0: texts[0], 1: unbroken, 2: prose, 3: prose}


def test_labelled_documents_are_told_apart(spark, sf001):
    """Documents that people found good pass; poor ones don't."""
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    verdicts = line_quality.quality_verdicts(spark.read.parquet(f"{sf001}/documents.parquet"))
    found = Counter((r.quality, r.kept) for r in verdicts.join(labels, "doc_id").select("quality", "kept").collect())
    assert found[1, True] >= 0.95 * (found[1, True] + found[1, False])
    assert found[0, False] >= 0.9 * (found[0, True] + found[0, False])


def plain_line_removal(docs, min_sites):
    sites, first = {}, {}
    key = lambda line: line.strip(" \t\n\x0b\f\r")
    for doc_id, text, site in docs:
        for line in (text or "").split("\n"):
            if key(line):
                sites.setdefault(key(line), set()).add(site)
                first[key(line)] = min(first.get(key(line), doc_id), doc_id)
    stays = lambda line, doc_id: not key(line) or len(sites[key(line)] - {None}) < min_sites or first[key(line)] == doc_id
    return {doc_id: None if text is None else "\n".join(line for line in text.split("\n") if stays(line, doc_id)) for doc_id, text, _ in docs}


def test_line_removal_equals_plain_python(spark):
    chance = random.Random(9)
    lines = [f"Line number {n} of the pool." for n in range(40)] + ["", " ", "Subscribe here", " Subscribe here\r"]
    docs = [(i, "\n".join(chance.choices(lines, weights=range(1, 45), k=chance.randint(1, 8))), chance.choice([None, "hot", "hot", "hot", *"abcdefghijkl"])) for i in range(120)]
    docs += [(500, None, "a"), (501, "", "b"), (502, "Subscribe here", None)]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, source string, place int")
    for min_sites in (2, 5, 11):
        result = line_dedup.deduplicated_lines(table, min_sites=min_sites)
        assert result.columns == [*table.columns, "n_removed_lines"]
        assert {r.doc_id: r.text for r in result.collect()} == plain_line_removal(docs, min_sites)
    assert line_dedup.deduplicated_lines(table.limit(0)).count() == 0
    left = {r.doc_id for r in line_dedup.without_repeated_lines(table).collect()}
    assert 502 not in left and 500 in left


def test_lines_of_documents_that_share_an_id(spark):
    docs = [(1, "Shared.", "a"), (7, "Own.\nShared.", "b"), (7, "Shared.\nKept.", "c"), (None, "Shared.\nMine.", "d"), (None, "Yours.\nShared.", "e")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string, source string")
    assert {r.source: r.text for r in line_dedup.deduplicated_lines(table).collect()} == {"a": "Shared.", "b": "Own.", "c": "Kept.", "d": "Mine.", "e": "Yours."}


def test_columns_may_have_the_names_of_helpers(spark):
    docs = spark.createDataFrame([(i, "Shared.\nOwn line.", f"s{i}", i, "x", 5) for i in range(6)], "doc_id bigint, text string, source string, n_removed_lines int, _lines string, id int")
    left = line_dedup.without_repeated_lines(docs)
    assert left.columns == docs.columns
    assert [(r.doc_id, r.n_removed_lines, r.id) for r in left.collect()] == [(0, 0, 5)]
    assert {r.n_removed_lines for r in line_dedup.deduplicated_lines(docs).collect()} == {0, 2}
