"""SimHash components and benchmark passages against brute force."""

import hashlib
import random
import re

import xxhash
from pyspark.sql import functions as F

from ovenflow.llm import components, decontamination, simhash


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", ascii_lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids, linked):
    found = dict.fromkeys(ids)
    for start in sorted(ids):
        if found[start] is None:
            todo, found[start] = [start], start
            while todo:
                one = todo.pop()
                for other in ids:
                    if found[other] is None and linked(one, other):
                        found[other] = start
                        todo.append(other)
    return found


def near_copies(chance, count):
    """Invented documents, most of them copies with a few changed words."""
    words = [f"w{n}" for n in range(400)]
    texts = []
    for _ in range(count):
        if texts and chance.random() < 0.7:
            copy = chance.choice(texts).split()
            for _ in range(chance.randint(0, 2)):
                copy[chance.randrange(len(copy))] = chance.choice(words)
            texts.append(" ".join(copy))
        else:
            texts.append(" ".join(chance.choices(words, k=chance.randint(80, 300))))
    return texts


def test_components_equal_brute_force(spark):
    texts = near_copies(random.Random(3), 250) + [None, "", " \n", "One", "ONE", "one two", "É é", "a b c " * 50_000]
    docs = spark.createDataFrame([(i * 3 + 1, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, fingerprint string")
    prints = {i * 3 + 1: plain_fingerprint(t) for i, t in enumerate(texts)}
    expected = smallest_reachable(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert len(set(expected.values())) < len(texts) - 50
    for group_rows in (20_000, 4):
        rows = simhash.near_duplicates(docs, group_rows=group_rows).collect()
        assert {r.doc_id: r.component_id for r in rows} == expected
        assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{p:016x}" for i, p in prints.items()}
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_null_and_repeated_ids_take_part(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (None, "quite another text here")], "doc_id bigint, text string")
    rows = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicates(docs).collect())
    assert rows == [(0, 0), (0, 5), (5, 5), (5, 5)]


def test_one_document_of_each_group_stays(spark):
    """Also where ids are missing or repeated."""
    rows = [(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (5, "other words under a known id"), (None, "quite another text here"), (None, "quite another text here"), (6, "A B C D")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id bigint, text string, count int")
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id or 0, r.text) for r in kept.collect())) == [(0, "quite another text here"), (5, "a b c d"), (5, "other words under a known id")]
    assert simhash.without_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 99), (7, 7), (None, 3)], "a bigint, b bigint")
    found = {r.node: r.root for r in components.connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(2, 61), 1), 100: 99}


def item_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def plain_overlap(text, items, window=10):
    words, hit, found = item_words(text), set(), set()
    for item_id, item in items:
        own = item_words(item)
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item_id))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_overlap_equals_brute_force(spark):
    chance = random.Random(11)
    words = ["the", "The", "cat,", "été", "7", "x y", "sat", "on", "漢字"]
    items = [(i, " ".join(chance.choices(words, k=n))) for i, n in enumerate([0, 1, 3, 5, 9, 10, 11, 14, 25, 40])] + [(10, None), (2, "seven rare words that stand alone here"), (11, "a a a a a a a a a a a a a")]
    texts = [None, "", "!!!", "a " * 3000]
    for _ in range(150):
        text = chance.choices(words, k=chance.randint(0, 60))
        own = (chance.choice(items)[1] or "").split()
        cut = chance.randint(0, max(0, len(own) - 9))
        text[len(text) // 2 : 0] = own[cut : cut + chance.randint(8, 20)]
        texts.append(chance.choice([" ", "\n", "; "]).join(text))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, n_words int")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    rows = {r.doc_id: tuple(r)[1:] for r in decontamination.overlap_digests(docs, bench).collect()}
    for i, text in enumerate(texts):
        assert rows[i] == plain_overlap(text, items), (i, text)
    clean = {i for i, r in rows.items() if not r[-1]}
    assert {r.doc_id for r in decontamination.without_benchmark(docs, bench).collect()} == clean
    assert {r.n_hit for r in decontamination.overlap_digests(docs, bench.limit(0)).collect()} == {0}
    assert decontamination.overlap_digests(docs.limit(0), bench).count() == 0


def test_a_common_phrase_pairs_no_documents_with_items(spark):
    phrase = "in the course of the last few"
    around = lambda kind: F.concat_ws(" ", *[F.concat(F.lit(f"{kind}{i}x"), "id") for i in range(5)], F.lit(phrase), *[F.concat(F.lit(f"{kind}{i}y"), "id") for i in range(5)])
    docs, bench = spark.range(400).select("id", around("d").alias("text")), spark.range(200).select("id", around("b").alias("text"))
    copies = bench.where("id < 3").select((F.col("id") + 1000).alias("id"), "text")
    places = decontamination._benchmark_places(docs.union(copies), "id", "text", 10, 5).withColumnRenamed("item_id", "row")
    items = decontamination._windows(decontamination._benchmark_places(bench, "id", "text", 10, 5), 5).groupBy("hash", "gram", "left", "around").count()
    assert places.join(items, ["hash", "gram"]).count() > 10_000
    assert {r.row for r in decontamination._shared_windows(places, items, 5).collect()} == {1000, 1001, 1002}
    found = decontamination.benchmark_overlap(docs.union(copies), bench, "id", "text", "id").where("n_hit > 0")
    assert {(r.id, r.n_hit, *r["items"]) for r in found.collect()} == {(1000, 17, "0"), (1001, 17, "1"), (1002, 17, "2")}


def test_clean_documents_stay_whatever_their_ids(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(None, passage), (None, "clean"), (1, f"so {passage} then"), (1, "clean"), (2, None)], "doc_id bigint, text string")
    bench = spark.createDataFrame([(1, passage)], "item_id bigint, text string")
    assert sorted((r.doc_id or 0, r.text or "") for r in decontamination.without_benchmark(docs, bench).collect()) == [(0, "clean"), (1, "clean"), (2, "")]


def test_one_of_equal_rows_stays_whatever_their_columns_are_called(spark):
    docs = spark.createDataFrame([(1, "warm rye bread", 1, "a")] * 3 + [(2, "cold soup", 2, "b")], "doc_id bigint, text string, _hash int, _row string")
    left = simhash.without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(tuple(r) for r in left.collect()) == [(1, "warm rye bread", 1, "a"), (2, "cold soup", 2, "b")]
