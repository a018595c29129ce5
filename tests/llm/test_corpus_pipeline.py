"""The whole pipeline on a few invented documents."""

import random
import tempfile

import numpy as np

import corpus_pipeline


def _prose(number: int) -> str:
    chance = random.Random(number)
    return " ".join(" ".join(f"w{chance.randrange(5000)}" for _ in range(12)) + "." for _ in range(12))


def test_each_stage_takes_effect_and_clean_documents_stay(spark):
    question = "Which of these four loaves rises fastest when the kitchen stays warm all night long?"
    line = "Sign in to read the rest of this story on our pages today."
    texts = [_prose(n) for n in range(8)]
    texts += [texts[0], "Home | About | Contact", f"{_prose(20)} {question} {_prose(21)}", None]
    texts += [f"{_prose(30 + n)}\n{line}" for n in range(6)]
    folder = tempfile.mkdtemp(prefix="corpus-")
    documents = [(n, text, "en", f"site{n}", len(text or "")) for n, text in enumerate(texts)]
    spark.createDataFrame(documents, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", question)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")

    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    # Gone are a copy, a menu, a document with a benchmark passage and one without text.
    assert set(rows) == {*range(8), *range(12, 18)}
    for doc_id, row in rows.items():
        expected = texts[doc_id] if doc_id <= 12 else _prose(18 + doc_id)
        assert row.text == expected
        assert row.n_tokens == len(np.frombuffer(row.token_ids, "<u4")) > 0
