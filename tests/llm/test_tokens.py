"""Token ids against a public BPE library, and token counts against a plain search."""

import math
import os
import random

import numpy as np
import pytest
import tiktoken

from ovenflow.llm import byte_bpe, token_counts
from ovenflow.llm.pretokens import SPLIT_PATTERN, parse_ranks, piece_blocks, read_ranks

RANK_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks():
    return parse_ranks(read_ranks(RANK_PATH))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


# Invented texts: odd white space, several scripts, repeats and pieces far longer than any token.
ODD_TEXTS = [None, "", " ", "\n\n \t x", "can't WON'T 12345", "a" * 3000, "ab" * 700 + "é漢字😀" * 50, "<|endoftext|>", "  x\u0085y", "tie tie tie", "tie tie tie"]


def test_encoding_equals_library_and_round_trips(spark, library, ranks):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(ODD_TEXTS)], "doc_id bigint, text string, n_tokens int")
    rows = {r.doc_id: r for r in byte_bpe.decode(byte_bpe.encode(docs, RANK_PATH), RANK_PATH).collect()}
    assert len(rows) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        expected = library.encode_ordinary(text or "")
        assert np.frombuffer(rows[i].token_ids, "<u4").tolist() == expected
        assert rows[i].n_tokens == len(expected)
        assert rows[i].text == (text or "")
    assert byte_bpe.encode(docs.limit(0), RANK_PATH).count() == 0


def test_round_trip_takes_one_python_worker_a_task(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "id bigint, body string")
    both = byte_bpe.encode_and_decode(docs, RANK_PATH, "id", "body")
    assert sorted(both.collect()) == sorted(byte_bpe.decode(byte_bpe.encode(docs, RANK_PATH, "id", "body"), RANK_PATH, "id").collect())
    digests = byte_bpe.round_trip_digests(docs.toDF("doc_id", "text"), RANK_PATH)
    for rows in (both, digests):
        assert rows._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1


def test_transducer_equals_library_on_random_pieces_even_when_states_are_dropped(ranks, library):
    chance = random.Random(7)
    tokens = list(ranks)
    transducer = byte_bpe.MergeTransducer(ranks, max_states=50)
    for _ in range(3000):
        text = b"".join(chance.choices(tokens, k=chance.randint(1, 5))).decode("utf-8", "ignore")
        pieces = [p for block in piece_blocks(text) for p in block]
        ids = b"".join(transducer.encode(p.encode()) for p in pieces)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)


def test_decoding_joins_characters_split_over_blocks(ranks):
    tokens = {rank: token for token, rank in ranks.items()}
    ids = np.array([ranks[bytes([b])] for b in "é漢😀".encode()], "<u4").tobytes()
    assert byte_bpe.decode_ids(ids, tokens, block=1) == "é漢😀"


def fewest_tokens_of_best_cut(piece, scores):
    best = [(0.0, 0)]
    for end in range(1, len(piece) + 1):
        best.append(max((best[start][0] + scores[piece[start:end]], best[start][1] - 1) for start in range(end) if piece[start:end] in scores))
    return -best[-1][1]


def test_token_counts_equal_a_plain_search(spark, ranks):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id bigint, text string")
    rows = {r.doc_id: r for r in token_counts.count_tokens(docs, RANK_PATH).collect()}
    scores = token_counts.zipf_scores(ranks)
    for i, text in enumerate(ODD_TEXTS):
        pieces = [p for block in piece_blocks(text or "") for p in block]
        assert rows[i].n_pieces == len(pieces)
        assert rows[i].n_tokens == sum(fewest_tokens_of_best_cut(p.encode(), scores) for p in pieces)


def test_trie_restarts_without_changing_counts(ranks):
    scores = token_counts.zipf_scores(ranks)
    small, large = token_counts.ForwardTrie(scores, max_nodes=20, max_depth=5), token_counts.ForwardTrie(scores)
    for word in ["there", "thereby", " theretofore", "the", "xyzzyxyzzy" * 30]:
        assert small[word] == large[word]
    assert math.isclose(sum(math.exp(s) for s in scores.values()), 1.0)
