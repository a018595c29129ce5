"""Token counts under a unigram vocabulary, for budgets and mixture weights.

Each piece of text (a word with its leading space, a number, punctuation) is cut into the
vocabulary tokens with the highest total log-probability. The forward scores of that
search depend only on the bytes read so far, so pieces are inserted into a trie that
stores the score and token count of every prefix: a prefix shared by many words is
computed once. The count at a piece's last node is its answer.

Every task keeps its own trie, so nothing is shuffled and no word can become a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenflow.llm.common import slices
from ovenflow.llm.pretokens import parse_ranks, piece_blocks, read_ranks


def zipf_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log-probabilities by rank, after Zipf's law: the r-th token has weight 1/r."""
    total = math.log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {token: -math.log(rank + 1) - total for token, rank in ranks.items()}


class ForwardTrie(dict):
    """Token counts of pieces: a mapping that computes what it lacks.

    Of equally likely cuts the one with fewer tokens counts. Beyond ``max_nodes`` nodes
    the trie starts anew. The words met since its last start keep their counts until the
    next one, so frequent words stay. Pieces of more than ``max_depth`` bytes are scored
    without entering the trie. None of this changes a result.
    """

    def __init__(self, scores: dict[bytes, float], max_nodes: int = 1_000_000, max_depth: int = 64):
        super().__init__()
        self.scores, self.max_nodes, self.max_depth = scores, max_nodes, max_depth
        self.longest = max(map(len, scores), default=1)
        self._start()

    def _start(self) -> None:
        self._older = dict(self)
        self.clear()
        self._child: dict[int, int] = {}
        self._best: list[tuple[float, int]] = [(0.0, 0)]  # score and negated token count of each prefix

    def _forward(self, piece: bytes, end: int, best: list[tuple[float, int]]) -> tuple[float, int]:
        """The best cut of ``piece[:end]``; ``best`` holds those of the shorter prefixes, the latest last."""
        found = (-math.inf, 0)
        for length in range(1, min(len(best), self.longest) + 1):
            score = self.scores.get(piece[end - length : end])
            if score is not None:
                before = best[-length]
                found = max(found, (before[0] + score, before[1] - 1))
        return found

    def __missing__(self, word: str) -> int:
        count = self._older.get(word)
        if count is not None:
            self[word] = count
            return count
        piece = word.encode()
        if len(piece) > self.max_depth:
            path = [(0.0, 0)]
            for end in range(1, len(piece) + 1):
                path.append(self._forward(piece, end, path))
                if len(path) > 2 * self.longest:
                    del path[: -self.longest]
            return -path[-1][1]
        if len(self._best) > self.max_nodes:
            self._start()
        node, path = 0, [self._best[0]]
        for end, byte in enumerate(piece, 1):
            key = node << 8 | byte
            node = self._child.get(key, 0)
            if not node:
                node = self._child[key] = len(self._best)
                self._best.append(self._forward(piece, end, path))
            path.append(self._best[node])
        self[word] = -path[-1][1]
        return self[word]


@lru_cache(maxsize=2)
def _trie(rank_file: bytes) -> ForwardTrie:
    """One trie for each Python worker, kept for its later tasks."""
    return ForwardTrie(zipf_scores(parse_ranks(rank_file)))


def count_tokens(documents: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every whole text: the id column, ``n_pieces`` and ``n_tokens``.

    One row per input row; a null or empty text has zero of both. Other columns are not
    read. ``rank_path`` names a vocabulary of base64 tokens and ranks that holds every
    single byte; it is read on the submitting machine and sent along.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(rank_path))
    id_type = documents.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _trie(ranks.value)
        for batch in slices(batches):
            pieces, tokens = [], []
            for text in batch.column(1).to_pylist():
                n_pieces = n_tokens = 0
                for block in piece_blocks(text or ""):
                    n_pieces += len(block)
                    n_tokens += sum(map(counts.__getitem__, block))
                pieces.append(n_pieces)
                tokens.append(n_tokens)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(pieces, pa.int64()), pa.array(tokens, pa.int64())], [id_col, "n_pieces", "n_tokens"])

    return documents.select(id_col, F.col(text_col).cast("string")).mapInArrow(run, f"`{id_col}` {id_type}, n_pieces bigint, n_tokens bigint")
