"""Byte-level BPE encoding and decoding.

The merges of a vocabulary are compiled into a finite-state transducer that reads bytes
and writes token ids. A sequence of tokens is the BPE encoding of its bytes exactly if no
merge crosses any border between neighbours, so a nondeterministic transducer only has to
guess where tokens end and test each pair of neighbours. It is determinised while it
runs: a state is built when a text first reaches it, and kept for all later texts. A
token is written as soon as every guess still alive agrees on it, which takes at most as
many further bytes as the longest token has.

Decoding walks the ids once and passes their bytes through an incremental UTF-8 decoder,
so characters split over tokens, or over blocks of ids, come out whole.
"""

from __future__ import annotations

import codecs
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenflow.llm.common import slices
from ovenflow.llm.pretokens import parse_ranks, piece_blocks, read_ranks

_NEVER = 1 << 62


class MergeTransducer:
    """Encodes one piece of text at a time; see the module's description.

    Token ids are held and written as little-endian unsigned 32-bit integers.
    """

    def __init__(self, ranks: dict[bytes, int], max_states: int = 150_000):
        self.ranks = ranks
        self.max_states = max_states
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._packed = {rank: struct.pack("<I", rank) for rank in ranks.values()}
        self._edges: dict[int, tuple[list[int], list[int]] | None] = {}
        # The trie of all tokens: (node, byte) to node, node to token, nodes with children.
        self._child: dict[int, int] = {}
        self._token: dict[int, int] = {}
        self._inner: set[int] = {0}
        nodes = 1
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                key = node << 8 | byte
                self._inner.add(node)
                node = self._child.get(key, 0)
                if not node:
                    node = self._child[key] = nodes
                    nodes += 1
            self._token[node] = rank
        self._follows: dict[int, bool] = {}
        self._reset()

    def _reset(self) -> None:
        self._index: dict[tuple, int] = {}
        self._guesses: list[tuple] = []
        self._arcs: dict[int, tuple[int, bytes]] = {}
        self._state(((-1, 0, b""),))

    def _state(self, guesses: tuple) -> int:
        """The number of a determinised state: all live guesses, each with its last
        token, its place in the trie and the tokens it has not written yet."""
        number = self._index.setdefault(guesses, len(self._guesses))
        if number == len(self._guesses):
            self._guesses.append(guesses)
        return number

    def _edge_chains(self, token: int) -> tuple[list[int], list[int]] | None:
        """The tokens that stand at the left and right edge while BPE builds ``token``,
        smallest first; None if its merges never produce it."""
        if token not in self._edges:
            parts = [self.ranks[bytes([b])] for b in self._bytes[token]]
            left, right = [parts[0]], [parts[-1]]
            while len(parts) > 1:
                merged = [self.ranks.get(self._bytes[a] + self._bytes[b], _NEVER) for a, b in zip(parts, parts[1:])]
                best = min(merged)
                if best == _NEVER:
                    break
                at = merged.index(best)
                parts[at : at + 2] = [best]
                if at == 0:
                    left.append(best)
                if at == len(parts) - 1:
                    right.append(best)
            self._edges[token] = (left, right) if parts == [token] else None
        return self._edges[token]

    def _can_follow(self, first: int, second: int) -> bool:
        """Whether BPE can leave ``second`` standing behind ``first`` (-1: at the start),
        which it does if no merge crosses the border between them."""
        if self._edge_chains(second) is None:
            return False
        if first < 0:
            return True
        right, left = self._edge_chains(first)[1], self._edge_chains(second)[0]
        i = j = 0
        while True:
            # Each edge token lasts until its own next merge; of equal ranks the leftmost merges first.
            next_right = right[i + 1] if i + 1 < len(right) else _NEVER
            next_left = left[j + 1] if j + 1 < len(left) else _NEVER
            across = self.ranks.get(self._bytes[right[i]] + self._bytes[left[j]])
            if across is not None and across < next_right and across <= next_left:
                return False
            if next_right == next_left == _NEVER:
                return True
            if next_right <= next_left:
                i += 1
            else:
                j += 1

    def _extend(self, state: int, byte: int) -> tuple[int, bytes]:
        """Builds the arc of ``byte`` out of ``state``."""
        child, inner, token_at, follows = self._child, self._inner, self._token, self._follows
        reached = []
        for last, node, held in self._guesses[state]:
            node = child.get(node << 8 | byte)
            if node is None:
                continue
            if node in inner:
                reached.append((last, node, held))
            token = token_at.get(node)
            if token is not None:
                pair = last << 32 | token
                fits = follows.get(pair)
                if fits is None:
                    if len(follows) > 5 * self.max_states:
                        follows.clear()
                    fits = follows[pair] = self._can_follow(last, token)
                if fits:
                    reached.append((token, 0, held + self._packed[token]))
        if not reached:
            raise ValueError(f"the vocabulary cannot encode byte {byte}")
        written = b""
        while (token := reached[0][2][:4]) and all(held[:4] == token for _, _, held in reached):
            written += token
            reached = [(last, node, held[4:]) for last, node, held in reached]
        full = len(self._guesses) >= self.max_states
        if full:
            self._reset()
        arc = self._state(tuple(reached)), written
        if not full:
            self._arcs[state << 8 | byte] = arc
        return arc

    def encode(self, piece: bytes) -> bytes:
        """The token ids of a piece."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return self._packed[whole]
        state, written, arcs = 0, [], self._arcs
        for byte in piece:
            arc = arcs.get(state << 8 | byte)
            if arc is None:
                arc = self._extend(state, byte)
                arcs = self._arcs
            state, tokens = arc
            if tokens:
                written.append(tokens)
        # Exactly one guess ends with a whole token; an empty piece has no tokens.
        for _, node, held in self._guesses[state]:
            if node == 0:
                written.append(held)
        return b"".join(written)


class PieceCache(dict):
    """Encodings of the pieces met lately.

    When it holds ``max_pieces``, they become the older generation, from which a piece
    returns when it is met again; those that are not met again go with the next change.
    """

    def __init__(self, transducer: MergeTransducer, max_pieces: int = 200_000):
        super().__init__()
        self.transducer, self.max_pieces = transducer, max_pieces
        self._older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self._older.get(piece)
        if ids is None:
            ids = self.transducer.encode(piece.encode())
        if len(piece) <= 64:
            if len(self) >= self.max_pieces:
                self._older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes) -> PieceCache:
    """One encoder for each Python worker, kept for its later tasks."""
    return PieceCache(MergeTransducer(parse_ranks(rank_file)))


@lru_cache(maxsize=2)
def _token_bytes(rank_file: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in parse_ranks(rank_file).items()}


def encode_text(text: str, pieces: PieceCache) -> bytes:
    return b"".join(b"".join(map(pieces.__getitem__, block)) for block in piece_blocks(text))


def decode_ids(ids: bytes, tokens: dict[int, bytes], block: int = 65_536) -> str:
    """The text of packed token ids, decoded block by block."""
    decoder, text = codecs.getincrementaldecoder("utf-8")("replace"), []
    numbers = np.frombuffer(ids, "<u4")
    for start in range(0, len(numbers), block):
        text.append(decoder.decode(b"".join(map(tokens.__getitem__, numbers[start : start + block].tolist()))))
    text.append(decoder.decode(b"", final=True))
    return "".join(text)


def _encoded(batches: Iterator[pa.RecordBatch], rank_file: bytes) -> Iterator[pa.RecordBatch]:
    """Batches of ids and texts as ids, numbers of tokens and packed token ids."""
    pieces = _encoder(rank_file)
    for batch in slices(batches):
        ids = [encode_text(text or "", pieces) for text in batch.column(1).to_pylist()]
        counts = pa.array([len(x) // 4 for x in ids], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), counts, pa.array(ids, pa.binary())], [batch.schema.names[0], "n_tokens", "token_ids"])


def _decoded(batches: Iterator[pa.RecordBatch], rank_file: bytes) -> Iterator[pa.RecordBatch]:
    """The batches of :func:`_encoded` with the texts of their token ids."""
    tokens = _token_bytes(rank_file)
    for batch in slices(batches):
        texts = pa.array([decode_ids(ids or b"", tokens) for ids in batch.column(2).to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "text"])


def encode(documents: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text.

    Returns one row per input row: the id column, ``n_tokens`` and ``token_ids``, the ids
    packed as little-endian unsigned 32-bit integers. A null or empty text has no tokens.
    Other columns are not read. ``rank_path`` is read here, on the submitting machine,
    and sent along, so executors need no copy of the file.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(rank_path))
    id_type = documents.schema[id_col].dataType.simpleString()
    texts = documents.select(id_col, F.col(text_col).cast("string"))
    return texts.mapInArrow(lambda batches: _encoded(batches, ranks.value), f"`{id_col}` {id_type}, n_tokens bigint, token_ids binary")


def decode(encoded: DataFrame, rank_path: str, id_col: str = "doc_id") -> DataFrame:
    """The texts of :func:`encode`'s rows, with ``n_tokens`` and ``token_ids`` kept.

    Null ids decode to an empty text; bytes that are no UTF-8 become U+FFFD.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_path))
    id_type = encoded.schema[id_col].dataType.simpleString()
    ids = encoded.select(id_col, "n_tokens", "token_ids")
    return ids.mapInArrow(lambda batches: _decoded(batches, ranks.value), f"`{id_col}` {id_type}, n_tokens bigint, token_ids binary, text string")


def encode_and_decode(documents: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What :func:`decode` makes of :func:`encode`'s rows, in one pass.

    One after the other, they take two Python workers for each running task. Workers are
    reused for either part, so that in time all of them would hold an encoder, of some 400 MB.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(rank_path))
    id_type = documents.schema[id_col].dataType.simpleString()
    texts = documents.select(id_col, F.col(text_col).cast("string"))
    return texts.mapInArrow(
        lambda batches: _decoded(_encoded(batches, ranks.value), ranks.value), f"`{id_col}` {id_type}, n_tokens bigint, token_ids binary, text string"
    )


def round_trip_digests(documents: DataFrame, rank_path: str) -> DataFrame:
    """Encodes and decodes every text and returns digests of both results per document."""
    decoded = encode_and_decode(documents, rank_path)
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
