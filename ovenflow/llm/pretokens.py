"""Splitting of text into the pieces that byte-level vocabularies encode one by one."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import islice

import regex

#: Split pattern published with the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPLIT = regex.compile(SPLIT_PATTERN)

#: Texts beyond this many characters are split piece by piece, so that their pieces
#: never stand in memory together.
_STREAM_CHARS = 1_000_000
_BLOCK = 100_000


def piece_blocks(text: str) -> Iterator[list[str]]:
    """All pieces of ``text``, in order, in lists of bounded size."""
    if len(text) <= _STREAM_CHARS:
        yield _SPLIT.findall(text)
        return
    matches = _SPLIT.finditer(text)
    while block := [m.group() for m in islice(matches, _BLOCK)]:
        yield block


def read_ranks(path: str) -> bytes:
    """The rank file's content (about 1 MB), to be sent to the executors as it is."""
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}
