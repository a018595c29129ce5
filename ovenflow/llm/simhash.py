"""Near-duplicate documents by SimHash and pivot distance tables.

Each text gets a 64-bit fingerprint; texts whose fingerprints differ in few bits are
linked. For every distinct fingerprint a table of Hamming distances to fixed reference
fingerprints, the pivots, is computed once. Two fingerprints within ``d`` bits of each
other have distances to any pivot that differ by at most ``d``, so a pair whose tables
differ by more in any place is discarded without looking at the fingerprints, and only
the survivors are compared bit by bit.

Pairs to test come from cutting fingerprints into ``d + 2`` blocks: within ``d`` bits at
least two blocks are equal, so candidates share a pair of blocks. No link can be missed.
Equal fingerprints are one class from the start, and a group of candidates reports only
the links that connect it, never all its pairs. A group beyond ``group_rows`` is dealt
out to several tasks, each of which compares two of its parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenflow.llm.common import materialized, slices
from ovenflow.llm.components import connected_components

#: Reference fingerprints, spread over all bit patterns by hashing their numbers.
PIVOTS = [xxhash.xxh64_intdigest(f"pivot {n}") for n in range(8)]

_BLOCK_WORDS = 1 << 16
_PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> bytes:
    """SimHash of a UTF-8 text over its shingles, repeats included; 8 bytes, highest first.

    A bit is set if more than half of the shingles' hashes have it. A text with fewer
    words than a shingle is one shingle, and one without words gives zero.
    """
    words = text.lower().split()
    total = max(len(words) - shingle_words + 1, min(len(words), 1))
    digest = partial(xxhash.xxh64_digest, seed=seed)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, _BLOCK_WORDS):
        block = words[start : start + _BLOCK_WORDS + shingle_words - 1]
        shingles = zip(*(block[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [block]
        hashes = np.frombuffer(b"".join(map(digest, map(b" ".join, shingles))), np.uint8)
        ones += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * ones > total).tobytes()


def fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """The id column and ``fingerprint`` (as a signed 64-bit integer) of every whole text; null counts as empty."""
    id_type = documents.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = b"".join(fingerprint(text or b"", shingle_words) for text in batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.frombuffer(found, ">i8").astype(np.int64))], [id_col, "fingerprint"])

    return documents.select(id_col, F.col(text_col).cast("binary")).mapInArrow(run, f"`{id_col}` {id_type}, fingerprint bigint")


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def _pivot_table(fingerprint_col: str) -> Column:
    """The distances to all pivots, one byte each, packed into a 64-bit integer."""
    packed = F.lit(0).cast("bigint")
    for place, pivot in enumerate(PIVOTS):
        distance = F.bit_count(F.col(fingerprint_col).bitwiseXOR(F.lit(_signed(pivot)))).cast("bigint")
        packed = packed.bitwiseOR(F.shiftleft(distance, 8 * place))
    return packed


def _block_keys(fingerprint_col: str, max_bits: int) -> Column:
    """One key for each pair of blocks, from the pair's number and both blocks' bits."""
    blocks = max_bits + 2
    edges = [64 * n // blocks for n in range(blocks + 1)]

    def block(n: int) -> Column:
        return F.shiftrightunsigned(fingerprint_col, edges[n]).bitwiseAND(F.lit((1 << edges[n + 1] - edges[n]) - 1))

    return F.array(*(F.xxhash64(F.lit(n), block(a), block(b)) for n, (a, b) in enumerate(combinations(range(blocks), 2))))


def group_links(prints: np.ndarray, tables: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint of a group, the place of the first one that links connect it to.

    ``tables`` holds the pivot distances, one row each. Memory stays bounded however
    many pairs the group has.
    """
    order = np.argsort(tables[:, 0], kind="stable")
    prints, tables = prints[order], tables[order].astype(np.int16)
    n = len(prints)
    parent = np.arange(n)
    # Sorted by the distance to the first pivot, the possible partners of a row follow it.
    partners = np.searchsorted(tables[:, 0], tables[:, 0] + max_bits, "right") - np.arange(n) - 1
    until = np.cumsum(partners)
    start = 0
    while start < n:
        done = until[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(until, done + _PAIRS_AT_ONCE, "right")))
        counts = partners[start:stop]
        first = np.repeat(np.arange(start, stop), counts)
        second = first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(counts) - counts, counts)
        near = (np.abs(tables[first] - tables[second]) <= max_bits).all(axis=1)
        first, second = first[near], second[near]
        near = np.bitwise_count(prints[first] ^ prints[second]) <= max_bits
        first, second = first[near], second[near]
        while len(first):
            a, b = parent[first], parent[second]
            apart = a != b
            first, second, a, b = first[apart], second[apart], a[apart], b[apart]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent[parent] != parent).any():
                parent = parent[parent]
        start = stop
    roots = np.empty(n, np.int64)
    roots[order] = order[parent]
    return roots


def _connecting_links(members: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the members of each group; rows come sorted by group."""

    def links(group: np.ndarray, columns: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        prints, tables = columns
        borders = np.flatnonzero(np.diff(group)) + 1
        starts, stops = np.r_[0, borders], np.r_[borders, len(group)]
        for start, stop in zip(starts[stops - starts > 1], stops[stops - starts > 1]):
            roots = group_links(prints[start:stop].view(np.uint64), tables[start:stop].view(np.uint8).reshape(-1, 8), max_bits)
            linked = np.flatnonzero(roots != np.arange(stop - start))
            yield prints[start:stop][linked], prints[start:stop][roots[linked]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = [np.empty(0, np.int64)] * 3
        waiting: list[list[np.ndarray]] = []

        def complete(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            for a, b in links(columns[0], columns[1:]):
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            columns = [np.ascontiguousarray(c.to_numpy(zero_copy_only=False)) for c in batch.columns]
            if not len(columns[0]):
                continue
            # The last group may go on in the next batch.
            last = int(np.searchsorted(columns[0], columns[0][-1]))
            if last or (waiting and waiting[0][0][0] != columns[0][0]):
                held = [np.concatenate(c) for c in zip(*waiting, [c[:last] for c in columns])]
                yield from complete(held)
                waiting = []
            waiting.append([c[last:] for c in columns])
        if waiting:
            yield from complete([np.concatenate(c) for c in zip(*waiting)])

    return members.mapInArrow(run, "a bigint, b bigint")


def link_classes(classes: DataFrame, max_bits: int = 3, group_rows: int = 20_000) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints, enough to connect all that
    ``max_bits`` or fewer differing bits connect.

    ``classes`` has ``fingerprint``, each value once.
    """
    keyed = classes.select("fingerprint", _pivot_table("fingerprint").alias("pivots"), F.explode(_block_keys("fingerprint", max_bits)).alias("key"))
    large = keyed.groupBy("key").count().where(F.col("count") > group_rows)
    large = large.select("key", F.ceil(F.col("count") / group_rows * 2).cast("int").alias("parts"))
    own = F.expr("cast(pmod(xxhash64(fingerprint), parts) as int)")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other)))
    dealt = keyed.join(large, "key", "left").select(
        F.explode(F.when(F.col("parts").isNull(), F.array("key")).otherwise(pairs)).alias("cell"), "fingerprint", "pivots"
    )
    return _connecting_links(dealt.repartition("cell").sortWithinPartitions("cell"), max_bits)


def _linked_classes(prints: DataFrame, max_bits: int, group_rows: int) -> DataFrame:
    """Every distinct fingerprint with ``root``, the smallest one that links connect it to."""
    classes = materialized(prints.select("fingerprint").distinct())
    components = connected_components(link_classes(classes, max_bits, group_rows))
    return classes.join(components, classes.fingerprint == components.node, "left").select("fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3, group_rows: int = 20_000
) -> DataFrame:
    """The id column, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    ``component_id`` is the smallest id that links reach, the document's own included.
    Texts without words, null ones included, share fingerprint zero and are linked like
    any others. Only texts link documents, so rows that repeat an id may lie apart. A
    document without id links like any other; if no document of its component has an id,
    ``component_id`` is null. Other columns are not read.
    """
    prints = materialized(fingerprints(documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id", "text", shingle_words))
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    linked = materialized(_linked_classes(prints, max_bits, group_rows).join(first, "fingerprint"))
    labels = linked.join(linked.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3, group_rows: int = 20_000
) -> DataFrame:
    """One document of each component, all columns unchanged.

    The one with the smallest id stays; those without an id come last. Of documents that
    share this id the one whose text hashes lowest stays, and of equal rows any one.
    """
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash")).alias("row")
    prints = materialized(fingerprints(documents.select(row, F.col(text_col).alias("text")), "row", "text", shingle_words))
    rows = prints.groupBy("fingerprint", "row").count().join(_linked_classes(prints, max_bits, group_rows), "fingerprint")
    first = rows.groupBy("root").agg(F.min(F.struct(F.isnull("row.id").alias("last"), "row", "count")).alias("first"))
    first = materialized(first.select(F.col("first.row.id").alias("_first_id"), F.col("first.row.hash").alias("_first_hash"), F.col("first.count").alias("_rows")))
    same = documents[id_col].eqNullSafe(first["_first_id"]) & (F.xxhash64(documents[text_col]) == first["_first_hash"])
    single = documents.join(first.where("_rows = 1"), same, "left_semi")
    repeated = documents.join(first.where("_rows > 1"), same, "left_semi")
    # Any one row of equal texts, as a struct, so that no name clashes with a column.
    one = repeated.groupBy(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_hash")).agg(F.first(F.struct("*")).alias("_row"))
    return single.union(one.select(*(F.col("_row")[name].alias(name) for name in documents.columns)))
