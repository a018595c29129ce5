"""Finding benchmark passages in training documents by winnowing.

A passage counts as found where ``window`` consecutive words of a benchmark item stand in
a document. Both sides hash every run of ``gram`` words and keep, of each ``window - gram
+ 1`` neighbouring hashes, the smallest. A shared window has the same hashes on both
sides, so it keeps the same one: joining the kept hashes misses no shared window. Each
kept run is extended to the windows around it, and the join compares these words, too. So a
common phrase pairs no document with an item unless they share a whole window, and items
that share a window meet a document as one row.

The benchmark's hashes also set bits in a map of fixed size that is sent to all tasks.
Documents send only places whose bit is set to the join, a small part of the corpus. A
larger benchmark lets more places through but never loses one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenflow.llm.common import materialized, slices

#: Bits of the map that tells which hashes the benchmark has (2 MB).
MAP_BITS = 1 << 24

#: Lower-cases A-Z and blanks every other ASCII character that is no digit or letter.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

_PLACE = pa.struct([("hash", pa.int64()), ("gram", pa.string()), ("before", pa.list_(pa.string())), ("after", pa.list_(pa.string())), ("at", pa.list_(pa.int32()))])
_PLACE_DDL = "array<struct<hash:bigint,gram:string,before:array<string>,after:array<string>,at:array<int>>>"


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = number = xxhash.xxh64_intdigest(word)
        return number


@lru_cache(maxsize=1)
def _word_hashes() -> _WordHashes:
    """One table for each Python worker, kept for its later tasks."""
    return _WordHashes()


def split_words(text: bytes) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters of a UTF-8 text, A-Z in lower case."""
    return text.translate(_WORD_BYTES).split()


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A well-mixed hash of each run of ``size`` word hashes."""
    count = max(0, len(words) - size + 1)
    mixed = np.full(count, size, np.uint64)
    for shift in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + words[shift : shift + count]
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ mixed >> np.uint64(32)


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places of the smallest hash of each ``width`` neighbours; of equals, the first."""
    if len(hashes) < width:
        return np.empty(0, np.int64)
    return np.unique(sliding_window_view(hashes, width).argmin(axis=1) + np.arange(len(hashes) - width + 1))


def _places(words: list[bytes], hashes: np.ndarray, at: np.ndarray, size: int, reach: int) -> Iterator[dict]:
    """The runs at the given places with up to ``reach`` words on both sides, equal ones together."""
    found: dict[tuple, list[int]] = {}
    for start in at.tolist():
        end = start + size
        key = (int(hashes[start]), *(tuple(part) for part in (words[max(0, start - reach) : start][::-1], words[start:end], words[end : end + reach])))
        found.setdefault(key, []).append(start)
    for (number, *parts), starts in found.items():
        before, gram, after = ([word.decode("utf-8", "replace") for word in part] for part in parts)
        yield {"hash": number - (1 << 64) if number >> 63 else number, "gram": " ".join(gram), "before": before, "after": after, "at": starts}


def _benchmark_places(benchmark: DataFrame, id_col: str, text_col: str, window: int, gram: int) -> DataFrame:
    """A row for each kept hash of each item; an item shorter than a window is kept as one run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            places = []
            for text in batch.column(1).to_pylist():
                words = split_words(text or b"")
                numbers = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
                size, reach = (gram, window - gram) if len(words) >= window else (len(words), 0)
                hashes = gram_hashes(numbers, size) if words else numbers
                at = winnow(hashes, window - gram + 1) if reach else np.arange(len(hashes))
                places.append(list(_places(words, hashes, at, size, reach)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(places, pa.list_(_PLACE))], ["item_id", "places"])

    id_type = benchmark.schema[id_col].dataType.simpleString()
    found = benchmark.select(id_col, F.col(text_col).cast("binary")).mapInArrow(run, f"item_id {id_type}, places {_PLACE_DDL}")
    return found.select("item_id", F.inline("places")).drop("at")


def _document_places(documents: DataFrame, id_col: str, text_col: str, window: int, gram: int, short: list[int], bit_map: np.ndarray) -> DataFrame:
    """The word count of each document and its places whose hash the benchmark may have."""
    sent = documents.sparkSession.sparkContext.broadcast(bit_map)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, table = _word_hashes(), sent.value

        def listed(hashes: np.ndarray) -> np.ndarray:
            slot = hashes & np.uint64(MAP_BITS - 1)
            return table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) == 1

        for batch in slices(batches):
            counts, places = [], []
            for text in batch.column(1).to_pylist():
                words = split_words(text or b"")
                numbers = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
                found: list[dict] = []
                hashes = gram_hashes(numbers, gram)
                if len(words) >= window and (hit := listed(hashes)).any():
                    at = winnow(hashes, window - gram + 1)
                    found += _places(words, hashes, at[hit[at]], gram, window - gram)
                for size in short:
                    hashes = gram_hashes(numbers, size)
                    found += _places(words, hashes, np.flatnonzero(listed(hashes)), size, 0)
                counts.append(len(words))
                places.append(found)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(places, pa.list_(_PLACE))], ["doc_id", "n_words", "places"])

    id_type = documents.schema[id_col].dataType.simpleString()
    return documents.select(id_col, F.col(text_col).cast("binary")).mapInArrow(run, f"doc_id {id_type}, n_words bigint, places {_PLACE_DDL}")


def _bit_map(places: DataFrame) -> np.ndarray:
    """The map as 64-bit words; at most MAP_BITS / 64 rows reach the driver."""
    slot = F.col("hash").bitwiseAND(F.lit(MAP_BITS - 1))
    words = places.select(F.shiftright(slot, 6).alias("word"), F.expr("shiftleft(1L, cast(hash & 63 as int))").alias("bit"))
    table = np.zeros(MAP_BITS // 64, np.int64)
    for word, bits in words.groupBy("word").agg(F.bit_or("bit")).collect():
        table[word] = bits
    return table.view(np.uint64)


def _windows(places: DataFrame, reach: int) -> DataFrame:
    """The windows that hold each place: ``left``, the words taken before it, and ``around``, the other words.

    A place without neighbours is that of a short item and stands for itself.
    """
    fits = F.filter(F.sequence(F.lit(0), F.lit(reach)), lambda left: (F.size("before") >= left) & (F.size("after") >= reach - left))
    others = lambda left: F.concat_ws(" ", F.slice("before", F.lit(1), left), F.slice("after", F.lit(1), reach - left))
    windows = F.transform(fits, lambda left: F.struct(left.alias("left"), others(left).alias("around")))
    alone = F.array(F.struct(F.lit(0).alias("left"), F.lit("").alias("around")))
    kept = [c for c in places.columns if c not in ("before", "after")]
    return places.select(*kept, F.inline(F.when(F.size("before") + F.size("after") == 0, alone).otherwise(windows)))


def _shared_windows(places: DataFrame, items: DataFrame, reach: int) -> DataFrame:
    """A row for each place of a document and window around it that some item has, with these items."""
    return _windows(places, reach).join(items, ["hash", "gram", "left", "around"])


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    gram: int = 5,
) -> DataFrame:
    """How far each document repeats benchmark items.

    Returns a row for each row of ``documents``: the id column, ``n_words``, ``n_hit``
    (words inside any found window), ``spans`` (the windows found as word ranges, end
    excluded) and ``items`` (the ids, as strings, of the items found, sorted). An item of
    fewer than ``window`` words is found only as a whole. Null and empty texts have no
    words and no passages; a null item id marks words but isn't listed. Extra columns are
    not read.
    """
    reach = window - gram
    found = _windows(_benchmark_places(benchmark, item_id_col, item_text_col, window, gram), reach)
    items = materialized(found.groupBy("hash", "gram", "left", "around").agg(F.collect_set(F.col("item_id").cast("string")).alias("items")))
    short = [row.size for row in items.where("around = ''").select(F.size(F.split("gram", " ")).alias("size")).distinct().collect() if row.size < window]
    marked = _document_places(documents, id_col, text_col, window, gram, sorted(short), _bit_map(items))
    marked = materialized(marked.withColumn("row", F.monotonically_increasing_id()))
    places = marked.where(F.size("places") > 0).select("row", F.inline("places"))
    length = F.when(F.col("around") == "", F.size(F.split("gram", " "))).otherwise(window)
    span = F.transform("at", lambda p: F.struct((p - F.col("left")).alias("start"), (p - F.col("left") + length).alias("end")))
    hits = _shared_windows(places, items, reach).groupBy("row").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(span)))).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )
    covered = F.expr(
        "aggregate(spans, named_struct('reached', 0, 'n', 0L), (done, s) -> named_struct('reached', greatest(done.reached, s.end),"
        " 'n', done.n + greatest(0, s.end - greatest(s.start, done.reached)))).n"
    )
    return marked.join(hits.withColumn("n_hit", covered), "row", "left").select(
        F.col("doc_id").alias(id_col),
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("spans", F.expr("cast(array() as array<struct<start:int,end:int>>)")).alias("spans"),
        F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"),
    )


def overlap_digests(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document, its hit words and a digest of the benchmark items it repeats."""
    return benchmark_overlap(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def without_benchmark(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that repeat no benchmark passage, all columns unchanged.

    Documents are told apart by id and text, so a clean one stays if another with its id
    goes, and those without an id are judged like any others.
    """
    key = F.struct(F.col(id_col).alias("_hit_id"), F.xxhash64(text_col).alias("_hit_hash")).alias("key")
    overlap = benchmark_overlap(documents.select(key, F.col(text_col).alias("text")), benchmark, "key", "text")
    hit = overlap.where("n_hit > 0").select("key.*").distinct()
    same = documents[id_col].eqNullSafe(hit["_hit_id"]) & (F.xxhash64(documents[text_col]) == hit["_hit_hash"])
    return documents.join(hit, same, "left_anti")
