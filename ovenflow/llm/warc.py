"""Web archives with a shared compression dictionary.

Pages of a crawl repeat the same markup, which compressing records one by one can't use.
A Zstandard dictionary built from some of the records can, and records stay readable
singly. Each archive is a series of Zstandard frames: first a skippable frame that holds
the dictionary, then one frame for each WARC record.

Archives are written by Spark's text writer, which puts a separator after each row. Here
rows are frames and the separator is an empty skippable frame, so a file is a valid
series of frames, lands on any file system that Spark can write, and survives lost tasks.
Reading splits files at the separators, so archives of any size are read in parallel.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenflow.llm.common import slices
from ovenflow.sources.tables import shared_scratch_root

#: An empty skippable frame, all of it ASCII.
_SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
#: Start of the skippable frame that holds the dictionary.
_DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def train_dictionary(rows: DataFrame, date: str, dictionary_bytes: int = 65_536, samples: int = 1_000, sample_bytes: int = 16_384) -> bytes:
    """A dictionary built from the records of at most ``samples`` pages, chosen by hash.

    ``rows`` has ``page_id``, ``url`` and ``payload``. A record enters with its headers and at
    most ``sample_bytes`` of its payload, from a place that hashing decides, so markup from any
    part of a page is learnt. Too few records to train on serve as the dictionary themselves;
    no pages give an empty one.
    """
    filled = rows.where("length(payload) > 0").withColumn("place", F.xxhash64("page_id"))
    # Tasks first send their lowest hashes alone, and then only the chosen pages' content.
    last = filled.select("place").orderBy("place").limit(samples).agg(F.max("place")).first()[0]
    start = F.pmod("place", F.greatest(F.lit(1), F.length("payload") - sample_bytes + 1)).cast("int")
    part = F.substring("payload", start + 1, F.lit(sample_bytes)).alias("part")
    chosen = filled.where(F.col("place") <= F.lit(last)).select("place", "page_id", "url", part).limit(samples)
    separator = _SEPARATOR.encode()
    texts = [warc_record(row.page_id, row.url, bytes(row.part), None, date).replace(separator, b"") for row in sorted(chosen.collect(), key=lambda row: (row.place, row.part))]
    try:
        dictionary = zstandard.train_dictionary(dictionary_bytes, texts).as_bytes()
    except (zstandard.ZstdError, ValueError):
        dictionary = b"".join(texts)[-dictionary_bytes:]
    # A separator inside the dictionary's frame would cut it in two.
    return b"" if separator in dictionary else dictionary


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record that names the page with the same payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        # A line break would end the field.
        ("WARC-Target-URI", "".join((url or "").split("\r")).replace("\n", "")),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", _SAME_PAYLOAD)]
    return b"WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields that :func:`read_archives` returns; raises if a payload doesn't fit its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda name: int(n) if (n := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


def _frame(compressors: list[zstandard.ZstdCompressor], record: bytes) -> bytes:
    """The record as a frame that doesn't happen to contain the separator.

    If each compressor's frame does, as with an incompressible payload that has it, the record
    becomes two frames, cut inside the separator. A frame's first byte isn't part of it, so it
    can't arise between them.
    """
    separator = _SEPARATOR.encode()
    for compressor in compressors:
        if separator not in (frame := compressor.compress(record)):
            return frame
    found = record.find(separator)
    cut = found + len(separator) // 2 if found >= 0 else len(record) // 2
    return _frame(compressors, record[:cut]) + _frame(compressors, record[cut:])


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", date: str | None = None) -> None:
    """Writes a record for every page to a new folder, one archive for each task.

    Of pages with equal payloads the one with the smallest id is stored; the others
    become revisits of it. Null html is an empty payload. A page without id is stored
    whole, unless a page with an id has its payload. ``date`` is the WARC date of all
    records, by default the present time.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    records = rows.join(first, "digest", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))
    dictionary = train_dictionary(rows, date)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary)
        compressors = [zstandard.ZstdCompressor(level, dict_data=shared) for level in (3, 4, 5, 6, 7)]
        lead = [_DICTIONARY_MAGIC + struct.pack("<I", len(dictionary)) + dictionary]
        for batch in slices(batches):
            frames = [_frame(compressors, warc_record(row["page_id"], row["url"], row["payload"], row["refers_to"], date)) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(lead + frames, pa.binary())], ["frame"])
            lead = []

    frames = records.mapInArrow(run, "frame binary")
    frames.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", _SEPARATOR).text(path)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records of a folder that :func:`write_archives` wrote.

    Columns: ``page_id``, ``url``, ``record_type`` (``response`` or ``revisit``),
    ``refers_to`` (the page that a revisit repeats), ``payload_bytes`` and
    ``payload_digest`` (base32 SHA-1) of the full payload, and ``payload``, null for revisits.
    """
    frames = spark.read.option("lineSep", _SEPARATOR).schema("value string").text(path).select(F.col("value").cast("binary").alias("frame"))
    leading = F.col("frame").startswith(F.lit(_DICTIONARY_MAGIC))
    found = frames.where(leading).first()  # the archives of a folder share their dictionary
    dictionary = bytes(found.frame[8:]) if found else b""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    if not with_payload:
        schema = schema.remove(6)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in slices(batches):
            yield pa.RecordBatch.from_pylist([parse_record(reader.stream_reader(frame, read_across_frames=True).read()) for frame in batch.column(0).to_pylist()], schema)

    ddl = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string" + ", payload binary" * with_payload
    return frames.where(~leading).mapInArrow(run, ddl)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archives the pages in the cluster's shared folder, reads the archives back and lists their records."""
    path = f"{shared_scratch_root(pages.sparkSession)}/archives-{uuid.uuid4().hex}"
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
