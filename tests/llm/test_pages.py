"""Web archives and URL verdicts."""

import base64
import hashlib
import re
import tempfile

import zstandard

from ovenflow.llm import url_filter, warc

RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))


def test_archives_return_every_page(spark):
    page = "<html>" + "<p>Warm bread &amp; rye</p>" * 40
    pages = [(i, f"http://a.example/{i}", page + str(i % 30) if i % 7 else page) for i in range(3, 150)]
    pages += [(2, None, None), (1, "x\r\ny", ""), (900, "u", "é" * 200_000), (None, "n", page), (901, "P*M\x18\0\0\0\0", "P*M\x18\0\0\0\0")]
    table = spark.createDataFrame([(*p, "z") for p in pages], "page_id bigint, url string, html string, digest string")
    folder = tempfile.mkdtemp(prefix="archives-") + "/a"
    warc.write_archives(table.repartition(3), folder)
    rows = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert len(rows) == len(pages)
    first = {}
    for page_id, _, html in sorted((p for p in pages if p[0] is not None)):
        first.setdefault(html or "", page_id)
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), rows[page_id]
        origin = None if first[html or ""] == page_id else first[html or ""]
        assert (row.record_type, row.refers_to) == ("response" if origin is None else "revisit", origin)
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.payload == (payload if origin is None else None)


def test_a_page_that_holds_the_separator_and_cannot_be_compressed(spark):
    # Invented page: characters without repeats around the bytes that stand between records.
    page = "".join(map(chr, range(0x4E00, 0x4E28, 2))) + "P*M\x18\0\0\0\0" + "".join(map(chr, range(0x5E01, 0x5E90, 7)))
    table = spark.createDataFrame([(1, "u", page), (2, "v", page * 2), (3, "w", "P*M\x18\0\0\0\0")], "page_id bigint, url string, html string")
    folder = tempfile.mkdtemp(prefix="archives-") + "/a"
    warc.write_archives(table, folder)
    assert {r.page_id: r.payload.decode() for r in warc.read_archives(spark, folder).collect()} == {1: page, 2: page * 2, 3: "P*M\x18\0\0\0\0"}


def test_an_archive_is_a_plain_series_of_frames(spark):
    """Any Zstandard reader that takes the dictionary from the first frame can read the file."""
    table = spark.createDataFrame([(i, "u", f"<p>{i}</p>" * 50) for i in range(20)], "page_id bigint, url string, html string")
    folder = tempfile.mkdtemp(prefix="archives-") + "/a"
    warc.write_archives(table.coalesce(1), folder, date="2024-05-01T00:00:00Z")
    content = b"".join(bytes(r.content) for r in spark.read.format("binaryFile").load(folder).collect())
    assert content[:4] == b"\x5d\x2a\x4d\x18"
    size = int.from_bytes(content[4:8], "little")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content[8 : 8 + size]))
    text = reader.stream_reader(content[8 + size :], read_across_frames=True).read()
    assert text.count(b"WARC/1.1\r\n") == 20 and text.count(b"WARC-Date: 2024-05-01T00:00:00Z") == 20


def test_empty_table_gives_empty_archives(spark):
    table = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert warc.archived_pages(table).count() == 0


def plain_rule(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.match("[^/?#]*", rest).group()
    path = re.match("[^?#]*", rest[len(host) :]).group()
    host = re.sub("[A-Z]", lambda m: m.group().lower(), host)
    fits = [rule for _, rule in RULES if (f".{host}").endswith("." + rule.split("/")[0]) and path.startswith("/" + rule.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


def test_rules_and_models(spark):
    urls = [None, "", "no scheme.com/", "http://", "http://COM/x", "http://a.com", "http://a.com?x=/en/", "http://www.example.com/en/1", "http://W.WWW.Example.com/en/", "ftp://xexample.com/en/", "http://a.net/es/#q", "http://É.com/ü\n/x?y", "http://x.net/e", "a://b://c.com/"]
    # Invented addresses: the path's first word tells wanted from unwanted ones.
    urls += [f"http://shop{i}.example.com/bread/rye-{i}" for i in range(60)] + [f"http://win{i}.example.net/es/casino-{i}" for i in range(60)]
    urls += [f"http://a.example.org/bread/rye-{i}" for i in range(10)] + [f"http://a.example.org/es/casino-{i}" for i in range(10)] + ["http://org/" + "z" * 50_000]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id bigint, url string, host string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, RULES).collect()}
    actions = {rule: action for action, rule in RULES}
    for i, url in enumerate(urls):
        host, path, rule = plain_rule(url)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule), url
        assert rows[i].verdict == actions.get(rule, rows[i].verdict)
        assert (rows[i].score is None) == (rule is not None)
    undecided = [rows[i].verdict for i, u in enumerate(urls) if u and u.startswith("http://a.example.org")]
    assert undecided == ["allow"] * 10 + ["block"] * 10
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages.limit(1), RULES).collect()} == {"allow"}
