"""Text as others write it: markup, names, line ends and archives.

All texts and identifiers are made up for these tests.
"""

from __future__ import annotations

import gzip

import numpy as np
import pytest

from gasflow.llm import decontaminate, html_text, quality, secrets, warc
from gasflow.llm.layouts import Writer


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p>One <a title=don't>Hello</a> all is <b>well</b>.</p><p>It's here.</p>", "One Hello all is well.\nIt's here."),
        ("<p class='a>b'>One</p><p title = \"x > y\">Two</p>", "One\nTwo"),
        ('<p title="open>One</p><p>Two</p>', "One\nTwo"),
        ("<p a=b='c>One's</p><p>Two</p>", "One's\nTwo"),
    ],
)
def test_quotes_open_only_where_a_value_begins(source, text):
    page = html_text.Page(source)
    assert page.main_text(np.ones(len(page.tag), bool)) == text


def test_names_with_digits_are_no_secrets(spark):
    names = ["GL_COMPRESSED_RGBA_S3TC_DXT5_EXT", "2024-01-15T10-20-30Z-v1", "a1/b2/c3/d4/e5/f6/g7/h8"]
    keys = ["q9Zr4LmX2v-Tb8KpW7sYd3N", "Zk3/vQ9xW2rT7yLm+4HsD8fGp1"]
    rows = {r["doc_id"]: r for r in secrets.scan(spark.createDataFrame(list(enumerate(names + keys)), "doc_id long, text string")).collect()}
    assert [rows[k]["n_random"] for k in range(5)] == [0, 0, 0, 1, 1]


def test_a_line_end_is_a_whole_character(spark):
    ends = {".": True, "…": True, "»": True, "”": True, "。": True, "ß": False, "û": False, "с": False, "т": False, "л": False, "😂": False}
    texts = [f"{Writer(3).prose(80)}\nslov{end}" for end in ends]
    rows = {r["doc_id"]: r for r in quality.measure(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    plain = quality.measure(spark.createDataFrame([(0, Writer(3).prose(80))], "doc_id long, text string")).collect()[0]["lost_chars"]
    assert [rows[k]["lost_chars"] == plain for k in range(len(ends))] == list(ends.values())


def test_short_benchmark_items_match_whole_texts(spark):
    texts = spark.createDataFrame([(1, "Blue whale!"), (2, "the blue whale sings at night in winter"), (3, None)], "doc_id long, text string")
    leaks = decontaminate.find_leaks(texts, spark.createDataFrame([(5, "blue whale"), (6, "")], "item_id long, text string")).collect()
    assert [(r["doc_id"], r["item_id"], r["coverage"]) for r in leaks] == [(1, 5, 1.0)]


def test_archives_of_other_writers(spark, tmp_path):
    def member(kind, record_id, block, *more):
        head = ["WARC/1.0", f"WARC-Type:{kind}", f"WARC-Record-ID: <urn:uuid:{record_id}>", *more, f"content-length: {len(block)}"]
        return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    http, to = "Content-Type: application/http; msgtype=response", "WARC-Target-URI: http://a/"
    records = [
        member("warcinfo", "0", b"software: x\r\n"),
        member("request", "1", b"GET / HTTP/1.1\r\n\r\n", to),
        member("response", "2", b"HTTP/1.1 200 OK\r\nServer:x\r\n\r\n<p>Hi", to, http),
        member("revisit", "3", b"HTTP/1.1 304 Not Modified\r\n\r\n", to, http, "WARC-Refers-To: <urn:uuid:2>"),
        member("resource", "4", b"plain\r\n\r\ntext", to, "Content-Type: text/plain"),
    ]
    folder = tmp_path / "foreign"
    folder.mkdir()
    (folder / "a.warc.gz").write_bytes(b"".join(records))
    rows = sorted(warc.read_archives(spark, str(folder), range_bytes=100).collect(), key=lambda r: r["record_id"])
    assert [(r["record_id"], r["record_type"], r["payload"] and bytes(r["payload"]), r["refers_to_id"]) for r in rows] == [
        ("urn:uuid:2", "response", b"<p>Hi", None), ("urn:uuid:3", "revisit", None, "urn:uuid:2"), ("urn:uuid:4", "resource", b"plain\r\n\r\ntext", None),
    ]
    assert {(r["page_id"], r["refers_to"], r["url"]) for r in rows} == {(None, None, "http://a/")}
