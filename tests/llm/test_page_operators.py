"""Operators on web pages.  All pages are invented for the tests."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from slotscore.llm import warc_archive
from slotscore.llm.main_text import main_texts
from slotscore.llm.page_tree import PageTree
from slotscore.llm.url_filter import judge_urls
from slotscore.llm.warc_archive import archive_pages, read_records, split_records


def page(number: int, article: str) -> str:
    menu = "".join(f'<li><a href="/{i}">item {i}</a></li>' for i in range(4))
    return (
        f"<!DOCTYPE html><html><head><title>t</title><script>var a='<p>'</script></head><body><nav><ul>{menu}</ul></nav>"
        f'<div class="ad">buy now {number}</div><article>{article}</article><footer>&copy; site {number}</footer></body></html>'
    )


def test_main_text(spark):
    body = "<h1>Title &amp;\n more</h1><p><b>Some</b>thing is <i>said</i> here at some length, again and again.<br>x<p>Unclosed"
    rows = [(i, None, page(i, body + " word" * i)) for i in range(60)] + [(60, "u", None), (61, "u", ""), (62, "u", "plain")]
    got = {r["page_id"]: r for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(60):
        text = "Title & more Something is said here at some length, again and again. x Unclosed" + " word" * i
        assert got[i]["text"] == text and got[i]["n_chars"] == len(text)
    assert got[60]["text"] == got[61]["text"] == ""


def test_a_head_left_open_hides_no_text():
    tree = PageTree("<title>t</title><head><meta name=x><link href=y><title>no</title><script>no</script><p>Shown<h1>Too</h1>")
    assert tree.texts == ["Shown", "Too"]


def test_main_text_learns_from_few_marked_pages(spark):
    rows = [(i, "u", page(i, f"<p>Something is said here at some length, again and again {i}.</p>")) for i in range(8)]
    rows += [(i, "u", f"<p>plain {i}</p></article>") for i in range(8, 2000)]
    got = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string"), sample_pages=8).where("page_id < 8").collect()
    assert {r["page_id"]: r["text"] for r in got} == {i: f"Something is said here at some length, again and again {i}." for i in range(8)}


def test_archives_give_pages_back(spark, tmp_path):
    same = "<p>é</p>\r\n\r\n" * 20
    rows = [(3, "http://a/\r\nX: y", same), (1, None, same), (2, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", same)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    index = archive_pages(pages, str(tmp_path / "warc"))
    got = {r["page_id"]: r for r in read_records(index).collect()}
    for page_id, _, html in rows:
        payload, r = (html or "").encode(), got[page_id]
        revisit = html == same and page_id != 1
        assert (r["record_type"], r["refers_to"]) == (("revisit", 1) if revisit else ("response", None))
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert revisit or bytes(r["payload"]) == payload
    for row in index.collect():
        with open(row["archive"].removeprefix("file:"), "rb") as file:
            file.seek(row["offset"])
            assert gzip.decompress(file.read(row["length"])).startswith(b"WARC/1.1\r\n")


def test_large_payloads_are_read_in_small_batches(spark, tmp_path, monkeypatch):
    rows = [(i, "u", f"{i} " * 20_000) for i in range(12)]
    index = archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "warc"))
    monkeypatch.setattr(warc_archive, "BATCH_BYTES", 100_000)
    batches = list(warc_archive._read(iter(index.toArrow().combine_chunks().to_batches())))
    assert max(sum(len(p) for p in b.column("payload").to_pylist()) for b in batches) < 200_000
    assert {(r["page_id"], r["payload"].decode()) for b in batches for r in b.to_pylist()} == {(i, html) for i, _, html in rows}


def test_a_cut_archive_is_an_error():
    with pytest.raises(ValueError, match="ends inside a record"):
        list(split_records(iter([b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc"])))


def test_url_verdicts(spark):
    urls = {
        "http://Example.NET/en/1": ("example.net", "/en/1", "example.net/en/", "allow"),
        "https://a.example.net/de/": ("a.example.net", "/de/", "net/", "block"),
        "https://a.example.net": ("a.example.net", "", None, "allow"),
        "x://notexample.com/de/?a#b": ("notexample.com", "/de/", None, "allow"),
        "x://example.com/de/?a": ("example.com", "/de/", "example.com/de/", "block"),
        "x://b.org/spam/9": ("b.org", "/spam/9", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url) for i, url in enumerate(urls)], "page_id long, url string")
    seen = [(f"http://b{i}.org/{'spam' if i % 4 == 0 else 'news'}/{i}", i % 4 == 0) for i in range(200)] + [(None, True)]
    labelled = spark.createDataFrame(seen, "url string, unwanted boolean")
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, labelled).collect()}
    assert got == dict(enumerate(urls.values()))
    assert judge_urls(pages, labelled.limit(0)).where("page_id = 5").first()["verdict"] == "allow"


def test_url_rules_need_as_many_examples_in_a_large_table(spark):
    wanted = spark.range(30_000).selectExpr("concat('http://good', id % 50, '.org/', id) AS url", "false AS unwanted")
    bad = [(f"http://{host}.org/{i}", i < unwanted) for host, n, unwanted in (("bad", 22, 20), ("few", 19, 19), ("mixed", 30, 20)) for i in range(n)]
    pages = spark.createDataFrame([(1, "x://bad.org/a"), (2, "x://few.org/a"), (3, "x://mixed.org/a"), (4, "x://good1.org/a")], "page_id long, url string")
    got = judge_urls(pages, wanted.union(spark.createDataFrame(bad, wanted.schema)), rules=())
    assert {r["page_id"]: r["verdict"] for r in got.collect()} == {1: "block", 2: "allow", 3: "allow", 4: "allow"}
