"""Page texts and the web archive."""

from __future__ import annotations

import base64
import hashlib

import pytest

from shoal.llm.archive import archived_pages, read_archive, whole_records, write_archive
from shoal.llm.extraction import extract_main_text, main_text
from shoal.session import scratch_path

SCHEMA = "page_id long, url string, html string, digest string"


def test_article_without_page_furniture():
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style>
      <script>var t = "</p><article>";</script></head><body><nav><ul><li><a>Menu</a></li></ul></nav>
      <!-- <p>no</p> --><div class="top ad">Buy</div><article><header><h1>A &amp;  B</h1></header>
      <p><b>Bold</b>er &lt;i&gt;\n text<br>next<p>Second &#233;<aside>Aside</aside>
      <ul><li>one<li>two</ul><form>Name <input></form><div id="comments"><p>First!</p></div>
      </article><footer>&copy;</footer></body></html>"""
    assert main_text(page) == "A & B\nBolder <i> text next\nSecond é\none\ntwo"
    for empty in (None, "", "<nav>x</nav>", "<p> </p>", "<!-- open", "<script>x"):
        assert main_text(empty) == ""
    assert main_text("just text &amp; more") == "just text & more"


def test_an_advert_inside_a_line():
    page = "<p>One <span class='text-ad'>buy <span>now</span></span>two <code class='comment'>three</code></p>"
    assert main_text(page) == "One two three"
    assert main_text("<p>One <b id='ad'>never closed</p><p>Two</p>") == "One never closed\nTwo"


@pytest.mark.parametrize("piece", ["<a ", "<a '", "<script ", "<![CDATA[", "<!x ", "<a href=\"", "<p>", "</a"])
def test_broken_pages_take_linear_time(piece):
    assert main_text("<p>Text</p>" + piece * 20_000).startswith("Text")


@pytest.mark.parametrize("page", [
    "<body class='right-sidebar'><nav>Menu</nav><article><p>Text</p></article></body>",
    "<body class='no-sidebar'><p>Text</p></body>",
    "<body><form id='f'><nav>Menu</nav><div>Text</div><footer>End</footer></form></body>",
    "<div class='widget'><article class='post category-social'>Text</article></div>",
    "<div class='has-sidebar'><p>Text</p><div class='sidebar'>Side</div></div>",
    "<main>Text<div id='comments'><article class='comment-body'>First!</article></div></main>",
    "<article>Text<aside><header>Side</header></aside></article><form>Name</form>"])
def test_the_innermost_name_counts(page):
    assert main_text(page) == "Text"


def test_repeated_branches_of_a_host_are_cut(spark):
    """Pages whose markup names nothing: the line under each text is the same on all of them."""
    page = "<div><div class='x'>Text {0} of {0}.</div><div class='y'>All rights reserved</div></div>"
    rows = [(i, "http://a.example/p", page.format(i), "d") for i in range(40)]
    rows += [(90, "http://b.example/", page.format(90), "d"), (91, None, None, "d"), (91, None, "x", "")]
    found = sorted((r.page_id, r.text, r.n_chars) for r in
                   extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect())
    assert [f[1] for f in found[:40]] == [f"Text {i} of {i}." for i in range(40)]
    assert found[40][1] == "Text 90 of 90.\nAll rights reserved"  # one page shows no repetition
    assert found[41:] == [(91, "", 0), (91, "x", 1)]
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_copies_of_a_page_are_no_boilerplate(spark):
    page = "<div><p>Text {}.</p><p>All rights reserved</p></div>"
    rows = [(i, "http://a.example/", page.format(0), "d") for i in range(30)]
    rows += [(i, "http://b.example/", page.format(max(i, 140)), "d") for i in range(100, 150)]
    found = {r.page_id: r.text for r in
             extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(found[i] == "Text 0.\nAll rights reserved" for i in range(30))
    assert all(found[i] == f"Text {max(i, 140)}." for i in range(100, 150))


def test_the_style_tree_also_judges_pages_with_articles(spark):
    page = "<article><p>Text {0} of {0}.</p><p>Follow us for more</p></article>"
    other = "<article class='card'>More</article><div>The long text of page {0}.</div>"
    rows = [(i, "http://a.example/", (other if i == 7 else page).format(i), "d") for i in range(40)]
    found = {r.page_id: r.text for r in
             extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.pop(7) == "More\nThe long text of page 7."
    assert found == {i: f"Text {i} of {i}." for i in range(40) if i != 7}


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(1, "http://a.example/1", "same é", "x"), (2, "http://a.example/2", "same é", "x"),
            (9, None, "same é", "x"), (3, "u", None, "x"), (4, "u v\r\nw", "", None),
            (5, "u", "long " * 50_000, "x"), (6, "u", "twice", "x"), (6, "u", "twice", "x"),
            (None, "u", "no id", "x")]
    return spark.createDataFrame(rows, SCHEMA)


def test_archived_pages(spark, pages):
    found = archived_pages(pages, scratch_path(spark, "test-archive")).collect()
    assert len(found) == pages.count()
    sha1 = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    by_id = {r.page_id: r for r in found}
    for page_id, _, html, _ in pages.collect():
        row = by_id[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len((html or "").encode()), sha1(html))
    assert {i: (r.record_type, r.refers_to) for i, r in by_id.items() if i not in (6, None)} == {
        1: ("revisit", 9), 2: ("revisit", 9), 9: ("response", None), 3: ("revisit", 4),
        4: ("response", None), 5: ("response", None)}
    assert sorted((r.record_type, r.refers_to) for r in found if r.page_id == 6) == [
        ("response", None), ("revisit", 6)]


def test_records_are_put_together_again(spark, pages):
    path = scratch_path(spark, "test-archive")
    write_archive(pages, path)
    records = read_archive(spark, path).collect()
    assert sorted(bytes(r.payload) for r in records) == sorted(
        (r.html or "").encode() for r in pages.collect())
    assert spark.read.parquet(f"{path}/payloads").count() == 5
    assert all(r.header.startswith("WARC/1.1\r\n") and r.header.endswith("\r\n\r\n") for r in records)
    assert archived_pages(pages.limit(0), scratch_path(spark, "test-archive")).count() == 0


def test_records_have_all_their_fields_and_bytes(spark, pages):
    path = scratch_path(spark, "test-archive")
    write_archive(pages, path, date="2024-05-31T12:00:00Z")
    payloads = sorted((r.html or "").encode() for r in pages.collect())
    blocks = []
    for row in whole_records(spark, path).collect():
        header, rest = bytes(row.record).split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and fields["WARC-Date"] == "2024-05-31T12:00:00Z"
        length = int(fields["Content-Length"])
        assert rest[length:] == b"\r\n\r\n"
        if fields["WARC-Type"] == "revisit":
            assert length == 0 and fields["WARC-Profile"].endswith("/identical-payload-digest")
            assert fields["WARC-Refers-To"].startswith("<urn:page:")
        else:
            blocks.append(rest[:length])
    assert sorted(blocks) == sorted(set(payloads))


def test_a_damaged_payload_stops_the_read(spark, pages):
    path = scratch_path(spark, "test-archive")
    write_archive(pages, path)
    spark.createDataFrame([("00", bytearray(b"x"))], "digest string, payload binary").write.mode(
        "append").parquet(f"{path}/payloads")
    with pytest.raises(Exception, match="does not match"):
        read_archive(spark, path).select("payload").collect()
        spark.read.parquet(f"{path}/payloads").count()
        from shoal.llm.archive import read_payloads
        read_payloads(spark, path).collect()
