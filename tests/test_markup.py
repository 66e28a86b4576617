"""The page reader on small pages made up for the tests."""

import random
import time
import tracemalloc

import pyarrow as pa

from insiderscan.functions import markup
from insiderscan.functions.markup import PageReader


def read(html, *tags, attributes=("class", "href")):
    text, elements = PageReader(list(tags), list(attributes)).read(html)
    return [(e["tag"], e["attributes"], text[e["start"]:e["end"]]) for e in elements]


def test_texts_attributes_and_hidden_parts():
    html = '<p CLASS=" a  b ">Caf&eacute; &amp; co<br>next<script>var x = "<b>";</script></p><a href="/1">one<a href>two'
    assert read(html, "p", "br", "a") == [("p", ["a b", None], "Café & conext"), ("br", [None, None], ""),
                                          ("a", [None, "/1"], "onetwo"), ("a", [None, ""], "two")]


def test_elements_know_what_lies_inside_them():
    _, found = PageReader(["div"], []).read("<div><div>1</div><p><div>2</div></p></div><div>3<b></b></div>")
    assert [(e["place"], e["last"], e["only_text"]) for e in found] == [(0, 2, False), (1, 1, True), (2, 2, True), (3, 3, False)]


def test_unclosed_quote_takes_no_extra_time():
    start = time.perf_counter()
    read('<p>a</p><a href="x ' + "b' \" " * 30_000, "a")
    assert time.perf_counter() - start < 2


class SlowReader(PageReader):
    """Gives every character of a page to the standard parser."""

    def _parse(self, html):
        self.feed(html)


def test_plain_tags_are_read_as_the_standard_parser_reads_them():
    # Pieces of broken markup, made up for the test.
    pieces = ['<div class="a">', "</div>", '<a href="/1">', "</a>", "&amp;", "&", "x ", ">", "<", '"', "<script>", "</script>", "<!--",
              "-->", "<br/>", "<title>", "</title>", '<a href="', "<DIV>", '<p title="a > b">', "<style>", "<?"]
    draw = random.Random(7)
    fast, slow = (kind(["div", "a", "p", "br"], ["class", "href"]) for kind in (PageReader, SlowReader))
    for _ in range(20_000):
        html = "".join(draw.choices(pieces, k=draw.randrange(1, 12)))
        assert fast.read(html) == slow.read(html), html


def test_the_standard_parser_gets_no_plain_tags(monkeypatch):
    fed = []
    monkeypatch.setattr(PageReader, "feed", lambda self, data: fed.append(data))
    assert len(read('<div class="a">one</div>' * 50, "div")) == 50 and not fed


def test_batches_are_cut_by_the_length_of_their_texts():
    batch = pa.RecordBatch.from_pydict({"id": range(7), "html": ["aaaa", None, "aa", "a" * 50, "", "a", None]})
    assert [part.column(0).to_pylist() for part in markup.parts(batch, 1, size=6)] == [[0, 1, 2], [3], [4, 5, 6]]
    assert not list(markup.parts(batch.slice(0, 0), 1))


def test_elements_are_held_in_few_bytes():
    page = '<div class="row"><div class="cell">one</div><a href="/1">two &amp; three</a></div>' * 5_000
    reader = PageReader(["div", "a"], ["class", "href"])
    tracemalloc.start()
    try:
        texts, elements = reader.read_all([page, None, page])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [len(page) for page in elements] == [15_000, 0, 15_000] and texts[1].as_py() == ""
    assert elements[2].as_py() == elements[0].as_py() == reader.read(page)[1]
    assert peak < 150 * 30_000
