"""Listing and quote page operators on hand-made pages."""

from insiderscan.operators import pages as P
from insiderscan.plans.discovery import discover
from insiderscan.plans.quotes import LOOSE_SYMBOL_FIELDS, pages_to_quotes_df
from tests.pages import page_table

LISTING = """<html><body><nav><a href="/browse">Browse</a></nav>
<table class="table striped">
  <tr><th>Filer</th><th>Date</th></tr>
  <tr><td><a href="/doc/1">Acme</a></td><td>2020-09-11 16:05:00</td></tr>
  <tr><td><a href="/doc/2">Bolt</a></td><td>2020-09-10 09:30:00</td></tr>
</table></body></html>"""

QUOTE = """<div class="symbol-name bc-show-for-landscape">Acme Corp (ABC)</div>
<span data-ng-class="highlightValue('averageVolume')">120,500</span>
<div class="small-12 large-6 column">Market cap in USD thousands 1,250,000</div>
<div class="small-12 large-6 column shares">Shares outstanding 9,000</div>"""


def line_rows(spark, urls, prefix="seeds/listing-1.txt"):
    return spark.createDataFrame([(i + 1, prefix, i + 1, u) for i, u in enumerate(urls)],
                                 "line_id bigint, file_name string, line_no bigint, line string")


def test_listing_to_manifest_golden(spark):
    pages = page_table(spark, [(1, "https://filings.example/list", LISTING)])
    found = discover(line_rows(spark, [" https://filings.example/list\r"]), pages)
    got = sorted((r.date, r.url) for r in found.entries.collect())
    assert got == [("2020-09-10", "https://filings.example/doc/2"), ("2020-09-11", "https://filings.example/doc/1")]
    assert found.rejected_pages.count() == 0 and found.refetch.count() == 0


def test_listing_row_without_link_rejects_page(spark):
    html = LISTING.replace('<a href="/doc/2">Bolt</a>', "Bolt")
    pages = page_table(spark, [(1, "L", html)])
    found = discover(line_rows(spark, ["L"]), pages)
    assert found.entries.count() == 0
    assert found.rejected_pages.count() == 1


def test_listing_without_table_is_not_ready(spark):
    pages = page_table(spark, [(1, "L", "<div>Just a moment</div>", 1), (2, "L", "<p>still</p>", 2)])
    found = discover(line_rows(spark, ["L", "M"]), pages)
    assert found.entries.count() == 0
    assert sorted((r.url, r.reason, r.attempts) for r in found.refetch.collect()) == [
        ("L", "unready", 2), ("M", "absent", 0)]


def test_listing_first_ready_attempt_wins(spark):
    later = LISTING.replace("/doc/1", "/doc/9")
    pages = page_table(spark, [(1, "L", "<div>bot check</div>", 1), (2, "L", LISTING, 2), (3, "L", later, 3)])
    found = discover(line_rows(spark, ["L"]), pages)
    assert "https://filings.example/doc/1" in {r.url for r in found.entries.collect()}


def test_html_table_and_links(spark):
    pages = page_table(spark, [(1, "L", LISTING)])
    rows = P.html_table(pages).orderBy("row_pos").collect()
    assert rows[0]["cells"] == {"Filer": "Acme", "Date": "2020-09-11 16:05:00"}
    links = [r.link for r in P.table_links(pages, "https://x").orderBy("link_pos").collect()]
    assert links == ["https://x/doc/1", "https://x/doc/2"]
    texts = [r.text for r in P.select_by_href(pages, "a", "^/doc/").collect()]
    assert texts == ["Acme", "Bolt"]


def test_quote_page_golden(spark):
    pages = page_table(spark, [(1, "https://quotes.example/stocks/quote/abc", QUOTE)])
    r = pages_to_quotes_df(pages).first()
    assert (r.symbol, r.average_volume, r.market_cap) == ("ABC", 120500, 1250000000)


def test_quote_page_bad_cap_is_skipped(spark):
    html = QUOTE.replace("1,250,000", "N/A")
    assert pages_to_quotes_df(page_table(spark, [(1, "q", html)])).count() == 0


def test_quote_symbol_presets(spark):
    html = QUOTE.replace('class="symbol-name bc-show-for-landscape"', 'class="symbol-name"')
    pages = page_table(spark, [(1, "q", html)])
    assert pages_to_quotes_df(pages).first().symbol == ""
    assert pages_to_quotes_df(pages, LOOSE_SYMBOL_FIELDS).first().symbol == "ABC"


def test_quote_refetch_list(spark, tmp_path):
    from insiderscan.plans.quotes import quote_refetch_list

    folder = tmp_path / "tables"
    folder.mkdir()
    lines = spark.createDataFrame(
        [(1, "worklist/q.txt", 1, " https://q/abc "), (2, "worklist/q.txt", 2, "https://q/bad"),
         (3, "worklist/q.txt", 3, "https://q/none"), (4, "seeds/l.txt", 1, "https://q/none2")],
        "line_id bigint, file_name string, line_no bigint, line string")
    pages = page_table(spark, [(1, "https://q/abc", QUOTE), (2, "https://q/bad", "<p>bot check</p>"),
                               (3, "https://q/bad", QUOTE.replace("120,500", "N/A"))])
    lines.write.parquet(str(folder / "url_lines.parquet"))
    pages.write.parquet(str(folder / "quote_pages.parquet"))
    got = sorted(tuple(r) for r in quote_refetch_list(spark, str(folder)).collect())
    assert got == [("https://q/bad", "unusable", 2), ("https://q/none", "absent", 0)]


def test_listing_rejections(spark, tmp_path):
    from insiderscan.plans.discovery import listing_rejections

    folder = tmp_path / "tables"
    folder.mkdir()
    unequal = LISTING.replace('<a href="/doc/2">Bolt</a>', "Bolt")
    line_rows(spark, ["L-ok", "L-unequal", "L-bot", "L-absent"]).write.parquet(str(folder / "url_lines.parquet"))
    page_table(spark, [(1, "L-ok", LISTING), (2, "L-unequal", unequal), (3, "L-bot", "<p>bot check</p>")]) \
        .write.parquet(str(folder / "listing_pages.parquet"))
    got = sorted(tuple(r) for r in listing_rejections(spark, str(folder)).collect())
    assert got == [("L-absent", "absent"), ("L-bot", "unready"), ("L-unequal", "unequal_links")]
