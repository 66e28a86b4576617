"""Field specs: each type, the clean-up chain in its fixed order, and refusal of unknown types."""

import pytest

from insiderscan.operators.fields import Field, extract_fields
from tests.pages import GOLDEN_GRID, grid_page, page_table

PAGE = grid_page(GOLDEN_GRID).replace(
    "</body>",
    '<p class="when">  Filed: 2020-09-11 16:05:00 </p><p class="when"></p>'
    '<p class="name">Caf&eacute; (ZOË), Inc.</p></body>')


def run(spark, fields):
    pages = page_table(spark, [(1, "https://filings.example/f/1", PAGE)])
    return extract_fields(pages, fields).first()


def test_url_fixed_and_lookup(spark):
    r = run(spark, [Field("u", "url"), Field("form", "fixed", value="4"),
                    Field("owned", "lookup", value="Shares Owned Following Transaction"),
                    Field("owned_list", "lookup", value="Shares Owned Following Transaction", is_list=True),
                    Field("none", "lookup", value="No Such Label")])
    assert r.u == "https://filings.example/f/1" and r.form == "4"
    assert r.owned == "1100|777" and r.owned_list == ["1100", "777"] and r.none == ""


def test_html_chain_order(spark):
    r = run(spark, [
        Field("when", "html", tag="p", attr="class", attr_value="when", delimiter="space", indexes=(1, 2),
              join_char="space", remove=("^\\s+",), date_formats=("yyyy-MM-dd HH:mm:ss",),
              date_output="yyyyMMdd"),
        Field("name", "html", tag="p", attr="class", attr_value="name", delimiter="(", indexes=(1,),
              remove=("\\)", ","), remove_string="Inc\\.")])
    assert r.when == "20200911"
    assert r.name == "ZO "


def test_unknown_type_is_refused():
    with pytest.raises(ValueError):
        Field("x", "regex")
    with pytest.raises(ValueError):
        Field("x", "html")
