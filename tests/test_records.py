"""Filing grids to records and typed transactions, on hand-made filing pages."""

from decimal import Decimal

from pyspark.sql import functions as F

from insiderscan.operators import pages as P
from insiderscan.operators import records as R
from insiderscan.plans.extraction import RECORD_EXTRACTS
from tests.pages import GOLDEN_GRID, grid_page, page_table


def records_of(spark, grids, **kw):
    pages = page_table(spark, [(i + 1, f"https://filings.example/f/{i + 1}", grid_page(g, **kw))
                               for i, g in enumerate(grids)])
    return R.filing_records(P.scan_pages(pages, RECORD_EXTRACTS))


def test_golden_filing_lists(spark):
    rec = records_of(spark, [GOLDEN_GRID]).first()
    assert rec["error"] is None
    assert rec["symbol"] == "ABC" and rec["published"] == "2020-09-11"
    assert rec["shares"] == ["100", "50"]
    assert rec["sections"] == ["Non_Derivative_Transaction", "Derivative_Transaction"]
    assert rec["prices"] == ["9.50", "F1"]
    assert rec["codes"] == ["A", "D"]
    assert rec["owned"] == ["1100", "777", "450"]


def test_golden_filing_rows(spark):
    rec = records_of(spark, [GOLDEN_GRID])
    rows = R.project_transactions(R.explode_aligned(rec)).orderBy("txn_pos").collect()
    assert [(r.txn_pos, r.common_stock_or_derivative, r.number_of_shares, r.acquired_or_disposed,
             r.transaction_share_price, r.shares_owned_following_transaction) for r in rows] == [
        (0, "Non_Derivative_Transaction", Decimal("100.0000"), "A", Decimal("9.5000"), Decimal("1100.0000")),
        (1, "Derivative_Transaction", Decimal("50.0000"), "D", None, Decimal("777.0000")),
    ]
    assert str(rows[0].date) == "2020-09-11"


def test_holding_only_gives_one_blank_row(spark):
    grid = [GOLDEN_GRID[0], GOLDEN_GRID[7], GOLDEN_GRID[8]]
    rows = R.explode_aligned(records_of(spark, [grid])).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.txn_pos, r.section, r.shares, r.price, r.code, r.owned) == (0, "", "", "", "", "")


def test_missing_code_rejects_filing(spark):
    grid = [row for i, row in enumerate(GOLDEN_GRID) if i != 13]
    rec = records_of(spark, [grid])
    assert rec.first()["error"] is None
    assert R.explode_aligned(rec).count() == 0
    assert R.short_records(rec).count() == 1


def test_shares_before_heading_rejects_filing(spark):
    grid = [row for i, row in enumerate(GOLDEN_GRID) if i != 1]
    rec = records_of(spark, [grid]).first()
    assert rec["error"] == "rejected" and rec["shares"] is None


def test_leading_value_rejects_page(spark):
    grid = [("Value", "5")] + GOLDEN_GRID
    pages = page_table(spark, [(1, "u", grid_page(grid))])
    rows = P.label_value_rows(pages)
    resolved = R.resolve_labels(rows)
    assert resolved.where("page_rejected").count() == resolved.count() > 0


def test_resolved_keys(spark):
    pages = page_table(spark, [(1, "u", grid_page(GOLDEN_GRID))])
    resolved = R.resolve_labels(P.label_value_rows(pages)).orderBy("pos").collect()
    keys = {r.pos: r.key_label for r in resolved}
    assert 11 not in keys  # the footnote marker row is dropped
    assert keys[3] == "Transaction Shares"
    assert keys[12] == "Transaction Price Per Share"
    assert keys[14] == "Shares Owned Following Transaction"


def test_carry_section(spark):
    pages = page_table(spark, [(1, "u", grid_page(GOLDEN_GRID))])
    got = {r.pos: r.section for r in R.carry_section(P.label_value_rows(pages)).collect()}
    assert got[0] is None and got[1] == "Non_Derivative_Transaction"
    assert got[8] == "Non_Derivative_Holding" and got[14] == "Derivative_Transaction"


def test_split_tagged_stray_separator_blanks_page(spark):
    grid = list(GOLDEN_GRID)
    grid[3] = ("Value", "1~00")
    rec = records_of(spark, [grid])
    rows = R.split_tagged(rec).collect()
    assert {(r.type, r.shares) for r in rows} == {("", "")} and len(rows) == 2


def test_collect_by_label(spark):
    pages = page_table(spark, [(1, "u", grid_page(GOLDEN_GRID))])
    m = R.collect_by_label(P.label_value_rows(pages)).first()["values_by_label"]
    assert m["Shares Owned Following Transaction"] == ["1100", "777"]
    assert m["Value"] == ["100"]
    assert "Footnote Id" not in m


def test_unready_page_has_empty_lists(spark):
    pages = page_table(spark, [(1, "u", "<html><title>Just a moment...</title></html>")])
    rec = R.filing_records(P.scan_pages(pages, RECORD_EXTRACTS)).first()
    assert rec["shares"] == [] and rec["error"] is None and rec["published"] == ""


def test_records_ignore_partitioning(spark):
    grids = [GOLDEN_GRID, GOLDEN_GRID[:7], [GOLDEN_GRID[0]]] * 5
    pages = page_table(spark, [(i + 1, f"u{i}", grid_page(g)) for i, g in enumerate(grids)])
    a = R.filing_records(P.scan_pages(pages.repartition(1), RECORD_EXTRACTS))
    b = R.filing_records(P.scan_pages(pages.repartition(7, F.rand(3)), RECORD_EXTRACTS))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_collect_by_label_keeps_pages_without_values(spark):
    pages = page_table(spark, [(1, "u", grid_page([("Heading", None), ("Other", None)]))])
    rows = R.collect_by_label(P.label_value_rows(pages)).collect()
    assert len(rows) == 1 and rows[0]["values_by_label"] == {}


def test_rejected_page_has_no_symbol(spark):
    grid = [("Value", "5")] + GOLDEN_GRID
    rec = records_of(spark, [grid]).first()
    assert rec["error"] == "rejected" and rec["symbol"] == ""
