"""Physical plans: pushdown, pruning, no Python in the screen, one parse per page."""

import os
import re

import pytest

from insiderscan.plans import discovery as D
from insiderscan.plans import enrichment as EN
from insiderscan.plans import extraction as X
from insiderscan.plans import screening as SC
from insiderscan.schemas import TXN_SCHEMA
from insiderscan.sources.loads import LoadStore
from insiderscan.streaming.logs import read_log


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_unenriched_scan_pushes_filter_and_prunes(spark, sf001):
    text = plan_text(EN.scan_unenriched_rows(spark, sf001))
    assert "PushedFilters: [IsNotNull(average_volume), EqualTo(average_volume,0)]" in text
    assert "ReadSchema: struct<id:bigint,date:date,symbol:string,average_volume:bigint>" in text


def test_screen_runs_without_python(spark, sf001):
    df = SC.screen_cluster_buys(spark, sf001)
    text = plan_text(df)
    for marker in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas"):
        assert marker not in text


def test_extraction_parses_each_page_once(spark, sf001):
    df = X.filings_to_transactions(spark, sf001)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("MapInArrow") == 1
    assert "html" not in df.columns


def test_extraction_reads_only_needed_page_columns(spark, sf001):
    df = X.label_value_rows(spark, sf001)
    text = plan_text(df)
    assert "ReadSchema: struct<page_id:bigint,html:string>" in text
    assert os.path.exists(os.path.join(sf001, "filing_pages.parquet"))


def test_records_are_made_without_moving_grid_rows(spark, sf001):
    text = plan_text(X.filing_records(spark, sf001))
    assert not any(step in text for step in ("Exchange", "Sort", "Window"))


def test_only_the_filter_of_wanted_urls_is_sent_to_all_tasks(spark, sf001):
    assert plan_text(X.filings_to_transactions(spark, sf001)).count("BroadcastExchange") == 1


@pytest.mark.parametrize("job", [X.select_by_text, X.ascii_only_names, X.carry_section, X.explode_aligned, X.split_tagged, X.project_transactions,
                                 D.listing_to_manifest])
def test_page_arrays_are_worked_out_once(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    # A filter between the pages and the rows made of them would work the arrays out a second time.
    before_rows = plan[plan.index("Generate"):plan.index("MapInArrow")]
    assert not [line for line in before_rows.splitlines() if "Filter" in line and "_elements" in line]


@pytest.mark.parametrize("job", [X.filing_rejections, X.refetch_list])
def test_page_rows_are_not_sorted_again_for_joins(spark, sf001, job):
    # The attempts of a URL are chosen in its order, so only the other side of the join is sorted by URL alone.
    assert len(re.findall(r"Sort \[url#\d+ ASC NULLS FIRST\],", plan_text(job(spark, sf001)))) == 1


def test_tables_without_rows_start_no_python(spark, tmp_path):
    store = LoadStore(spark, str(tmp_path))
    for empty in (store.read("transactions", TXN_SCHEMA), read_log(spark, str(tmp_path / "log"), TXN_SCHEMA)):
        assert empty.schema.names[:len(TXN_SCHEMA)] == TXN_SCHEMA.names and empty.count() == 0
        assert "ExistingRDD" not in plan_text(empty)
