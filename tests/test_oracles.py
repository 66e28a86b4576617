"""Every job that has reference SQL, compared with DuckDB over the same tables (sf0.01 and odd rows)."""

import os

import pytest

from insiderscan.operators import screen as S
from insiderscan.plans import enrichment as EN
from insiderscan.plans import files as FI
from insiderscan.plans import reports as RP
from insiderscan.plans import screening as SC
from insiderscan.streaming import manifest_stream as MS
from insiderscan.streaming import quote_stream as QS
from tests.compare import assert_same

PAIRS = [
    (SC.enriched_rows, S.ENRICHED_ROWS_SQL), (SC.new_rows, S.NEW_ROWS_SQL),
    (SC.drop_null_code, S.DROP_NULL_CODE_SQL), (SC.same_side_count, S.SAME_SIDE_COUNT_SQL),
    (SC.acquisition_ratio, S.ACQUISITION_RATIO_SQL), (SC.liquidity_filter, S.LIQUIDITY_FILTER_SQL),
    (SC.cluster_filter, S.CLUSTER_FILTER_SQL), (SC.screen_cluster_buys, S.SCREEN_CLUSTER_BUYS_SQL),
    (SC.screen_full_recompute, S.SCREEN_FULL_RECOMPUTE_SQL),
    (SC.screen_acquisitions_only, S.SCREEN_ACQUISITIONS_ONLY_SQL),
    (SC.cluster_signal_keys, S.CLUSTER_SIGNAL_KEYS_SQL), (SC.cluster_share_totals, S.CLUSTER_SHARE_TOTALS_SQL),
    (SC.group_sums, S.GROUP_SUMS_SQL), (SC.signal_keys, S.SIGNAL_KEYS_SQL),
    (EN.pending_rows, EN.PENDING_ROWS_SQL), (EN.scan_unenriched_rows, EN.SCAN_UNENRICHED_ROWS_SQL),
    (EN.filter_recent, EN.FILTER_RECENT_SQL), (EN.newest_rows, EN.NEWEST_ROWS_SQL),
    (EN.quote_urls, EN.QUOTE_URLS_SQL), (EN.quote_worklist, EN.QUOTE_WORKLIST_SQL),
    (EN.validate_quote_feed, EN.VALIDATE_QUOTE_FEED_SQL), (EN.backfill_quotes, EN.BACKFILL_QUOTES_SQL),
    (EN.pending_progress, EN.PENDING_PROGRESS_SQL), (EN.enrich_then_screen, EN.ENRICH_THEN_SCREEN_SQL),
    (FI.read_url_list, FI.READ_URL_LIST_SQL), (FI.strip_text, FI.STRIP_TEXT_SQL),
    (FI.read_manifest, FI.READ_MANIFEST_SQL), (FI.dedup_keep_first, FI.DEDUP_KEEP_FIRST_SQL),
    (FI.filter_proc_date, FI.FILTER_PROC_DATE_SQL), (FI.split_pick, FI.SPLIT_PICK_SQL),
    (FI.remove_patterns, FI.REMOVE_PATTERNS_SQL), (FI.scale_thousands, FI.SCALE_THOUSANDS_SQL),
    (FI.archive_manifest, FI.ARCHIVE_MANIFEST_SQL),
    (RP.in_arrival_order, RP.IN_ARRIVAL_ORDER_SQL), (RP.dedup_stored_transactions, RP.DEDUP_STORED_TRANSACTIONS_SQL),
    (RP.daily_insider_activity, RP.DAILY_INSIDER_ACTIVITY_SQL), (RP.reject_conflicts, RP.REJECT_CONFLICTS_SQL),
    (MS.stream_manifest_entries, MS.STREAM_MANIFEST_ENTRIES_SQL),
    (QS.stream_latest_quotes, QS.STREAM_LATEST_QUOTES_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the scale folders")
    assert_same(job(spark, odd), sql, odd)


def test_arrival_order_is_ordered(spark, sf0001):
    rows = RP.in_arrival_order(spark, sf0001).collect()
    assert [r.arrival_rank for r in rows] == list(range(1, len(rows) + 1))
    assert [r.id for r in rows] == sorted(r.id for r in rows)
