"""Reports, pre-load checks, audits and merges compared with plain SQL."""

from __future__ import annotations

import pytest

from fiscalflow.plans import checks, merge, reports
from tests.compare import assert_same

CASES = [
    (reports.receipt_status_by_month, reports.RECEIPT_STATUS_BY_MONTH_SQL),
    (reports.duplicate_receipt_keys, reports.DUPLICATE_RECEIPT_KEYS_SQL),
    (reports.tax_totals_by_receipt_month, reports.TAX_TOTALS_BY_RECEIPT_MONTH_SQL),
    (reports.target_loads_by_day, reports.TARGET_LOADS_BY_DAY_SQL),
    (reports.target_duplicate_keys, reports.TARGET_DUPLICATE_KEYS_SQL),
    (reports.dedupe_target_latest, reports.DEDUPE_TARGET_LATEST_SQL),
    (reports.tax_totals_by_issuer, reports.TAX_TOTALS_BY_ISSUER_SQL),
    (reports.top_issuers_by_total, reports.TOP_ISSUERS_BY_TOTAL_SQL),
    (reports.ibs_adoption_by_month, reports.IBS_ADOPTION_BY_MONTH_SQL),
    (reports.duplicate_staged_keys, reports.DUPLICATE_STAGED_KEYS_SQL),
    (reports.unmatched_invoices, reports.UNMATCHED_INVOICES_SQL),
    (reports.late_receipts, reports.LATE_RECEIPTS_SQL),
    (reports.amount_failures_by_column, reports.AMOUNT_FAILURES_BY_COLUMN_SQL),
    (reports.receipt_lag_by_emission_month, reports.RECEIPT_LAG_BY_EMISSION_MONTH_SQL),
    (checks.null_receipt_time_batch_rows, checks.NULL_RECEIPT_TIME_BATCH_ROWS_SQL),
    (checks.out_of_scope_batch_rows, checks.OUT_OF_SCOPE_BATCH_ROWS_SQL),
    (checks.moved_receipt_conflicts, checks.MOVED_RECEIPT_CONFLICTS_SQL),
    (checks.load_validation_report, checks.LOAD_VALIDATION_REPORT_SQL),
    (checks.load_change_log, checks.LOAD_CHANGE_LOG_SQL),
    (checks.reconcile_target_with_staged, checks.RECONCILE_TARGET_WITH_STAGED_SQL),
    (merge.upsert_tax_totals, merge.UPSERT_TAX_TOTALS_SQL),
    (merge.backfill_by_month, merge.BACKFILL_BY_MONTH_SQL),
]
IDS = [q.__name__ for q, _ in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)
