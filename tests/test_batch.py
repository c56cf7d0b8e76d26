"""The load batch compared with plain SQL over the same tables."""

from __future__ import annotations

import pytest

from fiscalflow.plans import batch
from tests.compare import assert_same

CASES = [
    (batch.scan_staged_invoices, batch.SCAN_STAGED_INVOICES_SQL),
    (batch.scan_receipt_index, batch.SCAN_RECEIPT_INDEX_SQL),
    (batch.flatten_tax_totals, batch.FLATTEN_TAX_TOTALS_SQL),
    (batch.conform_tax_totals, batch.CONFORM_TAX_TOTALS_SQL),
    (batch.amount_parse_failures, batch.AMOUNT_PARSE_FAILURES_SQL),
    (batch.enrich_with_receipts, batch.ENRICH_WITH_RECEIPTS_SQL),
    (batch.typed_tax_totals, batch.TYPED_TAX_TOTALS_SQL),
    (batch.stamp_load_time, batch.STAMP_LOAD_TIME_SQL),
    (batch.batch_bounds, batch.BATCH_BOUNDS_SQL),
    (batch.batch_has_rows, batch.BATCH_HAS_ROWS_SQL),
    (batch.timestamp_text_roundtrip, batch.TIMESTAMP_TEXT_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)
