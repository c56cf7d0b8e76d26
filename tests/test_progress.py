"""Migration progress reports compared with plain SQL, and the laws that tie them to other jobs."""

from __future__ import annotations

import pytest

from fiscalflow.plans import progress
from tests.compare import assert_same

CASES = [
    (progress.migration_control_totals, progress.MIGRATION_CONTROL_TOTALS_SQL),
    (progress.state_tax_report, progress.STATE_TAX_REPORT_SQL),
    (progress.failure_causes, progress.FAILURE_CAUSES_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert_same(query(spark, root), root, sql)
