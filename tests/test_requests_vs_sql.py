"""Dashboard request jobs against brute-force range joins in SQL."""

from __future__ import annotations

import pytest

from ledgerline import jobs, sql_checks
from tests.conftest import assert_same_rows, sql_rows, tables_dir

CASES = [
    ("request_ranges", sql_checks.REQUEST_RANGES_SQL, False),
    ("request_transactions", sql_checks.REQUEST_TRANSACTIONS_SQL, False),
    ("request_kpis", sql_checks.REQUEST_KPIS_SQL, False),
    ("request_previous_period", sql_checks.REQUEST_PREVIOUS_PERIOD_SQL, False),
    ("request_kpi_display", sql_checks.REQUEST_KPI_DISPLAY_SQL, False),
    ("request_monthly", sql_checks.REQUEST_MONTHLY_SQL, True),
    ("request_monthly_long", sql_checks.REQUEST_MONTHLY_LONG_SQL, True),
    ("request_spending", sql_checks.REQUEST_SPENDING_SQL, True),
    ("request_listing", sql_checks.REQUEST_LISTING_SQL, True),
    ("request_statement", sql_checks.REQUEST_STATEMENT_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_request_job_matches_sql(spark, folder, name, sql, ordered):
    d = tables_dir(folder)
    actual = getattr(jobs, name)(spark, d).collect()
    assert_same_rows(actual, sql_rows(d, sql), ordered=ordered)
