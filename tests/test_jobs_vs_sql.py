"""Every job against its plain-SQL statement, over the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from ledgerline import jobs, sql_checks

from tests.conftest import assert_same_rows, sql_rows, tables_dir

# (job, statement, whether row order is part of the result)
CASES = [
    ("header_check", sql_checks.HEADER_CHECK_SQL, False),
    ("file_acceptance", sql_checks.FILE_ACCEPTANCE_SQL, False),
    ("ledger_extract", sql_checks.LEDGER_EXTRACT_SQL, False),
    ("row_violations", sql_checks.ROW_VIOLATIONS_SQL, False),
    ("invalid_types", sql_checks.INVALID_TYPES_SQL, False),
    ("rejected_lines", sql_checks.REJECTED_LINES_SQL, False),
    ("null_profile", sql_checks.NULL_PROFILE_SQL, False),
    ("type_counts", sql_checks.TYPE_COUNTS_SQL, False),
    ("repeated_lines", sql_checks.REPEATED_LINES_SQL, False),
    ("repeated_entries", sql_checks.REPEATED_ENTRIES_SQL, False),
    ("month_arrivals", sql_checks.MONTH_ARRIVALS_SQL, True),
    ("category_classification", sql_checks.CATEGORY_CLASSIFICATION_SQL, False),
    ("dim_category", sql_checks.DIM_CATEGORY_SQL, False),
    ("dim_date", sql_checks.DIM_DATE_SQL, False),
    ("transaction_ids", sql_checks.TRANSACTION_IDS_SQL, False),
    ("fact_transactions", sql_checks.FACT_TRANSACTIONS_SQL, False),
    ("fact_with_category_names", sql_checks.FACT_WITH_CATEGORY_NAMES_SQL, False),
    ("expense_categories", sql_checks.EXPENSE_CATEGORIES_SQL, True),
    ("unknown_categories", sql_checks.UNKNOWN_CATEGORIES_SQL, False),
    ("category_case_variants", sql_checks.CATEGORY_CASE_VARIANTS_SQL, False),
    ("sign_mismatches", sql_checks.SIGN_MISMATCHES_SQL, False),
    ("kpi_summary", sql_checks.KPI_SUMMARY_SQL, True),
    ("monthly_summary", sql_checks.MONTHLY_SUMMARY_SQL, True),
    ("spending_by_category", sql_checks.SPENDING_BY_CATEGORY_SQL, True),
    ("spending_share", sql_checks.SPENDING_SHARE_SQL, True),
    ("spending_labels", sql_checks.SPENDING_LABELS_SQL, True),
    ("date_bounds", sql_checks.DATE_BOUNDS_SQL, True),
    ("monthly_labels", sql_checks.MONTHLY_LABELS_SQL, True),
    ("monthly_long", sql_checks.MONTHLY_LONG_SQL, True),
    ("kpi_display", sql_checks.KPI_DISPLAY_SQL, True),
    ("kpi_flags", sql_checks.KPI_FLAGS_SQL, True),
    ("transaction_listing", sql_checks.TRANSACTION_LISTING_SQL, True),
    ("transaction_statement", sql_checks.TRANSACTION_STATEMENT_SQL, True),
    ("quarterly_summary", sql_checks.QUARTERLY_SUMMARY_SQL, True),
    ("monthly_category_spend", sql_checks.MONTHLY_CATEGORY_SPEND_SQL, True),
    ("default_dashboard_spending", sql_checks.DEFAULT_DASHBOARD_SPENDING_SQL, True),
    ("control_totals", sql_checks.CONTROL_TOTALS_SQL, True),
    ("warehouse_constraint_checks", sql_checks.WAREHOUSE_CONSTRAINT_CHECKS_SQL, False),
    ("savings_rate", sql_checks.SAVINGS_RATE_SQL, True),
    ("category_month_change", sql_checks.CATEGORY_MONTH_CHANGE_SQL, True),
    ("spending_trend", sql_checks.SPENDING_TREND_SQL, True),
    ("merchant_spending", sql_checks.MERCHANT_SPENDING_SQL, True),
    ("recurring_payments", sql_checks.RECURRING_PAYMENTS_SQL, False),
    ("category_suggestions", sql_checks.CATEGORY_SUGGESTIONS_SQL, False),
    ("duplicate_charge_candidates", sql_checks.DUPLICATE_CHARGE_CANDIDATES_SQL, False),
    ("running_balance", sql_checks.RUNNING_BALANCE_SQL, True),
    ("category_cleanup", sql_checks.CATEGORY_CLEANUP_SQL, False),
    ("statement_reconciliation", sql_checks.STATEMENT_RECONCILIATION_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, sql, ordered):
    d = tables_dir(folder)
    actual = getattr(jobs, name)(spark, d).collect()
    assert_same_rows(actual, sql_rows(d, sql), ordered=ordered)
