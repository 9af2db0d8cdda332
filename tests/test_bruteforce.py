"""Queries without a plain-SQL statement, checked against brute-force versions."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from ledgerline import jobs
from ledgerline.operators import ingest
from ledgerline.sources.tables import read_ledger_files, read_ledger_raw

from tests.conftest import tables_dir


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_percentiles_within_allowed_rank_error(spark, folder):
    d = tables_dir(folder)
    amounts = defaultdict(list)
    for r in jobs.report_facts(spark, d).filter("transaction_type = 'debit' AND amount IS NOT NULL").collect():
        amounts[r.category_name].append(r.amount)
    got = {r.category_name: r for r in jobs.category_spend_percentiles(spark, d).collect()}
    assert set(got) == set(amounts)
    for name, values in amounts.items():
        values.sort()
        n = len(values)
        row = got[name]
        assert row.debit_count == n
        slack = max(1, math.floor(0.01 * n))
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            # Ranks (1-based) held by the returned value; any of them may count.
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, f"{name}: {value} is not one of the amounts"
            assert min(abs(rk - target) for rk in ranks) <= slack, (name, q, value, target)


def test_dashboard_overview_matches_individual_reports(spark):
    d = tables_dir("sf0.001")
    overview = {r.request_id: r for r in jobs.dashboard_batch(spark, d).collect()}
    ranges = {r.request_id: r for r in jobs.request_ranges(spark, d).collect()}
    assert set(overview) == set(ranges)
    kpis = {r.request_id: r for r in jobs.request_kpis(spark, d).collect()}
    months = defaultdict(int)
    for r in jobs.request_monthly(spark, d).collect():
        months[r.request_id] += 1
    cats = defaultdict(int)
    for r in jobs.request_spending(spark, d).collect():
        cats[r.request_id] += 1
    stmt = defaultdict(int)
    for r in jobs.request_statement(spark, d).collect():
        stmt[r.request_id] += 1
    for rid, row in overview.items():
        assert (row.start_date, row.end_date, row.valid) == tuple(ranges[rid])[1:]
        if not row.valid:
            assert row.txns is None and row.months is None
            continue
        k = kpis[rid]
        assert (row.income, row.expenses, row.savings, row.txns) == (k.income, k.expenses, k.savings, k.txns)
        assert (row.months, row.categories, row.statement_rows) == (months[rid], cats[rid], stmt[rid])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_file_verdicts_agree_with_acceptance(spark, folder):
    d = tables_dir(folder)
    raw, files = read_ledger_raw(spark, d), read_ledger_files(spark, d)
    verdicts = {r.src_file: (r.missing_columns, r.accepted) for r in ingest.file_verdicts(raw, files).collect()}
    full = {r.src_file: (r.missing_columns, r.accepted) for r in ingest.file_acceptance(raw, files).collect()}
    assert verdicts == full
