"""One-range dashboard reports agree with the batch request reports."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline import jobs
from ledgerline.operators import filters, star
from ledgerline.operators import requests as rq
from ledgerline.plans import warehouse as wh_mod

from tests.conftest import tables_dir


def test_single_range_matches_batch(spark):
    d = tables_dir("sf0.001")
    s = jobs.build_star(spark, d)
    fact = s.fact_transactions
    named = star.fact_with_category_names(fact, s.dim_category)
    start, end = dt.date(2024, 2, 10), dt.date(2024, 11, 20)
    reqs = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 1), start, end, None, "All", "Expenses")],
        "request_id bigint, requested_at timestamp_ntz, start_date date, end_date date, "
        "categories array<string>, category_choice string, type_choice string",
    )
    ctx = rq.prepare(named)
    bounds = ctx.bounds
    one = tuple(filters.kpi_in_range(fact, start, end).first())
    batch = tuple(rq.request_kpis(ctx, reqs).first())[1:]
    assert one == batch
    assert [tuple(r) for r in filters.spending_in_range(named, start, end).collect()] == [
        tuple(r)[1:] for r in rq.request_spending(ctx, reqs).collect()
    ]
    assert [tuple(r) for r in filters.statement_in_range(named, start, end, "All", "Expenses").collect()] == [
        tuple(r)[1:] for r in rq.request_statement(named, reqs, bounds).collect()
    ]


def test_start_after_end_is_an_error():
    with pytest.raises(filters.InvalidRange):
        filters.date_range(dt.date(2024, 2, 2), dt.date(2024, 2, 1))


def test_stored_facts_prune_months(spark, tmp_path):
    d = tables_dir("sf0.001")
    wh = wh_mod.Warehouse(spark, str(tmp_path / "wh"))
    jobs.load_into(spark, d, str(tmp_path / "wh"))
    start, end = dt.date(2024, 3, 5), dt.date(2024, 4, 2)
    facts = wh.facts_between(start, end)
    plan = facts._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ym" in plan
    expected = wh.table("fact_transactions").filter(f"date_id BETWEEN '{start}' AND '{end}'").count()
    assert facts.count() == expected > 0


def test_invalid_requests_are_reported(spark):
    reqs = spark.createDataFrame(
        [
            (1, dt.datetime(2025, 1, 1), dt.date(2024, 5, 1), dt.date(2024, 4, 1), None, "All", "All"),
            (2, dt.datetime(2025, 1, 1), dt.date(2024, 4, 1), dt.date(2024, 4, 1), None, "All", "All"),
        ],
        "request_id bigint, requested_at timestamp_ntz, start_date date, end_date date, "
        "categories array<string>, category_choice string, type_choice string",
    )
    bounds = rq.Bounds(dt.date(2024, 1, 3), dt.date(2024, 12, 30))
    errors = [tuple(r) for r in rq.request_errors(rq.request_ranges(reqs, bounds)).collect()]
    assert errors == [(1, "start date 2024-05-01 is after end date 2024-04-01")]
