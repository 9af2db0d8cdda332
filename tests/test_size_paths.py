"""Size-checked choices: results are the same whichever side of the limit a frame falls."""

from __future__ import annotations

import pytest

from ledgerline import jobs, sql_checks
from ledgerline.operators.joins import BROADCAST_ROWS_CONF

from tests.conftest import assert_same_rows, sql_rows, tables_dir

CASES = [
    ("dim_category", sql_checks.DIM_CATEGORY_SQL, False),
    ("fact_transactions", sql_checks.FACT_TRANSACTIONS_SQL, False),
    ("quarterly_summary", sql_checks.QUARTERLY_SUMMARY_SQL, True),
    ("spending_by_category", sql_checks.SPENDING_BY_CATEGORY_SQL, True),
    ("request_kpis", sql_checks.REQUEST_KPIS_SQL, False),
    ("request_spending", sql_checks.REQUEST_SPENDING_SQL, True),
    ("request_statement", sql_checks.REQUEST_STATEMENT_SQL, True),
]


@pytest.fixture()
def no_broadcast(spark):
    spark.conf.set(BROADCAST_ROWS_CONF, "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.unset(BROADCAST_ROWS_CONF)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_shuffle_paths_match_sql(no_broadcast, name, sql, ordered):
    d = tables_dir("sf0.001")
    df = getattr(jobs, name)(no_broadcast, d)
    actual = df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Only the per-partition offsets of positional numbering (one row per partition) stay broadcast.
    broadcasts = [line for line in plan.splitlines() if "BroadcastHashJoin" in line]
    assert all("__ll_part" in line for line in broadcasts), broadcasts
    assert_same_rows(actual, sql_rows(d, sql), ordered=ordered)


def test_many_request_days_are_not_broadcast(spark):
    d = tables_dir("sf0.001")
    spark.conf.set(BROADCAST_ROWS_CONF, "100")
    try:
        df = jobs.request_transactions(spark, d)
        joins = [x for x in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in x and "date_id" in x]
        assert joins and all("SortMergeJoin" in x for x in joins), joins
        assert_same_rows(df.collect(), sql_rows(d, sql_checks.REQUEST_TRANSACTIONS_SQL))
    finally:
        spark.conf.unset(BROADCAST_ROWS_CONF)


def test_overview_counts_statements_without_listing_them(spark):
    d = tables_dir("sf0.001")
    overview = jobs.dashboard_batch(spark, d)
    assert "description" not in overview._jdf.queryExecution().optimizedPlan().toString()
    listed = jobs.request_statement(spark, d).groupBy("request_id").count().collect()
    assert {r.request_id: r.statement_rows for r in overview.collect() if r.statement_rows} == dict(map(tuple, listed))
