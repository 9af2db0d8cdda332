"""Physical plans: JVM-only expressions, broadcast dimension joins, no global row windows."""

from __future__ import annotations

import pytest

from ledgerline import jobs

from tests.conftest import tables_dir


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["ledger_extract", "kpi_summary", "spending_by_category", "request_kpis", "request_spending", "transaction_statement"],
)
def test_no_python_evaluation(spark, name):
    plan = executed_plan(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_unused_text_is_neither_read_nor_shuffled(spark):
    plan = executed_plan(jobs.kpi_summary(spark, tables_dir("sf0.001")))
    assert "type#" in plan and "description#" not in plan and "note#" not in plan


def test_dimension_joins_are_broadcast(spark):
    plan = executed_plan(jobs.fact_with_category_names(spark, tables_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_transaction_ids_use_no_global_row_number(spark):
    plan = executed_plan(jobs.transaction_ids(spark, tables_dir("sf0.001")))
    # Lines are only counted within blocks of 32,768 line numbers of one file.
    numbered = plan.split("row_number() windowspecdefinition(")[1:]
    assert numbered and all(w.startswith("src_file") and "block" in w[:40] for w in numbered)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_request_totals_never_join_requests_to_facts(spark):
    plan = executed_plan(jobs.request_kpis(spark, tables_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # Totals come from the materialized daily partials, not from a scan of statement lines.
    assert "ledger_raw" not in plan


def test_ingest_filters_reach_the_scan(spark):
    plan = executed_plan(jobs.ledger_extract(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(src_file), IsNotNull(src_line)]" in plan
