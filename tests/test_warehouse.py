"""Warehouse loads: repeatable, all-or-nothing, restart-safe, appendable."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators import ingest, quality, reports, star
from ledgerline.plans import cleanup
from ledgerline.plans import warehouse as wh_mod
from ledgerline.sources.tables import read_category_master, read_ledger_files, read_ledger_raw

from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def inputs(spark):
    d = tables_dir("sf0.001")
    return d, read_ledger_raw(spark, d), read_ledger_files(spark, d), read_category_master(spark, d)


def snapshot(wh):
    return {t: sorted(tuple(r) for r in wh.table(t).collect()) for t in wh_mod.TABLES}


def expected_tables(spark, d):
    s = jobs.build_star(spark, d)
    return {t: sorted(tuple(r) for r in df.collect()) for t, df in s.tables().items()}


def test_load_twice_gives_identical_tables(spark, inputs, tmp_path):
    d, raw, files, master = inputs
    wh = wh_mod.Warehouse(spark, str(tmp_path / "wh"))
    counts = {r.table_name: r.row_count for r in wh_mod.load_warehouse(wh, raw, files, master).collect()}
    first = snapshot(wh)
    wh_mod.load_warehouse(wh, raw, files, master)
    assert snapshot(wh) == first
    assert first == expected_tables(spark, d)
    assert counts == {t: len(rows) for t, rows in first.items()}
    ids = sorted(r[0] for r in first["fact_transactions"])
    assert ids == list(range(1, len(ids) + 1))
    assert len(wh.versions()) == 2


def test_views_and_sql(spark, inputs, tmp_path):
    _, raw, files, master = inputs
    wh = wh_mod.Warehouse(spark, str(tmp_path / "wh"))
    wh_mod.load_warehouse(wh, raw, files, master)
    kpi = spark.sql("SELECT * FROM vw_kpi_summary").first()
    months = spark.sql("SELECT sum(total_expenses) AS e FROM vw_monthly_summary").first()
    spend = spark.sql("SELECT sum(total_spent) AS s FROM vw_spending_by_category").first()
    assert months.e == kpi.total_expenses == spend.s
    n = wh.sql("SELECT count(*) AS n FROM fact_transactions WHERE transaction_type = :t", t="debit").first().n
    assert n == wh.table("fact_transactions").filter("transaction_type = 'debit'").count()


def test_tidying_categories_changes_nothing_else_and_nothing_twice(spark, inputs, tmp_path):
    _, raw, files, master = inputs
    wh = wh_mod.Warehouse(spark, str(tmp_path / "wh"))
    wh_mod.load_warehouse(wh, raw, files, master)
    others = [c for c in wh.facts().columns if c not in ("category_name", "load")]  # load: the version that wrote a fact
    before = sorted(map(str, wh.facts().select(others).collect()))
    cleanup.tidy_categories(wh, master)
    tidied, versions = snapshot(wh), wh.versions()
    assert len(versions) == 2 and sorted(map(str, wh.facts().select(others).collect())) == before
    names = {r.category_name for r in wh.table("dim_category").collect()}
    known = {r.category_name for r in master.collect()}
    assert not {n for n in names - known if n.lower() in {k.lower() for k in known}}
    cleanup.tidy_categories(wh, master)
    assert (snapshot(wh), wh.versions()) == (tidied, versions)


def test_failed_checks_change_nothing(spark, inputs, tmp_path):
    _, raw, files, master = inputs
    wh = wh_mod.Warehouse(spark, str(tmp_path / "wh"))
    wh_mod.load_warehouse(wh, raw, files, master)
    before, versions = snapshot(wh), wh.versions()
    # A broken master made up for the test: one name stands for two categories.
    broken = master.unionByName(master.withColumn("category_type", F.lit("other")))
    with pytest.raises(quality.ConstraintViolation, match="dim_category.duplicate_name"):
        wh_mod.load_warehouse(wh, raw, files, broken)
    assert wh.versions() == versions
    assert snapshot(wh) == before


def test_stopped_load_is_never_read(spark, inputs, tmp_path):
    d, raw, files, master = inputs
    wh = wh_mod.Warehouse(spark, str(tmp_path / "wh"))
    cutoff = jobs.arrival_midpoint(files)
    wh_mod.load_warehouse(wh, raw, files.filter(F.col("received_at") < F.lit(cutoff)), master)
    older = snapshot(wh)
    partial = wh.new_version()
    full = star.star_schema(ingest.clean_ledger_with_arrival(raw, files), master)
    partial.write("dim_category", full.dim_category)
    assert snapshot(wh) == older
    wh_mod.load_warehouse(wh, raw, files, master)
    assert snapshot(wh) == expected_tables(spark, d)


def test_append_equals_full_load(spark, inputs, tmp_path):
    d, *_ = inputs
    files = read_ledger_files(spark, d)
    cutoff = jobs.arrival_midpoint(files)
    appended = sorted(tuple(r) for r in jobs.append_after(spark, d, str(tmp_path / "wh"), cutoff).collect())
    assert appended == expected_tables(spark, d)["fact_transactions"]


def test_append_rejects_existing_ids(spark, inputs, tmp_path):
    _, raw, files, master = inputs
    wh = wh_mod.Warehouse(spark, str(tmp_path / "wh"))
    cutoff = jobs.arrival_midpoint(files)
    before = F.col("received_at") < F.lit(cutoff)
    wh_mod.load_warehouse(wh, raw, files.filter(before), master)
    versions = wh.versions()
    with pytest.raises(wh_mod.AppendRejected):
        wh_mod.append_files(wh, raw, files.filter(~before), master, first_id=1)
    assert wh.versions() == versions


def test_a_second_refresh_changes_nothing(spark, inputs, tmp_path):
    d, _, files, _ = inputs
    store, cutoff = str(tmp_path / "summary"), jobs.arrival_midpoint(files)
    wh_mod.write_monthly_summary(jobs.monthly_summary(spark, d), store)
    whole = sorted(map(tuple, wh_mod.read_monthly_summary(spark, store).collect()))
    for _ in range(2):
        assert jobs.refresh_stored_summary(spark, d, store, cutoff).count() > 0
        assert sorted(map(tuple, wh_mod.read_monthly_summary(spark, store).collect())) == whole


def test_append_refuses_loaded_files_and_keeps_the_quarantine(spark, inputs, tmp_path):
    _, raw, files, master = inputs
    wh = wh_mod.Warehouse(spark, str(tmp_path / "wh"))
    before = F.col("received_at") < F.lit(jobs.arrival_midpoint(files))
    wh_mod.load_warehouse(wh, raw, files.filter(before), master)
    n = wh_mod.append_files(wh, raw, files.filter(~before), master).count()
    assert wh.table("rejected_lines").count() == ingest.rejected_lines(raw, files).count() > 0
    with pytest.raises(wh_mod.AppendRejected):
        wh_mod.append_files(wh, raw, files.filter(~before), master)
    assert wh.table("fact_transactions").count() == n


def test_incremental_refresh_law(spark, inputs):
    d, raw, files, _ = inputs
    cutoff = jobs.arrival_midpoint(files)
    touched = {r.month: tuple(r) for r in jobs.incremental_after(spark, d, cutoff).collect()}
    before = F.col("received_at") < F.lit(cutoff)
    old = reports.monthly_summary(jobs.clean_as_facts(ingest.clean_ledger_with_arrival(raw, files.filter(before))))
    merged = {r.month: tuple(r) for r in old.collect()}
    merged.update(touched)
    full = {r.month: tuple(r) for r in jobs.monthly_summary(spark, d).collect()}
    assert merged == full
    assert touched


def test_stored_summary_replaces_only_refreshed_months(spark, inputs, tmp_path):
    d, raw, files, _ = inputs
    cutoff = jobs.arrival_midpoint(files)
    before = F.col("received_at") < F.lit(cutoff)
    old = reports.monthly_summary(jobs.clean_as_facts(ingest.clean_ledger_with_arrival(raw, files.filter(before))))
    store = str(tmp_path / "summary")
    wh_mod.write_monthly_summary(old, store)
    refreshed = {r.month: tuple(r) for r in jobs.refresh_stored_summary(spark, d, store, cutoff).collect()}
    assert refreshed == {r.month: tuple(r) for r in jobs.incremental_after(spark, d, cutoff).collect()}
    stored = [tuple(r) for r in wh_mod.read_monthly_summary(spark, store).collect()]
    assert stored == [tuple(r) for r in jobs.monthly_summary(spark, d).collect()]


def test_constraint_checks_are_zero_when_built_correctly(spark, inputs):
    d, *_ = inputs
    rows = jobs.warehouse_constraint_checks(spark, d).collect()
    assert len(rows) == 9 and all(r.violations == 0 for r in rows)


def test_control_totals_match_kpis(spark, inputs):
    d, *_ = inputs
    ct = jobs.control_totals(spark, d).first()
    kpi = jobs.kpi_summary(spark, d).first()
    assert ct.row_count == kpi.total_transactions
    assert ct.total_income == kpi.total_income and ct.total_expenses == kpi.total_expenses


def test_arrival_midpoint_splits_files(spark, inputs):
    _, _, files, _ = inputs
    cutoff = jobs.arrival_midpoint(files)
    assert isinstance(cutoff, dt.datetime)
    n_before = files.filter(F.col("received_at") < F.lit(cutoff)).count()
    assert 0 < n_before < files.count()


def test_load_with_every_file_rejected(spark, tmp_path):
    # In the odd tables every statement file has a bad line, so nothing loads.
    d = tables_dir("odd")
    raw, files, master = read_ledger_raw(spark, d), read_ledger_files(spark, d), read_category_master(spark, d)
    wh = wh_mod.Warehouse(spark, str(tmp_path / "wh"))
    counts = {r.table_name: r.row_count for r in wh_mod.load_warehouse(wh, raw, files, master).collect()}
    assert counts == {"dim_category": 0, "dim_date": 0, "fact_transactions": 0}
    assert spark.sql("SELECT total_transactions FROM vw_kpi_summary").first()[0] == 0
    assert wh.table("rejected_lines").count() == ingest.rejected_lines(raw, files).count() > 0


def test_load_leaves_no_intermediate_frames(spark, inputs, tmp_path):
    from ledgerline.session import checkpoint_dir

    _, raw, files, master = inputs
    root = checkpoint_dir(spark).replace("file:", "")
    before = {n for n in os.listdir(root) if n.startswith("load-")}
    wh_mod.load_warehouse(wh_mod.Warehouse(spark, str(tmp_path / "wh")), raw, files, master)
    assert {n for n in os.listdir(root) if n.startswith("load-")} == before


def test_corrected_lines_leave_the_quarantine(spark, inputs, tmp_path):
    _, raw, files, master = inputs
    wh = wh_mod.Warehouse(spark, str(tmp_path / "wh"))
    wh_mod.load_warehouse(wh, raw, files, master)
    before = {r.transaction_id: tuple(r) for r in wh.facts().collect()}
    bad = ingest.row_violations(raw).select("src_file", "src_line").distinct()
    waiting = wh.table("rejected_lines").select("src_file", "src_line")
    fixed = waiting.join(bad, ["src_file", "src_line"], "left_anti").collect()
    lines = raw.join(spark.createDataFrame(fixed), ["src_file", "src_line"], "left_semi")
    back = files.join(lines, "src_file", "left_semi").withColumn("header", F.lit("date,description,category,amount,type"))
    for _ in range(2):  # repeating the reload changes nothing
        wh_mod.append_files(wh, lines, back, master, skip_loaded=True)
        after = {r.transaction_id: tuple(r) for r in wh.facts().collect()}
        assert before.items() <= after.items() and len(after) == len(before) + len(fixed) > len(before)
        assert sorted(map(tuple, wh.table("rejected_lines").select("src_file", "src_line").collect())) == sorted(map(tuple, bad.collect()))
    assert len(wh.versions()) == 2 and len(wh.fact_versions()) == 2
    assert all(r.balanced for r in wh_mod.reconcile(wh, raw, files).collect())


def test_load_counts_what_it_writes(spark, inputs, tmp_path):
    d, raw, files, master = inputs
    wh = wh_mod.Warehouse(spark, str(tmp_path / "wh"))
    wh_mod.load_warehouse(wh, raw, files, master)
    counts = {r.measure: r.value for r in wh.table("load_counts").collect()}
    missing = {f"rows without {r.column_name}": str(r.null_count) for r in jobs.null_profile(spark, d).collect()}
    types = {f"{r.type} rows": str(r.row_count) for r in jobs.type_counts(spark, d).collect()}
    totals = jobs.control_totals(spark, d).first()
    assert {k: v for k, v in counts.items() if v != "0" and k.startswith("rows without")} == missing
    assert {k: counts[k] for k in types} == types and counts["rows"] == str(totals.row_count)
    assert (counts["income"], counts["expenses"]) == (str(totals.total_income), str(totals.total_expenses))


def test_load_checks_find_every_fault(spark):
    # Tables made up for the test: every check has something to find.
    cats = spark.createDataFrame([(1, "Food", "expense"), (1, "Food", None)], "category_id int, category_name string, category_type string")
    day, other = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    dates = spark.createDataFrame([(day,), (day,), (None,)], "date_id date")
    totals = spark.createDataFrame([(day, "Food", 3), (other, "Food", 2), (day, "Rent", 4)], "date_id date, category_name string, txns bigint")
    facts = spark.createDataFrame([(1,), (1,), (2,), (None,), (40_000,)], "transaction_id bigint")
    found = {(r.table_name, r.check_name): r.violations for r in quality.load_checks(cats, dates, totals, facts).collect()}
    assert found == {
        ("dim_category", "duplicate_key"): 2, ("dim_category", "duplicate_name"): 2, ("dim_category", "null_value"): 1,
        ("dim_date", "duplicate_key"): 2, ("dim_date", "null_key"): 1,
        ("fact_transactions", "duplicate_key"): 1, ("fact_transactions", "null_key"): 1,
        ("fact_transactions", "unknown_date"): 2, ("fact_transactions", "unknown_category"): 4,
    }
