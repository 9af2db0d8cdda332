"""The command line runs report jobs, loads and SQL."""

from __future__ import annotations

import os

from ledgerline.__main__ import _report_names, main
from ledgerline.plans.warehouse import Warehouse

from tests.conftest import tables_dir


def test_report_names_cover_jobs():
    names = _report_names()
    assert {"kpi_summary", "request_kpis", "ledger_extract", "spending_trend"} <= set(names)
    assert "load_into" not in names and "incremental_after" not in names


def test_load_report_and_sql(spark, tmp_path, capsys):
    d = tables_dir("sf0.001")
    wh = str(tmp_path / "wh")
    main(["load", "--tables", d, "--warehouse", wh])
    assert "fact_transactions" in capsys.readouterr().out
    out = str(tmp_path / "kpi")
    main(["report", "kpi_summary", "--tables", d, "--out", out])
    assert spark.read.parquet(out).count() == 1
    main(["sql", "SELECT count(*) AS n FROM fact_transactions", "--warehouse", wh])
    assert "n" in capsys.readouterr().out
    assert os.path.isdir(wh)


def test_load_a_folder_of_csv_files_twice(spark, tmp_path):
    # Made-up statements; the second has an amount that is no number, so it stays out.
    folder, wh = tmp_path / "csv", str(tmp_path / "wh")
    folder.mkdir()
    (folder / "a.csv").write_text('"Date",Description,Category,Amount,Type\n2024-01-02,Tea,Food,-5,debit\n\n2024-01-03,Pay,Income,100,credit\n')
    (folder / "b.csv").write_text("date,description,category,amount,type\n2024-01-04,Oops,Food,abc,debit\n")
    loads = []
    for _ in range(2):
        main(["load", "--csv", str(folder), "--warehouse", wh])
        loads.append(sorted(map(tuple, Warehouse(spark, wh).table("fact_transactions").collect())))
    assert loads[0] == loads[1] and [row[3] for row in loads[0]] == ["Tea", "Pay"]
    kpi = spark.table("vw_kpi_summary").first()
    assert (kpi.total_income, kpi.total_expenses, kpi.total_transactions) == (100, 5, 2)
    assert [r.src_file for r in Warehouse(spark, wh).table("rejected_lines").collect()] == ["b.csv"]
