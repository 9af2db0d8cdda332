"""Streaming ingest: whole-file validation, exactly-once output, restart."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerline.operators import ingest
from ledgerline.schemas import RAW_LEDGER
from ledgerline.streaming import ingest as st

# Made-up statement lines: two good files, one with a bad amount.
LINES = [
    ("a.csv", 2, "2024-01-02", "Tea", "Food", "-5", "debit", None),
    ("a.csv", 3, "2024-01-03", "Pay", "Income", "100", "credit", None),
    ("b.csv", 2, "2023-12-30", "Late", "Rent", "-40", "debit", None),
    ("c.csv", 2, "2024-02-01", "Oops", "Food", "abc", "debit", None),
    ("c.csv", 3, "2024-02-02", "Fine", "Food", "-1", "debit", None),
]
FILES = [
    ("a.csv", dt.datetime(2024, 2, 1), "date,description,category,amount,type"),
    ("b.csv", dt.datetime(2024, 2, 2), "date,description,category,amount,type"),
    ("c.csv", dt.datetime(2024, 3, 1), "date,description,category,amount,type"),
]


def _frames(spark):
    raw = spark.createDataFrame(LINES, RAW_LEDGER)
    files = spark.createDataFrame(FILES, "src_file string, received_at timestamp_ntz, header string")
    return raw, files


def _land(spark, landing, rows, name):
    """Write one drop; each statement's lines go to one Parquet file, so they arrive together."""
    spark.createDataFrame(rows, RAW_LEDGER).repartition("src_file").write.parquet(os.path.join(landing, name))


def test_replayed_batch_writes_the_same_rows(spark, tmp_path):
    raw, files = _frames(spark)
    out = str(tmp_path / "out")
    st.ingest_batch(raw, 0, files, out)
    first = sorted(tuple(r) for r in st.clean_ledger(spark, out).collect())
    st.ingest_batch(raw, 0, files, out)
    assert sorted(tuple(r) for r in st.clean_ledger(spark, out).collect()) == first
    expected = sorted(tuple(r) for r in ingest.ledger_extract(raw, files).collect())
    assert first == expected


def test_published_batch_is_not_rewritten(spark, tmp_path):
    raw, files = _frames(spark)
    out = str(tmp_path / "out")
    st.ingest_batch(raw, 0, files, out)
    before = sorted(os.listdir(tmp_path / "out" / "ledger" / "batch_id=0"))
    st.ingest_batch(raw, 0, files, out)
    assert sorted(os.listdir(tmp_path / "out" / "ledger" / "batch_id=0")) == before


def test_redelivery_in_a_later_batch_adds_nothing(spark, tmp_path):
    raw, files = _frames(spark)
    out = str(tmp_path / "out")
    st.ingest_batch(raw, 0, files, out)
    again = spark.createDataFrame([LINES[0], LINES[3]], RAW_LEDGER)
    st.ingest_batch(again, 1, files, out)
    assert st.clean_ledger(spark, out).count() == 3
    acc = st.file_acceptance(spark, out)
    assert acc.count() == 3 and acc.filter(~F.col("accepted")).select("src_file").first()[0] == "c.csv"


def test_new_line_of_a_decided_file_is_kept_apart(spark, tmp_path):
    raw, files = _frames(spark)
    out = str(tmp_path / "out")
    st.ingest_batch(raw, 0, files, out)
    # A made-up line that its statement lacked in the first delivery.
    new = ("a.csv", 4, "2024-01-04", "More", "Food", "-3", "debit", None)
    for batch_id in (1, 2):
        st.ingest_batch(spark.createDataFrame([LINES[0], LINES[3], new], RAW_LEDGER), batch_id, files, out)
    late = spark.read.parquet(f"{out}/{st.LATE}").drop("batch_id")
    assert [tuple(r) for r in late.collect()] == [new]
    assert st.clean_ledger(spark, out).count() == 3


def test_a_batch_drops_repeated_lines_only_once(spark, tmp_path, monkeypatch):
    raw, files = _frames(spark)
    plans = {}

    def note(df, target, staging, publish=st.publish):
        plans[target.split("/")[-2]] = df._jdf.queryExecution().optimizedPlan().toString()
        return publish(df, target, staging)

    monkeypatch.setattr(st, "publish", note)
    out = str(tmp_path / "out")
    st.ingest_batch(raw.union(raw), 0, files, out)
    assert "Aggregate [" not in plans[st.LEDGER] + plans[st.REJECTED]
    assert st.clean_ledger(spark, out).count() == 3
    rejected = spark.read.parquet(f"{out}/{st.REJECTED}").drop("batch_id")
    assert sorted(map(str, rejected.collect())) == sorted(map(str, ingest.rejected_lines(raw, files).collect()))


def test_stream_stop_and_restart_equals_batch(spark, tmp_path):
    raw, files = _frames(spark)
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    _land(spark, landing, LINES[:2], "d0")
    st.run_until_idle(lambda: st.start_ledger_ingest(st.raw_line_stream(spark, landing + "/*"), files, out, ck))
    _land(spark, landing, LINES[2:] + [LINES[1]], "d1")
    st.run_until_idle(lambda: st.start_ledger_ingest(st.raw_line_stream(spark, landing + "/*"), files, out, ck))
    got = sorted(tuple(r) for r in st.clean_ledger(spark, out).collect())
    assert got == sorted(tuple(r) for r in ingest.ledger_extract(raw, files).collect())

    report = str(tmp_path / "monthly")
    st.run_until_idle(
        lambda: st.start_running_report(st.monthly_totals_stream(st.clean_stream(spark, out)), report, str(tmp_path / "ck2"))
    )
    months = {r.month: (r.total_income, r.total_expenses) for r in st.monthly_summary_view(st.latest_report(spark, report)).collect()}
    assert set(months) == {"2023-12", "2024-01"}
    assert months["2023-12"][1] == 40


def test_a_batch_takes_all_small_files_that_have_arrived(spark, tmp_path):
    _, files = _frames(spark)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for i, name in enumerate(("a.csv", "b.csv", "c.csv")):
        _land(spark, landing, [x for x in LINES if x[0] == name], f"drop{i}")
    stream = st.raw_line_stream(spark, landing + "/*")
    st.run_until_idle(lambda: st.start_ledger_ingest(stream, files, out, str(tmp_path / "checkpoint")))
    assert os.listdir(tmp_path / "out" / "ledger") == ["batch_id=0"]
    assert st.clean_ledger(spark, out).count() == 3
