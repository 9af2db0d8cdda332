"""Ready-to-run jobs over a folder of input tables.

Each job takes a ``SparkSession`` and the folder holding ``ledger_raw``,
``ledger_files``, ``category_master`` and ``report_requests`` as Parquet, and
returns a lazy ``DataFrame``; the caller decides whether to collect or write.
Jobs that number rows (the category dimension, transaction ids and everything
built on facts) materialize intermediate frames in the checkpoint folder named
by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import year_month
from ledgerline.operators import ingest, merchants, quality, reports, star
from ledgerline.operators import requests as requests_op
from ledgerline.operators.joins import checked_broadcast
from ledgerline.operators.positions import running_total
from ledgerline.plans import cleanup, dashboard, warehouse
from ledgerline.session import materialize, report_errors, scratch_path, scratch_scope
from ledgerline.sources.statement_csv import read_statements
from ledgerline.sources.tables import (
    default_category_master,
    read_category_master,
    read_ledger_files,
    read_ledger_raw,
    read_report_requests,
)

# ---------------------------------------------------------------------------
# Shared building blocks
# ---------------------------------------------------------------------------


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_ledger_raw(spark, tables_dir)


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_ledger_files(spark, tables_dir)


def _clean(spark: SparkSession, tables_dir: str, columns: Sequence[str] = ingest.LEDGER_FIELDS) -> DataFrame:
    return ingest.ledger_extract(_raw(spark, tables_dir), _files(spark, tables_dir), columns)


def _clean_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.clean_ledger_with_arrival(_raw(spark, tables_dir), _files(spark, tables_dir))


def _numbered(spark: SparkSession, tables_dir: str, columns: Sequence[str]) -> DataFrame:
    """Clean rows with their transaction ids; only ``columns`` are made and shuffled."""
    raw = _raw(spark, tables_dir)
    blocks = materialize(ingest.line_blocks(raw))
    lines = ingest.numbered_deliveries(raw, blocks, ingest.block_verdicts(blocks, _files(spark, tables_dir)))
    return lines.select("transaction_id", *columns).distinct()


def build_star(spark: SparkSession, tables_dir: str) -> star.StarSchema:
    """The three warehouse tables built from the folder's statements and master."""
    return star.star_schema(_numbered(spark, tables_dir, ingest.LEDGER_FIELDS), read_category_master(spark, tables_dir))


def report_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts with category names and types for reports that show neither ids nor descriptions."""
    return star.ledger_facts(_clean(spark, tables_dir, ("date", "category", "amount", "type")), read_category_master(spark, tables_dir))


def _named(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = build_star(spark, tables_dir)
    return star.fact_with_category_names(s.fact_transactions, s.dim_category)


# ---------------------------------------------------------------------------
# Ingest and validation
# ---------------------------------------------------------------------------


def header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised header names of each statement file and the required ones it lacks."""
    return ingest.header_check(_files(spark, tables_dir))


def file_acceptance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each statement file loads, with missing columns and bad-line count."""
    return ingest.file_acceptance(_raw(spark, tables_dir), _files(spark, tables_dir))


def ledger_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean typed ledger of accepted statement files."""
    return _clean(spark, tables_dir)


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of rejected files with their faults, for quarantine and reload."""
    return ingest.rejected_lines(_raw(spark, tables_dir), _files(spark, tables_dir))


def row_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failing date, amount or type field of every line, with its raw text."""
    return ingest.row_violations(_raw(spark, tables_dir))


def invalid_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose type is neither credit nor debit."""
    return ingest.invalid_types(_raw(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column over accepted lines."""
    return ingest.null_profile(_raw(spark, tables_dir), _files(spark, tables_dir))


def type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows per transaction type."""
    return ingest.type_counts(_clean(spark, tables_dir, ("type",)))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement lines delivered more than once."""
    return ingest.repeated_lines(_raw(spark, tables_dir))


def repeated_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal clean entries on different lines of one file (double charges)."""
    return ingest.repeated_entries(_clean(spark, tables_dir))


def month_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows per month with the arrival span of the files holding them."""
    return reports.month_arrivals(_clean_arrival(spark, tables_dir))


# ---------------------------------------------------------------------------
# Categories and the star schema
# ---------------------------------------------------------------------------


def category_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean category classified income or expense by the master."""
    return star.category_classification(_clean(spark, tables_dir, ("category",)), read_category_master(spark, tables_dir))


def dim_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category dimension: names numbered 1..K in code-point order."""
    return star.dim_category(_clean(spark, tables_dir, ("category",)), read_category_master(spark, tables_dir))


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date dimension of distinct clean dates with calendar attributes."""
    return star.dim_date(_clean(spark, tables_dir, ("date",)))


def transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions 1..N of clean rows in source order."""
    return _numbered(spark, tables_dir, ingest.LINE_KEY).select(*ingest.LINE_KEY, "transaction_id")


def fact_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact table: ids, date and category keys, unsigned amounts."""
    return build_star(spark, tables_dir).fact_transactions


def fact_with_category_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts with category names and types attached."""
    return _named(spark, tables_dir)


def expense_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expense category names of the warehouse, ascending."""
    return reports.expense_categories(dim_category(spark, tables_dir))


def unknown_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean category names missing from the master, with row counts and case matches."""
    return quality.unknown_categories(_clean(spark, tables_dir, ("category",)), read_category_master(spark, tables_dir))


def category_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category names that differ only in case."""
    return quality.category_case_variants(_clean(spark, tables_dir, ("category",)))


def sign_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows whose amount sign disagrees with their type."""
    return quality.sign_mismatches(_clean(spark, tables_dir))


def warehouse_constraint_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, not-null and reference checks of the three tables before writing."""
    s = build_star(spark, tables_dir)
    return quality.constraint_checks(s.dim_category, s.dim_date, s.fact_transactions)


def control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, income, expenses and net of the fact table before writing."""
    return reports.control_totals(report_facts(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time income, expenses, net savings and transaction count."""
    return reports.kpi_summary(report_facts(spark, tables_dir))


def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income, expenses and net savings per month."""
    return reports.monthly_summary(report_facts(spark, tables_dir))


def spending_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debit spending per category name, largest first."""
    return reports.spending_by_category(report_facts(spark, tables_dir))


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest dates and the default report start."""
    return reports.date_bounds(report_facts(spark, tables_dir))


def spending_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's percentage of total debit spending."""
    return reports.spending_share(reports.spending_totals(report_facts(spark, tables_dir)))


def monthly_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly income and expenses with ``Sep 2024`` style labels."""
    return reports.monthly_labels(report_facts(spark, tables_dir))


def monthly_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly income and expenses as metric rows for the charts."""
    return reports.monthly_long(reports.monthly_labels(report_facts(spark, tables_dir)))


def spending_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category spending with rupee labels."""
    return reports.spending_labels(reports.spending_totals(report_facts(spark, tables_dir)))


def kpi_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time KPIs as display text."""
    return reports.kpi_display(kpi_summary(spark, tables_dir))


def kpi_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No-rows, zero-income and negative-savings warnings."""
    return reports.kpi_flags(kpi_summary(spark, tables_dir))


def transaction_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All transactions with category names and display dates, newest first."""
    return reports.transaction_listing(_named(spark, tables_dir))


def transaction_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All transactions with signed rupee amounts, newest first."""
    return reports.transaction_statement(_named(spark, tables_dir))


def quarterly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income, expenses and net per calendar quarter."""
    clean = _clean(spark, tables_dir)
    facts = star.ledger_facts(clean, read_category_master(spark, tables_dir))
    return reports.quarterly_summary(facts, star.dim_date(clean))


def monthly_category_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debit spending per month and category."""
    return reports.monthly_category_spend(report_facts(spark, tables_dir))


def category_spend_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of debit amounts per category."""
    return reports.category_spend_percentiles(report_facts(spark, tables_dir))


def default_dashboard_spending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening spending view: expense categories only, with shares."""
    return reports.default_dashboard_spending(report_facts(spark, tables_dir))


# ---------------------------------------------------------------------------
# Dashboard requests
# ---------------------------------------------------------------------------


def _request_inputs(spark: SparkSession, tables_dir: str):
    s = build_star(spark, tables_dir)
    fact = s.fact_transactions
    return s, fact, requests_op.collect_bounds(fact), read_report_requests(spark, tables_dir)


def request_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's resolved date range and whether it is valid."""
    bounds = requests_op.collect_bounds(_clean(spark, tables_dir, ("date",)).withColumnRenamed("date", "date_id"))
    ranges = requests_op.request_ranges(read_report_requests(spark, tables_dir), bounds)
    report_errors(requests_op.request_errors(ranges), "requests whose start is after their end")
    return ranges


def request_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid request matched to the facts in its range."""
    _, fact, bounds, reqs = _request_inputs(spark, tables_dir)
    return requests_op.request_transactions(fact, reqs, bounds)


def _request_report_inputs(spark: SparkSession, tables_dir: str):
    ctx = requests_op.prepare(report_facts(spark, tables_dir))
    return ctx, ctx.bounds, read_report_requests(spark, tables_dir)


def request_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs and warning flags of each valid request's range."""
    ctx, _, reqs = _request_report_inputs(spark, tables_dir)
    return requests_op.request_kpis(ctx, reqs)


def request_kpi_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI card text of each request with facts in range."""
    return requests_op.request_kpi_display(request_kpis(spark, tables_dir))


def request_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly income and expenses within each request's range."""
    ctx, _, reqs = _request_report_inputs(spark, tables_dir)
    return requests_op.request_monthly(ctx, reqs)


def request_monthly_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request, monthly metric rows for the charts."""
    return requests_op.request_monthly_long(request_monthly(spark, tables_dir))


def request_spending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debit spending per category within each request's range and category list."""
    ctx, _, reqs = _request_report_inputs(spark, tables_dir)
    return requests_op.request_spending(ctx, reqs)


def request_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions in each request's range, newest first."""
    s, fact, bounds, reqs = _request_inputs(spark, tables_dir)
    named = star.fact_with_category_names(fact, s.dim_category)
    return requests_op.request_listing(named, reqs, bounds)


def request_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's listing narrowed by its category and type choice."""
    s, fact, bounds, reqs = _request_inputs(spark, tables_dir)
    named = star.fact_with_category_names(fact, s.dim_category)
    return requests_op.request_statement(named, reqs, bounds)


# ---------------------------------------------------------------------------
# Warehouse loads
# ---------------------------------------------------------------------------


def arrival_midpoint(files: DataFrame):
    """Midpoint between the first and last file arrival: a cutoff splitting the files."""
    row = files.agg(F.min("received_at").alias("a"), F.max("received_at").alias("b")).first()
    if row["a"] is None:
        return None
    return row["a"] + (row["b"] - row["a"]) / 2


def load_into(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Full refresh of the warehouse under ``root`` from the folder's statements."""
    wh = warehouse.Warehouse(spark, root)
    return warehouse.load_warehouse(
        wh, _raw(spark, tables_dir), _files(spark, tables_dir), read_category_master(spark, tables_dir)
    )


def load_csv_folder(
    spark: SparkSession, csv_dir: str, root: str, multiline: bool = False, master: DataFrame | None = None
) -> DataFrame:
    """Full refresh of the warehouse under ``root`` from a folder of statement CSV files.

    Uses the built-in categories unless ``master`` is given.  Cells may hold line breaks
    if ``multiline`` is set.
    """
    with scratch_scope(spark, "statements"):
        raw, files = read_statements(spark, csv_dir, multiline)
        master = default_category_master(spark) if master is None else master
        return warehouse.load_warehouse(warehouse.Warehouse(spark, root), materialize(raw), materialize(files), master)


def summary_values(wh: warehouse.Warehouse) -> DataFrame:
    """All values of the three published summary views, one per row: view_name, item, metric, value.

    ``item`` is the month or the category name, or All for the KPIs.
    """
    items = {"vw_kpi_summary": F.lit("All"), "vw_monthly_summary": F.col("month"), "vw_spending_by_category": F.col("category_name")}
    wh.register_views()
    found = None
    for view, item in items.items():
        table = wh.spark.table(view)
        metrics = [c for c in table.columns if c not in ("month", "category_name")]
        values = F.inline(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("decimal(23,2)").alias("value")) for c in metrics]))
        rows = table.select(F.lit(view).alias("view_name"), item.alias("item"), values)
        found = rows if found is None else found.unionByName(rows)
    return found


def loaded_warehouse(spark: SparkSession, tables_dir: str) -> warehouse.Warehouse:
    """A warehouse in a fresh folder under the checkpoint folder, loaded from the folder's statements."""
    root = scratch_path(spark, "warehouse")
    load_into(spark, tables_dir, root)
    return warehouse.Warehouse(spark, root)


def request_previous_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's KPIs and those of the equally long period before, from the stored daily totals."""
    ctx = loaded_warehouse(spark, tables_dir).request_context()
    reqs = read_report_requests(spark, tables_dir)
    errors = requests_op.request_errors(requests_op.request_ranges(reqs, ctx.bounds))
    report_errors(errors, "requests whose start is after their end")
    return requests_op.request_previous_period(ctx, reqs)


def statement_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every delivered line of each file is stored or quarantined, after a full load."""
    wh = loaded_warehouse(spark, tables_dir)
    found = materialize(warehouse.reconcile(wh, _raw(spark, tables_dir), _files(spark, tables_dir)))
    report_errors(found.filter("NOT balanced"), "statement files that do not balance")
    return found


def category_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the warehouse, tidy its categories, and show every fact's category before and after."""
    wh = loaded_warehouse(spark, tables_dir)
    loaded = wh.facts().select("transaction_id", F.col("category_name").alias("previous_category"))
    cleanup.tidy_categories(wh, read_category_master(spark, tables_dir))
    names = checked_broadcast(wh.table("dim_category").select("category_id", "category_name"))
    tidied = wh.table("fact_transactions").select("transaction_id", "category_id").join(names, "category_id")
    return tidied.join(loaded, "transaction_id").select("transaction_id", "category_id", "category_name", "previous_category")


def run_pipeline(spark: SparkSession, tables_dir: str, root: str) -> dict[str, DataFrame]:
    """Extract, model and load into ``root``, then return the three published views."""
    load_into(spark, tables_dir, root)
    return {v: spark.table(v) for v in ("vw_kpi_summary", "vw_monthly_summary", "vw_spending_by_category")}


def ledger_warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh into a fresh warehouse folder under the checkpoint folder; row counts per table."""
    return load_into(spark, tables_dir, scratch_path(spark, "warehouse"))


def append_after(spark: SparkSession, tables_dir: str, root: str, cutoff) -> DataFrame:
    """Load files received before ``cutoff`` into ``root``, then append the rest."""
    raw, files = _raw(spark, tables_dir), _files(spark, tables_dir)
    master = read_category_master(spark, tables_dir)
    wh = warehouse.Warehouse(spark, root)
    before = F.col("received_at") < F.lit(cutoff)
    warehouse.load_warehouse(wh, raw, files.filter(before), master)
    return warehouse.append_files(wh, raw, files.filter(~before), master)


def ledger_append_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the earlier half of the files, append the later half; the fact table afterwards."""
    cutoff = arrival_midpoint(_files(spark, tables_dir))
    return append_after(spark, tables_dir, scratch_path(spark, "warehouse"), cutoff)


def warehouse_sql(spark: SparkSession, tables_dir: str, query: str | None = None, **args) -> DataFrame:
    """Load a warehouse, then run caller-supplied SQL over its tables and views.

    Without a query, reports spending per category type and transaction type
    through the fact-to-dimension join.
    """
    wh = warehouse.Warehouse(spark, scratch_path(spark, "warehouse"))
    warehouse.load_warehouse(
        wh, _raw(spark, tables_dir), _files(spark, tables_dir), read_category_master(spark, tables_dir)
    )
    return wh.sql(query or DEFAULT_WAREHOUSE_SQL, **args)


DEFAULT_WAREHOUSE_SQL = """
SELECT c.category_type, f.transaction_type, COUNT(*) AS facts, SUM(f.amount) AS total
FROM fact_transactions f JOIN dim_category c ON c.category_id = f.category_id
GROUP BY c.category_type, f.transaction_type
ORDER BY c.category_type, f.transaction_type
"""


def clean_as_facts(clean: DataFrame) -> DataFrame:
    """Clean rows seen as facts: date key, unsigned amount, type."""
    return clean.select(
        F.col("date").alias("date_id"), F.abs("amount").alias("amount"), F.col("type").alias("transaction_type")
    )


def incremental_after(spark: SparkSession, tables_dir: str, cutoff) -> DataFrame:
    """Months touched by files arriving at or after ``cutoff``, recomputed over all files."""
    raw, files = _raw(spark, tables_dir), _files(spark, tables_dir)
    before = F.col("received_at") < F.lit(cutoff)
    old = ingest.clean_ledger_with_arrival(raw, files.filter(before))
    new = ingest.clean_ledger_with_arrival(raw, files.filter(~before))
    stored = reports.monthly_summary(clean_as_facts(old))
    return warehouse.refresh_months(stored, clean_as_facts(new))


def refresh_stored_summary(spark: SparkSession, tables_dir: str, store: str, cutoff) -> DataFrame:
    """Refresh a stored monthly summary with the files received at or after ``cutoff``.

    The months that the new files touch are computed anew from all their lines,
    so repeating a refresh changes nothing, and just those months are stored as
    a new version.  Returns the refreshed months.
    """
    raw, files = _raw(spark, tables_dir), _files(spark, tables_dir)
    later = files.filter(F.col("received_at") >= F.lit(cutoff))
    new = ingest.ledger_extract(raw.join(later.select("src_file"), "src_file", "left_semi"), later, ("date",))
    months = new.select(year_month("date").alias("month")).distinct()  # bounded by the calendar
    facts = clean_as_facts(_clean(spark, tables_dir, ("date", "amount", "type")))
    touched = facts.withColumn("month", year_month("date_id")).join(months, "month", "left_semi").drop("month")
    touched = materialize(reports.monthly_summary(touched))
    warehouse.write_monthly_summary(touched, store)
    return touched


def incremental_monthly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the summary of the earlier half of the files, then refresh it with the later half."""
    files = _files(spark, tables_dir)
    cutoff = arrival_midpoint(files)
    store = scratch_path(spark, "monthly-summary")
    raw = _raw(spark, tables_dir)
    earlier = ingest.clean_ledger_with_arrival(raw, files.filter(F.col("received_at") < F.lit(cutoff)))
    warehouse.write_monthly_summary(reports.monthly_summary(clean_as_facts(earlier)), store)
    return refresh_stored_summary(spark, tables_dir, store, cutoff).orderBy("month")


def dashboard_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole dashboard for every request in one batch; one overview row per request."""
    s, fact, _, reqs = _request_inputs(spark, tables_dir)
    return dashboard.dashboard_batch(fact, s.dim_category, reqs).overview()


def savings_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly savings rate and year-to-date savings rate."""
    return reports.savings_rate(report_facts(spark, tables_dir))


def category_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month debit spending change per category."""
    return reports.category_month_change(report_facts(spark, tables_dir))


def spending_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category spending against its previous three months, flagging rises over 25%."""
    return reports.spending_trend(report_facts(spark, tables_dir))


# ---------------------------------------------------------------------------
# Merchants and balances
# ---------------------------------------------------------------------------


def merchant_spending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total debit spending per merchant, payment references left out."""
    return merchants.merchant_spending(_clean(spark, tables_dir, ("date", "description", "amount", "type")))


def recurring_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments that come once a month, with how long each has run."""
    return merchants.recurring_payments(_clean(spark, tables_dir, ("date", "description", "amount", "type")))


def category_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A category for every row without one, from the same merchant's other rows."""
    return merchants.category_suggestions(_clean(spark, tables_dir, ("description", "category")))


def duplicate_charge_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debits that bank statements or payment app exports list again on nearby days."""
    fields = ("date", "description", "amount", "type")
    wallet = read_ledger_raw(spark, tables_dir, "wallet_raw"), read_ledger_files(spark, tables_dir, "wallet_files")
    bank = _raw(spark, tables_dir), _files(spark, tables_dir)
    both = ingest.clean_deliveries(*bank, fields).unionByName(ingest.clean_deliveries(*wallet, fields))
    return merchants.charges_in_other_files(materialize(both))


def running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The balance after every transaction, by date and then transaction id."""
    amount = F.abs("amount").cast("decimal(12,2)")
    changes = _numbered(spark, tables_dir, ("date", "type", "amount")).select(
        "transaction_id", F.col("date").alias("date_id"), F.when(F.col("type") == "credit", amount).otherwise(-amount).cast("decimal(12,2)").alias("change")
    )
    order = ["date_id", "transaction_id"]
    balances = running_total(changes, order, "change", "balance")
    return balances.select(*order[::-1], "change", F.col("balance").cast("decimal(23,2)")).orderBy(*order)
