"""Warehouse storage: full refresh, append and SQL over the loaded tables.

The warehouse is a folder of versions.  A load writes its facts, once, into a folder of
its own under ``facts``, checks them there, writes the dimensions, daily totals and the
quarantined ``rejected_lines`` of its version, and then publishes the version with a
completion marker.  Readers open the newest published version, so a load that fails a check or is stopped part way
is never read, and running it again publishes a complete version.

Stored facts name their category and the statement line they come from.  The positional
``category_id`` is looked up when facts are read, so an append writes new facts only: its
version lists the versions whose facts it goes on using (``fact_versions``).

Loads never delete anything.  Older versions may be removed, and the facts of those that
the newest one doesn't list.
All file access goes through Hadoop's FileSystem API, so the root may be on any storage
Spark can write.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import CREDIT, DEBIT, TOTAL_TYPE, expense_term, income_term
from ledgerline.operators import ingest, quality, reports, requests, star
from ledgerline.operators.filters import filter_date_range
from ledgerline.operators.joins import checked_broadcast
from ledgerline.schemas import STORED_FACTS, WAREHOUSE_SCHEMAS
from ledgerline.session import materialize, scratch_scope

TABLES = ("dim_category", "dim_date", "fact_transactions")
FACTS = "facts"
FACT_VERSIONS = "fact_versions"
DAILY_TOTALS = "daily_totals"
LOAD_COUNTS = "load_counts"
QUARANTINE = "rejected_lines"
LOADED = "loaded_files"
MARKER = "_LOAD_COMPLETE"
FACTS_PER_PART = 4_000_000  # ids whose facts of one month are written by one task

log = logging.getLogger(__name__)


class AppendRejected(ValueError):
    """Raised when an append would repeat a loaded file or an existing transaction id."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def _read_facts(spark: SparkSession, root: str, versions: list[str]) -> DataFrame:
    folder = _join(root, FACTS)
    paths = [_join(folder, f"load={v}") for v in versions]
    return spark.read.schema(STORED_FACTS).option("basePath", folder).parquet(*paths)


@dataclass
class WarehouseVersion:
    """One load being written; invisible to readers until ``commit``."""

    spark: SparkSession
    path: str

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    def write(self, name: str, df: DataFrame) -> None:
        df.write.mode("errorifexists").parquet(_join(self.path, name))

    def write_facts(self, facts: DataFrame) -> DataFrame:
        """Store facts by month and read them back."""
        root = self.path.rsplit("/", 1)[0]
        facts.write.mode("errorifexists").partitionBy("ym").parquet(_join(root, FACTS, f"load={self.name}"))
        return _read_facts(self.spark, root, [self.name])

    def commit(self) -> None:
        p, fs = _fs(self.spark, _join(self.path, MARKER))
        fs.create(p, False).close()


class Warehouse:
    """The ledger warehouse stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[str]:
        """Completed load versions, oldest first."""
        p, fs = _fs(self.spark, self.root)
        if not fs.exists(p):
            return []
        done = []
        for status in fs.listStatus(p):
            if status.isDirectory():
                name = status.getPath().getName()
                if fs.exists(status.getPath().suffix("/" + MARKER)):
                    done.append(name)
        return sorted(done)

    def current(self) -> str:
        """The newest completed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"no completed load under {self.root}")
        return versions[-1]

    def new_version(self) -> WarehouseVersion:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return WarehouseVersion(self.spark, _join(self.root, f"v{stamp}-{uuid.uuid4().hex[:8]}"))

    def table(self, name: str) -> DataFrame:
        """Read a table of the newest completed load."""
        if name == "fact_transactions":
            return self._with_category_ids(self.facts()).select(WAREHOUSE_SCHEMAS[name].names)
        reader = self.spark.read.schema(WAREHOUSE_SCHEMAS[name]) if name in WAREHOUSE_SCHEMAS else self.spark.read
        return reader.parquet(_join(self.root, self.current(), name))

    def fact_versions(self) -> list[str]:
        """The versions whose facts make up the newest one."""
        return [r["version"] for r in self.table(FACT_VERSIONS).collect()]  # one row per load since the last refresh

    def facts(self) -> DataFrame:
        """Stored facts with their category's name, their statement line and month (``ym``)."""
        return _read_facts(self.spark, self.root, self.fact_versions())

    def _with_category_ids(self, facts: DataFrame) -> DataFrame:
        return facts.join(checked_broadcast(self.table("dim_category").select("category_id", "category_name")), "category_name", "left")

    def facts_between(self, start, end) -> DataFrame:
        """Facts of a date range, read with month-partition pruning (``ym`` kept)."""
        found = filter_date_range(self.facts(), start, end)
        return self._with_category_ids(found).select(*WAREHOUSE_SCHEMAS["fact_transactions"].names, "ym")

    def request_context(self) -> requests.RequestContext:
        """What the request reports need, from the stored daily totals alone."""
        types = checked_broadcast(self.table("dim_category").select("category_name", "category_type"))
        totals = self.table(DAILY_TOTALS)
        return requests.RequestContext(totals.join(types, "category_name"), requests.collect_bounds(totals))

    def row_counts(self) -> DataFrame:
        """Rows held by each table of the newest load."""
        counted = [self.table(t).agg(F.count(F.lit(1)).alias("n")) for t in ("dim_category", "dim_date")]
        counted.append(self.table(DAILY_TOTALS).agg(F.coalesce(F.sum("txns"), F.lit(0)).alias("n")))
        parts = [df.select(F.lit(t).alias("table_name"), F.col("n").cast("bigint").alias("row_count")) for t, df in zip(TABLES, counted, strict=True)]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    def register_views(self) -> None:
        """Publish the three tables and the three report views as temporary views.

        The report views add up the stored daily totals instead of reading facts.
        """
        for t in TABLES:
            self.table(t).createOrReplaceTempView(t)
        totals = self.table(DAILY_TOTALS)
        reports.kpis_of_totals(totals).createOrReplaceTempView("vw_kpi_summary")
        reports.months_of_totals(totals).createOrReplaceTempView("vw_monthly_summary")
        reports.spending_of_totals(totals).createOrReplaceTempView("vw_spending_by_category")

    def sql(self, query: str, **args) -> DataFrame:
        """Run caller-supplied Spark SQL over the tables and views; values bind as named args."""
        self.register_views()
        return self.spark.sql(query, args=args or None)


def _count_columns() -> dict[str, Column]:
    """What is counted while facts are written: rows per type, missing cells and money."""
    missing = {"description": F.col("description").isNull(), "amount": F.col("amount").isNull()}
    missing |= {"category": F.col("no_category"), "note": F.col("no_note")}
    zero = F.lit(0).cast("decimal(22,2)")
    return {
        "rows": F.count(F.lit(1)),
        **{f"{t} rows": F.count_if(F.col("transaction_type") == t) for t in (CREDIT, DEBIT)},
        **{f"rows without {c}": F.count_if(cond) for c, cond in missing.items()},
        "income": F.coalesce(F.sum(income_term()), zero),
        "expenses": F.coalesce(F.sum(expense_term()), zero),
    }


def _load_facts(version: WarehouseVersion, raw: DataFrame, files: DataFrame, after: int = 0) -> tuple[DataFrame, DataFrame]:
    """Write the facts of accepted files into ``version``; the facts as stored and the verdicts.

    Lines are shuffled once: deliveries of a line have the same month and id, so they meet
    where their month is gathered and are reduced to one there.  A month with many facts is
    split by id.  Rows are counted in the task that writes them, after the last shuffle, so a task
    that runs again after a lost executor doesn't count twice.
    """
    blocks = materialize(ingest.line_blocks(raw))
    verdicts = materialize(ingest.block_verdicts(blocks, files))
    clean = ingest.numbered_deliveries(raw, blocks, verdicts, after)
    observed = Observation()
    part = F.floor(F.col("transaction_id") / FACTS_PER_PART)
    facts = star.stored_facts(clean).withColumn("_part", part).repartition("ym", "_part").distinct()
    facts = facts.sortWithinPartitions("ym", "date_id")
    facts = facts.observe(observed, *[c.alias(name) for name, c in _count_columns().items()])
    stored = version.write_facts(facts.select(STORED_FACTS.names))
    counts = [(name, str(observed.get[name] or 0)) for name in _count_columns()]
    log.info("loaded %s", ", ".join(f"{name}: {value}" for name, value in counts))
    version.write(LOAD_COUNTS, version.spark.createDataFrame(counts, "measure string, value string"))
    return stored, verdicts


def _publish(version: WarehouseVersion, new: DataFrame, totals: DataFrame, master: DataFrame, fact_versions: list[str]) -> None:
    """Build the dimensions over ``totals``, check them and the ``new`` facts, and publish the version."""
    version.write(DAILY_TOTALS, totals)
    totals = version.spark.read.schema(totals.schema).parquet(_join(version.path, DAILY_TOTALS))
    cats = materialize(star.dim_category(totals.select(F.col("category_name").alias("category")), master))
    dates = materialize(star.dim_date(totals.select(F.col("date_id").alias("date"))))
    quality.assert_constraints(quality.load_checks(cats, dates, totals, new))
    version.write("dim_category", cats)
    version.write("dim_date", dates)
    version.write(FACT_VERSIONS, version.spark.createDataFrame([(v,) for v in fact_versions], "version string"))
    version.commit()


def load_warehouse(wh: Warehouse, raw: DataFrame, files: DataFrame, master: DataFrame) -> DataFrame:
    """Full refresh from statements: validate, write, check, publish.

    Statement lines are read three times (verdicts, facts, quarantine) and stored facts
    twice (daily totals, checks).  Returns the row count of each table.
    """
    with scratch_scope(wh.spark, "load"):
        version = wh.new_version()
        facts, verdicts = _load_facts(version, raw, files)
        version.write(QUARANTINE, ingest.quarantined_lines(raw, verdicts))
        version.write(LOADED, verdicts.filter("accepted").select("src_file"))
        _publish(version, facts, requests.named_totals(facts), master, [version.name])
    wh.register_views()
    return wh.row_counts()


def append_files(
    wh: Warehouse,
    raw: DataFrame,
    new_files: DataFrame,
    master: DataFrame,
    first_id: int | None = None,
    skip_loaded: bool = False,
) -> DataFrame:
    """Append accepted lines of ``new_files`` to the loaded warehouse.

    New facts take ids after the current maximum, in source order, or from ``first_id``
    on; stored facts are neither read nor written again.  The dimensions are rebuilt over
    old and new rows.  An append whose ids may exist already, or of a file that is already
    loaded, is rejected before anything is written; with ``skip_loaded``, loaded files are
    passed over instead, so that an append can be repeated.  Lines delivered again leave
    the quarantine, and those of files that are rejected (again) enter it.
    """
    with scratch_scope(wh.spark, "append"):
        loaded = wh.table(LOADED)
        fresh = materialize(new_files.join(loaded, "src_file", "left_anti"))
        if skip_loaded and fresh.isEmpty():
            return wh.table("fact_transactions")
        if not skip_loaded and not new_files.join(loaded, "src_file", "left_semi").isEmpty():
            raise AppendRejected("a file of this append is already loaded")
        last = wh.facts().agg(F.max("transaction_id")).first()[0] or 0
        if first_id is not None and first_id <= last:
            raise AppendRejected("appended transaction ids already exist in fact_transactions")

        raw = raw.join(fresh.select("src_file"), "src_file", "left_semi")
        version = wh.new_version()
        facts, verdicts = _load_facts(version, raw, fresh, last if first_id is None else first_id - 1)
        waiting = wh.table(QUARANTINE).join(raw.select("src_file", "src_line"), ["src_file", "src_line"], "left_anti")
        version.write(QUARANTINE, waiting.unionByName(ingest.quarantined_lines(raw, verdicts)))
        version.write(LOADED, loaded.unionByName(verdicts.filter("accepted").select("src_file")))
        totals = requests.add_totals(wh.table(DAILY_TOTALS).unionByName(requests.named_totals(facts)))
        _publish(version, facts, totals, master, [*wh.fact_versions(), version.name])
    wh.register_views()
    return wh.table("fact_transactions")


def replace_facts(wh: Warehouse, facts: DataFrame, master: DataFrame) -> None:
    """Publish a version that holds ``facts`` instead of the stored ones, with dimensions rebuilt over them.

    Facts keep the ids they come with.  Loaded files, quarantine and load counts stay.
    """
    version = wh.new_version()
    arranged = facts.select(STORED_FACTS.names).hint("rebalance", "ym").sortWithinPartitions("ym", "date_id")
    stored = version.write_facts(arranged)
    for name in (QUARANTINE, LOADED, LOAD_COUNTS):
        version.write(name, wh.table(name))
    _publish(version, stored, requests.named_totals(stored), master, [version.name])
    wh.register_views()


def reconcile(wh: Warehouse, raw: DataFrame, files: DataFrame) -> DataFrame:
    """Per statement file, its delivered lines beside those stored as facts and those in quarantine.

    ``balanced`` is true when every distinct line is in one of them.  Columns: src_file,
    deliveries, lines, loaded, quarantined, income, expenses, balanced.
    """
    delivered = ingest.line_blocks(raw).groupBy("src_file").agg(
        F.sum("deliveries").alias("deliveries"), F.sum("lines").alias("lines")
    )
    stored = wh.facts().groupBy("src_file").agg(
        F.count(F.lit(1)).alias("loaded"), F.sum(income_term()).alias("income"), F.sum(expense_term()).alias("expenses")
    )
    waiting = wh.table(QUARANTINE).groupBy("src_file").agg(F.count(F.lit(1)).alias("quarantined"))
    joined = files.select("src_file")
    for counts in (delivered, stored, waiting):
        joined = joined.join(counts, "src_file", "left")
    kinds = dict.fromkeys(("deliveries", "lines", "loaded", "quarantined"), "bigint") | dict.fromkeys(("income", "expenses"), TOTAL_TYPE)
    return joined.select("src_file", *[F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in kinds.items()]).withColumn(
        "balanced", F.col("loaded") + F.col("quarantined") == F.col("lines")
    )


def monthly_partials(fact_like: DataFrame) -> DataFrame:
    """Per month, income and expenses partials that add up under the null rules."""
    return reports.monthly_totals(fact_like)


def refresh_months(stored: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Months touched by ``new_facts`` with totals over stored and new rows.

    Stored totals and the new rows' totals are partials of the same sums, so
    they add without rescanning older facts.  Only touched months are returned;
    storing them with ``write_monthly_summary`` replaces just those months.
    """
    fresh = monthly_partials(new_facts)
    both = fresh.unionByName(stored.select("month", "total_income", "total_expenses"))
    touched = fresh.select("month")
    combined = (
        both.join(touched, "month", "left_semi")
        .groupBy("month")
        .agg(F.sum("total_income").alias("total_income"), F.sum("total_expenses").alias("total_expenses"))
    )
    return combined.select(
        "month",
        F.col("total_income").cast("decimal(22,2)"),
        F.col("total_expenses").cast("decimal(22,2)"),
        (F.col("total_income") - F.col("total_expenses")).cast("decimal(23,2)").alias("net_savings"),
    ).orderBy("month")


def write_monthly_summary(summary: DataFrame, path: str) -> str:
    """Store a monthly summary, or refresh some of its months, without rewriting the rest.

    Each call adds a version folder holding only the months in ``summary``
    and marks it complete; ``read_monthly_summary`` takes every month from its
    newest version.  Nothing is overwritten or deleted.
    """
    spark = summary.sparkSession
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    version = _join(path, f"v={stamp}-{uuid.uuid4().hex[:8]}")
    summary.write.mode("errorifexists").parquet(version)
    p, fs = _fs(spark, _join(version, MARKER))
    fs.create(p, False).close()
    return version


def read_monthly_summary(spark: SparkSession, path: str) -> DataFrame:
    """The stored monthly summary: each month from the newest completed version."""
    p, fs = _fs(spark, path)
    versions = [
        st.getPath().toString()
        for st in fs.listStatus(p)
        if st.isDirectory() and fs.exists(st.getPath().suffix("/" + MARKER))
    ]
    if not versions:
        raise FileNotFoundError(f"no stored summary under {path}")
    schema = "month string, total_income decimal(22,2), total_expenses decimal(22,2), net_savings decimal(23,2), v string"
    rows = spark.read.schema(schema).option("basePath", path).parquet(*versions)
    newest = Window.partitionBy("month").orderBy(F.col("v").desc())
    return (
        rows.withColumn("_rank", F.row_number().over(newest))
        .filter(F.col("_rank") == 1)
        .drop("_rank", "v")
        .orderBy("month")
    )
