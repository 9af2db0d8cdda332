"""Continuous statement ingest and running reports with Structured Streaming.

Statement lines arrive as a stream in which every file's lines come together
and a line may be delivered again later.  The ingest query handles each
micro-batch with ``foreachBatch``:

1. drop repeated deliveries: copies inside the batch, and lines that earlier
   batches stored.  A new line of a file that is already decided comes too late
   for its file's verdict; it is kept, as delivered, in ``late_lines``;
2. validate the batch's files whole (header and every line), exactly as the
   batch load does;
3. write the batch's acceptance rows, clean rows and quarantined lines into a
   fresh staging folder each, then publish each by renaming it to the folder
   named by the batch id.

Spark records a batch in its checkpoint only after ``foreachBatch`` returns,
and a replayed batch has the same id and data.  A folder that is already
published is skipped on replay, so no row is lost or repeated, files are never
overwritten, and a downstream file stream only ever sees published folders
(the rename is atomic on HDFS and local file systems).  Decisions of earlier
batches are read from batches with smaller ids only, so a replay never sees
its own output.  Staging folders of an interrupted attempt are left unread.

Running reports read the clean ledger folder as a file stream and keep
stateful aggregates per month, per category or in total.  Their state is
bounded by the calendar and the category names, not by the number of rows,
and late lines (dated months before their file) simply update older months,
so no watermark is needed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions import DEBIT, debit_total, net, total_expenses, total_income, year_month
from ledgerline.operators import ingest
from ledgerline.operators import requests as rq
from ledgerline.operators.joins import checked_broadcast
from ledgerline.schemas import CLEAN_LEDGER, RAW_LEDGER

ACCEPTANCE = "acceptance"
LEDGER = "ledger"
REJECTED = "rejected"
LATE = "late_lines"
BATCH_BYTES = 1 << 30


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def publish(df: DataFrame, target: str, staging_root: str) -> bool:
    """Write ``df`` to a fresh staging folder and rename it to ``target``.

    Returns False, writing nothing, when ``target`` is already published.
    """
    spark = df.sparkSession
    if _exists(spark, target):
        return False
    staging = f"{staging_root.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    src, fs = _fs(spark, staging)
    dst, _ = _fs(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        if fs.exists(dst):
            return False
        raise OSError(f"could not publish {staging} as {target}")
    return True


def _batch_path(root: str, table: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{table}/batch_id={batch_id}"


def _earlier(spark: SparkSession, root: str, table: str, batch_id: int) -> DataFrame | None:
    path = f"{root.rstrip('/')}/{table}"
    if not _exists(spark, path):
        return None
    return spark.read.parquet(path).filter(F.col("batch_id") < F.lit(batch_id))


def _not_stored(late: DataFrame, out_root: str, batch_id: int) -> DataFrame:
    """Lines of ``late`` that no earlier batch stored; the stored ones are searched for them, not shuffled."""
    wanted = checked_broadcast(late.select(*ingest.LINE_KEY))
    for table in (LEDGER, REJECTED, LATE):
        stored = _earlier(late.sparkSession, out_root, table, batch_id)
        if stored is not None:
            found = stored.select(*ingest.LINE_KEY).join(wanted, ingest.LINE_KEY, "left_semi")
            late = late.join(found, ingest.LINE_KEY, "left_anti")
    return late


def ingest_batch(batch: DataFrame, batch_id: int, files: DataFrame, out_root: str) -> None:
    """Validate and store one micro-batch of statement lines.

    Lines are shuffled once, to drop repeated deliveries.  The acceptance rows are published
    first, and the other tables take the verdicts from them.
    """
    spark = batch.sparkSession
    delivered = batch.distinct().persist()
    decided = _earlier(spark, out_root, ACCEPTANCE, batch_id)
    staging = f"{out_root.rstrip('/')}/_staging"

    def store(table: str, df: DataFrame) -> DataFrame:
        path = _batch_path(out_root, table, batch_id)
        publish(df, path, staging)
        return spark.read.schema(df.schema).parquet(path)

    try:
        lines = delivered
        if decided is not None:
            lines = delivered.join(decided.select("src_file"), "src_file", "left_anti")
            late = delivered.join(decided.select("src_file"), "src_file", "left_semi")
            store(LATE, _not_stored(late, out_root, batch_id))
        lines = lines.filter(F.col("src_file").isNotNull() & F.col("src_line").isNotNull())
        batch_files = files.join(lines.select("src_file").distinct(), "src_file", "left_semi")
        verdicts = store(ACCEPTANCE, ingest.acceptance_of(ingest.with_line_checks(lines), batch_files))
        store(LEDGER, ingest.clean_lines(lines, verdicts.filter("accepted")))
        store(REJECTED, ingest.faulty_lines(lines, verdicts))
    finally:
        delivered.unpersist()


def start_ledger_ingest(
    lines: DataFrame,
    files: DataFrame,
    out_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest query over a stream of raw statement lines."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, files, out_root)

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def raw_line_stream(spark: SparkSession, landing: str, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Raw statement lines landing as Parquet files, read as a stream.

    A micro-batch takes what has arrived, up to ``max_bytes_per_trigger``.  Each batch looks
    for its late lines among all stored ones, so batches mustn't multiply with the number of files.
    """
    return (
        spark.readStream.schema(RAW_LEDGER)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(landing)
    )


def _stored(spark: SparkSession, out_root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{out_root.rstrip('/')}/{table}").drop("batch_id")


def clean_ledger(spark: SparkSession, out_root: str) -> DataFrame:
    """The clean ledger written so far by the ingest query."""
    return _stored(spark, out_root, LEDGER)


def file_acceptance(spark: SparkSession, out_root: str) -> DataFrame:
    """The acceptance list written so far by the ingest query."""
    return _stored(spark, out_root, ACCEPTANCE)


def clean_stream(spark: SparkSession, out_root: str) -> DataFrame:
    """The ingest query's clean ledger, read as a stream of new rows."""
    schema = T.StructType([*CLEAN_LEDGER.fields, T.StructField("batch_id", T.LongType())])
    return spark.readStream.schema(schema).parquet(f"{out_root.rstrip('/')}/{LEDGER}")


def _as_facts(clean: DataFrame) -> DataFrame:
    return clean.select(
        F.col("date").alias("date_id"),
        F.col("category").alias("category_name"),
        F.abs("amount").cast("decimal(12,2)").alias("amount"),
        F.col("type").alias("transaction_type"),
    )


def monthly_totals_stream(clean: DataFrame) -> DataFrame:
    """Running income and expenses per month over a clean-ledger stream."""
    return _as_facts(clean).groupBy(year_month("date_id").alias("month")).agg(
        total_income().alias("total_income"), total_expenses().alias("total_expenses")
    )


def kpi_totals_stream(clean: DataFrame) -> DataFrame:
    """Running all-time income, expenses and count over a clean-ledger stream."""
    return _as_facts(clean).agg(
        total_income().alias("total_income"),
        total_expenses().alias("total_expenses"),
        F.count(F.lit(1)).alias("total_transactions"),
    )


def spending_totals_stream(clean: DataFrame) -> DataFrame:
    """Running debit spending per category name over a clean-ledger stream."""
    return (
        _as_facts(clean)
        .filter(F.col("transaction_type") == F.lit(DEBIT))
        .groupBy("category_name")
        .agg(debit_total().alias("total_spent"))
    )


def start_running_report(
    aggregate: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Publish the aggregate's full current result under ``out_path`` at every trigger.

    The result table is small (one row per month or category), so each
    trigger publishes it whole in complete mode as ``epoch=<batch id>``;
    ``latest_report`` reads the newest one.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        publish(batch, f"{out_path.rstrip('/')}/epoch={batch_id:012d}", f"{out_path.rstrip('/')}/_staging")

    writer = (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_report(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest published result of a running report."""
    p, fs = _fs(spark, out_path)
    epochs = sorted(
        st.getPath().getName() for st in fs.listStatus(p) if st.getPath().getName().startswith("epoch=")
    )
    if not epochs:
        raise FileNotFoundError(f"no published result under {out_path}")
    return spark.read.parquet(f"{out_path.rstrip('/')}/{epochs[-1]}")


def monthly_summary_view(report: DataFrame) -> DataFrame:
    return report.select(
        "month",
        F.col("total_income").cast("decimal(22,2)"),
        F.col("total_expenses").cast("decimal(22,2)"),
        net("total_income", "total_expenses").alias("net_savings"),
    ).orderBy("month")


def kpi_summary_view(report: DataFrame) -> DataFrame:
    return report.select(
        F.col("total_income").cast("decimal(22,2)"),
        F.col("total_expenses").cast("decimal(22,2)"),
        net("total_income", "total_expenses").alias("net_savings"),
        F.col("total_transactions").cast("bigint"),
    )


def spending_view(report: DataFrame) -> DataFrame:
    return report.select("category_name", F.col("total_spent").cast("decimal(22,2)")).orderBy(
        F.col("total_spent").desc_nulls_last(), "category_name"
    )


# ---------------------------------------------------------------------------
# Dashboard requests answered as they arrive
# ---------------------------------------------------------------------------


def answer_requests_batch(batch: DataFrame, batch_id: int, ctx: rq.RequestContext, out_root: str) -> None:
    """KPIs of one micro-batch of requests, plus errors for invalid ranges."""
    bounds = ctx.bounds
    staging = f"{out_root.rstrip('/')}/_staging"
    batch = batch.persist()
    try:
        publish(rq.request_kpis(ctx, batch), _batch_path(out_root, "kpis", batch_id), staging)
        publish(rq.request_errors(rq.request_ranges(batch, bounds)), _batch_path(out_root, "errors", batch_id), staging)
    finally:
        batch.unpersist()


def start_request_answers(
    requests: DataFrame,
    ctx: rq.RequestContext,
    out_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Answer a stream of report requests from a loaded warehouse.

    ``ctx`` is the warehouse's ``request_context``: its stored daily totals, which is
    all that a micro-batch of requests reads.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        answer_requests_batch(batch, batch_id, ctx, out_root)

    writer = requests.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_until_idle(start: Callable[[], StreamingQuery]) -> None:
    """Start a query that processes what is available, and wait for it to end."""
    q = start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
