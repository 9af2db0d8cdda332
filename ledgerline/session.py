"""Session settings and lineage cuts.

Jobs rely on adaptive query execution: it measures each shuffle stage at run
time, turns joins against small stages into broadcast joins, splits skewed
partitions (one statement file or one category can hold a large share of all
rows) and coalesces tiny partitions.
"""

from __future__ import annotations

import contextvars
import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_CONF = "spark.checkpoint.dir"

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str | None = None,
    app_name: str = "ledgerline",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs are written for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The folder must be on storage every executor can reach.  Only in local
    mode, where the driver is the sole executor, is a fresh folder made when
    none is named.  The SparkContext is pointed at it when it is not already.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured and sc.master.startswith("local"):
        # Local mode: the driver is the only executor, so a folder on this
        # machine is shared storage.  Clusters must name a shared folder.
        configured = tempfile.mkdtemp(prefix="ledgerline-checkpoints-")
    if not configured:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder so that "
            "jobs can cut lineage with reliable checkpoints"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage: later jobs, and any task rerun after an executor is
    lost, read the stored rows instead of recomputing them.  It is used where
    a frame carries values that must not change on recomputation (positional
    ids) and where one expensive frame feeds several jobs.  A Parquet table
    is written once, columnar and compressed, and read back with column
    pruning; ``DataFrame.checkpoint`` would compute the plan twice and store
    Java-serialized rows.
    """
    spark = df.sparkSession
    scope = _SCOPE.get()
    path = f"{scope}/frame-{uuid.uuid4().hex[:12]}" if scope else scratch_path(spark, "frame")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_SCOPE: contextvars.ContextVar[str | None] = contextvars.ContextVar("ledgerline_scratch_scope", default=None)


@contextmanager
def scratch_scope(spark: SparkSession, name: str = "run") -> Iterator[str]:
    """Materialize into one fresh folder for the duration of a block, then remove it.

    For pipelines whose intermediate frames are dead once their results are
    written (a warehouse load): everything ``materialize`` writes inside the
    block goes into a folder made here, and only that folder is removed when
    the block ends.  Frames read from it must not be used after the block.
    """
    root = scratch_path(spark, name)
    token = _SCOPE.set(root)
    try:
        yield root
    finally:
        _SCOPE.reset(token)
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(root)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(p):
            fs.delete(p, True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def report_errors(errors: DataFrame, what: str) -> None:
    """Store rows that describe errors under the checkpoint folder and log their number and place."""
    path = scratch_path(errors.sparkSession, "errors")
    errors.write.parquet(path)
    n = errors.sparkSession.read.schema(errors.schema).parquet(path).count()
    if n:
        log.error("%d %s, listed in %s", n, what, path)
