"""Dense positions 1..N in a sort order, computed without a single-task window.

A global ``row_number()`` sends every row to one task.  Instead the rows are
range-partitioned on the order key, sorted within each partition and tagged
with ``monotonically_increasing_id`` (partition index in the high bits, the
row's index inside the partition in the low 33 bits).  That frame is written to
the checkpoint folder so the tags cannot change if a task reruns.  Per-partition
row counts (one row per partition, bounded by the partition count) give each
partition's starting offset, broadcast back to number every row.

Range partitioning on the full key also splits one very large group (a huge
statement file) across many partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import materialize

_PART = "__ll_part"
_LOW_BITS = (1 << 33) - 1


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def number_rows(
    df: DataFrame,
    order: list[Column | str],
    id_col: str,
    partitions: int | None = None,
    id_type: str = "bigint",
    small_rows: int = 0,
) -> DataFrame:
    """Return ``df`` with ``id_col`` holding each row's 1-based position in ``order``.

    ``order`` should be unique per row; ties get distinct but arbitrary ids.
    When ``small_rows`` is set and a count shows the frame holds at most that
    many rows, one ordered window numbers it (deterministic, as the keys are
    unique); otherwise the result is materialized as described above.
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    if small_rows and df.limit(small_rows + 1).count() <= small_rows:
        return df.withColumn(id_col, F.row_number().over(Window.orderBy(*keys)).cast(id_type))
    n = _partitions(df, partitions)
    tagged = materialize(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("__ll_pos", F.monotonically_increasing_id())
    )
    part = F.shiftright(F.col("__ll_pos"), 33)
    sizes = tagged.groupBy(part.alias("__ll_part")).agg(F.count(F.lit(1)).alias("__ll_n"))
    # One row per partition: the running total is over a bounded frame.
    offsets = sizes.select(
        "__ll_part",
        (F.sum("__ll_n").over(Window.orderBy("__ll_part")) - F.col("__ll_n")).alias("__ll_offset"),
    )
    return (
        tagged.withColumn("__ll_part", part)
        .join(F.broadcast(offsets), "__ll_part", "inner")
        .withColumn(
            id_col,
            (F.col("__ll_offset") + F.col("__ll_pos").bitwiseAND(F.lit(_LOW_BITS)) + F.lit(1)).cast(id_type),
        )
        .drop("__ll_part", "__ll_offset", "__ll_pos")
    )


def running_total(df: DataFrame, order: list[Column | str], value: str, total: str, partitions: int | None = None) -> DataFrame:
    """Return ``df`` with ``total``, the sum of ``value`` over this row and all before it in ``order``.

    Nulls count as 0.  A global window would send every row to one task.  Here each
    range partition adds up its own rows and then adds the sums of the partitions
    before it (one row per partition).  ``order`` should be unique per row.
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    n = _partitions(df, partitions)
    tagged = materialize(df.repartitionByRange(n, *keys).withColumn(_PART, F.spark_partition_id()))
    added = F.coalesce(F.col(value), F.lit(0))
    sums = tagged.groupBy(_PART).agg(F.sum(added).alias("__ll_sum"))
    before = F.sum("__ll_sum").over(Window.orderBy(_PART)) - F.col("__ll_sum")
    own = F.sum(added).over(Window.partitionBy(_PART).orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0))
    return (
        tagged.withColumn(total, own)
        .join(F.broadcast(sums.select(_PART, before.alias("__ll_before"))), _PART)
        .withColumn(total, F.col(total) + F.col("__ll_before"))
        .drop(_PART, "__ll_before")
    )
