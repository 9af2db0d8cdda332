"""Ingest and validate statement lines.

A statement file loads whole or not at all.  It is accepted when its header
names every required column and none of its distinct lines has a bad date,
amount or type.  Accepted lines are cleaned into the typed ledger; the lines of
rejected files are quarantined with their faults.

Scale notes.  Repeated deliveries are removed with one distinct over whole
lines: copies collapse map-side, and the shuffle on the whole line spreads
even a very large file over every partition.  Per-file counts are partial aggregates, so a hot file is combined
map-side before its single row reaches a reducer.  The join back to the
accepted files is against one row per file; adaptive execution broadcasts it
when the measured side is small and otherwise splits a skewed file partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import (
    amount_is_bad,
    norm_token,
    parse_amount,
    parse_statement_date,
    unicode_trim,
)
from ledgerline.operators.joins import checked_broadcast
from ledgerline.operators.positions import running_total
from ledgerline.schemas import REQUIRED_COLUMNS, UNKNOWN_CATEGORY, VALID_TYPES
from ledgerline.session import materialize

LINE_KEY = ["src_file", "src_line"]
RAW_FIELDS = ["date", "description", "category", "amount", "type", "note"]
LEDGER_FIELDS = ("date", "description", "category", "amount", "type")
CHECKED_FIELDS = ("date", "amount", "type")


# ---------------------------------------------------------------------------
# Headers
# ---------------------------------------------------------------------------


def header_names(header: Column) -> Column:
    """Header names split at commas, trimmed of Unicode white space, lower-cased."""
    return F.transform(F.split(header, ",", -1), lambda x: norm_token(x))


def _required() -> Column:
    return F.array(*[F.lit(c) for c in sorted(REQUIRED_COLUMNS)])


def missing_required(columns: Column) -> Column:
    """Required names absent from ``columns``, ascending."""
    return F.array_sort(F.filter(_required(), lambda r: ~F.array_contains(columns, r)))


def header_check(files: DataFrame) -> DataFrame:
    """Normalised header names per file, the required ones it lacks and the extras.

    Columns: src_file, columns, missing, extra, ok.
    """
    cols = header_names(F.col("header"))
    return (
        files.select("src_file", cols.alias("columns"))
        .withColumn("missing", missing_required(F.col("columns")))
        .withColumn(
            "extra",
            F.filter(F.col("columns"), lambda x: ~F.array_contains(_required(), x)),
        )
        .withColumn("ok", F.size("missing") == 0)
    )


# ---------------------------------------------------------------------------
# Lines
# ---------------------------------------------------------------------------


def distinct_lines(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``(src_file, src_line)``: repeated deliveries are exact copies.

    Only the key and ``columns`` (by default all) are read and shuffled.

    Because copies are whole-row equal, ``distinct`` gives the same rows as
    dropping duplicates by key, and it plans as a hash aggregate (dropping by
    key would need ``first`` over strings, a sort-based aggregate).  Its
    map-side partial aggregate collapses copies before the shuffle, so even a
    line delivered millions of times sends one row per map task.
    """
    keyed = raw.filter(F.col("src_file").isNotNull() & F.col("src_line").isNotNull())
    if columns is not None:
        keyed = keyed.select(*LINE_KEY, *columns)
    return keyed.distinct()


def date_is_bad(col: Column) -> Column:
    return parse_statement_date(col).isNull()


def type_is_bad(col: Column) -> Column:
    return ~F.coalesce(norm_token(col).isin(*VALID_TYPES), F.lit(False))


def with_line_checks(lines: DataFrame) -> DataFrame:
    """Add ``date_bad``, ``amount_bad`` and ``type_bad`` flags to raw lines."""
    return lines.withColumns(
        {
            "date_bad": date_is_bad(F.col("date")),
            "amount_bad": amount_is_bad(F.col("amount")),
            "type_bad": type_is_bad(F.col("type")),
        }
    )


def _any_bad() -> Column:
    return F.col("date_bad") | F.col("amount_bad") | F.col("type_bad")


def _faults() -> Column:
    """Failing fields of a line, ascending: amount, date, type."""
    return F.filter(
        F.array(
            F.when(F.col("amount_bad"), F.lit("amount")),
            F.when(F.col("date_bad"), F.lit("date")),
            F.when(F.col("type_bad"), F.lit("type")),
        ),
        lambda x: x.isNotNull(),
    )


def checked_lines(raw: DataFrame) -> DataFrame:
    """Distinct lines with their check flags; every verdict and extract starts here."""
    return with_line_checks(distinct_lines(raw))


def file_acceptance(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Per statement file: distinct lines, bad lines, missing header columns, verdict.

    Columns: src_file, lines, bad_lines, missing_columns, accepted.
    """
    return acceptance_of(with_line_checks(distinct_lines(raw, CHECKED_FIELDS)), files)


def acceptance_of(checked: DataFrame, files: DataFrame) -> DataFrame:
    """File verdicts from already checked lines."""
    stats = (
        checked
        .groupBy("src_file")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(_any_bad()).alias("bad_lines"))
    )
    heads = header_check(files).select("src_file", F.col("missing").alias("missing_columns"))
    return (
        heads.join(stats, "src_file", "left")
        .select(
            "src_file",
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"),
            "missing_columns",
            ((F.size("missing_columns") == 0) & (F.coalesce("bad_lines", F.lit(0)) == 0)).alias("accepted"),
        )
    )


def file_verdicts(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Per file: missing header columns and whether it is accepted.

    A file fails when any of its lines fails; copies of a line are identical,
    so this needs no deduplication: a ``max`` of the line's failure flag per
    file is a partial aggregate over the raw lines, reading only the checked
    columns and shuffling one row per file per task.
    """
    keyed = raw.filter(F.col("src_file").isNotNull() & F.col("src_line").isNotNull())
    failing = with_line_checks(keyed).groupBy("src_file").agg(F.max(_any_bad()).alias("_bad"))
    heads = header_check(files).select("src_file", F.col("missing").alias("missing_columns"))
    return heads.join(failing, "src_file", "left").select(
        "src_file",
        "missing_columns",
        ((F.size("missing_columns") == 0) & ~F.coalesce(F.col("_bad"), F.lit(False))).alias("accepted"),
    )


def line_blocks(raw: DataFrame) -> DataFrame:
    """Deliveries, distinct lines and faults per file and block of 32,768 line numbers.

    Line numbers are marked in a bitmap, so repeated deliveries count once without
    shuffling the lines, and a file of any size is counted by many tasks.

    Columns: src_file, block, deliveries, lines, bad, and the block's first and last line number.
    """
    keyed = raw.filter(F.col("src_file").isNotNull() & F.col("src_line").isNotNull())
    return with_line_checks(keyed).groupBy("src_file", F.bitmap_bucket_number("src_line").alias("block")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("src_line"))).alias("lines"),
        F.max(_any_bad()).alias("bad"),
        F.min("src_line").alias("first"),
        F.max("src_line").alias("last"),
    )


def block_verdicts(blocks: DataFrame, files: DataFrame) -> DataFrame:
    """Per file: arrival, missing header columns and whether it is accepted, from its line blocks."""
    failing = blocks.groupBy("src_file").agg(F.max("bad").alias("_bad"))
    heads = files.select("src_file", "received_at", missing_required(header_names(F.col("header"))).alias("missing_columns"))
    passes = (F.size("missing_columns") == 0) & ~F.coalesce(F.col("_bad"), F.lit(False))
    return heads.join(failing, "src_file", "left").select("src_file", "received_at", "missing_columns", passes.alias("accepted"))


def numbered_deliveries(raw: DataFrame, blocks: DataFrame, verdicts: DataFrame, after: int = 0) -> DataFrame:
    """The clean ledger with ``transaction_id``, counted on from ``after`` in source order.

    Every delivery of a line has a row, and all of them are equal: callers pick columns
    and apply ``distinct``.  Files are ordered by arrival and name, lines by number.  Every
    block of an accepted file has a range of ids that starts where the blocks before it
    end; a line's id is its place within its block.  That is its distance from the block's
    first line, so lines stay where they are read, unless the block lacks some line numbers.
    A line gets the same id whenever a task runs again.  ``no_category`` and ``no_note``
    tell which cells were missing.
    """
    accepted = blocks.join(verdicts.filter("accepted").select("src_file", "received_at"), "src_file")
    ranges = running_total(accepted, ["received_at", "src_file", "block"], "lines", "_last")
    ranges = ranges.select(
        "src_file",
        "block",
        "first",
        (F.col("_last") - F.col("lines") + F.lit(after)).alias("_before"),
        (F.col("last") - F.col("first") >= F.col("lines")).alias("_gaps"),
    )
    cells = raw.withColumns({"no_category": F.col("category").isNull(), "no_note": F.col("note").isNull()})
    cells = cells.select(*LINE_KEY, *LEDGER_FIELDS, "no_category", "no_note", F.bitmap_bucket_number("src_line").alias("block"))

    def numbered(lines: DataFrame, place: Column) -> DataFrame:
        ident = (F.col("_before") + place).cast("bigint").alias("transaction_id")
        return lines.select(*clean_columns(), "no_category", "no_note", ident)

    whole = cells.join(checked_broadcast(ranges.filter("NOT _gaps")), ["src_file", "block"])
    broken = cells.join(checked_broadcast(ranges.filter("_gaps")), ["src_file", "block"]).distinct()
    nth = F.row_number().over(Window.partitionBy("src_file", "block").orderBy("src_line"))
    return numbered(whole, F.col("src_line") - F.col("first") + 1).unionByName(numbered(broken, nth))


def quarantined_lines(raw: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Lines of files that ``verdicts`` reject, as ``rejected_lines`` gives them."""
    rejected = verdicts.filter(~F.col("accepted")).select("src_file", "missing_columns")
    return _quarantine(checked_lines(raw.join(rejected.select("src_file"), "src_file", "left_semi")).join(rejected, "src_file"))


def accepted_lines(raw: DataFrame, files: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct raw lines of accepted files, with the file's ``received_at``.

    The verdicts come from ``file_verdicts``, so only the lines themselves
    go through the deduplicating shuffle.
    """
    verdict = file_verdicts(raw, files).filter("accepted").select("src_file")
    arrivals = files.select("src_file", "received_at").join(verdict, "src_file", "left_semi")
    return distinct_lines(raw, columns).join(arrivals, "src_file", "inner")


def clean_columns(columns: Sequence[str] = LEDGER_FIELDS) -> list[Column]:
    """Typed, trimmed ledger columns computed from raw text, after the line's key."""
    category = unicode_trim(F.col("category"))
    clean = {
        "date": parse_statement_date(F.col("date")),
        "description": unicode_trim(F.col("description")),
        "category": F.when(F.coalesce(category, F.lit("")) == F.lit(""), F.lit(UNKNOWN_CATEGORY)).otherwise(category),
        "amount": parse_amount(F.col("amount")),
        "type": norm_token(F.col("type")),
    }
    return [*map(F.col, LINE_KEY), *(clean[c].alias(c) for c in columns)]


def clean_ledger_with_arrival(raw: DataFrame, files: DataFrame) -> DataFrame:
    """The clean ledger plus ``received_at``, which orders transactions."""
    return accepted_lines(raw, files, LEDGER_FIELDS).select(*clean_columns(), "received_at")


def ledger_extract(raw: DataFrame, files: DataFrame, columns: Sequence[str] = LEDGER_FIELDS) -> DataFrame:
    """The clean typed ledger: one row per distinct line of accepted files.

    ``columns`` names the fields a caller needs; the others are never read.

    Columns: src_file, src_line, date, description, category, amount, type.
    """
    return accepted_lines(raw, files, columns).select(*clean_columns(columns))


def clean_deliveries(raw: DataFrame, files: DataFrame, columns: Sequence[str] = LEDGER_FIELDS) -> DataFrame:
    """The rows of ``ledger_extract`` with one for every delivery of a line, so that no line is shuffled."""
    accepted = materialize(file_verdicts(raw, files).filter("accepted").select("src_file"))
    return clean_lines(raw.filter(F.col("src_line").isNotNull()), accepted, columns)


def clean_lines(lines: DataFrame, accepted: DataFrame, columns: Sequence[str] = LEDGER_FIELDS) -> DataFrame:
    """``lines`` of the ``accepted`` files, typed and trimmed; repeated lines stay."""
    kept = lines.join(checked_broadcast(accepted.select("src_file")), "src_file", "left_semi")
    return kept.select(*clean_columns(columns))


def rejected_lines(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of rejected files, raw text kept, with their faults and the file's missing columns."""
    rejected = file_verdicts(raw, files).filter(~F.col("accepted")).select("src_file", "missing_columns")
    return _quarantine(checked_lines(raw).join(rejected, "src_file", "inner"))


def faulty_lines(lines: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``lines`` of files that ``verdicts`` reject, as ``rejected_lines`` gives them; repeated lines stay."""
    rejected = verdicts.filter(~F.col("accepted")).select("src_file", "missing_columns")
    return _quarantine(with_line_checks(lines.join(checked_broadcast(rejected), "src_file")))


def _quarantine(joined: DataFrame) -> DataFrame:
    """Raw text, faults and the file's missing columns of checked lines of rejected files."""
    return (
        joined
        .select(
            "src_file",
            "src_line",
            "date",
            "description",
            "category",
            "amount",
            "type",
            _faults().alias("faults"),
            "missing_columns",
        )
    )


def row_violations(raw: DataFrame) -> DataFrame:
    """One row per distinct line and failing field, with the field's raw text."""
    checked = with_line_checks(distinct_lines(raw, CHECKED_FIELDS))
    fails = F.filter(
        F.array(
            F.when(F.col("date_bad"), F.struct(F.lit("date").alias("field"), F.col("date").alias("value"))),
            F.when(F.col("amount_bad"), F.struct(F.lit("amount").alias("field"), F.col("amount").alias("value"))),
            F.when(F.col("type_bad"), F.struct(F.lit("type").alias("field"), F.col("type").alias("value"))),
        ),
        lambda x: x.isNotNull(),
    )
    return (
        checked.filter(_any_bad())
        .select("src_file", "src_line", F.inline(fails))
    )


def invalid_types(raw: DataFrame) -> DataFrame:
    """Distinct lines whose type is neither credit nor debit; null counts as invalid."""
    return (
        distinct_lines(raw)
        .filter(type_is_bad(F.col("type")))
        .select("src_file", "src_line", "date", "description", "type")
    )


def null_profile(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Null counts per raw column over accepted lines; only columns with nulls."""
    lines = accepted_lines(raw, files)
    counts = lines.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in RAW_FIELDS])
    stacked = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_count"))
                    for c in RAW_FIELDS
                ]
            )
        )
    )
    return stacked.filter(F.col("null_count") > 0)


def type_counts(clean: DataFrame) -> DataFrame:
    """Clean rows per transaction type."""
    return clean.groupBy("type").agg(F.count(F.lit(1)).alias("row_count"))


def repeated_lines(raw: DataFrame) -> DataFrame:
    """Lines delivered more than once, with the number of copies."""
    return (
        raw.groupBy(*LINE_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def repeated_entries(clean: DataFrame) -> DataFrame:
    """Equal clean entries on different lines of one file, such as double charges."""
    content = ["date", "description", "category", "amount", "type"]
    return (
        clean.groupBy("src_file", *content)
        .agg(F.count(F.lit(1)).alias("lines"), F.min("src_line").alias("first_line"))
        .filter(F.col("lines") >= 2)
        .select("src_file", "first_line", *content, "lines")
    )
