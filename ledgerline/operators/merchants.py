"""Merchants read from free-text descriptions, and reports per merchant.

Banks put payment references around a merchant's name.  Without them, and in lower
case, all charges of one merchant have one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import DEBIT, debit_total, unicode_trim, year_month
from ledgerline.functions.text import WHITE_SPACE
from ledgerline.operators.joins import checked_broadcast
from ledgerline.schemas import UNKNOWN_CATEGORY
from ledgerline.session import materialize

UNKNOWN_MERCHANT = "Unknown"

_LEADING_REFERENCE = r"^(upi/[0-9]+/|neft-[0-9]+-)"
_TRAILING_REFERENCE = rf"(?<=[{WHITE_SPACE}])(#[0-9]+|ref [0-9]+)\z"


def merchant(description: Column | str) -> Column:
    """The merchant of a description: lower case, without references, or ``Unknown`` when nothing remains."""
    text = F.lower(description)
    for reference in (_LEADING_REFERENCE, _TRAILING_REFERENCE):
        text = F.regexp_replace(text, reference, "")
    name = unicode_trim(text)
    return F.when(name != "", name).otherwise(F.lit(UNKNOWN_MERCHANT))


def merchant_spending(clean: DataFrame) -> DataFrame:
    """Debits per merchant: number, total and first and last date, largest total first."""
    return (
        clean.filter(F.col("type") == DEBIT)
        .groupBy(merchant("description").alias("merchant"))
        .agg(
            F.count(F.lit(1)).alias("charges"),
            F.sum(F.abs("amount")).cast("decimal(22,2)").alias("total_spent"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .orderBy(F.col("total_spent").desc_nulls_last(), "merchant")
    )


def recurring_payments(clean: DataFrame, least_months: int = 3) -> DataFrame:
    """Unbroken runs of months in which a merchant has exactly one payment of a type.

    Busy months are aggregated away first, so the window that finds the runs sees one
    row per merchant, type and month, however many payments a merchant has.
    """
    month = F.year("date") * 12 + F.month("date")
    payer = ["merchant", "transaction_type"]
    months = (
        clean.select(merchant("description").alias("merchant"), F.col("type").alias("transaction_type"), month.alias("month"), "date", F.abs("amount").alias("amount"))
        .filter(F.col("merchant") != UNKNOWN_MERCHANT)
        .groupBy(*payer, "month")
        .agg(F.count(F.lit(1)).alias("n"), F.max("amount").alias("amount"), F.max("date").alias("date"))
        .filter("n = 1")
    )
    # Months in a row keep the same distance to their place in the order.
    run = F.col("month") - F.row_number().over(Window.partitionBy(*payer).orderBy("month"))
    return (
        months.withColumn("run", run)
        .groupBy(*payer, "run")
        .agg(
            year_month(F.min("date")).alias("first_month"),
            year_month(F.max("date")).alias("last_month"),
            F.count(F.lit(1)).alias("months"),
            F.min_by("amount", "month").cast("decimal(12,2)").alias("first_amount"),
            F.max_by("amount", "month").cast("decimal(12,2)").alias("last_amount"),
            debit_total().alias("total"),
        )
        .filter(F.col("months") >= least_months)
        .drop("run")
    )


def usual_categories(named: DataFrame) -> DataFrame:
    """Each merchant's most frequent category, its number of rows (``votes``) and that of all with one (``known_rows``).

    Ties go to the first name in code-point order.  Votes are counted per merchant and
    category first, so a merchant with very many rows costs one small group.
    """
    votes = (
        named.filter((F.col("category") != UNKNOWN_CATEGORY) & (F.col("merchant") != UNKNOWN_MERCHANT))
        .groupBy("merchant", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = votes.groupBy("merchant").agg(
        F.min(F.struct((-F.col("n")).alias("fewer"), "category")).alias("first"), F.sum("n").alias("known_rows")
    )
    return best.select("merchant", "first.category", (-F.col("first.fewer")).alias("votes"), "known_rows")


def category_suggestions(clean: DataFrame) -> DataFrame:
    """For every row without a category, the one that its merchant's other rows mostly have."""
    named = clean.select("src_file", "src_line", "category", merchant("description").alias("merchant"))
    best = usual_categories(named).withColumnRenamed("category", "suggestion")
    return (
        named.filter(F.col("category") == UNKNOWN_CATEGORY)
        .join(best, "merchant", "left")
        .select(
            "src_file",
            "src_line",
            "merchant",
            "suggestion",
            *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("votes", "known_rows")),
        )
    )


def charges_in_other_files(clean: DataFrame, days: int = 3) -> DataFrame:
    """Debits that other files list too: same description and amount, at most ``days`` apart.

    ``clean`` is read twice; a line may be delivered in it several times.  Charges that
    only one file has are left out first, by a hash of description and amount: most carry
    a payment reference of their own.  The others are counted per file and day, and the counts of nearby days are added up:
    those of all files less those of the own one.  No pairs are formed, so a description
    with millions of charges costs no more than its days.
    """
    charge = ["description", "amount"]
    listed = clean.filter((F.col("type") == DEBIT) & F.col("amount").isNotNull() & (F.col("description") != "")).select(
        "src_file", "src_line", "date", "description", F.abs("amount").cast("decimal(12,2)").alias("amount")
    )
    listed = listed.withColumn("_charge", F.xxhash64(*charge))
    spread = listed.groupBy("_charge").agg(F.min("src_file").alias("lo"), F.max("src_file").alias("hi")).filter("lo <> hi")
    spread = checked_broadcast(materialize(spread.select("_charge")))
    debits = materialize(listed.join(spread, "_charge", "left_semi").drop("_charge").distinct())
    counts = debits.groupBy(*charge, "src_file", "date").agg(F.count(F.lit(1)).alias("n"))

    def nearby(*keys: str) -> Column:
        return F.sum("n").over(Window.partitionBy(*keys).orderBy(F.unix_date("date")).rangeBetween(-days, days))

    everywhere = counts.groupBy(*charge, "date").agg(F.sum("n").alias("n")).withColumn("n_all", nearby(*charge)).drop("n")
    own = counts.withColumn("n_own", nearby(*charge, "src_file")).drop("n")
    found = own.join(everywhere, [*charge, "date"]).filter("n_all > n_own")
    return debits.join(found, [*charge, "src_file", "date"]).select(
        "src_file", "src_line", "date", *charge, (F.col("n_all") - F.col("n_own")).cast("bigint").alias("matches")
    )
