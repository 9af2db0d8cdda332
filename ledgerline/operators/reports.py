"""Warehouse reports: KPIs, monthly and category totals, shares and listings.

Inputs are the fact table (``date_id``, ``amount`` unsigned,
``transaction_type``) or facts with category names attached.  Every total is a
partial-then-final hash aggregate, so a hot month or category is combined
map-side.  The only windows run over aggregated rows (one per category), never
over facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import (
    CREDIT,
    DEBIT,
    TOTAL_TYPE,
    currency_text,
    debit_total,
    display_date,
    month_label,
    net,
    resum,
    signed_currency_text,
    total_expenses,
    total_income,
    year_month,
)
from ledgerline.operators.joins import checked_broadcast


def kpi_summary(fact: DataFrame) -> DataFrame:
    """All-time income, expenses, net savings and count; exactly one row."""
    return fact.agg(
        total_income().alias("total_income"),
        total_expenses().alias("total_expenses"),
        F.count(F.lit(1)).alias("total_transactions"),
    ).select(
        "total_income",
        "total_expenses",
        net("total_income", "total_expenses").alias("net_savings"),
        F.col("total_transactions").cast("bigint"),
    )


def kpis_of_totals(totals: DataFrame) -> DataFrame:
    """``kpi_summary`` from daily totals (``requests.daily_partials``)."""
    return totals.agg(
        resum("income").alias("total_income"), resum("expenses").alias("total_expenses"), F.sum("txns").alias("txns")
    ).select(
        "total_income",
        "total_expenses",
        net("total_income", "total_expenses").alias("net_savings"),
        F.coalesce("txns", F.lit(0)).cast("bigint").alias("total_transactions"),
    )


def months_of_totals(totals: DataFrame) -> DataFrame:
    """``monthly_summary`` from daily totals."""
    months = totals.groupBy(year_month("date_id").alias("month"))
    sums = months.agg(resum("income").alias("total_income"), resum("expenses").alias("total_expenses"))
    return sums.withColumn("net_savings", net("total_income", "total_expenses")).orderBy("month")


def spending_of_totals(totals: DataFrame) -> DataFrame:
    """``spending_by_category`` from daily totals."""
    return _spend_order(totals.filter("debits > 0").groupBy("category_name").agg(resum("spent").alias("total_spent")))


def monthly_totals(fact: DataFrame) -> DataFrame:
    """Income and expenses per ``yyyy-MM`` month (unordered)."""
    return fact.groupBy(year_month("date_id").alias("month")).agg(
        total_income().alias("total_income"), total_expenses().alias("total_expenses")
    )


def monthly_summary(fact: DataFrame) -> DataFrame:
    """Income, expenses and net savings per month with facts, ascending."""
    return (
        monthly_totals(fact)
        .select("month", "total_income", "total_expenses", net("total_income", "total_expenses").alias("net_savings"))
        .orderBy("month")
    )


def _spend_order(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("total_spent").desc_nulls_last(), F.col("category_name").asc())


def spending_totals(named: DataFrame) -> DataFrame:
    """Debit total per category name (unordered)."""
    return (
        named.filter(F.col("transaction_type") == F.lit(DEBIT))
        .groupBy("category_name")
        .agg(debit_total().alias("total_spent"))
    )


def spending_by_category(named: DataFrame) -> DataFrame:
    """Debit spending per category name, largest first, nulls last, ties by name."""
    return _spend_order(spending_totals(named))


def with_share(spending: DataFrame, partition: list[str] | None = None) -> DataFrame:
    """Add ``share_pct``: 100 x total over the sum of non-null totals of the partition.

    The window runs over aggregated category rows, never over facts.
    """
    w = Window.partitionBy(*(partition or []))
    total = F.sum("total_spent").over(w)
    share = F.when(total != F.lit(0), (F.col("total_spent") * F.lit(100)).cast("double") / total.cast("double"))
    return spending.withColumn("share_pct", share)


def spending_share(spending: DataFrame) -> DataFrame:
    """Each category's percentage of total debit spending, in report order."""
    return _spend_order(with_share(spending))


def date_bounds(fact: DataFrame) -> DataFrame:
    """Earliest and latest date and the first day of the earliest month; one row."""
    return fact.agg(F.min("date_id").alias("mn"), F.max("date_id").alias("mx")).select(
        "mn", "mx", F.trunc("mn", "month").alias("default_start")
    )


def monthly_labels(fact: DataFrame) -> DataFrame:
    """Monthly income and expenses with year, month and a ``Sep 2024`` label."""
    first = F.to_date(F.concat(F.col("ym"), F.lit("-01")))
    return (
        fact.groupBy(year_month("date_id").alias("ym"))
        .agg(total_income().alias("income"), total_expenses().alias("expenses"))
        .select(
            "ym",
            F.year(first).alias("yr"),
            F.month(first).alias("mo"),
            "income",
            "expenses",
            month_label(first).alias("label"),
        )
        .orderBy("ym")
    )


def unpivot_metrics(df: DataFrame, ids: list[str]) -> DataFrame:
    """Income and expenses as ``Income``/``Expenses`` metric rows; nulls kept."""
    pairs = F.array(
        F.struct(F.lit("Income").alias("metric"), F.col("income").cast(TOTAL_TYPE).alias("amount"), F.lit(0).alias("_m")),
        F.struct(F.lit("Expenses").alias("metric"), F.col("expenses").cast(TOTAL_TYPE).alias("amount"), F.lit(1).alias("_m")),
    )
    return df.select(*ids, F.inline(pairs))


def monthly_long(labels: DataFrame) -> DataFrame:
    """Two rows per month, Income then Expenses, ordered by month."""
    return (
        unpivot_metrics(labels, ["ym", "label"])
        .orderBy("ym", "_m")
        .select("ym", "label", "metric", "amount")
    )


def spending_label(name: str = "category_name", total: str = "total_spent"):
    """Name, two spaces and the total as rupee text; null when the total is null."""
    return F.when(F.col(total).isNotNull(), F.concat(F.col(name), F.lit("  "), currency_text(total)))


def spending_labels(spending: DataFrame) -> DataFrame:
    """Category spending with a ``Rent  ₹396,000`` style label, in report order."""
    return _spend_order(spending.withColumn("label", spending_label()))


def kpi_display(kpi: DataFrame) -> DataFrame:
    """KPIs as display text: rupee amounts and the count in plain digits."""
    return kpi.select(
        currency_text("total_income").alias("income_text"),
        currency_text("total_expenses").alias("expenses_text"),
        currency_text("net_savings").alias("savings_text"),
        F.col("total_transactions").cast("string").alias("txns_text"),
    )


def flag_columns(income: str, savings: str, txns: str) -> list:
    """No rows, zero income and negative savings; a null value makes its flag false."""
    has_rows = F.col(txns) > F.lit(0)
    return [
        (F.col(txns) == F.lit(0)).alias("no_rows"),
        F.coalesce(has_rows & (F.col(income) == F.lit(0)), F.lit(False)).alias("zero_income"),
        F.coalesce(has_rows & (F.col(savings) < F.lit(0)), F.lit(False)).alias("negative_savings"),
    ]


def kpi_flags(kpi: DataFrame) -> DataFrame:
    """The dashboard's three warnings for the whole ledger."""
    return kpi.select(*flag_columns("total_income", "net_savings", "total_transactions"))


def listing_columns() -> list:
    return [
        "transaction_id",
        display_date("date_id").alias("Date"),
        F.col("description").alias("Description"),
        F.col("category_name").alias("Category"),
        F.col("transaction_type").alias("Type"),
        F.col("amount").alias("Amount"),
    ]


def transaction_listing(named: DataFrame) -> DataFrame:
    """All transactions with display dates, newest first, ties by id."""
    return named.orderBy(F.col("date_id").desc(), F.col("transaction_id").asc()).select(*listing_columns())


def statement_columns(prefix: list[str] | None = None) -> list:
    return [
        *(prefix or []),
        "transaction_id",
        "Date",
        "Description",
        "Category",
        signed_currency_text("Amount", "Type").alias("Amount"),
    ]


def transaction_statement(named: DataFrame) -> DataFrame:
    """All transactions as a statement with signed rupee amounts, newest first."""
    listing = named.select("date_id", *listing_columns())
    return listing.orderBy(F.col("date_id").desc(), F.col("transaction_id").asc()).select(*statement_columns())


def expense_categories(dim_cat: DataFrame) -> DataFrame:
    """Expense category names in code-point order: the spending report's default."""
    return dim_cat.filter(F.col("category_type") == F.lit("expense")).select("category_name").orderBy("category_name")


def quarterly_summary(fact: DataFrame, dim_dt: DataFrame) -> DataFrame:
    """Income, expenses and net per (year, quarter) through the date dimension.

    The date dimension holds at most one row per calendar day, so it is a
    bounded broadcast side.
    """
    return (
        fact.join(checked_broadcast(dim_dt.select("date_id", "year", "quarter")), "date_id", "inner")
        .groupBy("year", "quarter")
        .agg(total_income().alias("total_income"), total_expenses().alias("total_expenses"))
        .select("year", "quarter", "total_income", "total_expenses", net("total_income", "total_expenses").alias("net_savings"))
        .orderBy("year", "quarter")
    )


def monthly_category_spend(named: DataFrame) -> DataFrame:
    """Debit spending per month and category name."""
    return (
        named.filter(F.col("transaction_type") == F.lit(DEBIT))
        .groupBy(year_month("date_id").alias("month"), "category_name")
        .agg(debit_total().alias("total_spent"))
        .orderBy("month", "category_name")
    )


def category_spend_percentiles(named: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of debit amounts per category, exact counts.

    ``percentile_approx`` keeps a mergeable sketch per category, so the
    aggregate is partial and final like a sum; its rank error is at most
    ``1/accuracy`` of the count.
    """
    debits = named.filter((F.col("transaction_type") == F.lit(DEBIT)) & F.col("amount").isNotNull())
    return (
        debits.groupBy("category_name")
        .agg(
            F.count("amount").alias("debit_count"),
            F.percentile_approx("amount", [0.5, 0.9], accuracy).alias("_p"),
        )
        .select(
            "category_name",
            F.col("debit_count").cast("bigint"),
            F.col("_p")[0].cast("decimal(12,2)").alias("p50"),
            F.col("_p")[1].cast("decimal(12,2)").alias("p90"),
        )
    )


def default_dashboard_spending(named: DataFrame) -> DataFrame:
    """Opening spending view: debits in expense-type categories, with shares.

    The default range runs from the first day of the earliest month to the
    latest date, which holds every fact, so no date filter is needed.
    """
    spend = spending_totals(named.filter(F.col("category_type") == F.lit("expense")))
    return _spend_order(with_share(spend)).select("category_name", "total_spent", "share_pct")


def control_totals(fact: DataFrame) -> DataFrame:
    """Row count, income, expenses and net; sums over no values are 0."""
    zero = F.lit(0).cast(TOTAL_TYPE)
    inc = F.sum(F.when(F.col("transaction_type") == F.lit(CREDIT), F.col("amount")))
    exp = F.sum(F.when(F.col("transaction_type") == F.lit(DEBIT), F.col("amount")))
    return fact.agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.coalesce(inc.cast(TOTAL_TYPE), zero).alias("total_income"),
        F.coalesce(exp.cast(TOTAL_TYPE), zero).alias("total_expenses"),
    ).select("row_count", "total_income", "total_expenses", net("total_income", "total_expenses").alias("net"))


def month_arrivals(clean_with_arrival: DataFrame) -> DataFrame:
    """Per transaction month: clean rows, files holding them and their arrival span."""
    return (
        clean_with_arrival.groupBy(year_month("date").alias("ym"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("row_count"),
            F.countDistinct("src_file").cast("bigint").alias("files"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .orderBy("ym")
    )


def savings_rate(fact: DataFrame) -> DataFrame:
    """Per month: net savings as a percentage of income, and the year-to-date rate.

    The running totals are windows over monthly rows of one year (at most
    twelve rows per window), never over facts.  A rate is null when its
    income is null or zero.
    """
    monthly = monthly_totals(fact).withColumn("year", F.substring("month", 1, 4).cast("int"))
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ytd_income = F.sum("total_income").over(ytd)
    ytd_expenses = F.sum("total_expenses").over(ytd)

    def pct(num, den):
        return F.when(den != F.lit(0), (num * F.lit(100)).cast("double") / den.cast("double"))

    return (
        monthly.select(
            "month",
            "total_income",
            "total_expenses",
            net("total_income", "total_expenses").alias("net_savings"),
            pct(F.col("total_income") - F.col("total_expenses"), F.col("total_income")).alias("savings_rate_pct"),
            pct(ytd_income - ytd_expenses, ytd_income).alias("ytd_savings_rate_pct"),
        )
        .orderBy("month")
    )


def category_month_change(named: DataFrame) -> DataFrame:
    """Per category and month with debits: spending, the previous month's and the change.

    ``prev_month`` is the category's previous month with debits (months
    without debits are skipped); the window runs over one category's monthly
    rows, bounded by the number of months.
    """
    monthly = monthly_category_spend(named)
    w = Window.partitionBy("category_name").orderBy("month")
    prev = F.lag("total_spent").over(w)
    return (
        monthly.select(
            "category_name",
            "month",
            "total_spent",
            F.lag("month").over(w).alias("prev_month"),
            prev.alias("prev_spent"),
            (F.col("total_spent") - prev).cast(TOTAL_TYPE).alias("change"),
        )
        .orderBy("category_name", "month")
    )


def spending_trend(named: DataFrame, rise: float = 0.25) -> DataFrame:
    """Per category and month with debits: spending against the previous three months.

    ``prev3_avg`` averages the category's debit totals over the three
    calendar months before, or as many of them as the ledger covers (a month
    without debits counts as zero, null totals are skipped); it is null in the
    ledger's first month.  ``rising`` flags a month whose total exceeds that
    average by more than ``rise`` (a share, 0.25 = 25%).  The range window
    runs over one category's monthly rows, bounded by the number of months.
    """
    monthly = monthly_category_spend(named).withColumn(
        "_m", F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    )
    w = Window.partitionBy("category_name").orderBy("_m").rangeBetween(-3, -1)
    prev = F.coalesce(F.sum("total_spent").over(w), F.lit(0))
    began = named.agg(F.min("date_id").alias("_began"))  # one row
    months = F.least(F.lit(3), F.col("_m") - F.year("_began") * 12 - F.month("_began"))
    avg3 = F.when(months > 0, prev / months).cast("decimal(24,4)")
    return (
        monthly.crossJoin(F.broadcast(began)).select(
            "category_name",
            "month",
            "total_spent",
            avg3.alias("prev3_avg"),
            F.coalesce(
                (avg3 > F.lit(0)) & (F.col("total_spent") > avg3 * F.lit(1 + rise)), F.lit(False)
            ).alias("rising"),
        )
        .orderBy("category_name", "month")
    )
