"""Dashboard reports for many report requests at once.

A request names a date range (null ends default to the data's bounds), a
category list for the spending report and two statement filters.  Answering
thousands of requests by rescanning facts per request would cost requests x
facts.  Instead the facts are aggregated once into partial totals per day and
category (``prepare``), and each request's range, clipped to the data's
bounds, is split into whole months plus the days of its partial edge months
(at most 62 days).  Those segments are joined by equality to daily and monthly
totals re-summed from the partials; both are bounded by the calendar span of
the data, not by the number of facts, so they are broadcast after that bound
is checked.
Partial totals add up under the warehouse's null rules (see
``ledgerline.functions.aggregates``), so the results are exact.

Listings are one row per request and fact by definition; they join facts to
the days each request covers, broadcasting the request-day side only when its
computed size is under the limit, otherwise shuffling both sides on the date
(adaptive execution splits a hot date).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import (
    CREDIT,
    DEBIT,
    TOTAL_TYPE,
    currency_text,
    expense_term,
    income_term,
    month_label,
    net,
    resum,
    year_month,
)
from ledgerline.operators.joins import broadcast_limit
from ledgerline.operators.reports import flag_columns, listing_columns, spending_label, statement_columns
from ledgerline.session import materialize


ALL = "All"


@dataclass(frozen=True)
class Bounds:
    """Earliest and latest fact dates; both None when there are no facts."""

    mn: dt.date | None
    mx: dt.date | None

    @property
    def default_start(self) -> dt.date | None:
        return self.mn.replace(day=1) if self.mn else None

    @property
    def days(self) -> int:
        return (self.mx - self.mn).days + 1 if self.mn and self.mx else 0


def collect_bounds(fact: DataFrame) -> Bounds:
    """The one-row min/max aggregate of the fact dates, brought to the driver."""
    row = fact.agg(F.min("date_id").alias("mn"), F.max("date_id").alias("mx")).first()
    return Bounds(row["mn"], row["mx"])


def daily_partials(facts: DataFrame) -> DataFrame:
    """Partial totals per day and category: the only pass over facts the reports need.

    One row per (date, category name, category type) with income, expenses,
    fact count, debit spending, and debit and credit counts.  Its size is bounded by days
    times categories, not by facts, and every range total is a sum of these
    partials.
    """
    debit = F.col("transaction_type") == F.lit(DEBIT)
    return facts.groupBy("date_id", "category_name", "category_type").agg(
        F.sum(income_term()).alias("income"),
        F.sum(expense_term()).alias("expenses"),
        F.count(F.lit(1)).alias("txns"),
        F.sum(F.when(debit, F.col("amount"))).alias("spent"),
        F.count_if(debit).alias("debits"),
        F.count_if(F.col("transaction_type") == F.lit(CREDIT)).alias("credits"),
    )


def named_totals(facts: DataFrame) -> DataFrame:
    """Daily partials of stored facts per category name, without its type and the credit count."""
    return daily_partials(facts.withColumn("category_type", F.lit(None).cast("string"))).drop("category_type", "credits")


def add_totals(totals: DataFrame) -> DataFrame:
    """Daily partials of several loads added up."""
    sums = [F.sum(c).cast(totals.schema[c].dataType).alias(c) for c in ("income", "expenses", "txns", "spent", "debits")]
    return totals.groupBy("date_id", "category_name").agg(*sums)


@dataclass
class RequestContext:
    """Materialized daily partials of the facts and the facts' date bounds."""

    partials: DataFrame
    bounds: Bounds


def prepare(facts: DataFrame) -> RequestContext:
    """Aggregate facts once into daily partials, stored in the checkpoint folder."""
    partials = materialize(daily_partials(facts))
    return RequestContext(partials, collect_bounds(partials))


def _lit_date(d: dt.date | None) -> Column:
    return F.lit(d).cast("date")


def _resolved(requests: DataFrame, bounds: Bounds) -> DataFrame:
    """Requests with null range ends replaced by the data's defaults and a validity flag."""
    start = F.coalesce(F.col("start_date"), _lit_date(bounds.default_start))
    end = F.coalesce(F.col("end_date"), _lit_date(bounds.mx))
    return requests.withColumns({"start_date": start, "end_date": end}).withColumn(
        "valid", F.coalesce(F.col("start_date") <= F.col("end_date"), F.lit(False))
    )


def request_ranges(requests: DataFrame, bounds: Bounds) -> DataFrame:
    """Resolve each request's range; ``valid`` when start is not after end."""
    return _resolved(requests, bounds).select("request_id", "start_date", "end_date", "valid")


def request_errors(ranges: DataFrame) -> DataFrame:
    """Invalid requests with an error message, for reporting back to the caller."""
    return ranges.filter(~F.col("valid")).select(
        "request_id",
        F.concat(
            F.lit("start date "),
            F.coalesce(F.col("start_date").cast("string"), F.lit("null")),
            F.lit(" is after end date "),
            F.coalesce(F.col("end_date").cast("string"), F.lit("null")),
        ).alias("error"),
    )


def _valid_requests(requests: DataFrame, bounds: Bounds) -> DataFrame:
    """Valid requests with their range clipped to the data (``lo``..``hi``)."""
    return (
        _resolved(requests, bounds)
        .filter("valid")
        .withColumns(
            {
                "lo": F.greatest(F.col("start_date"), _lit_date(bounds.mn)),
                "hi": F.least(F.col("end_date"), _lit_date(bounds.mx)),
            }
        )
    )


def _segments(valid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split clipped ranges into whole months and the days of partial months.

    Returns (month segments: request_id, ym) and (day segments: request_id, date_id).
    """
    clipped = valid.filter(F.col("lo") <= F.col("hi"))
    months = clipped.select(
        "request_id",
        "lo",
        "hi",
        F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("interval 1 month"))).alias("m"),
    )
    whole = (F.col("m") >= F.col("lo")) & (F.last_day("m") <= F.col("hi"))
    whole_months = months.filter(whole).select("request_id", year_month("m").alias("ym"))
    edge_days = months.filter(~whole).select(
        "request_id",
        F.explode(F.sequence(F.greatest("m", "lo"), F.least(F.last_day("m"), F.col("hi")))).alias("date_id"),
    )
    return whole_months, edge_days


def _bounded(df: DataFrame, rows_bound: int) -> DataFrame:
    """Broadcast a calendar-keyed aggregate whose row count is at most ``rows_bound``."""
    return F.broadcast(df) if rows_bound <= broadcast_limit(df) else df


def _resummed() -> list[Column]:
    return [resum("income").alias("income"), resum("expenses").alias("expenses"), F.sum("txns").alias("txns")]


def _segment_totals(ctx: RequestContext, valid: DataFrame) -> DataFrame:
    """Per request and month, partial income, expenses and counts of its segments."""
    bounds = ctx.bounds
    whole_months, edge_days = _segments(valid)
    daily = ctx.partials.groupBy("date_id").agg(*_resummed()).withColumn("ym", year_month("date_id"))
    monthly = ctx.partials.groupBy(year_month("date_id").alias("ym")).agg(*_resummed())
    months_bound = bounds.days // 28 + 2
    from_months = whole_months.join(_bounded(monthly, months_bound), "ym", "inner")
    from_days = edge_days.join(_bounded(daily, bounds.days), "date_id", "inner").drop("date_id")
    return from_months.unionByName(from_days)


def running_days(ctx: RequestContext) -> DataFrame:
    """Totals of all facts up to and including each day, from the day before the first fact to the last.

    The totals of any range are the difference of two such rows.  Every calendar day has
    a row, so that ranges may start and end on days without facts.  ``n_income`` and
    ``n_expenses`` count the days whose total isn't null: a sum is null without any.
    The window runs over days, whose number the calendar bounds.
    """
    span = ctx.partials.agg(F.date_sub(F.min("date_id"), 1).alias("lo"), F.max("date_id").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date_id"))
    daily = ctx.partials.groupBy("date_id").agg(*_resummed())
    upto = Window.orderBy("date_id").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(daily, "date_id", "left").select(
        "date_id",
        *[F.coalesce(F.sum(c).over(upto), F.lit(0)).cast(TOTAL_TYPE).alias(c) for c in ("income", "expenses")],
        *[F.count(c).over(upto).alias(f"n_{c}") for c in ("income", "expenses")],
        F.coalesce(F.sum("txns").over(upto), F.lit(0)).cast("bigint").alias("txns"),
    )


def with_range_totals(ranges: DataFrame, ctx: RequestContext, days: DataFrame, start: str, end: str, prefix: str = "") -> DataFrame:
    """``ranges`` with income, expenses, savings and txns between two of its dates: two lookups each."""
    b = ctx.bounds
    before_all = b.mn - dt.timedelta(days=1) if b.mn else None

    def lookup(side: str) -> DataFrame:
        return _bounded(days.select(*[F.col(c).alias(f"_{side}_{c}") for c in days.columns]), b.days + 1)

    def within(day: Column) -> Column:
        return F.greatest(F.least(day, _lit_date(b.mx)), _lit_date(before_all))

    found = ranges.join(lookup("to"), within(F.col(end)) == F.col("_to_date_id"), "left").join(
        lookup("from"), within(F.date_sub(start, 1)) == F.col("_from_date_id"), "left"
    )

    def difference(c: str) -> Column:
        return F.col(f"_to_{c}") - F.col(f"_from_{c}")

    sums = {f"{prefix}{c}": F.when(difference(f"n_{c}") > 0, difference(c)).cast(TOTAL_TYPE) for c in ("income", "expenses")}
    return (
        found.withColumns(sums | {f"{prefix}txns": F.coalesce(difference("txns"), F.lit(0)).cast("bigint")})
        .withColumn(f"{prefix}savings", net(f"{prefix}income", f"{prefix}expenses"))
        .select(*ranges.columns, *[prefix + c for c in ("income", "expenses", "savings", "txns")])
    )


def request_kpis(ctx: RequestContext, requests: DataFrame) -> DataFrame:
    """Income, expenses, savings, count and flags for each valid request's range."""
    valid = _resolved(requests, ctx.bounds).filter("valid").select("request_id", "start_date", "end_date")
    return (
        with_range_totals(valid, ctx, running_days(ctx), "start_date", "end_date")
        .drop("start_date", "end_date")
        .select("*", *flag_columns("income", "savings", "txns"))
    )


def request_previous_period(ctx: RequestContext, requests: DataFrame) -> DataFrame:
    """Each valid request's KPIs beside those of the equally long period just before its range."""
    valid = _resolved(requests, ctx.bounds).filter("valid").select(
        "request_id",
        "start_date",
        "end_date",
        F.expr("date_sub(start_date, datediff(end_date, start_date) + 1)").alias("prev_start"),
        F.date_sub("start_date", 1).alias("prev_end"),
    )
    days = materialize(running_days(ctx))
    both = with_range_totals(valid, ctx, days, "start_date", "end_date")
    both = with_range_totals(both, ctx, days, "prev_start", "prev_end", "prev_")

    def change(c: str) -> Column:
        rise = (F.col(c) - F.col(f"prev_{c}")).cast("double") * 100
        return F.when(F.col(f"prev_{c}") != 0, rise / F.col(f"prev_{c}").cast("double")).alias(f"{c}_change_pct")

    return both.drop("start_date", "end_date", "prev_start", "prev_end").select("*", change("income"), change("expenses"))


def request_kpi_display(kpis: DataFrame) -> DataFrame:
    """KPI card text for requests with facts in range."""
    return kpis.filter(F.col("txns") > 0).select(
        "request_id",
        currency_text("income").alias("income_text"),
        currency_text("expenses").alias("expenses_text"),
        currency_text("savings").alias("savings_text"),
        F.col("txns").cast("string").alias("txns_text"),
    )


def request_monthly(ctx: RequestContext, requests: DataFrame) -> DataFrame:
    """Monthly income and expenses within each valid request's range, with labels."""
    valid = _valid_requests(requests, ctx.bounds)
    first = F.to_date(F.concat(F.col("ym"), F.lit("-01")))
    return (
        _segment_totals(ctx, valid)
        .groupBy("request_id", "ym")
        .agg(*_resummed())
        .filter(F.col("txns") > 0)
        .select(
            "request_id",
            "ym",
            F.year(first).alias("yr"),
            F.month(first).alias("mo"),
            "income",
            "expenses",
            month_label(first).alias("label"),
        )
        .orderBy("request_id", "ym")
    )


def request_monthly_long(monthly: DataFrame) -> DataFrame:
    """Per request and month, Income and Expenses metric rows; nulls kept."""
    pairs = F.array(
        F.struct(F.lit("Income").alias("metric"), F.col("income").cast(TOTAL_TYPE).alias("amount"), F.lit(0).alias("_m")),
        F.struct(F.lit("Expenses").alias("metric"), F.col("expenses").cast(TOTAL_TYPE).alias("amount"), F.lit(1).alias("_m")),
    )
    return (
        monthly.select("request_id", "ym", "label", F.inline(pairs))
        .orderBy("request_id", "ym", "_m")
        .select("request_id", "ym", "label", "metric", "amount")
    )


def _category_kept() -> Column:
    """The request's category list: null keeps expense categories, empty keeps all."""
    cats = F.col("categories")
    return (
        F.when(cats.isNull(), F.col("category_type") == F.lit("expense"))
        .when(F.size(cats) == 0, F.lit(True))
        .otherwise(F.array_contains(cats, F.col("category_name")))
    )


def request_spending(ctx: RequestContext, requests: DataFrame) -> DataFrame:
    """Debit spending per category within each valid request's range and list, with share and label."""
    valid = _valid_requests(requests, ctx.bounds)
    whole_months, edge_days = _segments(valid)
    keys = ["category_name", "category_type"]
    debits = ctx.partials.filter(F.col("debits") > 0)
    daily = debits.select("date_id", *keys, "spent", F.col("debits").alias("n"))
    monthly = debits.groupBy(year_month("date_id").alias("ym"), *keys).agg(
        F.sum("spent").alias("spent"), F.sum("debits").alias("n")
    )
    segs = whole_months.join(monthly, "ym").unionByName(
        edge_days.join(daily, "date_id").drop("date_id").withColumn("ym", F.lit(None).cast("string")),
    )
    cats = valid.select("request_id", "categories")
    totals = (
        segs.join(cats, "request_id")
        .filter(_category_kept())
        .groupBy("request_id", "category_name")
        .agg(resum("spent").alias("total_spent"), F.sum("n").alias("n"))
        .filter(F.col("n") > 0)
    )
    w = Window.partitionBy("request_id")
    total = F.sum("total_spent").over(w)
    share = F.when(total != F.lit(0), (F.col("total_spent") * F.lit(100)).cast("double") / total.cast("double"))
    return (
        totals.select(
            "request_id",
            "category_name",
            "total_spent",
            share.alias("share_pct"),
            spending_label().alias("label"),
        )
        .orderBy("request_id", F.col("total_spent").desc_nulls_last(), "category_name")
    )


def request_days(requests: DataFrame, bounds: Bounds) -> DataFrame:
    """Every (request, day) a valid request covers within the data's bounds."""
    valid = _valid_requests(requests, bounds).filter(F.col("lo") <= F.col("hi"))
    return valid.select(
        "request_id", "category_choice", "type_choice", F.explode(F.sequence("lo", "hi")).alias("date_id")
    )


def _request_day_rows(requests: DataFrame, bounds: Bounds) -> int:
    """Exact size of ``request_days``, from one aggregate over the requests."""
    valid = _valid_requests(requests, bounds).filter(F.col("lo") <= F.col("hi"))
    n = valid.agg(F.sum(F.datediff("hi", "lo") + 1).alias("n")).first()["n"]
    return int(n or 0)


def requests_by_fact(facts: DataFrame, requests: DataFrame, bounds: Bounds) -> DataFrame:
    """Facts joined to every valid request whose range holds their date.

    Spark estimates the request-day side by the size of the requests, not of the days
    they cover, and would broadcast any number of days.  So the join is named here.
    """
    days = request_days(requests, bounds)
    small = _request_day_rows(requests, bounds) <= broadcast_limit(days)
    return facts.join(days.hint("broadcast" if small else "merge"), "date_id", "inner")


def request_transactions(fact: DataFrame, requests: DataFrame, bounds: Bounds) -> DataFrame:
    """One row per valid request and fact in its range."""
    return requests_by_fact(fact.select("transaction_id", "date_id"), requests, bounds).select(
        "request_id", "transaction_id"
    )


def _listing(named: DataFrame, requests: DataFrame, bounds: Bounds) -> DataFrame:
    return requests_by_fact(named, requests, bounds).select(
        "request_id", "date_id", "category_choice", "type_choice", *listing_columns()
    )


def _listing_order(df: DataFrame) -> DataFrame:
    return df.orderBy("request_id", F.col("date_id").desc(), "transaction_id")


def request_listing(named: DataFrame, requests: DataFrame, bounds: Bounds) -> DataFrame:
    """Transactions in each valid request's range, newest first within a request."""
    return _listing_order(_listing(named, requests, bounds)).select(
        "request_id", "transaction_id", "Date", "Description", "Category", "Type", "Amount"
    )


def request_statement(named: DataFrame, requests: DataFrame, bounds: Bounds) -> DataFrame:
    """The listing narrowed by each request's category and type choice, with signed amounts."""
    cat_ok = (F.col("category_choice") == F.lit(ALL)) | (F.col("category_choice") == F.col("Category"))
    type_ok = (
        (F.col("type_choice") == F.lit(ALL))
        | ((F.col("type_choice") == F.lit("Income")) & (F.col("Type") == F.lit("credit")))
        | ((F.col("type_choice") == F.lit("Expenses")) & (F.col("Type") == F.lit("debit")))
    )
    kept = _listing(named, requests, bounds).filter(cat_ok & type_ok)
    return _listing_order(kept).select(*statement_columns(["request_id"]))


def statement_sizes(ctx: RequestContext, requests: DataFrame) -> DataFrame:
    """The number of rows of each valid request's statement, without listing them.

    Rows are counted per day or month and category from the daily partials, once more
    over all categories, so each segment of a request looks up a single count.
    Requests with an empty statement have no row.
    """
    valid = _valid_requests(requests, ctx.bounds)
    whole_months, edge_days = _segments(valid)
    counts = ["txns", "credits", "debits"]
    named = ctx.partials.select("date_id", F.col("category_name").alias("category_choice"), *counts)
    each = named.filter(F.col("category_choice") != ALL).unionByName(named.withColumn("category_choice", F.lit(ALL)))

    def per(period: Column) -> DataFrame:
        return each.groupBy(period, "category_choice").agg(*[F.sum(c).alias(c) for c in counts])

    choices = valid.select("request_id", "category_choice", "type_choice")
    found = [
        segments.join(choices, "request_id").join(per(period), [key, "category_choice"]).drop(key)
        for segments, key, period in (
            (whole_months, "ym", year_month("date_id").alias("ym")),
            (edge_days, "date_id", F.col("date_id")),
        )
    ]
    kind = F.col("type_choice")
    rows = F.when(kind == ALL, F.col("txns")).when(kind == "Income", F.col("credits")).when(kind == "Expenses", F.col("debits"))
    sizes = found[0].unionByName(found[1]).groupBy("request_id").agg(F.sum(rows).cast("bigint").alias("statement_rows"))
    return sizes.filter("statement_rows > 0")
