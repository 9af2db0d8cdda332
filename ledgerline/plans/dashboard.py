"""The whole dashboard for every report request in one batch.

Every output is computed for all requests together (see
``ledgerline.operators.requests``), never request by request, and can be
written as a set of Parquet tables.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import requests as rq
from ledgerline.operators import star


@dataclass
class DashboardBatch:
    """All dashboard outputs for a batch of requests."""

    ranges: DataFrame
    errors: DataFrame
    kpis: DataFrame
    kpi_display: DataFrame
    monthly: DataFrame
    monthly_long: DataFrame
    spending: DataFrame
    listing: DataFrame
    statement: DataFrame
    statement_sizes: DataFrame

    def frames(self) -> dict[str, DataFrame]:
        """The outputs that ``write`` stores; statement sizes are for the overview only."""
        return {f.name: getattr(self, f.name) for f in fields(self) if f.name != "statement_sizes"}

    def write(self, root: str, mode: str = "errorifexists") -> None:
        for name, df in self.frames().items():
            df.write.mode(mode).parquet(f"{root.rstrip('/')}/{name}")

    def overview(self) -> DataFrame:
        """One row per request: range, validity, KPIs and the size of each report."""

        def count_by(df: DataFrame, name: str) -> DataFrame:
            return df.groupBy("request_id").agg(F.count(F.lit(1)).cast("bigint").alias(name))

        out = self.ranges.join(self.kpis, "request_id", "left")
        for df, name in ((self.monthly, "months"), (self.spending, "categories")):
            out = out.join(count_by(df, name), "request_id", "left")
        out = out.join(self.statement_sizes, "request_id", "left")
        return out.select(
            "request_id",
            "start_date",
            "end_date",
            "valid",
            "income",
            "expenses",
            "savings",
            "txns",
            "no_rows",
            "zero_income",
            "negative_savings",
            *[
                F.when(F.col("valid"), F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)
                for c in ("months", "categories", "statement_rows")
            ],
        )


def dashboard_batch(fact: DataFrame, dim_cat: DataFrame, requests: DataFrame) -> DashboardBatch:
    """All outputs for ``requests`` over a fact table and its category dimension.

    Totals come from one materialized pass of daily partials; only the
    listing and the statement join facts.
    """
    named = star.fact_with_category_names(fact, dim_cat)
    ctx = rq.prepare(named)
    bounds = ctx.bounds
    ranges = rq.request_ranges(requests, bounds)
    kpis = rq.request_kpis(ctx, requests)
    monthly = rq.request_monthly(ctx, requests)
    return DashboardBatch(
        ranges=ranges,
        errors=rq.request_errors(ranges),
        kpis=kpis,
        kpi_display=rq.request_kpi_display(kpis),
        monthly=monthly,
        monthly_long=rq.request_monthly_long(monthly),
        spending=rq.request_spending(ctx, requests),
        listing=rq.request_listing(named, requests, bounds),
        statement=rq.request_statement(named, requests, bounds),
        statement_sizes=rq.statement_sizes(ctx, requests),
    )
