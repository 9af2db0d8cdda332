"""Tidying the categories of a loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.joins import checked_broadcast
from ledgerline.operators.merchants import merchant, usual_categories
from ledgerline.plans.warehouse import Warehouse, replace_facts
from ledgerline.schemas import UNKNOWN_CATEGORY
from ledgerline.session import materialize, scratch_scope


def master_spellings(names: DataFrame, master: DataFrame) -> DataFrame:
    """``category_name`` and ``spelling``: names that differ from one in the master only in letter case.

    Of several names in the master, the first in code-point order counts.
    """
    lower = F.lower("category_name")
    spellings = master.groupBy(lower.alias("lower")).agg(F.min("category_name").alias("spelling"))
    others = names.filter(F.col("category_name") != UNKNOWN_CATEGORY).join(master, "category_name", "left_anti")
    return others.select("category_name", lower.alias("lower")).join(spellings, "lower").select("category_name", "spelling")


def tidy_categories(wh: Warehouse, master: DataFrame) -> None:
    """Spell the stored facts' categories as the master does, and file those without one.

    A fact in ``Unknown`` goes to the category that most other facts of its merchant have
    once all are spelled alike; it stays where no such fact exists.  Ids, dates and amounts
    don't change.  The new version is checked before it is published; where nothing is to
    be changed, none is written.
    """
    with scratch_scope(wh.spark, "cleanup"):
        spellings = materialize(master_spellings(wh.table("dim_category").select("category_name"), master))
        facts = wh.facts().join(checked_broadcast(spellings), "category_name", "left")
        facts = facts.withColumn("category_name", F.coalesce("spelling", "category_name")).drop("spelling")
        missing = F.col("category_name") == UNKNOWN_CATEGORY

        # Only merchants with facts in Unknown are looked up, and only those facts are joined.
        unfiled = facts.filter(missing).withColumn("merchant", merchant("description"))
        usual = usual_categories(facts.select(merchant("description").alias("merchant"), F.col("category_name").alias("category")))
        wanted = materialize(unfiled.select("merchant").distinct())
        usual = materialize(usual.join(wanted, "merchant", "left_semi").select("merchant", "category"))
        if spellings.isEmpty() and usual.isEmpty():
            return
        filed = unfiled.join(checked_broadcast(usual), "merchant", "left").withColumn(
            "category_name", F.coalesce("category", "category_name")
        )
        replace_facts(wh, facts.filter(~missing).unionByName(filed.drop("merchant", "category")), master)
