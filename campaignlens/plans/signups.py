"""The campaign roster from hand-typed sign-up forms.

A form names a manager by account and name, both typed by hand. The manager meant is the one
whose account and name take the fewest slips to reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.config import DEFAULT, CampaignConfig
from campaignlens.operators.similar_text import near_records, without_white_space
from campaignlens.plans.base import active_banks
from campaignlens.sources.tables import CampaignTables


def signup_matches(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """For every form the nearest manager by account and name, at most two slips away in all.

    ``verdict`` is 'exact', 'corrected', 'ambiguous' (several managers equally near, no
    ``manager_id``) or 'unmatched'. White space does not count as a slip, case does."""

    def typed(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("id", without_white_space("account").alias("account"), without_white_space(name).alias("name"))

    forms, managers = typed(tables.signups, "manager_name"), typed(tables.managers, "user_name")
    filled = "account <> '' and name <> ''"
    # Managers who share account and name are counted, not compared one by one.
    people = managers.where(filled).groupBy("account", "name").agg(F.count(F.lit(1)).alias("managers"), F.min("id").alias("manager_id"))
    near = near_records(forms.where(filled).select("account", "name").distinct(), people, "account", "name", config.max_roster_edits)
    near = near.join(people.select(F.col("account").alias("other_account"), F.col("name").alias("other_name"), "managers", "manager_id"), ["other_account", "other_name"])
    nearest = (
        near.groupBy("account", "name", "distance")
        .agg(F.sum("managers").alias("candidates"), F.min("manager_id").alias("manager_id"))
        .groupBy("account", "name")
        .agg(F.min(F.struct("distance", "candidates", "manager_id")).alias("best"))
        .select("account", "name", "best.*")
    )
    candidates = F.coalesce("candidates", F.lit(0))
    verdict = (
        F.when(candidates == 0, "unmatched").when(candidates > 1, "ambiguous").when(F.col("distance") == 0, "exact").otherwise("corrected")
    )
    return forms.join(nearest, ["account", "name"], "left").select(
        F.col("id").alias("signup_id"), F.when(candidates == 1, F.col("manager_id")).alias("manager_id"),
        "distance", candidates.alias("candidates"), verdict.alias("verdict"),
    )


def signed_up_roster(tables: CampaignTables, matches: DataFrame, config: CampaignConfig = DEFAULT) -> DataFrame:
    """The roster of all matched managers of active village banks, with the columns of the typed roster."""
    matched = matches.where("manager_id is not null").select(F.col("manager_id").alias("id")).distinct()
    return tables.managers.join(matched, "id").join(active_banks(tables, config), "bank_id").select(
        "bank_id", "bank_name", F.col("id").alias("manager_id"), F.col("user_name").alias("manager_name"), "account"
    )


def forms_to_correct(tables: CampaignTables, matches: DataFrame) -> DataFrame:
    """The forms that lead to no manager or to several, as typed, with the reason."""
    open_forms = matches.where("manager_id is null").select(F.col("signup_id").alias("id"), "distance", "candidates", "verdict")
    return tables.signups.join(open_forms, "id")
