"""Survey rules: the 100-day cooldown on finish timestamps, then the duration and
completion gates.

Survey cooldown compares finish times to the second and counts whole elapsed days, so
a survey is kept only 8,640,000 seconds or more after the anchor. Surveys are cut to
the campaign (by start time) before the cooldown, and the gates come after it: a
survey that fails a gate still used up its cooldown slot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.config import DEFAULT, CampaignConfig
from campaignlens.functions import columns as C
from campaignlens.operators.cooldown import cooldown_cascade, cooldown_flags
from campaignlens.plans.base import (
    _admitted_base,
    active_banks,
    manager_names,
    required_questions,
    survey_completion,
    with_completion,
)
from campaignlens.sources.tables import CampaignTables, distinct_by_id

DAY_SECONDS = 86_400
PHONE_KEY = ("mobile", "bank_id")
ID_KEY = ("id_card", "bank_id")


def _finish_seconds() -> Column:
    return C.epoch_seconds("research_over_time")


def survey_seconds() -> Column:
    """Survey length in seconds (finish minus start), null when either is missing."""
    return C.whole_seconds_between("research_apply_time", "research_over_time")


def survey_rows(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Admitted tasks whose survey started from the campaign start (manager may be null)."""
    return _admitted_base(tables, config).where(F.col("research_apply_time") >= F.lit(config.campaign_start))


def survey_cooldown_gaps(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Per campaign survey, the cooldown verdict and whole-day gap under the phone and
    national-id keys, on finish timestamps, each pass over all rows.

    Both passes read one stored table of the keys and times alone."""

    def build():
        gap = config.cooldown_days * DAY_SECONDS
        keys = dict.fromkeys([*PHONE_KEY, *ID_KEY])
        surveys = survey_rows(tables, config).select("task_id", *keys, _finish_seconds().alias("finished")).checkpoint()
        flagged = surveys
        for key, name in ((PHONE_KEY, "phone"), (ID_KEY, "id")):
            flagged = cooldown_flags(
                flagged, key, F.col("finished"), [], "task_id", gap, DAY_SECONDS, f"{name}_keep", f"{name}_gap_days",
                in_rounds=True, source=surveys,
            )
        return flagged.select("task_id", "phone_keep", "phone_gap_days", "id_keep", "id_gap_days")

    return tables.remember(("survey_gaps", config.rules_key), build)


def survey_gap_rows(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Every campaign survey with its cooldown verdicts."""
    return survey_rows(tables, config).join(survey_cooldown_gaps(tables, config), "task_id")


def survey_survivors(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Surveys kept by the phone-then-id cascade, with their gate verdicts."""

    def build():
        kept = cooldown_cascade(
            survey_rows(tables, config), [PHONE_KEY, ID_KEY], _finish_seconds(), [], "task_id",
            config.cooldown_days * DAY_SECONDS, in_rounds=True,
        )
        seconds = survey_seconds()
        return kept.withColumns(
            {
                "seconds": seconds,
                "duration_ok": F.coalesce(seconds > config.min_survey_seconds, F.lit(False)),
                "completion_ok": F.coalesce(F.col("completion") > config.min_completion, F.lit(False)),
            }
        )

    return tables.remember(("survey_survivors", config.rules_key), build)


def passing_surveys(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Cascade survivors that last over five minutes and are over 95% complete."""
    return survey_survivors(tables, config).where(F.col("duration_ok") & F.col("completion_ok"))


def daily_surveys(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Passing surveys per handling manager and finish day."""
    return (
        passing_surveys(tables, config)
        .where(F.col("a_user_id").isNotNull())
        .groupBy(F.col("a_user_id").alias("manager_id"), F.to_date("research_over_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("surveys"))
    )


def survey_gate_summary(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Per handling manager over the campaign: cooldown survivors and how many fail the
    duration or the completion gate."""
    return (
        survey_survivors(tables, config)
        .where(F.col("a_user_id").isNotNull())
        .groupBy(F.col("a_user_id").alias("manager_id"))
        .agg(
            F.count(F.lit(1)).alias("survivors"),
            F.count_if(~F.col("duration_ok")).alias("too_short"),
            F.count_if(~F.col("completion_ok")).alias("incomplete"),
            F.count_if(F.col("duration_ok") & F.col("completion_ok")).alias("passing"),
        )
    )


def question_answer_rates(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Per question, how many surveys required it, how many answered it, and how many left it
    unanswered and miss the completion gate: the questions that pull surveys below the gate."""
    survey = Window.partitionBy("research_apply_id")  # holds the questions of one questionnaire
    rows = required_questions(tables, config).withColumn(
        "_passes", F.sum("ans").over(survey) / F.count(F.lit(1)).over(survey) > config.min_completion
    )
    counts = rows.groupBy("xy_id").agg(
        F.count(F.lit(1)).alias("required"),
        F.sum("ans").cast("bigint").alias("answered"),
        F.count_if((F.col("ans") == 0) & ~F.col("_passes")).alias("missed_below_gate"),
    )
    questions = tables.dimension("questions").select("xy_id", "version_id", F.col("g_id").alias("group_id"))
    return counts.join(questions, "xy_id").select(
        "xy_id", "version_id", "group_id", "required", "answered",
        (F.col("answered") / F.col("required")).alias("answer_rate"), "missed_below_gate",
    )


def finished_surveys(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Surveys completed or rejected in the window at active village banks, with product,
    both managers (the task's own marketing manager, not the credited one), completion
    and duration; identity as stored."""
    finished = C.cut_to_seconds("research_over_time")
    tasks = tables.tasks.where(
        F.col("research_status").isin(*config.finished_statuses)
        # The plain range reaches the scan; the day decides.
        & (F.col("research_over_time") >= F.lit(config.window_start))
        & (F.col("research_over_time") < F.lit(config.window_end + dt.timedelta(days=1)))
        & F.to_date(finished).between(F.lit(config.window_start), F.lit(config.window_end))
    ).join(active_banks(tables, config), "bank_id")
    applicants = tables.applicants.select(F.col("id").alias("customer_id"), "id_card", "mobile")
    products = tables.dimension("products").select(F.col("id").alias("bank_pro_id"), F.col("name").alias("product_name"))
    names = manager_names(tables)
    marketing = names.select(F.col("manager_id").alias("user_id"), F.col("manager_name").alias("marketing_manager"))
    handling = names.select(F.col("manager_id").alias("a_user_id"), F.col("manager_name").alias("handling_manager"))
    completion = survey_completion(tables, config).select("research_apply_id", F.col("rate").alias("completion"))
    over = C.cut_to_seconds("research_over_time")
    seconds = C.whole_seconds_between(C.cut_to_seconds("research_apply_time"), over)
    return (
        with_completion(distinct_by_id(tasks), completion)
        .join(applicants, "customer_id", "left")
        .join(products, "bank_pro_id", "left")
        .join(marketing, "user_id", "left")
        .join(handling, "a_user_id", "left")
        .select(
            F.col("id").alias("task_id"),
            "research_apply_id",
            "bank_name",
            "customer_name",
            "id_card",
            "mobile",
            "loan_apply_id",
            "product_name",
            "marketing_manager",
            "handling_manager",
            "completion",
            (seconds / 60.0).alias("minutes"),
            over.alias("finished_at"),
            C.survey_status_text("research_status").alias("status"),
        )
    )


def approx_survey_minutes_quantiles(
    tables: CampaignTables, config: CampaignConfig = DEFAULT, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th-percentile survey minutes per bank over the whole
    campaign, from mergeable quantile sketches (rank error about 1/accuracy)."""
    rows = finished_surveys(tables, config.whole_campaign).where(F.col("minutes").isNotNull())
    q = F.percentile_approx("minutes", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("bank_name")
        .agg(F.count(F.lit(1)).alias("surveys"), q.alias("_q"))
        .select("bank_name", "surveys", F.col("_q")[0].alias("median_minutes"), F.col("_q")[1].alias("p90_minutes"))
    )
