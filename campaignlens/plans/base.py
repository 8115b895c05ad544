"""Base tables of the campaign: the populations every rule and report starts from.

Each function takes the raw :class:`CampaignTables` and a :class:`CampaignConfig`.
Results that several reports share are built once per ``CampaignTables`` instance
(``tables.remember``), so one job composing many reports has one plan per base.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.config import DEFAULT, CampaignConfig
from campaignlens.functions import columns as C
from campaignlens.sources.tables import CampaignTables, distinct_by_id, distinct_rows


def active_banks(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Banks taking part: village banks (name contains the village-bank marker) that are
    not retired. Substring tests are exact; a null name is excluded."""
    return tables.remember(
        ("active_banks", config.rules_key),
        lambda: F.broadcast(
            tables.banks.where(C.active_village_bank("name", config)).select(
                F.col("id").alias("bank_id"), F.col("name").alias("bank_name")
            )
        ),
    )


def village_banks(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Banks whose name contains the village-bank marker, retired ones included."""
    return F.broadcast(
        tables.banks.where(C.village_bank("name", config)).select(
            F.col("id").alias("bank_id"), F.col("name").alias("bank_name")
        )
    )


def manager_directory(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Every manager with name, bank, branch, account, bank name and whether the bank
    takes part in the campaign."""
    banks = tables.dimension("banks").select(F.col("id").alias("bank_id"), F.col("name").alias("bank_name"))
    return tables.managers.join(banks, tables.managers.bank_id == banks.bank_id, "left").select(
        F.col("id").alias("manager_id"),
        F.col("user_name").alias("manager_name"),
        tables.managers.bank_id,
        "dot_id",
        "account",
        "bank_name",
        F.coalesce(C.active_village_bank("bank_name", config), F.lit(False)).alias("active"),
    )


def manager_names(tables: CampaignTables) -> DataFrame:
    """Manager id to display name and account (for the report lookups)."""
    return tables.managers.select(
        F.col("id").alias("manager_id"), F.col("user_name").alias("manager_name"), "account", "bank_id"
    )


def qr_code_directory(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Every QR code with owner, owner's bank, label text, creation time and whether it
    can earn campaign milestones (channel or referral label, created in the campaign)."""
    owners = tables.managers.select(
        F.col("id").alias("owner_id"), F.col("user_name").alias("owner_name"), "bank_id"
    )
    created = C.cut_to_seconds("c_time")
    kind = F.when(F.col("label") == config.channel.label, F.lit("channel")).when(
        F.col("label") == config.referral.label, F.lit("referral")
    )
    qr = tables.qr_codes
    return qr.join(owners, qr.user_id == owners.owner_id, "left").select(
        F.col("id").alias("qrcode"),
        F.col("name").alias("qr_name"),
        F.col("user_id").alias("owner_id"),
        "owner_name",
        "bank_id",
        "label",
        C.qr_label_text("label").alias("qr_label"),
        created.alias("created"),
        kind.alias("milestone_kind"),
        F.coalesce(kind.isNotNull() & (F.to_date(created) >= F.lit(config.campaign_start)), F.lit(False)).alias(
            "eligible"
        ),
    )


def required_questions(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """The visible required questions of every survey started in the campaign, with ``ans``:
    1 where the question was answered by text or photo, else 0.

    A question is required for a task when it belongs to the task's questionnaire
    version, is enabled in an enabled group, is a required entry question of statement
    type 0, and is hidden for the task neither by itself nor through its group.
    Required questions and answers meet in one grouped union rather than a join, so
    answers to questions that are not required are dropped map-side.
    """

    def build():
        surveys = distinct_by_id(
            tables.tasks.where(
                F.col("research_apply_id").isNotNull()
                & (F.col("research_apply_time") >= F.lit(config.campaign_start))
            ).select("id", "research_apply_id", "version_id")
        )
        q = tables.dimension("questions").where(
            (F.col("enable") == 1)
            & F.col("group_enable")
            & F.col("is_required")
            & F.col("is_entry")
            & (F.col("statement_type") == 0)
        ).select("xy_id", "g_id", "version_id")
        hidden = tables.hidden_items
        hidden_q = hidden.where(F.col("xy_id").isNotNull()).select(F.col("task_id").alias("id"), "xy_id")
        hidden_g = hidden.where(F.col("group_id").isNotNull()).select(
            F.col("task_id").alias("id"), F.col("group_id").alias("g_id")
        )
        required = (
            surveys.join(q, "version_id")
            .join(hidden_q, ["id", "xy_id"], "left_anti")
            .join(hidden_g, ["id", "g_id"], "left_anti")
            .select("research_apply_id", "xy_id", F.lit(1).alias("req"), F.lit(0).alias("ans"))
        )
        answered = (
            tables.answers.select(F.col("research_id").alias("research_apply_id"), F.col("r_id").alias("xy_id"))
            .unionByName(
                tables.photos.select(
                    F.col("research_id").alias("research_apply_id"), F.col("question_id").alias("xy_id")
                )
            )
            .select("research_apply_id", "xy_id", F.lit(0).alias("req"), F.lit(1).alias("ans"))
        )
        per_question = (
            required.unionByName(answered)
            .groupBy("research_apply_id", "xy_id")
            .agg(F.max("req").alias("req"), F.max("ans").alias("ans"))
            .where(F.col("req") == 1)
        )
        return per_question.select("research_apply_id", "xy_id", "ans")

    return tables.remember(("required_questions", config.rules_key), build)


def survey_completion(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Per survey started in the campaign, the share of its visible required questions
    answered by text or photo."""

    def build():
        return (
            required_questions(tables, config)
            .groupBy("research_apply_id")
            .agg(F.count(F.lit(1)).alias("required"), F.sum("ans").cast("bigint").alias("answered"))
            .select(
                "research_apply_id",
                "required",
                "answered",
                (F.col("answered") / F.col("required")).cast("double").alias("rate"),
            )
        )

    return tables.remember(("survey_completion", config.rules_key), build)


def with_completion(rows: DataFrame, completion: DataFrame) -> DataFrame:
    """Add ``completion`` of each row's survey. Very many tasks have no survey; they are spread
    by task id, where a single null key would send all of them to one task."""
    rates = completion.select(F.col("research_apply_id").alias("_survey"), "completion")
    survey = F.col("research_apply_id")
    matches = (F.coalesce(survey, F.col("id")) == F.col("_survey")) & survey.isNotNull()
    return rows.join(rates, matches, "left").drop("_survey")


def admitted_task_filter(config: CampaignConfig):
    """Admitted applications since the history start, not at the -9999 bank."""
    return (
        (F.col("m_state") == config.admitted_state)
        & (F.col("loan_apply_time") >= F.lit(config.history_start))
        & (F.col("bank_id") != config.bank_sentinel)
    )


def admitted_rows(
    tasks: DataFrame, tables: CampaignTables, config: CampaignConfig, completion: DataFrame | None = None
) -> DataFrame:
    """Admitted application rows of ``tasks`` (a batch table or a micro-batch) at village
    banks from non-test applicants, with credited manager, identity, QR details and
    times cut to seconds. ``completion`` (research_apply_id, completion) is optional."""
    banks = village_banks(tables, config)
    applicants = tables.applicants.where(
        F.col("name").isNotNull() & ~C.contains_text("name", config.test_customer_marker)
    ).select(F.col("id").alias("customer_id"), F.col("name").alias("applicant_name"), "mobile", "id_card")
    qr = tables.qr_codes.select(
        F.col("id").alias("qrcode"),
        F.col("user_id").alias("qr_owner"),
        F.col("name").alias("qr_name"),
        "label",
        C.cut_to_seconds("c_time").alias("qr_created"),
    )
    rows = tasks.where(admitted_task_filter(config)).join(banks, "bank_id").join(applicants, "customer_id")
    rows = rows.join(qr, "qrcode", "left")
    if completion is not None:
        rows = with_completion(rows, completion)
    else:
        rows = rows.withColumn("completion", F.lit(None).cast("double"))
    apply_time = C.cut_to_seconds("loan_apply_time")
    return rows.select(
        F.col("id").alias("task_id"),
        "bank_id",
        "bank_name",
        C.credited_manager("qrcode", "qr_owner", "user_id").alias("credited_manager"),
        "user_id",
        "a_user_id",
        "customer_id",
        "mobile",
        "id_card",
        "qrcode",
        "label",
        "qr_created",
        "bank_pro_id",
        "loan_apply_id",
        "research_apply_id",
        apply_time.alias("apply_time"),
        F.to_date(apply_time).alias("apply_date"),
        C.cut_to_seconds("research_apply_time").alias("research_apply_time"),
        C.cut_to_seconds("research_over_time").alias("research_over_time"),
        "research_status",
        "rec_amount",
        "completion",
        "applicant_name",
        "customer_name",
        "qr_name",
        "m_state",
    )


# Task columns the admitted rows read.
ADMITTED_TASK_COLUMNS = [
    "id", "bank_id", "user_id", "a_user_id", "customer_id", "customer_name", "qrcode", "bank_pro_id",
    "loan_apply_id", "loan_apply_time", "m_state", "rec_amount", "research_apply_id", "research_apply_time",
    "research_over_time", "research_status",
]


def _admitted_base(tables: CampaignTables, config: CampaignConfig) -> DataFrame:
    """Admitted tasks with every column the application and survey reports read.

    Filters and the broadcast bank join run before the de-duplication, so the shuffle
    that removes repeated rows carries only admitted village-bank rows. Repeats are
    removed with ``distinct`` on the projected rows: every report branch then shares
    one exchange (grouping keys are never pruned per branch)."""

    def build():
        tasks = tables.tasks.where(admitted_task_filter(config)).join(
            village_banks(tables, config).select("bank_id"), "bank_id", "left_semi"
        )
        completion = survey_completion(tables, config).select(
            "research_apply_id", F.col("rate").alias("completion")
        )
        return admitted_rows(distinct_rows(tasks.select(*ADMITTED_TASK_COLUMNS)), tables, config, completion)

    return tables.remember(("admitted_base", config.rules_key), build)


ADMITTED_COLUMNS = [
    "task_id", "bank_id", "bank_name", "credited_manager", "user_id", "a_user_id", "customer_id",
    "mobile", "id_card", "qrcode", "label", "qr_created", "bank_pro_id", "loan_apply_id",
    "research_apply_id", "apply_time", "apply_date", "research_apply_time", "research_over_time",
    "research_status", "rec_amount", "completion",
]


def admitted_tasks(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Admitted applications at village banks since the history start, not from test
    applicants nor the -9999 bank, with credited manager, applicant identity (as stored),
    QR label and creation time, and survey completion; times cut to whole seconds."""
    return _admitted_base(tables, config).select(*ADMITTED_COLUMNS)


def campaign_filing_rows(filings: DataFrame, config: CampaignConfig = DEFAULT) -> DataFrame:
    """App-created filings from the campaign start whose creator is not the '-1' sentinel
    (a null creator is kept), projected for the filing rules; works on a batch table or
    a micro-batch and does not remove repeated rows."""
    creator = F.col("c_user")
    f = filings.where(
        (F.col("data_source") == config.app_data_source)
        & (creator.isNull() | (creator != config.creator_sentinel))
        & (F.col("c_date") >= F.lit(config.campaign_start))
    )
    c_time = C.cut_to_seconds("c_date")
    return f.select(
        F.col("id").alias("filing_id"),
        "name",
        F.col("c_user").alias("creator"),
        C.parse_id_text("c_user").alias("creator_id"),
        C.parse_id_text("bank_id").alias("bank_id"),
        c_time.alias("c_time"),
        F.to_date(c_time).alias("c_day"),
        C.preferred_phone("extentive52", "mobile_phone").alias("phone"),
        F.col("extentive45").alias("season"),
        F.col("real_address").alias("address"),
        F.col("bank_id").isNotNull().alias("has_bank"),
        F.col("mobile_phone").isNotNull().alias("has_raw_phone"),
    )


def campaign_filings(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """App-created filings from the campaign start whose creator is not the '-1' sentinel
    (a null creator is kept), with parsed ids, the preferred phone and the rule fields;
    one row per filing id."""
    return tables.remember(
        ("campaign_filings", config.rules_key),
        lambda: distinct_rows(campaign_filing_rows(tables.filings, config)),
    )


def survey_products(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Product name and pre-approved amount of each admitted campaign task at an active
    village bank (the product lookup of the audit lists)."""
    tasks = tables.tasks.where(
        (F.col("m_state") == config.admitted_state) & (F.col("loan_apply_time") >= F.lit(config.campaign_start))
    ).join(active_banks(tables, config), "bank_id")
    products = tables.dimension("products").select(F.col("id").alias("bank_pro_id"), F.col("name").alias("product_name"))
    return distinct_by_id(tasks).join(products, "bank_pro_id", "left").select(
        F.col("id").alias("task_id"), "research_apply_id", "product_name", "rec_amount"
    )


def applicant_identity_decode(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Applicants with national id and phone decoded from strict Base64 to UTF-8 text;
    null, malformed or plain values decode to null."""
    return tables.applicants.select(
        "id",
        "bank_id",
        "name",
        C.decode_base64_text("id_card").alias("id_card_text"),
        C.decode_base64_text("mobile").alias("mobile_text"),
    )
