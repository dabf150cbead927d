"""Build prompts for ready leads, and convert answers into drafts, Markdown blocks and email messages."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom import vocabulary as V
from leadloom.functions import mime
from leadloom.functions.drafts import (
    FILLER_PHRASES,
    TARGET_WORDS,
    is_too_long,
    sanitize,
    check_style_violations,
)
from leadloom.functions.sql import built_once
from leadloom.functions.text import or_else, concat_parts, strip, word_count
from leadloom.functions.times import now, format_to_minute
from leadloom.operators.generation import SUCCEEDED, Generator
from leadloom.operators.joins import lookup_join
from leadloom.operators.reports import COMPANY_LABEL, filter_by_status
from leadloom.runtime import create_local_relation, repartition_if_small
from leadloom.schemas import SenderProfile

# The target role, as it appears in prompts and subject lines.
ROLE = "ML Engineer / AI Developer Intern"
SUBJECT_PREFIX = "AI Engineer Application - "

STYLE_RULES = (
    f"Keep it under {TARGET_WORDS} words.",
    "Say one specific, plausible thing about what the company builds.",
    f"Leave out stock phrases such as {' and '.join(map(repr, FILLER_PHRASES))}.",
    "Use no long dashes.",
    "Sign with the sender's name alone, without contact details.",
    "Answer with the body of the message and nothing else.",
)


def build_draft_prompts(
    leads: DataFrame, profile: SenderProfile, role: str = ROLE
) -> DataFrame:
    """Return a ``prompt`` for each ready lead, along with the lead's details and the profile's ``revision``."""
    prompt_prefix = (
        "Draft a first message to a company, in the sender's voice.\n\nCompany: "
    )
    rules = "\n".join(f"- {rule}" for rule in STYLE_RULES)
    prompt_suffix = (
        f"\nRole sought: {role}\n\nThe sender's resume:\n{profile.resume_text.strip()}\n\n"
        f"How the sender writes:\n{profile.background_text.strip()}\n\nRules:\n{rules}"
    )
    lead_columns = (
        "id AS lead_id",
        "company_name",
        "domain",
        "contact_email",
        "date_added",
    )
    ready_leads = filter_by_status(leads, V.READY).selectExpr(*lead_columns)
    revision = F.lit(profile.revision).cast("long")
    addressee = F.expr(COMPANY_LABEL)
    prompt = concat_parts(prompt_prefix, addressee, prompt_suffix)
    return ready_leads.withColumns(
        {"revision": revision, "addressee": addressee, "prompt": prompt}
    )


def make_template_generator(profile: SenderProfile, role: str = ROLE) -> Generator:
    """Create a generator that needs no model and fills a template with each company's best-matching resume bullet."""
    lines = [line.strip() for line in profile.resume_text.strip().splitlines()] or [""]
    bullets = [
        line.lstrip("-* ").rstrip(".") for line in lines if line.startswith(("-", "*"))
    ] or lines[-1:]

    def generate(prompts: DataFrame) -> DataFrame:
        def score_bullet(bullet: Column) -> Column:
            terms = (
                F.split(F.lower(text), r"\W+")
                for text in (bullet, F.col("company_name"))
            )
            return F.struct(
                F.size(F.array_intersect(*terms)),
                F.xxhash64(bullet, "domain"),
                bullet.alias("bullet"),
            )

        company = or_else(strip(F.col("company_name")), F.col("domain"))
        text = concat_parts(
            "Hello ",
            company,
            f",\n\nI am looking for work as {role} and would like to do it with the team behind ",
            F.col("domain"),
            ". One line from my resume that may fit what you make: ",
            F.array_max(F.transform(F.lit(bullets), score_bullet))["bullet"],
            f".\n\nCould we talk for ten minutes?\n\n{lines[0]}",
        )
        return prompts.withColumns(
            {"text": text, "error": F.lit(None).cast("string"), "answered_at": now()}
        )

    return generate


def with_draft_columns(answers: DataFrame) -> DataFrame:
    """Add the sanitized ``body``, ``drafted_at``, ``word_count`` and ``too_long``; all are null for failed answers."""
    for name, column in _build_draft_columns().items():
        answers = answers.withColumn(name, column)
    return answers


def answers_to_drafts(answers: DataFrame) -> DataFrame:
    """Filter to successful answers and apply ``with_draft_columns``. Empty text counts as a success."""
    return with_draft_columns(answers.filter(SUCCEEDED))


def get_distinct_drafts(completions: DataFrame) -> DataFrame:
    """Convert a completion log to deduplicated drafts, with the style violation count in ``faults``."""
    violation_count = reduce(
        operator.add,
        (flag.cast("int") for flag in check_style_violations(F.col("body")).values()),
    )
    drafts = answers_to_drafts(repartition_if_small(completions, "completion_id"))
    return drafts.withColumn("faults", violation_count).dropDuplicates(
        ["completion_id"]
    )


def review_attempts(leads: DataFrame, completions: DataFrame) -> DataFrame:
    """Return each ready lead's attempt with the fewest style violations, and whether to ``regenerate`` it."""
    attempt_stats = (
        get_distinct_drafts(completions)
        .groupBy("lead_id")
        .agg(
            F.count("*").alias("attempts"),
            F.min(F.struct("faults", "completion_id")).alias("best"),
        )
    )
    return (
        filter_by_status(leads, V.READY)
        .selectExpr("id AS lead_id")
        .join(attempt_stats, "lead_id", "left")
        .selectExpr(
            "lead_id",
            "coalesce(attempts, 0) AS attempt_count",
            "best.completion_id",
            "best.faults",
            "best.faults IS DISTINCT FROM 0 AS regenerate",
        )
    )


def build_model_scorecard(completions: DataFrame) -> DataFrame:
    """Aggregate success, length, style compliance and approval metrics for each model."""
    attempt_counts = (
        completions.dropDuplicates(["completion_id"])
        .groupBy("model_name")
        .agg(F.count("*").alias("attempts"))
    )
    draft_counts = (
        get_distinct_drafts(completions)
        .groupBy("model_name")
        .agg(
            F.count("*").alias("answered"),
            F.count_if("too_long").alias("too_long"),
            F.expr("count_if(faults = 0) AS faultless"),
            F.count("approved").alias("judged"),
            F.count_if("approved").alias("approved"),
        )
    )
    counts = attempt_counts.join(draft_counts, "model_name", "left").fillna(0)
    return counts.withColumn("approval_rate", F.try_divide("approved", "judged"))


def render_markdown_blocks(drafts: DataFrame) -> DataFrame:
    """Render a Markdown ``block`` for each draft. Values are inserted without escaping."""
    block = concat_parts(
        "## ",
        F.expr(COMPANY_LABEL),
        "\n**To:** ",
        or_else(F.col("contact_email"), "unknown"),
        "\n**Drafted:** ",
        format_to_minute(F.col("drafted_at")),
        "\n\n",
        F.col("body"),
        "\n\n---\n\n",
    )
    return drafts.select("lead_id", block.alias("block"))


def with_recipient_lead_id(drafts: DataFrame, leads: DataFrame) -> DataFrame:
    """Prepend the lowest ``lead_id``, of any status, that exactly matches each draft's ``addressee``, or null."""
    addressee_lookup = leads.groupBy(F.expr(f"{COMPANY_LABEL} AS addressee")).agg(
        F.min("id").alias("lead_id")
    )
    return lookup_join(drafts, addressee_lookup, "addressee").select(
        "lead_id", *drafts.columns
    )


def compose_messages(drafts: DataFrame, profile: SenderProfile) -> DataFrame:
    """Build ``recipient``, ``subject`` and ``full_body`` (with link footer) for each draft with a contact email."""
    links = {"LinkedIn": profile.linkedin_url, "GitHub": profile.github_url}
    footer = "\n".join(f"{site}: {url}" for site, url in links.items() if url)
    return drafts.filter("contact_email != ''").select(
        "lead_id",
        F.col("contact_email").alias("recipient"),
        _build_subject().alias("subject"),
        concat_parts(F.col("body"), footer and f"\n\n{footer}").alias("full_body"),
        is_exportable().alias("exported"),
    )


def build_outbox(drafts: DataFrame, profile: SenderProfile) -> DataFrame:
    """Apply ``compose_messages`` and add the encoded MIME message as ``raw``, or null if it is not exportable."""
    mime_suffix = mime.encoded_ending(profile.attachment_name, profile.attachment)
    suffix_subquery = create_local_relation(
        drafts.sparkSession, [(mime_suffix,)], "ending string"
    ).scalar()
    raw_message = mime.encoded_message(
        "recipient", "subject", "full_body", suffix_subquery
    )
    return compose_messages(drafts, profile).withColumn(
        "raw", F.when(F.col("exported"), raw_message)
    )


@built_once
def is_exportable() -> Column:
    """Check that a message has a recipient and, to prevent header injection, no line breaks in its headers."""
    has_header_newline = F.concat("contact_email", _build_subject()).rlike(r"[\r\n]")
    return F.expr("coalesce(contact_email, '') != ''") & ~has_header_newline


def get_draft_outcomes(answers: DataFrame) -> DataFrame:
    """Return each lead's outcome from the output of ``with_draft_columns``.

    A draft that is too long or cannot be exported still counts as drafted.
    """
    succeeded = F.expr(SUCCEEDED)
    return answers.select(
        "lead_id",
        F.when(succeeded, V.DRAFTED).otherwise(V.READY).alias("status"),
        "body",
        "drafted_at",
        (succeeded & F.col("too_long")).alias("too_long"),
        (succeeded & is_exportable()).alias("exported"),
    )


def compute_draft_counts(answers: DataFrame) -> DataFrame:
    """Return a single row counting ``attempted``, ``drafted`` and ``failed`` leads and ``exported`` messages."""
    return answers.withColumn("exportable", is_exportable()).selectExpr(
        "count(*) AS attempted",
        f"count_if({SUCCEEDED}) AS drafted",
        f"count_if(NOT ({SUCCEEDED})) AS failed",
        f"count_if({SUCCEEDED} AND exportable) AS exported",
    )


def build_draft_updates(leads: DataFrame, drafts: DataFrame) -> DataFrame:
    """Return updated ledger rows for leads that have a draft and are still ready, marking them drafted."""
    leads_to_update = filter_by_status(leads, V.READY).join(
        drafts.selectExpr("lead_id AS id"), "id", "left_semi"
    )
    return leads_to_update.withColumn("status", F.lit(V.DRAFTED))


@built_once
def _build_draft_columns() -> dict[str, Column]:
    return {
        "body": sanitize(F.expr(f"if({SUCCEEDED}, text, NULL)")),
        "drafted_at": F.expr(f"if({SUCCEEDED}, answered_at, NULL)"),
        "word_count": word_count(F.col("body")),
        "too_long": is_too_long(F.col("word_count")),
    }


@built_once
def _build_subject() -> Column:
    return concat_parts(
        SUBJECT_PREFIX, strip(F.substring_index("company_name", "(", 1))
    )
