"""Queries for prompts, model completions, drafts and outgoing messages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.operators import drafting
from leadloom.operators.generation import recorded_answers, make_row_wise_model
from leadloom.plans.draft import (
    export_markdown,
    export_outbox,
    run_draft,
    run_draft_with_retries,
)
from leadloom.queries.trial import (
    create_trial_ledger,
    create_trial_profile,
    write_and_reload,
)
from leadloom.runtime import materialize, new_workspace
from leadloom.schemas import SenderProfile
from leadloom.sources.models import get_configured_writer
from leadloom.sources.profile import current_profile, load_profile
from leadloom.sources.tables import read_table, read_tables


def draft_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the drafting prompt for each ready lead from the sender profile files."""
    profile = load_profile(spark, create_trial_profile(spark, data_dir))
    prompts = drafting.build_draft_prompts(
        read_table(spark, data_dir, "leads"), profile
    )
    return prompts.select("lead_id", "revision", "addressee", "prompt")


def model_draft_writing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the session's model and return a sanitised message or an error for each ready lead.

    Falls back to a template if no model is configured. The ``writer`` column records which was used.
    """
    profile = _load_profile(spark, data_dir)
    writer_name, writer = get_configured_writer(spark) or ("template", None)
    generator = (
        make_row_wise_model(writer)
        if writer
        else drafting.make_template_generator(profile)
    )
    answers = generator(
        drafting.build_draft_prompts(read_table(spark, data_dir, "leads"), profile)
    )
    messages = drafting.with_draft_columns(answers).select(
        "lead_id", "addressee", "body", "word_count", "too_long", "error"
    )
    return write_and_reload(messages.withColumn("writer", F.lit(writer_name)), "drafts")


def draft_sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace en and em dashes and normalise whitespace in each successful completion."""
    return drafting.get_distinct_drafts(
        read_table(spark, data_dir, "completions")
    ).select("completion_id", "body")


def draft_length_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each successful completion and flag drafts over the length limit."""
    drafts = drafting.get_distinct_drafts(read_table(spark, data_dir, "completions"))
    return drafts.select("completion_id", "lead_id", "word_count", "too_long")


def draft_review_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each ready lead's attempt with the fewest style violations and flag whether to regenerate it."""
    return drafting.review_attempts(
        *read_tables(spark, data_dir, "leads", "completions")
    )


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure, length, style and approval metrics for each language model."""
    return drafting.build_model_scorecard(read_table(spark, data_dir, "completions"))


def draft_markdown_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each new draft to the backup folder as a Markdown block and return the blocks."""
    blocks = materialize(first_markdown_blocks(spark, data_dir))
    return export_markdown(blocks, new_workspace(spark, "drafts"), run="first")


def first_markdown_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a Markdown block for each ready lead whose first recorded completion succeeded."""
    return drafting.render_markdown_blocks(
        _replay_first_drafts(spark, data_dir, _load_profile(spark, data_dir))
    )


def message_compose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipient, subject and body with link footer for each new draft that has an email address."""
    profile = _load_profile(spark, data_dir)
    return drafting.compose_messages(
        _replay_first_drafts(spark, data_dir, profile), profile
    )


def outbox_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the outbox, with an importable message for each new draft that has an email address."""
    profile = _load_profile(spark, data_dir)
    return export_outbox(
        _replay_first_drafts(spark, data_dir, profile),
        profile,
        new_workspace(spark, "drafts"),
        run="first",
    )


def draft_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the drafting job on each ready lead's first recorded completion and return the outcome per lead."""
    generator = recorded_answers(read_table(spark, data_dir, "completions"))
    return drafting.get_draft_outcomes(
        run_draft(
            spark, generator=generator, **_build_replay_options(spark, data_dir)
        ).answers
    )


def draft_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the attempted, drafted and failed leads and the exported messages for the first drafting run."""
    return drafting.compute_draft_counts(
        _replay_first_answers(spark, data_dir, _load_profile(spark, data_dir))
    )


def draft_retry_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay successive recorded attempts until a run produces no drafts, and return the counts for each run."""
    generator_factory = partial(
        recorded_answers, read_table(spark, data_dir, "completions")
    )
    options = _build_replay_options(spark, data_dir)
    return run_draft_with_retries(
        spark, generator_for_run=generator_factory, series_id="retry", **options
    )


def _load_profile(spark: SparkSession, data_dir: str) -> SenderProfile:
    return current_profile(read_table(spark, data_dir, "sender_profile"))


def _build_replay_options(spark: SparkSession, data_dir: str) -> dict[str, object]:
    return {
        "ledger": create_trial_ledger(spark, data_dir),
        "profile": create_trial_profile(spark, data_dir),
        "output": new_workspace(spark, "drafts"),
    }


def _replay_first_answers(
    spark: SparkSession, data_dir: str, profile: SenderProfile
) -> DataFrame:
    leads, completions = read_tables(spark, data_dir, "leads", "completions")
    return recorded_answers(completions)(drafting.build_draft_prompts(leads, profile))


def _replay_first_drafts(
    spark: SparkSession, data_dir: str, profile: SenderProfile
) -> DataFrame:
    return drafting.answers_to_drafts(_replay_first_answers(spark, data_dir, profile))
