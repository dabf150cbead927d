"""Build drafts and messages from a stream of model completions."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadloom import schemas
from leadloom import vocabulary as V
from leadloom.operators import drafting
from leadloom.operators.generation import ANSWER_COLUMNS, SUCCEEDED
from leadloom.operators.reports import filter_by_status
from leadloom.plans.draft import deliver_drafts
from leadloom.sources.exports import export_table_if_absent
from leadloom.sources.ledger import LEADS_TABLE, Ledger
from leadloom.sources.profile import load_profile
from leadloom.sources.store import PendingVersion
from leadloom.streaming.feeds import (
    MicroBatch,
    StreamConfig,
    publish_batches,
    read_feed,
)


def start_draft_outbox(
    spark: SparkSession,
    *,
    ledger: str,
    completions: str,
    profile: str,
    output: str,
    schedule: StreamConfig,
) -> StreamingQuery:
    """Start a stream that builds a draft for each ready lead from its first successful completion.

    Output is written to ``drafts``, ``markdown`` and ``outbox``. The ledger is the only state: a drafted
    lead is no longer ready, so its later completions are ignored.
    """
    sender = load_profile(spark, profile)

    def write_drafts(version: PendingVersion, batch: MicroBatch) -> None:
        first_answer = F.min_by(
            F.struct("completion_id", *ANSWER_COLUMNS), "completion_id"
        )
        answers_df = (
            batch.rows.groupBy("lead_id")
            .agg(first_answer.alias("first"))
            .select("lead_id", "first.*")
        )
        ready_df = filter_by_status(version.read(LEADS_TABLE), V.READY)
        leads_df = ready_df.selectExpr(
            "id AS lead_id", "company_name", "domain", "contact_email"
        )
        drafts_df = drafting.answers_to_drafts(
            leads_df.join(answers_df, "lead_id")
        ).withColumn("exported", drafting.is_exportable())
        stored_drafts_df = export_table_if_absent(
            drafts_df.drop(*ANSWER_COLUMNS), f"{output}/drafts/run={batch.name}"
        )
        deliver_drafts(version, stored_drafts_df, sender, output, batch.name)

    completions_df = read_feed(
        spark, completions, schemas.COMPLETIONS, schedule
    ).filter(SUCCEEDED)
    return publish_batches(
        completions_df, Ledger(spark, ledger), write_drafts, schedule
    )
