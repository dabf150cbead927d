"""Streaming queries over the email update and status event feeds.

Events are ordered by ``(ts, seq)``, not arrival time. Late events are always accepted, so no watermarks are used.
"""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadloom import schemas
from leadloom import vocabulary as V
from leadloom.functions.times import days, utc_literal
from leadloom.operators import changes, validation
from leadloom.operators.history import FOLLOW_UP_DAYS, with_first_reply
from leadloom.operators.joins import lookup_join, prune_to_batch_keys
from leadloom.operators.reports import compute_funnel
from leadloom.runtime import run_concurrently, stage
from leadloom.sources.ledger import LEADS_TABLE, Ledger
from leadloom.sources.store import PendingVersion, TableStore
from leadloom.streaming.feeds import (
    MicroBatch,
    StreamConfig,
    publish_batches,
    read_feed,
)

FUNNEL_TABLE = "funnel"
VERDICTS_TABLE = "verdicts"
TRACK_REJECTS_TABLE = "stream_track_rejects"


def start_track(
    spark: SparkSession, *, ledger: str, events: str, schedule: StreamConfig
) -> StreamingQuery:
    """Apply outcome events to the ledger and append each rejected event to ``stream_track_rejects`` once.

    The streaming state holds each lead's latest event, send and note. Late events are compared with that
    state, so they cannot overwrite a newer status but can still supply the sent date or notes.
    """

    def process_batch(version: PendingVersion, batch: MicroBatch) -> None:
        leads = version.read(LEADS_TABLE)
        raw_events, folded_changes = (
            batch.rows.filter(f"{kind} IS NOT NULL").select(f"{kind}.*")
            for kind in ("event", "fold")
        )
        rejects = validation.filter_rejected(
            changes.with_company(validation.validate_outcomes(raw_events), leads)
        )
        existing_rejects = prune_to_batch_keys(
            raw_events, version.read(TRACK_REJECTS_TABLE, rejects.schema), "seq"
        )
        new_rejects = rejects.join(existing_rejects, "seq", "left_anti")
        run_concurrently(
            spark,
            lambda: version.append(TRACK_REJECTS_TABLE, new_rejects),
            lambda: version.upsert(
                LEADS_TABLE,
                changes.apply_folded(leads, folded_changes, "inner"),
                ["id"],
            ),
        )

    feed = read_feed(spark, events, schemas.STATUS_EVENTS, schedule)
    # Union the updated per-lead aggregates with the raw events so that both are published together.
    lead_changes = changes.fold_changes(changes.outcome_changes(feed)).select(
        F.struct("*").alias("fold")
    )
    combined_stream = lead_changes.unionByName(
        feed.select(F.struct("*").alias("event")), allowMissingColumns=True
    )
    return publish_batches(
        combined_stream, Ledger(spark, ledger), process_batch, schedule
    )


def start_funnel(
    spark: SparkSession,
    *,
    ledger: str,
    updates: str,
    events: str,
    output: str,
    schedule: StreamConfig,
) -> StreamingQuery:
    """Incrementally update the ``funnel`` table at ``output``, initializing it from the ledger on the first run.

    The streaming state holds each lead's latest change. A status change decrements the old status count and increments the new one.
    """

    def initialize_funnel(version: PendingVersion) -> None:
        statuses = Ledger(spark, ledger).leads().select("id", "status")
        version.replace_all(statuses=statuses, funnel=compute_funnel(statuses))

    def process_batch(version: PendingVersion, batch: MicroBatch) -> None:
        changed_leads = (
            version.read("statuses")
            .join(batch.rows, "id")
            .filter("status != new_status")
        )
        deltas = changed_leads.selectExpr("stack(2, status, -1L, new_status, 1L)")
        counts = compute_funnel(
            version.read(FUNNEL_TABLE).select("status", "lead_count").union(deltas),
            weight="lead_count",
        )
        run_concurrently(
            spark,
            lambda: version.replace(FUNNEL_TABLE, counts),
            lambda: version.upsert(
                "statuses",
                changed_leads.selectExpr("id", "new_status AS status"),
                ["id"],
            ),
        )

    store = TableStore(spark, output)
    store.update(initialize_funnel, run_id="opening counts")
    change_log = changes.all_changes(
        read_feed(spark, updates, schemas.EMAIL_UPDATES, schedule),
        read_feed(spark, events, schemas.STATUS_EVENTS, schedule),
    )
    return publish_batches(
        changes.fold_changes(change_log).select("id", "new_status"),
        store,
        process_batch,
        schedule,
    )


def start_reply_timeouts(
    spark: SparkSession,
    *,
    events: str,
    output: str,
    schedule: StreamConfig,
    within_days: int = FOLLOW_UP_DAYS,
) -> StreamingQuery:
    """Maintain the ``verdicts`` table at ``output``, marking each send as 'answered', 'timed_out' or 'waiting'.

    Deadlines are checked against the maximum event time seen. Each batch evaluates only its own sends, sends
    its replies could match, and newly expired sends, so a late reply corrects an earlier timeout.
    """

    def process_batch(version: PendingVersion, batch: MicroBatch) -> None:
        event_times = batch.rows.select("ts")
        max_time_df = event_times.union(
            version.read("clock", event_times.schema)
        ).selectExpr("max(ts) AS ts")
        max_event_time = version.replace("clock", max_time_df).first().ts
        deadline = F.col("sent_at") + days(within_days)
        is_expired = (
            F.lit(False)
            if max_event_time is None
            else utc_literal(max_event_time) > deadline
        )
        replies = version.append(
            "replies",
            batch.rows.filter(F.col("status").isin(*V.REPLY_STATUSES)).select(
                "lead_id", "ts"
            ),
        )

        sends = batch.rows.filter(F.col("status") == V.SENT).selectExpr(
            "seq", "lead_id", "ts AS sent_at"
        )
        if VERDICTS_TABLE in version:
            reply_ranges = replies.groupBy("lead_id").agg(
                F.min("ts").alias("first_reply"), F.max("ts").alias("last_reply")
            )
            overlaps_replies = (F.col("sent_at") <= F.col("last_reply")) & (
                F.col("first_reply") <= deadline
            )
            is_newly_expired = F.expr("verdict = 'waiting'") & is_expired
            affected_sends = lookup_join(
                version.read(VERDICTS_TABLE), reply_ranges, "lead_id"
            ).filter(overlaps_replies | is_newly_expired)
            sends = sends.union(affected_sends.select(*sends.columns))
        sends = stage(sends.distinct())
        candidate_replies = lookup_join(
            version.read("replies"), sends.select("lead_id"), "lead_id", "left_semi"
        )
        verdict = (
            F.when(F.isnotnull("replied_at"), "answered")
            .when(is_expired, "timed_out")
            .otherwise("waiting")
        )
        version.upsert(
            VERDICTS_TABLE,
            with_first_reply(sends, candidate_replies, within_days).withColumn(
                "verdict", verdict
            ),
            ["seq"],
        )

    feed = read_feed(spark, events, schemas.STATUS_EVENTS, schedule).drop("notes")
    return publish_batches(feed, TableStore(spark, output), process_batch, schedule)
