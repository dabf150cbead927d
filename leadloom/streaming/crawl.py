"""Streaming queries over the crawler's response log."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadloom import schemas
from leadloom.functions.times import hour_start
from leadloom.operators import crawl
from leadloom.operators.joins import lookup_join
from leadloom.sources.ledger import Ledger
from leadloom.sources.store import PendingVersion, TableStore
from leadloom.streaming.feeds import (
    MicroBatch,
    StreamConfig,
    publish_batches,
    read_feed,
)

ADDRESSES_TABLE = "addresses"
HOURLY_HEALTH_TABLE = "hourly_health"


def start_enrich(
    spark: SparkSession,
    *,
    ledger: str,
    fetches: str,
    output: str,
    schedule: StreamConfig
) -> StreamingQuery:
    """Start a stream that upserts each pending lead's email address into the ``addresses`` table at ``output``.

    The state is one small row per site, holding the results of the latest response for each of its eight URLs.
    A newer page or a late robots.txt can therefore update or delete an address, while an older response has no effect.
    A lead is re-evaluated whenever a response from its site arrives.
    """

    def upsert_addresses(version: PendingVersion, batch: MicroBatch) -> None:
        pending_df = crawl.filter_pending_leads(
            Ledger(spark, ledger).leads()
        ).selectExpr("id AS lead_id", "domain")
        emails_df = lookup_join(pending_df, batch.rows, "domain", "inner").select(
            "lead_id", "find.path_rank", "find.email"
        )
        version.upsert(
            ADDRESSES_TABLE, emails_df, ["lead_id"], remove_if="email IS NULL"
        )

    visits_df = crawl.build_site_visits(
        read_feed(spark, fetches, schemas.FETCHES, schedule)
    )
    matches_df = visits_df.select("domain", crawl.get_first_email_match().alias("find"))
    return publish_batches(
        matches_df, TableStore(spark, output), upsert_addresses, schedule
    )


def start_fetch_health(
    spark: SparkSession, *, fetches: str, output: str, schedule: StreamConfig
) -> StreamingQuery:
    """Start a stream that upserts response and byte counts per hour and outcome into ``hourly_health`` at ``output``.

    There is no watermark: responses are deduplicated and counted in their event-time hour, however late they arrive.
    """
    responses_df = read_feed(spark, fetches, schemas.FETCHES, schedule).select(
        "fetch_id",
        hour_start(F.col("fetched_at")).alias("hour_start"),
        F.expr(
            """CASE WHEN status_code = 200 THEN 'ok' WHEN status_code IS NOT NULL THEN 'http_error'
                WHEN error IN ('ssl', 'timeout', 'connection') THEN error ELSE 'other' END AS outcome"""
        ),
        F.expr("coalesce(octet_length(body), 0) AS size"),
    )
    hourly_df = (
        responses_df.dropDuplicates(["fetch_id"])
        .groupBy("hour_start", "outcome")
        .agg(F.count("*").alias("response_count"), F.sum("size").alias("body_bytes"))
    )

    def upsert_hourly_health(version: PendingVersion, batch: MicroBatch) -> None:
        version.upsert(HOURLY_HEALTH_TABLE, batch.rows, ["hour_start", "outcome"])

    return publish_batches(
        hourly_df, TableStore(spark, output), upsert_hourly_health, schedule
    )
