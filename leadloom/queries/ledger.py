"""Lookups and reports on the current state of the ledger."""

from pyspark.sql import DataFrame, SparkSession

from leadloom import vocabulary as V
from leadloom.operators import reports
from leadloom.plans.repair import run_repair
from leadloom.plans.reports import run_listing, run_stats
from leadloom.queries.trial import SUFFIXES, create_trial_ledger
from leadloom.runtime import new_workspace
from leadloom.sources.ledger import LEADS_TABLE, Ledger
from leadloom.sources.tables import read_table, read_tables


def ledger_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the leads into a new ledger, enforcing its constraints, and read them back."""
    ledger = Ledger(spark, new_workspace(spark, "ledger"))
    ledger.create()
    ledger.load(read_table(spark, data_dir, "leads"))
    ledger.create()
    return ledger.leads()


def ledger_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger deduplicated by root domain, with ready leads that lack a valid email reset to pending."""
    return run_repair(
        spark, ledger=create_trial_ledger(spark, data_dir), suffixes=SUFFIXES
    ).read(LEADS_TABLE)


def funnel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads by status and in total."""
    return run_stats(spark, ledger=create_trial_ledger(spark, data_dir))


def lead_listing(
    spark: SparkSession, data_dir: str, status: str | None = None
) -> DataFrame:
    """Write and return a listing of the ledger's leads, oldest first."""
    output_dir = new_workspace(spark, "listing")
    return run_listing(
        spark,
        ledger=create_trial_ledger(spark, data_dir),
        output=output_dir,
        status=status,
    )


def leads_by_status(
    spark: SparkSession, data_dir: str, status: str = V.READY
) -> DataFrame:
    """Return the leads with the given status, oldest first."""
    return reports.get_status_queue(read_table(spark, data_dir, "leads"), status)


def lead_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leads whose ids appear in the status events."""
    leads, events = read_tables(spark, data_dir, "leads", "status_events")
    return reports.filter_by_ids(leads, events.select("lead_id"))


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each lead's data quality violations, which usually result from manual edits."""
    return reports.audit_leads(read_table(spark, data_dir, "leads"), SUFFIXES)


def shared_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find email addresses shared by multiple leads."""
    return reports.find_shared_recipients(read_table(spark, data_dir, "leads"))


def cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel metrics for each weekly cohort of new leads."""
    return reports.cohort_funnel(read_table(spark, data_dir, "leads"))


def reply_rate_by_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reply rates by email source and address kind."""
    return reports.compute_reply_rates(read_table(spark, data_dir, "leads"))


def query_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank search queries by how many of their leads became ready for drafting."""
    return reports.rank_queries_by_conversion(read_table(spark, data_dir, "leads"))
