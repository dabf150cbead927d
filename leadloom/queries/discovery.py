"""Queries over searches, search results and company candidates."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.functions.searches import build_search_query
from leadloom.operators import discovery, search_yield, summaries
from leadloom.operators.discovery import RESULT_KEY
from leadloom.operators.generation import make_row_wise_model
from leadloom.plans.scout import ScoutRules, decide_results, run_scout
from leadloom.queries.trial import (
    RULES,
    RUN_TIME,
    SUFFIXES,
    create_trial_ledger,
    write_and_reload,
)
from leadloom.sources.ledger import LEADS_TABLE
from leadloom.sources.models import get_configured_writer
from leadloom.sources.store import Version
from leadloom.sources.tables import read_table, read_tables, table_path


def load_annotated_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated search results with their domain, listicle flag and first email address."""
    return discovery.describe_results(
        read_table(spark, data_dir, "search_results"), SUFFIXES
    )


def build_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the company candidates for every search without materializing them."""
    tables = read_tables(spark, data_dir, "search_results", "directory_domains")
    return discovery.find_candidates(*tables, suffixes=SUFFIXES)


def search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search query for each requested city and area."""
    query = build_search_query(F.col("city"), F.col("area"))
    return read_table(spark, data_dir, "searches").select(
        "query_seq", query.alias("search_string")
    )


def top_results_per_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-ranked results of each search, before filtering."""
    return discovery.select_top_results(load_annotated_results(spark, data_dir)).select(
        *RESULT_KEY, "href", "title"
    )


def url_domain_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root domain of each result's URL, dropping results without one."""
    return (
        load_annotated_results(spark, data_dir)
        .filter("domain IS NOT NULL")
        .select(*RESULT_KEY, "domain")
    )


def directory_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results with a root domain that is not on the blocklist."""
    blocklist = read_table(spark, data_dir, "directory_domains")
    return discovery.exclude_blocklisted_domains(
        url_domain_filter(spark, data_dir), blocklist
    )


def listicle_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out results whose title looks like a list of companies."""
    return (
        load_annotated_results(spark, data_dir)
        .filter("NOT is_listicle")
        .select(*RESULT_KEY, "title")
    )


def first_result_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked result for each domain in each search."""
    return discovery.deduplicate_by_domain(url_domain_filter(spark, data_dir))


def snippet_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first email address in each result's title and snippet, or null if there is none."""
    return load_annotated_results(spark, data_dir).select(
        *RESULT_KEY, F.col("snippet_email").alias("email")
    )


def result_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each result as a candidate or with the rule that filters it out."""
    tables = read_tables(spark, data_dir, "search_results", "directory_domains")
    return discovery.triage_results(*tables, suffixes=SUFFIXES)


def lead_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the company candidates table and read it back."""
    return write_and_reload(build_candidates(spark, data_dir), "candidates")


def candidate_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each search's candidates as the two bullet lists used as language model input."""
    return discovery.with_candidate_lists(
        read_table(spark, data_dir, "searches"), build_candidates(spark, data_dir)
    ).select(
        "query_seq",
        F.size("found").cast("long").alias("candidate_count"),
        discovery.format_tool_digest("found").alias("tool_digest"),
        discovery.format_summary_digest("found").alias("summary_digest"),
    )


def model_search_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a short summary of each search's candidates with the session's model.

    Falls back to a template if no model is configured. The ``writer`` column records which was used.
    """
    writer_name, writer = get_configured_writer(spark) or ("template", None)
    generator = make_row_wise_model(writer) if writer else summaries.template_summaries
    searches = read_table(spark, data_dir, "searches")
    search_summaries = summaries.summarise_searches(
        searches, build_candidates(spark, data_dir), generator
    )
    return write_and_reload(
        search_summaries.withColumn("writer", F.lit(writer_name)), "summaries"
    )


def run_trial_scout(
    spark: SparkSession, data_dir: str, run_time: datetime, rules: ScoutRules
) -> Version:
    """Run the scout job over all search results on a trial ledger, and return the published version."""
    return run_scout(
        spark,
        ledger=create_trial_ledger(spark, data_dir),
        results=table_path(data_dir, "search_results"),
        searches=table_path(data_dir, "searches"),
        blocklist=table_path(data_dir, "directory_domains"),
        run_time=run_time,
        rules=rules,
    )


def scout_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the ledger after inserting every new company from the search results."""
    return run_trial_scout(spark, data_dir, run_time, RULES).read(LEADS_TABLE)


def scout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidates that the scout job finds, inserts and skips for each search."""
    searches, *inputs = read_tables(
        spark, data_dir, "searches", "search_results", "directory_domains", "leads"
    )
    decisions = decide_results(*inputs, replace(RULES, name_blockers=False))
    return discovery.scout_counters(searches, decisions.requests, decisions.admitted())


def search_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how quickly repeated runs of a search query stop yielding new domains."""
    results, leads = read_tables(spark, data_dir, "search_results", "leads")
    return search_yield.compute_search_saturation(
        results, build_candidates(spark, data_dir), leads
    )


def directory_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest likely directory domains to add to the blocklist."""
    blocklist = read_table(spark, data_dir, "directory_domains")
    return search_yield.find_suspected_directories(
        load_annotated_results(spark, data_dir), blocklist
    )


def query_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to twenty search queries for maximum coverage of company domains."""
    return search_yield.select_query_cover(build_candidates(spark, data_dir))
