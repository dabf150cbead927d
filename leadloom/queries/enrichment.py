"""Queries for fetched pages, robots.txt rules and contact email extraction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.operators import crawl
from leadloom.plans.enrich import run_backfill, run_enrich
from leadloom.queries.trial import RULES, create_trial_ledger, write_and_reload
from leadloom.sources.ledger import LEADS_TABLE
from leadloom.sources.tables import read_table, read_tables, table_path


def fetches_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest fetch of each URL, excluding URLs whose latest fetch failed."""
    return write_and_reload(
        crawl.get_current_pages(read_table(spark, data_dir, "fetches")), "current-pages"
    )


def robots_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered robots.txt rules that apply to the crawler on each site."""
    return crawl.extract_robots_rules(read_table(spark, data_dir, "fetches"))


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending lead's seven contact URLs with an ``allowed`` flag, and write allowed URLs to a fetch list."""
    urls = write_and_reload(_load_frontier(spark, data_dir), "frontier")
    write_and_reload(urls.filter("allowed").drop("allowed"), "fetch-list")
    return urls


def robots_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending leads' contact URLs that robots.txt allows."""
    return _load_frontier(spark, data_dir).filter("allowed").drop("allowed")


def page_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all email addresses from the text and mailto links of each current page."""
    pages = crawl.extract_page_emails(read_table(spark, data_dir, "fetches"))
    return pages.select("url", F.explode("emails").alias("email"))


def best_email_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the highest-ranked email address on each page."""
    return crawl.select_best_email_per_page(read_table(spark, data_dir, "fetches"))


def first_email_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each pending lead's email address from the first allowed page on its site that contains one."""
    return crawl.select_first_emails(_load_leads_with_visits(spark, data_dir)).select(
        "lead_id", "domain", "path_rank", "url", "email"
    )


def site_best_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best email address across each pending lead's site and flag whether it outranks the first page's."""
    return crawl.select_best_email_per_site(_load_leads_with_visits(spark, data_dir))


def manual_lookup_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the queue of pending leads that the crawl cannot resolve, oldest first, with the reason."""
    return write_and_reload(
        crawl.build_lookup_queue(_load_leads_with_visits(spark, data_dir)),
        "lookup-queue",
    )


def crawl_path_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests made and email addresses found for each contact path."""
    return crawl.compute_path_yield(_load_leads_with_visits(spark, data_dir))


def crawl_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs to retry because they could still provide an email address for a pending lead."""
    return crawl.build_retry_list(_load_leads_with_visits(spark, data_dir))


def stale_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crawled email addresses that are no longer listed on their site and suggest replacements."""
    return crawl.find_stale_contacts(*read_tables(spark, data_dir, "leads", "fetches"))


def enrich_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich pending leads with email addresses from their fetched pages and return the updated ledger."""
    return run_enrich(
        spark,
        ledger=create_trial_ledger(spark, data_dir),
        fetches=table_path(data_dir, "fetches"),
    ).read(LEADS_TABLE)


def snippet_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill pending leads with the first email address in their domain's search results and return the ledger."""
    return run_backfill(
        spark,
        ledger=create_trial_ledger(spark, data_dir),
        results=table_path(data_dir, "search_results"),
        blocklist=table_path(data_dir, "directory_domains"),
        rules=RULES,
    ).read(LEADS_TABLE)


def enrich_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrichment attempts, hits and misses across pending leads."""
    return crawl.enrich_counters(
        read_table(spark, data_dir, "leads"), first_email_per_domain(spark, data_dir)
    )


def enrich_http_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run enrichment with HTTP fallback on certificate errors and return the merged email addresses."""
    ledger_path = create_trial_ledger(spark, data_dir)
    fetches_path = table_path(data_dir, "fetches")
    return run_enrich(
        spark, ledger=ledger_path, fetches=fetches_path, http_fallback=True
    ).read("enrich_finds")


def _load_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    leads, fetches = read_tables(spark, data_dir, "leads", "fetches")
    return crawl.build_frontier(crawl.filter_pending_leads(leads), fetches)


def _load_leads_with_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    leads, fetches = read_tables(spark, data_dir, "leads", "fetches")
    return crawl.with_visits(crawl.filter_pending_leads(leads), fetches)
