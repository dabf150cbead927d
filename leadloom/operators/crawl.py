"""Extract contact emails from the crawler's HTTP response log.

Only the latest response for each URL is used. Bodies are parsed before any shuffle,
so only a few bytes per response, and then one row per site, are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom import vocabulary as V
from leadloom.functions import robots
from leadloom.functions.emails import best_email_sql
from leadloom.functions.html import page_addresses
from leadloom.functions.sql import literals
from leadloom.functions.text import normalize_text
from leadloom.operators.joins import lookup_join, prefilter
from leadloom.operators.ordering import with_row_number
from leadloom.operators.validation import first_matching_condition
from leadloom.runtime import create_local_relation, repartition_if_small

# The pages most likely to list a contact, in crawl order.
CONTACT_PATHS = (
    "/",
    "/contact",
    "/contact-us",
    "/about",
    "/about-us",
    "/team",
    "/careers",
)
ROBOTS_PATH = "/robots.txt"

_SITE_PATHS = (ROBOTS_PATH, *CONTACT_PATHS)
_PATHS = f"array({literals(CONTACT_PATHS)})"
_IS_ROBOTS_FILE = f"url LIKE 'https://%{ROBOTS_PATH}'"
# Capture everything between the scheme and the last slash, since ledger domains are requested as stored.
_URL_DOMAIN_EXPR = "regexp_extract(url, '(?s)://(.*)/') AS domain"


def get_current_pages(fetches: DataFrame) -> DataFrame:
    """Return the latest response for each URL if its status is 200. Null bodies become empty strings."""
    pages = _get_latest_per_url(fetches, "body", F.expr("coalesce(body, '')"))
    return pages.filter("body IS NOT NULL").select(
        "url", "fetch_id", "fetched_at", "body"
    )


def extract_page_emails(fetches: DataFrame) -> DataFrame:
    """Return the ``url`` and sorted ``emails`` of each current HTML page that contains an email."""
    pages = repartition_if_small(
        fetches.filter(f"NOT endswith(url, '{ROBOTS_PATH}')"), "fetch_id"
    )
    return (
        _get_latest_per_url(pages, "emails", page_addresses("body"))
        .filter("size(emails) > 0")
        .select("url", "emails")
    )


def select_best_email_per_page(fetches: DataFrame) -> DataFrame:
    """Return each page's top-ranked ``email``, its ``tier``, and the page's email count."""
    pages = extract_page_emails(fetches).selectExpr(
        "*", f"{best_email_sql('emails')} AS best"
    )
    return pages.selectExpr(
        "url", "best.email", "best.tier", "bigint(size(emails)) AS email_count"
    )


def extract_robots_rules(fetches: DataFrame) -> DataFrame:
    """Return the numbered rules that apply to the crawler from each site's current robots.txt."""
    robots_files = _get_latest_per_url(
        repartition_if_small(fetches.filter(_IS_ROBOTS_FILE), "fetch_id"),
        "rules",
        robots.applying_rules("body"),
    )
    exploded_rules = robots_files.selectExpr(_URL_DOMAIN_EXPR, "posexplode(rules)")
    return exploded_rules.selectExpr(
        "domain", "pos + 1 AS rule_no", "col.path", "col.allows"
    )


def filter_pending_leads(leads: DataFrame) -> DataFrame:
    """Return the leads that still need an email address."""
    return leads.filter(f"status = '{V.PENDING}'")


def build_frontier(leads: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return each lead's seven ranked contact URLs with an ``allowed`` flag from robots.txt."""
    robots_files = repartition_if_small(fetches.filter(_IS_ROBOTS_FILE), "fetch_id")
    permissions = _get_latest_per_url(
        robots_files, "permissions", robots.permissions("body", CONTACT_PATHS)
    )
    sites = lookup_join(
        leads.select("id", "domain"),
        permissions.selectExpr(_URL_DOMAIN_EXPR, "permissions"),
        "domain",
    )
    return sites.selectExpr("*", f"posexplode({_PATHS}) AS (pos, path)").selectExpr(
        "id AS lead_id",
        "pos + 1 AS path_rank",
        "concat('https://', domain, path) AS url",
        "coalesce(permissions[pos], true) AS allowed",
    )


def build_site_visits(
    fetches: DataFrame, wanted: DataFrame | None = None, http_fallback: bool = False
) -> DataFrame:
    """Return one row per ``domain`` with a ``visits`` array holding the crawl result for each contact path.

    A visit holds ``path_rank``, ``scheme``, ``allowed``, ``responded``, ``status_code`` and ``emails``.
    ``http_fallback`` adds ``fallback_visits``, which uses the plain HTTP response wherever HTTPS failed with
    a certificate error. Domains not in ``wanted`` may be filtered out. Also supports streaming DataFrames.
    """
    schemes = ("https", "http") if http_fallback else ("https",)
    latest_response_aggs = (
        F.expr(
            f"max(if(scheme = '{scheme}' AND path = '{path}', response, NULL)) AS {scheme}_{index}"
        )
        for scheme in schemes
        for index, path in enumerate(_SITE_PATHS)
    )
    sites = (
        _parse_responses(fetches, schemes, wanted)
        .groupBy("domain")
        .agg(*latest_response_aggs)
    )
    path_indices = range(len(_SITE_PATHS))
    visit_columns = [
        _build_visits_column([f"https_{index}" for index in path_indices]).alias(
            "visits"
        )
    ]
    if http_fallback:
        fallback_exprs = [
            f"if(https_{index}.bad_certificate, http_{index}, https_{index})"
            for index in path_indices
        ]
        visit_columns.append(
            _build_visits_column(fallback_exprs).alias("fallback_visits")
        )
    return sites.select("domain", *visit_columns)


def with_visits(
    leads: DataFrame, fetches: DataFrame, http_fallback: bool = False
) -> DataFrame:
    """Join leads to ``build_site_visits``, renaming ``id`` to ``lead_id``. Visits are null for unfetched sites."""
    sites = build_site_visits(fetches, leads.select("domain"), http_fallback)
    return lookup_join(leads.withColumnRenamed("id", "lead_id"), sites, "domain")


def get_first_email_match(visits_col: str = "visits") -> Column:
    """Return the ``tier``, ``path_rank``, ``email`` and ``scheme`` of the best email on the first page with one."""
    return F.expr(f"get({_email_matches_sql(visits_col)}, 0)")


def select_first_emails(
    lead_visits: DataFrame, visits_col: str = "visits"
) -> DataFrame:
    """Return the leads resolved by the crawl, with the matching ``path_rank``, ``url`` and ``email``.

    The first allowed page with an email takes precedence, even if a later page has a better one.
    """
    resolved_leads = lead_visits.selectExpr(
        "*", f"inline(slice({_email_matches_sql(visits_col)}, 1, 1))"
    )
    return resolved_leads.withColumn(
        "url", F.expr(f"concat(scheme, '://', domain, element_at({_PATHS}, path_rank))")
    )


def select_best_email_per_site(lead_visits: DataFrame) -> DataFrame:
    """Return the best email across each lead's site, alongside the email from the first matching page."""
    matches = lead_visits.selectExpr(
        "lead_id", f"{_email_matches_sql('visits')} AS finds"
    ).filter("size(finds) > 0")
    return matches.selectExpr(
        "lead_id", "array_min(finds) AS best", "finds[0] AS first"
    ).selectExpr(
        "lead_id",
        "best.email",
        "best.tier",
        "best.path_rank",
        "first.email AS first_page_email",
        "best.tier < first.tier AS improved",
    )


def build_lookup_queue(lead_visits: DataFrame) -> DataFrame:
    """Return the leads the crawl did not resolve, numbered oldest first, each with a ``reason``."""

    def no_allowed_visit(condition: str) -> str:
        return f"NOT exists(visits, visit -> visit.allowed AND {condition})"

    reason = first_matching_condition(
        robots=no_allowed_visit("true"),
        not_fetched=f"visits IS NULL OR {no_allowed_visit('visit.responded')}",
        unreachable=no_allowed_visit("visit.status_code IS NOT NULL"),
        no_page=no_allowed_visit("visit.status_code <=> 200"),
        no_address="true",
    )
    unresolved_leads = lead_visits.filter(get_first_email_match().isNull()).select(
        "lead_id", "domain", "date_added", reason.alias("reason")
    )
    return with_row_number(
        unresolved_leads, ["date_added", "lead_id"], "position"
    ).select("lead_id", "domain", "position", "reason")


def get_attempted_paths(lead_visits: DataFrame) -> DataFrame:
    """Return one row per lead and contact path, up to and including the first path that yields an email."""
    with_match_rank = lead_visits.withColumn(
        "found_at", get_first_email_match()["path_rank"]
    )
    attempts = with_match_rank.selectExpr(
        "*",
        f"explode(sequence(1, coalesce(found_at, {len(CONTACT_PATHS)}))) AS path_rank",
    )
    return attempts.withColumn(
        "visit", F.expr("element_at(visits, path_rank)")
    ).selectExpr(
        "lead_id",
        "path_rank",
        f"concat('https://', domain, element_at({_PATHS}, path_rank)) AS url",
        "coalesce(visit.allowed, true) AS allowed",
        "coalesce(visit.responded, false) AS responded",
        "visit.status_code",
        "path_rank <=> found_at AS found",
    )


def compute_path_yield(lead_visits: DataFrame) -> DataFrame:
    """For each contact path, count the leads that reach it, are disallowed, get a page and are resolved by it."""
    counts = (
        get_attempted_paths(lead_visits)
        .groupBy("path_rank")
        .agg(
            F.count("*").alias("reached"),
            F.expr("count_if(NOT allowed) AS disallowed"),
            F.expr("count_if(allowed AND status_code = 200) AS pages"),
            F.count_if("found").alias("found"),
        )
    )
    paths = create_local_relation(
        lead_visits.sparkSession,
        list(enumerate(CONTACT_PATHS, 1)),
        "path_rank int, path string",
    )
    return paths.join(counts, "path_rank", "left").fillna(0)


def build_retry_list(lead_visits: DataFrame) -> DataFrame:
    """Return the allowed URLs that could still change a lead's email, each with a retry ``reason``."""
    reason = first_matching_condition(
        not_fetched="NOT responded",
        unreachable="status_code IS NULL",
        server_busy="status_code = 429 OR status_code >= 500",
    )
    urls = (
        get_attempted_paths(lead_visits)
        .filter("allowed")
        .select("lead_id", "path_rank", "url", reason.alias("reason"))
    )
    return urls.filter("reason IS NOT NULL")


def find_stale_contacts(leads: DataFrame, fetches: DataFrame) -> DataFrame:
    """Find crawled emails no longer listed on the site's current pages, with a ``replacement`` if one exists."""
    crawled_leads = leads.filter(
        (F.col("email_source") == V.SOURCE_CRAWLER) & (F.col("contact_email") != "")
    )
    lead_pages = with_visits(crawled_leads, fetches).withColumns(
        {
            "pages": F.expr(
                "filter(visits, visit -> visit.allowed AND visit.status_code = 200)"
            ),
            "wanted": normalize_text(F.col("contact_email")),
        }
    )
    stale_leads = lead_pages.filter(
        "size(pages) > 0 AND NOT array_contains(flatten(pages.emails), wanted)"
    )
    return stale_leads.select(
        "lead_id",
        F.expr("contact_email AS stored_email"),
        get_first_email_match()["email"].alias("replacement"),
    )


def build_enrichment_updates(
    leads: DataFrame, found_emails: DataFrame, source: str
) -> DataFrame:
    """Return updated ledger rows for leads with a found ``email``, marking them ready for drafting."""
    updates = {
        "contact_email": F.col("email"),
        "email_source": F.lit(source),
        "status": F.lit(V.READY),
    }
    return (
        leads.join(found_emails.selectExpr("lead_id AS id", "email"), "id")
        .withColumns(updates)
        .select(*leads.columns)
    )


def enrich_counters(leads: DataFrame, found_emails: DataFrame) -> DataFrame:
    """Return a single row with the ``attempted``, ``found`` and ``missed`` counts for pending leads."""
    hit_flags = (
        filter_pending_leads(leads)
        .selectExpr("false AS hit")
        .union(found_emails.selectExpr("true"))
    )
    counts = hit_flags.selectExpr(
        "count_if(NOT hit) AS attempted", "count_if(hit) AS found"
    )
    return counts.selectExpr("*", "attempted - found AS missed")


def _get_latest_per_url(
    fetches: DataFrame, output_col: str, value_expr: Column
) -> DataFrame:
    """Return each URL's latest response with ``value_expr`` as ``output_col``, null unless the status is 200."""
    responses = fetches.withColumn(
        output_col, F.when(F.expr("status_code = 200"), value_expr)
    )
    latest = responses.groupBy("url").agg(
        F.expr(f"max(struct(fetched_at, fetch_id, {output_col})) AS response")
    )
    return latest.select("url", "response.*")


def _parse_responses(
    fetches: DataFrame, schemes: Sequence[str], wanted: DataFrame | None
) -> DataFrame:
    """Parse the responses for each site's eight URLs into ``response`` structs that sort by fetch time."""
    responses = fetches.selectExpr(
        "*",
        _URL_DOMAIN_EXPR,
        "substring_index(url, '://', 1) AS scheme",
        "concat('/', substring_index(url, '/', -1)) AS path",
    ).filter(
        f"url LIKE '%://%/%' AND scheme IN ({literals(schemes)}) AND path IN ({literals(_SITE_PATHS)})"
    )
    if wanted is not None:
        responses = prefilter(responses, wanted, "domain")

    is_page, is_robots = (
        F.expr(f"status_code = 200 AND path {op} '{ROBOTS_PATH}'") for op in ("!=", "=")
    )
    parsed_columns = {
        "emails": F.when(is_page, page_addresses("body")),
        "permissions": F.when(is_robots, robots.permissions("body", CONTACT_PATHS)),
    }
    outcome_fields = "scheme, status_code, error <=> 'ssl' AS bad_certificate"
    response_expr = f"struct(fetched_at, fetch_id, {outcome_fields}, emails, permissions) AS response"
    return (
        repartition_if_small(responses, "fetch_id")
        .withColumns(parsed_columns)
        .selectExpr("domain", "scheme", "path", response_expr)
    )


def _build_visits_column(response_exprs: Sequence[str]) -> Column:
    """Build the array of seven visits from SQL expressions for the latest response to each of ``_SITE_PATHS``."""
    robots_file, *pages = response_exprs
    visits = (
        f"""named_struct('path_rank', {rank}, 'scheme', {page}.scheme,
            'allowed', coalesce({robots_file}.permissions[{rank - 1}], true),
            'responded', {page} IS NOT NULL, 'status_code', {page}.status_code, 'emails', {page}.emails)"""
        for rank, page in enumerate(pages, 1)
    )
    return F.expr(f"array({', '.join(visits)})")


def _email_matches_sql(visits_col: str) -> str:
    """Return SQL for an array of the best email on each allowed page that has one, in path order."""
    best_email = best_email_sql("visit.emails")
    match_struct = f"struct({best_email}.tier AS tier, visit.path_rank AS path_rank, {best_email}.email AS email, visit.scheme AS scheme)"
    return f"transform(filter({visits_col}, visit -> visit.allowed AND size(visit.emails) > 0), visit -> {match_struct})"
