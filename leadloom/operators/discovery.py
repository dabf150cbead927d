"""Transform raw search results into company candidates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom import vocabulary as V
from leadloom.functions.domains import COMPOUND_SUFFIXES, link_domain
from leadloom.functions.emails import extract_first_email
from leadloom.functions.searches import is_listicle
from leadloom.functions.sql import built_once, literal
from leadloom.functions.text import or_empty, strip
from leadloom.operators.joins import has_hot_key, lookup_join
from leadloom.operators.ordering import top_n_per_group
from leadloom.runtime import repartition_if_small

MAX_RESULTS = 10
RESULT_KEY = ["query_seq", "result_rank"]
# Skew threshold: if a search has more rows than this, deduplicate in a separate shuffle before grouping by search.
HOT_SEARCH_ROWS = 100_000


def clean_results(results: DataFrame) -> DataFrame:
    """Deduplicate results, replace missing fields with empty strings and strip the title."""
    return results.select(
        *RESULT_KEY,
        "source_query",
        or_empty(F.col("href")).alias("href"),
        strip(or_empty(F.col("title"))).alias("title"),
        or_empty(F.col("body")).alias("body"),
    ).dropDuplicates(RESULT_KEY)


def describe_results(
    results: DataFrame, suffixes: Sequence[str] = COMPOUND_SUFFIXES
) -> DataFrame:
    """Return deduplicated results with a stripped ``title``, ``domain``, ``is_listicle`` and ``snippet_email``.

    These columns are derived before deduplication so that snippets are never shuffled.
    """
    return _annotate_results(results, suffixes).dropDuplicates(RESULT_KEY)


def select_top_results(results: DataFrame, max_results: int = MAX_RESULTS) -> DataFrame:
    """Keep the ``max_results`` lowest ranks in each search, including duplicates. Ranks may have gaps."""
    ranked = results.selectExpr(
        "*", "dense_rank() OVER (PARTITION BY query_seq ORDER BY result_rank) AS _place"
    )
    return ranked.filter(f"_place <= {int(max_results)}").drop("_place")


def with_blocklist_flag(df: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Add a ``listed`` flag: whether the row's ``domain`` exactly matches a blocklist entry."""
    joined = lookup_join(
        df, blocklist.selectExpr("domain", "true AS listed").distinct(), "domain"
    )
    return joined.selectExpr(*df.columns, "listed IS NOT NULL AS listed")


def exclude_blocklisted_domains(df: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return the rows whose ``domain`` is not on the blocklist."""
    return lookup_join(
        df, blocklist.select("domain"), "domain", "left_anti"
    ).selectExpr(*df.columns)


def deduplicate_by_domain(results: DataFrame) -> DataFrame:
    """Keep the best-ranked result for each domain within each search."""
    return top_n_per_group(results, "query_seq, domain", "result_rank")


def find_candidates(
    results: DataFrame,
    blocklist: DataFrame,
    max_results: int = MAX_RESULTS,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return one candidate per search and company domain, from the top results that pass every filter.

    The company name is the full title, or the domain if the title is blank. Unless a search is a hot key,
    results are shuffled once, by search; deduplicating by domain also removes duplicate rows.
    """
    top_results = _annotate_top_results(results, max_results, suffixes)
    candidates = exclude_blocklisted_domains(
        deduplicate_by_domain(
            top_results.filter("domain IS NOT NULL AND NOT is_listicle")
        ),
        blocklist,
    )
    return candidates.selectExpr(
        "query_seq",
        "domain",
        "result_rank",
        "if(title = '', domain, title) AS company_name",
        "href AS raw_url",
        "snippet_email",
        "source_query",
    )


def triage_results(
    results: DataFrame,
    blocklist: DataFrame,
    max_results: int = MAX_RESULTS,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Label each result with a ``verdict``: 'candidate', or the first ``find_candidates`` rule that drops it."""
    # Use the same rows and columns on both sides of the join so that they share one scan.
    annotated = _annotate_results(
        results.filter("query_seq IS NOT NULL AND result_rank IS NOT NULL"), suffixes
    )
    deduplicated = annotated.select(*RESULT_KEY, "domain", "is_listicle").distinct()
    first_usable_expr = "min(if(is_listicle, NULL, result_rank)) OVER (PARTITION BY query_seq, domain) AS first_usable"
    top_results = with_blocklist_flag(
        select_top_results(deduplicated, max_results).selectExpr(
            "*", first_usable_expr
        ),
        blocklist,
    )
    verdict_expr = """CASE WHEN domain IS NULL THEN 'no_domain' WHEN listed THEN 'directory' WHEN is_listicle THEN 'listicle'
        WHEN result_rank > first_usable THEN 'repeat_domain' ELSE 'candidate' END AS verdict"""
    classified = deduplicated.drop("is_listicle").join(
        top_results.selectExpr(*RESULT_KEY, verdict_expr), RESULT_KEY, "left"
    )
    return classified.fillna({"verdict": "over_limit"})


def get_first_snippet_emails(
    results: DataFrame,
    blocklist: DataFrame,
    max_results: int = MAX_RESULTS,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return the first ``email`` per ``domain`` from any usable result, even one not selected as a candidate."""
    top_results = _annotate_top_results(results, max_results, suffixes)
    results_with_email = top_results.filter(
        "domain IS NOT NULL AND NOT is_listicle AND snippet_email IS NOT NULL"
    )
    first_email = F.min(
        F.struct(*RESULT_KEY, F.col("snippet_email").alias("email"))
    ).alias("first")
    return exclude_blocklisted_domains(
        results_with_email.groupBy("domain").agg(first_email), blocklist
    ).select("domain", "first.*")


def candidates_to_requests(candidates: DataFrame) -> DataFrame:
    """Map candidates to the lead request schema, keeping their ordering columns."""
    return candidates.selectExpr(
        *RESULT_KEY,
        "company_name",
        "domain AS raw_domain",
        f"'{V.OPEN_CATEGORY}' AS category",
        f"'{V.AUTOMATIC}' AS processing_mode",
        "snippet_email AS contact_email",
        f"if(snippet_email IS NULL, NULL, '{V.SOURCE_SNIPPET}') AS email_source",
        "source_query",
    )


def scout_counters(
    searches: DataFrame, requests: DataFrame, inserted_leads: DataFrame
) -> DataFrame:
    """Count the candidates, inserted leads and inserted leads with an email for each search."""
    tagged_rows = (
        searches.selectExpr("query_seq", "'search' AS kind", "false AS has_email")
        .union(requests.selectExpr("query_seq", "'candidate'", "false"))
        .union(
            inserted_leads.selectExpr(
                "query_seq", "'inserted'", "contact_email IS NOT NULL"
            )
        )
    )
    counts = tagged_rows.groupBy("query_seq").agg(
        *(
            F.expr(f"count_if(kind = '{kind}') AS {kind}")
            for kind in ("search", "candidate", "inserted")
        ),
        F.count_if("has_email").alias("with_email"),
    )
    return counts.filter("search > 0").selectExpr(
        "query_seq",
        "candidate AS raw_candidates",
        "inserted",
        "candidate - inserted AS skipped_duplicate",
        "with_email",
        "inserted - with_email AS pending_email",
    )


def with_candidate_lists(searches: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add a ``found`` array to each search, holding its candidates (at most ``max_results``) in rank order."""
    candidate_struct = F.struct(
        "result_rank", "company_name", "domain", "snippet_email"
    )
    candidate_lists = candidates.groupBy("query_seq").agg(
        F.sort_array(F.collect_list(candidate_struct)).alias("found")
    )
    return searches.join(candidate_lists, "query_seq", "left").withColumn(
        "found", F.coalesce("found", F.array())
    )


def format_tool_digest(candidates_col: str) -> Column:
    """Format candidates as a bullet list for the response to an agent's search tool call."""
    return _format_bullets(
        candidates_col, ", email: ", "", "No candidate companies found for this query."
    )


def format_summary_digest(candidates_col: str) -> Column:
    """Format candidates as a bullet list to use as input for a written summary."""
    return _format_bullets(
        candidates_col, ", email found: ", ", no email found", "(none found)"
    )


def _format_bullets(
    candidates_col: str, email_prefix: str, no_email_text: str, empty_message: str
) -> Column:
    contact = f"coalesce(concat({literal(email_prefix)}, entry.snippet_email), {literal(no_email_text)})"
    bullets = f"transform({candidates_col}, entry -> concat('- ', entry.company_name, ' (', entry.domain, ')', {contact}))"
    return F.expr(
        rf"if(size({candidates_col}) > 0, array_join({bullets}, '\n'), {literal(empty_message)})"
    )


def _annotate_top_results(
    results: DataFrame, max_results: int, suffixes: Sequence[str]
) -> DataFrame:
    """Annotate each search's top results, deduplicating first if any search is a hot key.

    Duplicates tie on rank, so the rank limit alone would not bound the rows shuffled to a search's task.
    """
    annotate = (
        describe_results
        if has_hot_key(results, "query_seq", HOT_SEARCH_ROWS)
        else _annotate_results
    )
    return select_top_results(annotate(results, suffixes), max_results)


def _annotate_results(results: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    return (
        repartition_if_small(results, "query_seq")
        .withColumns(_build_annotation_columns(tuple(suffixes)))
        .drop("body")
    )


@built_once
def _build_annotation_columns(suffixes: tuple[str, ...]) -> dict[str, Column]:
    title = F.col("title")
    return {
        "title": strip(or_empty(title)),
        "domain": link_domain(F.col("href"), suffixes),
        "is_listicle": is_listicle(title),
        "snippet_email": extract_first_email(F.concat_ws(" ", title, "body")),
    }
