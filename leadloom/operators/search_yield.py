"""Search yield analysis: query saturation, query selection by domain coverage, and directory site detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.text import or_else
from leadloom.operators.discovery import exclude_blocklisted_domains
from leadloom.operators.joins import lookup_join
from leadloom.operators.ordering import sliced_window
from leadloom.runtime import create_local_relation, stage

MIN_SUSPECT_TITLES = 10
COVER_BUDGET = 20
# Number of queries compared in each greedy pass. A pass collects at most 2**16 counts to the driver.
COVER_SHORTLIST = 16


def compute_search_saturation(
    results: DataFrame, candidates: DataFrame, leads: DataFrame
) -> DataFrame:
    """For each run of each query, count the domains that are in neither the ledger nor an earlier search."""
    run_key = ["source_query", "query_seq"]
    run_domains = stage(candidates.select(*run_key, "domain"))
    first_run_aggs = F.expr("min_by(source_query, query_seq) AS source_query"), F.expr(
        "min(query_seq) AS query_seq"
    )
    new_domains = (
        run_domains.groupBy("domain")
        .agg(*first_run_aggs)
        .join(leads.select("domain"), "domain", "left_anti")
    )
    flags = (
        results.selectExpr(*run_key, "0 AS candidate", "0 AS debut")
        .union(run_domains.selectExpr(*run_key, "1", "0"))
        .union(new_domains.selectExpr(*run_key, "0", "1"))
    )
    runs = flags.groupBy(*run_key).agg(
        F.sum("candidate").alias("candidate_count"), F.sum("debut").alias("new_domains")
    )
    cumulative = sliced_window(
        runs,
        "source_query",
        ["query_seq"],
        totals={"run_no": "1", "new_so_far": "new_domains"},
    )
    return cumulative.select(
        *run_key, "run_no", "candidate_count", "new_domains", "new_so_far"
    )


def find_suspected_directories(
    annotated_results: DataFrame,
    blocklist: DataFrame,
    min_titles: int = MIN_SUSPECT_TITLES,
) -> DataFrame:
    """Find likely directory sites: non-blocklisted domains with at least ``min_titles`` distinct titles."""
    allowed_results = exclude_blocklisted_domains(
        annotated_results.filter("domain IS NOT NULL"), blocklist
    )
    return (
        allowed_results.groupBy("domain")
        .agg(
            F.count_distinct(or_else(F.lower("title"), None)).alias("title_count"),
            F.count("*").alias("result_count"),
            F.count_distinct("query_seq").alias("search_count"),
            F.avg(F.col("is_listicle").cast("int")).alias("listicle_share"),
        )
        .filter(F.col("title_count") >= min_titles)
    )


def select_query_cover(
    candidates: DataFrame,
    max_queries: int = COVER_BUDGET,
    shortlist: int = COVER_SHORTLIST,
) -> DataFrame:
    """Greedily select queries for maximum domain coverage, breaking ties by code point order."""
    uncovered = candidates.select("source_query", "domain").distinct()
    selected: list[tuple[int, str, int, int]] = []
    covered_count = 0
    while len(selected) < max_queries:
        uncovered = stage(uncovered)
        batch = _select_greedy_batch(uncovered, max_queries - len(selected), shortlist)
        if not batch:
            break
        for query, gain in batch.items():
            covered_count += gain
            selected.append((len(selected) + 1, query, gain, covered_count))
        newly_covered = uncovered.filter(F.col("source_query").isin(*batch)).select(
            "domain"
        )
        uncovered = lookup_join(uncovered, newly_covered, "domain", "left_anti")
    schema = "pick_no int, source_query string, new_domains long, covered_domains long"
    return create_local_relation(candidates.sparkSession, selected, schema)


def _select_greedy_batch(
    uncovered: DataFrame, wanted: int, shortlist: int
) -> dict[str, int]:
    """Select up to ``wanted`` more queries in one greedy pass, and return them with their marginal gains.

    Spark counts the domains for each combination of the top queries. Marginal gains never increase, so the best
    shortlisted query is the exact greedy choice as long as it beats the current gain of the best excluded query.
    """
    query_counts = (
        uncovered.groupBy("source_query")
        .count()
        .orderBy(F.desc("count"), "source_query")
        .take(shortlist + 1)
    )
    top_queries = [row.source_query for row in query_counts[:shortlist]]
    if not top_queries:
        return {}
    cutoff = min(
        [(-row["count"], row.source_query) for row in query_counts[shortlist:]],
        default=(0, ""),
    )
    indexed = uncovered.withColumn(
        "place", F.array_position(F.lit(top_queries), F.col("source_query"))
    ).filter("place > 0")
    domain_masks = indexed.groupBy("domain").agg(
        F.expr("bit_or(shiftleft(1L, place - 1)) AS members")
    )
    mask_counts = domain_masks.groupBy("members").count().collect()

    selected: dict[str, int] = {}
    indices = range(len(top_queries))
    while len(selected) < wanted:
        gains = [
            sum(count for mask, count in mask_counts if mask >> i & 1) for i in indices
        ]
        best = min(indices, key=lambda i: (-gains[i], top_queries[i]))
        if (-gains[best], top_queries[best]) >= cutoff:
            break
        selected[top_queries[best]] = gains[best]
        mask_counts = [
            (mask, count) for mask, count in mask_counts if not mask >> best & 1
        ]
    return selected
