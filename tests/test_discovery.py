"""Test search result cleaning, lead discovery and search yield metrics."""

import json
from collections import defaultdict

import pytest
from leadloom.operators import search_yield
from leadloom.queries import discovery as queries
from leadloom.queries.discovery_sql import LEAD_CANDIDATES
from leadloom.runtime import create_local_relation
from leadloom.sources.ledger import LEADS_TABLE
from tests.helpers import day, records, result, table, collect_sorted_tuples

VERDICT_CASES = [
    (result(1, 2, "https://a.example/list", "Top 10 studios"), "listicle"),
    (result(1, 3, "a.example"), "no_domain"),
    (result(1, 5, "https://uk.linkedin.com/x", "Top 10"), "directory"),
    (result(1, 8, "https://www.a.example/", "\t"), "candidate"),
    (result(1, 9, "https://a.example/contact", "A", "hr@a.example"), "repeat_domain"),
    (result(1, 20, "https://b.example/", "B"), "over_limit"),
    (
        result(2, 1, "https://b.example/", " Beta Works ", "Write to HR@b.example."),
        "candidate",
    ),
    (result(2, 2, "https://a.example/", None), "candidate"),
]
RESULTS = [row for row, _ in VERDICT_CASES] * 2
SEARCHES = [
    dict(query_seq=n, city=" Port Vale ", area="", searched_at=day(0))
    for n in (1, 2, 3)
]


def greedy_cover(pairs, max_queries):
    domains_by_query, covered, selected = defaultdict(set), set(), []
    for query, domain in pairs:
        domains_by_query[query].add(domain)
    while len(selected) < max_queries and any(
        domains - covered for domains in domains_by_query.values()
    ):
        query = min(
            domains_by_query,
            key=lambda query: (-len(domains_by_query[query] - covered), query),
        )
        selected.append(
            (
                len(selected) + 1,
                query,
                len(domains_by_query[query] - covered),
                len(domains_by_query[query] | covered),
            )
        )
        covered |= domains_by_query[query]
    return selected


def test_template_search_summaries_on_sample_data(spark, data_dir, sql):
    summaries = records(queries.model_search_summaries(spark, data_dir))
    counts_sql = f"""SELECT query_seq, count(*), count(snippet_email)
        FROM ({LEAD_CANDIDATES}) JOIN searches USING (query_seq) GROUP BY ALL"""
    assert collect_sorted_tuples(
        summaries, "query_seq", "candidate_count", "with_email"
    ) == collect_sorted_tuples(sql(counts_sql))
    assert all(row["grounded"] and row["writer"] == "template" for row in summaries)


def test_query_cover_matches_greedy_reference_on_sample_data(spark, data_dir, sql):
    pairs = collect_sorted_tuples(sql(LEAD_CANDIDATES), "source_query", "domain")
    assert collect_sorted_tuples(queries.query_cover(spark, data_dir)) == greedy_cover(
        pairs, 20
    )


@pytest.mark.parametrize(
    "reach", [{}, dict(b="12345", a="12346", c="1234", e="78", d="89", f="1")]
)
def test_query_cover_considers_queries_outside_shortlist(spark, reach):
    pairs = [(query, domain) for query, domains in reach.items() for domain in domains]
    candidates_df = create_local_relation(
        spark, pairs * 2, "source_query string, domain string"
    )
    assert collect_sorted_tuples(
        search_yield.select_query_cover(candidates_df, shortlist=3)
    ) == greedy_cover(pairs, 20)
