"""Test that sketch estimates stay within their stated error bounds."""

import math
import random

import pytest
from leadloom.operators import sketches
from leadloom.queries.discovery_sql import LEAD_CANDIDATES, URL_DOMAIN_FILTER
from leadloom.sources.exports import export_table_if_absent
from leadloom.sources.files import Location
from tests.helpers import make_request, collect_sorted_tuples


def test_domain_bloom_filter_is_compact(spark, tmp_path):
    leads_df = spark.range(200_000).selectExpr(
        "concat('site', id, '.example') AS domain"
    )
    bloom_df = export_table_if_absent(
        sketches.build_domain_bloom_filter(leads_df), tmp_path / "bloom"
    )
    assert Location(spark, tmp_path / "bloom").size() < 3 * 200_000
    assert collect_sorted_tuples(
        sketches.probe_domain_bloom_filter(leads_df.limit(1), bloom_df.limit(0)),
        "maybe_known",
    ) == [(False,)]


def test_query_overlap_with_large_sets_and_high_frequency_domain(spark):
    large_df = spark.range(9000).selectExpr(
        "stack(2, 'a', string(id), 'b', string(id + 4500)) AS (source_query, domain)"
    )
    small_df = spark.range(3000).selectExpr(
        "concat('q', id div 10)", "if(id % 10 = 0, 'everywhere', concat('own', id))"
    )
    assert collect_sorted_tuples(
        sketches.find_overlapping_queries(large_df.union(small_df))
    ) == [("a", "b", pytest.approx(1 / 3, abs=0.07))]


def test_query_overlap_with_unequal_set_sizes(spark):
    domains_df = spark.range(20 * 2_400).selectExpr(
        "id div 2400 AS pair", "id % 4 = 0 AS shared", "string(id) AS domain"
    )
    large_df = domains_df.selectExpr("concat('large', pair) AS source_query", "domain")
    small_df = domains_df.filter("shared").selectExpr("concat('small', pair)", "domain")
    expected = sorted((f"large{pair}", f"small{pair}", 0.25) for pair in range(20))
    assert (
        collect_sorted_tuples(
            sketches.find_overlapping_queries(large_df.union(small_df))
        )
        == expected
    )
