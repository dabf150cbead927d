"""Tests that skew-handling operators return the same results as their standard Spark equivalents."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from leadloom.operators import components
from leadloom.operators.joins import (
    lookup_join,
    prune_to_batch_keys,
    prefilter,
    tiled_join,
)
from leadloom.operators.ordering import with_row_number, sliced_window
from leadloom.runtime import create_local_relation
from tests import brute_force
from tests.helpers import assert_rows_equal, settings, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which key 0 holds about half of the rows."""
    return spark.range(600).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 37) AS key", "if(id % 97 < 3, id, NULL) AS rare"
    )


def max_hot_key_fraction(df):
    """Return the largest fraction of the hot key's rows in one partition; an unsalted shuffle join gives 1."""
    partition_counts = Counter(
        pid
        for key, pid in collect_sorted_tuples(df.select("key", F.spark_partition_id()))
        if key == 0
    )
    return max(partition_counts.values()) / partition_counts.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_distributes_hot_key(spark, rows, how):
    facts_df = rows.withColumn("key", F.expr("if(id % 5 = 1, NULL, key)"))
    lookup_df = spark.range(how == "left_anti", 20).selectExpr(
        "id AS key", "string(id) AS name"
    )
    joined_df = lookup_join(facts_df, lookup_df, "key", how, rows_per_salt=20)
    assert_rows_equal(joined_df, facts_df.join(lookup_df, "key", how))
    assert max_hot_key_fraction(joined_df) < 0.6


def test_tiled_join_distributes_key_skewed_on_both_sides(rows):
    left_df = rows.select("key", "id")
    right_df = rows.filter("id < 90").selectExpr("key", "id AS other")
    joined_df = tiled_join(left_df, right_df, "key", rows_per_tile=20)
    assert_rows_equal(joined_df, left_df.join(right_df, "key"))
    assert max_hot_key_fraction(joined_df) < 0.6


def test_prefilter_is_skipped_above_max_keys(spark, rows):
    keys_df = spark.range(1, 4).toDF("key")
    assert_rows_equal(prefilter(rows, keys_df, "key"), rows.filter("key IN (1, 2, 3)"))
    assert prefilter(rows, keys_df, "key", max_keys=2) is rows


def test_large_table_is_pruned_to_small_batch_keys(spark, rows):
    batch_df = spark.range(1, 4).toDF("key")
    assert prune_to_batch_keys(batch_df, rows, "key") is rows
    with settings(spark, autoBroadcastJoinThreshold="100"):
        assert_rows_equal(
            prune_to_batch_keys(batch_df, rows, "key"), rows.filter("key IN (1, 2, 3)")
        )


def test_with_row_number_matches_global_window(rows):
    numbered_df = with_row_number(rows, [F.desc("key"), "id"], "place", first=10)
    assert_rows_equal(
        numbered_df,
        rows.selectExpr("*", "row_number() OVER (ORDER BY key DESC, id) + 9 AS place"),
    )
    assert max_hot_key_fraction(numbered_df) < 0.6
    assert (
        collect_sorted_tuples(with_row_number(rows.filter("id < 0"), ["id"], "place"))
        == []
    )


def test_sliced_window_propagates_values_across_slices(rows):
    actual_df = sliced_window(
        rows,
        "key",
        ["id"],
        totals={"place": "1", "total": "id"},
        previous={"before": "rare", "opening": "if(id = 0, id, NULL)"},
        following={"after": "rare"},
    )
    over_clause = "OVER (PARTITION BY key ORDER BY id)"
    expected_df = rows.selectExpr(
        "*",
        f"row_number() {over_clause} AS place",
        f"sum(id) {over_clause} AS total",
        f"lag(rare) IGNORE NULLS {over_clause} AS before",
        f"lag(if(id = 0, id, NULL)) IGNORE NULLS {over_clause} AS opening",
        f"lead(rare) IGNORE NULLS {over_clause} AS after",
    )
    assert_rows_equal(actual_df, expected_df)


def test_connected_components_handles_long_chain_and_star(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", 1)
    nodes = random.Random(0).sample(range(-500, 500), 150)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *((nodes[50], node) for node in nodes[51:140]),
        (nodes[145], nodes[145]),
    ]
    expected_roots = brute_force.components(nodes, edges)
    actual_df = components.connected_components(
        create_local_relation(spark, edges * 2, "a long, b long")
    )
    assert collect_sorted_tuples(actual_df) == sorted(
        (node, root) for node, root in expected_roots.items() if node != root
    )
