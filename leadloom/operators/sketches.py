"""Approximate analytics using bounded-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom import vocabulary as V
from leadloom.functions.domains import COMPOUND_SUFFIXES, link_domain
from leadloom.functions.text import normalize_text
from leadloom.functions.times import week_start
from leadloom.operators.discovery import RESULT_KEY, with_blocklist_flag
from leadloom.operators.joins import lookup_join, tiled_join
from leadloom.operators.ordering import sliced_window
from leadloom.operators.reports import source_label
from leadloom.runtime import repartition_if_small, stage

# 2**14 registers give a standard error below one percent.
HLL_PRECISION = 14
REPLY_PERCENTILES = (50, 90, 99)
_MERGE_GROUPS = 512

# A Bloom filter block has eight 64-bit words. At 32 domains per block, the false positive rate is about 0.1%.
_BLOOM_WORDS = 8
_DOMAINS_PER_BLOCK = 32


def build_reach_sketches(searches: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute the exact ``candidate_count`` and a mergeable HyperLogLog ``sketch`` of domains per city and week."""
    normalized = searches.withColumns(
        {
            "city": normalize_text(F.col("city")),
            "week_start": week_start(F.col("searched_at")),
        }
    )
    return (
        candidates.join(normalized, "query_seq")
        .groupBy("city", "week_start")
        .agg(
            F.count("*").alias("candidate_count"),
            F.hll_sketch_agg("domain", HLL_PRECISION).alias("sketch"),
        )
    )


def estimate_domain_reach(sketches: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct domains from any number of ``build_reach_sketches`` outputs."""
    weekly = sketches.groupBy("city", "week_start").agg(
        F.sum("candidate_count").alias("candidate_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    cumulative_window = (
        Window.partitionBy("city")
        .orderBy("week_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return weekly.select(
        "city",
        "week_start",
        "candidate_count",
        F.hll_sketch_estimate("sketch").alias("week_domains"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "domains_to_date"
        ),
    )


def find_frequent_domains(
    results: DataFrame,
    blocklist: DataFrame,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
    min_share: float = 0.002,
) -> DataFrame:
    """Return every domain with at least ``min_share`` of the raw results, and none with less than half that share.

    Each task builds one frequent-items sketch with error below a quarter of ``min_share``, so only sketches are
    shuffled. They are merged in two stages so that no single task receives all of them.
    """
    domains = repartition_if_small(results, *RESULT_KEY).select(
        link_domain(F.col("href"), suffixes).alias("domain")
    )
    partials = (
        domains.selectExpr(
            "domain", f"spark_partition_id() % {_MERGE_GROUPS} AS merger"
        )
        .groupBy("merger")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(domain, {math.ceil(12 / min_share)}) AS sketch"
            ),
            F.count("domain").alias("total"),
        )
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch), {math.ceil(2 / min_share)})"
    # Spark cannot combine zero sketches, so group by a constant key: an empty input then produces no group.
    merged = partials.groupBy(F.lit("all")).agg(
        F.expr(f"{top_k_sql} AS leaders"), F.sum("total").alias("total")
    )
    top_domains = merged.selectExpr("inline(leaders)", "total")
    heavy_hitters = top_domains.filter(
        f"item IS NOT NULL AND count >= {0.75 * min_share} * total"
    )
    return with_blocklist_flag(
        heavy_hitters.selectExpr("item AS domain", "count AS estimated_count"),
        blocklist,
    )


def compute_reply_time_quantiles(sends: DataFrame, leads: DataFrame) -> DataFrame:
    """Compute approximate reply time percentiles by email source from the output of ``get_send_outcomes``."""
    replies = sends.filter(F.col("next_status").isin(*V.REPLY_STATUSES)).select(
        "seq", "lead_id", "wait_seconds"
    )
    labelled = lookup_join(
        replies,
        leads.select(F.col("id").alias("lead_id"), source_label()),
        "lead_id",
        "inner",
    )
    percentiles = F.percentile_approx(
        "wait_seconds", [pct / 100 for pct in REPLY_PERCENTILES], 2000
    )
    summary = labelled.groupBy("source_label").agg(
        F.count("*").alias("reply_count"), percentiles.alias("waits")
    )
    exploded = summary.select(
        "*", F.explode(F.map_from_arrays(F.lit(list(REPLY_PERCENTILES)), "waits"))
    )
    return exploded.selectExpr(
        "source_label", "key AS pct", "reply_count", "value AS wait_seconds"
    )


def build_domain_bloom_filter(leads: DataFrame) -> DataFrame:
    """Build a split-block Bloom filter of the ledger's domains, using just over two bytes per lead.

    The filter is a DataFrame with one row per block, so no single node has to build or hold it.
    """
    num_blocks = leads.count() // _DOMAINS_PER_BLOCK + 1
    word_aggs = (
        F.expr(f"bit_or({_bloom_bit(i)}) AS word_{i}") for i in range(_BLOOM_WORDS)
    )
    return (
        leads.groupBy(_bloom_block(num_blocks))
        .agg(*word_aggs)
        .withColumn("blocks", F.lit(num_blocks).cast("long"))
    )


def probe_domain_bloom_filter(domains: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_known`` from ``build_domain_bloom_filter`` output, with no false negatives and rare false positives."""
    size_row = bloom_filter.select("blocks").first()
    all_bits_set = " AND ".join(
        f"word_{i} & {_bloom_bit(i)} != 0" for i in range(_BLOOM_WORDS)
    )
    joined = lookup_join(
        domains.select("*", _bloom_block(size_row.blocks if size_row else 1)),
        bloom_filter,
        "block",
    )
    return joined.selectExpr(
        *domains.columns, f"coalesce({all_bits_set}, false) AS maybe_known"
    )


def _bloom_block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("domain"), F.lit(num_blocks)).alias("block")


def _bloom_bit(word_index: int) -> str:
    return f"shiftleft(1L, CAST(xxhash64({word_index}, domain) & 63 AS INT))"


def find_overlapping_queries(
    candidates: DataFrame, min_overlap: float = 0.2, min_domains: int = 10
) -> DataFrame:
    """Find query pairs whose full sets of domain hashes have a Jaccard similarity of at least ``min_overlap``.

    Uses prefix and positional filtering (Xiao et al., 2008): a pair matches on its rarest shared domain only if
    enough domains remain to reach the threshold, so a domain common to all queries does not pair them all.
    Intersections are then counted with a join, so no task has to collect all the domains of one query.
    """
    threshold = min_overlap - 1e-9
    hashed = stage(
        candidates.select("source_query", F.xxhash64("domain").alias("hash")).distinct()
    )
    set_sizes = (
        hashed.groupBy("source_query")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_domains)
    )
    query_hashes = stage(lookup_join(hashed, set_sizes, "source_query", "inner"))

    with_rarity = lookup_join(
        query_hashes,
        query_hashes.groupBy("hash").agg((-F.count("*")).alias("rarity")),
        "hash",
    )
    ranked = sliced_window(
        with_rarity, "source_query", ["rarity", "hash"], totals={"rest": "1"}
    )
    prefixes = stage(
        ranked.filter(f"rest >= {threshold}D * size").select(
            "hash", "source_query", "size", "rest"
        )
    )
    matches = tiled_join(
        *(
            prefixes.toDF("hash", f"query_{side}", f"size_{side}", f"rest_{side}")
            for side in "ab"
        ),
        "hash",
    )
    pruned = matches.filter(
        f"query_a < query_b AND least(rest_a, rest_b) * {1 + threshold}D >= {threshold}D * (size_a + size_b)"
    )
    candidate_pairs = stage(
        pruned.selectExpr("query_a", "query_b", "size_a + size_b AS sizes").distinct()
    )

    hashes_a = tiled_join(
        candidate_pairs,
        query_hashes.selectExpr("source_query AS query_a", "hash"),
        "query_a",
    )
    shared_hashes = hashes_a.join(
        query_hashes.selectExpr("source_query AS query_b", "hash"),
        ["query_b", "hash"],
        "left_semi",
    )
    intersection_sizes = shared_hashes.groupBy("query_a", "query_b", "sizes").count()
    overlaps = intersection_sizes.selectExpr(
        "query_a", "query_b", "count / (sizes - count) AS estimated_overlap"
    )
    return overlaps.filter(F.col("estimated_overlap") >= threshold)
