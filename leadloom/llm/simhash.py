"""SimHash near-duplicate detection (Charikar, 2002), using exact search over vantage-point trees.

Texts are scanned once and their fingerprints deduplicated, so exact duplicates add no search cost. The top levels
of the tree partition the fingerprints into shards. One task searches each shard, and one searches each pair of
shards, receiving only the fingerprints near their shared boundary. Tasks emit spanning edges rather than all pairs.
"""

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from leadloom.llm.arrays import sizes_to_row_indices, concat_ranges
from leadloom.llm.batches import add_columns_in_batches, temp_column_name
from leadloom.llm.vantage import ShardTree, find_close_pairs, build_shard_trees
from leadloom.llm.words import LOWERCASE_TABLE, Words
from leadloom.operators.components import connected_components
from leadloom.operators.joins import lookup_join
from leadloom.runtime import stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHINGLE_SEED = 42
FINGERPRINTS_PER_SHARD = 100_000

# Sample size for choosing shard boundaries: fingerprints per shard, and the overall cap.
_SAMPLED_PER_SHARD, _MAX_SAMPLED = 500, 4_000_000
_ROUTING_BATCH_SIZE = 1_024
_TASKS_PER_SHARD = 4
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``: the bitwise strict majority of the XXH64 shingle hashes of ``text``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one shingle.
    Null or blank texts have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        words = Words.of(texts, LOWERCASE_TABLE)
        shingle_sizes = np.minimum(words.counts, shingle_words)
        shingle_counts = np.where(
            shingle_sizes > 0, words.counts - shingle_sizes + 1, 0
        )
        starts = concat_ranges(words.bounds[:-1], shingle_counts)
        text_indices = sizes_to_row_indices(shingle_counts)
        shingles = words.phrases(starts, starts + shingle_sizes[text_indices])
        hashes = np.array(
            [xxh64_intdigest(shingle, SHINGLE_SEED) for shingle in shingles], np.uint64
        )
        bit_counts = [
            np.bincount(text_indices * 256 + byte, minlength=256 * len(texts)).reshape(
                -1, 256
            )
            @ _BYTE_TO_BITS
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        return [
            np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None]).view(
                np.int64
            )
        ]

    return add_columns_in_batches(docs, "fingerprint long", compute_fingerprints)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    fingerprints_per_shard: int = FINGERPRINTS_PER_SHARD,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and blank texts share
    fingerprint 0, so they form a group. Duplicate rows are preserved. Rows with null ids are matched like any
    other; a group of only such rows has a null ``component_id``. Empty input gives empty output.
    """
    rows_df, clustered_df = _cluster_fingerprints(
        docs, shingle_words, max_distance, fingerprints_per_shard
    )
    component_ids_df = clustered_df.groupBy("root").agg(
        F.min("identity.doc_id").alias("component_id")
    )
    groups_df = stage(
        lookup_join(clustered_df.drop("identity"), component_ids_df, "root").drop(
            "root"
        )
    )
    return lookup_join(rows_df, groups_df, "fingerprint").select(
        "identity.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    fingerprints_per_shard: int = FINGERPRINTS_PER_SHARD,
) -> DataFrame:
    """Deduplicate each of the ``near_duplicate_groups``, keeping a single row with the smallest id."""
    _, clustered_df = _cluster_fingerprints(
        docs, shingle_words, max_distance, fingerprints_per_shard
    )
    key_col = temp_column_name()
    canonical_keys_df = (
        clustered_df.groupBy("root").agg(F.min("identity").alias(key_col)).drop("root")
    )
    # Deduplicate on the join key, cast to exactly the same type, so the texts are shuffled only once.
    keyed_df = docs.withColumn(
        key_col, _row_key().cast(canonical_keys_df.schema[key_col].dataType)
    )
    return (
        keyed_df.dropDuplicates([key_col])
        .join(canonical_keys_df, key_col)
        .drop(key_col)
    )


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, fingerprints_per_shard: int
) -> DataFrame:
    """Return ``(node, root)`` edges with the same connected components as all close pairs of distinct fingerprints."""
    trees = _sample_and_build_trees(
        fingerprints_df, max_distance, fingerprints_per_shard
    )

    def route_to_shard_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, (tree_idx, tree) in product(
                range(0, len(batch), _ROUTING_BATCH_SIZE), enumerate(trees)
            ):
                fingerprints = batch["fingerprint"][
                    start : start + _ROUTING_BATCH_SIZE
                ].to_numpy()
                _, primary_shards = tree.shards_within(fingerprints.view(np.uint64), 0)
                indices, shards = tree.shards_within(
                    fingerprints.view(np.uint64), max_distance
                )
                low, high = np.sort([primary_shards[indices], shards], axis=0) + (
                    tree_idx << tree.depth
                )
                is_upper = shards < primary_shards[indices]
                yield pa.record_batch(
                    {
                        "low": low,
                        "high": high,
                        "upper": is_upper,
                        "fingerprint": fingerprints[indices],
                    }
                )

    def search_shard_pair(group: pa.Table) -> pa.Table:
        group = group.sort_by("fingerprint")
        fingerprints = group["fingerprint"].to_numpy()
        is_upper = group["upper"].to_numpy()
        points = fingerprints.view(np.uint64)
        upper_points = None if group["low"][0] == group["high"][0] else points[is_upper]
        parents = np.arange(len(points))
        for pairs in find_close_pairs(points[~is_upper], upper_points, max_distance):
            if len(pairs[0]):
                _union(
                    parents,
                    *(
                        np.searchsorted(fingerprints, side.view(np.int64))
                        for side in pairs
                    ),
                )
        roots = fingerprints[_find_roots(parents, np.arange(len(points)))]
        return pa.table(
            {
                "node": fingerprints[roots != fingerprints],
                "root": roots[roots != fingerprints],
            }
        )

    routed_df = fingerprints_df.mapInArrow(
        route_to_shard_pairs, "low long, high long, upper boolean, fingerprint long"
    )
    # Shard-pair groups are small but CPU-intensive, so their partitions must not be coalesced by size.
    num_partitions = _TASKS_PER_SHARD * len(trees) << trees[0].depth
    return (
        routed_df.repartition(num_partitions, "low", "high")
        .groupBy("low", "high")
        .applyInArrow(search_shard_pair, "node long, root long")
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, fingerprints_per_shard: int
) -> tuple[DataFrame, DataFrame]:
    """Cluster fingerprints into connected components.

    Returns each row's ``fingerprint`` and ``identity``, and each distinct fingerprint's minimum ``identity`` and
    component ``root``.
    """
    fingerprinted_df = add_fingerprints(docs.select("doc_id", "text"), shingle_words)
    rows_df = stage(
        fingerprinted_df.select("fingerprint", _row_key().alias("identity"))
    )
    distinct_df = stage(
        rows_df.groupBy("fingerprint").agg(F.min("identity").alias("identity"))
    )
    edges_df = find_spanning_edges(
        distinct_df.select("fingerprint"), max_distance, fingerprints_per_shard
    )
    roots_df = connected_components(edges_df).toDF("fingerprint", "root")
    return rows_df, distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _row_key() -> Column:
    """Build a key that distinguishes rows with duplicate or null ids and sorts by id, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnumbered"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def _sample_and_build_trees(
    fingerprints_df: DataFrame, max_distance: int, fingerprints_per_shard: int
) -> list[ShardTree]:
    count = max(1, fingerprints_df.count())
    depth = max(0, math.ceil(math.log2(count / fingerprints_per_shard)))
    stride = math.ceil(count / min(_MAX_SAMPLED, _SAMPLED_PER_SHARD << depth))
    sample = fingerprints_df.filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(stride)) == 0
    ).toArrow()
    return build_shard_trees(
        np.sort(sample["fingerprint"].to_numpy()).view(np.uint64), depth, max_distance
    )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the union-find root of each node, applying path halving in place."""
    while (parents[nodes] != nodes).any():
        parents[nodes] = parents[parents[nodes]]
        nodes = parents[nodes]
    return nodes


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
