"""Approximate nearest neighbour search by inner product, using forests of random-projection trees.

A top-level tree partitions the vectors into regions and routes each query to its highest-ranked regions.
When that tree cannot be made large enough, ``subregions`` splits its regions further.

Each region's vectors are split into shards and its queries into blocks, both of bounded size. A task builds one
shard's forest and searches it for one block. All trees share a priority queue, so the search visits the most
promising leaves across the forest, then reranks their vectors by exact score. Spark merges the results.

The search budget is calibrated against brute force: across regions with a sample of the queries, and within each
shard with a sample of its own vectors. Well-clustered data thus gets a narrow search, and unclustered data a wide one.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.llm.arrays import sizes_to_offsets, concat_ranges, run_starts
from leadloom.llm.regions import Regions
from leadloom.llm.subregions import Level
from leadloom.operators.joins import lookup_join
from leadloom.operators.ordering import top_n_per_group
from leadloom.runtime import stage

# Approximate number of components per shard, e.g. 16,384 vectors of dimension 64.
COMPONENTS_PER_SHARD = 1 << 20
# Size of a query block relative to a shard. Larger blocks amortise the cost of building the forest.
SHARDS_PER_BLOCK = 4
# Regions are fitted on a sample: approximate vectors per region, and an approximate cap on total components.
SAMPLED_PER_REGION = 64
MAX_SAMPLED_COMPONENTS = 1 << 23

_SCORES_AT_ONCE = 1 << 23
_ROUTED_AT_ONCE = 1_024

# Takes scaled points, scaled queries and a neighbour count; yields approximate scores per query (-inf if unscored).
_Scorer = Callable[[np.ndarray, np.ndarray, int], Iterator[np.ndarray]]


@dataclass(frozen=True)
class ForestSettings:
    """Index settings. Each shard samples ``probes`` vectors to estimate the leaves needed for ``target_recall``.

    Likewise, ``region_probes`` queries are sampled to estimate the region search radius needed for ``region_recall``.
    """

    trees: int = 32
    leaf_size: int = 96
    target_recall: float = 0.95
    probes: int = 64
    region_recall: float = 0.99
    region_probes: int = 256
    seed: int = 0


class Forest:
    """Balanced trees whose nodes split at the median projection onto the line between two random members.

    Vectors are augmented with one component that equalises their norms. This reduces maximum inner product
    search to Euclidean nearest neighbour search (Bachrach et al., 2014). Node ``n`` has children ``2n`` and ``2n + 1``.
    """

    def __init__(self, vectors: np.ndarray, settings: ForestSettings):
        rng = np.random.default_rng(settings.seed)
        sq_norms = np.square(vectors).sum(axis=1)
        points = np.column_stack(
            [vectors, np.sqrt(sq_norms.max() - sq_norms)]
        ) / np.sqrt(sq_norms.max())
        self.vectors, self.trees = vectors, settings.trees
        self.first_leaf = 1 << max(
            0, math.ceil(math.log2(len(points) / max(2, settings.leaf_size)))
        )
        # A plane's last entry is its offset. The augmented component is 0 for queries, so its weight is not stored.
        self.planes = np.zeros(
            (self.trees, self.first_leaf, points.shape[1]), np.float32
        )
        self.members = np.concatenate(
            [self._grow(points, planes, rng) for planes in self.planes]
        )

    def leaves(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Run a best-first search for all queries. Each step pops ``self.trees`` branches and yields their leaves.

        Row ``q`` of ``costs``, ``trees`` and ``nodes`` is the priority queue for query ``q``. A branch's cost
        is the sum of the squared distances to the planes that must be crossed to reach it.
        """
        directions = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        directions = np.pad(directions, ((0, 0), (0, 1)), constant_values=-1)
        trees = np.tile(np.arange(self.trees, dtype=np.int32), (len(queries), 1))
        queue = np.zeros(trees.shape, np.float32), trees, np.ones_like(trees)
        while queue_size := np.isfinite(queue[0]).sum(axis=1).max():
            order = np.argsort(queue[0], axis=1)
            costs, trees, nodes = (
                np.take_along_axis(field, order[:, : self.trees], 1) for field in queue
            )
            entries = [
                [
                    np.take_along_axis(field, order[:, self.trees : queue_size], 1)
                    for field in queue
                ]
            ]
            while (inner := nodes < self.first_leaf).any():
                margins = np.full(nodes.shape, np.inf, np.float32)
                margins[inner] = np.vecdot(
                    self.planes[trees[inner], nodes[inner]],
                    directions[inner.nonzero()[0]],
                )
                nodes = np.where(inner, 2 * nodes + (margins > 0), nodes)
                entries.append([costs + margins * margins, trees, nodes ^ 1])
            queue = [np.hstack(parts) for parts in zip(*entries)]
            yield (trees - 1) * self.first_leaf + nodes

    def leaves_needed(
        self, probe_idx: np.ndarray, wanted: int, target_recall: float
    ) -> int:
        """Return how many leaves the probe vectors must visit to reach ``target_recall``, excluding self-matches."""
        rows = np.arange(len(probe_idx))[:, None]
        queries = _scale_by_max_abs(self.vectors[probe_idx], axis=1)
        missing = np.zeros((len(probe_idx), len(self.vectors)), bool)
        missing[
            rows, np.argpartition(queries @ self.vectors.T, -wanted)[:, -wanted:]
        ] = True
        missing[rows, probe_idx[:, None]] = False
        max_missing = (1 - target_recall) * np.count_nonzero(missing)
        num_visited = 0
        for leaves in (
            column for popped in self.leaves(queries) for column in popped.T
        ):
            missing[rows, self.members[leaves]], num_visited = False, num_visited + 1
            if num_visited >= self.trees and np.count_nonzero(missing) <= max_missing:
                break
        return num_visited

    def scores(self, queries: np.ndarray, num_leaves: int) -> Iterator[np.ndarray]:
        """Yield each query's inner products with the vectors in its top ``num_leaves`` leaves, batching by leaf."""
        leaves = np.hstack(
            list(islice(self.leaves(queries), math.ceil(num_leaves / self.trees)))
        )[:, :num_leaves]
        query_idx, ranks = np.unravel_index(np.argsort(leaves, axis=None), leaves.shape)
        leaf_ids = leaves[query_idx, ranks]
        products = np.empty((*leaves.shape, self.members.shape[1]), np.float32)
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(leaf_ids)), len(leaf_ids)]
        ):
            members = self.vectors.take(self.members[leaf_ids[start]], axis=0)
            products[query_idx[start:end], ranks[start:end]] = (
                queries.take(query_idx[start:end], axis=0) @ members.T
            )
        for query_leaves, query_products in zip(leaves, products):
            query_scores = np.full(len(self.vectors), -np.inf, np.float32)
            query_scores[self.members[query_leaves].ravel()] = query_products.ravel()
            yield query_scores

    def _grow(
        self, points: np.ndarray, planes: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Fill one tree's ``planes`` level by level. Return its leaves, padded to equal size with repeated points."""
        members = np.resize(
            rng.permutation(len(points)),
            (1, -(-len(points) // self.first_leaf) * self.first_leaf),
        )
        while len(members) < self.first_leaf:
            num_nodes, size = members.shape
            pivots = np.take_along_axis(
                members,
                rng.integers(size // 2, size=(num_nodes, 2)) + [0, size // 2],
                1,
            )
            normals = points[pivots[:, 0]] - points[pivots[:, 1]]
            normals /= (
                np.linalg.norm(normals, axis=1, keepdims=True)
                + np.finfo(np.float32).tiny
            )
            projections = (points.take(members, axis=0) @ normals[..., None])[..., 0]
            order = np.argpartition(projections, size // 2, axis=1)
            planes[num_nodes : 2 * num_nodes, :-1] = normals[:, :-1]
            planes[num_nodes : 2 * num_nodes, -1] = projections[
                np.arange(num_nodes), order[:, size // 2]
            ]
            members = np.take_along_axis(members, order, 1).reshape(2 * num_nodes, -1)
        return members


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
    components_per_shard: int = COMPONENTS_PER_SHARD,
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each query. Both inputs have ``vec_id`` and ``embedding``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the inner product in double precision. Ties
    are broken by smallest id. A query never matches its own id, and gets all candidates if there are fewer than ``k``.

    Rows are dropped if the id is null, or the vector is null, empty, all zeros or has a null or non-finite
    component. Only vectors of the same dimension are compared. Rows are deduplicated by id, keeping the smallest
    vector. Other columns are ignored. The result is empty if either input is empty.
    """
    vectors, queries = _partition_by_region(
        _limit_duplicate_vectors(vectors, k),
        stage(_prepare_vectors(queries)),
        k,
        settings,
        components_per_shard,
    )
    return _search(
        vectors, queries, k, partial(_forest_scores, settings), components_per_shard
    )


def find_exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Compute the ground truth for ``find_nearest_neighbours`` by brute force over every query block and shard."""
    return _search(
        _limit_duplicate_vectors(vectors, k),
        stage(_prepare_vectors(queries)),
        k,
        _brute_force_scores,
        COMPONENTS_PER_SHARD,
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``retrieved``, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(
        retrieved.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    return joined.agg(
        F.coalesce(F.try_divide(F.count("hit"), F.count("*")), F.lit(1.0))
    ).first()[0]


def _partition_by_region(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings,
    components_per_shard: int,
) -> tuple[DataFrame, DataFrame]:
    """Assign each vector to a ``region``, and replicate each query to every region it must search.

    Only vectors of the dimension with the most total components are partitioned. Other dimensions get one region each.
    """
    counts = (
        vectors.groupBy("length")
        .count()
        .orderBy(-F.col("length") * F.col("count"), "length")
    )
    length, count = counts.first() or (1, 1)
    target_regions = min(
        count * length / components_per_shard,
        MAX_SAMPLED_COMPONENTS / (length * SAMPLED_PER_REGION),
    )
    depth = math.ceil(math.log2(target_regions))
    if depth < 1:
        return vectors, queries
    is_main_dim = F.col("length") == length
    id_hash = F.xxhash64("vec_id", F.lit(settings.seed))
    stride = math.ceil(
        count / min(SAMPLED_PER_REGION << depth, MAX_SAMPLED_COMPONENTS / length)
    )
    sample = (
        vectors.filter(is_main_dim & (F.pmod(id_hash, F.lit(stride)) == 0))
        .toArrow()
        .sort_by("vec_id")
    )
    regions = Regions.grow(
        _stack_embeddings(sample["embedding"].combine_chunks(), length),
        depth,
        settings.seed,
    )

    assigned = _assign_regions(vectors, length, regions.homes)
    probes = stage(
        queries.filter(is_main_dim).orderBy(id_hash).limit(settings.region_probes)
    )
    exact = stage(
        _search(vectors, probes, k, _brute_force_scores, components_per_shard),
        release_shuffles=True,
    )
    probe_queries = probes.selectExpr("vec_id AS query_id", "embedding AS query")
    ground_truth = (
        exact.select("query_id", "vec_id")
        .join(assigned, "vec_id")
        .join(probe_queries, "query_id")
    )
    ground_truth = _with_region_priority(ground_truth, "query", regions)
    levels = []
    if count * length > components_per_shard << depth:
        assigned = stage(assigned.filter(is_main_dim).withColumn("crossed", F.lit(0.0)))
        other_dims = vectors.filter(~is_main_dim)
        while level := Level.grow(assigned, components_per_shard, settings.seed):
            assigned = level.homes(assigned)
            ground_truth = level.homes(ground_truth)
            levels = [*levels, level]
        assigned = assigned.drop("crossed").unionByName(other_dims)

    priorities = ground_truth.select("crossed").toArrow()["crossed"].to_numpy()
    radius = (
        np.quantile(priorities, settings.region_recall, method="higher")
        if len(priorities)
        else math.inf
    )
    routed_queries = _assign_regions(
        queries, length, partial(regions.visits, reach=radius, wanted=k + 1)
    )
    if not levels:
        return assigned, routed_queries
    routed_queries = stage(
        _with_region_priority(routed_queries.filter(is_main_dim), "embedding", regions)
    )
    for level in levels:
        routed_queries = level.visits(routed_queries, radius, k + 1)
    return assigned, routed_queries.drop("crossed").unionByName(
        queries.filter(~is_main_dim)
    )


def _with_region_priority(rows: DataFrame, query: str, regions: Regions) -> DataFrame:
    """Add ``crossed``, the search priority of each row's ``region`` for the vector in the column named by ``query``."""

    def compute_priorities(queries: pa.Array, region_ids: pa.Array) -> pa.Array:
        vectors = _stack_embeddings(queries, regions.normals.shape[1])
        region_ids = region_ids.to_numpy()
        results = []
        for batch_idx in np.array_split(
            np.arange(len(region_ids)), len(region_ids) // _ROUTED_AT_ONCE + 1
        ):
            results.append(
                regions.priorities(vectors[batch_idx])[
                    np.arange(len(batch_idx)), region_ids[batch_idx]
                ]
            )
        return pa.array(np.concatenate(results))

    return rows.withColumn(
        "crossed",
        F.arrow_udf(compute_priorities, "double").asNondeterministic()(query, "region"),
    )


def _assign_regions(rows: DataFrame, length: int, route: Callable) -> DataFrame:
    """Explode rows of dimension ``length`` into one row per region from ``route``. Other rows pass through."""

    def route_embeddings(embeddings: pa.Array) -> pa.Array:
        region_lists = []
        for batch in np.array_split(
            _stack_embeddings(embeddings, length),
            len(embeddings) // _ROUTED_AT_ONCE + 1,
        ):
            row_idx, regions = route(batch)
            region_lists.append(
                pa.ListArray.from_arrays(
                    np.searchsorted(row_idx, np.arange(len(batch) + 1)), regions
                )
            )
        return pa.concat_arrays(region_lists)

    is_main_dim = F.col("length") == length
    region = F.explode(F.arrow_udf(route_embeddings, "array<long>")("embedding"))
    return (
        rows.filter(is_main_dim)
        .withColumn("region", region)
        .union(rows.filter(~is_main_dim))
    )


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scorer: _Scorer,
    components_per_shard: int,
) -> DataFrame:
    num_shards = F.ceil(F.sum("length") / components_per_shard)
    grid = vectors.groupBy("region").agg(num_shards.alias("shards"))
    grid = stage(
        grid.join(
            queries.groupBy("region").agg(
                F.ceil(num_shards / SHARDS_PER_BLOCK).alias("blocks")
            ),
            "region",
        )
    )
    num_tasks = grid.agg(F.sum(F.col("shards") * F.col("blocks"))).first()[0] or 1

    def group_by_cell(rows: DataFrame, hash_col: str, copy_col: str):
        bucketed = lookup_join(rows, grid, "region", "inner").withColumn(
            hash_col, F.pmod(F.xxhash64("vec_id"), f"{hash_col}s")
        )
        replicated = bucketed.withColumn(
            copy_col, F.explode(F.sequence(F.lit(0), F.col(f"{copy_col}s") - 1))
        )
        cell_keys = ["region", "shard", "block"]
        # Cells are small but compute-heavy, so their partitions must not be coalesced by size.
        projected = replicated.select(
            *(F.col(name).alias(name) for name in (*cell_keys, "vec_id", "embedding"))
        )
        return projected.repartition(4 * num_tasks, *cell_keys).groupBy(*cell_keys)

    def search_cell(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, scorer)

    cells = group_by_cell(vectors, "shard", "block").cogroup(
        group_by_cell(queries, "block", "shard")
    )
    candidates = cells.applyInArrow(
        search_cell, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct vector. Duplicates always tie, so no others can be in the top k."""
    if k < 1:
        raise ValueError("Ask for at least one neighbour.")
    return stage(
        top_n_per_group(_prepare_vectors(vectors), "embedding", "vec_id", k + 1),
        release_shuffles=True,
    )


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate by id. Each ``length`` gets a negative ``region`` id, below the tree's ids."""
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    valid = rows.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    deduplicated = valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )
    return deduplicated.selectExpr(
        "*", "size(embedding) AS length", "bigint(-size(embedding)) AS region"
    )


def _as_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    rows = rows.sort_by("vec_id")
    return rows["vec_id"].to_numpy(), _stack_embeddings(
        rows["embedding"].combine_chunks(), len(rows["embedding"][0])
    )


def _stack_embeddings(embeddings: pa.Array, length: int) -> np.ndarray:
    return embeddings.flatten().cast(pa.float64()).to_numpy().reshape(-1, length)


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, scorer: _Scorer
) -> pa.Table:
    """Return each query's top ``k`` in one shard. Duplicate vectors are indexed once and mapped to all their ids."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(shard) and len(block):
        ids, vectors = _as_matrix(shard)
        points, point_idx, id_counts = np.unique(
            vectors, axis=0, return_inverse=True, return_counts=True
        )
        ids = ids[np.argsort(point_idx, kind="stable")]
        id_offsets = sizes_to_offsets(id_counts)
        top_n, (query_ids, queries) = min(k + 1, len(points)), _as_matrix(block)
        # Rescore exactly every candidate within the worst-case float32 rounding error of the top scores.
        tolerance = (
            2 * (points.shape[1] + 2) * points.shape[1] * np.finfo(np.float32).eps
        )
        for query_id, query, approx_scores in zip(
            query_ids,
            queries,
            scorer(_scale_by_max_abs(points), _scale_by_max_abs(queries, 1), top_n),
        ):
            top_idx = np.flatnonzero(
                approx_scores >= np.partition(approx_scores, -top_n)[-top_n] - tolerance
            )
            # Unlike a matrix product, cumsum adds up every row in the same order, so equal vectors tie exactly.
            scores = np.cumsum(points[top_idx] * query, axis=1)[:, -1]
            counts = np.minimum(id_counts[top_idx], k + 1)
            candidate_ids = ids[concat_ranges(id_offsets[top_idx], counts)]
            scores = np.repeat(scores, counts)
            order = np.lexsort((candidate_ids, -scores))
            order = order[candidate_ids[order] != query_id][:k]
            results.append(
                (np.full(len(order), query_id), candidate_ids[order], scores[order])
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _scale_by_max_abs(values: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale to a maximum absolute value of 1, overall or along ``axis``, and cast to float32."""
    return (values / np.abs(values).max(axis, keepdims=True)).astype(np.float32)


def _brute_force_scores(
    points: np.ndarray, queries: np.ndarray, wanted: int
) -> Iterator[np.ndarray]:
    return (points @ query for query in queries)


def _forest_scores(
    settings: ForestSettings, points: np.ndarray, queries: np.ndarray, wanted: int
) -> Iterator[np.ndarray]:
    """Build a shard's forest, calibrate the number of leaves to search, and yield each query's scores."""
    forest = Forest(points, settings)
    probe_idx = np.random.default_rng(settings.seed).permutation(
        np.flatnonzero(points.any(axis=1))
    )[: settings.probes]
    num_leaves = forest.leaves_needed(probe_idx, wanted, settings.target_recall)
    batch_size = max(1, _SCORES_AT_ONCE // (num_leaves * forest.members.shape[1]))
    for start in range(0, len(queries), batch_size):
        yield from forest.scores(queries[start : start + batch_size], num_leaves)
