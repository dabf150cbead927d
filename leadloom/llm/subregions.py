"""Split oversized vector regions using trees that are built and applied on the executors.

The top-level tree is fitted on a single node, so its size is bounded. Each *level* below it builds one more tree
per oversized region from a bounded sample of that region, and levels are added until no region can be split.
A query's priorities accumulate along its path, so a single ``reach`` threshold applies across all levels.
"""

import pickle
from collections.abc import Callable
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.arrays import mix_hash64
from leadloom.llm.regions import Regions
from leadloom.operators.joins import lookup_join
from leadloom.runtime import stage, stage_with_counts

MAX_DEPTH, SAMPLED_PER_REGION = 8, 32
_ROUTING_BATCH_SIZE = 1_024

# Maps a region's tree and a batch of its rows to (selected row indices, their subregions, added crossing costs).
_Route = Callable[
    [Regions, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray | float]
]


@dataclass(frozen=True)
class Level:
    """One index level: each oversized ``region``, its ``tree``, and the number of bounded ``parts`` used to route it."""

    trees: DataFrame

    @classmethod
    def grow(
        cls, vectors_df: DataFrame, target_components: int, seed: int
    ) -> "Level | None":
        """Build trees for regions with over twice ``target_components`` vector components, skipping unsplittable ones."""
        sizes_df = vectors_df.groupBy("region").agg(
            F.count("*").alias("count"),
            (F.sum("length") / target_components).alias("load"),
        )
        depth_expr = f"int(least(ceil(log2(load)), {MAX_DEPTH})) AS depth"
        oversized_df, count = stage_with_counts(
            sizes_df.filter("load > 2").selectExpr(
                "region", "count", depth_expr, "ceil(load) AS parts"
            )
        )
        if not count:
            return None

        def build_tree(sample: pa.Table) -> pa.Table:
            tree = Regions.grow(
                _as_matrix(sample.sort_by("vec_id")["embedding"]),
                sample["depth"][0].as_py(),
                seed,
            )
            row = sample.select(["region", "parts"])[:1].append_column(
                "tree", [[pickle.dumps(astuple(tree))]]
            )
            return row[: int(tree.sampled.max() <= 0.75 * len(sample))]

        sample_filter = f"pmod(xxhash64(vec_id, region, {seed}), count) < {SAMPLED_PER_REGION} << depth"
        grouped_samples = (
            lookup_join(vectors_df, oversized_df, "region", "inner")
            .filter(sample_filter)
            .groupBy("region")
        )
        trees_df, count = stage_with_counts(
            grouped_samples.applyInArrow(
                build_tree, "region long, parts long, tree binary"
            )
        )
        return cls(trees_df) if count else None

    def homes(self, vectors_df: DataFrame) -> DataFrame:
        """Assign each row to a subregion by ``embedding``, adding the crossing cost of its ``query`` if present."""

        def route(tree: Regions, batch: pa.Table) -> tuple:
            assignments = tree.homes(_as_matrix(batch["embedding"]))
            return *assignments, (
                tree.priorities(_as_matrix(batch["query"]))[assignments]
                if "query" in batch.column_names
                else 0.0
            )

        return self._descend(vectors_df, route)

    def visits(self, queries_df: DataFrame, reach: float, wanted: int) -> DataFrame:
        """Replicate each query to subregions within ``reach``, widened as needed to include one with ``wanted`` vectors."""

        def route(tree: Regions, batch: pa.Table) -> tuple:
            vectors = _as_matrix(batch["embedding"])
            remaining_reach = reach - batch["crossed"].to_numpy()[:, None]
            probes = tree.visits(vectors, remaining_reach, wanted)
            return *probes, tree.priorities(vectors)[probes]

        return self._descend(queries_df, route)

    def _descend(self, df: DataFrame, route: _Route) -> DataFrame:
        columns = df.columns

        def route_group(group: pa.Table, trees: pa.Table) -> pa.Table:
            tree = Regions(*pickle.loads(trees["tree"][0].as_py()))
            outputs = [group.select(columns)[:0]]
            for batch in (
                group[start : start + _ROUTING_BATCH_SIZE]
                for start in range(0, len(group), _ROUTING_BATCH_SIZE)
            ):
                row_indices, subregions, added_costs = route(tree, batch)
                routed = batch.take(row_indices)
                # Id collisions are harmless: the colliding regions are just searched as one.
                region_ids = (
                    mix_hash64(routed["region"].to_numpy().view(np.uint64) + 1).view(
                        np.int64
                    )
                    ^ subregions
                )
                updates = {
                    "region": region_ids,
                    "crossed": routed["crossed"].to_numpy() + added_costs,
                }
                outputs.append(
                    pa.table(
                        [updates.get(name, routed[name]) for name in columns],
                        schema=outputs[0].schema,
                    )
                )
            return pa.concat_tables(outputs)

        joined_df = lookup_join(df, stage(self.trees.drop("tree")), "region")
        salted_df = joined_df.filter("parts IS NOT NULL").withColumn(
            "part", F.pmod(F.xxhash64("vec_id"), "parts")
        )
        replicated_trees_df = self.trees.selectExpr(
            "region AS of", "explode(sequence(0L, parts - 1)) AS part", "tree"
        )
        cogrouped = salted_df.groupBy("region", "part").cogroup(
            replicated_trees_df.groupBy("of", "part")
        )
        routed_df = cogrouped.applyInArrow(route_group, df.schema).union(
            joined_df.filter("parts IS NULL").select(*columns)
        )
        return stage(routed_df, release_shuffles=True)


def _as_matrix(embeddings: pa.ChunkedArray) -> np.ndarray:
    return (
        embeddings.combine_chunks()
        .flatten()
        .cast(pa.float64())
        .to_numpy()
        .reshape(len(embeddings), -1)
    )
