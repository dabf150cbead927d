"""Connected components using alternating large-star and small-star contractions (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size rather than with its diameter.
No step requires collecting a whole component, or all of a node's neighbours, in a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators.joins import lookup_join
from leadloom.runtime import stage

EDGES_PER_CHUNK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list of long IDs to its ``root``, the minimum ID in its component.

    The output has no rows for the roots themselves.
    """
    stars = _contract_locally(_orient_edges(edges))
    while not _is_star_forest(stars):
        stars = _contract_locally(_small_star(stage(_large_star(stars))))
    return stars


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented_edges = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    return oriented_edges.filter("node != root").distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_edges = lookup_join(
        edges, _get_min_neighbours(edges).toDF("root", "lowest"), "root"
    )
    return _orient_edges(
        joined_edges.select("node", F.coalesce("lowest", "root").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    min_neighbours = _get_min_neighbours(edges)
    return _orient_edges(
        lookup_join(edges, min_neighbours, "node", "inner")
        .select("root", "lowest")
        .union(min_neighbours)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, as_leaf)")
    return (
        endpoints.groupBy("id")
        .agg(F.expr("max(as_leaf) = 1 AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _contract_locally(edges: DataFrame) -> DataFrame:
    """Contract the components within each bounded chunk of edges into stars, reducing the number of global iterations."""
    chunk_size = EDGES_PER_CHUNK

    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(chunk)
        ids, endpoints = np.unique(
            np.concatenate([column.to_numpy() for column in table.columns]),
            return_inverse=True,
        )
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(ids))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        is_leaf = ids[root] != ids
        return pa.record_batch({"node": ids[is_leaf], "root": ids[root][is_leaf]})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk: list[pa.RecordBatch] = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield contract_chunk(chunk)
                chunk = []
        if chunk:
            yield contract_chunk(chunk)

    # Chunks depend on row arrival order, so a retried task may produce different output. Stage it before any shuffle.
    return stage(edges.mapInArrow(contract_partition, "node long, root long"))
