"""Hard negative mining: for each anchor-positive pair, find the top rows with other labels in a score window.

An anchor's windows overlap, so searching each one would retain duplicate rows. Instead, the upper bounds split
the scores into disjoint ranges called *slots*: slot ``s`` runs from the upper bound of positive ``s`` (inclusive)
down to that of the next (exclusive). Each task keeps the top k rows per slot, as does the merge across tasks. A
window is then its own slot followed by the lower ones, truncated at k rows or at its lower bound.

The search is exact: every anchor block is compared with every row shard, so the cost is their product. Both are
hash-partitioned by id, which avoids skew from frequent labels or vectors. A task holds its block in memory and
streams its shard. Each block needs its own copy of the rows, so blocks run in small batches called *waves*. Each
wave's result is materialised and its shuffle released before the next starts: disk usage stays proportional to
the row count, and losing an executor only requires recomputing part of one wave.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.quantising import Quantiser, is_finite
from leadloom.operators.ordering import top_n_per_group
from leadloom.runtime import stage

# Scores are clipped to this magnitude, leaving int64 headroom for the window bounds.
MAX_SCORE = 2**62
# Anchors and rows per matrix multiplication, sized so that the scores fit in the CPU cache.
_TILE_ANCHORS, _TILE_ROWS = 128, 1024
_RANK_ORDER = "score DESC, vec_id"


@dataclass(frozen=True)
class MiningSettings:
    """Numbers of positives and negatives to mine, and the negative score window as a percentage of the positive score.

    A task holds about ``entries_per_block`` anchor entries and streams about ``entries_per_shard`` row entries.
    At most ``blocks_per_wave`` copies of the rows are shuffled at a time. None of these three affects the result.
    """

    quantiser: Quantiser = Quantiser(256)
    positives: int = 5
    negatives: int = 10
    lowest_percent: int = 30
    highest_percent: int = 90
    entries_per_block: int = 1 << 20
    entries_per_shard: int = 1 << 25
    blocks_per_wave: int = 2

    def __post_init__(self):
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.lowest_percent <= self.highest_percent
        ):
            raise ValueError(
                "Ask for at least one positive and one negative, in a window of rising percentages."
            )
        if (
            min(self.entries_per_block, self.entries_per_shard, self.blocks_per_wave)
            < 1
        ):
            raise ValueError("Blocks, shards and waves cannot be empty.")


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with the negative's ``rank`` and both scores.

    Both inputs have ``vec_id``, ``label`` and ``embedding``. Scores are inner products of the quantised vectors,
    ranked in descending order with ties broken by smallest id. An anchor's positives are the top rows with its
    label, excluding itself. Each positive's negatives are the top rows with other labels in its window, bounds
    inclusive. An empty window (e.g. when the positive's score is below zero) or an empty input produces no rows.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the smallest (label, vector) pair. Other columns are ignored.
    """
    grid = _TaskGrid(_prepare_vectors(vectors), _prepare_vectors(anchors), settings)
    windows = stage(_compute_score_windows(grid), release_shuffles=True)
    upper_bounds = F.sort_array(F.collect_list("upper"), asc=False).alias("uppers")
    bounds = windows.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        upper_bounds, F.min("lower").alias("lower")
    )
    candidates = grid.best_in_slots(
        grid.anchors.join(bounds, "vec_id"), settings.negatives, same_label=False
    )
    sorted_candidates = F.expr(
        "sort_array(collect_list(struct(-score AS cost, vec_id))) AS best"
    )
    slots = windows.join(
        candidates.groupBy("anchor_id", "slot").agg(sorted_candidates),
        ["anchor_id", "slot"],
        "left",
    )
    window_spec = "PARTITION BY anchor_id ORDER BY slot ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
    suffix_expr = f"slice(flatten(collect_list(best) OVER ({window_spec})), 1, {settings.negatives}) AS suffix"
    ranked = slots.selectExpr("*", suffix_expr).selectExpr(
        "*", "posexplode(suffix) AS (place, negative)"
    )
    return ranked.filter("-negative.cost >= lower").selectExpr(
        "anchor_id",
        "positive_id",
        "place + 1 AS rank",
        "negative.vec_id AS negative_id",
        "positive_score",
        "-negative.cost AS negative_score",
    )


class TopKCombiner:
    """Accumulate the top ``count`` rows per anchor and slot. Rows must be added in id order.

    ``upper_bounds`` has one row of descending bounds per anchor. The last slot ends at the anchor's lower bound.
    """

    def __init__(self, upper_bounds: np.ndarray, lower_bounds: np.ndarray, count: int):
        self.uppers, self._count = upper_bounds, count
        # Minimum score each slot still accepts. The threshold rises once the slot is full.
        self.floors = np.maximum(
            np.column_stack([upper_bounds[:, 1:] + 1, lower_bounds]),
            lower_bounds[:, None],
        )
        self._entries = [np.zeros((3, 0), np.int64)]
        self._unsorted = 0

    def offer(
        self, anchor_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Add each row in ``ids`` as a candidate for the corresponding anchor in ``anchor_idx``."""
        slots = (scores[:, None] <= self.uppers[anchor_idx]).sum(axis=1) - 1
        is_accepted = (slots >= 0) & (scores >= self.floors[anchor_idx, slots])
        self._entries.append(
            np.stack([anchor_idx * self.uppers.shape[1] + slots, ids, scores])[
                :, is_accepted
            ]
        )
        self._unsorted += is_accepted.sum()
        if self._unsorted > len(self.uppers) * self._count:
            self.best()

    def best(self) -> tuple[np.ndarray, ...]:
        """Prune to the top rows per slot and return their anchor indices, slots, ids and scores."""
        entries = np.concatenate(self._entries, axis=1)
        entries = entries[:, np.lexsort((entries[1], -entries[2], entries[0]))]
        ranks = np.arange(entries.shape[1]) - np.searchsorted(entries[0], entries[0])
        full_slots, _, cutoff_scores = entries[:, ranks == self._count - 1]
        self.floors.flat[full_slots] = cutoff_scores + 1
        self._entries, self._unsorted = [entries[:, ranks < self._count]], 0
        flat_idx, ids, scores = self._entries[0]
        return *np.divmod(flat_idx, self.uppers.shape[1]), ids, scores


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right.T`` for int64 matrices, using the fastest dtype that keeps the result exact."""
    bound = (
        int(np.abs(left).max(initial=0))
        * int(np.abs(right).max(initial=0))
        * left.shape[1]
    )
    if bound > 2**53:
        return np.clip(
            left.astype(object) @ right.T.astype(object), -MAX_SCORE, MAX_SCORE
        ).astype(np.int64)
    dtype = np.float32 if bound <= 2**24 else np.float64
    return (left.astype(dtype) @ right.astype(dtype).T).astype(np.int64)


class _TaskGrid:
    """Partition the search into waves, each with one task per (anchor block, row shard) pair."""

    def __init__(self, rows: DataFrame, anchors: DataFrame, settings: MiningSettings):
        self.rows = rows
        self.anchors = anchors
        self.settings = settings
        # Each anchor also needs memory for its retained candidates, however short its vector is.
        candidates_per_anchor = settings.positives * settings.negatives
        sizes = rows.selectExpr("greatest(size(embedding), 1) AS row", "0 AS anchor")
        sizes = sizes.union(
            anchors.selectExpr(
                "0", f"greatest(size(embedding), {candidates_per_anchor})"
            )
        )
        row_entries, anchor_entries = (
            total or 1 for total in sizes.groupBy().sum().first()
        )
        num_blocks = math.ceil(anchor_entries / settings.entries_per_block)
        self._waves = math.ceil(num_blocks / settings.blocks_per_wave)
        self._blocks = math.ceil(num_blocks / self._waves)
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        self._shards = math.ceil(
            max(row_entries / settings.entries_per_shard, parallelism / self._blocks)
        )

    def best_in_slots(
        self, anchors: DataFrame, count: int, same_label: bool
    ) -> DataFrame:
        """Return the top ``count`` rows per anchor and slot. ``anchors`` needs ``uppers`` and ``lower`` columns."""
        if self._waves == 1:
            return self._search_wave(anchors, count, same_label)
        # Use a different hash from the block assignment so that each wave's anchors spread across all its blocks.
        with_wave = stage(
            anchors.selectExpr("*", f"pmod(hash(vec_id), {self._waves}) AS wave")
        )
        waves = (
            with_wave.filter(f"wave = {wave}").drop("wave")
            for wave in range(self._waves)
        )
        results = (
            stage(self._search_wave(wave, count, same_label), release_shuffles=True)
            for wave in waves
        )
        return reduce(DataFrame.union, results)

    def _search_wave(
        self, anchors: DataFrame, count: int, same_label: bool
    ) -> DataFrame:
        blocks, shards = self._blocks, self._shards

        def bucket_and_replicate(
            df: DataFrame, hash_col: str, buckets: int, copy_col: str, copies: int
        ) -> DataFrame:
            bucket_expr = f"pmod(xxhash64(vec_id), {buckets})"
            explode_expr = f"explode(sequence(0L, {copies - 1}))"
            return df.selectExpr(
                "*", f"{bucket_expr} AS {hash_col}", f"{explode_expr} AS {copy_col}"
            )

        cells = bucket_and_replicate(
            anchors, "block", blocks, "shard", shards
        ).unionByName(
            bucket_and_replicate(self.rows, "shard", shards, "block", blocks),
            allowMissingColumns=True,
        )
        tasks = cells.repartitionById(
            blocks * shards, F.expr(f"int(block * {shards} + shard)")
        ).drop("block", "shard")
        anchors_first = tasks.sortWithinPartitions(F.col("lower").isNull(), "vec_id")
        search = partial(_search_cell, self.settings.quantiser, count, same_label)
        candidates = anchors_first.mapInArrow(
            search, "anchor_id long, slot long, vec_id long, score long"
        )
        return top_n_per_group(candidates, "anchor_id, slot", _RANK_ORDER, count)


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    valid = rows.filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite()
    )
    projected = valid.selectExpr(
        "bigint(vec_id) AS vec_id", "struct(label, embedding) AS row"
    )
    deduplicated = projected.groupBy("vec_id").agg(F.min("row").alias("row"))
    return stage(deduplicated.select("vec_id", "row.*"), release_shuffles=True)


def _compute_score_windows(grid: _TaskGrid) -> DataFrame:
    """Return each anchor's positives, numbered by ``slot``, with ``lower`` and ``upper`` score bounds for negatives."""
    settings = grid.settings
    unbounded = grid.anchors.selectExpr(
        "*", f"array({MAX_SCORE}L) AS uppers", f"{-MAX_SCORE}L AS lower"
    )

    def build_bound_expr(rounding: str, percent: int) -> str:
        rounded_expr = (
            f"{rounding}(CAST(score AS DECIMAL(19, 0)) * {int(percent)} / 100)"
        )
        return f"bigint(greatest({-MAX_SCORE - 1}, least({MAX_SCORE + 1}, {rounded_expr})))"

    return grid.best_in_slots(
        unbounded, settings.positives, same_label=True
    ).selectExpr(
        "anchor_id",
        f"row_number() OVER (PARTITION BY anchor_id, slot ORDER BY {_RANK_ORDER}) - 1L AS slot",
        "vec_id AS positive_id",
        "score AS positive_score",
        f"{build_bound_expr('ceil', settings.lowest_percent)} AS lower",
        f"{build_bound_expr('floor', settings.highest_percent)} AS upper",
    )


def _search_cell(
    quantiser: Quantiser,
    count: int,
    same_label: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Load the partition's anchor block, then stream the remaining rows through a top-k combiner."""
    block, row_batches = _split_off_anchors(batches)
    if not block:
        return
    anchor_ids = block["vec_id"].to_numpy()
    labels = pc.unique(block["label"])
    anchor_codes = quantiser.codes(block["embedding"])
    anchor_labels = pc.index_in(block["label"], labels).to_numpy()
    slot_counts = block["uppers"].value_lengths().to_numpy()
    upper_bounds = np.full((len(block), slot_counts.max()), -MAX_SCORE - 1)
    upper_bounds[np.arange(upper_bounds.shape[1]) < slot_counts[:, None]] = (
        block["uppers"].flatten().to_numpy()
    )
    combiner = TopKCombiner(upper_bounds, block["lower"].to_numpy(), count)

    for batch in row_batches:
        ids = batch["vec_id"].to_numpy()
        codes = quantiser.codes(batch["embedding"], anchor_codes.shape[1])
        row_labels = pc.index_in(batch["label"], labels).fill_null(-1).to_numpy()
        for start in range(0, len(block), _TILE_ANCHORS):
            tile = slice(start, start + _TILE_ANCHORS)
            # Anchors are sorted by label, so only a few rows can be positives for a given tile.
            row_filter = (
                np.isin(row_labels, anchor_labels[tile]) if same_label else slice(None)
            )
            scores = inner_products(anchor_codes[tile], codes[row_filter])
            in_range = (scores >= combiner.floors[tile].min(axis=1, keepdims=True)) & (
                scores <= upper_bounds[tile, :1]
            )
            anchor_idx, row_idx = np.divmod(
                np.flatnonzero(in_range), max(scores.shape[1], 1)
            )
            scores = scores[anchor_idx, row_idx]
            anchor_idx = anchor_idx + start
            row_ids = ids[row_filter][row_idx]
            is_eligible = (
                anchor_labels[anchor_idx] == row_labels[row_filter][row_idx]
            ) == same_label
            is_eligible &= anchor_ids[anchor_idx] != row_ids
            combiner.offer(
                anchor_idx[is_eligible], row_ids[is_eligible], scores[is_eligible]
            )

    anchor_idx, *top_columns = combiner.best()
    yield pa.record_batch(
        [anchor_ids[anchor_idx], *top_columns],
        names=["anchor_id", "slot", "vec_id", "score"],
    )


def _split_off_anchors(
    batches: Iterator[pa.RecordBatch],
) -> tuple[pa.RecordBatch | None, Iterator[pa.RecordBatch]]:
    """Return the leading anchor rows (non-null ``lower``) sorted by label, and an iterator over tiles of the rest."""
    anchors, rest = [], []
    for batch in batches:
        num_anchors = len(batch) - batch["lower"].null_count
        anchors.append(batch[:num_anchors])
        if num_anchors < len(batch):
            rest = chain([batch[num_anchors:]], batches)
            break
    tiles = (
        batch[start : start + _TILE_ROWS]
        for batch in rest
        for start in range(0, len(batch), _TILE_ROWS)
    )
    return pa.concat_batches(anchors).sort_by("label") if anchors else None, tiles
