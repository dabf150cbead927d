"""Weighted source mixing by Sainte-Laguë apportionment, using only DataFrame operations.

The mix consists of blocks with a fixed word count. A source with target ``t`` has quotients ``t/1, t/3, t/5, ...``
for successive blocks until its target is met, and blocks are ordered by descending quotient. Splitting that order
into shards gives every shard integer quotas, and every prefix of the shard sequence is itself a
Sainte-Laguë apportionment. A source's last block holds only the remainder of its target, so a source smaller
than a block is not rounded to zero. Each source's documents are then concatenated in seeded order, once per
epoch, and its blocks are filled from the start of that word stream.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.llm.words import WHITESPACE_CLASS
from leadloom.operators.joins import lookup_join
from leadloom.operators.ordering import with_row_number
from leadloom.runtime import estimated_bytes, stage

BLOCK_WORDS, BLOCKS_PER_SHARD = 2_048, 128

_SLICE_BYTES = 32 << 20
_QUOTIENTS_PER_ROW = 4_096


@dataclass(frozen=True)
class Mix:
    """A plan for mixing sources.

    ``sized`` holds each input ``row``, its ``size`` and its ``slice`` of the source's seeded order. ``starts`` holds
    each slice's start offset and the source's ``source_size``, ``target`` and ``quota``. ``blocks`` holds each block's
    source, ``block`` index within that source, word count (``words``), ``position`` in the mix and ``shard``.
    """

    sized: DataFrame
    starts: DataFrame
    blocks: DataFrame
    block_words: int

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source`` for each input row.

        ``pieces`` lists the row's ``epoch``, ``shard`` and ``words`` per block, and ``taken`` sums those words.
        """
        piece = "if(shard IS NULL, NULL, struct(epoch, shard, end - start AS words))"
        row_key = "source_key", "slice", "place"
        grouped = self._cut().groupBy(
            *row_key, "doc_id", "source", "size", "source_size", "target"
        )
        pieces_df = grouped.agg(F.expr(f"sort_array(collect_list({piece})) AS pieces"))
        sampled_words = (
            "aggregate(pieces.words, 0L, (total, words) -> total + words) AS taken"
        )
        return pieces_df.selectExpr(
            "doc_id", "size", "source_size", "target", sampled_words, "source", "pieces"
        )

    def quotas(self) -> DataFrame:
        """Count the ``blocks`` per ``shard`` and ``source``."""
        return self.blocks.groupBy("shard", "source").agg(F.count("*").alias("blocks"))

    def pieces(self) -> DataFrame:
        """Return each block's document spans: ``doc_id``, ``epoch`` and the word range [``start``, ``end``)."""
        assigned_df = self._cut().filter("shard IS NOT NULL")
        return assigned_df.select(
            "shard", "position", "source", "doc_id", "epoch", "start", "end"
        )

    def documents(self) -> DataFrame:
        """Repeat each input row as many times as it is sampled, rounded to the nearest integer."""
        repeat_count = F.round(F.try_divide("taken", "size")).cast("int")
        return self._tape(self.sized).select(
            F.inline(F.array_repeat("row", repeat_count))
        )

    def _tape(self, sized_df: DataFrame) -> DataFrame:
        """Add the row number within the slice (``place``), source word ``offset`` and words sampled (``taken``)."""
        offset = F.col("slice_start") + _exclusive_cumsum(
            "size", ["source_key", "slice"], "draw"
        )
        row_number = F.row_number().over(
            Window.partitionBy("source_key", "slice").orderBy("draw")
        )
        offsets_df = sized_df.join(self.starts, ["source_key", "slice"]).withColumns(
            {"offset": offset, "place": row_number}
        )
        full_epochs = F.expr("quota div nullif(source_size, 0)")
        partial_epoch_words = F.least(
            "size",
            F.greatest(F.lit(0), F.try_mod("quota", "source_size") - F.col("offset")),
        )
        return offsets_df.withColumn(
            "taken",
            F.coalesce(full_epochs * F.col("size") + partial_epoch_words, F.lit(0)),
        )

    def _cut(self) -> DataFrame:
        """Split documents at block boundaries. Unsampled rows are kept unsplit and match no block."""
        block_words = self.block_words
        epoch_expr = "explode(if(taken > 0, sequence(0, (taken - 1) div size), array(0L))) AS epoch"
        read_exprs = (
            "offset + epoch * source_size AS begins",
            "least(size, taken - epoch * size) AS read",
        )
        block_range = (
            f"sequence(begins div {block_words}, (begins + read - 1) div {block_words})"
        )
        block_expr = f"explode(if(read > 0, {block_range}, array(-1 - pmod(xxhash64(slice, place), {2**31})))) AS block"
        metadata_df = self._tape(
            self.sized.selectExpr("* EXCEPT (row)", "row.doc_id", "row.source")
        )
        spans_df = (
            metadata_df.selectExpr("*", epoch_expr)
            .selectExpr("*", *read_exprs)
            .selectExpr("*", block_expr)
        )
        bounds = (
            f"greatest(0, block * {block_words} - begins) AS start",
            f"least(read, (block + 1) * {block_words} - begins) AS end",
        )
        return spans_df.join(
            self.blocks.drop("source"), ["source_key", "block"], "left"
        ).selectExpr("*", *bounds)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] | Mapping[str | None, float],
    budget: float = 1.0,
    max_epochs: float = 1.0,
    *,
    block_words: int = BLOCK_WORDS,
    blocks_per_shard: int = BLOCKS_PER_SHARD,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``budget`` times the word count of ``docs``, reading each document at most ``max_epochs`` times.

    ``weights`` is a mapping keyed by ``source`` (default 0), or a sequence assigned cyclically to the sources in
    code-point order, nulls last. Any shortfall is redistributed to the other sources by weight. Each source ends up
    within one word of its target. The mix is deterministic for a given input and ``seed``, regardless of partitioning.

    Null is treated as a separate source. Null or blank text has size 0 and is never sampled. Duplicate rows and rows
    without an id are treated as regular documents. Quotient ties are broken by source order. Long texts span
    multiple blocks, other columns pass through unchanged, and empty input gives an empty mix.
    """
    sized_df = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(
            F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")
        ).alias("source_key"),
        _word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    # Hashes are uniform, so their leading bits range-partition even the largest source into small, ordered slices.
    slice_bits = min(22, max(8, (estimated_bytes(docs) // _SLICE_BYTES).bit_length()))
    sized_df = sized_df.withColumn("slice", F.shiftright("draw", 64 - slice_bits))
    slices_df = stage(
        sized_df.groupBy("source_key", "row.source", "slice").agg(
            F.sum("size").alias("words")
        )
    )

    sources_df = slices_df.groupBy("source_key", "source").agg(
        F.sum("words").alias("source_size")
    )
    sources_df, total_target = _with_targets(
        stage(_with_weights(sources_df, weights)), budget, max_epochs
    )
    word_quota = F.least(
        F.round("target"), F.floor(max_epochs * F.col("source_size"))
    ).cast("long")
    blocks_df = _apportion(
        sources_df.withColumn("due", word_quota), total_target, block_words
    )
    blocks_df = blocks_df.withColumn(
        "shard", F.expr(f"position div {int(blocks_per_shard)}")
    )

    allocated_df = blocks_df.groupBy("source_key").agg(F.sum("words").alias("quota"))
    quotas_df = (
        sources_df.join(allocated_df, "source_key", "left")
        .select("source_key", "source_size", "target", "quota")
        .fillna(0)
    )
    offsets_df = slices_df.select(
        "source_key",
        "slice",
        _exclusive_cumsum("words", ["source_key"], "slice").alias("slice_start"),
    )
    return Mix(
        sized_df,
        lookup_join(stage(offsets_df), stage(quotas_df), "source_key"),
        blocks_df,
        block_words,
    )


def _word_count(text: Column) -> Column:
    return F.coalesce(
        F.regexp_count(text, F.lit(f"[^{WHITESPACE_CLASS}]+")), F.lit(0)
    ).cast("long")


def _exclusive_cumsum(
    value_col: str, partition_cols: list[str], order_col: str
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - F.col(value_col)


def _with_weights(
    sources_df: DataFrame, weights: Sequence[float] | Mapping[str | None, float]
) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= weight < math.inf for weight in values):
        raise ValueError("Give at least one weight, each finite and not negative.")
    if isinstance(weights, Mapping):
        keys = ["1" if source is None else f"0{source}" for source in weights]
        weight = F.try_element_at(
            F.map_from_arrays(F.lit(keys), F.lit(values)), "source_key"
        )
        return sources_df.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    ranked_df = with_row_number(sources_df, ["source_key"], "rank", first=0)
    return ranked_df.withColumn(
        "weight", F.get(F.lit(values), (F.col("rank") % len(values)).cast("int"))
    )


def _with_targets(
    sources_df: DataFrame, budget: float, max_epochs: float
) -> tuple[DataFrame, float]:
    """Allocate the budget by weighted water-filling. Return the sources with a ``target`` column, and its sum."""
    capacity = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (capacity <= weight * words_per_weight)
        sum_cols = (
            F.col("source_size"),
            is_capped.cast("int"),
            F.when(is_capped, capacity),
            F.when(~is_capped, weight),
        )
        total_words, num_capped, capped_words, uncapped_weight = (
            total or 0 for total in sources_df.agg(*map(F.sum, sum_cols)).first()
        )
        if num_capped == prev_num_capped or not uncapped_weight:
            return (
                sources_df.withColumn(
                    "target", F.least(capacity, weight * words_per_weight)
                ),
                capped_words + uncapped_weight * words_per_weight,
            )
        words_per_weight = max(
            words_per_weight, (budget * total_words - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped


def _apportion(
    sources_df: DataFrame, total_target: float, block_words: int
) -> DataFrame:
    """Split each source's word quota (``due``) into blocks and assign ``position`` by descending quotient."""
    active_df = sources_df.filter("due > 0")
    last_block = F.expr(f"(due - 1) div {int(block_words)}")
    batches_df = active_df.withColumn(
        "first", F.explode(F.sequence(F.lit(0), last_block, F.lit(_QUOTIENTS_PER_ROW)))
    )
    block_range = F.sequence(
        "first", F.least(last_block, F.col("first") + _QUOTIENTS_PER_ROW - 1)
    )
    num_partitions = math.ceil(
        (total_target / block_words + 1) / (1_000 * _QUOTIENTS_PER_ROW)
    )
    blocks_df = batches_df.repartition(
        num_partitions, "source_key", "first"
    ).withColumn("block", F.explode(block_range))
    words_expr = f"least({int(block_words)}, due - block * {int(block_words)}) AS words"
    quotients_df = stage(
        blocks_df.selectExpr(
            "source_key",
            "source",
            "block",
            words_expr,
            "target / (2 * block + 1) AS quotient",
        )
    )
    return with_row_number(
        quotients_df, [F.desc("quotient"), "source_key"], "position", first=0
    ).drop("quotient")
