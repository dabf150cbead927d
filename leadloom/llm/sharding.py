"""Sharding with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table. The table is filled round-robin,
with each shard taking the next free slot in its permutation. Slot counts therefore differ by at most one, and
adding or removing a shard reassigns few other slots. A document's slot is a hash of its id, so assigning its
shard takes a single lookup.
"""

import math
from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

SHARDS = 64
TABLE_SIZE = 65_537
# The table is broadcast, at 8 bytes per slot. Its size is configured and never depends on the data.
MAX_TABLE_SIZE = 5_000_011


def table_size_for(shards: int, slots_per_shard: int = 100) -> int:
    """Return the smallest prime giving each shard ``slots_per_shard`` slots; 100 balances shards to within 1%."""
    return next(filter(_is_prime, count(shards * slots_per_shard)))


def lookup_table(
    shards: int | Sequence[int] = SHARDS, table_size: int = TABLE_SIZE
) -> np.ndarray:
    """Build the slot-to-shard table. ``shards`` is a shard count, or the shard ids if some have been removed."""
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not (
        _is_prime(table_size) and 0 < len(shard_ids) <= table_size <= MAX_TABLE_SIZE
    ):
        raise ValueError(
            f"Need at least one shard, and a prime table size from their number to {MAX_TABLE_SIZE}."
        )
    # The table size is prime, so any stride visits every slot exactly once, defining the shard's permutation.
    cursors = [
        xxh64_intdigest(f"offset {shard_id}".encode()) % table_size
        for shard_id in shard_ids
    ]
    strides = [
        xxh64_intdigest(f"stride {shard_id}".encode()) % (table_size - 1) + 1
        for shard_id in shard_ids
    ]
    table: list[int | None] = [None] * table_size
    for i in range(table_size):
        shard_idx = i % len(shard_ids)
        slot = cursors[shard_idx]
        while table[slot] is not None:
            slot = (slot + strides[shard_idx]) % table_size
        table[slot], cursors[shard_idx] = shard_ids[shard_idx], slot
    return np.array(table, np.int32)


def add_epoch_numbers(docs: DataFrame) -> DataFrame:
    """Add ``epoch``, numbering each row's duplicates from 0, e.g. after a data mix upsamples a document.

    Duplicates are aggregated before the shuffle, so a row may repeat any number of times. Nulls compare equal.
    """
    counts_df = (
        docs.drop("epoch").select(F.struct("*").alias("row")).groupBy("row").count()
    )
    return counts_df.select(
        "row.*", F.explode(F.expr("sequence(0L, count - 1)")).alias("epoch")
    )


def assign_shards(
    docs: DataFrame,
    shards: int | Sequence[int] = SHARDS,
    table_size: int = TABLE_SIZE,
    seed: int = 0,
    apart_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``slot`` and ``shard`` without a shuffle. Keep ``table_size`` and ``seed`` unchanged when resharding.

    The shard key is ``doc_id`` plus the ``apart_by`` columns, so identical texts are distributed evenly regardless
    of length, and duplicate rows are co-located. A null id falls back to ``text``; rows with neither share a slot.
    All rows are preserved, empty input gives empty output, and existing columns with these names are overwritten.
    """
    lookup_columns = {
        "slot": np.arange(table_size, dtype=np.int32),
        "shard": lookup_table(shards, table_size),
    }
    lookup_df = docs.sparkSession.createDataFrame(pa.table(lookup_columns))
    key_hash = F.xxhash64(
        F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), "text"), *apart_by
    )
    unassigned_df = docs.drop("slot", "shard")
    with_slot_df = unassigned_df.withColumn(
        "slot", F.pmod(key_hash, F.lit(table_size)).cast("int")
    )
    return with_slot_df.join(
        F.broadcast(lookup_df), with_slot_df["slot"] == lookup_df["slot"]
    ).drop(lookup_df["slot"])


def partition_by_shard(sharded_df: DataFrame) -> DataFrame:
    """Repartition by shard and sort by slot, giving a pseudorandom row order. Large shards span several tasks."""
    return sharded_df.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "slot", "doc_id"
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write one ``shard=N`` Parquet partition per non-empty shard to a new ``path``, and return the data read back."""
    partition_by_shard(sharded_df).write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def shard_manifest(sharded_df: DataFrame) -> DataFrame:
    """Return ``n_docs``, ``n_bytes`` of text and an order-independent ``checksum`` for each non-empty shard."""
    return sharded_df.groupBy("shard").agg(
        F.count("*").alias("n_docs"),
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).alias("n_bytes"),
        F.sum(F.xxhash64("doc_id", "text").cast("decimal(20, 0)")).alias("checksum"),
    )


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )
