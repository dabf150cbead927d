"""Skew-resistant joins.

Hot keys are detected by sampling and then salted. The sample only affects how rows are distributed; the
result always matches that of an unsalted join.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.runtime import is_broadcastable, create_local_relation

ROWS_PER_SALT = 1_000
ROWS_PER_TILE = 4_000
MAX_HOT_KEYS = 20_000
MAX_SALTS = 10_000
MAX_BROADCAST_ROWS = 500_000

# Expected number of sampled rows for a key at the salting threshold. Determines the sample fraction.
_SAMPLES_PER_SALT = 10


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join a large ``df`` to ``lookup_df``, salting hot keys. Supports inner, left, semi and anti joins.

    Inner and left joins expect few rows per key in ``lookup_df``. Salting is skipped when either side is under
    the session's broadcast threshold, since no key can then overload a task.
    """
    if is_broadcastable(lookup_df):
        return df.join(lookup_df, key, how)
    if how in ("left_semi", "left_anti"):
        lookup_df = prune_to_batch_keys(df, lookup_df.select(key), key).distinct()
    [hot_keys] = (
        [None] if is_broadcastable(df) else _find_hot_keys([df], key, rows_per_salt)
    )
    if hot_keys is None:
        return df.join(lookup_df, key, how)
    salted_df, replicated_df = _salt_hot_keys(df, lookup_df, key, hot_keys, "_salt")
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_tile: int = ROWS_PER_TILE
) -> DataFrame:
    """Inner join two DataFrames that may both be skewed. Their non-key column names must differ.

    Hot keys are salted on both sides, forming a grid of tiles that are joined independently. A filter on the
    result is pushed into the join, so the pairs that it rejects are never emitted.
    """
    join_keys = [key]
    left_hot_keys, right_hot_keys = _find_hot_keys([left, right], key, rows_per_tile)
    if left_hot_keys is not None:
        left, right = _salt_hot_keys(left, right, key, left_hot_keys, "_tile_row")
        join_keys.append("_tile_row")
    if right_hot_keys is not None:
        right, left = _salt_hot_keys(right, left, key, right_hot_keys, "_tile_column")
        join_keys.append("_tile_column")
    # Force a sort-merge join: size estimates ignore the rows added by explode, so a broadcast is unsafe.
    return left.hint("merge").join(right, join_keys).drop(*join_keys[1:])


def prefilter(
    df: DataFrame, wanted: DataFrame, key: str, max_keys: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Drop rows whose key is not in ``wanted``, if there are few enough keys to broadcast.

    This avoids expensive work ahead of an exact join; non-matching rows may remain.
    """
    if not is_broadcastable(wanted) and wanted.count() > max_keys:
        return df
    key_hashes = F.broadcast(wanted.select(F.xxhash64(key).alias("_wanted")))
    return df.join(key_hashes, F.xxhash64(key) == F.col("_wanted"), "left_semi")


def prune_to_batch_keys(batch: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Prefilter ``table`` to the keys in ``batch`` if only the batch is broadcastable; otherwise return it unchanged.

    Spark cannot broadcast the preserved side of an outer or anti join, so without this it would shuffle
    the entire ledger to look up a few rows.
    """
    return (
        table
        if is_broadcastable(table) or not is_broadcastable(batch)
        else prefilter(table, batch, key)
    )


def has_hot_key(df: DataFrame, key: str, max_rows_per_key: int) -> bool:
    """Estimate from a sample whether any key exceeds ``max_rows_per_key``. Always False for a broadcastable input."""
    return (
        not is_broadcastable(df)
        and _find_hot_keys([df], key, max_rows_per_key)[0] is not None
    )


def _find_hot_keys(
    sides: list[DataFrame], key: str, rows_per_salt: int
) -> list[DataFrame | None]:
    """Return each side's hot key hashes and salt counts, or None. Limited to ``MAX_HOT_KEYS`` keys in total."""
    fraction = min(1.0, _SAMPLES_PER_SALT / rows_per_salt)
    tagged = (
        side.select(F.lit(i).alias("side"), F.xxhash64(key).alias("_hot"))
        for i, side in enumerate(sides)
    )
    counts = (
        reduce(DataFrame.union, tagged)
        .sample(fraction, seed=0)
        .groupBy("side", "_hot")
        .count()
    )
    num_salts = F.least(
        F.ceil(F.col("count") / (fraction * rows_per_salt)), F.lit(MAX_SALTS)
    )
    hot_keys = (
        counts.withColumn("_salts", num_salts)
        .filter("_salts > 1")
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    by_side = (
        [(row["_hot"], row["_salts"]) for row in hot_keys if row.side == i]
        for i in range(len(sides))
    )
    return [
        (
            create_local_relation(counts.sparkSession, keys, "_hot long, _salts long")
            if keys
            else None
        )
        for keys in by_side
    ]


def _salt_hot_keys(
    salted_df: DataFrame,
    replicated_df: DataFrame,
    key: str,
    hot_keys: DataFrame,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each row of ``salted_df``, and replicate ``replicated_df`` across all salts of each key.

    The salt is a hash of the row and its partition ID, so exact duplicates are also distributed and a retried
    task assigns the same salts.
    """
    num_salts = F.coalesce("_salts", F.lit(1))
    row_salt = F.pmod(F.xxhash64(F.spark_partition_id(), *salted_df.columns), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_df, replicated_df = (
        side.join(F.broadcast(hot_keys), F.xxhash64(key) == F.col("_hot"), "left")
        .withColumn(salt_col, salt_expr)
        .drop("_hot", "_salts")
        for side, salt_expr in ((salted_df, row_salt), (replicated_df, all_salts))
    )
    return salted_df, replicated_df
