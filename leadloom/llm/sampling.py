"""Bounded, deterministic sampling of labelled texts for training classifiers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.runtime import create_local_relation, stage


def sample_by_label(df: DataFrame, max_rows: int, seed: int) -> tuple[DataFrame, dict]:
    """Take a hash-based stratified sample of about ``max_rows`` distinct rows, balanced by ``label``.

    Rare labels are kept in full. Returns the sampled rows with a ``draw`` column, and the input row count per
    label. Taking the rows with the lowest ``draw`` values gives an unbiased subsample. Null labels are excluded.
    A sample cannot have more labels than rows, so only the ``max_rows`` most frequent labels are included.
    """
    labelled_df = df.filter("label IS NOT NULL")
    counts_df = labelled_df.groupBy("label").count()
    label_counts = dict(counts_df.orderBy(F.desc("count"), "label").take(max_rows))
    uniform_hash = F.pmod(F.xxhash64(*df.columns, F.lit(seed)), F.lit(1 << 52)) / (
        1 << 52
    )
    sampled_df = (
        labelled_df.join(
            F.broadcast(
                create_local_relation(
                    df.sparkSession, list(label_counts.items()), counts_df.schema
                )
            ),
            "label",
        )
        .select(*df.columns, (uniform_hash * F.col("count")).alias("draw"))
        .filter(
            F.col("draw") < _rows_per_label(sorted(label_counts.values()), max_rows)
        )
    )
    return sampled_df, label_counts


def collect_texts(
    sampled_df: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Array, list]:
    """Collect ``text`` and ``label`` in ascending ``draw`` order, up to ``max_rows`` and ``max_bytes``.

    Rows are deduplicated on ``draw`` and ``label``, and texts are never truncated. Texts larger than a tenth of
    ``max_bytes`` are skipped so that no single text dominates the sample.
    """
    text_bytes = F.octet_length("text")
    eligible_df = stage(
        sampled_df.filter(text_bytes <= max_bytes // 10)
        .groupBy("draw", "label")
        .agg(F.min("text").alias("text"))
    )
    candidates = (
        eligible_df.select("draw", text_bytes.alias("size"))
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    selected_draws = candidates["draw"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy()) <= max_bytes
    ]
    sample = (
        eligible_df.filter(F.col("draw") <= float(selected_draws.max(initial=-1)))
        .toArrow()
        .sort_by("draw")
    )
    return sample["text"].combine_chunks(), sample["label"].to_pylist()


def _rows_per_label(ascending_sizes: list[int], max_rows: int) -> float:
    """Return the per-label row quota after redistributing the unused quota of smaller labels."""
    for i, size in enumerate(ascending_sizes):
        quota = max_rows / (len(ascending_sizes) - i)
        if size > quota:
            return quota
        max_rows -= size
    return float("inf")
