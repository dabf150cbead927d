"""Quantise embeddings to integers so that sums and products are exact and order-independent."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Codes are clipped to this magnitude so that the difference of any two fits in a long.
MAX_CODE = 2**61


def is_finite(embedding_col: str = "embedding") -> Column:
    """Return whether a vector is non-null and contains only finite values. True for an empty vector."""
    all_finite = F.forall(
        embedding_col,
        lambda value: F.coalesce(F.abs(value.cast("double")) < math.inf, F.lit(False)),
    )
    return F.coalesce(all_finite, F.lit(False))


@dataclass(frozen=True)
class Quantiser:
    """Maps each element ``c``, cast to double, to the integer code ``floor(scale * c) + offset``."""

    scale: float
    offset: int = 0

    def codes(self, embeddings: pa.Array, dim: int | None = None) -> np.ndarray:
        """Return one row of ``dim`` int64 codes per vector.

        ``dim`` defaults to the longest vector's length. Shorter vectors are zero-padded before quantisation.
        """
        lengths = embeddings.value_lengths().to_numpy()
        max_length = int(lengths.max(initial=0))
        padded = np.zeros((len(lengths), max(max_length, dim or 0)))
        padded[np.arange(padded.shape[1]) < lengths[:, None]] = (
            embeddings.flatten().to_numpy(zero_copy_only=False)
        )
        with np.errstate(over="ignore"):
            quantised = np.floor(padded[:, :dim] * self.scale)
        return np.clip(quantised, -MAX_CODE, MAX_CODE).astype(np.int64) + self.offset
