"""PCA whitening of embeddings, using an exact covariance computed from bit planes.

Each task subtracts the per-dimension minimum from a batch of codes to reduce their bit width, then packs
each bit of each dimension across the rows into 64-bit words. The dot product of two dimensions is then
the popcount of the AND of two planes, weighted by their bit values and summed over all pairs of planes.
Spark aggregates the partial sums, which are centred in integer arithmetic. Nothing is rounded before ``eigh``,
so the model is independent of partitioning, and a large common offset causes no loss of precision.

The vectors are never shuffled. Each task and the driver store a few numbers per pair of dimensions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.batches import temp_column_name
from leadloom.llm.quantising import Quantiser, is_finite

# Arbitrary-precision sums are split into digits of this many bits so Spark can aggregate them as longs.
_DIGIT_BITS = 32
_DIGITS_SCHEMA = "i int, j int, place int, digit long"
_DEVIATION_DIGITS = 38


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model fitted to ``count`` quantised vectors with per-dimension code totals ``sums``.

    ``components`` has one unit eigenvector per row, with its largest entry positive, sorted by descending ``variances``.
    """

    quantiser: Quantiser
    count: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(self, embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the whitened vectors and their deviations.

        A vector's deviation is the exact sum of ``(count * code - sum) ** 2`` over its dimensions.
        """
        n = max(self.count, 1)
        sums = np.array(self.sums, object)
        # Split the mean into an integer part, which is subtracted exactly, and a remainder below ``n``.
        centred = self.quantiser.codes(embeddings, len(sums)) - (sums // n).astype(
            np.int64
        )
        remainders = (sums % n).astype(np.int64)
        whitened = (centred - remainders / n) @ (
            self.components.T / np.sqrt(self.variances)
        )
        max_abs = int(np.abs(centred).max(initial=0))
        if max_abs * max(max_abs, n) * len(sums) >= 2**63:
            centred = centred.astype(object)
        square_sums = (centred * centred).sum(axis=1).astype(object)
        cross_terms = (centred * remainders).sum(axis=1).astype(object)
        return (
            whitened,
            n * n * square_sums - 2 * n * cross_terms + ((sums % n) ** 2).sum(),
        )


def fit_whitening(
    vectors: DataFrame, quantiser: Quantiser, max_components: int
) -> Whitening:
    """Fit up to ``max_components`` principal components to the ``embedding`` column in one scan.

    Vectors that are null or contain a null or non-finite entry are skipped, shorter vectors are zero-padded,
    and duplicate rows are all counted. Zero-variance components cannot be scaled to unit variance and are dropped,
    so an empty table, a single row, or identical rows yield no components. The order of components with equal
    variance is unspecified.
    """
    if max_components < 1:
        raise ValueError("Ask for at least one component.")
    moments = exact_moments(vectors, quantiser)
    count, sums = moments[0, 0], moments[0, 1:]
    scatter = count * moments[1:, 1:] - np.outer(sums, sums)
    divisor = max(count, 1) ** 2
    variances, eigenvectors = np.linalg.eigh((scatter / divisor).astype(np.float64))
    tolerance = variances.max(initial=0) * len(variances) * np.finfo(np.float64).eps
    top_indices = np.flatnonzero(variances > tolerance)[::-1][:max_components]
    components = [
        axis * np.sign(axis[np.abs(axis).argmax()])
        for axis in eigenvectors.T[top_indices]
    ]
    return Whitening(
        quantiser,
        count,
        tuple(sums + count * quantiser.offset),
        np.reshape(components, (len(top_indices), len(sums))),
        variances[top_indices],
        scatter.trace() / divisor,
    )


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Add the ``whitened`` (one value per component) and exact ``deviation`` columns from ``Whitening.transform``.

    Rows whose vector is null or contains a null or non-finite entry are dropped; all others are kept, including
    duplicates. Entries beyond the model's dimensions are ignored. Deviations exceeding 38 digits become null.
    """

    def project(embeddings: pa.Array) -> pa.Array:
        whitened, deviations = model.transform(embeddings)
        offsets = np.arange(len(whitened) + 1, dtype=np.int32) * whitened.shape[1]
        nullable_deviations = [
            deviation if deviation < 10**_DEVIATION_DIGITS else None
            for deviation in deviations
        ]
        decimal_deviations = pa.array(
            nullable_deviations, pa.decimal128(_DEVIATION_DIGITS)
        )
        fields = pa.ListArray.from_arrays(offsets, whitened.ravel()), decimal_deviations
        return pa.StructArray.from_arrays(fields, ["whitened", "deviation"])

    schema = f"whitened array<double>, deviation decimal({_DEVIATION_DIGITS}, 0)"
    result_col = temp_column_name()
    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for a filter on its result.
    projected = F.arrow_udf(project, schema).asNondeterministic()("embedding")
    output_cols = {name: F.col(result_col)[name] for name in ("whitened", "deviation")}
    return (
        vectors.filter(is_finite())
        .withColumn(result_col, projected)
        .withColumns(output_cols)
        .drop(result_col)
    )


def identity_error(whitened_df: DataFrame) -> float:
    """Return the maximum absolute difference between the ``whitened`` covariance and the identity, or 0 if empty."""

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = batch[0].flatten().to_numpy().reshape(len(batch), len(batch[0][0]))
            augmented = np.column_stack([np.ones(len(values)), values])
            i, j = np.triu_indices(augmented.shape[1])
            yield pa.record_batch(
                {"i": i, "j": j, "product": (augmented.T @ augmented)[i, j]}
            )

    partial_df = whitened_df.select("whitened").mapInArrow(
        compute_partial_moments, "i long, j long, product double"
    )
    i, j, product = (
        column.to_numpy()
        for column in partial_df.groupBy("i", "j").sum("product").toArrow().columns
    )
    moments = np.ones((j.max(initial=0) + 1,) * 2)
    moments[i, j] = moments[j, i] = product
    moments /= moments[0, 0]
    # The values were centred exactly before projection, so these means reflect only rounding error.
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def exact_moments(vectors: DataFrame, quantiser: Quantiser) -> np.ndarray:
    """Sum ``outer(v, v)`` as Python integers, where ``v`` is 1 followed by a vector's codes minus the offset.

    The first row contains the count and the sums; the remaining rows contain the cross-products.
    """

    def compute_partition_digits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, 1), object)
        for batch in filter(len, batches):
            moments = _compute_batch_moments(
                quantiser.codes(batch[0]), quantiser.offset
            )
            smaller, total = sorted((total, moments), key=len)
            total[: len(smaller), : len(smaller)] += smaller
        yield from _to_digit_batches(total)

    partial_df = (
        vectors.filter(is_finite())
        .select("embedding")
        .mapInArrow(compute_partition_digits, _DIGITS_SCHEMA)
    )
    digit_sums = partial_df.groupBy("i", "j", "place").sum("digit").toArrow()
    i, j, place, digit = (column.to_numpy() for column in digit_sums.columns)
    upper = np.zeros((j.max(initial=0) + 1,) * 2, object)
    np.add.at(
        upper, (i, j), digit.astype(object) << (place * _DIGIT_BITS).astype(object)
    )
    return upper + np.triu(upper, 1).T


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Pack non-negative ``values`` into bit planes indexed by ``[bit, dimension]``, with 64 rows per word."""
    num_bits, (num_rows, num_dims) = (
        int(values.max(initial=0)).bit_length(),
        values.shape,
    )
    columns = np.zeros(
        (num_dims, -(-num_rows // 64) * 64), np.min_scalar_type(2**num_bits - 1)
    )
    columns[:, :num_rows] = values.T
    planes = np.zeros((num_bits, num_dims, columns.shape[1] // 8), np.uint8)
    for bit, plane in enumerate(planes):
        plane[:] = np.packbits((columns >> bit) & 1, axis=1)
    return planes.view(np.uint64)


def compute_gram_matrix(planes: np.ndarray) -> np.ndarray:
    """Compute ``values.T @ values`` as Python integers from ``bit_planes(values)``."""
    num_bits, num_dims, _ = planes.shape
    counts_by_weight = np.zeros((2 * num_bits, num_dims, num_dims), np.int64)
    for bit, dimension in np.argwhere(planes.any(axis=2)):
        popcounts = np.bitwise_count(planes[:, dimension:] & planes[bit, dimension])
        counts_by_weight[bit : bit + num_bits, dimension, dimension:] += popcounts.sum(
            axis=2, dtype=np.int64
        )
    upper = np.zeros((num_dims, num_dims), object)
    for weight, counts in enumerate(counts_by_weight):
        upper += counts.astype(object) << weight
    return upper + np.triu(upper, 1).T


def _compute_batch_moments(codes: np.ndarray, origin: int) -> np.ndarray:
    """Compute one batch's ``exact_moments`` relative to each dimension's minimum, then shift them to ``origin``."""
    min_codes = codes.min(axis=0)
    moments = compute_gram_matrix(
        bit_planes(np.column_stack([np.ones(len(codes), np.int64), codes - min_codes]))
    )
    shifts = np.array([0, *(min_codes - origin).tolist()], object)
    cross_terms = np.outer(shifts, moments[0])
    return moments + cross_terms + cross_terms.T + len(codes) * np.outer(shifts, shifts)


def _to_digit_batches(moments: np.ndarray) -> Iterator[pa.RecordBatch]:
    i, j = (index.astype(np.int32) for index in np.triu_indices(len(moments)))
    signs = np.sign(moments[i, j])
    remaining = np.abs(moments[i, j])
    place = 0
    while remaining.any():
        digit = (signs * (remaining % 2**_DIGIT_BITS)).astype(np.int64)
        yield pa.record_batch(
            {"i": i, "j": j, "place": np.full_like(i, place), "digit": digit}
        )
        remaining = remaining >> _DIGIT_BITS
        place = place + 1
