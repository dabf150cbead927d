"""Helpers for applying vectorised functions to a text column in chunks of bounded byte size."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from leadloom.llm.arrays import sizes_to_offsets, run_starts

CHUNK_BYTES = 1 << 20
# Fixed overhead added to each row's text size, so that the number of rows per chunk is bounded too.
ROW_BYTES = 128


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Split a column into slices that exceed ``max_bytes`` by at most one text. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    chunk_starts = np.flatnonzero(
        run_starts(sizes_to_offsets(sizes)[:-1] // max_bytes)
    ).tolist()
    return [slice(*bounds) for bounds in pairwise([*chunk_starts, len(texts)])]


def add_columns_in_batches(
    df: DataFrame,
    schema: str,
    func: Callable[..., Sequence],
    *extra_cols: Column | str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``func(texts, *extra_cols)`` on each chunk of the ``text`` column.

    Requires no shuffle, and only ``text`` and ``extra_cols`` are transferred out of the JVM.
    """
    new_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(new_schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk] for column in columns))
            for chunk in chunk_slices(columns[0], max_bytes)
        )
        table = pa.Table.from_batches(
            [_as_batch(values, arrow_schema) for values in results], arrow_schema
        )
        return table.to_struct_array().combine_chunks()

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for a filter on its result.
    result_col = F.arrow_udf(process_batch, new_schema).asNondeterministic()(
        F.col("text").cast("string"), *extra_cols
    )
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, result_col)
        .withColumns({n: F.col(temp_col)[n] for n in new_schema.names})
        .drop(temp_col)
    )


def expand(
    df: DataFrame,
    schema: str,
    func: Callable[..., Sequence],
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of ``df`` to the columns returned by ``func``. The first input column must be the text."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch.column(0), max_bytes):
                yield _as_batch(func(*batch[chunk].columns), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def _as_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
