"""Exports to plain directories for downstream tools. Each export is written atomically and never overwritten."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.sources.files import Location


def reserve_output_dir(
    spark: SparkSession, output_dir: str, run_id: str | None = None
) -> None:
    """Reserve ``output_dir`` for one run. Only a restart with the same ``run_id`` may reuse its contents."""
    root = Location(spark, output_dir)
    owner_id = (run_id or uuid.uuid4().hex).encode()
    marker_file = root / "_run_id"
    if not marker_file.exists() and not root.names():
        marker_file.write_bytes(owner_id)
    elif not marker_file.exists() or marker_file.read_bytes() != owner_id:
        raise FileExistsError(
            f"{output_dir} holds another run's output. Name a new folder, or that run's id to resume it."
        )


def export_table_if_absent(
    df: DataFrame, location: str, options: dict[str, object] | None = None
) -> DataFrame:
    """Write ``df`` as Parquet unless ``location`` exists, and return the stored table.

    This makes restarts idempotent, but the location must belong to the current run; see ``reserve_output_dir``.
    """
    writer = df.write.options(**options or {})
    Location(df.sparkSession, location).create_once(
        lambda temp_dir: writer.parquet(temp_dir.uri)
    )
    return df.sparkSession.read.schema(df.schema).parquet(str(location))


def export_new_table(df: DataFrame, location: str) -> DataFrame:
    """Export like ``export_table_if_absent``, but raise if ``location`` exists so the result is never stale."""
    if Location(df.sparkSession, location).exists():
        raise FileExistsError(
            f"{location} already exists, and nothing is ever overwritten."
        )
    return export_table_if_absent(df, location)


def export_text_if_absent(blocks_df: DataFrame, column: str, location: str) -> None:
    """Write a column of text blocks as UTF-8 files unless ``location`` exists.

    Blocks are never split across files. A trailing newline is added to any block that lacks one.
    """
    lines_df = blocks_df.select(F.regexp_replace(column, r"\n\z", ""))
    Location(blocks_df.sparkSession, location).create_once(
        lambda temp_dir: lines_df.write.text(temp_dir.uri)
    )
