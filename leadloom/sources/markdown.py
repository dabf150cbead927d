"""Read drafts from a Markdown backup in parallel, even when they are all in a single file.

A body may contain its own headings and horizontal rules, so neither can delimit blocks. The recipient line occurs
exactly once per block, so files are split on it instead. Each resulting chunk runs from one block's recipient to
the next block's heading, and that trailing heading is then moved to the following chunk.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.functions.text import NON_SPACE
from leadloom.operators.ordering import sliced_window

_RECIPIENT_PREFIX = "\n**To:** "
_DRAFT_BLOCK_PATTERN = r"(?s)\A(?>(.*?)\n\*\*Drafted:\*\* )([+-]?\d{4,}-\d\d-\d\d \d\d:\d\d)\n\n(.*)\n\n---\n\n(.*)\z"


def read_markdown_backup(
    spark: SparkSession, location: str
) -> tuple[DataFrame, DataFrame]:
    """Parse a file, or a directory recursively, and return the drafts and any text outside a complete block.

    Drafts have ``addressee``, ``recipient`` (null for 'unknown'), ``drafted_at`` and ``body``, all as written.
    Duplicate blocks are kept. Unparsed ``text`` is returned with its source ``file`` unless it is only whitespace.
    """
    chunks_df = _with_headings(
        spark.read.text(
            str(location), lineSep=_RECIPIENT_PREFIX, recursiveFileLookup=True
        )
    )
    recipient, timestamp, body, tail = (
        F.regexp_extract("own", _DRAFT_BLOCK_PATTERN, group) for group in range(1, 5)
    )
    parsed_df = chunks_df.withColumn("drafted_at", timestamp.try_cast("timestamp_ntz"))
    is_complete = F.coalesce(
        (F.col("heading") != "") & F.col("drafted_at").isNotNull(), F.lit(False)
    )
    drafts_df = parsed_df.filter(is_complete).select(
        F.expr("substr(heading, 4) AS addressee"),
        F.nullif(recipient, F.lit("unknown")).alias("recipient"),
        "drafted_at",
        body.alias("body"),
    )
    unparsed_text = F.when(is_complete, tail).otherwise(
        F.concat_ws(_RECIPIENT_PREFIX, "heading", "own")
    )
    return drafts_df, parsed_df.select("file", unparsed_text.alias("text")).filter(
        F.col("text").rlike(NON_SPACE)
    )


def _with_headings(chunks_df: DataFrame) -> DataFrame:
    """Return each chunk's ``own`` text and its preceding ``heading`` (null at the start of a file, '' if missing)."""
    # A heading follows a newline, unless it starts the file or was appended to a truncated block.
    last_heading_expr = r"""CASE WHEN contains(value, '\n## ') THEN '## ' || substring_index(value, '\n## ', -1)
        WHEN contains(value, '## ') THEN substr(value, instr(value, '## ')) ELSE '' END"""
    indexed_df = chunks_df.selectExpr(
        "value",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS serial",
    )
    lag_lead_exprs = dict(
        previous={"heading": f"({last_heading_expr})"}, following={"goes_on": "true"}
    )
    windowed_df = sliced_window(
        indexed_df, "file", ["split", "serial"], **lag_lead_exprs
    )
    content_expr = f"if(goes_on, left(value, length(value) - length({last_heading_expr})), value) AS own"
    return windowed_df.selectExpr("file", "heading", content_expr)
