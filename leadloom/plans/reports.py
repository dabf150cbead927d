"""Reports that read the stored ledger."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.operators import history, reports
from leadloom.sources.exports import (
    reserve_output_dir,
    export_new_table,
    export_table_if_absent,
    export_text_if_absent,
)
from leadloom.sources.ledger import Ledger


def run_stats(spark: SparkSession, *, ledger: str) -> DataFrame:
    """Compute the status funnel. A missing ledger is treated as empty."""
    return reports.compute_funnel(Ledger(spark, ledger).leads())


def run_listing(
    spark: SparkSession,
    *,
    ledger: str,
    output: str | None = None,
    status: str | None = None,
) -> DataFrame:
    """List leads, optionally filtered by status. If ``output`` is set, write them oldest first across part files."""
    listing = reports.build_listing(Ledger(spark, ledger).leads(), status)
    return listing if output is None else export_new_table(listing, output)


def export_weekly_digest(
    leads: DataFrame, changes: DataFrame, output: str, run_id: str | None = None
) -> DataFrame:
    """Write the weekly funnel to ``output/table`` and as Markdown to ``output/markdown``, and return the table."""
    reserve_output_dir(leads.sparkSession, output, run_id)
    funnel = export_table_if_absent(
        history.compute_weekly_funnel(leads, changes), f"{output}/table"
    )
    export_text_if_absent(
        history.render_weekly_sections(funnel), "section", f"{output}/markdown"
    )
    return funnel
