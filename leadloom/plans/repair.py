"""Repair job for a manually edited ledger."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom import schemas
from leadloom import vocabulary as V
from leadloom.functions.domains import COMPOUND_SUFFIXES, root_domain
from leadloom.functions.emails import EMAIL_FULL_MATCH_PATTERN
from leadloom.operators.joins import lookup_join
from leadloom.runtime import stage
from leadloom.sources.ledger import LEADS_TABLE, Ledger
from leadloom.sources.store import PendingVersion, Version


def run_repair(
    spark: SparkSession,
    *,
    ledger: str,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
    run_id: str | None = None
) -> Version:
    """Publish a ledger whose domains are unique root domains and whose ready leads all have a valid email.

    Leads are deduplicated by root domain, keeping the lowest id regardless of status. Removed duplicates are
    written unchanged to ``repair_duplicates``, with their ``root_domain`` and the ``kept_id``. Ready leads without
    a valid email are reset to pending, and any cleared email is written to ``repair_addresses``. Duplicates are
    not merged and emails are not corrected.
    """

    def repair(version: PendingVersion) -> None:
        annotated = _with_kept_ids(version.read(LEADS_TABLE), suffixes)
        deduplicated = annotated.filter("kept_id IS NULL OR kept_id = id").withColumn(
            "domain", F.col("root_domain")
        )
        has_valid_email = F.coalesce(
            F.col("contact_email").rlike(EMAIL_FULL_MATCH_PATTERN), F.lit(False)
        )
        reset_status = (F.col("status") == V.READY) & ~has_valid_email
        clear_email = reset_status & (F.col("contact_email") != "")
        updates = {
            name: F.when(clear_email, None).otherwise(F.col(name))
            for name in ("contact_email", "email_source")
        }
        updates["status"] = F.when(reset_status, V.PENDING).otherwise(F.col("status"))
        address_cols = (
            "id AS lead_id",
            "company_name",
            "domain",
            "contact_email",
            "email_source",
        )
        version.replace_all(
            leads=deduplicated.withColumns(updates).select(*schemas.LEADS.names),
            repair_duplicates=annotated.filter("kept_id != id"),
            repair_addresses=deduplicated.filter(clear_email).selectExpr(*address_cols),
        )

    return Ledger(spark, ledger).update(repair, run_id)


def _with_kept_ids(leads: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add ``root_domain`` and, for duplicated domains only, ``kept_id``.

    Duplicates are usually few, in which case the join avoids shuffling full lead rows.
    """
    with_root = leads.withColumn("root_domain", root_domain(F.col("domain"), suffixes))
    domain_counts = with_root.groupBy("root_domain").agg(
        F.min("id").alias("kept_id"), F.count("*").alias("holders")
    )
    duplicate_domains = stage(domain_counts.filter("holders > 1").drop("holders"))
    return lookup_join(with_root, duplicate_domains, "root_domain").select(
        *with_root.columns, "kept_id"
    )
