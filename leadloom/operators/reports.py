"""Lookups and reports on the current state of the ledger."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom import vocabulary as V
from leadloom.functions.domains import COMPOUND_SUFFIXES, root_domain
from leadloom.functions.emails import TIER_NAMES, is_valid_email, email_tier_sql
from leadloom.functions.sql import literals
from leadloom.functions.text import normalize_text, strip
from leadloom.functions.times import week_start
from leadloom.operators.ordering import with_row_number, sliced_window

OLDEST_FIRST = ["date_added", "id"]
COMPANY_LABEL = "concat(company_name, ' (', domain, ')')"


def count_in_statuses(*statuses: str) -> Column:
    """Count the rows whose ``status`` is in ``statuses``."""
    return F.expr(f"count_if(status IN ({literals(statuses)}))")


def filter_by_status(leads: DataFrame, status: str) -> DataFrame:
    """Return the leads with the given status. Raise ``ValueError`` if the status is unknown."""
    if status not in V.STATUSES:
        raise ValueError(
            f"Unknown status {status!r}; choose from {', '.join(V.STATUSES)}."
        )
    return leads.filter(f"status = '{status}'")


def get_status_queue(leads: DataFrame, status: str) -> DataFrame:
    """Return the leads with the given status, oldest first."""
    return filter_by_status(leads, status).orderBy(*OLDEST_FIRST)


def filter_by_ids(leads: DataFrame, ids: int | DataFrame) -> DataFrame:
    """Filter leads by a single id or by a one-column DataFrame of ids."""
    if isinstance(ids, int):
        return leads.filter(F.col("id") == ids)
    return leads.join(ids.toDF("id").distinct(), "id", "left_semi")


def compute_funnel(leads: DataFrame, weight: str = "1") -> DataFrame:
    """Return eight rows: the lead count per status (zero if none) and the total, optionally weighted by ``weight``."""
    counts = leads.selectExpr(
        *(
            f"coalesce(sum(if(status = '{s}', {weight}, 0)), 0) AS `{s}`"
            for s in V.STATUSES
        )
    )
    with_total = counts.selectExpr(
        "*", f"{' + '.join(f'`{s}`' for s in V.STATUSES)} AS {V.TOTAL}"
    )
    stack_rows = [
        f"{position}, '{name}', `{name}`"
        for position, name in enumerate(with_total.columns, 1)
    ]
    return with_total.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (position, status, lead_count)"
    )


def build_listing(leads: DataFrame, status: str | None = None) -> DataFrame:
    """List leads with a display ``line`` and their overall and per-status positions, optionally filtered by status."""
    email_sql = "coalesce(nullif(contact_email, ''), 'no email')"
    line_sql = f"concat('[', string(id), '] ', {COMPANY_LABEL}, ' - ', status, ' - ', {email_sql}) AS line"
    filtered = leads if status is None else filter_by_status(leads, status)
    lines = filtered.selectExpr(*OLDEST_FIRST, "status", line_sql)
    ranked = sliced_window(
        lines, "status", OLDEST_FIRST, totals={"status_position": "1"}
    )
    return with_row_number(ranked, OLDEST_FIRST, "position").select(
        "id", "status", "position", "status_position", "line"
    )


def audit_leads(
    leads: DataFrame, suffixes: Sequence[str] = COMPOUND_SUFFIXES
) -> DataFrame:
    """Check data quality rules that the table does not enforce, returning one row per lead and violation."""
    email = F.col("contact_email")
    status = F.col("status")
    rules = {
        "no_valid_email": (status != V.PENDING) & ~is_valid_email(email),
        "email_without_source": (email != "") & F.isnull("email_source"),
        "domain_not_root": root_domain(F.col("domain"), suffixes) != F.col("domain"),
        "blank_name": strip(F.col("company_name")) == "",
        "missing_date_sent": status.isin(*V.OUTCOME_STATUSES) & F.isnull("date_sent"),
        "sent_before_added": F.col("date_sent") < F.col("date_added"),
    }
    issues = F.array(
        *(F.when(is_violated, issue) for issue, is_violated in rules.items())
    )
    return leads.select("id", F.explode(issues).alias("issue")).filter(
        "issue IS NOT NULL"
    )


def find_shared_recipients(leads: DataFrame) -> DataFrame:
    """Find email addresses shared by two or more leads, ignoring case and surrounding whitespace."""
    with_email = leads.withColumn(
        "email", normalize_text(F.col("contact_email"))
    ).filter("email != ''")
    return (
        with_email.groupBy("email")
        .agg(
            F.count("*").alias("lead_count"),
            count_in_statuses(V.READY).alias("ready_count"),
            count_in_statuses(*V.OUTCOME_STATUSES).alias("contacted_count"),
            F.min(F.struct(*OLDEST_FIRST))["id"].alias("first_lead_id"),
        )
        .filter("lead_count > 1")
    )


def cohort_funnel(leads: DataFrame) -> DataFrame:
    """Count the leads in each weekly cohort that have reached or passed each funnel stage."""
    cohorts = leads.groupBy(week_start(F.col("date_added")).alias("week_start")).agg(
        F.count("*").alias("added"),
        count_in_statuses(V.READY, V.DRAFTED, *V.OUTCOME_STATUSES).alias("ready"),
        count_in_statuses(V.DRAFTED, *V.OUTCOME_STATUSES).alias("drafted"),
        count_in_statuses(*V.OUTCOME_STATUSES).alias("sent"),
        count_in_statuses(*V.REPLY_STATUSES).alias("replied"),
        count_in_statuses(V.INTERVIEW).alias("interviews"),
    )
    return cohorts.withColumn("reply_rate", F.try_divide("replied", "sent"))


def compute_reply_rates(leads: DataFrame) -> DataFrame:
    """Compute reply rates of contacted leads by email source and address kind, with subtotals labelled 'all'."""
    tier_name = F.expr(
        f"array({literals(TIER_NAMES)})[{email_tier_sql('lower(contact_email)')}]"
    )
    kind = (
        F.when(is_valid_email(F.col("contact_email")), tier_name)
        .otherwise("invalid")
        .alias("address_kind")
    )
    contacted = leads.filter(F.col("status").isin(*V.OUTCOME_STATUSES)).select(
        source_label(), kind, "status"
    )
    cube = contacted.cube("source_label", "address_kind").agg(
        F.count("*").alias("contacted"),
        count_in_statuses(*V.REPLY_STATUSES).alias("replied"),
    )
    return (
        cube.fillna("all")
        .filter("contacted > 0")
        .withColumn("reply_rate", F.try_divide("replied", "contacted"))
    )


def source_label() -> Column:
    """Return the lead's email source, or 'none' if it is null."""
    return F.coalesce("email_source", F.lit("none")).alias("source_label")


def rank_queries_by_conversion(leads: DataFrame) -> DataFrame:
    """Rank search queries by their number of converted (no longer pending) leads."""
    counts = (
        leads.filter("source_query IS NOT NULL")
        .groupBy("source_query")
        .agg(
            F.count("*").alias("lead_count"),
            F.count_if(F.col("status") != V.PENDING).alias("converted"),
            count_in_statuses(*V.REPLY_STATUSES).alias("replied"),
        )
    )
    rates = counts.withColumn(
        "conversion_rate", F.try_divide("converted", "lead_count")
    )
    return with_row_number(
        rates, [F.desc("converted"), "lead_count", "source_query"], "query_rank"
    )
