"""Validation rules for lead requests, email updates, status events and ledger rows.

One bad row should not fail a large job, so each validator adds a ``reason`` column that is null for valid rows.
``filter_accepted`` and ``filter_rejected`` then split the rows, and ``require_no_rejects`` provides strict mode.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom import vocabulary as V
from leadloom.functions.emails import EMAIL_FULL_MATCH_PATTERN
from leadloom.functions.sql import literal, literals
from leadloom.operators.joins import lookup_join

REQUIRED_FIELDS = (
    "id",
    "company_name",
    "domain",
    "category",
    "processing_mode",
    "status",
    "date_added",
)


class InvalidRows(ValueError):
    """Raised when a validation failure must abort the job."""


def first_matching_condition(**conditions: str) -> Column:
    """Return the name of the first SQL condition that is true, or null if none is."""
    cases = " ".join(
        f"WHEN {condition} THEN {literal(name)}"
        for name, condition in conditions.items()
    )
    return F.expr(f"CASE {cases} END")


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, dropping the ``reason`` column."""
    return validated.filter("reason IS NULL").drop("reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their ``reason``."""
    return validated.filter("reason IS NOT NULL")


def require_no_rejects(rejects: DataFrame, description: str) -> None:
    """Raise ``InvalidRows`` with an example row if ``rejects`` is not empty."""
    example = rejects.first()
    if example is not None:
        raise InvalidRows(f"Invalid {description}, for example {example.asDict()}")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validate the category, mode, email source and required fields of lead requests, in that order."""
    reason = first_matching_condition(
        bad_category=_null_or_not_in_sql("category", (V.OPEN_CATEGORY,)),
        bad_mode=_null_or_not_in_sql("processing_mode", V.PROCESSING_MODES),
        bad_source=_not_in_sql("email_source", V.EMAIL_SOURCES),
        missing_field="company_name IS NULL OR raw_domain IS NULL",
    )
    return requests.withColumn("reason", reason)


def with_initial_status(requests: DataFrame) -> DataFrame:
    """Add ``status``: ready if the email is valid, else pending. Set malformed emails and their source to null."""
    is_valid = f"contact_email RLIKE {literal(EMAIL_FULL_MATCH_PATTERN)}"
    is_malformed = f"contact_email != '' AND NOT {is_valid}"
    return requests.withColumns(
        {
            "contact_email": F.expr(f"if({is_malformed}, NULL, contact_email)"),
            "email_source": F.expr(f"if({is_malformed}, NULL, email_source)"),
            "status": F.expr(f"if({is_valid}, '{V.READY}', '{V.PENDING}')"),
        }
    )


def validate_email_updates(updates: DataFrame) -> DataFrame:
    """Validate the address and source of email updates, in that order."""
    reason = first_matching_condition(
        bad_email=f"email IS NULL OR email NOT RLIKE {literal(EMAIL_FULL_MATCH_PATTERN)}",
        bad_source=_null_or_not_in_sql("source", V.EMAIL_SOURCES),
    )
    return updates.withColumn("reason", reason)


def validate_status_events(events: DataFrame) -> DataFrame:
    """Validate that each event has one of the seven known statuses."""
    return events.withColumn(
        "reason",
        first_matching_condition(bad_status=_null_or_not_in_sql("status", V.STATUSES)),
    )


def validate_outcomes(events: DataFrame) -> DataFrame:
    """Validate that each event has an outcome status, i.e. one that a user may report."""
    reason = first_matching_condition(
        bad_status=_null_or_not_in_sql("status", V.STATUSES),
        not_an_outcome=_not_in_sql("status", V.OUTCOME_STATUSES),
    )
    return events.withColumn("reason", reason)


def validate_ledger_rows(leads: DataFrame) -> DataFrame:
    """Validate full lead rows against the allowed values. Among valid rows, accept only the lowest id per domain."""
    reason = first_matching_condition(
        bad_category=_not_in_sql("category", V.CATEGORIES),
        bad_mode=_not_in_sql("processing_mode", V.PROCESSING_MODES),
        bad_source=_not_in_sql("email_source", V.EMAIL_SOURCES),
        bad_status=_not_in_sql("status", V.STATUSES),
    )
    validated = leads.withColumn("reason", reason)
    domain_counts = (
        filter_accepted(validated)
        .groupBy("domain")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("holders"))
    )
    joined = lookup_join(validated, domain_counts.filter("holders > 1"), "domain")
    duplicate_reason = "if(id > first_id, 'repeated_domain', NULL)"
    return joined.selectExpr(
        *leads.columns, f"coalesce(reason, {duplicate_reason}) AS reason"
    )


def check_ledger_keys(validated: DataFrame) -> None:
    """Raise ``InvalidRows`` if a required field is null, or if accepted rows contain a duplicate id or domain."""
    null_reason = first_matching_condition(
        **{f"null {name}": f"{name} IS NULL" for name in REQUIRED_FIELDS}
    )
    incomplete = validated.select(
        null_reason.alias("fault"), F.expr("string(id) AS value")
    ).filter("fault IS NOT NULL")
    keys = filter_accepted(validated).selectExpr(
        "stack(2, 'repeated id', string(id), 'repeated domain', domain)"
    )
    duplicates = keys.groupBy(*keys.columns).count().filter("count > 1").drop("count")
    require_no_rejects(incomplete.union(duplicates), "ledger rows")


def _not_in_sql(column: str, values: tuple[str, ...]) -> str:
    return f"{column} NOT IN ({literals(values)})"


def _null_or_not_in_sql(column: str, values: tuple[str, ...]) -> str:
    return f"{column} IS NULL OR {_not_in_sql(column, values)}"
