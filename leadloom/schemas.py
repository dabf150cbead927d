"""Explicit schemas for the input tables. Schemas are never inferred, and timestamps are UTC stored as TIMESTAMP_NTZ."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_LONG = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()
_FLAG = BooleanType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LEADS = _build_schema(
    id=_LONG,
    company_name=_TEXT,
    domain=_TEXT,
    category=_TEXT,
    contact_email=_TEXT,
    email_source=_TEXT,
    processing_mode=_TEXT,
    status=_TEXT,
    source_query=_TEXT,
    date_added=_TIME,
    date_sent=_TIME,
    notes=_TEXT,
)
SEARCHES = _build_schema(query_seq=_LONG, city=_TEXT, area=_TEXT, searched_at=_TIME)
SEARCH_RESULTS = _build_schema(
    query_seq=_LONG,
    source_query=_TEXT,
    result_rank=_LONG,
    href=_TEXT,
    title=_TEXT,
    body=_TEXT,
)
DIRECTORY_DOMAINS = _build_schema(domain=_TEXT, kind=_TEXT)
LEAD_REQUESTS = _build_schema(
    seq=_LONG,
    company_name=_TEXT,
    raw_domain=_TEXT,
    category=_TEXT,
    processing_mode=_TEXT,
    contact_email=_TEXT,
    email_source=_TEXT,
    source_query=_TEXT,
)
FETCHES = _build_schema(
    fetch_id=_LONG,
    url=_TEXT,
    fetched_at=_TIME,
    status_code=IntegerType(),
    body=_TEXT,
    error=_TEXT,
)
EMAIL_UPDATES = _build_schema(
    seq=_LONG, ts=_TIME, lead_id=_LONG, email=_TEXT, source=_TEXT
)
STATUS_EVENTS = _build_schema(
    seq=_LONG, ts=_TIME, lead_id=_LONG, status=_TEXT, notes=_TEXT
)
COMPLETIONS = _build_schema(
    completion_id=_LONG,
    lead_id=_LONG,
    answered_at=_TIME,
    model_name=_TEXT,
    text=_TEXT,
    error=_TEXT,
    approved=_FLAG,
)
SENDER_PROFILE = _build_schema(
    revision=_LONG,
    resume_text=_TEXT,
    background_text=_TEXT,
    linkedin_url=_TEXT,
    github_url=_TEXT,
    attachment_name=_TEXT,
    attachment=BinaryType(),
)
RESULT_LABELS = _build_schema(query_seq=_LONG, result_rank=_LONG, is_company=_FLAG)
PAIR_REVIEWS = _build_schema(request_seq=_LONG, lead_id=_LONG, same_company=_FLAG)

SCHEMAS_BY_TABLE = {
    "leads": LEADS,
    "searches": SEARCHES,
    "search_results": SEARCH_RESULTS,
    "directory_domains": DIRECTORY_DOMAINS,
    "lead_requests": LEAD_REQUESTS,
    "fetches": FETCHES,
    "email_updates": EMAIL_UPDATES,
    "status_events": STATUS_EVENTS,
    "completions": COMPLETIONS,
    "sender_profile": SENDER_PROFILE,
    "result_labels": RESULT_LABELS,
    "pair_reviews": PAIR_REVIEWS,
}


@dataclass(frozen=True)
class SenderProfile:
    """One revision of the sender details included in every prompt and message."""

    resume_text: str
    background_text: str
    revision: int = 1
    linkedin_url: str | None = None
    github_url: str | None = None
    attachment_name: str | None = None
    attachment: bytes | None = None
