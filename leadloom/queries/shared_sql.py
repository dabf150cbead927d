"""Shared SQL fragments and helpers for the DuckDB equivalents of the queries."""

from collections.abc import Iterable

from leadloom import vocabulary as V
from leadloom.functions.emails import EMAIL_PATTERN
from leadloom.queries.trial import SUFFIXES

SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
WORD = r"[^\t-\r\x1c-\x1f\x85\p{Z}]+"


def listed(values: Iterable[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


STATUSES, OUTCOMES, REPLIES, EMAIL_SOURCES = map(
    listed, (V.STATUSES, V.OUTCOME_STATUSES, V.REPLY_STATUSES, V.EMAIL_SOURCES)
)


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def split_words_sql(expr: str) -> str:
    return f"regexp_extract_all({expr}, '{WORD}')"


def is_valid_email_sql(expr: str) -> str:
    return rf"coalesce(regexp_full_match({expr}, '{EMAIL_PATTERN}\n?'), false)"


def root_domain_sql(expr: str) -> str:
    host = f"split_part(split_part(regexp_replace(lower({strip_sql(expr)}), '^https?://', ''), '/', 1), ':', 1)"
    labels = f"string_split(regexp_replace({host}, '^www[.]', ''), '.')"
    root_label_count = f"CASE WHEN array_to_string(l[-2:], '.') IN ({listed(SUFFIXES)}) THEN 3 ELSE 2 END"
    root = f"list_transform([{labels}], lambda l: array_to_string(l[greatest(len(l) - {root_label_count} + 1, 1):], '.'))[1]"
    return f"CASE WHEN {expr} IS NOT NULL THEN {root} END"


def funnel_sql(leads_relation: str) -> str:
    return f"""
    SELECT CAST(position AS INT) AS position, name AS status, count(l.status) AS lead_count
    FROM (SELECT unnest([{STATUSES}, 'Total']) AS name, unnest(range(1, 9)) AS position)
    LEFT JOIN {leads_relation} l ON l.status = name OR (name = 'Total' AND l.status IN ({STATUSES}))
    GROUP BY position, name"""
