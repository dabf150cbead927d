"""DuckDB SQL equivalents of the enrichment queries. HTML and robots.txt queries are tested against parsers instead."""

from leadloom.queries.discovery_sql import RESULT_TRIAGE, SNIPPET_EMAIL

FETCHES_SCAN = """
SELECT url, fetch_id, fetched_at, coalesce(body, '') AS body FROM fetches
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1 AND status_code = 200
"""

SNIPPET_BACKFILL = f"""
WITH sightings AS (
    SELECT domain, first(email ORDER BY query_seq, result_rank) AS email
    FROM ({RESULT_TRIAGE}) JOIN ({SNIPPET_EMAIL}) USING (query_seq, result_rank)
    WHERE verdict IN ('candidate', 'repeat_domain') AND email IS NOT NULL GROUP BY domain)
SELECT l.* REPLACE (coalesce(s.email, contact_email) AS contact_email,
    if(s.email IS NULL, email_source, 'ddg_snippet') AS email_source,
    if(s.email IS NULL, status, 'Ready for Draft') AS status)
FROM leads l LEFT JOIN sightings s ON s.domain = l.domain AND status = 'Pending Email'"""
