"""DuckDB SQL equivalents of the drafting queries."""

from leadloom.functions.emails import EMAIL_PATTERN
from leadloom.queries.shared_sql import SPACE, strip_sql, split_words_sql

_WITHOUT_DASHES = (
    rf"regexp_replace(text, '{SPACE}*[\x{{2013}}\x{{2014}}]{SPACE}*', ', ', 'g')"
)
_BODY = strip_sql(
    rf"regexp_replace(regexp_replace({_WITHOUT_DASHES}, ',{SPACE}*,', ',', 'g'), '[ \t]+', ' ', 'g')"
)

ATTEMPTS = f"""
SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY completion_id) AS attempt,
       CASE WHEN error IS NULL THEN {_BODY} END AS body,
       len({split_words_sql("body")}) AS word_count, word_count > 170 AS too_long,
       (word_count NOT BETWEEN 1 AND 149)::INT + contains(lower(body), 'i came across your company')::INT
       + contains(lower(body), 'dear hiring manager')::INT + regexp_matches(body, '{EMAIL_PATTERN}')::INT AS faults
FROM (SELECT DISTINCT * FROM completions)
"""

READY_LEADS = rf"""
SELECT id AS lead_id, company_name, domain, contact_email,
       'AI Engineer Application - ' || {strip_sql("split_part(company_name, '(', 1)")} AS subject,
       coalesce(contact_email <> '' AND NOT regexp_matches(contact_email || subject, '[\r\n]'), false) AS exportable
FROM leads WHERE status = 'Ready for Draft'
"""

_FIRST_ANSWERS = f"({READY_LEADS}) LEFT JOIN (SELECT * FROM ({ATTEMPTS}) WHERE attempt = 1) USING (lead_id)"

DRAFT_SANITIZE = f"SELECT completion_id, body FROM ({ATTEMPTS}) WHERE body IS NOT NULL"

DRAFT_LENGTH_AUDIT = f"SELECT completion_id, lead_id, word_count, too_long FROM ({ATTEMPTS}) WHERE body IS NOT NULL"

DRAFT_REVIEW_SELECT = f"""
SELECT lead_id, count(body) AS attempt_count, first(completion_id ORDER BY faults, completion_id) AS completion_id,
       min(faults) AS faults, min(faults) IS DISTINCT FROM 0 AS regenerate
FROM ({READY_LEADS}) LEFT JOIN (SELECT * FROM ({ATTEMPTS}) WHERE body IS NOT NULL) USING (lead_id) GROUP BY lead_id
"""

MODEL_SCORECARD = f"""
SELECT model_name, count(*) AS attempts, count(body) AS answered, count(*) FILTER (too_long) AS too_long,
       count(*) FILTER (faults = 0) AS faultless, count(body) FILTER (approved IS NOT NULL) AS judged,
       count(body) FILTER (approved) AS approved, count(body) FILTER (approved) / nullif(judged, 0) AS approval_rate
FROM ({ATTEMPTS}) GROUP BY model_name
"""

DRAFT_MARKDOWN_EXPORT = f"""
SELECT lead_id, concat_ws(chr(10), '## ' || company_name || ' (' || domain || ')',
                          '**To:** ' || coalesce(nullif(contact_email, ''), 'unknown'),
                          '**Drafted:** ' || strftime(answered_at, '%Y-%m-%d %H:%M'),
                          '', body, '', '---', '', '') AS block
FROM {_FIRST_ANSWERS} WHERE body IS NOT NULL
"""

MESSAGE_COMPOSE = f"""
SELECT lead_id, contact_email AS recipient, subject,
       concat_ws(chr(10) || chr(10), body, (
           SELECT nullif(concat_ws(chr(10), 'LinkedIn: ' || nullif(linkedin_url, ''),
                                            'GitHub: ' || nullif(github_url, '')), '')
           FROM sender_profile ORDER BY revision DESC LIMIT 1)) AS full_body,
       exportable AS exported
FROM {_FIRST_ANSWERS} WHERE body IS NOT NULL AND contact_email <> ''
"""

DRAFT_RUN = f"""
SELECT lead_id, if(body IS NULL, 'Ready for Draft', 'Drafted') AS status, body,
       if(body IS NULL, NULL, answered_at) AS drafted_at, coalesce(too_long, false) AS too_long,
       body IS NOT NULL AND exportable AS exported
FROM {_FIRST_ANSWERS}
"""

DRAFT_SUMMARY = f"""
SELECT count(*) AS attempted, count(body) AS drafted, count(*) - count(body) AS failed,
       count(*) FILTER (exported) AS exported
FROM ({DRAFT_RUN})
"""

DRAFT_RETRY_RUNS = f"""
WITH fates AS (
    SELECT lead_id, exportable, min(attempt) FILTER (body IS NOT NULL) AS drafted_in
    FROM ({READY_LEADS}) LEFT JOIN ({ATTEMPTS}) USING (lead_id) GROUP BY ALL),
runs AS (
    SELECT CAST(run AS INT) AS run_no, count(lead_id) AS attempted, count(*) FILTER (drafted_in = run) AS drafted,
           attempted - drafted AS failed, count(*) FILTER (drafted_in = run AND exportable) AS exported
    FROM (SELECT unnest(range(1, coalesce(max(drafted_in), 0) + 2)) AS run FROM fates)
    LEFT JOIN fates ON coalesce(drafted_in >= run, true) GROUP BY run)
SELECT * FROM runs WHERE run_no <= (SELECT min(run_no) FROM runs WHERE drafted = 0)
"""
