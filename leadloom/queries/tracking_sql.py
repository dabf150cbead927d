"""DuckDB SQL equivalents of the tracking queries."""

from leadloom.queries.shared_sql import (
    EMAIL_SOURCES,
    OUTCOMES,
    STATUSES,
    is_valid_email_sql,
)

_ADDRESS_CHANGES = f"""
SELECT DISTINCT lead_id, ts, seq, 0 AS feed_no, 'Ready for Draft' AS status, NULL::VARCHAR AS notes, email, source
FROM email_updates
WHERE {is_valid_email_sql("email")} AND source IN ({EMAIL_SOURCES}) AND lead_id IN (SELECT id FROM leads)"""

_STATUS_CHANGES = f"""
SELECT DISTINCT lead_id, ts, seq, 1 AS feed_no, status, notes, NULL::VARCHAR AS email, NULL::VARCHAR AS source
FROM status_events WHERE status IN ({STATUSES}) AND lead_id IN (SELECT id FROM leads)"""

_OUTCOME_CHANGES = f"{_STATUS_CHANGES} AND status IN ({OUTCOMES})"
_ALL_CHANGES = f"{_ADDRESS_CHANGES} UNION ALL {_STATUS_CHANGES}"


def _apply_changes_sql(changes_sql: str) -> str:
    def last_non_null_sql(expr: str) -> str:
        return f"last({expr} ORDER BY ts, seq, feed_no) FILTER ({expr} IS NOT NULL)"

    return f"""
    SELECT l.* REPLACE (coalesce(c.email, l.contact_email) AS contact_email,
                        coalesce(c.source, l.email_source) AS email_source,
                        coalesce(c.status, l.status) AS status, coalesce(c.sent_at, l.date_sent) AS date_sent,
                        coalesce(c.notes, l.notes) AS notes)
    FROM leads l LEFT JOIN (
        SELECT lead_id, {last_non_null_sql("email")} AS email, {last_non_null_sql("source")} AS source, {last_non_null_sql("status")} AS status,
               {last_non_null_sql("if(status = 'Sent', ts, NULL)")} AS sent_at, {last_non_null_sql("notes")} AS notes
        FROM ({changes_sql}) GROUP BY lead_id) c ON lead_id = id"""


EMAIL_UPDATE = _apply_changes_sql(_ADDRESS_CHANGES)

OUTCOME_TRACK = _apply_changes_sql(_OUTCOME_CHANGES)

LEDGER_REPLAY = _apply_changes_sql(_ALL_CHANGES)

STATUS_UPDATE = f"""
SELECT id, status, date_sent, notes, coalesce(applied, 0) AS applied FROM ({_apply_changes_sql(_STATUS_CHANGES)})
LEFT JOIN (SELECT lead_id AS id, count(*) AS applied FROM ({_STATUS_CHANGES}) GROUP BY ALL) USING (id)
"""

CHANGE_REJECTS = f"""
SELECT feed, seq, lead_id, coalesce(fault, 'unknown_lead') AS reason, company_name
FROM (SELECT 'email_updates' AS feed, seq, lead_id,
             CASE WHEN NOT {is_valid_email_sql("email")} THEN 'bad_email'
                  WHEN coalesce(source, '') NOT IN ({EMAIL_SOURCES}) THEN 'bad_source' END AS fault
      FROM email_updates
      UNION
      SELECT 'status_events', seq, lead_id,
             CASE WHEN coalesce(status, '') NOT IN ({STATUSES}) THEN 'bad_status'
                  WHEN status NOT IN ({OUTCOMES}) THEN 'not_an_outcome' END
      FROM status_events)
LEFT JOIN leads ON lead_id = id WHERE fault IS NOT NULL OR id IS NULL
"""

LEAD_STATUS_HISTORY = f"""
WITH starts AS (
    SELECT * FROM (SELECT * FROM ({_ALL_CHANGES}) UNION ALL BY NAME SELECT id AS lead_id, status FROM leads)
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY lead_id ORDER BY ts NULLS FIRST, seq, feed_no))
SELECT lead_id, row_number() OVER life AS period_no, status, ts AS valid_from, lead(ts) OVER life AS valid_to
FROM starts WINDOW life AS (PARTITION BY lead_id ORDER BY ts NULLS FIRST, seq, feed_no)
"""

STATUS_TRANSITIONS = f"""
SELECT status AS from_status, to_status, count(*) AS move_count, count(DISTINCT lead_id) AS lead_count,
       avg(epoch(valid_to - valid_from)) AS mean_seconds,
       status || '>' || to_status IN ('Pending Email>Ready for Draft', 'Ready for Draft>Drafted', 'Drafted>Sent',
           'Sent>Replied', 'Sent>No Response', 'Sent>Interview', 'Replied>Interview') AS on_flow
FROM (SELECT *, lead(status) OVER (PARTITION BY lead_id ORDER BY period_no) AS to_status FROM ({LEAD_STATUS_HISTORY}))
WHERE to_status IS NOT NULL GROUP BY status, to_status
"""

WEEKLY_FUNNEL_DIGEST = f"""
WITH changes AS ({_ALL_CHANGES}),
weeks AS (
    SELECT unnest(generate_series(date_trunc('week', min(ts))::TIMESTAMP, max(ts), INTERVAL 7 DAYS))::DATE AS week_start
    FROM changes),
standings AS (
    SELECT week_start, id, coalesce(last(c.status ORDER BY ts, seq, feed_no), any_value(l.status)) AS standing
    FROM weeks JOIN leads l ON date_added < week_start + 7 LEFT JOIN changes c ON lead_id = id AND ts < week_start + 7
    GROUP BY week_start, id),
counts AS (
    SELECT week_start, status,
           count(*) FILTER (standing = status OR status = 'Total' AND standing IN ({STATUSES})) AS lead_count
    FROM (SELECT week_start, unnest([{STATUSES}, 'Total']) AS status FROM weeks) LEFT JOIN standings USING (week_start)
    GROUP BY week_start, status)
SELECT *, lead_count - lag(lead_count) OVER (PARTITION BY status ORDER BY week_start) AS week_change FROM counts
"""

SEND_OUTCOMES = f"""
SELECT seq, lead_id, ts AS sent_at, lead(status) OVER life AS next_status,
       date_sub('second', ts, lead(ts) OVER life) AS wait_seconds,
       next_status IS NULL AND ts <= TIMESTAMP '2025-10-01' - INTERVAL 14 DAYS AS follow_up_due
FROM ({_OUTCOME_CHANGES}) WINDOW life AS (PARTITION BY lead_id ORDER BY ts, seq) QUALIFY status = 'Sent'
"""
