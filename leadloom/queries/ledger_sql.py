"""DuckDB SQL equivalents of the ledger queries."""

from leadloom.functions.emails import (
    GENERIC_MAILBOXES,
    LAST_RESORT_MAILBOXES,
    ROLE_MAILBOXES,
)
from leadloom.queries.shared_sql import (
    EMAIL_SOURCES,
    OUTCOMES,
    REPLIES,
    STATUSES,
    funnel_sql,
    listed,
    root_domain_sql,
    strip_sql,
    is_valid_email_sql,
)

LEDGER_ROUNDTRIP = f"""
SELECT * FROM leads
WHERE category IN ('AI Engineer', 'Python Developer') AND processing_mode IN ('Automatic', 'Manual')
  AND coalesce(email_source IN ({EMAIL_SOURCES}), true) AND status IN ({STATUSES})
"""

LEDGER_REPAIR = f"""
SELECT * EXCLUDE (demoted) REPLACE (
    if(demoted AND contact_email <> '', NULL, contact_email) AS contact_email,
    if(demoted AND contact_email <> '', NULL, email_source) AS email_source,
    if(demoted, 'Pending Email', status) AS status)
FROM (
    SELECT * REPLACE ({root_domain_sql("domain")} AS domain),
           status = 'Ready for Draft' AND NOT {is_valid_email_sql("contact_email")} AS demoted
    FROM leads)
QUALIFY id = min(id) OVER (PARTITION BY domain)
"""

FUNNEL_STATS = funnel_sql("leads")

LEAD_LISTING = """
SELECT id, status, row_number() OVER (ORDER BY date_added, id) AS position,
       row_number() OVER (PARTITION BY status ORDER BY date_added, id) AS status_position,
       concat('[', id, '] ', company_name, ' (', domain, ') - ', status, ' - ',
              coalesce(nullif(contact_email, ''), 'no email')) AS line
FROM leads
"""

LEADS_BY_STATUS = (
    "SELECT * FROM leads WHERE status = 'Ready for Draft' ORDER BY date_added, id"
)

LEAD_BY_ID = "SELECT * FROM leads WHERE id IN (SELECT lead_id FROM status_events)"

LEDGER_AUDIT = f"""
SELECT id, 'no_valid_email' AS issue FROM leads WHERE status <> 'Pending Email' AND NOT {is_valid_email_sql("contact_email")}
UNION ALL SELECT id, 'email_without_source' FROM leads WHERE contact_email <> '' AND email_source IS NULL
UNION ALL SELECT id, 'domain_not_root' FROM leads WHERE domain <> {root_domain_sql("domain")}
UNION ALL SELECT id, 'blank_name' FROM leads WHERE {strip_sql("company_name")} = ''
UNION ALL SELECT id, 'missing_date_sent' FROM leads WHERE status IN ({OUTCOMES}) AND date_sent IS NULL
UNION ALL SELECT id, 'sent_before_added' FROM leads WHERE date_sent < date_added
"""

SHARED_RECIPIENTS = f"""
SELECT lower({strip_sql("contact_email")}) AS email, count(*) AS lead_count,
       count(*) FILTER (status = 'Ready for Draft') AS ready_count,
       count(*) FILTER (status IN ({OUTCOMES})) AS contacted_count, first(id ORDER BY date_added, id) AS first_lead_id
FROM leads WHERE email <> '' GROUP BY email HAVING lead_count > 1
"""

COHORT_FUNNEL = f"""
SELECT date_trunc('week', date_added)::DATE AS week_start, count(*) AS added,
       count(*) FILTER (status IN ('Ready for Draft', 'Drafted', {OUTCOMES})) AS ready,
       count(*) FILTER (status IN ('Drafted', {OUTCOMES})) AS drafted, count(*) FILTER (status IN ({OUTCOMES})) AS sent,
       count(*) FILTER (status IN ({REPLIES})) AS replied, count(*) FILTER (status = 'Interview') AS interviews,
       replied / nullif(sent, 0) AS reply_rate
FROM leads GROUP BY week_start
"""

REPLY_RATE_BY_CONTACT = f"""
SELECT coalesce(source, 'all') AS source_label, coalesce(kind, 'all') AS address_kind, count(*) AS contacted,
       count(*) FILTER (status IN ({REPLIES})) AS replied, replied / contacted AS reply_rate
FROM (SELECT status, coalesce(email_source, 'none') AS source, lower(split_part(contact_email, '@', 1)) AS mailbox,
             CASE WHEN NOT {is_valid_email_sql("contact_email")} THEN 'invalid'
                  WHEN mailbox IN ({listed(ROLE_MAILBOXES)}) THEN 'role'
                  WHEN mailbox IN ({listed(GENERIC_MAILBOXES)}) THEN 'generic'
                  WHEN mailbox IN ({listed(LAST_RESORT_MAILBOXES)}) THEN 'last_resort' ELSE 'other' END AS kind
      FROM leads WHERE status IN ({OUTCOMES}))
GROUP BY CUBE (source, kind) HAVING contacted > 0
"""

QUERY_CONVERSION = f"""
SELECT *, converted / lead_count AS conversion_rate,
       row_number() OVER (ORDER BY converted DESC, lead_count, source_query) AS query_rank
FROM (SELECT source_query, count(*) AS lead_count, count(*) FILTER (status <> 'Pending Email') AS converted,
             count(*) FILTER (status IN ({REPLIES})) AS replied
      FROM leads WHERE source_query IS NOT NULL GROUP BY source_query)
"""
