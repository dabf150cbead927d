"""DuckDB SQL equivalents of the discovery queries."""

from leadloom.functions.emails import EMAIL_PATTERN
from leadloom.functions.searches import LISTICLE_PHRASES
from leadloom.queries.shared_sql import SPACE, root_domain_sql, strip_sql

_LISTICLE_PATTERN = (
    "|".join(LISTICLE_PHRASES).replace("N", r"\p{Nd}+").replace(" ", f"{SPACE}+")
)

_ANNOTATED_RESULTS = rf"""
SELECT query_seq, result_rank, source_query, href, {strip_sql("coalesce(title, '')")} AS title,
       CASE WHEN contains(authority, '[') = contains(authority, ']')
            THEN nullif({root_domain_sql("authority")}, '') END AS domain,
       regexp_matches(coalesce(title, ''), '(?i){_LISTICLE_PATTERN}') AS is_listicle,
       nullif(regexp_extract(concat(title, ' ', body), '{EMAIL_PATTERN}'), '') AS email,
       row_number() OVER (PARTITION BY query_seq ORDER BY result_rank) AS place
FROM (SELECT DISTINCT *, regexp_extract(regexp_replace(href, '[\t\r\n]', '', 'g'),
                                        '^[\x00-\x20]*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1) AS authority
      FROM search_results)
"""

_TRIAGED_RESULTS = f"""
SELECT *, coalesce(dropped, CASE WHEN result_rank > min(result_rank) OVER (PARTITION BY query_seq, domain, dropped)
                                 THEN 'repeat_domain' ELSE 'candidate' END) AS verdict
FROM (SELECT *, CASE WHEN place > 10 THEN 'over_limit' WHEN domain IS NULL THEN 'no_domain'
                     WHEN domain IN (SELECT domain FROM directory_domains) THEN 'directory'
                     WHEN is_listicle THEN 'listicle' END AS dropped
      FROM ({_ANNOTATED_RESULTS}))
"""

SEARCH_QUERIES = f"""
SELECT query_seq,
       '"software house" OR "IT company" ' || coalesce(nullif({strip_sql("area")}, '') || ', ', '') || {strip_sql("city")}
       || ' -site:clutch.co -site:goodfirms.co -site:linkedin.com -site:facebook.com -site:tiktok.com'
       || ' -"top 10" -"top 5" -"best software houses" -"list of"' AS search_string
FROM searches
"""

TOP_RESULTS_PER_QUERY = f"SELECT query_seq, result_rank, href, title FROM ({_ANNOTATED_RESULTS}) WHERE place <= 10"

URL_DOMAIN_FILTER = f"SELECT query_seq, result_rank, domain FROM ({_ANNOTATED_RESULTS}) WHERE domain IS NOT NULL"

DIRECTORY_ANTI_JOIN = (
    f"SELECT * FROM ({URL_DOMAIN_FILTER}) ANTI JOIN directory_domains USING (domain)"
)

LISTICLE_FILTER = f"SELECT query_seq, result_rank, title FROM ({_ANNOTATED_RESULTS}) WHERE NOT is_listicle"

FIRST_RESULT_PER_DOMAIN = f"""
SELECT query_seq, min(result_rank) AS result_rank, domain FROM ({URL_DOMAIN_FILTER}) GROUP BY ALL
"""

SNIPPET_EMAIL = f"SELECT query_seq, result_rank, email FROM ({_ANNOTATED_RESULTS})"

RESULT_TRIAGE = (
    f"SELECT query_seq, result_rank, domain, verdict FROM ({_TRIAGED_RESULTS})"
)

LEAD_CANDIDATES = f"""
SELECT query_seq, domain, result_rank, coalesce(nullif(title, ''), domain) AS company_name, href AS raw_url,
       email AS snippet_email, source_query
FROM ({_TRIAGED_RESULTS}) WHERE verdict = 'candidate'
"""

CANDIDATE_DIGEST = f"""
SELECT query_seq, count(bullet) AS candidate_count,
       coalesce(string_agg(bullet || coalesce(', email: ' || snippet_email, ''), chr(10) ORDER BY result_rank),
                'No candidate companies found for this query.') AS tool_digest,
       coalesce(string_agg(bullet || coalesce(', email found: ' || snippet_email, ', no email found'), chr(10)
                           ORDER BY result_rank), '(none found)') AS summary_digest
FROM searches
LEFT JOIN (SELECT *, '- ' || company_name || ' (' || domain || ')' AS bullet FROM ({LEAD_CANDIDATES})) USING (query_seq)
GROUP BY query_seq
"""

SEARCH_SATURATION = f"""
WITH found AS (
    SELECT *, query_seq = min(query_seq) OVER (PARTITION BY domain)
              AND domain NOT IN (SELECT domain FROM leads) AS is_new
    FROM ({LEAD_CANDIDATES})),
runs AS (
    SELECT source_query, query_seq, count(domain) AS candidate_count, count(*) FILTER (is_new) AS new_domains
    FROM (SELECT DISTINCT source_query, query_seq FROM search_results) LEFT JOIN found USING (source_query, query_seq)
    GROUP BY ALL)
SELECT source_query, query_seq, row_number() OVER so_far AS run_no, candidate_count, new_domains,
       CAST(sum(new_domains) OVER so_far AS BIGINT) AS new_so_far
FROM runs WINDOW so_far AS (PARTITION BY source_query ORDER BY query_seq)
"""

DIRECTORY_SUSPECTS = f"""
SELECT domain, count(DISTINCT nullif(lower(title), '')) AS title_count, count(*) AS result_count,
       count(DISTINCT query_seq) AS search_count, count(*) FILTER (is_listicle) / count(*) AS listicle_share
FROM ({_ANNOTATED_RESULTS}) ANTI JOIN directory_domains USING (domain)
WHERE domain IS NOT NULL GROUP BY domain HAVING title_count >= 10
"""
