"""DuckDB SQL equivalents of the matching queries, using brute-force pairwise name comparison."""

from leadloom.queries.shared_sql import (
    EMAIL_SOURCES,
    OUTCOMES,
    root_domain_sql,
    is_valid_email_sql,
    split_words_sql,
)

_WORD_SET = f"""list_sort(list_distinct({split_words_sql("lower(coalesce(company_name, ''))")}))"""
_REQUESTS = f"(SELECT DISTINCT *, {root_domain_sql('raw_domain')} AS domain, {_WORD_SET} AS word_set FROM lead_requests)"
_LEADS = f"(SELECT *, {_WORD_SET} AS word_set FROM leads)"

# Longest common subsequence length. For each length, the state tracks the shortest prefix of x that reaches it.
_COMMON_SUBSEQUENCE = """
len(list_reduce(list_transform(range(1, length(y) + 1), lambda p: [p]), lambda ends, p: list_filter(
    list_transform(range(1, len(ends) + 2), lambda k: least(
        ends[k], coalesce(ends[k - 1], 0) + nullif(strpos(x[coalesce(ends[k - 1], 0) + 1:], y[p[1]]), 0))),
    lambda e: e IS NOT NULL), []::BIGINT[]))"""


def _score_pairs_sql(pairs_sql: str, threshold: int) -> str:
    """Build SQL that scores word sets ``a`` and ``b`` from ``pairs_sql`` and keeps pairs with ``score >= threshold``."""
    return f"""
    SELECT * FROM (
        SELECT *, CASE WHEN x = '' OR y = '' THEN 0 ELSE greatest(
            200 * length(i) / (length(i) + least(length(x), length(y))),
            CASE WHEN 100 * levenshtein(regexp_replace(x, '[^ -~]', '?', 'g'), regexp_replace(y, '[^ -~]', '?', 'g'))
                      <= {100 - threshold} * (length(x) + length(y))
                 THEN 200 * {_COMMON_SUBSEQUENCE} / (length(x) + length(y)) END) END AS score
        FROM (SELECT *, coalesce(array_to_string(shared, ' '), '') AS i,
                     coalesce(array_to_string(shared || list_filter(a, lambda w: w NOT IN b), ' '), '') AS x,
                     coalesce(array_to_string(shared || list_filter(b, lambda w: w NOT IN a), ' '), '') AS y
              FROM (SELECT *, list_filter(a, lambda w: w IN b) AS shared FROM ({pairs_sql}))))
    WHERE score >= {threshold}"""


ROOT_DOMAIN = f"SELECT seq, domain FROM {_REQUESTS}"

LEAD_VALIDATE = f"""
SELECT seq, reject_reason,
       CASE WHEN reject_reason IS NULL AND (valid OR unset) THEN contact_email END AS contact_email,
       CASE WHEN reject_reason IS NULL AND (valid OR unset) THEN email_source END AS email_source,
       CASE WHEN reject_reason IS NULL THEN if(valid, 'Ready for Draft', 'Pending Email') END AS status
FROM (SELECT DISTINCT *, {is_valid_email_sql("contact_email")} AS valid, coalesce(contact_email, '') = '' AS unset,
             CASE WHEN category IS DISTINCT FROM 'AI Engineer' THEN 'bad_category'
                  WHEN coalesce(processing_mode, '') NOT IN ('Automatic', 'Manual') THEN 'bad_mode'
                  WHEN email_source NOT IN ({EMAIL_SOURCES}) THEN 'bad_source'
                  WHEN company_name IS NULL OR raw_domain IS NULL THEN 'missing_field' END AS reject_reason
      FROM lead_requests)
"""

LEAD_INITIAL_STATUS = f"SELECT * EXCLUDE (reject_reason) FROM ({LEAD_VALIDATE}) WHERE reject_reason IS NULL"

KNOWN_DOMAIN_ANTI_JOIN = f"""
SELECT seq, domain, company_name FROM {_REQUESTS} ANTI JOIN leads USING (domain) WHERE domain IS NOT NULL
"""

_REQUEST_PAIRS = f"""
SELECT seq, id, r.word_set AS a, l.word_set AS b FROM {_REQUESTS} r JOIN {_LEADS} l ON r.domain <> l.domain"""

FUZZY_NAME_JOIN = f"""
SELECT seq, min(id) AS lead_id, arg_min(score, id) AS score
FROM {_REQUESTS} LEFT JOIN ({_score_pairs_sql(_REQUEST_PAIRS, 90)}) USING (seq)
WHERE company_name IS NOT NULL AND raw_domain IS NOT NULL GROUP BY seq
"""

LOOSE_NAME_MATCHES = (
    f"SELECT seq, id AS lead_id, score FROM ({_score_pairs_sql(_REQUEST_PAIRS, 85)})"
)

_LEAD_PAIRS = f"""
SELECT l.id AS id_a, r.id AS id_b, l.word_set AS a, r.word_set AS b
FROM {_LEADS} l JOIN {_LEADS} r ON l.id < r.id"""

SIMILAR_LEAD_PAIRS = (
    f"SELECT id_a, id_b, score FROM ({_score_pairs_sql(_LEAD_PAIRS, 90)})"
)

DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({SIMILAR_LEAD_PAIRS}),
links AS (SELECT id_a AS one, id_b AS other FROM pairs UNION ALL SELECT id_b, id_a FROM pairs),
reach(id, one) AS (SELECT id, id FROM leads UNION SELECT id, other FROM reach JOIN links USING (one))
SELECT id, cluster_id, count(*) OVER members AS cluster_size,
       count(*) FILTER (status IN ({OUTCOMES})) OVER members AS contacted
FROM leads JOIN (SELECT id, min(one) AS cluster_id FROM reach GROUP BY id) USING (id)
WINDOW members AS (PARTITION BY cluster_id)
"""

ABBREVIATION_DUPLICATES = f"""
WITH spots AS (
    SELECT id, tokens[place] AS token, tokens[:place - 1] AS leading_words, tokens[place + 1:] AS trailing_words
    FROM (SELECT id, {split_words_sql("lower(company_name)")} AS tokens, unnest(range(2, len(tokens) + 1)) AS place FROM leads))
SELECT s.id AS short_id, l.id AS long_id, s.token AS short_token, l.token AS long_token
FROM spots s JOIN spots l USING (leading_words, trailing_words)
WHERE length(s.token) >= 3 AND s.token <> l.token AND starts_with(l.token, s.token)
"""

_LABELLED_PAIRS = f"""
SELECT same_company, r.word_set AS a, l.word_set AS b
FROM pair_reviews JOIN {_REQUESTS} r ON seq = request_seq JOIN {_LEADS} l ON id = lead_id"""

FUZZY_THRESHOLD_SWEEP = f"""
SELECT CAST(threshold AS INT) AS threshold,
       count(*) FILTER (score >= threshold AND same_company) AS true_positives,
       count(*) FILTER (score >= threshold AND NOT same_company) AS false_positives,
       count(*) FILTER (score < threshold AND same_company) AS false_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS match_precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS match_recall
FROM range(50, 101) thresholds(threshold) LEFT JOIN ({_score_pairs_sql(_LABELLED_PAIRS, 0)}) ON true GROUP BY threshold
"""
