"""Test that parallel lead admission matches processing requests sequentially."""

import random
from itertools import compress

import pytest

from leadloom import schemas
from leadloom import vocabulary as V
from leadloom.queries import discovery, discovery_sql, matching_sql
from leadloom.queries.trial import RUN_TIME
from leadloom.sources.ledger import LEADS_TABLE
from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    make_lead,
    make_request,
    table,
    collect_sorted_tuples,
)


def get_name_domain_pairs(rows):
    return [(row["company_name"], row["domain"]) for row in rows]


def append_admitted_leads(leads, admitted):
    projected_rows = (
        {column: row[column] for column in row if column in schemas.LEADS.names}
        for row in admitted
    )
    first_id = max(row["id"] for row in leads) + 1
    return leads + [
        make_lead(lead_id, date_added=RUN_TIME, **row)
        for lead_id, row in enumerate(projected_rows, first_id)
    ]


def load_sample_requests(sql):
    requests = sql(
        f"""SELECT DISTINCT v.*, company_name, raw_domain, category, processing_mode, source_query
        FROM ({matching_sql.LEAD_INITIAL_STATUS}) v JOIN lead_requests USING (seq) ORDER BY seq"""
    )
    return [
        row | {"domain": brute_force.root_domain(row["raw_domain"])} for row in requests
    ]


def load_sample_candidates(sql):
    requests = sql(
        f"""SELECT *, snippet_email AS contact_email, if(snippet_email IS NULL, NULL, 'ddg_snippet') AS email_source,
                   if(snippet_email IS NULL, 'Pending Email', 'Ready for Draft') AS status
        FROM ({discovery_sql.LEAD_CANDIDATES}) ORDER BY query_seq, result_rank"""
    )
    return [
        row | {"domain": brute_force.root_domain(row["domain"])} for row in requests
    ]


def test_scout_matches_sequential_admission_on_sample_data(spark, data_dir, sql):
    requests, leads = load_sample_candidates(sql), sql("SELECT * FROM leads")
    admitted_mask = list(
        brute_force.admitted(
            get_name_domain_pairs(leads), get_name_domain_pairs(requests)
        )
    )
    assert_rows_equal(
        discovery.scout_run(spark, data_dir),
        append_admitted_leads(leads, compress(requests, admitted_mask)),
    )

    counters = {
        row["query_seq"]: [0] * 5 for row in sql("SELECT query_seq FROM searches")
    }
    for row, is_new in zip(requests, admitted_mask):
        is_ready = row["status"] == V.READY
        for i, increment in enumerate(
            [True, is_new, not is_new, is_new and is_ready, is_new and not is_ready]
        ):
            counters.get(row["query_seq"], [0] * 5)[i] += increment
    assert collect_sorted_tuples(discovery.scout_summary(spark, data_dir)) == sorted(
        (seq, *counts) for seq, counts in counters.items()
    )
