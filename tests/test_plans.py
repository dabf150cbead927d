"""Test the physical plan properties that jobs need to scale to large inputs."""

import re

import pytest

from leadloom.operators import crawl, generation
from leadloom.queries import discovery
from leadloom.runtime import repartition_if_small
from leadloom.sources.tables import read_table, read_tables
from tests.helpers import settings


@pytest.fixture
def plan(capsys, monkeypatch, as_if_large):
    monkeypatch.setattr("leadloom.runtime.estimated_bytes", lambda df: 10**12)

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffled_columns(plan_text):
    return set(
        re.findall(
            r"(\w+)#",
            " ".join(re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_text)),
        )
    )


def test_repartition_if_small_skips_large_inputs(spark):
    large_df = spark.range(10**9)
    assert repartition_if_small(large_df, "id") is large_df


def test_candidates_apply_per_search_limit_and_prune_snippets_before_shuffle(
    spark, data_dir, plan
):
    candidates_df = discovery.build_candidates(spark, data_dir)
    assert re.search(r"dense_rank\(.*\), 10, Partial", plan(candidates_df))
    assert len(re.findall(r"hashpartitioning\(query_seq", plan(candidates_df))) == 1
    assert "title" in get_shuffled_columns(
        plan(candidates_df)
    ) and "body" not in get_shuffled_columns(plan(candidates_df))
    assert "body:string" not in plan(candidates_df.select("source_query", "domain"))


def test_triage_scans_search_results_once(spark, data_dir, plan):
    with settings(spark, **{"adaptive.enabled": "false"}):
        assert (
            len(
                re.findall(
                    r"Location: .*search_results",
                    plan(discovery.result_triage(spark, data_dir)),
                )
            )
            == 1
        )


def test_page_bodies_are_processed_in_jvm_and_not_shuffled(spark, data_dir, plan):
    plan_text = plan(crawl.build_site_visits(read_table(spark, data_dir, "fetches")))
    assert len(
        re.findall(r"\) Exchange", plan_text)
    ) == 1 and "body" not in get_shuffled_columns(plan_text)
    assert "Python" not in plan_text


def test_status_filter_is_pushed_down_to_scan(spark, data_dir, plan):
    leads_df, fetches_df = read_tables(spark, data_dir, "leads", "fetches")
    assert "EqualTo(status,Pending Email)" in plan(
        crawl.build_frontier(crawl.filter_pending_leads(leads_df), fetches_df)
    )


def test_recorded_answers_are_limited_per_lead_before_shuffle(spark, data_dir, plan):
    generator = generation.recorded_answers(
        read_table(spark, data_dir, "completions"), attempt=2
    )
    assert re.search(
        r"row_number\(\), 2, Partial", plan(generator(spark.range(3).toDF("lead_id")))
    )
