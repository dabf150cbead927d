"""Stage-by-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from leadloom.llm.queries import read_corpus_table
from leadloom.runtime import create_local_relation, stage
from tests.helpers import records, collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    split_at_white_space,
    with_clashing_columns,
)
from tests.llm.test_decontamination import ITEM_SCHEMA, brute_force_contamination
from tests.llm.test_mixing import compute_exact_targets
from tests.llm.test_simhash import brute_force_duplicate_groups


def count_words_by_source(rows):
    word_counts = Counter()
    for row in rows:
        word_counts[row["source"]] += len(split_at_white_space(row["text"]))
    return word_counts


def test_each_stage_transforms_previous_stage_output(spark, data_dir, sample):
    stage_dfs = [read_corpus_table(spark, data_dir, "documents")]
    for _, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, identified, deduplicated, decontaminated, mixed, sharded = map(
        records, stage_dfs
    )

    assert set(collect_sorted_tuples(identified)) <= set(collect_sorted_tuples(raw))
    assert len(identified) >= 0.98 * sum(row["text"] is not None for row in raw)
    canonical_ids = {
        row["component_id"]
        for row in brute_force_duplicate_groups(
            collect_sorted_tuples(identified, "doc_id", "text")
        )
    }
    assert collect_sorted_tuples(deduplicated) == collect_sorted_tuples(
        row for row in identified if row["doc_id"] in canonical_ids
    )
    contamination = brute_force_contamination(
        collect_sorted_tuples(deduplicated, "doc_id", "text"),
        collect_sorted_tuples(sample("benchmark"), "item_id", "text"),
    )
    uncontaminated_ids = {row["doc_id"] for row in contamination if not row["n_hit"]}
    assert collect_sorted_tuples(decontaminated) == collect_sorted_tuples(
        row for row in deduplicated if row["doc_id"] in uncontaminated_ids
    )
    assert len(decontaminated) < len(deduplicated) < len(identified)

    assert (
        set(collect_sorted_tuples(mixed)) <= set(collect_sorted_tuples(decontaminated))
        and max(Counter(collect_sorted_tuples(mixed)).values()) == 2
    )
    sampled_words = count_words_by_source(mixed)
    for source, target in compute_exact_targets(
        count_words_by_source(decontaminated)
    ).items():
        max_doc_words = max(
            len(split_at_white_space(row["text"]))
            for row in decontaminated
            if row["source"] == source
        )
        assert abs(sampled_words[source] - target) <= max_doc_words
    assert (
        collect_sorted_tuples(sharded, *stage_dfs[0].columns)
        == collect_sorted_tuples(mixed)
        and len({row["shard"] for row in sharded}) > 1
    )
    second_epoch_count = sum(row["epoch"] == 1 for row in sharded)
    assert second_epoch_count == len(mixed) - len(set(collect_sorted_tuples(mixed)))
    assert (
        sum(row["doc_id"] == next_row["doc_id"] for row, next_row in pairwise(sharded))
        <= 0.01 * second_epoch_count
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_rows(1)], ids=["empty", "odd"])
def test_handles_empty_and_edge_case_tables(spark, tmp_path, rows):
    docs = with_clashing_columns(
        documents(spark, [(*row, "en") for row in rows]),
        "score",
        "fingerprint",
        "taken",
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    create_local_relation(spark, [(1, "other text")], ITEM_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == [*docs.columns, "epoch", "slot", "shard"]
    assert all("/shard=" in file for file in result_df.inputFiles())
    expected = {
        row
        for row in rows
        if any(map(str.isalpha, row[1] or "")) and "other text" not in row[1]
    }
    assert set(collect_sorted_tuples(result_df, "doc_id", "text")) == expected
