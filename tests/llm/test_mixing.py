"""Tests for source mixing against exact rational targets and a sequential block allocator."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from leadloom.llm import queries
from leadloom.llm.mixing import BLOCK_WORDS, BLOCKS_PER_SHARD, mix_sources
from tests.helpers import records, collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    get_executed_plan,
    split_at_white_space,
    with_clashing_columns,
)


def sort_sources(sources):
    return sorted(sources, key=lambda source: (source is None, source))


def compute_exact_targets(sizes):
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sort_sources(sizes))
    }
    targets, remaining = {}, Fraction(3, 2) * sum(sizes.values())
    while capped_sources := [
        s
        for s in weights
        if remaining * weights[s] > 2 * sizes[s] * sum(weights.values())
    ]:
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining -= targets[source]
            del weights[source]
    return targets | {
        source: remaining * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def allocate_blocks_sequentially(targets, block_words, blocks_per_shard):
    """Return block and word counts per (shard, source), allocated by the Sainte-Lague method."""
    remaining = {source: int(target + 0.5) for source, target in targets.items()}
    allocated = Counter()
    block_counts = Counter()
    word_counts = Counter()
    while candidates := [
        source for source in sort_sources(targets) if remaining[source] > 0
    ]:
        selected = max(
            candidates, key=lambda source: targets[source] / (2 * allocated[source] + 1)
        )
        shard = allocated.total() // blocks_per_shard
        allocated[selected] += 1
        block_counts[shard, selected] += 1
        word_counts[shard, selected] += min(block_words, remaining[selected])
        remaining[selected] -= block_words
    return block_counts, word_counts


def check_usage(usage, rows):
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_at_white_space(text))
    targets = compute_exact_targets(sizes)
    expected_doc_sizes = Counter(
        (row[0], len(split_at_white_space(row[1]))) for row in rows
    )
    assert Counter(collect_sorted_tuples(usage, "doc_id", "size")) == expected_doc_sizes
    for row in usage:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert 0 <= row["taken"] <= 2 * row["size"]
        sampled_words[row["source"]] += row["taken"]
    assert all(
        abs(sampled_words[source] - target) <= 1 for source, target in targets.items()
    )
    return targets


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "B", "a", "", "é", "\uffff", "😀", None],
        [12, 3, 3, 1, 2, 4, 1, 3],
        k=400,
    )
    return [
        (doc_id, "w " * rng.randint(0, 60), None, source)
        for doc_id, source in enumerate(sources)
    ]


def test_shard_quotas_match_sequential_allocation(spark, rows, as_if_large):
    mix = mix_sources(
        documents(spark, rows), (5, 2, 1), 1.5, 2, block_words=25, blocks_per_shard=40
    )
    usage = records(mix.usage())
    check_usage(usage, rows)
    targets = {row["source"]: row["target"] for row in usage}
    quotas, _ = allocate_blocks_sequentially(targets, 25, 40)
    assert {
        (shard, source): blocks
        for shard, source, blocks in collect_sorted_tuples(mix.quotas())
    } == quotas

    words_by_document = Counter()
    words_by_block = Counter()
    for piece in records(mix.pieces()):
        words_by_document[piece["doc_id"]] += piece["end"] - piece["start"]
        words_by_block[piece["position"]] += piece["end"] - piece["start"]
    assert words_by_document == {
        row["doc_id"]: row["taken"] for row in usage if row["taken"]
    }
    assert max(words_by_block.values()) == 25 and sum(
        words < 25 for words in words_by_block.values()
    ) <= len(targets)


def test_sampling_depends_on_seed_but_not_partitioning(spark, rows):
    docs = documents(spark, rows)
    baseline, repartitioned, reseeded = (
        collect_sorted_tuples(mix_sources(df, (5, 2, 1), 1.5, 2, seed=seed).usage())
        for df, seed in ((docs, 0), (docs.repartition(7), 0), (docs, 1))
    )
    assert baseline == repartitioned != reseeded


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (*row, None, source)
        for row, source in zip(make_edge_case_rows(1), ["blank"] * 3 + ["x", None] * 9)
    ]
    docs = with_clashing_columns(
        documents(spark, rows), "taken", "target", "source_key", "offset"
    )
    mix = queries.plan_production_mix(docs)
    check_usage(records(mix.usage()), rows)
    assert mix.documents().columns == docs.columns


def test_samples_whole_documents_with_named_weights(spark):
    sources = ["a"] * 10 + [None] * 20 + ["unnamed"] * 10
    rows = [(doc_id, "w " * 10, None, source) for doc_id, source in enumerate(sources)]
    mixed_df = mix_sources(
        documents(spark, rows), {"a": 3, None: 1}, budget=0.5, max_epochs=3
    ).documents()
    assert Counter(collect_sorted_tuples(mixed_df, "source")) == {
        ("a",): 15,
        (None,): 5,
    }
    capped_df = mix_sources(
        documents(spark, rows), {"a": 1}, budget=1, max_epochs=1.5
    ).documents()
    assert Counter(collect_sorted_tuples(capped_df, "source")) == {("a",): 15}
    with pytest.raises(ValueError):
        mix_sources(documents(spark, rows), [1, -1])


@pytest.mark.parametrize("other_words", [12_000, 4_000_000])
def test_small_sources_meet_targets_regardless_of_corpus_size(spark, other_words):
    rows = [(i, "w " * 20, None, f"tiny {i}") for i in range(300)]
    rows += [(-1 - i, "w " * (other_words // 100), None, "large") for i in range(100)]
    mix = queries.plan_production_mix(documents(spark, rows))
    assert check_usage(records(mix.usage()), rows)["tiny 0"] == 40
    assert mix.documents().where("source != 'large'").count() == 600


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_corpus_produces_empty_mix(spark, rows):
    mix = queries.plan_production_mix(documents(spark, rows))
    assert (
        collect_sorted_tuples(mix.usage(), "target", "taken") == [(0, 0)] * len(rows)
        and records(mix.documents()) == []
    )


def test_usage_does_not_shuffle_text(spark, data_dir, capsys):
    queries.source_mix(spark, data_dir).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        re.search(r"\b(row|text)#", columns) for columns in shuffle_inputs
    )


def test_sample_documents_are_mixed_without_python_udfs(spark, data_dir, sample):
    usage_df = queries.source_mix(spark, data_dir)
    assert not any(
        keyword in get_executed_plan(usage_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    rows = [
        (row["doc_id"], row["text"], None, row["source"]) for row in sample("documents")
    ]
    targets = check_usage(records(usage_df), rows)
    word_counts = Counter()
    for source, pieces in collect_sorted_tuples(
        usage_df.where("taken > 0"), "source", "pieces"
    ):
        for _, shard, words in (
            map(int, piece.split(":")) for piece in pieces.split(",")
        ):
            word_counts[shard, source] += words
    assert (
        word_counts
        == allocate_blocks_sequentially(targets, BLOCK_WORDS, BLOCKS_PER_SHARD)[1]
        and max(word_counts)[0] > 0
    )
