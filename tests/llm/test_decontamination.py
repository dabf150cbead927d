"""Test benchmark decontamination against a brute-force n-gram implementation."""

import math
import random
import re
from collections import defaultdict
from statistics import mode

import pytest

from leadloom.llm import decontamination, queries
from leadloom.llm.decontamination import (
    SuffixAutomaton,
    decontaminate,
    find_contamination,
)
from leadloom.runtime import create_local_relation
from tests.helpers import assert_rows_equal, records, collect_sorted_tuples
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    make_random_texts,
    sha256,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(rows, items, min_words=10, min_coverage=1.0):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        ngram_size = min(min_words, math.ceil(len(words) * min_coverage))
        for start in range(len(words) - ngram_size + 1 if words else 0):
            ngram_index[tuple(words[start : start + ngram_size])].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for ngram_size in ngram_sizes:
            for start in range(len(words) - ngram_size + 1):
                if ids := ngram_index.get(tuple(words[start : start + ngram_size])):
                    hit_positions.update(range(start, start + ngram_size))
                    matched_ids |= ids
        yield dict(
            doc_id=doc_id,
            n_words=len(words),
            n_hit=len(hit_positions),
            item_ids=sorted(map(str, matched_ids - {None})),
        )


def test_automaton_tracks_longest_matches():
    rng = random.Random(0)
    for _ in range(200):
        *sequences, text = (
            "".join(rng.choices("abc", k=rng.randint(0, 14))) for _ in range(5)
        )
        automaton = SuffixAutomaton()
        for sequence in sequences:
            automaton.add(list(sequence))
        expected_lengths = [
            max(
                n
                for n in range(end + 1)
                if any(text[end - n : end] in sequence for sequence in sequences)
            )
            for end in range(1, len(text) + 1)
        ]
        assert [
            length for _, length in automaton.stream(list(text))
        ] == expected_lengths


@pytest.mark.parametrize(
    "min_words, min_coverage, words_per_automaton", [(10, 1.0, 10_000), (5, 0.6, 120)]
)
def test_matches_brute_force_ngrams(
    spark, min_words, min_coverage, words_per_automaton
):
    texts = [
        text
        for text in make_random_texts(1, 40, ["a", "B,", "é", "c-a"], 14)
        if len(tokenize(text)) > 3
    ]
    items = [
        *enumerate(texts, 5),
        (1, None),
        (2, "?!"),
        (3, "TWO"),
        (3, "same row"),
        (3, "same row"),
        (None, "no id"),
    ]
    rows = [
        *enumerate(
            make_random_texts(2, 150, ["A", "b", "é", "c", "É", "a.b"], 80) + texts
        ),
        *make_edge_case_rows(1_000),
    ]
    docs = with_clashing_columns(
        documents(spark, rows), "n_hit", "item_ids", "clean_text"
    )
    actual = find_contamination(
        docs,
        create_local_relation(spark, items, ITEM_SCHEMA),
        min_words,
        min_coverage,
        words_per_automaton,
    )
    expected = list(brute_force_contamination(rows, items, min_words, min_coverage))
    assert collect_sorted_tuples(actual, *expected[0]) == collect_sorted_tuples(
        expected
    )


def test_removes_matched_spans_and_drops_documents_over_threshold(spark):
    benchmark = create_local_relation(
        spark, [(1, "What is the capital of Atlantis?")], ITEM_SCHEMA
    )
    rows = [(1, "Intro.\nwhat is THE capital, of Atlantis? Then more of my own words")]
    rows += [(2, "is the capital of"), (3, None)]
    docs = with_clashing_columns(documents(spark, rows), "n_words")
    contamination = find_contamination(docs, benchmark, min_words=4)
    assert collect_sorted_tuples(contamination, "doc_id", "longest_match", "hit_spans")[
        0
    ] == (1, 6, [{"start": 1, "end": 7}])
    assert "Exchange" not in get_executed_plan(contamination)
    cleaned = decontaminate(docs, benchmark, max_hit_share=0.5, min_words=4)
    assert cleaned.columns == docs.columns
    assert collect_sorted_tuples(cleaned, "doc_id", "text") == [
        (1, "Intro.\nThen more of my own words"),
        (3, None),
    ]
    assert collect_sorted_tuples(decontaminate(docs, benchmark), "doc_id") == [
        (2,),
        (3,),
    ]


def test_sharded_automata_match_single_automaton_without_staging_document_text(
    spark, data_dir, sample, monkeypatch, as_if_large
):
    staged_columns = []
    original_stage = decontamination.stage
    monkeypatch.setattr(
        decontamination,
        "stage",
        lambda df: staged_columns.append(df.columns) or original_stage(df),
    )
    monkeypatch.setattr(decontamination, "_BYTES_PER_TASK", 200)
    most_common_word = mode(
        word for row in sample("documents") for word in tokenize(row["text"])
    )
    items = [
        *collect_sorted_tuples(sample("benchmark"), "item_id", "text"),
        (-1, most_common_word),
    ]
    inputs = queries.read_corpus_table(
        spark, data_dir, "documents"
    ), create_local_relation(spark, items, ITEM_SCHEMA)
    words_per_shard = sum(len(tokenize(text)) for _, text in items) // 40
    assert collect_sorted_tuples(
        find_contamination(*inputs, words_per_automaton=words_per_shard)
    ) == collect_sorted_tuples(find_contamination(*inputs))
    assert [columns for columns in staged_columns if "text" in columns] == [
        ["item_id", "text", "automaton"]
    ]


def test_empty_tables(spark):
    assert collect_sorted_tuples(
        find_contamination(
            documents(spark, [(1, "a b")]),
            create_local_relation(spark, [], ITEM_SCHEMA),
        ),
        "n_hit",
    ) == [(0,)]
    assert (
        records(
            find_contamination(
                documents(spark, []),
                create_local_relation(spark, [(1, "a")], ITEM_SCHEMA),
            )
        )
        == []
    )


def test_sample_documents(spark, data_dir, sample):
    rows = [(row["doc_id"], row["text"]) for row in sample("documents")]
    expected = list(
        brute_force_contamination(
            rows, [(item["item_id"], item["text"]) for item in sample("benchmark")]
        )
    )
    for row in expected:
        ids = row.pop("item_ids")
        row.update(
            n_items=len(ids),
            items_sha256=sha256(",".join(ids)),
            contaminated=row["n_hit"] > 0,
        )
    assert any(row["contaminated"] for row in expected)
    assert_rows_equal(queries.benchmark_contamination(spark, data_dir), expected)
