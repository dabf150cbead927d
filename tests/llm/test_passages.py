"""Tests for passage deduplication against a brute-force index of all word n-grams."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leadloom.llm import passages, queries
from leadloom.llm.passages import remove_repeated_passages
from tests.helpers import assert_rows_equal, records, settings, collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_random_texts,
    sha256,
    split_at_white_space,
    with_clashing_columns,
)

BOILERPLATE_PHRASE = (
    "all rights are reserved by the makers of this page and of every page like it"
)


def brute_force_passage_dedup(rows, window=13):
    tokenised = [(doc_id, split_at_white_space(text)) for doc_id, text in rows]
    min_doc_id_by_ngram = {}
    for doc_id, words in sorted(
        (row for row in tokenised if row[0] is not None), reverse=True
    ):
        min_doc_id_by_ngram.update(
            (tuple(words[i : i + window]), doc_id)
            for i in range(len(words) - window + 1)
        )
    for doc_id, words in tokenised:
        removed = set()
        for i in range(len(words) - window + 1 if doc_id is not None else 0):
            if min_doc_id_by_ngram[tuple(words[i : i + window])] < doc_id:
                removed.update(range(i, i + window))
        clean_text = " ".join(word for i, word in enumerate(words) if i not in removed)
        yield dict(
            doc_id=doc_id,
            n_words=len(words),
            n_removed=len(removed),
            kept_sha256=sha256(clean_text),
        )


def collect_digests(cleaned_df):
    for row in records(cleaned_df):
        assert row["n_removed"] == sum(
            span["end"] - span["start"] for span in row.pop("removed_spans")
        )
        clean_text = " ".join(split_at_white_space(row.pop("clean_text")))
        yield row | {"kept_sha256": sha256(clean_text)}


@pytest.mark.parametrize(
    "window, letters, crowded_segments",
    [(13, "aé", 2_000), (13, "aé", 3), (3, "abcdefgA", 2)],
)
def test_deduplication_matches_brute_force(
    spark, monkeypatch, as_if_large, window, letters, crowded_segments
):
    monkeypatch.setattr(passages, "SEGMENTS_PER_AUTOMATON", 40)
    texts = make_random_texts(window, 120, letters, 70)
    texts += (
        [f"u{n} v{n} {BOILERPLATE_PHRASE} w{n}" for n in range(60)]
        + texts[:10] * 3
        + ["long text " * 300]
    )
    rows = [*zip(range(len(texts) - 20, -20, -1), texts), *make_edge_case_rows(1_000)]
    rows += [(None, BOILERPLATE_PHRASE), (2**63 - 1, BOILERPLATE_PHRASE)]
    docs = with_clashing_columns(
        documents(spark, rows), "spans", "starts", "n_words", "clean_text"
    ).repartition(5)
    assert_rows_equal(
        collect_digests(remove_repeated_passages(docs, window, crowded_segments)),
        brute_force_passage_dedup(rows, window),
    )


def make_templated_text(start_id, count):
    return " ".join(
        f"id{n} request handled by the main server without any error"
        for n in range(start_id, start_id + count)
    )


def test_sampling_detects_hot_keys_within_one_long_document(spark):
    keyed_df = documents(spark, [(1, make_templated_text(0, 20_000))]).withColumn(
        "key", F.xxhash64("doc_id")
    )
    assert len(passages._find_hot_keys(keyed_df, 13, passages.CROWDED_SEGMENTS)) > 0


@pytest.mark.parametrize("window", [13, 6])
def test_handles_hot_keys_missed_by_sampling(spark, monkeypatch, window):
    monkeypatch.setattr(passages, "MAX_CROWDED_ROUTES", 0)
    monkeypatch.setattr(passages, "SEGMENTS_PER_AUTOMATON", 40)
    rows = [(n * 7 % 60, make_templated_text(5 * n, 12)) for n in range(60)] + list(
        enumerate(make_random_texts(1, 80, "ab", 60), 100)
    )
    with settings(spark, **{"execution.arrow.maxRecordsPerBatch": "53"}):
        cleaned_df = remove_repeated_passages(
            documents(spark, rows).repartition(5), window, crowded_segments=3
        )
        assert_rows_equal(
            collect_digests(cleaned_df), brute_force_passage_dedup(rows, window)
        )


def test_hot_key_is_split_across_shards():
    segments = pa.record_batch(
        {"route": [1] * 50_000 + [2], "words": list(map(str, range(50_001)))}
    )
    shards = list(passages._shards(iter([segments]), most_texts=4_000))
    assert max(len(shard) for shard, _ in shards) <= 5_000 and shards[-1] == (
        segments[-1:],
        True,
    )
    assert sum(len(shard) for shard, is_searched in shards if not is_searched) == 50_000


def test_preserves_whitespace_and_matches_windows_against_original_text(spark):
    rows = [
        (1, "a b c a b c"),
        (2, "Start:\na b c d\n\nend"),
        (3, "b c d"),
        (4, "a B c"),
        (5, None),
    ]
    cleaned_df = remove_repeated_passages(documents(spark, rows), window=3)
    expected = [
        (1, "a b c a b c"),
        (2, "Start:\nd\n\nend"),
        (3, ""),
        (4, "a B c"),
        (5, None),
    ]
    assert collect_sorted_tuples(cleaned_df, "doc_id", "clean_text") == expected
    assert records(remove_repeated_passages(documents(spark, []))) == []


def test_shared_segments_are_deduplicated_before_shuffle():
    partitioner = passages._SegmentPartitioner(13, np.zeros(0, np.uint64))
    texts = pa.array([BOILERPLATE_PHRASE] * 500)
    ids = pa.array(range(500))
    partition_keys, _, starts, is_shared = passages._list_segment_keys(
        partitioner, texts, ids
    )
    assert is_shared.all() and len(set(partition_keys)) == len(partition_keys)
    partition_keys, *_ = passages._split_segments(
        partitioner, texts, ids, ids, pa.array([sorted(set(starts))] * 500)
    )
    assert len(partition_keys) == 2 * len(set(starts))


def test_sample_documents_match_brute_force(spark, data_dir, sample):
    expected = list(
        brute_force_passage_dedup(
            [(row["doc_id"], row["text"]) for row in sample("documents")]
        )
    )
    assert any(0 < row["n_removed"] < row["n_words"] for row in expected)
    assert_rows_equal(queries.repeated_passages(spark, data_dir), expected)
