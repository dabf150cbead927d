"""Test vectorised tokenisation and word removal against regex reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from leadloom.llm.batches import chunk_slices
from leadloom.llm.words import CASE_PRESERVING_TABLE, ALPHANUMERIC_TABLE, Words
from tests.llm.corpora import ascii_lower, split_at_white_space

TEXTS = st.lists(st.none() | st.text("aBé😀 \t\n\x00\u00a0,1", max_size=30), max_size=8)
quick_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def words_by_text(words):
    tokens = [word.decode()[:-1] for word in words.as_array().to_pylist()]
    return [tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@quick_settings
@given(TEXTS)
def test_tokenisation_matches_regex(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    assert words_by_text(Words.of(column, CASE_PRESERVING_TABLE)) == list(
        map(split_at_white_space, texts)
    )
    normalised = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        for text in texts
    ]
    assert words_by_text(Words.of(column, ALPHANUMERIC_TABLE)) == normalised


@quick_settings
@given(TEXTS, st.sets(st.integers(0, 40)))
def test_word_removal_preserves_remaining_text(texts, to_remove):
    words = Words.of(pa.array(texts, pa.string()), CASE_PRESERVING_TABLE)
    starts = np.array(
        [position for position in to_remove if position < len(words)], np.int64
    )
    removed_counts, spans, cleaned_texts = words.remove(starts, starts + 1)
    positions = iter(range(len(words)))
    for text, count, text_spans, cleaned_text in zip(
        texts, removed_counts, spans.to_pylist(), cleaned_texts
    ):
        expected = re.sub(
            r"[^ \t\n]+[ \t\n]*",
            lambda match: "" if next(positions) in to_remove else match[0],
            text or "",
        )
        assert cleaned_text == (expected if count else None)
        assert count == sum(span["end"] - span["start"] for span in text_spans)
        assert count == len(split_at_white_space(text)) - len(
            split_at_white_space(expected)
        )


def test_chunks_cover_every_text_once():
    texts = pa.array(["x" * size for size in (0, 5_000, 10, 10, 900, 0)] + [None])
    assert [
        text
        for chunk in chunk_slices(texts, 1_000)
        for text in texts[chunk].to_pylist()
    ] == texts.to_pylist()
    assert len(chunk_slices(texts, 1_000)) > 2 and chunk_slices(texts[:0]) == []
