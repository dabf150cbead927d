"""Benchmark decontamination with a generalised suffix automaton (Blumer et al., 1987).

The automaton accepts every contiguous word sequence of every benchmark item. Streaming a document through it gives
the longest match ending at each word. A match qualifies if it is long enough or covers enough of its item.

With a single automaton the corpus is never shuffled. Larger benchmarks are sharded across several automata, each
built in the task that uses it. A Bloom filter of window hashes (no false negatives) then selects candidate spans,
stored in the ``stretch`` column. Each distinct candidate is routed only to the automata that share one of its window
hashes, and only the match results are joined back to the corpus.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.arrays import (
    sizes_to_row_indices,
    concat_ranges,
    rolling_hashes,
    run_starts,
)
from leadloom.llm.batches import (
    add_columns_in_batches,
    chunk_slices,
    expand,
    temp_column_name,
)
from leadloom.llm.words import SPANS_TYPE, ALPHANUMERIC_TABLE, Words
from leadloom.operators.joins import lookup_join
from leadloom.runtime import stage

WORDS_PER_AUTOMATON = 250_000

_SCREEN_BITS = 30
# Target bytes of candidate text per task. Each task builds its own replica of the automaton.
_BYTES_PER_TASK = 16 << 20
_ARROW_SPANS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_FINDINGS = f"n_words long, longest_match long, item_ids array<string>, n_hit long, hit_spans {SPANS_TYPE}, clean_text string"


class SuffixAutomaton:
    """Minimal automaton that accepts every contiguous subsequence of the sequences added to it."""

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.longest = [0]

    def add(self, tokens: list[int]) -> None:
        last = 0
        for token in tokens:
            if token in self.moves[last]:
                last = self._exact_successor(last, token)
                continue
            state = last
            last = self._new_state({}, 0, self.longest[last] + 1)
            while state >= 0 and token not in self.moves[state]:
                self.moves[state][token] = last
                state = self.link[state]
            if state >= 0:
                self.link[last] = self._exact_successor(state, token)

    def stream(self, tokens: list[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        state = length = 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state].get(token, 0)
            length = length + 1 if state else 0
            yield state, length

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the successor on ``token`` with length ``longest[state] + 1``, cloning the target if needed."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._new_state(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _new_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.link) - 1


class BenchmarkIndex:
    """Suffix automaton index of benchmark items. A *window* is an item n-gram just long enough to count as a match."""

    def __init__(self, items: pa.Table, min_words: int, min_coverage: float):
        words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC_TABLE)
        tokens, self.vocabulary = words.encoded()
        sequences = [
            sequence.tolist() for sequence in np.split(tokens, words.bounds[1:])[:-1]
        ]
        self.min_words = min_words
        widths = _window_widths(words, min_words, min_coverage)
        # Minimum width of any window containing each word. The extra last entry is for out-of-vocabulary words.
        self.narrowest = np.full(len(self.vocabulary) + 1, np.iinfo(np.int64).max)
        np.minimum.at(self.narrowest, tokens, np.repeat(widths, words.counts))
        self.automaton = SuffixAutomaton()
        for sequence in sequences:
            self.automaton.add(sequence)
        self.holders: dict[tuple[int, int], set[str | None]] = defaultdict(set)
        for item_id, sequence, width in zip(
            items["item_id"].to_pylist(), sequences, widths.tolist()
        ):
            for state in self._window_states(sequence, width):
                self.holders[width, state].add(item_id)
        self.windows = self._windows_ending_at_states()

    def match(self, words: Words) -> tuple[np.ndarray, list[set], np.ndarray]:
        """Return each text's longest qualifying match length and item ids, and each matched window's ``(start, end)``.

        A match shorter than ``min_words`` may come from a different item than the window it ends with, so only the
        window's width is counted in that case.
        """
        tokens = pc.index_in(words.as_array(), self.vocabulary).fill_null(-1).to_numpy()
        longest = np.zeros(len(words.counts), np.int64)
        windows_by_row = defaultdict(set)
        spans = []
        for row, start, end in self._promising_runs(words, tokens):
            for match_end, (state, length) in enumerate(
                self.automaton.stream(tokens[start:end].tolist()), start + 1
            ):
                for window in self.windows[state]:
                    if window[0] <= length:
                        spans.append((match_end - window[0], match_end))
                        windows_by_row[row].add(window)
                        longest[row] = max(
                            longest[row],
                            length if length >= self.min_words else window[0],
                        )
        item_ids = [
            set().union(*map(self.holders.get, windows_by_row.get(row, ()))) - {None}
            for row in range(len(longest))
        ]
        return longest, item_ids, np.array(spans, np.int64).reshape(-1, 2)

    def _promising_runs(
        self, words: Words, tokens: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return ``(row, start, end)`` for each run of in-vocabulary words long enough to contain a window.

        Out-of-vocabulary words reset the automaton, so no other run can match.
        """
        is_start = run_starts(tokens < 0)
        is_start[words.bounds[words.bounds < len(tokens)]] = True
        starts = np.flatnonzero(is_start)
        sizes = np.diff(starts, append=len(tokens))
        is_long_enough = sizes >= np.minimum.reduceat(self.narrowest[tokens], starts)
        starts = starts[is_long_enough]
        sizes = sizes[is_long_enough]
        return zip(
            words.text_of(starts).tolist(), starts.tolist(), (starts + sizes).tolist()
        )

    def _window_states(self, sequence: list[int], width: int) -> Iterator[int]:
        automaton, state = self.automaton, 0
        for prefix_length, token in enumerate(sequence, 1):
            state = automaton.moves[state][token]
            while automaton.longest[automaton.link[state]] >= width:
                state = automaton.link[state]
            if prefix_length >= width:
                yield state

    def _windows_ending_at_states(self) -> list[tuple]:
        """Return each state's windows, including those inherited through suffix links (at most one per width)."""
        windows: list[tuple] = [()] * len(self.automaton.link)
        for window in self.holders:
            windows[window[1]] += (window,)
        for state in np.argsort(self.automaton.longest)[1:].tolist():
            windows[state] += windows[self.automaton.link[state]]
        return windows


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    words_per_automaton: int = WORDS_PER_AUTOMATON,
) -> DataFrame:
    """Find and remove the word sequences in ``text`` that also occur in ``benchmark`` (``item_id``, ``text``).

    Matching ignores ASCII case and punctuation. A shared sequence is a hit if it has at least ``min_words`` words or
    covers at least the fraction ``min_coverage`` of its item. Adds ``n_words``, ``longest_match``, ``item_ids``
    (distinct, sorted strings), ``n_hit``, ``hit_spans`` (word positions, end exclusive) and ``clean_text``.

    Null and empty texts have zero words. Items without words and empty benchmarks match nothing. Items with a null
    id produce hits but are omitted from ``item_ids``. Rows are evaluated independently and all are kept, including
    duplicates; empty input gives empty output. Texts are never truncated. Existing columns with the same names as
    the added columns are overwritten.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and min_coverage above 0 and at most 1."
        )
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    items = items.dropna(subset="text").distinct()
    total_words = (
        items.agg(
            F.sum(F.regexp_count("text", F.lit(r"[0-9A-Za-z\P{ASCII}]+")) + 1)
        ).first()[0]
        or 1
    )
    num_automata = math.ceil(total_words / words_per_automaton)
    thresholds = (min_words, min_coverage)
    if num_automata == 1:
        results = add_columns_in_batches(
            docs,
            _FINDINGS,
            partial(_scan, BenchmarkIndex(items.toArrow(), *thresholds)),
        )
    else:
        sharded_items = stage(
            items.withColumn(
                "automaton", F.pmod(F.xxhash64("item_id", "text"), F.lit(num_automata))
            )
        )
        results = _scan_candidate_spans(docs, sharded_items, thresholds)
    return results.withColumn("clean_text", F.coalesce("clean_text", "text"))


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, max_hit_share: float = 0.0, **kwargs
) -> DataFrame:
    """Remove contaminated words from ``docs`` and drop rows whose contaminated fraction exceeds ``max_hit_share``.

    The output has the same columns as the input. By default, any hit drops the document. ``kwargs`` are passed to
    ``find_contamination``, which also documents the edge cases.
    """
    results = find_contamination(
        docs.select(F.struct("*").alias("row"), "text"), benchmark, **kwargs
    )
    filtered = results.filter(F.col("n_hit") <= max_hit_share * F.col("n_words"))
    return filtered.select(
        F.col("row").withField("text", F.col("clean_text")).alias("row")
    ).select("row.*")


def _window_widths(
    item_words: Words, min_words: int, min_coverage: float
) -> np.ndarray:
    return np.minimum(min_words, np.ceil(item_words.counts * min_coverage)).astype(
        np.int64
    )


def _scan(index: BenchmarkIndex, texts: pa.Array) -> tuple:
    """Compute the ``_FINDINGS`` columns for a chunk of texts."""
    words = Words.of(texts, ALPHANUMERIC_TABLE)
    longest, item_ids, spans = index.match(words)
    return words.counts, longest, list(map(sorted, item_ids)), *words.remove(*spans.T)


def _scan_candidate_spans(
    docs: DataFrame, items: DataFrame, thresholds: tuple[int, float]
) -> DataFrame:
    """Add the ``_FINDINGS`` columns to ``docs``, given benchmark ``items`` sharded by their ``automaton`` column."""

    def hash_item_windows(texts: pa.Array, automaton_ids: pa.Array) -> tuple:
        words = Words.of(texts, ALPHANUMERIC_TABLE)
        widths = _window_widths(words, *thresholds)
        hashes, rows, starts, ends = _hash_windows(words, np.unique(widths[widths > 0]))
        is_valid = ends - starts == widths[rows]
        return (
            hashes[is_valid],
            automaton_ids.take(rows[is_valid]),
            widths[rows[is_valid]],
            *_bloom_blocks_and_masks(hashes[is_valid]),
        )

    def apply_matches(
        texts: pa.Array, longest: pa.Array, item_ids: pa.Array, spans: pa.Array
    ) -> tuple:
        words = Words.of(texts, ALPHANUMERIC_TABLE)
        return (
            words.counts,
            longest.fill_null(0),
            item_ids.fill_null([]),
            *words.remove(*words.positions(spans)),
        )

    schema = "window long, automaton long, width long, block long, bits long"
    windows = stage(
        expand(items.select("text", "automaton"), schema, hash_item_windows).distinct()
    )
    widths = [width for (width,) in windows.select("width").distinct().collect()]
    digest = F.unhex(F.sha1(F.col("text").cast("string")))
    join_key = temp_column_name()
    match_col = temp_column_name()
    candidates = stage(
        _find_candidate_spans(
            docs.select(F.col("text").cast("string"), digest), windows, widths
        )
    )
    matches = stage(
        _match_candidate_spans(
            stage(candidates.select("stretch").distinct()),
            items,
            windows,
            widths,
            thresholds,
        )
    )
    matches_by_text = lookup_join(
        candidates.distinct(), matches, "stretch", "inner"
    ).groupBy(F.col("digest").alias(join_key))
    spans_expr = "transform(hit_spans, span -> named_struct('start', first + span.start, 'end', first + span.end))"
    agg_expr = f"""struct(max(longest_match) AS longest, flatten(collect_list({spans_expr})) AS spans,
        sort_array(array_distinct(flatten(collect_set(item_ids)))) AS ids) AS {match_col}"""
    keyed_docs = docs.select(F.struct("*").alias("row"), digest.alias(join_key))
    joined = lookup_join(
        keyed_docs, stage(matches_by_text.agg(F.expr(agg_expr))), join_key
    ).select("row.*", match_col)
    return add_columns_in_batches(
        joined,
        _FINDINGS,
        apply_matches,
        *(f"{match_col}.{field}" for field in ("longest", "ids", "spans")),
    ).drop(match_col)


def _find_candidate_spans(
    docs: DataFrame, windows: DataFrame, widths: list[int]
) -> DataFrame:
    """Merge overlapping windows that pass a blocked Bloom filter into candidate spans.

    Each row has the document's ``digest``, the span's starting word offset (``first``) and its text (``stretch``).
    """
    block_masks = windows.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    bloom = np.zeros(1 << (_SCREEN_BITS - 6), np.int64)
    bloom[block_masks["block"].to_numpy()] = block_masks["bits"].to_numpy()
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(bloom)

    def extract_candidates(texts: pa.Array, digests: pa.Array) -> tuple:
        words = Words.of(texts, ALPHANUMERIC_TABLE)
        hashes, _, starts, ends = _hash_windows(words, widths)
        blocks, masks = _bloom_blocks_and_masks(hashes)
        might_match = bloom_broadcast.value[blocks] & masks == masks
        starts, ends = words.positions(
            words.remove(starts[might_match], ends[might_match])[1]
        )
        rows = words.text_of(starts)
        return (
            digests.take(rows),
            starts - words.bounds[rows],
            words.phrases(starts, ends),
        )

    return expand(docs, "digest binary, first int, stretch string", extract_candidates)


def _match_candidate_spans(
    candidates: DataFrame,
    items: DataFrame,
    windows: DataFrame,
    widths: list[int],
    thresholds: tuple[int, float],
) -> DataFrame:
    """Match each candidate span against every automaton that contains one of its windows."""

    def hash_candidate_windows(texts: pa.Array, candidate_ids: pa.Array) -> tuple:
        hashes, rows, _, _ = _hash_windows(Words.of(texts, ALPHANUMERIC_TABLE), widths)
        return hashes, candidate_ids.take(rows)

    def match_shard(shard_items: pa.Table, shard_candidates: pa.Table) -> pa.Table:
        index = BenchmarkIndex(shard_items, *thresholds)
        texts = shard_candidates["stretch"].combine_chunks()
        tables = []
        for chunk in chunk_slices(texts) or [slice(0)]:
            _, longest, item_ids, _, spans, _ = _scan(index, texts[chunk])
            columns = (
                texts[chunk],
                longest,
                pa.array(item_ids, pa.list_(pa.string())),
                spans.cast(_ARROW_SPANS),
            )
            tables.append(
                pa.table(
                    list(columns), ["stretch", "longest_match", "item_ids", "hit_spans"]
                )
            )
        return pa.concat_tables(tables)

    keyed_candidates = candidates.withColumn("number", F.xxhash64("stretch"))
    window_hits = lookup_join(
        stage(
            expand(keyed_candidates, "window long, number long", hash_candidate_windows)
        ),
        windows,
        "window",
        "inner",
    )
    routed = stage(
        window_hits.select("number", "automaton")
        .distinct()
        .join(keyed_candidates, "number")
    )
    replica_counts = stage(
        routed.groupBy("automaton").agg(
            F.ceil(F.sum(F.octet_length("stretch")) / _BYTES_PER_TASK).alias("n")
        )
    )
    routed = lookup_join(routed, replica_counts, "automaton").selectExpr(
        "automaton AS to", "pmod(number, n) AS copy", "stretch"
    )
    replicated_items = items.join(replica_counts, "automaton").selectExpr(
        "*", "explode(sequence(0L, n - 1)) AS copy"
    )
    cogrouped = replicated_items.groupBy("automaton", "copy").cogroup(
        routed.groupBy("to", "copy")
    )
    return cogrouped.applyInArrow(
        match_shard,
        f"stretch string, longest_match long, item_ids array<string>, hit_spans {SPANS_TYPE}",
    )


def _hash_windows(words: Words, widths: Iterable[int]) -> np.ndarray:
    """Return the hash, row index, start and end of every word n-gram, for each n in ``widths``."""
    hashes = words.hashes()
    windows = [np.zeros((4, 0), np.int64)]
    for width in widths:
        counts = np.maximum(0, words.counts - width + 1)
        starts = concat_ranges(words.bounds[:-1], counts)
        windows.append(
            [
                rolling_hashes(hashes, width)[starts].view(np.int64),
                sizes_to_row_indices(counts),
                starts,
                starts + width,
            ]
        )
    return np.hstack(windows)


def _bloom_blocks_and_masks(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's Bloom filter block index and a mask with up to six bits set within that block."""
    masks = np.bitwise_or.reduce(
        [1 << (hashes >> shift & 63) for shift in range(0, 36, 6)]
    )
    return (hashes.view(np.uint64) >> (70 - _SCREEN_BITS)).view(np.int64), masks
