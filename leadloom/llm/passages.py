"""Deduplicate passages across documents with sharded Aho-Corasick automata.

A *window* is a fixed number of consecutive words. The set of repeated phrases grows with the corpus, so it does
not fit in one automaton, and scanning every text against every shard would be quadratic. Instead, each window gets
a partition key (the ``route`` column) that depends only on its words: the minimum hash of its short n-grams
(Schleimer et al., 2003). Adjacent windows usually share a key and are shuffled together as a *segment*. Then:

1. Count segments per partition key without shuffling text. Only segments that share a key can contain duplicates.
2. Scan all texts and shuffle those candidate segments by partition key.
3. In each shard, confirm repeated phrases by exact comparison, compile them into an automaton, and scan the
   segments to locate every occurrence.

To handle skew, windows with a hot key are partitioned by a hash of the full window instead. The hottest keys are
detected up front by sampling. Any other key that overflows its shard is exploded into single windows and deferred
to a second pass.

Hashes are used only for partitioning, never for equality checks, so the result is exact.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.llm.arrays import (
    sizes_to_row_indices,
    concat_ranges,
    rolling_hashes,
    run_starts,
    mix_hash64,
    build_struct_lists,
)
from leadloom.llm.batches import add_columns_in_batches, expand
from leadloom.llm.words import (
    CASE_PRESERVING_TABLE,
    SPANS_TYPE,
    Words,
    hash_byte_strings,
)
from leadloom.runtime import stage

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
# A partition key is hot once roughly this many distinct segments share it, as happens around boilerplate phrases.
CROWDED_SEGMENTS = 2_000
MAX_CROWDED_ROUTES = 500_000
SEGMENTS_PER_AUTOMATON = 1_000

_SAMPLED_PER_CROWD = 20
# Above this size, longer texts are more likely to be sampled but contribute a smaller fraction of their segments.
_SAMPLED_BYTES = 4_096
_MAX_SEGMENT_WINDOWS = 64
_CHUNK_BYTES = 2 << 20
_PLACES = "array<struct<key: long, doc_id: long, start: int>>"
_REPEATS = "key long, doc_id long, start int, end int"
_REPEAT_SCHEMA = pa.schema(
    {"key": pa.int64(), "doc_id": pa.int64(), "start": pa.int32(), "end": pa.int32()}
)


@dataclass(frozen=True)
class _SegmentPartitioner:
    """Splits texts into segments. Windows with a hot key (listed in ``crowded``) are keyed by their full hash."""

    window: int
    crowded: np.ndarray

    def segments(
        self, words: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's partition key, text index, and start and end word positions."""
        hashes = words.hashes()
        ngram_size = min(ANCHOR_WORDS, self.window)
        counts = np.maximum(0, words.counts - self.window + 1)
        window_starts = concat_ranges(words.bounds[:-1], counts)
        text_idx = sizes_to_row_indices(counts)
        min_hashes = rolling_hashes(hashes, ngram_size)
        for _ in range(self.window - ngram_size):
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
        part_keys = min_hashes[window_starts]
        if len(self.crowded):
            key_starts = np.flatnonzero(run_starts(part_keys))
            nearest = self.crowded.take(
                np.searchsorted(self.crowded, part_keys[key_starts]), mode="clip"
            )
            is_hot = np.repeat(
                nearest == part_keys[key_starts],
                np.diff(key_starts, append=len(part_keys)),
            )
            part_keys = np.where(
                is_hot, rolling_hashes(hashes, self.window)[window_starts], part_keys
            )
        runs = np.flatnonzero(run_starts(part_keys) | run_starts(text_idx))
        first_idx = np.flatnonzero(
            concat_ranges(0, np.diff(runs, append=len(part_keys)))
            % _MAX_SEGMENT_WINDOWS
            == 0
        )
        ends = (
            window_starts[first_idx]
            + np.diff(first_idx, append=len(part_keys))
            + self.window
            - 1
        )
        return (
            part_keys[first_idx].view(np.int64),
            text_idx[first_idx],
            window_starts[first_idx],
            ends,
        )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    crowded_segments: int = CROWDED_SEGMENTS,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared verbatim. Each output row has ``doc_id``, ``n_words``,
    ``n_removed``, ``removed_spans`` (word positions, end exclusive) and ``clean_text``, which preserves the layout.

    Null text has zero words and stays null. Texts shorter than a window and repeats within the same id are left
    unchanged. Rows with a null id are unchanged and never cause removals elsewhere. Duplicate rows are preserved.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    keyed_docs = docs.select(F.col("text").cast("string"), F.col("doc_id").cast("long"))
    keyed_docs = keyed_docs.withColumn("key", F.xxhash64("doc_id", "text"))
    partitioner = _SegmentPartitioner(
        window, _find_hot_keys(keyed_docs, window, crowded_segments)
    )

    key_schema = "route long, key long, start int, shared boolean"
    seg_keys = _flat_map_sorted(
        keyed_docs.select("text", "key"),
        key_schema,
        partial(_list_segment_keys, partitioner),
    )
    is_shared = F.col("shared") | (F.count("*").over(Window.partitionBy("route")) > 1)
    shared_keys = seg_keys.withColumn("shared", is_shared).filter("shared")
    candidates = stage(
        shared_keys.groupBy("key").agg(F.collect_set("start").alias("starts")),
        release_shuffles=True,
    )

    # Both joins reuse the same shuffle of the texts.
    candidate_docs = keyed_docs.join(candidates.hint("shuffle_hash"), "key").select(
        "text", "doc_id", "key", "starts"
    )
    segment_schema = f"route long, words string, seen_in long, places {_PLACES}"
    segments = _flat_map_sorted(
        candidate_docs, segment_schema, partial(_split_segments, partitioner)
    )
    search = partial(_search_or_defer, window, 2 * crowded_segments)
    first_pass = _partition_segments(segments).mapInArrow(
        search, f"{segment_schema}, {_REPEATS}"
    )
    repeats = _partition_segments(first_pass).mapInArrow(
        partial(_search_deferred, window), _REPEATS
    )
    spans = repeats.groupBy("key").agg(
        F.collect_set(F.struct("doc_id", "start", "end")).alias("spans")
    )

    doc_spans = F.filter("spans", lambda span: span["doc_id"] == F.col("doc_id"))
    schema = (
        f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, clean_text string"
    )
    cleaned = add_columns_in_batches(
        keyed_docs.join(spans.hint("shuffle_hash"), "key", "left"),
        schema,
        _remove_spans,
        doc_spans,
    )
    return cleaned.withColumn("clean_text", F.coalesce("clean_text", "text")).drop(
        "key", "text", "spans"
    )


def _flat_map_sorted(rows: DataFrame, schema: str, batch_fn: Callable) -> DataFrame:
    """Sort within partitions, then flat-map ``batch_fn`` over chunks of rows.

    A row's partition key depends on the other rows in its chunk, so task retries must produce identical chunks.
    """
    return expand(rows.sortWithinPartitions("key"), schema, batch_fn, _CHUNK_BYTES)


def _find_hot_keys(
    keyed_docs: DataFrame, window: int, crowded_segments: int
) -> np.ndarray:
    """Estimate the hottest partition keys from a uniform sample of segments. This only affects load balancing."""
    partitioner = _SegmentPartitioner(window, np.zeros(0, np.uint64))
    stride = math.ceil(crowded_segments / _SAMPLED_PER_CROWD)

    def sample_segments(texts: pa.Array) -> tuple:
        words = Words.of(texts, CASE_PRESERVING_TABLE)
        part_keys, text_idx, starts, ends = partitioner.segments(words)
        weights = np.clip(
            np.diff(words.source_bounds), _SAMPLED_BYTES, stride * _SAMPLED_BYTES
        )[text_idx]
        mask = (
            _salt_keys(part_keys, starts - words.bounds[text_idx]) % weights
            < _SAMPLED_BYTES
        )
        return part_keys[mask], hash_byte_strings(
            pa.array(words.phrases(starts[mask], ends[mask]), pa.binary())
        ).view(np.int64)

    is_sampled = F.expr(
        f"pmod(key, {stride * _SAMPLED_BYTES}) < greatest(octet_length(text), {_SAMPLED_BYTES})"
    )
    sample = expand(
        keyed_docs.filter(is_sampled).select("text"),
        "route long, context long",
        sample_segments,
    )
    hot_key_counts = (
        sample.distinct()
        .groupBy("route")
        .count()
        .filter(F.col("count") * stride >= crowded_segments)
    )
    hot_keys = (
        hot_key_counts.orderBy(F.desc("count"), "route")
        .limit(MAX_CROWDED_ROUTES)
        .toArrow()["route"]
    )
    return np.sort(hot_keys.to_numpy().view(np.uint64))


def _list_segment_keys(
    partitioner: _SegmentPartitioner, texts: pa.Array, keys: pa.Array
) -> tuple:
    """Return one row per segment.

    Partition keys that repeat within the chunk are flagged as shared and salted on all but their first row.
    """
    words = Words.of(texts, CASE_PRESERVING_TABLE)
    part_keys, text_idx, starts, _ = partitioner.segments(words)
    _, first_idx, groups, sizes = np.unique(
        part_keys, return_index=True, return_inverse=True, return_counts=True
    )
    keys = keys.to_numpy()[text_idx]
    shuffle_keys = _salt_keys(part_keys, keys + starts)
    shuffle_keys[first_idx] = part_keys[first_idx]
    return shuffle_keys, keys, starts - words.bounds[text_idx], sizes[groups] > 1


def _split_segments(
    partitioner: _SegmentPartitioner,
    texts: pa.Array,
    doc_ids: pa.Array,
    keys: pa.Array,
    starts: pa.Array,
) -> tuple:
    """Return each candidate segment's partition key, words, minimum document id (``seen_in``) and occurrences.

    Among duplicates of a segment within a chunk, only those with the minimum id keep the original partition key.
    The rest can be resolved from that id alone, so they share a salted key to avoid skew from very common passages.
    """
    words = Words.of(pc.if_else(doc_ids.is_valid(), texts, ""), CASE_PRESERVING_TABLE)
    part_keys, text_idx, seg_starts, seg_ends = partitioner.segments(words)
    offsets = seg_starts - words.bounds[text_idx]
    packed_starts = (
        sizes_to_row_indices(starts.value_lengths().to_numpy()) << 32
        | starts.flatten().to_numpy()
    )
    selected = np.flatnonzero(
        pc.is_in(text_idx << 32 | offsets, pa.array(packed_starts))
    )
    encoded = (
        pa.array(words.phrases(seg_starts[selected], seg_ends[selected]), pa.binary())
        .view(pa.string())
        .dictionary_encode()
    )

    ids = doc_ids.fill_null(0).to_numpy()[text_idx]
    keys = keys.to_numpy()[text_idx]
    order = np.lexsort((ids[selected], encoded.indices.to_numpy()))
    selected = selected[order]
    segment_ids = encoded.indices.to_numpy()[order]
    is_first = run_starts(segment_ids)
    first_idx = selected[is_first][segment_ids]
    group_starts = np.flatnonzero(is_first | run_starts(ids[selected] > ids[first_idx]))
    first_idx = first_idx[group_starts]
    shuffle_keys = np.where(
        is_first[group_starts],
        part_keys[first_idx],
        _salt_keys(part_keys[first_idx], (keys + seg_starts)[first_idx]),
    )
    sizes = np.diff(group_starts, append=len(selected))
    occurrences = build_struct_lists(
        sizes, key=keys[selected], doc_id=ids[selected], start=offsets[selected]
    )
    return (
        shuffle_keys,
        encoded.dictionary.take(segment_ids[group_starts]),
        ids[first_idx],
        occurrences,
    )


def _salt_keys(keys: np.ndarray, salts: np.ndarray) -> np.ndarray:
    return mix_hash64(keys.view(np.uint64) + mix_hash64(salts.view(np.uint64))).view(
        np.int64
    )


def _partition_segments(segments: DataFrame) -> DataFrame:
    return segments.repartition("route").sortWithinPartitions("route", "seen_in")


def _shards(
    batches: Iterator[pa.RecordBatch], most_texts: int
) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Split segments sorted by partition key and id into shards, yielding ``(shard, should_search)`` pairs.

    When a key spans a shard boundary, its distinct texts carry over to the next shard. Once they exceed
    ``most_texts``, they and the key's remaining rows are deferred to the second pass.
    """
    carryover, deferred_key = [], None
    for batch in batches:
        for start in range(0, len(batch), SEGMENTS_PER_AUTOMATON):
            chunk = batch.slice(start, SEGMENTS_PER_AUTOMATON)
            if n_deferred := np.count_nonzero(
                chunk["route"].to_numpy() == deferred_key
            ):
                yield chunk[:n_deferred], False
            if n_deferred == len(chunk):
                continue
            shard = pa.concat_batches([*carryover, chunk[n_deferred:]])
            yield shard, True
            carryover = [_get_last_key_rows(shard)]
            if len(carryover[0]) > most_texts:
                deferred_key = shard["route"][-1].as_py()
                yield carryover.pop(), False


def _search_or_defer(
    window: int, most_texts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield rows containing either a repeated span, partitioned by ``key``, or one deferred window of a hot key."""
    for shard, should_search in _shards(batches, most_texts):
        schema = pa.schema([*shard.schema, *_REPEAT_SCHEMA])
        if should_search:
            rows = _locate_repeats(shard, window)
            rows = rows.append_column("route", rows["key"])
        else:
            rows = _explode_windows(shard, window)
        columns = [
            rows[f.name] if f.name in rows.schema.names else pa.nulls(len(rows), f.type)
            for f in schema
        ]
        yield pa.record_batch(columns, schema=schema)


def _search_deferred(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass through first-pass repeats and search the deferred windows, which have one text per partition key."""
    carryover = []
    for batch in batches:
        yield batch.filter(batch["words"].is_null()).select(_REPEAT_SCHEMA.names)
        windows = batch.filter(batch["words"].is_valid())
        for start in range(0, len(windows), SEGMENTS_PER_AUTOMATON):
            shard = pa.concat_batches(
                [*carryover, windows.slice(start, SEGMENTS_PER_AUTOMATON)]
            )
            yield _locate_repeats(shard, window)
            carryover = [_get_last_key_rows(shard)]


def _get_last_key_rows(shard: pa.RecordBatch) -> pa.RecordBatch:
    """Return the first row for each distinct text under the shard's last partition key."""
    rows = shard.filter(pc.equal(shard["route"], shard["route"][-1]))
    return rows.take(
        np.unique(rows["words"].dictionary_encode().indices, return_index=True)[1]
    )


def _explode_windows(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Explode segments into one row per window, keyed by a hash of the full window."""
    words = Words.of(segments["words"], CASE_PRESERVING_TABLE)
    counts = words.counts - window + 1
    window_starts = concat_ranges(words.bounds[:-1], counts)
    rows = segments.select(["seen_in", "places"]).take(sizes_to_row_indices(counts))
    sizes, (keys, doc_ids, starts) = (
        rows["places"].value_lengths().to_numpy(),
        rows["places"].flatten().flatten(),
    )
    starts = starts.to_numpy() + np.repeat(concat_ranges(0, counts), sizes)
    columns = (
        pa.array(rolling_hashes(words.hashes(), window)[window_starts].view(np.int64)),
        pa.array(
            words.phrases(window_starts, window_starts + window), pa.binary()
        ).view(pa.string()),
        rows["seen_in"],
        build_struct_lists(sizes, key=keys, doc_id=doc_ids, start=starts),
    )
    return pa.record_batch(list(columns), names=segments.schema.names).cast(
        segments.schema
    )


def _locate_repeats(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the spans in this shard whose windows also occur in a document with a smaller id."""
    encoded = shard["words"].dictionary_encode()
    words = Words.of(encoded.dictionary, CASE_PRESERVING_TABLE)
    row_segment_ids = encoded.indices.to_numpy()
    occurrences = shard["places"].flatten()
    keys, ids, offsets = (
        occurrences.field(name).to_numpy() for name in ("key", "doc_id", "start")
    )
    segment_ids = np.repeat(row_segment_ids, shard["places"].value_lengths().to_numpy())
    min_ids = _reduce_by(np.minimum, row_segment_ids, shard["seen_in"].to_numpy())
    source_ids = _min_doc_id_per_phrase(
        words, min_ids, _reduce_by(np.maximum, segment_ids, ids), window
    )

    counts = words.counts[segment_ids] - window + 1
    row_idx, positions = sizes_to_row_indices(counts), concat_ranges(0, counts)
    is_repeated = (
        source_ids[words.bounds[segment_ids][row_idx] + positions] < ids[row_idx]
    )
    row_idx, positions = row_idx[is_repeated], positions[is_repeated]
    is_start = run_starts(row_idx) | (np.diff(positions, prepend=0) > window)
    starts, ends, row_idx = (
        positions[is_start],
        positions[np.roll(is_start, -1)] + window,
        row_idx[is_start],
    )
    starts, ends = (
        (offsets[row_idx] + bound).astype(np.int32) for bound in (starts, ends)
    )
    return pa.record_batch(
        {"key": keys[row_idx], "doc_id": ids[row_idx], "start": starts, "end": ends}
    )


def _min_doc_id_per_phrase(
    words: Words, min_ids: np.ndarray, max_ids: np.ndarray, window: int
) -> np.ndarray:
    """Return the minimum document id of the repeated phrase starting at each word, or the int64 maximum if none."""
    tokens, vocabulary = words.encoded()
    counts = words.counts - window + 1
    window_starts = concat_ranges(words.bounds[:-1], counts)
    segment_ids = sizes_to_row_indices(counts)
    windows = pa.py_buffer(sliding_window_view(tokens, window)[window_starts])
    window_bytes = pa.Array.from_buffers(
        pa.binary(window * tokens.itemsize), len(window_starts), [None, windows]
    )
    phrase_ids = window_bytes.dictionary_encode().indices.to_numpy()
    phrase_min_ids = _reduce_by(np.minimum, phrase_ids, min_ids[segment_ids])
    is_repeated = phrase_min_ids < _reduce_by(
        np.maximum, phrase_ids, max_ids[segment_ids]
    )

    # Encode each word as two characters from disjoint alphabets. This keeps the trie shallow and narrow,
    # and prevents matches from starting mid-word.
    base = math.isqrt(len(vocabulary)) + 1
    stream = (
        (np.column_stack(np.divmod(tokens, base)) + [1, base + 1])
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    automaton = ahocorasick.Automaton()
    first_offsets = _reduce_by(np.minimum, phrase_ids, 2 * window_starts)
    for start, doc_id in zip(
        first_offsets[is_repeated].tolist(), phrase_min_ids[is_repeated].tolist()
    ):
        automaton.add_word(stream[start : start + 2 * window], doc_id)
    source_ids = np.full(len(words), np.iinfo(np.int64).max)
    if len(automaton):
        automaton.make_automaton()
        match_ends, doc_ids = zip(*automaton.iter(stream))
        source_ids[np.array(match_ends) // 2 - window + 1] = doc_ids
    return source_ids


def _reduce_by(reducer: np.ufunc, groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum or maximum value per group. Group ids must be contiguous and start at 0."""
    result = np.empty(groups.max() + 1, values.dtype)
    result[groups] = values
    reducer.at(result, groups, values)
    return result


def _remove_spans(texts: pa.Array, spans: pa.Array) -> tuple:
    words = Words.of(texts, CASE_PRESERVING_TABLE)
    return words.counts, *words.remove(*words.positions(spans))
