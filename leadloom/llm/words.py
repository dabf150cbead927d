"""Vectorised word tokenisation of a chunk of texts, with words stored as offsets into a shared buffer."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from leadloom.llm.arrays import sizes_to_offsets, build_struct_lists

SPACE = 0x20
WHITESPACE_CLASS = r"\x20\x09-\x0D"
SPANS_TYPE = "array<struct<start: int, end: int>>"


def _build_translation_table(separators: Iterable[int], fold_case: bool) -> bytes:
    """Build a byte translation table that maps ASCII ``separators`` to spaces and, if ``fold_case``, A-Z to a-z."""
    table = bytearray(range(256)).lower() if fold_case else bytearray(range(256))
    for separator in separators:
        table[separator] = SPACE
    return bytes(table)


CASE_PRESERVING_TABLE = _build_translation_table(range(0x09, 0x0E), fold_case=False)
LOWERCASE_TABLE = _build_translation_table(range(0x09, 0x0E), fold_case=True)
ALPHANUMERIC_TABLE = _build_translation_table(
    (byte for byte in range(0x80) if not chr(byte).isalnum()), fold_case=True
)
LETTERS_ONLY_TABLE = _build_translation_table(
    (byte for byte in range(0x80) if not chr(byte).isalpha()), fold_case=True
)


@dataclass(frozen=True)
class Words:
    """Tokenised texts with chunk-wide word indices. Text ``t`` contains words ``[bounds[t], bounds[t + 1])``.

    ``spelled`` stores the normalised words, each followed by one space; word ``i`` starts at ``starts[i]``.
    ``source`` stores the original texts, each followed by one space; text ``t`` starts at ``source_bounds[t]``
    and word ``i`` ends at ``source_ends[i]``.
    """

    spelled: bytes
    starts: np.ndarray
    bounds: np.ndarray
    source: bytes
    source_bounds: np.ndarray
    source_ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Tokenise ``texts`` using one of this module's translation tables. Null texts yield no words."""
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        source_bounds = sizes_to_offsets(pc.binary_length(padded).to_numpy())
        source = (
            padded.buffers()[2][: source_bounds[-1]].to_pybytes()
            if len(padded)
            else b""
        )
        translated = np.frombuffer(source.translate(translation_table), np.uint8)
        keep_mask = translated != SPACE
        source_ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
        keep_mask[source_ends] = True
        normalised = translated[keep_mask]
        starts = np.concatenate([[0], np.flatnonzero(normalised == SPACE) + 1])
        bounds = np.searchsorted(source_ends, source_bounds)
        return cls(
            normalised.tobytes(), starts, bounds, source, source_bounds, source_ends
        )

    def __len__(self) -> int:
        return len(self.source_ends)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def positions(self, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Convert per-text spans (``SPANS_TYPE``) to chunk-wide start and end word indices. Nulls yield no spans."""
        text_offsets = np.repeat(
            self.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
        )
        flat_spans = spans.flatten()
        return (
            flat_spans.field("start").to_numpy() + text_offsets,
            flat_spans.field("end").to_numpy() + text_offsets,
        )

    def as_array(self) -> pa.Array:
        """Return the words as an Arrow array, each with its trailing space."""
        buffers = [None, pa.py_buffer(self.starts), pa.py_buffer(self.spelled)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their vocabulary indices and the chunk's vocabulary."""
        encoded = self.as_array().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across chunks."""
        indices, vocabulary = self.encoded()
        return hash_byte_strings(vocabulary)[indices]

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words in each ``[start, end)`` range, joined by spaces."""
        normalised = self.spelled
        return [
            normalised[a:b]
            for a, b in zip(
                self.starts[starts].tolist(), (self.starts[ends] - 1).tolist()
            )
        ]

    def remove(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, pa.Array, list[str | None]]:
        """Remove possibly overlapping word ranges, along with their trailing separators.

        Returns, for each text, the number of words removed, the merged spans (``SPANS_TYPE``) as word indices
        within that text, and the remaining original text, or None if nothing was removed.
        """
        order = np.argsort(starts)
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        text_indices = self.text_of(starts)
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        starts = starts[is_new_span]
        ends = max_ends[np.roll(is_new_span, -1)]
        text_indices = text_indices[is_new_span]

        source_starts = np.append(
            self.source_ends - np.diff(self.starts) + 1, len(self.source)
        )
        byte_ends = np.minimum(
            source_starts[ends], self.source_bounds[text_indices + 1] - 1
        )
        byte_ranges = np.column_stack([source_starts[starts], byte_ends])
        span_counts = np.bincount(text_indices, minlength=len(self.counts))
        offsets = sizes_to_offsets(span_counts)
        remaining_texts = [None] * len(span_counts)
        for text_index in np.flatnonzero(span_counts):
            range_bounds = (
                byte_ranges[offsets[text_index] : offsets[text_index + 1]]
                .ravel()
                .tolist()
            )
            edges = [
                self.source_bounds[text_index],
                *range_bounds,
                self.source_bounds[text_index + 1] - 1,
            ]
            remaining_texts[text_index] = b"".join(
                self.source[a:b] for a, b in zip(edges[::2], edges[1::2])
            ).decode(errors="replace")

        removed_counts = np.bincount(
            text_indices, ends - starts, len(span_counts)
        ).astype(np.int64)
        return (
            removed_counts,
            build_struct_lists(
                span_counts,
                start=starts - self.bounds[text_indices],
                end=ends - self.bounds[text_indices],
            ),
            remaining_texts,
        )


def hash_byte_strings(values: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each byte string."""
    return np.fromiter(
        map(xxh64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )
