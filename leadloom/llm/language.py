"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed in Spark over all labelled texts. The weights are fitted on a bounded sample by
FTRL-Proximal with elastic-net penalties (McMahan et al., 2013), and probabilities are then calibrated by temperature
scaling on a holdout set (Guo et al., 2017). Scoring is a single pass over the full texts, with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.arrays import run_starts
from leadloom.llm.batches import add_columns_in_batches, chunk_slices
from leadloom.llm.sampling import collect_texts, sample_by_label
from leadloom.llm.words import LETTERS_ONLY_TABLE, SPACE, Words

UNDETERMINED = "und"
LONGEST_NGRAM = 3
# N-grams are hashed to this many bits, leaving 14 bits of a 32-bit key for the row index within a chunk.
FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS

_LETTER = r"\p{L}"
_CALIBRATION_SHARE = 0.2
_EXCERPT_WORDS = 8


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters: learning rate, elastic-net penalties and target number of single-example updates."""

    alpha: float = 0.5
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01
    updates: int = 16_000
    max_epochs: int = 20


@dataclass(frozen=True)
class LanguageModel:
    """Sparse linear language classifier.

    ``slots`` maps each feature to its row in ``weights``. Features without a nonzero weight after L1 regularisation
    share an all-zero row.
    """

    languages: list[str]
    idf: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return uncalibrated scores for a chunk, with one row per text and one column per language."""
        rows, features, values = _tf_idf(texts, self.idf)
        weight_rows = self.slots[features]
        return np.column_stack(
            [
                np.bincount(rows, values * column[weight_rows], len(texts))
                for column in self.weights.T
            ]
        )

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Return the most likely language and its calibrated probability for each text in a chunk."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        probs = _softmax(self.logits(texts) / self.temperature)
        has_letter = (
            pc.match_substring_regex(texts, _LETTER)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        labels = np.array([*self.languages, UNDETERMINED], object)
        return (
            labels[np.where(has_letter, probs.argmax(axis=1), -1)].tolist(),
            probs.max(axis=1) * has_letter,
        )


def train_language_model(
    docs: DataFrame,
    max_rows: int = 4_000,
    max_bytes: int = 16 << 20,
    ftrl: FtrlSettings = FtrlSettings(),
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier that predicts ``lang`` from ``text``. ``doc_id`` is used only for sampling.

    The weights are fitted on at most ``max_rows`` full texts and ``max_bytes``, split evenly across languages. Rows
    with a null language or no letters are ignored; if no rows remain, the model has no languages. If there are more
    than ``max_rows`` languages, only the most frequent are learned.
    """
    labelled = docs.select(
        "doc_id", "text", F.col("lang").cast("string").alias("label")
    )
    labelled = labelled.filter(
        F.col("label").isNotNull() & F.col("text").rlike(_LETTER)
    )
    idf = _inverse_document_frequencies(labelled)
    texts, labels = collect_texts(
        sample_by_label(labelled, max_rows, seed)[0], max_rows, max_bytes
    )
    return _fit(texts, labels, idf, ftrl, np.random.default_rng(seed))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, using only the ``text`` column.

    Null texts and texts without letters get ``und`` and a score of 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. All rows are kept, including duplicates; empty input gives empty output.
    Texts are never truncated. Existing columns with the same names as the added columns are overwritten.
    """
    return add_columns_in_batches(docs, "lang_pred string, score double", model.predict)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Drop rows that are predicted as ``und`` or score below ``min_score``, preserving the input columns.

    If the model has no languages (e.g. it was trained on an unlabelled corpus), only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(_LETTER))
    predictions = identify_language(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    return predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count character n-grams of lower-cased, space-padded words as sparse ``(row, feature, count)`` in row order."""
    words = Words.of(pc.utf8_lower(texts), LETTERS_ONLY_TABLE)
    code_points = np.frombuffer(
        f" {words.spelled.decode()}".encode("utf-32-le"), np.uint32
    )
    sizes = np.diff(np.flatnonzero(code_points == SPACE)[words.bounds])
    row_bits = np.repeat(np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, sizes)
    keys = []
    hashes = np.zeros(len(row_bits), np.uint32)
    for offset in range(LONGEST_NGRAM):
        next_chars = code_points[offset : offset + len(row_bits)]
        count = len(next_chars)
        hashes = ((hashes[:count] ^ (hashes[:count] >> 15)) + next_chars) * np.uint32(
            0x9E3779B1
        )
        ngram_keys = row_bits[:count] | (hashes >> (32 - FEATURE_BITS))
        keys.append(
            ngram_keys
            if offset < 2
            else ngram_keys[row_bits[:count] == row_bits[offset - 1 :]]
        )
    keys = np.sort(np.concatenate(keys))
    starts = np.flatnonzero(run_starts(keys))
    unique_keys = keys[starts].astype(np.int64)
    return (
        unique_keys >> FEATURE_BITS,
        unique_keys & (FEATURES - 1),
        np.diff(starts, append=len(keys)),
    )


def _tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse TF-IDF ``(row, feature, value)`` arrays, with sublinear term frequency and L2-normalised rows."""
    rows, features, counts = _count_ngrams(texts)
    values = (1 + np.log(counts)) * idf[features]
    return rows, features, values / np.sqrt(np.bincount(rows, values * values))[rows]


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute smoothed IDF over all ``docs``. Each task emits one partial count per feature plus its document count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            doc_counts[FEATURES] += len(batch)
            for chunk in chunk_slices(batch["text"]):
                np.add.at(doc_counts, _count_ngrams(batch["text"][chunk])[1], 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_counts), "docs": doc_counts[doc_counts > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "feature long, docs long"
    )
    total_counts = (
        partial_counts.groupBy("feature").agg(F.sum("docs").alias("docs")).toArrow()
    )
    doc_counts = np.zeros(FEATURES + 1)
    doc_counts[total_counts["feature"].to_numpy()] = total_counts["docs"].to_numpy()
    return (
        1 + np.log((1 + doc_counts[FEATURES]) / (1 + doc_counts[:FEATURES]))
    ).astype(np.float32)


def _fit(
    texts: pa.Array,
    labels: list[str],
    idf: np.ndarray,
    ftrl: FtrlSettings,
    rng: np.random.Generator,
) -> LanguageModel:
    languages, first_indices, targets = np.unique(
        np.array(labels, object), return_index=True, return_inverse=True
    )
    weight_rows = np.zeros(FEATURES, np.int32)
    if not labels:
        return LanguageModel([], idf, weight_rows, np.zeros((1, 0)))
    is_holdout = rng.random(len(labels)) < _CALIBRATION_SHARE
    is_holdout[first_indices] = False

    # Full texts are easy to classify, so augment with short excerpts to train and calibrate the model on short texts.
    texts = pa.concat_arrays(
        [
            texts,
            pa.array(
                [_sample_excerpt(text.as_py(), rng) for text in texts], texts.type
            ),
        ]
    )
    targets = np.tile(targets, 2)
    is_holdout = np.tile(is_holdout, 2)
    features, weights = _fit_ftrl(
        _featurize(texts.filter(~is_holdout), idf),
        targets[~is_holdout],
        len(languages),
        ftrl,
        rng,
    )
    weight_rows[features] = np.arange(1, len(features) + 1)
    model = LanguageModel(
        languages.tolist(), idf, weight_rows, np.pad(weights, ((1, 0), (0, 0)))
    )
    if not is_holdout.any():
        return model
    holdout_texts = texts.filter(is_holdout)
    logits = np.vstack(
        [model.logits(holdout_texts[chunk]) for chunk in chunk_slices(holdout_texts)]
    )
    return replace(
        model, temperature=_calibrate_temperature(logits, targets[is_holdout])
    )


def _sample_excerpt(text: str, rng: np.random.Generator) -> str:
    words = text.split()
    start = rng.integers(len(words))
    return " ".join(words[start : start + rng.integers(1, _EXCERPT_WORDS + 1)])


def _featurize(texts: pa.Array, idf: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the feature indices and TF-IDF values of each text."""
    examples = []
    for chunk in chunk_slices(texts):
        rows, features, values = _tf_idf(texts[chunk], idf)
        offsets = np.searchsorted(rows, np.arange(1, chunk.stop - chunk.start))
        examples += zip(
            np.split(features.astype(np.int32), offsets),
            np.split(values.astype(np.float32), offsets),
        )
    return examples


def _fit_ftrl(
    examples: list,
    targets: np.ndarray,
    num_classes: int,
    ftrl: FtrlSettings,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Train with FTRL-Proximal and return the indices and weights of the features with any nonzero weight."""
    seen = np.zeros(FEATURES, bool)
    for features, _ in examples:
        seen[features] = True
    feature_to_row = np.cumsum(seen) - 1
    linear_acc, squared_acc = np.zeros((2, seen.sum(), num_classes), np.float32)

    def compute_weights(linear_acc: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        return (np.clip(linear_acc, -ftrl.l1, ftrl.l1) - linear_acc) / (
            (ftrl.beta + grad_norm) / ftrl.alpha + ftrl.l2
        )

    for _ in range(min(ftrl.max_epochs, max(1, ftrl.updates // len(examples)))):
        for example_index in rng.permutation(len(examples)):
            features, values = examples[example_index]
            active = feature_to_row[features]
            active_linear = linear_acc.take(active, axis=0)
            active_squared = squared_acc.take(active, axis=0)
            grad_norm = np.sqrt(active_squared)
            weights = compute_weights(active_linear, grad_norm)
            error = _softmax(values @ weights)
            error[targets[example_index]] -= 1
            gradient = np.outer(values, error)
            active_squared += gradient * gradient
            linear_acc[active] = (
                active_linear
                + gradient
                - (np.sqrt(active_squared) - grad_norm) / ftrl.alpha * weights
            )
            squared_acc[active] = active_squared
    weights = compute_weights(linear_acc, np.sqrt(squared_acc))
    is_nonzero = weights.any(axis=1)
    return np.flatnonzero(seen)[is_nonzero], weights[is_nonzero]


def _calibrate_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Grid-search for the temperature that minimises cross-entropy.

    Label smoothing prevents a perfectly classified sample from driving the temperature to 0.
    """
    num_examples, num_classes = logits.shape
    smoothed_targets = (
        np.eye(num_classes)[targets] * num_examples + 1 / num_classes
    ) / (num_examples + 1)
    candidates = np.geomspace(0.05, 20, 121)
    losses = [
        -(smoothed_targets * np.log(_softmax(logits / candidate) + 1e-300)).sum()
        for candidate in candidates
    ]
    return float(candidates[np.argmin(losses)])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
