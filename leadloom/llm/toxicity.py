"""Toxicity scoring with a bidirectional GRU over character and word inputs.

A word enters the network as its own embedding and the sum of the embeddings of its character n-grams, and as
nothing else. The network scores every overlapping window of a text, and a logistic layer turns the highest and
the mean window score into the text's. Labels are per text, so training pools a few windows of each by soft maximum.

The model is fitted on a bounded sample. Scoring is one pass over whole texts, with no shuffle.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.arrays import (
    sizes_to_offsets,
    sizes_to_row_indices,
    concat_ranges,
    rolling_hashes,
)
from leadloom.llm.batches import add_columns_in_batches, chunk_slices
from leadloom.llm.recurrent import (
    Adam,
    ForwardPass,
    SparseAdagrad,
    Weights,
    init_weights,
    sigmoid,
)
from leadloom.llm.sampling import collect_texts, sample_by_label
from leadloom.llm.words import ALPHANUMERIC_TABLE, Words, hash_byte_strings

WINDOW_WORDS, WINDOW_STRIDE = 64, 48
# Character n-grams, in UTF-8 bytes of the word between spaces.
NGRAM_BYTES = (4, 6, 8)

_EMBEDDING_SIZE, _UNITS = 4, 8
# A word has many n-grams, whose embeddings move together in training and would drown out its own.
_NGRAM_WEIGHT = 0.5
_WINDOW_BATCH_SIZE = 512
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class TrainingSettings:
    """Each of ``steps`` looks at ``texts`` texts through ``windows`` random windows, or one that was worst before.

    A word or n-gram gets an embedding if ``min_texts`` texts hold it; ``SparseAdagrad`` explains how those are trained.
    The two dropouts are the shares of texts read by spelling alone and by words alone, so that both inputs learn.
    """

    steps: int = 250
    texts: int = 32
    windows: int = 4
    rate: float = 0.003
    embedding_rate: float = 0.3
    shrinkage: float = 0.2
    prior: float = 0.1
    min_texts: int = 3
    word_dropout: float = 0.3
    spelling_dropout: float = 0.1


@dataclass(frozen=True)
class _Vocabulary:
    """Distinct words, followed by one without letters that pads windows: their hashes, and their n-grams by size."""

    hashes: np.ndarray
    ngrams: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, words: pa.Array) -> "_Vocabulary":
        """Each of ``words`` ends in a space, which also serves as the space before the next."""
        words = pa.concat_arrays([words, pa.array([b" "], words.type)])
        sizes = pc.binary_length(words).to_numpy()
        spelled = b" " + words.buffers()[2][: sizes.sum()].to_pybytes() + bytes(8)
        eight_from = np.ndarray(len(spelled) - 7, "<u8", spelled, strides=(1,))
        ngrams = []
        for size in NGRAM_BYTES:
            counts = np.maximum(1, sizes + 2 - size)
            unused_bits = np.repeat(
                64 - 8 * np.minimum(size, sizes + 1), counts
            ).astype(np.uint64)
            ngrams.append(
                (
                    eight_from[concat_ranges(sizes_to_offsets(sizes)[:-1], counts)]
                    << unused_bits,
                    sizes_to_offsets(counts),
                )
            )
        return cls(hash_byte_strings(words), ngrams)

    def features(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Keys and offsets per word: first of the words themselves, then of each size of n-gram."""
        return [(self.hashes, np.arange(len(self.hashes) + 1)), *self.ngrams]

    def rows_in(self, known: list[np.ndarray]) -> "_Rows":
        """Look up all ``features``. The ``known`` keys of each kind take the rows from 1 on, and any other row 0."""
        firsts = 1 + sizes_to_offsets([len(keys) for keys in known])
        return _Rows(
            [
                (
                    pc.add(pc.index_in(keys, pa.array(among)), first)
                    .fill_null(0)
                    .to_numpy(),
                    offsets,
                )
                for (keys, offsets), among, first in zip(self.features(), known, firsts)
            ]
        )


@dataclass(frozen=True)
class _Rows:
    """The embedding rows of some words, with offsets per word: first their own, then those of each size of n-gram."""

    kinds: list[tuple[np.ndarray, np.ndarray]]

    def of(self, words: np.ndarray) -> "_Rows":
        """The rows of only these words."""
        sized = (
            (rows, offsets[words], offsets[words + 1] - offsets[words])
            for rows, offsets in self.kinds
        )
        return _Rows(
            [
                (rows[concat_ranges(firsts, counts)], sizes_to_offsets(counts))
                for rows, firsts, counts in sized
            ]
        )

    def embed(self, table: np.ndarray) -> np.ndarray:
        """For each word its own embedding, followed by the weighted sum of its n-grams'."""
        (own, _), *ngrams = self.kinds
        spelled = sum(
            np.add.reduceat(table.take(rows, axis=0), offsets[:-1])
            for rows, offsets in ngrams
        )
        return np.hstack([table.take(own, axis=0), _NGRAM_WEIGHT * spelled])

    def gradients(self, d_embedded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct rows that ``embed`` reads, other than row 0, and the gradient of each."""
        d_own = d_embedded[:, :_EMBEDDING_SIZE]
        d_spelled = _NGRAM_WEIGHT * d_embedded[:, _EMBEDDING_SIZE:]
        spread = np.vstack(
            [
                d_own,
                *(
                    np.repeat(d_spelled, np.diff(offsets), axis=0)
                    for _, offsets in self.kinds[1:]
                ),
            ]
        )
        rows, places = np.unique(
            np.concatenate([rows for rows, _ in self.kinds]), return_inverse=True
        )
        return (
            rows[rows > 0],
            np.column_stack([np.bincount(places, column) for column in spread.T])[
                rows > 0
            ],
        )


@dataclass(frozen=True)
class _Windows:
    """All overlapping windows of some texts. Text ``t`` has windows ``bounds[t]`` up to ``bounds[t + 1]``."""

    tokens: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def over(cls, tokens: np.ndarray, word_counts: np.ndarray) -> "_Windows":
        """The last window of a text ends with it. A text shorter than a window is one; one without words has none."""
        slack = np.maximum(0, word_counts - WINDOW_WORDS)
        counts = np.where(word_counts > 0, 1 + -(-slack // WINDOW_STRIDE), 0)
        texts = sizes_to_row_indices(counts)
        firsts = sizes_to_offsets(word_counts)[texts] + np.minimum(
            concat_ranges(0, counts) * WINDOW_STRIDE, slack[texts]
        )
        return cls(
            tokens,
            firsts,
            np.minimum(word_counts, WINDOW_WORDS)[texts],
            sizes_to_offsets(counts),
        )

    def grid(self, windows: np.ndarray | slice) -> np.ndarray:
        """Tokens as ``(step, window)``, padded with -1.

        A word said many times in a row is read once: such a run drives the network into states that prose never does.
        """
        steps = np.arange(WINDOW_WORDS)[:, None]
        tokens = np.where(
            steps < self.sizes[windows],
            self.tokens.take(self.firsts[windows] + steps, mode="clip"),
            -1,
        )
        tokens[1:][tokens[1:] == tokens[:-1]] = -1
        return tokens

    def pool(self, logits: np.ndarray) -> np.ndarray:
        """For each text with words: its highest logit, the log of its mean probability, and 1."""
        counts = np.diff(self.bounds)
        starts = self.bounds[:-1][counts > 0]
        counts = counts[counts > 0]
        mean = np.add.reduceat(sigmoid(logits.astype(float)), starts) / counts
        return np.column_stack(
            [
                np.maximum.reduceat(logits, starts),
                np.log(mean + 1e-9),
                np.ones(len(starts)),
            ]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """``embeddings`` has a row for each ``known`` word and n-gram; ``pooling`` weighs a text's window scores."""

    known: list[np.ndarray]
    embeddings: np.ndarray
    network: Weights
    pooling: np.ndarray

    def window_logits(self, rows: _Rows, windows: _Windows) -> np.ndarray:
        """The network's verdict on all ``windows``, whose tokens have these ``rows``."""
        embedded = rows.embed(self.embeddings)
        logits = np.zeros(len(windows.firsts), np.float32)
        for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
            some = slice(start, start + _WINDOW_BATCH_SIZE)
            grid = windows.grid(some)
            logits[some] = ForwardPass(
                self.network, embedded.take(grid, axis=0).mT, grid >= 0
            ).logits
        return logits

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text of a chunk: its score, its number of windows, and the word at which the worst one starts."""
        words = _tokenize(texts)
        tokens, distinct = words.encoded()
        windows = _Windows.over(tokens, words.counts)
        logits = self.window_logits(
            _Vocabulary.of(distinct).rows_in(self.known), windows
        )
        counts = np.diff(windows.bounds)
        worded = words.counts > 0
        scores = np.zeros(len(texts))
        worst = np.zeros(len(texts), np.int64)
        scores[worded] = sigmoid(windows.pool(logits) @ self.pooling)
        worst_first = np.lexsort((-logits, sizes_to_row_indices(counts)))
        worst[worded] = (
            windows.firsts[worst_first[windows.bounds[:-1][worded]]]
            - words.bounds[:-1][worded]
        )
        return scores, counts, worst


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6_000,
    max_bytes: int = 10 << 20,
    training: TrainingSettings = TrainingSettings(),
    seed: int = 0,
) -> ToxicityModel:
    """Learn ``labels`` (``doc_id``, ``toxic``) from the ``text`` of ``docs``.

    The sample has at most ``max_rows`` whole texts and ``max_bytes``, as many toxic as clean if there are enough;
    scores are corrected to the true share. Null labels, null ids and texts without words teach nothing, and an id
    with both labels is toxic. Without examples of both kinds, the model gives every text the same score.
    """
    toxic = F.max((F.col("toxic").cast("int") != 0).cast("int"))
    drawn, sizes = sample_by_label(
        labels.groupBy("doc_id").agg(toxic.alias("label")), max_rows, seed
    )
    chosen = F.broadcast(drawn.orderBy("draw").limit(max_rows))
    examples = docs.select("doc_id", F.col("text").cast("string")).join(
        chosen, "doc_id"
    )
    texts, marks = collect_texts(examples, max_rows, max_bytes)
    share = (sizes.get(1, 0) + 0.1) / (sum(sizes.values()) + 1)
    return _fit(
        texts, np.array(marks, bool), share, training, np.random.default_rng(seed)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` from 0 to 1, ``n_windows``, and ``worst_window``: the word at which the most toxic one starts.

    Only the whole ``text`` is read. A text that is null or has no words scores 0 and has no windows. Ties go to
    the earlier window. Every row is judged alone and kept, repeated or not, and an empty table stays empty. A text of
    any length is scored a few hundred windows at a time. Columns with the added names are replaced.
    """
    return add_columns_in_batches(
        docs,
        "score double, n_windows long, worst_window long",
        model.score,
        max_bytes=_CHUNK_BYTES,
    )


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts), ALPHANUMERIC_TABLE)


class _TrainingSample:
    """Labelled texts as windows, the words and n-grams that enough of them hold, and each one's ``worst`` window."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray, min_texts: int):
        kept = _deduplicate_by_minhash(texts, toxic)
        texts, self.toxic = texts.take(kept), toxic[kept]
        split = (_tokenize(texts[part]) for part in chunk_slices(texts) or [slice(0)])
        spelled, counts = zip(
            *((words.as_array().dictionary_encode(), words.counts) for words in split)
        )
        encoded = pa.chunked_array(spelled).combine_chunks()
        counts = np.concatenate(counts)
        tokens = encoded.indices.to_numpy()
        vocabulary = _Vocabulary.of(encoded.dictionary)
        self.windows = _Windows.over(tokens, counts)
        self.worst = self.windows.bounds[:-1].copy()

        holders = np.zeros(len(vocabulary.hashes), np.int32)
        self.known = []
        for own in np.split(tokens, np.cumsum(counts)[:-1]):
            holders[own] += 1
        for keys, offsets in vocabulary.features():
            distinct = pa.array(keys).dictionary_encode()
            held = np.bincount(distinct.indices, np.repeat(holders, np.diff(offsets)))
            self.known.append(distinct.dictionary.to_numpy()[held >= min_texts])
        self.rows = vocabulary.rows_in(self.known)

    def bags(
        self, training: TrainingSettings, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """As many toxic as clean texts, and windows ``(text, window)`` of them."""
        kinds = (np.flatnonzero(self.toxic == label) for label in (False, True))
        texts = np.concatenate(
            [rng.choice(kind, training.texts // 2) for kind in kinds]
        )
        bounds = self.windows.bounds
        bags = rng.integers(
            bounds[texts, None], bounds[texts + 1, None], (len(texts), training.windows)
        )
        bags[::2, 0] = self.worst[texts[::2]]
        return texts, bags


def _deduplicate_by_minhash(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Texts with words, less those that share label and MinHash with another: their rare words would look telling."""
    signatures = []
    for part in chunk_slices(texts):
        words = _tokenize(texts[part])
        for hashes in np.split(words.hashes(), words.bounds[1:-1]):
            signatures.append(
                rolling_hashes(hashes, min(3, len(hashes))).min()
                if len(hashes)
                else None
            )
    first_of = {
        pair: row
        for row, pair in enumerate(zip(signatures, toxic))
        if pair[0] is not None
    }
    return np.array(sorted(first_of.values()), np.int64)


def _fit(
    texts: pa.Array,
    toxic: np.ndarray,
    share: float,
    training: TrainingSettings,
    rng: np.random.Generator,
) -> ToxicityModel:
    sample = _TrainingSample(texts, toxic, training.min_texts)
    embeddings = rng.normal(
        0, 0.01, (1 + sum(map(len, sample.known)), _EMBEDDING_SIZE)
    ).astype(np.float32)
    embeddings[0] = 0
    network = init_weights(2 * _EMBEDDING_SIZE, _UNITS, rng)
    model = ToxicityModel(
        sample.known, embeddings, network, np.array([0, 0, np.log(share / (1 - share))])
    )
    if sample.toxic.all() or not sample.toxic.any():
        return model
    dense = Adam(network)
    sparse = SparseAdagrad(embeddings, training.shrinkage, training.prior)
    for step in range(training.steps):
        gradients, row_gradients = _batch_gradients(model, sample, training, rng)
        dense.step(gradients, min(1, 2 * (1 - step / training.steps)) * training.rate)
        sparse.step(*row_gradients, training.embedding_rate)
    pooled = sample.windows.pool(model.window_logits(sample.rows, sample.windows))
    return replace(model, pooling=_fit_pooling(pooled, sample.toxic, share))


def _batch_gradients(
    model: ToxicityModel,
    sample: _TrainingSample,
    training: TrainingSettings,
    rng: np.random.Generator,
) -> tuple[Weights, tuple[np.ndarray, np.ndarray]]:
    """The gradients of one batch's cross-entropy: of the network, and of the embedding rows that it read."""
    texts, bags = sample.bags(training, rng)
    grid = sample.windows.grid(bags.ravel())
    words, places = np.unique(grid % len(sample.rows.kinds[0][0]), return_inverse=True)
    rows = sample.rows.of(words)
    draws = np.repeat(rng.random(len(bags)), training.windows)
    shown = np.repeat(
        [draws >= training.word_dropout, draws < 1 - training.spelling_dropout],
        _EMBEDDING_SIZE,
        axis=0,
    )
    run = ForwardPass(
        model.network,
        rows.embed(model.embeddings)[places].mT * shown,
        grid >= 0,
        for_training=True,
    )

    logits = run.logits.reshape(bags.shape)
    sample.worst[texts] = bags[np.arange(len(bags)), logits.argmax(axis=1)]
    pooled = np.logaddexp.reduce(logits, axis=1, keepdims=True)
    error = (
        sigmoid(pooled - np.float32(np.log(bags.shape[1]))) - sample.toxic[texts, None]
    )
    gradients, d_inputs = run.gradients(
        (error * np.exp(logits - pooled)).ravel() / len(bags)
    )
    d_embedded = [
        np.bincount(places.ravel(), feature.ravel())
        for feature in (d_inputs * shown).swapaxes(0, 1)
    ]
    return gradients, rows.gradients(np.column_stack(d_embedded))


def _fit_pooling(pooled: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """Ridge logistic regression by Newton's method, with the sample weighed back to the true ``share`` of toxic."""
    weight = np.where(toxic, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
    ridge = np.diag([1.0, 1.0, 0.01])
    pooling = np.zeros(3)
    for _ in range(30):
        chance = sigmoid(pooled @ pooling)
        gradient = pooled.T @ (weight * (chance - toxic)) + ridge @ pooling
        pooling -= np.linalg.solve(
            pooled.T * (weight * chance * (1 - chance)) @ pooled + ridge, gradient
        )
    return pooling
