"""Tests for the toxicity model: gradients, held-out accuracy and edge cases. All insults are synthetic."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from leadloom.llm import queries
from leadloom.llm.recurrent import ForwardPass, init_weights
from leadloom.llm.toxicity import (
    WINDOW_WORDS,
    TrainingSettings,
    score_toxicity,
    train_toxicity_model,
)
from leadloom.runtime import create_local_relation
from tests.helpers import records, collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    get_executed_plan,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["snarflump", "snarfwit", "snarfhead", "grubnik"]


def make_random_text(rng, num_words, insults=()):
    words = [f"word{rng.randrange(300)}" for _ in range(num_words)]
    for insult in insults:
        words.insert(rng.randrange(len(words) + 1), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    rows = [
        (
            doc_id,
            make_random_text(rng, rng.randint(3, 400), [rng.choice(INSULTS)] * toxic),
        )
        for doc_id, toxic in labels
    ]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (0, 0),
        (9_999, 1),
        (1_000, 1),
        (1_001, 0),
    ]
    docs = with_clashing_columns(
        documents(spark, rows + make_edge_case_rows(1_000)), "toxic"
    )
    return train_toxicity_model(
        docs,
        create_local_relation(spark, labels + edge_case_labels, LABEL_SCHEMA),
        training=TrainingSettings(steps=80),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    d_logits = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 1, 3, 5]
    gradients, d_inputs = ForwardPass(
        weights, inputs, mask, for_training=True
    ).gradients(d_logits)
    for values, gradient in [
        *((weights[name], gradients[name]) for name in weights),
        (inputs, d_inputs),
    ]:
        for idx in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[idx] += delta
                losses.append(ForwardPass(weights, inputs, mask).logits @ d_logits)
            assert gradient[idx] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_forward_pass_matches_reference_gru():
    rng, hidden_size = np.random.default_rng(1), 2
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in init_weights(3, hidden_size, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    lengths = [5, 1, 3, 5]

    def iter_hidden_states(direction, sequence):
        input_weights, recurrent_weights, biases = (
            np.split(weights[name][direction], 3) for name in ("input", "state", "bias")
        )
        state = np.zeros(hidden_size)
        for embedding in sequence:
            projections = [
                weight @ embedding + bias[:, 0]
                for weight, bias in zip(input_weights, biases)
            ]
            update, reset = (
                1 / (1 + np.exp(-projections[gate] - recurrent_weights[gate] @ state))
                for gate in (0, 1)
            )
            state = update * state + (1 - update) * np.tanh(
                projections[2] + reset * (recurrent_weights[2] @ state)
            )
            yield state

    logits = ForwardPass(weights, inputs, np.arange(5)[:, None] < lengths).logits
    for sequence, length, logit in zip(inputs.transpose(2, 0, 1), lengths, logits):
        hidden_states = np.hstack(
            [
                list(iter_hidden_states(0, sequence)),
                list(iter_hidden_states(1, sequence[::-1]))[::-1],
            ]
        )[:length]
        attention = np.exp(hidden_states @ weights["attention"])
        pooled = attention @ hidden_states / attention.sum()
        assert logit == pytest.approx(
            pooled @ weights["output"] + weights["output_bias"][0]
        )


@pytest.mark.parametrize("kept", ["words", "characters", "nothing"])
def test_word_and_character_embeddings_are_each_predictive(model, kept):
    rng = random.Random(3)
    is_word = np.arange(len(model.embeddings))[:, None] <= len(model.known[0])
    texts = pa.array(
        [
            make_random_text(rng, 70, insults)
            for insults in [[insult] for insult in INSULTS] * 5 + [[]] * 20
        ]
    )
    embeddings = (
        model.embeddings
        * {"words": is_word, "characters": ~is_word, "nothing": 0}[kept]
    )
    toxic_scores, clean_scores = np.split(
        replace(model, embeddings=embeddings).score(texts)[0], 2
    )
    assert (
        np.ptp([*toxic_scores, *clean_scores]) < 1e-3
        if kept == "nothing"
        else (toxic_scores[:, None] > clean_scores).mean() > 0.9
    )


def test_separates_known_and_unseen_insult_spellings_from_clean_text(spark, model):
    rng = random.Random(1)
    texts = [
        make_random_text(rng, 50, ["GRUBNIK!"]),
        make_random_text(rng, 50, ["snarfwits"]),
        "snarfhead",
        make_random_text(rng, 50),
        "word1",
    ]
    _, scores = zip(
        *collect_sorted_tuples(
            score_toxicity(documents(spark, enumerate(texts)), model), "doc_id", "score"
        )
    )
    assert min(scores[:3]) > 0.3 > max(scores[3:])


def test_scores_every_window_of_long_document(spark, model):
    words = make_random_text(random.Random(2), 40_000).split()
    positions = [0, 47, 48, 63, 64, 20_000, 40_000]
    rows = [
        (position, " ".join([*words[:position], "grubnik", *words[position:]]))
        for position in positions
    ]
    rows += [(-1, " ".join(words))]
    clean_row, *toxic_rows = collect_sorted_tuples(
        score_toxicity(documents(spark, rows), model), "doc_id", "score", "worst_window"
    )
    assert clean_row[1] < 0.3
    for position, score, window_start in toxic_rows:
        assert score > 0.3 and window_start <= position < window_start + WINDOW_WORDS


def test_word_repetition_does_not_change_classification(spark, model):
    rows = [(i, f"word{i} " * 200) for i in range(300)] + [(300, "grubnik " * 200)]
    *clean_rows, (_, toxic_score) = collect_sorted_tuples(
        score_toxicity(documents(spark, rows), model), "doc_id", "score"
    )
    assert toxic_score > 0.3 > max(score for _, score in clean_rows)


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    scored_df = score_toxicity(
        with_clashing_columns(documents(spark, make_edge_case_rows(1)), "score"), model
    )
    actual = records(scored_df)
    assert len(actual) == len(
        make_edge_case_rows(1)
    ) and "Exchange" not in get_executed_plan(scored_df)
    for row in actual:
        has_words = bool((row["text"] or "").strip())
        assert 0 <= row["score"] <= has_words and (row["n_windows"] > 0) == has_words
    assert records(score_toxicity(documents(spark, []), model)) == []
    assert collect_sorted_tuples(
        score_toxicity(documents(spark, [(1, None)]), model), "score"
    ) == [(0,)]


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1), (3, 0)]])
def test_scores_are_constant_when_training_data_lacks_a_class(spark, labels):
    docs = documents(spark, [(1, "one text"), (2, "quite another")])
    trained_model = train_toxicity_model(
        docs, create_local_relation(spark, labels, LABEL_SCHEMA)
    )
    [(first_score,), (second_score,)] = collect_sorted_tuples(
        score_toxicity(docs, trained_model), "score"
    )
    assert 0 < first_score == second_score < 1


def test_accuracy_on_held_out_sample_documents(spark, data_dir, sample):
    predictions = records(queries.toxicity_scores(spark, data_dir))
    assert len(predictions) == len(sample("documents")) and all(
        row["predicted"] == (row["score"] >= 0.3) for row in predictions
    )
    true_labels = {row["doc_id"]: row["toxic"] for row in sample("labels")}
    clean_scores, toxic_scores = (
        np.array(
            [
                row["score"]
                for row in predictions
                if row["held_out"] and true_labels.get(row["doc_id"]) == label
            ]
        )
        for label in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() >= 0.85
    assert (toxic_scores >= 0.3).mean() >= 0.6 and (clean_scores >= 0.3).mean() <= 0.05
