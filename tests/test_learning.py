"""Test classifier ROC AUC on held-out data and check that held-out labels do not leak into training."""

import os
from pathlib import Path

import numpy as np
import pytest

from leadloom.learning.classifier import train_and_score
from leadloom.queries import learned
from tests.helpers import records, make_sql_runner, collect_sorted_tuples

CLASSIFIERS = [
    (
        learned.learned_result_filter,
        "SELECT query_seq, result_rank, is_company FROM result_labels",
        0.92,
    ),
    (
        learned.learned_duplicate_matcher,
        "SELECT request_seq, lead_id, same_company FROM pair_reviews",
        0.88,
    ),
    (
        learned.learned_draft_approval,
        "SELECT lead_id, completion_id, approved FROM completions",
        0.8,
    ),
    (
        learned.learned_reply_propensity,
        "SELECT id, status <> 'No Response' FROM leads WHERE status IN ('Replied', 'Interview', 'No Response')",
        0.68,
    ),
]


def compute_roc_auc(scores_and_labels):
    positive_scores, negative_scores = (
        np.array([score for score, label in scores_and_labels if label is target])
        for target in (True, False)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


@pytest.mark.parametrize(
    "query, labels, least_area",
    CLASSIFIERS,
    ids=[row[0].__name__ for row in CLASSIFIERS],
)
def test_held_out_auc_meets_threshold(spark, query, labels, least_area):
    """Check ROC AUC on the largest sample dataset, the only one with enough held-out labels per class."""
    data_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"
    labelled_rows = make_sql_runner(data_dir)(labels)
    key_columns = list(labelled_rows[0])[:-1]
    labels_by_key = {row[:-1]: row[-1] for row in collect_sorted_tuples(labelled_rows)}
    scores = collect_sorted_tuples(
        query(spark, data_dir), *key_columns, "held_out", "score"
    )
    assert len({row[:-2] for row in scores}) == len(scores)
    assert all(0 <= row[-1] <= 1 and row[-2] == (row[0] % 5 == 0) for row in scores)
    auc = compute_roc_auc(
        [(row[-1], labels_by_key.get(row[:-2])) for row in scores if row[-2]]
    )
    print(f"{query.__name__}: held-out area {auc:.3f}")
    assert auc >= least_area


def make_labelled_examples(spark, label_expr):
    tokens_expr = "array(string(id % 4), concat('x', id % 7)) AS tokens"
    return spark.range(200).selectExpr(
        "id", "id % 5 = 0 AS held_out", f"{label_expr} AS label", tokens_expr
    )


def test_held_out_labels_affect_metrics_but_not_scores(spark, tmp_path):
    label_expr = "(id % 4 = 0 OR id % 11 = 0)"
    baseline = collect_sorted_tuples(
        train_and_score(make_labelled_examples(spark, label_expr), tmp_path / "a")
    )
    flipped = collect_sorted_tuples(
        train_and_score(
            make_labelled_examples(spark, f"{label_expr} != (id % 5 = 0)"),
            tmp_path / "b",
        )
    )
    assert [row[-1] for row in baseline] == pytest.approx(
        [row[-1] for row in flipped], abs=1e-9
    )
    auc = compute_roc_auc(
        [
            (score, row_id % 4 == 0 or row_id % 11 == 0)
            for row_id, held_out, score in baseline
            if held_out
        ]
    )
    reported_aucs = [
        records(spark.read.parquet(str(tmp_path / run / "quality")))[0]["roc_auc"]
        for run in "ab"
    ]
    assert reported_aucs == pytest.approx([auc, 1 - auc], abs=0.01)


def test_single_class_training_data_yields_neutral_scores(spark, tmp_path):
    assert set(
        collect_sorted_tuples(
            train_and_score(make_labelled_examples(spark, "id % 5 = 0"), tmp_path),
            "score",
        )
    ) == {(0.5,)}
