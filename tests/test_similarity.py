"""Test name similarity scores and check that blocking retains every similar pair."""

import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F
from leadloom.functions.names import name_key, with_name_score
from leadloom.runtime import create_local_relation
from tests import brute_force
from tests.helpers import make_request, table, collect_sorted_tuples


def make_name_keys_df(spark, names):
    return create_local_relation(
        spark, [(brute_force.name_key(name),) for name in names], "name_key string"
    )


def test_name_similarity_scores(spark):
    cases = {
        ("Acme Software", "software ACME Pvt Ltd acme"): 100,
        ("Acme Tech", "Acme Technologies"): 69.23,
        ("Softworks", "Softwork"): 94.12,
        ("abcdefghij", "abcdefghix"): 90,
        ("Acme, Inc.", "Acme Inc"): 88.89,
        ("🙂bcdefghij", "abcdefghij"): 90,
        (" ", " "): 0,
        (None, "Acme"): 0,
    }
    pairs_df = create_local_relation(spark, list(cases), "a string, b string")
    keyed_df = pairs_df.withColumns(
        {f"key_{side}": name_key(F.col(side)) for side in "ab"}
    )
    scores = collect_sorted_tuples(
        with_name_score(keyed_df, "key_a", "key_b"), "a", "b", "score"
    )
    assert {(a, b): score for a, b, score in scores} == pytest.approx(cases, abs=0.005)


def make_long_name(rng, num_words):
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(num_words)
    )
