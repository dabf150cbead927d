"""Test license scanning against a brute-force scan that runs every rule on every text and compares matches pairwise."""

import math
import random
import re

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from leadloom.llm import queries
from leadloom.llm.license_rules import RULES, TERMS, Evidence, Rule
from leadloom.llm.licenses import drop_restricted, scan_licenses
from tests.helpers import records, collect_sorted_tuples
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    make_random_texts,
    with_clashing_columns,
)

# Synthetic notices with typical wording, mapped to their expected license labels.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "# SPDX-License-Identifier: Frobnicate": ["other-license"],
    " * Licensed under the Apache\n * License, Version 2.0 (the 'License')": [
        "apache-2.0"
    ],
    "under the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License v3.0 or later": ["agpl-3.0"],
    "GNU General Public License as published by the Free Software Foundation; either version 3 of the License, "
    "or (at your option) any later version.": ["gpl-3.0-or-later"],
    "Dual licensed: GPLv2 and the BSD 3-Clause License": [
        "bsd-3-clause",
        "dual-license",
        "gpl-2.0",
    ],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa-4.0"],
    "a Creative Commons Attribution-ShareAlike 3.0 Unported License": ["cc-by-sa-3.0"],
    "Copyright (c) 2021 Vale Press. All rights reserved.": [
        "all-rights-reserved",
        "copyright",
    ],
    "Tous droits réservés.": ["all-rights-reserved"],
    "This is not licensed under the MIT License.": [],
    "An MIT license plate, a public domain name, and Apache 2 on port 80.": [],
    "Please submit license fees; the permit license is due.": [],
    "Works distributed under the License, or released under this License.": [],
    "MİT license, mit license": [],
}

# Synthetic notices that follow an "All rights reserved" line, mapped to the expected terms of the combined text.
NOTICES_AFTER_RIGHTS_RESERVED = {
    "Redistribution and use in source and binary forms, with or without\n * modification, are permitted": "permissive",
    "Copyright 2020 Vale. All rights reserved. Use of this code is governed by a BSD-style license": "permissive",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "permissive",
    "Licensed under the MIT License.": "permissive",
    "Licensed under the Apache License, Version 2.0": "permissive",
    "SPDX-License-Identifier: MPL-2.0": "weak-copyleft",
    "This program is free software; you can redistribute it under the GNU General Public License": "copyleft",
    "Redistribution and use in source and binary forms are not permitted.": "proprietary",
    "This is not licensed under the MIT License.": "proprietary",
    "Licensed under the Vale Commercial License.": "proprietary",
    "SPDX-License-Identifier: LicenseRef-Vale": "proprietary",
    "word " * 30 + "The icons are licensed under the MIT License.": "proprietary",
}


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_license_scan(text, rules=RULES):
    normalized_text = f" {' '.join(tokenize(text))} "
    matches = sorted(
        (
            normalized_text.count(" ", 0, match.start()),
            normalized_text.count(" ", 0, match.end()),
            rule_id,
        )
        for rule_id, rule in enumerate(rules)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized_text)
    )
    priorities = [rule.evidence.priority for rule in rules]
    top_priority_matches = [
        (start, end, rule_id)
        for start, end, rule_id in matches
        if not any(
            a < end and start < b and priorities[other_id] > priorities[rule_id]
            for a, b, other_id in matches
        )
    ]
    retained_matches = [
        (start, end, rule_id)
        for start, end, rule_id in top_priority_matches
        if not any(
            a <= start and end <= b and ((a, b) != (start, end) or other_id < rule_id)
            for a, b, other_id in top_priority_matches
        )
    ]
    retained_rules = [rules[i] for i in {rule_id for _, _, rule_id in retained_matches}]
    return dict(
        n_words=len(tokenize(text)),
        license_matches=[
            dict(
                start=a,
                end=b,
                rule=rule_id,
                label=rules[rule_id].label,
                suppressed=(a, b, rule_id) not in retained_matches,
            )
            for a, b, rule_id in matches
        ],
        licenses=sorted({rule.label for rule in retained_rules} - {None}),
        license_terms=max(
            {rule.terms for rule in retained_rules} - {None},
            key=TERMS.index,
            default=None,
        ),
        license_score=pytest.approx(
            1 - math.prod(1 - rule.evidence.confidence for rule in retained_rules)
        ),
    )


def assert_matches_brute_force(spark, texts, rules=RULES):
    scanned = records(
        scan_licenses(documents(spark, list(enumerate(texts))).repartition(4), rules)
    )
    assert len(scanned) == len(texts)
    for row in scanned:
        expected = brute_force_license_scan(row["text"], rules)
        assert {name: row[name] for name in expected} == expected, row["text"]
    return scanned


@pytest.fixture(scope="module")
def examples():
    """Generate several texts matching each rule's pattern."""
    examples_by_rule = [set() for _ in RULES]
    for rule, texts in zip(RULES, examples_by_rule):

        @settings(
            max_examples=8,
            derandomize=True,
            phases=[Phase.generate],
            suppress_health_check=list(HealthCheck),
        )
        @given(st.from_regex(rule.pattern.replace("[^ ]", "[a-z]"), fullmatch=True))
        def draw(text):
            texts.add(text)

        draw()
    return [sorted(texts) for texts in examples_by_rule]


def test_detects_common_notices(spark):
    scanned = assert_matches_brute_force(spark, list(NOTICES))
    assert {row["text"]: row["licenses"] for row in scanned} == NOTICES


def test_rights_reserved_is_overridden_only_when_open_license_directly_follows(spark):
    expected = {
        f"(c) 2021 Vale Press. All rights reserved. {notice}": terms
        for notice, terms in NOTICES_AFTER_RIGHTS_RESERVED.items()
    }
    assert {
        row["text"]: row["license_terms"]
        for row in assert_matches_brute_force(spark, list(expected))
    } == expected


def test_every_match_contains_a_rule_keyword(examples):
    assert len(RULES) > 300
    for rule, texts in zip(RULES, examples):
        for text in texts:
            assert tokenize(text) == text.split(" ") and set(rule.keywords) & set(
                tokenize(text)
            ), (rule, text)


def test_every_rule_fires_and_keyword_prefilter_drops_no_matches(spark, examples):
    rng = random.Random(0)
    phrases = [text for texts in examples for text in texts]
    rng.shuffle(phrases)
    texts = [
        rng.choice([" ", ".\n# ", " and "]).join(phrases[n : n + 6])
        for n in range(0, len(phrases), 6)
    ]
    scanned = assert_matches_brute_force(spark, texts)
    assert {
        match["rule"] for row in scanned for match in row["license_matches"]
    } == set(range(len(RULES)))


def test_dense_overlaps_resolve_by_priority_then_containment_then_order(spark):
    rng = random.Random(1)
    phrases = [rng.choices("abc", k=rng.randint(1, 4)) for _ in range(14)]
    rules = [
        Rule(
            f"rule{n}",
            rng.choice(TERMS),
            Evidence(rng.randrange(3) + len(phrase) // 3, 0.2),
            phrase[:1],
            " ".join(phrase),
        )
        for n, phrase in enumerate(phrases * 2)
    ]
    assert_matches_brute_force(
        spark, make_random_texts(1, 300, ["a", "B", "c", "d"], 40), rules
    )


def test_sample_documents(spark, data_dir, sample):
    phrase_labels = {
        ("mit", "license"): "mit",
        ("apache", "license"): "apache",
        ("general", "public", "license"): "gpl",
    }
    expected = []
    for row in sample("documents"):
        words, scan = tokenize(row["text"]), brute_force_license_scan(row["text"])
        base_matches = [
            (n, phrase_labels[phrase])
            for n in range(len(words))
            for phrase in phrase_labels
            if words[n : n + len(phrase)] == [*phrase]
        ]
        positions = [n for n, _ in base_matches]
        labels = {label for _, label in base_matches}
        match_stats = (
            len(words),
            len(base_matches),
            min(positions, default=None),
            max(positions, default=None),
        )
        joined_labels = ",".join(sorted(labels)), ",".join(
            sorted({*labels, *scan["licenses"]})
        )
        expected.append(
            (
                row["doc_id"],
                *match_stats,
                *joined_labels,
                scan["license_score"],
                scan["license_terms"],
            )
        )
    assert any(row[2] for row in expected)
    assert collect_sorted_tuples(queries.document_licenses(spark, data_dir)) == sorted(
        expected
    )


def test_plan_has_no_python_udfs_or_shuffles(spark, data_dir):
    plan = get_executed_plan(
        scan_licenses(queries.read_corpus_table(spark, data_dir, "documents"))
    )
    assert (
        not re.search("EvalPython|InArrow|InPandas|Exchange|Generate", plan)
        and plan.count("translate(") == 1
    )


def test_long_text_with_many_matches(spark):
    [row] = records(
        scan_licenses(
            documents(spark, [(1, "the GNU Lesser General Public License. " * 30_000)])
        )
    )
    assert row["licenses"] == ["lgpl"] and len(row["license_matches"]) == 60_000
    assert [
        (match["start"], match["suppressed"]) for match in row["license_matches"][-2:]
    ] == [
        (179_995, False),
        (179_997, True),
    ]


def test_edge_case_rows(spark):
    rows = make_edge_case_rows(10) + [(1, "MIT license"), (1, "MIT license")]
    scanned = records(
        scan_licenses(
            with_clashing_columns(
                documents(spark, rows), "licenses", "words", "line", "rule"
            )
        )
    )
    assert collect_sorted_tuples(scanned, "doc_id", "n_words") == collect_sorted_tuples(
        [dict(id=id, n=len(tokenize(text))) for id, text in rows]
    )
    assert all(
        row["licenses"] == (["mit"] if row["doc_id"] == 1 else []) for row in scanned
    )
    assert all(
        (row["license_score"] > 0) == (row["doc_id"] == 1) and row["words"] == "extra"
        for row in scanned
    )
    assert records(scan_licenses(documents(spark, []))) == []


def test_drops_restricted_documents(spark):
    texts = [
        None,
        "Copyright 2020",
        "MIT License",
        "MIT License. All rights reserved.",
        "CC BY-SA 4.0",
        "CC BY-NC",
    ]
    docs = with_clashing_columns(documents(spark, list(enumerate(texts))), "licenses")
    assert drop_restricted(docs).columns == docs.columns
    assert collect_sorted_tuples(drop_restricted(docs), "doc_id", "licenses") == [
        (n, "extra") for n in (0, 1, 2)
    ]
    assert collect_sorted_tuples(drop_restricted(docs, "copyleft"), "doc_id") == [
        (0,),
        (1,),
        (2,),
        (4,),
    ]
