"""Tests for PII detection against whole-text regex scans. All addresses, numbers and credentials are synthetic."""

import random
import re
import time

from leadloom.llm import queries
from leadloom.llm.personal_data import CORE_KINDS, find_personal_data
from tests.helpers import assert_rows_equal, records, collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    sha256,
    with_clashing_columns,
)


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    luhn_terms = (
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(text)))
    )
    return 14 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


PII_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def brute_force_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_core_pii_spans_match_brute_force(spark):
    rng = random.Random(0)
    fragments = "@ @ . . . - + ( ) a Z é 😀 ٣ 0 1 25 255 256 007 x.y a@b.test 1.2.3.4 +1 555-0100".split()
    fragments += ["4111111111111111"]
    texts = [
        "".join(rng.choices([*fragments, " ", " ", "\n"], k=rng.randint(0, 40)))
        for _ in range(6_000)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(10_000)]
    actual = records(
        find_personal_data(
            with_clashing_columns(documents(spark, rows), "pii_spans", "redacted_text")
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        core_spans = [
            tuple(span.values())
            for span in row["pii_spans"]
            if span["kind"] in CORE_KINDS
        ]
        assert core_spans == brute_force_pii_spans(row["text"])
        assert (row["redacted_text"] == row["text"]) == (not row["pii_spans"])
    assert {span["kind"] for row in actual for span in row["pii_spans"]} == set(
        CORE_KINDS
    )


def test_redacts_pii_by_format_and_context_and_preserves_clean_text(spark):
    redactions = {
        "😀 kim@mail.test, or +1 (202) 555-0100.": "😀 [EMAIL], or [PHONE].",
        "write to kim [at] mail [dot] test today": "write to [SPELLED_EMAIL] today",
        "see ftp://kim:pw@files.test/a, then": "see [PRIVATE_URL], then",
        "(https://shop.test/?a=1&user_id=7)": "([PRIVATE_URL])",
        "from 2001:db8::ff00:42:8329 at": "from [IPV6] at",
        "Tel: (020) 7946 0000; tel:5550100": "Tel: [LOCAL_PHONE]; tel:[LOCAL_PHONE]",
        "IBAN GB82 WEST 1234 5698 7654 32 is mine": "IBAN [IBAN] is mine",
        "Account no. 12345678.": "Account no. [ACCOUNT].",
        "SSN: 123-45-6789": "SSN: [NATIONAL_ID]",
        "Kim lives at 12 Made Up Street, here": "Kim lives at [STREET_ADDRESS], here",
        'AUTH_TOKEN = "madeup0123456789"': 'AUTH_TOKEN = "[SECRET]"',
    }
    clean_texts = [
        "https://www.apache.org/licenses/LICENSE-2.0 at 12:30:45, std::vector, version 1.2.3",
        "IBAN GB00 WEST 1234 5698 7654 32; SSN 000-12-3456; account 12; the hotel 12345678",
        "a token of thanks; the secret: patience; meet @noon; 1.2.3.256",
    ]
    expected = redactions | {text: text for text in clean_texts}
    assert (
        dict(
            collect_sorted_tuples(
                find_personal_data(documents(spark, enumerate(expected))),
                "text",
                "redacted_text",
            )
        )
        == expected
    )


def test_long_secrets_are_fully_redacted(spark):
    # These tokens are synthetic.
    tokens = [
        "a1" * 1_025,
        "madeup1." * 1_000 + "end",
        "a" * 5_000 + "1",
        "a1" * 100_000,
    ]
    docs = documents(spark, enumerate(f"token={token}. Next" for token in tokens))
    assert collect_sorted_tuples(find_personal_data(docs), "redacted_text") == [
        ("token=[SECRET]. Next",)
    ] * len(tokens)


def test_adversarial_inputs_are_scanned_in_linear_time(spark):
    texts = [
        fragment * 200_000
        for fragment in (
            "a",
            "@",
            "a@",
            "1",
            "1.",
            "1 ",
            "+1",
            "a:",
            "://",
            "iban ",
            "token=",
        )
    ]
    texts += [
        "+1" + " " * 200_000,
        "1" * 200_000 + ".1.1.1",
        "a" * 200_000 + "@b",
        "x://" + "." * 200_000,
    ]
    start_time = time.time()
    assert len(records(find_personal_data(documents(spark, enumerate(texts))))) == len(
        texts
    )
    assert time.time() - start_time < 60


def test_empty_table(spark):
    assert records(find_personal_data(documents(spark, []))) == []


def test_sample_documents_match_brute_force(spark, data_dir, sample):
    expected = []
    for row in sample("documents"):
        spans = brute_force_pii_spans(row["text"])
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans)
            for kind in PII_DETECTORS
        }
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            dict(doc_id=row["doc_id"], **counts, base_sha256=sha256(serialised_spans))
        )
    assert_rows_equal(
        queries.personal_data_spans(spark, data_dir).drop("spans"), expected
    )
