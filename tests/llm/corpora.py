"""Small synthetic corpora for tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from leadloom.runtime import create_local_relation

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Covers null, empty, whitespace-only, non-alphabetic, padded, non-ASCII, control-character and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "12 345 !?",
    "  one\x0btwo\x0c ",
    "ÉTÉ été\u00a0😀 a\u2003b İ",
    "a\x00b \x1f",
]
EDGE_CASE_TEXTS += ["long text " * 150_000]


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    return create_local_relation(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )


def make_edge_case_rows(first_id):
    """Return rows covering every edge-case text, an exact duplicate, a duplicate id with different text, and null ids."""
    duplicate_row = (first_id - 1, "the very same row , delivered twice over")
    null_id_rows = [(None, "no id at all"), (None, None)]
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        duplicate_row,
        duplicate_row,
        (first_id - 1, "same id , other text"),
        *null_id_rows,
    ]


def with_clashing_columns(df, *names):
    """Add placeholder columns with the given names, plus names likely to collide with temporary columns."""
    common_names = [
        *"row key draw label size slice count root route start rank _salt".split(),
        "a.b c",
    ]
    return df.withColumns({name: F.lit("extra") for name in [*names, *common_names]})


def make_random_texts(seed, count, vocabulary, max_words):
    """Generate random texts from a vocabulary small enough that they share n-grams of all lengths by chance."""
    rng = random.Random(seed)
    separators = [" "] * 8 + ["\n", " \t "]
    return [
        "".join(
            rng.choice(vocabulary) + rng.choice(separators)
            for _ in range(rng.randint(0, max_words))
        )
        for _ in range(count)
    ]


def split_at_white_space(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
