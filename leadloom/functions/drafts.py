"""Sanitization and style checks for generated drafts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadloom.functions.emails import extract_first_email
from leadloom.functions.text import SPACE, strip, word_count

# The prompt asks for fewer than TARGET_WORDS words, but a length warning only applies above WARNING_WORDS.
TARGET_WORDS = 150
WARNING_WORDS = 170

# Boilerplate phrases that the prompt forbids.
FILLER_PHRASES = ("i came across your company", "dear hiring manager")

LONG_DASH = "[\N{EN DASH}\N{EM DASH}]"


def sanitize(text: Column) -> Column:
    """Replace em and en dashes with commas, then collapse doubled commas and repeated spaces."""
    text = F.array_join(F.transform(F.split(text, LONG_DASH), strip), ", ")
    text = F.regexp_replace(text, f",{SPACE}*+,", ",")
    return strip(F.regexp_replace(text, r"[ \t]{2,}|\t", " "))


def is_too_long(num_words: Column) -> Column:
    """Return whether a word count exceeds the warning threshold. Long drafts are reported, never truncated."""
    return num_words > WARNING_WORDS


def check_style_violations(body: Column) -> dict[str, Column]:
    """Map each style rule name to a boolean column that is true where the sanitized body violates the rule."""
    return {
        "length": ~word_count(body).between(1, TARGET_WORDS - 1),
        **{phrase: F.lower(body).contains(phrase) for phrase in FILLER_PHRASES},
        "repeats an address": extract_first_email(body).isNotNull(),
    }
