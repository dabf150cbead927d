"""Search query construction and listicle title detection."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadloom.functions.text import SPACE, or_else, or_empty, concat_parts, strip

# Search terms and site and phrase exclusions applied to every query.
SEARCH_TERMS = '"software house" OR "IT company"'
EXCLUDED_SITES = (
    "clutch.co",
    "goodfirms.co",
    "linkedin.com",
    "facebook.com",
    "tiktok.com",
)
EXCLUDED_PHRASES = ("top 10", "top 5", "best software houses", "list of")

# Phrases that mark a title as a list of companies rather than one company. N is a placeholder for a number.
LISTICLE_PHRASES = (
    "top N",
    "best N",
    "N best",
    "N top",
    "top web",
    "best software",
    "leading companies",
    "list of",
    "companies in pakistan",
    "fintech companies",
    "startup ecosystem",
)


def format_location(city: Column, area: Column) -> Column:
    """Return ``area, city``, or just the city if the area is null or blank."""
    return F.concat_ws(", ", or_else(strip(area), None), strip(city))


def build_search_query(city: Column, area: Column) -> Column:
    """Build the search engine query for a location."""
    exclusions = [f"-site:{site}" for site in EXCLUDED_SITES] + [
        f'-"{phrase}"' for phrase in EXCLUDED_PHRASES
    ]
    return concat_parts(
        f"{SEARCH_TERMS} ", format_location(city, area), f" {' '.join(exclusions)}"
    )


def is_listicle(title: Column) -> Column:
    """Return whether ``title`` contains a listicle phrase, ignoring case, extra whitespace and word boundaries."""
    patterns = (
        phrase.replace("N", r"\p{Nd}").replace(" ", f"{SPACE}++")
        for phrase in LISTICLE_PHRASES
    )
    return or_empty(title).rlike(f"(?iu){'|'.join(patterns)}")
