"""Root domain extraction. The root domain is the deduplication key for leads."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadloom.functions.text import normalize_text

# Two-label public suffixes, whose registrable domains have three labels.
COMPOUND_SUFFIXES = tuple(
    "co.uk co.in co.nz co.za co.jp com.pk com.au com.br com.sg net.pk org.pk gov.pk edu.pk ac.uk".split()
)

_LABEL = r"[^./:]*+"
_BALANCED_BRACKETS = r"(?:(?![^/?#]*[\[\]])|(?=[^/?#]*\[)(?=[^/?#]*\]))"
_AUTHORITY = (
    rf"\A[\x00-\x20]*+(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//{_BALANCED_BRACKETS}([^/?#]*)"
)


def root_domain(
    host_or_url: Column, suffixes: Sequence[str] = COMPOUND_SUFFIXES
) -> Column:
    """Extract the last two labels of a user-entered host or URL, or the last three for a compound suffix.

    Case, surrounding whitespace, an HTTP scheme, the port, the path and a leading ``www.`` are ignored. Input
    is not corrected, so IP addresses and unlisted suffixes produce keys such as ``2.10`` and ``com.tr``.
    """
    suffix_pattern = "|".join([*map(re.escape, suffixes), _LABEL])
    pattern = rf"\A(?:https?://)?+(?:www\.)?+(?:[^/:]*?\.)??({_LABEL}(?:\.(?:{suffix_pattern}))?)(?:[/:]|\z)"
    return F.regexp_extract(normalize_text(host_or_url), pattern, 1)


def link_domain(href: Column, suffixes: Sequence[str] = COMPOUND_SUFFIXES) -> Column:
    """Return the root domain of a URL's authority, or null if the URL has none.

    ``parse_url`` is too strict for search results: it rejects spaces and underscores.
    """
    authority = F.regexp_extract(F.regexp_replace(href, r"[\t\r\n]", ""), _AUTHORITY, 1)
    return F.nullif(root_domain(authority, suffixes), F.lit(""))
