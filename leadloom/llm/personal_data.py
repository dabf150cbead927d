"""Detect and redact personal data (PII) by anchor expansion.

A single Aho-Corasick pass finds anchors: at-signs, digits, URL schemes and keywords. A small parser for each PII
kind then expands the anchor to the full value and validates it. Regexes run only around anchors rather than over
the whole text, and a parser never rescans input it has consumed. No shuffle is required.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.batches import add_columns_in_batches

CORE_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = frozenset(string.ascii_lowercase + string.digits + "._%+-")
_DIGITS = frozenset(string.digits)
# Separator between a keyword and its value, as in `account no.: 123` or `token = "abc"`.
_KEYWORD_SEPARATOR = r"""(?:[ _](?:number|no\.?|id))?["']?(?:\ is)?[ \t:=#]{1,8}["']?"""
_PRIVATE_FIELD = r"e?mail|user(?:name|_?id)?|\w{0,16}token|password|session\w{0,3}"
_PRIVATE_URL = re.compile(rf"://[^/@]{{1,256}}@|[?&](?:{_PRIVATE_FIELD})=[^&]")
_STREET = "street|st|avenue|ave|road|rd|lane|ln|drive|dr|boulevard|blvd|way"


def _passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in number if digit in _DIGITS]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _passes_mod_97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return (
        len(compact) >= 15
        and int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
        == 1
    )


def _has_valid_octets(address: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in address.split("."))


def _is_ipv6(address: str) -> bool:
    try:
        return (
            address.count(":") > 2 and not ipaddress.IPv6Address(address).is_unspecified
        )
    except ValueError:
        return False


def _digit_count_in_range(min_digits: int, max_digits: int, value: str) -> bool:
    return min_digits <= sum(map(value.count, string.digits)) <= max_digits


@dataclass(frozen=True)
class Parser:
    """Extracts one kind of PII around its ``anchors`` from ASCII-lowercased text.

    The parser scans left over characters in ``reach_back``, then matches the ``shape`` regex from there. The result
    is the ``value`` capture group if defined, otherwise the full match. A match is consumed even if it fails
    ``valid``. If ``groups`` is set, validation is retried with trailing space-separated groups dropped, since the
    regex may have captured the words that follow the value.
    """

    kind: str
    anchors: tuple[str, ...]
    shape: re.Pattern
    valid: Callable[[str], object] = bool
    reach_back: frozenset = frozenset()
    groups: bool = False

    def expand(
        self, text: str, anchor_pos: int, min_start: int
    ) -> tuple[tuple[int, int] | None, int]:
        """Return the span around ``anchor_pos`` starting at or after ``min_start``, if any, and the next lower bound."""
        start = anchor_pos
        while start > min_start and text[start - 1] in self.reach_back:
            start -= 1
        match = self.shape.match(text, start)
        if match is None:
            return None, min_start
        start, end = match.span(self.shape.groupindex.get("value", 0))
        while end > start and not self.valid(text[start:end]):
            end = text.rfind(" ", start, end) if self.groups else start
        return ((start, end) if end > start else None), match.end()


def _make_keyword_parser(
    kind: str,
    keywords: tuple[str, ...],
    value: str,
    lead_in: str = _KEYWORD_SEPARATOR,
    **options,
) -> Parser:
    keyword_re = "|".join(map(re.escape, keywords))
    return Parser(
        kind,
        keywords,
        re.compile(
            rf"(?<![^\W_])(?:{keyword_re}){lead_in}(?P<value>{value})(?![^\W_])"
        ),
        **options,
    )


PARSERS = (
    Parser(
        "email",
        ("@",),
        re.compile(r"[a-z0-9._%+-]++@[a-z0-9-]++(?:\.[a-z0-9-]++)++"),
        reach_back=_EMAIL_LOCAL_CHARS,
    ),
    Parser(
        "ip",
        tuple(f"{digit}." for digit in string.digits),
        re.compile(r"[0-9]++(?:\.[0-9]++){3}"),
        _has_valid_octets,
        _DIGITS,
    ),
    Parser(
        "card", tuple(string.digits), re.compile(r"[0-9](?:[ -]?[0-9])++"), _passes_luhn
    ),
    Parser(
        "phone",
        ("+",),
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        partial(_digit_count_in_range, 10, 15),
    ),
    Parser(
        "spelled_email",
        ("[at]", "(at)", " [at]", " (at)"),
        re.compile(
            r"[a-z0-9._%+-]++ ?[\[(]at[])] ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[])] ?)[a-z0-9-]++)++"
        ),
        reach_back=_EMAIL_LOCAL_CHARS,
    ),
    Parser(
        "private_url",
        ("://",),
        re.compile(r"""[a-z+]++://[^\s<>"']*[^\s<>"'.,;:!?)]"""),
        _PRIVATE_URL.search,
        frozenset(string.ascii_lowercase + "+"),
    ),
    Parser(
        "ipv6",
        (":",),
        re.compile(r"[0-9a-z:]++"),
        _is_ipv6,
        _DIGITS | frozenset(string.ascii_lowercase),
    ),
    _make_keyword_parser(
        "local_phone",
        ("tel", "telephone", "phone", "mobile", "fax"),
        r"[0-9(][ ()./0-9-]{5,22}[0-9]",
        valid=partial(_digit_count_in_range, 7, 15),
    ),
    _make_keyword_parser(
        "iban",
        ("iban",),
        r"[a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30}",
        valid=_passes_mod_97,
        groups=True,
    ),
    _make_keyword_parser(
        "account", ("account", "acct", "routing"), r"[0-9](?:[ -]?[0-9]){5,19}"
    ),
    _make_keyword_parser(
        "national_id",
        ("ssn", "social security"),
        r"(?!000|666|9)[0-9]{3}-?(?!00)[0-9]{2}-?(?!0000)[0-9]{4}",
    ),
    _make_keyword_parser(
        "street_address",
        ("address", "lives at", "ship to"),
        r"[0-9]{1,5}[a-z]? (?:[\w.'-]{1,30} ){1,4}?" + f"(?:{_STREET})",
    ),
    _make_keyword_parser(
        "secret",
        (
            "token",
            "secret",
            "password",
            "passwd",
            "api_key",
            "api key",
            "apikey",
            "access_key",
        ),
        r"[\w+/=.~!@#$%^&*-]{7,}[\w=]",
        lead_in=r"""["']?[ \t]{0,4}[:=][ \t]{0,4}["']?""",
        valid=re.compile("[0-9]").search,
    ),
)


def find_personal_data(
    docs: DataFrame, parsers: tuple[Parser, ...] = PARSERS
) -> DataFrame:
    """Scan ``text`` for PII and add the ``pii_spans`` and ``redacted_text`` columns.

    Spans are ``(kind, start, end)`` in code points, end exclusive, sorted by start and then by ``parsers`` order.
    Spans of the same kind never overlap; when different kinds overlap, the ``[KIND]`` placeholder uses the first.
    Null or empty text has no spans and is unchanged. Rows are processed independently and all are preserved,
    including duplicates; empty input produces empty output. Texts are never truncated. Existing columns with the
    output names are overwritten.
    """
    parsers_by_anchor = defaultdict(list)
    for parser_id, parser in enumerate(parsers):
        for anchor in parser.anchors:
            parsers_by_anchor[anchor].append(parser_id)

    def detect_and_redact(texts: pa.Array) -> tuple[list, list]:
        automaton = ahocorasick.Automaton()
        for anchor, parser_ids in parsers_by_anchor.items():
            automaton.add_word(anchor, (len(anchor), parser_ids))
        automaton.make_automaton()
        row_spans = [
            _find_spans(text or "", automaton, parsers)
            for text in pc.ascii_lower(texts).to_pylist()
        ]
        return row_spans, [
            _redact(texts[row].as_py(), spans) if spans else None
            for row, spans in enumerate(row_spans)
        ]

    schema = "pii_spans array<struct<kind: string, start: int, end: int>>, redacted_text string"
    return add_columns_in_batches(docs, schema, detect_and_redact).withColumn(
        "redacted_text", F.coalesce("redacted_text", "text")
    )


def _find_spans(
    text: str, automaton: ahocorasick.Automaton, parsers: tuple[Parser, ...]
) -> list[tuple[str, int, int]]:
    min_starts, matches = [0] * len(parsers), []
    for end_idx, (length, parser_ids) in automaton.iter(text):
        anchor_pos = end_idx - length + 1
        for parser_id in parser_ids:
            if anchor_pos >= min_starts[parser_id]:
                span, min_starts[parser_id] = parsers[parser_id].expand(
                    text, anchor_pos, min_starts[parser_id]
                )
                if span:
                    matches.append((span[0], parser_id, span[1]))
    return [
        (parsers[parser_id].kind, start, end)
        for start, parser_id, end in sorted(matches)
    ]


def _redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
