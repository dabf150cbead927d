"""Finding licence statements with ordered signature rules, in SQL functions only and without a shuffle.

A text is reduced to its words, with A-Z in lower case and one space between them, so that line breaks, comment
marks and punctuation hide nothing. Its words are looked up among the rules' keywords, and only the rules that
they unlock run their pattern. Most texts unlock none.

Matches that overlap are resolved in two steps. *Priority*: a match gives way to any that overlaps it with stronger
evidence. *Containment*: of the rest, a match gives way to one that contains it, as "General Public License" does to
"Lesser General Public License". Between matches on the very same words the earlier rule wins.
"""

import json
import string
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.sql import let, literal, literals
from leadloom.llm.batches import temp_column_name
from leadloom.llm.license_rules import RULES, TERMS, Rule

_SEPARATORS = "".join(
    character for character in map(chr, range(0x80)) if not character.isalnum()
)
_RULE_SCHEMA = "struct<pattern: string, label: string, terms: string, priority: int, confidence: double>"
_RESULT_COLUMNS = (
    "n_words",
    "license_matches",
    "licenses",
    "license_terms",
    "license_score",
)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add what the ``rules`` find in each whole ``text``.

    - ``n_words``: the runs of characters other than ASCII controls, spaces and punctuation.
    - ``license_matches``: every match in text order, with its ``start`` and exclusive ``end`` in words, the number
      of its ``rule``, its ``label``, and whether it is ``suppressed`` by another.
    - ``licenses``: the sorted, distinct labels of the matches that stand.
    - ``license_terms``: the strictest of their ``TERMS``, or null.
    - ``license_score``: from 0 to 1, the chance that at least one of their rules is right.

    A null or empty text has no words, no matches and a score of 0. Rows are judged one by one, so repeats stay and an
    empty table stays empty. Other columns may be null; one with a name listed above is replaced. A text with ``m``
    matches takes about ``m log m`` steps beyond its scans, however long it is.
    """
    standing = "filter(judged, match -> NOT match.suppressed)"
    deciding = f"transform(array_distinct({standing}.rule), number -> {_rule_table_sql(rules)}[number])"
    strictness = f"array_max(transform(deciding.terms, terms -> array_position(array({literals(TERMS)}), terms)))"
    summary = f"""named_struct(
        'n_words', bigint(size(words)),
        'license_matches', judged,
        'licenses', array_sort(array_distinct(array_compact(deciding.label))),
        'license_terms', get(array({literals(TERMS)}), int({strictness}) - 1),
        'license_score', 1 - aggregate(deciding.confidence, 1D, (doubt, confidence) -> doubt * (1 - confidence)))"""
    judged = let("found", _find_matches_sql(rules), _resolve_overlaps_sql("found"))
    words = temp_column_name()
    result = temp_column_name()
    scanned = F.expr(
        let("words", words, let("judged", judged, let("deciding", deciding, summary)))
    )
    described = docs.withColumn(words, _tokenize(F.col("text"))).withColumn(
        result, scanned
    )
    return described.withColumns(
        {name: F.col(result)[name] for name in _RESULT_COLUMNS}
    ).drop(words, result)


def drop_restricted(
    docs: DataFrame, strictest: str = "permissive", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """The ``docs`` that state no stricter ``TERMS`` than these. Texts that state none, null ones included, stay."""
    row = temp_column_name()
    allowed = TERMS[: TERMS.index(strictest) + 1]
    scanned = scan_licenses(docs.select(F.struct("*").alias(row), "text"), rules)
    return scanned.filter(
        F.coalesce("license_terms", F.lit(TERMS[0])).isin(*allowed)
    ).select(f"{row}.*")


def _tokenize(text: Column) -> Column:
    written = string.ascii_uppercase + _SEPARATORS
    plain = string.ascii_lowercase + " " * len(_SEPARATORS)
    return F.array_remove(
        F.split(
            F.translate(F.coalesce(text.cast("string"), F.lit("")), written, plain), " "
        ),
        "",
    )


def _find_matches_sql(rules: Sequence[Rule]) -> str:
    """All matches in ``words`` of the rules that they unlock: earliest first, then longest, then by rule."""
    unlocks = defaultdict(list)
    for number, rule in enumerate(rules):
        for keyword in rule.keywords:
            unlocks[keyword].append(number)
    present = (
        f"array_intersect(words, {_typed_literal_sql(list(unlocks), 'array<string>')})"
    )
    by_keyword = _typed_literal_sql(unlocks, "map<string, array<int>>")
    unlocked = f"array_distinct(flatten(transform({present}, keyword -> {by_keyword}[keyword])))"

    # Bars, which the words cannot hold, cut the line into gaps and matches by turns. Each word follows one space.
    pieces = r"split(regexp_replace(line, rule.pattern, '|$0|'), '\\|')"
    word_counts = let(
        "pieces",
        pieces,
        "transform(slice(pieces, 1, size(pieces) - 1), x -> octet_length(x) - octet_length(replace(x, ' ')))",
    )
    match = """named_struct('start', edges[n - 1], 'shortness', -edge, 'rule', number, 'end', edge,
        'priority', rule.priority, 'label', rule.label)"""
    paired = (
        f"array_compact(transform(edges, (edge, n) -> if(n % 2 = 1, {match}, NULL)))"
    )
    of_rule = let(
        "rule",
        f"{_rule_table_sql(rules)}[number]",
        let("edges", _prefix_scan_sql("{} + {}", word_counts), paired),
    )
    every = f"sort_array(flatten(transform(unlocked, number -> {of_rule})))"
    line = "if(size(unlocked) = 0, '', concat(' ', array_join(words, ' '), ' '))"
    return let("unlocked", unlocked, let("line", line, every))


def _resolve_overlaps_sql(found: str) -> str:
    """The sorted matches ``found``, each marked as ``suppressed`` or not, by sweeps for each priority among them."""

    def furthest(values: str) -> str:
        return _prefix_scan_sql("greatest({}, {})", values)

    # How far the stronger matches up to each one reach, and where the next of them starts (negated).
    reached = furthest(
        f"transform({found}, other -> if(other.priority > level, other.end, NULL))"
    )
    upcoming = furthest(
        f"reverse(transform({found}, other -> if(other.priority > level, -other.start, NULL)))"
    )
    outranked = "coalesce(reached[n] > match.start OR -upcoming[n] < match.end, false)"
    ends = f"transform({found}, (match, n) -> if(match.priority != level OR {outranked}, NULL, match.end))"
    judged = """named_struct('start', match.start, 'end', match.end, 'rule', match.rule, 'label', match.label,
        'suppressed', ends[n] IS NULL OR coalesce(get(covered, n - 1) >= match.end, false))"""
    of_level = f"array_compact(transform({found}, (match, n) -> if(match.priority = level, {judged}, NULL)))"
    unrivalled_ends = let(
        "reached", reached, let("upcoming", f"reverse({upcoming})", ends)
    )
    swept = let("ends", unrivalled_ends, let("covered", furthest("ends"), of_level))
    return f"sort_array(flatten(transform(array_distinct({found}.priority), level -> {swept})))"


def _prefix_scan_sql(combine: str, values: str) -> str:
    """Each of ``values`` combined with all before it, by strides that double (Hillis and Steele, 1986).

    Appending to an array one value at a time would copy it each time.
    """
    combined = combine.format("own", "partial[place - (1 << power)]")
    stride = (
        f"transform(partial, (own, place) -> if(place < 1 << power, own, {combined}))"
    )
    powers = "sequence(0, length(bin(size(items))) - 1)"
    return let(
        "items", values, f"aggregate({powers}, items, (partial, power) -> {stride})"
    )


def _rule_table_sql(rules: Sequence[Rule]) -> str:
    rows = [
        dict(
            pattern=f" (?:{rule.pattern})(?= )",
            label=rule.label,
            terms=rule.terms,
            **rule.evidence._asdict(),
        )
        for rule in rules
    ]
    return _typed_literal_sql(rows, f"array<{_RULE_SCHEMA}>")


def _typed_literal_sql(value: object, kind: str) -> str:
    return f"from_json({literal(json.dumps(value))}, '{kind}')"
