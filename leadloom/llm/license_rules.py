"""Regex rules for detecting licenses and other statements about reuse.

Patterns match whole words in normalized text (lowercase, single spaces, no ASCII punctuation), so "GPL-3.0"
becomes ``gpl 3 0``. Every match must contain one of the rule's keywords as a whole word, because texts are
prefiltered by keyword. Labels are lowercase SPDX identifiers where one exists, or the license family when the
text gives no version.
"""

from typing import NamedTuple

# License categories, ordered from least to most restrictive.
TERMS = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)


class Evidence(NamedTuple):
    """An evidence type's priority over overlapping matches and its standalone confidence."""

    priority: int
    confidence: float


DENIAL = Evidence(5, 0.0)  # A negation or known false positive.
TAG = Evidence(4, 0.99)  # An SPDX tag or license URL.
TEXT = Evidence(3, 0.95)  # Wording from the license or its standard notice.
PREAMBLE = Evidence(
    3, 0.0
)  # Lead-in to a license grant: suppresses "all rights reserved", but not the grant.
NAME = Evidence(2, 0.85)
SHORT = Evidence(1, 0.7)  # An abbreviation.
HINT = Evidence(0, 0.3)


class Rule(NamedTuple):
    """A detection rule. Denials and preambles have no ``label``, and inconclusive rules have no ``terms``."""

    label: str | None
    terms: str | None
    evidence: Evidence
    keywords: tuple[str, ...]
    pattern: str


def _build_rules(
    terms: str | None, *rows: tuple[str | None, Evidence, str, str]
) -> list[Rule]:
    return [
        Rule(label, terms, evidence, tuple(keywords.split()), pattern)
        for label, evidence, keywords, pattern in rows
    ]


_LICENSE = "licen[cs]e"
_V = "(?:version |ver |v |v)?"
_SPDX = "spdx license identifier"
_UNDER = "(?:licen[cs]ed|released|distributed|published|available|provided) under(?: the terms of)?(?: the| an?)?"
_OR_LATER = "or(?: at your option)?(?: any)? (?:later|newer|higher)(?: version)?"
_BY_FSF = "as published by the free software foundation(?: either)?"
_GPL = f"general public {_LICENSE}"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"
_CC_SITE = "creativecommons org licenses"
_GNU_SITE = "gnu org licenses(?: old licenses)?"
_OSI_SITE = "opensource org licenses?"
# Many open-source licenses start with "all rights reserved", followed a few words later by the grant.
_RIGHTS_RESERVED_PREFIX = "all rights reserved(?: (?!not |never |no )[^ ]+){0,20}?"
_GRANTED = f"(?:{_UNDER}|governed by(?: the| an?))"
_BSD_GRANT = "redistribution and use in source and binary forms"

_DENIALS = _build_rules(
    None,
    (
        None,
        DENIAL,
        "under",
        f"(?:not|never|no longer) {_UNDER}(?: [^ ]+){{1,5}}? {_LICENSE}",
    ),
    (
        None,
        DENIAL,
        "gpl agpl lgpl",
        f"(?:not|never|no longer) {_UNDER}(?: gnu)? [al]?gpl",
    ),
    (
        None,
        DENIAL,
        "gpl agpl lgpl",
        "(?:in)?compatible with(?: the)?(?: gnu)? [al]?gpl",
    ),
    (None, DENIAL, "domain", "not(?: yet)? in the public domain"),
    (None, DENIAL, "domain", "public domain (?:names?|registry|controllers?|suffix)"),
    (None, DENIAL, "plate plates", f"{_LICENSE} plates?"),
    (None, DENIAL, "cc", "cc by (?:e ?mail|mistake|default|accident)"),
    (
        None,
        DENIAL,
        "secondary",
        f"secondary license means either(?: [^ ]+){{1,20}}? affero {_GPL} version 3 0",
    ),
    (None, DENIAL, "retained", "all rights reserved (?:is|are) retained in"),
    (
        None,
        PREAMBLE,
        "hereby",
        f"{_RIGHTS_RESERVED_PREFIX} permission is hereby granted free of charge",
    ),
    (
        None,
        PREAMBLE,
        "modify",
        f"{_RIGHTS_RESERVED_PREFIX} permission to use copy modify and(?: or)? distribute",
    ),
    (
        None,
        PREAMBLE,
        "redistribute",
        f"{_RIGHTS_RESERVED_PREFIX} is free software you can redistribute it",
    ),
    (
        None,
        PREAMBLE,
        "accompanying",
        f"{_RIGHTS_RESERVED_PREFIX} the accompanying materials are made available under",
    ),
    (
        None,
        PREAMBLE,
        "spdx",
        f"{_RIGHTS_RESERVED_PREFIX} {_SPDX} (?:mit|apache|bsd|isc|mpl|epl|[al]?gpl)",
    ),
)

_PUBLIC_DOMAIN = _build_rules(
    "public-domain",
    ("cc0-1.0", TAG, "cc0", f"{_SPDX} cc0 1 0"),
    ("cc0-1.0", TAG, "publicdomain", "creativecommons org publicdomain zero 1 0"),
    (
        "cc0-1.0",
        TEXT,
        "waived",
        "waived all copyright and related or neighbou?ring rights",
    ),
    (
        "cc0-1.0",
        TEXT,
        "neighboring",
        "dedicated all copyright and related and neighboring rights",
    ),
    ("cc0-1.0", NAME, "commons", "creative commons (?:zero|cc0)"),
    ("cc0-1.0", SHORT, "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc-pdm-1.0", TAG, "publicdomain", "creativecommons org publicdomain mark 1 0"),
    ("cc-pdm-1.0", TEXT, "restrictions", "free of known (?:copyright )?restrictions"),
    ("cc-pdm-1.0", NAME, "domain", "public domain mark"),
    ("unlicense", TAG, "unlicense", f"{_SPDX} unlicense|unlicense org"),
    (
        "unlicense",
        TEXT,
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("unlicense", NAME, "unlicense", "the unlicense"),
    ("pddl-1.0", TAG, "pddl", f"{_SPDX} pddl 1 0|opendatacommons org licenses pddl"),
    ("pddl-1.0", NAME, "dedication", f"public domain dedication (?:and )?{_LICENSE}"),
    ("wtfpl", SHORT, "wtfpl", "wtfpl"),
    (
        "blessing",
        TEXT,
        "disclaims",
        "the author disclaims copyright to this source code",
    ),
    (
        "us-government",
        TEXT,
        "government",
        "work of the (?:united states|u s)(?: federal)? government",
    ),
    (
        "public-domain",
        NAME,
        "domain",
        "(?:released|placed|dedicated|put) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        SHORT,
        "domain",
        "(?:work|file|text|code|image|book|software) is in the public domain",
    ),
    ("public-domain", SHORT, "gemeinfrei", "(?:ist|sind) gemeinfrei"),
    ("public-domain", HINT, "domaine", "dans le domaine public"),
    ("public-domain", HINT, "dominio", "(?:de|en el) dominio público"),
)

_PERMISSIVE = _build_rules(
    "permissive",
    ("mit", TAG, "spdx", f"{_SPDX} mit"),
    ("mit", TAG, "opensource", f"{_OSI_SITE} mit(?: license)?"),
    (
        "mit",
        TEXT,
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this",
    ),
    (
        "mit",
        TEXT,
        "portions",
        "shall be included in all copies or substantial portions of the software",
    ),
    (
        "mit",
        TEXT,
        "mit",
        f"{_RIGHTS_RESERVED_PREFIX} {_GRANTED} mit(?: style)? {_LICENSE}",
    ),
    ("mit", NAME, "license", "mit license"),
    ("mit", NAME, "licence licensed licenced", "mit licen(?:ce|[cs]ed)"),
    ("mit", NAME, "expat", f"expat {_LICENSE}"),
    ("mit", SHORT, "license licence", f"mit style {_LICENSE}|{_LICENSE} mit"),
    ("mit", SHORT, "mit", f"{_UNDER} mit"),
    ("mit-0", TAG, "spdx", f"{_SPDX} mit 0"),
    ("mit-0", NAME, "attribution", "mit no attribution"),
    ("x11", NAME, "x11", f"x11 {_LICENSE}"),
    ("apache-2.0", TAG, "apache", f"{_SPDX} apache 2 0"),
    (
        "apache-2.0",
        TAG,
        "apache",
        f"apache org licenses license 2 0|{_OSI_SITE} apache 2 0",
    ),
    (
        "apache-2.0",
        TEXT,
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-2.0",
        TEXT,
        "applicable",
        "unless required by applicable law or agreed to in writing software",
    ),
    (
        "apache-2.0",
        TEXT,
        "apache",
        f"{_RIGHTS_RESERVED_PREFIX} {_GRANTED} apache {_LICENSE} {_V}2(?: 0)?",
    ),
    ("apache-2.0", NAME, "apache", f"apache(?: software)? {_LICENSE} {_V}2(?: 0)?"),
    ("apache-2.0", NAME, "apache", f"apache {_V}2(?: 0)? {_LICENSE}d?"),
    ("apache-2.0", SHORT, "apache", f"(?:{_UNDER}|{_LICENSE}) apache {_V}2(?: 0)?"),
    ("apache-2.0", SHORT, "asl alv2", "asl 2 0|alv2"),
    ("apache-1.1", TAG, "apache", f"{_SPDX} apache 1 1"),
    ("apache-1.1", NAME, "apache", f"apache(?: software)? {_LICENSE} {_V}1 1"),
    ("apache", NAME, "apache", "apache license"),
    ("apache", NAME, "apache", f"apache (?:licence|software {_LICENSE})"),
    ("bsd-2-clause", TAG, "bsd", f"(?:{_SPDX}|{_OSI_SITE}) bsd 2 clause"),
    (
        "bsd-2-clause",
        NAME,
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", NAME, "bsd freebsd", f"(?:simplified bsd|freebsd) {_LICENSE}"),
    ("bsd-3-clause", TAG, "bsd", f"(?:{_SPDX}|{_OSI_SITE}) bsd 3 clause"),
    (
        "bsd-3-clause",
        TEXT,
        "endorse",
        "be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-3-clause",
        NAME,
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-3-clause", NAME, "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-3-clause-clear", NAME, "bsd", f"clear bsd {_LICENSE}"),
    ("bsd-4-clause", TAG, "bsd", f"{_SPDX} bsd 4 clause"),
    (
        "bsd-4-clause",
        TEXT,
        "mentioning",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-4-clause",
        NAME,
        "bsd",
        f"(?:original bsd|bsd (?:4|four) clause|(?:4|four) clause bsd) {_LICENSE}",
    ),
    ("0bsd", TAG, "0bsd", f"{_SPDX} 0bsd"),
    ("0bsd", NAME, "bsd", f"(?:bsd zero clause|zero clause bsd)(?: {_LICENSE})?"),
    ("bsd", TEXT, "redistribution", _BSD_GRANT),
    (
        "bsd",
        TEXT,
        "redistribution",
        f"{_RIGHTS_RESERVED_PREFIX} {_BSD_GRANT}(?: with or without modification)? are permitted",
    ),
    (
        "bsd",
        TEXT,
        "bsd",
        f"{_RIGHTS_RESERVED_PREFIX} {_GRANTED} bsd(?: style)? {_LICENSE}",
    ),
    ("bsd", NAME, "bsd", f"bsd(?: style| like)? {_LICENSE}d?"),
    ("isc", TAG, "isc", f"(?:{_SPDX}|{_OSI_SITE}) isc"),
    (
        "isc",
        TEXT,
        "hereby",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    ("isc", NAME, "isc", f"isc {_LICENSE}d?"),
    (
        "hpnd",
        TEXT,
        "hereby",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    ("hpnd", NAME, "disclaimer", "historical permission notice and disclaimer"),
    ("zlib", TAG, "zlib", f"{_SPDX} zlib"),
    (
        "zlib",
        TEXT,
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", NAME, "zlib", f"zlib(?: libpng)? {_LICENSE}"),
    ("libpng", NAME, "libpng", f"libpng {_LICENSE}"),
    ("bsl-1.0", TAG, "bsl boost", f"{_SPDX} bsl 1 0|boost org license 1 0"),
    (
        "bsl-1.0",
        TEXT,
        "hereby",
        "hereby granted free of charge to any person or organization obtaining a copy",
    ),
    ("bsl-1.0", NAME, "boost", f"boost software {_LICENSE}"),
    ("psf-2.0", TAG, "spdx", f"{_SPDX} (?:psf|python) 2 0"),
    ("psf-2.0", NAME, "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    (
        "php-3.01",
        NAME,
        "php",
        f"php {_LICENSE} {_V}3 01|version 3 01 of the php license",
    ),
    ("php", NAME, "php", f"php {_LICENSE}"),
    ("ruby", NAME, "ruby", f"ruby(?: s)? {_LICENSE}|same terms as ruby"),
    ("postgresql", NAME, "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", TEXT, "openssl", "includes software developed by the openssl project"),
    ("openssl", NAME, "openssl ssleay", f"(?:openssl|ssleay) {_LICENSE}"),
    ("oldap", NAME, "openldap", f"openldap public {_LICENSE}"),
    ("curl", NAME, "curl", f"curl {_LICENSE}"),
    (
        "ncsa",
        NAME,
        "ncsa illinois",
        f"(?:ncsa|university of illinois) open source {_LICENSE}",
    ),
    ("afl-3.0", TAG, "afl", f"{_SPDX} afl 3 0"),
    ("afl-3.0", NAME, "academic", f"academic free {_LICENSE}(?: afl)? {_V}3 0"),
    ("afl", NAME, "academic", f"academic free {_LICENSE}"),
    ("ecl-2.0", NAME, "educational", f"educational community {_LICENSE} {_V}2 0"),
    ("upl-1.0", TAG, "upl", f"{_SPDX} upl 1 0"),
    ("upl-1.0", NAME, "permissive", f"universal permissive {_LICENSE}"),
    ("ms-pl", TAG, "spdx", f"{_SPDX} ms pl"),
    ("ms-pl", NAME, "microsoft", f"microsoft public {_LICENSE}"),
    ("zpl", NAME, "zope", f"zope public {_LICENSE}"),
    ("w3c", NAME, "w3c", f"w3c software (?:and document |notice and )?{_LICENSE}"),
    ("unicode", NAME, "unicode", f"unicode(?: inc)? {_LICENSE}"),
    ("icu", NAME, "icu", f"icu {_LICENSE}"),
    ("ftl", NAME, "freetype", f"freetype(?: project)? {_LICENSE}"),
    ("ijg", TEXT, "jpeg", "based in part on the work of the independent jpeg group"),
    ("blueoak-1.0.0", NAME, "oak", f"blue oak model {_LICENSE}"),
    (
        "mulanpsl-2.0",
        NAME,
        "mulan",
        f"mulan (?:psl|permissive software {_LICENSE}) {_V}2",
    ),
    ("beerware", NAME, "ware beerware", f"beer ?ware {_LICENSE}"),
    (
        "fsfap",
        TEXT,
        "royalty",
        "permitted in any medium without royalty provided the copyright notice",
    ),
    ("artistic-2.0", TAG, "artistic", f"{_SPDX} artistic 2 0"),
    ("artistic-2.0", NAME, "artistic", f"artistic {_LICENSE} {_V}2 0"),
    ("artistic", NAME, "artistic", f"(?:perl|clarified) artistic {_LICENSE}"),
    ("artistic", TEXT, "perl", "under the same terms as perl itself"),
    (
        "artistic",
        TEXT,
        "semblance",
        "copyright holder maintains some semblance of artistic control",
    ),
    ("cc-by-4.0", TAG, "spdx creativecommons", f"(?:{_SPDX} cc|{_CC_SITE}) by 4 0"),
    ("cc-by-4.0", NAME, "attribution", f"{_CC}(?: {_LICENSE})? {_V}4 0"),
    ("cc-by-4.0", SHORT, "cc", "cc by 4 0"),
    ("cc-by-3.0", TAG, "spdx creativecommons", f"(?:{_SPDX} cc|{_CC_SITE}) by 3 0"),
    ("cc-by-3.0", NAME, "attribution", f"{_CC}(?: {_LICENSE})? {_V}3 0"),
    ("cc-by-3.0", SHORT, "cc", "cc by 3 0"),
    ("cc-by", TAG, "creativecommons", f"{_CC_SITE} by"),
    ("cc-by", NAME, "attribution", _CC),
    ("cc-by", NAME, "namensnennung", "creative commons namensnennung"),
    ("cc-by", SHORT, "cc", "cc by"),
    (
        "odc-by-1.0",
        TAG,
        "odc opendatacommons",
        f"{_SPDX} odc by 1 0|opendatacommons org licenses by",
    ),
    ("odc-by-1.0", NAME, "attribution", f"open data commons attribution {_LICENSE}"),
    ("odc-by-1.0", SHORT, "odc", "odc by"),
    (
        "cdla-permissive",
        NAME,
        "permissive",
        f"(?:community data {_LICENSE} agreement|cdla) permissive",
    ),
    (
        "ogl-uk",
        TAG,
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("ogl-canada", NAME, "canada", f"open government {_LICENSE}(?: –)? canada"),
    ("ogl", NAME, "license licence", f"open government {_LICENSE}"),
    ("etalab", NAME, "ouverte", "licence ouverte"),
    ("dl-de", NAME, "datenlizenz", "datenlizenz deutschland"),
)

_WEAK_COPYLEFT = _build_rules(
    "weak-copyleft",
    ("lgpl-3.0", TAG, "lgpl", f"(?:{_SPDX}|{_GNU_SITE}|{_OSI_SITE}) lgpl 3 0"),
    ("lgpl-3.0", TEXT, "lesser", f"lesser {_GPL} {_BY_FSF} version 3"),
    ("lgpl-3.0", NAME, "lesser", f"(?:gnu )?lesser {_GPL}(?: lgpl)? {_V}3(?: 0)?"),
    ("lgpl-3.0", SHORT, "lgpl lgpl3 lgplv3", f"lgpl(?: {_V}|v)?3(?: 0)?"),
    ("lgpl-2.1", TAG, "lgpl", f"(?:{_SPDX}|{_GNU_SITE}|{_OSI_SITE}) lgpl 2 1"),
    ("lgpl-2.1", TEXT, "lesser", f"lesser {_GPL} {_BY_FSF} version 2 1"),
    ("lgpl-2.1", NAME, "lesser", f"(?:gnu )?lesser {_GPL}(?: lgpl)? {_V}2 1"),
    ("lgpl-2.1", SHORT, "lgpl lgpl2 lgplv2", f"lgpl(?: {_V}|v)?2 1"),
    ("lgpl-2.0", TAG, "lgpl", f"(?:{_SPDX}|{_GNU_SITE}) lgpl 2 0"),
    ("lgpl-2.0", TEXT, "library", f"library {_GPL} {_BY_FSF} version 2"),
    ("lgpl-2.0", NAME, "library", f"(?:gnu )?library {_GPL}(?: {_V}2(?: 0)?)?"),
    ("lgpl", TAG, "lgpl", f"{_GNU_SITE} lgpl"),
    (
        "lgpl",
        NAME,
        "lesser",
        f"(?:gnu )?lesser(?: gnu)?(?: general)? public {_LICENSE}",
    ),
    ("lgpl", SHORT, "lgpl", "lgpl"),
    ("mpl-2.0", TAG, "mpl", f"(?:{_SPDX}|mozilla org(?: en us)?|{_OSI_SITE}) mpl 2 0"),
    ("mpl-2.0", TEXT, "mpl", "if a copy of the mpl was not distributed with this file"),
    ("mpl-2.0", NAME, "mozilla", f"mozilla public {_LICENSE} {_V}2(?: 0)?"),
    ("mpl-2.0", SHORT, "mpl mpl2 mplv2", f"mpl(?: {_V}|v)?2(?: 0)?"),
    ("mpl-1.1", TAG, "mpl", f"(?:{_SPDX}|mozilla org) mpl 1 1"),
    ("mpl-1.1", NAME, "mozilla", f"mozilla public {_LICENSE} {_V}1 1"),
    ("mpl-1.1", SHORT, "mpl", f"mpl {_V}1 1"),
    ("mpl", NAME, "mozilla", f"mozilla public {_LICENSE}"),
    ("npl", NAME, "netscape", f"netscape public {_LICENSE}"),
    ("epl-2.0", TAG, "epl", f"(?:{_SPDX}|eclipse org legal) epl 2 0"),
    ("epl-2.0", NAME, "eclipse", f"eclipse public {_LICENSE} {_V}2 0"),
    ("epl-1.0", TAG, "epl", f"{_SPDX} epl 1 0|eclipse org legal epl v10"),
    ("epl-1.0", NAME, "eclipse", f"eclipse public {_LICENSE} {_V}1 0"),
    ("epl", NAME, "eclipse", f"eclipse public {_LICENSE}"),
    ("cddl", TAG, "cddl", f"{_SPDX} cddl 1 [01]"),
    ("cddl", NAME, "distribution", f"common development and distribution {_LICENSE}"),
    ("cddl", SHORT, "cddl", f"cddl (?:{_V}1 [01]|header|{_LICENSE})"),
    ("cpl-1.0", NAME, "license licence", f"common public {_LICENSE}"),
    ("ipl-1.0", NAME, "ibm", f"ibm public {_LICENSE}"),
    ("apsl", NAME, "apple", f"apple public source {_LICENSE}"),
    ("ms-rl", NAME, "reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ("erlpl-1.1", NAME, "erlang", f"erlang public {_LICENSE}"),
    ("lppl", NAME, "latex", f"latex project public {_LICENSE}"),
    ("cecill-c", NAME, "cecill", "cecill c"),
    ("wxwindows", NAME, "wxwindows", f"wxwindows(?: library)? {_LICENSE}"),
    ("ofl-1.1", TAG, "ofl", f"{_SPDX} ofl 1 1"),
    ("ofl-1.1", NAME, "font", f"open font {_LICENSE} {_V}1 1"),
    ("ofl", NAME, "font", f"open font {_LICENSE}"),
    ("classpath-exception", NAME, "classpath", "classpath exception"),
    ("gcc-exception", NAME, "gcc", "gcc runtime library exception"),
)

# The full name of the GPL, excluding the Lesser, Library and Affero variants.
_PLAIN_GPL = f"(?<!lesser )(?<!library )(?<!affero ){_GPL}"

_COPYLEFT = _build_rules(
    "copyleft",
    ("gpl-3.0-or-later", TAG, "gpl", f"{_SPDX} gpl 3 0 or later"),
    (
        "gpl-3.0-or-later",
        TEXT,
        "foundation",
        f"{_PLAIN_GPL} {_BY_FSF} version 3(?: of the license)? {_OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        NAME,
        "license licence",
        f"{_PLAIN_GPL} {_V}3(?: 0)? {_OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        SHORT,
        "gpl gpl3 gplv3",
        f"gpl(?: {_V}|v)?3(?: 0)? {_OR_LATER}",
    ),
    ("gpl-3.0", TAG, "gpl", f"(?:{_SPDX}|{_GNU_SITE}|{_OSI_SITE}) gpl 3 0"),
    ("gpl-3.0", TEXT, "foundation", f"{_PLAIN_GPL} {_BY_FSF} version 3"),
    (
        "gpl-3.0",
        TEXT,
        "copyleft",
        "gnu general public license is a free copyleft license for software",
    ),
    ("gpl-3.0", NAME, "license licence", f"{_PLAIN_GPL}(?: gpl)? {_V}3(?: 0)?"),
    ("gpl-3.0", NAME, "gnu", f"version 3 of the gnu {_GPL}"),
    ("gpl-3.0", SHORT, "gpl gpl3 gplv3", f"gpl(?: {_V}|v)?3(?: 0)?"),
    ("gpl-2.0-or-later", TAG, "gpl", f"{_SPDX} gpl 2 0 or later"),
    (
        "gpl-2.0-or-later",
        TEXT,
        "foundation",
        f"{_PLAIN_GPL} {_BY_FSF} version 2(?: of the license)? {_OR_LATER}",
    ),
    (
        "gpl-2.0-or-later",
        NAME,
        "license licence",
        f"{_PLAIN_GPL} {_V}2(?: 0)? {_OR_LATER}",
    ),
    (
        "gpl-2.0-or-later",
        SHORT,
        "gpl gpl2 gplv2",
        f"gpl(?: {_V}|v)?2(?: 0)? {_OR_LATER}",
    ),
    ("gpl-2.0", TAG, "gpl", f"(?:{_SPDX}|{_GNU_SITE}|{_OSI_SITE}) gpl 2 0"),
    ("gpl-2.0", TEXT, "foundation", f"{_PLAIN_GPL} {_BY_FSF} version 2"),
    ("gpl-2.0", NAME, "license licence", f"{_PLAIN_GPL}(?: gpl)? {_V}2(?: 0)?"),
    ("gpl-2.0", NAME, "gnu", f"version 2 of the gnu {_GPL}"),
    ("gpl-2.0", SHORT, "gpl gpl2 gplv2", f"gpl(?: {_V}|v)?2(?: 0)?"),
    ("gpl-1.0", TAG, "gpl", f"(?:{_SPDX}|{_GNU_SITE}) gpl 1 0"),
    ("gpl-1.0", NAME, "license licence", f"{_PLAIN_GPL} (?:version |v |v)1(?: 0)?"),
    ("gpl", TAG, "gpl", f"(?:{_GNU_SITE}|gnu org copyleft) gpl"),
    ("gpl", NAME, "license", "general public license"),
    ("gpl", NAME, "licence gnu", f"general public licence|gnu public {_LICENSE}"),
    ("gpl", NAME, "publique", "licence publique générale gnu"),
    ("gpl", NAME, "licencia", "licencia pública general(?: de)? gnu"),
    ("gpl", HINT, "gpl", f"(?:gnu|{_UNDER}|{_LICENSE}) gpl|gpl {_LICENSE}d?"),
    ("agpl-3.0", TAG, "agpl", f"(?:{_SPDX}|{_GNU_SITE}|{_OSI_SITE}) agpl 3 0"),
    ("agpl-3.0", TEXT, "affero", f"affero {_GPL} {_BY_FSF} version 3"),
    ("agpl-3.0", NAME, "affero", f"(?:gnu )?affero {_GPL}(?: agpl)? {_V}3(?: 0)?"),
    ("agpl-3.0", SHORT, "agpl agpl3 agplv3", f"agpl(?: {_V}|v)?3(?: 0)?"),
    ("agpl", NAME, "affero", f"(?:gnu )?affero(?: gnu)? (?:{_GPL}|gpl)"),
    ("agpl", SHORT, "agpl", "agpl"),
    ("gfdl-1.3", TAG, "gfdl fdl", f"(?:{_SPDX} gfdl|{_GNU_SITE} fdl) 1 3"),
    ("gfdl-1.3", NAME, "documentation", f"free documentation {_LICENSE} {_V}1 3"),
    ("gfdl-1.2", NAME, "documentation", f"free documentation {_LICENSE} {_V}1 2"),
    (
        "gfdl",
        TEXT,
        "invariant",
        "with no invariant sections(?: with)? no front cover texts",
    ),
    ("gfdl", NAME, "documentation", f"free documentation {_LICENSE}"),
    ("gfdl", SHORT, "gfdl fdl", "gfdl|gnu fdl"),
    ("eupl-1.2", TAG, "eupl", f"{_SPDX} eupl 1 2"),
    (
        "eupl-1.2",
        NAME,
        "union eupl",
        f"(?:european union public {_LICENSE}|eupl) {_V}1 2",
    ),
    (
        "eupl-1.1",
        NAME,
        "union eupl",
        f"(?:european union public {_LICENSE}|eupl) {_V}1 1",
    ),
    ("eupl", NAME, "union", f"european union public {_LICENSE}"),
    ("eupl", SHORT, "eupl", "eupl"),
    ("osl-3.0", TAG, "osl", f"(?:{_SPDX}|{_OSI_SITE}) osl 3 0"),
    ("osl", NAME, "license licence", f"open software {_LICENSE}"),
    (
        "cecill",
        SHORT,
        "cecill",
        f"cecill (?:{_V}2(?: [01])?|{_LICENSE})|licence cecill",
    ),
    ("cpal-1.0", NAME, "attribution", f"common public attribution {_LICENSE}"),
    ("rpl", NAME, "reciprocal", f"reciprocal public {_LICENSE}"),
    ("qpl-1.0", NAME, "q", f"q public {_LICENSE}"),
    ("sleepycat", NAME, "sleepycat", f"sleepycat(?: public)? {_LICENSE}"),
    ("cern-ohl", NAME, "cern", f"cern (?:ohl|open hardware {_LICENSE})"),
    ("lal", NAME, "license licence", f"free art {_LICENSE}|licence art libre"),
    ("odbl-1.0", TAG, "odbl", f"{_SPDX} odbl 1 0|opendatacommons org licenses odbl"),
    ("odbl-1.0", NAME, "database", f"open database {_LICENSE}"),
    ("odbl-1.0", SHORT, "odbl", "odbl"),
    (
        "cdla-sharing",
        NAME,
        "sharing",
        f"(?:community data {_LICENSE} agreement|cdla) sharing",
    ),
    (
        "cc-by-sa-4.0",
        TAG,
        "spdx creativecommons",
        f"(?:{_SPDX} cc|{_CC_SITE}) by sa 4 0",
    ),
    ("cc-by-sa-4.0", NAME, "attribution", f"{_CC} {_SA}(?: {_LICENSE})? {_V}4 0"),
    ("cc-by-sa-4.0", SHORT, "cc", "cc by sa 4 0"),
    (
        "cc-by-sa-3.0",
        TAG,
        "spdx creativecommons",
        f"(?:{_SPDX} cc|{_CC_SITE}) by sa 3 0",
    ),
    ("cc-by-sa-3.0", NAME, "attribution", f"{_CC} {_SA}(?: {_LICENSE})? {_V}3 0"),
    ("cc-by-sa-3.0", SHORT, "cc", "cc by sa 3 0"),
    ("cc-by-sa", TAG, "creativecommons", f"{_CC_SITE} by sa"),
    ("cc-by-sa", NAME, "attribution", f"{_CC} {_SA}"),
    (
        "cc-by-sa",
        NAME,
        "namensnennung",
        "(?:creative commons )?namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-sa",
        NAME,
        "partage",
        "(?:creative commons )?attribution partage dans les mêmes conditions",
    ),
    ("cc-by-sa", SHORT, "cc", "cc by sa"),
)

_RESTRICTED = _build_rules(
    "restricted",
    ("cc-by-nc-4.0", TAG, "nc", f"(?:{_SPDX} cc|{_CC_SITE}) by nc 4 0"),
    ("cc-by-nc-4.0", NAME, "attribution", f"{_CC} {_NC}(?: {_LICENSE})? {_V}4 0"),
    ("cc-by-nc-4.0", SHORT, "nc", "cc by nc 4 0"),
    ("cc-by-nc-3.0", TAG, "nc", f"(?:{_SPDX} cc|{_CC_SITE}) by nc 3 0"),
    ("cc-by-nc-3.0", NAME, "attribution", f"{_CC} {_NC}(?: {_LICENSE})? {_V}3 0"),
    ("cc-by-nc-3.0", SHORT, "nc", "cc by nc 3 0"),
    ("cc-by-nc", TAG, "nc", f"{_CC_SITE} by nc"),
    ("cc-by-nc", NAME, "attribution", f"{_CC} {_NC}"),
    (
        "cc-by-nc",
        NAME,
        "namensnennung",
        "(?:creative commons )?namensnennung nicht ?kommerziell",
    ),
    (
        "cc-by-nc",
        NAME,
        "commerciale",
        "(?:creative commons )?attribution pas d[ ’]utilisation commerciale",
    ),
    ("cc-by-nc", SHORT, "nc", "cc by nc"),
    ("cc-by-nc-sa-4.0", TAG, "nc", f"(?:{_SPDX} cc|{_CC_SITE}) by nc sa 4 0"),
    (
        "cc-by-nc-sa-4.0",
        NAME,
        "attribution",
        f"{_CC} {_NC} {_SA}(?: {_LICENSE})? {_V}4 0",
    ),
    ("cc-by-nc-sa-4.0", SHORT, "nc", "cc by nc sa 4 0"),
    ("cc-by-nc-sa", TAG, "nc", f"{_CC_SITE} by nc sa"),
    ("cc-by-nc-sa", NAME, "attribution", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc-sa", SHORT, "nc", "cc by nc sa"),
    ("cc-by-nc-nd-4.0", TAG, "nd", f"(?:{_SPDX} cc|{_CC_SITE}) by nc nd 4 0"),
    (
        "cc-by-nc-nd-4.0",
        NAME,
        "attribution",
        f"{_CC} {_NC} {_ND}(?: {_LICENSE})? {_V}4 0",
    ),
    ("cc-by-nc-nd-4.0", SHORT, "nd", "cc by nc nd 4 0"),
    ("cc-by-nc-nd", TAG, "nd", f"{_CC_SITE} by nc nd"),
    ("cc-by-nc-nd", NAME, "attribution", f"{_CC} {_NC} {_ND}"),
    ("cc-by-nc-nd", SHORT, "nd", "cc by nc nd"),
    ("cc-by-nd-4.0", TAG, "nd", f"(?:{_SPDX} cc|{_CC_SITE}) by nd 4 0"),
    ("cc-by-nd-4.0", NAME, "attribution", f"{_CC} {_ND}(?: {_LICENSE})? {_V}4 0"),
    ("cc-by-nd-4.0", SHORT, "nd", "cc by nd 4 0"),
    ("cc-by-nd", TAG, "nd", f"{_CC_SITE} by nd"),
    ("cc-by-nd", NAME, "attribution", f"{_CC} {_ND}"),
    ("cc-by-nd", SHORT, "nd", "cc by nd"),
    ("busl-1.1", TAG, "busl", f"{_SPDX} busl 1 1"),
    ("busl-1.1", NAME, "license licence", f"business source {_LICENSE}"),
    ("sspl-1.0", TAG, "sspl", f"{_SPDX} sspl 1 0"),
    ("sspl-1.0", NAME, "server", f"server side public {_LICENSE}"),
    ("elastic-2.0", NAME, "elastic", f"elastic {_LICENSE} {_V}2(?: 0)?"),
    ("elastic", NAME, "elastic", f"elastic {_LICENSE}"),
    ("fsl", NAME, "functional", f"functional source {_LICENSE}"),
    (
        "commons-clause",
        NAME,
        "commons",
        f"commons clause(?: {_LICENSE})? (?:condition|restriction)",
    ),
    ("polyform-noncommercial", NAME, "polyform", f"polyform {_NC}"),
    (
        "polyform",
        NAME,
        "polyform",
        "polyform (?:strict|shield|perimeter|small business|free trial|internal use)",
    ),
    ("prosperity", NAME, "prosperity", f"prosperity public {_LICENSE}"),
    ("hippocratic", NAME, "hippocratic", f"hippocratic {_LICENSE}"),
    ("aladdin", NAME, "aladdin", f"aladdin free public {_LICENSE}"),
    ("openrail", NAME, "openrail rail", "openrail|open rail m"),
    ("json", TEXT, "evil", "the software shall be used for good not evil"),
    (
        "non-commercial",
        SHORT,
        "commercial noncommercial",
        f"for(?: personal(?: and)?)? {_NC} (?:use|purposes) only",
    ),
    (
        "non-commercial",
        SHORT,
        "commercial",
        "(?:not|never) be used for(?: any)? commercial (?:purposes?|gain)",
    ),
    (
        "non-commercial",
        SHORT,
        "commercial",
        "commercial use is(?: strictly)? (?:prohibited|forbidden|not permitted)",
    ),
    (
        "research-only",
        HINT,
        "purposes",
        "for (?:academic|research|educational)(?: research)? purposes only",
    ),
    ("personal-use", HINT, "personal", "for(?: your)? personal use only"),
    (
        "no-ai-training",
        TEXT,
        "train training",
        "not be used (?:to train|for training) (?:ai|artificial intelligence)",
    ),
    (
        "no-ai-training",
        TEXT,
        "mining",
        "rights(?: are reserved)?(?: including those)? for text and data mining",
    ),
    ("no-ai-training", SHORT, "noai noimageai", "robots(?: content)? no(?:image)?ai"),
    ("no-ai-training", SHORT, "tdm", "tdm reservation(?: content)? 1"),
)

_PROPRIETARY = _build_rules(
    "proprietary",
    ("all-rights-reserved", NAME, "reserved", "all rights(?: are)? reserved"),
    ("all-rights-reserved", NAME, "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", NAME, "droits", "tous droits r[eéÉ]serv[eéÉ]s"),
    (
        "all-rights-reserved",
        NAME,
        "derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("all-rights-reserved", NAME, "diritti", "tutti i diritti(?: sono)? riservati"),
    ("all-rights-reserved", NAME, "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", NAME, "voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", NAME, "wszelkie", "wszelkie prawa zastrzeżone"),
    ("all-rights-reserved", NAME, "защищены", "[вВ]се права защищены"),
    ("no-reproduction", TEXT, "reproduced", "no part of this [^ ]+ may be reproduced"),
    (
        "no-reproduction",
        TEXT,
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "no-reproduction",
        SHORT,
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction)(?: [^ ]+){0,9}? prohibited",
    ),
    (
        "no-reproduction",
        SHORT,
        "reproduced",
        "not be reproduced(?: [^ ]+){0,12}? written (?:permission|consent)",
    ),
    ("proprietary", TAG, "licenseref", f"{_SPDX} licenseref proprietary"),
    (
        "proprietary",
        NAME,
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", TEXT, "sold", "is licen[cs]ed not sold"),
    ("proprietary", TEXT, "materials", "licensed materials property of"),
    ("eula", NAME, "agreement", f"end user {_LICENSE} agreement"),
)

_INCONCLUSIVE = _build_rules(
    None,
    ("other-license", HINT, "spdx", f"{_SPDX} [^ ]+"),
    (
        "other-license",
        HINT,
        "license licence",
        f"{_UNDER}(?: [^ ]+){{1,5}}?(?<! the)(?<! this) {_LICENSE}",
    ),
    ("dual-license", HINT, "dual", f"dual {_LICENSE}d?"),
    (
        "license-file",
        HINT,
        "license licence copying",
        f"(?:see|in)(?: the)? (?:{_LICENSE}|copying)(?: txt| md)? file",
    ),
    ("creative-commons", HINT, "commons", f"creative commons(?: {_LICENSE})?"),
    ("creative-commons", HINT, "reserved", "some rights reserved"),
    ("copyright", HINT, "copyright ©", "(?:copyright(?: c| ©)?|©) (?:19|20)[0-9][0-9]"),
)

RULES = tuple(
    _DENIALS
    + _PUBLIC_DOMAIN
    + _PERMISSIVE
    + _WEAK_COPYLEFT
    + _COPYLEFT
    + _RESTRICTED
    + _PROPRIETARY
    + _INCONCLUSIVE
)
