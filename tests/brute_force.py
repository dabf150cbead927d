"""Brute-force reference implementations used to verify the operators."""

import re
from collections import Counter, defaultdict
from functools import cache
from html.parser import HTMLParser
from urllib.parse import unquote

from leadloom.functions import emails
from leadloom.operators.crawl import CONTACT_PATHS
from leadloom.queries.trial import SUFFIXES


def root_domain(raw):
    labels = (
        re.match(r"(?:https?://)?([^/:]*)", raw.strip().lower())[1]
        .removeprefix("www.")
        .split(".")
    )
    return ".".join(labels[-3 if ".".join(labels[-2:]) in SUFFIXES else -2 :])


@cache
def name_key(name):
    return " ".join(sorted(set(name.lower().split())))


@cache
def _token_and_char_sets(name):
    char_counts = Counter(name_key(name))
    return frozenset(name_key(name).split()), frozenset(
        f"{char}{n}" for char in char_counts for n in range(char_counts[char])
    )


def _ratio(a, b):
    row = [0] * (len(b) + 1)
    for char_a in a:
        prev_row, row = row, [0]
        for j, char_b in enumerate(b):
            row.append(
                prev_row[j] + 1 if char_a == char_b else max(prev_row[j + 1], row[-1])
            )
    return 200 * row[-1] / (len(a) + len(b))


def name_score(a, b):
    tokens_a = set(name_key(a).split())
    tokens_b = set(name_key(b).split())
    if not tokens_a or not tokens_b:
        return 0.0
    shared_tokens = sorted(tokens_a & tokens_b)
    shared_text, text_a, text_b = (
        " ".join(shared_tokens + sorted(rest))
        for rest in ((), tokens_a - tokens_b, tokens_b - tokens_a)
    )
    return max(
        _ratio(text_a, text_b), _ratio(shared_text, text_a), _ratio(shared_text, text_b)
    )


def is_similar(a, b, threshold=90):
    """Return whether the name score meets the threshold, skipping pairs with too little token and character overlap."""
    (tokens_a, chars_a), (tokens_b, chars_b) = _token_and_char_sets(
        a
    ), _token_and_char_sets(b)
    shared_length = len(" ".join(tokens_a & tokens_b))
    lengths = (len(chars_a), len(chars_b))
    passes_token_filter = 200 * shared_length >= threshold * (
        shared_length + min(lengths)
    )
    return (
        passes_token_filter or 200 * len(chars_a & chars_b) >= threshold * sum(lengths)
    ) and name_score(a, b) >= threshold


def decide_admissions(known_leads, requests, threshold=90):
    """Yield a decision for each ``(name, domain)`` request, checked in order against known ``(name, domain)`` leads."""
    known_leads = list(known_leads)
    for name, domain in requests:
        if any(
            lead_domain != domain and is_similar(name, lead_name, threshold)
            for lead_name, lead_domain in known_leads
        ):
            yield "similar_name"
        elif any(lead_domain == domain for _, lead_domain in known_leads):
            yield "known_domain"
        else:
            known_leads.append((name, domain))
            yield "admitted"


def find_blocking_leads(leads, requests):
    """For each ``(name, domain)`` request, yield None if admitted, else the reason and the blocking lead's id and name."""
    known_leads = sorted(
        (row["id"], row["company_name"], row["domain"]) for row in leads
    )
    similar_leads = defaultdict(list)
    compared_counts = Counter()
    for name, domain in requests:
        similar_leads[name] += [
            lead
            for lead in known_leads[compared_counts[name] :]
            if is_similar(name, lead[1])
        ]
        compared_counts[name] = len(known_leads)
        name_matches = (
            ("similar_name", id, lead_name)
            for id, lead_name, lead_domain in similar_leads[name]
            if lead_domain != domain
        )
        domain_matches = (
            ("known_domain", id, lead_name)
            for id, lead_name, lead_domain in known_leads
            if lead_domain == domain
        )
        blocker = next(name_matches, None) or next(domain_matches, None)
        if blocker is None:
            known_leads.append(
                (known_leads[-1][0] + 1 if known_leads else 1, name, domain)
            )
        yield blocker


def admitted(known_leads, requests, threshold=90):
    """Yield whether each request is admitted. Faster than ``decide_admissions`` when many domains repeat."""
    names = [name for name, _ in known_leads]
    domains = {domain for _, domain in known_leads}
    for name, domain in requests:
        is_new = domain not in domains and not any(
            is_similar(name, lead_name, threshold) for lead_name in names
        )
        if is_new:
            names.append(name)
            domains.add(domain)
        yield is_new


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


class _EmailParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.unseen, self.found = [], set()

    def handle_starttag(self, tag, attrs):
        href = dict(attrs).get("href") or ""
        if tag in ("script", "style", "template"):
            self.unseen.append(tag)
        elif tag == "a" and not self.unseen and href.startswith("mailto:"):
            recipient = re.sub(r"(?s)mailto:|\?.*", "", href).strip()
            self.found.update(re.findall(rf"\A{emails.EMAIL_PATTERN}\Z", recipient))

    def handle_endtag(self, tag):
        if tag in self.unseen:
            self.unseen.remove(tag)

    def handle_data(self, data):
        if not self.unseen and "@" in data:
            self.found.update(re.findall(emails.EMAIL_PATTERN, data))


def extract_page_emails(html):
    parser = _EmailParser()
    parser.feed(html or "")
    parser.close()
    return sorted({address.lower() for address in parser.found})


def tier(address):
    mailboxes_by_tier = {
        0: emails.ROLE_MAILBOXES,
        1: emails.GENERIC_MAILBOXES,
        3: emails.LAST_RESORT_MAILBOXES,
    }
    return next(
        (
            rank
            for rank, mailboxes in mailboxes_by_tier.items()
            if address.partition("@")[0] in mailboxes
        ),
        2,
    )


def parse_robots_rules(body):
    groups = [([], [])]
    for line in re.split(r"\r\n|\r|\n", body or ""):
        field, colon, value = (
            part.strip() for part in line.partition("#")[0].partition(":")
        )
        field = field.lower() if colon else ""
        if line == "" or (field == "user-agent" and groups[-1][1]):
            groups.append(([], []))
        agents, directives = groups[-1]
        if field == "user-agent":
            agents.append(value.lower())
        elif agents and field in ("allow", "disallow", "crawl-delay", "request-rate"):
            directives.append((field, value))
    specific_groups = [
        lines
        for agents, lines in groups
        if lines and "*" not in agents and any(a in "mozilla" for a in agents)
    ]
    lines = (
        specific_groups
        + [lines for agents, lines in groups if lines and "*" in agents]
        + [[]]
    )[0]
    return [
        (unquote(value), field == "allow" or not value)
        for field, value in lines
        if field.endswith("allow")
    ]


class Crawl:
    """Replay a crawl page by page, using the latest response for each URL."""

    def __init__(self, fetches):
        self.latest = {
            f["url"]: f
            for f in sorted(fetches, key=lambda f: (f["fetched_at"], f["fetch_id"]))
        }
        self.pages = {
            url: f["body"] or ""
            for url, f in self.latest.items()
            if f["status_code"] == 200
        }

    def visits(self, domain, http_fallback=False):
        """Yield ``path_rank``, ``url``, ``allowed`` and ranked ``emails`` (empty if disallowed) for each contact path."""

        def build_url(path):
            use_http = (
                http_fallback
                and self.latest.get(f"https://{domain}{path}", {}).get("error") == "ssl"
            )
            return f"{'http' if use_http else 'https'}://{domain}{path}"

        rules = parse_robots_rules(self.pages.get(build_url("/robots.txt")))
        for rank, path in enumerate(CONTACT_PATHS, 1):
            allowed = next(
                (allows for prefix, allows in rules if path.startswith(prefix)), True
            )
            ranked_emails = (
                sorted(extract_page_emails(self.pages.get(build_url(path))), key=tier)
                if allowed
                else []
            )
            yield dict(
                path_rank=rank,
                url=build_url(path),
                allowed=allowed,
                emails=ranked_emails,
            )

    def first_find(self, domain, http_fallback=False):
        hits = (
            visit for visit in self.visits(domain, http_fallback) if visit["emails"]
        )
        return next(
            (
                dict(path_rank=hit["path_rank"], url=hit["url"], email=hit["emails"][0])
                for hit in hits
            ),
            None,
        )
