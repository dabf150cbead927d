"""Main-text extraction by wrapper induction.

Pages from the same host are incrementally aligned with a *wrapper* using simple tree matching (Yang, 1991), and
unmatched nodes are inserted (Zhai and Liu, 2005). Each *slot* in the wrapper groups the nodes at one layout position
across all pages. Slots whose text is constant, or rotates among a few values, are classified as template. Comments
and teasers also vary, so the article is taken to be the variable text around the headline. Unambiguous semantic
markup is trusted. A name or heading that could also be a topic only excludes content structured like comments or
links. If an article is too short to detect, it is extracted from the slot that holds the article on other pages.

Every page is used for induction. Large hosts are split into bounded cohorts to distribute alignment across tasks.
Template detection still uses host-level statistics: slots are keyed by paths that are stable across cohorts, and page
counts per path and text are aggregated over all cohorts. Large hosts are parsed twice, to count and to extract.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import dropwhile, pairwise
from statistics import mode

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.dom import HEADINGS, PROSE_TAGS, TEXT, Node, parse_all
from leadloom.operators.joins import lookup_join
from leadloom.runtime import stage

COHORT_PAGES = 64
COHORT_BYTES = 8 << 20
# Minimum fraction and count of a host's distinct same-layout pages that must share a slot's text for it to be constant.
CONSTANT_SHARE, CONSTANT_PAGES = 0.8, 3
# A slot is template if more than this fraction of its text recurs in the same slot on other pages.
RECURRING_SHARE = 0.7
# Fraction of pages that must vote for a slot as the article container. Pages without a headline get half a vote.
CONTAINER_SHARE = 0.25

# Number of child pairs at which vectorized matching becomes faster than the equivalent loop.
_ARRAY_PAIRS = 100
_SIGNATURE_LENGTH = 40
# Variable paragraphs required for a headline's block to count as the article rather than just a byline or lead.
_MIN_PARAGRAPHS = 2
# Fraction of the page's variable text required without a headline, and the weight multiplier for declared articles.
_BODY_SHARE, _DECLARED_WEIGHT = 0.8, 8
# Prefer an earlier block over the largest one if it has at least this fraction of the largest one's variable text.
_COMPETING_BLOCK_SHARE = 0.3
# Headings that may start a trailing section, and the subset that never titles an article's own final section.
_TRAILING_SECTION_PATTERN = re.compile(
    r"\W*(?:\d+ |no |reader |user )?(?:comments?|repl(?:y|ies)|responses|leave a \w+|related \w+s)[\W\d]*",
    re.I,
)
_COMMENT_HEADING_PATTERN = re.compile(
    r"\W*(?:\d+ |no |reader |user |comments|leave a (?:comment|reply)|.*\(\d+\))", re.I
)
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
)
_PAGE_STATS_SCHEMA = "host string, cohort long, page long, headlined boolean, passage long, text long, size long, paths array<long>"


@dataclass(eq=False)
class Slot:
    """A position in a layout. ``nodes`` holds the DOM nodes at that position, for one page or all pages of a wrapper."""

    tag: str
    name: str
    nodes: list[Node]
    children: list["Slot"]

    def walk(self) -> Iterator["Slot"]:
        yield self
        for child in self.children:
            yield from child.walk()

    @property
    def is_thread(self) -> bool:
        """Whether most records in this slot have a byline, as in a comment thread."""
        if not any(
            sum(map(_has_byline, node.children)) > 1
            for node in self.nodes
            if len(node.children) > 1
        ):
            return False
        records = [
            child
            for node in self.nodes
            for child in node.children
            if child.tag not in HEADINGS
        ]
        return sum(map(_has_byline, records)) > RECURRING_SHARE * len(records)


@dataclass(frozen=True)
class HostCounts:
    """Path and text frequencies across a host's distinct pages.

    ``pages`` holds page counts keyed by ``path``, and by ``path ^ text`` for a specific text at that path. Counts of
    one may be omitted. ``templates`` holds the paths dominated by a few recurring text values.
    """

    pages: Counter
    templates: set[int]


def extract_main_text(pages: DataFrame, cohort_pages: int = COHORT_PAGES) -> DataFrame:
    """Return ``page_id``, ``url``, ``host`` and ``blocks`` (the article's text runs in document order) for each row.

    Null or empty ``html`` yields no blocks. Pages without a host are grouped together. A host with only one distinct
    page has no constant text, so extraction relies on markup and prose alone. Ties resolve to the earlier region.
    Duplicate rows are preserved, and the result does not depend on partitioning. Pages are processed in full
    regardless of length or depth, extra columns are ignored, and empty input produces empty output.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATTERN, 1))
    host_pages = pages.select(
        "page_id",
        F.col("url").cast("string"),
        host.alias("host"),
        F.col("html").cast("string"),
    )
    cohorts_needed = F.greatest(
        F.count("*") / cohort_pages, F.sum(F.octet_length("html")) / COHORT_BYTES
    )
    large_hosts = stage(
        host_pages.groupBy("host")
        .agg(F.ceil(cohorts_needed).alias("cohorts"))
        .filter("cohorts > 1")
    )
    cohort = F.pmod(
        F.xxhash64("page_id", "url", "html"), F.coalesce("cohorts", F.lit(1))
    )
    with_cohort = lookup_join(host_pages, large_hosts, "host").select(
        *host_pages.columns, "cohorts", cohort.alias("cohort")
    )

    def compute_cohort_stats(key: tuple, page_table: pa.Table) -> pa.Table:
        distinct_sources = sorted(set(page_table["html"].fill_null("").to_pylist()))
        rows = list(Wrapper(parse_all(distinct_sources), key[0].as_py()).tally())
        types = (
            pa.int64(),
            pa.bool_(),
            pa.int64(),
            pa.int64(),
            pa.int64(),
            pa.list_(pa.int64()),
        )
        columns = [
            pa.array([row[index] for row in rows], dtype)
            for index, dtype in enumerate(types)
        ]
        names = [column.split()[0] for column in _PAGE_STATS_SCHEMA.split(",")]
        return pa.table(
            [*(pa.repeat(value, len(rows)) for value in key), *columns], names
        )

    def extract_cohort(
        key: tuple, page_table: pa.Table, count_table: pa.Table
    ) -> pa.Table:
        sources = page_table["html"].fill_null("").to_pylist()
        distinct_sources = sorted(set(sources))
        wrapper = Wrapper(parse_all(distinct_sources), key[0].as_py())
        if page_table["cohorts"][0].is_valid:
            page_counts = Counter(
                dict(
                    zip(
                        count_table["key"].to_pylist(), count_table["pages"].to_pylist()
                    )
                )
            )
            counts = HostCounts(
                page_counts,
                set(count_table["key"].filter(count_table["is_template"]).to_pylist()),
            )
        else:
            counts = _aggregate_counts_in_memory(list(wrapper.tally()))
        blocks_by_source = dict(
            zip(distinct_sources, _Extraction(wrapper, counts).articles())
        )
        blocks = pa.array(
            [blocks_by_source[source] for source in sources], pa.list_(pa.string())
        )
        return page_table.select(["page_id", "url", "host"]).append_column(
            "blocks", blocks
        )

    large_host_pages = with_cohort.filter("cohorts > 1").select(
        "host", "cohort", "html"
    )
    page_stats = stage(
        large_host_pages.groupBy("host", "cohort").applyInArrow(
            compute_cohort_stats, _PAGE_STATS_SCHEMA
        ),
        release_shuffles=True,
    )
    grouped_counts = _aggregate_counts_across_cohorts(page_stats).groupBy(
        "host", "cohort"
    )
    schema = f"{host_pages.drop('html').schema.toDDL()}, blocks array<string>"
    return (
        with_cohort.groupBy("host", "cohort")
        .cogroup(grouped_counts)
        .applyInArrow(extract_cohort, schema)
    )


def extract_articles(sources: list[str]) -> list[list[str]]:
    """Induce a wrapper from all pages of one host and use it to extract each page's article."""
    wrapper = Wrapper(parse_all(sources))
    return _Extraction(
        wrapper, _aggregate_counts_in_memory(list(wrapper.tally()))
    ).articles()


def _aggregate_counts_in_memory(page_stats: list[tuple]) -> HostCounts:
    """Aggregate a host's page statistics, excluding near-duplicates that would make article text look constant.

    A page is a near-duplicate if earlier pages with the same headlines contain most of its text, or nearly all of
    it for a page without headlines.
    """
    first_pages, novelty = {}, Counter()
    for page, has_headline, passage_hash, _, size, _ in page_stats:
        novelty[page] += (
            size * (1 if has_headline else 4)
            if first_pages.setdefault(passage_hash, page) == page
            else -size
        )
    value_counts = Counter(
        (path, text_hash, size)
        for page, _, _, text_hash, size, paths in page_stats
        if novelty[page] >= 0
        for path in paths
    )
    page_counts = Counter()
    total_size = Counter()
    recurring_size = Counter()
    for (path, text_hash, size), count in value_counts.items():
        page_counts[path ^ text_hash] = count
        total_size[path] += size * count
        recurring_size[path] += size * count * (count > 1)
    return HostCounts(
        page_counts,
        {
            path
            for path in total_size
            if recurring_size[path] > RECURRING_SHARE * total_size[path]
        },
    )


def _aggregate_counts_across_cohorts(page_stats: DataFrame) -> DataFrame:
    """Distributed version of ``_aggregate_counts_in_memory``. Each cohort gets counts for its own paths and texts."""
    page = F.struct("cohort", "page")
    passages = (
        page_stats.filter("size > 0")
        .groupBy("passage")
        .agg(F.min(page).alias("first"), F.count("*").alias("pages"))
    )
    repeated_passages = stage(
        passages.filter("pages > 1").drop("pages"), release_shuffles=True
    )
    novelty = F.when(page > F.col("first"), -F.col("size")).otherwise(
        F.expr("size * if(headlined, 1, 4)")
    )
    page_stats = page_stats.withColumn("page_key", F.xxhash64("host", page))
    page_scores = (
        lookup_join(page_stats, repeated_passages, "passage")
        .groupBy("page_key")
        .agg(F.sum(novelty).alias("novelty"))
    )
    duplicate_pages = stage(
        page_scores.filter("novelty < 0").select("page_key"), release_shuffles=True
    )

    path_texts = lookup_join(
        page_stats, duplicate_pages, "page_key", "left_anti"
    ).withColumn("path", F.explode("paths"))
    value_counts = path_texts.groupBy("path", "text", "size").agg(
        F.count("*").alias("pages")
    )
    value_counts = stage(value_counts, release_shuffles=True)
    is_template = F.expr(
        "sum(if(pages > 1, size * pages, 0))"
    ) > RECURRING_SHARE * F.expr("sum(size * pages)")
    path_counts = value_counts.groupBy("path").agg(
        F.max("pages").alias("pages"), is_template
    )
    text_counts = value_counts.filter("size > 0").selectExpr(
        "path ^ text AS key", "pages", "false AS is_template"
    )
    shared_counts = stage(
        text_counts.union(path_counts).filter("pages > 1"), release_shuffles=True
    )

    cohort_keys = page_stats.withColumn("path", F.explode("paths")).selectExpr(
        "host", "cohort", "path ^ text AS key"
    )
    return stage(
        lookup_join(cohort_keys, shared_counts, "key", "inner").distinct(),
        release_shuffles=True,
    )


def simple_tree_match(left: Slot, right: Slot) -> tuple[int, list]:
    """Return the weight of the best order-preserving tree match and its ``(i, j, child_matches)`` child pairs.

    Nodes match if their tags are equal, and count double if their names are also equal.
    """
    if left.tag != right.tag:
        return 0, []
    if not left.children or not right.children:
        return 1 + (left.name == right.name), []
    match_children = (
        _match_iterative
        if len(left.children) * len(right.children) < _ARRAY_PAIRS
        else _match_vectorized
    )
    weight, matches = match_children(left.children, right.children)
    return weight + 1 + (left.name == right.name), matches


class Wrapper:
    """The merged layout of a set of pages from one ``host``, with the nodes assigned to each slot.

    Each node has two ``paths`` that identify its position across cohorts. The *named* path uses the page's own node
    names, which distinguishes layouts. The *aligned* path follows the slots, which tolerates names that vary between
    pages. Both number unnamed blocks by their most common ordinal, regardless of preceding optional blocks.
    Text in repeated blocks also has ``positions``, indexed from both ends, each mapped to the path it refines.
    """

    def __init__(self, trees: Iterable[Node], host: str = ""):
        root, self.ordinals = Slot("body", "", [], []), {}
        for tree in trees:
            layout = _build_slot([tree], _assign_shape_ids(tree), self.ordinals)
            _merge_slots(root, layout, simple_tree_match(root, layout)[1])
        self.host = _hash_text(host)
        self.slot_of = {node: slot for slot in root.walk() for node in slot.nodes}
        thread_candidates = (
            container
            for slot in root.walk()
            if slot.is_thread
            for container in slot.nodes
        )
        threads = {
            container
            for container in thread_candidates
            if any(map(_has_byline, container.children))
        }
        self.runs = {tree: self._without_threads(tree, threads) for tree in root.nodes}
        self.texts = {
            run: _hash_text(run.text) for runs in self.runs.values() for run in runs
        }
        self.paths = dict.fromkeys(
            root.nodes,
            (_hash_text("named", self.host), _hash_text("aligned", self.host)),
        )
        for slot in root.walk():
            self._trace_children(slot)
        self._holding = {node for run in self.texts for node in run.ancestors()}
        self.positions = {
            run: positions
            for tree in root.nodes
            for run, positions in self._positions(tree, "", "")
        }

    def tally(self) -> Iterator[tuple]:
        """Yield ``(page, headlined, passage, text, size, paths)`` for each distinct text on each page.

        ``text`` is the text hash, and ``passage`` combines it with a hash of the page's headlines. An extra row per
        page, with text and size 0, lists all paths that contain text.
        """
        for page, runs in enumerate(filter(None, self.runs.values())):
            headlines = "\n".join(
                run.text for run in runs if run.parent.tag in ("h1", "h2")
            )
            headline_hash = _hash_text(f"\n{headlines}", self.host)
            paths_by_text = defaultdict(set)
            for run in runs:
                paths = *self.paths[run], *self.positions.get(run, ())
                paths_by_text[self.texts[run], len(run.text)].update(paths)
                paths_by_text[0, 0].update(paths, self.paths[_find_layout_block(run)])
            for (text_hash, size), paths in paths_by_text.items():
                yield page, bool(
                    headlines
                ), headline_hash ^ text_hash, text_hash, size, list(paths)

    def _trace_children(self, parent: Slot) -> None:
        """Assign paths to the children of ``parent``. On a collision, the most frequently used slot keeps the path."""
        segment_counts = Counter()

        def extend_path(parent_path: int, name: str, nodes: list[Node]) -> int:
            segment = f"{nodes[0].tag} {mode(map(self.ordinals.get, nodes))} {name}"
            segment_counts[parent_path, segment] += 1
            return _hash_text(
                f"{segment_counts[parent_path, segment]} {segment}", parent_path
            )

        for slot in sorted(
            parent.children, key=lambda slot: -len({node.parent for node in slot.nodes})
        ):
            name_groups = defaultdict(list)
            for node in slot.nodes:
                name_groups[self.paths[node.parent][0], node.name].append(node)
            [(common_name, count)] = Counter(
                node.name for node in slot.nodes
            ).most_common(1)
            aligned_path = extend_path(
                self.paths[parent.nodes[0]][1],
                common_name if 2 * count > len(slot.nodes) else "*",
                slot.nodes,
            )
            for (parent_path, name), nodes in name_groups.items():
                named_path = (
                    _hash_text(f"{slot.tag} {name}", parent_path)
                    if _is_record(nodes[0])
                    else extend_path(parent_path, name, nodes)
                )
                self.paths.update(dict.fromkeys(nodes, (named_path, aligned_path)))

    def _positions(
        self, node: Node, forward: str, backward: str
    ) -> Iterator[tuple[Node, dict[int, int]]]:
        if forward and node in self.texts:
            yield node, {
                _hash_text(offsets, path): path
                for offsets in (forward, backward)
                for path in self.paths[node]
            }
        sibling_groups = defaultdict(list)
        for child in node.children:
            sibling_groups[child if _is_record(child) else self.slot_of[child]].append(
                child
            )
        for siblings in sibling_groups.values():
            for index, child in enumerate(siblings):
                if child in self._holding:
                    start_offset, end_offset = (
                        (f"+{index}", str(index - len(siblings)))
                        if len(siblings) > 1
                        else ("", "")
                    )
                    yield from self._positions(
                        child, forward + start_offset, backward + end_offset
                    )

    def _without_threads(self, tree: Node, threads: set[Node]) -> list[Node]:
        """Return the candidate runs outside comment threads, or all candidates if none would remain."""
        runs = list(_iter_candidate_runs(tree, _prose_length(tree.walk())))
        if not threads:
            return runs
        threads = threads - {
            node for run in runs if run.parent.tag == "h1" for node in run.ancestors()
        }
        return [run for run in runs if threads.isdisjoint(run.ancestors())] or runs


class _Extraction:
    """Extracts articles from a wrapper's pages using host-level counts."""

    def __init__(self, wrapper: Wrapper, counts: HostCounts):
        self.wrapper = wrapper
        self.slot_of = wrapper.slot_of
        self.counts = counts
        self.inserts = set(filter(self._is_insert, wrapper.positions))
        self.rotating = self.inserts.union(filter(self._rotates, wrapper.texts))
        self.constant = set()
        self.readings = {
            tree: self._reading(tree, runs)
            for tree, runs in wrapper.runs.items()
            if runs
        }
        self.usual_holders = self._usual_holders()

    def articles(self) -> list[list[str]]:
        return [self.article(tree) for tree in self.wrapper.runs]

    def article(self, tree: Node) -> list[str]:
        """Return the variable text in the page's article container.

        Data tables are kept intact. A heading is kept with its section's text even if it appears in every article.
        """
        if tree not in self.readings:
            return []
        page = self.readings[tree]
        candidates = page.runs_in(page.holder(self.usual_holders))
        body = max(candidates, key=page.weights.get)
        link_lists = _find_link_lists(candidates)
        selected = {
            run
            for run in candidates
            if not self._is_template(run, body)
            and _find_enclosing_list(run) not in link_lists
        }
        tables = set(map(_find_enclosing_table, selected)) - {
            None,
            *body.ancestors(),
            *(page.headline or body).ancestors(),
        }
        selected.update(
            run for run in candidates if tables and _find_enclosing_table(run) in tables
        )
        for run, next_run in pairwise(
            dropwhile(lambda run: run not in selected, candidates)
        ):
            if (
                run not in selected
                and next_run in selected
                and _is_heading_of(run, next_run)
            ):
                selected.add(run)
        return [run.text for run in candidates if run in selected]

    def _reading(self, tree: Node, runs: list[Node]) -> "_Reading":
        lengths = {run: self._varying_length(run) for run in runs}
        body = _find_layout_block(max(lengths, key=lengths.get))
        self.constant.update(run for run in runs if self._is_constant(run, body))
        return _Reading(
            lengths,
            _find_headline(
                [run for run in runs if run not in self.constant], tree.name
            ),
        )

    def _usual_holders(self) -> set[Node]:
        """Return the nodes of slots that commonly contain a full article, excluding slots that repeat under a parent."""
        votes = Counter()
        for page in self.readings.values():
            container = page.holder(set())
            if page.paragraphs[container] >= _MIN_PARAGRAPHS:
                votes[self.slot_of[container]] += 1 if page.headline else 0.5
        candidates = (
            slot.nodes
            for slot, count in votes.items()
            if count >= max(2, CONTAINER_SHARE * len(self.readings))
        )
        return {
            node
            for nodes in candidates
            if len({member.parent for member in nodes}) == len(nodes)
            for node in nodes
        }

    def _recurrences(self, run: Node) -> list[int]:
        """Return the page counts for a run's text at its named and aligned paths."""
        return [
            self.counts.pages.get(path ^ self.wrapper.texts[run], 1)
            for path in self.wrapper.paths[run]
        ]

    def _rotates(self, run: Node) -> bool:
        """Return whether a run's slot is template. Aligning with another layout's template is not enough for unique text."""
        (named_path, aligned_path), templates = (
            self.wrapper.paths[run],
            self.counts.templates,
        )
        if self.counts.pages[named_path] < CONSTANT_PAGES:
            return aligned_path in templates
        return named_path in templates or (
            aligned_path in templates and self._recurrences(run)[1] > 1
        )

    def _is_insert(self, run: Node) -> bool:
        """Return whether a run's position among repeated blocks exists on nearly all pages and holds template text."""
        page_counts = self.counts.pages
        templates = self.counts.templates
        return any(
            position in templates
            and page_counts[position] >= CONSTANT_SHARE * page_counts[path]
            for position, path in self.wrapper.positions[run].items()
        )

    def _is_constant(self, run: Node, body: Node) -> bool:
        """Return whether a run's text is constant, relative to the larger page count of its layout block and ``body``."""
        paths = self.wrapper.paths
        page_counts = self.counts.pages
        return any(
            count
            >= CONSTANT_SHARE
            * max(
                page_counts[paths[_find_layout_block(run)][path_index]],
                page_counts[paths[body][path_index]],
            )
            for path_index, count in enumerate(self._recurrences(run))
            if count >= CONSTANT_PAGES
        )

    def _varying_length(self, run: Node) -> float:
        return (len(run.text) - run.linked) / max(
            *self._recurrences(run), 3 * (run in self.rotating)
        ) ** 2

    def _is_template(self, run: Node, body: Node) -> bool:
        """Return whether a run is template. Articles may share paragraphs, so prose near ``body`` counts only if constant."""
        slot, tag = self.slot_of[run], run.parent.tag
        in_body_slot = slot is self.slot_of[body] and (
            run not in self.inserts or body in self.inserts
        )
        is_near_body = in_body_slot or (
            tag in PROSE_TAGS and _find_layout_block(run) is _find_layout_block(body)
        )
        is_rotating = run in self.rotating and not is_near_body and tag not in HEADINGS
        return is_rotating or run in self.constant


class _Reading:
    """Per-subtree statistics for one page: variable text ``weights`` and counts of ``paragraphs`` after the headline."""

    def __init__(self, lengths: dict[Node, float], headline: Node | None):
        self.runs, self.headline = list(lengths), headline
        self.weights = Counter()
        self.paragraphs = Counter()
        self.regions = Counter()
        for run, length in lengths.items():
            ancestors = list(run.ancestors())
            for node in ancestors:
                self.weights[node] = self.weights.get(node, 0) + length
            self.regions[_find_layout_block(run)] += length * (
                _DECLARED_WEIGHT if _is_in_declared_article(run) else 1
            )
            if run is headline:
                self.paragraphs.clear()
            elif length > _SIGNATURE_LENGTH:
                self.paragraphs.update(ancestors)

    def holder(self, common_containers: set[Node]) -> Node:
        """Find the article container by walking up from the headline, or else the highest-weighted region.

        Prefer an enclosing ``article``, then the nearest main block, common container or block with enough text.
        """
        start = self.headline or max(
            self.regions,
            key=lambda r: (
                not common_containers.isdisjoint(r.ancestors()),
                self.regions[r],
            ),
        )
        *ancestors, root = start.ancestors()

        def has_enough_text(node: Node) -> bool:
            if self.headline:
                return self.paragraphs[node] >= _MIN_PARAGRAPHS
            return self.weights[node] > _BODY_SHARE * self.weights[root]

        fallback = next(
            (
                node
                for node in ancestors
                if node.main or node in common_containers or has_enough_text(node)
            ),
            root,
        )
        return next((node for node in ancestors if node.tag == "article"), fallback)

    def runs_in(self, container: Node) -> list[Node]:
        """Return the runs in ``container``, limited to its leading parts unless a headline or markup delimits it."""
        runs, headline = self.runs, self.headline
        container_runs = [run for run in runs if container in run.ancestors()]
        is_delimited = (
            headline
            and container.parent
            and (
                container.main or runs[0] is headline or len(container_runs) < len(runs)
            )
        )
        if is_delimited or container.tag == "article":
            return container_runs
        container_runs = (
            container_runs[container_runs.index(headline) :]
            if headline
            else container_runs
        )
        parts = _select_leading_parts(
            container,
            [run for run in container_runs if run is not headline],
            self.weights,
            self.paragraphs,
        )
        return [
            run
            for run in container_runs
            if run is headline or not parts.isdisjoint(run.ancestors())
        ]


def _match_iterative(
    left_slots: list[Slot], right_slots: list[Slot]
) -> tuple[int, list]:
    row = [(0, [])] * (len(right_slots) + 1)
    for i, left in enumerate(left_slots):
        prev_row, row = row, [(0, [])]
        for j, right in enumerate(right_slots):
            weight, child_matches = simple_tree_match(left, right)
            best_skip = prev_row[j + 1] if prev_row[j + 1][0] >= row[j][0] else row[j]
            total = prev_row[j][0] + weight
            row.append(
                (total, [*prev_row[j][1], (i, j, child_matches)])
                if total > best_skip[0]
                else best_skip
            )
    return row[-1]


def _match_vectorized(
    left_slots: list[Slot], right_slots: list[Slot]
) -> tuple[int, list]:
    """Row-vectorized version of ``_match_iterative``. Slots that differ only in their root name are scored once."""
    (unique_left, left_indices), (unique_right, right_indices) = _deduplicate_slots(
        left_slots, "left"
    ), _deduplicate_slots(right_slots, "right")
    weights = [
        np.array([simple_tree_match(left, right)[0] for right in unique_right])
        for left in unique_left
    ]
    indices_by_key = defaultdict(list)
    for j, right in enumerate(right_slots):
        indices_by_key[right.tag, right.name].append(j)
    indices_by_key = {key: np.array(indices) for key, indices in indices_by_key.items()}

    row = np.zeros(len(right_slots) + 1, int)
    traceback_bits = []
    for left, left_index in zip(left_slots, left_indices):
        prev_row = row
        totals = row[:-1] + weights[left_index][right_indices]
        totals[indices_by_key.get((left.tag, left.name), [])] += 1
        row = np.maximum.accumulate(np.maximum(prev_row, np.append(0, totals)))
        traceback_bits.append(
            np.packbits(
                [row[1:] > prev_row[1:], row[1:] > row[:-1]], axis=1, bitorder="little"
            )
        )

    matches = []
    i = len(left_slots) - 1
    j = len(right_slots) - 1
    while i >= 0 and j >= 0:
        needs_left, needs_right = traceback_bits[i][:, j // 8] >> j % 8 & 1
        if not needs_left:
            i -= 1
        elif not needs_right:
            j -= 1
        else:
            matches.append((i, j, simple_tree_match(left_slots[i], right_slots[j])[1]))
            i, j = i - 1, j - 1
    return int(row[-1]), matches[::-1]


def _deduplicate_slots(slots: list[Slot], name: str) -> tuple[list[Slot], np.ndarray]:
    """Return the distinct slot trees with their roots renamed to ``name``, and each input slot's index among them."""

    def get_structure_key(slot: Slot) -> tuple:
        return slot.tag, *[
            (child.name, get_structure_key(child)) for child in slot.children
        ]

    unique_slots: dict[tuple, tuple[int, Slot]] = {}
    indices = [
        unique_slots.setdefault(get_structure_key(slot), (len(unique_slots), slot))[0]
        for slot in slots
    ]
    return [
        Slot(slot.tag, name, [], slot.children) for _, slot in unique_slots.values()
    ], np.array(indices)


def _assign_shape_ids(tree: Node) -> dict[Node, int]:
    """Assign the same ID to nodes with the same tag, name and set of child shapes, ignoring order and repetition."""
    shape_ids, ids_by_key = {}, {}
    for node in reversed(list(tree.walk())):
        child_shapes = (
            frozenset(map(shape_ids.get, node.children)) if node.children else None
        )
        shape_ids[node] = ids_by_key.setdefault(
            (node.tag, node.name, child_shapes), len(ids_by_key)
        )
    return shape_ids


def _build_slot(
    nodes: list[Node], shape_ids: dict[Node, int], ordinals: dict[Node, int]
) -> Slot:
    """Build the slot tree for ``nodes``, grouping paragraphs, list items and other records by tag and name.

    Unnamed layout blocks are grouped only when consecutive and of the same shape, with the group index recorded in
    ``ordinals``. Nodes with different tags or names are never grouped.
    """
    child_groups: dict[tuple, list[Node]] = defaultdict(list)
    for node in nodes:
        last_ordinal, prev_shape = {}, None
        for child in node.children:
            key = child.tag, child.name
            last_ordinal[key] = (
                last_ordinal[key]
                + (shape_ids[child] != prev_shape and not _is_record(child))
                if key in last_ordinal
                else 0
            )
            child_groups[*key, last_ordinal[key]].append(child)
            ordinals[child], prev_shape = last_ordinal[key], shape_ids[child]
    children = [
        _build_slot(group, shape_ids, ordinals) for group in child_groups.values()
    ]
    return Slot(nodes[0].tag, nodes[0].name, nodes, children)


def _is_record(node: Node) -> bool:
    return bool(node.name) or node.tag in PROSE_TAGS or node.tag in (TEXT, "tr")


def _hash_text(text: str, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(text.encode(errors="surrogatepass"), seed) >> 1


def _merge_slots(target: Slot, source: Slot, matches: list) -> None:
    """Merge ``source`` into ``target`` using ``matches``, inserting unmatched children in their relative order."""
    target.nodes += source.nodes
    merged, next_i, next_j = [], 0, 0
    for i, j, child_matches in matches:
        _merge_slots(target.children[i], source.children[j], child_matches)
        merged += [
            *target.children[next_i:i],
            *source.children[next_j:j],
            target.children[i],
        ]
        next_i, next_j = i + 1, j + 1
    target.children = [*merged, *target.children[next_i:], *source.children[next_j:]]


def _prose_length(nodes: Iterable[Node]) -> int:
    return sum([len(node.text) - node.linked for node in nodes])


def _iter_candidate_runs(node: Node, page_length: int) -> Iterator[Node]:
    """Yield text runs outside boilerplate markup. Keep headings in nested headers, which may belong to the article."""
    trailing_sections = (
        _find_trailing_sections(node.children) if len(node.children) > 1 else ()
    )
    for child in node.children:
        if child in trailing_sections:
            continue
        if child.tag == TEXT:
            yield child
        elif not _is_boilerplate(child) or _wraps_article(child, page_length):
            yield from _iter_candidate_runs(child, page_length)
        elif "header" in (child.tag, *child.name.split()) and node.parent:
            yield from (
                run
                for run in child.walk()
                if run.tag == TEXT and run.parent.tag in HEADINGS
            )


def _is_boilerplate(node: Node) -> bool:
    return node.furniture or (node.suspect and _is_mostly_boilerplate([node]))


def _find_trailing_sections(siblings: list[Node]) -> set[Node]:
    """Return the nodes of comment and link sections, each ending before the next heading of equal or higher rank."""
    section_nodes = set()
    section_ends = dict.fromkeys(HEADINGS, len(siblings))
    for start in reversed(
        [index for index, node in enumerate(siblings) if node.tag in HEADINGS]
    ):
        tag, title = siblings[start].tag, "".join(
            run.text for run in siblings[start].children
        )
        if tag != "h1" and _TRAILING_SECTION_PATTERN.fullmatch(title):
            is_last = (
                section_ends[tag] == len(siblings)
                or siblings[section_ends[tag]] in section_nodes
            )
            if (
                is_last and _COMMENT_HEADING_PATTERN.match(title)
            ) or _is_mostly_boilerplate(siblings[start + 1 : section_ends[tag]]):
                section_nodes.update(siblings[start : section_ends[tag]])
        section_ends.update((rank, start) for rank in HEADINGS if rank >= tag)
    return section_nodes


def _is_mostly_boilerplate(blocks: list[Node]) -> bool:
    """Return whether at least half the text in ``blocks`` is in links, boilerplate or records with a byline."""
    content_score, stack = 0, list(blocks)
    while stack:
        node = stack.pop()
        if node.furniture or _has_byline(node):
            content_score -= sum(len(descendant.text) for descendant in node.walk())
        else:
            content_score += len(node.text) - 2 * node.linked * (
                node.parent.tag != "th"
            )
            stack += node.children
    return content_score <= 0


def _wraps_article(node: Node, page_length: int) -> bool:
    """Return whether a block contains the article despite its name, e.g. a page-wide form or an unclosed menu."""
    subtree = list(node.walk())
    tags = {descendant.tag for descendant in subtree}
    if any(descendant.main for descendant in subtree) or (
        node.tag == "article" and "h1" in tags
    ):
        return True
    if 2 * _prose_length(subtree) <= page_length:
        return False
    *_, root = node.ancestors()
    if node.tag == "header" and "article" not in tags and node is not root.children[-1]:
        return False
    has_prose = any(
        len(descendant.text) > _SIGNATURE_LENGTH
        and descendant.parent.tag not in HEADINGS
        for descendant in subtree
    )
    return {"h1", "p"} <= tags or (has_prose and _contains_all_landmarks(node, root))


def _contains_all_landmarks(node: Node, root: Node) -> bool:
    """Return whether a block contains all article landmarks, including a title heading or the page's only article."""

    def is_title(candidate: Node) -> bool:
        return (
            candidate.tag == TEXT
            and candidate.parent.tag in HEADINGS
            and candidate.text in root.name
        )

    landmarks = [
        candidate
        for candidate in root.walk()
        if candidate.main or candidate.tag == "article" or is_title(candidate)
    ]
    is_only_article = (
        len(landmarks) == 1 and node.tag != "aside" and "comment" not in node.name
    )
    return (any(map(is_title, landmarks)) or is_only_article) and set(landmarks) <= set(
        node.walk()
    )


def _find_layout_block(run: Node) -> Node:
    """Return the nearest ancestor that is not a prose element."""
    node = run.parent
    while node.tag in PROSE_TAGS:
        node = node.parent
    return node


def _is_in_declared_article(node: Node) -> bool:
    while node and not node.main and node.tag != "article":
        node = node.parent
    return node is not None


def _find_headline(runs: list[Node], title: str) -> Node | None:
    """Return an ``h1`` or a heading found in ``title``, ranked by article markup, title match length, then order."""
    headings = [
        run
        for run in runs
        if run.parent.tag == "h1" or (run.parent.tag in HEADINGS and run.text in title)
    ]
    return max(
        headings,
        key=lambda run: (
            _is_in_declared_article(run),
            len(run.text) * (run.text in title),
        ),
        default=None,
    )


def _select_leading_parts(
    container: Node, runs: list[Node], weights: Counter, paragraphs: Counter
) -> set[Node]:
    """Select the container's direct prose and first substantial multi-paragraph group, since articles precede comments."""
    groups: dict[tuple | None, set[Node]] = defaultdict(set)
    for child in (
        node for run in runs for node in run.ancestors() if node.parent is container
    ):
        groups[
            (
                None
                if child.tag in PROSE_TAGS or child.tag == TEXT
                else (child.tag, child.name)
            )
        ].add(child)
    group_weights = {
        key: sum(weights[child] for child in children)
        for key, children in groups.items()
    }
    largest_key = max(group_weights, key=group_weights.get, default=None)
    candidate_keys = (
        key
        for key in groups
        if _COMPETING_BLOCK_SHARE * group_weights[largest_key] <= group_weights[key]
    )
    leading_key = next(
        (
            key
            for key in candidate_keys
            if sum(paragraphs[p] for p in groups[key]) >= _MIN_PARAGRAPHS
        ),
        largest_key,
    )
    return groups[leading_key] | groups[None]


def _has_byline(node: Node) -> bool:
    """Return whether a record starts with a short line, such as an author and date, followed by prose."""
    if node.tag not in ("div", "article", "li") or len(node.children) < 2:
        return False
    first, second = node.children[:2]
    if second.tag not in ("p", "div", TEXT) or (first.tag, first.name) == (
        second.tag,
        second.name,
    ):
        return False
    subtree = list(first.walk())
    is_title = any(descendant.tag in ("h1", "h2", "h3") for descendant in subtree)
    return (
        not is_title
        and 0 < sum(len(descendant.text) for descendant in subtree) <= _SIGNATURE_LENGTH
    )


def _is_heading_of(run: Node, next_run: Node) -> bool:
    heading, tag = run.parent, next_run.parent.tag
    has_higher_rank = heading.tag in HEADINGS and (
        tag not in HEADINGS or tag > heading.tag
    )
    return has_higher_rank and heading.parent in next_run.ancestors()


def _find_enclosing_list(run: Node) -> Node:
    """Return the list containing a run, falling back to its layout block."""
    node = run.parent
    while node.tag in PROSE_TAGS and node.tag not in ("ul", "ol"):
        node = node.parent
    return node


def _find_enclosing_table(run: Node) -> Node | None:
    node = run
    while node and node.tag != "table":
        node = node.parent
    return node


def _find_link_lists(runs: list[Node]) -> set[Node]:
    """Return the lists and blocks with high link density, or an empty set if all of them qualify."""
    content_scores: dict[Node, float] = defaultdict(float)
    for run in runs:
        content_scores[_find_enclosing_list(run)] += 0.7 * len(run.text) - run.linked
    link_lists = {node for node, score in content_scores.items() if score < 0}
    return link_lists if len(link_lists) < len(content_scores) else set()
