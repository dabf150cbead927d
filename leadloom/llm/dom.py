"""Parse HTML into a tree of blocks, flattening inline markup and handling malformed HTML as browsers do."""

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

TEXT = "#text"
# A block whose subtree is taller than this is unwrapped if an ancestor has the same tag and flags.
MAX_TREE_HEIGHT = 80

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level tags, split into prose and page layout.
PROSE_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary ul".split()
)
_LAYOUT_TAGS = frozenset(
    "article center details div fieldset hgroup main section table tbody td tfoot th thead tr".split()
)
# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts breadcrumb breadcrumbs comment commentlist comments disqus footer
    masthead nav navbar pager pagination popup sidebar signup sponsored toolbar topbar""".split()
)
# These can also be topics, as in "market-share". They indicate boilerplate only if any other words in the name are
# also from this set or are UI component words.
_AMBIGUOUS_BOILERPLATE_WORDS = frozenset(
    """advertising banner consent cookie cookies copyright gdpr header menu modal navigation newsletter notice promo
    related replies reply responses share sharing social sponsor subscribe""".split()
)
_UI_COMPONENT_WORDS = frozenset(
    """area article articles bar block body bottom box btn button buttons container content entry form global icon icons
    inner item items js left link links list main mobile outer page panel post posts primary reader right secondary
    section site slot sticky stories tools top unit user widget wrap wrapper""".split()
)
# Exact matches only: page builders put longer names containing these words on every paragraph.
_BOILERPLATE_NAMES = frozenset("widget widget-area widgets".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TABLE_PARTS = frozenset("caption tbody td tfoot th thead tr".split())
_BLOCK_TAGS = PROSE_TAGS | _LAYOUT_TAGS | _BOILERPLATE_TAGS
_UNTRACKED_TAGS = _VOID_TAGS | {"html", "head", "body"}
# For elements with optional end tags: start tag -> (tags it implicitly closes, ancestors that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
          |(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
          |[!?/][^>]*+>?)""",
    re.S | re.X,
)
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.I) for tag in _RAW_TEXT_TAGS}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)\s*+(?:=\s*+(?:"([^"]*+)|'([^']*+)|(\S*+)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_LONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# An element's (name, is_boilerplate, is_main, maybe_boilerplate), or None if it is hidden.
_TagInfo = tuple[str, bool, bool, bool] | None


@dataclass(eq=False, slots=True)
class Node:
    """A block element, or a text node whose ``text`` has ``linked`` characters inside links.

    ``name`` holds the words from the element's class, id and other names, or the page title for the root.
    ``furniture`` and ``main`` indicate that the markup identifies it as boilerplate or main content, respectively.
    ``suspect`` indicates a name that could denote either boilerplate or a topic.
    """

    tag: str
    parent: "Node | None" = None
    name: str = ""
    furniture: bool = False
    main: bool = False
    suspect: bool = False
    text: str = ""
    linked: int = 0
    children: list["Node"] = field(default_factory=list)

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            if node.children:
                stack += node.children[::-1]

    def ancestors(self) -> Iterator["Node"]:
        """Yield this node and its ancestors, innermost first."""
        node = self
        while node:
            yield node
            node = node.parent


def parse(page: str) -> Node:
    """Parse ``page`` into a tree of visible blocks in linear time, decoding entities and collapsing whitespace."""
    return _parse(page, {})


def parse_all(pages: Iterable[str]) -> Iterator[Node]:
    """Parse each page with a shared tag classification cache, since pages from one host repeat their start tags."""
    tag_cache: dict[tuple[str, str], _TagInfo] = {}
    return (_parse(page, tag_cache) for page in pages)


def _parse(page: str, tag_cache: dict[tuple[str, str], _TagInfo]) -> Node:
    builder, position = _TreeBuilder(tag_cache), 0
    while markup := _MARKUP.search(page, position):
        start, end = markup.span()
        if position < start:
            builder.text(page[position:start])
        closing, tag, attributes = markup.groups()
        position, tag = end, tag and tag.lower()
        if closing:
            builder.end(tag)
        elif tag in _RAW_END and not builder.depths["svg"]:
            position = _RAW_END[tag].search(page, position).start()
            if tag == "title" and not builder.root.name:
                builder.root.name = _collapse_whitespace(
                    _decode_entities(page[end:position])
                )
        elif tag:
            builder.start(tag, attributes)
    builder.text(page[position:])
    builder.end_run()
    if builder.deepest > MAX_TREE_HEIGHT:
        _limit_tree_depth(builder.root)
    return builder.root


def _limit_tree_depth(root: Node) -> None:
    """Limit the deep nesting caused by unclosed tags, preserving the block types that enclose each text node."""
    heights = {}
    for node in reversed(list(root.walk())):
        heights[node] = 1 + max(map(heights.get, node.children), default=0)
    stack = [(root, None, frozenset())]
    while stack:
        node, parent, ancestor_types = stack.pop()
        block_type = (
            node.tag if node.tag in _BLOCK_TAGS else "",
            node.furniture,
            node.main,
        )
        if heights[node] <= MAX_TREE_HEIGHT or block_type not in ancestor_types:
            node.parent, parent, ancestor_types = (
                parent,
                node,
                ancestor_types | {block_type},
            )
            if node.parent:
                node.parent.children.append(node)
        if heights[node] > MAX_TREE_HEIGHT:
            stack += (
                (child, parent, ancestor_types) for child in reversed(node.children)
            )
            node.children = []


class _TreeBuilder:
    """Builds the block tree from start tag, end tag and text events.

    ``tags`` is the stack of open elements. ``blocks`` holds the block that receives each one's text, or None if it
    is hidden. ``depths`` maps each tag to its positions in ``tags``, so closing an element never scans the stack.
    """

    def __init__(self, tag_cache: dict[tuple[str, str], _TagInfo]) -> None:
        self.marks = tag_cache
        self.root = Node("body")
        self.tags: list[str] = [""]
        self.blocks: list[Node | None] = [self.root]
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.deepest = 0
        self.run: list[str] = []
        self.run_block = self.root
        self.linked = 0

    def text(self, raw: str) -> None:
        if raw and (block := self.blocks[-1]):
            self.run.append(_decode_entities(raw))
            self.run_block = block
            if self.depths["a"]:
                self.linked += len(self.run[-1])

    def end_run(self) -> None:
        if text := _collapse_whitespace("".join(self.run)):
            self.run_block.children.append(
                Node(
                    TEXT, self.run_block, text=text, linked=min(self.linked, len(text))
                )
            )
        self.run, self.linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _UNTRACKED_TAGS or (
            tag in _NON_TEXT_TAGS and attributes.endswith("/")
        ):
            if tag in ("br", "hr"):
                self.text(" ")
            return
        if tag in _BLOCK_TAGS and self.depths["p"]:
            self._close({"p"}, _NON_TEXT_TAGS)
        if tag in _IMPLICIT_CLOSE_RULES:
            self._close(*_IMPLICIT_CLOSE_RULES[tag])
        parent = self.blocks[-1]
        block = self._element(tag, attributes, parent) if parent else None
        if block and block is not parent:
            if self.run:
                self.end_run()
            parent.children.append(block)
        depth = len(self.tags)
        self.depths[tag].append(depth)
        if depth > self.deepest:
            self.deepest = depth
        self.tags.append(tag)
        self.blocks.append(block)

    def end(self, tag: str) -> None:
        if self.tags[-1] == tag:
            return self._close_innermost()
        # An inline end tag cannot close a block that was opened inside it.
        boundary_tags = (
            () if tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS else _BLOCK_TAGS
        )
        if not self._close(
            HEADINGS if tag in HEADINGS else {tag}, boundary_tags
        ) and tag in ("p", "br"):
            self.text(" ")

    def _element(self, tag: str, attributes: str, parent: Node) -> Node | None:
        """Return the block that receives an element's text: a new node, ``parent`` if inline, or None if hidden."""
        cache_key = tag, attributes
        if cache_key not in self.marks:
            self.marks[cache_key] = _classify_tag(tag, attributes)
        if (tag_info := self.marks[cache_key]) is None:
            return None
        name, is_boilerplate, is_main, maybe_boilerplate = tag_info
        # In syntax-highlighted code, a span named "comment" is content rather than boilerplate.
        if tag in _BLOCK_TAGS or (is_boilerplate and parent.tag != "pre"):
            return Node(tag, parent, name, is_boilerplate, is_main, maybe_boilerplate)
        return parent

    def _close(self, wanted, boundary_tags) -> bool:
        if self.tags[-1] not in wanted:
            depth = self._innermost(wanted)
            if not depth or depth < self._innermost(boundary_tags):
                return False
            while len(self.tags) > depth + 1:
                self.depths[self.tags.pop()].pop()
                self.blocks.pop()
        self._close_innermost()
        return True

    def _close_innermost(self) -> None:
        self.depths[self.tags.pop()].pop()
        self.blocks.pop()
        if self.run and self.blocks[-1] and self.blocks[-1] is not self.run_block:
            self.end_run()

    def _innermost(self, tags) -> int:
        max_depth = 0
        for tag in tags:
            if (depths := self.depths.get(tag)) and depths[-1] > max_depth:
                max_depth = depths[-1]
        return max_depth


def _decode_entities(raw: str) -> str:
    return html.unescape(_LONG_NUMBER.sub(r"&#\1", raw)) if "&" in raw else raw


def _collapse_whitespace(text: str) -> str:
    """Trim and collapse whitespace. Space is the only printable whitespace, so most texts can skip the split."""
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _classify_tag(tag: str, attributes: str) -> _TagInfo:
    if tag in _NON_TEXT_TAGS:
        return None
    attr_map = {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(attributes))
    }
    if (
        "hidden" in attr_map
        or attr_map.get("aria-hidden") == "true"
        or _INVISIBLE.search(attr_map.get("style", ""))
    ):
        return None
    role, all_words = attr_map.get("role"), []
    is_boilerplate = tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES
    maybe_boilerplate = False
    for name, is_class in _get_element_names(tag, attr_map):
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        all_words += words
        if name in _BOILERPLATE_NAMES or not (
            _BOILERPLATE_WORDS.isdisjoint(words)
            and _AMBIGUOUS_BOILERPLATE_WORDS.isdisjoint(words)
        ):
            is_boilerplate = is_boilerplate or _is_explicit_boilerplate(
                tag, set(words), is_class
            )
            maybe_boilerplate = True
    return (
        " ".join(all_words),
        is_boilerplate,
        "main" in (tag, role) or attr_map.get("itemprop") == "articleBody",
        maybe_boilerplate,
    )


def _is_explicit_boilerplate(tag: str, words: set[str], is_class: bool) -> bool:
    """Check whether a name clearly indicates boilerplate. Table elements are exempt, being named after their data."""
    if tag in _TABLE_PARTS:
        return False
    has_topic = bool(
        words - _BOILERPLATE_WORDS - _AMBIGUOUS_BOILERPLATE_WORDS - _UI_COMPONENT_WORDS
    )
    if words & _BOILERPLATE_WORDS:
        return is_class or not has_topic
    # A section's id often repeats its heading, and an inline element is part of a sentence.
    return (
        not has_topic
        and (is_class or tag != "section")
        and (tag in _BLOCK_TAGS or "-" in tag)
    )


def _get_element_names(tag: str, attr_map: dict[str, str]) -> list[tuple[str, bool]]:
    """Return an element's names as ``(name, is_class)`` pairs.

    ``is_class`` is true for classes, ``itemprop`` values and custom tags, and false for ids and short ARIA labels.
    Heading ids and longer labels are skipped because they repeat content. Names such as "has-sidebar" or
    "tag-cookies" are skipped because they describe a block's context or topic rather than its role.
    """
    names = [
        (name, True)
        for name in f"{attr_map.get('class', '')} {attr_map.get('itemprop', '')}".split()
    ]
    if tag not in HEADINGS:
        names += [(name, False) for name in attr_map.get("id", "").split()]
    if "-" in tag:
        names.append((tag, True))
    if (
        tag in _LAYOUT_TAGS
        and len((label := attr_map.get("aria-label", "")).split()) <= 2
    ):
        names.append((label, False))
    return [
        name
        for name in names
        if not name[0].startswith(("has-", "with-", "no-", "tag-", "category-"))
    ]
