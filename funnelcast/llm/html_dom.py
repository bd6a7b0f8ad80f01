"""Lenient HTML parser that builds trees of block elements with runs of visible text as leaves."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple
from zlib import crc32

import numpy as np

from funnelcast.llm.batches import lengths_to_offsets


class ElementKind(IntEnum):
    """Structural role of an element. Text nodes inherit the kind of their enclosing element."""

    CONTAINER = 0
    PARAGRAPH = 1
    TITLE = 2
    HEADING = 3
    ITEM = 4


class SemanticMark(IntEnum):
    """Semantic role declared by an element's tag or by a content keyword in its attributes."""

    NONE = 0
    MAIN = 1
    ARTICLE = 2
    FURNITURE = 3


class BoilerplateHint(IntEnum):
    """How strongly an element's class, id or role suggests boilerplate. This is a signal, not a classification."""

    NONE = 0
    # Common words that could also describe a topic, e.g. "side-effects".
    FAINT = 1
    # A layout word mixed with unknown words, or a possible topic word alone, e.g. "comments-open" or "discussion".
    PARTIAL = 2
    # Layout words only, e.g. "sidebar-right".
    WHOLE = 3
    # Layout words only, indicating third-party content, e.g. "comment-list".
    FOREIGN = 4


BLOCK_KINDS = {
    **dict.fromkeys(
        "address article aside center details dialog div fieldset figure footer form header hgroup main menu nav "
        "section dl ol ul table tbody tfoot thead tr".split(),
        ElementKind.CONTAINER,
    ),
    **dict.fromkeys("p blockquote pre".split(), ElementKind.PARAGRAPH),
    **dict.fromkeys("h2 h3 h4 h5 h6".split(), ElementKind.HEADING),
    **dict.fromkeys(
        "caption dd dt figcaption legend li summary td th".split(), ElementKind.ITEM
    ),
    "h1": ElementKind.TITLE,
}
TAG_MARKS = {
    **dict.fromkeys(
        "aside dialog footer header menu nav".split(), SemanticMark.FURNITURE
    ),
    "article": SemanticMark.ARTICLE,
    "main": SemanticMark.MAIN,
}
VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE)
    for tag in "iframe noframes noscript script style textarea title".split()
}

# Open elements that each start tag implicitly closes. Any block element closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

# Keywords matched against class, id, role and itemprop values.
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement promo sponsored".split()
)
NON_ARTICLE_WORDS = ADVERT_WORDS | frozenset("comment comments disqus replies".split())
LAYOUT_WORDS = NON_ARTICLE_WORDS | frozenset(
    "banner breadcrumb breadcrumbs contentinfo cookie footer gdpr header masthead modal nav navbar newsletter pager "
    "pagination popup sidebar signup subscribe toolbar topbar widget".split()
)
TOPIC_WORDS = frozenset(
    "advertising consent cookies copyright discussion foot legal navigation search social".split()
)
BOILERPLATE_WORDS = (LAYOUT_WORDS | TOPIC_WORDS) | frozenset(
    "alert aside complementary dialog login menu notice recommended related reply respond share sharing side "
    "sponsor".split()
)
ARTICLE_WORDS = frozenset("article articlebody entry post story".split())
MAIN_WORDS = frozenset("content main".split())
NEUTRAL_WORDS = (ARTICLE_WORDS | MAIN_WORDS) | frozenset(
    "area articles bar block body bottom box buttons col column container follow form global icons inner item left "
    "links list media news page panel posts primary reader right secondary section site slot stories text this "
    "thread tools top unit user wrap wrapper".split()
)

# The id of these elements is usually an anchor slug generated from the heading text.
ANCHORED_TAGS = frozenset("section h1 h2 h3 h4 h5 h6".split())

# Number of feature-hashing buckets. Each word in an element's class, id, role or itemprop is a separate feature.
NUM_WORD_FEATURES = 2**15

MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"""|<[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifiers such as "has-comments" or "tag-social" describe related content rather than the element's own role.
MODIFIER_PATTERN = re.compile(
    r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S*", re.IGNORECASE
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class _ElementInfo(NamedTuple):
    """Metadata parsed from a start tag. If ``unread`` is set, the element's text is excluded from the page."""

    mark: SemanticMark
    hint: BoilerplateHint
    word_features: tuple[int, ...]
    unread: bool
    is_header: bool


def _tokenize_names(value: str) -> list[set[str]]:
    return [
        {word.lower() for word in NAME_WORD_PATTERN.findall(name)}
        for name in MODIFIER_PATTERN.sub("", value).split()
    ]


def _get_boilerplate_hint(words: set[str], is_anchor: bool = False) -> BoilerplateHint:
    if words.isdisjoint(BOILERPLATE_WORDS):
        return BoilerplateHint.NONE
    has_layout_word = not words.isdisjoint(LAYOUT_WORDS)
    all_known = words - BOILERPLATE_WORDS <= NEUTRAL_WORDS
    if words <= TOPIC_WORDS:
        return BoilerplateHint.FAINT if is_anchor else BoilerplateHint.PARTIAL
    if all_known and (has_layout_word or not is_anchor):
        return (
            BoilerplateHint.WHOLE
            if words.isdisjoint(NON_ARTICLE_WORDS)
            else BoilerplateHint.FOREIGN
        )
    return (
        BoilerplateHint.PARTIAL
        if all_known or (has_layout_word and not is_anchor)
        else BoilerplateHint.FAINT
    )


@lru_cache(maxsize=1024)
def _parse_start_tag(tag: str, attribute_text: str) -> _ElementInfo:
    attributes = {
        name.lower(): value for name, value in ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    classes = _tokenize_names(
        " ".join(attributes.get(name, "") for name in ("class", "role", "itemprop"))
    )
    ids = _tokenize_names(attributes.get("id", ""))
    words = set().union(*classes, *ids)
    hint = max(
        [
            BoilerplateHint.NONE,
            *map(_get_boilerplate_hint, classes),
            *(_get_boilerplate_hint(name, tag in ANCHORED_TAGS) for name in ids),
        ]
    )
    if "layout" in words:
        hint = min(hint, BoilerplateHint.PARTIAL)
    if tag == "form":
        hint = max(hint, BoilerplateHint.WHOLE)
    is_ignored = (
        tag in IGNORED_TAGS
        or "hidden" in attributes
        or bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        or (
            tag not in BLOCK_KINDS
            and hint == BoilerplateHint.FOREIGN
            and not words.isdisjoint(ADVERT_WORDS)
        )
    )
    content_words = set().union(
        *(name for name in classes + ids if name.isdisjoint(BOILERPLATE_WORDS))
    )
    attribute_mark = (
        SemanticMark.ARTICLE
        if content_words & ARTICLE_WORDS
        else SemanticMark.MAIN if content_words & MAIN_WORDS else SemanticMark.NONE
    )
    features = tuple(sorted(crc32(word.encode()) % NUM_WORD_FEATURES for word in words))
    is_header = (words | {tag}) & BOILERPLATE_WORDS == {"header"}
    return _ElementInfo(
        max(attribute_mark, TAG_MARKS.get(tag, SemanticMark.NONE)),
        hint,
        features,
        is_ignored,
        is_header,
    )


@dataclass(frozen=True, eq=False)
class PageTrees:
    """Nodes of a batch of pages in document order, so node N's subtree is the index range ``N:end[N]``.

    Each page has a root whose ``parent`` is -1. Text nodes have ``chars`` above 0, and ``texts`` holds their content.
    ``words`` has one (node index, feature index) row per word in an element's class, id, role or itemprop.
    """

    parent: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    mark: np.ndarray
    hint: np.ndarray
    chars: np.ndarray
    link_chars: np.ndarray
    end: np.ndarray
    page: np.ndarray
    roots: np.ndarray
    texts: list[str]
    words: np.ndarray

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of integer ``values`` over each node and its descendants."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def inside(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each node, or any of its ancestors, is selected by ``mask``."""
        return (
            np.cumsum(mask - np.bincount(self.end[mask], minlength=len(mask) + 1)[:-1])
            > 0
        )

    def page_maxima(self, values: np.ndarray) -> np.ndarray:
        """Return, for each node, the maximum of ``values`` over its page."""
        return np.maximum.reduceat(values, self.roots)[self.page]


class _TreeBuilder:
    """Parses pages into flat node lists without recursion, recovering from unclosed and unmatched tags."""

    def __init__(self):
        self.nodes: list[list[int]] = []
        self.texts: list[str] = []
        self.words: list[tuple[int, int]] = []
        self._open: list[tuple[str, int]] = []
        self._open_tags: Counter = Counter()
        self._run: list[str] = []
        self._link_chars = 0
        self._title = ""
        # Stack depth at which the current link, ignored element or article started; 0 when not inside one.
        self._link_from = self._unread_from = self._article_from = 0

    def add_page(self, html: str) -> None:
        self._title = ""
        self._push("", self._add_node(ElementKind.CONTAINER))
        pos = 0
        while markup := MARKUP_PATTERN.search(html, pos):
            if markup.start() > pos:
                self._add_text(html[pos : markup.start()])
            (closing, tag, attributes), pos = markup.groups(), markup.end()
            if tag is None:
                continue
            tag = tag.lower()
            if closing:
                self._end_tag(tag)
            elif tag not in RAW_TEXT_END_PATTERNS:
                self._start_tag(tag, attributes)
            elif not attributes.endswith("/"):
                raw_end = RAW_TEXT_END_PATTERNS[tag].search(html, pos)
                start = pos
                pos = raw_end.start() if raw_end else len(html)
                if tag == "title" and not self._title:
                    self._title = " ".join(_decode_entities(html[start:pos]).split())
        self._add_text(html[pos:])
        self._end_tag("")

    def _add_node(
        self,
        kind: ElementKind,
        mark: SemanticMark = SemanticMark.NONE,
        hint: BoilerplateHint = BoilerplateHint.NONE,
        chars: int = 0,
        link_chars: int = 0,
    ) -> int:
        parent = self._open[-1][1] if self._open else -1
        self.nodes.append(
            [
                parent,
                len(self._open),
                kind,
                mark,
                hint,
                chars,
                link_chars,
                len(self.nodes) + 1,
            ]
        )
        return len(self.nodes) - 1

    def _add_text(self, text: str) -> None:
        if not self._unread_from:
            self._run.append(_decode_entities(text))
            if self._link_from:
                self._link_chars += len(self._run[-1]) + 1

    def _end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            kind = self.nodes[self._open[-1][1]][2]
            if kind == ElementKind.HEADING and self._title.startswith(text):
                kind = ElementKind.TITLE
            self._add_node(
                kind, chars=len(text), link_chars=min(len(text), self._link_chars)
            )
            self.texts.append(text)
        self._run, self._link_chars = [], 0

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self._add_text(" ")
            return
        mark, hint, word_features, is_ignored, is_header = _parse_start_tag(
            tag, attributes
        )
        if tag in BLOCK_KINDS:
            while self._open[-1][0] in IMPLIED_END_TAGS.get(tag, ("p",)):
                self._pop()
        if is_ignored or self._unread_from:
            if not attributes.endswith("/"):
                self._push(tag, self._open[-1][1])
                self._unread_from = self._unread_from or len(self._open)
        elif tag in BLOCK_KINDS:
            self._end_run()
            # Unlike the site header, a header inside an article contains the headline and is not boilerplate.
            if is_header and self._article_from:
                mark = SemanticMark.NONE
                hint = BoilerplateHint.NONE
            node = self._add_node(BLOCK_KINDS[tag], mark, hint)
            self._push(tag, node)
            self.words += [(node, feature) for feature in word_features]
            if mark == SemanticMark.ARTICLE:
                self._article_from = self._article_from or len(self._open)
        elif tag == "a" and "href" in attributes.lower():
            self._link_from = len(self._open)

    def _end_tag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag == "a":
            self._link_from = 0
        elif tag in BLOCK_KINDS or tag == "br":
            self._add_text(" ")

    def _push(self, tag: str, node: int) -> None:
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        if not self._unread_from:
            self._end_run()
            self.nodes[self._open[-1][1]][-1] = len(self.nodes)
        depth = len(self._open)
        if self._link_from == depth:
            self._link_from = 0
        if self._unread_from == depth:
            self._unread_from = 0
        if self._article_from == depth:
            self._article_from = 0
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        return tag


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Numeric references with thousands of digits exceed Python's int conversion limit and are invalid anyway.
        return unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", text))


def parse_pages(pages: Iterable[str]) -> PageTrees:
    """Parse one or more complete HTML pages into trees, skipping scripts, styles, comments and hidden elements."""
    builder = _TreeBuilder()
    for html in pages:
        builder.add_page(html.removeprefix("\N{BYTE ORDER MARK}"))
    columns = np.array(builder.nodes, np.int64).T.copy()
    is_root = columns[0] < 0
    words = np.array(builder.words, np.int64).reshape(-1, 2)
    return PageTrees(
        *columns, np.cumsum(is_root) - 1, np.flatnonzero(is_root), builder.texts, words
    )
