"""Parse HTML into trees of block elements with text blocks as leaves, tolerating malformed markup like a browser."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from enum import IntFlag, auto
from functools import cached_property, lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

# HTML tags, grouped by how they affect text extraction.
BLOCK_TAGS = """
    address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
""".split()
IGNORED_TAGS = """
    audio button canvas datalist iframe noframes noscript object script select style svg template textarea title video
""".split()
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLIED_TAGS = frozenset({"html", "head", "body"})

# Maps a start tag to the open elements it implicitly closes. Any block tag also closes an open paragraph.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

NODE_KINDS = {
    name: kind_id for kind_id, name in enumerate(["#page", "#text", *BLOCK_TAGS])
}


class Hint(IntFlag):
    """An element's purpose, inferred from its class, id or role attribute."""

    CONTENT = auto()
    NAVIGATION = auto()
    HEADER = auto()
    FOOTER = auto()
    SIDEBAR = auto()
    ADVERT = auto()
    NOTICE = auto()
    FORM = auto()
    COMMENTS = auto()
    SHARING = auto()


# Keywords commonly found in class names, ids and roles.
HINT_WORDS = {
    Hint.CONTENT: "article body content entry main post prose story text",
    Hint.NAVIGATION: "breadcrumb crumb link menu menubar nav navbar navigation pager pagination skip tag toc toolbar",
    Hint.HEADER: "brand hdr head header logo masthead top topbar",
    Hint.FOOTER: "bottom colophon contentinfo copyright foot footer ftr imprint legal",
    Hint.SIDEBAR: "aside complementary popular rail recommended related side sidebar teaser trending widget",
    Hint.ADVERT: "ad adsbygoogle adv advert advertisement advertising banner promo promotion sponsor sponsored",
    Hint.NOTICE: "alert alertdialog consent cookie dialog disclaimer gdpr modal notice notification overlay popup",
    Hint.FORM: "form login newsletter search signin signup subscribe subscription",
    Hint.COMMENTS: "cmt comment discussion disqus feedback replies reply respond response",
    Hint.SHARING: "follow share sharing social",
}
_HINT_BY_WORD = {
    word + suffix: int(hint)
    for hint, words in HINT_WORDS.items()
    for word in words.split()
    for suffix in ("", "s")
}
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(frozen=True)
class Forest:
    """Columnar DOM trees for a batch of pages, with one array entry per node in document order.

    Roots have a `parent` of -1. `blocks` holds the leaf texts, and `linked` counts each leaf's characters
    inside links and controls.
    """

    parent: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    hints: np.ndarray
    chars: np.ndarray
    linked: np.ndarray
    blocks: list[str]

    @classmethod
    def parse(cls, pages: Iterable[str | None]) -> Forest:
        """Parse each page into one tree, even if its markup is malformed."""
        nodes: list[tuple[int, ...]] = []
        blocks: list[str] = []
        for html in pages:
            _TreeBuilder(nodes, blocks).read(html or "")
        return cls(
            *np.array(nodes, dtype=np.int64).reshape(-1, 6).T, blocks
        )._contracted()

    def _contracted(self) -> Forest:
        """Prune empty elements and collapse plain single-element wrappers, whose count carries no signal."""
        is_nonempty = (self.sum_below(self.chars) > 0) & (self.parent >= 0)
        n_children = np.bincount(self.parent[is_nonempty], minlength=len(is_nonempty))
        has_text = np.bincount(self.parent[self.leaves], minlength=len(is_nonempty)) > 0
        is_redundant = (
            self.is_a("div", "center")
            & (self.hints == 0)
            & (n_children == 1)
            & ~has_text
        )
        keep_mask = is_nonempty & ~is_redundant | (self.parent < 0)
        parent = self.parent.copy()
        depth = self.depth.copy()
        for level in group_nodes_by_depth(self.depth)[1:]:
            level_parents = parent[level]
            parent[level] = np.where(
                keep_mask[level_parents], level_parents, parent[level_parents]
            )
            depth[level] = depth[parent[level]] + 1
        reindexed_parent = np.where(parent < 0, -1, np.cumsum(keep_mask)[parent] - 1)
        columns = (
            reindexed_parent,
            depth,
            self.kind,
            self.hints,
            self.chars,
            self.linked,
        )
        return Forest(*(column[keep_mask] for column in columns), self.blocks)

    @cached_property
    def page(self) -> np.ndarray:
        """The page index of each node."""
        return np.cumsum(self.parent < 0) - 1

    @cached_property
    def leaves(self) -> np.ndarray:
        """The indices of the text nodes, aligned with `blocks`."""
        return np.flatnonzero(self.is_a("#text"))

    def is_a(self, *tags: str) -> np.ndarray:
        """Return a mask of the nodes whose tag is in `tags`."""
        return np.isin(self.kind, [NODE_KINDS[tag] for tag in tags])

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree, including the node itself."""
        totals = values.astype(np.int64)
        for level in reversed(group_nodes_by_depth(self.depth)[1:]):
            np.add.at(totals, self.parent[level], totals[level])
        return totals

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes in `mask` and all their descendants."""
        inherited = mask.copy()
        for level in group_nodes_by_depth(self.depth)[1:]:
            inherited[level] |= inherited[self.parent[level]]
        return inherited

    def page_max(self, values: np.ndarray) -> np.ndarray:
        """Return, for each node, the maximum of `values` over its page."""
        return np.maximum.reduceat(values, np.flatnonzero(self.parent < 0))[self.page]

    def texts(self, mask: np.ndarray) -> list[str]:
        """Return each page's text blocks selected by `mask`, joined with newlines."""
        lines: list[list[str]] = [[] for _ in range(np.count_nonzero(self.parent < 0))]
        for page, keep, block in zip(
            self.page[self.leaves].tolist(), mask[self.leaves].tolist(), self.blocks
        ):
            if keep:
                lines[page].append(block)
        return ["\n".join(page_lines) for page_lines in lines]


def group_nodes_by_depth(depth: np.ndarray) -> list[np.ndarray]:
    """Group node indices by depth, starting with the roots."""
    return np.split(
        np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
    )


@lru_cache(maxsize=4096)
def _parse_hint_flags(names: str) -> int:
    return sum(
        {_HINT_BY_WORD.get(part.lower(), 0) for part in _NAME_PART.findall(names)}
    )


def _is_hidden(attributes: Mapping[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


class _OpenElement(NamedTuple):
    """An unclosed element on the parser stack, with its nearest block element (itself or an ancestor)."""

    tag: str
    block_tag: str
    block: int
    depth: int
    linked: bool
    silent: bool


class _TreeBuilder(HTMLParser):
    """Parser that appends one page's nodes to `nodes`, as tuples of `Forest` fields, and its text to `blocks`."""

    def __init__(self, nodes: list[tuple[int, ...]], blocks: list[str]) -> None:
        super().__init__()
        self._nodes, self._blocks = nodes, blocks
        self._stack = [_OpenElement("#page", "#page", len(nodes), 0, False, False)]
        self._n_open = Counter[str]()
        self._run: list[str] = []
        self._linked_chars = 0
        nodes.append((-1, 0, NODE_KINDS["#page"], 0, 0, 0))

    def read(self, html: str) -> None:
        # Treat marked sections as comments, as browsers do. Some versions of HTMLParser fail on them.
        self.feed(html.replace("<![", "<!-["))
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or tag in IMPLIED_TAGS:
            if tag in ("br", "hr") and not self._stack[-1].silent:
                self._end_block()
            return
        if tag in NODE_KINDS:
            while (
                open_tag := self._stack[-1].block_tag
            ) == "p" or open_tag in IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close(open_tag)
        elif tag == "a":
            self.handle_endtag(tag)

        parent, attributes = self._stack[-1], dict(attrs)
        hints = (
            _parse_hint_flags(
                " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
            )
            if attrs
            else 0
        )
        is_ignored = parent.silent or tag in IGNORED_TAGS or _is_hidden(attributes)
        self._n_open[tag] += 1
        if tag not in NODE_KINDS:
            is_linked = (
                parent.linked
                or tag == "label"
                or "href" in attributes
                or hints > Hint.CONTENT
            )
            block_tag = tag if tag in IGNORED_TAGS else parent.block_tag
            self._stack.append(
                _OpenElement(
                    tag, block_tag, parent.block, parent.depth, is_linked, is_ignored
                )
            )
        elif is_ignored:
            self._stack.append(parent._replace(tag=tag, block_tag=tag, silent=True))
        else:
            self._end_block()
            self._stack.append(
                _OpenElement(
                    tag, tag, len(self._nodes), parent.depth + 1, parent.linked, False
                )
            )
            self._nodes.append(
                (parent.block, parent.depth + 1, NODE_KINDS[tag], hints, 0, 0)
            )

    def handle_endtag(self, tag: str) -> None:
        if not self._n_open[tag]:
            if tag in ("p", "br") and not self._stack[-1].silent:
                self._end_block()
        elif tag in NODE_KINDS or tag in IGNORED_TAGS or self._is_open_in_block(tag):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        current = self._stack[-1]
        if not current.silent:
            self._run.append(data)
            self._linked_chars += len(data.strip()) if current.linked else 0

    def _is_open_in_block(self, tag: str) -> bool:
        """Return whether an inline element can be closed without closing a block nested inside it."""
        open_tags = (element.tag for element in reversed(self._stack))
        return (
            next(name for name in open_tags if name == tag or name in NODE_KINDS) == tag
        )

    def _close(self, tag: str) -> None:
        """Close the innermost `tag` element and any open elements nested inside it."""
        while True:
            current = self._stack[-1]
            if current.tag in NODE_KINDS and not current.silent:
                self._end_block()
            self._n_open[self._stack.pop().tag] -= 1
            if current.tag == tag:
                return

    def _end_block(self) -> None:
        if self._run:
            text = " ".join("".join(self._run).split())
            current = self._stack[-1]
            if text:
                linked_chars = min(self._linked_chars, len(text))
                self._nodes.append(
                    (
                        current.block,
                        current.depth + 1,
                        NODE_KINDS["#text"],
                        0,
                        len(text),
                        linked_chars,
                    )
                )
                self._blocks.append(text)
            self._run, self._linked_chars = [], 0
