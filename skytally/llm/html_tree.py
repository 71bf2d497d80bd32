"""Parse HTML into a tree of text blocks and align two such trees."""

import html
import re
import zlib
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements that a start tag implicitly closes, unless another block is in between. Any block also closes a <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}
# Tags and class/id/role keywords that mark an element as boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
# Heading ids are usually generated from the heading text, so their keywords do not indicate the element's role.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Minimum character count for a headline with paragraphs to count as an article rather than a site tagline.
_ARTICLE_PROSE_THRESHOLD = 500

_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?:[\s/][^>]*)?>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|<[!?/][^>]*>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Eight significant digits already exceed the Unicode range, and Python rejects integers with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# As in browsers, elements nested deeper than this are flattened into siblings; their text is preserved.
_MAX_DEPTH = 128
# Longer sibling lists use vectorized matching, which is faster at that size and gives the same score.
_SIBLING_COUNT_THRESHOLD = 32


class Node(NamedTuple):
    """An HTML block. Leaves hold ``text`` and its checksum in ``mark``; ``prose`` counts all non-link characters."""

    tag: str
    name: str
    mark: int
    prose: int
    children: tuple["Node", ...] = ()
    text: str = ""

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack.extend(reversed(node.children))

    def outline(self) -> list:
        """Serialize the fields needed for alignment as nested lists, omitting the text."""
        return [
            self.tag,
            self.name,
            self.mark,
            self.prose,
            *[child.outline() for child in self.children],
        ]

    @classmethod
    def from_outline(cls, outline: list) -> "Node":
        return cls(*outline[:4], tuple(map(cls.from_outline, outline[4:])))


def parse_html(markup: str) -> Node:
    """Parse a page into a tree of visible blocks, dropping those marked as boilerplate. Accepts any string."""
    builder, position = _TreeBuilder(), 0
    for token in _MARKUP_PATTERN.finditer(markup):
        builder.add_text(markup[position : token.start()])
        position = token.end()
        if token[3] and token[2]:
            builder.end(token[3].lower())
        elif token[3]:
            builder.start(token[3].lower(), token[4])
    builder.add_text(markup[position:])
    return builder.finish()


def align_trees(a: Node, b: Node) -> list[tuple[Node, Node]]:
    """Return the optimal node pairing that preserves parents and order (Yang's simple tree matching, 1991)."""
    pairs, stack = [], [_match_nodes(a, b)[1]]
    while stack:
        left, right, child_matches = stack.pop()
        pairs.append((left, right))
        while child_matches:
            match, child_matches = child_matches
            stack.append(match)
    return pairs


def _match_nodes(a: Node, b: Node) -> tuple[int, tuple]:
    """Return the match score and (a, b, linked list of child matches). Equal names and texts raise the score."""
    row = [(0, None)]
    if (
        len(a.children) > _SIBLING_COUNT_THRESHOLD
        and len(b.children) > _SIBLING_COUNT_THRESHOLD
    ):
        row = [_match_long_sibling_lists(a.children, b.children)]
    elif a.children and b.children:
        row *= len(b.children) + 1
        for left in a.children:
            prev_row, row = row, row[:1]
            for j, right in enumerate(b.children):
                best = prev_row[j + 1] if prev_row[j + 1][0] >= row[-1][0] else row[-1]
                if left.tag == right.tag:
                    score, match = _match_nodes(left, right)
                    if prev_row[j][0] + score > best[0]:
                        best = prev_row[j][0] + score, (match, prev_row[j][1])
                row.append(best)
    return 1 + 2 * (a.name == b.name) + 2 * (a.mark == b.mark) + row[-1][0], (
        a,
        b,
        row[-1][1],
    )


def _match_long_sibling_lists(
    left_nodes: Sequence[Node], right_nodes: Sequence[Node]
) -> tuple[int, tuple | None]:
    """Return the score and linked list of matches for the optimal alignment of two long sibling lists.

    Leading and trailing pairs are matched greedily when neither node could score higher with another. This handles
    most lists in linear time, leaving only the middle to be searched.
    """
    match_at = cache(lambda i, j: _match_nodes(left_nodes[i], right_nodes[j]))
    left_bounds = _score_upper_bounds(left_nodes, right_nodes)
    right_bounds = _score_upper_bounds(right_nodes, left_nodes)
    rows = range(len(left_nodes))
    columns = range(len(right_nodes))
    index_pairs = []
    for end, remaining in ((0, slice(1, None)), (-1, slice(-1))):
        while rows and columns:
            i, j = rows[end], columns[end]
            is_candidate = (
                left_nodes[i].tag == right_nodes[j].tag
                and left_bounds[i] == right_bounds[j]
            )
            if not is_candidate or match_at(i, j)[0] < left_bounds[i]:
                break
            index_pairs.append((i, j))
            rows = rows[remaining]
            columns = columns[remaining]
    total_score, matches = 0, None
    for i, j in [
        *index_pairs,
        *_hirschberg_align(left_nodes, right_nodes, rows, columns),
    ]:
        score, match = match_at(i, j)
        total_score = total_score + score
        matches = (match, matches)
    return total_score, matches


def _score_upper_bounds(nodes: Sequence[Node], candidates: Sequence[Node]) -> list[int]:
    """Return an upper bound on each node's match score against any of the candidates."""
    subtree_nodes = [
        descendant for candidate in candidates for descendant in candidate.walk()
    ]
    names = {node.name for node in subtree_nodes}
    checksums = {node.mark for node in subtree_nodes}
    return [
        sum(
            1 + 2 * (node.name in names) + 2 * (node.mark in checksums)
            for node in root.walk()
        )
        for root in nodes
    ]


def _hirschberg_align(
    left_nodes: Sequence[Node], right_nodes: Sequence[Node], rows: range, columns: range
) -> Iterator[tuple[int, int]]:
    """Yield the index pairs that optimally align two sibling ranges, using Hirschberg's linear-space algorithm."""
    if not rows or not columns:
        return
    nodes = left_nodes[rows.start : rows.stop]
    candidates = right_nodes[columns.start : columns.stop]
    mid = len(rows) // 2
    if not mid:
        scores = _SiblingBatch([candidates]).scores(nodes[0])
        if scores.any():
            yield rows[0], columns[scores.argmax()]
        return
    forward_scores = np.append(0, _SiblingBatch([candidates]).totals(nodes[:mid]))
    backward_scores = np.append(
        0, _SiblingBatch([candidates[::-1]]).totals(nodes[mid:][::-1])
    )
    split = (forward_scores + backward_scores[::-1]).argmax()
    yield from _hirschberg_align(left_nodes, right_nodes, rows[:mid], columns[:split])
    yield from _hirschberg_align(left_nodes, right_nodes, rows[mid:], columns[split:])


class _SiblingBatch:
    """Sibling lists (``runs``) concatenated into arrays for vectorized scoring against a node."""

    def __init__(self, runs: Sequence[Sequence[Node]]):
        nodes = [node for run in runs for node in run]
        lengths = [len(run) for run in runs]
        self._codes: dict[str, int] = {}
        self._tags = np.array(
            [self._codes.setdefault(node.tag, len(self._codes)) for node in nodes],
            np.int32,
        )
        self._names = np.array(
            [self._codes.setdefault(node.name, len(self._codes)) for node in nodes],
            np.int32,
        )
        self._marks = np.array([node.mark for node in nodes])
        # Offset each run above all scores of the previous run, so a single cumulative maximum works for all runs.
        self._floors = np.repeat(np.arange(len(runs)) << 32, lengths)
        self.lasts = np.cumsum(lengths) - 1
        self._parents = np.flatnonzero([bool(node.children) for node in nodes])
        self._below = (
            _SiblingBatch([nodes[i].children for i in self._parents])
            if len(self._parents)
            else None
        )

    def scores(self, node: Node) -> np.ndarray:
        """Return the match score of ``node`` against each node in the batch; 0 where the tags differ."""
        scores = 1 + 2 * (
            (self._names == self._codes.get(node.name, -1)).view(np.int8)
            + (self._marks == node.mark)
        )
        if node.children and self._below:
            scores = scores.astype(np.int64)
            scores[self._parents] += self._below.totals(node.children)[
                self._below.lasts
            ]
        return scores * (self._tags == self._codes.get(node.tag, -1))

    def totals(self, siblings: Sequence[Node]) -> np.ndarray:
        """Return the best alignment score of ``siblings`` against the run prefix ending at each node in the batch."""
        row = np.append(0, self._floors)
        for node in siblings:
            match_scores = np.maximum(row[:-1], self._floors)
            match_scores += self.scores(node)
            np.maximum.accumulate(
                np.maximum(match_scores, row[1:], out=match_scores), out=row[1:]
            )
        return row[1:] - self._floors


class _OpenElement:
    """An element that the parser has not closed yet."""

    def __init__(self, tag: str, attributes: str = ""):
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        identifiers = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
        keywords = {word.lower() for word in _NAME_WORD_PATTERN.findall(identifiers)}
        self.tag = tag
        self.name = " ".join(sorted(keywords))
        self.unread = (
            tag in _SKIPPED_TAGS
            or "hidden" in attrs
            or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
        )
        self.cues = (
            set()
            if tag in _HEADING_TAGS
            else (keywords & _BOILERPLATE_KEYWORDS) | ({tag} & _BOILERPLATE_TAGS)
        )
        if keywords & _ARTICLE_KEYWORDS:
            self.cues.discard("header")
        self.children: list[Node] = []


class _TreeBuilder:
    def __init__(self):
        self.open = [_OpenElement("body")]
        self.blocks = self.open[:]
        self.pieces: list[str] = []
        self.prose = self.open_links = self.open_unread = 0

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self.open_unread:
            self.pieces.append(
                html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
            )
            self.prose += 0 if self.open_links else len(self.pieces[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._flush()
            while self.blocks[-1].tag == "p" or self.blocks[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(self.blocks[-1].tag)
        elif tag == "br":
            self.add_text(" ")
        is_self_closing = tag in _VOID_TAGS or (
            tag in _SKIPPED_TAGS and attributes.endswith("/")
        )
        if is_self_closing or tag in ("html", "head", "body"):
            return
        if len(self.open) >= _MAX_DEPTH:
            self._close()
        element = _OpenElement(tag, attributes)
        if tag in _BLOCK_TAGS:
            self.blocks.append(element)
        else:
            element.unread |= bool(element.cues) and not any(
                ancestor.tag in ("pre", "code") for ancestor in self.open
            )
        self.open.append(element)
        self.open_links += tag == "a"
        self.open_unread += element.unread

    def end(self, tag: str) -> None:
        """Close an element and its open descendants. An inline end tag never closes a block."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                while len(self.open) > depth:
                    self._close()
                return
            if (
                tag not in _BLOCK_TAGS
                and tag not in _SKIPPED_TAGS
                and self.open[depth].tag in _BLOCK_TAGS
            ):
                return

    def finish(self) -> Node:
        while len(self.open) > 1:
            self._close()
        self._flush()
        return _make_parent_node("body", "", self.open[0].children)

    def _flush(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            self.blocks[-1].children.append(
                Node("#text", "", zlib.crc32(text.encode()) + 1, self.prose, (), text)
            )
        self.pieces, self.prose = [], 0

    def _close(self) -> None:
        element = self.open.pop()
        self.open_links -= element.tag == "a"
        self.open_unread -= element.unread
        if element.tag not in _BLOCK_TAGS:
            return
        self._flush()
        self.blocks.pop()
        if [child.tag for child in element.children] == ["#text"]:
            node = Node(element.tag, element.name, *element.children[0][2:])
        else:
            node = _make_parent_node(element.tag, element.name, element.children)
        if not element.unread and not (
            element.cues and self._is_furniture(node, element.cues)
        ):
            self.blocks[-1].children.append(node)

    def _is_furniture(self, node: Node, markers: set[str]) -> bool:
        """Treat a marked node as boilerplate unless it is an article header or wraps the article (e.g. a form)."""
        if markers == {"header"} and any(
            block.tag == "article" for block in self.blocks
        ):
            return False
        tags = {descendant.tag for descendant in node.walk()}
        has_body = "article" in tags or (
            "p" in tags
            and (markers == {"form"} or node.prose >= _ARTICLE_PROSE_THRESHOLD)
        )
        return not ("main" in tags or ("h1" in tags and has_body))


def _make_parent_node(tag: str, name: str, children: list[Node]) -> Node:
    return Node(tag, name, 0, sum(child.prose for child in children), tuple(children))
