"""Extract sportsbook and leaderboard structure from saved HTML, inside Spark tasks.

Pages may be malformed or truncated: tags in any case, unclosed ``<br>`` or ``<td>``,
missing end tags. A small tree is built from a regular-expression tokenizer and a tag
stack that closes table cells and rows implicitly, then a handful of selector forms
(tag, ``.class``, ``#id``, ``[attr=value]`` and the descendant combinator) are evaluated
on it. Only per-document structure is produced here; typing, pairing and keys are Spark
column expressions in ``linewise.sources.feeds``.
"""

from __future__ import annotations

import gc
import re
from html import unescape

import pyarrow as pa

VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
    "source", "track", "wbr",
}
# An opening tag of the key closes the nearest open element of the listed kinds (and
# everything opened inside it), unless a boundary element is reached first.
IMPLIED_CLOSE = {
    "tr": ({"tr"}, {"table", "tbody", "thead", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"tbody", "thead", "tfoot"}, {"table"}),
    "thead": ({"tbody", "thead", "tfoot"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot"}, {"table"}),
    "li": ({"li"}, {"ul", "ol"}),
    "p": ({"p"}, {"div", "td", "th", "body"}),
}
RAW_TEXT = {"script", "style"}


class Node:
    """An element. ``elements`` lists all of the document in order; those inside this one follow
    it there, from ``first`` to before ``last`` (None while it is open)."""

    __slots__ = ("tag", "attrs", "children", "parent", "elements", "first", "last")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Node | None, elements: list[Node]):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []
        self.parent = parent
        elements.append(self)
        self.elements = elements
        self.first = len(elements)
        self.last: int | None = None

    @property
    def classes(self) -> set[str]:
        return set((self.attrs.get("class") or "").split())

    def text(self) -> str:
        if len(self.children) == 1 and isinstance(self.children[0], str) and self.tag not in RAW_TEXT:
            return self.children[0]
        out: list[str] = []
        stack: list[Node | str] = [self]
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                out.append(item)
            elif item.tag not in RAW_TEXT:
                stack.extend(reversed(item.children))
        return "".join(out)

    def descendants(self) -> list[Node]:
        """Element descendants in document order."""
        return self.elements[self.first : self.last]


class _TreeBuilder:
    """Builds the tree from start tags, end tags and text, closing cells and rows implicitly."""

    def __init__(self):
        self.elements: list[Node] = []
        self.root = Node("#document", {}, None, self.elements)
        self.stack = [self.root]

    def close(self, i):
        """Close the ``i``-th open element and all in it."""
        for node in self.stack[i:]:
            node.last = len(self.elements)
        del self.stack[i:]

    def add(self, tag, attrs):
        """A new element in the innermost open one, after closing those that it ends."""
        rule = IMPLIED_CLOSE.get(tag)
        if rule:
            closes, boundary = rule
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t in boundary:
                    break
                if t in closes:
                    self.close(i)
                    break
        parent = self.stack[-1]
        node = Node(tag, attrs, parent, self.elements)
        parent.children.append(node)
        return node

    def start(self, tag, attrs):
        node = self.add(tag, attrs)
        if tag in VOID:
            node.last = node.first
        else:
            self.stack.append(node)

    def leaf(self, tag, attrs, text):
        """An element that holds nothing but ``text``, with its start and end tag."""
        node = self.add(tag, attrs)
        node.last = node.first
        if text:
            node.children.append(text)

    def end(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self.close(i)
                return

    def data(self, text):
        if text:
            self.stack[-1].children.append(text)


# Markup tokens: comments, doctype and processing instructions (skipped), and start or end
# tags whose attribute text may hold quoted '>' characters. Any other '<' is text. Most
# elements hold only plain text, so that and the end tag are matched along with the start tag.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<![^>]*>?|<\?[^>]*>?"
    r"|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"(?:([^<]*+)</\2>)?",
    re.S,
)
_ATTR = re.compile(r"([^\s=/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")


def _attrs(text: str) -> dict[str, str]:
    out = {}
    for m in _ATTR.finditer(text):
        name = m.group(1).lower()
        value = m.group(2) if m.group(2) is not None else m.group(3) if m.group(3) is not None else m.group(4)
        if name not in out:
            out[name] = unescape(value) if value else ""
    return out


def parse(html: str) -> Node:
    """A tree of the document; tolerant of unclosed and stray tags and of truncation."""
    collecting = gc.isenabled()
    gc.disable()  # a growing tree holds no garbage, so looking for it would only take time
    try:
        return _tree(html)
    finally:
        if collecting:
            gc.enable()


def _tree(html: str) -> Node:
    builder = _TreeBuilder()
    known: dict[str, dict[str, str]] = {}  # most tags of a page repeat the same few attributes
    text = html or ""
    pos = 0
    n = len(text)
    while pos < n:
        m = _TOKEN.search(text, pos)
        if m is None:
            builder.data(unescape(text[pos:]))
            break
        if m.start() > pos:
            builder.data(unescape(text[pos : m.start()]))
        closing, name, attributes, content = m.groups()
        if name is None:
            pos = m.end()
            continue
        tag = name.lower()
        if closing:
            pos = m.end(3) + 1
            builder.end(tag)
            continue
        if attributes not in known:
            known[attributes] = _attrs(attributes)
        closed = attributes.rstrip().endswith("/")
        if content is not None and not closed and tag not in VOID and tag not in RAW_TEXT:
            pos = m.end()
            builder.leaf(tag, known[attributes], unescape(content))
            continue
        pos = m.end(3) + 1
        builder.start(tag, known[attributes])
        if closed and tag not in VOID:
            builder.end(tag)
        elif tag in RAW_TEXT:
            close = re.compile(rf"</{tag}\s*>", re.I).search(text, pos)
            stop = close.start() if close else n
            builder.data(text[pos:stop])
            builder.end(tag)
            pos = close.end() if close else n
    return builder.root


# ---- selectors -------------------------------------------------------------------------


def _simple(sel: str):
    """Parse one compound selector like ``table.sportsbook-table`` or ``[data-testid="x"]``."""
    tag, classes, ident, attr = None, [], None, None
    rest = sel
    if rest.startswith("["):
        name, _, value = rest[1:-1].partition("=")
        attr = (name.strip(), value.strip().strip('"').strip("'"))
        rest = ""
    while rest:
        if rest[0] == ".":
            end = _next_mark(rest, 1)
            classes.append(rest[1:end])
            rest = rest[end:]
        elif rest[0] == "#":
            end = _next_mark(rest, 1)
            ident = rest[1:end]
            rest = rest[end:]
        else:
            end = _next_mark(rest, 0)
            tag = rest[:end].lower()
            rest = rest[end:]
    return tag, classes, ident, attr


def _next_mark(s: str, start: int) -> int:
    for i in range(start, len(s)):
        if s[i] in ".#[":
            return i
    return len(s)


def _matches(node: Node, simple) -> bool:
    tag, classes, ident, attr = simple
    if tag and node.tag != tag:
        return False
    if classes and not set(classes) <= node.classes:
        return False
    if ident is not None and node.attrs.get("id") != ident:
        return False
    if attr is not None and node.attrs.get(attr[0]) != attr[1]:
        return False
    return True


def _matches_chain(node: Node, chain) -> bool:
    """``node`` matches the last selector and its ancestors match the rest, in order."""
    if not _matches(node, chain[-1]):
        return False
    need = len(chain) - 2
    anc = node.parent
    while need >= 0 and anc is not None:
        if _matches(anc, chain[need]):
            need -= 1
        anc = anc.parent
    return need < 0


def compile_selector(selector: str):
    return [_simple(part) for part in selector.split()]


def select(scope: Node, selector: str) -> list[Node]:
    """Descendants of ``scope`` matching ``selector`` (ancestors may lie outside ``scope``)."""
    chain = compile_selector(selector)
    tag = chain[-1][0]
    if selector == tag:
        return [n for n in scope.descendants() if n.tag == tag]
    return [n for n in scope.descendants() if (tag is None or n.tag == tag) and _matches_chain(n, chain)]


def select_one(scope: Node, selector: str) -> Node | None:
    chain = compile_selector(selector)
    tag = chain[-1][0]
    for n in scope.descendants():
        if (tag is None or n.tag == tag) and _matches_chain(n, chain):
            return n
    return None


def _text_or_none(node: Node | None) -> str | None:
    return None if node is None else node.text()


# ---- sportsbook pages ------------------------------------------------------------------

LINE = '[data-testid="sportsbook-outcome-cell-line"]'
PRICE = '[data-testid="sportsbook-odds"]'

SPORTSBOOK_ROW = pa.struct(
    [
        ("page_row", pa.int32()),
        ("name", pa.string()),
        ("start_time", pa.string()),
        ("pitcher", pa.string()),
        ("lines", pa.list_(pa.string())),
        ("second_cell_line", pa.string()),
        ("prices", pa.list_(pa.string())),
    ]
)
SPORTSBOOK_TABLE = pa.struct([("label", pa.string()), ("rows", pa.list_(SPORTSBOOK_ROW))])
# Document columns carried unchanged from input to output batches.
PASS_THROUGH = ["run_id", "feed", "payload_id", "fetched_at"]
PASS_THROUGH_DDL = "run_id BIGINT, feed STRING, payload_id BIGINT, fetched_at TIMESTAMP, "

SPORTSBOOK_DDL = PASS_THROUGH_DDL + (
    "tables ARRAY<STRUCT<label: STRING, rows: ARRAY<STRUCT<"
    "page_row: INT, name: STRING, start_time: STRING, pitcher: STRING, lines: ARRAY<STRING>, "
    "second_cell_line: STRING, prices: ARRAY<STRING>>>>>"
)


def sportsbook_tables(html: str) -> list[dict]:
    """Every ``table.sportsbook-table`` with its header label text and ``tbody tr`` rows.

    Texts are raw (not trimmed); ``label`` is NULL when the header element is absent, and
    ``page_row`` numbers body rows across all tables of the page.
    """
    doc = parse(html)
    out = []
    page_row = 0
    for table in select(doc, "table.sportsbook-table"):
        label = _text_or_none(select_one(table, ".sportsbook-table-header__title span span"))
        rows = []
        for tr in select(table, "tbody tr"):
            cells = select(tr, "td")
            second = select_one(cells[1], LINE) if len(cells) > 1 else None
            rows.append(
                {
                    "page_row": page_row,
                    "name": _text_or_none(select_one(tr, ".event-cell__name-text")),
                    "start_time": _text_or_none(select_one(tr, ".event-cell__start-time")),
                    "pitcher": _text_or_none(select_one(tr, ".event-cell__pitcher")),
                    "lines": [n.text() for n in select(tr, LINE)],
                    "second_cell_line": _text_or_none(second),
                    "prices": [n.text() for n in select(tr, PRICE)],
                }
            )
            page_row += 1
        out.append({"label": label, "rows": rows})
    return out


# ---- leaderboard pages -----------------------------------------------------------------

# Where the statistics table is looked for, first match wins.
LEADERBOARD_SELECTORS = [
    "#sortable_stats table",
    "div.table-savant table",
    "table.table-savant",
    "table",
    "tbody",
]
LEADERBOARD_ROW = pa.struct([("cells", pa.list_(pa.string())), ("link_text", pa.string())])
LEADERBOARD_DDL = PASS_THROUGH_DDL + (
    "has_table BOOLEAN, "
    "rows ARRAY<STRUCT<cells: ARRAY<STRING>, link_text: STRING>>"
)


def leaderboard_rows(html: str) -> tuple[bool, list[dict]]:
    """The chosen table's ``tbody tr`` rows: every ``td`` text and the cell-1 link text."""
    doc = parse(html)
    table = None
    for sel in LEADERBOARD_SELECTORS:
        table = select_one(doc, sel)
        if table is not None:
            break
    if table is None:
        return False, []
    rows = []
    for tr in select(table, "tbody tr"):
        cells = select(tr, "td")
        link = select_one(cells[1], "a") if len(cells) > 1 else None
        rows.append({"cells": [c.text() for c in cells], "link_text": _text_or_none(link)})
    return True, rows


# ---- Arrow batch functions for mapInArrow ----------------------------------------------


def _with_meta(batch, names, arrays) -> pa.RecordBatch:
    cols = [batch.column(c) for c in PASS_THROUGH] + list(arrays)
    return pa.RecordBatch.from_arrays(cols, names=PASS_THROUGH + list(names))


# Pages whose trees and texts are held at once, however many a batch brings.
PAGES_AT_ONCE = 32


def _few_pages(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def sportsbook_batches(batches):
    for batch in _few_pages(batches):
        bodies = batch.column("body").to_pylist()
        tables = pa.array([sportsbook_tables(b) for b in bodies], type=pa.list_(SPORTSBOOK_TABLE))
        yield _with_meta(batch, ["tables"], [tables])


def leaderboard_batches(batches):
    for batch in _few_pages(batches):
        found, rows = [], []
        for body in batch.column("body").to_pylist():
            has, r = leaderboard_rows(body)
            found.append(has)
            rows.append(r)
        yield _with_meta(
            batch,
            ["has_table", "rows"],
            [pa.array(found, type=pa.bool_()), pa.array(rows, type=pa.list_(LEADERBOARD_ROW))],
        )
