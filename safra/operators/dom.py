"""Browser-like HTML tree for one page, used inside executor tasks.

Scraped pages are not well-formed XML: tags are left open, `<tbody>` is
omitted, comments and scripts contain markup-looking text. This module builds
the tree a browser would build for the cases such pages exercise (implied
`html`/`body`/`tbody`/`tr`, paragraphs closed by block elements, cells and
rows closed by their siblings, stray end tags ignored) on top of the standard
library tokenizer, and offers the few lookups the extraction jobs need:
elements by tag and class, by a child-step path, and table cells.

It is a per-page helper only; Spark schedules and partitions the pages.
"""

from __future__ import annotations

import re
from html import unescape
from urllib.parse import urljoin

VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Start tags that close an open <p> (HTML "in body" insertion mode).
CLOSES_P = frozenset(
    (
        "address article aside blockquote center details dialog dir div dl fieldset "
        "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr listing main "
        "menu nav ol p pre section summary table ul li dd dt xmp"
    ).split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SCOPE = frozenset("applet caption html table td th marquee object template".split())
BUTTON_SCOPE = SCOPE | {"button"}
TABLE_SCOPE = frozenset(("html", "table", "template"))
TABLE_TAGS = frozenset("table caption colgroup thead tbody tfoot tr td th".split())
SECTIONS = frozenset(("thead", "tbody", "tfoot"))
HEAD_CONTENT = frozenset("base basefont bgsound link meta noframes script style template title".split())
BOLD = frozenset(("b", "strong"))
# Elements a browser lays out as blocks (each starts and ends a line of rendered text).
BLOCKS = CLOSES_P | frozenset("tr td th caption tbody thead tfoot table li".split())
_HTML_SPACE = re.compile(r"[ \t\n\f\r]+")
# Start tags whose insertion closes or implies other elements.
_SPECIAL_START = (
    CLOSES_P | HEADINGS | frozenset("html head body li dd dt a td th tr thead tbody tfoot caption colgroup".split())
) | HEAD_CONTENT


class Node:
    __slots__ = ("tag", "attrs", "children", "parent", "nearest")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.nearest = None  # answers of `_TreeBuilder._find` from this open element
        self.attrs = attrs
        self.children = []
        self.parent = parent

    def elements(self):
        """Element children, in order."""
        return [c for c in self.children if type(c) is Node]

    def text(self) -> str:
        """Descendant text (textContent), untrimmed."""
        out, todo = [], [self]
        while todo:
            node = todo.pop()
            if type(node) is str:
                out.append(node)
            else:
                todo.extend(reversed(node.children))
        return "".join(out)

    def iter(self):
        """Descendant elements in document order, excluding self."""
        todo = list(reversed(self.elements()))
        while todo:
            node = todo.pop()
            yield node
            todo.extend(reversed(node.elements()))

    def rendered_text(self) -> str:
        """Text as a browser renders it: a line break at `<br>` and around block elements.

        Runs of white space inside a line collapse to one space; empty lines
        are dropped; script and style text is not shown.
        """
        lines, current = [], []

        def flush():
            line = " ".join("".join(current).split())
            if line:
                lines.append(line)
            current.clear()

        todo = [self]
        while todo:
            node = todo.pop()
            if node is None:
                flush()
            elif type(node) is str:
                current.append(node)
            elif node.tag == "br":
                flush()
            elif node.tag in ("script", "style"):
                continue
            elif node.tag in BLOCKS and node is not self:
                flush()
                todo.append(None)
                todo.extend(reversed(node.children))
            else:
                todo.extend(reversed(node.children))
        flush()
        return "\n".join(lines)

    def has_descendant(self, tags) -> bool:
        return any(n.tag in tags for n in self.iter())


class _TreeBuilder:
    def __init__(self):
        self.root = Node("#document", {}, None)
        self.stack = [self.root]
        self.html = self.head = self.body = None

    # -- insertion helpers -------------------------------------------------
    def _append(self, tag, attrs, push=True):
        parent = self.stack[-1]
        node = Node(tag, attrs, parent)
        parent.children.append(node)
        if push and tag not in VOID:
            self.stack.append(node)
        return node

    def _ensure_html(self):
        if self.html is None:
            self.stack = [self.root]
            self.html = self._append("html", {})

    def _ensure_body(self):
        self._ensure_html()
        if self.body is None:
            del self.stack[2:]  # close head and anything left open in it
            self.stack = [self.root, self.html]
            self.body = self._append("body", {})

    def _find(self, tags, boundary):
        """Index of the nearest open element in `tags`, or -1 if a boundary comes first."""
        # What lies below an open element doesn't change, so each element keeps its answer and is searched once.
        found, top = -1, len(self.stack) - 1
        for i in range(top, 0, -1):
            node = self.stack[i]
            if node.nearest and tags in node.nearest:
                found = node.nearest[tags]
                break
            if node.tag in tags:
                found = i
                break
            if node.tag in boundary:
                break
        else:
            i = 1
        for node in self.stack[i : top + 1]:
            node.nearest = {**(node.nearest or {}), tags: found}
        return found

    def _pop_through(self, tags, boundary):
        i = self._find(tags, boundary)
        if i > 0:
            del self.stack[i:]
            return True
        return False

    # -- tokenizer callbacks ----------------------------------------------
    def handle_starttag(self, tag, attr_list):
        attrs = {}
        for key, value in attr_list:
            if key not in attrs:
                attrs[key] = "" if value is None else value
        if self.body is not None and tag not in _SPECIAL_START:
            self._append(tag, attrs)
            return
        if tag == "html":
            if self.html is None:
                self.html = self._append("html", attrs)
            else:
                for k, v in attrs.items():
                    self.html.attrs.setdefault(k, v)
            return
        self._ensure_html()
        if tag == "head":
            if self.head is None and self.body is None:
                self.head = self._append("head", attrs)
            return
        if tag == "body":
            if self.body is None:
                self.stack = [self.root, self.html]
                self.body = self._append("body", attrs)
            else:
                for k, v in attrs.items():
                    self.body.attrs.setdefault(k, v)
            return
        if self.body is None:
            if tag in HEAD_CONTENT:
                if self.head is None:
                    self.head = self._append("head", {})
                elif self.stack[-1] is self.html:
                    self.stack.append(self.head)
                self._append(tag, attrs)
                return
            self._ensure_body()

        if tag in CLOSES_P:
            self._pop_through(("p",), BUTTON_SCOPE)
        if tag in HEADINGS and self.stack[-1].tag in HEADINGS:
            self.stack.pop()
        if tag == "li":
            self._pop_through(("li",), SCOPE | {"ul", "ol"})
        elif tag in ("dd", "dt"):
            self._pop_through(("dd", "dt"), SCOPE | {"dl"})
        elif tag == "a":
            self._pop_through(("a",), SCOPE)
        elif tag in ("td", "th"):
            self._pop_through(("td", "th"), TABLE_SCOPE)
            current = self.stack[-1].tag
            if current == "table":
                self._append("tbody", {})
                current = "tbody"
            if current in SECTIONS:
                self._append("tr", {})
        elif tag == "tr":
            self._pop_through(("tr",), TABLE_SCOPE)
            if self.stack[-1].tag == "table":
                self._append("tbody", {})
        elif tag in SECTIONS or tag in ("caption", "colgroup"):
            i = self._find(("table",), ("html", "template"))
            if i > 0:
                del self.stack[i + 1 :]
        self._append(tag, attrs)

    def handle_startendtag(self, tag, attrs):
        # A trailing slash does not close non-void elements in HTML.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in ("html", "body"):
            return
        if tag == "head":
            if self.head is not None and self.body is None:
                self.stack = [self.root, self.html]
            return
        if tag == "br":
            self.handle_starttag("br", [])
            return
        if tag in VOID:
            return
        if tag == "p":
            if not self._pop_through(("p",), BUTTON_SCOPE):
                self._ensure_body()
                self._append("p", {}, push=False)
            return
        boundary = TABLE_SCOPE if tag in TABLE_TAGS else SCOPE
        self._pop_through((tag,), boundary)

    def handle_data(self, data):
        if self.body is None and self.stack[-1].tag not in HEAD_CONTENT:
            if not data.strip():
                return
            self._ensure_body()
        parent = self.stack[-1]
        if parent.tag in ("table", "tbody", "thead", "tfoot", "tr") and data.strip():
            # Text directly inside table structure is moved in front of the table.
            i = self._find(("table",), ("html",))
            if i > 0:
                table = self.stack[i]
                siblings = table.parent.children
                siblings.insert(siblings.index(table), data)
                return
        if parent.children and type(parent.children[-1]) is str:
            parent.children[-1] += data
        else:
            parent.children.append(data)


# One token of markup: comment, doctype or processing instruction, end tag, start tag.
_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|</([A-Za-z][^\s/>]*+)[^>]*+(?:>|\Z)"
    r"|<([A-Za-z][^\s/>]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)(?:>|\Z)",
    re.S,
)
_ATTR = re.compile(r"""([^\s"'>/=][^\s"'>/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*)))?""")
# Elements whose content is text up to their end tag; entities count only in those of the second kind.
_RAW_TEXT = ("script", "style", "textarea", "title")
_WITH_ENTITIES = ("textarea", "title")
# Roots of drawings and formulas, in which a trailing slash does close an element.
_FOREIGN = ("svg", "math")
_SELF_CLOSED = re.compile(r"""(?:^|[\s"'])/\Z""")
_RAW_END = {tag: re.compile(r"</" + tag + r"[\s/>]", re.I) for tag in _RAW_TEXT}


def _attributes(text: str):
    out = []
    for m in _ATTR.finditer(text):
        name = m.group(1).lower()
        if m.group(2) is not None:
            value = m.group(2)
        elif m.group(3) is not None:
            value = m.group(3)
        else:
            value = m.group(4)
        out.append((name, None if value is None else unescape(value)))
    return out


def parse(html: str) -> Node:
    """Parse a page into its document node (regex tokenizer, faster than the stdlib one)."""
    builder = _TreeBuilder()
    start_tag, end_tag, data = builder.handle_starttag, builder.handle_endtag, builder.handle_data
    pos, n = 0, len(html)
    search = _TOKEN.search
    while pos < n:
        m = search(html, pos)
        if m is None:
            data(unescape(html[pos:]))
            break
        begin = m.start()
        if begin > pos:
            text = html[pos:begin]
            data(unescape(text) if "&" in text else text)
        pos = m.end()
        closing, opening, attr_text = m.groups()
        if closing is not None:
            end_tag(closing.lower())
        elif opening is not None:
            tag = opening.lower()
            start_tag(tag, _attributes(attr_text) if attr_text and not attr_text.isspace() else ())
            if tag in _RAW_TEXT:
                end = _RAW_END[tag].search(html, pos)
                stop = end.start() if end else n
                if stop > pos:
                    data(unescape(html[pos:stop]) if tag in _WITH_ENTITIES else html[pos:stop])
                if end is None:
                    pos = n
                else:
                    close = html.find(">", end.start())
                    pos = n if close < 0 else close + 1
                end_tag(tag)
            elif attr_text and _SELF_CLOSED.search(attr_text) and any(n.tag in _FOREIGN for n in builder.stack):
                end_tag(tag)
    if builder.html is None:
        builder._ensure_html()
    return builder.root


def class_matches(node: Node, cls: str, mode: str) -> bool:
    """`exact`: the class attribute equals `cls`; `token`: `cls` is one of its tokens;
    `auto`: exact when `cls` contains a space, else token."""
    attr = node.attrs.get("class")
    if attr is None:
        return False
    if mode == "auto":
        mode = "exact" if " " in cls else "token"
    if mode == "exact":
        return attr == cls
    return cls in _HTML_SPACE.split(attr)


def by_tag_class(doc: Node, tag: str | None, cls: str | None, mode: str = "auto"):
    return [
        n
        for n in doc.iter()
        if (tag is None or n.tag == tag) and (cls is None or class_matches(n, cls, mode))
    ]


_ABSOLUTE_HTTP = re.compile(r"^https?://", re.I)
_STEP = re.compile(r"^([^\[\]]+)(?:\[(\d+)\])?$")


def _compile_path(path: str):
    """`#id/a/b[2]/c` or `/html/body/...` into (anchor id or None, ((name, index or None), ...))."""
    if path.startswith("#"):
        head, _, rest = path[1:].partition("/")
        anchor = head
    elif path.startswith("/"):
        anchor, rest = None, path[1:]
    else:
        raise ValueError(f"path must start with '#id' or '/': {path!r}")
    steps = []
    for step in filter(None, rest.split("/")):
        m = _STEP.match(step)
        if not m:
            raise ValueError(f"bad path step {step!r}")
        steps.append((m.group(1), int(m.group(2)) if m.group(2) else None))
    return anchor, tuple(steps)


_PATHS: dict = {}


def compile_path(path: str):
    """Compiled form of a path, computed once per path (a plain dict, so it ships with the code)."""
    hit = _PATHS.get(path)
    if hit is None:
        hit = _PATHS[path] = _compile_path(path)
    return hit


def walk_steps(start: list, steps) -> list:
    nodes = start
    for name, index in steps:
        nxt = []
        for node in nodes:
            kids = [c for c in node.elements() if c.tag == name]
            if index is None:
                nxt.extend(kids)
            elif 0 < index <= len(kids):
                nxt.append(kids[index - 1])
        nodes = nxt
    return nodes


def by_path(doc: Node, compiled) -> list:
    anchor, steps = compiled
    if anchor is None:
        start = [doc]
    else:
        start = next(([n] for n in doc.iter() if n.attrs.get("id") == anchor), [])
    return walk_steps(start, steps)


def resolve(base: str | None, href: str | None) -> str | None:
    """RFC 3986 reference resolution of `href` against `base`."""
    if href is None:
        return None
    if not base or _ABSOLUTE_HTTP.match(href):
        return href
    try:
        return urljoin(base, href)
    except ValueError:
        return None


def _span(value) -> int:
    try:
        n = int(str(value).strip())
    except (TypeError, ValueError):
        return 1
    return n if n > 0 else 1


def table_rows(table: Node):
    """(section, row) pairs of a table's own rows, in order; tfoot rows count as body rows."""
    out = []
    for child in table.elements():
        if child.tag in SECTIONS:
            section = "thead" if child.tag == "thead" else "tbody"
            out.extend((section, tr) for tr in child.elements() if tr.tag == "tr")
        elif child.tag == "tr":
            out.append(("tbody", child))
    return out


def table_record(table: Node, table_pos: int, in_scope: bool) -> dict:
    caption = next((c for c in table.elements() if c.tag == "caption"), None)
    counters = {"thead": 0, "tbody": 0}
    rows = []
    for section, tr in table_rows(table):
        counters[section] += 1
        cells = [
            {
                "cell_pos": i,
                "colspan": _span(td.attrs.get("colspan")),
                "rowspan": _span(td.attrs.get("rowspan")),
                "text": td.text().strip(),
                "is_bold": td.has_descendant(BOLD),
            }
            for i, td in enumerate((c for c in tr.elements() if c.tag in ("td", "th")), 1)
        ]
        rows.append({"section": section, "row_pos": counters[section], "cells": cells})
    return {
        "table_pos": table_pos,
        "caption": caption.text().strip() if caption is not None else None,
        "in_scope": in_scope,
        "rows": rows,
    }
