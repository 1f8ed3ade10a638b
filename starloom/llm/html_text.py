"""Visible text of web pages, laid out as a reader sees it.

The page becomes a tree in which tags that HTML leaves out are closed or
opened as browsers do.  Blocks keep their spacing, list items their marks, and
table cells stand in aligned columns.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_UNSEEN = set("head title script style template noscript iframe object audio video canvas svg datalist".split())
_PARAGRAPH = set("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure".split())
_BLOCK = _PARAGRAPH | set(
    "address article aside body caption dd details dialog div dt fieldset figcaption footer form header hgroup hr html "
    "legend li main menu nav option section summary tr".split())
#: An opening tag ends these open elements, looking no further out than the given ones.
_ENDS = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select datalist"),
    "td": ("td th", "table"), "th": ("td th", "table"), "tr": ("td th tr caption", "table"),
    "tbody": ("td th tr thead tbody tfoot caption", "table"), "thead": ("td th tr thead tbody tfoot caption", "table"),
    "tfoot": ("td th tr thead tbody tfoot caption", "table"), "body": ("head", "html"),
}
_ENDS = {tag: (set(closed.split()), set(limit.split())) for tag, (closed, limit) in _ENDS.items()}
_TABLE = set("table thead tbody tfoot tr".split())
#: All that can stand in a head; any other element ends it.
_IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title head".split())
#: Elements nested deeper become siblings, as in browsers.
_DEEPEST = 512
#: Elements whose content holds no tags, and those of them whose content is plain text.
_RAW = set("iframe noembed noframes script style textarea title xmp".split())
_ESCAPED = {"textarea", "title"}
_TAG = re.compile(r"</?([a-zA-Z][^\s/>]*)")
_ATTRIBUTE = re.compile(r"[\s/]*([^\s/>][^\s/>=]*)(?:\s*=\s*(\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z)|[^\s>]*))?")
_TAG_END = re.compile(r"[\s/]*>")
#: Leading zeros of a numbered character, and numbers beyond all characters.
_ZEROS, _NO_CHARACTER = re.compile(r"&#0+(?=[0-9])"), re.compile(r"&#[0-9]{8,};?")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
_BLANKS = re.compile(r"[ \t\n\r\f]+")


class _Node:
    __slots__ = ("tag", "attrs", "parts", "seen")

    def __init__(self, tag: str, attrs: dict, seen: bool):
        self.tag, self.attrs, self.parts, self.seen = tag, attrs, [], seen


class _Exact(str):
    """Text whose blanks and line ends count."""


def _plain(text: str) -> str:
    """Text with its character references replaced."""
    return unescape(_NO_CHARACTER.sub("\N{REPLACEMENT CHARACTER}", _ZEROS.sub("&#", text))) if "&" in text else text


def _number(text: str, beyond: int) -> int:
    """A count given as an attribute: 1 if it is none, ``beyond`` if it is too long to matter."""
    if not (text.isascii() and text.isdigit()):
        return 1
    digits = text.lstrip("0")
    return int(digits or "0") if len(digits) < 10 else beyond


class _Tree:
    """Collects nodes in document order; a node's parts are texts and nodes."""

    def __init__(self) -> None:
        self.open = [_Node("", {}, True)]
        self.nodes = list(self.open)

    def read(self, html: str) -> None:
        """Take a page apart into tags and text, each character once.

        As in browsers, a tag that the page ends in is left out, and so is
        everything between ``<!``, ``<?`` or a nameless ``</`` and the next ``>``.
        """
        at = 0
        while at < len(html):
            start = html.find("<", at)
            tag = _TAG.match(html, start) if start >= 0 else None
            if tag is None:
                mark = html[start + 1:start + 2] if start >= 0 else ""
                if start >= 0 and mark not in ("!", "?", "/"):  # a plain sign
                    self.handle_data(_plain(html[at:start]) + "<")
                    at = start + 1
                    continue
                self.handle_data(_plain(html[at:start] if start >= 0 else html[at:]))
                if start < 0:
                    return
                comment = html.startswith("<!--", start)
                end = html.find("-->" if comment else ">", start + 2)
                if end < 0:
                    return
                at = end + (3 if comment else 1)
                continue
            if start > at:
                self.handle_data(_plain(html[at:start]))
            attrs, at = {}, tag.end()
            while not (end := _TAG_END.match(html, at)):
                attribute = _ATTRIBUTE.match(html, at)
                if not attribute:
                    return
                value = attribute[2] or ""
                attrs.setdefault(attribute[1].lower(), _plain(value.strip(value[0]) if value[:1] in ("'", '"') else value))
                at = attribute.end()
            at, name = end.end(), tag[1].lower()
            if html[start + 1] == "/":
                self.handle_endtag(name)
                continue
            self.handle_starttag(name, attrs)
            if name in _RAW:
                close = re.compile(f"</{name}(?=[\\s/>])", re.I).search(html, at)
                content = html[at:close.start() if close else len(html)]
                self.handle_data(_plain(content) if name in _ESCAPED else content)
                at = close.start() if close else len(html)

    def _close(self, tags: set, limits: set) -> None:
        """Close the outermost open element among ``tags`` inside the innermost of ``limits``."""
        found = 0
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in limits:
                break
            if self.open[depth].tag in tags:
                found = depth
        if found:
            del self.open[found:]

    def _end_head(self) -> None:
        """Close an open head, unless one of its own elements is open too."""
        if self.open[-1].tag == "head":
            self.open.pop()

    def handle_starttag(self, tag: str, values: dict[str, str]) -> None:
        if tag not in _IN_HEAD:
            self._end_head()
        if tag in _ENDS:
            self._close(*_ENDS[tag])
        elif tag in _BLOCK:
            self._close({"p"}, {"table", "td", "th", "li"})
        if tag in ("td", "th", "tr", "thead", "tbody", "tfoot"):  # they end whatever stands loose in their table
            depth = next((d for d in range(len(self.open) - 1, 0, -1) if self.open[d].tag in _TABLE), None)
            if depth:
                del self.open[depth + 1:]
        if tag in ("td", "th") and self.open[-1].tag in ("table", "thead", "tbody", "tfoot"):
            self.handle_starttag("tr", {})
        seen = (self.open[-1].seen and tag not in _UNSEEN and "hidden" not in values
                and not _HIDDEN.search(values.get("style", "")) and not (tag == "input" or tag == "dialog" and "open" not in values))
        node = _Node(tag, values, seen)
        empty = tag in _VOID or tag == "form" and self.open[-1].tag in _TABLE  # a form between cells doesn't hold them
        self.open[-1].parts.append(node)
        self.nodes.append(node)
        if not empty and len(self.open) < _DEEPEST:
            self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
            elif self.open[depth].tag != "table" or tag == "body":
                continue
            break

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\n\r\f"):
            self._end_head()
        if self.open[-1].seen:
            self.open[-1].parts.append(_Exact(data) if any(n.tag in ("pre", "textarea") for n in self.open[-4:]) else data)


def _flat(parts: list) -> str:
    """Join texts and breaks.  A number asks for at least that many line ends."""
    out, line_ends, blank = [], 0, False
    for part in parts:
        if isinstance(part, int):
            line_ends = max(line_ends, part) if part > 0 else line_ends + 1
            continue
        text = part if isinstance(part, _Exact) else _BLANKS.sub(" ", part)
        if not isinstance(part, _Exact):
            if line_ends or blank or not out:
                text = text.lstrip(" ")
            if not text:
                continue
        if line_ends and out:
            out[-1] = out[-1].rstrip(" ")
            out.append("\n" * line_ends)
        out.append(text)
        line_ends, blank = 0, text.endswith(" ")
    return "".join(out).strip("\n").rstrip()


def _table(rows: list[list[tuple[str, int, int]]]) -> str:
    """Cells in columns as wide as their longest line; a cell may span several columns and rows."""
    widths: dict[int, int] = {}
    grid, taken = [], []  # taken: columns from and to that a cell above reaches down to, and its last row
    for number, row in enumerate(rows):
        at, placed, passed, deep = 0, [], 0, []
        for text, wide, high in row:
            while passed < len(taken) and taken[passed][0] <= at:
                if taken[passed][2] >= number:
                    at = max(at, taken[passed][1])
                passed += 1
            lines = text.split("\n")
            placed.append((at, lines))
            widths[at] = max(widths.get(at, 0), *map(len, lines)) if wide == 1 else widths.get(at, 0)
            if high > 1:
                deep.append((at, at + wide, number + high - 1))
            at += wide
        if deep:
            taken = sorted([t for t in taken if t[2] > number] + deep)
        grid.append(placed)
    starts, last = {}, 0
    for column in sorted(widths):
        starts[column] = last
        last += widths[column] + 2
    out = []
    for placed in grid:
        for height in range(max((len(lines) for _, lines in placed), default=0)):
            line = ""
            for at, lines in placed:
                if height < len(lines) and lines[height]:
                    line = line.ljust(starts[at]) + ("  " if len(line) > starts[at] else "") + lines[height]
            out.append(line.rstrip())
    return "\n".join(out)


def _rendered(node: _Node) -> list:
    """A node's texts and breaks; its child nodes are rendered already."""
    if not node.seen:
        return []
    if node.tag == "br":
        return [-1]
    if node.tag == "table":
        rows = [p for p in node.parts if isinstance(p, tuple)]
        above = [p for p in node.parts if not isinstance(p, tuple)]
        return [2, *above, 1, _Exact(_table([cells for _, cells in rows])), 2]
    if node.tag in ("thead", "tbody", "tfoot"):
        return node.parts
    if node.tag == "tr":  # what stands beside the cells goes above the table, as in browsers
        loose = [p for p in node.parts if not isinstance(p, tuple) and not (isinstance(p, _Exact) and not p.strip())]
        return [*loose, ("row", [p[1] for p in node.parts if isinstance(p, tuple)])]
    if node.tag in ("td", "th"):
        wide, high = (_number(node.attrs.get(side, ""), 1000) for side in ("colspan", "rowspan"))
        # No rows at all means all that follow.
        return [("cell", (_flat(_loose(node.parts)), min(1000, max(1, wide)), high or 1 << 30))]
    parts = _loose(node.parts)
    if node.tag == "li":
        text = _flat([min(p, 1) if isinstance(p, int) else p for p in parts])
        return [1, _Exact(node.attrs["mark"] + text.replace("\n", "\n" + " " * len(node.attrs["mark"]))), 1]
    if node.tag in _BLOCK:
        space = 2 if node.tag in _PARAGRAPH else 1
        return [space, *parts, space]
    return parts


def _loose(parts: list) -> list:
    """Rows and cells outside a table, as plain text."""
    out = []
    for p in parts:
        if isinstance(p, tuple):
            cells = p[1] if p[0] == "row" else [p[1]]
            out += [1, "  ".join(text for text, *_ in cells), 1]
        else:
            out.append(p)
    return out


def page_text(html: str | None) -> str:
    """Visible text of a page; empty for null.  Broken markup is read as far as it makes sense."""
    tree = _Tree()
    tree.read(html or "")
    for node in tree.nodes:
        if node.tag in ("ul", "ol", "menu"):
            number = _number(node.attrs.get("start", ""), 1)
            for item in (p for p in node.parts if isinstance(p, _Node) and p.tag == "li"):
                item.attrs["mark"] = f"{number}. " if node.tag == "ol" else "- "
                number += 1
    done: dict[int, list] = {}
    for node in reversed(tree.nodes):  # children come after their parents, so no recursion is needed
        parts: list = []
        for p in node.parts:
            if isinstance(p, _Node):
                inner = done.pop(id(p))
                parts = inner if not parts else parts + inner if len(parts) < 8 else (parts.extend(inner) or parts)
            else:
                parts = [*parts, p] if len(parts) < 8 else (parts.append(p) or parts)
        node.parts = parts
        if node.tag == "li":
            node.attrs.setdefault("mark", "- ")
        done[id(node)] = _rendered(node)
    return _flat(_loose(done[id(tree.nodes[0])]))


def visible_text(html: Column) -> Column:
    """Visible text of a column of HTML pages."""

    @F.pandas_udf("string")
    def of(pages: pd.Series) -> pd.Series:
        return pages.map(page_text, na_action=None)

    return of(html)
