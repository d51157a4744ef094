"""Reading one HTML table out of a page, for use inside Spark tasks.

This is the only per-row Python in the package: Spark has no HTML reader that
keeps empty cells and decodes ``&nbsp;``.  It uses the standard library's
``html.parser`` and is called once per page from Python UDFs, so pages are parsed
in parallel on the executors.  A table of plain tags is split by one regular
expression instead, which gives the same rows several times faster, and one whose rows
hold nothing but cells of text and links is read cell by cell, which is faster again.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser

LEAD_CHANGE_CLASS = "bbr-play-leadchange"
TIE_CLASS = "bbr-play-tie"

TABLE_MISSING = "missing table"
TABLE_EMPTY = "empty table"
TABLE_ROWS = "rows"


class _Cell:
    __slots__ = ("parts", "classes", "rowspan")

    def __init__(self, classes: list[str], rowspan: int):
        self.parts: list[str] = []
        self.classes = classes
        self.rowspan = rowspan

    @property
    def text(self) -> str | None:
        text = "".join(self.parts)
        return text if text else None


def _classes_and_rowspan(attrs: list[tuple[str, str | None]]) -> tuple[list[str], int]:
    values = dict(attrs)
    classes = (values.get("class") or "").split()
    try:
        return classes, int(values.get("rowspan") or 1)
    except ValueError:
        return classes, 1


class _TableReader(HTMLParser):
    """Collects the rows of the first ``<table id=...>`` and, optionally, its anchors."""

    def __init__(self, table_id: str):
        super().__init__(convert_charrefs=True)
        self.table_id = table_id
        self.found = False
        self.done = False
        self.depth = 0
        self.rows: list[list[_Cell]] = []
        self.anchors: list[tuple[str | None, list[str]]] = []
        self._row: list[_Cell] | None = None
        self._cell: _Cell | None = None
        self._anchor: list[str] | None = None
        self._anchor_href: str | None = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            if self.found:
                self.depth += 1
            elif dict(attrs).get("id") == self.table_id:
                self.found = True
                self.depth = 1
            return
        if not self.found:
            return
        if tag == "tr":
            self._close_row()
            self._row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self._row is None:
                self._row = []
            self._cell = _Cell(*_classes_and_rowspan(attrs)) if attrs else _Cell([], 1)
        elif tag == "a":
            self._anchor = []
            self._anchor_href = dict(attrs).get("href")

    def handle_endtag(self, tag):
        if self.done or not self.found:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._close_row()
                self.done = True
        elif tag == "tr":
            self._close_row()
        elif tag in ("td", "th"):
            self._close_cell()
        elif tag == "a" and self._anchor is not None:
            self.anchors.append((self._anchor_href, self._anchor))
            self._anchor = None

    def handle_data(self, data):
        if self.done or not self.found:
            return
        if self._cell is not None:
            self._cell.parts.append(data)
        if self._anchor is not None:
            self._anchor.append(data)

    def _close_cell(self):
        if self._cell is not None and self._row is not None:
            self._row.append(self._cell)
        self._cell = None

    def _close_row(self):
        self._close_cell()
        if self._row is not None:
            self.rows.append(self._row)
        self._row = None


# Constructs whose content is not parsed as tags: an opening one left open before
# the table's start tag could hide that tag from the parser.
_HIDING = (("<!--", "-->"), ("<![", "]>"), ("<script", "</script"), ("<style", "</style"),
           ("<textarea", "</textarea"), ("<title", "</title"))
_ANY_TABLE = re.compile(r"<table\b[^>]*>", re.IGNORECASE)
_TABLE_END = re.compile(r"</table>", re.IGNORECASE)
# Tags that can be read in one way only, and elements whose content is parsed as usual.
_PLAIN_TAG = re.compile(r'<(?:/([a-z]+)|([a-z]+)((?: [a-z][-a-z]*="[^"<>&]*")*))>')
_PLAIN_ATTRIBUTE = re.compile(r' ([-a-z]+)="([^"]*)"')
_PLAIN_ELEMENTS = frozenset("table caption colgroup thead tbody tfoot tr th td a span div p b i em strong small sub sup br".split())
# A table of closed rows of closed cells, which hold text and links only.  No repetition gives back what it took.
_ATTRIBUTES = r'(?: [a-z][-a-z]*="[^"<>&]*+")*+'
_LINK = rf"<a({_ATTRIBUTES})>([^<]*+)</a>"
_CELL = rf"<t[dh]({_ATTRIBUTES})>((?:[^<]++|<a{_ATTRIBUTES}>[^<]*+</a>)*+)</t[dh]>"
_SECTION = rf"<t(?:head|body|foot){_ATTRIBUTES}>|</t(?:head|body|foot)>"
_REGULAR_TABLE = re.compile(rf"<table({_ATTRIBUTES})>(?:[^<]++|{_SECTION}|<tr{_ATTRIBUTES}>(?:[^<]++|{_CELL})*+</tr>)*+</table>")
_REGULAR_CELL = re.compile(_CELL)
_REGULAR_LINK = re.compile(_LINK)
_ANY_TAG = re.compile(r"<[^>]*>")
_FEED_CHUNK = 1 << 16
_FIRST_ROW_CHUNK = 1 << 10


def _start_tag(table_id: str) -> re.Pattern:
    return re.compile(r"<(?i:table)\b[^>]*\b(?i:id)\s*=\s*[\"']?" + re.escape(table_id) + r"(?=[\"'\s/>])")


def _table_start(html: str, table_id: str) -> int:
    """Where parsing can start without changing what it finds: the table's start tag, or 0.

    The parser would skip everything before the first start tag of the table, so
    starting there gives the same rows, provided nothing before it is an open
    comment, script or similar, an unfinished tag, or a table whose id is written
    with character references.
    """
    found = _start_tag(table_id).search(html)
    if found is None:
        return 0
    prefix = html[:found.start()].lower()
    if prefix.rfind("<") > prefix.rfind(">"):
        return 0
    for opener, closer in _HIDING:
        at = prefix.rfind(opener)
        if at >= 0 and prefix.find(closer, at + len(opener)) < 0:
            return 0
    if any("&" in tag.group(0) for tag in _ANY_TABLE.finditer(prefix)):
        return 0
    return found.start()


@lru_cache(maxsize=4096)
def _attributes(text: str) -> list[tuple[str, str]]:
    return _PLAIN_ATTRIBUTE.findall(text)


def _decoded(text: str) -> str:
    return unescape(text) if "&" in text else text


@lru_cache(maxsize=1 << 14)
def _text_cell(attributes: str, content: str) -> _Cell:
    """A cell of text alone; most are blank or hold a clock or a score, so equal ones are shared."""
    cell = _Cell(*_classes_and_rowspan(_attributes(attributes)))
    cell.parts = [_decoded(content)]
    return cell


def _read_regular_table(source: str, table_id: str) -> _TableReader | None:
    """The table that ``source`` holds, or None unless its rows hold only cells of text and links."""
    table = _REGULAR_TABLE.fullmatch(source)
    if table is None or dict(_attributes(table[1])).get("id") != table_id:
        return None
    reader = _TableReader(table_id)
    reader.found = reader.done = True
    for row in source.split("</tr>")[:-1]:
        cells = []
        for attributes, content in _REGULAR_CELL.findall(row):
            cell = _text_cell(attributes, "" if "<" in content else content)
            if "<" in content or cell.rowspan > 1:
                cell = _Cell(cell.classes, cell.rowspan)
                cell.parts = [_decoded(text) for text in _ANY_TAG.split(content)]
                reader.anchors += [(dict(_attributes(values)).get("href"), [_decoded(text)])
                                   for values, text in _REGULAR_LINK.findall(content)]
            cells.append(cell)
        reader.rows.append(cells)
    return reader


def _read_plain_table(html: str, at: int, table_id: str) -> _TableReader | None:
    """The table that starts at ``at``, or None unless it ends and holds only text and plain tags."""
    end = _TABLE_END.search(html, at)
    if end is None:
        return None
    source = html[at:end.end()].replace("&nbsp;", "\u00a0")
    regular = _read_regular_table(source, table_id)
    if regular is not None:
        return regular
    parts = _PLAIN_TAG.split(source)
    texts, closed, opened, attributes = (parts[i::4] for i in range(4))
    if source.count("<") != len(opened) or not _PLAIN_ELEMENTS.issuperset(filter(None, {*closed, *opened})):
        return None
    reader = _TableReader(table_id)
    for text, end_tag, start_tag, values in zip(texts, closed, opened, attributes):
        if text:
            reader.handle_data(_decoded(text))
        if start_tag:
            reader.handle_starttag(start_tag, _attributes(values) if values else ())
        else:
            reader.handle_endtag(end_tag)
    return reader if reader.done else None


def read_table(html: str, table_id: str, one_row: bool = False) -> _TableReader:
    """Parse ``html`` from the table's start tag, stopping once the table has closed.

    With ``one_row``, parsing stops soon after the table's first row.
    """
    reader = _TableReader(table_id)
    step = _FIRST_ROW_CHUNK if one_row else _FEED_CHUNK
    if html and table_id in html:
        at = _table_start(html, table_id)
        plain = None if one_row else _read_plain_table(html, at, table_id)
        if plain is not None:
            return plain
        while at < len(html) and not reader.done and not (one_row and reader.rows):
            reader.feed(html[at:at + step])
            at += step
        reader.close()
    return reader


def _spread_rowspans(rows: list[list[_Cell]]) -> list[list[_Cell]]:
    """Place a cell spanning n rows at the same position in each of the next n - 1 rows."""
    out = [list(r) for r in rows]
    for i, row in enumerate(rows):
        for pos, cell in enumerate(out[i]):
            if cell.rowspan <= 1 or cell not in row:
                continue
            for j in range(i + 1, min(i + cell.rowspan, len(out))):
                out[j].insert(min(pos, len(out[j])), cell)
    return out


def _row_event(cells: list[_Cell]) -> str | None:
    for cell in cells:
        if LEAD_CHANGE_CLASS in cell.classes:
            return "Lead change"
        if TIE_CLASS in cell.classes:
            return "Tie"
    return None


def play_rows(html: str | None, table_id: str = "pbp") -> tuple[str, list[tuple]]:
    """(state, rows) for a game page: rows are (seq, a, b, c, d, e, f, event).

    seq is the row's position plus one, so the first row is 2 (line 1 of a
    stored log is its header).  Cell texts keep their spacing; empty texts
    are null.  The first row carries no flag.
    """
    reader = read_table(html or "", table_id)
    if not reader.found:
        return TABLE_MISSING, []
    if not reader.rows:
        return TABLE_EMPTY, []
    rows = _spread_rowspans(reader.rows)
    out = []
    for i, cells in enumerate(rows):
        texts = [c.text for c in cells[:6]] + [None] * (6 - min(len(cells), 6))
        event = _row_event(cells) if i > 0 else None
        out.append((i + 2, *texts, event))
    return TABLE_ROWS, out


def table_state(html: str | None, table_id: str = "pbp") -> str:
    """Whether a game page's table is missing, empty or has rows, as ``play_rows`` tells it."""
    reader = read_table(html or "", table_id, one_row=True)
    return TABLE_MISSING if not reader.found else TABLE_ROWS if reader.rows else TABLE_EMPTY


def table_anchors(html: str | None, table_id: str = "games") -> list[tuple[int, str | None, bool]]:
    """(anchor_no, href, blank) for every anchor inside the first table with ``table_id``.

    ``blank`` is true when the anchor's text is empty after removing white space.
    """
    reader = read_table(html or "", table_id)
    return [(n, href, not "".join(parts).strip())
            for n, (href, parts) in enumerate(reader.anchors, start=1)]


def play_links(html: str | None, table_id: str = "pbp") -> list[tuple[str, str]] | None:
    """Distinct (href, text) of the anchors inside a game page's play table; None if the table has no rows."""
    reader = read_table(html or "", table_id)
    if not reader.rows:
        return None
    return list(dict.fromkeys((href, "".join(parts).strip()) for href, parts in reader.anchors if href))
