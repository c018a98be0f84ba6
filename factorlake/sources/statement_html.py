"""Extraction of the figures table from stored statement pages.

Reading HTML is the one step that Spark's built-in functions cannot express,
so it runs as a small per-page helper inside ``mapInArrow``: Spark partitions
the pages, ships Arrow batches of (key, html) to Python workers and gets back
Arrow batches of table rows. Everything after the extraction (label lookup,
number parsing, status) is done with Spark expressions.

The helper follows the conventions of common HTML table readers:

* tables are counted in document order, nested tables included, and a table
  counts only when it holds some non-blank text;
* ``<script>`` and ``<style>`` content is not text, and any element whose
  inline style says ``display:none`` is dropped with everything inside it;
* a table's rows are its own ``<tr>`` elements (not those of nested tables);
  rows inside ``<thead>`` are header rows, and without a ``<thead>`` the
  leading rows made only of ``<th>`` cells are;
* a cell's text is all of its descendant text with entities decoded and white
  space runs collapsed; ``colspan`` and ``rowspan`` repeat a cell's text into
  every position it covers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa

_WS = re.compile(r"\s+")
_HIDDEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_SKIP_TEXT = {"script", "style"}
_VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
}


def _span(value: str | None) -> int:
    if value is None:
        return 1
    try:
        n = int(str(value).strip())
    except (TypeError, ValueError):
        return 1
    return n if n > 0 else 1


class _Table:
    __slots__ = ("has_text", "rows")

    def __init__(self) -> None:
        self.has_text = False
        # Each row: (is_header_section, [(is_th, text, colspan, rowspan), ...])
        self.rows: list[tuple[bool, list[tuple[bool, str, int, int]]]] = []


# Elements whose end tag may be left out, by the start tags that end them.
_CLOSED_BY = {"p": ("p",), "td": ("td", "th", "p"), "th": ("td", "th", "p"), "tr": ("td", "th", "p", "tr")}


class _TableCollector(HTMLParser):
    """Collects every table of a document, in document (start-tag) order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables: list[_Table] = []
        self._stack: list[tuple[_Table, dict]] = []  # open tables with their cursor state
        self._hidden_depth = 0  # >0 while inside a display:none element
        self._open_tags: list[tuple[str, bool]] = []  # (tag, opened_hidden_scope)
        self._skip_text = 0

    # -- helpers -----------------------------------------------------------
    def _cur(self):
        return self._stack[-1] if self._stack else None

    def _close_cell(self, state: dict) -> None:
        cell = state.get("cell")
        if cell is not None:
            is_th, parts, colspan, rowspan = cell
            text = _WS.sub(" ", "".join(parts)).strip()
            state["row"].append((is_th, text, colspan, rowspan))
            state["cell"] = None

    def _close_row(self, table: _Table, state: dict) -> None:
        self._close_cell(state)
        if state.get("row") is not None:
            table.rows.append((state["in_thead"], state["row"]))
            state["row"] = None

    # -- parser callbacks --------------------------------------------------
    def handle_starttag(self, tag, attrs):
        if tag in _VOID:
            return
        while self._open_tags and self._open_tags[-1][0] in _CLOSED_BY.get(tag, ()):
            self._hidden_depth -= self._open_tags.pop()[1]
        attrs = dict(attrs)
        style = attrs.get("style")
        hidden = style is not None and _HIDDEN.search(style) is not None
        self._open_tags.append((tag, hidden))
        if hidden:
            self._hidden_depth += 1
        if tag in _SKIP_TEXT:
            self._skip_text += 1
        if self._hidden_depth:
            return
        cur = self._cur()
        if tag == "table":
            t = _Table()
            self.tables.append(t)
            self._stack.append((t, {"row": None, "cell": None, "in_thead": False, "cells_of": None}))
        elif cur is None:
            return
        elif tag == "thead":
            cur[1]["in_thead"] = True
        elif tag in ("tbody", "tfoot"):
            cur[1]["in_thead"] = False
        elif tag == "tr":
            self._close_row(*cur)
            cur[1]["row"] = []
        elif tag in ("td", "th"):
            state = cur[1]
            self._close_cell(state)
            if state["row"] is None:
                state["row"] = []
            state["cell"] = (tag == "th", [], _span(attrs.get("colspan")), _span(attrs.get("rowspan")))

    def handle_endtag(self, tag):
        if tag in _VOID:
            return
        # Pop to the matching open tag (tolerates unclosed inner tags).
        idx = None
        for i in range(len(self._open_tags) - 1, -1, -1):
            if self._open_tags[i][0] == tag:
                idx = i
                break
        if idx is None:
            return
        visible_before = self._hidden_depth == 0
        for name, hidden in reversed(self._open_tags[idx:]):
            if visible_before:
                self._end_visible(name)
            if hidden:
                self._hidden_depth -= 1
            if name in _SKIP_TEXT:
                self._skip_text -= 1
            visible_before = self._hidden_depth == 0
        del self._open_tags[idx:]

    def _end_visible(self, tag):
        cur = self._cur()
        if cur is None:
            return
        table, state = cur
        if tag == "table":
            self._close_row(table, state)
            self._stack.pop()
        elif tag == "thead":
            self._close_row(table, state)
            state["in_thead"] = False
        elif tag == "tr":
            self._close_row(table, state)
        elif tag in ("td", "th"):
            self._close_cell(state)

    def handle_data(self, data):
        if self._hidden_depth or self._skip_text or not self._stack:
            return
        if data.strip():
            for t, _ in self._stack:
                t.has_text = True
        cell = self._stack[-1][1].get("cell")
        if cell is not None:
            cell[1].append(data)
        # Text of a nested table's cell is also text of the enclosing cell.
        for _, state in self._stack[:-1]:
            outer = state.get("cell")
            if outer is not None:
                outer[1].append(data)

    def close(self):
        super().close()
        while self._stack:
            table, state = self._stack.pop()
            self._close_row(table, state)


def _expand(rows: list[list[tuple[bool, str, int, int]]]) -> list[list[str]]:
    """Lay out cells on a grid, repeating colspan/rowspan text into covered positions."""
    out: list[list[str]] = []
    carry: dict[int, tuple[str, int]] = {}  # column -> (text, rows still covered)
    for row in rows:
        grid: list[str] = []
        col = 0
        cells = list(row)
        i = 0
        while i < len(cells) or col in carry:
            if col in carry:
                text, left = carry.pop(col)
                grid.append(text)
                if left > 1:
                    carry[col] = (text, left - 1)
                col += 1
                continue
            _, text, colspan, rowspan = cells[i]
            i += 1
            for _ in range(colspan):
                grid.append(text)
                if rowspan > 1:
                    carry[col] = (text, rowspan - 1)
                col += 1
        out.append(grid)
    return out


def split_rows(table: _Table) -> tuple[list[list[str]], list[list[str]]]:
    """Header rows and body rows of a table as cell texts: the header is its header section or the leading all-<th> rows."""
    has_thead = any(in_head for in_head, _ in table.rows)
    if has_thead:
        return tuple(_expand([cells for in_head, cells in table.rows if in_head == part]) for part in (True, False))
    rows = [cells for _, cells in table.rows]
    header = 0
    while header < len(rows) and rows[header] and all(is_th for is_th, *_ in rows[header]):
        header += 1
    # Spans are laid out over the whole table so a header rowspan still shifts body cells.
    grid = _expand(rows)
    return grid[:header], grid[header:]


def read_text_table(html: str, table_index: int = 3) -> tuple[int, list[list[str]] | None]:
    """Return (number of text-bearing tables, body rows of the table at ``table_index``)."""
    count, table = _text_table(html, table_index)
    return count, table and split_rows(table)[1]


def _text_table(html: str, table_index: int) -> tuple[int, _Table | None]:
    parser = _TableCollector()
    try:
        parser.feed(html)
        parser.close()
    except (AssertionError, ValueError):  # markup that the parser gives up on; what it read before still counts
        pass
    tables = [t for t in parser.tables if t.has_text]
    if len(tables) <= table_index:
        return len(tables), None
    return len(tables), tables[table_index]


ROWS_TYPE = pa.list_(pa.list_(pa.string()))

# Pages held as Python objects at a time, however many come in one batch.
PAGES_AT_ONCE = 100


def extract_batches(
    batches: Iterator[pa.RecordBatch], table_index: int = 3
) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: adds ``text_tables``, ``header`` (the last header row) and ``rows`` for every page of a batch.

    Pages flagged ``error_page`` are passed through unparsed. The ``html``
    column is dropped from the output so it never travels further. A batch is read and
    returned in parts, so that memory does not grow with the number of pages in it.
    """
    parts = (whole.slice(at, PAGES_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, PAGES_AT_ONCE))
    for batch in parts:
        names = batch.schema.names
        htmls = batch.column(names.index("html")).to_pylist()
        errors = batch.column(names.index("error_page")).to_pylist()
        counts: list[int | None] = []
        headers: list[list[str] | None] = []
        rows: list[list[list[str]] | None] = []
        for html, err in zip(htmls, errors):
            if err or html is None:
                counts.append(None)
                headers.append(None)
                rows.append(None)
                continue
            n, table = _text_table(html, table_index)
            header, body = split_rows(table) if table else (None, None)
            counts.append(n)
            headers.append(header[-1] if header else None)
            rows.append(body)
        keep = [batch.column(i) for i, n in enumerate(names) if n != "html"]
        keep_names = [n for n in names if n != "html"]
        yield pa.RecordBatch.from_arrays(
            keep + [pa.array(counts, pa.int32()), pa.array(headers, ROWS_TYPE.value_type), pa.array(rows, ROWS_TYPE)],
            names=keep_names + ["text_tables", "header", "rows"],
        )
