"""Tables of an HTML page as grids of cell texts.

Nested tables and cells that span rows or columns need a memory of what is open, so a page
is read once from start to end by the standard parser.  Pages are independent of each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

MOST_COLUMNS_SPANNED = 1000


def _span(value: str | None) -> int:
    number = (value or "").strip()
    return int(number) if number.isascii() and number.isdigit() and int(number) > 0 else 1


class _Cell:
    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.is_header, self.parts = tag == "th", []
        self.columns = min(_span(attributes.get("colspan")), MOST_COLUMNS_SPANNED)
        self.rows = _span(attributes.get("rowspan"))


class _Tables(HTMLParser):
    """Rows of cells of every table, in the order of the tables' start tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables: list[list[list[_Cell]]] = []
        # The tables that are open, each with its open cell, if any.
        self.open: list[list] = []

    def _blank(self) -> None:
        if self.open and self.open[-1][1]:
            self.open[-1][1].parts.append(" ")

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self._blank()
            self.tables.append([])
            self.open.append([self.tables[-1], None])
        elif tag == "br":
            self._blank()
        elif self.open and tag == "tr":
            self.open[-1][0].append([])
            self.open[-1][1] = None
        elif self.open and tag in ("td", "th"):
            rows = self.open[-1][0]
            if not rows:
                rows.append([])
            # Of repeated attributes the first one counts.
            rows[-1].append(_Cell(tag, dict(reversed(attrs))))
            self.open[-1][1] = rows[-1][-1]

    def handle_endtag(self, tag):
        if self.open and tag == "table":
            self.open.pop()
        elif self.open and tag in ("td", "th", "tr"):
            self.open[-1][1] = None

    def handle_data(self, data):
        if self.open and self.open[-1][1]:
            self.open[-1][1].parts.append(data)


def table_cells(html: str | None) -> Iterator[tuple[int, int, int, bool, str]]:
    """(table, row, column, is header, text) for each place of each table's grid, numbered from 1.

    A cell starts in the first free column of its row and takes places to the right and below as its
    spans say, as far as the table has rows.  A place keeps its first cell.
    """
    parser = _Tables()
    parser.feed(html or "")
    parser.close()
    for number, rows in enumerate(parser.tables, 1):
        grid: list[dict[int, tuple[bool, str]]] = [{} for _ in rows]
        for at, row in enumerate(rows):
            free = 1
            for cell in row:
                while free in grid[at]:
                    free += 1
                found = cell.is_header, re.sub(r"\s+", " ", "".join(cell.parts)).strip()
                for line in grid[at : at + cell.rows]:
                    for column in range(free, free + cell.columns):
                        line.setdefault(column, found)
            for column, found in sorted(grid[at].items()):
                yield number, at + 1, column, *found
            grid[at] = {}
