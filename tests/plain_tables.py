"""A simple, slow reference parser for well-formed HTML tables, built on ``html.parser``."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import count, product


@dataclass
class ParsedTable:
    number: int
    parent: int | None
    height: int = 0
    cells: dict = field(default_factory=dict)
    text: list = field(default_factory=list)

    def text_at(self, *position):
        return (
            re.sub("[ \t\n\f\r]+", " ", "".join(self.cells.get(position, ""))).strip(
                " "
            )
            or None
        )


class TableReader(HTMLParser):
    def __init__(self):
        super().__init__()
        self.tables, self.open = [], []

    def handle_starttag(self, tag, attrs):
        table = self.open[-1] if self.open else None
        if tag == "table":
            self.open.append(ParsedTable(len(self.tables), table and table.number))
            self.tables.append(self.open[-1])
        elif tag == "tr":
            table.height += 1
        elif tag == "br":
            self.handle_data(" ")
        elif tag in ("td", "th"):
            row, table.text = table.height - 1, []
            column = next(index for index in count() if (row, index) not in table.cells)
            spans = (
                range(int(dict(attrs).get(name, 1))) for name in ("rowspan", "colspan")
            )
            for row_offset, column_offset in product(*spans):
                table.cells[row + row_offset, column + column_offset] = table.text

    def handle_endtag(self, tag):
        if tag == "table":
            self.open.pop()
        elif tag in ("td", "th"):
            self.open[-1].text = []

    def handle_data(self, data):
        for table in self.open:
            table.text.append(data)


def reference_cells(pages: Iterable[tuple[int, str | None]]) -> Iterator[tuple]:
    """Yield (page ID, table, row, column, parent table, header, text) for each data cell."""
    for page_id, page_html in pages:
        reader = TableReader()
        reader.feed(page_html or "")
        for table in reader.tables:
            columns = [column for row, column in table.cells if row == 0]
            for row, column in product(range(1, table.height), columns):
                header_and_text = table.text_at(0, column), table.text_at(row, column)
                yield page_id, table.number, row - 1, column, table.parent, *header_and_text
