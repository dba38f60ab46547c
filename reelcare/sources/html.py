"""Extract tables, including nested tables, from stored HTML pages.

Spark strips irrelevant markup. Python then matches table tags by nesting depth and, for the
requested tables, expands row and column spans and decodes entities.
"""

from __future__ import annotations

import html
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reelcare.functions.sql import quoted

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches the rest of a tag after its name. A quoted attribute value may contain '>'.
_TAG_END = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+>"""
_NAME_END = r"(?=[\s/>])"
_MARKUP = (
    r"(?is)<(?:!--.*?(?:-->|\z)"
    rf"|(script|style){_NAME_END}.*?(?:</\1\s*>|\z)"
    rf"|(?!/?(?:table|tr|td|th|br){_NAME_END})/?[a-z!?]{_TAG_END})"
)

_TABLE_TAG = re.compile(rf"<(/?)table{_NAME_END}{_TAG_END}", re.IGNORECASE)
_STRUCTURE = re.compile(rf"<(/?(?:tr|td|th)){_NAME_END}({_TAG_END})", re.IGNORECASE)
_BREAK = re.compile(rf"</?br{_NAME_END}{_TAG_END}", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""([^\s=/>]+)\s*=\s*("[^"]*"|'[^']*'|[^\s>]*)""")
_SPAN = re.compile(r"""["']?\s*0*([1-9][0-9]*)""")
_WHITESPACE = re.compile(r"\s+", re.ASCII)
# The HTML standard treats a larger colspan as invalid and clamps it to this value.
MAX_COLSPAN = 1000

_TABLE_SCHEMA = (
    "table_idx int, parent_idx int, header array<string>, rows array<array<string>>,"
    " invalid_span boolean"
)


def explode_html_tables(
    html_col: Column | str,
    table_indices: Column | None = None,
    widest_cell: int = MAX_COLSPAN,
) -> Column:
    """Generate one row per table in a page, or per requested index. HTML comments are ignored.

    ``table_idx`` is zero-based in opening-tag order, and ``parent_idx`` is the index of the nearest
    enclosing table. ``header`` and ``rows`` have the same width, and are null for an index with no
    table. A row belongs only to its innermost table, but a cell's text includes the text of nested
    tables. ``invalid_span`` flags a header cell that was truncated to ``widest_cell`` columns.
    """
    return_type = DataType.fromDDL(f"array<struct<{_TABLE_SCHEMA}>>")
    arrow_type = to_arrow_type(return_type)

    @F.arrow_udf(return_type)
    def parse_pages(pages: pa.Array, requested: pa.Array) -> pa.Array:
        pairs = zip(pages, requested.to_pylist())
        tables = (
            list(_parse_tables(text.as_py() or "", indices, widest_cell))
            for text, indices in pairs
        )
        return pa.array(tables, arrow_type)

    requested = F.lit(table_indices).cast("array<int>")
    return F.inline(parse_pages(F.regexp_replace(html_col, _MARKUP, ""), requested))


def extract_page_tables(
    pages: DataFrame, html_col: str = "html", widest_cell: int = MAX_COLSPAN
) -> DataFrame:
    """Return one ``explode_html_tables`` row per table, keeping the page's other columns."""
    other_cols = [quoted(name) for name in pages.columns if name != html_col]
    return pages.select(
        *other_cols, explode_html_tables(quoted(html_col), widest_cell=widest_cell)
    )


def explode_table_cells(tables: DataFrame) -> DataFrame:
    """Explode the output of ``extract_page_tables`` into one row per data cell."""
    other_cols = list(
        map(quoted, tables.drop("header", "rows", "invalid_span").columns)
    )
    return (
        tables.selectExpr(*other_cols, "header", "posexplode(rows) AS (row_idx, row)")
        .selectExpr("*", "posexplode(row) AS (col_idx, cell_text)")
        .selectExpr(
            *other_cols, "row_idx", "col_idx", "header[col_idx] AS header", "cell_text"
        )
    )


def _parse_tables(
    page: str, table_indices: list[int] | None, widest_cell: int
) -> Iterator[tuple]:
    parents, fragments = _split_table_markup(page)
    for idx in range(len(parents)) if table_indices is None else table_indices:
        if 0 <= idx < len(parents):
            yield idx, parents[idx], *_build_grid("".join(fragments[idx]), widest_cell)
        else:
            yield idx, None, None, None, False


def _split_table_markup(page: str) -> tuple[list[int | None], list[list[str]]]:
    """Return each table's parent index and markup fragments, flattening nested tables to text."""
    parents, fragments, open_tables = [], [], []

    def close_table() -> None:
        inner = fragments[open_tables.pop()]
        if open_tables:
            fragments[open_tables[-1]].append(_STRUCTURE.sub("", "".join(inner)))

    tokens = _TABLE_TAG.split(page)
    for closing_slash, content in zip(tokens[1::2], tokens[2::2]):
        if not closing_slash:
            parents.append(open_tables[-1] if open_tables else None)
            open_tables.append(len(fragments))
            fragments.append([])
        elif open_tables:
            close_table()
        if open_tables:
            fragments[open_tables[-1]].append(content)
    while open_tables:
        close_table()
    return parents, fragments


def _build_grid(markup: str, widest_cell: int) -> tuple[list, list[list], bool]:
    """Place each cell in its row's next free column, clipping data cells to the header width."""
    grid, invalid_span = [], False
    occupied: dict[int, tuple[str | None, float]] = {}
    for cells in _rows(markup):
        occupied = {
            idx: (text, rows_left - 1)
            for idx, (text, rows_left) in occupied.items()
            if rows_left > 1
        }
        column = 0
        for attributes, content in cells:
            while column in occupied:
                column += 1
            rowspan, colspan = _parse_spans(attributes)
            invalid_span |= not grid and colspan > widest_cell
            stop = int(
                min(column + colspan, len(grid[0]) if grid else column + widest_cell)
            )
            occupied.update(
                dict.fromkeys(range(column, stop), (_text(content), rowspan))
            )
        columns = range(len(grid[0]) if grid else len(occupied))
        grid.append([occupied[idx][0] if idx in occupied else None for idx in columns])
    return grid[0] if grid else [], grid[1:], invalid_span


def _rows(markup: str) -> list[list[tuple[str, str]]]:
    """Return the attributes and content of each cell, by row. Closing tags are optional."""
    rows: list[list[tuple[str, str]]] = []
    tokens = _STRUCTURE.split(markup)
    for tag, attributes, content in zip(
        map(str.lower, tokens[1::3]), tokens[2::3], tokens[3::3]
    ):
        is_cell = tag in ("td", "th")
        if tag == "tr" or (is_cell and not rows):
            rows.append([])
        if is_cell:
            rows[-1].append((attributes, content))
    return rows


def _parse_spans(attributes: str) -> tuple[float, float]:
    """Parse rowspan and colspan as floats, which unlike ints have no limit on input digits."""
    spans = {
        name.lower(): float(match[1])
        for name, value in _ATTRIBUTE.findall(attributes)
        if (match := _SPAN.match(value))
    }
    return spans.get("rowspan", 1), spans.get("colspan", 1)


def _text(content: str) -> str | None:
    return (
        _WHITESPACE.sub(" ", html.unescape(_BREAK.sub(" ", content))).strip(" ") or None
    )
