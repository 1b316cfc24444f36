"""Extract visible text from HTML with text-browser layout: separated blocks, list markers and aligned tables."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from civicmill.llm.frames import expand_struct
from civicmill.llm.html_tree import (
    BLOCKS,
    CELLS,
    LISTS,
    PARAGRAPHS,
    ROW_GROUPS,
    Element,
    parse,
)
from civicmill.llm.words import chunked_udf, make_struct_array

# A table that exceeds either limit is treated as a layout table, and its cells are rendered sequentially.
MAX_CELL_WIDTH = 100
MAX_COLUMNS = 64

_COLUMN_GAP = "  "
_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")


class _Cell(NamedTuple):
    column: int
    columns: int
    text: str
    alignment: str


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(text: str) -> int:
    """Return the monospace width of ``text``. Wide East Asian characters count as 2 and combining marks as 0."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )


def _line_breaks_around(element: Element) -> int:
    """Return 0 for an inline element, 1 for a block, and 2 for a block surrounded by blank lines."""
    display = element.style.get("display", "")
    if display.startswith("inline"):
        return 0
    if element.tag in PARAGRAPHS:
        return 2
    return int(
        element.tag in BLOCKS
        or display in ("block", "flex", "grid", "list-item", "table", "table-row")
    )


def _iter_table_parts(element: Element) -> Iterator[Element | str]:
    """Yield a table's rows and any content outside its cells."""
    for child in element.children:
        if isinstance(child, str) or child.tag not in ROW_GROUPS | CELLS:
            yield child
        if isinstance(child, Element) and child.tag in ROW_GROUPS | {"tr"}:
            yield from _iter_table_parts(child)


def _build_table_grid(
    rows: list[list[tuple[Element, list[str]]]],
) -> list[list[_Cell]] | None:
    """Place each cell in the next column not occupied by a rowspan. Return None for a layout table."""
    grid, rowspan_ends = [], defaultdict(int)
    for row_index, row in enumerate(rows):
        column, cells = 0, []
        for element, lines in row:
            while rowspan_ends[column] > row_index:
                column += 1
            text = " ".join(filter(None, lines))
            colspan = max(_parse_int_attribute(element, "colspan", 1), 1)
            if len(text) > MAX_CELL_WIDTH or column + colspan > MAX_COLUMNS:
                return None
            alignment = element.style.get(
                "text-align", element.attributes.get("align", "")
            ).lower()
            cells.append(_Cell(column, colspan, text, alignment))
            rowspan_ends.update(
                dict.fromkeys(
                    range(column, column + colspan),
                    row_index + _parse_int_attribute(element, "rowspan", 1),
                )
            )
            column += colspan
        grid.append(cells)
    return grid


def _render_aligned_rows(grid: list[list[_Cell]]) -> Iterator[str]:
    """Yield one line per non-empty row, padded so that columns align."""
    offsets = [0] * (MAX_COLUMNS + 1)
    for cell in sorted(
        (cell for row in grid for cell in row),
        key=lambda cell: cell.column + cell.columns,
    ):
        next_column = cell.column + cell.columns
        min_offset = offsets[cell.column] + _display_width(cell.text) + len(_COLUMN_GAP)
        if min_offset > offsets[next_column]:
            offsets[next_column:] = [min_offset] * (len(offsets) - next_column)
    for row in grid:
        line, line_width = "", 0
        for cell in row:
            padding = (
                offsets[cell.column + cell.columns]
                - offsets[cell.column]
                - len(_COLUMN_GAP)
                - _display_width(cell.text)
            )
            start = offsets[cell.column] + {
                "right": padding,
                "center": padding // 2,
            }.get(cell.alignment, 0)
            line = line + " " * (start - line_width) + cell.text
            line_width = start + _display_width(cell.text)
        if line.strip():
            yield line.rstrip()


class _TextBuilder:
    """Accumulates rendered lines of text. Line breaks between adjacent blocks collapse to the largest one."""

    def __init__(self, in_list: bool = False):
        self._in_list = in_list
        self._lines: list[str] = []
        self._open_line: list[str] = []
        self._wants_empty_line = False
        self._next_number: int | None = None

    def lines_of(self, element: Element) -> list[str]:
        self._add_children(element.children, element.preformatted)
        self._separate(1)
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines

    def _add_line(self, line: str) -> None:
        if self._wants_empty_line and self._lines and self._lines[-1] and line:
            self._lines.append("")
        if line or self._lines:
            self._lines.append(line)
        self._wants_empty_line = False

    def _end_line(self) -> None:
        self._add_line("".join(self._open_line).rstrip(" "))
        self._open_line = []

    def _separate(self, line_breaks: int) -> None:
        if line_breaks and self._open_line:
            self._end_line()
        self._wants_empty_line |= line_breaks > 1

    def _add_text(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._open_line.append(line)
                self._end_line()
        else:
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
            if not self._open_line or self._open_line[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._open_line.append(text)

    def _add_children(self, children: list[Element | str], preformatted: bool) -> None:
        for child in children:
            if isinstance(child, str):
                self._add_text(child, preformatted)
            else:
                line_breaks = (
                    1
                    if self._in_list and child.tag in LISTS
                    else _line_breaks_around(child)
                )
                self._separate(line_breaks)
                self._add_element(child, line_breaks > 0)
                self._separate(line_breaks)

    def _add_element(self, element: Element, is_block: bool) -> None:
        if element.tag == "br":
            self._end_line()
        elif is_block and element.tag == "table":
            self._add_table(element)
        elif is_block and element.tag in ("li", "dd"):
            self._add_item(element)
        elif element.tag in LISTS:
            outer_number, self._next_number = self._next_number, (
                _parse_int_attribute(element, "start", 1)
                if element.tag == "ol"
                else None
            )
            self._add_children(element.children, element.preformatted)
            self._next_number = outer_number
        else:
            self._add_children(element.children, element.preformatted)

    def _add_item(self, item: Element) -> None:
        marker = "  " if item.tag == "dd" else "- "
        if item.tag == "li" and self._next_number is not None:
            number = _parse_int_attribute(item, "value", self._next_number)
            marker, self._next_number = f"{number}. ", number + 1
        for line in _TextBuilder(in_list=True).lines_of(item):
            self._add_line(line and marker + line)
            marker = " " * len(marker)

    def _add_table(self, table: Element) -> None:
        rows = []
        for part in _iter_table_parts(table):
            if isinstance(part, Element) and part.tag == "tr":
                cells = (
                    child
                    for child in part.children
                    if isinstance(child, Element) and child.tag in CELLS
                )
                rows.append([(cell, _TextBuilder().lines_of(cell)) for cell in cells])
            else:
                self._add_children([part], table.preformatted)
        self._separate(1)
        grid = _build_table_grid(rows)
        for line in (
            (line for row in rows for _, lines in row for line in lines)
            if grid is None
            else _render_aligned_rows(grid)
        ):
            self._add_line(line)


def render(html: str) -> tuple[str | None, str]:
    """Return a page's title (None if absent) and its visible text."""
    root, title = parse(html)
    return title, "\n".join(_TextBuilder().lines_of(root)).replace("\xa0", " ")


def _render_batch(pages: pa.Array) -> pa.Array:
    titles, texts = zip(
        *((None, None) if html is None else render(html) for html in pages.to_pylist()),
        strict=True,
    )
    return make_struct_array(
        title=pa.array(titles, pa.string()), text=pa.array(texts, pa.string())
    )


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add each page's ``title`` and all its visible ``text``, including menus and footers. Requires no shuffle.

    Scripts, styles, comments, templates and content hidden by attributes or inline styles are dropped; stylesheets
    are not applied. Paragraphs are separated by a blank line, list items are bulleted or numbered and indented, table
    cells are aligned in columns, and preformatted text keeps its whitespace.

    Null HTML yields a null title and text, and HTML without visible text yields empty text. Malformed, truncated or
    very deeply nested markup is repaired and never raises. Each input row produces one output row.
    """
    render_udf = chunked_udf(lambda: _render_batch, "title string, text string")
    return expand_struct(pages, render_udf(make_valid_utf8(html_column)))
