"""Extract the visible text of web pages, formatted like a text-based browser.

Block elements start new lines, paragraphs and headings are separated by blank lines, list items get
markers and hanging indents, table cells are aligned, and preformatted text keeps its whitespace.
"""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from bricktape.llm.batches import replace_column
from bricktape.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    TABLE_PARTS,
    Element,
    parse_html,
)

# Wider cells shift the rest of their own row instead of padding every other row to match.
MAX_COLUMN_WIDTH = 80
MAX_COLUMN_SPAN = 50

_COLUMN_GAP = 2
_INDENTS = {"blockquote": "  ", "dd": "  "}
_PREFORMATTED = frozenset("listing pre textarea xmp".split())
_BLANK_LINE_TAGS = (
    HEADINGS | LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_LINE_BREAK_TAGS = BLOCKS | TABLE_PARTS | {"optgroup", "option"}
_BLOCK_DISPLAYS = frozenset("block flex grid list-item table table-row".split())
_INLINE_BOX_DISPLAYS = frozenset(
    "inline-block inline-flex inline-grid table-cell".split()
)
_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_INTEGER = re.compile(r"\s*([+-]?[0-9]{1,9})")


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with each page's visible ``text``, without a shuffle.

    Null or empty pages produce an empty string, and malformed markup is repaired much as in a
    browser. Scripts, styles, the title, comments and content hidden by attributes, inline styles or
    embedded stylesheets are excluded. External stylesheets aren't fetched. The body is always
    treated as visible, since pages that hide it reveal it again with a script. An existing ``text``
    column is overwritten; all rows and all other columns are preserved.
    """

    def render_batch(batch: pa.Array) -> list[pa.Array]:
        return [pa.array(map(render, batch.to_pylist()), pa.string(), size=len(batch))]

    return replace_column(pages, "html", render_batch, "text string")


def render(html: str) -> str:
    return "\n".join(_Flow().lines_of(parse_html(html)))


class _Flow:
    """Renders one layout box, such as the page, a list item or a table cell, as lines of text."""

    def __init__(self, *, preformatted: bool = False, in_list: bool = False):
        self._preformatted = preformatted
        self._in_list = in_list
        self._lines: list[str] = []
        self._line: list[str] = []
        self._wants_gap = False
        self._next_number: int | None = None

    def lines_of(self, element: Element) -> list[str]:
        self._add_children(element)
        self._break()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines

    def _add_children(self, parent: Element) -> None:
        for child in parent.children:
            if isinstance(child, str):
                self._add_text(child)
            else:
                self._add_element(child)

    def _add_text(self, text: str) -> None:
        if self._preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._line.append(line)
                self._end_line()
        else:
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
            if not self._line or self._line[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._line.append(text)

    def _add_element(self, element: Element) -> None:
        tag = element.tag
        display = element.style.get("display")
        is_block = display in _BLOCK_DISPLAYS if display else tag in _LINE_BREAK_TAGS
        needs_blank_line = tag in _BLANK_LINE_TAGS and not (
            tag in LISTS and self._in_list
        )
        # Inline items, as in a menu bar, are separated by CSS margins. Emulate those with a space.
        margin = (
            " "
            if not is_block and (display in _INLINE_BOX_DISPLAYS or tag == "li")
            else ""
        )
        self._add_text(margin)
        if is_block:
            self._break(needs_blank_line)
        was_preformatted = self._preformatted
        if white_space := element.style.get("white-space"):
            self._preformatted = white_space.startswith("pre")
        elif tag in _PREFORMATTED:
            self._preformatted = True
        self._add_content(element, is_block)
        self._preformatted = was_preformatted
        self._add_text(margin)
        if is_block:
            self._break(needs_blank_line)

    def _add_content(self, element: Element, is_block: bool) -> None:
        if element.tag == "br":
            self._end_line()
        elif element.tag == "table":
            self._add_table(element)
        elif element.tag in LISTS:
            outer_next_number = self._next_number
            self._next_number = (
                _parse_int_attribute(element, "start", 1)
                if element.tag == "ol"
                else None
            )
            self._add_children(element)
            self._next_number = outer_next_number
        elif is_block and element.tag == "li":
            self._add_box(
                self._inner(in_list=True).lines_of(element), self._marker(element)
            )
        elif is_block and element.tag in _INDENTS:
            self._add_box(self._inner().lines_of(element), _INDENTS[element.tag])
        else:
            self._add_children(element)

    def _marker(self, item: Element) -> str:
        if self._next_number is None:
            return "* "
        number = _parse_int_attribute(item, "value", self._next_number)
        self._next_number = number + 1
        return f"{number}. "

    def _add_table(self, table: Element) -> None:
        rows = [self._cells_of(row) for row in self._parts(table, {"tr"})]
        self._add_box(list(_render_aligned_rows(_assign_grid_columns(rows))), "")

    def _cells_of(self, row: Element) -> list["_Cell"]:
        return [
            _Cell(
                [line for line in self._inner().lines_of(cell) if line],
                min(max(_parse_int_attribute(cell, "colspan", 1), 1), MAX_COLUMN_SPAN),
                _parse_int_attribute(cell, "rowspan", 1),
            )
            for cell in self._parts(row, CELLS)
        ]

    def _parts(self, parent: Element, tags: frozenset[str] | set[str]) -> list[Element]:
        """Collect rows or cells, rendering captions and misplaced content before the table."""
        parts = []
        for child in parent.children:
            if isinstance(child, str):
                self._add_text(child)
            elif child.tag in tags:
                parts.append(child)
            elif child.tag != "table" and any(map(_is_table_part, child.children)):
                parts += self._parts(child, tags)
            else:
                self._add_element(child)
        return parts

    def _inner(self, *, in_list: bool = False) -> "_Flow":
        return _Flow(preformatted=self._preformatted, in_list=in_list)

    def _add_box(self, lines: list[str], prefix: str) -> None:
        """Append rendered lines, with ``prefix`` on the first and a matching indent on the rest."""
        self._break()
        for line in lines:
            self._emit(prefix + line)
            prefix = " " * len(prefix)

    def _break(self, needs_blank_line: bool = False) -> None:
        if self._line:
            self._end_line()
        self._wants_gap |= needs_blank_line

    def _end_line(self) -> None:
        self._emit("".join(self._line).replace("\xa0", " ").replace("\xad", ""))
        self._line = []

    def _emit(self, line: str) -> None:
        line = line.rstrip()
        if line and self._wants_gap and self._lines and self._lines[-1]:
            self._lines.append("")
        if line or self._lines:
            self._lines.append(line)
        self._wants_gap = False


@dataclass(slots=True)
class _Cell:
    lines: list[str]
    columns: int
    rows: int
    first_column: int = 0


def _assign_grid_columns(rows: list[list[_Cell]]) -> list[list[_Cell]]:
    """Assign each cell to the next free column, accounting for colspan and rowspan."""
    occupied_until_row: dict[int, int] = {}
    for row_index, row in enumerate(rows):
        column = 0
        for cell in row:
            while occupied_until_row.get(column, 0) > row_index:
                column += 1
            cell.first_column, column = column, column + cell.columns
            if cell.rows > 1 and cell.first_column < MAX_COLUMN_SPAN:
                occupied_until_row |= dict.fromkeys(
                    range(cell.first_column, column), row_index + cell.rows
                )
    return rows


def _render_aligned_rows(rows: list[list[_Cell]]) -> Iterator[str]:
    offsets = _column_offsets([cell for row in rows for cell in row if cell.lines])
    for row in rows:
        line_index = 0
        while row := [cell for cell in row if line_index < len(cell.lines)]:
            parts, line_width = [], 0
            for cell in row:
                padding = max(
                    offsets[cell.first_column] - line_width, _COLUMN_GAP if parts else 0
                )
                parts += [" " * padding, cell.lines[line_index]]
                line_width += padding + _display_width(cell.lines[line_index])
            yield "".join(parts)
            line_index += 1


def _column_offsets(cells: list[_Cell]) -> dict[int, int]:
    """Compute each column's start offset, to the right of all cells that end before it."""
    cells_by_end_column: dict[int, list[_Cell]] = {
        cell.first_column: [] for cell in cells
    }
    for cell in cells:
        cells_by_end_column.setdefault(cell.first_column + cell.columns, []).append(
            cell
        )
    offsets, offset = {}, 0
    for column in sorted(cells_by_end_column):
        for cell in cells_by_end_column[column]:
            width = min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH)
            offset = max(offset, offsets[cell.first_column] + width + _COLUMN_GAP)
        offsets[column] = offset
    return offsets


def _display_width(text: str) -> int:
    """Return the number of columns that ``text`` occupies in a monospace font."""
    if text.isascii():
        return len(text)
    base_chars = (c for c in text if not unicodedata.combining(c))
    return sum(2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in base_chars)


def _is_table_part(node: Element | str) -> bool:
    return isinstance(node, Element) and node.tag in TABLE_PARTS


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
