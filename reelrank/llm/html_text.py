"""Extract the visible text of HTML pages, with a layout similar to a text-mode browser's."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank.llm.batches import (
    map_column,
    to_struct_array,
    sanitize_text_column,
    with_struct_fields,
)
from reelrank.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    Step,
    TreeBuilder,
    run_trampoline,
)
from reelrank.llm.html_visibility import StyleResolver

_COLUMN_GAP = 2

# Elements that browsers render with vertical margins, indentation or preserved whitespace.
_SPACED_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_INDENTED_TAGS = {"blockquote", "dd"}
_PREFORMATTED_TAGS = {"listing", "pre", "textarea", "xmp"}
# CSS `display` values that force block or inline layout, regardless of the tag.
_BLOCK_DISPLAYS = {
    "block",
    "flex",
    "flow-root",
    "grid",
    "list-item",
    "table",
    "table-cell",
}
_INLINE_DISPLAYS = {"inline", "inline-block", "inline-flex", "inline-grid"}
# Fraction of a cell's unused width that becomes left padding.
_ALIGNMENTS = {"center": 0.5, "end": 1.0, "right": 1.0}
# Maps CSS `list-style` values to the equivalent HTML list `type` attribute.
_LIST_STYLE_TYPES = {
    "none": "",
    "decimal": "1",
    "lower-alpha": "a",
    "upper-alpha": "A",
    "lower-roman": "i",
    "upper-roman": "I",
}
_ROMAN_NUMERALS = list(
    zip(
        (1000, 900, 500, 400, 100, 90, 50, 40, 10, 9, 5, 4, 1),
        "m cm d cd c xc l xl x ix v iv i".split(),
    )
)

_SPACES = re.compile("  +")


class LayoutLimits(NamedTuple):
    """Whitespace limits that keep the output size proportional to the input HTML.

    The limits never drop or merge words. A cell can widen its column up to `column_width`; a longer
    line only shifts the text after it. `padding` caps indents and gaps between cells. A table nested
    inside `nested_tables` or more other tables has its cells stacked vertically.
    """

    column_width: int = 80
    padding: int = 200
    nested_tables: int = 16


class Canvas:
    """An append-only buffer of rendered text lines."""

    def __init__(self, max_indent: int) -> None:
        self._max_indent = max_indent
        self.lines: list[str] = []
        self._line: list[str] = []
        self._space_due = self._blank_due = False
        self._margin: list[str] = []
        self._outer_widths: list[int] = []

    def write(self, text: str) -> None:
        """Append inline text, collapsing each run of whitespace to a single space."""
        text = _SPACES.sub(
            " ", text.replace("\n", " ").replace("\t", " ").replace("\f", " ")
        )
        self._space_due |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._append(stripped)
            self._space_due = text.endswith(" ")

    def write_lines(self, text: str, keep_spaces: bool = True) -> None:
        """Append text, preserving its line breaks."""
        for line_idx, line in enumerate(text.split("\n")):
            if line_idx:
                self.line_break()
            if line:
                (self._append if keep_spaces else self.write)(line)

    def _append(self, text: str) -> None:
        self._line.append(f" {text}" if self._space_due and self._line else text)
        self._space_due = False

    def line_break(self) -> None:
        """End the current line, even if it is empty."""
        if not self._line and self.lines and not self._blank_due:
            self.lines.append("")
        self.end_block()

    def end_block(self, spaced: bool = False) -> None:
        """Flush the current line if non-empty. Adjacent `spaced` blocks share one blank line."""
        if self._line:
            if self._blank_due and self.lines and self.lines[-1]:
                self.lines.append("")
            self.lines.append("".join(self._margin + self._line))
            self._margin = [" "] * min(len(self._margin), self._max_indent)
            self._line, self._blank_due = [], False
        self._blank_due |= spaced

    def indent(self, marker: str) -> None:
        """Prefix the next line with `marker` and indent subsequent lines by its width."""
        self._outer_widths.append(len(self._margin))
        self._margin += marker

    def outdent(self) -> None:
        del self._margin[self._outer_widths.pop() :]

    def finish(self) -> list[str]:
        """Flush the buffer and return all lines, with trailing blank lines removed."""
        self.end_block()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


class Cell(NamedTuple):
    """A rendered table cell spanning columns `start` (inclusive) to `stop` (exclusive)."""

    start: int
    stop: int
    lines: list[str]
    alignment: float


def _display_width(text: str) -> int:
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)


class _RowSpanTracker:
    """Assigns columns to the cells of a row group, accounting for rowspans from earlier rows."""

    def __init__(self) -> None:
        self._row = self._column = 0
        # Sorted start and stop boundaries of the column ranges occupied by rowspans.
        self._edges: list[int] = []
        self._ending_in: dict[int, list[int]] = defaultdict(list)

    def place(self, colspan: int, rowspan: int) -> tuple[int, int]:
        """Return the column range of the row's next cell, truncated at the next occupied column.

        A `rowspan` of 0 extends the cell to the end of the row group.
        """
        start = self._column
        edge_idx = bisect_right(self._edges, self._column)
        if edge_idx % 2:
            start = self._edges[edge_idx]
            edge_idx = edge_idx + 1
        self._column = stop = min(
            [start + max(colspan, 1), *self._edges[edge_idx : edge_idx + 1]]
        )
        if rowspan > 1 or rowspan == 0:
            self._toggle([start, stop])
            self._ending_in[self._row + rowspan - 1] += start, stop
        return start, stop

    def end_row(self) -> None:
        self._toggle(self._ending_in.pop(self._row, []))
        self._row, self._column = self._row + 1, 0

    def _toggle(self, columns: list[int]) -> None:
        for column in columns:
            edge_idx = bisect_right(self._edges, column)
            if edge_idx and self._edges[edge_idx - 1] == column:
                del self._edges[edge_idx - 1]
            else:
                self._edges.insert(edge_idx, column)


def _layout_table(rows: list[list[Cell]], layout: LayoutLimits) -> Iterator[str]:
    """Yield the text lines of a table, with cells aligned in columns."""
    cells = [cell for row in rows for cell in row if cell.lines]
    spans_by_stop = defaultdict(list)
    for cell in cells:
        width = min(max(map(_display_width, cell.lines)), layout.column_width)
        spans_by_stop[cell.stop].append((cell.start, width + _COLUMN_GAP))
    offsets, offset = {}, 0
    for column in sorted({cell.start for cell in cells} | spans_by_stop.keys()):
        end_offsets = (offsets[start] + width for start, width in spans_by_stop[column])
        offsets[column] = offset = max([offset, *end_offsets])

    for row in rows:
        segments_by_line = defaultdict(list)
        for cell in row:
            for line_idx, text in enumerate(cell.lines):
                offset = offsets[cell.start]
                if cell.alignment:
                    free_width = (
                        offsets[cell.stop] - _COLUMN_GAP - offset - _display_width(text)
                    )
                    offset += int(cell.alignment * max(free_width, 0))
                segments_by_line[line_idx].append((offset, text))
        for segments in segments_by_line.values():
            parts, line_width = [], 0
            for offset, text in segments:
                gap = max(
                    min(offset - line_width, layout.padding),
                    _COLUMN_GAP if parts else 0,
                )
                parts.append(" " * gap + text)
                line_width += _display_width(parts[-1])
            yield "".join(parts).rstrip(" ")


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _get_alignment(element: Element) -> str:
    return (
        element.style.get("text-align") or element.attributes.get("align", "").lower()
    )


def _format_list_number(number: int, kind: str) -> str:
    """Format a number as letters (a, A) or Roman numerals (i, I), falling back to digits."""
    formatted = ""
    if kind in ("a", "A") and number > 0:
        while number:
            number, letter_idx = divmod(number - 1, 26)
            formatted = chr(ord("a") + letter_idx) + formatted
    elif kind in ("i", "I") and 0 < number < 4000:
        for value, numeral in _ROMAN_NUMERALS:
            count, number = divmod(number, value)
            formatted += numeral * count
    return (formatted.upper() if kind.isupper() else formatted) or str(number)


@dataclass
class ListNumbering:
    """Numbering state for one list: the marker `kind` (* for bullets) and the next `number`."""

    kind: str = "*"
    number: int = 1
    step: int = 1

    @classmethod
    def of(cls, element: Element) -> ListNumbering:
        kind = (element.attributes.get("type") or "1") if element.tag == "ol" else "*"
        kind = _LIST_STYLE_TYPES.get(element.style.get("list-style"), kind)
        if "reversed" not in element.attributes:
            return cls(kind, _parse_int_attribute(element, "start", 1))
        children = (child for child in element.children if isinstance(child, Element))
        count = sum(
            item.tag == "li" and item.style.get("display") != "none"
            for item in children
        )
        return cls(kind, _parse_int_attribute(element, "start", count), -1)

    def next_marker(self, item: Element) -> str:
        number = _parse_int_attribute(item, "value", self.number)
        self.number = number + self.step
        kind = _LIST_STYLE_TYPES.get(item.style.get("list-style"), self.kind)
        return {"": "", "*": "* "}.get(kind, f"{_format_list_number(number, kind)}. ")


class RenderContext(NamedTuple):
    """Inherited rendering state: visibility, white-space mode and table nesting depth."""

    visible: bool = True
    white_space: str = "normal"
    tables: int = 0

    def inside(self, element: Element) -> RenderContext:
        """Return the context that applies to the element's children."""
        if not element.style and element.tag not in _PREFORMATTED_TAGS:
            return self
        visibility = element.style.get("visibility")
        hidden = visibility in ("hidden", "collapse")
        visible = visibility in ("visible", "initial") or (self.visible and not hidden)
        white_space = "pre" if element.tag in _PREFORMATTED_TAGS else self.white_space
        return RenderContext(
            visible, element.style.get("white-space", white_space), self.tables
        )


class Renderer:
    """Renders the styled elements of one page as text."""

    def __init__(self, layout: LayoutLimits) -> None:
        self._layout = layout
        self._lists: list[ListNumbering] = []

    def _shown(
        self, parent: Element, context: RenderContext
    ) -> Iterator[tuple[Element | str, RenderContext]]:
        """Yield each child that takes part in layout, with the context for its content."""
        is_collapsed = parent.tag == "details" and "open" not in parent.attributes
        for child in parent.children:
            if isinstance(child, str):
                if context.visible and not is_collapsed:
                    yield child, context
            elif child.style.get("display") != "none" and (
                not is_collapsed or child.tag == "summary"
            ):
                yield child, context.inside(child)

    def lines_of(self, element: Element) -> list[str]:
        """Render the element's content as lines of text."""
        canvas = Canvas(self._layout.padding)
        run_trampoline(self._draw_children(element, RenderContext(), canvas))
        return canvas.finish()

    def _draw_children(
        self, element: Element, context: RenderContext, canvas: Canvas
    ) -> Step:
        for child, child_context in self._shown(element, context):
            yield from self._draw(child, child_context, canvas)

    def _draw(
        self, node: Element | str, context: RenderContext, canvas: Canvas
    ) -> Step:
        if isinstance(node, str):
            if context.white_space.startswith("pre"):
                canvas.write_lines(node, keep_spaces=context.white_space != "pre-line")
            else:
                canvas.write(node)
            return
        display = node.style.get("display")
        is_block = (
            node.tag in BLOCK_TAGS
            or node.tag in CELL_TAGS
            or node.tag in ("caption", "option")
        )
        if node.tag == "br":
            canvas.line_break()
        elif is_block and display in _INLINE_DISPLAYS and node.tag != "table":
            # Add spaces: inlined blocks (e.g. menu items) are separated by margins, not whitespace.
            canvas.write(" ")
            yield self._draw_children(node, context, canvas)
            canvas.write(" ")
        elif is_block or display in _BLOCK_DISPLAYS:
            yield self._draw_block(node, context, canvas)
        else:
            yield self._draw_children(node, context, canvas)

    def _draw_block(
        self, block: Element, context: RenderContext, canvas: Canvas
    ) -> Step:
        is_list = block.tag in LIST_TAGS
        spaced = block.tag in _SPACED_TAGS and not (is_list and self._lists)
        marker = (
            self._marker(block)
            if block.tag == "li"
            else "  " * (block.tag in _INDENTED_TAGS)
        )
        canvas.end_block(spaced)
        canvas.indent(marker)
        if is_list:
            self._lists.append(ListNumbering.of(block))
        if block.tag == "table" and context.tables < self._layout.nested_tables:
            rows: list[list[Cell]] = []
            yield self._add_rows(
                block, context._replace(tables=context.tables + 1), canvas, rows
            )
            canvas.end_block()
            canvas.write_lines("\n".join(_layout_table(rows, self._layout)))
        else:
            yield self._draw_children(block, context, canvas)
        if is_list:
            self._lists.pop()
        canvas.end_block(spaced)
        canvas.outdent()

    def _marker(self, item: Element) -> str:
        return (self._lists[-1] if self._lists else ListNumbering()).next_marker(item)

    def _add_rows(
        self, group: Element, context: RenderContext, outer_canvas: Canvas, rows: list
    ) -> Step:
        """Append the rows of a table or row group to `rows`.

        Captions and other non-row content are written to `outer_canvas`, above the table.
        """
        spans = _RowSpanTracker()
        for row, row_context in self._shown(group, context):
            tag = "" if isinstance(row, str) else row.tag
            if tag in ROW_GROUP_TAGS:
                yield self._add_rows(row, row_context, outer_canvas, rows)
            elif tag == "tr":
                rows.append([])
                yield self._add_cells(row, row_context, spans, outer_canvas, rows[-1])
                spans.end_row()
            else:
                yield self._draw(row, row_context, outer_canvas)

    def _add_cells(
        self,
        row: Element,
        context: RenderContext,
        spans: _RowSpanTracker,
        outer_canvas: Canvas,
        cells: list[Cell],
    ) -> Step:
        for cell, cell_context in self._shown(row, context):
            if isinstance(cell, str) or cell.tag not in CELL_TAGS:
                yield self._draw(cell, cell_context, outer_canvas)
                continue
            canvas = Canvas(self._layout.padding)
            yield self._draw_children(cell, cell_context, canvas)
            columns = spans.place(
                _parse_int_attribute(cell, "colspan", 1),
                _parse_int_attribute(cell, "rowspan", 1),
            )
            alignment = _ALIGNMENTS.get(
                _get_alignment(cell) or _get_alignment(row), 0.0
            )
            cells.append(Cell(*columns, canvas.finish(), alignment))


def render_page(page: str, layout: LayoutLimits = LayoutLimits()) -> str:
    """Return the visible text of one HTML page."""
    return "\n".join(
        Renderer(layout).lines_of(StyleResolver(TreeBuilder(page)).styled_body())
    )


def extract_text(pages: DataFrame, layout: LayoutLimits = LayoutLimits()) -> DataFrame:
    """Add a `text` column with the visible text of `html`, including navigation and footers.

    Block elements start a new line, and paragraphs, headings, lists and tables are separated by a
    blank line. List items get bullets or numbers with hanging indents, table cells are aligned in
    columns, and preformatted text keeps its whitespace. See `StyleResolver` for visibility rules.

    Malformed markup is repaired and never raises. Pages are rendered in full regardless of length,
    depth or width, with whitespace capped by `layout`. A null or empty page yields an empty string.
    There is no shuffle, and duplicate rows are preserved. An existing `text` column is overwritten,
    and empty input gives an empty result.
    """

    def render_batch(batch: pa.Array) -> pa.StructArray:
        texts = [render_page(page, layout) for page in batch.to_pylist()]
        return to_struct_array(text=pa.array(texts, pa.string()))

    return with_struct_fields(
        pages,
        map_column(render_batch, sanitize_text_column(pages, "html"), "text string"),
    )
