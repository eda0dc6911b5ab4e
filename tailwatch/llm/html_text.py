"""Extract the visible text of web pages, preserving paragraph breaks, list markers and table alignment.

Boilerplate such as menus and footers is not removed. Visibility is determined by element defaults, ``hidden``
and ``style`` attributes, and embedded stylesheets (see ``html_style``). External stylesheets are not fetched
and scripts are not run, so a ``body`` styled as hidden until its scripts load is treated as visible.
Pages are processed independently in a single scan, without a shuffle.
"""

import re
import unicodedata
from collections.abc import Container, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwatch.llm.html_style import HIDDEN_VALUES, Cascade
from tailwatch.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse_html,
)
from tailwatch.llm.tasks import Columns, make_arrow_udf

# Cells beyond these width or column limits are written in full but add no padding to other rows.
ALIGNED_WIDTH = 60
ALIGNED_COLUMNS = 64

CELL_SEPARATOR = " | "

# Elements that browsers do not render, those separated by a blank line, and those that preserve whitespace.
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc head iframe metadata noembed noframes noscript rp script style template title "
    "video".split()
)
_PARAGRAPH_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "listing", "p", "pre", "table", "xmp"}
)
_PREFORMATTED_TAGS = frozenset(["listing", "pre", "textarea", "xmp"])
_LINE_BREAK_TAGS = BLOCK_TAGS | {"caption", "legend", "optgroup", "option", "tr"}

_SPACES = re.compile("[ \t\n\f]{2,}|[\t\n\f]")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(pages: DataFrame) -> DataFrame:
    """Return each row's ``page_id`` with the ``title`` and visible ``text`` extracted from its ``html``.

    Null or empty pages produce empty text, and a missing title is null. Malformed markup is repaired rather
    than rejected. Duplicate rows and null ids are kept, and other columns are ignored.
    """
    parse_udf = make_arrow_udf(_parse_pages, "title string, text string")
    return pages.select(
        "page_id", parse_udf(F.col("html").cast("string")).alias("page")
    ).select("page_id", "page.*")


def visible_text(root: Element) -> str:
    """Return the visible text of a parsed HTML tree."""
    builder = _LineBuilder()
    builder.add_children(root, _Style(Cascade.of(root)))
    return "\n".join(builder.finished())


def _parse_pages(pages: pa.Array) -> Columns:
    trees = (parse_html(page or "") for page in pages.to_pylist())
    titles, texts = zip(*((_find_title(tree), visible_text(tree)) for tree in trees))
    return {"title": titles, "text": texts}


def _find_title(element: Element) -> str | None:
    for child in element.children:
        if isinstance(child, Element) and child.tag == "title":
            return _SPACES.sub(" ", "".join(child.children)).strip(" ")
        if (
            isinstance(child, Element)
            and child.tag in ("head", "body")
            and (title := _find_title(child)) is not None
        ):
            return title
    return None


class _Style(NamedTuple):
    """Style state inherited by an element's children."""

    cascade: Cascade
    visible: bool = True
    preformatted: bool = False
    in_list: bool = False

    def within(self, element: Element) -> tuple["_Style | None", int]:
        """Return an element's computed style (None if not displayed) and the number of line breaks around it."""
        tag = element.tag
        attributes = element.attributes
        style = self
        if (
            tag in _NON_RENDERED_TAGS
            or "hidden" in attributes
            or (tag == "dialog" and "open" not in attributes)
        ):
            return None, 0
        breaks = (
            2
            if tag in _PARAGRAPH_TAGS and not (self.in_list and tag in LIST_TAGS)
            else int(tag in _LINE_BREAK_TAGS)
        )
        if tag in _PREFORMATTED_TAGS:
            style = style._replace(preformatted=True)
        if tag in LIST_TAGS:
            style = style._replace(in_list=True)
        if self.cascade.descendants or "style" in attributes:
            declared, cascade = self.cascade.enter(element)
            style = style._replace(cascade=cascade)
            if tag == "body":
                declared = {
                    name: value
                    for name, value in declared.items()
                    if value not in HIDDEN_VALUES
                }
            if declared.get("display") == "none":
                return None, 0
            if "display" in declared:
                breaks = (
                    0
                    if declared["display"].startswith(("inline", "contents"))
                    else max(breaks, 1)
                )
            if declared.get("visibility") in ("visible", "hidden", "collapse"):
                style = style._replace(visible=declared["visibility"] == "visible")
            if "white-space" in declared:
                style = style._replace(
                    preformatted=declared["white-space"].startswith(("pre", "break"))
                )
        return style, breaks


class _LineBuilder:
    """Accumulates lines of text, deferring spaces and line breaks until more text follows."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._line: list[str] = []
        self._breaks, self._space = 0, False

    def finished(self) -> list[str]:
        lines = [*self._lines, "".join(self._line)]
        non_blank = [i for i, line in enumerate(lines) if line and not line.isspace()]
        return lines[non_blank[0] : non_blank[-1] + 1] if non_blank else []

    def add_children(self, element: Element, style: _Style) -> None:
        children = element.children
        if element.tag == "details" and "open" not in element.attributes:
            children = [
                child
                for child in children
                if isinstance(child, Element) and child.tag == "summary"
            ][:1]
        step, ordinal = 1, 1
        if element.tag == "ol":
            if "reversed" in element.attributes:
                step = -1
                ordinal = sum(
                    isinstance(child, Element) and child.tag == "li"
                    for child in children
                )
            ordinal = _get_int_attribute(element, "start", ordinal)

        for child in children:
            if isinstance(child, str):
                self._add_text(child, style)
                continue
            child_style, breaks = style.within(child)
            if child_style is None:
                continue
            # Block elements styled as inline, such as menu items, are separated by margins, so add a space.
            needs_space = child.tag in BLOCK_TAGS or child.tag in CELL_TAGS
            self._breaks = max(self._breaks, breaks)
            self._space |= needs_space
            if child.tag == "br":
                self._write("")
                self._end_line()
            elif child.tag == "table":
                self._add_lines(_render_table(child, child_style))
            elif child.tag == "li" and breaks:
                ordinal = _get_int_attribute(child, "value", ordinal)
                self._add_lines(
                    _render_lines(child, child_style),
                    f"{ordinal}. " if element.tag == "ol" else "- ",
                )
                ordinal += step
            elif child.tag in ("blockquote", "dd") or (
                child.tag in LIST_TAGS and element.tag in LIST_TAGS
            ):
                self._add_lines(_render_lines(child, child_style), "  ")
            else:
                self.add_children(child, child_style)
            self._breaks = max(self._breaks, breaks)
            self._space |= needs_space

    def _add_text(self, text: str, style: _Style) -> None:
        if not style.visible:
            self._space = True
        elif style.preformatted:
            *complete_lines, remainder = text.split("\n")
            for line in complete_lines:
                self._write(line)
                self._end_line()
            if remainder:
                self._write(remainder)
        else:
            if "  " in text or not text.isprintable():
                text = _SPACES.sub(" ", text)
            self._space |= text.startswith(" ")
            if stripped := text.strip(" "):
                self._write(stripped)
                self._space = text.endswith(" ")

    def _add_lines(self, lines: list[str], marker: str = "") -> None:
        """Append pre-rendered lines, prefixing the first with ``marker`` and indenting the rest to match."""
        for i, line in enumerate(lines):
            self._breaks = max(self._breaks, 1)
            self._write((" " * len(marker) if i else marker) + line if line else "")
            self._end_line()

    def _write(self, text: str) -> None:
        if self._breaks and self._line:
            self._end_line()
        if self._breaks == 2 and self._lines and self._lines[-1]:
            self._lines.append("")
        if text:
            self._line += (" ", text) if self._space and self._line else (text,)
        self._breaks, self._space = 0, False

    def _end_line(self) -> None:
        self._lines.append("".join(self._line))
        self._line = []


def _render_lines(element: Element, style: _Style) -> list[str]:
    builder = _LineBuilder()
    builder.add_children(element, style)
    return builder.finished()


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = attribute in element.attributes and _NUMBER.match(
        element.attributes[attribute]
    )
    return int(match[1]) if match else default


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


def _render_table(table: Element, style: _Style) -> list[str]:
    """Render a table's caption and other non-cell content, followed by its rows in aligned columns."""
    non_cell_content = Element("div")
    rows = list(_layout_cells(table, style, non_cell_content))
    widths = [0] * ALIGNED_COLUMNS

    def get_span_width(cell: _Cell) -> int:
        return sum(widths[cell.column : cell.column + cell.span]) + len(
            CELL_SEPARATOR
        ) * (cell.span - 1)

    for cell in sorted(
        (cell for row in rows for cell in row), key=lambda cell: cell.span
    ):
        width = max(map(_display_width, cell.lines), default=0)
        last_column = cell.column + cell.span - 1
        if (
            get_span_width(cell) < width <= ALIGNED_WIDTH
            and last_column < ALIGNED_COLUMNS
        ):
            widths[last_column] += width - get_span_width(cell)

    lines = _render_lines(non_cell_content, style)
    for row in rows:
        height = max((len(cell.lines) for cell in row), default=0)
        if height > 1 and any(
            _display_width(line) > get_span_width(cell)
            for cell in row
            for line in cell.lines
        ):
            # Treat this as a page layout row: rendering its cells side by side would interleave their sentences.
            lines += (line for cell in row for line in cell.lines)
            continue
        for line_idx in range(height):
            texts = [
                cell.lines[line_idx] if line_idx < len(cell.lines) else ""
                for cell in row
            ]
            n_cells = max((i + 1 for i, text in enumerate(texts) if text), default=0)
            padded = (
                text + " " * (get_span_width(cell) - _display_width(text))
                for text, cell in zip(texts[:n_cells], row)
            )
            lines.append(CELL_SEPARATOR.join(padded).rstrip(" "))
    return lines


def _layout_cells(
    table: Element, style: _Style, non_cell_content: Element
) -> Iterator[list[_Cell]]:
    """Yield each row's cells, with empty placeholders for columns covered by an earlier ``rowspan``."""
    next_free_row: dict[int, int] = {}
    for row_idx, (row, row_style) in enumerate(
        _iter_visible_table_parts(table, style, {"tr"}, non_cell_content)
    ):
        cells, column = [], 0
        for cell, cell_style in _iter_visible_table_parts(
            row, row_style, CELL_TAGS, non_cell_content
        ):
            while next_free_row.get(column, 0) > row_idx:
                cells.append(_Cell(column, 1, []))
                column += 1
            span = max(
                min(_get_int_attribute(cell, "colspan", 1), ALIGNED_COLUMNS - column), 1
            )
            cells.append(
                _Cell(
                    column,
                    span,
                    _render_lines(cell, cell_style._replace(in_list=False)),
                )
            )
            if column < ALIGNED_COLUMNS:
                next_free_row |= dict.fromkeys(
                    range(column, column + span),
                    row_idx + _get_int_attribute(cell, "rowspan", 1),
                )
            column += span
        while cells and not cells[-1].lines:
            cells.pop()
        yield cells


def _iter_visible_table_parts(
    parent: Element, style: _Style, tags: Container[str], non_cell_content: Element
) -> Iterator[tuple[Element, _Style]]:
    """Yield displayed rows or cells with their styles, recursing into row groups and forms.

    Any other content is appended to ``non_cell_content``.
    """
    for child in parent.children:
        if isinstance(child, str) or not (
            child.tag in tags or child.tag in ROW_GROUP_TAGS or child.tag == "form"
        ):
            non_cell_content.children.append(child)
        elif child_style := style.within(child)[0]:
            yield from (
                [(child, child_style)]
                if child.tag in tags
                else _iter_visible_table_parts(
                    child, child_style, tags, non_cell_content
                )
            )


def _display_width(text: str) -> int:
    """Return the width of ``text`` in monospace columns."""
    if text.isascii():
        return len(text)
    return sum(
        (
            0
            if unicodedata.combining(c)
            else 2 if unicodedata.east_asian_width(c) in "WF" else 1
        )
        for c in text
    )
