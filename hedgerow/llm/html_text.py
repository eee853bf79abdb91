"""Render HTML pages as plain text, preserving the layout of paragraphs, lists and tables."""

from __future__ import annotations

import re
import textwrap
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame

from hedgerow.llm.corpus import with_batch_columns
from hedgerow.llm.html_style import Cascade, SelectorMatches
from hedgerow.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    LIST_TAGS,
    PREFORMATTED_TAGS,
    SPACED_BLOCK_TAGS,
    Element,
    parse,
)

# Elements whose content a browser does not render.
NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title "
    "video".split()
)

_COLUMN_SEPARATOR = "  "
_WHITESPACE_RE = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")


class LayoutLimits(NamedTuple):
    """Limits on layout whitespace, which could otherwise grow quadratically with page size. No text is dropped."""

    indent: int = 40
    cell_width: int = 60
    """Longer lines wrap at spaces, except in a row's last cell. Only words over twice this width break alignment."""
    aligned_columns: int = 64
    aligned_nesting: int = 4
    """Beyond these column and nesting limits, cells are written consecutively on their row's line without padding."""


def extract_text(pages: DataFrame, limits: LayoutLimits = LayoutLimits()) -> DataFrame:
    """Replace the ``html`` column with each page's visible ``text``, without a shuffle.

    Block elements start a new line, and paragraphs, headings, lists and tables are separated by a blank
    line. List items are prefixed with a dash or number, and table cells are padded into columns. Scripts,
    the head, closed ``details`` and ``dialog``, and content hidden by attribute or style are omitted.

    Null HTML gives null, and a page with no visible text gives an empty string. Pages of any length or
    depth are rendered in full, even if malformed. Rows are processed independently, so null ids and
    duplicate rows are allowed. Other columns pass through, except an existing ``text`` column. Empty
    input produces an empty result.
    """

    def render_batch(batch) -> list[list[str | None]]:
        return [
            [
                None if page is None else render(page, limits)
                for page in batch["html"].to_pylist()
            ]
        ]

    return with_batch_columns(pages, "html", render_batch, "text string").drop("html")


def render(page: str, limits: LayoutLimits = LayoutLimits()) -> str:
    """Return the visible text of a single HTML page."""
    root, stylesheets = parse(page)
    cascade, (body,) = Cascade(stylesheets), root.children
    # Always render the body: pages that hide it only do so until their scripts have run.
    _, matches = cascade.style(body, cascade.style(root, SelectorMatches())[1])
    return "\n".join(
        _TextLayout(cascade, limits, nesting=0).lines_of(
            body.children, _InheritedState(matches)
        )
    )


def _int_attribute(element: Element, name: str, default: int) -> int:
    value = element.attributes.get(name, "").strip()
    return int(value) if re.fullmatch(r"-?[0-9]{1,9}", value) else default


def _width(text: str) -> int:
    """Return the display width in terminal columns. Wide characters count as two, combining characters as zero."""
    if text.isascii():
        return len(text)
    return sum(
        0 if unicodedata.combining(c) else 1 + (unicodedata.east_asian_width(c) in "WF")
        for c in text
    )


@dataclass
class _ListCounter:
    """Tracks a list's next item number. If ``number`` is None, items are marked with dashes."""

    number: int | None = None
    step: int = 1

    def marker(self, item: Element) -> str:
        if self.number is None:
            return "- "
        self.number = (number := _int_attribute(item, "value", self.number)) + self.step
        return f"{number}. "


class _InheritedState(NamedTuple):
    matches: SelectorMatches
    visible: bool = True
    preformatted: bool = False
    counter: _ListCounter | None = None


class _TableCell(NamedTuple):
    column: int
    span: int
    align: str
    lines: list[str]


@dataclass
class _TextLayout:
    """Lays out a single text flow, either a page or a table cell."""

    cascade: Cascade
    bounds: LayoutLimits
    nesting: int
    _lines: list[list[str]] = field(default_factory=list)
    # Pending whitespace before the next text. Line breaks take precedence over spaces.
    _breaks: int = 0
    _space: str = ""
    # The current line indent, and the pending list marker that replaces it on the next line.
    _indent: str = ""
    _marker: str = ""

    def lines_of(
        self, nodes: Iterable[Element | str], inherited: _InheritedState
    ) -> list[str]:
        """Render nodes to lines, using a stack of generators since nesting can exceed Python's recursion limit."""
        stack = [((node, inherited) for node in nodes)]
        while stack:
            node, state = next(stack[-1], (None, None))
            if node is None:
                stack.pop()
            elif isinstance(node, Element):
                stack.append(self._element(node, state))
            elif state.visible:
                self._text(node, state.preformatted)
        return ["".join(parts).rstrip(" \t") for parts in self._lines]

    def _shown(
        self, nodes: Iterable[Element], parent_state: _InheritedState
    ) -> Iterator[tuple[Element, dict, _InheritedState]]:
        """Yield each displayed element with its style and the state its children inherit."""
        for node in nodes:
            if node.tag in NON_RENDERED_TAGS:
                continue
            style, matches = self.cascade.style(node, parent_state.matches)
            state = (
                parent_state
                if matches is parent_state.matches
                else parent_state._replace(matches=matches)
            )
            if "hidden" in node.attributes or (
                node.tag == "dialog" and "open" not in node.attributes
            ):
                style.setdefault("display", "none")
            if "visibility" in style:
                state = state._replace(
                    visible=style["visibility"] not in ("hidden", "collapse")
                )
            if (
                "white-space" in style
                or node.tag in PREFORMATTED_TAGS
                or node.tag == "textarea"
            ):
                state = state._replace(
                    preformatted=style.get("white-space", "pre").startswith("pre")
                )
            if style.get("display") != "none":
                yield node, style, state

    def _element(
        self, node: Element, parent_state: _InheritedState
    ) -> Iterator[tuple[Element | str, _InheritedState]]:
        """Open an element's layout box, yield its children, and close the box."""
        for element, style, state in self._shown([node], parent_state):
            tag, children, indent, max_indent = (
                element.tag,
                element.children,
                self._indent,
                self.bounds.indent,
            )
            yield from (
                (misnested_node, parent_state) for misnested_node in element.strays
            )
            margin = _margin_line_breaks(
                tag, style.get("display"), in_list=parent_state.counter is not None
            )
            self._breaks = (
                self._breaks + 1 if tag == "br" else max(self._breaks, margin)
            )
            if tag in LIST_TAGS:
                state = state._replace(counter=_make_list_counter(element))
            elif tag == "li":
                self._marker = (self._marker or indent)[:max_indent] + (
                    state.counter or _ListCounter()
                ).marker(element)
                self._indent = " " * len(self._marker)
            elif tag in ("blockquote", "dd"):
                self._indent = indent[:max_indent] + "  "
            elif tag == "details" and "open" not in element.attributes:
                children = [
                    child
                    for child in children
                    if isinstance(child, Element) and child.tag == "summary"
                ][:1]
            elif tag in CELL_TAGS:
                self._space = _COLUMN_SEPARATOR
            elif tag == "table" and self.nesting < self.bounds.aligned_nesting:
                yield from (
                    (child, state) for child in children if child.tag == "caption"
                )
                self._text(
                    "\n".join(_format_table(self._rows(element, state), self.bounds)),
                    preformatted=True,
                )
                children = []
            for child in children:
                yield child, state
            self._breaks, self._indent = max(self._breaks, margin), indent
            if tag == "li":
                self._marker = self._marker[: len(indent)]

    def _text(self, text: str, preformatted: bool) -> None:
        if preformatted:
            for index, line in enumerate(text.split("\n")):
                self._breaks += index > 0
                self._write(line)
        else:
            text = _WHITESPACE_RE.sub(" ", text)
            self._space = self._space or " " * text.startswith(" ")
            self._write(text.strip(" "))
            self._space = self._space or " " * text.endswith(" ")

    def _write(self, text: str) -> None:
        if not text:
            return
        if self._breaks or not self._lines:
            self._lines += [[]] * (self._breaks - 1 if self._lines else 0) + [
                [self._marker or self._indent]
            ]
        elif self._space:
            self._lines[-1].append(self._space)
        self._lines[-1].append(text)
        self._breaks, self._space, self._marker = 0, "", ""

    def _rows(
        self, table: Element, table_state: _InheritedState
    ) -> list[list[_TableCell]]:
        """Lay out each cell and assign its column, skipping columns occupied by a ``rowspan`` from an earlier row."""
        sections = [
            child
            for tag in ("thead", "tbody", "tfoot")
            for child in table.children
            if child.tag == tag
        ]
        rows: list[list[_TableCell]] = []
        max_columns = self.bounds.aligned_columns
        for section, _, section_state in self._shown(
            sections, table_state._replace(counter=None)
        ):
            occupied_until_row: dict[int, int] = {}
            for row, _, row_state in self._shown(section.children, section_state):
                cells = []
                column = 0
                displayed_cells = list(self._shown(row.children, row_state))
                for cell, style, state in displayed_cells:
                    while occupied_until_row.get(column, 0) > len(rows):
                        column += 1
                    colspan = max(
                        1, min(_int_attribute(cell, "colspan", 1), max_columns - column)
                    )
                    end_row = len(rows) + (
                        _int_attribute(cell, "rowspan", 1) or len(section.children)
                    )
                    occupied_until_row.update(
                        dict.fromkeys(
                            range(column, min(column + colspan, max_columns)), end_row
                        )
                    )
                    lines = _TextLayout(
                        self.cascade, self.bounds, self.nesting + 1
                    ).lines_of(cell.children, state)
                    if cell is not displayed_cells[-1][0]:
                        lines = [
                            wrapped
                            for line in lines
                            for wrapped in _wrap_line(line, self.bounds.cell_width)
                        ]
                    align = (
                        style.get("text-align")
                        or cell.attributes.get("align", "").lower()
                    )
                    cells.append(_TableCell(column, colspan, align, lines))
                    column += colspan
                rows.append(cells)
        return rows


def _margin_line_breaks(tag: str, display: str | None, in_list: bool) -> int:
    """Return the number of line breaks around an element: 0 if inline, 1 for a block, 2 for a spaced block."""
    if display and display.startswith("inline"):
        return 0
    if tag in SPACED_BLOCK_TAGS:
        return 1 if tag in LIST_TAGS and in_list else 2
    return int(
        tag in BLOCK_TAGS
        or tag in ("caption", "tr", "option")
        or display in ("block", "flex", "grid")
    )


def _make_list_counter(element: Element) -> _ListCounter:
    if element.tag != "ol":
        return _ListCounter()
    if "reversed" not in element.attributes:
        return _ListCounter(_int_attribute(element, "start", 1))
    item_count = sum(
        isinstance(child, Element) and child.tag == "li" for child in element.children
    )
    return _ListCounter(_int_attribute(element, "start", item_count), step=-1)


def _wrap_line(line: str, width: int) -> list[str]:
    return (
        textwrap.wrap(line, width, break_long_words=False, break_on_hyphens=False)
        if len(line) > width
        else [line]
    )


def _format_table(rows: list[list[_TableCell]], limits: LayoutLimits) -> Iterator[str]:
    """Yield the text lines of a table. Each column starts after the widest cell that ends before it."""
    column_offsets = [0]
    for cell in sorted(
        (cell for cells in rows for cell in cells),
        key=lambda cell: cell.column + cell.span,
    ):
        column_offsets += column_offsets[-1:] * (
            cell.column + cell.span + 1 - len(column_offsets)
        )
        width = max(
            (_width(line[: 2 * limits.cell_width]) for line in cell.lines), default=0
        )
        if width and cell.column < limits.aligned_columns:
            column_offsets[-1] = max(
                column_offsets[-1],
                column_offsets[cell.column] + width + len(_COLUMN_SEPARATOR),
            )

    for cells in rows:
        row_lines: list[list[tuple[_TableCell, str]]] = [
            [] for _ in range(max((len(c.lines) for c in cells), default=0))
        ]
        for cell in cells:
            for row_line, text in zip(row_lines, cell.lines):
                row_line += [(cell, text)] if text else []
        for row_line in row_lines:
            parts, cursor = [], 0
            for cell, text in row_line:
                free_width = max(
                    column_offsets[cell.column + cell.span]
                    - column_offsets[cell.column]
                    - len(_COLUMN_SEPARATOR)
                    - _width(text),
                    0,
                )
                start = column_offsets[cell.column] + {
                    "right": free_width,
                    "center": free_width // 2,
                }.get(cell.align, 0)
                padding = max(start - cursor, len(_COLUMN_SEPARATOR) if parts else 0)
                parts += " " * padding, text
                cursor += padding + _width(text)
            yield "".join(parts)
