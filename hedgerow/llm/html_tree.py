"""Parse HTML into an element tree, inferring omitted tags as a browser would."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tag_set("dir menu ol ul")
CELL_TAGS = _tag_set("td th")
TABLE_SECTION_TAGS = _tag_set("thead tbody tfoot")
PREFORMATTED_TAGS = _tag_set("listing plaintext pre xmp")
SPACED_BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | PREFORMATTED_TAGS
    | _tag_set("blockquote dl figure hr p table")
)
BLOCK_TAGS = SPACED_BLOCK_TAGS | _tag_set(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup legend li "
    "main nav search section summary"
)
TABLE_PART_TAGS = CELL_TAGS | TABLE_SECTION_TAGS | _tag_set("caption tr")
_VOID_TAGS = _tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript plaintext script style textarea title xmp"
)
_IMPLIED_TAGS = _tag_set("html head body colgroup")
_FOREIGN_TAGS = _tag_set("math svg")
_SCOPE_TAGS = _tag_set("applet button caption marquee object table td template th")
_LIST_ITEM_SCOPE_TAGS = _SCOPE_TAGS | BLOCK_TAGS - _tag_set("address div p")
# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "a": (_tag_set("a"), _SCOPE_TAGS | BLOCK_TAGS),
    "button": (_tag_set("button"), _SCOPE_TAGS),
    "li": (_tag_set("li"), _LIST_ITEM_SCOPE_TAGS),
    "dd": (_tag_set("dd dt"), _LIST_ITEM_SCOPE_TAGS),
    "dt": (_tag_set("dd dt"), _LIST_ITEM_SCOPE_TAGS),
    "option": (_tag_set("option"), _tag_set("select")),
    "optgroup": (_tag_set("optgroup"), _tag_set("select")),
    "rp": (_tag_set("rp rt"), _tag_set("ruby")),
    "rt": (_tag_set("rp rt"), _tag_set("ruby")),
}

# Matches a comment, declaration or tag. Unterminated markup consumes the rest of the page to avoid rescanning.
_MARKUP_RE = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s/=]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
# An invalid numeric character reference that may exceed Python's digit limit for int conversion.
_OVERSIZED_CHARREF_RE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    # Foster-parented content: nodes inside a table but outside its cells, rendered before the table.
    strays: list[Element | str] = field(default_factory=list)
    # Set when the end tag arrives while a nested block is open; closing is deferred until that block closes.
    ending: bool = False


def parse(page: str) -> tuple[Element, list[Element]]:
    """Return the root element (whose only child is the body) and the stylesheets. Parses any input in linear time."""
    page = (
        page.replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
        .removeprefix("﻿")
    )
    builder, stylesheets, pos = _TreeBuilder(), [], 0
    while match := _MARKUP_RE.search(page, pos):
        builder.add(_unescape(page[pos : match.start()]))
        pos = match.end()
        closing_slash = match[1]
        tag = (match[2] or "").lower()
        attr_text = match[3]
        if closing_slash:
            builder.end(tag)
        elif (
            tag
            and builder.start(
                tag, _parse_attributes(attr_text), attr_text.endswith("/")
            )
            and tag in _RAW_TEXT_TAGS
        ):
            raw_text = page[
                pos : (pos := _RAW_TEXT_END_PATTERNS[tag].search(page, pos).start())
            ]
            builder.add(_unescape(raw_text) if tag == "textarea" else raw_text)
            if tag == "style" and not builder.is_inside("template"):
                stylesheets.append(
                    Element(tag, _parse_attributes(attr_text), [raw_text])
                )
        elif tag == "pre" and page.startswith("\n", pos):
            pos += 1
    builder.add(_unescape(page[pos:]))
    return builder.root, stylesheets


def _unescape(text: str) -> str:
    return html.unescape(_OVERSIZED_CHARREF_RE.sub("�", text)) if "&" in text else text


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): _unescape("".join(values))
        for name, *values in reversed(_ATTRIBUTE_RE.findall(text))
    }


class _TreeBuilder:
    """Builds the tree from a stack of open elements. Depths are indexed by tag to avoid scanning the stack."""

    def __init__(self):
        self.stack = [Element("body")]
        self.root = Element("html", children=self.stack.copy())
        self._depths: dict[str, list[int]] = defaultdict(list)

    def add(self, node: Element | str) -> None:
        parent = self.stack[-1]
        between_cells = parent.tag in TABLE_SECTION_TAGS or parent.tag in (
            "table",
            "tr",
        )
        if between_cells and (isinstance(node, str) or node.tag not in TABLE_PART_TAGS):
            self.stack[self._innermost({"table"})].strays.append(node)
        elif node:
            parent.children.append(node)

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> bool:
        """Handle a start tag, applying any implied tags first. Return whether the element stays open."""
        if tag in ("html", "body"):
            (self.root if tag == "html" else self.stack[0]).attributes.update(
                attributes
            )
        if tag in _IMPLIED_TAGS or (
            tag in TABLE_PART_TAGS and not self._make_room_in_table(tag)
        ):
            return False
        if tag in _IMPLICIT_CLOSE_RULES:
            self._close(*_IMPLICIT_CLOSE_RULES[tag])
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE_TAGS)
        if tag in HEADING_TAGS and self.stack[-1].tag in HEADING_TAGS:
            self._pop_to(len(self.stack) - 1)
        if tag == "table":
            self._close({"table"}, CELL_TAGS | {"caption"})
        element = Element(tag, attributes)
        self.add(element)
        if tag in _VOID_TAGS or (
            self_closing and (tag in _FOREIGN_TAGS or self._innermost(_FOREIGN_TAGS))
        ):
            return False
        self._depths[tag].append(len(self.stack))
        self.stack.append(element)
        return True

    def end(self, tag: str) -> None:
        if tag == "table" or tag in TABLE_PART_TAGS:
            self._close({tag}, {"table"})
        elif tag in BLOCK_TAGS or tag in _SCOPE_TAGS:
            if not self._close(
                HEADING_TAGS if tag in HEADING_TAGS else {tag},
                _SCOPE_TAGS | LIST_TAGS if tag == "li" else _SCOPE_TAGS,
            ):
                self.add(Element("p") if tag == "p" else "")
        elif tag == "br":
            self.add(Element("br"))
        elif (depth := self._innermost({tag})) > self._innermost(
            _SCOPE_TAGS
        ) and not self._close({tag}, BLOCK_TAGS):
            self.stack[depth].ending = True

    def is_inside(self, tag: str) -> bool:
        return tag in self._depths

    def _make_room_in_table(self, tag: str) -> bool:
        """Open or close rows and sections to give ``tag`` a valid parent. Return False if no table is open."""
        table_depth = self._innermost({"table"})
        parent_tags = (
            {"tr"}
            if tag in CELL_TAGS
            else TABLE_SECTION_TAGS if tag == "tr" else {"table"}
        )
        if table_depth and self._innermost(parent_tags) < table_depth:
            self.start("tr" if tag in CELL_TAGS else "tbody", {})
        elif table_depth:
            self._pop_to(self._innermost(parent_tags) + 1)
        return bool(table_depth)

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            [self._depths[tag][-1] for tag in self._depths.keys() & tags], default=0
        )

    def _close(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> bool:
        """Close the innermost element matching ``tags``, unless one of ``boundary_tags`` is open inside it."""
        depth = self._innermost(tags)
        if in_scope := bool(depth) and depth >= self._innermost(boundary_tags):
            self._pop_to(depth)
        return in_scope

    def _pop_to(self, depth: int) -> None:
        while len(self.stack) > depth or self.stack[-1].ending:
            tag = self.stack.pop().tag
            self._depths[tag].pop()
            if not self._depths[tag]:
                del self._depths[tag]
