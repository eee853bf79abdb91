"""Resolve a page's CSS cascade for the few properties that affect text visibility and layout.

Supports type, class, id and attribute selectors, ``:not``, and the descendant and child combinators.
Other selectors cannot be evaluated, so a rule that uses one may reveal text but never hides it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from hedgerow.llm.html_tree import Element

# Viewport width in pixels, used to evaluate media queries.
SCREEN_WIDTH = 1280

_DECLARATION_RE = re.compile(
    r"(?<![\w-])(display|visibility|white-space|text-align)\s*:\s*([\w-]+)\s*(!\s*important)?"
)
_COMMENT_RE = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_BRACKETED_PATTERN = r"\([^()]*\)|\[[^\[\]]*\]"
_SELECTOR_RE = re.compile(rf"(?:{_BRACKETED_PATTERN}|[^,])+")
_COMPOUND_SELECTOR_RE = re.compile(rf"([>+~]?)\s*((?:{_BRACKETED_PATTERN}|[^\s>+~])+)")
_SIMPLE_SELECTOR_RE = re.compile(r"\[[^\[\]]*\]|:*.[\w-]*(?:\([^()]*\))?")
_ATTRIBUTE_SELECTOR_RE = re.compile(
    r"""\[\s*([\w-]+)\s*(?:(=)\s*["']?(.*?)["']?\s*)?\]"""
)
# Pseudo-elements, and pseudo-classes that require user interaction.
_IGNORED_PSEUDO_RE = re.compile(
    r"::|:(before|after|first-l|hover|focus|active|visited|target)"
)
_MEDIA_WIDTH_RE = re.compile(r"(min|max)-width\s*:\s*([0-9]{1,9})[.0-9]*(px|r?em)")
_HIDDEN_VALUES = ("none", "hidden", "collapse")


class SelectorMatches(NamedTuple):
    """Selector steps matched by an element (``itself``), and by the element or any ancestor (``lineage``)."""

    itself: frozenset[int] = frozenset()
    lineage: frozenset[int] = frozenset()


class _SelectorStep(NamedTuple):
    """A compound selector. ``follows`` is the previous step, which must match the parent or any ancestor."""

    number: int
    follows: int | None
    at_parent: bool
    needed: set[str]
    barred: set[str]
    declarations: list[tuple]
    """Tuples of (importance, specificity, order, property, value), set only on a selector's last step."""


class Cascade:
    """CSS rules from ``style`` elements, indexed by a simple selector that an element must match."""

    def __init__(self, stylesheets: Iterable[Element]):
        self._steps: dict[str, list[_SelectorStep]] = defaultdict(list)
        self._count = 0
        for stylesheet in stylesheets:
            if _matches_screen_media(stylesheet.attributes.get("media", "")):
                for selectors, block in _parse_rules("".join(stylesheet.children)):
                    if declarations := _DECLARATION_RE.findall(block.lower()):
                        for selector in _SELECTOR_RE.findall(selectors):
                            self._add(selector, declarations)

    def style(
        self, element: Element, context: SelectorMatches
    ) -> tuple[dict[str, str], SelectorMatches]:
        """Given the parent's match ``context``, return an element's cascaded values and the context for its children."""
        declarations, matched_steps = [], set()
        selectors = _element_selectors(element) if self._steps else set()
        for step in (
            step for selector in selectors for step in self._steps.get(selector, ())
        ):
            if step.follows is None or step.follows in (
                context.itself if step.at_parent else context.lineage
            ):
                if step.needed <= selectors and step.barred.isdisjoint(selectors):
                    declarations += step.declarations
                    matched_steps.add(step.number)
        if "style" in element.attributes:
            inline_declarations = enumerate(
                _DECLARATION_RE.findall(element.attributes["style"].lower())
            )
            declarations += [
                (bool(important), (1,), order, name, value)
                for order, (name, value, important) in inline_declarations
            ]
        if matched_steps or context.itself:
            context = SelectorMatches(
                frozenset(matched_steps),
                (
                    context.lineage
                    if matched_steps <= context.lineage
                    else context.lineage | matched_steps
                ),
            )
        return {name: value for *_, name, value in sorted(declarations)}, context

    def _add(self, selector: str, declarations: list[tuple[str, str, str]]) -> None:
        steps = []
        specificity = [0, 0, 0, 0]
        is_supported = True
        for combinator, compound in _COMPOUND_SELECTOR_RE.findall(selector):
            if combinator in ("+", "~"):
                steps, is_supported = [], False
            self._count += 1
            step = _SelectorStep(
                self._count,
                steps[-1].number if steps else None,
                combinator == ">",
                set(),
                set(),
                [],
            )
            steps.append(step)
            for simple_selector in _SIMPLE_SELECTOR_RE.findall(compound):
                negated = simple_selector.startswith(":not(")
                simple_selector = (
                    simple_selector[5:-1].strip() if negated else simple_selector
                )
                specificity[
                    (
                        1
                        if simple_selector[:1] == "#"
                        else 2 if simple_selector[:1] in ".[:" else 3
                    )
                ] += (simple_selector != "*")
                if name := _normalize_selector(simple_selector):
                    (step.barred if negated else step.needed).add(name)
                is_supported &= bool(name)
        for order, (name, value, important) in enumerate(declarations if steps else ()):
            if is_supported or (
                name in ("display", "visibility") and value not in _HIDDEN_VALUES
            ):
                step.declarations.append(
                    (
                        bool(important),
                        tuple(specificity),
                        (step.number, order),
                        name,
                        value,
                    )
                )
        for step in steps:
            # Ids and classes sort before tags and are more selective, so they make better index keys.
            self._steps[min(step.needed - {"*"}, default="*")].append(step)


def _element_selectors(element: Element) -> set[str]:
    """Return the simple selectors that an element matches."""
    selectors = {"*", element.tag}
    for name, value in element.attributes.items():
        selectors.update((f"[{name}]", f"[{name}={value}]"))
        if name in ("class", "id"):
            selectors.update(
                ("." if name == "class" else "#") + token for token in value.split()
            )
    return selectors


def _normalize_selector(selector: str) -> str | None:
    """Normalize a simple selector to the format used by ``_element_selectors``, or return None if unsupported."""
    if attribute_match := _ATTRIBUTE_SELECTOR_RE.fullmatch(selector):
        return (
            f"[{attribute_match[1].lower()}{''.join(attribute_match.groups('')[1:])}]"
        )
    if re.fullmatch(r"[.#][\w-]+", selector) or _IGNORED_PSEUDO_RE.match(selector):
        return selector
    return (
        selector.lower()
        if re.fullmatch(r"[\w-]+|\*", selector)
        else {":root": "html"}.get(selector)
    )


def _parse_rules(stylesheet: str) -> Iterator[tuple[str, str]]:
    """Yield the selector list and declaration block of each rule that applies to screen media."""
    tokens = re.split(r"([{}])", _COMMENT_RE.sub("", stylesheet))
    applies_stack = [True]
    for before, brace, after in zip(tokens[::2], tokens[1::2], tokens[2::2]):
        if brace == "}":
            del applies_stack[max(len(applies_stack) - 1, 1) :]
            continue
        prelude = before.rpartition(";")[2].strip()
        if applies_stack[-1] and not prelude.startswith("@"):
            yield prelude, after
        applies_stack.append(
            applies_stack[-1]
            and prelude[:6].lower() == "@media"
            and _matches_screen_media(prelude[6:])
        )


def _matches_screen_media(media: str) -> bool:
    def matches_term(term: str) -> bool:
        if not (width_match := _MEDIA_WIDTH_RE.search(term)):
            return term.strip() in ("", "all", "screen")
        pixels = int(width_match[2]) * (1 if width_match[3] == "px" else 16)
        return (
            pixels <= SCREEN_WIDTH
            if width_match[1] == "min"
            else pixels >= SCREEN_WIDTH
        )

    def matches_query(query: str) -> bool:
        return all(
            map(matches_term, query.removeprefix("not ").split(" and "))
        ) != query.startswith("not ")

    return any(
        matches_query(query.strip().removeprefix("only "))
        for query in media.lower().split(",")
    )
