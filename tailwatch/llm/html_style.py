"""Resolve ``display``, ``visibility`` and ``white-space`` from a page's stylesheets and ``style`` attributes.

Tag, class and id selectors with descendant or child combinators are matched exactly. All of a page's selectors
are stored in one trie that is traversed alongside the DOM, so an element is only tested against selectors whose
prefix its ancestors match. Other conditions are not evaluated. To avoid dropping visible text, a rule with such
a condition may show content but never hides it.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from tailwatch.llm.html_tree import Element

HIDDEN_VALUES = frozenset(["none", "hidden", "collapse"])

_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*"?|'[^'\n]*'?|<!--|-->""", re.DOTALL
)
_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)\s*(!\s*important)?"
)
_SCREEN_MEDIA_QUERY = re.compile(r"(?:^|,)\s*(?:only\s+)?(?:all|screen)\s*(?:,|$)")

# Pseudo-elements, and pseudo-classes that only match after user interaction.
_PSEUDO_ELEMENT_OR_STATE = re.compile(
    r"::|(?<!\():(?:before|after|first-l|hover|focus|active|target)"
)
_SELECTOR_CONDITION = re.compile(r"\[[^\]]*\]?|:[\w-]+(?:\([^)]*\)*)?")
_SELECTOR_TOKEN = re.compile(r"[.#]?[\w-]+|[*> ]")

# Inline styles have higher specificity than any selector.
_INLINE_SPECIFICITY = (float("inf"),)


class _DeclaredValue(NamedTuple):
    """A declared CSS property value. Precedence is by importance, then specificity, then source order."""

    important: bool
    specificity: tuple
    order: int
    value: str


@dataclass(eq=False)
class _Node:
    """Selector trie node, holding its children by token and the declarations of selectors that end here."""

    steps: dict[str, "_Node"] = field(default_factory=dict)
    declared: dict[str, _DeclaredValue] = field(default_factory=dict)


class Cascade(NamedTuple):
    """Partial selector matches that can continue at any of an element's ``descendants``, or only its ``children``."""

    descendants: frozenset[_Node] = frozenset()
    children: frozenset[_Node] = frozenset()

    @classmethod
    def of(cls, root: Element) -> "Cascade":
        """Build the cascade for the root's children from the ``style`` element rules that apply to all screens."""
        trie = _Node()
        for order, (selectors, body) in enumerate(
            rule for sheet in _iter_stylesheets(root) for rule in _parse_rules(sheet)
        ):
            if declarations := _DECLARATION.findall(body.lower()):
                for selector in _split_selectors(selectors):
                    _add_rule(trie, selector, declarations, order)
        return cls(frozenset([trie])).enter(root)[1] if trie.steps else cls()

    def enter(self, element: Element) -> tuple[dict[str, str], "Cascade"]:
        """Return an element's cascaded property values and the cascade for its children."""
        matched = self._reached(element) if self.descendants else []
        cascaded: dict[str, _DeclaredValue] = {}
        for node in matched:
            for name, declared in node.declared.items():
                _apply_declaration(cascaded, name, declared)
        for name, value, important in _DECLARATION.findall(
            element.attributes.get("style", "").lower()
        ):
            _apply_declaration(
                cascaded,
                name,
                _DeclaredValue(bool(important), _INLINE_SPECIFICITY, 0, value),
            )
        descendants, children = (
            frozenset(
                node.steps[combinator] for node in matched if combinator in node.steps
            )
            for combinator in " >"
        )
        child_cascade = Cascade(
            self.descendants | descendants if descendants else self.descendants,
            children,
        )
        return {
            name: declared.value for name, declared in cascaded.items()
        }, child_cascade

    def _reached(self, element: Element) -> list[_Node]:
        classes = (f".{name}" for name in element.attributes.get("class", "").split())
        tokens = {"*", element.tag, f"#{element.attributes.get('id', '')}", *classes}
        matched, frontier = [], [*self.descendants, *self.children]
        while frontier := [
            node.steps[token]
            for node in frontier
            for token in node.steps.keys() & tokens
        ]:
            matched += frontier
        return matched


def _apply_declaration(
    cascaded: dict[str, _DeclaredValue], name: str, declared: _DeclaredValue
) -> None:
    if name not in cascaded or declared[:-1] >= cascaded[name][:-1]:
        cascaded[name] = declared


def _iter_stylesheets(element: Element) -> Iterator[str]:
    for child in element.children:
        if isinstance(child, str) or child.tag == "template":
            continue
        if child.tag != "style":
            yield from _iter_stylesheets(child)
        elif _SCREEN_MEDIA_QUERY.search(
            child.attributes.get("media", "").lower() or "all"
        ):
            yield "".join(child.children)


def _parse_rules(sheet: str) -> Iterator[tuple[str, str]]:
    """Yield the selectors and body of each rule that is top-level or nested only in all-screen ``@media`` blocks."""
    parts = re.split("([{}])", _COMMENT_OR_STRING.sub("", sheet) + "}")
    # One entry per open block: its selectors if it is an applicable rule, and whether its nested rules apply.
    block_stack = [("", True)]
    for text, brace in zip(parts[::2], parts[1::2]):
        selectors, applies = block_stack[-1]
        if selectors:
            yield selectors, text
        if brace == "{":
            prelude = text.rpartition(";")[2].strip() if applies else ""
            is_screen_media = prelude.lower().startswith(
                "@media"
            ) and _SCREEN_MEDIA_QUERY.search(prelude.lower().removeprefix("@media"))
            block_stack.append(
                ("" if prelude.startswith("@") else prelude, bool(is_screen_media))
            )
        elif len(block_stack) > 1:
            block_stack.pop()


def _split_selectors(selector_list: str) -> Iterator[str]:
    """Split a selector list on commas outside parentheses."""
    parts, depth = [], 0
    for part in selector_list.split(","):
        parts.append(part)
        depth += part.count("(") - part.count(")")
        if depth <= 0:
            yield ",".join(parts)
            parts, depth = [], 0


def _add_rule(
    node: _Node, selector: str, declarations: list[tuple[str, str, str]], order: int
) -> None:
    if _PSEUDO_ELEMENT_OR_STATE.search(selector):
        return
    simplified, n_conditions = _SELECTOR_CONDITION.subn(
        "*", re.sub(" ?([>+~]) ?", r"\1", " ".join(selector.split()))
    )
    *siblings, simplified = re.split("[+~]", simplified)
    tokens = _SELECTOR_TOKEN.findall(simplified)
    if not tokens or "".join(tokens) != simplified:
        return
    prefixes = [
        token[0] for token in _SELECTOR_TOKEN.findall(" ".join([*siblings, simplified]))
    ]
    specificity = (
        prefixes.count("#"),
        prefixes.count(".") + n_conditions,
        sum(map(str.isalpha, prefixes)),
    )
    for token in tokens:
        node = node.steps.setdefault(
            token if token[0] in ".#" else token.lower(), _Node()
        )
    for name, value, important in declarations:
        if value not in HIDDEN_VALUES or not (n_conditions or siblings):
            _apply_declaration(
                node.declared,
                name,
                _DeclaredValue(bool(important), specificity, order, value),
            )
