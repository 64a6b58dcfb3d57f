"""Resolve element visibility and layout from a page's own style sheets, assuming a wide screen.

Selectors may combine tags, classes, ids and attributes, with descendant and child combinators.
Unsupported selectors, such as ``:hover``, match nothing.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

# An element is represented by the simple selectors that it matches, such as "p" and ".note".
SimpleSelectors = frozenset[str]

_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|("[^"\n]*+"|'[^'\n]*+')""", re.DOTALL
)
_STRIP_DELIMITERS = str.maketrans("", "", "{};\"'")
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([\w-]++)\s*+(!\s*important)?"
)
_WIDE_SCREEN = re.compile(
    r"(?:\s|only|all|screen|and|\(\s*min-width[^()]*\))*+", re.IGNORECASE
)
_SIMPLE_SELECTOR = re.compile(r"[.#]?[\w-]++|\[[\w-]++(?:=[\w-]*+)?\]|\*")
_COMPOUND_SELECTOR = re.compile(rf"(?:{_SIMPLE_SELECTOR.pattern})++")
_SELECTOR_STEP = re.compile(r"(>?)\s*+([^\s>]++)")
_INLINE_SPECIFICITY = (float("inf"),)
_OPEN_GROUP = "@"


@dataclass(frozen=True)
class _SelectorStep:
    traits: SimpleSelectors
    is_child: bool


@dataclass(frozen=True)
class _Rule:
    steps: list[_SelectorStep]
    precedence: tuple[int, ...]
    declarations: list[tuple[str, str, str]]

    def matches(self, path: Sequence[SimpleSelectors]) -> bool:
        """Return whether the selector matches the last element of the root-first ``path``."""
        if not self.steps[-1].traits <= path[-1]:
            return False
        matched_depths = [-1]
        for step in self.steps:
            child_depths = [i + 1 for i in matched_depths]
            candidates = (
                child_depths if step.is_child else range(child_depths[0], len(path))
            )
            matched_depths = [
                i for i in candidates if i < len(path) and step.traits <= path[i]
            ]
            if not matched_depths:
                return False
        return matched_depths[-1] == len(path) - 1


class StyleRules:
    """An index of the CSS rules that set ``display``, ``visibility`` or ``white-space``."""

    def __init__(self, sheets: Iterable[str]):
        self._by_trait: dict[str, list[_Rule]] = defaultdict(list)
        blocks = (block for sheet in sheets for block in _iter_active_rules(sheet))
        for order, (selectors, body) in enumerate(blocks):
            if declarations := _DECLARATION.findall(body.lower()):
                for steps in filter(None, map(_parse_selector, selectors.split(","))):
                    rule = _Rule(steps, (*_specificity(steps), order), declarations)
                    self._by_trait[
                        min(steps[-1].traits, key=_specificity_category)
                    ].append(rule)

    def style_of(
        self,
        element: SimpleSelectors,
        ancestors: Iterable[SimpleSelectors],
        inline_style: str,
    ) -> dict[str, str]:
        """Resolve an element's style by ``!important``, inline style, specificity, source order."""
        sources = [(_INLINE_SPECIFICITY, _DECLARATION.findall(inline_style.lower()))]
        if candidates := [
            rule for selector in element for rule in self._by_trait.get(selector, ())
        ]:
            path = [*ancestors, element]
            sources += [
                (r.precedence, r.declarations) for r in candidates if r.matches(path)
            ]
        cascade = sorted(
            (bool(important), precedence, position, name, value)
            for precedence, declarations in sources
            for position, (name, value, important) in enumerate(declarations)
        )
        return {name: value for *_, name, value in cascade}


def get_simple_selectors(tag: str, attributes: Mapping[str, str]) -> SimpleSelectors:
    selectors = ["*", tag, "#" + attributes.get("id", "")]
    selectors += ["." + name for name in attributes.get("class", "").split()]
    for name, value in attributes.items():
        selectors += [f"[{name}]", f"[{name}={value}]"]
    return frozenset(selectors)


def matches_wide_screen(media_queries: str) -> bool:
    return any(map(_WIDE_SCREEN.fullmatch, media_queries.split(",")))


def _iter_active_rules(sheet: str) -> Iterator[tuple[str, str]]:
    """Yield the selectors and body of each rule at the top level or in matching media queries."""
    sheet = _COMMENT_OR_STRING.sub(
        lambda m: (m[1] or "").translate(_STRIP_DELIMITERS), sheet
    )
    parts = re.split(r"([{}])", sheet.replace("<!--", "").replace("-->", ""))
    stack: list[str | None] = [_OPEN_GROUP]
    for text, brace in zip(parts[::2], parts[1::2]):
        if brace == "{":
            prelude = text.rpartition(";")[2].strip()
            if prelude.startswith("@"):
                is_active = prelude.lower().startswith(
                    "@media"
                ) and matches_wide_screen(prelude[6:])
                prelude = _OPEN_GROUP if is_active else None
            stack.append(prelude if stack[-1] == _OPEN_GROUP else None)
        elif len(stack) > 1 and (prelude := stack.pop()) not in (None, _OPEN_GROUP):
            yield prelude, text


def _parse_selector(selector: str) -> list[_SelectorStep]:
    """Parse a selector into steps, outermost first; return an empty list if it is unsupported."""
    steps = []
    for combinator, compound in _SELECTOR_STEP.findall(" ".join(selector.split())):
        if not _COMPOUND_SELECTOR.fullmatch(compound):
            return []
        simple_selectors = (
            s if s[0] in ".#[" else s.lower()
            for s in _SIMPLE_SELECTOR.findall(compound)
        )
        steps.append(
            _SelectorStep(frozenset(simple_selectors), is_child=bool(combinator))
        )
    return steps


def _specificity_category(trait: str) -> int:
    """Return 0 for an id selector, 1 for a class or attribute, 2 for a tag and 3 for ``*``."""
    return {"#": 0, ".": 1, "[": 1, "*": 3}.get(trait[0], 2)


def _specificity(steps: list[_SelectorStep]) -> list[int]:
    categories = [
        _specificity_category(selector) for step in steps for selector in step.traits
    ]
    return [categories.count(category) for category in range(3)]
