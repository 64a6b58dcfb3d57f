"""Parse HTML into a tree of visible content, inferring omitted optional tags."""

import re
from collections import Counter
from collections.abc import Iterator, Set
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from bricktape.llm.html_styles import (
    StyleRules,
    SimpleSelectors,
    matches_wide_screen,
    get_simple_selectors,
)

# As in browsers, elements nested deeper than this become siblings. Their text is preserved.
MAX_DEPTH = 100

# Element categories from the HTML standard's parsing and rendering rules.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("tbody tfoot thead".split())
TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "colgroup", "tr"}
BLOCKS = frozenset(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main nav p pre search section summary
    table xmp""".split()
).union(HEADINGS, LISTS)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video""".split()
)
_SCOPE_TAGS = frozenset("button caption object table td template th".split())
_FOREIGN_TAGS = ("math", "svg")
_DOCUMENT_TAGS = ("html", "head", "body")

# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _SCOPE_TAGS | BLOCKS),
    "li": ({"li"}, _SCOPE_TAGS | LISTS),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "tr": (TABLE_PARTS - ROW_GROUPS, {"table"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(CELLS, (CELLS | {"caption", "colgroup"}, {"table"})),
    **dict.fromkeys(ROW_GROUPS | {"caption"}, (TABLE_PARTS, {"table"})),
}

# Unterminated markup matches to the end of the input, so no text is scanned twice.
_MARKUP = re.compile(
    r"""<(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++ | =\s*+(?:"[^"]*+"?+ | '[^']*+'?+)?+)*+) >?
    | <!--(?:-?> | .*?(?:--!?> | \Z))
    | <[!?/][^>]*+>?""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title xmp".split()
}
# Truncate numeric character references: eight digits already exceed the Unicode range, and
# thousands would exceed Python's integer string conversion limit.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    is_visible: bool = True
    depth: int = 0
    traits: SimpleSelectors = frozenset()


class _Token(NamedTuple):
    """A tag or comment and the text that follows it. Comments have an empty ``tag``."""

    tag: str = ""
    is_end: bool = False
    attributes: str = ""
    text: str = ""


def parse_html(html: str) -> Element:
    """Parse a page and return its body without hidden content. Never raises on malformed markup."""
    html = html.removeprefix("\ufeff").replace("\r\n", "\n").replace("\0", "")
    html = _LONG_REFERENCE.sub(r"&#\1", html)
    # Read stylesheets first, since they also apply to the elements that precede them.
    builder = _TreeBuilder(StyleRules(_extract_stylesheets(html)))
    for token in _tokenize(html):
        if token.is_end:
            builder.end(token.tag)
        elif token.tag:
            builder.start(token.tag, token.attributes)
        builder.add_text(token.text)
    return builder.body


def _tokenize(html: str) -> Iterator[_Token]:
    pending_tag = ()
    text_start = 0
    search_start = 0
    foreign_depth = 0
    while markup := _MARKUP.search(html, search_start):
        yield _Token(*pending_tag, text=html[text_start : markup.start()])
        text_start = search_start = markup.end()
        slash, name, attributes = markup.groups("")
        tag = name.lower()
        is_self_closing = attributes.endswith("/")
        pending_tag = tag, bool(slash), attributes
        if tag in _FOREIGN_TAGS and not is_self_closing:
            foreign_depth = max(0, foreign_depth - 1) if slash else foreign_depth + 1
        elif (
            tag in _RAW_TEXT_ENDS
            and not slash
            and not (is_self_closing and foreign_depth)
        ):
            search_start = _RAW_TEXT_ENDS[tag].search(html, text_start).start()
    yield _Token(*pending_tag, text=html[text_start:])


def _extract_stylesheets(html: str) -> Iterator[str]:
    """Yield embedded stylesheets that apply to screen media, skipping those inside templates."""
    template_depth = 0
    for tag, is_end, attributes, text in _tokenize(html):
        if tag == "template":
            template_depth = (
                max(0, template_depth - 1) if is_end else template_depth + 1
            )
        elif tag == "style" and not is_end and not template_depth:
            if matches_wide_screen(_parse_attributes(attributes).get("media", "")):
                yield text


def _parse_attributes(attributes: str) -> dict[str, str]:
    reversed_matches = reversed(
        _ATTRIBUTE.findall(attributes)
    )  # Keep the first of any duplicates.
    return {name.lower(): "".join(value) for name, *value in reversed_matches}


class _TreeBuilder:
    def __init__(self, rules: StyleRules):
        self._rules = rules
        self.body = Element("body", traits=get_simple_selectors("body", {}))
        self._open = [self.body]
        self._open_tags = Counter()

    def is_open(self, tag: str) -> bool:
        return self._open_tags[tag] > 0

    def start(self, tag: str, attributes: str) -> None:
        if tag == "body":
            self.body.traits = get_simple_selectors(tag, _parse_attributes(attributes))
        if tag in _DOCUMENT_TAGS or (tag in TABLE_PARTS and not self.is_open("table")):
            return
        if tag in _IMPLIED_END_TAGS:
            while self._close(*_IMPLIED_END_TAGS[tag]):
                pass
        if tag in BLOCKS:
            self._close({"p"}, _SCOPE_TAGS)
        if tag in HEADINGS and self._open[-1].tag in HEADINGS:
            self._close(HEADINGS, _SCOPE_TAGS)
        if tag in CELLS and self._depth_of({"tr"}, {"table"}) is None:
            self._insert("tr", {})
        self._insert(tag, _parse_attributes(attributes))
        # Self-closing syntax (<tag/>) only closes SVG and MathML elements.
        if (
            attributes.endswith("/")
            and tag not in _VOID_TAGS
            and any(map(self.is_open, _FOREIGN_TAGS))
        ):
            self.end(tag)

    def end(self, tag: str) -> None:
        if tag == "br":
            self._insert(tag, {})
        elif tag == "table" or tag in _NON_RENDERED_TAGS:
            self._close({tag}, set())
        elif tag in TABLE_PARTS:
            self._close({tag}, {"table"})
        elif tag in BLOCKS or tag in _SCOPE_TAGS:
            limits = _SCOPE_TAGS | LISTS if tag == "li" else _SCOPE_TAGS
            if (
                not self._close(HEADINGS if tag in HEADINGS else {tag}, limits)
                and tag == "p"
            ):
                self._open[-1].children.append(Element("p"))
        elif (depth := self._depth_of({tag}, _SCOPE_TAGS)) is not None:
            # Closing a misnested inline element leaves the block elements inside it open.
            open_blocks = [
                element for element in self._open[depth:] if element.tag in BLOCKS
            ]
            self._close({tag}, _SCOPE_TAGS)
            for block in open_blocks:
                self._push(block)

    def add_text(self, text: str) -> None:
        parent = self._open[-1]
        if text and parent.is_visible and not _is_collapsed(parent):
            parent.children.append(text if parent.tag == "xmp" else unescape(text))

    def _insert(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        selectors = get_simple_selectors(tag, attributes)
        ancestor_selectors = (ancestor.traits for ancestor in self._open)
        style = self._rules.style_of(
            selectors, ancestor_selectors, attributes.get("style", "")
        )
        visibility = style.get("visibility")
        inherits_visible = parent.is_visible and visibility not in (
            "hidden",
            "collapse",
        )
        is_visible = inherits_visible or visibility == "visible"
        element = Element(
            tag, attributes, style, is_visible=is_visible, traits=selectors
        )
        if parent.depth >= MAX_DEPTH and tag not in _VOID_TAGS:
            self._open_tags[self._open.pop().tag] -= 1
            parent = self._open[-1]
        element.depth = parent.depth + 1
        if _is_displayed(element) and (tag == "summary" or not _is_collapsed(parent)):
            parent.children.append(element)
        if tag not in _VOID_TAGS:
            self._push(element)

    def _push(self, element: Element) -> None:
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _close(self, tags: Set[str], limits: Set[str]) -> bool:
        """Close the innermost open element in ``tags`` and its descendants.

        The search stops at any tag in ``limits``. Return whether an element was closed.
        """
        depth = self._depth_of(tags, limits)
        while depth is not None and len(self._open) > depth:
            self._open_tags[self._open.pop().tag] -= 1
        return depth is not None

    def _depth_of(self, tags: Set[str], limits: Set[str]) -> int | None:
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self._open[depth].tag
            if tag in tags:
                return depth
            if tag in limits:
                break
        return None


def _is_displayed(element: Element) -> bool:
    if element.tag in _NON_RENDERED_TAGS:
        return False
    if "display" in element.style:
        return element.style["display"] != "none"
    is_closed_dialog = element.tag == "dialog" and "open" not in element.attributes
    return not is_closed_dialog and "hidden" not in element.attributes


def _is_collapsed(element: Element) -> bool:
    return element.tag == "details" and "open" not in element.attributes
