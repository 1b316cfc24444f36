"""Parse HTML into a tree of visible content, inferring the optional tags that authors may omit."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

# Elements nested deeper than this are flattened into their ancestor at this depth.
MAX_DEPTH = 128


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories, based on the HTML standard's parsing rules and suggested rendering.
HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("dir menu ol ul")
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("tbody tfoot thead")
PARAGRAPHS = (
    HEADINGS | LISTS | _tag_set("blockquote dl figure hr listing p pre table xmp")
)
TABLE_PARTS = CELLS | ROW_GROUPS | _tag_set("caption tr")
BLOCKS = (
    PARAGRAPHS
    | TABLE_PARTS
    | _tag_set(
        "address article aside body center dd details dialog div dt fieldset figcaption footer form header"
    )
    | _tag_set(
        "hgroup legend li main nav optgroup option search section summary textarea"
    )
)
_VOID_TAGS = _tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT = _tag_set("iframe noembed noframes noscript script style textarea title xmp")
_NON_RENDERED_TAGS = (_RAW_TEXT - _tag_set("textarea xmp")) | _tag_set(
    "audio canvas datalist defs desc metadata rp template video"
)
_PREFORMATTED = _tag_set("listing pre textarea xmp")
_FOREIGN = _tag_set("math svg")
_SCOPES = CELLS | _tag_set("caption object table template")
_PARAGRAPH_SCOPES = _SCOPES | {"button"}
_ENDS_PARAGRAPH = BLOCKS - _tag_set("optgroup option textarea")

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPES | LISTS),
    "option": ({"option"}, _SCOPES | {"select"}),
    "optgroup": ({"option", "optgroup"}, _SCOPES | {"select"}),
    "a": ({"a"}, BLOCKS),
    "tr": (CELLS | {"tr", "caption"}, {"table", "template"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPES | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, BLOCKS | {"ruby"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, BLOCKS - HEADINGS)),
    **dict.fromkeys(CELLS, (CELLS | {"caption"}, {"table", "template"})),
    **dict.fromkeys(ROW_GROUPS, (TABLE_PARTS, {"table", "template"})),
}

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
      | [!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_DECLARATION = re.compile(r"(?:^|;)\s*+([\w-]++)\s*+:\s*+([^;!\s]*+)")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?![^\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass
class Element:
    """An HTML element. ``displayed=False`` hides the whole subtree, while descendants can override ``visible``."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    displayed: bool = True
    visible: bool = True
    preformatted: bool = False
    foreign: bool = False

    def shows(self, tag: str | None) -> bool:
        """Return whether a child (text if ``tag`` is None) is displayed. Closed ``details`` show only the summary."""
        return self.displayed and (
            self.tag != "details" or "open" in self.attributes or tag == "summary"
        )

    def child(self, tag: str, attribute_text: str) -> Element:
        """Create a child element, deriving its visibility from its tag, its attributes and this parent."""
        matches = reversed(_ATTRIBUTE.findall(attribute_text))
        attributes = {name.lower(): "".join(value) for name, *value in matches}
        style = (
            dict(_DECLARATION.findall(attributes["style"].lower()))
            if "style" in attributes
            else {}
        )
        hidden = (
            tag in _NON_RENDERED_TAGS
            or "hidden" in attributes
            or style.get("display") == "none"
            or style.get("opacity") in ("0", "0.0", "0%")
            or (tag == "dialog" and "open" not in attributes)
        )
        visible = {"visible": True, "hidden": False, "collapse": False}.get(
            style.get("visibility"), self.visible
        )
        preformatted = self.preformatted or tag in _PREFORMATTED
        if "white-space" in style:
            preformatted = style["white-space"] in (
                "pre",
                "pre-wrap",
                "pre-line",
                "break-spaces",
            )
        displayed = self.shows(tag) and not hidden
        return Element(
            tag,
            attributes,
            style,
            [],
            displayed,
            visible,
            preformatted,
            self.foreign or tag in _FOREIGN,
        )


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _tokenize_html(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield (token type, tag, text or attributes) tuples. The type is text, start or end. Comments are skipped."""
    position = 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            yield "text", "", _decode_entities(html[position : match.start()])
        position = match.end()
        if match["tag"]:
            tag = match["tag"].lower()
            yield "end" if match["closing"] else "start", tag, match["attributes"]
            if tag in _RAW_TEXT and not match["closing"]:
                end = _RAW_TEXT_END[tag].search(html, position).start()
                yield "text", tag, (
                    _decode_entities(html[position:end])
                    if tag in ("title", "textarea")
                    else html[position:end]
                )
                position = end
    if position < len(html):
        yield "text", "", _decode_entities(html[position:])


class _OpenElementStack:
    def __init__(self) -> None:
        self.stack = [Element("html")]

    def _find(
        self, tags: frozenset[str] | set[str], scope_tags: frozenset[str] | set[str]
    ) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if one in ``scope_tags`` comes first."""
        for depth in range(
            len(self.stack) - 1, max(0, len(self.stack) - MAX_DEPTH), -1
        ):
            if self.stack[depth].tag in tags:
                return depth
            if self.stack[depth].tag in scope_tags:
                break
        return 0

    def _close(
        self, tags: frozenset[str] | set[str], scope_tags: frozenset[str] | set[str]
    ) -> bool:
        if depth := self._find(tags, scope_tags):
            if depth >= MAX_DEPTH and self.stack[depth].tag in BLOCKS:
                self.stack[depth].children.append(Element("div"))
            del self.stack[depth:]
        return depth > 0

    def start(self, tag: str, attribute_text: str = "") -> None:
        if tag in ("html", "head", "body", "colgroup") or (
            tag in TABLE_PARTS and not self._find({"table"}, set())
        ):
            return self.text(" ")
        while tag in _IMPLIED_END_TAGS and self._close(*_IMPLIED_END_TAGS[tag]):
            pass
        if tag in _ENDS_PARAGRAPH:
            self._close({"p"}, _PARAGRAPH_SCOPES)
        if tag in CELLS and not self._find({"tr"}, {"table"}):
            self.start("tr")
        parent = self.stack[-1]
        element = parent.child(tag, attribute_text)
        if len(self.stack) >= MAX_DEPTH:
            element.children = parent.children
            if element.displayed and (tag in BLOCKS or tag == "br"):
                parent.children.append(Element("div"))
        elif element.displayed:
            parent.children.append(element)
        if tag not in _VOID_TAGS and not (
            element.foreign and attribute_text.endswith("/")
        ):
            self.stack.append(element)

    def end(self, tag: str) -> None:
        if tag == "table" or tag in TABLE_PARTS:
            self._close({tag}, {"table"})
        elif tag in _NON_RENDERED_TAGS or tag in _FOREIGN:
            self._close({tag}, set())
        elif tag == "br":
            self.start(tag)
        elif tag == "p" and not self._find({tag}, _PARAGRAPH_SCOPES):
            self.start(tag)
            self.stack.pop()
        else:
            self._close(
                {tag},
                (
                    _SCOPES
                    if tag in BLOCKS or tag in ("button", "object", "select")
                    else BLOCKS
                ),
            )

    def text(self, text: str) -> None:
        if self.stack[-1].visible and self.stack[-1].shows(None):
            self.stack[-1].children.append(text)


def parse(html: str) -> tuple[Element, str | None]:
    """Return the tree of displayed elements and visible text, and the page title. Accepts any input string."""
    open_elements, title = _OpenElementStack(), None
    for token_type, tag, content in _tokenize_html(
        html.lstrip("\N{BYTE ORDER MARK}").replace("\r\n", "\n").replace("\0", "")
    ):
        if token_type == "start":
            open_elements.start(tag, content)
        elif token_type == "end":
            open_elements.end(tag)
        elif tag == "title" and title is None and not open_elements.stack[-1].foreign:
            title = " ".join(content.split())
        else:
            open_elements.text(content)
    return open_elements.stack[0], title
