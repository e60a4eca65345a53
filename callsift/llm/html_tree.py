"""Parse HTML into a tree of displayed elements, handling implied start and end tags."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from callsift.llm.html_style import StyleSheet

# Groups of tag names from the HTML standard.
VOID_TAGS = {
    *"area base br col embed hr img input link meta param source track wbr".split()
}
HEADING_TAGS = {*"h1 h2 h3 h4 h5 h6".split()}
LIST_TAGS = {*"dir menu ol ul".split()}
PARAGRAPH_TAGS = (
    HEADING_TAGS | LIST_TAGS | {*"blockquote dl figure hr p pre table xmp".split()}
)
BLOCK_TAGS = PARAGRAPH_TAGS | {
    *"address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup".split(),
    *"legend li main nav search section summary".split(),
}
CELL_TAGS = {"td", "th"}
ROW_GROUP_TAGS = {"tbody", "tfoot", "thead"}
TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
PREFORMATTED_TAGS = {"pre", "textarea", "xmp"}
RAW_TEXT_TAGS = {
    *"iframe noembed noframes noscript script style textarea title xmp".split()
}
HIDDEN_TAGS = RAW_TEXT_TAGS - PREFORMATTED_TAGS | {
    *"audio canvas datalist defs desc metadata rp template video".split()
}
FOREIGN_TAGS = {"math", "svg"}
SCOPE_BOUNDARY_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}

# Maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search).
IMPLIED_END_TAGS = {
    "a": ({"a"}, SCOPE_BOUNDARY_TAGS | BLOCK_TAGS),
    "li": ({"li"}, SCOPE_BOUNDARY_TAGS | LIST_TAGS),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"optgroup", "option"}, {"select"}),
    "tr": (CELL_TAGS | {"caption", "tr"}, {"table"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, SCOPE_BOUNDARY_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, {"table"})),
    **dict.fromkeys(ROW_GROUP_TAGS | {"caption"}, (TABLE_PART_TAGS, {"table"})),
}

# Matches a tag (groups: slash, name, attributes), comment or declaration. If unterminated, it extends to end of input.
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?+|'[^']*+'?+)?+)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#0*+\d{8,}+;?|(?<=&#)0+(?=\d)")


@dataclass(slots=True)
class Element:
    """An HTML element. `is_visible` and `keeps_spaces` apply to its direct text and are inherited unless overridden."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    is_visible: bool = True
    keeps_spaces: bool = False
    display: str | None = None
    children: list["Element | str"] = field(default_factory=list)


class _Token(NamedTuple):
    """A text segment and the tag that follows it, if any. `content` holds the body of a raw text element."""

    text: str
    tag: str = ""
    is_end: bool = False
    attribute_text: str = ""
    content: str = ""


def build_tree(html: str) -> tuple[Element, str | None]:
    """Build the tree of displayed elements and visible text, at any depth. Return its root and the first page title."""
    tokens = list(_tokenize(html))
    sheets = (
        token.content
        for token in tokens
        if token.tag == "style" and _is_screen_media(token.attribute_text)
    )
    builder = _TreeBuilder(StyleSheet(sheets))
    title = None
    for text, tag, is_end, attribute_text, content in tokens:
        builder.add_text(_decode_entities(text))
        if is_end:
            builder.end(tag)
        elif tag and builder.start(tag, attribute_text):
            if tag in PREFORMATTED_TAGS:
                builder.add_text(content if tag == "xmp" else _decode_entities(content))
            elif tag == "title" and title is None and not builder.nearest(FOREIGN_TAGS):
                title = " ".join(_decode_entities(content).split())
    return builder.stack[0], title


def _tokenize(html: str) -> Iterator[_Token]:
    position, foreign_depth = 0, 0
    while markup := _MARKUP.search(html, position):
        text = html[position : markup.start()]
        tag = (markup[2] or "").lower()
        is_end = bool(markup[1])
        start = position = markup.end()
        if tag in FOREIGN_TAGS and not markup[3].endswith("/"):
            foreign_depth = max(foreign_depth + (-1 if is_end else 1), 0)
        elif (
            tag in RAW_TEXT_TAGS
            and not is_end
            and not (foreign_depth and markup[3].endswith("/"))
        ):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, start).start()
        yield _Token(text, tag, is_end, markup[3] or "", html[start:position])
    yield _Token(html[position:])


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE.findall(text))
    }


def _is_screen_media(attribute_text: str) -> bool:
    media = _parse_attributes(attribute_text).get("media", "").lower().split(",")
    return any(media_type.strip() in ("", "all", "screen") for media_type in media)


def _decode_entities(text: str) -> str:
    if "&#" in text:
        text = _OVERLONG_REFERENCE.sub(
            lambda match: "\N{REPLACEMENT CHARACTER}" if match[0][0] == "&" else "",
            text,
        )
    return unescape(text)


class _TreeBuilder:
    """Builds the element tree using a stack of open elements and an index of their depths by tag name."""

    def __init__(self, sheet: StyleSheet) -> None:
        self.sheet = sheet
        self.stack = [Element("root")]
        self.depths: dict[str, list[int]] = defaultdict(list)

    def nearest(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element whose tag is in `tags`, or 0 if there is none."""
        return max(
            (self.depths[tag][-1] for tag in self.depths.keys() & tags), default=0
        )

    def add_text(self, text: str) -> None:
        parent = self.stack[-1]
        if text and parent.is_visible and not _is_collapsed(parent):
            parent.children.append(text)

    def start(self, tag: str, attribute_text: str = "") -> bool:
        """Add an element after applying any implied end and start tags. Return whether the element remains open."""
        if tag in ("head", "html", "colgroup") or (
            tag in TABLE_PART_TAGS and "table" not in self.depths
        ):
            return False
        if tag in BLOCK_TAGS:
            self._end_nearest({"p"}, SCOPE_BOUNDARY_TAGS)
        if tag in HEADING_TAGS and self.stack[-1].tag in HEADING_TAGS:
            self._end_from(len(self.stack) - 1)
        while tag in IMPLIED_END_TAGS and self._end_nearest(*IMPLIED_END_TAGS[tag]):
            continue
        if tag in TABLE_PART_TAGS:
            self._end_from(self.nearest(TABLE_STRUCTURE_TAGS) + 1)
        if tag in CELL_TAGS and self.stack[-1].tag != "tr":
            self.start("tr")
        self.depths[tag].append(len(self.stack))
        self.stack.append(self._new_child(tag, attribute_text))
        if tag in VOID_TAGS or (
            attribute_text.endswith("/") and self.nearest(FOREIGN_TAGS)
        ):
            self._end_from(len(self.stack) - 1)
            return False
        return True

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag)
        elif tag in TABLE_PART_TAGS or tag in ("table", "template"):
            self._end_nearest({tag}, {"table"} if tag in TABLE_PART_TAGS else ())
        elif tag != "body":
            was_closed = self._end_nearest(
                HEADING_TAGS if tag in HEADING_TAGS else {tag},
                SCOPE_BOUNDARY_TAGS - {tag},
            )
            if tag == "p" and not was_closed:
                self.stack[-1].children.append(Element("p"))

    def _end_nearest(self, tags: set[str], boundary_tags: Iterable[str]) -> bool:
        depth = self.nearest(tags)
        is_in_scope = depth > 0 and depth > self.nearest(boundary_tags)
        if is_in_scope:
            self._end_from(depth)
        return is_in_scope

    def _end_from(self, depth: int) -> None:
        while len(self.stack) > depth:
            element = self.stack.pop()
            self.depths[element.tag].pop()
            if not self.depths[element.tag]:
                del self.depths[element.tag]

    def _new_child(self, tag: str, attribute_text: str) -> Element:
        """Create an element with inherited styles. If it is not displayed, it stays detached along with its subtree."""
        parent = self.stack[-1]
        attributes = _parse_attributes(attribute_text)
        style = self.sheet.style_of(tag, attributes)
        visibility = style.get("visibility", "inherit")
        white_space = style.get("white-space", "inherit")
        is_visible = (
            parent.is_visible
            if visibility == "inherit"
            else visibility not in ("hidden", "collapse")
        )
        keeps_spaces = (
            parent.keeps_spaces or tag in PREFORMATTED_TAGS
            if white_space == "inherit"
            else white_space.startswith("pre")
        )
        element = Element(
            tag, attributes, is_visible, keeps_spaces, style.get("display")
        )
        if _is_displayed(element, style) and (
            tag == "summary" or not _is_collapsed(parent)
        ):
            parent.children.append(element)
        return element


def _is_displayed(element: Element, style: dict[str, str]) -> bool:
    if element.tag in HIDDEN_TAGS or style.get("opacity") in ("0", "0.0", "0%"):
        return False
    if "display" in style:
        return style["display"] != "none"
    return "hidden" not in element.attributes and (
        element.tag != "dialog" or "open" in element.attributes
    )


def _is_collapsed(element: Element) -> bool:
    return element.tag == "details" and "open" not in element.attributes
