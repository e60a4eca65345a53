"""An HTML DOM built on the standard library's parser, with helpers for URLs, tokenization and dates."""

import re
from datetime import date
from functools import cache
from html.parser import HTMLParser

VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
MONTHS = "january february march april may june july august september october november december".split()


@cache
def _parse_selector(query):
    tag, token, attr, value = re.fullmatch(
        r"(\w*)(?:\.([\w-]+))?(?:\[([\w-]+)(?:=(.*))?\])?", query
    ).groups()
    return {"tag": tag or None, "class_token": token, "attr": attr, "attr_value": value}


class Element:
    def __init__(self, tag=None, attrs=None, parent=None):
        self.tag = tag
        self.attrs = attrs or {}
        self.parent = parent
        self.descendants = []
        self.pieces = []
        self.own_pieces = []

    def matches(self, query):
        selector = _parse_selector(query)
        return selector["tag"] in (None, self.tag) and self.fits(selector)

    def fits(self, selector):
        tag, class_token, class_exact, attr, attr_value = map(
            (selector or {}).get,
            ("tag", "class_token", "class_exact", "attr", "attr_value"),
        )
        return (
            (tag is None or tag.lower() == self.tag)
            and (
                class_token is None
                or class_token in self.attrs.get("class", "").split()
            )
            and (class_exact is None or class_exact == self.classes)
            and (
                attr is None
                or (
                    attr.lower() in self.attrs
                    and attr_value in (None, self.attrs[attr.lower()])
                )
            )
        )

    def all(self, query):
        return [element for element in self.descendants if element.matches(query)]

    def one(self, query):
        return next(iter(self.all(query)), NULL_ELEMENT)

    def __bool__(self):
        return self is not NULL_ELEMENT

    @property
    def classes(self):
        return " ".join(self.attrs["class"].split()) if "class" in self.attrs else None

    @property
    def href(self):
        return self.attrs.get("href")

    @property
    def raw(self):
        return "".join(self.pieces) if self else None

    @property
    def text(self):
        return self.raw.strip() if self else None

    @property
    def glued(self):
        return "".join(text_node.strip() for text_node in self.pieces) if self else None


NULL_ELEMENT = Element()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open, self.buffered = [Element()], ""

    def end_piece(self, *_):
        text_node, self.buffered = self.buffered, ""
        open_tags = {element.tag for element in self.open}
        if text_node and not open_tags & {"script", "style"}:
            if not text_node.strip(" \t\n\r\f") and not open_tags & {"pre", "textarea"}:
                text_node = "\n" if "\n" in text_node else " "
            for element in self.open:
                element.pieces.append(text_node)
            self.open[-1].own_pieces.append(text_node)

    handle_comment = handle_decl = handle_pi = end_piece

    def handle_data(self, data):
        self.buffered += data

    def handle_startendtag(self, tag, attrs):
        self.end_piece()
        element = Element(
            tag, {name: value or "" for name, value in attrs}, self.open[-1]
        )
        for ancestor in self.open:
            ancestor.descendants.append(element)
        return element

    def handle_starttag(self, tag, attrs):
        element = self.handle_startendtag(tag, attrs)
        if tag not in VOID_TAGS:
            self.open.append(element)

    def handle_endtag(self, tag):
        self.end_piece()
        matching_indices = [
            index for index, element in enumerate(self.open) if element.tag == tag
        ]
        if matching_indices:
            del self.open[matching_indices[-1] :]


def parse(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    builder.end_piece()
    return builder.open[0]


def resolve_url(base_url, href):
    """Resolve an href against a base URL per RFC 3986, sections 5.2 to 5.3, dropping any fragment."""
    href = href.strip().split("#")[0]
    if not base_url.startswith(("http://", "https://")):
        return href
    url_pattern = re.compile(
        r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?]*)?([^?]*)(\?.*)?", re.S
    )
    base_scheme, base_host, base_path, base_query = url_pattern.fullmatch(
        base_url.split("#")[0]
    ).groups("")
    scheme, host, path, query = url_pattern.fullmatch(href).groups("")
    if not scheme and not host:
        if not path:
            return base_scheme + base_host + base_path + (query or base_query)
        host = base_host
        if not path.startswith("/"):
            path = (base_path[: base_path.rfind("/") + 1] or "/") + path
    if path.startswith("/"):
        resolved, segments = [], path.split("/")[1:]
        for segment in segments:
            resolved = (
                resolved[:-1]
                if segment == ".."
                else resolved if segment == "." else [*resolved, segment]
            )
        path = "/" + "/".join(resolved + [""] * (segments[-1] in (".", "..")))
    return (scheme or base_scheme) + host + path + query


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def extract_date_parts(text):
    """Return (year, month, day) for the first date in the text, or None if there is no match."""
    month = "(?P<m>" + "|".join(MONTHS + [name[:3] for name in MONTHS]) + r")\.?"
    day = "(?P<d>[0-9]{1,2})(?:st|nd|rd|th)?"
    year = "(?P<y>[0-9]{4})"
    formats = [
        rf"{day}\s+{month},?\s+{year}",
        rf"{month}\s+{day},?\s+{year}",
        year + "-(?P<m>[0-9]{2})-(?P<d>[0-9]{2})",
    ]
    matches = [
        match
        for fmt in formats
        if (match := re.search(f"(?<![0-9]){fmt}(?![0-9])", (text or "").lower()))
    ]
    if not matches:
        return None
    first = min(matches, key=re.Match.start)
    month_no = (
        int(first["m"])
        if first["m"].isdigit()
        else [name[:3] for name in MONTHS].index(first["m"][:3]) + 1
    )
    return int(first["y"]), month_no, int(first["d"])


def due(text):
    try:
        return date(*extract_date_parts(text))
    except (TypeError, ValueError):
        return None
