"""Parse CSS and XPath selectors into plan steps.

CSS support is Selectors Level 3 without namespaces, pseudo-elements, or language and state pseudo-classes. XPath 1.0 is
limited to paths that select elements: all element axes, and predicates made of paths, attributes, `text()`, `=`, `!=`,
`and`, `or`, `not`, `contains`, `starts-with`, `normalize-space` and positions. Anything else raises `SelectorError`.
"""

import re
from collections.abc import Callable
from functools import partial
from typing import NoReturn

from callsift.selectors.steps import DOCUMENT, INVERSE_AXES, OPERATIONS, StepPlan

COMBINATORS = {
    "": "descendant",
    ">": "child",
    "+": "next-sibling",
    "~": "following-sibling",
}
# Regex templates for each CSS and XPath comparison against a literal.
COMPARISON_PATTERNS = {
    "=": r"\A{}\z",
    "!=": r"\A(?!{}\z)",
    "^=": r"\A{}",
    "$=": r"{}\z",
    "*=": "{}",
    "|=": r"\A{}(?:-|\z)",
    "~=": r"(?<![^ \t\r\n\f]){}(?![^ \t\r\n\f])",
    "starts-with": r"\A{}",
    "contains": "{}",
}

_NEVER_MATCH = "(?!)"
_NUMBER = "[0-9]{1,9}"
_ESCAPE = r"\\(?:[0-9a-fA-F]{1,6}[ \t\n]?|.)"
_CSS_NAME = rf"(?!-?[0-9]|-(?![\w\\-]))(?:[\w-]|[^\x00-\x7f]|{_ESCAPE})+"
_CSS_STRING = r""" "(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*' """.strip()
_XML_NAME = r"[^\W\d][\w.-]*+"


class SelectorError(ValueError):
    """Raised when a selector is malformed or uses unsupported syntax."""


def add_selector(steps: StepPlan, selector: str) -> int:
    """Add a selector's steps and return its result set's ID. It is parsed as XPath if it starts with '/', else CSS."""
    parser = (_XPathParser if selector.lstrip().startswith("/") else _CssParser)(
        steps, selector
    )
    result_id = parser.alternatives()
    parser.expect(r"\Z", "the end")
    return result_id


def _build_comparison_pattern(operator: str, literal: str) -> str:
    return COMPARISON_PATTERNS[operator].format(re.escape(literal))


class _SelectorParser:
    def __init__(self, steps: StepPlan, selector: str) -> None:
        self.steps = steps
        self.add = steps.add
        self.selector = selector
        self.place = 0

    def take(self, pattern: str, space: str = r"\s*") -> re.Match | None:
        match = re.compile(f"{space}(?:{pattern})").match(self.selector, self.place)
        self.place = match.end() if match else self.place
        return match

    def expect(self, pattern: str, description: str) -> re.Match:
        return self.take(pattern) or self.refuse(f"expected {description}")

    def refuse(self, reason: str) -> NoReturn:
        location = f"at character {self.place + 1}"
        raise SelectorError(
            f"Malformed or unsupported selector {self.selector!r}: {reason} {location}"
        )


class _CssParser(_SelectorParser):
    def alternatives(self) -> int:
        nodes = self._compound()
        while combinator := self.take(r"\s*([>+~])|\s+(?=[^\s,])", space=""):
            nodes = self.steps.along(
                COMBINATORS[combinator[1] or ""], nodes, self._compound()
            )
        return (
            self.add("union", nodes, self.alternatives()) if self.take(",") else nodes
        )

    def _compound(self, nodes: int | None = None) -> int:
        tag = self.expect(
            rf"\*|({_CSS_NAME})|(?=[.#\[:])",
            "a tag, class, id, attribute or pseudo-class",
        )[1]
        if tag or nodes is None:
            nodes = self.add("elements", name=tag and _unescape_css(tag).lower())
        while token := self.take(rf"([.#:]|\[\s*)({_CSS_NAME})", space=""):
            name = _unescape_css(token[2])
            if token[1] == ".":
                nodes = self.add("class", nodes, name=name)
            elif token[1] == "#":
                nodes = self.add(
                    "attribute matches",
                    nodes,
                    name="id",
                    text=_build_comparison_pattern("=", name),
                )
            elif token[1] == ":":
                nodes = self._pseudo_class(nodes, name.lower())
            else:
                nodes = self.add(
                    "attribute matches",
                    nodes,
                    name=name.lower(),
                    text=self._attribute_pattern(),
                )
        return nodes

    def _attribute_pattern(self) -> str:
        pattern = rf"(?:([~|^$*]?=)\s*(?:({_CSS_NAME})|({_CSS_STRING}))\s*)?\]"
        operator, identifier, quoted = self.expect(
            pattern, "a comparison or ']'"
        ).groups()
        if not operator:
            return ""
        value = _unescape_css(identifier or quoted[1:-1])
        never_matches = (
            not value
            and operator not in ("=", "|=")
            or operator == "~="
            and re.search("[ \t\r\n\f]", value)
        )
        return (
            _NEVER_MATCH
            if never_matches
            else _build_comparison_pattern(operator, value)
        )

    def _pseudo_class(self, nodes: int, name: str) -> int:
        if name == "not":
            self.expect(r"\(", "'('")
            excluded = self._compound(nodes)
            self.expect(r"\)", "')'")
            return self.add("except", nodes, excluded)
        if name in ("empty", "first-child"):
            return self.add(name.replace("-", " "), nodes)
        if name == "root":
            return self.add("child", DOCUMENT, nodes)
        match = re.fullmatch(
            "(first|last|only|nth|nth-last)-(child|of-type)", name
        ) or self.refuse(f"unknown :{name}")
        n, m = self._series() if match[1].startswith("nth") else (0, 1)
        for op, prefixes in (
            ("nth", ("first", "only", "nth")),
            ("nth from last", ("last", "only", "nth-last")),
        ):
            if match[1] in prefixes:
                nth_nodes = self.add(
                    op, self.add("elements"), name=match[2].replace("-", " "), n=n, m=m
                )
                nodes = self.add("self", nodes, nth_nodes)
        return nodes

    def _series(self) -> tuple[int, int]:
        pattern = rf"(?i:\(\s*(?:(odd|even)|([+-]?)({_NUMBER})?n\s*(?:([+-])\s*({_NUMBER}))?|([+-]?{_NUMBER}))\s*\))"
        parity, n_sign, n, m_sign, m, index = self.expect(
            pattern, "a series such as (2n+1)"
        ).groups("")
        if parity:
            return 2, int(parity.lower() == "odd")
        return (
            (0, int(index))
            if index
            else (int(n_sign + (n or "1")), int(m_sign + (m or "0")))
        )


def _unescape_css(name: str) -> str:
    def decode_escape(escape: re.Match) -> str:
        if not re.match("[0-9a-fA-F]", escape[0][1]):
            return escape[0][1]
        code = int(escape[0][1:], 16)
        return (
            chr(code)
            if 0 < code < 0xD800 or 0xE000 <= code <= 0x10FFFF
            else "\N{REPLACEMENT CHARACTER}"
        )

    return re.sub(_ESCAPE, decode_escape, name)


class _XPathParser(_SelectorParser):
    def alternatives(self) -> int:
        nodes = DOCUMENT
        separator = self.expect("(//?)", "'/'")
        while separator:
            nodes, _ = self._step(nodes, separator[1] == "//")
            separator = self.take("(//?)")
        return (
            self.add("union", nodes, self.alternatives()) if self.take(r"\|") else nodes
        )

    def _step(
        self, context_nodes: int, at_any_depth: bool
    ) -> tuple[int, Callable[[int], int]]:
        """Parse a location step. Return its node set and a function that maps a subset back to its context nodes."""
        pattern = rf"(\.\.?)|(?:({_XML_NAME})\s*::\s*)?+(?:\*|({_XML_NAME})(?!\s*[(:]))"
        dots, axis, tag = self.expect(pattern, "a step to elements").groups()
        axis = {".": "self", "..": "parent"}.get(dots) or axis or "child"
        if axis not in INVERSE_AXES or at_any_depth and axis != "child":
            self.refuse(f"the axis {axis} cannot be used here")
        if dots == ".":
            return context_nodes, lambda subset: subset
        effective_axis = "descendant" if at_any_depth else axis
        candidates = self.add("elements", name=tag and tag.lower())
        candidates = self.add("union", DOCUMENT, candidates) if dots else candidates
        selects_all = (effective_axis, context_nodes) == ("descendant", DOCUMENT)
        matched = (
            candidates
            if selects_all
            else self.steps.along(effective_axis, context_nodes, candidates)
        )
        nth_nodes = None
        while not dots and self.take(r"\["):
            if not (position := self._position()):
                matched = self._either(matched)
            elif axis == "child":
                matched = self.add(position[0], matched, n=position[1], m=position[2])
            elif (
                position[:2] == ("nth", 0)
                and position[2]
                and f"pick {axis}" in OPERATIONS
                and nth_nodes is None
            ):
                nth_nodes = self.add(
                    f"pick {axis}", context_nodes, matched, m=position[2]
                )
                matched = self.add("self", nth_nodes, matched)
            else:
                self.refuse(f"this position cannot be used on the axis {axis}")
            self.expect(r"\]", "']'")
        if nth_nodes is None:
            return matched, lambda subset: self.steps.along(
                INVERSE_AXES[effective_axis], subset, context_nodes
            )
        return matched, lambda subset: self.add(
            "picking", context_nodes, nth_nodes, n=subset
        )

    def _position(self) -> tuple[str, int, int] | None:
        """Parse a purely positional predicate into (op, n, m) for the series n*k + m; otherwise return None."""
        if last_match := self.take(
            rf"(?:position\(\)\s*=\s*)?last\(\)(?:\s*-\s*({_NUMBER}))?(?=\s*\])"
        ):
            return "nth from last", 0, 1 + int(last_match[1] or 0)
        if position_match := self.take(
            rf"(?:position\(\)\s*(=|[<>]=?)\s*)?({_NUMBER})(?=\s*\])"
        ):
            n, offset = {"<": (-1, -1), "<=": (-1, 0), ">": (1, 1), ">=": (1, 0)}.get(
                position_match[1], (0, 0)
            )
            return "nth", n, int(position_match[2]) + offset
        return None

    def _either(self, nodes: int) -> int:
        matched = self._test(nodes)
        while self.take(r"and(?![\w.-])"):
            matched = self._test(matched)
        return (
            self.add("union", matched, self._either(nodes))
            if self.take(r"or(?![\w.-])")
            else matched
        )

    def _test(self, nodes: int) -> int:
        if not (call := self.take(r"(not|contains|starts-with|)\s*\(")):
            return self._path_test(nodes, False)
        if call[1] in COMPARISON_PATTERNS:
            matched = self._string_test(nodes, call[1])
        else:
            matched = (
                self.add("except", nodes, self._either(nodes))
                if call[1]
                else self._either(nodes)
            )
        self.expect(r"\)", "')'")
        return matched

    def _string_test(self, nodes: int, function: str) -> int:
        is_whole_text = self.take(r"\.(?=\s*,)")
        add_filter = (
            partial(self.add, "text matches")
            if is_whole_text
            else self._value(only_first=True)
        )
        if not add_filter:
            self.refuse("expected '.', an attribute, text() or normalize-space()")
        self.expect(",", "','")
        if not (literal := self._literal()):
            return nodes
        if is_whole_text and function == "contains":
            return self.add("text contains", nodes, text=literal)
        return add_filter(nodes, text=_build_comparison_pattern(function, literal))

    def _path_test(self, context_nodes: int, at_any_depth: bool) -> int:
        """Keep the context nodes for which the rest of a relative path has a match that satisfies any comparison."""
        if not at_any_depth and (add_filter := self._value()):
            return add_filter(context_nodes, **self._comparison())
        matched, map_to_context = self._step(context_nodes, at_any_depth)
        if separator := self.take("(//?)"):
            return map_to_context(self._path_test(matched, separator[1] == "//"))
        comparison = self._comparison()
        return map_to_context(
            self.add("text matches", matched, **comparison) if comparison else matched
        )

    def _value(self, only_first: bool = False) -> Callable[..., int] | None:
        """Return a filter builder for an attribute, direct text or normalized text. By default it tests existence."""
        if self.take(r"text\s*\(\s*\)"):
            return partial(self.add, "own text matches", text="", n=int(only_first))
        if attribute := self.take(rf"@\s*({_XML_NAME})"):
            return partial(
                self.add, "attribute matches", name=attribute[1].lower(), text=""
            )
        if self.take(r"normalize-space\s*\(\s*\.?\s*\)"):
            return partial(self.add, "words match", text="(?s).")
        return None

    def _comparison(self) -> dict[str, str]:
        operator = self.take("(!?=)")
        return (
            {"text": _build_comparison_pattern(operator[1], self._literal())}
            if operator
            else {}
        )

    def _literal(self) -> str:
        return self.expect("(\"[^\"]*\"|'[^']*')", "a text in quotes")[1][1:-1]
