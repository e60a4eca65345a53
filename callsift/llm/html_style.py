"""Resolve the CSS properties that control text visibility and layout from a page's style sheets and inline styles.

Only rules with simple selectors (tag, classes and id) are applied, following the standard cascade. Rules that use
combinators, pseudo-classes or media queries are ignored.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

PROPERTIES = ("display", "opacity", "visibility", "white-space")

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_BLOCK_DELIMITER = re.compile(r"([^{}]*+)([{}]|\Z)")
_SIMPLE_SELECTOR = re.compile(r"(\*|[\w-]*+)((?:[.#][\w-]++)*+)")
_ATTRIBUTE_SPECIFICITY = (float("inf"),)


class StyleSheet:
    """CSS rules indexed by the last part of their selector, so elements are only matched against candidate rules."""

    def __init__(self, sheets: Iterable[str]) -> None:
        self._rules = defaultdict(list)
        for order, (selectors, block) in enumerate(
            rule for sheet in sheets for rule in _iter_top_level_rules(sheet)
        ):
            declarations = _parse_declarations(block)
            for selector in selectors.split(",") if declarations else ():
                if (match := _SIMPLE_SELECTOR.fullmatch(selector.strip())) and match[0]:
                    parts = [
                        match[1].lower() or "*",
                        *re.findall(r"[.#][\w-]+", match[2]),
                    ]
                    specificity = (
                        match[2].count("#"),
                        match[2].count("."),
                        parts[0] != "*",
                    )
                    self._rules[parts[-1]].append(
                        (set(parts), specificity, order, declarations)
                    )

    def style_of(self, tag: str, attributes: dict[str, str]) -> dict[str, str]:
        """Return the cascaded value of each property set on the element, excluding inherited values."""
        if not self._rules and "style" not in attributes:
            return {}
        keys = {
            "*",
            tag,
            f"#{attributes.get('id', '')}",
            *(f".{name}" for name in attributes.get("class", "").split()),
        }
        matching_rules = [
            rule for key in keys for rule in self._rules.get(key, ()) if rule[0] <= keys
        ]
        matching_rules.append(
            (
                keys,
                _ATTRIBUTE_SPECIFICITY,
                0,
                _parse_declarations(attributes.get("style", "")),
            )
        )
        cascade = sorted(
            (is_important, specificity, order, index, name, value)
            for _, specificity, order, declarations in matching_rules
            for index, (name, value, is_important) in enumerate(declarations)
        )
        return {name: value for *_, name, value in cascade}


def _iter_top_level_rules(sheet: str) -> Iterator[tuple[str, str]]:
    depth, selectors = 0, ""
    for text, delimiter in _BLOCK_DELIMITER.findall(_COMMENT.sub("", sheet)):
        if delimiter == "{":
            selectors = selectors if depth else text.rpartition(";")[2].strip()
            depth += 1
        elif depth:
            depth -= 1
            if not depth and not selectors.startswith("@"):
                yield selectors, text


def _parse_declarations(block: str) -> list[tuple[str, str, bool]]:
    pairs = (declaration.partition(":") for declaration in block.lower().split(";"))
    return [
        (name.strip(), value.partition("!")[0].strip(), "!" in value)
        for name, _, value in pairs
        if name.strip() in PROPERTIES
    ]
