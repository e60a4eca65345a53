"""Query a parsed page with array expressions.

A parsed page has two columns: `elements`, ordered by start tag, and `pieces`, the text fragments between tags. In this
order, an element's descendants and text are contiguous slices, so queries need no join or shuffle. An unclosed card
contains all later cards, so cards are not scanned individually: a selector's matches are computed once per page, and
each card looks up its own by binary search.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from hashlib import blake2s

from pyspark.sql import Column
from pyspark.sql import functions as F

from callsift.functions.arrays import count_at_most, let, size_or_zero
from callsift.functions.text import all_of, strip


@dataclass(frozen=True)
class Selector:
    """Criteria for matching elements. All specified fields must match; `attr_value` is ignored without `attr`."""

    tag: str | None = None
    class_token: str | None = None
    class_exact: str | None = None
    attr: str | None = None
    attr_value: str | None = None


HYPERLINK = Selector("a", attr="href")
NEARBY_ELEMENTS = 32


def _has_attribute(element: Column, wanted: dict | Column) -> Column:
    value = element["attrs"][wanted["attr"]]
    return F.isnotnull(value) & F.coalesce(value == wanted["attr_value"], F.lit(True))


# The element predicate for each selector field.
_SELECTOR_PREDICATES = {
    "tag": lambda element, wanted: element["tag"] == wanted["tag"],
    "class_token": lambda element, wanted: F.array_contains(
        element["classes"], wanted["class_token"]
    ),
    "class_exact": lambda element, wanted: F.array_join(element["classes"], " ")
    == wanted["class_exact"],
    "attr": _has_attribute,
}


def _filter_by_selector(elements: Column, selector: Selector | Column) -> Column:
    """Filter elements by a selector, given as a `Selector` or as a struct column with the same fields."""
    if isinstance(selector, Selector):
        wanted = vars(selector)
        predicates = [
            predicate
            for field, predicate in _SELECTOR_PREDICATES.items()
            if wanted[field] is not None
        ]
        return F.filter(
            elements,
            lambda element: all_of(
                predicate(element, wanted) for predicate in predicates
            ),
        )

    def matches_selector(element: Column, wanted: Column) -> Column:
        return all_of(
            wanted[field].isNull() | predicate(element, wanted)
            for field, predicate in _SELECTOR_PREDICATES.items()
        )

    return let(
        selector,
        lambda wanted: F.filter(
            elements, lambda element: matches_selector(element, wanted)
        ),
    )


class Scope:
    """Base class for a search scope: a whole page or one of its elements."""

    page: Page

    def _descendants(self) -> Column:
        raise NotImplementedError

    def _pieces(self) -> Column:
        raise NotImplementedError

    def all(self, selector: Selector | Column) -> Column:
        """Return an array of matching descendants in document order, including nested matches."""
        self.page.note(selector)
        return _filter_by_selector(self._descendants(), selector)

    def nth(self, selector: Selector, position: int) -> Node:
        """Return the matching descendant at the given 1-based position."""
        return Node(self.page, F.get(self.all(selector), position - 1), is_bound=False)

    def first(self, selector: Selector) -> Node:
        return self.nth(selector, 1)

    def each(
        self, selector: Selector | Column, extract: Callable[[Node], Column]
    ) -> Column:
        """Apply `extract` to each matching descendant and return the results as an array."""
        return F.transform(
            self.all(selector), lambda element: extract(self.page.node(element))
        )

    def count(self, selector: Selector | Column) -> Column:
        return size_or_zero(self.all(selector))

    def has(self, selector: Selector) -> Column:
        return self.first(selector).exists

    @property
    def raw_text(self) -> Column:
        """The unmodified text content of this scope."""
        return F.array_join(self._pieces(), "")

    @property
    def text(self) -> Column:
        """The raw text without leading or trailing whitespace."""
        return strip(self.raw_text)

    @property
    def glued_text(self) -> Column:
        """The text fragments, each stripped and then concatenated, so 'Topic <i>Eta</i>' becomes 'TopicEta'."""
        return F.array_join(F.transform(self._pieces(), strip), "")


class Page(Scope):
    """A row's parsed page. Tracks what is queried so the parser can prune everything else.

    `shared` maps names to the columns that must be added to the row before the page's expressions can be evaluated.
    """

    def __init__(self) -> None:
        self.page = self
        self.selectors: set[Selector] = set()
        self.needs_all_text = False
        self.shared: dict[str, Column] = {}

    def share(self, key: object, compute: Callable[[], Column]) -> Column:
        """Return a column computed once per page and reused across cards. Equal keys must identify equal values."""
        name = f"_shared_{blake2s(repr(key).encode(), digest_size=8).hexdigest()}"
        if name not in self.shared:
            self.shared[name] = compute()
        return F.col(name)

    def text_outside(self, selectors: Iterable[Selector]) -> Column:
        """Return the raw text outside all matching elements, with the remaining segments joined by spaces."""

        def extract_remaining_text(spans: Column) -> Column:
            starts = F.array_append(spans["first_piece"], F.size(self._pieces()) + 1)
            ends = F.sort_array(
                F.transform(
                    spans, lambda element: element["first_piece"] + element["n_pieces"]
                )
            )
            # Text is outside all excluded elements exactly where the counts of opened and closed elements are equal.
            return F.zip_with(
                F.array_prepend(ends, 1),
                starts,
                lambda end, start: F.when(
                    start > end, F.array_join(F.slice("pieces", end, start - end), "")
                ),
            )

        excluded_spans = F.concat(
            *(self.each(selector, Node.extent) for selector in selectors)
        )
        return F.array_join(
            let(F.sort_array(excluded_spans), extract_remaining_text), " "
        )

    def note(self, selector: Selector | Column) -> None:
        # A selector supplied as a column could match any element.
        self.selectors.add(selector if isinstance(selector, Selector) else Selector())

    def node(self, element: Column) -> Node:
        """Wrap a lambda variable that iterates over this page's elements in a `Node`."""
        return Node(self, element, is_bound=True)

    def _descendants(self) -> Column:
        return F.col("elements")

    def _pieces(self) -> Column:
        self.needs_all_text = True
        return F.col("pieces")


class Node(Scope):
    """A nullable element. Any value extracted from a missing element is null."""

    def __init__(self, page: Page, element: Column, is_bound: bool) -> None:
        self.page = page
        self.element = element
        self._is_bound = is_bound

    def read(self, extract: Callable[[Node], Column]) -> Column:
        """Return `extract(self)`, evaluating the element lookup only once even if `extract` uses it repeatedly."""
        return (
            extract(self)
            if self._is_bound
            else let(self.element, lambda element: extract(self.page.node(element)))
        )

    @property
    def exists(self) -> Column:
        return F.isnotnull(self.element)

    def attr(self, name: str | Column) -> Column:
        return self.element["attrs"][name]

    def extent(self) -> Column:
        return F.struct(
            *(self.element[name].alias(name) for name in ("first_piece", "n_pieces"))
        )

    def pick(self, matches: Column, position: int | Column = 1) -> Column:
        """Return the nth match (1-based) inside this node from a shared array of structs sorted ascending by `pos`."""

        def search(node: Node) -> Column:
            start = node.element["pos"]
            count = node.element["n_descendants"]
            candidate = F.get(
                matches, count_at_most(matches, "pos", start) + (position - 1)
            )
            return let(
                candidate, lambda match: F.when(match["pos"] <= start + count, match)
            )

        return self.read(search)

    def nth(self, selector: Selector, position: int) -> Node:
        matches = self.page.share(selector, lambda: self.page.all(selector))
        return Node(self.page, self.pick(matches, position), is_bound=False)

    def scan_for(self, selector: Selector) -> Node:
        """Like `first`, but without a shared array: scan the nearest descendants, then fall back to a full scan."""

        def search(node: Node) -> Column:
            start = node.element["pos"] + 1
            count = node.element["n_descendants"]

            def scan_window(acc: Column, window_size: Column) -> Column:
                candidates = F.slice("elements", start, F.least(window_size, count))
                return F.coalesce(
                    acc, F.get(_filter_by_selector(candidates, selector), 0)
                )

            return F.aggregate(
                F.array(F.lit(NEARBY_ELEMENTS), count),
                F.get("elements", -1),
                scan_window,
            )

        self.page.note(selector)
        return Node(self.page, self.read(search), is_bound=False)

    def _descendants(self) -> Column:
        return self.read(
            lambda node: F.slice(
                "elements", node.element["pos"] + 1, node.element["n_descendants"]
            )
        )

    def _pieces(self) -> Column:
        return self.read(
            lambda node: F.slice(
                "pieces", node.element["first_piece"], node.element["n_pieces"]
            )
        )
