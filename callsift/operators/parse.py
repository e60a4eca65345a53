"""Parse an HTML column and extract the columns a job needs, without a shuffle."""

from collections.abc import Callable, Iterable, Sequence
from functools import cached_property, partial, update_wrapper
from html.entities import html5
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callsift.functions.arrays import make_struct
from callsift.functions.nodes import Page, Selector
from callsift.functions.text import contains_any
from callsift.operators import tokenizer

# Serialize the tokenizer with each task so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(tokenizer)

PARSED_SCHEMA = """
    elements ARRAY<STRUCT<
        pos: INT, parent_pos: INT, depth: INT, n_descendants: INT, first_piece: INT, n_pieces: INT,
        tag: STRING, classes: ARRAY<STRING>, attrs: MAP<STRING, STRING>>>,
    pieces ARRAY<STRING>"""


def parse_pages(
    df: DataFrame, selectors: Iterable[Selector] = (Selector(),), all_text: bool = True
) -> DataFrame:
    """Replace the `html` column with its parsed `elements` and `pieces`.

    By default the whole page is kept. If `selectors` are given, elements that cannot match any of them are pruned from
    the tree. If `all_text` is false, text outside the remaining elements is dropped too.
    """
    element_filters = frozenset(
        (
            selector.tag,
            _get_required_class(selector) or _get_required_attribute(selector),
        )
        for selector in selectors
    )
    passthrough_fields = [field for field in df.schema if field.name != "html"]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(PARSED_SCHEMA)])
    utf8_df = df.withColumn("html", F.make_valid_utf8("html"))
    return utf8_df.mapInArrow(
        partial(tokenizer.tokenize, wanted=element_filters, all_text=all_text), schema
    )


def _get_required_class(selector: Selector) -> str | None:
    """Return a class token that every matching element must have, if any."""
    return selector.class_token or next(
        iter((selector.class_exact or "").split()), None
    )


def _get_required_attribute(selector: Selector) -> tuple[str, str | None] | None:
    """Return an attribute that every matching element must have, if any, with its value if one is specified."""
    return (selector.attr, selector.attr_value) if selector.attr else None


class _Built(NamedTuple):
    column: Column
    page: Page


class Extractor:
    """A named column extracted from a page.

    A page that matches none of the `only_with` selectors must yield the same value as an empty page. This allows such
    pages to skip both the shuffle and parsing.
    """

    def __init__(
        self, extract_func: Callable[[Page], Column], only_with: Sequence[Selector]
    ) -> None:
        self.name = extract_func.__name__
        self.__doc__ = extract_func.__doc__
        self.only_with = only_with
        self.read = extract_func

    def with_options(self, **options) -> "Extractor":
        """Return a copy of this extractor with the keyword arguments bound to its extraction function."""
        return self.read_by(partial(self.read, **options))

    def read_by(self, extract_func: Callable[[Page], Column]) -> "Extractor":
        """Return an extractor with the same name that uses `extract_func`, for jobs needing only part of the column."""
        return Extractor(
            update_wrapper(partial(extract_func), self.read), self.only_with
        )

    @cached_property
    def built(self) -> _Built:
        """The column expression and the `Page` that recorded which selectors it uses."""
        page = Page()
        return _Built(self.read(page).alias(self.name), page)


def extractor(*only_with: Selector) -> Callable[[Callable[[Page], Column]], Extractor]:
    """Return a decorator that wraps a page function in an `Extractor`. The column is named after the function."""
    return lambda extract_func: Extractor(extract_func, only_with or (Selector(),))


def build_html_prefilter(extractors: Iterable[Extractor]) -> Column:
    """Build a cheap predicate on the raw `html` that is true for every page an extractor could match."""
    markers = {
        _get_required_class(selector) or (selector.attr and selector.attr_value)
        for ext in extractors
        for selector in ext.only_with
    }
    if not all(markers):
        return F.isnotnull("html")
    # A page may encode any character of a marker as a numeric or named character reference.
    marker_chars = set("".join(markers))
    escapes = {
        "&#",
        *(f"&{name}" for name, text in html5.items() if marker_chars.issuperset(text)),
    }
    return contains_any(F.col("html"), sorted(markers) + sorted(escapes))


def extract(df: DataFrame, *extractors: Extractor) -> DataFrame:
    """Replace the `html` column with one column per extractor, parsing each page only once."""
    pages = [ext.built.page for ext in extractors]
    selectors = set().union(*(page.selectors for page in pages))
    return apply_extractors(
        parse_pages(df, selectors, any(page.needs_all_text for page in pages)),
        *extractors,
    )


def apply_extractors(parsed: DataFrame, *extractors: Extractor) -> DataFrame:
    """Replace `elements` and `pieces` with one column per extractor, for example in a stored table of parsed pages."""
    passthrough_cols = [
        name for name in parsed.columns if name not in ("elements", "pieces")
    ]
    if shared_exprs := {
        name: value
        for ext in extractors
        for name, value in ext.built.page.shared.items()
    }:
        # Unlike a plain column, a generator's output is never inlined into the expressions that use it.
        parsed = parsed.select(
            "*", F.inline_outer(F.array(make_struct(**shared_exprs)))
        )
    return parsed.select(*passthrough_cols, *(ext.built.column for ext in extractors))


def unnest(df: DataFrame, array_col: str, position_col: str) -> DataFrame:
    """Explode `array_col` into one row per struct, with its fields as columns and its 1-based index as `position_col`."""
    # The outer variant stops Spark from inferring a non-empty filter, which would compute the array a second time.
    exploded = df.selectExpr(
        f"* EXCEPT ({array_col})", f"posexplode_outer({array_col}) AS (_index, _item)"
    )
    non_empty = exploded.where("_index IS NOT NULL")
    return non_empty.selectExpr(
        "* EXCEPT (_index, _item)", f"_index + 1 AS {position_col}", "_item.*"
    )


def unnest_non_null(df: DataFrame, struct_col: str) -> DataFrame:
    """Keep the rows where `struct_col` is not null and flatten its fields into columns.

    A plain filter would be pushed down, where it computes the struct a second time or ends up in a join condition.
    """
    return unnest(
        df.withColumn(struct_col, F.array_compact(F.array(struct_col))),
        struct_col,
        "_place",
    ).drop("_place")
