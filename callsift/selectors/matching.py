"""Apply selectors to a DataFrame of pages without a shuffle.

Pages either have an `html` column or are already parsed; other columns are preserved. Null html produces no rows. A
malformed or unsupported selector raises `SelectorError` immediately.
"""

import json
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.operators.parse import parse_pages, unnest
from callsift.selectors.steps import (
    STEPS_TYPE,
    StepPlan,
    matches_sql,
    node_sets_sql,
    value_sql,
)
from callsift.selectors.syntax import SelectorError, add_selector

_FIELD_PATTERN = re.compile(r"(.*?)(?:(?:^|[\s/])@([\w:-]+))?", re.DOTALL)


def select_elements(pages_df: DataFrame, selectors: Sequence[str]) -> DataFrame:
    """Return one row per page, selector and matching element.

    Adds `selector_no` (one-based), the element's `pos` and `tag`, `match_no` in document order, its stripped
    `element_text`, its `href` and all its `attrs`.
    """
    if isinstance(selectors, str) or not selectors:
        raise SelectorError(
            f"Expected a list of one or more selectors, not {selectors!r}"
        )
    steps = StepPlan()
    match_exprs = (
        matches_sql(f"chosen[{add_selector(steps, selector)}]")
        for selector in selectors
    )
    selector_structs = ", ".join(
        f"named_struct('_matches', {match_expr})" for match_expr in match_exprs
    )
    matches_df = unnest(
        _evaluate_steps(pages_df, steps, f"array({selector_structs})"),
        "_result",
        "selector_no",
    )
    return unnest(matches_df, "_matches", "_place").drop("_place")


def select_records(
    pages_df: DataFrame, card_selector: str, fields: Mapping[str, str]
) -> DataFrame:
    """Return one row per page and element matching `card_selector`, with `card_no` and a column for each of `fields`.

    A field's selector is evaluated against the whole page, and its value is the stripped text of the first match inside
    the card, or null. A trailing `@name` extracts that attribute instead. Without a selector, the card itself is used.
    """
    if not fields or not all(name.isidentifier() for name in fields):
        raise SelectorError(
            f"Expected one or more fields with plain names, not {list(fields)}"
        )
    steps, field_exprs = StepPlan(), []
    card_set_id = add_selector(steps, card_selector)
    for name, field_spec in fields.items():
        selector, attribute = _FIELD_PATTERN.fullmatch(field_spec.strip()).groups()
        field_set_id = (
            steps.add(
                "pick descendant", card_set_id, add_selector(steps, selector), m=1
            )
            if selector
            else card_set_id
        )
        field_exprs.append(
            f"'{name}', {value_sql(f'chosen[{field_set_id}][place]', attribute and attribute.lower())}"
        )
    records_expr = f"transform(chosen[{card_set_id}], (card, place) -> named_struct({', '.join(field_exprs)}))"
    return unnest(_evaluate_steps(pages_df, steps, records_expr), "_result", "card_no")


def _evaluate_steps(
    pages_df: DataFrame, steps: StepPlan, result_expr: str
) -> DataFrame:
    """Replace each page's content with `_result`: `result_expr` evaluated over `chosen`, the array of node sets."""
    parsed_df = parse_pages(pages_df) if "html" in pages_df.columns else pages_df
    parsed_df = parsed_df.withColumn(
        "_result", F.from_json(F.lit(json.dumps(steps.records())), STEPS_TYPE)
    )
    result_col = F.expr(
        f"transform(array({node_sets_sql('_result')}), chosen -> {result_expr})[0]"
    )
    return parsed_df.withColumn("_result", result_col).drop("elements", "pieces")
