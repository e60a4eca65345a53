"""SQL functions for selecting HTML elements. Python is used only to tokenize pages and parse selectors.

    SELECT url, html_text(html, '//article/h1') FROM pages
    SELECT url, m.* FROM (SELECT url, html_matches(html, 'nav a') AS found FROM pages), LATERAL inline_outer(found) m
    SELECT url, parsed_matches(elements, pieces, 'h3 + div') FROM parse_pages(TABLE(pages))

Matches are returned as an array because Spark would plan a lateral SQL table function as a join on the html.
Unnest it with `inline_outer`: with plain `inline`, Spark parses each page again to check whether it has any matches.
"""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from callsift.operators import tokenizer
from callsift.operators.parse import PARSED_SCHEMA
from callsift.selectors.steps import (
    MATCH_COLUMNS,
    STEPS_TYPE,
    StepPlan,
    matches_sql,
    node_sets_sql,
)
from callsift.selectors.syntax import add_selector

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def register_functions(spark: SparkSession) -> None:
    """Register the session's SQL functions. A selector may be a literal or a column; a null one matches nothing.

    - `html_matches(html, selector)`: the matching elements, as structs with the columns of `select_elements`.
    - `html_text(html, selector)`: the text of the first match, or null.
    - `parse_pages(TABLE(...))`: parses a table with `url` and `html` into `url`, `elements` and `pieces` for storage.
    - `parsed_matches(elements, pieces, selector)`: like `html_matches`, for pages that are already parsed.
    """
    page_type = DataType.fromDDL(PARSED_SCHEMA)
    steps_type = DataType.fromDDL(STEPS_TYPE)
    arrow_page_type = to_arrow_type(page_type)
    arrow_steps_type = to_arrow_type(steps_type)

    def parse_html(html: pa.Array) -> pa.Array:
        chunks = [
            batch.to_struct_array().cast(arrow_page_type)
            for batch in _parse_page_batch(pa.record_batch({"html": html}))
        ]
        return pa.chunked_array(chunks, arrow_page_type).combine_chunks()

    def selector_steps(selectors: pa.Array) -> pa.Array:
        encoded = selectors.dictionary_encode()
        return pa.array(
            map(_compile_selector, encoded.dictionary.to_pylist()), arrow_steps_type
        ).take(encoded.indices)

    spark.udf.register("parse_html", F.arrow_udf(parse_html, page_type))
    spark.udf.register("selector_steps", F.arrow_udf(selector_steps, steps_type))
    spark.udtf.register(
        "parse_pages",
        F.arrow_udtf(_ParsePages, returnType=f"url STRING, {PARSED_SCHEMA}"),
    )

    matches_type = f"ARRAY<{DataType.fromDDL(MATCH_COLUMNS).simpleString()}>"
    page_expr = "parse_html(make_valid_utf8(html))"
    matches_expr = matches_sql(f"element_at({node_sets_sql('steps')}, -1)")
    definitions = {
        f"matches_of_steps({PARSED_SCHEMA}, steps {STEPS_TYPE}) RETURNS {matches_type}": matches_expr,
        f"parsed_matches({PARSED_SCHEMA}, selector STRING) RETURNS {matches_type}": (
            "matches_of_steps(elements, pieces, selector_steps(selector))"
        ),
        f"html_matches(html STRING, selector STRING) RETURNS {matches_type}": (
            f"parsed_matches({page_expr}.elements, {page_expr}.pieces, selector)"
        ),
        "html_text(html STRING, selector STRING) RETURNS STRING": "get(html_matches(html, selector), 0).element_text",
    }
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


class _ParsePages:
    def eval(self, pages: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield from _parse_page_batch(pages.select(["url", "html"]))


def _parse_page_batch(pages: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return tokenizer.tokenize([pages], wanted=frozenset([(None, None)]), all_text=True)


def _compile_selector(selector: str) -> list[dict]:
    """Compile a selector to steps. A final `self` step puts the result last, since it may be a reused earlier set."""
    steps = StepPlan()
    result_id = add_selector(steps, selector)
    return [*steps.records(), {"op": "self", "a": result_id, "b": result_id}]
