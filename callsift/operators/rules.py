"""Data-driven extraction rules. They are joined to the parsed pages, so one query plan handles any number of rules."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.arrays import let, make_struct
from callsift.functions.nodes import Node, Page, Selector

TEXT_FORMS = ("text", "raw", "glued")
MAX_PRUNING_SELECTORS = 10_000

# Upper bound on the elements in a page. Larger positions never match, and adding to them could overflow.
_MAX_POSITION = 2**30


def group_rules_by_scope(rules: DataFrame, *scope_cols: str) -> DataFrame:
    """Group by `scope_cols`, such as a layout, and collect the `rules` array that applies to every page in the scope."""

    def normalize_selector(selector: Column) -> Column:
        return selector.withField("tag", F.lower(selector["tag"])).withField(
            "attr", F.lower(selector["attr"])
        )

    def compile_step(step: Column, index: Column) -> Column:
        position = F.when(index + 1 < F.size("steps"), 1).when(
            F.col("nth").between(1, _MAX_POSITION), F.col("nth")
        )
        return make_struct(selector=normalize_selector(step), place=position)

    path = make_struct(
        card=normalize_selector(F.col("card")), moves=F.transform("steps", compile_step)
    ).alias("path")
    rule = F.struct("rule_id", "field_name", "take", "fallback", path)
    return rules.groupBy(*scope_cols).agg(F.collect_list(rule).alias("rules"))


def collect_selectors(rules: DataFrame) -> list[Selector]:
    """Return the selectors the parser needs for these rules, or a match-all selector if there are too many."""
    steps = rules.select(F.inline(F.array_prepend("steps", F.col("card"))))
    selector_rows = (
        steps.select(F.lower("tag"), "class_token", "class_exact")
        .distinct()
        .take(MAX_PRUNING_SELECTORS + 1)
    )
    return (
        [Selector(*row) for row in selector_rows]
        if len(selector_rows) <= MAX_PRUNING_SELECTORS
        else [Selector()]
    )


def map_cards(rule: Column, extract_func: Callable[[Node], Column]) -> Column:
    """For each of the rule's cards on the row's page, apply `extract_func` to the element that the steps select.

    Each step is applied to all cards at once: the page is searched once, and each card finds its match by binary search.
    """
    page = Page()

    def apply_step(elements: Column, step: Column) -> Column:
        def select_matches(matches: Column) -> Column:
            return F.transform(
                elements,
                lambda element: page.node(element).pick(matches, step["place"]),
            )

        return F.when(
            F.array_size(elements) > 0, let(page.all(step["selector"]), select_matches)
        ).otherwise(elements)

    targets = F.aggregate(
        rule["path"]["moves"], page.all(rule["path"]["card"]), apply_step
    )
    return F.transform(targets, lambda target: extract_func(page.node(target)))


def extract_rule_values(rule: Column) -> Column:
    """Extract the rule's value for each of its cards, or null where the field is not found."""
    value_source = rule["take"]
    return map_cards(
        rule,
        lambda node: F.when(value_source == "text", node.text)
        .when(value_source == "raw", node.raw_text)
        .when(value_source == "glued", node.glued_text)
        .otherwise(node.attr(F.lower(value_source))),
    )


def check_rule_matches(rule: Column) -> Column:
    """Return whether the field is found in each of the rule's cards, without extracting any text."""
    value_source = rule["take"]
    return map_cards(
        rule,
        lambda node: node.exists
        & (
            value_source.isin(*TEXT_FORMS)
            | node.attr(F.lower(value_source)).isNotNull()
        ),
    )
