"""Infer replacement rules after a site renames the CSS classes that its rules rely on.

A redesign changes markup, not content. When text from an element that a rule selects later appears on the same page in
an element whose class is new to the site, that counts as a vote for replacing the selector.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.arrays import let, make_struct
from callsift.functions.nodes import Node, Page, Selector
from callsift.operators.ordering import keep_last
from callsift.operators.pages import is_ok, extract_from_captures
from callsift.operators.parse import extractor, parse_pages
from callsift.operators.rules import check_rule_matches, group_rules_by_scope
from callsift.operators.skew import skew_join
from callsift.sources.sinks import write_table
from callsift.sources.tables import read_table
from callsift.workspace import materialize, resolve_output_folder

MIN_VOTES = 2
REPAIR_COLUMNS = "rule_id site_id field_name changed_at old_path new_path n_votes n_found_old n_found_new".split()


@extractor()
def classed_texts(page: Page) -> Column:
    """Return a 'tag.token' selector (`mark`) and a text hash for each class token of each element with text."""

    def build_entries(node: Node, text: Column) -> Column:
        tokens = F.when(text != "", node.element["classes"]).otherwise(F.array())
        return F.transform(
            tokens,
            lambda token: make_struct(
                mark=_build_selector_token(node.element["tag"], token),
                text=F.xxhash64(text),
            ),
        )

    return F.flatten(
        page.each(
            Selector(attr="class"),
            lambda node: let(node.text, lambda text: build_entries(node, text)),
        )
    )


def selector_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer and store replacement rules from captures of the same pages before and after a redesign.

    Returns one row per rule and site where the repaired rule has more than twice as many matches as the old one since
    `changed_at`. The stored table also includes the repaired rule in the `field_rules` schema.
    """
    captures = read_table(spark, data_dir, "captures").where(is_ok())
    sites = read_table(spark, data_dir, "sites").select("site_id", "layout")
    rules = (
        read_table(spark, data_dir, "field_rules")
        .join(sites, "layout")
        .withColumn("path", F.array_prepend("steps", F.col("card")))
    )
    candidates = materialize(_apply_renames(rules, _detect_renames(captures, rules)))
    evaluated = candidates.join(
        _evaluate_repairs(captures, candidates), ["site_id", "rule_id"]
    )
    accepted = _path_to_rule(
        evaluated.where(F.col("n_found_new") > 2 * F.col("n_found_old")),
        F.col("repaired"),
    )
    with_css_paths = accepted.withColumns(
        {"old_path": _spelled("path"), "new_path": _spelled("repaired")}
    )
    repairs = with_css_paths.select(
        *REPAIR_COLUMNS, "layout", "card", "steps", "nth", "take", "fallback"
    )
    return write_table(
        repairs, resolve_output_folder(spark, output, "repaired-rules")
    ).select(REPAIR_COLUMNS)


def _build_selector_token(tag: Column, token: Column) -> Column:
    return F.concat(F.coalesce(F.lower(tag), F.lit("")), F.lit("."), token)


def _detect_renames(captures: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the replacement selector (`mark`) with the most votes for each site and `old` selector in its rules."""
    pages = extract_from_captures(
        captures, classed_texts, "site_id", "url", "fetched_at"
    )
    occurrences = materialize(
        pages.select("site_id", "url", "fetched_at", F.inline_outer("classed_texts"))
        .groupBy("site_id", "url", "text", "mark")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    rule_selectors = rules.select(
        "site_id",
        F.explode(
            F.transform(
                "path",
                lambda step: _build_selector_token(step["tag"], step["class_token"]),
            )
        ).alias("old"),
    )
    # A selector without a tag matches on the class token alone.
    selector_variants = F.array("mark", F.substr("mark", F.instr("mark", ".")))
    before = occurrences.select(
        "site_id", "url", "text", "last_seen", F.explode(selector_variants).alias("old")
    )
    first_seen = occurrences.groupBy("site_id", "mark").agg(
        F.min("first_seen").alias("changed_at")
    )
    after = skew_join(
        occurrences.select("site_id", "url", "text", "mark"),
        first_seen,
        ["site_id", "mark"],
        "inner",
    )
    votes = (
        before.join(rule_selectors, ["site_id", "old"], "left_semi")
        .join(after, ["site_id", "url", "text"])
        .where(F.col("last_seen") < F.col("changed_at"))
        .groupBy("site_id", "old", "mark", "changed_at")
        .agg(F.count("*").alias("n_votes"))
        .withColumn(
            "keeps_tag",
            F.substring_index("old", ".", 1) == F.substring_index("mark", ".", 1),
        )
    )
    return keep_last(
        votes.where(F.col("n_votes") >= MIN_VOTES),
        ["site_id", "old"],
        ["n_votes", "keeps_tag", "mark"],
    )


def _apply_renames(rules: DataFrame, renames: DataFrame) -> DataFrame:
    """Return the rules that use a renamed selector, with their `repaired` path."""
    step = F.col("step")
    steps = rules.select(
        "site_id", "rule_id", F.posexplode("path").alias("index", "step")
    )
    renamed_step = step.withField(
        "tag", F.when(step["tag"].isNotNull(), F.substring_index("mark", ".", 1))
    ).withField("class_token", F.substr("mark", F.instr("mark", ".") + 1))
    changes = (
        steps.withColumn("old", _build_selector_token(step["tag"], step["class_token"]))
        .join(renames, ["site_id", "old"])
        .groupBy("site_id", "rule_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("index", renamed_step))).alias(
                "renamed"
            ),
            F.max("changed_at").alias("changed_at"),
            F.min("n_votes").alias("n_votes"),
        )
    )
    repaired = F.transform(
        "path", lambda old_step, index: F.coalesce(F.col("renamed")[index], old_step)
    )
    return (
        rules.join(changes, ["site_id", "rule_id"])
        .withColumn("repaired", repaired)
        .drop("renamed")
    )


def _evaluate_repairs(captures: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count the matches of the old and repaired version of each rule in the captures since the change."""
    group_keys = ["site_id", "changed_at"]
    old_rules, new_rules = (
        group_rules_by_scope(
            _path_to_rule(candidates, F.col(path_col)), *group_keys
        ).withColumnRenamed("rules", name)
        for name, path_col in (("old", "path"), ("new", "repaired"))
    )
    pages = captures.join(
        materialize(old_rules.join(new_rules, group_keys)), "site_id"
    ).where(F.col("fetched_at") >= F.col("changed_at"))

    def count_matches(rule: Column) -> Column:
        return F.size(F.array_remove(check_rule_matches(rule), False))

    counts = F.zip_with(
        F.sort_array("old"),
        F.sort_array("new"),
        lambda old, new: make_struct(
            rule_id=old["rule_id"], old=count_matches(old), new=count_matches(new)
        ),
    )
    parsed = parse_pages(pages.select("capture_id", "site_id", "old", "new", "html"))
    return (
        parsed.select("capture_id", "site_id", F.inline(counts))
        .distinct()
        .groupBy("site_id", "rule_id")
        .agg(F.sum("old").alias("n_found_old"), F.sum("new").alias("n_found_new"))
    )


def _path_to_rule(df: DataFrame, path: Column) -> DataFrame:
    return df.withColumns(
        {"card": F.get(path, 0), "steps": F.slice(path, 2, F.size(path))}
    )


def _spelled(path_col: str) -> Column:
    """A path in the notation of CSS, such as 'li.publication a[href]'."""

    def format_step(step: Column) -> Column:
        value = F.concat(F.lit("="), step["attr_value"])
        parts = {
            ".": step["class_token"],
            "[class=": F.concat(step["class_exact"], F.lit("]")),
        }
        attribute = F.concat(
            F.lit("["), step["attr"], F.concat_ws("", value, F.lit("]"))
        )
        return F.concat_ws(
            "",
            step["tag"],
            *(F.concat(F.lit(prefix), part) for prefix, part in parts.items()),
            attribute
        )

    return F.array_join(F.transform(path_col, format_step), " ")
