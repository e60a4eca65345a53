"""URL allow and block rules that propagate to aliases. Uses only built-in Spark functions.

URLs that are linked by redirects or share a canonical URL are treated as one page. They are grouped by connected
components, so a blocked site cannot bypass the filter through a shortened link or a mirror.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.arrays import make_struct
from callsift.functions.links import resolved
from callsift.operators.graphs import connected_components
from callsift.operators.skew import skew_join
from callsift.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Capture groups: host, path, query.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Also match comments and scripts, so that tags inside them are skipped.
_LINK_TAGS_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^>]*))"
)


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a small DataFrame of rules from (action, host, path) tuples."""
    rows = F.array(
        *(
            make_struct(action=F.lit(action), host=F.lit(host), path=F.lit(path))
            for action, host, path in rules
        )
    )
    typed_rows = rows.cast("ARRAY<STRUCT<action: STRING, host: STRING, path: STRING>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first '://' to '/', '?' or '#'. Empty if null or missing '://'."""
    return _ascii_lower(_part(url, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to '?' or '#'. Empty if the URL is null or missing '://'."""
    return _part(url, 2)


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Extract canonical links and meta refresh redirects from `html` as edges from `source` (`url`) to `target`."""
    tags = F.array_remove(
        F.regexp_extract_all("html", F.lit(_LINK_TAGS_PATTERN), 1), ""
    )
    refresh_url = F.regexp_extract(
        _extract_attribute("content"), r"""(?i)url\s*=\s*['"]?([^'"]*)""", 1
    )
    href = F.when(
        _extract_attribute("rel").rlike(r"(?i)(^|\s)canonical(\s|$)"),
        _extract_attribute("href"),
    ).when(F.lower(_extract_attribute("http-equiv")) == "refresh", refresh_url)
    hrefs = (
        pages.select("url", F.explode(tags).alias("tag"))
        .select("url", href.alias("href"))
        .where("href != ''")
    )
    target = resolved(F.col("url"), F.replace("href", F.lit("&amp;"), F.lit("&")))
    return hrefs.select(F.col("url").alias("source"), target.alias("target"))


def apply_url_rules(
    df: DataFrame, rules: DataFrame, links: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Evaluate `rules` (`action`, `host`, `path`) against each `url` and its aliases in `links` (`source`, `target`).

    A rule matches by path prefix on its host and all subdomains. The longest matching rule applies, and allow wins
    ties. An unmatched URL inherits from its aliases: it is allowed if a rule allows any of them, else blocked if a rule
    blocks any, else `default`. URLs that differ only in scheme or fragment are treated as equal.

    Adds `host`, `path`, the directly matched `rule` (host and path, or null), `verdict`, the inherited `alias_rule`,
    and `alias_group`, the minimum normalized URL among its aliases. Existing columns with those names are overwritten;
    all rows and other columns are preserved. A URL that is null or missing '://' has an empty host and path and no
    aliases. Links with such an endpoint are ignored, as are rules without a host or a valid action. A null rule path
    is treated as empty.
    """
    rules = materialize(_clean_rules(rules))
    edges = links.select(
        _normalize_url("source").alias("one"), _normalize_url("target").alias("other")
    ).dropna()
    components = connected_components(edges).toDF("address", "alias_group")
    input_urls = df.select(
        _normalize_url("url").alias("address"), F.lit(None).alias("alias_group")
    )
    urls = components.union(input_urls).dropna(subset="address")
    url_rules = materialize(_match_rules(urls, rules))
    rule_priority = F.when(
        F.isnotnull("rule"), F.struct("allows", F.col("rule").alias("alias_rule"))
    )
    group_rules = url_rules.groupBy("alias_group").agg(
        F.max(rule_priority).alias("shared")
    )

    keyed = df.select(
        F.struct("*").alias("row"), _normalize_url("url").alias("address")
    )
    joined = skew_join(
        keyed, skew_join(url_rules, group_rules, "alias_group"), "address"
    )
    is_allowed = F.coalesce("allows", "shared.allows", F.lit(default == ALLOW))
    new_cols = {
        "host": extract_host("row.url"),
        "path": extract_path("row.url"),
        "rule": F.col("rule"),
        "verdict": F.when(is_allowed, ALLOW).otherwise(BLOCK),
        "alias_rule": F.when(F.isnull("rule"), F.col("shared.alias_rule")),
        "alias_group": F.col("alias_group"),
    }
    passthrough_cols = (
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in new_cols
    )
    return joined.select(
        *passthrough_cols, *(value.alias(name) for name, value in new_cols.items())
    )


def _part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _normalize_url(url: str) -> Column:
    """Normalize a URL to its host, path and query. Returns null if '://' is missing."""
    return F.when(
        F.contains(url, F.lit("://")),
        F.concat(extract_host(url), extract_path(url), _part(url, 3)),
    )


def _extract_attribute(name: str) -> Column:
    raw_value = F.regexp_extract(
        "tag", rf"""(?is)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S*)""", 1
    )
    return F.regexp_replace(raw_value, r"""(?s)^(["'])(.*)\1$""", "$2")


def _clean_rules(rules: DataFrame) -> DataFrame:
    return rules.where(
        F.col("action").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        _ascii_lower("host").alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        (F.col("action") == ALLOW).alias("allows"),
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct `address` with its `alias_group`, longest matching `rule` and that rule's `allows` flag.

    Each domain suffix of the host is used as a join key, up to the maximum domain depth of any rule.
    """
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    url = F.concat(F.lit("://"), "address")
    domains = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in range(1, max_depth + 1)))
    )
    parsed_urls = urls.withColumns(
        {"host": extract_host(url), "path": extract_path(url)}
    )
    candidates = parsed_urls.withColumn("parent", F.explode(domains))
    matches = candidates.join(
        rules,
        (F.col("parent") == F.col("domain")) & F.startswith("path", "prefix"),
        "left",
    )
    rule = F.concat("domain", "prefix")
    best_matches = matches.groupBy("address").agg(
        F.coalesce(F.min("alias_group"), "address").alias("alias_group"),
        F.max(F.struct(F.length(rule), "allows", rule.alias("rule"))).alias("best"),
    )
    return best_matches.select("address", "alias_group", "best.rule", "best.allows")
