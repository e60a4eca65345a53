"""Match titles against many saved keyword filters at once.

Evaluating every filter on every title would require a cross join. Instead, each term is keyed by its first few
characters and each title by the keys it contains, so an equi-join produces only likely matches. The input rows are
never aggregated, so this also works on a stream.
"""

import re
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.arrays import make_struct
from callsift.functions.text import is_filled
from callsift.operators.parse import unnest_non_null

KEY_LENGTH = 3
MAX_REGEX_KEYS = 5000


def _fold_case(text: Column) -> Column:
    return F.when(F.col("ignore_case"), F.lower(text)).otherwise(text)


def _drop_blank_entries(name: str) -> Column:
    return F.filter(F.coalesce(name, F.array()), is_filled)


def match_titles(df: DataFrame, keyword_sets: DataFrame) -> DataFrame:
    """Return one row per input row and keyword set that its `title` matches, with `set_id` and `first_term`.

    A title matches if it contains a term (starts with one, if `prefix_only`) and no blocked term. Terms are matched
    literally; null and empty ones are ignored. `first_term` is the earliest in the title, with ties broken by list order.
    """
    terms = keyword_sets.select(
        "set_id",
        "prefix_only",
        "ignore_case",
        F.transform(_drop_blank_entries("terms"), _fold_case).alias("_terms"),
        F.transform(_drop_blank_entries("blocked"), _fold_case).alias("_blocked"),
        F.posexplode(_drop_blank_entries("terms")).alias("_index", "first_term"),
    )
    term = F.get("_terms", "_index")
    text = F.col("_text")
    terms = terms.withColumn("_key", F.substring(term, 1, KEY_LENGTH))
    candidates = (
        df.withColumn("ignore_case", F.explode(F.lit([False, True])))
        .withColumn("_text", _fold_case(F.col("title")))
        .withColumn("_key", F.explode(_extract_candidate_keys(text, terms)))
        .join(terms, ["ignore_case", "_key"])
        .where(text.contains(term))
    )

    # Several terms in a set may match. To deduplicate without aggregating, each row checks if it is the earliest match.
    occurrences = F.transform(
        "_terms",
        lambda keyword, index: make_struct(
            start=F.position(keyword, text), index=index
        ),
    )
    earliest = F.array_min(
        F.filter(occurrences, lambda occurrence: occurrence["start"] > 0)
    )
    is_match = (
        (earliest["index"] == F.col("_index"))
        & (text.startswith(term) | ~F.col("prefix_only"))
        & ~F.exists("_blocked", lambda blocked_term: text.contains(blocked_term))
    )
    match = F.when(is_match, F.struct("set_id", "first_term"))
    return unnest_non_null(
        candidates.select(*df.columns, match.alias("_match")), "_match"
    )


def _extract_candidate_keys(text: Column, terms: DataFrame) -> Column:
    """Return the term keys found in the text, or all its short substrings if there are too many keys for a regex."""
    keys = terms.select("ignore_case", "_key").distinct().take(MAX_REGEX_KEYS + 1)

    def find_keys(ignore_case: bool, length: int) -> Column:
        if len(keys) <= MAX_REGEX_KEYS:
            pattern = _build_keys_pattern(
                key
                for is_folded, key in keys
                if is_folded == ignore_case and len(key) == length
            )
        else:
            pattern = "." * length
        return (
            F.regexp_extract_all(text, F.lit(f"(?s)(?=({pattern}))"), 1)
            if pattern
            else F.array()
        )

    folded_keys, exact_keys = (
        F.concat(*(find_keys(ignore_case, n + 1) for n in range(KEY_LENGTH)))
        for ignore_case in (True, False)
    )
    return F.array_distinct(
        F.when(F.col("ignore_case"), folded_keys)
        .otherwise(exact_keys)
        .cast("array<string>")
    )


def _build_keys_pattern(keys: Iterable[str]) -> str:
    """Build a regex that matches any of the keys and tests each distinct first character only once."""
    branches = []
    for first_char, group in groupby(sorted(keys), lambda key: key[0]):
        suffixes = "|".join(re.escape(key[1:]) for key in group)
        branches.append(f"{re.escape(first_char)}(?:{suffixes})")
    return "|".join(branches)
