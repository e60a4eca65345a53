"""String helpers shared by all jobs."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from callsift.functions.arrays import let

# Characters to strip: those with the Unicode White_Space property, plus the four ASCII separators.
STRIP_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))

WHITE_SPACE_PATTERN = r"\p{IsWhite_Space}"
WORD_PATTERN = r"[\p{L}\p{N}]+"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's default `trim` only removes spaces."""
    return F.btrim(text, F.lit(STRIP_CHARS))


def is_blank(text: Column | str) -> Column:
    return F.ltrim(text, F.lit(STRIP_CHARS)) == ""


def is_filled(text: Column | str) -> Column:
    """Return true if the string is neither null nor empty, and false otherwise."""
    return F.coalesce(F.octet_length(text) > 0, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def contains_any(
    text: Column, terms: Iterable[str], ignore_case: bool = False
) -> Column:
    """Check whether the text contains any of the literal terms, ignoring word boundaries."""
    if ignore_case:
        return let(
            F.lower(text),
            lambda lower_text: contains_any(lower_text, map(str.lower, terms)),
        )
    return any_of(text.contains(term) for term in terms)


def starts_with_any(
    text: Column, prefixes: Iterable[str], ignore_case: bool = False
) -> Column:
    if ignore_case:
        return let(
            F.lower(text),
            lambda lower_text: starts_with_any(lower_text, map(str.lower, prefixes)),
        )
    return any_of(text.startswith(prefix) for prefix in prefixes)


def substring_before_first(text: Column, delimiter: str) -> Column:
    """Return the substring before the first delimiter, or the whole text if it is not found."""
    return F.substring_index(text, delimiter, 1)


def substring_from_first(text: Column, delimiter: str) -> Column:
    """Return the substring starting at the first delimiter (inclusive), or null if it is not found."""
    return F.when(text.contains(delimiter), F.substr(text, F.instr(text, delimiter)))


def substring_after_last(text: Column, delimiter: str) -> Column:
    """Return the substring after the last delimiter, or the whole text if it is not found."""
    return F.substring_index(text, delimiter, -1)


def ellipsize(text: Column, max_length: int) -> Column:
    """Truncate text longer than `max_length` to that length and append an ellipsis."""
    return let(
        text,
        lambda value: F.when(
            F.length(value) > max_length,
            F.concat(F.substring(value, 1, max_length), F.lit("...")),
        ).otherwise(value),
    )


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric words, in order. Null input yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )
