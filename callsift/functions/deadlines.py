"""Extract deadlines from free text and parse their dates."""

import re
from collections.abc import Sequence
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

from callsift.functions.arrays import let
from callsift.functions.text import WHITE_SPACE_PATTERN, substring_before_first, strip

ENGLISH_MONTHS = "january february march april may june july august september october november december".split()

_DAY = "[0-9]{1,2}(?:st|nd|rd|th)?"
_SHORT_MONTH = "|".join(name[:3] for name in ENGLISH_MONTHS)
_MONTH = rf"(?:{'|'.join(f'{name[:3]}(?:{name[3:]})?' for name in ENGLISH_MONTHS)})\.?"
_WHITESPACE = f"{WHITE_SPACE_PATTERN}+"
_DATE = (
    f"(?<![0-9])(?:(?:{_DAY}{_WHITESPACE}{_MONTH}|{_MONTH}{_WHITESPACE}{_DAY}),?{_WHITESPACE}[0-9]{{4}}"
    "|[0-9]{4}-[0-9]{2}-[0-9]{2})(?![0-9])"
)


def _build_terms_pattern(terms: Sequence[str]) -> str:
    # Match against the original text: lowercasing can change its length and shift character offsets.
    prefix = commonprefix(terms)
    return f"(?i){re.escape(prefix)}(?:{'|'.join(re.escape(term.removeprefix(prefix)) for term in terms)})"


def find_earliest_term(text: Column, terms: Sequence[str]) -> Column:
    """Return the first case-insensitive match of any of the ASCII `terms`, lowercased, or null if none matches."""
    return F.lower(F.regexp_substr(text, F.lit(_build_terms_pattern(terms))))


def extract_after_earliest_term(
    text: Column, terms: Sequence[str], end_marker: str
) -> Column:
    """Extract and strip the text between the first match of any of the ASCII `terms` and `end_marker`.

    Terms are case-insensitive; `end_marker` must match exactly. Return null if no term matches, or an empty string if
    nothing follows the match.
    """
    remainder = F.get(
        F.regexp_extract_all(text, F.lit(f"(?s){_build_terms_pattern(terms)}(.*)"), 1),
        0,
    )
    return strip(substring_before_first(remainder, end_marker))


def extract_date_text(deadline: Column) -> Column:
    """Return the first 'D Month YYYY', 'Month D YYYY' or 'YYYY-MM-DD' match, lowercased, or an empty string."""
    return F.regexp_extract(F.lower(deadline), _DATE, 0)


def due_date(deadline: Column) -> Column:
    """Parse the date found by `extract_date_text`, returning null if it is missing or invalid."""
    return let(extract_date_text(deadline), _parse_date_text)


def _parse_date_text(written: Column) -> Column:
    month = F.find_in_set(
        F.regexp_extract(written, _SHORT_MONTH, 0),
        F.lit(_SHORT_MONTH.replace("|", ",")),
    )
    iso_from_parts = F.concat_ws(
        "-", F.right(written, F.lit(4)), month, F.regexp_extract(written, "[0-9]+", 0)
    )
    iso_date = F.when(written.contains("-"), written).otherwise(iso_from_parts)
    return F.when(
        (written != "") & ~written.contains("0000"), iso_date.try_cast("date")
    )
