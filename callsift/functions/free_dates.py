"""Extract date mentions from multilingual free text and build features from their context."""

import json
from collections import defaultdict
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from callsift.functions.arrays import let, make_struct
from callsift.functions.blocks import LAYOUT_MARKERS, ValueMatcher
from callsift.functions.deadlines import ENGLISH_MONTHS
from callsift.functions.text import WHITE_SPACE_PATTERN, strip

MONTH_NAMES = {
    "en": ENGLISH_MONTHS,
    "pt": "janeiro fevereiro março abril maio junho julho agosto setembro outubro novembro dezembro".split(),
    "es": "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre".split(),
    "fr": "janvier février mars avril mai juin juillet août septembre octobre novembre décembre".split(),
    "de": "januar februar märz april mai juni juli august september oktober november dezember".split(),
    "it": "gennaio febbraio marzo aprile maggio giugno luglio agosto settembre ottobre novembre dicembre".split(),
    "nl": "januari februari maart april mei juni juli augustus september oktober november december".split(),
    "sv": "januari februari mars april maj juni juli augusti september oktober november december".split(),
    "pl": "stycznia lutego marca kwietnia maja czerwca lipca sierpnia września października listopada grudnia".split(),
    "ru": "января февраля марта апреля мая июня июля августа сентября октября ноября декабря".split(),
    "tr": "ocak şubat mart nisan mayıs haziran temmuz ağustos eylül ekim kasım aralık".split(),
}

# Weekdays and time zones appear next to a date but do not indicate its purpose.
WEEKDAY_NAMES = {
    "en": "monday tuesday wednesday thursday friday saturday sunday mon tue tues wed thu thurs fri sat sun".split(),
    "pt": "segunda-feira terça-feira quarta-feira quinta-feira sexta-feira sábado domingo".split(),
    "es": "lunes martes miércoles jueves viernes sábado domingo".split(),
    "fr": "lundi mardi mercredi jeudi vendredi samedi dimanche".split(),
    "de": "montag dienstag mittwoch donnerstag freitag samstag sonntag".split(),
    "it": "lunedì martedì mercoledì giovedì venerdì sabato domenica".split(),
    "nl": "maandag dinsdag woensdag donderdag vrijdag zaterdag zondag".split(),
}
TIME_ZONES = (
    "anywhere on earth",
    "aoe",
    "utc",
    "gmt",
    "bst",
    "cet",
    "cest",
    "est",
    "edt",
    "pst",
    "pdt",
    "brt",
    "jst",
)

# A token produces a term for each context window it falls in, so tokens closer to the date can get more weight.
CONTEXT_WINDOW_SIZES = (1, 3, 8)
STEM_LENGTHS = (4, 6)
# Placeholders for the target date and any other date in a formatted context string.
THIS_DATE, OTHER_DATE = "[date]", "(date)"


def _build_month_lookup() -> dict[str, int]:
    """Map month names and their unambiguous three- and four-letter prefixes to month numbers."""
    numbers_by_spelling = defaultdict(set)
    for names in MONTH_NAMES.values():
        for number, name in enumerate(names, 1):
            for spelling in (name, name[:4], name[:3]):
                numbers_by_spelling[spelling].add(number)
    return {
        spelling: numbers.pop()
        for spelling, numbers in numbers_by_spelling.items()
        if len(numbers) == 1
    }


_MONTH_NUMBERS = _build_month_lookup()
_MONTH = rf"(?<!\p{{L}})({'|'.join(_MONTH_NUMBERS)})(?!\p{{L}})"
_DAY = r"[0-9]{1,2}(?:st|nd|rd|th|er|º)?"
_YEAR = "(?:(?:, ?| )(?:de |del |of )?[0-9]{4}|,? ['’][0-9]{2})"
_DATE = (
    r"(?<![0-9a-z])(?:(?=[0-9])(?:"
    "[0-9]{4}(?:[-/.]| ?[年년] ?)[0-9]{1,2}(?:[-/.]| ?[月월] ?)[0-9]{1,2}(?: ?[日일])?"
    r"|[0-9]{1,2}(?:[-/.][0-9]{1,2}[-/.]|\. [0-9]{1,2}\. )[0-9]{4}"
    r"|(?<![0-9][/.])(?:[0-9]{1,2}/[0-9]{1,2}/|[0-9]{2}\.[0-9]{2}\.)[0-9]{2}(?![/.][0-9])"
    rf"|[0-9]{{1,2}}[-/]{_MONTH}[-/](?:[0-9]{{2}}){{1,2}}"
    rf"|[0-9]{{4}}[- ]{_MONTH}[- ](?>{_DAY})(?!{_YEAR})"
    rf"|{_DAY}\.? (?:de |of |day of )?{_MONTH}(?:\.?{_YEAR})?)"
    rf"|(?=\p{{L}}++[.,]?[- ](?:de |of |the )?[0-9]){_MONTH}"
    rf"(?:-[0-9]{{1,2}}-[0-9]{{4}}|\.?(?:{_YEAR}| (?:the )?{_DAY}(?:{_YEAR})?))"
    ")(?![0-9])"
)
# Matches one date, or two joined by a dash or a short word, with no other letters or digits.
_DATE_ONLY = rf"^[^\p{{L}}0-9]*+(?:{_DATE}[^\p{{L}}0-9]*+(?:\p{{L}}{{1,5}} )??){{1,2}}$"
_WEEKDAY = "|".join(name for names in WEEKDAY_NAMES.values() for name in names)
_AM_PM = r" ?[ap](?:\.m\.|m(?!\p{L}))"
_TIME_ZONE = rf",? \(?(?:{'|'.join(TIME_ZONES)})(?!\p{{L}})(?:[-+−][0-9]{{1,2}})?\)?"
_TIME_OF_DAY = rf"(?:at |(?<=[0-9])t)?(?<![0-9])[0-9]{{1,2}}(?:(?::[0-9]{{2}}){{1,2}}(?![0-9])(?:z|{_AM_PM})?|{_AM_PM})"
_WEEKDAY_OR_TIME = rf"(?<!\p{{L}})(?:{_TIME_OF_DAY}(?:{_TIME_ZONE})?|(?=[\p{{L}}-]{{3,13}}+[.,]? (?:\p{{L}}++\.? )?[0-9])(?:{_WEEKDAY})[.,]? )"
_LABEL_START = r"^ ?[-–—:] ?\p{L}"
_SENTENCE_END = "[.!?;] |。"
_WORD = r"\p{IsHan}|[\p{L}&&[^\p{IsHan}]]+"

_PLAIN_TAGS = r"""(?:<(?!(?i:script|style))/?[a-zA-Z][^"'=<>]*+(?:=(?:"[^"<>]*+"|'[^'<>]*+')[^"'=<>]*+)*+>)*+"""
_OPTIONAL_WHITESPACE = f"[{WHITE_SPACE_PATTERN}{LAYOUT_MARKERS}]*+"
# Other markup, a character reference, a time or a weekday: the text that follows cannot be determined from raw HTML.
_AMBIGUOUS_HTML = rf"[\p{{L}}-]*+[<&]|(?=\p{{L}})(?iu:a?t(?!\p{{L}})|{_WEEKDAY})"
# Matches the last digit of a non-year number, a separator, one or two digits, then another separator or part of a time.
_NUMERIC_DATE_IN_HTML = (
    f"[0-9](?<! [0-9]{{4}})(?![0-9 ]);?{_PLAIN_TAGS}"
    f"(?:{_AMBIGUOUS_HTML}|[-/.]{_OPTIONAL_WHITESPACE}(?:{_AMBIGUOUS_HTML}|[0-9]{{1,2}}+(?:{_AMBIGUOUS_HTML}|{_OPTIONAL_WHITESPACE}[-/.:apAP<&])))"
)


def _matches_date_pattern(pattern: str, text: Column) -> Column:
    return text.rlike("[0-9]") & _normalize_text(text).rlike(pattern)


DATE_MATCHER = ValueMatcher(
    occur_in=partial(_matches_date_pattern, _DATE),
    fill=partial(_matches_date_pattern, _DATE_ONLY),
)


def may_contain_numeric_date(html: Column) -> Column:
    """Cheaply prefilter raw HTML for dates with ambiguous day/month order, e.g. 05/06/25, with no false negatives."""
    return html.rlike(_NUMERIC_DATE_IN_HTML)


def extract_date_mentions(text_blocks: Column) -> Column:
    """Extract each date in an array of text blocks as `written`, with these context fields, most informative first.

    - `lead`: the sentence up to the date, starting after the previous date if the sentence has one;
    - `opening`: the lead of that previous date, as in 'moved from ... to ...';
    - `trail`: the rest of the sentence up to the next date, with `is_followed` set if there is one;
    - `label`: the last sentence of the previous block, if no word precedes the date in its own block.

    Weekdays and times of day are removed from the context.
    """

    def build_mentions(parts: Column, previous_block: Column) -> Column:
        def build_mention(date_text: Column, index: Column) -> Column:
            text_before = F.get(parts, index - 1)
            mention = make_struct(
                written=date_text,
                lead=_last_sentence(text_before),
                opening=F.when(
                    ~text_before.rlike(_SENTENCE_END),
                    _last_sentence(F.get(parts, index - 3)),
                ),
                trail=F.get(F.split(F.get(parts, index + 1), _SENTENCE_END, 2), 0),
                is_followed=(index + 2 < F.size(parts))
                & ~F.get(parts, index + 1).rlike(_SENTENCE_END),
                label=F.when(
                    (index == 1) & ~text_before.rlike(r"\p{L}"),
                    _last_sentence(_normalize_text(previous_block)),
                ),
            )
            return F.when(index % 2 == 1, mention)

        return F.array_compact(F.transform(parts, build_mention))

    def extract_all_mentions(blocks: Column) -> Column:
        def extract_block_mentions(block: Column, index: Column) -> Column:
            # Normalized text has no newlines, so they can safely delimit dates from the surrounding text.
            parts = let(
                F.split(
                    F.regexp_replace(_normalize_text(block), _DATE, "\n$0\n"), "\n"
                ),
                _terminate_entry_labels,
            )
            return F.when(
                block.rlike("[0-9]"),
                let(
                    parts, lambda bound: build_mentions(bound, F.get(blocks, index - 1))
                ),
            )

        return F.flatten(F.array_compact(F.transform(blocks, extract_block_mentions)))

    return let(text_blocks, extract_all_mentions)


def _terminate_entry_labels(parts: Column) -> Column:
    """Add a sentence break after each label in '<date> - label | <date> - label' so it is not the next date's lead."""
    is_entry_list = ~F.get(parts, 0).rlike(r"\p{L}") & F.get(parts, 2).rlike(
        _LABEL_START
    )

    def terminate_label(part: Column, index: Column) -> Column:
        is_label = (index > 0) & F.get(parts, index + 2).rlike(_LABEL_START)
        return F.when(is_label, F.concat(part, F.lit(". "))).otherwise(part)

    return F.when(is_entry_list, F.transform(parts, terminate_label)).otherwise(parts)


def extract_context_terms() -> Column:
    """Build feature terms from a mention's fields, encoding each token and its distance from the date.

    Tokens come from the first non-empty field of `lead`, `trail` and `label`. The first tokens of a sentence are tagged
    separately because they usually name its subject. A date that continues another date's sentence also inherits that
    date's tokens as distant context. Tokens between two dates, as in 'from ... to ...', produce separate terms for each
    date, so a model can learn which one applies.
    """
    lead, opening, trail, label = (
        _tokenize(name) for name in ("lead", "opening", "trail", "label")
    )
    is_continuation = F.size(opening) > 0
    has_lead = (F.size(lead) > 0) | is_continuation
    tokens_by_distance = (
        F.when(has_lead, F.reverse(lead))
        .when(F.size(trail) > 0, trail)
        .otherwise(F.reverse(label))
    )

    def build_positional_terms(tokens: Column) -> Column:
        window_terms = (
            _build_stem_terms(f"within {size}", F.slice(tokens, 1, size))
            for size in CONTEXT_WINDOW_SIZES
        )
        first_tokens = F.slice(
            F.when(has_lead, F.concat(opening, lead)).otherwise(F.concat(trail, label)),
            1,
            CONTEXT_WINDOW_SIZES[1],
        )
        return F.concat(
            *window_terms,
            _build_stem_terms("first", first_tokens),
            _build_stem_terms("anywhere", F.concat(tokens, opening)),
        )

    def build_conditional_terms(
        prefix: str, condition: Column, tokens: Column
    ) -> Column:
        nearest_tokens = F.slice(F.array_append(tokens, ""), 1, CONTEXT_WINDOW_SIZES[1])
        return F.when(condition, _build_stem_terms(prefix, nearest_tokens)).otherwise(
            F.array()
        )

    terms = F.concat(
        let(tokens_by_distance, build_positional_terms),
        build_conditional_terms("after a date", is_continuation, F.reverse(lead)),
        build_conditional_terms(
            "before a date", F.col("is_followed"), F.reverse(trail)
        ),
        build_conditional_terms(
            "behind", has_lead & (F.size(trail) > 0) & ~F.col("is_followed"), trail
        ),
    )
    return F.sort_array(F.array_distinct(terms))


def format_context() -> Column:
    """Format a mention's fields as a human-editable line: 'label / opening (date) lead [date] trail'.

    The output contains only words and these markers, so a spreadsheet never interprets page text as a formula.
    """

    def format_field(name: str, *markers: str) -> Column:
        return F.when(
            F.col(name).rlike(_WORD),
            F.concat_ws(" ", _tokenize(name), *map(F.lit, markers)),
        )

    before = (
        format_field("label", "/"),
        format_field("opening", OTHER_DATE),
        format_field("lead"),
    )
    return F.concat_ws(
        " ",
        *before,
        F.lit(THIS_DATE),
        format_field("trail"),
        F.when(F.col("is_followed"), OTHER_DATE),
    )


def parse_context(text: Column) -> dict[str, Column]:
    """Parse `format_context` output, ignoring case, into fields that produce the same terms as the original ones."""
    before, after = (
        F.substring_index(F.lower(text), THIS_DATE, side) for side in (1, -1)
    )
    sentence = F.substring_index(before, " / ", -1)
    return {
        "lead": F.substring_index(sentence, OTHER_DATE, -1),
        "opening": F.when(
            sentence.contains(OTHER_DATE), F.substring_index(sentence, OTHER_DATE, 1)
        ),
        "trail": F.substring_index(after, OTHER_DATE, 1),
        "is_followed": after.contains(OTHER_DATE),
        "label": F.when(before.contains(" / "), F.substring_index(before, " / ", 1)),
    }


def extract_cue_terms(terms: Column) -> Column:
    """Select the terms for tokens near a date or between two dates. Contexts that differ only by topic share these."""
    return F.filter(
        terms,
        lambda term: term.rlike(
            f"^(within {CONTEXT_WINDOW_SIZES[1]}|after a date|before a date):"
        ),
    )


def _tokenize(column_name: str) -> Column:
    return F.regexp_extract_all(F.coalesce(column_name, F.lit("")), F.lit(_WORD), 0)


def _build_stem_terms(prefix: str, tokens: Column) -> Column:
    """Build terms for each token and its truncated stems, which match across inflections and often across languages."""
    forms = F.transform(
        tokens,
        lambda token: F.array(token, *(F.left(token, F.lit(n)) for n in STEM_LENGTHS)),
    )
    return F.transform(
        F.flatten(forms), lambda form: F.concat(F.lit(f"{prefix}:"), form)
    )


def _normalize_text(text: Column) -> Column:
    normalized = F.regexp_replace(
        F.lower(strip(text)), f"[{WHITE_SPACE_PATTERN}{LAYOUT_MARKERS}]+", " "
    )
    return F.regexp_replace(normalized, _WEEKDAY_OR_TIME, "")


def _last_sentence(text: Column) -> Column:
    return F.element_at(F.split(text, _SENTENCE_END), -1)


def parse_date_parts(date_text: Column) -> Column:
    """Parse a date string into `year`, `month` and `day`, with null for missing parts. 05/06/25 is 5 June 2025."""
    short_numbers = F.regexp_extract_all(
        date_text, F.lit("(?<![0-9])[0-9]{1,2}(?![0-9])"), 0
    ).cast("array<int>")
    first = F.get(short_numbers, 0)
    second = F.get(short_numbers, 1)
    month_lookup = F.from_json(F.lit(json.dumps(_MONTH_NUMBERS)), "map<string, int>")
    named_month = month_lookup[F.regexp_extract(date_text, _MONTH, 1)]
    short_year = F.when(named_month.isNotNull(), second).otherwise(
        F.get(short_numbers, 2)
    )
    year = F.coalesce(
        F.regexp_substr(date_text, F.lit("[0-9]{4}")).cast("int"), 2000 + short_year
    )
    return (
        F.when(
            named_month.isNotNull(),
            make_struct(year=year, month=named_month, day=first, may_swap=F.lit(False)),
        )
        .when(
            date_text.rlike("^[0-9]{4}"),
            make_struct(year=year, month=first, day=second, may_swap=F.lit(False)),
        )
        .otherwise(
            make_struct(year=year, month=second, day=first, may_swap=F.lit(True))
        )
    )
