"""Quality filters that compare each document with its language's reference distributions, using only Spark built-ins.

Each text is summarized by two histograms: character classes, and counts of the language's most common words. Tables,
all-caps text, symbol noise and keyword lists have a high Jensen-Shannon distance from the reference histograms.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.arrays import let, make_struct
from callsift.llm.corpus import WORD, split_words
from callsift.operators.ordering import top_n_per_group
from callsift.workspace import materialize_with_metrics

NUM_COMMON_WORDS = 16
REPEAT_WINDOW = 5

# Character histogram bins, in order: plain letters, each of CHAR_CLASSES, other characters, and word ends.
PLAIN_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
CHAR_CLASSES = {
    "symbols": "#*$%&|<>",
    "capitals": r"\p{Lu}\p{Lt}",
    "digits": r"\p{N}",
    "stops": ".,;:。、，",
    "exclamations": "!?",
}
_SYMBOLS_PLACE = 1
_N_CLASSES = len(CHAR_CLASSES) + 3
# Smoothing prior: approximate bin proportions in typical prose, and the prior's weight as a character pseudocount.
PROSE_CHAR_SHARES = (0.8, 0.0, 0.015, 0.002, 0.015, 0.001, 0.002, 0.165)
PRIOR_CHARS = 100_000


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet. Each distance check is skipped for texts below its minimum length."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.2
    min_chars_to_judge: int = 50
    max_word_distance: float = 0.25
    min_words_to_judge: int = 40


def learn_references(
    docs: DataFrame, n_common_words: int = NUM_COMMON_WORDS
) -> DataFrame:
    """Compute `char_counts`, `common_words` and their `word_counts` for each `lang` with at least one word.

    All documents are used. Each language's character counts are smoothed towards the corpus distribution, which is itself
    smoothed towards typical prose, so rare languages are evaluated consistently and one outlier cannot define a reference.
    A null `lang` is its own group, frequency ties break alphabetically, and the last word count covers all other words.
    """
    vocabulary = (
        docs.select(_language_key(), F.explode(split_words("text")).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    # Words that differ only in their plain letters have the same histogram.
    shape_cols = _extract_special_chars(F.col("word")).alias("unplain"), F.length(
        "word"
    ).alias("length")
    shape_counts = vocabulary.groupBy("lang", *shape_cols).agg(
        F.sum("count").alias("count")
    )
    class_counts = _char_histogram(F.col("unplain"), F.col("length"), F.lit(1))
    totals = (
        shape_counts.withColumn("classes", class_counts)
        .groupBy("lang")
        .agg(
            F.sum("count").alias("n_words"),
            F.array(
                *(
                    F.sum(F.col("classes")[i] * F.col("count"))
                    for i in range(_N_CLASSES)
                )
            ).alias("char_counts"),
        )
    )
    ranked = top_n_per_group(
        vocabulary, ["lang"], [F.desc("count"), "word"], n_common_words, "rank"
    )
    top_words = ranked.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias("top")
    )
    word_counts = _append_remainder(F.col("top.count"), F.col("n_words")).alias(
        "word_counts"
    )
    references, corpus_metrics = materialize_with_metrics(
        totals.join(top_words, "lang").select(
            "lang", "char_counts", F.col("top.word").alias("common_words"), word_counts
        ),
        chars=F.array(
            *(
                F.coalesce(F.sum(F.col("char_counts")[i]), F.lit(0))
                for i in range(_N_CLASSES)
            )
        ),
    )
    pooled_counts = [
        count + PRIOR_CHARS * share
        for count, share in zip(corpus_metrics["chars"], PROSE_CHAR_SHARES)
    ]
    prior = F.lit([PRIOR_CHARS * count / sum(pooled_counts) for count in pooled_counts])
    return references.withColumn(
        "char_counts",
        F.zip_with(
            "char_counts", prior, lambda count, pseudocount: count + pseudocount
        ),
    )


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics over each full `text` and evaluate them against the reference for its `lang`.

    Adds the columns below, replacing any with the same names. All rows and other columns are kept, including duplicates.

    - `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an
      earlier line) and `n_repeat_words` (words covered by a 5-gram repeated in the text). Null text is treated as empty.
    - `base_failed`: the text has too few words or too many repeated words.
    - `char_distance` and `word_distance`, from 0 to 1. Null if the text is too short or its language has no reference.
    - `kept`: the base rules pass and neither distance exceeds its threshold, allowing for sampling noise at that length.
    """
    joined = docs.select(F.struct("*").alias("row"), _language_key()).join(
        references, "lang", "left"
    )
    # A generator expression is evaluated exactly once per row, regardless of what downstream filters reference.
    text = F.coalesce(F.col("row.text"), F.lit(""))
    with_metrics = joined.select(
        "*",
        F.inline(
            F.transform(
                F.array(split_words(text)), lambda words: _compute_metrics(text, words)
            )
        ),
    )
    n_words = F.col("n_words")
    word_chars = F.col("word_chars")
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    char_distance = F.when(
        word_chars >= thresholds.min_chars_to_judge,
        js_distance("own_chars", "char_counts"),
    )
    word_distance = F.when(
        n_words >= thresholds.min_words_to_judge,
        js_distance("own_words", "word_counts"),
    )
    is_char_outlier = _exceeds_threshold(
        char_distance, thresholds.max_char_distance, "char_counts", word_chars
    )
    is_word_outlier = _exceeds_threshold(
        word_distance, thresholds.max_word_distance, "word_counts", n_words
    )
    added_cols = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": F.col("own_chars")[_SYMBOLS_PLACE],
        "n_dup_lines": F.col("n_dup_lines"),
        "n_repeat_words": F.col("n_repeat_words"),
        "base_failed": base_failed,
        "kept": ~(base_failed | is_char_outlier | is_word_outlier),
        "char_distance": char_distance,
        "word_distance": word_distance,
    }
    passthrough_cols = (
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    )
    return with_metrics.select(
        *passthrough_cols, *(value.alias(name) for name, value in added_cols.items())
    )


def js_distance(counts: Column | str, other_counts: Column | str) -> Column:
    """Return the base-2 Jensen-Shannon distance of two histograms with the same bins. Null if either is null or all zero."""

    def normalize(histogram: Column | str) -> Column:
        total = F.aggregate(histogram, F.lit(0.0), lambda acc, count: acc + count)
        return let(
            total,
            lambda n: F.when(n > 0, F.transform(histogram, lambda count: count / n)),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(
        normalize(counts),
        normalize(other_counts),
        lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2,
    )
    return F.sqrt(F.abs(F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)))


def _language_key() -> Column:
    return F.coalesce("lang", F.lit("")).alias("lang")


def _exceeds_threshold(
    distance: Column, threshold: float, histogram_col: str, n_samples: Column
) -> Column:
    """Check whether the divergence exceeds the squared threshold by more than twice the expected sampling noise."""
    sampling_noise = F.try_divide(
        F.array_size(histogram_col) - 1, 8 * math.log(2) * n_samples
    )
    return F.coalesce(
        F.pow(distance, 2) > threshold**2 + 2 * sampling_noise, F.lit(False)
    )


def _array_sum(counts: Column | str) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda acc, count: acc + count)


def _append_remainder(counts: Column, total: Column) -> Column:
    return let(
        counts.cast("array<long>"),
        lambda values: F.array_append(values, total - _array_sum(values)),
    )


def _compute_metrics(text: Column, words: Column) -> Column:
    n_words = F.array_size(words).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        F.length(F.array_join(words, "")).cast("long"),
        lambda word_chars: make_struct(
            n_words=n_words,
            word_chars=word_chars,
            n_dup_lines=let(lines, _count_duplicates).cast("long"),
            n_repeat_words=_count_repeated_words(words),
            own_chars=_char_histogram(
                _extract_special_chars(text), word_chars, n_words
            ),
            own_words=_append_remainder(
                _count_occurrences(F.col("common_words"), words), n_words
            ),
        ),
    )


def _count_duplicates(items: Column) -> Column:
    return F.array_size(items) - F.array_size(F.array_distinct(items))


def _extract_special_chars(text: Column) -> Column:
    """Strip plain letters and whitespace. A cheap ASCII regex removes most of them before the Unicode regex runs."""
    return F.regexp_replace(
        F.regexp_replace(text, "[a-z ]+", ""), rf"[{PLAIN_LETTERS}\x09-\x0D]+", ""
    )


def _char_histogram(
    special_chars: Column, word_chars: Column, n_words: Column
) -> Column:
    def count_by_class(chars: Column) -> Column:
        class_counts = (
            F.length(F.regexp_replace(chars, f"[^{char_class}]+", ""))
            for char_class in CHAR_CLASSES.values()
        )
        return _append_remainder(
            F.array(word_chars - F.length(chars), *class_counts), word_chars
        )

    return F.array_append(let(special_chars, count_by_class), n_words.cast("long"))


def _count_occurrences(wanted: Column, words: Column) -> Column:
    """Count how often each word in `wanted` occurs in `words`."""
    max_bytes = F.array_max(F.transform(wanted, lambda word: F.octet_length(word)))
    candidates = let(
        max_bytes,
        lambda limit: F.filter(words, lambda word: F.octet_length(word) <= limit),
    )
    return let(
        candidates,
        lambda arr: F.transform(
            wanted, lambda word: F.size(arr) - F.size(F.array_remove(arr, word))
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. Sorts by hash to find candidates, then by text to confirm them."""

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def find_duplicates(
        items: Column, is_match: Callable[[Column, Column], Column]
    ) -> Column:
        def find_adjacent_matches(sorted_items: Column) -> Column:
            indices = F.filter(
                F.sequence(F.lit(0), F.size(sorted_items)),
                lambda i: is_match(*get_pair(sorted_items, i)),
            )
            return F.flatten(
                F.transform(indices, lambda i: F.array(*get_pair(sorted_items, i)))
            )

        return let(F.sort_array(items), find_adjacent_matches)

    def get_pair(sorted_items: Column, index: Column) -> tuple[Column, Column]:
        return F.get(sorted_items, index), F.get(sorted_items, index + 1)

    def count_covered_words(positions: Column) -> Column:
        return _array_sum(
            F.transform(
                positions,
                lambda start, i: F.least(
                    F.get(positions, i + 1) - start, F.lit(REPEAT_WINDOW)
                ),
            )
        )

    # Each key packs the n-gram's hash into the upper 32 bits and its start index into the lower 32.
    starts = F.sequence(F.lit(0), F.array_size(words) - REPEAT_WINDOW)
    keys = F.transform(
        starts,
        lambda start: F.shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start,
    )
    candidates = find_duplicates(
        keys, lambda left, right: F.shiftright(left.bitwiseXOR(right), 32) == 0
    )
    candidates = F.transform(
        F.array_distinct(candidates), lambda key: key.bitwiseAND(2**31 - 1).cast("int")
    )
    ngrams = F.transform(
        candidates,
        lambda start: make_struct(run=F.concat_ws(" ", *get_ngram(start)), start=start),
    )
    repeat_starts = F.sort_array(
        find_duplicates(ngrams, lambda left, right: left["run"] == right["run"])[
            "start"
        ]
    )
    return F.when(
        F.array_size(words) > REPEAT_WINDOW, let(repeat_starts, count_covered_words)
    ).otherwise(0)
