"""Language identification using rank-order profiles of character n-grams (Cavnar and Trenkle 1994).

A profile lists the top n-grams in descending order of frequency. Each document is assigned the language whose profile
has the smallest out-of-place distance to its own: the sum of the n-gram rank differences between the two profiles.
"""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.arrays import let
from callsift.llm.batches import to_valid_utf8, map_texts, slice_by_bytes
from callsift.llm.hashing import classify_code_points, to_code_points
from callsift.operators.ordering import top_n_per_group

UNDETERMINED = "und"
PROFILE_SIZE = 1000
MAX_DOCUMENT_NGRAMS = 300
MAX_LANGUAGES = 256
MIN_SCORE, MIN_MARGIN = 0.2, 0.03

_BITS_PER_CHARACTER = 21
_LETTER, _MARK = 1, 2


class LanguagePrediction(NamedTuple):
    """A predicted language. `score` is 1 minus the ratio of its distance to the maximum possible distance.

    `margin` is the relative gap between that distance and the second-best language's. Both range from 0 to 1.
    """

    lang_pred: str = UNDETERMINED
    score: float = 0.0
    margin: float = 0.0


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram rank lookup table: `ranks[i, j]` is the rank of `grams[i]` in `languages[j]`, or -1 if absent.

    `grams` is sorted in ascending order. The last row is a sentinel for out-of-vocabulary n-grams.
    """

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(self, texts: list[str]) -> list[LanguagePrediction]:
        return [self._nearest(letters) for letters in _extract_letters(texts)]

    def _nearest(self, letters: np.ndarray) -> LanguagePrediction:
        if not (len(letters) and self.languages):
            return LanguagePrediction()
        ngrams, counts = _count_unique_ngrams(letters)
        profile = ngrams[
            np.argsort(-counts, kind="stable")[: min(MAX_DOCUMENT_NGRAMS, self.size)]
        ]
        row_indices = np.searchsorted(self.grams, profile)
        ranks = self.ranks[
            np.where(self.grams[row_indices] == profile, row_indices, -1)
        ]
        distances = np.where(
            ranks < 0, self.size, np.abs(ranks - np.arange(len(profile))[:, None])
        ).sum(axis=0)
        max_distance = self.size * len(profile)
        best, second_best = sorted([*distances.tolist(), max_distance])[:2]
        return LanguagePrediction(
            self.languages[distances.argmin()],
            1 - best / max_distance,
            (second_best - best) / max(second_best, 1),
        )


def learn_profiles(
    docs: DataFrame, size: int = PROFILE_SIZE, max_languages: int = MAX_LANGUAGES
) -> LanguageProfiles:
    """Train language profiles from labelled documents using `rank_ngrams`."""
    return build_profiles(rank_ngrams(docs, size), size, max_languages)


def rank_ngrams(docs: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """Return the `size` most frequent n-grams per `lang` as `grams`, counted over the full `text` of labelled rows.

    Ties are broken by the n-gram's characters, and duplicate rows are counted each time. The result can be saved and
    reused to identify languages in an unlabelled corpus.
    """
    labelled_df = docs.where(F.isnotnull("lang")).select(
        "lang", to_valid_utf8("text").alias("text")
    )
    partial_counts_df = labelled_df.mapInArrow(
        _count_ngrams_by_language, "lang STRING, gram BIGINT, n BIGINT"
    )
    counts_df = partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked_df = top_n_per_group(
        counts_df, ["lang"], [F.desc("n"), "gram"], size, "rank"
    )
    return ranked_df.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"].alias("grams")
    )


def build_profiles(
    ranked_ngrams: DataFrame,
    size: int = PROFILE_SIZE,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageProfiles:
    """Build profiles from `rank_ngrams` output. Raise if it exceeds `max_languages`, which bounds the model size."""
    profiles = dict(
        sorted(ranked_ngrams.select("lang", "grams").limit(max_languages + 1).collect())
    )
    if len(profiles) > max_languages:
        raise ValueError(
            f"The column lang has more than {max_languages} values; is it a language label?"
        )
    ngrams = np.array(
        [*sorted(set().union(*profiles.values())), np.iinfo(np.int64).max]
    )
    ranks = np.full((len(ngrams), len(profiles)), -1, np.min_scalar_type(-size))
    for language_index, profile in enumerate(profiles.values()):
        ranks[np.searchsorted(ngrams, profile), language_index] = np.arange(
            len(profile)
        )
    return LanguageProfiles(list(profiles), ngrams, ranks, size)


def predict_language(text: Column | str, profiles: LanguageProfiles) -> Column:
    """Return the `LanguagePrediction` for the full text as a struct column.

    The result is 'und' with zero score and margin if the text is null or has no letters, or if `profiles` is empty.
    Ties between languages are broken alphabetically.
    """
    return map_texts(
        to_valid_utf8(text),
        partial(_identify_batch, profiles),
        "lang_pred STRING, score DOUBLE, margin DOUBLE",
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add the `lang_pred`, `score` and `margin` columns from `predict_language`, overwriting any that already exist."""
    predictions_df = docs.withColumn("lang_pred", predict_language("text", profiles))
    return predictions_df.withColumns(
        {name: F.col("lang_pred")[name] for name in LanguagePrediction._fields}
    )


def filter_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = MIN_SCORE,
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Return the rows with a confident prediction unchanged, dropping those with no letters or a low score or margin.

    Prediction requires at least one profile, so raise ValueError if there are none and any document contains a letter.
    """
    if (
        not profiles.languages
        and not docs.where(F.col("text").rlike(r"\p{L}")).isEmpty()
    ):
        raise ValueError(
            "No language was learned; label some texts in the column lang, or supply stored profiles"
        )
    prediction_col = predict_language("text", profiles)
    return docs.where(
        let(
            prediction_col,
            lambda pred: (pred["score"] > min_score) & (pred["margin"] >= min_margin),
        )
    )


def _identify_batch(
    profiles: LanguageProfiles, texts: pa.Array
) -> list[LanguagePrediction]:
    return profiles.identify(texts.to_pylist())


def _classify_letter(character: str) -> int:
    return {"L": _LETTER, "M": _MARK}.get(unicodedata.category(character)[0], 0)


def _extract_letters(texts: list[str]) -> Iterator[np.ndarray]:
    """Yield each text's words as lowercase code points with a 0 around each word, or an empty array if no letters."""
    padded_texts = [f" {unicodedata.normalize('NFC', text).lower()} " for text in texts]
    code_points = to_code_points("".join(padded_texts))
    categories = classify_code_points(code_points, _classify_letter)
    code_points = np.where(categories, code_points, 0).astype(np.int64)
    end = 0
    for text in padded_texts:
        start, end = end, end + len(text)
        text_categories = categories[start:end]
        keep_mask = np.concatenate(
            ([True], (text_categories[1:] | text_categories[:-1]) != 0)
        )
        yield (
            code_points[start:end][keep_mask]
            if (text_categories == _LETTER).any()
            else code_points[:0]
        )


def _count_unique_ngrams(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 1- to 3-grams of the padded words, losslessly bit-packed into integers, and their counts."""
    word_mask, unigrams = letters != 0, letters + 1
    bigrams = unigrams[:-1] << _BITS_PER_CHARACTER | unigrams[1:]
    trigrams = bigrams[:-1] << _BITS_PER_CHARACTER | unigrams[2:]
    return np.unique(
        np.concatenate((unigrams[word_mask], bigrams, trigrams[word_mask[1:-1]])),
        return_counts=True,
    )


def _count_ngrams_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            partial_counts = []
            for row_slice in slice_by_bytes(texts):
                (letters,) = _extract_letters([" ".join(texts[row_slice].to_pylist())])
                partial_counts.append(
                    pa.table(list(_count_unique_ngrams(letters)), ["gram", "n"])
                )
            totals = (
                pa.concat_tables(partial_counts)
                .group_by("gram", use_threads=False)
                .aggregate([("n", "sum")])
            )
            columns = {
                "lang": pa.repeat(language, len(totals)),
                "gram": totals["gram"],
                "n": totals["n_sum"],
            }
            yield from pa.table(columns).to_batches()
