"""Toxicity scoring with a convolutional text classifier and per-language decision thresholds.

The network is trained on a bounded sample of labelled documents. Thresholds are calibrated on out-of-sample
predictions for all labelled documents. A score depends only on the text: the language that selects the threshold is
also detected from it.
"""

import math
import pickle
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.llm import convnet
from callsift.llm.batches import to_valid_utf8, map_texts
from callsift.llm.corpus import deduplicate_by_doc_id
from callsift.llm.hashing import hash_words_with_stems
from callsift.llm.language import LanguageProfiles, learn_profiles
from callsift.workspace import run_concurrently, materialize

DEFAULT_CUTOFF = 0.3
MAX_EXAMPLES = 12_000
MAX_SAMPLE_BYTES = 64 << 20
N_FOLDS = 3
# Word prefixes of these lengths are also embedded, so that unseen inflections are recognized.
STEM_LENGTHS = (4, 6)

# Threshold search grid: the step size and the number of steps on either side of zero.
_LOGIT_STEP, _N_STEPS = 0.1, 200
# L1 penalty per logit of distance between a threshold and its prior, in cost-weighted documents.
_SHRINKAGE = 0.25


@dataclass(frozen=True)
class ToxicityModel:
    network: convnet.ConvNet
    profiles: LanguageProfiles


@dataclass(frozen=True)
class Thresholds:
    """Minimum logits for classifying a text as toxic: one per labelled language, plus a pooled fallback."""

    by_language: dict[str, float]
    pooled: float


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> DataFrame:
    """Sample untruncated `docs` (`doc_id`, `text`, `lang`) with their `labels` (`doc_id`, `toxic`) for training.

    Documents are taken in order of their id hash, up to `max_examples` documents or `max_bytes` of text. Null labels
    and ids are ignored, and a document with conflicting labels is treated as toxic.
    """
    doc_labels = _aggregate_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    selected = (
        doc_labels.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    sample = deduplicate_by_doc_id(
        materialize(
            docs.select("doc_id", "text", "lang").join(F.broadcast(selected), "doc_id")
        )
    )
    sample = sample.withColumn("n_bytes", F.zeroifnull(F.octet_length("text"))).where(
        F.col("n_bytes") <= max_bytes
    )
    sizes = sorted(sample.select("draw", "n_bytes").collect())
    in_budget = [
        row.draw
        for row, total in zip(sizes, accumulate(row.n_bytes for row in sizes))
        if total <= max_bytes
    ]
    return sample.where(F.col("draw") <= max(in_budget, default=0))


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Train on the output of `sample_labelled_docs` in a single task. If it is empty, nothing is predicted toxic."""
    model_rows = (
        _build_examples(sample)
        .groupBy()
        .applyInArrow(_fit_parameters, "parameters BINARY")
        .collect()
    )
    network = (
        convnet.ConvNet(**pickle.loads(model_rows[0].parameters))
        if model_rows
        else convnet.train([], [])
    )
    return ToxicityModel(network, learn_profiles(sample))


def out_of_fold_logits(sample: DataFrame) -> DataFrame:
    """Return the out-of-fold logit (`unseen`) for each `doc_id` in the output of `sample_labelled_docs`.

    In-sample predictions are too overconfident for calibration. Each fold's task holds the bounded sample in memory.
    """
    replicated = _build_examples(sample).withColumn(
        "fold", F.explode(F.lit(list(range(N_FOLDS))))
    )
    by_fold = replicated.withColumn(
        "is_held", F.pmod("draw", F.lit(N_FOLDS)) == F.col("fold")
    ).groupBy("fold")
    return materialize(
        by_fold.applyInArrow(_predict_held_out_fold, "doc_id BIGINT, unseen DOUBLE")
    )


def predict_toxicity_logits(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the `doc_id`, detected `language` and raw `logit` of every row. Null text is treated as empty."""
    prediction = map_texts(
        to_valid_utf8("text"),
        partial(_predict_batch, model),
        "language STRING, logit DOUBLE",
    )
    return docs.select("doc_id", prediction.alias("judged")).select(
        "doc_id", "judged.*"
    )


def calibrate_thresholds(
    logits: DataFrame, labels: DataFrame, cutoff: float = DEFAULT_CUTOFF
) -> Thresholds:
    """Find the thresholds that minimize misclassification cost over all labelled rows.

    A false positive costs `cutoff` and a false negative 1 - `cutoff`. The pooled threshold is shrunk towards the
    uncalibrated one, and each language's towards the pooled one, to limit the effect of small samples. Only a
    fixed-size histogram per language is collected to the driver.
    """
    logit_bin = F.least(
        F.greatest(F.floor(F.col("logit") / _LOGIT_STEP), F.lit(-_N_STEPS)),
        F.lit(_N_STEPS - 1),
    )
    counts = (
        logits.join(_aggregate_labels(labels), "doc_id")
        .groupBy("language", "toxic", logit_bin)
        .count()
        .collect()
    )
    histograms = {row.language: np.zeros((2, 2 * _N_STEPS)) for row in counts}
    for language, toxic, bin_idx, count in counts:
        histograms[language][int(toxic), bin_idx + _N_STEPS] = count
    pooled = _find_min_cost_threshold(
        sum(histograms.values(), np.zeros((2, 2 * _N_STEPS))), _logit(cutoff), cutoff
    )
    return Thresholds(
        {
            lang: _find_min_cost_threshold(hist, pooled, cutoff)
            for lang, hist in histograms.items()
        },
        pooled,
    )


def apply_thresholds(
    logits: DataFrame, thresholds: Thresholds, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Add `score` (0 to 1), shifted so that each language's threshold maps to `cutoff`, and `predicted` (0 or 1)."""
    language_thresholds = (
        F.when(F.col("language") == lang, value)
        for lang, value in thresholds.by_language.items()
    )
    shifted_logit = (
        F.col("logit")
        - F.coalesce(*language_thresholds, F.lit(thresholds.pooled))
        + _logit(cutoff)
    )
    score = 1 / (1 + F.exp(-shifted_logit))
    return logits.withColumns(
        {"score": score, "predicted": (score >= cutoff).cast("int")}
    )


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    cutoff: float = DEFAULT_CUTOFF,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Fit and calibrate on `labels`, then return `doc_id`, `language`, `logit`, `score` and `predicted` for every row.

    Rows with null or empty text and rows with null or duplicate ids are scored like any other. Other columns are
    ignored.
    """
    sample = sample_labelled_docs(docs, labels, max_examples)
    model, oof_logits = run_concurrently(
        docs.sparkSession,
        partial(fit_toxicity, sample),
        partial(out_of_fold_logits, sample),
    )
    logits = materialize(predict_toxicity_logits(docs, model))
    held_out = logits.join(F.broadcast(oof_logits), "doc_id", "left").withColumn(
        "logit", F.coalesce("unseen", "logit")
    )
    return apply_thresholds(
        logits, calibrate_thresholds(held_out, labels, cutoff), cutoff
    )


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )


def _hash_words(texts: list[str]) -> list[np.ndarray]:
    words = hash_words_with_stems(texts, STEM_LENGTHS)
    return words._replace(hashes=words.hashes.astype(np.uint32)).by_text()


def _pack_word_hashes(texts: pa.Array) -> list[bytes]:
    return [hashes.tobytes() for hashes in _hash_words(texts.to_pylist())]


def _build_examples(sample: DataFrame) -> DataFrame:
    words = map_texts(to_valid_utf8("text"), _pack_word_hashes, "BINARY")
    return sample.select(
        F.col("doc_id").cast("long"), "draw", "toxic", words.alias("words")
    )


def _unpack_word_hashes(words: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(words.as_buffer(), np.uint32).reshape(
        -1, 1 + len(STEM_LENGTHS)
    )


def _train_network(examples: pa.Table, train_mask: np.ndarray) -> convnet.ConvNet:
    """Train on the rows selected by `train_mask`, using zero-copy views of the table's word hashes."""
    rows = [row for row in np.argsort(examples["draw"].to_numpy()) if train_mask[row]]
    words = examples["words"]
    return convnet.train(
        [_unpack_word_hashes(words[row]) for row in rows],
        examples["toxic"].to_numpy()[rows],
    )


def _fit_parameters(examples: pa.Table) -> pa.Table:
    return pa.table(
        {
            "parameters": [
                pickle.dumps(
                    vars(_train_network(examples, np.ones(len(examples), bool)))
                )
            ]
        }
    )


def _predict_held_out_fold(examples: pa.Table) -> pa.Table:
    held_out_mask = examples["is_held"].to_numpy()
    words = examples["words"]
    network = _train_network(examples, ~held_out_mask)
    logits = [
        network.logits([_unpack_word_hashes(words[row])])[0]
        for row in np.flatnonzero(held_out_mask)
    ]
    return pa.table(
        {
            "doc_id": examples["doc_id"].filter(held_out_mask),
            "unseen": pa.array(logits, pa.float64()),
        }
    )


def _predict_batch(model: ToxicityModel, texts: pa.Array) -> list[tuple[str, float]]:
    strings = texts.to_pylist()
    languages = (
        prediction.lang_pred for prediction in model.profiles.identify(strings)
    )
    return list(zip(languages, model.network.logits(_hash_words(strings))))


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _find_min_cost_threshold(
    histogram: np.ndarray, prior: float, cutoff: float
) -> float:
    non_toxic_below, toxic_below = np.pad(histogram.cumsum(axis=1), ((0, 0), (1, 0)))
    candidates = np.arange(-_N_STEPS, _N_STEPS + 1) * _LOGIT_STEP
    costs = (
        cutoff * (non_toxic_below[-1] - non_toxic_below) + (1 - cutoff) * toxic_below
    )
    return float(candidates[np.argmin(costs + _SHRINKAGE * np.abs(candidates - prior))])
