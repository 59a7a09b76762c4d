"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

Scaling each feature by its toxic-to-clean log-count ratio (Wang and Manning, 2012) weakens the
regularisation of n-grams that naive Bayes finds predictive, so few training examples are needed.
Character n-grams need no tokenizer and capture inflections and compounds in any language.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, when

from statefold.llm.columns import sigmoid, encode_utf8
from statefold.llm.training import base_log_odds, fit_logistic, positive_count
from statefold.llm.workers import (
    decode_utf8,
    batched_udf,
    distribute_library,
    slice_batches,
)
from statefold.staging import StagedResult, cached, stage

THRESHOLD = 0.5
NGRAM_LENGTHS = (4, 5, 6)
_HASH_BITS = 20
_HASH_FACTOR = np.uint32(0x9E3779B1)
_SEGMENT_CHARS = 2**20
_CLASSES = ("clean", "toxic")

# Smoothing pseudocount per n-gram, split between the classes in proportion to their total counts.
_PRIOR_COUNT = 2
# Critical value of the G-test at p = 0.001.
_MIN_EVIDENCE = 10.8
# L2 regularisation strength, relative to the loss summed over all examples.
_PENALTY = 3
_EXPECTED_TOXIC_SHARE = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over selected n-gram hashes, each with a log-count ratio and a coefficient."""

    ngrams: np.ndarray
    ratios: np.ndarray
    coefficients: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic, or the base score if null or empty."""
        return sigmoid(batched_udf(self._log_odds, "double")(encode_utf8(text)))

    def features(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's sparse features as indices into ``ngrams`` and their values."""
        decoded = decode_utf8(text)
        matched_ngrams, counts = _ngram_counts(decoded, self._is_known)
        indices = np.searchsorted(self.ngrams, matched_ngrams)
        # Normalise by length, as long texts have more chance matches. The factor is 1 at 900 chars.
        return indices, self.ratios[indices] * counts / np.sqrt(
            0.1 + len(decoded) / 1000
        )

    def _log_odds(self, text: bytes) -> float:
        indices, values = self.features(text)
        return self.intercept + self.coefficients[indices] @ values

    @cached_property
    def _is_known(self) -> np.ndarray:
        return np.isin(np.arange(2**_HASH_BITS), self.ngrams)


def train_toxicity(examples: StagedResult, max_features: int = 2**14) -> ToxicityModel:
    """Train a model on the output of ``labelled_texts``, where label 1 means toxic.

    Class weights are balanced. If either class is missing or no n-gram discriminates between them,
    every text scores the smoothed fraction of toxic examples, which is 0.1 with no examples.
    """
    total_count = examples.row_count
    toxic_count = positive_count(examples)
    prior_log_odds = base_log_odds(toxic_count, total_count, _EXPECTED_TOXIC_SHARE)
    ngrams, ratios = _log_count_ratios(examples.frame, max_features)
    base_model = ToxicityModel(ngrams, ratios, np.zeros(len(ngrams)), prior_log_odds)
    if not len(ngrams):
        return base_model

    def vectorise(text: bytes) -> tuple:
        return VectorUDT().serialize(
            SparseVector(len(ngrams), *base_model.features(text))
        )

    class_size = when(col("label") == 1, toxic_count).otherwise(
        total_count - toxic_count
    )
    training_df = examples.frame.select(
        batched_udf(vectorise, VectorUDT())(col("text")).alias("features"),
        "label",
        (total_count / 2 / class_size).alias("weight"),
    )
    with cached(training_df):
        coefficients, intercept = fit_logistic(
            training_df, _PENALTY / total_count, standardise=False
        )
    return replace(base_model, coefficients=coefficients, intercept=intercept)


def with_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` and a ``predicted`` label, which is 1 for scores of at least 0.5.

    The score depends only on the text, and null is treated as empty. Existing columns with these
    two names are replaced. Empty input gives empty output.
    """
    scored = documents.withColumn("score", model.score(text_column))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Drop rows that :func:`with_toxicity` predicts to be toxic, leaving the rest unchanged."""
    return documents.where(model.score(text_column) < THRESHOLD)


def _log_count_ratios(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``max_features`` n-grams by G-test statistic and their log-count ratios."""
    distribute_library()
    partial_counts = examples.mapInArrow(
        _count_by_class, "ngram int, clean double, toxic double"
    )
    counts = stage(
        partial_counts.groupBy("ngram").agg(
            *[F.sum(name).alias(name) for name in _CLASSES]
        )
    )
    totals = counts.frame.agg(*map(F.sum, _CLASSES)).first()
    if not all(totals):
        return np.zeros(0, np.int32), np.zeros(0)

    ngram_total = col("clean") + col("toxic")
    g_statistic = lit(0)
    log_rate = {}
    for name, total in zip(_CLASSES, totals, strict=True):
        count, share = col(name), total / sum(totals)
        g_statistic += when(
            count > 0, 2 * count * log(count / (ngram_total * share))
        ).otherwise(0)
        log_rate[name] = log((count + _PRIOR_COUNT * share) / total)
    selected = (
        counts.frame.where(g_statistic >= _MIN_EVIDENCE)
        .orderBy(F.round(g_statistic, 6).desc(), "ngram")
        .limit(max_features)
        .select(
            "ngram", F.round(log_rate["toxic"] - log_rate["clean"], 6).alias("ratio")
        )
        .toArrow()
        .sort_by("ngram")
    )
    counts.release()
    return selected["ngram"].to_numpy(), selected["ratio"].to_numpy()


def _count_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's n-gram counts by class in a fixed-size array before shuffling."""
    class_counts = np.zeros((len(_CLASSES), 2**_HASH_BITS))
    for batch in slice_batches(batches):
        for example in batch.to_pylist():
            ngrams, counts = _ngram_counts(decode_utf8(example["text"]))
            class_counts[int(example["label"]), ngrams] += counts
    observed_ngrams = np.flatnonzero(class_counts.any(0)).astype(np.int32)
    yield pa.record_batch(
        [observed_ngrams, *class_counts[:, observed_ngrams]], ["ngram", *_CLASSES]
    )


def _ngram_counts(
    text: str, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-gram hashes and their sublinear frequencies, 1 + log(count)."""
    segments = (
        hashes if feature_mask is None else hashes[feature_mask[hashes]]
        for hashes in _hash_ngrams(text)
    )
    if len(text) < _SEGMENT_CHARS:
        ngrams, counts = np.unique(np.concatenate(list(segments)), return_counts=True)
    else:
        histogram = sum(
            np.bincount(hashes, minlength=2**_HASH_BITS) for hashes in segments
        )
        ngrams = np.flatnonzero(histogram)
        counts = histogram[histogram > 0]
    return ngrams, 1 + np.log(counts)


def _hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield n-gram hashes one segment at a time, normalising case and ASCII whitespace."""
    padded = f" {text.lower()} "
    max_length = max(NGRAM_LENGTHS)
    for start in range(0, len(padded), _SEGMENT_CHARS):
        segment = padded[start : start + _SEGMENT_CHARS + max_length - 1]
        code_points = np.maximum(
            np.frombuffer(segment.encode("utf-32-le"), "<u4"), ord(" ")
        )
        state, hashes = code_points * _HASH_FACTOR, []
        for length in range(2, max_length + 1):
            state = (
                (state ^ (state >> 15))[:-1] + code_points[length - 1 :]
            ) * _HASH_FACTOR
            if length in NGRAM_LENGTHS:
                hashes.append(state[:_SEGMENT_CHARS])
        yield (np.concatenate(hashes) >> (32 - _HASH_BITS)).view(np.int32)
