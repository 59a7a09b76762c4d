"""Document quality scoring from text features and site priors, using hierarchical empirical Bayes.

A classifier scores each text on surface features. Its probabilities are aggregated by path and by
host to estimate site quality. Each path's rate is shrunk toward its host's rate, and each host's
toward the corpus rate, with stronger shrinkage for smaller groups. Prior strengths are estimated
from the corpus by nested analysis of variance. The shrunk rate is used as the document's prior.
"""

import math
import string
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    log,
    lower,
    nanvl,
    nullif,
    regexp_extract,
    when,
)

from statefold.functions.values import alias_columns
from statefold.llm.columns import coalesce_text, sigmoid, encode_utf8
from statefold.llm.training import base_log_odds, fit_logistic, positive_count
from statefold.llm.workers import batched_udf
from statefold.operators.joins import lookup_join
from statefold.staging import StagedResult, cached, stage

# Character classes whose frequencies are used as features. Non-ASCII bytes go in an extra class.
_CHAR_CLASSES = (
    string.whitespace,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_CHAR_CLASS_BY_BYTE = bytes(
    next(
        (i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)
# Inclusive upper bounds of the word length buckets, in bytes. Longer words go in an extra bucket.
_WORD_LENGTHS = (3, 6, 10, 20)
_SEGMENT_BYTES = 1024**2

# Matches the start of a URL, capturing the host and the top-level directory.
_URL_PATTERN = r"^[A-Za-z][\w+.-]*://(?:[^/?#]*@)?(?i:www\.)?([^/?#]+?)(?::\d*)?(?=[/?#]|$)(/[^/?#]+/)?"

# L2 regularization strength, relative to the loss summed over all examples.
_L2_PENALTY = 1
_EXPECTED_GOOD_SHARE = 0.9
# Bounds on prior strength, expressed as a pseudo-count of documents.
_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1e9
_MAX_PROBABILITY = 1 - 1e-6


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on text features. Predicts the base rate if it has no coefficients."""

    coefficients: np.ndarray | None
    intercept: float

    def log_odds(self, text: Column | str) -> Column:
        """Return the log odds that the full text is high quality. Null is treated as empty."""
        if self.coefficients is None:
            return lit(self.intercept)
        score_udf = batched_udf(
            lambda data: self.coefficients @ _extract_text_features(data), "double"
        )
        return score_udf(encode_utf8(text)) + self.intercept


@dataclass(frozen=True)
class Priors:
    """The corpus rate of high-quality documents and each level's prior strength (pseudo-count)."""

    rate: float
    host_strength: float
    path_strength: float


def train_quality(examples: StagedResult) -> QualityModel:
    """Train a model on the output of ``labelled_texts``, where label 1 means high quality.

    With fewer than two classes, it predicts the smoothed positive rate (0.9 with no examples).
    """
    total = examples.row_count
    positives = positive_count(examples)
    if positives in (0, total):
        return QualityModel(None, base_log_odds(positives, total, _EXPECTED_GOOD_SHARE))
    features = array_to_vector(
        batched_udf(_extract_text_features, "array<double>")(col("text"))
    )
    train_df = examples.frame.select(
        features.alias("features"), "label", lit(1.0).alias("weight")
    )
    with cached(train_df):
        return QualityModel(
            *fit_logistic(train_df, _L2_PENALTY / total, standardise=True)
        )


def extract_site(url: Column | str) -> dict[str, Column]:
    """Extract a URL's ``host`` (without "www.") and its top-level directory as ``path``.

    Both are null if the URL cannot be parsed.
    """
    host = nullif(lower(regexp_extract(url, _URL_PATTERN, 1)), lit(""))
    return {
        "host": host,
        "path": when(host.isNotNull(), regexp_extract(url, _URL_PATTERN, 2)),
    }


def pool_by_site(predictions: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Combine each document's ``log_odds`` with the priors for its ``host`` and ``path``.

    Returns the id, the site, the text-only ``text_score``, the leave-one-out ``host_rate`` and
    ``path_rate``, the final ``score``, and ``kept``, which is true for scores of at least 0.5.

    A document keeps its text score if its host is null or has no other documents. A null path is
    treated as the host's root, and null or NaN log odds as 0. Duplicate rows are each counted.
    Other columns are ignored. Empty input returns no rows.
    """
    zero = lit(0.0)
    log_odds = nanvl(coalesce(col("log_odds").cast("double"), zero), zero)
    documents = stage(
        predictions.select(
            col(id_column).alias("id"),
            "host",
            coalesce_text("path").alias("path"),
            log_odds.alias("log_odds"),
        )
    ).frame.withColumn("text_score", sigmoid(col("log_odds")))
    text_score = col("text_score")
    count = col("count")
    score_sum = col("good")
    path_stats = stage(
        documents.groupBy("host", "path").agg(
            F.count("*").alias("count"),
            F.sum(text_score).alias("good"),
            F.sum(text_score**2).alias("squares"),
        )
    ).frame
    host_stats = stage(
        path_stats.groupBy("host").agg(
            F.sum(count).alias("host_count"), F.sum(score_sum).alias("host_good")
        )
    )
    site_stats = stage(
        lookup_join(path_stats, host_stats, ["host"], "inner", salt_by=["path"])
    )
    priors = _estimate_priors(site_stats.frame)

    def shrink_rate(
        prior: Column, strength: float, score_sum: Column, count: Column
    ) -> Column:
        # Exclude the current document to avoid double-counting its text score.
        return coalesce(
            (strength * prior + score_sum - text_score) / (strength + count - 1), prior
        )

    corpus_rate = lit(priors.rate)
    host_rate = shrink_rate(
        corpus_rate, priors.host_strength, col("host_good"), col("host_count")
    )
    path_rate = shrink_rate(host_rate, priors.path_strength, score_sum, count)
    score = sigmoid(col("log_odds") + (_logit(path_rate) - _logit(corpus_rate)))
    joined = lookup_join(
        documents, site_stats, ["host", "path"], salt_by=["id"], counts=site_stats.frame
    )
    results = {
        "host_rate": host_rate,
        "path_rate": path_rate,
        "score": score,
        "kept": score >= 0.5,
    }
    return joined.select(
        col("id").alias(id_column), "host", "path", text_score, *alias_columns(results)
    )


def _estimate_priors(site_stats: DataFrame) -> Priors:
    """Estimate priors from the document, path and host variance components (Searle et al., 1992).

    A level's prior strength is the within-path variance divided by its between-group variance. If
    the groups differ no more than expected by chance, or there are too few, the prior dominates.
    """
    count = col("count")
    host_count = col("host_count")
    host_fraction = count / host_count
    terms = {
        "documents": count,
        "paths": lit(1),
        "hosts": host_fraction,
        "good": col("good"),
        "by_document": col("squares"),
        "by_path": col("good") ** 2 / count,
        "by_host": host_fraction * col("host_good") ** 2 / host_count,
        "path_in_host": host_fraction * count,
        "path_sizes": count**2,
        "host_sizes": host_fraction * host_count**2,
    }
    sums = site_stats.agg(
        *alias_columns({name: F.sum(term) for name, term in terms.items()})
    ).first()
    if not sums.documents:
        return Priors(_EXPECTED_GOOD_SHARE, _MAX_STRENGTH, _MAX_STRENGTH)

    def estimate_variance(sum_of_squares: float, dof: float) -> float:
        return max(0.0, sum_of_squares / dof) if dof > 0.5 else 0.0

    n = sums.documents
    rate = sums.good / sums.documents
    within_var = estimate_variance(sums.by_document - sums.by_path, n - sums.paths)
    path_var = estimate_variance(
        sums.by_path - sums.by_host - (sums.paths - sums.hosts) * within_var,
        n - sums.path_in_host,
    )
    noise = (sums.hosts - 1) * within_var + (
        sums.path_in_host - sums.path_sizes / n
    ) * path_var
    host_var = estimate_variance(
        sums.by_host - n * rate**2 - noise, n - sums.host_sizes / n
    )

    def compute_strength(between_var: float) -> float:
        ratio = within_var / between_var if between_var else math.inf
        return min(max(ratio, _MIN_STRENGTH), _MAX_STRENGTH)

    return Priors(rate, compute_strength(host_var), compute_strength(path_var))


def _logit(rate: Column) -> Column:
    clipped = least(greatest(rate, lit(1 - _MAX_PROBABILITY)), lit(_MAX_PROBABILITY))
    return log(clipped / (1 - clipped))


def _extract_text_features(text: bytes) -> np.ndarray:
    """Extract language-agnostic character class, word length and repetition features."""
    char_counts = np.zeros(len(_CHAR_CLASSES) + 1)
    word_counts = np.zeros(len(_WORD_LENGTHS) + 1)
    dup_bytes = compressed_bytes = 0
    for start in range(0, len(text), _SEGMENT_BYTES):
        segment = text[start : start + _SEGMENT_BYTES]
        class_ids = np.frombuffer(segment.translate(_CHAR_CLASS_BY_BYTE), np.uint8)
        char_counts += np.bincount(class_ids, minlength=len(char_counts))
        lengths = (
            np.diff(np.flatnonzero(class_ids == 0), prepend=-1, append=len(class_ids))
            - 1
        )
        buckets = np.searchsorted(_WORD_LENGTHS, lengths[lengths > 0])
        word_counts += np.bincount(buckets, minlength=len(word_counts))
        lines = segment.splitlines()
        dup_bytes += sum(map(len, lines)) - sum(map(len, set(lines)))
        compressed_bytes += min(
            len(segment), len(zlib.compress(segment, 1, wbits=-zlib.MAX_WBITS))
        )

    size = max(len(text), 1)
    ratios = np.array(
        [
            *char_counts / size,
            *word_counts / max(word_counts.sum(), 1),
            dup_bytes / size,
            compressed_bytes / size,
        ]
    )
    # Ratios are less informative for short texts, so also include each one weighted by log length.
    return np.concatenate([[math.log(size)], np.sqrt(ratios), ratios * math.log(size)])
