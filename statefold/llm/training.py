"""Shared training utilities for text classifiers: sampling, holdout split and model fitting."""

import math

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64

from statefold.llm.columns import encode_utf8
from statefold.staging import StagedResult, stage

MAX_EXAMPLES = 50_000
_FOLDS = 5
_EXAMPLES_PER_TASK = 2500
_MAX_ITERATIONS = 60
# Round for reproducibility: task completion order affects the last digits of floating-point sums.
_COEFFICIENT_DIGITS = 6


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a row is in the 20% test split. False for a null id."""
    return (crc32(col(id_column).cast("string")) % _FOLDS).eqNullSafe(0)


def labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_examples: int = MAX_EXAMPLES,
) -> StagedResult:
    """Return UTF-8 ``text`` and ``label`` for up to ``max_examples`` documents, sampled by id hash.

    Documents are deduplicated by id, keeping the maximum text. Null ids, ids with conflicting
    labels and ids without a 0 or 1 label are excluded.
    """
    texts = documents.select(
        col(id_column).alias("id"), encode_utf8(text_column).alias("text")
    )
    label = col(label_column).cast("double")
    sampled_labels = stage(
        labels.select(col(id_column).alias("id"), label.alias("given"))
        .where("given IN (0, 1)")
        .groupBy("id")
        .agg(avg("given").alias("label"))
        .where("label IN (0, 1)")
        .join(texts.select("id").distinct(), "id", "semi")
        .orderBy(xxhash64("id"))
        .limit(max_examples)
    )
    # Broadcast the labels so only sampled texts are shuffled. The limit above bounds their size.
    joined = texts.join(broadcast(sampled_labels.frame), "id")
    examples = joined.groupBy("id", "label").agg(F.max("text").alias("text")).drop("id")
    num_partitions = max(1, math.ceil(sampled_labels.row_count / _EXAMPLES_PER_TASK))
    return stage(examples.coalesce(num_partitions))


def positive_count(examples: StagedResult) -> int:
    """Count the examples with label 1."""
    return examples.frame.where("label = 1").count()


def fit_logistic(
    training_df: DataFrame, reg_param: float, standardise: bool
) -> tuple[np.ndarray, float]:
    """Fit on ``features``, ``label`` and ``weight``, and return the coefficients and intercept."""
    model = LogisticRegression(
        regParam=reg_param,
        standardization=standardise,
        weightCol="weight",
        maxIter=_MAX_ITERATIONS,
    ).fit(training_df)
    coefficients = model.coefficients.toArray().round(_COEFFICIENT_DIGITS)
    return coefficients, round(model.intercept, _COEFFICIENT_DIGITS)


def base_log_odds(positives: int, total: int, prior_rate: float) -> float:
    """Return the base log odds of label 1, smoothed by one pseudo-example at ``prior_rate``."""
    return math.log((positives + prior_rate) / (total - positives + 1 - prior_rate))
