"""Churn model that predicts which enabled consumers will be disabled or closed."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    log1p,
    when,
)

from statefold.functions.status import (
    CLOSED,
    DISABLED,
    ENABLED,
    STATUSES,
    effective_status,
    status_from_reason,
)
from statefold.functions.times import (
    DAY,
    elapsed_time,
    timestamp_literal,
    shift_timestamp,
)
from statefold.functions.values import alias_columns
from statefold.plans.events import filter_attributable_events
from statefold.staging import stage

_REGULARISATION = 0.02

# Task completion order affects the coefficients' last digits, so round them for reproducibility.
_COEFFICIENT_DIGITS = 6


def churn_scores(
    events: DataFrame, cutoff: datetime, horizon: timedelta, training_periods: int = 2
) -> DataFrame:
    """Predict the probability of churn within ``horizon`` for each consumer enabled at ``cutoff``.

    A logistic regression is trained on earlier cutoffs, one horizon apart, whose labels were known
    by ``cutoff``. Later events never leak into ``score``. They only determine the ``churned``
    label, which can be used to backtest the scores.
    """
    cutoffs = [cutoff - horizon * period for period in range(training_periods + 1)]
    features_df = stage(_build_cutoff_features(events, cutoffs, horizon)).frame
    feature_cols = [
        name for name in features_df.columns if name not in ("id", "cutoff", "churned")
    ]
    is_current = col("cutoff") == timestamp_literal(cutoff)
    score = _fit_churn_model(features_df.where(~is_current), feature_cols)
    return features_df.where(is_current).select("id", "churned", score.alias("score"))


def _build_cutoff_features(
    events: DataFrame, cutoffs: list[datetime], horizon: timedelta
) -> DataFrame:
    """Build point-in-time features and churn labels for the consumers enabled at each cutoff."""
    event_time = col("event_time")
    cutoff = col("cutoff")
    status = col("status")
    is_past = event_time < cutoff
    is_recent = is_past & (event_time >= shift_timestamp(cutoff, -horizon))
    last_status_times = {
        name: F.max(when(is_past & (status == name), event_time)) for name in STATUSES
    }
    features = {
        "days_quiet": elapsed_time(F.max(when(is_past, event_time)), cutoff, DAY),
        "days_known": elapsed_time(F.min(event_time), cutoff, DAY),
        "events": count_if(is_past),
    }
    for name in (*STATUSES, "other"):
        features[f"{name}_events"] = count_if(is_past & (status == name))
        features[f"recent_{name}_events"] = count_if(is_recent & (status == name))

    return (
        filter_attributable_events(events)
        .withColumn("status", coalesce(status_from_reason(col("reason")), lit("other")))
        .withColumn("cutoff", explode(array(*map(timestamp_literal, cutoffs))))
        .where(event_time < shift_timestamp(cutoff, horizon))
        .groupBy("id", "cutoff")
        .agg(
            (effective_status(last_status_times) == ENABLED).alias("is_enabled"),
            F.max(~is_past & status.isin(DISABLED, CLOSED)).alias("churned"),
            *alias_columns({name: log1p(value) for name, value in features.items()}),
        )
        .where("is_enabled")
        .drop("is_enabled")
    )


def _fit_churn_model(training_df: DataFrame, feature_cols: list[str]) -> Column:
    """Fit the model and return the churn probability as an expression over ``feature_cols``."""
    row_count, churned_count = training_df.agg(count("*"), count_if("churned")).first()
    if churned_count in (0, row_count):
        # A classifier needs both classes, so fall back to the Laplace-smoothed churn rate.
        return lit((churned_count + 1) / (row_count + 2))

    assembled_df = training_df.select(
        array_to_vector(array(*feature_cols)).alias("features"),
        col("churned").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=_REGULARISATION).fit(assembled_df)
    log_odds = lit(round(model.intercept, _COEFFICIENT_DIGITS))
    for name, weight in zip(feature_cols, model.coefficients, strict=True):
        log_odds += col(name) * round(float(weight), _COEFFICIENT_DIGITS)
    return 1 / (1 + exp(-log_odds))
