"""Daily event volume forecasts based on a linear trend and day-of-week seasonality."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    datediff,
    dayofweek,
    explode,
    lit,
    regr_sxx,
    regr_sxy,
    sequence,
)

from statefold.plans.calendar import daily_event_counts

_DAYS_PER_WEEK = 7


def forecast_volumes(
    events: DataFrame, first_day: date, last_day: date, weeks_ahead: int = 4
) -> DataFrame:
    """Forecast daily event counts per status for ``weeks_ahead`` weeks after ``last_day``.

    The counts from ``first_day`` to ``last_day`` are fitted by least squares, with a shared slope
    and one intercept per weekday. The fit has a closed-form solution: each weekday's line passes
    through its own means, and the slope pools the covariances of all seven weekdays.
    """
    if (last_day - first_day).days < _DAYS_PER_WEEK:
        raise ValueError(
            "A trend and seven weekdays cannot be fitted to a week or less."
        )
    day_offset = datediff("day", lit(last_day))
    event_count = col("event_count")
    weekday_stats = (
        daily_event_counts(events, first_day, last_day)
        .groupBy("status", dayofweek("day"))
        .agg(
            F.max(day_offset).alias("last_number"),
            avg(day_offset).alias("mean_number"),
            avg(event_count).alias("mean_count"),
            regr_sxy(event_count, day_offset).alias("sxy"),
            regr_sxx(event_count, day_offset).alias("sxx"),
        )
    )
    status_window = Window.partitionBy("status")
    days_ahead = col("last_number") + col("week") * _DAYS_PER_WEEK
    prediction = col("mean_count") + col("slope") * (days_ahead - col("mean_number"))
    return (
        weekday_stats.withColumn(
            "slope", F.sum("sxy").over(status_window) / F.sum("sxx").over(status_window)
        )
        .withColumn("week", explode(sequence(lit(1), lit(weeks_ahead))))
        .select(
            "status",
            date_add(lit(last_day), days_ahead).alias("forecast_day"),
            prediction.alias("forecast"),
        )
    )
