"""Approximate metrics from mergeable sketches, computed in one scan without shuffling events."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
    xxhash64,
)

from statefold.functions.times import SECOND, elapsed_time, utc_day, utc_month
from statefold.operators.pairs import expand_member_pairs
from statefold.operators.skew import task_count
from statefold.plans.events import (
    filter_attributable_events,
    filter_timestamped_events,
    with_payload,
)
from statefold.staging import stage

# Log2 of the sketch sizes. The standard errors are about 0.8% and 0.4%, respectively.
_HLL_LG_CONFIG_K = 14
_THETA_LG_NOM_ENTRIES = 16

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000

# The count error is at most about 3.5 * total rows / _MAX_ITEMS_TRACKED.
_MAX_ITEMS_TRACKED = 10_000


def estimate_active_consumers(events: DataFrame, trailing_days: int = 30) -> DataFrame:
    """Estimate daily and trailing-window distinct consumer counts for each day with events."""
    # Hash the ids first because the sketches ignore empty strings.
    daily_sketches = (
        filter_attributable_events(events)
        .groupBy(utc_day("event_time").alias("day"))
        .agg(
            count("*").alias("events"),
            hll_sketch_agg(xxhash64("id"), _HLL_LG_CONFIG_K).alias("ids"),
        )
    )
    is_same_day = col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", explode(sequence(lit(0), lit(trailing_days - 1)))
        )
        .groupBy(date_add("day", "days_later").alias("event_day"))
        .agg(
            F.max(when(is_same_day, col("events"))).alias("event_count"),
            F.max(when(is_same_day, hll_sketch_estimate("ids"))).alias("day_consumers"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("trailing_consumers"),
        )
        .where("event_count IS NOT NULL")
    )


def estimate_delivery_lag(events: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 delivery lag by month received."""
    lag = elapsed_time("event_time", "received_at", SECOND)
    quantiles = percentile_approx(lag, [0.5, 0.95, 0.99], _QUANTILE_ACCURACY)
    return (
        filter_timestamped_events(events)
        .groupBy(utc_month("received_at").alias("received_month"))
        .agg(
            count("*").alias("event_count"),
            quantiles[0].alias("p50_seconds"),
            quantiles[1].alias("p95_seconds"),
            quantiles[2].alias("p99_seconds"),
        )
    )


def estimate_heavy_hitters(events: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return ids, agents and emails whose estimated share of events is at least ``min_share``."""
    fields = ["id", "agent", "email"]
    values = with_payload(events, "agent", "email").unpivot(
        [], fields, "field_name", "value"
    )
    sketches = (
        _with_merge_bucket(values)
        .groupBy("field_name", "lane")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(value, {_MAX_ITEMS_TRACKED})").alias(
                "sketch"
            ),
        )
        .groupBy("field_name")
        .agg(
            F.sum("rows").alias("rows"),
            expr(f"approx_top_k_combine(sketch, {_MAX_ITEMS_TRACKED})").alias("sketch"),
        )
    )
    top_items = inline(expr(f"approx_top_k_estimate(sketch, {_MAX_ITEMS_TRACKED})"))
    return (
        sketches.select("field_name", "rows", top_items)
        .where(col("item").isNotNull() & (col("count") >= col("rows") * min_share))
        .selectExpr("field_name", "item AS field_value", "count AS approx_count")
    )


def estimate_source_overlap(events: DataFrame) -> DataFrame:
    """Estimate the number of consumers in the union and intersection of each pair of sources."""
    events_with_source = with_payload(events.where("id IS NOT NULL"), "source").where(
        "source IS NOT NULL"
    )
    sketches = stage(
        _with_merge_bucket(events_with_source)
        .groupBy("source", "lane")
        .agg(theta_sketch_agg(xxhash64("id"), _THETA_LG_NOM_ENTRIES).alias("ids"))
        .groupBy("source")
        .agg(theta_union_agg("ids", _THETA_LG_NOM_ENTRIES).alias("ids"))
    )
    sources = sketches.frame.withColumns(
        {"group": lit(0), "size": lit(sketches.row_count)}
    )
    group_self_pair = sources.selectExpr(
        "group AS group_a", "size AS size_a", "group AS group_b", "size AS size_b"
    ).distinct()
    union_count = theta_sketch_estimate(
        theta_union("ids_a", "ids_b", _THETA_LG_NOM_ENTRIES)
    )
    intersection_count = theta_sketch_estimate(theta_intersection("ids_a", "ids_b"))
    return expand_member_pairs(group_self_pair, sources, "source").select(
        least("source_a", "source_b").alias("source_a"),
        greatest("source_a", "source_b").alias("source_b"),
        union_count.alias("either_count"),
        least(intersection_count, union_count).alias("both_count"),
    )


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    """Bucket input partitions for two-stage aggregation, so no single task merges every sketch."""
    num_buckets = math.isqrt(task_count(df.sparkSession) * 64)
    return df.withColumn("lane", spark_partition_id() % num_buckets)
