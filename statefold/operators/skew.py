"""Data skew handling: detect heavy keys, which have too many rows for a single task.

Joins use exact key counts. Ordered operators pick boundaries from a small sample, like Spark's
range partitioner. Both affect only how work is distributed, never the results.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, struct

from statefold.staging import StagedResult

# Column flagging rows with heavy keys, so downstream steps need not count keys again.
IS_HEAVY = "_is_heavy"
SAMPLED_PER_SHARE = 16
_SHARES_PER_TASK = 8


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to distribute a shuffle across."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def share_count(spark: SparkSession) -> int:
    """Return the number of equal shares to split rows into. A key exceeding one share is heavy."""
    return _SHARES_PER_TASK * task_count(spark)


def find_heavy_keys(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each ``_heavy_key`` and its size in ``_shares``, given a row ``count`` per key.

    There are always fewer heavy keys than shares, regardless of data volume.
    """
    total_rows = key_counts.agg(F.sum("count")).scalar()
    shares = ceil(col("count") * share_count(key_counts.sparkSession) / total_rows)
    return key_counts.select(
        struct(*keys).alias("_heavy_key"), shares.alias("_shares")
    ).where("_shares > 1")


def summarise_by_key(
    df: DataFrame, key: str, agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``agg_fn``, an aggregation by ``key`` whose buffers are wider than the input rows.

    Non-heavy keys have few rows per task, so partial aggregation would enlarge the shuffle. Their
    rows are shuffled once, unaggregated. Only heavy keys use map-side partial aggregation.
    """
    heavy_keys = broadcast(find_heavy_keys(df.groupBy(key).count(), [key]))
    is_heavy = struct(key) == col("_heavy_key")
    non_heavy_rows = df.join(heavy_keys, is_heavy, "anti").repartition(key)
    return agg_fn(non_heavy_rows).union(agg_fn(df.join(heavy_keys, is_heavy, "semi")))


def sample_shares(staged: StagedResult) -> DataFrame:
    """Sample about ``SAMPLED_PER_SHARE`` rows per share, regardless of data volume."""
    sample_size = SAMPLED_PER_SHARE * share_count(staged.frame.sparkSession)
    return staged.frame.sample(sample_size / max(sample_size, staged.row_count), seed=0)
