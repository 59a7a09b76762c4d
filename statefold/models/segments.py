"""Behavioural segmentation of consumers for campaign targeting."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, col, count_if, lit, log1p

from statefold.functions.status import STATUSES, status_from_reason
from statefold.functions.values import alias_columns, build_struct
from statefold.staging import StagedResult, stage

_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 0.005


def behaviour_segments(
    events: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each consumer's event counts by status and k-means ``segment`` (0 is least active).

    Counts are log-scaled so that a few high-volume accounts do not dominate the clusters.
    Most consumers share the same small counts, so the model is fitted to distinct feature
    vectors weighted by consumer count. This avoids scanning every id on each iteration.
    """
    status = status_from_reason(col("reason"))
    count_exprs = {f"{name}_count": count_if(status == name) for name in STATUSES}
    count_exprs["other_count"] = count_if(status.isNull())
    counts = stage(
        events.where("id IS NOT NULL").groupBy("id").agg(*alias_columns(count_exprs))
    )
    if not counts.row_count:
        return counts.frame.withColumn("segment", lit(0))

    features = [log1p(name) for name in count_exprs]
    distinct_points = counts.frame.groupBy(*count_exprs).count().orderBy(*count_exprs)
    weighted_points = stage(
        distinct_points.select(array(*features).alias("point"), "count")
    )
    centroids = sorted(_fit_centroids(weighted_points, num_segments, seed), key=sum)
    return counts.frame.withColumn("segment", _nearest_centroid(features, centroids))


def _fit_centroids(
    weighted_points: StagedResult, num_segments: int, seed: int
) -> list[list[float]]:
    if weighted_points.row_count <= num_segments:
        return [row.point for row in weighted_points.frame.collect()]
    model = KMeans(
        k=num_segments,
        weightCol="count",
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
    ).fit(weighted_points.frame.withColumn("features", array_to_vector("point")))
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _nearest_centroid(features: list[Column], centroids: list[list[float]]) -> Column:
    distances = [
        build_struct(
            distance=sum((x - c) ** 2 for x, c in zip(features, centroid, strict=True)),
            index=index,
        )
        for index, centroid in enumerate(centroids)
    ]
    return array_min(array(*distances))["index"]
