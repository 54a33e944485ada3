"""Clustering of similar rooms that could share a model."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, lit, xxhash64

from airtally.functions.topics import CAMERA, CO2
from airtally.models.scaling import apply_scaling, fit_scaling
from airtally.reports.usage import reading_of_type
from airtally.session import task_count
from airtally.sources.scratch import staged

CLUSTERS = 4

_FEATURES = ("m3", "mean_co2", "mean_people")
_SCALED_FEATURES = tuple(f"scaled_{name}" for name in _FEATURES)
_MAX_ITERATIONS = 10_000
_MAX_ATTEMPTS = 20


def cluster_rooms(
    readings: DataFrame, rooms: DataFrame, num_clusters: int = CLUSTERS
) -> DataFrame:
    """Run k-means to convergence on each room's standardised volume, mean CO2 and mean head count.

    Clusters are numbered in order of their lowest `room_id`. Fewer than `num_clusters` are returned
    only if there are fewer distinct feature vectors.
    """
    means = readings.groupBy("room_id").agg(
        avg(reading_of_type(CO2)).alias("mean_co2"),
        avg(reading_of_type(CAMERA)).alias("mean_people"),
    )
    profiles = staged(
        rooms.join(means, "room_id").select("room_id", *_FEATURES).dropna()
    )
    features = profiles.withColumns(dict(zip(_SCALED_FEATURES, map(col, _FEATURES))))
    features = apply_scaling(features, fit_scaling(features, _SCALED_FEATURES))
    if (
        features.select(*_SCALED_FEATURES).distinct().limit(num_clusters + 1).count()
        <= num_clusters
    ):
        clustered = features.withColumn("group", xxhash64(*_SCALED_FEATURES))
        return _renumber_clusters(clustered, _order_by_min_room_id(clustered))

    features = VectorAssembler(
        inputCols=_SCALED_FEATURES, outputCol="features"
    ).transform(features)
    # Initial centroids are sampled by row position, so reproducibility needs fixed partitioning and order.
    training = features.repartition(
        task_count(rooms.sparkSession), "room_id"
    ).sortWithinPartitions("room_id")
    for attempt in range(_MAX_ATTEMPTS):
        kmeans = KMeans(
            k=num_clusters, predictionCol="group", maxIter=_MAX_ITERATIONS, tol=1e-9
        )
        clustered = (
            kmeans.setSeed(attempt)
            .setInitSteps(2 + attempt)
            .fit(training)
            .transform(features)
        )
        cluster_ids = _order_by_min_room_id(clustered)
        if len(cluster_ids) == num_clusters:
            return _renumber_clusters(clustered, cluster_ids)
    raise RuntimeError(
        f"K-means left a cluster empty in all of {_MAX_ATTEMPTS} attempts."
    )


def _order_by_min_room_id(clustered: DataFrame) -> list[int]:
    min_room_ids = dict(clustered.groupBy("group").agg(F.min("room_id")).collect())
    return sorted(min_room_ids, key=min_room_ids.get)


def _renumber_clusters(clustered: DataFrame, cluster_ids: list[int]) -> DataFrame:
    position = array_position(
        lit(cluster_ids).cast("array<bigint>"), col("group").cast("long")
    )
    return clustered.select(
        "room_id", *_FEATURES, (position - 1).cast("int").alias("cluster")
    )
