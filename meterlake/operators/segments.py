"""Cluster households by normalised daily load shape, independent of total consumption."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.curves import hourly_curve, mean_curve, squared_distance, total
from meterlake.functions.energy import to_kwh, to_ticks
from meterlake.sources.scratch import materialize, materialize_with_metrics

DEFAULT_NUM_SEGMENTS = 5
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-6
# Shapes closer than this differ only by rounding error.
_SAME_SHAPE_TOLERANCE = 1e-12


def compute_load_shapes(readings: DataFrame) -> DataFrame:
    """Return each household's 24 hourly means, normalised to sum to 1.

    Households with a missing hour or no consumption are excluded.
    """
    hourly_means = readings.groupBy(
        "lcl_id", F.hour("reading_datetime").alias("hour")
    ).agg(to_kwh(F.sum(to_ticks("kwh")), per=F.count("*")).alias("kwh"))
    return (
        hourly_means.groupBy("lcl_id")
        .agg(hourly_curve("max", "kwh").alias("curve"))
        .withColumn("total", total("curve"))
        .filter(F.col("total") > 0)
        .select(
            "lcl_id",
            F.transform("curve", lambda kwh: kwh / F.col("total")).alias("shape"),
        )
    )


def cluster_load_shapes(
    shapes: DataFrame, num_segments: int = DEFAULT_NUM_SEGMENTS, seed: int = 1
) -> DataFrame:
    """Assign each shape a ``segment`` with k-means and add the ``distance`` to its centroid.

    No segment is left empty if there are at least ``num_segments`` distinct shapes.
    """
    shapes, metrics = materialize_with_metrics(
        shapes, differ=F.min("shape") != F.max("shape")
    )
    # Spark's k-means fails with fewer than two distinct points.
    if not metrics["differ"]:
        return _with_centroid_distance(shapes.withColumn("segment", F.lit(0)))
    features = shapes.withColumn("features", array_to_vector(F.col("shape")))
    kmeans = KMeans(
        predictionCol="segment", k=num_segments, maxIter=_MAX_ITERATIONS, seed=seed
    )
    model = kmeans.setTol(_CONVERGENCE_TOLERANCE).fit(features)
    assignments = _with_centroid_distance(model.transform(features))
    cluster_sizes = model.summary.clusterSizes
    for segment in range(num_segments):
        if segment >= len(cluster_sizes) or not cluster_sizes[segment]:
            assignments = _reseed_empty_segment(assignments, segment)
    return assignments


def compute_segment_centroids(assignments: DataFrame) -> DataFrame:
    """Return each segment's household count and centroid (``centre``), its mean load shape."""
    return assignments.groupBy("segment").agg(
        F.count("*").alias("household_count"), mean_curve("shape").alias("centre")
    )


def _with_centroid_distance(assignments: DataFrame) -> DataFrame:
    centroids = F.broadcast(compute_segment_centroids(assignments))
    distance = F.sqrt(squared_distance("shape", "centre")).alias("distance")
    with_centroids = assignments.join(centroids, "segment")
    return with_centroids.select("lcl_id", "shape", "segment", distance)


def _reseed_empty_segment(assignments: DataFrame, segment: int) -> DataFrame:
    """Reseed an empty segment with the shape farthest from its centroid.

    Shapes closer to that seed than to their own centroid are reassigned as well.
    """
    farthest = assignments.orderBy(F.desc("distance"), "lcl_id").first()
    if farthest.distance <= _SAME_SHAPE_TOLERANCE:
        return assignments
    is_closer = F.sqrt(squared_distance("shape", F.lit(farthest.shape))) < F.col(
        "distance"
    )
    reassigned = assignments.withColumn(
        "segment", F.when(is_closer, segment).otherwise(F.col("segment"))
    )
    return _with_centroid_distance(materialize(reassigned))
