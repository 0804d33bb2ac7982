"""Market segmentation by clustering on price, rating and demand instead of fixed price bands."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    get,
    lit,
    log,
    log1p,
    sqrt,
    stddev_pop,
    struct,
)

from shelfscope.models.features import MAX_STEPS, warn_if_not_converged
from shelfscope.sources.scratch import checkpoint_eagerly

_AXES = ("x", "y", "z")

# K-means has converged when no centroid moves by more than this, in standard deviations.
_TOLERANCE = 1e-3


def _assign_clusters(points: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Fit k-means on the distinct points, weighted by count, and add each point's ``cluster``."""
    features = array_to_vector(array(*_AXES))
    distinct_points = checkpoint_eagerly(points.groupBy(*_AXES).count())
    # KMeans fails if it finds fewer than k initial centroids. Each init step adds at least one.
    k = min(num_clusters, distinct_points.count())
    estimator = KMeans(
        k=k,
        initSteps=k,
        seed=seed,
        maxIter=MAX_STEPS,
        tol=_TOLERANCE,
        weightCol="count",
    )
    model = estimator.fit(distinct_points.withColumn("features", features))
    warn_if_not_converged("The clustering", model.summary.numIter)
    return model.setPredictionCol("cluster").transform(
        points.withColumn("features", features)
    )


def _with_cluster_rank_and_distance(clustered: DataFrame) -> DataFrame:
    """Rank the clusters by mean price and compute each point's distance to its centroid."""
    means = [avg(name).alias(name) for name in ("price", *_AXES)]
    centroids = sorted(
        clustered.groupBy("cluster").agg(*means).collect(), key=lambda row: row[1:]
    )
    labels = lit([centroid.cluster for centroid in centroids])
    rank = array_position(labels, col("cluster")).cast("int")
    deltas = [
        col(axis)
        - get(lit([centroid[axis] for centroid in centroids]), col("cluster_no") - 1)
        for axis in _AXES
    ]
    distance = sqrt(sum(delta * delta for delta in deltas)).alias("distance")
    return clustered.withColumn("cluster_no", rank).select(
        "listing_id", "cluster_no", distance
    )


def cluster_listings(
    enriched: DataFrame, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster the priced, rated listings by standardised log price, rating and log sales.

    ``cluster_no`` increases with the cluster's mean price, and ``distance`` is a listing's
    Euclidean distance to its centroid. If all listings have the same features, they form one
    cluster.
    """
    listings = enriched.filter((col("price") > 0) & (col("rating") > 0))
    features = [log("price"), col("rating"), log1p("sales_estimate")]
    statistics = [struct(avg(feature), stddev_pop(feature)) for feature in features]
    moments = listings.agg(*statistics).first()
    if not any(stddev for _, stddev in moments):
        return listings.select("listing_id").withColumns(
            {"cluster_no": lit(1), "distance": lit(0.0)}
        )

    standardised = {
        axis: (feature - mean) / stddev if stddev else lit(0.0)
        for axis, feature, (mean, stddev) in zip(_AXES, features, moments, strict=True)
    }
    return _with_cluster_rank_and_distance(
        _assign_clusters(listings.withColumns(standardised), num_clusters, seed)
    )
