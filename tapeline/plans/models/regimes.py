"""K-means clustering of every symbol's trading hours into regimes, from low to high volatility."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.times import HOUR
from tapeline.operators.bars import group_by_bucket
from tapeline.operators.filters import filter_valid_trades
from tapeline.scratch import materialize

REGIMES = 4

# Minimum fraction of hours that must be closer to their own cluster's mean than to any other.
CONVERGENCE_THRESHOLD = 0.99

_BASIS_POINTS = 10_000
_SEED = 1

# The ratio of two extreme prices can overflow, so it is capped at this value for clustering.
_MAX_RANGE = 1e300

Centroid = tuple[float, float]


def hourly_regimes(trades: DataFrame, regimes: int = REGIMES) -> DataFrame:
    """Assign a ``regime`` to each symbol's traded hours, numbered from the narrowest price range to the widest.

    ``activity`` is the hour's trade count relative to the symbol's mean, and ``range_ratio`` is its
    high divided by its low. Both are log-transformed and scaled to unit standard deviation for clustering.
    """
    hourly_bars = group_by_bucket(filter_valid_trades(trades), HOUR, "hour_start").agg(
        F.count("*").alias("trade_count"),
        (F.max("price") / F.min("price")).alias("range_ratio"),
    )
    hourly_bars = materialize(hourly_bars, "hours")
    mean_counts = hourly_bars.groupBy("symbol").agg(
        F.avg("trade_count").alias("usual_count")
    )
    features = hourly_bars.join(mean_counts, "symbol").select(
        "symbol",
        "hour_start",
        (F.col("trade_count") / F.col("usual_count")).alias("activity"),
        "range_ratio",
    )
    range_bps = _BASIS_POINTS * (F.least("range_ratio", F.lit(_MAX_RANGE)) - 1)
    scaled = _with_scaled_features(features, x=F.ln("activity"), y=F.log1p(range_bps))
    centroids = _fit_centroids(
        materialize(scaled.groupBy("x", "y").count(), "points"), regimes
    )
    return scaled.select(
        *features.columns, _nearest_centroid_index(centroids).alias("regime")
    )


def _with_scaled_features(df: DataFrame, **features: Column) -> DataFrame:
    """Add the feature columns, scaled to unit standard deviation. Constant features become 0."""
    stddevs = df.agg(
        *(
            F.when(F.min(value) < F.max(value), F.stddev(value)).alias(name)
            for name, value in features.items()
        )
    ).first()
    return df.withColumns(
        {
            name: value / stddevs[name] if stddevs[name] else F.lit(0.0)
            for name, value in features.items()
        }
    )


def _fit_centroids(points: DataFrame, num_clusters: int) -> list[Centroid]:
    """Fit centroids to distinct points weighted by ``count``, and order them by their cluster's mean ``y``."""
    first_points = points.take(num_clusters + 1)
    if len(first_points) <= num_clusters:
        return [
            (point.x, point.y)
            for point in sorted(first_points, key=lambda point: (point.y, point.x))
        ]
    vectors = points.withColumn("features", array_to_vector(F.array("x", "y")))
    model = KMeans(k=num_clusters, weightCol="count", tol=0.02, seed=_SEED).fit(vectors)
    return refine_centroids(
        points,
        [tuple(centroid.tolist()) for centroid in model.clusterCenters()],
        num_clusters,
    )


def refine_centroids(
    points: DataFrame, centroids: list[Centroid], num_clusters: int
) -> list[Centroid]:
    """Iterate k-means until there are ``num_clusters`` non-empty clusters and almost all assignments are stable.

    MLlib guarantees neither. An empty cluster is reseeded with the point farthest from its nearest centroid.
    """
    while True:
        assignments = points.withColumn("side", _nearest_centroid_index(centroids))
        means = (
            assignments.groupBy("side")
            .agg(
                _weighted_mean(F.col("x")).alias("x"),
                _weighted_mean(F.col("y")).alias("y"),
            )
            .collect()
        )
        new_centroids = [(mean.x, mean.y) for mean in sorted(means)]
        if len(new_centroids) < num_clusters:
            farthest = points.orderBy(
                F.array_min(_squared_distances(new_centroids)).desc(), "x", "y"
            ).first()
            new_centroids.append((farthest.x, farthest.y))
        elif (
            assignments.agg(
                _weighted_mean(
                    (F.col("side") == _nearest_centroid_index(new_centroids)).cast(
                        "int"
                    )
                )
            ).first()[0]
            >= CONVERGENCE_THRESHOLD
        ):
            return [
                centroids[mean.side]
                for mean in sorted(means, key=lambda mean: (mean.y, mean.x))
            ]
        centroids = new_centroids


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col("count")) / F.sum("count")


def _squared_distances(centroids: list[Centroid]) -> Column:
    return F.array(
        *((F.col("x") - x) ** 2 + (F.col("y") - y) ** 2 for x, y in centroids)
    ).cast("array<double>")


def _nearest_centroid_index(centroids: list[Centroid]) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
