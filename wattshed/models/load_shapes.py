"""K-means clustering of daily load shapes across all regions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.clock import HOURS_PER_DAY, utc_date
from wattshed.functions.numbers import safe_divide
from wattshed.session import cached, settled

DEFAULT_CLUSTER_COUNT = 4

# Maximum number of seeds to try when k-means produces an empty cluster.
_NUM_RESTARTS = 10


def compute_daily_shapes(load_df: DataFrame) -> DataFrame:
    """Normalise each complete day's 24 loads by their mean, so regions of any size are comparable.

    ``load_df`` has one row per region and whole hour, so each collected list has at most 24 items.
    """
    daily_df = load_df.groupBy("region", utc_date().alias("day_utc")).agg(
        safe_divide(F.sum("total_load_mwh"), F.count("*")).alias("mean_load_mwh"),
        F.sort_array(F.collect_list(F.struct("timestamp_utc", "total_load_mwh"))).alias(
            "hours"
        ),
    )
    shape = F.expr("transform(hours, hour -> hour.total_load_mwh / mean_load_mwh)")
    return (
        daily_df.filter(F.size("hours") == HOURS_PER_DAY)
        .withColumn("shape", shape)
        .drop("hours")
    )


def cluster_shapes(
    shapes_df: DataFrame, model_path: str, max_clusters: int = DEFAULT_CLUSTER_COUNT
) -> DataFrame:
    """Assign each day a ``cluster_id`` and ``distance`` to its centroid, and save the centroids.

    The shapes are materialised first, so that neither an iteration nor a lost executor triggers
    recomputation from the raw readings.
    """
    spark = shapes_df.sparkSession
    materialised_df = settled(shapes_df)
    clustered_df = _assign_clusters(materialised_df, max_clusters)

    centroid = F.array(
        *(F.expr(f"avg(shape[{hour}])") for hour in range(HOURS_PER_DAY))
    )
    centroids = clustered_df.groupBy("cluster_id").agg(
        centroid.alias("centre"), F.count("*").alias("days")
    )
    centroids.write.parquet(f"{model_path}/centres")
    # Safe to broadcast: at most ``max_clusters`` rows, regardless of input size.
    saved_centroids = F.broadcast(
        spark.read.schema(centroids.schema).parquet(f"{model_path}/centres")
    )

    squared_diffs = (
        "zip_with(shape, centre, (own, typical) -> (own - typical) * (own - typical))"
    )
    return clustered_df.join(saved_centroids, "cluster_id").selectExpr(
        "region",
        "day_utc",
        "mean_load_mwh",
        "cluster_id",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance",
    )


def _assign_clusters(shapes_df: DataFrame, max_clusters: int) -> DataFrame:
    """Fit k-means and add a ``cluster_id`` to each day.

    Initialisation is random because distance-based seeding would waste clusters on outlier days.
    Identical shapes are deduplicated into one weighted point so the initial centroids are distinct.
    """
    features = array_to_vector("shape").alias("features")
    with cached(shapes_df.groupBy("shape").count().select(features, "count")) as points:
        k = min(max_clusters, points.count())
        if k < 2:
            return shapes_df.withColumn("cluster_id", F.lit(0))
        kmeans = KMeans(
            k=k,
            initMode="random",
            maxIter=100,
            weightCol="count",
            predictionCol="cluster_id",
        )
        for seed in range(_NUM_RESTARTS):
            model = kmeans.setSeed(seed).fit(points)
            if all(model.summary.clusterSizes):
                break
        else:
            raise RuntimeError(
                f"k-means left one of {k} clusters empty in each of {_NUM_RESTARTS} starts"
            )
    return model.transform(shapes_df.select("*", features)).drop("features")
