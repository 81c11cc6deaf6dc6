"""Cluster line-days by their hourly activity profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, lit, sqrt, when

from linepulse.functions.columns import all_not_null
from linepulse.functions.instants import utc_date, utc_hour
from linepulse.operators.kpi import is_weighing
from linepulse.schemas import LINE_KEY
from linepulse.storage import materialize

_HOURS = range(24)


def build_activity_profiles(events: DataFrame, min_weighings: int = 20) -> DataFrame:
    """Compute ``profile``, the hourly share of weighings, for line-days with enough weighings."""
    hour, count = col("hour"), col("count")
    hourly_shares = [
        F.sum(when(hour == h, count).otherwise(0)) / F.sum(count) for h in _HOURS
    ]
    return (
        events.where(is_weighing())
        .where(all_not_null(*LINE_KEY))
        .groupBy(
            *LINE_KEY,
            utc_date("edge_ingest_time").alias("kpi_date"),
            utc_hour("edge_ingest_time").alias("hour"),
        )
        .count()
        .groupBy(*LINE_KEY, "kpi_date")
        .agg(F.sum(count).alias("weighings"), array(*hourly_shares).alias("profile"))
        .where(col("weighings") >= min_weighings)
    )


def cluster_line_days(
    events: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster activity profiles with k-means. A large centroid ``distance`` marks an outlier."""
    profiles = materialize(build_activity_profiles(events), "profiles")
    # Spark's k-means fails if initialization finds fewer than k distinct centroids.
    num_clusters = profiles.select("profile").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        clustered = profiles.withColumn("cluster_id", lit(0))
    else:
        vectors = profiles.withColumn("features", array_to_vector("profile"))
        kmeans = KMeans(
            k=num_clusters, initSteps=num_clusters, seed=seed, maxIter=100, tol=1e-6
        )
        clustered = (
            kmeans.setPredictionCol("cluster_id").fit(vectors).transform(vectors)
        )

    mean_profile = array(*(avg(col("profile")[h]) for h in _HOURS))
    centroids = clustered.groupBy("cluster_id").agg(mean_profile.alias("centre"))
    squared_diffs = [F.pow(col("profile")[h] - col("centre")[h], 2) for h in _HOURS]
    return clustered.join(broadcast(centroids), "cluster_id").select(
        *LINE_KEY,
        "kpi_date",
        "weighings",
        "cluster_id",
        sqrt(sum(squared_diffs)).alias("distance"),
    )
