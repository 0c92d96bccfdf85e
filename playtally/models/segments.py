"""Cluster users by their hour-of-day listening patterns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit

from playtally.functions.times import utc_hour
from playtally.operators.plays import dedup_plays, filter_not_null
from playtally.operators.skew import apply_per_user


def daily_profiles(history: DataFrame) -> DataFrame:
    """Return each user's distinct `plays` count and a `profile` vector of the fraction played in each UTC hour."""
    return apply_per_user(filter_not_null(history, "played_at"), _build_profiles)


def _build_profiles(history: DataFrame) -> DataFrame:
    plays = dedup_plays(history).withColumn("hour", utc_hour("played_at"))
    shares = (count_if(col("hour") == hour) / count("*") for hour in range(24))
    return plays.groupBy("user_id").agg(
        count("*").alias("plays"), array_to_vector(array(*shares)).alias("profile")
    )


def find_segments(
    profiles: DataFrame, num_segments: int = 4, num_inits: int = 2
) -> tuple[DataFrame, list[list[float]]]:
    """Assign each profile a `segment` using k-means, and return the result with the cluster centers.

    Users with very few plays can cause a poor local optimum, so the lowest-cost model of `num_inits` runs is kept.
    """
    distinct_profiles = profiles.select("profile").distinct().take(2)
    if len(distinct_profiles) < 2:
        return profiles.withColumn("segment", lit(0)), [
            profile.toArray().tolist() for (profile,) in distinct_profiles
        ]
    kmeans = KMeans(
        k=num_segments,
        featuresCol="profile",
        predictionCol="segment",
        maxIter=100,
        tol=1e-3,
    )
    models = [kmeans.setSeed(seed).fit(profiles) for seed in range(num_inits)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles), [
        center.tolist() for center in best_model.clusterCenters()
    ]
