"""Cluster swimmers into training groups by their relative strength in each stroke."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleturn.scratch import materialise
from tumbleturn.sources.releases import create_overwrite_draft
from tumbleturn.views.results import v_race_results, filter_valid_swims

PROFILE_STROKES = ("freestyle", "backstroke", "breaststroke", "butterfly")

# Clip profile values to +/- this limit so that a mistyped time cannot form its own cluster.
_PROFILE_LIMIT = 0.3

# Maximum k-means runs. A new seed is tried while more than half the variance is unexplained.
_MAX_STARTS = 5


def build_stroke_profiles(results: DataFrame) -> DataFrame:
    """Return mean-centred, clipped best log times for swimmers who swam all four strokes."""
    stroke = F.col("stroke_type")
    time = F.col("time_seconds")
    best_log_times = (
        F.log(F.min(F.when(stroke == name, time))).alias(name)
        for name in PROFILE_STROKES
    )
    swimmers = (
        filter_valid_swims(results).groupBy("swimmer_id").agg(*best_log_times).dropna()
    )
    mean = F.expr(" + ".join(PROFILE_STROKES)) / len(PROFILE_STROKES)
    limit = F.lit(_PROFILE_LIMIT)
    return swimmers.withColumns(
        {
            name: F.greatest(-limit, F.least(limit, F.col(name) - mean))
            for name in PROFILE_STROKES
        }
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster the profiles with k-means and add a zero-based ``cluster_id``."""
    profiles = materialise(profiles)
    # K-means fails if k exceeds the number of distinct points.
    num_clusters = (
        profiles.select(*PROFILE_STROKES).distinct().limit(num_clusters).count()
    )
    if num_clusters < 2:
        return profiles.withColumn("cluster_id", F.lit(0))

    variance_sql = " + ".join(f"var_pop({name})" for name in PROFILE_STROKES)
    total_sum_of_squares = profiles.selectExpr(f"count(*) * ({variance_sql})").first()[
        0
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*PROFILE_STROKES))
    )
    kmeans = KMeans(
        k=num_clusters, initSteps=num_clusters, tol=1e-3, predictionCol="cluster_id"
    )
    models: list[KMeansModel] = []
    for seed in range(_MAX_STARTS):
        models.append(kmeans.setSeed(seed).fit(features_df))
        if models[-1].summary.trainingCost <= total_sum_of_squares / 2:
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def stroke_profile_clusters(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster swimmers into four training groups and publish ``members`` and ``clusters``."""
    draft = create_overwrite_draft(spark, out_dir)
    profiles = build_stroke_profiles(v_race_results(spark, tables_dir))
    members = draft.write("members", cluster_profiles(profiles))
    means = (F.avg(name).alias(name) for name in PROFILE_STROKES)
    clusters = members.groupBy("cluster_id").agg(F.count("*").alias("swimmers"), *means)
    draft.write("clusters", clusters)
    draft.publish()
    return members
