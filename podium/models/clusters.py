"""Cluster countries by their medal distribution across disciplines using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    map_from_entries,
    max_by,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from podium.functions.measures import coalesce_zero
from podium.functions.medals import is_award
from podium.sources.scratch import materialize

# K-means samples per partition. Fixed partitioning makes the clusters depend only on the data and seed.
_TRAINING_PARTITIONS = 4


def medals_per_discipline(medals_df: DataFrame) -> DataFrame:
    return (
        medals_df.filter(is_award())
        .groupBy("country", "discipline_id")
        .agg(count("*").alias("medals"))
    )


def cluster_countries(medals_df: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Return each country's cluster and the squared distance from its profile to the cluster centroid."""
    medal_counts = materialize(medals_per_discipline(medals_df))
    if medal_counts.isEmpty():
        return medal_counts.select(
            "country", "medals", lit(0).alias("cluster_no"), lit(0.0).alias("distance")
        )
    profiles = (
        _build_country_profiles(medal_counts)
        .repartition(_TRAINING_PARTITIONS, "country")
        .sortWithinPartitions("country")
    )
    features_df = profiles.withColumn("features", array_to_vector(col("profile")))
    model = KMeans(k=clusters, seed=seed, predictionCol="cluster_no").fit(features_df)
    assignments = model.transform(features_df).drop("features")
    for cluster_no, size in enumerate(model.summary.clusterSizes):
        if not size:
            assignments = materialize(_fill_empty_cluster(assignments, cluster_no))
    return _compute_centroid_distances(assignments)


def _build_country_profiles(medal_counts: DataFrame) -> DataFrame:
    """Return one row per country with the fraction of its medals won in each discipline."""
    indexer = StringIndexer(
        inputCol="discipline_id", outputCol="axis", stringOrderType="alphabetAsc"
    ).fit(medal_counts)
    feature_indices = sequence(lit(0), lit(len(indexer.labels) - 1))
    medals_by_index = map_from_entries(
        collect_list(struct(col("axis").cast("int"), "medals"))
    )
    profile = transform(
        feature_indices, lambda i: coalesce_zero(col("by_axis")[i]) / col("medals")
    )
    return (
        indexer.transform(medal_counts)
        .groupBy("country")
        .agg(F.sum("medals").alias("medals"), medals_by_index.alias("by_axis"))
        .select("country", "medals", profile.alias("profile"))
    )


def _compute_centroid_distances(assignments: DataFrame) -> DataFrame:
    group_cols = ["country", "medals", "cluster_no"]
    deviation = col("fraction") - avg("fraction").over(
        Window.partitionBy("cluster_no", "axis")
    )
    return (
        assignments.select(*group_cols, posexplode("profile").alias("axis", "fraction"))
        .withColumn("offset", deviation)
        .groupBy(*group_cols)
        .agg(F.sum(F.pow("offset", 2)).alias("distance"))
    )


def _fill_empty_cluster(assignments: DataFrame, cluster_no: int) -> DataFrame:
    """Reassign the profile farthest from its centroid to the empty cluster ``cluster_no``.

    Only clusters with more than one distinct profile are considered.
    """
    splittable_clusters = (
        assignments.groupBy("cluster_no")
        .agg(count_distinct("profile").alias("profiles"))
        .filter("profiles > 1")
    )
    farthest_profile = (
        assignments.join(splittable_clusters, "cluster_no", "left_semi")
        .join(
            _compute_centroid_distances(assignments).select("country", "distance"),
            "country",
        )
        .agg(max_by("profile", struct(F.round("distance", 12), "country")))
    )
    updated_cluster = when(
        col("profile") == farthest_profile.scalar(), cluster_no
    ).otherwise(col("cluster_no"))
    return assignments.withColumn("cluster_no", updated_cluster)
