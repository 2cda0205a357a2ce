"""Unsupervised clustering of fields by growing-season profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdance.learning.models import SEED, with_features
from verdance.learning.profiles import MONTHS_PER_YEAR
from verdance.scaling.staging import materialize, materialize_and_measure
from verdance.sources.tables import write_table


def cluster_seasons(
    profiles: DataFrame, output_dir: str, n_clusters: int = 8, min_months: int = 6
) -> DataFrame:
    """Return the k-means ``cluster_id`` and centroid ``distance`` of fields with at least ``min_months`` observed.

    Writes each cluster's mean profile to the ``clusters`` table in ``output_dir``.
    """
    eligible = profiles.filter(F.col("n_months") >= min_months).withColumnRenamed(
        "profile", "inputs"
    )
    fields, metrics = materialize_and_measure(
        eligible, any_differ=F.min("inputs") != F.max("inputs")
    )
    if metrics["any_differ"]:
        model = KMeans(
            k=n_clusters, maxIter=40, predictionCol="cluster_id", seed=SEED
        ).fit(with_features(fields))
        assigned = materialize(model.transform(with_features(fields)).drop("features"))
    else:
        assigned = fields.withColumn("cluster_id", F.lit(0))
    mean_profile = F.array(
        *(F.avg(F.col("inputs")[month]) for month in range(MONTHS_PER_YEAR))
    )
    clusters = assigned.groupBy("cluster_id").agg(
        F.count("*").alias("n_fields"), mean_profile.alias("mean_profile")
    )
    # Safe to broadcast: the table has at most n_clusters rows.
    clusters = F.broadcast(write_table(clusters, f"{output_dir}/clusters"))
    squared_diffs = F.zip_with(
        "inputs", "mean_profile", lambda value, mean: (value - mean) ** 2
    )
    distance = F.sqrt(
        F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    ).alias("distance")
    return assigned.join(clusters, "cluster_id").select(
        "field_id", "n_months", "cluster_id", distance
    )
