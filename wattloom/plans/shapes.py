"""Clustering of facilities by daily power profile, independent of their fuel label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, size

from wattloom.functions import times
from wattloom.functions.columns import alias_columns
from wattloom.jobs import job
from wattloom.operators.kmeans import fit_k_means
from wattloom.plans.readings import first_readings
from wattloom.session import pin, create_literal_df
from wattloom.sources.inputs import Inputs
from wattloom.sources.store import Store

MIN_SCALE_MW = 1e-6


def daily_profiles(readings: DataFrame) -> DataFrame:
    """Compute a normalised hourly mean power profile for each facility with data in all 24 local hours.

    Each profile is divided by ``scale_mw``, the facility's largest absolute hourly mean.
    """
    return (
        first_readings(readings)
        .filter("power_mw IS NOT NULL")
        .groupBy("facility_code", times.local_hour("interval_ts").alias("hour"))
        .agg(avg("power_mw").alias("mw"))
        .groupBy("facility_code")
        .agg(
            *alias_columns(
                means=expr("sort_array(collect_list(struct(hour, mw))).mw"),
                scale_mw=F.max(F.abs("mw")),
            )
        )
        .filter((size("means") == 24) & (col("scale_mw") > MIN_SCALE_MW))
        .selectExpr(
            "facility_code",
            "scale_mw",
            "transform(means, mw -> mw / scale_mw) AS profile",
        )
    )


@job
def daily_shape_clusters(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clusters: int = 4,
    misplaced_share: float = 0.005,
) -> DataFrame:
    """Cluster daily profiles to separate baseload, peaking, solar and storage behaviour, and write the centroids.

    K-means converges when at most ``misplaced_share`` of the facilities are closer to another centroid
    than to their assigned one.
    """
    profiles = pin(daily_profiles(Inputs(spark, source).readings()))
    assignments, fitted_clusters = fit_k_means(
        profiles, "facility_code", "profile", clusters, misplaced_share
    )
    centroid_rows = [
        (cluster_id, *cluster) for cluster_id, cluster in enumerate(fitted_clusters)
    ]
    Store(spark, target)["daily_shape_centres"].replace(
        create_literal_df(
            spark, centroid_rows, "cluster_id int, centre array<double>, n_members long"
        )
    )
    return assignments.drop("profile")
