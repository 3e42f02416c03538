"""Compare cities by climate using nearest-neighbour search and k-means clustering."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit

from landfall.operators.joins import skew_safe_join
from landfall.operators.kmeans import k_means
from landfall.operators.neighbours import nearest_neighbours
from landfall.plans.places.tags import load_city_tags, deduplicate_city_tags
from landfall.plans.places.weather import CLIMATE_MEASURES
from landfall.runtime.scratch import materialize
from landfall.settings import SNAPSHOT_DATE
from landfall.sources.lake import Dataset, Lake

ZONE_CENTROIDS = Dataset("models/climate_zones/centres")
ZONE_SCALING = Dataset("models/climate_zones/scaling")


@dataclass(frozen=True)
class ClimateFeatures:
    """Standardised climate features and their scaling parameters.

    `points` holds each city's `id` and feature `vector`. `scaling` holds each measure's mean and standard deviation.
    """

    points: DataFrame
    scaling: DataFrame


def standardise(tags: DataFrame) -> ClimateFeatures:
    """Convert climate measures to z-scores so they are weighted equally, dropping cities with missing measures."""
    cities = materialize(
        deduplicate_city_tags(tags).select("city_id", *CLIMATE_MEASURES).dropna()
    )
    scaling = (
        cities.unpivot([], list(CLIMATE_MEASURES), "measure", "value")
        .groupBy("measure")
        .agg(expr("avg(value) AS mean"), expr("stddev_pop(value) AS deviation"))
    )
    z_scores = {
        row.measure: (col(row.measure) - row.mean) / row.deviation
        for row in scaling.collect()
        if row.deviation
    }
    vector = array(*(z_scores.get(measure, lit(0.0)) for measure in CLIMATE_MEASURES))
    return ClimateFeatures(
        cities.select(col("city_id").alias("id"), vector.alias("vector")), scaling
    )


def similar_climate_cities(
    spark: SparkSession, source: str, *, count: int = 5
) -> DataFrame:
    """Find the `count` cities with the most similar climate to each city."""
    neighbours = nearest_neighbours(
        standardise(load_city_tags(spark, source)).points, count
    )
    return neighbours.toDF("city_id", "place", "similar_city_id", "distance")


def compute_zone_centroids(assignments: DataFrame) -> DataFrame:
    """Compute the centroid and city count of each zone."""
    means_sql = ", ".join(
        f"avg(vector[{axis}])" for axis in range(len(CLIMATE_MEASURES))
    )
    return assignments.groupBy("zone").agg(
        expr(f"array({means_sql}) AS centre"), expr("count(*) AS city_count")
    )


def climate_zones(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    snapshot_date: date = SNAPSHOT_DATE,
    zones: int = 8,
) -> DataFrame:
    """Cluster cities into climate zones as an alternative to fixed tag scales, and store the centroids and scaling."""
    lake = Lake(spark, output)
    features = standardise(load_city_tags(spark, source))
    assignments = k_means(features.points, zones).withColumnRenamed("cluster", "zone")
    lake.write_all(
        {
            ZONE_CENTROIDS: compute_zone_centroids(assignments),
            ZONE_SCALING: features.scaling,
        },
        snapshot_date,
    )

    squared_distance_sql = " + ".join(
        f"pow(vector[{axis}] - centre[{axis}], 2)"
        for axis in range(len(CLIMATE_MEASURES))
    )
    with_centroids = skew_safe_join(
        assignments, lake.read(ZONE_CENTROIDS, snapshot_date), ["zone"]
    )
    return with_centroids.selectExpr(
        "id AS city_id", "zone", f"sqrt({squared_distance_sql}) AS distance"
    )
