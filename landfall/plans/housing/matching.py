"""Spatial matching of listings: duplicate detection and nearby events."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, floor

from landfall.functions.geo import parse_point
from landfall.operators.clusters import AmountSimilarity, cluster_by_proximity
from landfall.operators.joins import skew_safe_join
from landfall.operators.ranking import get_latest_feed_entries
from landfall.operators.spatial import CELLS_PER_SEARCH, anchor_distance_km, radius_join
from landfall.operators.surroundings import nearest_neighbour_join
from landfall.plans.housing.documents import (
    LISTING_KEY,
    get_latest_listings,
    listing_documents,
)
from landfall.plans.housing.feeds import FLAT_PARTNER, NESTED_PARTNER
from landfall.runtime.scratch import materialize, materialize_all
from landfall.runtime.sizing import guard_exploded_broadcast
from landfall.sources.tables import read_table

# Two listings are duplicates if they match on these columns, are close together and have similar rents.
SAME_HOME_COLUMNS = ("city_id", "kind_label", "currency")
SAME_HOME_KM = 0.025
SIMILAR_RENT = AmountSimilarity("rent", Fraction("1.05"))
WALKING_DISTANCE_KM = 0.5

_MATCH_INPUT_COLUMNS = (
    "housing_id",
    *SAME_HOME_COLUMNS,
    "latitude",
    "longitude",
    "rent",
)


def match_across_feeds(listings: DataFrame) -> DataFrame:
    """Return all pairs of likely duplicate listings between the nested and flat feeds.

    The join key includes both location and rent band, so few non-matching candidate pairs are compared.
    """
    banded = listings.withColumn(
        "band", floor(expr(SIMILAR_RENT.log_scale(unit=1.001)))
    )
    nested = banded.filter(col("partner") == NESTED_PARTNER).select(
        *_MATCH_INPUT_COLUMNS, "band"
    )
    flat = banded.filter(col("partner") == FLAT_PARTNER).selectExpr(
        *SAME_HOME_COLUMNS,
        "housing_id AS flat_id",
        "rent AS flat_rent",
        "latitude AS anchor_latitude",
        "longitude AS anchor_longitude",
        "explode(array(band - 1, band, band + 1)) AS band",
    )
    flat = guard_exploded_broadcast(flat, 3 * CELLS_PER_SEARCH)
    has_similar_rent = expr(SIMILAR_RENT.holds("rent", "flat_rent"))
    pairs = radius_join(
        nested,
        flat,
        SAME_HOME_KM,
        block=[*SAME_HOME_COLUMNS, "band"],
        condition=has_similar_rent,
    )
    return pairs.select(
        "city_id",
        col("housing_id").alias("nested_id"),
        "flat_id",
        (anchor_distance_km() * 1000).alias("distance_m"),
        expr("double(flat_rent - rent) AS price_gap"),
    )


def cross_feed_listing_matches(spark: SparkSession, source: str) -> DataFrame:
    """Find homes advertised by both housing partners, matching on location, kind and rent."""
    listings = get_latest_listings(listing_documents(spark, source))
    return match_across_feeds(
        materialize(listings.select("partner", *_MATCH_INPUT_COLUMNS))
    )


def cluster_duplicate_listings(listings: DataFrame) -> DataFrame:
    """Cluster duplicates transitively and return each listing with its cluster's size and cheapest listing ID."""
    clustered = cluster_by_proximity(
        listings.select(*_MATCH_INPUT_COLUMNS),
        SAME_HOME_KM,
        block=SAME_HOME_COLUMNS,
        amount=SIMILAR_RENT,
    )
    cluster_stats = clustered.groupBy("cluster").agg(
        expr("min_by(housing_id, struct(rent, housing_id)) AS shown_id"),
        expr("count(*) AS cluster_size"),
    )
    return skew_safe_join(
        clustered.select("cluster", *LISTING_KEY), cluster_stats, ["cluster"]
    ).drop("cluster")


def same_home_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster duplicate listings within and across both feeds, and select one per cluster to display."""
    return cluster_duplicate_listings(
        get_latest_listings(listing_documents(spark, source))
    )


def count_nearby_events(
    listings: DataFrame, catalog: DataFrame, km: float = WALKING_DISTANCE_KM
) -> DataFrame:
    """Count the ticketed events within `km` of each listing and find the nearest one."""
    events = get_latest_feed_entries(catalog, "event_id").withColumns(
        parse_point("coordinates")
    )
    listing_points, event_points = materialize_all(
        listings.select(*LISTING_KEY, "latitude", "longitude"),
        events.select("event_id", "latitude", "longitude"),
    )
    return nearest_neighbour_join(
        listing_points, event_points, "event_id", km, count=True
    ).selectExpr(
        *LISTING_KEY,
        "target_count AS event_count",
        "nearest_id AS nearest_event_id",
        "nearest_km",
    )


def events_near_listings(
    spark: SparkSession, source: str, *, km: float = WALKING_DISTANCE_KM
) -> DataFrame:
    """Count the ticketed events within walking distance of each listing."""
    listings = get_latest_listings(listing_documents(spark, source))
    return count_nearby_events(
        listings, read_table(spark, source, "ticketed_events"), km
    )
