"""Build the master city list, excluding satellite cities of big cities."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from landfall.functions.geo import has_valid_coordinates
from landfall.operators.clusters import cluster_by_proximity
from landfall.operators.joins import enrich, skew_safe_join
from landfall.operators.ranking import get_latest_records, top_n
from landfall.operators.spatial import radius_join
from landfall.settings import (
    BIG_CITY_POPULATION,
    SATELLITE_RADIUS_KM,
    SNAPSHOT_DATE,
    SPAIN,
    Market,
)
from landfall.sources.lake import Dataset, Lake
from landfall.sources.tables import read_table

CITY_MASTER = Dataset("city_master", "csv")
NEAR_CITIES = Dataset("near_cities", "csv")

_CITY_COLUMNS = (
    "city_id",
    "name",
    "population",
    "latitude",
    "longitude",
    "country_2_code",
    "country_3_code",
    "division_geonameid",
)


def deduplicate_cities(city_details: DataFrame) -> DataFrame:
    """Return the latest gazetteer record for each city."""
    cities = get_latest_records(
        city_details, ["geonameid"], ["row_no"]
    ).withColumnRenamed("geonameid", "city_id")
    return cities.selectExpr(*_CITY_COLUMNS)


def with_continent(cities: DataFrame, countries: DataFrame) -> DataFrame:
    continents = countries.groupBy("country_3_code").agg(
        expr("max(continent_name) AS continent_name")
    )
    extra_columns = [name for name in cities.columns if name not in _CITY_COLUMNS]
    return enrich(cities, continents, ["country_3_code"]).selectExpr(
        *_CITY_COLUMNS, "continent_name", *extra_columns
    )


def _select_big_cities(cities: DataFrame, threshold: int) -> DataFrame:
    big_cities = cities.filter(col("population") > threshold)
    return big_cities.selectExpr(
        "city_id AS big_city_id",
        "latitude AS anchor_latitude",
        "longitude AS anchor_longitude",
    )


def _get_big_city_centres(cities: DataFrame, threshold: int) -> DataFrame:
    return _select_big_cities(cities, threshold).drop("big_city_id").distinct()


def drop_satellite_cities(
    cities: DataFrame,
    threshold: int = BIG_CITY_POPULATION,
    km: float = SATELLITE_RADIUS_KM,
) -> DataFrame:
    """Drop cities with a population below `threshold` that are within `km` of a city above it."""
    centres = _get_big_city_centres(cities, threshold)
    return radius_join(
        cities, centres, km, "left_anti", condition=col("population") < threshold
    )


def filter_near_big_cities(
    cities: DataFrame,
    threshold: int = BIG_CITY_POPULATION,
    km: float = SATELLITE_RADIUS_KM,
) -> DataFrame:
    """Return cities within `km` of a big city, with all matching big city ids. Big cities match themselves."""
    # Cities with identical coordinates have the same matches, so compute the list once per coordinate pair.
    coordinate_columns = ["latitude", "longitude"]
    pairs = radius_join(
        cities.select(coordinate_columns).distinct(),
        _select_big_cities(cities, threshold),
        km,
    )
    nearby_big_cities = pairs.groupBy(coordinate_columns).agg(
        expr("sort_array(collect_list(big_city_id)) AS big_city_ids")
    )
    return skew_safe_join(cities, nearby_big_cities, coordinate_columns)


def load_master_cities(
    spark: SparkSession,
    source: str,
    snapshot_date: date | None = None,
    threshold: int = BIG_CITY_POPULATION,
    km: float = SATELLITE_RADIUS_KM,
) -> DataFrame:
    """Build the master city list from the raw tables without writing it."""
    cities = drop_satellite_cities(
        deduplicate_cities(read_table(spark, source, "city_details", snapshot_date)),
        threshold,
        km,
    )
    return with_continent(
        cities, read_table(spark, source, "country_details", snapshot_date)
    )


def filter_market_cities(cities: DataFrame, market: Market) -> DataFrame:
    """Filter cities to the market's country."""
    return cities.filter(col("country_3_code") == market.alpha_3)


def load_market_cities(
    lake: Lake, source: str, market: Market, places_date: date | None = None
) -> DataFrame:
    """Load the market's master cities from the `places_date` snapshot if given, otherwise from the raw tables."""
    cities = (
        lake.read(CITY_MASTER, places_date)
        if places_date
        else load_master_cities(lake.spark, source)
    )
    return filter_market_cities(cities, market)


def city_master(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    snapshot_date: date = SNAPSHOT_DATE,
    threshold: int = BIG_CITY_POPULATION,
    km: float = SATELLITE_RADIUS_KM,
) -> DataFrame:
    """Write one row per city with its continent, excluding satellite cities."""
    cities = load_master_cities(spark, source, snapshot_date, threshold, km)
    return Lake(spark, output).store(CITY_MASTER, cities, snapshot_date)


def near_cities(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    snapshot_date: date = SNAPSHOT_DATE,
    threshold: int = BIG_CITY_POPULATION,
    km: float = SATELLITE_RADIUS_KM,
) -> DataFrame:
    """Write all cities near a big city, to audit what the master list excludes and why."""
    nearby_cities = filter_near_big_cities(
        deduplicate_cities(read_table(spark, source, "city_details", snapshot_date)),
        threshold,
        km,
    )
    nearby_cities = with_continent(
        nearby_cities, read_table(spark, source, "country_details", snapshot_date)
    )
    return Lake(spark, output).store(NEAR_CITIES, nearby_cities, snapshot_date)


def preview_near_cities(
    spark: SparkSession, source: str, *, country: str = SPAIN.alpha_3, rows: int = 100
) -> DataFrame:
    """Return a country's most populous cities near a big city, to spot-check the satellite rule."""
    cities = deduplicate_cities(read_table(spark, source, "city_details"))
    country_cities = cities.filter(col("country_3_code") == country)
    nearby_cities = radius_join(
        country_cities,
        _get_big_city_centres(cities, BIG_CITY_POPULATION),
        SATELLITE_RADIUS_KM,
        "left_semi",
    )
    largest_cities = nearby_cities.orderBy(desc("population"), "city_id").limit(rows)
    ranked = top_n(
        largest_cities, ["country_3_code"], ["population DESC", "city_id"], rows
    )
    return ranked.select("place", "city_id", "name", "population")


def group_metro_areas(cities: DataFrame, km: float) -> DataFrame:
    """Cluster cities into connected components by proximity, using the most populous city's id as `metro_id`."""
    clustered = cluster_by_proximity(
        cities.select("city_id", "population", "latitude", "longitude"), km
    )
    metro_stats = clustered.groupBy("cluster").agg(
        expr("min_by(city_id, struct(-population, city_id)) AS metro_id"),
        expr("count(*) AS city_count"),
        expr("sum(population) AS metro_population"),
    )
    return skew_safe_join(
        clustered.select("cluster", "city_id"), metro_stats, ["cluster"]
    ).drop("cluster")


def metro_areas(
    spark: SparkSession,
    source: str,
    *,
    min_population: int = 100_000,
    km: float = SATELLITE_RADIUS_KM,
) -> DataFrame:
    """Group cities of at least `min_population` into metro areas by transitive proximity, with no hop limit."""
    cities = deduplicate_cities(read_table(spark, source, "city_details"))
    return group_metro_areas(
        cities.filter(has_valid_coordinates() & (col("population") >= min_population)),
        km,
    )
