"""Bucket numeric measures into categorical search tags for cities and countries."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, lit, map_values, replace, size, when

from landfall.functions.map_text import parse_text_map
from landfall.functions.numbers import decimal_mean, first_number, rounded_mean
from landfall.functions.scales import Scale
from landfall.operators.audit import count_values
from landfall.operators.joins import join_all, enrich
from landfall.operators.ranking import get_latest_records, top_n
from landfall.operators.reshape import columns_matching, pivot_latest
from landfall.plans.places.cities import load_master_cities
from landfall.plans.places.costs import get_latest_city_prices, rank_by_cost
from landfall.plans.places.figures import extract_indicators, extract_taxes
from landfall.plans.places.weather import build_monthly_profiles, read_readings
from landfall.runtime.scratch import materialize
from landfall.runtime.session import run_concurrently
from landfall.settings import CUTOFF_YEAR, SNAPSHOT_DATE
from landfall.sources.lake import Dataset, Lake
from landfall.sources.tables import read_table

CITY_TAGS = Dataset("city_tags")
COUNTRY_TAGS = Dataset("country_tags")

_LEVELS = ("very low", "low", "moderate", "high", "very high")

# Maps each tag to its measure column and the scale the site uses to bucket it.
CITY_SCALES = {
    "cloud_coverage_tag": (
        "avg_cloud_cover_percent",
        Scale(
            (10, 25, 50, 75),
            ("clear", "mostly clear", "partly cloudy", "mostly cloudy", "very cloudy"),
        ),
    ),
    "humidity_tag": (
        "avg_humidity_2m_percent",
        Scale((40, 55, 70, 85), ("very dry", "dry", "moderate", "humid", "very humid")),
    ),
    "temp_tag": (
        "avg_daily_temp_celsius",
        Scale((0, 10, 20, 30), ("very cold", "cold", "mild", "hot", "very hot")),
    ),
    "precipitation_tag": (
        "avg_daily_precipitation_hours",
        Scale(
            (1, 2, 3, 4, 5),
            ("dry", "slightly dry", "moderate", "moderately wet", "wet", "very wet"),
        ),
    ),
    "air_quality_tag": (
        "avg_european_aqi",
        Scale(
            (20, 40, 60, 80, 100),
            ("good", "fair", "moderate", "poor", "very poor", "extremely poor"),
        ),
    ),
    "daylight_hours_tag": ("avg_daylight_hours", Scale((4, 8, 12, 16), _LEVELS)),
    "city_size_tag": (
        "population",
        Scale(
            (200_000, 500_000, 1_000_000, 5_000_000),
            ("small", "moderate", "big", "very big", "giant"),
        ),
    ),
}
INDICATOR_SCALES = {
    "inflation_tag": (
        "inflation",
        Scale(
            (0, 2, 5, 10),
            ("deflation", "stable", "high", "very high", "hyperinflation"),
        ),
    ),
    "unemployment_tag": (
        "unemployment_rate",
        Scale(
            (3, 6, 8, 10),
            (
                "full employment",
                "low unemployment",
                "moderate unemployment",
                "high",
                "very high",
            ),
        ),
    ),
}
TAX_SCALES = {
    "income_tax_tag": ("income_tax_rate", Scale((10, 20, 30, 40), _LEVELS)),
    "sales_tax_tag": ("sales_tax_rate", Scale((5, 10, 15, 20), _LEVELS)),
    "social_security_tag": ("social_security_rate", Scale((5, 10, 15, 20), _LEVELS)),
}
AREA_SCALE = Scale(
    (1_000, 100_000, 1_000_000, 5_000_000),
    ("very small", "small", "moderate", "big", "very big"),
)


def _build_tag_columns(scales: Mapping[str, tuple[str, Scale]]) -> list[Column]:
    return [scale.label(measure).alias(tag) for tag, (measure, scale) in scales.items()]


def compute_climate_means(profiles: DataFrame) -> DataFrame:
    """Compute annual climate means per city and timezone, weighting all months equally."""
    return profiles.groupBy("city_id", "timezone").agg(
        rounded_mean("avg_cloud_cover_percent").alias("avg_cloud_cover_percent"),
        rounded_mean("avg_humidity_2m_percent").alias("avg_humidity_2m_percent"),
        decimal_mean("avg_daily_temp_celsius", 2).alias("avg_daily_temp_celsius"),
        decimal_mean("avg_daily_precipitation_hours", 2).alias(
            "avg_daily_precipitation_hours"
        ),
        rounded_mean("avg_european_aqi").alias("avg_european_aqi"),
        rounded_mean("avg_daylight_hours").alias("avg_daylight_hours"),
    )


def tag_cities(profiles: DataFrame, cities: DataFrame) -> DataFrame:
    """Return climate means and tags for `cities`, one row per city and timezone with monthly profiles."""
    climate = compute_climate_means(profiles)
    key_cols = climate.columns[:2]
    mean_cols = climate.columns[2:]
    return climate.join(cities, "city_id").select(
        *key_cols,
        "name",
        "population",
        "country_3_code",
        *mean_cols,
        *_build_tag_columns(CITY_SCALES),
        F.col("continent_name").alias("continent_tag"),
    )


def deduplicate_city_tags(tags: DataFrame) -> DataFrame:
    """Keep the row per city whose timezone sorts last, since a renamed timezone yields a row per name."""
    return get_latest_records(tags, ["city_id"], ["timezone"])


def tag_countries(
    countries: DataFrame,
    indicators: DataFrame,
    taxes: DataFrame,
    cutoff_year: int = CUTOFF_YEAR,
) -> DataFrame:
    """Return tags for every country code present in any of the three tables."""

    def pivot_and_tag(
        df: DataFrame, pivot_col: str, scales: Mapping, order_by: Sequence[str]
    ) -> DataFrame:
        pivoted = pivot_latest(
            df,
            ["country_code"],
            pivot_col,
            [col for col, _ in scales.values()],
            "value",
            order_by,
        )
        return pivoted.select(
            F.col("country_code").alias("country_3_code"), *_build_tag_columns(scales)
        )

    has_scale = F.col("indicator_type").isin(
        [measure for measure, _ in INDICATOR_SCALES.values()]
    )
    eligible_indicators = indicators.filter(has_scale & (F.col("year") <= cutoff_year))
    language_names = array_join(map_values("languages"), ",")
    detail_tags = (
        countries.select("country_3_code", "languages", "area_size")
        .distinct()
        .withColumns(
            {
                "languages": parse_text_map("languages"),
                "area": first_number("area_size"),
            }
        )
        .select(
            "country_3_code",
            when(
                size("languages") > 0, replace(language_names, lit(" language"))
            ).alias("languages_tag"),
            AREA_SCALE.label("area").alias("country_size_tag"),
        )
    )
    indicator_tags = pivot_and_tag(
        eligible_indicators, "indicator_type", INDICATOR_SCALES, ["year", "row_no"]
    )
    tax_tags = pivot_and_tag(taxes, "tax_type", TAX_SCALES, ["row_no"])
    return join_all([indicator_tags, tax_tags, detail_tags], ["country_3_code"], "full")


def load_city_tags(
    spark: SparkSession, source: str, snapshot_date: date | None = None
) -> DataFrame:
    """Derive city tags from the raw tables without storing them."""
    profiles = build_monthly_profiles(*read_readings(spark, source, snapshot_date))
    return tag_cities(profiles, load_master_cities(spark, source, snapshot_date))


def load_country_tags(
    spark: SparkSession,
    source: str,
    cutoff_year: int = CUTOFF_YEAR,
    snapshot_date: date | None = None,
) -> DataFrame:
    """Derive country tags from the raw tables without storing them."""
    countries = read_table(spark, source, "country_details", snapshot_date)
    figures = read_table(spark, source, "country_figures", snapshot_date)
    return tag_countries(
        countries, extract_indicators(figures), extract_taxes(figures), cutoff_year
    )


def city_tags(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Build and store six climate tags, a size tag and a continent tag for each city."""
    return Lake(spark, output).store(
        CITY_TAGS, load_city_tags(spark, source, snapshot_date), snapshot_date
    )


def country_tags(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    snapshot_date: date = SNAPSHOT_DATE,
    cutoff_year: int = CUTOFF_YEAR,
) -> DataFrame:
    """Build and store seven tags for each country, covering its economy, taxes, languages and size."""
    tags = load_country_tags(spark, source, cutoff_year, snapshot_date)
    return Lake(spark, output).store(COUNTRY_TAGS, tags, snapshot_date)


def tag_frequencies(spark: SparkSession, source: str) -> DataFrame:
    """Count cities per tag value, to check that they are well distributed across buckets."""
    tags = load_city_tags(spark, source)
    return count_values(tags, columns_matching(tags, "_tag"), "unknown").toDF(
        "tag", "label", "city_count"
    )


def shortlist_cities(
    candidates: DataFrame, cost_indexes: DataFrame, countries: DataFrame, length: int
) -> DataFrame:
    """Return the `length` cheapest tagged candidates per continent, enriched with country tags."""
    with_costs = candidates.join(
        cost_indexes.select("city_id", "cost_index"), "city_id"
    )
    with_continent = with_costs.filter("continent_tag IS NOT NULL")
    cheapest = top_n(
        with_continent, ["continent_tag"], ["cost_index", "city_id"], length
    )
    return enrich(cheapest, countries, ["country_3_code"]).selectExpr(
        "continent_tag",
        "place",
        "city_id",
        "name",
        "country_3_code",
        "cost_index",
        "temp_tag",
        "air_quality_tag",
        "city_size_tag",
        "income_tax_tag",
        "unemployment_tag",
    )


def relocation_shortlist(
    spark: SparkSession,
    source: str,
    *,
    temp_tags: Sequence[str] = ("mild", "hot"),
    air_quality_tags: Sequence[str] = ("good", "fair"),
    length: int = 10,
) -> DataFrame:
    """Shortlist the cheapest cities per continent that match the given temperature and air quality tags."""
    cities = materialize(load_master_cities(spark, source))
    tags = tag_cities(build_monthly_profiles(*read_readings(spark, source)), cities)
    matches_tags = F.col("temp_tag").isin(*temp_tags) & F.col("air_quality_tag").isin(
        *air_quality_tags
    )
    candidates, cost_indexes, countries = run_concurrently(
        spark,
        lambda: materialize(deduplicate_city_tags(tags).filter(matches_tags)),
        lambda: rank_by_cost(
            get_latest_city_prices(read_table(spark, source, "place_prices"), cities)
        ),
        lambda: materialize(load_country_tags(spark, source)),
    )
    return shortlist_cities(candidates, cost_indexes, countries, length)
