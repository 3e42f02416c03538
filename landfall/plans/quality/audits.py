"""Data quality metrics for auditing a batch of raw tables before downstream processing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landfall.functions.numbers import plain_number
from landfall.operators.audit import find_duplicate_keys, profile, row_counts
from landfall.operators.names import resolve_country
from landfall.operators.reshape import union_by_name
from landfall.sources.tables import read_lookup, read_table

# Each feed's table and ID column.
FEED_ID_COLUMNS = {
    "nested": ("nested_listings", "id"),
    "flat": ("flat_listings", "id"),
    "community": ("community_events", "event_id"),
    "ticketed": ("ticketed_events", "event_id"),
}
# Each table's country name column and alpha-2 code column (an empty string literal if it has none).
COUNTRY_COLUMNS_BY_TABLE = {
    "nested_listings": ("location.country", "location.country_code"),
    "flat_listings": ("country", "''"),
    "ticketed_events": ("country", "''"),
    "place_prices": ("country_name", "''"),
}


def duplicate_feed_ids(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicate IDs per feed and day, with the number of rows and distinct versions of each."""
    return union_by_name(
        find_duplicate_keys(
            read_table(spark, source, table), ["feed_date", key], ignore=["row_no"]
        ).selectExpr(
            f"'{feed}' AS feed",
            "feed_date",
            f"string({key}) AS entry_id",
            "row_count",
            "version_count",
        )
        for feed, (table, key) in FEED_ID_COLUMNS.items()
    )


def table_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the raw tables: row and key counts, key skew and the mean of a representative measure."""
    keys_and_measures = {
        "city_details": ("geonameid", col("population")),
        "daily_weather": ("city_id", col("mean_temperature_celsius")),
        "hourly_readings": ("city_id", col("european_aqi")),
        "nested_listings": ("id", col("costs.price")),
        "flat_listings": ("id", plain_number("price")),
        "community_events": ("event_id", col("going_count")),
        "ticketed_events": ("event_id", col("minimum_price")),
    }
    return union_by_name(
        profile(read_table(spark, source, table), key, measure).selectExpr(
            f"'{table}' AS table_name", "*"
        )
        for table, (key, measure) in keys_and_measures.items()
    )


def resolve_country_codes(
    spark: SparkSession, source: str, *, strict: bool = False
) -> DataFrame:
    """Resolve each country spelling in the feeds to an alpha-3 code. If `strict`, fail on unresolved values."""
    raw_countries = union_by_name(
        read_table(spark, source, table).selectExpr(
            f"coalesce({name_col}, '') AS country_name",
            f"coalesce({alpha_2_col}, '') AS alpha_2",
        )
        for table, (name_col, alpha_2_col) in COUNTRY_COLUMNS_BY_TABLE.items()
    )
    resolved = resolve_country(
        row_counts(raw_countries, "country_name", "alpha_2"),
        read_table(spark, source, "country_details"),
        read_lookup(spark, source, "country_aliases"),
        "country_name",
        "alpha_2",
        strict=strict,
    )
    return resolved.select(
        "country_name", "alpha_2", "country_3_code", "method", "row_count"
    )
