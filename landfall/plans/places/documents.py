"""Build the nested city and country documents served by the site.

Stored documents hold prices, months and figures as maps for lookup by key. The jobs return them as sorted
arrays instead, which any SQL tool can read and compare. If `places_date` is given, a job publishes from the
place refresh snapshot for that date; otherwise it reads the raw tables.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from landfall.functions.map_text import parse_text_map, sorted_entries
from landfall.operators.joins import join_all, keep_allowed
from landfall.operators.names import join_on_folded_name, with_ascii_folded
from landfall.operators.nesting import entries_to_maps, maps_to_entries, nest_entries
from landfall.plans.places.cities import load_market_cities, filter_market_cities
from landfall.plans.places.costs import (
    CITY_COSTS,
    COUNTRY_COSTS,
    get_latest_city_prices,
    get_latest_prices,
    get_prices_for_level,
)
from landfall.plans.places.figures import LATEST_COUNTRY_FIGURES, latest_country_figures
from landfall.plans.places.weather import (
    MONTHLY_WEATHER,
    PROFILE_MEASURES,
    SUNRISE_COLUMNS,
    SUNSET_COLUMNS,
    build_monthly_profiles,
    read_readings,
)
from landfall.runtime.scratch import materialize
from landfall.runtime.session import run_concurrently
from landfall.settings import CUTOFF_YEAR, SPAIN, Market
from landfall.sources.lake import Lake
from landfall.sources.tables import read_lookup, read_table

CITY_STORE = "documents/cities"
CITY_INDEX_STORE = "documents/city_index"
COUNTRY_STORE = "documents/countries"

_CITY_IDENTITY_COLUMNS = (
    "city_id",
    "name",
    "population",
    "country_2_code",
    "country_3_code",
    "continent_name",
    "division_geonameid",
)
_COUNTRY_ATTRIBUTE_COLUMNS = (
    "name",
    "population",
    "country_2_code",
    "capital_name",
    "capital_geonameid",
    "area_size",
    "total_cities",
    "currency_code",
    "timezone_code",
    "continent_name",
)
# Array columns that a city's monthly weather is split into on read, and the fields in each.
_WEATHER_LIST_FIELDS = {
    "weather": ("timezone", "avg_daily_temp_celsius", "avg_daily_precipitation_hours"),
    "weather_air": (
        "avg_cloud_cover_percent",
        "avg_humidity_2m_percent",
        "avg_european_aqi",
    ),
    "weather_sunrise": SUNRISE_COLUMNS,
    "weather_sunset": (*SUNSET_COLUMNS, "avg_daylight_hours"),
}


def filter_shown_cities(cities: DataFrame, cities_to_show: DataFrame) -> DataFrame:
    """Keep cities whose ASCII-folded name is in the manually maintained allowlist."""
    allowed_names = with_ascii_folded(cities_to_show, "city_name", "folded").select(
        "folded"
    )
    return join_on_folded_name(
        with_ascii_folded(cities, "name", "folded"),
        allowed_names,
        "folded",
        "left_semi",
    ).drop("folded")


def _load_shown_cities(
    lake: Lake, source: str, market: Market, places_date: date | None
) -> DataFrame:
    cities = load_market_cities(lake, source, market, places_date)
    return filter_shown_cities(
        cities, read_lookup(lake.spark, source, "cities_to_show")
    )


def build_city_documents(
    cities: DataFrame, prices: DataFrame, weather_profiles: DataFrame, links: DataFrame
) -> DataFrame:
    """Build one document per city, with prices by item, weather by month and community links by name."""
    join_keys = ["city_id"]
    named_links = links.filter("link_name IS NOT NULL")
    sections = [
        cities.selectExpr(
            *_CITY_IDENTITY_COLUMNS, "struct(latitude, longitude) AS coordinates"
        ),
        nest_entries(prices, join_keys, ["cost_id", "cost"], [], "prices"),
        nest_entries(
            weather_profiles,
            join_keys,
            ["month", "timezone", *PROFILE_MEASURES],
            ["timezone"],
            "weather",
        ),
        nest_entries(
            named_links,
            join_keys,
            ["link_name", "link_url"],
            ["row_no"],
            "community_links",
        ),
    ]
    return entries_to_maps(
        join_all(sections, join_keys, "left"), "prices", "weather", "community_links"
    )


def normalise_city_documents(documents: DataFrame) -> DataFrame:
    """Flatten the coordinates of stored city documents and convert their maps to sorted arrays."""
    normalised = maps_to_entries(
        documents, {"prices": "cost_id", "weather": "month"}, "cost"
    )
    normalised = maps_to_entries(
        normalised, {"community_links": "link_name"}, "link_url"
    )
    weather_exprs = (
        f"transform(weather, w -> struct(w.month, {', '.join(f'w.{field}' for field in fields)})) AS {name}"
        for name, fields in _WEATHER_LIST_FIELDS.items()
    )
    return normalised.selectExpr(
        *_CITY_IDENTITY_COLUMNS,
        "coordinates.*",
        "prices",
        *weather_exprs,
        "community_links",
    )


def city_documents(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    places_date: date | None = None,
    market: Market = SPAIN,
) -> DataFrame:
    """Upsert one document per allowlisted city, with prices, monthly weather and community links."""
    lake = Lake(spark, output)
    cities = materialize(_load_shown_cities(lake, source, market, places_date))
    # Matches and rollups are independent per city, so filter to the allowlisted cities early.
    filter_to_allowlist = partial(keep_allowed, allowed=cities, on=["city_id"])
    if places_date:
        prices = get_latest_prices(
            filter_to_allowlist(
                filter_market_cities(lake.read(CITY_COSTS, places_date), market)
            ),
            "city_id",
        )
        weather_profiles = filter_to_allowlist(lake.read(MONTHLY_WEATHER, places_date))
    else:
        raw_prices = read_table(spark, source, "place_prices").filter(
            col("country_code") == market.alpha_3
        )
        prices, weather_profiles = run_concurrently(
            spark,
            lambda: get_latest_city_prices(raw_prices, cities),
            lambda: materialize(
                build_monthly_profiles(
                    *map(filter_to_allowlist, read_readings(spark, source))
                )
            ),
        )

    store = lake.keyed_table(CITY_STORE, ["city_id"])
    store.upsert(
        build_city_documents(
            cities,
            prices,
            weather_profiles,
            read_lookup(spark, source, "community_links"),
        )
    )
    return normalise_city_documents(store.read())


def build_city_index(cities: DataFrame) -> DataFrame:
    """Build a single document listing the allowlisted cities; the allowlist bounds its size."""
    entry = "struct(city_id, name, country_2_code, struct(latitude, longitude) AS coordinates)"
    return cities.selectExpr(
        "'_index' AS doc_id", f"sort_array(collect_list({entry})) AS cities"
    )


def city_index_document(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    places_date: date | None = None,
    market: Market = SPAIN,
) -> DataFrame:
    """Publish the index of allowlisted cities used by the site's map and search box."""
    lake = Lake(spark, output)
    store = lake.keyed_table(CITY_INDEX_STORE, ["doc_id"])
    store.replace(
        build_city_index(_load_shown_cities(lake, source, market, places_date))
    )
    return store.read()


def build_country_documents(
    countries: DataFrame, costs: DataFrame, figures: DataFrame
) -> DataFrame:
    """Build one document per country, with languages by code, prices by item and latest figures by type."""
    join_keys = ["country_code"]
    attributes = countries.selectExpr(
        "country_3_code AS country_code",
        "geonameid AS country_id",
        *_COUNTRY_ATTRIBUTE_COLUMNS,
        "languages",
    )
    languages = parse_text_map("languages")
    figure_columns = ["figure_type", "year", "value", "unit"]
    sections = [
        attributes.distinct().withColumn(
            "languages", when(size(languages) > 0, languages)
        ),
        nest_entries(costs, join_keys, ["cost_id", "cost"], ["row_no"], "prices"),
        nest_entries(
            figures.filter("kind = 'indicator'"),
            join_keys,
            figure_columns,
            [],
            "indicators",
        ),
        nest_entries(
            figures.filter("kind = 'tax'"), join_keys, figure_columns, [], "taxes"
        ),
    ]
    documents = join_all(sections, join_keys, "left").withColumnRenamed(
        "country_code", "country_3_code"
    )
    return entries_to_maps(documents, "prices", "indicators", "taxes")


def normalise_country_documents(documents: DataFrame) -> DataFrame:
    """Convert the maps in stored country documents to sorted arrays."""
    key_names = {
        "prices": "cost_id",
        "indicators": "figure_type",
        "taxes": "figure_type",
    }
    return maps_to_entries(documents, key_names, "cost").withColumn(
        "languages", sorted_entries("languages")
    )


def country_documents(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    places_date: date | None = None,
    cutoff_year: int = CUTOFF_YEAR,
) -> DataFrame:
    """Upsert one document per country, with languages, prices and its latest indicators and taxes."""
    lake = Lake(spark, output)
    if places_date:
        costs, figures = (
            lake.read(dataset, places_date)
            for dataset in (COUNTRY_COSTS, LATEST_COUNTRY_FIGURES)
        )
    else:
        costs = get_prices_for_level(
            read_table(spark, source, "place_prices"), "countries"
        )
        figures = latest_country_figures(spark, source, cutoff_year=cutoff_year)

    store = lake.keyed_table(COUNTRY_STORE, ["country_3_code"])
    store.upsert(
        build_country_documents(
            read_table(spark, source, "country_details", places_date), costs, figures
        )
    )
    return normalise_country_documents(store.read())
