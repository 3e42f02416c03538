"""Ticket catalog processing: city matching, category mapping, description formatting and archiving."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, translate

from landfall.functions.columns import apply_aliases
from landfall.functions.markup import break_sections
from landfall.operators.audit import vocabulary
from landfall.operators.joins import enrich, map_taxonomy
from landfall.operators.names import join_on_folded_name, with_ascii_folded
from landfall.operators.ranking import get_latest_feed_entries
from landfall.plans.places.cities import load_master_cities, filter_market_cities
from landfall.runtime.sizing import spread
from landfall.schemas import TICKETED_EVENTS
from landfall.settings import SPAIN, Market
from landfall.sources.lake import Dataset, Lake
from landfall.sources.tables import (
    resolve_feed_dates,
    read_feed,
    read_lookup,
    read_table,
)

TICKETED_PARTNER = "ticketed"
TICKETED_PREFIX = "f"
SUBCATEGORY_VOCABULARY = Dataset(
    "subcategory_vocabulary", "csv", "feed_date", order_by=("subcategory",)
)
EVENT_ARCHIVE = "event_archive"
UNCATEGORISED = "Other"


def filter_by_market(catalog: DataFrame, market: Market = SPAIN) -> DataFrame:
    return catalog.filter(col("country") == market.name)


def match_cities(
    events: DataFrame, cities: DataFrame, market: Market = SPAIN, how: str = "left"
) -> DataFrame:
    """Normalise `city` and join on it to add the `city_id` of every matching city.

    The catalog separates bilingual names with '-' where the gazetteer uses '/', and uses island names for their capitals.
    """
    with_spelling = events.withColumn("spelling", coalesce("city", lit(""))).drop(
        "city"
    )
    # ASCII folding is slow for some scripts, so apply it only to distinct spellings.
    spellings = with_ascii_folded(
        with_spelling.select("spelling").distinct(),
        translate("spelling", "-", "/"),
        "city",
    )
    spellings = spellings.withColumn(
        "city", apply_aliases("city", dict(market.city_aliases))
    )
    cleaned = enrich(with_spelling, spellings, ["spelling"]).select(events.columns)
    return join_on_folded_name(
        cleaned,
        with_ascii_folded(cities, "name", "city").select("city", "city_id"),
        "city",
        how,
    )


def count_unmatched_cities(
    events: DataFrame, cities: DataFrame, market: Market, *keys: str
) -> DataFrame:
    """Count rows and distinct events for each normalised city name with no match in `cities`."""
    counts = expr("count(*) AS row_count"), expr(
        "count(DISTINCT event_id) AS event_count"
    )
    return (
        match_cities(events, cities, market, "left_anti")
        .groupBy(*keys, "city")
        .agg(*counts)
    )


def unmatched_event_cities(
    spark: SparkSession, source: str, *, market: Market = SPAIN
) -> DataFrame:
    """List the catalog's unmatched city names so that aliases can be added for them."""
    events = filter_by_market(read_table(spark, source, "ticketed_events"), market)
    return count_unmatched_cities(
        events, filter_market_cities(load_master_cities(spark, source), market), market
    )


def read_category_map(spark: SparkSession, source: str) -> DataFrame:
    """Read the manually maintained mapping from catalog subcategories (`token`) to site categories (`mapped`)."""
    lookup = read_lookup(spark, source, "subcategories")
    return lookup.selectExpr(
        "source_subcategory AS token", "mapped_subcategory AS mapped"
    )


def categorise(events: DataFrame, category_map: DataFrame) -> DataFrame:
    """Aggregate catalog subcategories and their mapped site categories per event and feed date."""
    keys = ["feed_date", "event_id"]
    mapped = map_taxonomy(
        events.dropna(subset="event_id"),
        keys,
        "subcategory",
        category_map,
        UNCATEGORISED,
    )
    return mapped.toDF(*keys, "subcategories", "site_subcategories")


def map_event_taxonomy(
    spark: SparkSession, source: str, *, market: Market = SPAIN
) -> DataFrame:
    """Map the comma-separated subcategories of ticketed events to site categories."""
    events = filter_by_market(read_table(spark, source, "ticketed_events"), market)
    return categorise(events, read_category_map(spark, source))


def subcategory_vocabulary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    feed_dates: Sequence[date] | None = None
) -> DataFrame:
    """Write each day's distinct subcategories across all countries, for use in maintaining the category map."""
    catalog = read_feed(spark, source, "ticketed_events", feed_dates)
    tokens = vocabulary(catalog, ["feed_date"], "subcategory")
    return Lake(spark, output).store_days(
        SUBCATEGORY_VOCABULARY, tokens, resolve_feed_dates(feed_dates, catalog)
    )


def format_event_descriptions(spark: SparkSession, source: str) -> DataFrame:
    """Insert line breaks at headings and emoji to make Spanish event descriptions readable."""
    catalog = spread(read_table(spark, source, "ticketed_events"))
    return catalog.select(
        "row_no", "event_id", break_sections("description").alias("description_es")
    )


def _get_latest_events(catalog: DataFrame) -> DataFrame:
    return get_latest_feed_entries(catalog, "event_id")


def upsert_event_archive(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    feed_dates: Sequence[date] | None = None
) -> DataFrame:
    """Upsert each day's catalog into an archive holding the latest record of every ticketed event ever seen.

    Late-arriving events are archived unless the archive already has a newer record for them.
    """
    catalog = read_feed(spark, source, "ticketed_events", feed_dates)
    archive = Lake(spark, output).keyed_table(
        EVENT_ARCHIVE, ["event_id"], _get_latest_events
    )
    for day in resolve_feed_dates(feed_dates, catalog):
        archive.upsert(
            _get_latest_events(read_feed(spark, source, "ticketed_events", [day])),
            max(str(day), archive.label),
        )
    return archive.read(TICKETED_EVENTS)
