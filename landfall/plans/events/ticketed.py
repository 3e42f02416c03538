"""Daily job that conforms the ticket catalog for the site."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.dates import us_date
from landfall.functions.geo import parse_point
from landfall.functions.markup import break_sections
from landfall.operators.audit import find_duplicate_keys, vocabulary
from landfall.operators.joins import enrich
from landfall.operators.reshape import namespace_ids
from landfall.operators.translation import Translator
from landfall.plans.events.catalog import (
    SUBCATEGORY_VOCABULARY,
    TICKETED_PARTNER,
    TICKETED_PREFIX,
    categorise,
    count_unmatched_cities,
    filter_by_market,
    match_cities,
    read_category_map,
)
from landfall.plans.events.translations import TranslationCache, dry_run_translator
from landfall.plans.places.cities import load_market_cities
from landfall.runtime.scratch import materialize
from landfall.runtime.session import run_concurrently
from landfall.settings import SPAIN, Market
from landfall.sources.lake import Dataset, Lake
from landfall.sources.tables import resolve_feed_dates, is_parquet, read_feed

CONFORMED_TICKETED = Dataset("conformed/ticketed_events", "csv", "feed_date")
REPEATED_EVENT_IDS = CONFORMED_TICKETED.report("repeated_ids")
UNMATCHED_CITIES = CONFORMED_TICKETED.report("unmatched_cities")

_DERIVED = (
    "row_no",
    "city_id",
    "event_id",
    "partner",
    "start_date",
    "end_date",
    "latitude",
    "longitude",
    "subcategories",
    "site_subcategories",
    "description_es",
    "plan_name_en",
    "description_en",
)
_CONSUMED = ("country", "state", "city", "coordinates", "description", "subcategory")


def conform_ticketed(
    matched_events: DataFrame, categories: DataFrame, translations: DataFrame
) -> DataFrame:
    """Enrich city-matched events with categories and translations, namespace their ids and parse raw fields."""
    events = enrich(matched_events, categories, ["feed_date", "event_id"])
    events = namespace_ids(
        events, "event_id", "event_id", TICKETED_PARTNER, TICKETED_PREFIX
    )
    parsed_cols = {
        "start_date": us_date("start_date"),
        "end_date": us_date("end_date"),
        "description_es": break_sections("description"),
        **parse_point("coordinates"),
    }
    passthrough_cols = (
        name for name in matched_events.columns if name not in (*_DERIVED, *_CONSUMED)
    )
    return (
        enrich(events, translations, ["event_id"])
        .withColumns(parsed_cols)
        .selectExpr(*_DERIVED, *passthrough_cols)
    )


def conform_ticketed_events(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    feed_dates: Sequence[date] | None = None,
    translator: Translator = dry_run_translator,
    places_date: date | None = None,
    market: Market = SPAIN,
) -> DataFrame:
    """Conform the ticket catalog and write it as CSV partitioned by feed date.

    Also translates new events, writes the subcategory vocabulary, and reports duplicate event ids and
    unmatched city names.
    """
    lake = Lake(spark, output)
    catalog = read_feed(spark, source, "ticketed_events", feed_dates)
    if not is_parquet(spark, source, "ticketed_events"):
        # Materialize once to avoid re-parsing the landed files in every step that reads a few columns or one day.
        catalog = materialize(catalog, "feed_date")
    days = resolve_feed_dates(feed_dates, catalog)
    events = filter_by_market(catalog, market)

    def match_event_cities() -> DataFrame:
        cities = materialize(
            load_market_cities(lake, source, market, places_date).select(
                "city_id", "name"
            )
        )
        lake.write_days(
            UNMATCHED_CITIES,
            count_unmatched_cities(events, cities, market, "feed_date"),
            days,
        )
        return match_cities(events, cities, market)

    def audit_catalog() -> None:
        lake.write_days(
            SUBCATEGORY_VOCABULARY,
            vocabulary(catalog, ["feed_date"], "subcategory"),
            days,
        )
        lake.write_days(
            REPEATED_EVENT_IDS,
            find_duplicate_keys(catalog, ["feed_date", "event_id"], ["row_no"]),
            days,
        )

    cache = TranslationCache(lake)
    matched_events, *_ = run_concurrently(
        spark,
        match_event_cities,
        audit_catalog,
        lambda: cache.update(events, days, translator),
    )
    conformed = conform_ticketed(
        matched_events,
        categorise(events, read_category_map(spark, source)),
        cache.read(),
    )
    return lake.store_days(CONFORMED_TICKETED, conformed, days)
