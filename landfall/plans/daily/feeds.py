"""Entry point for the daily workflow: conform the three partner feeds, then publish them."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from landfall.operators.reshape import empty_frame, union_by_name
from landfall.plans.events.community import (
    COMMUNITY_PARTNER,
    CONFORMED_COMMUNITY,
    STORED_EVENT_SCHEMA,
    EventStore,
    conform_community,
    get_home_city_id,
)
from landfall.plans.housing.documents import build_listing_documents
from landfall.plans.housing.feeds import (
    CONFORMED_FLAT,
    CONFORMED_NESTED,
    FLAT_PARTNER,
    NESTED_PARTNER,
    conform_flat,
    conform_nested,
)
from landfall.plans.housing.publishing import STORED_LISTING_SCHEMA, ListingStore
from landfall.plans.places.cities import load_market_cities
from landfall.runtime.scratch import materialize
from landfall.runtime.session import run_concurrently
from landfall.schemas import DATE, LONG, STRING, build_struct
from landfall.settings import SPAIN, Market
from landfall.sources.keyed_table import read_daily_snapshots
from landfall.sources.lake import Dataset, Lake
from landfall.sources.tables import (
    validate_tables,
    resolve_feed_dates,
    read_feed,
    read_lookup,
)

# The report is written last, so it serves as the completion marker for its day.
DAILY_REPORT = Dataset("reports/daily_feeds", "json", "feed_date")
DAILY_REPORT_SCHEMA = build_struct(
    feed_date=DATE,
    partner=STRING,
    rows_read=LONG,
    rows_conformed=LONG,
    documents_stored=LONG,
)

FEED_TABLES = {
    NESTED_PARTNER: "nested_listings",
    FLAT_PARTNER: "flat_listings",
    COMMUNITY_PARTNER: "community_events",
}
CONFORMED_FEEDS = {
    NESTED_PARTNER: CONFORMED_NESTED,
    FLAT_PARTNER: CONFORMED_FLAT,
    COMMUNITY_PARTNER: CONFORMED_COMMUNITY,
}
INPUT_TABLES = (*FEED_TABLES.values(), "lookup_maps", "city_details", "country_details")


def _count_input_rows(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return `rows_read` for each `feed_date` and `partner` present in the feeds."""
    rows = union_by_name(
        feed.selectExpr("feed_date", f"'{partner}' AS partner")
        for partner, feed in feeds.items()
    )
    return rows.groupBy("feed_date", "partner").agg(expr("count(*) AS rows_read"))


def _conform_feeds(
    lake: Lake,
    feeds: Mapping[str, DataFrame],
    cities_to_show: DataFrame,
    days: Sequence[date],
    market: Market,
) -> dict[str, DataFrame]:
    """Conform and write each feed's missing date partitions, then read all of `days` back from storage."""

    def write_missing_and_read(dataset: Dataset, conformed: DataFrame) -> DataFrame:
        lake.write_days(
            dataset,
            conformed,
            [day for day in days if not lake.is_finished(dataset, day)],
            counted=True,
        )
        return lake.read(dataset, *days)

    tasks = {
        NESTED_PARTNER: partial(
            write_missing_and_read,
            CONFORMED_NESTED,
            conform_nested(feeds[NESTED_PARTNER], cities_to_show, market.alpha_2),
        ),
        FLAT_PARTNER: partial(
            write_missing_and_read,
            CONFORMED_FLAT,
            conform_flat(feeds[FLAT_PARTNER], cities_to_show, market.name),
        ),
        COMMUNITY_PARTNER: partial(
            write_missing_and_read,
            CONFORMED_COMMUNITY,
            conform_community(feeds[COMMUNITY_PARTNER]),
        ),
    }
    return dict(zip(tasks, run_concurrently(lake.spark, *tasks.values())))


def _publish_feeds(
    lake: Lake,
    conformed: Mapping[str, DataFrame],
    event_counts: Mapping[date, int],
    cities: DataFrame,
    home_city_id: int | None,
    days: Sequence[date],
) -> DataFrame:
    """Update the stores and return the `feed_date` and `partner` of every document in each daily snapshot."""

    def update_listing_store() -> DataFrame:
        store = ListingStore(lake)
        documents = build_listing_documents(
            {partner: conformed[partner] for partner in (NESTED_PARTNER, FLAT_PARTNER)}
        )
        store.publish(documents, cities, days)
        return read_daily_snapshots(store.listings, STORED_LISTING_SCHEMA, days)

    def update_event_store() -> DataFrame:
        store = EventStore(lake)
        store.publish(
            conformed[COMMUNITY_PARTNER],
            home_city_id,
            [day for day in days if event_counts[day]],
        )
        return read_daily_snapshots(store.table, STORED_EVENT_SCHEMA, days)

    return union_by_name(
        df.select("feed_date", "partner")
        for df in run_concurrently(lake.spark, update_listing_store, update_event_store)
    )


def _report(
    input_counts: DataFrame,
    conformed_counts: Mapping[str, Mapping[date, int]],
    stored: DataFrame,
) -> DataFrame:
    """Build one report row per day and partner, filling missing counts with zero."""
    values_sql = ", ".join(
        f"(DATE '{day}', '{partner}', {count}L)"
        for partner, counts in conformed_counts.items()
        for day, count in counts.items()
    )
    conformed = stored.sparkSession.sql(f"VALUES {values_sql}").toDF(
        "feed_date", "partner", "rows_conformed"
    )
    all_counts = union_by_name(
        [input_counts, conformed, stored.withColumn("documents_stored", lit(1))],
        ragged=True,
    )
    keys = DAILY_REPORT_SCHEMA.names[:2]
    measures = DAILY_REPORT_SCHEMA.names[2:]
    return all_counts.groupBy(*keys).agg(
        *(expr(f"coalesce(sum({measure}), 0) AS {measure}") for measure in measures)
    )


def daily_feed_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    feed_dates: Sequence[date] | None = None,
    places_date: date | None = None,
    market: Market = SPAIN,
    force: bool = False,
) -> DataFrame:
    """Conform and publish the housing and community feeds, and report daily row and document counts.

    Nothing is published until all three feeds are written. After an interruption, a rerun skips completed
    days and feeds already written, and each store resumes from its last published day. Use `force` to
    reprocess the days after a feed correction; a store never rolls back before its last published day.
    """
    validate_tables(spark, source, INPUT_TABLES)
    lake = Lake(spark, output)
    feeds = {
        partner: read_feed(spark, source, table, feed_dates)
        for partner, table in FEED_TABLES.items()
    }
    input_counts = _count_input_rows(feeds)
    if feed_dates is None:
        # Materialize so that one scan of the feeds provides both the feed dates and the report counts.
        input_counts = materialize(input_counts)
    days = resolve_feed_dates(feed_dates, input_counts)
    cities_to_show = read_lookup(spark, source, "cities_to_show")
    cities = load_market_cities(lake, source, market, places_date)
    if force:
        for dataset, day in product((DAILY_REPORT, *CONFORMED_FEEDS.values()), days):
            lake.withdraw(dataset, day)
    pending_days = [day for day in days if not lake.is_finished(DAILY_REPORT, day)]
    if pending_days:
        # Spark's JSON reader fails if partition pruning uses cities read directly from landed files.
        cities = materialize(cities.select("city_id"))
        conformed = _conform_feeds(lake, feeds, cities_to_show, pending_days, market)
        counts = {
            partner: lake.row_counts(dataset, pending_days)
            for partner, dataset in CONFORMED_FEEDS.items()
        }
        home_city_id = get_home_city_id(cities_to_show, market)
        stored = _publish_feeds(
            lake,
            conformed,
            counts[COMMUNITY_PARTNER],
            cities,
            home_city_id,
            pending_days,
        )
        lake.write_days(
            DAILY_REPORT, _report(input_counts, counts, stored), pending_days
        )
    return (
        lake.read(DAILY_REPORT, *days)
        if days
        else empty_frame(spark, DAILY_REPORT_SCHEMA)
    )
