"""Community events: conform and publish the daily feed, and assign events to cities."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from landfall.functions.markup import light_markup_to_html
from landfall.operators.ranking import get_latest_records, get_latest_feed_entries
from landfall.operators.reshape import namespace_ids
from landfall.operators.surroundings import nearest_neighbour_join
from landfall.operators.sync import sync
from landfall.plans.places.cities import load_master_cities
from landfall.runtime.sizing import spread
from landfall.schemas import (
    COMMUNITY_EVENTS,
    DATE,
    LONG,
    STRING,
    build_struct,
    drop_fields,
)
from landfall.settings import SATELLITE_RADIUS_KM, SPAIN, Market
from landfall.sources.lake import Dataset, Lake
from landfall.sources.tables import (
    resolve_feed_dates,
    read_feed,
    read_lookup,
    read_table,
)

COMMUNITY_PARTNER = "community"
CONFORMED_COMMUNITY = Dataset("conformed/community_events", "csv", "feed_date")
EVENT_STORE = "documents/events"
STORED_EVENT_SCHEMA = StructType(
    [
        *drop_fields(COMMUNITY_EVENTS, "row_no", "feed_date"),
        *build_struct(
            partner=STRING, description_html=STRING, city_id=LONG, first_published=DATE
        ),
    ]
)


def conform_community(feed: DataFrame) -> DataFrame:
    """Namespace event ids by partner and render descriptions as HTML."""
    events = namespace_ids(feed, "event_id", "event_id", COMMUNITY_PARTNER, "m")
    return events.withColumn("description_html", light_markup_to_html("description"))


def conform_community_events(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    feed_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Conform the community feed and write it as CSV, partitioned by feed date."""
    feed = read_feed(spark, source, "community_events", feed_dates)
    conformed = conform_community(spread(feed))
    Lake(spark, output).write_days(
        CONFORMED_COMMUNITY, conformed, resolve_feed_dates(feed_dates, feed)
    )
    return conformed


def get_home_city_id(cities_to_show: DataFrame, market: Market = SPAIN) -> int | None:
    """Return the id of the city in `cities_to_show` under which all community events are published."""
    home_cities = cities_to_show.filter(
        col("two_digit_postal_code") == market.home_postal_prefix
    )
    return home_cities.agg(F.min("city_id")).first()[0]


class EventStore:
    """Keyed table of published community events."""

    def __init__(self, lake: Lake):
        self.table = lake.keyed_table(EVENT_STORE, ["event_id"])

    def publish(
        self,
        conformed: DataFrame,
        city_id: int | None,
        feed_dates: Sequence[date] | None = None,
    ) -> None:
        """Sync the store with each date present in the conformed feed, skipping dates before the last published one.

        If those dates are already known, pass them as `feed_dates` to avoid an extra scan of the feed.
        """
        events = conformed.withColumn("city_id", lit(city_id).cast("long"))
        for day in resolve_feed_dates(feed_dates, conformed):
            if str(day) >= self.table.label:
                latest_events = get_latest_records(
                    events.filter(col("feed_date") == day), ["event_id"], ["row_no"]
                )
                insert_defaults = {"first_published": lit(day)}
                snapshot = sync(
                    self.read(),
                    latest_events.drop("row_no", "feed_date"),
                    ["event_id"],
                    on_insert=insert_defaults,
                )
                self.table.replace(snapshot, str(day))

    def read(self) -> DataFrame:
        return self.table.read(STORED_EVENT_SCHEMA)


def publish_events(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    feed_dates: Sequence[date] | None = None,
    market: Market = SPAIN,
) -> DataFrame:
    """Publish the community feed to the home city's event store one day at a time, and return the stored events."""
    store = EventStore(Lake(spark, output))
    conformed = conform_community(
        read_feed(spark, source, "community_events", feed_dates)
    )
    store.publish(
        conformed,
        get_home_city_id(read_lookup(spark, source, "cities_to_show"), market),
    )
    return store.read()


def assign_events_to_cities(
    spark: SparkSession, source: str, *, km: float = SATELLITE_RADIUS_KM
) -> DataFrame:
    """Assign each community event to the nearest city, so that it can be published beyond the home city."""
    events = get_latest_feed_entries(
        read_table(spark, source, "community_events"), "event_id"
    )
    locations = events.select("event_id", "latitude", "longitude")
    assignments = nearest_neighbour_join(
        locations, load_master_cities(spark, source), "city_id", km
    )
    return assignments.selectExpr(
        "event_id", "nearest_id AS city_id", "nearest_km AS distance_km"
    )
