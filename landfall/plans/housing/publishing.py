"""Sync the listing and image tables with the daily housing feeds."""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import ArrayType, BooleanType, StructType

from landfall.operators.joins import keep_allowed
from landfall.operators.ranking import get_latest_records
from landfall.operators.sync import merge
from landfall.plans.housing.documents import CARD_FIELDS, LISTING_KEY, listing_documents
from landfall.plans.places.cities import load_market_cities
from landfall.runtime.scratch import materialize
from landfall.runtime.session import run_concurrently
from landfall.schemas import (
    DATE,
    DOUBLE,
    LONG,
    PUBLISHED_FACILITIES,
    STRING,
    build_struct,
    texts,
)
from landfall.settings import SPAIN, Market
from landfall.sources.keyed_table import BucketSpec, KeyedTable
from landfall.sources.lake import Dataset, Lake

LISTING_STORE = "documents/listings"
IMAGE_STORE = "documents/listing_images"
LISTING_CHANGES = Dataset("listing_changes", date_column="feed_date")

_IDENTITY_FIELDS = {"city_id": LONG, "housing_id": STRING, "partner": STRING}
STORED_LISTING_SCHEMA = build_struct(
    **_IDENTITY_FIELDS,
    last_written=DATE,
    **{**texts(*CARD_FIELDS), "is_furnished": BooleanType()},
    location=build_struct(
        neighborhood=STRING, coordinates=build_struct(latitude=DOUBLE, longitude=DOUBLE)
    ),
    costs_formatted=build_struct(price=STRING, currency=STRING),
    availability=ArrayType(build_struct(date_from=STRING, date_to=STRING)),
    facilities=build_struct(**texts(*PUBLISHED_FACILITIES)),
    first_published=DATE,
)
STORED_IMAGES_SCHEMA = build_struct(**_IDENTITY_FIELDS, images=ArrayType(STRING))
# A partner's feed is authoritative for a city only on days when it has listings there. Each (city, partner) pair
# is a bucket, so a daily merge reads and writes only the affected ones. The manually maintained list of displayed
# cities bounds the bucket count.
_CITY_PARTNER_BUCKETS = BucketSpec("xxhash64(city_id, partner)")


def build_daily_versions(documents: DataFrame, cities: DataFrame) -> DataFrame:
    """Return one row per feed date and listing in the given cities, nested to match the storage schema.

    Listings without images cannot be displayed, so deduplication prefers the day's last row with images.
    """
    listings = keep_allowed(
        documents.filter("housing_id IS NOT NULL"),
        cities.select("city_id"),
        ["city_id"],
    )
    listings = listings.withColumn("has_images", expr("size(images) > 0"))
    return get_latest_records(
        listings, ["feed_date", *LISTING_KEY], ["has_images", "row_no"]
    ).selectExpr(
        "feed_date",
        *_IDENTITY_FIELDS,
        "feed_date AS last_written",
        *CARD_FIELDS,
        "struct(neighborhood, struct(latitude, longitude) AS coordinates) AS location",
        "struct(formatted_price AS price, currency) AS costs_formatted",
        "availability",
        f"struct({', '.join(PUBLISHED_FACILITIES)}) AS facilities",
        "images",
        "has_images",
    )


def _merge_daily_versions(
    table: KeyedTable,
    schema: StructType,
    versions: DataFrame,
    touched: Mapping[date, Collection[int]],
    on_insert: Mapping[str, Column],
) -> None:
    source_columns = [name for name in schema.names if name not in on_insert]
    merge_options = {
        "writable": "has_images",
        "on_insert": on_insert,
        "ignore": ["last_written"],
    }
    for day, buckets in touched.items():
        if str(day) >= table.label:
            updates = versions.filter(col("feed_date") == day).selectExpr(
                *source_columns, "has_images"
            )
            table.replace(
                merge(
                    table.read(schema, buckets=buckets),
                    updates,
                    table.keys,
                    **merge_options,
                ),
                str(day),
                buckets,
            )


class ListingStore:
    """Store for published listings, with images in a separate table so listing cards load faster.

    Both tables apply the same merge logic to the same rows, so deleting a listing also deletes its images.
    Each table tracks its own last published date, so a lagging table catches up after an interrupted run.
    """

    def __init__(self, lake: Lake):
        self.spark = lake.spark
        self.listings = lake.keyed_table(
            LISTING_STORE, LISTING_KEY, buckets=_CITY_PARTNER_BUCKETS
        )
        self.images = lake.keyed_table(
            IMAGE_STORE, LISTING_KEY, buckets=_CITY_PARTNER_BUCKETS
        )

    def publish(
        self,
        documents: DataFrame,
        cities: DataFrame,
        feed_dates: Sequence[date] | None = None,
    ) -> list[date]:
        """Merge the documents for the given cities in feed date order, and return the feed dates.

        Dates before the last published date are skipped to avoid restoring stale listings.
        """
        observation = Observation()
        scopes = expr(
            f"collect_set(struct(feed_date, {_CITY_PARTNER_BUCKETS.number})) AS scopes"
        )
        versions = materialize(
            build_daily_versions(documents, cities).observe(observation, scopes),
            "feed_date",
        )
        buckets_by_date = defaultdict(list)
        for day, bucket in observation.get["scopes"]:
            buckets_by_date[day].append(bucket)
        touched = {
            day: buckets_by_date.get(day, [])
            for day in sorted(buckets_by_date if feed_dates is None else feed_dates)
        }
        on_insert = {"first_published": col("last_written")}
        run_concurrently(
            self.spark,
            partial(
                _merge_daily_versions,
                self.listings,
                STORED_LISTING_SCHEMA,
                versions,
                touched,
                on_insert,
            ),
            partial(
                _merge_daily_versions,
                self.images,
                STORED_IMAGES_SCHEMA,
                versions,
                touched,
                {},
            ),
        )
        return list(touched)

    def read(self) -> DataFrame:
        """Return flattened listings joined with their images, as of the latest date published to both tables."""
        as_of = min(self.listings.label, self.images.label)
        listings = self.listings.read(STORED_LISTING_SCHEMA, as_of=as_of)
        images = self.images.read(STORED_IMAGES_SCHEMA, as_of=as_of)
        return listings.join(images, list(_IDENTITY_FIELDS), "left").selectExpr(
            *_IDENTITY_FIELDS,
            "first_published",
            "last_written",
            *CARD_FIELDS,
            "location.neighborhood",
            "location.coordinates.*",
            "costs_formatted.price AS formatted_price",
            "costs_formatted.currency",
            "availability",
            "facilities.*",
            "images",
        )

    def changes_on(self, feed_dates: Sequence[date]) -> DataFrame:
        """Return the listings inserted, updated or deleted on each of `feed_dates`."""
        labels = list(map(str, feed_dates))
        listings, images = (
            table.actions(labels, build_struct(**_IDENTITY_FIELDS))
            for table in (self.listings, self.images)
        )
        return (
            listings.union(images)
            .distinct()
            .selectExpr("date(label) AS feed_date", *_IDENTITY_FIELDS, "action")
        )


def publish_listings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    feed_dates: Sequence[date] | None = None,
    places_date: date | None = None,
    market: Market = SPAIN,
) -> DataFrame:
    """Merge the housing feeds into the listing and image tables in date order, and return the published listings."""
    lake = Lake(spark, output)
    store = ListingStore(lake)
    cities = load_market_cities(lake, source, market, places_date)
    store.publish(
        listing_documents(spark, source, feed_dates=feed_dates, market=market),
        cities,
        feed_dates,
    )
    return store.read()


def listing_change_log(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    feed_dates: Sequence[date] | None = None,
    places_date: date | None = None,
    market: Market = SPAIN,
) -> DataFrame:
    """Publish the housing feeds and write a daily change log for incremental downstream syncs."""
    lake = Lake(spark, output)
    store = ListingStore(lake)
    cities = load_market_cities(lake, source, market, places_date)
    resolved_dates = store.publish(
        listing_documents(spark, source, feed_dates=feed_dates, market=market),
        cities,
        feed_dates,
    )
    return lake.store_days(
        LISTING_CHANGES, store.changes_on(resolved_dates), resolved_dates
    )
