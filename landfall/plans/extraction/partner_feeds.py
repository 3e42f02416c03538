"""Extract daily partner feeds from raw responses: community events in JSON and housing ads in XML."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    posexplode,
    transform,
)
from pyspark.sql.types import ArrayType

from landfall.functions.json_values import json_value
from landfall.functions.text import blank_to_null
from landfall.operators.xml_records import parse_xml_records
from landfall.plans.extraction.payloads import (
    Extraction,
    get_valid_documents,
    is_successful_response,
    with_feed_date,
)
from landfall.schemas import (
    AD_XML_PATHS,
    DOUBLE,
    FLAT_LISTINGS,
    INT,
    STRING,
    build_struct,
    texts,
    drop_fields,
)
from landfall.sources.lake import Dataset

EXTRACTED_EVENTS = Dataset("extracted/community_events", "csv", "feed_date")
EXTRACTED_ADS = Dataset("extracted/flat_listings", "csv", "feed_date")

_EVENT_EDGES_SCHEMA = ArrayType(
    build_struct(
        node=build_struct(
            **texts("id", "title", "description", "eventUrl", "dateTime"),
            venue=build_struct(name=STRING, address=STRING, lat=DOUBLE, lng=DOUBLE),
            image=build_struct(source=STRING),
            going=INT,
        )
    )
)

_AD_COLUMNS = drop_fields(FLAT_LISTINGS, "row_no", "feed_date").names
_AD_LIST_PATHS = {"picture_urls": AD_XML_PATHS["picture_urls"]}


def decode_events(payloads: DataFrame) -> DataFrame:
    """Return one flat row per event in each valid group response, with upcoming events before past events."""
    edges = (
        coalesce(
            json_value(
                "document",
                f"$.data.groupByUrlname.{events_key}.edges",
                _EVENT_EDGES_SCHEMA,
            ),
            array(),
        )
        for events_key in ("upcomingEvents", "pastEvents")
    )
    groups = with_feed_date(get_valid_documents(payloads))
    events = groups.select("*", posexplode(concat(*edges)).alias("position", "edge"))
    return events.selectExpr(
        "payload_id",
        "fetched_at",
        "position",
        "feed_date",
        "edge.node.id AS event_id",
        "edge.node.title",
        "edge.node.description",
        "edge.node.venue.name AS venue_name",
        "edge.node.venue.address AS venue_address",
        "edge.node.venue.lat AS latitude",
        "edge.node.venue.lng AS longitude",
        "edge.node.eventUrl AS event_url",
        "edge.node.image.source AS image_url",
        "edge.node.dateTime AS starts_at",
        "edge.node.going AS going_count",
    )


def extract_community_events(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    feed_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Flatten the upcoming and past events of community group responses into the daily event catalog."""
    job = Extraction(spark, source, output, "community_events", feed_dates=feed_dates)
    return job.store_feed(EXTRACTED_EVENTS, decode_events(job.payloads))


def decode_ads(payloads: DataFrame) -> DataFrame:
    """Return one row per ad in each valid XML response. Fields stay strings to preserve leading zeros in postcodes."""
    feeds = with_feed_date(payloads.filter(is_successful_response())).select(
        "payload_id", "fetched_at", "feed_date", "body"
    )
    scalar_paths = {
        name: AD_XML_PATHS.get(name, name)
        for name in _AD_COLUMNS
        if name not in _AD_LIST_PATHS
    }
    ads = parse_xml_records(feeds, "body", "ad", scalar_paths, _AD_LIST_PATHS)
    delimited_cols = {
        name: array_join(transform(name, blank_to_null), ";") for name in _AD_LIST_PATHS
    }
    cleaned_cols = (blank_to_null(name).alias(name) for name in _AD_COLUMNS)
    return ads.withColumns(delimited_cols).select(
        "payload_id", "fetched_at", "position", "feed_date", *cleaned_cols
    )


def extract_listing_xml(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    feed_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Flatten the XML housing feed into one row of string fields per ad."""
    job = Extraction(spark, source, output, "listing_xml", feed_dates=feed_dates)
    return job.store_feed(EXTRACTED_ADS, decode_ads(job.payloads))
