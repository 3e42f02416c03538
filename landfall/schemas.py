"""Explicit schemas for the raw tables. The library never infers a schema from data."""

import re

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def texts(*names: str) -> dict[str, DataType]:
    """Map each name to the string type, for unpacking into `build_struct`."""
    return dict.fromkeys(names, STRING)


def drop_fields(schema: StructType, *names: str) -> StructType:
    return StructType([field for field in schema if field.name not in names])


COUNTRY_DETAILS = build_struct(
    geonameid=LONG,
    name=STRING,
    population=LONG,
    **texts("country_2_code", "country_3_code", "capital_name"),
    capital_geonameid=LONG,
    **texts("area_size", "languages", "territories"),
    total_cities=INT,
    **texts("currency_code", "timezone_code", "continent_name"),
)

COUNTRY_FIGURES = build_struct(
    row_no=LONG,
    **texts("file_path", "country_code", "values_per_year", "country_name"),
    **texts("last_figure", "previous_figure", "reference_period", "unit"),
)

LOOKUP_MAPS = build_struct(
    row_no=LONG,
    map_name=STRING,
    city_id=LONG,
    **texts("city_name", "two_digit_postal_code", "link_name", "link_url"),
    **texts("source_subcategory", "mapped_subcategory", "country_name", "country_code"),
)

CITY_DETAILS = build_struct(
    row_no=LONG,
    geonameid=LONG,
    name=STRING,
    population=LONG,
    latitude=DOUBLE,
    longitude=DOUBLE,
    **texts("country_2_code", "country_3_code"),
    division_geonameid=LONG,
)

PLACE_PRICES = build_struct(
    row_no=LONG,
    **texts("file_path", "city_name", "country_name", "country_code", "cost"),
)

HOURLY_READINGS = build_struct(
    city_id=LONG,
    series=STRING,
    reading_time=TIMESTAMP_NTZ,
    timezone=STRING,
    cloud_cover_percent=INT,
    humidity_percent=INT,
    european_aqi=INT,
    fetched_at=TIMESTAMP_NTZ,
)

DAILY_WEATHER = build_struct(
    city_id=LONG,
    reading_date=DATE,
    timezone=STRING,
    sunrise=TIMESTAMP_NTZ,
    sunset=TIMESTAMP_NTZ,
    mean_temperature_celsius=DOUBLE,
    precipitation_hours=DOUBLE,
)

# Facilities published in listing documents. `FACILITIES` adds those that appear only in the feed.
PUBLISHED_FACILITIES = (
    "total_size",
    "bedrooms",
    "air_conditioning",
    "balcony_terrace",
    "bathroom",
    "garden",
    "kitchen",
    "parking",
    "pets",
    "wheelchair_accessible",
    "basement",
    "dishwasher",
    "washing_machine",
    "dryer",
    "heating",
)
FACILITIES = (
    *PUBLISHED_FACILITIES,
    "room_furniture",
    "bedroom_furnished",
    "wifi",
    "desk",
    "smoking",
)
IMAGE_SIZES = ("s320x240", "s640x480", "s1024x768")

NESTED_LISTINGS = build_struct(
    row_no=LONG,
    feed_date=DATE,
    id=LONG,
    **texts(
        "title",
        "description",
        "original_link",
        "kind_label",
        "type_label",
        "published",
        "updated",
    ),
    feed_rank=LONG,
    minimum_stay_months=LONG,
    available=ArrayType(build_struct(date_from=STRING, date_to=STRING)),
    costs=build_struct(price=LONG, deposit=LONG, currency=STRING),
    costs_formatted=build_struct(price=STRING, deposit=STRING, currency=STRING),
    facilities=build_struct(**dict.fromkeys(FACILITIES, build_struct(value=STRING))),
    images=ArrayType(
        build_struct(
            original_link=STRING,
            categories=ArrayType(STRING),
            sizes=build_struct(
                **dict.fromkeys(
                    IMAGE_SIZES, build_struct(height=LONG, width=LONG, link=STRING)
                )
            ),
        )
    ),
    location=build_struct(
        **texts(
            "city", "country", "country_code", "neighborhood", "postal_code", "street"
        ),
        coordinates=build_struct(latitude=STRING, longitude=STRING),
    ),
)

# JSON feed keys are the camelCase field names, with these exceptions.
_FEED_FIELD_ALIASES = {
    "feed_rank": "rank",
    "date_from": "from",
    "date_to": "to",
    **{size: size.removeprefix("s") for size in IMAGE_SIZES},
}
# Envelope key that holds the listings array in a JSON feed response.
LISTINGS_ENVELOPE = "listings"


def feed_key(name: str) -> str:
    """Return the JSON housing feed's source key for a schema field name."""
    return _FEED_FIELD_ALIASES.get(name) or re.sub(
        "_(.)", lambda match: match[1].upper(), name
    )


FLAT_LISTINGS = build_struct(
    row_no=LONG,
    feed_date=DATE,
    **texts(
        "id",
        "property_id",
        "url",
        "title",
        "ad_type",
        "content",
        "price",
        "currency_code",
    ),
    **texts(
        "rooms",
        "bathrooms",
        "address",
        "postcode",
        "city",
        "country",
        "latitude",
        "longitude",
    ),
    **texts(
        "is_furnished",
        "bills_included",
        "billing_cycle",
        "availability",
        "created_at",
        "updated_at",
    ),
    **texts("picture_urls", "minimum_stay", "cancellation_policy", "maximum_guests"),
)

# Paths within the XML feed's <ad> element for columns that do not map to a direct child of the same name.
AD_XML_PATHS = {
    "ad_type": "type",
    "picture_urls": "pictures/picture/picture_url",
    "minimum_stay": "requisites/conditions/minimum_stay",
    "cancellation_policy": "requisites/conditions/cancellation_policy",
    "maximum_guests": "requisites/conditions/maximum_guests",
}

COMMUNITY_EVENTS = build_struct(
    row_no=LONG,
    feed_date=DATE,
    **texts("event_id", "title", "description", "venue_name", "venue_address"),
    latitude=DOUBLE,
    longitude=DOUBLE,
    **texts("event_url", "image_url", "starts_at"),
    going_count=INT,
)

TICKETED_EVENTS = build_struct(
    row_no=LONG,
    feed_date=DATE,
    **texts("country", "state", "city", "venue", "location", "coordinates"),
    event_id=LONG,
    **texts("plan_name_es", "affiliate_url", "plan_url", "description"),
    plan_rating=INT,
    **texts("start_date", "end_date", "sessions"),
    remaining_days=INT,
    minimum_price=DOUBLE,
    **texts(
        "currency",
        "ticket_prices",
        "availability_of_tickets",
        "category",
        "subcategory",
    ),
    **texts("additional_notes", "photo_1", "photo_2"),
)

# The catalog's source columns, in file order.
CATALOG_RECORD = drop_fields(TICKETED_EVENTS, "row_no", "feed_date")

LANDED_PAYLOADS = build_struct(
    payload_id=LONG,
    source=STRING,
    request_key=STRING,
    city_id=LONG,
    page=INT,
    http_status=INT,
    fetched_at=TIMESTAMP_NTZ,
    body=STRING,
)

PARTNER_PAYLOADS = drop_fields(LANDED_PAYLOADS, "city_id", "page")

PAGES = build_struct(page_id=LONG, url=STRING, html=STRING)

RAW_TABLES = {
    "country_details": COUNTRY_DETAILS,
    "country_figures": COUNTRY_FIGURES,
    "lookup_maps": LOOKUP_MAPS,
    "city_details": CITY_DETAILS,
    "place_prices": PLACE_PRICES,
    "hourly_readings": HOURLY_READINGS,
    "daily_weather": DAILY_WEATHER,
    "nested_listings": NESTED_LISTINGS,
    "flat_listings": FLAT_LISTINGS,
    "community_events": COMMUNITY_EVENTS,
    "ticketed_events": TICKETED_EVENTS,
    "landed_payloads": LANDED_PAYLOADS,
    "partner_payloads": PARTNER_PAYLOADS,
    "pages": PAGES,
}

FEED_TABLES = (
    "nested_listings",
    "flat_listings",
    "community_events",
    "ticketed_events",
)
PLACE_TABLES = (
    "city_details",
    "country_details",
    "country_figures",
    "place_prices",
    "daily_weather",
    "hourly_readings",
)

# Source columns that jobs assume are populated. The other keys are derived from file paths and line order.
REQUIRED_COLUMNS = {
    "country_details": ("geonameid", "name", "country_2_code", "country_3_code"),
    "city_details": ("geonameid", "country_2_code", "country_3_code"),
    "place_prices": ("country_name", "country_code"),
    "country_figures": ("country_code",),
    "hourly_readings": ("reading_time", "timezone"),
    "daily_weather": ("reading_date", "timezone"),
    "nested_listings": ("id",),
    "community_events": ("event_id",),
}
