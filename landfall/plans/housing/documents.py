"""Normalise both housing feeds into a common, typed listing document schema."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring

from landfall.functions.numbers import EXACT_DECIMAL_TYPE, plain_number
from landfall.functions.text import parse_flag
from landfall.operators.ranking import get_latest_feed_entries
from landfall.operators.reshape import field_or_null, union_by_name
from landfall.plans.housing.feeds import (
    FLAT_PARTNER,
    NESTED_PARTNER,
    conform_flat,
    conform_nested,
)
from landfall.schemas import PUBLISHED_FACILITIES
from landfall.settings import SPAIN, Market
from landfall.sources.tables import read_feed, read_lookup

# A listing card on the site shows a teaser of this many characters and links to the full text.
TEASER_LENGTH = 250
CARD_FIELDS = (
    "title",
    "description",
    "link",
    "kind_label",
    "type_label",
    "is_furnished",
    "created_at",
)
DOCUMENT_FIELDS = (
    *CARD_FIELDS,
    "neighborhood",
    "latitude",
    "longitude",
    "formatted_price",
    "currency",
    "availability",
    *PUBLISHED_FACILITIES,
    "images",
)
LISTING_KEY = ("city_id", "housing_id")


def _normalise_nested(listings: DataFrame) -> DataFrame:
    fields = {
        "created_at": "published",
        "neighborhood": "location.neighborhood",
        "latitude": "location.coordinates.latitude",
        "longitude": "location.coordinates.longitude",
        "formatted_price": "costs_formatted.price",
        "currency": "costs_formatted.currency",
        "images": "coalesce(array_compact(images.sizes.s640x480.link), array())",
    }
    facilities = {
        name: field_or_null(listings, f"facilities.{name}")
        for name in PUBLISHED_FACILITIES
    }
    return listings.withColumns(
        {**{name: F.expr(expr) for name, expr in fields.items()}, **facilities}
    )


def _normalise_flat(ads: DataFrame) -> DataFrame:
    fields = {
        **dict.fromkeys(
            ["neighborhood", "type_label", *PUBLISHED_FACILITIES],
            F.expr("string(NULL)"),
        ),
        "bedrooms": col("rooms"),
        "is_furnished": parse_flag("is_furnished"),
        "availability": F.expr(
            "array(struct(availability AS date_from, string(NULL) AS date_to))"
        ),
        "images": F.expr("coalesce(array_remove(split(images, ';'), ''), array())"),
    }
    return ads.withColumns(fields)


_NORMALISERS_BY_PARTNER = {
    NESTED_PARTNER: _normalise_nested,
    FLAT_PARTNER: _normalise_flat,
}


def build_listing_documents(feeds_by_partner: Mapping[str, DataFrame]) -> DataFrame:
    """Build one listing document per row of the conformed feeds, which are keyed by partner.

    An unknown partner raises `ValueError`. A row whose `partner` does not match its feed fails at execution time.
    """
    unknown_partners = sorted(set(feeds_by_partner) - set(_NORMALISERS_BY_PARTNER))
    if unknown_partners:
        raise ValueError(f"unknown housing partner: {', '.join(unknown_partners)}")

    def normalise_feed(partner: str, listings: DataFrame) -> DataFrame:
        error_sql = "raise_error(concat_ws(': ', 'unknown housing partner', partner))"
        partner_check_sql = (
            f"IF(partner = '{partner}', partner, {error_sql}) AS partner"
        )
        key_columns = ["row_no", "city_id", "feed_date", "housing_id"]
        return _NORMALISERS_BY_PARTNER[partner](listings).selectExpr(
            partner_check_sql, *key_columns, *DOCUMENT_FIELDS
        )

    return union_by_name(
        normalise_feed(*item) for item in feeds_by_partner.items()
    ).withColumns(
        {
            "description": substring("description", 1, TEASER_LENGTH),
            "latitude": plain_number("latitude"),
            "longitude": plain_number("longitude"),
        }
    )


def listing_documents(
    spark: SparkSession,
    source: str,
    *,
    feed_dates: Sequence[date] | None = None,
    market: Market = SPAIN,
) -> DataFrame:
    """Read both housing feeds and normalise them into typed listing documents with image links."""
    cities_to_show = read_lookup(spark, source, "cities_to_show")
    nested_df = conform_nested(
        read_feed(spark, source, "nested_listings", feed_dates),
        cities_to_show,
        market.alpha_2,
    )
    flat_df = conform_flat(
        read_feed(spark, source, "flat_listings", feed_dates),
        cities_to_show,
        market.name,
    )
    return build_listing_documents({NESTED_PARTNER: nested_df, FLAT_PARTNER: flat_df})


def get_latest_listings(documents: DataFrame) -> DataFrame:
    """Return the latest document for each listing, adding `rent` as an exact decimal (null unless positive)."""
    listings = get_latest_feed_entries(documents, *LISTING_KEY)
    listings = listings.withColumn(
        "rent", plain_number("formatted_price", EXACT_DECIMAL_TYPE)
    )
    return listings.withColumn("rent", F.expr("IF(rent > 0, rent, NULL)"))
