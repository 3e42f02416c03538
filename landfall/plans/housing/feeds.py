"""Conform the two housing feeds: nested JSON listings and flat text ads."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count_if, expr, lit

from landfall.functions.columns import any_equals, recode
from landfall.functions.numbers import format_price
from landfall.operators.joins import prefix_join
from landfall.operators.reshape import (
    flatten,
    namespace_ids,
    null_struct_names,
    unwrap_fields,
)
from landfall.runtime.session import run_concurrently
from landfall.schemas import FACILITIES, IMAGE_SIZES, NESTED_LISTINGS
from landfall.settings import SPAIN, Market
from landfall.sources.lake import Dataset, Lake
from landfall.sources.tables import resolve_feed_dates, read_feed, read_lookup

NESTED_PARTNER, FLAT_PARTNER = "nested", "flat"
CONFORMED_NESTED = Dataset(
    "conformed/nested_listings", "json", "feed_date", partition_by=("city_id",)
)
CONFORMED_FLAT = Dataset(
    "conformed/flat_listings", "json", "feed_date", partition_by=("city_id",)
)
LISTING_COUNTS = CONFORMED_NESTED.report("listing_counts")

# Tracking query string that the flat feed's partner uses to attribute referrals to the site.
AFFILIATE_SUFFIX = "/?mtm_campaign=site&mtm_source=Affiliate"
# Maps the flat feed's ad types to the site's housing kinds.
KIND_LABELS = {"Rooms": "private room", "Beds": "private room", "Flats": "entire place"}
_LEADING_COLUMNS = ("row_no", "city_id", "housing_id", "partner", "link")


def _assign_cities(
    listings: DataFrame, postcode_column: str, cities_to_show: DataFrame
) -> DataFrame:
    """Add `city_id` by mapping the postcode's two-character province prefix to a displayed city."""
    prefixes = cities_to_show.select("two_digit_postal_code", "city_id")
    return prefix_join(listings, postcode_column, prefixes, "two_digit_postal_code", 2)


def _move_columns_first(df: DataFrame, *columns: str) -> DataFrame:
    return df.selectExpr(*columns, f"* EXCEPT ({', '.join(columns)})")


def conform_nested(
    feed: DataFrame, cities_to_show: DataFrame, country_code: str = SPAIN.alpha_2
) -> DataFrame:
    """Filter listings to one country, add city and site-wide IDs, and unwrap facility values. Output stays nested."""
    country_listings = feed.filter(col("location.country_code") == country_code)
    listings = unwrap_fields(
        _assign_cities(country_listings, "location.postal_code", cities_to_show),
        "facilities",
    )
    is_furnished = any_equals(
        ["facilities.room_furniture", "facilities.bedroom_furnished"], "yes"
    )
    listings = (
        namespace_ids(listings, "id", "housing_id", NESTED_PARTNER, "ha")
        .withColumn("is_furnished", is_furnished)
        .withColumnsRenamed({"original_link": "link", "available": "availability"})
        .drop("id")
    )
    return _move_columns_first(listings, *_LEADING_COLUMNS, "is_furnished")


def conform_flat(
    feed: DataFrame,
    cities_to_show: DataFrame,
    country: str = SPAIN.name,
    link_suffix: str = AFFILIATE_SUFFIX,
) -> DataFrame:
    """Filter ads to one country, add city and site-wide IDs, and derive fields to match the nested feed."""
    ads = _assign_cities(
        feed.filter(col("country") == country), "postcode", cities_to_show
    )
    derived_columns = {
        "link": concat("url", lit(link_suffix)),
        "kind_label": recode("ad_type", KIND_LABELS),
        "formatted_price": format_price("price"),
        "currency": col("currency_code"),
        "feed_rank": expr("0L"),
        "images": col("picture_urls"),
        "description": expr("coalesce(content, '')"),
    }
    ads = namespace_ids(ads, "id", "housing_id", FLAT_PARTNER, "un").withColumns(
        derived_columns
    )
    ads = ads.drop("url", "currency_code", "picture_urls", "content")
    return _move_columns_first(
        ads, *dict.fromkeys([*_LEADING_COLUMNS, *derived_columns])
    )


def flatten_nested_listings(
    listings: DataFrame, value_template: str, listed_if: str = "true"
) -> DataFrame:
    """Flatten listings for tools that support only one level of nesting.

    Structs become `parent_field` columns, image sizes move to a separate array, and facilities become an
    array of name/value pairs. `value_template` and `listed_if` are SQL templates for a facility's value and
    inclusion condition, with `{}` as the placeholder for its name.
    """
    facility_entries_sql = ", ".join(
        f"IF({listed_if.format(name)}, struct('{name}' AS name, {value_template.format(name)} AS value), NULL)"
        for name in sorted(FACILITIES)
    )
    size_entries_sql = ", ".join(
        f"IF(image.sizes.{name} IS NULL, NULL, struct(image_no AS image_no, '{name}' AS size_name, "
        f"image.sizes.{name}.height, image.sizes.{name}.width, image.sizes.{name}.link))"
        for name in sorted(IMAGE_SIZES)
    )
    image_sql = "IF(image IS NULL, NULL, struct(image.original_link, image.categories))"
    image_sizes_sql = f"flatten(transform(images, (image, image_no) -> array_compact(array({size_entries_sql}))))"
    replacements = {
        "facilities": [
            f"IF(facilities IS NULL, NULL, array_compact(array({facility_entries_sql}))) AS facilities"
        ],
        "images": [
            f"transform(images, image -> {image_sql}) AS images",
            f"coalesce({image_sizes_sql}, array()) AS image_sizes",
        ],
    }
    columns = (
        column for name in listings.columns for column in replacements.get(name, [name])
    )
    return flatten(listings.selectExpr(*columns))


def flatten_raw_feed(feed: DataFrame) -> DataFrame:
    """Flatten the raw feed, listing null structs in `null_structs` since flattening loses that information."""
    annotated = feed.withColumn("null_structs", null_struct_names(NESTED_LISTINGS))
    return flatten_nested_listings(
        annotated, "facilities.{}.value", listed_if="facilities.{} IS NOT NULL"
    )


def store_nested(
    lake: Lake,
    feed: DataFrame,
    cities_to_show: DataFrame,
    feed_dates: Sequence[date],
    market: Market = SPAIN,
) -> DataFrame:
    """Conform and store the nested feed, and write a report of total and in-market listing counts per day."""
    conformed = conform_nested(feed, cities_to_show, market.alpha_2)
    market_count = count_if(col("location.country_code") == market.alpha_2).alias(
        "market_listings"
    )
    counts = feed.groupBy("feed_date").agg(
        expr("count(*) AS all_listings"), market_count
    )
    stored, _ = run_concurrently(
        lake.spark,
        lambda: lake.store_days(CONFORMED_NESTED, conformed, feed_dates),
        lambda: lake.write_days(LISTING_COUNTS, counts, feed_dates),
    )
    return stored


def conform_nested_listings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    feed_dates: Sequence[date] | None = None,
    market: Market = SPAIN,
) -> DataFrame:
    """Conform the JSON housing feed and write it partitioned by feed date and city."""
    feed = read_feed(spark, source, "nested_listings", feed_dates)
    cities_to_show = read_lookup(spark, source, "cities_to_show")
    resolved_dates = resolve_feed_dates(feed_dates, feed)
    conformed = store_nested(
        Lake(spark, output), feed, cities_to_show, resolved_dates, market
    )
    reordered = conformed.selectExpr(
        "* EXCEPT (availability, facilities)", "availability", "facilities"
    )
    return flatten_nested_listings(reordered, "facilities.{}")


def conform_flat_listings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    feed_dates: Sequence[date] | None = None,
    country: str = SPAIN.name,
    link_suffix: str = AFFILIATE_SUFFIX,
) -> DataFrame:
    """Conform the flat housing feed and write it partitioned by feed date and city."""
    feed = read_feed(spark, source, "flat_listings", feed_dates)
    conformed = conform_flat(
        feed, read_lookup(spark, source, "cities_to_show"), country, link_suffix
    )
    Lake(spark, output).write_days(
        CONFORMED_FLAT, conformed, resolve_feed_dates(feed_dates, feed)
    )
    return conformed
