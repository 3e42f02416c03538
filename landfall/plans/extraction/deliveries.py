"""Extract the nested housing feed and the ticket catalog from raw partner responses."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    get,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField

from landfall.functions.dates import format_folder_name
from landfall.functions.json_values import json_value, parse_json_object
from landfall.functions.numbers import plain_number
from landfall.functions.text import has_text
from landfall.operators.reshape import rename_fields, with_column_no_pushdown
from landfall.plans.extraction.payloads import is_successful_response, with_feed_date
from landfall.plans.housing.feeds import flatten_raw_feed
from landfall.runtime.scratch import materialize
from landfall.runtime.session import run_concurrently
from landfall.runtime.sizing import spread
from landfall.schemas import (
    CATALOG_RECORD,
    LISTINGS_ENVELOPE,
    NESTED_LISTINGS,
    PARTNER_PAYLOADS,
    feed_key,
    drop_fields,
)
from landfall.sources.json_files import write_ordered_json_arrays
from landfall.sources.lake import Dataset, Lake
from landfall.sources.tables import resolve_feed_dates, read_table

NESTED_SOURCE = "nested_feed"
CATALOG_SOURCE = "ticket_catalog"
EXTRACTED_LISTINGS = Dataset("extracted/nested_listings", "json", "feed_date")
EXTRACTED_CATALOG = Dataset("extracted/ticketed_events", "csv", "feed_date")
MALFORMED_LINES = Dataset(
    "extracted/ticketed_event_lines", date_column="feed_date"
).quarantine()

_LISTING_SCHEMA = drop_fields(NESTED_LISTINGS, "row_no", "feed_date")
_LINEAGE_COLUMNS = ("payload_id", "fetched_at", "feed_date")
# A field either contains no quotes or is fully quoted, with embedded quotes escaped by doubling.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def read_deliveries(
    spark: SparkSession,
    source: str,
    payload_source: str,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Read one partner's responses, adding the fetch date as `feed_date`."""
    payloads = with_feed_date(
        read_table(spark, source, "partner_payloads").filter(
            col("source") == payload_source
        )
    )
    return payloads if days is None else payloads.filter(col("feed_date").isin(*days))


def _explode_entries(payloads: DataFrame, entries: Column) -> DataFrame:
    """Explode `entries` into `position` and `entry`. A null array yields one row with the payload in `failed`."""
    with_entries = with_column_no_pushdown(spread(payloads), "entries", entries)
    failed_payload = when(col("entries").isNull(), struct(*PARTNER_PAYLOADS.names))
    df = with_entries.select(
        *_LINEAGE_COLUMNS, "entries", explode(array(failed_payload)).alias("failed")
    )
    df = df.select(
        *_LINEAGE_COLUMNS,
        "failed",
        posexplode_outer("entries").alias("position", "entry"),
    )
    return df.filter("position IS NOT NULL OR failed IS NOT NULL")


def get_failed_deliveries(decoded: DataFrame) -> DataFrame:
    """Return the payloads that `decode_listings` or `decode_catalog` could not decode."""
    return decoded.filter("failed IS NOT NULL").select("failed.*", "feed_date")


def decode_listings(payloads: DataFrame) -> DataFrame:
    """Decode responses into one nested row per listing. A type mismatch nulls only the affected value."""
    listings = parse_json_object("body", f"$.{LISTINGS_ENVELOPE}", "array<variant>")
    exploded = _explode_entries(payloads, when(col("http_status") == 200, listings))
    listing = json_value("entry", "$", rename_fields(_LISTING_SCHEMA, feed_key)).cast(
        _LISTING_SCHEMA
    )
    return with_column_no_pushdown(exploded, "entry", listing).select(
        *_LINEAGE_COLUMNS, "position", "failed", "entry.*"
    )


def extract_nested_listings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    feed_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Extract listings from JSON housing responses, and write them as JSON array files per feed date."""
    lake = Lake(spark, output)
    decoded = materialize(
        decode_listings(read_deliveries(spark, source, NESTED_SOURCE, feed_dates)),
        "feed_date",
    )
    days = resolve_feed_dates(feed_dates, read_deliveries(spark, source, NESTED_SOURCE))
    listings = decoded.filter("failed IS NULL")

    def write_partition(day: date) -> None:
        daily_listings = listings.filter(col("feed_date") == day).drop(
            "feed_date", "failed"
        )
        folder = lake.path(f"{EXTRACTED_LISTINGS.name}/{format_folder_name(day)}")
        write_ordered_json_arrays(
            daily_listings,
            folder,
            ["fetched_at", "payload_id"],
            "position",
            mode="overwrite",
        )

    write_quarantine = partial(
        lake.write_days,
        EXTRACTED_LISTINGS.quarantine(),
        get_failed_deliveries(decoded),
        days,
    )
    run_concurrently(
        spark, write_quarantine, *(partial(write_partition, day) for day in days)
    )
    return flatten_raw_feed(
        listings.select("payload_id", "position", "feed_date", *_LISTING_SCHEMA.names)
    )


def _unquote_csv_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _cast_field(text: Column, column: StructField) -> Column:
    if isinstance(column.dataType, StringType):
        return text
    if isinstance(column.dataType, IntegralType):
        text = when(~text.contains("."), text)
    return plain_number(text, column.dataType.simpleString())


def decode_catalog(payloads: DataFrame) -> DataFrame:
    """Parse each CSV line after the header, mapping columns by position. Invalid lines are kept in `malformed`."""
    lines = F.filter(split("body", r"[\r\n]+"), lambda line: has_text(line))
    exploded = _explode_entries(
        payloads,
        when(is_successful_response(), F.filter(lines, lambda _, index: index > 0)),
    )
    is_well_formed = col("entry").rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
    )
    fields = transform(
        regexp_extract_all(
            concat("entry", lit(",")), lit(f"({_CSV_FIELD_PATTERN}),"), 1
        ),
        _unquote_csv_field,
    )
    typed_cols = (
        _cast_field(get("fields", index), column).alias(column.name)
        for index, column in enumerate(CATALOG_RECORD)
    )
    malformed = when(col("fields").isNull(), col("entry")).alias("malformed")
    parsed = with_column_no_pushdown(exploded, "fields", when(is_well_formed, fields))
    return parsed.select(
        *_LINEAGE_COLUMNS, "position", "failed", malformed, *typed_cols
    )


def extract_ticket_catalog(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    feed_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Decode ticket catalogs into typed rows, ignoring their headers, and quarantine malformed lines."""
    lake = Lake(spark, output)
    decoded = materialize(
        decode_catalog(read_deliveries(spark, source, CATALOG_SOURCE, feed_dates))
    )
    days = resolve_feed_dates(
        feed_dates, read_deliveries(spark, source, CATALOG_SOURCE)
    )
    keys = ["payload_id", "position", "feed_date"]
    valid_events = decoded.filter("failed IS NULL AND malformed IS NULL").select(
        *keys, *CATALOG_RECORD.names
    )
    malformed_lines = decoded.filter("malformed IS NOT NULL").select(
        *keys, col("malformed").alias("line")
    )
    stored_events, *_ = run_concurrently(
        spark,
        lambda: lake.store_days(EXTRACTED_CATALOG, valid_events, days),
        lambda: lake.write_days(MALFORMED_LINES, malformed_lines, days),
        lambda: lake.write_days(
            EXTRACTED_CATALOG.quarantine(), get_failed_deliveries(decoded), days
        ),
    )
    return stored_events
