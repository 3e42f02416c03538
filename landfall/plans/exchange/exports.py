"""Export raw tables in the file layouts used by partners and legacy tools.

Each job reads back and returns the data it wrote, so its result verifies that the export is
complete. The JSON feed and the weather directory tree can be reused as input to the other jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_format, expr

from landfall.functions.dates import FOLDER_DATE_FORMAT
from landfall.operators.reshape import flatten_indexed
from landfall.plans.housing.feeds import flatten_raw_feed
from landfall.runtime.sizing import spread
from landfall.schemas import COMMUNITY_EVENTS, DAILY_WEATHER, FLAT_LISTINGS, drop_fields
from landfall.sources.csv_files import (
    read_csv,
    reduce_csv_files,
    write_csv,
    write_csv_by_key,
)
from landfall.sources.files import Files
from landfall.sources.json_files import write_json_arrays
from landfall.sources.lake import Lake
from landfall.sources.landed import read_feed_days, with_city_from_path
from landfall.sources.paths import extract_folder_date, extract_path_key, with_file_path
from landfall.sources.tables import read_table
from landfall.sources.text_files import build_file_manifest, write_files
from landfall.sources.xml_files import read_xml, write_xml

EXPORTS = "exports"


def _resolve_export_dir(spark: SparkSession, output: str | None, name: str) -> str:
    """Return a path under the exports folder, so that an overwrite cannot affect landed input of the same name."""
    return Lake(spark, output).path(f"{EXPORTS}/{name}")


def land_nested_feed(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the housing feed as pretty-printed JSON array files per feed date, and read it back."""
    path = _resolve_export_dir(spark, output, "nested_listings")
    feed = read_table(spark, source, "nested_listings")
    with_folder_date = feed.withColumn(
        "feed_date", date_format("feed_date", FOLDER_DATE_FORMAT)
    )
    write_json_arrays(
        spread(with_folder_date), path, "feed_date", "row_no", mode="overwrite"
    )
    return flatten_raw_feed(read_feed_days(spark, path, "nested_listings"))


def flatten_listings_indexed(spark: SparkSession, source: str) -> DataFrame:
    """Flatten nested listings, including arrays, into top-level columns for tools without nested types."""
    return flatten_indexed(read_table(spark, source, "nested_listings"), "row_no")


def _summarise_weather_files(days: DataFrame) -> DataFrame:
    return days.groupBy("file_path").agg(
        expr("count(*) AS row_count"),
        expr("min(reading_date) AS first_date"),
        expr("max(reading_date) AS last_date"),
        expr("count(sunrise) AS sunrise_count"),
        expr("max(sunset) AS last_sunset"),
        expr("max(mean_temperature_celsius) AS max_temperature_celsius"),
    )


def read_weather_tree(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export daily weather as one CSV folder per city, and return summary statistics for each folder."""
    path = _resolve_export_dir(spark, output, "daily_weather")
    write_csv_by_key(
        read_table(spark, source, "daily_weather"),
        path,
        "city_id",
        "reading_date",
        mode="overwrite",
    )
    file_stats = reduce_csv_files(
        Files.under(spark, path),
        drop_fields(DAILY_WEATHER, "city_id"),
        _summarise_weather_files,
    )
    return (
        with_city_from_path(file_stats)
        .groupBy("city_id")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("min(first_date) AS first_date"),
            expr("max(last_date) AS last_date"),
            expr("sum(sunrise_count) AS sunrise_count"),
            expr("max(last_sunset) AS last_sunset"),
            expr("max(max_temperature_celsius) AS max_temperature_celsius"),
        )
    )


def quoted_csv_round_trip(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Export the community events as CSV with doubled quotes and multiline fields, and read it back."""
    path = _resolve_export_dir(spark, output, "community_events_csv")
    write_csv(
        spread(read_table(spark, source, "community_events")),
        path,
        single_file=single_file,
        mode="overwrite",
    )
    return read_csv(spark, path, COMMUNITY_EVENTS)


def export_listings_xml(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the flat listings as a UTF-8 XML feed of ads, and read it back."""
    path = _resolve_export_dir(spark, output, "flat_listings_xml")
    write_xml(
        spread(read_table(spark, source, "flat_listings")),
        path,
        row_tag="ad",
        root_tag="feed",
        mode="overwrite",
    )
    return read_xml(spark, path, FLAT_LISTINGS, row_tag="ad")


def land_payloads(payloads: DataFrame, root: str) -> None:
    """Write each non-empty response body as `<source>/<dd-MM-yyyy>/<payload id>.<json, xml or html>`."""
    extension = "CASE WHEN body LIKE '{%' THEN 'json' WHEN body LIKE '<?xml%' THEN 'xml' ELSE 'html' END"
    day = f"date_format(date(fetched_at), '{FOLDER_DATE_FORMAT}')"
    path = (
        f"format_string('%s/%s/%d.%s', source, {day}, payload_id, {extension}) AS path"
    )
    write_files(
        spread(payloads.filter("body <> ''").selectExpr(path, "body AS content")), root
    )


def list_landed_files(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """List the files written by `land_payloads` that end in `suffix`, with keys parsed from their paths."""
    return build_file_manifest(spark, root, suffix).select(
        "path",
        extract_path_key(r"^(.*)/[^/]+/[^/]+$", "path").alias("source"),
        extract_folder_date("path").alias("landed_date"),
        extract_path_key(r"/(-?\d+)\.[^/]*$", "path").cast("long").alias("payload_id"),
        "size_bytes",
    )


def landed_file_manifest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    suffix: str = ".json",
) -> DataFrame:
    """Write one file per response, and return a manifest of those ending in `suffix` without opening them."""
    root = _resolve_export_dir(spark, output, "payload_files")
    land_payloads(read_table(spark, source, "landed_payloads"), root)
    return list_landed_files(spark, root, suffix)
