"""Readers for raw tables stored as folders of landed files.

    country_details/    **/*.csv
    city_details/       **/*.csv
    place_prices/       {cities,countries}/**/<item>.csv
    country_figures/    {indicators,taxes}/**/<figure>.csv
    lookup_maps/        <map>.csv
    weather/            <city id>/**/{daily_weather,hourly_weather,air_quality}.csv
    nested_listings/    <dd-MM-yyyy>/*                   one JSON array per file, top-level or under "listings"
    flat_listings/      <dd-MM-yyyy>/*.csv or *.xml
    community_events/   <dd-MM-yyyy>/*.csv
    ticketed_events/    <dd-MM-yyyy>/*.csv

`daily_weather/<city id>/` and `hourly_readings/<series>/<city id>/` may be used instead of `weather/`. Place files
may be grouped in dd-MM-yyyy folders, one per crawl. Hive-style key=value folder names are also supported.

Ticket catalog columns are resolved by position. All other columns are resolved by name, using either the schema's
names or the providers' aliases, and a file missing a required column raises `InputError`. `row_no` is optional: it
is derived from file name and line order.
"""

from collections.abc import Sequence
from datetime import date
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count_if,
    expr,
    regexp_replace,
    size,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType

from landfall import schemas
from landfall.functions.text import blank_to_null, file_stem
from landfall.operators.reshape import union_by_name
from landfall.schemas import (
    LISTINGS_ENVELOPE,
    RAW_TABLES,
    REQUIRED_COLUMNS,
    STRING,
    build_struct,
    texts,
    drop_fields,
)
from landfall.sources import storage
from landfall.sources.csv_files import read_csv_by_name, read_csv_by_position
from landfall.sources.files import FILE_COLUMNS, Files, InputError
from landfall.sources.json_files import read_json_arrays, require_json_key
from landfall.sources.paths import (
    DATE_FOLDER_PATTERN,
    date_of_folder,
    extract_folder_date,
    extract_path_key,
)
from landfall.sources.xml_files import trim_string_columns, build_xml_reader

WEATHER_FOLDER = "weather"
# Source files for each readings table within a city's weather folder.
_WEATHER_FILES = {
    "daily_weather": {"daily_weather.csv"},
    "hourly_readings": {"hourly_weather.csv", "air_quality.csv"},
}
_LANDED_TABLES = {*schemas.PLACE_TABLES, *schemas.FEED_TABLES, "lookup_maps"}

# Maps provider-specific headers to schema column names.
_HEADER_ALIASES = {
    "country_figures": {
        "last": "last_figure",
        "previous": "previous_figure",
        "reference": "reference_period",
    },
    "daily_weather": {"date": "reading_date"},
    "hourly_readings": {
        "timestamp": "reading_time",
        "relativehumidity_2m_percent": "humidity_percent",
    },
    "community_events": {"timestamp": "starts_at"},
    "flat_listings": {"type": "ad_type"},
}
# An individual ad may have a null id, but every file must have the column.
_REQUIRED_HEADERS = {**REQUIRED_COLUMNS, "flat_listings": ("id",)}


def exists(spark: SparkSession, source: str, name: str) -> bool:
    """Return whether the source has a folder of landed files for this table."""
    folders = [name, WEATHER_FOLDER] if name in _WEATHER_FILES else [name]
    return name in _LANDED_TABLES and any(
        storage.exists(spark, f"{source}/{folder}") for folder in folders
    )


def _read_csv(files: Files, name: str) -> DataFrame:
    schema = drop_fields(RAW_TABLES[name], "file_path", "feed_date")
    return read_csv_by_name(
        files, schema, _REQUIRED_HEADERS.get(name, ()), _HEADER_ALIASES.get(name)
    )


def with_city_from_path(readings_df: DataFrame, depth: int = 0) -> DataFrame:
    """Extract `city_id` from the folder at zero-based `depth` in `file_path`."""
    return readings_df.withColumn(
        "city_id",
        extract_path_key(rf"^(?:[^/]+/){{{depth}}}(?:city_id=)?(-?\d+)/").cast("long"),
    )


def _list_place_files(spark: SparkSession, source: str, name: str) -> Files:
    if name not in _WEATHER_FILES or storage.exists(spark, f"{source}/{name}"):
        return Files.under(spark, f"{source}/{name}")
    return Files.under(spark, f"{source}/{WEATHER_FOLDER}", names=_WEATHER_FILES[name])


def read_places(
    spark: SparkSession,
    source: str,
    name: str,
    crawl_date: date | None = None,
    allow_missing: bool = False,
) -> DataFrame:
    """Read a place or lookup table for `crawl_date`, defaulting to the latest crawl.

    Raises `InputError` if the table only has files from other crawls, unless `allow_missing` is set.
    """
    all_files = _list_place_files(spark, source, name)
    files = all_files.of_date(crawl_date or max(all_files.dates(), default=None))
    if all_files.paths and not files.paths and not allow_missing:
        raise InputError(
            f"{name} has no crawl of {crawl_date}, only of {', '.join(map(str, sorted(all_files.dates())))}"
        )

    df = _read_csv(files, name)
    if "row_no" in df.columns:
        df = files.numbered(df)
    if name in _WEATHER_FILES:
        has_series_folder = basename(files.root) == "hourly_readings"
        series = (
            extract_path_key(r"^(?:series=)?([^/]+)/")
            if has_series_folder
            else file_stem("file_path")
        )
        df = with_city_from_path(df, int(has_series_folder)).withColumn(
            "series", series
        )
    if name == "hourly_readings":
        df = df.withColumn("fetched_at", coalesce("fetched_at", "landed_at"))
    path_cols = {
        "map_name": file_stem("file_path"),
        "file_path": regexp_replace("file_path", DATE_FOLDER_PATTERN, ""),
    }
    return df.withColumns(path_cols).select(RAW_TABLES[name].names)


def _read_json_feed(files: Files) -> DataFrame:
    def get_key_aliases(name: str) -> list[str]:
        return list(dict.fromkeys([name, schemas.feed_key(name)]))

    return read_json_arrays(
        files,
        drop_fields(schemas.NESTED_LISTINGS, "feed_date"),
        get_key_aliases,
        LISTINGS_ENVELOPE,
    )


def _read_xml_feed(files: Files) -> DataFrame:
    """Read the flat housing feed from the partner's XML files, which Spark parses one ad at a time."""
    names = drop_fields(
        schemas.FLAT_LISTINGS, "row_no", "feed_date", "picture_urls"
    ).names
    field_paths = {
        name: schemas.AD_XML_PATHS.get(name, name).replace("/", ".") for name in names
    }
    ad_schema = build_struct(
        row_no=schemas.LONG,
        **texts(*(path for path in field_paths.values() if "." not in path)),
        pictures=build_struct(picture=ArrayType(build_struct(picture_url=STRING))),
        requisites=build_struct(
            conditions=build_struct(
                **texts(*(name for name in names if "." in field_paths[name]))
            )
        ),
    )
    picture_urls = array_join(
        transform("pictures.picture.picture_url", blank_to_null), ";"
    ).alias("picture_urls")
    fields = (col(path).alias(name) for name, path in field_paths.items())
    file_metadata = struct(*FILE_COLUMNS.names).alias("origin")
    ads_df = files.scan(build_xml_reader(files.spark, ad_schema, "ad")).select(
        "row_no", picture_urls, *fields, file_metadata
    )
    return trim_string_columns(ads_df).selectExpr("* EXCEPT (origin)", "origin.*")


def _get_xml_paths(files: Files, name: str) -> set[str]:
    return {
        path
        for path in files.paths
        if name == "flat_listings" and path.endswith(".xml")
    }


def require_ids(files: Files, name: str) -> None:
    """Raise `InputError` if a JSON or XML feed file has records but no ids. With no header, files must be parsed."""
    if name == "nested_listings":
        require_json_key(files, "id", LISTINGS_ENVELOPE)
    elif xml_paths := _get_xml_paths(files, name):
        ids_by_file = (
            files.only(xml_paths)
            .scan(
                build_xml_reader(files.spark, build_struct(id=ArrayType(STRING)), "ad")
            )
            .groupBy("file_path")
        )
        if (
            invalid_file := ids_by_file.agg(count_if(size("id") > 0).alias("keyed"))
            .filter("keyed = 0")
            .first()
        ):
            raise InputError(f"{files.root}/{invalid_file.file_path} lacks id")


def _read_feed_files(files: Files, name: str) -> DataFrame:
    if name == "nested_listings":
        return _read_json_feed(files)
    if name == "ticketed_events":
        return read_csv_by_position(files, schemas.CATALOG_RECORD).withColumn(
            "row_no", expr("bigint(NULL)")
        )
    xml_paths = _get_xml_paths(files, name)
    csv_df = _read_csv(files.only(set(files.paths) - xml_paths), name)
    return (
        union_by_name([csv_df, _read_xml_feed(files.only(xml_paths))])
        if xml_paths
        else csv_df
    )


def read_feed_days(
    spark: SparkSession,
    root: str,
    name: str,
    days: Sequence[date] | None = None,
    *,
    defer_id_check: bool = False,
) -> DataFrame:
    """Read a feed's date folders for `days`, or all of them by default. Files in other folders are not listed.

    Callers that persist the result can set `defer_id_check` and later call `require_ids` on just the files that
    produced no ids. The result then also includes `file_path` and `has_own_row_no` (whether the file supplied `row_no`).
    """
    visible_folders = (
        folder
        for folder in storage.list_child_names(spark, root)
        if not folder.startswith(("_", "."))
    )
    folder_dates = {folder: date_of_folder(f"{folder}/") for folder in visible_folders}
    if days is None and (
        undated_folders := [
            folder for folder, day in folder_dates.items() if day is None
        ]
    ):
        raise InputError(f"{root}/{undated_folders[0]} is not named after a feed date")
    files = Files.under(
        spark,
        root,
        [folder for folder, day in folder_dates.items() if days is None or day in days],
    )
    if not defer_id_check:
        require_ids(files, name)
    df = files.numbered(
        _read_feed_files(files, name).withColumn(
            "has_own_row_no", col("row_no").isNotNull()
        )
    )
    lineage_cols = ["file_path", "has_own_row_no"] if defer_id_check else []
    return df.withColumn("feed_date", extract_folder_date()).select(
        *RAW_TABLES[name].names, *lineage_cols
    )
