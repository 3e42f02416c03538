"""Job input tables. Each raw table is either `<name>.parquet` or a `<name>` folder of landed files."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landfall.runtime.session import run_concurrently
from landfall.schemas import FEED_TABLES, RAW_TABLES
from landfall.sources import landed, storage
from landfall.sources.files import InputError


def is_parquet(spark: SparkSession, source: str, name: str) -> bool:
    return storage.exists(spark, f"{source}/{name}.parquet")


def _read_parquet(spark: SparkSession, source: str, name: str) -> DataFrame:
    if storage.has_invalid_marker(spark, source):
        raise InputError(f"the tables in {source} were only written in part")
    df = spark.read.schema(RAW_TABLES[name]).parquet(f"{source}/{name}.parquet")
    # Spark moves partition columns to the end, so restore the declared column order.
    return (
        df
        if df.columns == RAW_TABLES[name].names
        else df.select(RAW_TABLES[name].names)
    )


def _require_landed(spark: SparkSession, source: str, name: str) -> None:
    if not landed.exists(spark, source, name):
        raise InputError(f"{name} is missing in {source}")


def read_table(
    spark: SparkSession, source: str, name: str, snapshot_date: date | None = None
) -> DataFrame:
    """Read a raw table with its declared schema.

    For place files in date folders, only the crawl for `snapshot_date` is read, defaulting to the latest.
    """
    if name in FEED_TABLES:
        return read_feed(spark, source, name)
    if is_parquet(spark, source, name):
        return _read_parquet(spark, source, name)
    _require_landed(spark, source, name)
    return landed.read_places(spark, source, name, snapshot_date)


def read_feed(
    spark: SparkSession, source: str, name: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Read a daily feed for `days`, or all days by default. Landed files for other days are not opened."""
    if is_parquet(spark, source, name):
        feed_df = _read_parquet(spark, source, name)
        return feed_df if days is None else feed_df.filter(col("feed_date").isin(*days))
    _require_landed(spark, source, name)
    return landed.read_feed_days(spark, f"{source}/{name}", name, days)


def write_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> None:
    """Write raw tables to a source folder as Parquet. The folder cannot be read until all writes complete."""

    def write_table(name: str, df: DataFrame) -> None:
        df.select(RAW_TABLES[name].names).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )

    storage.write_marker(spark, folder, None)
    run_concurrently(spark, *(partial(write_table, *table) for table in tables.items()))
    storage.write_marker(spark, folder, {"tables": sorted(tables)})


def read_lookup(spark: SparkSession, source: str, map_name: str) -> DataFrame:
    """Read the rows of one manually maintained lookup file."""
    return read_table(spark, source, "lookup_maps").filter(col("map_name") == map_name)


def resolve_feed_dates(days: Sequence[date] | None, *feeds: DataFrame) -> list[date]:
    """Return sorted, distinct `days`, defaulting to every `feed_date` in the feeds. Collects only one row per date."""
    if days is None:
        dates_df = reduce(DataFrame.union, (feed.select("feed_date") for feed in feeds))
        days = [row.feed_date for row in dates_df.distinct().collect()]
        if None in days:
            raise InputError("a feed has rows without a feed date")
    return sorted(set(days))


def _find_schema_errors(spark: SparkSession, source: str, name: str) -> list[str]:
    if not is_parquet(spark, source, name):
        # Columns in landed files are validated later, once the files to read have been selected.
        return [] if landed.exists(spark, source, name) else [f"{name} is missing"]
    actual_types = dict(spark.read.parquet(f"{source}/{name}.parquet").dtypes)
    return [
        f"{name}.{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in RAW_TABLES[name]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]


def validate_tables(spark: SparkSession, source: str, names: Iterable[str]) -> None:
    """Validate tables against their declared schemas, raising one `InputError` that lists every error."""
    checks = (partial(_find_schema_errors, spark, source, name) for name in names)
    errors = [
        error
        for table_errors in run_concurrently(spark, *checks)
        for error in table_errors
    ]
    if errors:
        raise InputError("; ".join(errors))
