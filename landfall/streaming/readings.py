"""Streaming jobs for hourly weather and air quality readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.functions.numbers import truncated_mean
from landfall.plans.places.cities import load_master_cities
from landfall.plans.places.weather import IS_AIR_QUALITY, IS_WEATHER
from landfall.runtime.scratch import materialize
from landfall.runtime.session import run_concurrently
from landfall.runtime.sizing import estimate_sort_partitions
from landfall.sources.keyed_table import BucketSpec
from landfall.sources.lake import Lake
from landfall.streaming.runner import (
    start_upsert_stream,
    read_table_stream,
    await_queries,
)

MONTHLY_READINGS = "live/monthly_readings"
LATEST_READINGS = "live/latest_readings"
CITY_DAY_PARTS = "live/city_day_parts"
CITY_DAYS = "live/city_days"

# An hour is pleasant below these cloud cover and AQI thresholds: at least 'mostly clear' and 'fair'.
PLEASANT_CLOUD_PERCENT = 25
PLEASANT_AQI = 40

_MONTH_KEYS = ("city_id", "timezone", "year", "month")
_READING_KEYS = ("city_id", "series", "reading_time")
_CITY_DAY_KEYS = ("city_id", "reading_date")
_DAY_PART_KEYS = (*_CITY_DAY_KEYS, "past_the_hour")


def _bucket_by_month(time_col: str, in_order: bool = False) -> BucketSpec:
    """Bucket by month so a micro-batch only reads, writes and compacts the months it has readings for."""
    return BucketSpec(
        f"coalesce(year({time_col}) * 100 + month({time_col}), 0)",
        folders=True,
        in_order=in_order,
    )


def compute_monthly_means(readings: DataFrame) -> DataFrame:
    period_cols = expr("year(reading_time) AS year"), expr(
        "month(reading_time) AS month"
    )
    return readings.groupBy("city_id", "timezone", *period_cols).agg(
        expr("count(*) AS reading_count"),
        truncated_mean("cloud_cover_percent").alias("avg_cloud_cover_percent"),
        truncated_mean("humidity_percent").alias("avg_humidity_2m_percent"),
        truncated_mean("european_aqi").alias("avg_european_aqi"),
    )


def stream_monthly_readings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update monthly mean cloud cover, humidity and air quality for the master cities."""
    lake = Lake(spark, output)
    table = lake.keyed_table(MONTHLY_READINGS, _MONTH_KEYS)
    means, cities = run_concurrently(
        spark,
        lambda: compute_monthly_means(
            read_table_stream(lake, source, "hourly_readings", inbox)
        ),
        lambda: materialize(load_master_cities(spark, source).select("city_id")),
    )
    # Filter after aggregating so that a city with many readings cannot skew the join.
    await_queries(
        start_upsert_stream(
            table,
            means,
            every,
            lambda batch_df: batch_df.join(cities, "city_id", "left_semi"),
        )
    )
    return table.read(means.schema)


def newest_readings(readings: DataFrame) -> DataFrame:
    """Return the most recently fetched reading per city, series and hour, with the total `delivery_count`.

    Spark computes max(struct) with a sort aggregate, and most keys have one row, so partial aggregation before the
    shuffle would needlessly sort entire input splits. Range-partition by time instead to bound the rows per task.
    """
    partitioned = readings.repartitionByRange(
        estimate_sort_partitions(readings), "reading_time", "city_id", "series"
    )
    version_struct = "struct(fetched_at, cloud_cover_percent, humidity_percent, european_aqi, timezone)"
    latest = partitioned.groupBy(*_READING_KEYS).agg(
        expr(f"max({version_struct}) AS newest"),
        expr("sum(delivery_count) AS delivery_count"),
    )
    fields = (
        "timezone",
        "cloud_cover_percent",
        "humidity_percent",
        "european_aqi",
        "fetched_at",
    )
    return latest.select(
        *_READING_KEYS, *(f"newest.{field}" for field in fields), "delivery_count"
    )


def stream_latest_readings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate a stream of re-fetched and revised readings, keeping the latest per city, series and hour.

    There are nearly as many keys as readings, so a state store would duplicate the table. Instead, each
    micro-batch is deduplicated independently, and the table merges it with earlier batches.
    """
    lake = Lake(spark, output)
    table = lake.keyed_table(
        LATEST_READINGS,
        _READING_KEYS,
        newest_readings,
        _bucket_by_month("reading_time", in_order=True),
    )
    readings = read_table_stream(lake, source, "hourly_readings", inbox).withColumn(
        "delivery_count", expr("1L")
    )
    await_queries(start_upsert_stream(table, readings, every, newest_readings))
    return table.read(readings.schema)


def aggregate_paired_hours(weather: DataFrame, air_quality: DataFrame) -> DataFrame:
    """Aggregate, per city and day, the hours for which both streams have a value.

    A stream-stream join would keep every row in state and fan out on duplicates. Aggregating the union
    keeps one row per day, holding each stream's hourly maximum regardless of arrival order.
    Readings that are not on the hour get a separate row for each `past_the_hour` offset.
    """
    time_exprs = [
        "date(reading_time) AS reading_date",
        "hour(reading_time) AS hour",
        "minute(reading_time) * 60 + extract(SECOND FROM reading_time) AS past_the_hour",
    ]
    cloud_readings = weather.selectExpr(
        "city_id", *time_exprs, "cloud_cover_percent AS cloud", "int(NULL) AS aqi"
    )
    aqi_readings = air_quality.selectExpr(
        "city_id", *time_exprs, "int(NULL) AS cloud", "european_aqi AS aqi"
    )
    hourly_structs = ", ".join(
        f"struct(max(cloud) FILTER (WHERE hour = {hour}) AS cloud, max(aqi) FILTER (WHERE hour = {hour}) AS aqi)"
        for hour in range(24)
    )
    paired_hours = expr(
        f"filter(array({hourly_structs}), slot -> slot.cloud IS NOT NULL AND slot.aqi IS NOT NULL) AS hours"
    )
    is_pleasant = f"slot.cloud < {PLEASANT_CLOUD_PERCENT} AND slot.aqi < {PLEASANT_AQI}"
    return (
        cloud_readings.union(aqi_readings)
        .groupBy(*_DAY_PART_KEYS)
        .agg(paired_hours)
        .selectExpr(
            *_DAY_PART_KEYS,
            "size(hours) AS paired_hours",
            f"size(filter(hours, slot -> {is_pleasant})) AS pleasant_hours",
            "array_max(hours.aqi) AS worst_aqi",
        )
        .filter("paired_hours > 0")
    )


def aggregate_city_days(day_parts: DataFrame) -> DataFrame:
    return day_parts.groupBy(*_CITY_DAY_KEYS).agg(
        expr("int(sum(paired_hours)) AS paired_hours"),
        expr("int(sum(pleasant_hours)) AS pleasant_hours"),
        expr("max(worst_aqi) AS worst_aqi"),
    )


def stream_weather_with_air(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    weather_inbox: str | None = None,
    air_inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match the weather and air quality streams by hour and maintain a daily summary per city."""
    lake = Lake(spark, output)
    parts_table = lake.keyed_table(
        CITY_DAY_PARTS, _DAY_PART_KEYS, buckets=_bucket_by_month("reading_date")
    )
    days_table = lake.keyed_table(
        CITY_DAYS, _CITY_DAY_KEYS, buckets=_bucket_by_month("reading_date")
    )
    weather = read_table_stream(lake, source, "hourly_readings", weather_inbox).filter(
        IS_WEATHER
    )
    air_quality = read_table_stream(lake, source, "hourly_readings", air_inbox).filter(
        IS_AIR_QUALITY
    )
    day_parts = aggregate_paired_hours(weather, air_quality)

    def upsert_parts_and_recompute_days(batch_df: DataFrame) -> DataFrame:
        parts_table.upsert(batch_df)
        upserted, months = parts_table.last_written()
        return aggregate_city_days(
            parts_table.read(buckets=months).join(
                upserted, list(_CITY_DAY_KEYS), "left_semi"
            )
        )

    await_queries(
        start_upsert_stream(
            days_table, day_parts, every, upsert_parts_and_recompute_days
        )
    )
    return days_table.read(aggregate_city_days(day_parts).schema)
