"""Weather and air quality readings, rolled up by month.

Readings are the largest tables and are skewed: one city may account for a third of the rows. Every job here
reduces them with a map-side aggregation before anything is joined, sorted or windowed.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month

from landfall.functions.dates import (
    SECONDS_PER_HOUR,
    clock_parts,
    local_epoch_seconds,
    seconds_of_day,
)
from landfall.functions.numbers import decimal_mean, truncated_mean, rounded_mean
from landfall.operators.joins import join_all, skew_safe_join
from landfall.plans.places.cities import load_master_cities
from landfall.runtime.scratch import materialize
from landfall.settings import SNAPSHOT_DATE
from landfall.sources.lake import Dataset, Lake
from landfall.sources.tables import read_table

MONTHLY_WEATHER = Dataset("monthly_weather", sort_by=("city_id", "month"))
CITIES_PER_SERIES = MONTHLY_WEATHER.report("cities_per_series")

WEATHER_SERIES = "hourly_weather"
AIR_SERIES = "air_quality"
IS_WEATHER = f"series = '{WEATHER_SERIES}'"
IS_AIR_QUALITY = f"series = '{AIR_SERIES}'"
# The European air quality index (AQI) at or above which air quality is classified as poor.
POOR_AQI_THRESHOLD = 60

SUNRISE_COLUMNS = ("avg_sunrise_hour", "avg_sunrise_minute", "avg_sunrise_second")
SUNSET_COLUMNS = ("avg_sunset_hour", "avg_sunset_minute", "avg_sunset_second")
CLIMATE_MEASURES = (
    "avg_cloud_cover_percent",
    "avg_humidity_2m_percent",
    "avg_daily_temp_celsius",
    "avg_daily_precipitation_hours",
    "avg_european_aqi",
)
PROFILE_MEASURES = (
    *SUNRISE_COLUMNS,
    *SUNSET_COLUMNS,
    *CLIMATE_MEASURES,
    "avg_daylight_hours",
)

_MONTH_KEYS = ("city_id", "timezone", "month")
_IS_COMPLETE = "daily_rows > 0 AND weather_rows > 0 AND air_rows > 0"
# The input expression for each hourly mean. Conditional aggregation covers both series in a single scan.
_HOURLY_MEASURES = {
    "avg_cloud_cover_percent": f"IF({IS_WEATHER}, cloud_cover_percent, NULL)",
    "avg_humidity_2m_percent": f"IF({IS_WEATHER}, humidity_percent, NULL)",
    "avg_european_aqi": f"IF({IS_AIR_QUALITY}, european_aqi, NULL)",
}


def _daily_mean_exprs() -> list[Column]:
    return [
        decimal_mean("mean_temperature_celsius", 2).alias("avg_daily_temp_celsius"),
        decimal_mean("precipitation_hours", 2).alias("avg_daily_precipitation_hours"),
    ]


def aggregate_daily_by_month(daily: DataFrame) -> DataFrame:
    """Average sunrise, sunset, daylight, temperature and precipitation per city, timezone and month across years."""
    with_times = daily.withColumns(
        {
            "month": month("reading_date"),
            "sunrise": seconds_of_day("sunrise"),
            "sunset": seconds_of_day("sunset"),
            "daylight": local_epoch_seconds("sunset") - local_epoch_seconds("sunrise"),
        }
    )
    monthly = with_times.groupBy(*_MONTH_KEYS).agg(
        F.expr("count(*) AS daily_rows"),
        truncated_mean("sunrise").alias("sunrise"),
        truncated_mean("sunset").alias("sunset"),
        rounded_mean("daylight", SECONDS_PER_HOUR).alias("avg_daylight_hours"),
        *_daily_mean_exprs(),
    )
    events = ("sunrise", "sunset")
    time_cols = {
        f"avg_{event}_{part}": value
        for event in events
        for part, value in clock_parts(event).items()
    }
    return monthly.withColumns(time_cols).drop(*events)


def aggregate_hourly_by_month(hourly: DataFrame) -> DataFrame:
    """Average cloud cover, humidity and air quality per city, timezone and month across years."""
    counts = F.expr(f"count_if({IS_WEATHER}) AS weather_rows"), F.expr(
        f"count_if({IS_AIR_QUALITY}) AS air_rows"
    )
    means = (
        truncated_mean(expr).alias(name) for name, expr in _HOURLY_MEASURES.items()
    )
    return (
        hourly.withColumn("month", month("reading_time"))
        .groupBy(*_MONTH_KEYS)
        .agg(*counts, *means)
    )


def _build_monthly_rollups(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    return join_all(
        [aggregate_daily_by_month(daily), aggregate_hourly_by_month(hourly)],
        _MONTH_KEYS,
        "full",
    )


def _filter_complete_months(rollups: DataFrame) -> DataFrame:
    return rollups.filter(_IS_COMPLETE).selectExpr(*_MONTH_KEYS, *PROFILE_MEASURES)


def build_monthly_profiles(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """Build profiles for city-months with readings in all three series, including cities not in the city master."""
    return _filter_complete_months(_build_monthly_rollups(daily, hourly))


def read_readings(
    spark: SparkSession, source: str, snapshot_date: date | None = None
) -> list[DataFrame]:
    """Return the daily and hourly readings, in that order."""
    return [
        read_table(spark, source, name, snapshot_date)
        for name in ("daily_weather", "hourly_readings")
    ]


def write_monthly_weather(
    lake: Lake, daily: DataFrame, hourly: DataFrame, cities: DataFrame, day: date
) -> None:
    """Write the monthly profiles, and report the number of cities in each series and in the result."""
    rollups = materialize(
        _build_monthly_rollups(daily, hourly).join(cities, "city_id", "left_semi")
    )
    conditions = {
        "daily_weather": "daily_rows > 0",
        WEATHER_SERIES: "weather_rows > 0",
        AIR_SERIES: "air_rows > 0",
        "result": _IS_COMPLETE,
    }
    by_city = rollups.groupBy("city_id").agg(
        *(F.expr(f"any({expr}) AS {name}") for name, expr in conditions.items())
    )
    report = by_city.selectExpr(*(f"count_if({name}) AS {name}" for name in conditions))
    lake.write_all(
        {MONTHLY_WEATHER: _filter_complete_months(rollups), CITIES_PER_SERIES: report},
        day,
    )


def monthly_weather(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Roll daily weather, hourly weather and air quality up into a stored monthly profile of each city."""
    lake = Lake(spark, output)
    cities = load_master_cities(spark, source, snapshot_date)
    write_monthly_weather(
        lake, *read_readings(spark, source, snapshot_date), cities, snapshot_date
    )
    return lake.read(MONTHLY_WEATHER, snapshot_date)


def aggregate_by_year_month(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """Compute means per city, timezone, year and month, with the number of days or hours each series covers.

    A distinct count of timestamps would shuffle nearly every reading. Days of the month and hours of the day
    are tracked in bitmasks instead, which allows map-side partial aggregation.
    """
    month_keys = [
        "city_id",
        "timezone",
        F.expr("year(reading_date) AS year"),
        F.expr("month(reading_date) AS month"),
    ]
    days_covered = F.expr(
        "bigint(bit_count(bit_or(shiftleft(1L, day(reading_date))))) AS days_covered"
    )
    daily_agg = daily.groupBy(*month_keys).agg(days_covered, *_daily_mean_exprs())

    series_filters = {"weather_hours": IS_WEATHER, "air_hours": IS_AIR_QUALITY}
    partial_aggs, final_aggs = [], []
    for name, is_series in series_filters.items():
        partial_aggs.append(
            f"bit_count(bit_or(IF({is_series}, shiftleft(1L, hour(reading_time)), 0))) AS {name}"
        )
        final_aggs.append(f"sum({name}) AS {name}")
    for name, expr in _HOURLY_MEASURES.items():
        partial_aggs += [f"sum({expr}) AS sum_{name}", f"count({expr}) AS count_{name}"]
        final_aggs.append(
            f"int(sum(sum_{name}) DIV greatest(sum(count_{name}), 1)) AS {name}"
        )
    # Group by minute and second too, so that distinct timestamps within an hour are counted separately.
    day_keys = [
        "date(reading_time) AS reading_date",
        "minute(reading_time)",
        "extract(SECOND FROM reading_time)",
    ]
    hourly_agg = (
        hourly.filter(" OR ".join(series_filters.values()))
        .groupBy("city_id", "timezone", *map(F.expr, day_keys))
        .agg(*map(F.expr, partial_aggs))
        .groupBy(*month_keys)
        .agg(*map(F.expr, final_aggs))
    )

    join_keys = ["city_id", "timezone", "year", "month"]
    coverage_cols = ["days_covered", *series_filters]
    monthly = join_all([daily_agg, hourly_agg], join_keys, "full").fillna(
        0, coverage_cols
    )
    return monthly.selectExpr(*join_keys, *coverage_cols, *CLIMATE_MEASURES)


def yearly_weather_months(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly means and series coverage for each year, to compare years and detect gaps."""
    return aggregate_by_year_month(*read_readings(spark, source))


def find_poor_air_episodes(
    hourly: DataFrame, threshold: int = POOR_AQI_THRESHOLD, min_hours: int = 3
) -> DataFrame:
    """Find runs of at least `min_hours` consecutive hours, each with a maximum AQI of at least `threshold`."""
    poor_readings = hourly.filter(IS_AIR_QUALITY).filter(
        col("european_aqi") >= threshold
    )
    poor_hours = poor_readings.groupBy("city_id", "reading_time").agg(
        F.expr("max(european_aqi) AS aqi")
    )
    poor_hours = poor_hours.withColumn("second", local_epoch_seconds("reading_time"))
    # Timestamps are already deduplicated, so the date range bounds the size of each window partition.
    # Gaps and islands: within a run, the timestamp minus one hour per row number is constant.
    row_number = f"row_number() OVER (PARTITION BY city_id, pmod(second, {SECONDS_PER_HOUR}) ORDER BY second)"
    return (
        poor_hours.withColumn(
            "spell", F.expr(f"second - {SECONDS_PER_HOUR}L * {row_number}")
        )
        .groupBy("city_id", "spell")
        .agg(
            F.expr("min(reading_time) AS started_at"),
            F.expr("max(reading_time) AS ended_at"),
            F.expr("int(count(*)) AS hour_count"),
            F.expr("max(aqi) AS peak_aqi"),
        )
        .filter(col("hour_count") >= min_hours)
        .drop("spell")
    )


def air_quality_episodes(
    spark: SparkSession,
    source: str,
    *,
    threshold: int = POOR_AQI_THRESHOLD,
    min_hours: int = 3,
) -> DataFrame:
    """Find continuous episodes of poor air quality in each city."""
    return find_poor_air_episodes(
        read_table(spark, source, "hourly_readings"), threshold, min_hours
    )


def compute_aqi_percentiles(hourly: DataFrame, cities: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile AQI per country and month, with at most 0.05% rank error."""
    readings = hourly.filter(f"{IS_AIR_QUALITY} AND european_aqi IS NOT NULL")
    return (
        skew_safe_join(
            readings, cities.select("city_id", "country_3_code"), ["city_id"]
        )
        .groupBy("country_3_code", F.expr("month(reading_time) AS month"))
        .agg(
            F.expr("count(*) AS reading_count"),
            F.expr(
                "percentile_approx(european_aqi, array(0.5, 0.9, 0.99), 2000) AS aqi"
            ),
        )
        .selectExpr(
            "* EXCEPT (aqi)",
            "aqi[0] AS aqi_p50",
            "aqi[1] AS aqi_p90",
            "aqi[2] AS aqi_p99",
        )
    )


def approx_air_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate AQI percentiles per country and month over all hourly readings."""
    return compute_aqi_percentiles(
        read_table(spark, source, "hourly_readings"), load_master_cities(spark, source)
    )


def compute_reading_coverage(hourly: DataFrame) -> DataFrame:
    """Count rows, distinct cities and distinct city-hours per series and month, plus an 'all' total per series.

    Distinct counts come from HyperLogLog sketches with a standard error of 0.8%. The monthly sketches are
    merged for the totals, so the readings are scanned once and only sketches are shuffled.
    """
    monthly_sketches = hourly.groupBy(
        "series", F.expr("trunc(reading_time, 'month') AS month")
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr("hll_sketch_agg(city_id, 14) AS cities"),
        F.expr("hll_sketch_agg(xxhash64(city_id, reading_time), 14) AS city_hours"),
    )
    periods = F.expr(
        "explode(array(format_string('%04d-%02d', year(month), month(month)), 'all'))"
    )
    return (
        monthly_sketches.withColumn("period", periods)
        .groupBy("series", "period")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(cities)) AS city_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(city_hours)) AS city_hour_count"),
        )
    )


def approx_reading_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Estimate how many cities and city-hours each series covers, to monitor for gaps and re-fetches."""
    return compute_reading_coverage(read_table(spark, source, "hourly_readings"))
