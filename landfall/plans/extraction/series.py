"""Extract weather, air quality and yearly indicator time series from API responses without a shuffle."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr
from pyspark.sql.types import ArrayType, DataType, MapType

from landfall.functions.columns import recode
from landfall.functions.dates import iso_date, local_time
from landfall.functions.json_values import json_value
from landfall.operators.reshape import with_column_no_pushdown, explode_series
from landfall.plans.extraction.payloads import Extraction, get_valid_documents
from landfall.plans.places.weather import AIR_SERIES, WEATHER_SERIES
from landfall.schemas import DOUBLE, INT, STRING, build_struct
from landfall.settings import SNAPSHOT_DATE
from landfall.sources.lake import Dataset

HOURLY_READINGS = Dataset(
    "extracted/hourly_readings",
    partition_by=("series",),
    sort_by=("city_id",),
    few_folders=True,
)
DAILY_READINGS = Dataset("extracted/daily_weather", sort_by=("city_id",))
INDICATOR_SERIES = Dataset(
    "extracted/indicator_series", partition_by=("indicator_type",), few_folders=True
)

# Maps the statistics API's series codes to indicator types.
INDICATOR_CODES = {
    "PCPIPCH": "inflation",
    "LUR": "unemployment_rate",
    "PPPPC": "purchasing_power_parity",
}


def _explode_time_series(
    payloads: DataFrame, granularity: str, **measure_types: DataType
) -> DataFrame:
    """Explode the parallel arrays of the 'hourly' or 'daily' object into one row per `time` value."""
    arrays_schema = build_struct(
        time=ArrayType(STRING),
        **{name: ArrayType(dtype) for name, dtype in measure_types.items()},
    )
    series = json_value(
        "document", "$", build_struct(timezone=STRING, **{granularity: arrays_schema})
    )
    decoded_df = with_column_no_pushdown(
        get_valid_documents(payloads), "series", series
    )
    measures = {name: f"series.{granularity}.{name}" for name in measure_types}
    passthrough_columns = [
        "payload_id",
        "fetched_at",
        "city_id",
        "source",
        "series.timezone",
    ]
    return explode_series(
        decoded_df, f"series.{granularity}.time", measures, passthrough_columns
    )


def decode_hourly(payloads: DataFrame) -> DataFrame:
    """Decode valid weather and air quality responses into one row per city and hour."""
    hourly_df = _explode_time_series(
        payloads, "hourly", cloudcover=INT, relativehumidity_2m=INT, european_aqi=INT
    )
    return hourly_df.withColumn("reading_time", local_time("time")).selectExpr(
        "payload_id",
        "fetched_at",
        "position",
        "city_id",
        f"IF(source = 'weather', '{WEATHER_SERIES}', '{AIR_SERIES}') AS series",
        "reading_time",
        "timezone",
        "IF(source = 'weather', cloudcover, NULL) AS cloud_cover_percent",
        "IF(source = 'weather', relativehumidity_2m, NULL) AS humidity_percent",
        "IF(source = 'weather', NULL, european_aqi) AS european_aqi",
    )


def extract_hourly_readings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Explode the parallel arrays of weather and air quality responses into one row per city and hour."""
    job = Extraction(spark, source, output, "weather", "air_quality")
    return job.store_snapshot(
        HOURLY_READINGS, decode_hourly(job.payloads), snapshot_date
    )


def decode_daily(payloads: DataFrame) -> DataFrame:
    """Decode valid weather responses into one row per city and day."""
    daily_df = _explode_time_series(
        payloads,
        "daily",
        sunrise=STRING,
        sunset=STRING,
        temperature_2m_mean=DOUBLE,
        precipitation_hours=DOUBLE,
    )
    return daily_df.select(
        "payload_id",
        "fetched_at",
        "position",
        "city_id",
        iso_date("time").alias("reading_date"),
        "timezone",
        local_time("sunrise").alias("sunrise"),
        local_time("sunset").alias("sunset"),
        col("temperature_2m_mean").alias("mean_temperature_celsius"),
        "precipitation_hours",
    )


def extract_daily_weather(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Explode the daily arrays of weather responses into one row per city and day."""
    job = Extraction(spark, source, output, "weather")
    return job.store_snapshot(DAILY_READINGS, decode_daily(job.payloads), snapshot_date)


def decode_indicators(payloads: DataFrame) -> DataFrame:
    """Decode the requested series of each valid response into one row per country and year."""
    documents = get_valid_documents(
        payloads.filter(col("request_key").isin(*INDICATOR_CODES))
    )
    series = expr("try_variant_get(document, concat('$.values.', request_key))")
    values_by_country = json_value(
        "series", "$", MapType(STRING, MapType(STRING, DOUBLE))
    )
    indicator = recode("request_key", INDICATOR_CODES).alias("indicator_type")
    return (
        documents.withColumn("series", series)
        .select(
            "payload_id",
            "fetched_at",
            indicator,
            explode(values_by_country).alias("country_code", "years"),
        )
        .selectExpr("* EXCEPT (years)", "explode(years) AS (year, value)")
        .filter(col("year").rlike(r"\A\d{4}\z"))
        .withColumn("year", col("year").try_cast("int"))
        .select(
            "payload_id",
            "fetched_at",
            "country_code",
            "year",
            "indicator_type",
            "value",
        )
    )


def extract_indicator_series(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Flatten yearly indicator values nested under country codes into long format."""
    job = Extraction(spark, source, output, "indicator_series")
    return job.store_snapshot(
        INDICATOR_SERIES, decode_indicators(job.payloads), snapshot_date
    )
