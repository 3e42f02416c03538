"""Extract countries and cities from gazetteer API responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, posexplode
from pyspark.sql.types import ArrayType, MapType, StructType

from landfall.functions.json_values import json_records, json_value
from landfall.functions.map_text import sorted_entries
from landfall.operators.names import resolve_country, with_alpha_3
from landfall.operators.ranking import get_latest_records
from landfall.operators.reshape import flatten, union_by_name
from landfall.plans.extraction.payloads import Extraction, get_valid_documents
from landfall.schemas import (
    CITY_DETAILS,
    COUNTRY_DETAILS,
    DOUBLE,
    INT,
    LONG,
    STRING,
    build_struct,
    drop_fields,
)
from landfall.settings import SNAPSHOT_DATE
from landfall.sources.lake import Dataset
from landfall.sources.tables import read_lookup, read_table

COUNTRY_LIST = Dataset("extracted/country_list")
EXTRACTED_COUNTRIES = Dataset("extracted/country_details")
EXTRACTED_CITIES = Dataset(
    "extracted/city_details", "csv", partition_by=("country_2_code",)
)

# The country list omits this territory, although the other sources cover it.
PUERTO_RICO = {
    "code": "PR",
    "name": "Puerto Rico",
    "currencyCodes": ["USD"],
    "wikiDataId": "Q1183",
}

_COUNTRY_LIST_SCHEMA = build_struct(
    code=STRING, name=STRING, currencyCodes=ArrayType(STRING), wikiDataId=STRING
)
_CODE_TO_NAME_COLUMNS = ("languages", "territories")
_COUNTRY_SCHEMA = build_struct(
    geonameid=LONG,
    code=STRING,
    name=STRING,
    population=LONG,
    area_size=STRING,
    total_cities=INT,
    capital=build_struct(name=STRING, geonameid=LONG),
    currency=build_struct(code=STRING),
    timezone=build_struct(code=STRING),
    continent=build_struct(name=STRING),
    **dict.fromkeys(_CODE_TO_NAME_COLUMNS, MapType(STRING, STRING)),
)
_CITY_SCHEMA = build_struct(
    geonameid=LONG,
    name=STRING,
    population=LONG,
    latitude=DOUBLE,
    longitude=DOUBLE,
    country=build_struct(code=STRING),
    division=build_struct(geonameid=LONG),
)


def unwrap_records(
    payloads: DataFrame, envelope_key: str, schema: StructType
) -> DataFrame:
    """Explode the records under `envelope_key` in valid payloads into rows with a zero-based `position`."""
    records = json_records("document", f"$.{envelope_key}", schema)
    exploded = get_valid_documents(payloads).select(
        "payload_id", "fetched_at", posexplode(records)
    )
    return exploded.selectExpr("payload_id", "fetched_at", "pos AS position", "col.*")


def decode_country_list(payloads: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the latest record for each country code across all pages, with its alpha-3 code."""
    records = unwrap_records(payloads, "data", _COUNTRY_LIST_SCHEMA).filter(
        "code IS NOT NULL"
    )
    # The fallback row has no fetch time, so any source row with the same code takes precedence.
    fallback = payloads.sparkSession.range(1).select(
        *(lit(value).alias(key) for key, value in PUERTO_RICO.items())
    )
    latest = get_latest_records(
        union_by_name([records, fallback], ragged=True),
        ["code"],
        ["fetched_at", "payload_id", "position"],
    )
    return with_alpha_3(latest, countries, "code").selectExpr(
        "code AS country_2_code",
        "country_3_code",
        "name AS country_name",
        "currencyCodes AS currency_codes",
        "wikiDataId AS wiki_data_id",
    )


def extract_country_list(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Decode the paginated country list, adding alpha-3 codes and the missing Puerto Rico record."""
    job = Extraction(spark, source, output, "country_list")
    decoded = decode_country_list(
        job.payloads, read_table(spark, source, "country_details")
    )
    return job.store_snapshot(
        COUNTRY_LIST,
        decoded,
        snapshot_date,
        country=["country_3_code", "country_2_code"],
    )


def decode_countries(
    payloads: DataFrame, countries: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return one flat row per valid country response, with languages and territories as sorted arrays."""
    fields = inline(array(json_value("document", "$", _COUNTRY_SCHEMA)))
    decoded = get_valid_documents(payloads).select("payload_id", "fetched_at", fields)
    flattened = flatten(decoded).withColumnRenamed("code", "country_2_code")
    return resolve_country(
        flattened, countries, aliases, "name", "country_2_code"
    ).select(
        "payload_id",
        "fetched_at",
        *drop_fields(COUNTRY_DETAILS, *_CODE_TO_NAME_COLUMNS).names,
        *(sorted_entries(name).alias(name) for name in _CODE_TO_NAME_COLUMNS),
    )


def extract_country_details(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Flatten nested country responses into the country table."""
    job = Extraction(spark, source, output, "country_detail")
    countries = read_table(spark, source, "country_details")
    aliases = read_lookup(spark, source, "country_aliases")
    decoded = decode_countries(job.payloads, countries, aliases)
    country_cols = ["country_3_code", "name", "country_2_code"]
    return job.store_snapshot(
        EXTRACTED_COUNTRIES, decoded, snapshot_date, country=country_cols
    )


def decode_cities(payloads: DataFrame, countries: DataFrame) -> DataFrame:
    """Return one flat row per city in the valid responses, with its alpha-3 country code."""
    cities = flatten(unwrap_records(payloads, "cities", _CITY_SCHEMA))
    enriched = with_alpha_3(
        cities.withColumnRenamed("country_code", "country_2_code"),
        countries,
        "country_2_code",
    )
    return enriched.select(
        "payload_id",
        "fetched_at",
        "position",
        *drop_fields(CITY_DETAILS, "row_no").names,
    )


def extract_city_details(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Flatten paginated city lists into city rows, and write them as CSV partitioned by country."""
    job = Extraction(spark, source, output, "city_list")
    decoded = decode_cities(job.payloads, read_table(spark, source, "country_details"))
    country_cols = ["country_3_code", "country_2_code"]
    return job.store_snapshot(
        EXTRACTED_CITIES, decoded, snapshot_date, country=country_cols
    )
