"""Streaming ingestion of scraped price pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from landfall.plans.extraction.payloads import get_failed_payloads
from landfall.plans.extraction.scraping import (
    PRICE_SOURCES,
    decode_prices,
    read_country_codes,
)
from landfall.sources.lake import Lake
from landfall.streaming.runner import (
    start_upsert_stream,
    read_table_stream,
    await_queries,
)

CURRENT_PRICES = "live/prices"
FAILED_PRICE_PAGES = "quarantine/live/prices"
_PRICE_KEYS = ("level", "cost_id", "country_code", "city_name")


def get_latest_prices(prices: DataFrame) -> DataFrame:
    """Return the most recently fetched valid price for each item and location."""
    valid_prices = prices.dropna(subset=["country_code", "cost"]).fillna(
        {"city_name": ""}
    )
    latest = valid_prices.groupBy(*_PRICE_KEYS).agg(
        expr("max(struct(fetched_at, payload_id, position, cost)) AS newest")
    )
    return latest.select(
        *_PRICE_KEYS, "newest.cost", "newest.payload_id", "newest.fetched_at"
    )


def stream_price_pages(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Decode incoming price pages, upsert the latest price per location and item, and quarantine failures."""
    lake = Lake(spark, output)
    table = lake.keyed_table(CURRENT_PRICES, _PRICE_KEYS)
    quarantine = lake.keyed_table(FAILED_PRICE_PAGES, ["payload_id"])
    pages = read_table_stream(lake, source, "landed_payloads", inbox).filter(
        col("source").isin(*PRICE_SOURCES)
    )
    prices = get_latest_prices(decode_prices(pages, *read_country_codes(spark, source)))
    failures = get_failed_payloads(pages, PRICE_SOURCES)
    await_queries(
        start_upsert_stream(table, prices, every),
        start_upsert_stream(
            quarantine,
            failures,
            every,
            lambda batch_df: batch_df.dropDuplicates(quarantine.keys),
        ),
    )
    return table.read(prices.schema)
