"""Extract cost-of-living figures, item prices and tax rates from HTML tables in landed pages."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from landfall.functions.numbers import plain_number
from landfall.functions.text import (
    blank_to_null,
    slug,
    split_item_label,
    split_place,
    strip_parenthesised,
    trimmed,
)
from landfall.operators.html import SelectorChains, Step, select_elements
from landfall.operators.names import resolve_country
from landfall.plans.extraction.payloads import Extraction, is_successful_response
from landfall.settings import SNAPSHOT_DATE
from landfall.sources.lake import Dataset
from landfall.sources.tables import read_lookup, read_table

COST_RANKINGS = Dataset(
    "scraped/cost_rankings", "csv", partition_by=("level",), few_folders=True
)
ITEM_PRICES = Dataset("scraped/item_prices", "csv", partition_by=("level", "cost_id"))
ITEM_CATALOG = Dataset(
    "scraped/item_catalog", partition_by=("level",), few_folders=True
)
RATE_TABLES = Dataset(
    "scraped/rate_tables", "csv", partition_by=("figure_type",), few_folders=True
)

PRICE_SOURCES = ("city_prices", "country_prices")
# Column order of ranking pages (after rank and place) and of rate tables.
INDEX_COLUMNS = (
    "cost_of_living_index",
    "rent_index",
    "cost_of_living_plus_rent_index",
    "groceries_index",
    "restaurant_price_index",
    "local_purchasing_power_index",
)
RATE_COLUMNS = (
    "country_name",
    "last_figure",
    "previous_figure",
    "reference_period",
    "unit",
)
# Rate tables include rows that have no corresponding country on the site.
SKIPPED_PLACES_PATTERN = "(?i)euro|micronesia"

# Selectors that locate the data on each page type.
_PLACE_ROWS_SELECTOR = (
    Step("table", attribute=("id", "t2")),
    Step("tbody"),
    Step("tr", index=None),
)
_ITEM_OPTIONS_SELECTOR = (
    Step("table", has_class="table_for_selecting_items"),
    Step("tr", index=1),
    Step("option", index=None),
)
_RATE_ROWS_SELECTOR = (
    Step("table", attribute=("class", "table table-hover table-heatmap")),
    Step("tr", index=None),
)

PAGE_SELECTORS = {
    "menu_links": (Step("nav"), Step("a", index=None)),
    "second_entry": (Step("nav"), Step("li", index=1), Step("a")),
    "advert": (Step("div", has_class="ad"),),
}


def read_country_codes(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    """Read the countries and manually maintained aliases used to resolve scraped names to country codes."""
    return read_table(spark, source, "country_details"), read_lookup(
        spark, source, "country_aliases"
    )


def _elements(payloads: DataFrame, steps: Sequence[Step]) -> DataFrame:
    pages = payloads.filter(is_successful_response()).select(
        "payload_id", "source", "request_key", "fetched_at", "body"
    )
    return select_elements(pages, "body", {"data": steps}, implied_ends=True)


def _with_country_code(
    df: DataFrame, countries: DataFrame, aliases: DataFrame
) -> DataFrame:
    resolved_df = resolve_country(df, countries, aliases, "country_name")
    return resolved_df.withColumnRenamed("country_3_code", "country_code")


def _cell(index: int) -> Column:
    return expr(f"get(cells, {index}).text")


def _extract_place_rows(
    payloads: DataFrame, countries: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Extract table rows from ranking or price pages and add each row's level, city and country."""
    is_city = col("source").startswith("city_")
    city, city_country = split_place(_cell(1))
    places = _elements(payloads, _PLACE_ROWS_SELECTOR).withColumns(
        {
            "level": when(is_city, "cities").otherwise("countries"),
            "city_name": when(is_city, city),
            "country_name": when(is_city, city_country).otherwise(
                strip_parenthesised(_cell(1))
            ),
        }
    )
    return _with_country_code(places, countries, aliases)


def decode_rankings(
    payloads: DataFrame, countries: DataFrame, aliases: DataFrame
) -> DataFrame:
    index_columns = (
        plain_number(_cell(i)).alias(name)
        for i, name in enumerate(INDEX_COLUMNS, start=2)
    )
    df = _extract_place_rows(payloads, countries, aliases)
    return df.select(
        "payload_id",
        "position",
        "level",
        "city_name",
        "country_name",
        "country_code",
        *index_columns,
    )


def scrape_cost_rankings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Extract the six cost-of-living indexes for countries and cities from ranking pages."""
    job = Extraction(spark, source, output, "city_ranking", "country_ranking")
    rankings = decode_rankings(job.payloads, *read_country_codes(spark, source))
    return job.store_snapshot(
        COST_RANKINGS, rankings, snapshot_date, country=["country_code", "country_name"]
    )


def decode_prices(
    payloads: DataFrame, countries: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return one row per place on each valid price page. `payloads` may be a streaming DataFrame."""
    return _extract_place_rows(payloads, countries, aliases).select(
        "payload_id",
        "position",
        "level",
        col("request_key").alias("cost_id"),
        "city_name",
        "country_name",
        "country_code",
        plain_number(_cell(2)).alias("cost"),
        "fetched_at",
    )


def scrape_item_prices(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Extract item prices by country and city from the per-item pages."""
    job = Extraction(spark, source, output, *PRICE_SOURCES)
    prices = decode_prices(job.payloads, *read_country_codes(spark, source))
    return job.store_snapshot(
        ITEM_PRICES, prices, snapshot_date, country=["country_code", "country_name"]
    )


def decode_item_catalog(payloads: DataFrame) -> DataFrame:
    """Return one row per item listed on each valid selection page."""
    category, subcategories = split_item_label("text")
    return _elements(payloads, _ITEM_OPTIONS_SELECTOR).select(
        "payload_id",
        "position",
        col("request_key").alias("level"),
        expr("attributes['value'] AS cost_id"),
        slug("text").alias("name"),
        category.alias("category"),
        subcategories.alias("subcategories"),
        "fetched_at",
    )


def scrape_item_catalog(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Extract the catalog of priced items, with slug, category and subcategories, from the selection pages."""
    job = Extraction(spark, source, output, "item_index")
    return job.store_snapshot(
        ITEM_CATALOG, decode_item_catalog(job.payloads), snapshot_date
    )


def decode_rates(
    payloads: DataFrame, countries: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return the country rows of valid rate pages. Link text is preferred because it excludes footnote markers."""
    rate_columns = {
        name: blank_to_null(
            expr(f"coalesce(get(cells, {i}).link_text, get(cells, {i}).text)")
        )
        for i, name in enumerate(RATE_COLUMNS)
    }
    rates = (
        _elements(payloads, _RATE_ROWS_SELECTOR)
        .filter("size(cells) > 0")
        .withColumns(rate_columns)
    )
    rates = rates.filter(
        ~coalesce("country_name", lit("")).rlike(SKIPPED_PLACES_PATTERN)
    )
    return _with_country_code(rates, countries, aliases).selectExpr(
        "payload_id",
        "position",
        "request_key AS figure_type",
        "country_name",
        "country_code",
        *RATE_COLUMNS[1:],
        "fetched_at",
    )


def scrape_rate_tables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Extract tax rates and job vacancies per country from HTML tables."""
    job = Extraction(spark, source, output, "rate_table")
    rates = decode_rates(job.payloads, *read_country_codes(spark, source))
    return job.store_snapshot(
        RATE_TABLES, rates, snapshot_date, country=["country_code", "country_name"]
    )


def select_html_elements(
    spark: SparkSession, source: str, *, chains: SelectorChains = PAGE_SELECTORS
) -> DataFrame:
    """Apply selector chains to a table of web pages. The default selectors match menu links and adverts."""
    elements = select_elements(
        read_table(spark, source, "pages").select("page_id", "html"), "html", chains
    )
    text = trimmed("text").alias("text")
    href = expr("attributes['href'] AS href")
    return elements.select("page_id", "chain", "position", text, href)
