"""Decode landed responses into the raw tables read by the place and feed jobs."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    to_json,
    when,
)

from landfall.operators.reshape import empty_frame, union_by_name
from landfall.plans.extraction.deliveries import (
    CATALOG_SOURCE,
    NESTED_SOURCE,
    decode_catalog,
    decode_listings,
    get_failed_deliveries,
    read_deliveries,
)
from landfall.plans.extraction.gazetteer import decode_cities, decode_countries
from landfall.plans.extraction.partner_feeds import decode_ads, decode_events
from landfall.plans.extraction.payloads import (
    get_failed_payloads,
    read_payloads,
    with_feed_date,
)
from landfall.plans.extraction.scraping import (
    PRICE_SOURCES,
    decode_prices,
    decode_rates,
    read_country_codes,
)
from landfall.plans.extraction.series import (
    decode_daily,
    decode_hourly,
    decode_indicators,
)
from landfall.plans.places.figures import VACANCIES
from landfall.runtime.scratch import workspace
from landfall.runtime.session import run_concurrently
from landfall.schemas import PARTNER_PAYLOADS, RAW_TABLES, REQUIRED_COLUMNS
from landfall.settings import SNAPSHOT_DATE
from landfall.sources.lake import Dataset, Lake
from landfall.sources.tables import is_parquet, read_table, write_tables

RAW_TABLES_DIR = "raw"
QUARANTINED_PAYLOADS = Dataset(f"{RAW_TABLES_DIR}/payloads").quarantine()

_ARRIVAL_ORDER_COLUMNS = ("fetched_at", "payload_id", "position")


def get_quarantine_dataset(table_name: str) -> Dataset:
    """Return the dataset that holds a table's rejected rows, each with its rejection `reason`."""
    return Dataset(f"{RAW_TABLES_DIR}/{table_name}").quarantine()


def _with_rejection_reason(table_name: str, df: DataFrame) -> DataFrame:
    """Add a rejection `reason` column, which is null for valid rows."""
    required_columns = [
        *REQUIRED_COLUMNS.get(table_name, ()),
        *{"city_id"} & set(df.columns),
    ]
    reasons = [when(col(name).isNull(), f"no {name}") for name in required_columns]
    if "malformed" in df.columns:
        reasons.append(when(col("malformed").isNotNull(), "malformed"))
    df = df.withColumn("reason", coalesce(*reasons, expr("string(NULL)")))
    if table_name != "country_details":
        return df
    # Deduplicate by country, keeping the row from the latest response.
    recency_rank = "row_number() OVER (PARTITION BY country_3_code, reason ORDER BY fetched_at DESC, payload_id DESC)"
    return df.withColumn(
        "reason", expr(f"coalesce(reason, IF({recency_rank} > 1, 'superseded', NULL))")
    )


def _as_country_table(countries: DataFrame) -> DataFrame:
    return countries.withColumns(
        {name: to_json(map_from_entries(name)) for name in ("languages", "territories")}
    )


def _as_price_table(prices: DataFrame) -> DataFrame:
    path = expr("concat(level, '/costs_by_id/', cost_id, '.csv')")
    return prices.withColumns(
        {"file_path": path, "cost": expr("format_number(cost, '0.###############')")}
    )


def _as_figure_table(indicators: DataFrame, rates: DataFrame) -> DataFrame:
    entry_sql = (
        r"""format_string('\'%04d\': %s', year, coalesce(string(value), 'None'))"""
    )
    series = indicators.groupBy(
        "fetched_at", "payload_id", "country_code", "indicator_type"
    ).agg(
        expr(
            f"concat('{{', array_join(sort_array(collect_list({entry_sql})), ', '), '}}') AS values_per_year"
        ),
        expr("concat('indicators/', indicator_type, '.csv') AS file_path"),
    )
    path = expr(
        f"concat(IF(figure_type = '{VACANCIES}', 'indicators/', 'taxes/'), figure_type, '.csv')"
    )
    return union_by_name([series, rates.withColumn("file_path", path)], ragged=True)


def _decode_deliveries(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Decode the two feeds delivered as partner payloads. Both are empty if the source has no such payloads."""

    def read_or_empty(payload_source: str) -> DataFrame:
        if is_parquet(spark, source, "partner_payloads"):
            return read_deliveries(spark, source, payload_source)
        return with_feed_date(empty_frame(spark, PARTNER_PAYLOADS))

    listings = decode_listings(read_or_empty(NESTED_SOURCE))
    catalog = decode_catalog(read_or_empty(CATALOG_SOURCE))
    return {"nested_listings": listings, "ticketed_events": catalog}


def decode_tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Return the decoded rows of each fetched raw table, retaining the payload ID and fetch time."""
    load_payloads = partial(read_payloads, spark, source)
    countries, aliases = read_country_codes(spark, source)
    rates = decode_rates(load_payloads("rate_table"), countries, aliases)
    return {
        "country_details": _as_country_table(
            decode_countries(load_payloads("country_detail"), countries, aliases)
        ),
        "city_details": decode_cities(load_payloads("city_list"), countries),
        "place_prices": _as_price_table(
            decode_prices(load_payloads(*PRICE_SOURCES), countries, aliases)
        ),
        "country_figures": _as_figure_table(
            decode_indicators(load_payloads("indicator_series")), rates
        ),
        "hourly_readings": decode_hourly(load_payloads("weather", "air_quality")),
        "daily_weather": decode_daily(load_payloads("weather")),
        "community_events": decode_events(load_payloads("community_events")),
        "flat_listings": decode_ads(load_payloads("listing_xml")),
        **_decode_deliveries(spark, source),
    }


def assemble_raw_tables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Decode all landed responses into raw tables, so that other jobs can use `<output>/raw` as their source.

    Failed responses and rejected rows, such as those missing a key, are quarantined under `snapshot_date`. The
    manually maintained lookup files are also copied. Returns the stored and quarantined row counts per table.
    """
    lake = Lake(spark, output)
    raw_dir = lake.path(RAW_TABLES_DIR)
    if raw_dir == source.rstrip("/"):
        raise ValueError(
            "the assembled tables would replace the source's own; choose another output folder"
        )

    with workspace(spark) as store:
        decoded_tables = decode_tables(spark, source)
        staged_dfs = run_concurrently(
            spark,
            *(
                partial(store, _with_rejection_reason(*item))
                for item in decoded_tables.items()
            ),
        )
        tables = {"lookup_maps": read_table(spark, source, "lookup_maps")}
        quarantines = {}
        failed_dfs = [get_failed_payloads(read_table(spark, source, "landed_payloads"))]
        for name, df in zip(decoded_tables, staged_dfs):
            if "failed" in df.columns:
                failed_dfs.append(
                    get_failed_deliveries(df)
                    .drop("feed_date")
                    .withColumn("status", lit("error"))
                )
                df = df.filter("failed IS NULL").drop("failed")
            quarantines[get_quarantine_dataset(name)], df = df.filter(
                "reason IS NOT NULL"
            ), df.filter("reason IS NULL")
            if "row_no" in RAW_TABLES[name].names:
                df = df.orderBy(*_ARRIVAL_ORDER_COLUMNS).withColumn(
                    "row_no", monotonically_increasing_id()
                )
            tables[name] = df
        lake.write_all(
            {
                **quarantines,
                QUARANTINED_PAYLOADS: union_by_name(failed_dfs, ragged=True),
            },
            snapshot_date,
        )
        write_tables(spark, raw_dir, tables)

    def count_rows(name: str) -> DataFrame:
        df = read_table(spark, raw_dir, name).selectExpr("true AS stored")
        if name in decoded_tables:
            df = df.union(
                lake.read(get_quarantine_dataset(name), snapshot_date).selectExpr(
                    "false"
                )
            )
        return df.selectExpr(
            f"'{name}' AS table_name",
            "count_if(stored) AS row_count",
            "count_if(NOT stored) AS quarantined_count",
        )

    return union_by_name(map(count_rows, tables))
