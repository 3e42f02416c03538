"""Build long-format tables of economic indicators and tax rates by country."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower

from landfall.functions.dates import period_year
from landfall.functions.map_text import parse_year_map
from landfall.functions.numbers import plain_number
from landfall.functions.text import file_stem
from landfall.operators.audit import row_counts
from landfall.operators.ranking import get_latest_records_as_of
from landfall.operators.reshape import union_by_name, with_column_no_pushdown
from landfall.settings import CUTOFF_YEAR, SNAPSHOT_DATE
from landfall.sources.lake import Dataset, Lake
from landfall.sources.tables import read_table

COUNTRY_INDICATORS = Dataset(
    "country_indicators", "csv", partition_by=("country_code",)
)
COUNTRY_TAXES = Dataset("country_taxes", "csv", partition_by=("country_code",))
LATEST_COUNTRY_FIGURES = Dataset("latest_country_figures")
ROWS_PER_INDICATOR = COUNTRY_INDICATORS.report("rows_per_type")
ROWS_PER_TAX = COUNTRY_TAXES.report("rows_per_type")

YEARLY_SERIES = ("inflation", "unemployment_rate", "purchasing_power_parity")
VACANCIES = "job_vacancies"


def _filter_by_folder(figures: DataFrame, folder: str, type_column: str) -> DataFrame:
    filtered = figures.filter(col("file_path").startswith(f"{folder}/"))
    return filtered.withColumn(type_column, file_stem("file_path"))


def _parse_last_figure() -> list[Column]:
    """Return expressions that parse the year, value and unit from a scraped rate table row."""
    return [
        period_year("reference_period").alias("year"),
        plain_number("last_figure").alias("value"),
        lower("unit").alias("unit"),
    ]


def extract_indicators(figures: DataFrame) -> DataFrame:
    """Explode each yearly series into one row per country and year, and union with the job vacancy rows."""
    raw_indicators = _filter_by_folder(figures, "indicators", "indicator_type")
    keys = ["row_no", "country_code", "indicator_type"]
    series = raw_indicators.filter(col("indicator_type").isin(*YEARLY_SERIES))
    yearly_values = (
        with_column_no_pushdown(series, "years", parse_year_map("values_per_year"))
        .selectExpr(*keys, "explode(years) AS (year, value)")
        .selectExpr(*keys, "int(year) AS year", "value")
    )
    vacancies = raw_indicators.filter(col("indicator_type") == VACANCIES).select(
        *keys, *_parse_last_figure()
    )
    return union_by_name([yearly_values, vacancies], ragged=True)


def extract_taxes(figures: DataFrame) -> DataFrame:
    """Parse the tax type, year, value and unit from each tax table row."""
    return _filter_by_folder(figures, "taxes", "tax_type").select(
        "row_no", "country_code", "tax_type", *_parse_last_figure()
    )


def get_latest_figures(
    indicators: DataFrame, taxes: DataFrame, cutoff_year: int = CUTOFF_YEAR
) -> DataFrame:
    """Return the latest figure as of `cutoff_year` for each country, kind and type."""
    figures = union_by_name(
        df.withColumnRenamed(f"{kind}_type", "figure_type").withColumn(
            "kind", lit(kind)
        )
        for kind, df in (("indicator", indicators), ("tax", taxes))
    )
    keys = ["country_code", "kind", "figure_type"]
    return get_latest_records_as_of(
        figures, keys, ["year", "row_no"], cutoff_year
    ).select(*keys, "year", "value", "unit")


def country_indicators(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Write inflation, unemployment, purchasing power and job vacancies as one long-format table."""
    indicators = extract_indicators(
        read_table(spark, source, "country_figures", snapshot_date)
    )
    snapshots = {
        COUNTRY_INDICATORS: indicators,
        ROWS_PER_INDICATOR: row_counts(indicators, "indicator_type"),
    }
    Lake(spark, output).write_all(snapshots, snapshot_date)
    return indicators


def country_taxes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Write income tax, sales tax and social security rates as one long-format table."""
    taxes = extract_taxes(read_table(spark, source, "country_figures", snapshot_date))
    snapshots = {COUNTRY_TAXES: taxes, ROWS_PER_TAX: row_counts(taxes, "tax_type")}
    Lake(spark, output).write_all(snapshots, snapshot_date)
    return taxes


def latest_country_figures(
    spark: SparkSession, source: str, *, cutoff_year: int = CUTOFF_YEAR
) -> DataFrame:
    """Return each country's latest indicators and tax rates, excluding forecasts after `cutoff_year`."""
    figures = read_table(spark, source, "country_figures")
    return get_latest_figures(
        extract_indicators(figures), extract_taxes(figures), cutoff_year
    )
