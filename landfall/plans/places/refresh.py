"""The entry point that refreshes all place datasets for one snapshot date."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from landfall.operators.audit import row_counts
from landfall.operators.reshape import union_by_name
from landfall.plans.loading.places import crawl_folder, load_place_snapshot
from landfall.plans.places.cities import (
    CITY_MASTER,
    NEAR_CITIES,
    city_master,
    near_cities,
)
from landfall.plans.places.costs import (
    CITY_COSTS,
    COUNTRY_COSTS,
    country_costs,
    store_city_costs,
)
from landfall.plans.places.figures import (
    COUNTRY_INDICATORS,
    COUNTRY_TAXES,
    LATEST_COUNTRY_FIGURES,
    country_indicators,
    country_taxes,
    get_latest_figures,
)
from landfall.plans.places.tags import (
    CITY_TAGS,
    COUNTRY_TAGS,
    tag_cities,
    tag_countries,
)
from landfall.plans.places.weather import (
    MONTHLY_WEATHER,
    read_readings,
    write_monthly_weather,
)
from landfall.runtime.session import run_concurrently
from landfall.schemas import PLACE_TABLES
from landfall.settings import (
    BIG_CITY_POPULATION,
    CUTOFF_YEAR,
    SATELLITE_RADIUS_KM,
    SNAPSHOT_DATE,
)
from landfall.sources import storage
from landfall.sources.lake import Dataset, Lake
from landfall.sources.tables import validate_tables, is_parquet, read_table


@dataclass(frozen=True)
class _Step:
    """A dataset and the function that builds and writes it from the upstream datasets in `needs`."""

    dataset: Dataset
    build: Callable[..., object]
    needs: tuple[Dataset, ...] = ()


def _build_stages(
    lake: Lake, source: str, day: date, cutoff_year: int, threshold: int, km: float
) -> list[list[_Step]]:
    """Group the refresh steps into stages, each depending only on datasets from earlier stages."""
    spark = lake.spark
    read_raw = partial(read_table, spark, source)

    def make_source_step(
        dataset: Dataset, job: Callable[..., DataFrame], **options: float
    ) -> _Step:
        return _Step(
            dataset,
            partial(job, spark, source, lake.root, snapshot_date=day, **options),
        )

    def write_costs(cities: DataFrame) -> None:
        store_city_costs(lake, read_raw("place_prices"), cities, day)

    def write_weather(cities: DataFrame) -> None:
        write_monthly_weather(lake, *read_readings(spark, source), cities, day)

    def write_latest_figures(indicators: DataFrame, taxes: DataFrame) -> None:
        lake.write(
            LATEST_COUNTRY_FIGURES,
            get_latest_figures(indicators, taxes, cutoff_year),
            day,
        )

    def write_country_tags(indicators: DataFrame, taxes: DataFrame) -> None:
        lake.write(
            COUNTRY_TAGS,
            tag_countries(read_raw("country_details"), indicators, taxes, cutoff_year),
            day,
        )

    def write_city_tags(profiles: DataFrame, cities: DataFrame) -> None:
        lake.write(CITY_TAGS, tag_cities(profiles, cities), day)

    return [
        [
            make_source_step(CITY_MASTER, city_master, threshold=threshold, km=km),
            make_source_step(NEAR_CITIES, near_cities, threshold=threshold, km=km),
            make_source_step(COUNTRY_COSTS, country_costs),
            make_source_step(COUNTRY_INDICATORS, country_indicators),
            make_source_step(COUNTRY_TAXES, country_taxes),
        ],
        [
            _Step(CITY_COSTS, write_costs, (CITY_MASTER,)),
            _Step(MONTHLY_WEATHER, write_weather, (CITY_MASTER,)),
            _Step(
                LATEST_COUNTRY_FIGURES,
                write_latest_figures,
                (COUNTRY_INDICATORS, COUNTRY_TAXES),
            ),
            _Step(
                COUNTRY_TAGS, write_country_tags, (COUNTRY_INDICATORS, COUNTRY_TAXES)
            ),
        ],
        [_Step(CITY_TAGS, write_city_tags, (MONTHLY_WEATHER, CITY_MASTER))],
    ]


def place_refresh_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    snapshot_date: date = SNAPSHOT_DATE,
    cutoff_year: int = CUTOFF_YEAR,
    threshold: int = BIG_CITY_POPULATION,
    km: float = SATELLITE_RADIUS_KM,
    force: bool = False,
) -> DataFrame:
    """Build all ten place datasets from the raw tables, and return the stored row count of each.

    A rerun after an interruption builds only incomplete datasets and their downstream dependents. Use `force`
    to rebuild everything, e.g. after correcting the raw tables. If a step fails, the run stops once the
    current stage finishes.
    """
    validate_tables(spark, source, PLACE_TABLES)
    lake = Lake(spark, output)
    if not all(is_parquet(spark, source, name) for name in PLACE_TABLES):
        # Validate and parse landed files once here, rather than in each job that reads them.
        crawl_path = crawl_folder(lake, snapshot_date)
        if force or storage.read_commit_marker(spark, crawl_path) is None:
            load_place_snapshot(
                spark, source, lake.root, snapshot_date=snapshot_date, complete=True
            )
        source = crawl_path
    stages = _build_stages(lake, source, snapshot_date, cutoff_year, threshold, km)
    steps = [step for stage in stages for step in stage]

    pending: set[Dataset] = set()
    for step in steps:
        if (
            force
            or pending.intersection(step.needs)
            or not lake.is_finished(step.dataset, snapshot_date)
        ):
            pending.add(step.dataset)
            lake.withdraw(step.dataset, snapshot_date)

    @cache
    def read_dataset(dataset: Dataset) -> DataFrame:
        return lake.read(dataset, snapshot_date)

    def run_step(step: _Step) -> None:
        step.build(*map(read_dataset, step.needs))
        read_dataset(step.dataset)

    for stage in stages:
        run_concurrently(
            spark,
            *(partial(run_step, step) for step in stage if step.dataset in pending),
        )

    return union_by_name(
        row_counts(read_dataset(step.dataset)).select(
            lit(step.dataset.name).alias("dataset"),
            lit(snapshot_date).alias("processed_date"),
            "row_count",
        )
        for step in steps
    )
