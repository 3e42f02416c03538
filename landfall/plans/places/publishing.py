"""The entry point that publishes all place documents from one stored snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.reshape import union_by_name
from landfall.plans.extraction.item_maps import item_map_documents
from landfall.plans.places.cities import CITY_MASTER
from landfall.plans.places.costs import CITY_COSTS, COUNTRY_COSTS
from landfall.plans.places.documents import (
    city_documents,
    city_index_document,
    country_documents,
)
from landfall.plans.places.figures import LATEST_COUNTRY_FIGURES
from landfall.plans.places.refresh import place_refresh_run
from landfall.plans.places.weather import MONTHLY_WEATHER
from landfall.runtime.session import run_concurrently
from landfall.settings import SNAPSHOT_DATE, SPAIN, Market
from landfall.sources.lake import Lake, IncompleteSnapshotError
from landfall.sources.tables import validate_tables

REQUIRED_DATASETS = (
    CITY_MASTER,
    CITY_COSTS,
    MONTHLY_WEATHER,
    COUNTRY_COSTS,
    LATEST_COUNTRY_FIGURES,
)
_COUNT_COLUMNS = (
    "price_count",
    "month_count",
    "link_count",
    "figure_count",
    "entry_count",
)


def _count_document_entries(
    documents: DataFrame, collection: str, key: str, **array_cols: list[str]
) -> DataFrame:
    """Count the entries in each document by summing the sizes of the arrays mapped to each count column."""
    sizes = {
        alias: [f"nvl(array_size({name}), 0)" for name in array_cols.get(alias, [])]
        for alias in _COUNT_COLUMNS
    }
    count_exprs = (
        f"{' + '.join(terms) or 0} AS {alias}" for alias, terms in sizes.items()
    )
    return documents.selectExpr(
        f"'{collection}' AS collection", f"string({key}) AS doc_id", *count_exprs
    )


def place_publish_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    snapshot_date: date = SNAPSHOT_DATE,
    market: Market = SPAIN,
) -> DataFrame:
    """Publish a snapshot's city, index, country and item map documents, and return entry counts per document.

    Nothing is published unless the place refresh has completed all required datasets. Documents are upserted
    by key, so the job is safe to rerun after an interruption. If `output` is None there is no stored snapshot,
    so one is first built in scratch space.
    """
    validate_tables(
        spark, source, ["lookup_maps", "country_details", "landed_payloads"]
    )
    lake = Lake(spark, output)
    if output is None:
        place_refresh_run(spark, source, lake.root, snapshot_date=snapshot_date)
    if incomplete := [
        dataset.name
        for dataset in REQUIRED_DATASETS
        if not lake.is_finished(dataset, snapshot_date)
    ]:
        raise IncompleteSnapshotError(
            f"there is no finished snapshot of {snapshot_date} for {', '.join(incomplete)}"
        )

    def publish_cities() -> tuple[DataFrame, DataFrame]:
        # Publish the index last so that it never lists a city without a document.
        documents = city_documents(
            spark, source, lake.root, places_date=snapshot_date, market=market
        )
        return documents, city_index_document(
            spark, source, lake.root, places_date=snapshot_date, market=market
        )

    (cities, index), countries, item_maps = run_concurrently(
        spark,
        publish_cities,
        lambda: country_documents(spark, source, lake.root, places_date=snapshot_date),
        lambda: item_map_documents(spark, source, lake.root),
    )
    city_array_cols = {
        "price_count": ["prices"],
        "month_count": ["weather"],
        "link_count": ["community_links"],
    }
    country_array_cols = {
        "price_count": ["prices"],
        "figure_count": ["indicators", "taxes"],
    }
    return union_by_name(
        [
            _count_document_entries(cities, "cities", "city_id", **city_array_cols),
            _count_document_entries(index, "cities", "doc_id", entry_count=["cities"]),
            _count_document_entries(
                countries, "countries", "country_3_code", **country_array_cols
            ),
            _count_document_entries(
                item_maps, "maps", "doc_id", entry_count=["entries"]
            ),
        ]
    )
