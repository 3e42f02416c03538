"""Build the site's two lookup documents for price item ids: one for cities and one for countries."""

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.nesting import entries_to_maps, maps_to_entries, nest_entries
from landfall.operators.ranking import get_latest_records
from landfall.plans.extraction.payloads import read_payloads
from landfall.plans.extraction.scraping import decode_item_catalog
from landfall.sources.lake import Lake

ITEM_MAP_STORE = "documents/item_maps"


def get_current_items(payloads: DataFrame) -> DataFrame:
    """Return the items on each level's latest non-empty selection page. Older items are considered obsolete."""
    items = decode_item_catalog(
        payloads.filter("request_key IN ('cities', 'countries')")
    )
    return get_latest_records(
        items, ["level"], ["fetched_at", "payload_id"], keep_ties=True
    )


def item_map_documents(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the price item lookup documents, replacing each document in full."""
    items = get_current_items(read_payloads(spark, source, "item_index"))
    entry_cols = ["cost_id", "name", "category", "subcategories"]
    item_maps = nest_entries(items, ["level"], entry_cols, ["position"], "entries")

    table = Lake(spark, output).keyed_table(ITEM_MAP_STORE, ["doc_id"])
    table.upsert(
        entries_to_maps(
            item_maps.selectExpr("concat(level, '_cost_map') AS doc_id", "entries"),
            "entries",
        )
    )
    return maps_to_entries(table.read(), {"entries": "cost_id"})
