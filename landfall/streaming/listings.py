"""Streaming query over the nested housing feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.sources.lake import Lake
from landfall.streaming.runner import (
    start_upsert_stream,
    read_table_stream,
    await_queries,
)

LISTING_STATE = "live/listing_state"


def track_rents(feed_df: DataFrame) -> DataFrame:
    """Return each listing's first and current rent, ordered by `feed_date` and `row_no` rather than arrival time."""
    version_expr = "struct(feed_date, row_no, costs.price, costs.currency)"
    first_last_df = feed_df.groupBy("id").agg(
        expr(f"min({version_expr}) AS oldest"), expr(f"max({version_expr}) AS newest")
    )
    is_reduced_expr = "newest.price > 0 AND newest.price < oldest.price AND newest.currency = oldest.currency"
    return first_last_df.selectExpr(
        "id",
        "oldest.feed_date AS first_seen",
        "newest.feed_date AS last_seen",
        "oldest.price AS first_price_cents",
        "newest.price AS price_cents",
        "newest.currency",
        f"({is_reduced_expr}) IS TRUE AS is_reduced",
    )


def stream_listing_state(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each listing's current rent and flag reductions as feed files arrive, in any order."""
    lake = Lake(spark, output)
    table = lake.keyed_table(LISTING_STATE, ["id"])
    rents_df = track_rents(read_table_stream(lake, source, "nested_listings", inbox))
    await_queries(start_upsert_stream(table, rents_df, every))
    return table.read(rents_df.schema)
