"""Load the four partner feeds for a single feed date."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, shiftright

from landfall.operators.joins import skew_safe_join
from landfall.operators.reshape import union_by_name
from landfall.runtime.scratch import workspace
from landfall.runtime.session import run_concurrently
from landfall.sources.files import Files
from landfall.sources.lake import Dataset, Lake
from landfall.sources.landed import read_feed_days, require_ids

# Downstream jobs can use this lake directory as their feed source.
LOADED_FEEDS = "loaded/feeds"

# Feed name -> (table, ID column, title column, description column).
_FEEDS = {
    "nested": ("nested_listings", "id", "title", "description"),
    "flat": ("flat_listings", "id", "title", "content"),
    "community": ("community_events", "event_id", "title", "description"),
    "ticketed": ("ticketed_events", "event_id", "plan_name_es", "description"),
}
# A stored `row_no` packs the date ordinal (high bits) and position (low bits), so it is unique across dates.
_POSITION_BITS = 40
_RUN_BITS = 16
_FILE_OFFSETS_SCHEMA = pa.schema({"file_path": pa.string(), "shift": pa.int64()})


def get_loaded_feed_dataset(table: str) -> Dataset:
    return Dataset(f"{LOADED_FEEDS}/{table}.parquet", date_column="feed_date")


def _summarise_files(parsed_feeds: Mapping[str, DataFrame]) -> dict[str, list[Row]]:
    """Collect statistics for each non-empty file, keyed by table, in one column-pruned pass over all feeds."""
    entries = union_by_name(
        parsed_feeds[table].selectExpr(
            f"'{table}' AS feed_table",
            "file_path",
            "row_no",
            "has_own_row_no",
            f"{id_column} IS NOT NULL AS has_id",
        )
        for table, id_column, *_ in _FEEDS.values()
    )
    is_consecutive_sql = (
        "IF(bool_or(has_own_row_no), false, max(row_no) - min(row_no) + 1 = count(*))"
    )
    file_stats = entries.groupBy("feed_table", "file_path").agg(
        expr("count(*) AS entries"),
        expr("min(row_no) AS first_row_no"),
        expr("bool_or(has_id) AS has_id"),
        expr(f"{is_consecutive_sql} AS is_numbered_by_line"),
    )
    file_summaries = file_stats.collect()
    return {
        table: [file for file in file_summaries if file.feed_table == table]
        for table in parsed_feeds
    }


def with_position(entries: DataFrame, file_summaries: Sequence[Row]) -> DataFrame:
    """Add a zero-based `position` column ordered by `row_no`, using the feed's `file_summaries`.

    Row numbers derived from line numbers only need a per-file offset to be contiguous across files.
    Row numbers supplied by the source files may be in any order, so they must be ranked.
    """
    if not all(file.is_numbered_by_line for file in file_summaries):
        return _with_ranked_position(entries)
    offsets, position = [], 0
    for file in sorted(file_summaries, key=lambda file: file.first_row_no):
        offsets.append(
            {"file_path": file.file_path, "shift": position - file.first_row_no}
        )
        position += file.entries
    offsets_df = entries.sparkSession.createDataFrame(
        pa.Table.from_pylist(offsets, _FILE_OFFSETS_SCHEMA)
    )
    return skew_safe_join(entries, offsets_df, ["file_path"]).selectExpr(
        "* EXCEPT (shift)", "row_no + shift AS position"
    )


def _with_ranked_position(entries: DataFrame) -> DataFrame:
    """Add `position` by ranking `row_no` ranges in parallel, so only the per-range counts need a global sort."""
    entries = entries.withColumn("run", shiftright("row_no", _RUN_BITS))
    offsets = (
        entries.groupBy("run")
        .count()
        .selectExpr("run", "sum(count) OVER (ORDER BY run) - count AS offset")
    )
    ranked = entries.withColumn(
        "rank", expr("row_number() OVER (PARTITION BY run ORDER BY row_no)")
    )
    with_offsets = skew_safe_join(ranked, offsets, ["run"])
    return with_offsets.selectExpr(
        "* EXCEPT (run, rank, offset)", "offset + rank - 1 AS position"
    )


def load_feed_day(
    spark: SparkSession, source: str, output: str | None = None, *, feed_date: date
) -> DataFrame:
    """Validate one day of landed partner feeds, store the entries in delivery order, and return them.

    Only files for `feed_date` are read, and a feed with no directory for that date is stored as empty. All four
    feeds are parsed before any is written, so a corrupt file leaves a previous load of the same date intact.
    """
    lake = Lake(spark, output)
    tables = [table for table, *_ in _FEEDS.values()]
    with workspace(spark) as stage:

        def parse_feed(table: str) -> DataFrame:
            return stage(
                read_feed_days(
                    spark, f"{source}/{table}", table, [feed_date], defer_id_check=True
                )
            )

        parsed_feeds = dict(
            zip(
                tables,
                run_concurrently(
                    spark, *(partial(parse_feed, table) for table in tables)
                ),
            )
        )
        snapshots = {}
        for table, file_summaries in _summarise_files(parsed_feeds).items():
            # Reread only files whose IDs are all null, to check whether the ID field is missing entirely.
            paths_without_ids = sorted(
                file.file_path for file in file_summaries if not file.has_id
            )
            require_ids(
                Files(spark, f"{source}/{table}", tuple(paths_without_ids)), table
            )
            entries = with_position(parsed_feeds[table], file_summaries).drop(
                "file_path", "has_own_row_no"
            )
            row_no = col("position") + (feed_date.toordinal() << _POSITION_BITS)
            snapshots[get_loaded_feed_dataset(table)] = entries.withColumn(
                "row_no", row_no
            )
        lake.write_all(snapshots, feed_date)

    return union_by_name(
        lake.read(get_loaded_feed_dataset(table), feed_date).selectExpr(
            f"'{feed}' AS feed",
            "feed_date",
            "position",
            f"string({id_column}) AS entry_id",
            f"nullif({title_column}, '') AS title",
            f"nullif({description_column}, '') AS description",
        )
        for feed, (table, id_column, title_column, description_column) in _FEEDS.items()
    )
