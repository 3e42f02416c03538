"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import os
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from landfall.runtime import sizing
from landfall.sources.keyed_table import KeyedTable
from landfall.sources.lake import Lake
from landfall.streaming import expected_sql
from landfall.streaming.listings import stream_listing_state
from landfall.streaming.prices import FAILED_PRICE_PAGES, stream_price_pages
from landfall.streaming.readings import (
    stream_latest_readings,
    stream_monthly_readings,
    stream_weather_with_air,
)
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    read_table_rows,
    write_rows,
    write_text_files,
)
from tests.plain_decoding import PlainDecoding, status_of

OLD_TIMESTAMP = 1_000_000_000


@pytest.fixture
def interrupted(spark, sources, tmp_path, output, monkeypatch):
    """Return a runner that delivers a table in three parts, running the job after each.

    The second run fails after writing to the sink but before Spark commits the micro-batch.
    """
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise RuntimeError("stopped")

    def run(job, table, inbox_params=("inbox",)):
        rows = read_table_rows(sources["odd"], table)
        options = dict.fromkeys(inbox_params, str(tmp_path / "inbox"))
        write_rows(tmp_path / "inbox" / "first.parquet", table, rows[2::3])
        assert job(spark, sources["odd"], output, **options).count()
        write_rows(tmp_path / "inbox" / "second.parquet", table, rows[::3])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(KeyedTable, "upsert", upsert_then_fail)
            job(spark, sources["odd"], output, **options)
        write_rows(tmp_path / "inbox" / "late" / "third.parquet", table, rows[1::3])
        os.utime(
            tmp_path / "inbox" / "late" / "third.parquet",
            (OLD_TIMESTAMP, OLD_TIMESTAMP),
        )
        return job(spark, sources["odd"], output, **options)

    return run


def test_monthly_means_count_each_reading_once(sources, interrupted):
    monthly_df = interrupted(stream_monthly_readings, "hourly_readings")
    assert_matches_sql(
        monthly_df, sources["odd"], expected_sql.STREAM_MONTHLY_READINGS_SQL
    )


def test_late_arriving_fetch_does_not_overwrite_newer_reading(sources, interrupted):
    readings_df = interrupted(stream_latest_readings, "hourly_readings")
    assert_matches_sql(
        readings_df, sources["odd"], expected_sql.STREAM_LATEST_READINGS_SQL
    )


def test_weather_and_air_quality_join_regardless_of_arrival_order(sources, interrupted):
    daily_df = interrupted(
        stream_weather_with_air, "hourly_readings", ["weather_inbox", "air_inbox"]
    )
    assert_matches_sql(
        daily_df, sources["odd"], expected_sql.STREAM_WEATHER_WITH_AIR_SQL
    )


def test_listing_versions_follow_feed_order_not_arrival_order(sources, interrupted):
    listings_df = interrupted(stream_listing_state, "nested_listings")
    assert_matches_sql(
        listings_df, sources["odd"], expected_sql.STREAM_LISTING_STATE_SQL
    )


def test_price_stream_keeps_latest_price_and_quarantines_each_failure_once(
    spark, sources, output, interrupted
):
    decoder = PlainDecoding(sources["odd"])
    assert_same_rows(
        interrupted(stream_price_pages, "landed_payloads"), decoder.stream_price_pages()
    )
    failed_ids = [
        (p["payload_id"],)
        for p in decoder.payloads
        if "_prices" in p["source"] and status_of(p) != "ok"
    ]
    quarantine = Lake(spark, output).keyed_table(FAILED_PRICE_PAGES, ["payload_id"])
    assert_same_rows(quarantine.read().select("payload_id"), failed_ids)


def test_multi_file_table_is_replayed_in_place_exactly_once(
    spark, sources, tmp_path, output
):
    rows = read_table_rows(sources["odd"], "hourly_readings")
    for part in range(4):
        write_rows(
            tmp_path / "hourly_readings.parquet" / f"{part}.parquet",
            "hourly_readings",
            rows[part::4],
        )
    for _ in range(2):
        readings_df = stream_latest_readings(spark, str(tmp_path), output)
        assert_matches_sql(
            readings_df, sources["odd"], expected_sql.STREAM_LATEST_READINGS_SQL
        )
    assert not Path(output, "replay").exists()


@pytest.mark.parametrize("files", [1, 2])
def test_file_added_to_small_table_is_ingested_on_next_run(
    spark, sources, tmp_path, output, files
):
    rows = read_table_rows(sources["odd"], "nested_listings")
    for part in range(files + 1):
        if part == files:
            assert stream_listing_state(spark, str(tmp_path), output).count()
        write_rows(
            tmp_path / "nested_listings.parquet" / f"{part}.parquet",
            "nested_listings",
            rows[part :: files + 1],
        )
    listings_df = stream_listing_state(spark, str(tmp_path), output)
    assert_matches_sql(
        listings_df, sources["odd"], expected_sql.STREAM_LISTING_STATE_SQL
    )


def test_landed_readings_are_ingested_exactly_once(spark, tmp_path, output):
    for city_id in (1, 2):
        hourly_csv = "timestamp,timezone\n" + "2023-01-01T00:00,X\n" * 2
        source = write_text_files(
            tmp_path / "landed", {f"weather/{city_id}/air_quality.csv": hourly_csv}
        )
        readings_df = stream_latest_readings(spark, source, output)
    assert_same_rows(readings_df.select("city_id", "delivery_count"), [(1, 2), (2, 2)])


def test_large_readings_batch_is_split_into_bounded_partitions(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_SORT", 200)
    rows = [
        {
            "city_id": n // 2,
            "series": "air_quality",
            "reading_time": datetime(2023, 1, 1),
        }
        for n in range(4000)
    ]
    write_rows(tmp_path / "hourly_readings.parquet", "hourly_readings", rows)
    readings_df = stream_latest_readings(spark, str(tmp_path), output)
    assert_same_rows(
        readings_df.select("city_id", "delivery_count"),
        [(city_id, 2) for city_id in range(2000)],
    )
    assert (
        max(pq.read_metadata(path).num_rows for path in Path(output).rglob("*.parquet"))
        <= 200
    )
