"""Tests for the physical plan properties that performance at scale depends on."""

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from landfall.operators.joins import enrich
from landfall.operators.ranking import get_latest_records
from landfall.plans.events import ticketed
from landfall.plans.extraction.payloads import read_payloads
from landfall.plans.extraction.series import decode_hourly
from landfall.plans.housing.documents import listing_documents
from landfall.plans.housing.feeds import conform_nested_listings
from landfall.plans.housing.market import listing_price_history
from landfall.plans.places.cities import load_master_cities
from landfall.plans.places.costs import (
    CITY_COSTS,
    cost_match_report,
    get_latest_city_prices,
    store_city_costs,
)
from landfall.runtime import sizing
from landfall.runtime.scratch import materialize
from landfall.sources.lake import Dataset, Lake
from landfall.sources.tables import read_table
from tests.helpers import MONDAY, get_executed_plan, write_text_files

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Lower the thresholds so that small test data is planned like terabyte-scale data.
TINY_CLUSTER_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    df = spark.range(0, 90_000, 1, 6)
    return df.selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id", "sha2(string(id), 256) AS text"
    )


@pytest.mark.parametrize(
    "build", [load_master_cities, cost_match_report, listing_documents]
)
def test_distance_and_name_joins_avoid_broadcasts_nested_loops_and_python_udfs(
    spark, sources, set_conf, build
):
    set_conf(NO_BROADCAST_CONF)
    plan = get_executed_plan(build(spark, sources["sample"]))
    assert not [
        node for node in ("Broadcast", "Cartesian", "Python", "Arrow") if node in plan
    ]


def test_skewed_partition_is_split_when_joining_to_aggregate(skewed, set_conf):
    set_conf(TINY_CLUSTER_CONF)
    joined_df = enrich(skewed, skewed.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(
        joined_df.agg(F.max("text"), F.max("count"))
    )


def count_rows_per_file(directory):
    return [
        pq.read_metadata(path).num_rows for path in Path(directory).rglob("*.parquet")
    ]


def test_prices_for_skewed_city_name_are_matched_and_written_across_tasks(
    spark, skewed, set_conf, output
):
    set_conf(TINY_CLUSTER_CONF)
    name_expr = "format_string('<%d>', key % 500)"
    place_exprs = (
        f"{name_expr} AS city_name",
        "'Spain' AS country_name",
        "'ESP' AS country_code",
    )
    prices_df = skewed.selectExpr(
        "id AS row_no",
        "'cities/7.csv' AS file_path",
        *place_exprs,
        "string(id) AS cost",
    )
    cities_df = (
        spark.range(500)
        .toDF("key")
        .selectExpr("key AS city_id", f"{name_expr} AS name", "'ESP' AS country_3_code")
    )
    store_city_costs(Lake(spark, output), prices_df, cities_df, MONDAY)
    row_counts = count_rows_per_file(f"{output}/{CITY_COSTS.name}")
    assert sum(row_counts) == 90_000 and max(row_counts) < 10_000


def test_skewed_output_partition_is_written_across_tasks(
    spark, skewed, set_conf, output
):
    set_conf(TINY_CLUSTER_CONF)
    df = skewed.withColumn("key", expr("key % 10"))
    Lake(spark, output).write(Dataset("rows", partition_by=("key",)), df, MONDAY)
    assert (
        sum(count_rows_per_file(output)) == 90_000
        and max(count_rows_per_file(output)) < 10_000
    )


def test_guard_prevents_broadcast_of_underestimated_join_side(spark, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    exploded_df = spark.range(1000).selectExpr("explode(sequence(id, id + 99)) AS id")
    assert "Broadcast" in get_executed_plan(
        spark.range(50_000).join(exploded_df, "id").agg(count("*"))
    )
    guarded_df = spark.range(50_000).join(
        sizing.guard_exploded_broadcast(exploded_df, 100), "id"
    )
    assert "Broadcast" not in get_executed_plan(guarded_df.agg(count("*")))


def test_get_latest_records_applies_partial_group_limit_before_shuffle(skewed):
    plan = get_executed_plan(
        get_latest_records(skewed, ["key"], ["id"]).agg(F.max("id"))
    )
    _, pre_shuffle_plan = plan.split("Exchange hashpartitioning")
    assert "WindowGroupLimit" in pre_shuffle_plan and "Partial" in pre_shuffle_plan


def test_payload_is_parsed_once_without_shuffle(spark, sources):
    plan = get_executed_plan(
        decode_hourly(read_payloads(spark, sources["odd"], "weather"))
    )
    assert plan.count("parseJson") == 1 and "Exchange" not in plan
    assert "EqualTo(source,weather)" in plan


def test_large_hourly_payload_is_decoded_in_linear_time(spark):
    num_hours = 300_000
    arrays_sql = f"array_repeat('2022-06-07T13:00', {num_hours}) AS time, array_repeat(2, {num_hours}) AS cloudcover"
    key_exprs = (
        "id AS payload_id",
        "id AS city_id",
        "localtimestamp() AS fetched_at",
        "'weather' AS source",
    )
    body_expr = f"to_json(struct(string(id) AS timezone, struct({arrays_sql}) AS hourly)) AS body"
    start_time = time.monotonic()
    readings_df = decode_hourly(
        materialize(
            spark.range(1).selectExpr(*key_exprs, "200 AS http_status", body_expr)
        )
    )
    assert readings_df.agg(F.sum("cloud_cover_percent"), F.max("timezone")).first() == (
        2 * num_hours,
        "0",
    )
    assert time.monotonic() - start_time < 120


def test_unused_nested_fields_are_pruned(spark, sources, set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(listing_price_history(spark, sources["odd"]))
    assert (
        "struct<row_no:bigint,feed_date:date,id:bigint,costs:struct<price:bigint,currency:string>>"
        in plan
    )


def with_row_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it across all jobs."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


def test_prices_are_scanned_once_for_name_matching_and_costs(spark, sources):
    prices_df = read_table(spark, sources["odd"], "place_prices")
    instrumented_df, rows_read = with_row_counter(prices_df)
    assert get_latest_city_prices(
        instrumented_df, load_master_cities(spark, sources["odd"])
    ).collect()
    assert rows_read.value == prices_df.count()


def test_landed_ticket_catalog_is_scanned_once_across_all_steps(
    spark, sources, monkeypatch
):
    catalog_df = read_table(spark, sources["odd"], "ticketed_events")
    instrumented_df, rows_read = with_row_counter(catalog_df)
    monkeypatch.setattr(ticketed, "read_feed", lambda *_: instrumented_df)
    monkeypatch.setattr(ticketed, "is_parquet", lambda *_: False)
    assert ticketed.conform_ticketed_events(spark, sources["odd"]).collect()
    assert rows_read.value == catalog_df.count()


def test_conformed_listings_are_read_back_from_storage(spark, sources, output):
    files = conform_nested_listings(spark, sources["odd"], output).inputFiles()
    assert files and all(output in path for path in files)


def test_landed_files_with_same_header_are_scanned_once_without_shuffle(
    spark, tmp_path
):
    files = {
        f"place_prices/cities/{item}.csv": "country_name,country_code\nSpain,ESP\n"
        for item in range(3)
    }
    plan = get_executed_plan(
        read_table(spark, write_text_files(tmp_path, files), "place_prices")
    )
    assert plan.count("FileScan csv") == 1 and "hashpartitioning" not in plan
