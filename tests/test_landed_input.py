"""Jobs on folders of landed files. All files are made up, and some are damaged on purpose."""

import csv
import gzip
import io
import json
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest

from landfall.functions.dates import format_folder_name
from landfall.plans.daily.feeds import daily_feed_run
from landfall.plans.events.community import (
    EventStore,
    conform_community_events,
    publish_events,
)
from landfall.plans.events.ticketed import conform_ticketed_events
from landfall.plans.housing.feeds import conform_flat_listings, conform_nested_listings
from landfall.plans.loading.feeds import load_feed_day, get_loaded_feed_dataset
from landfall.plans.places.cities import city_master
from landfall.plans.places.costs import city_costs, country_costs
from landfall.plans.places.figures import country_indicators, country_taxes
from landfall.plans.places.refresh import place_refresh_run
from landfall.plans.places.weather import monthly_weather
from landfall.schemas import FEED_TABLES, RAW_TABLES
from landfall.settings import SNAPSHOT_DATE
from landfall.sources.files import Files
from landfall.sources.lake import Lake
from landfall.sources.tables import InputError, read_feed, read_table
from tests.helpers import (
    MONDAY,
    TUESDAY,
    assert_same_rows,
    connect_duckdb,
    get_executed_plan,
    plain,
    read_table_rows,
    write_source,
    write_text_files,
)
from tests.test_expected_sql import expected_sql

CRAWL = format_folder_name(SNAPSHOT_DATE)
OTHER_CRAWL = "12-01-2023"
PATHS = {
    "country_details": lambda row: f"country_details/{CRAWL}/countries.csv",
    "city_details": lambda row: f"city_details/{CRAWL}/{row['country_2_code']}.csv",
    "place_prices": lambda row: "place_prices/"
    + f"/{CRAWL}/".join(row.pop("file_path").rsplit("/", 1)),
    "country_figures": lambda row: "country_figures/"
    + f"/{CRAWL}/".join(row.pop("file_path").rsplit("/", 1)),
    "lookup_maps": lambda row: f"lookup_maps/{row.pop('map_name')}.csv",
    "daily_weather": lambda row: f"weather/{row.pop('city_id')}/{CRAWL}/daily_weather.csv",
    "hourly_readings": lambda row: f"weather/{row.pop('city_id')}/{CRAWL}/{row.pop('series')}.csv",
    **{
        name: lambda row, name=name: f"{name}/{format_folder_name(row.pop('feed_date'))}/feed"
        for name in FEED_TABLES
    },
}
SMALL_PLACES = {
    "country_details/all.csv": "geonameid,name,country_2_code,country_3_code\n1,Spain,ES,ESP\n",
    "city_details/ES.csv": "geonameid,country_2_code,country_3_code,population\n5,ES,ESP,7\n",
    "place_prices/cities/7.csv": "country_name,country_code,cost\nSpain,ESP,2.5\n",
    "country_figures/taxes/sales_tax_rate.csv": "country_code,last\nESP,n/a\n",
    f"weather/5/{CRAWL}/daily_weather.csv": "date,timezone,mean_temperature_celsius\n2023-01-01,X,10\n",
    f"weather/5/{CRAWL}/air_quality.csv": "timestamp,timezone,european_aqi\n2023-01-01T00:00,X,40\n",
    "lookup_maps/cities_to_show.csv": "city_id,two_digit_postal_code\n5,28\n",
}
SMALL_FEEDS = {
    "nested_listings/04-03-2024/feed.json": '{"listings": [{"id": 2, "title": ""}, {"id": null, "title": "b"}]}',
    "flat_listings/04-03-2024/ads.xml": "<feed><ad><id>x</id><content>from XML</content></ad></feed>",
    "flat_listings/05-03-2024/ads.csv": "content,id\nfrom CSV,\n",
    "community_events/04-03-2024/events.csv": "﻿event_id,title\n1,Walk\n",
}


def to_csv_text(rows):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n", quoting=csv.QUOTE_NOTNULL).writerows(
        [rows[0], *map(dict.values, rows)]
    )
    return buffer.getvalue()


@pytest.fixture(scope="module")
def sources(sources, tmp_path_factory):
    """Write the "odd" tables as Parquet and as landed files, nulling empty strings as CSV cannot preserve them."""
    tables, rows_by_path = {}, defaultdict(list)
    for name, get_path in PATHS.items():
        rows = read_table_rows(sources["odd"], name)
        tables[name] = [
            {key: None if value == "" else value for key, value in row.items()}
            for row in rows
        ]
        for row in map(dict, tables[name]):
            if name in FEED_TABLES:
                del row["row_no"]
            rows_by_path[get_path(row)].append(row)
    files = {
        path: json.dumps(rows) if path.startswith("nested") else to_csv_text(rows)
        for path, rows in rows_by_path.items()
    }
    files |= {
        path.replace(CRAWL, OTHER_CRAWL): 'foo,"bar'
        for path in rows_by_path
        if CRAWL in path
    }
    return {
        "parquet": write_source(tmp_path_factory.mktemp("parquet"), **tables),
        "landed": write_text_files(tmp_path_factory.mktemp("landed"), files),
    }


@pytest.mark.parametrize(
    "job",
    [
        *(
            city_master,
            city_costs,
            country_costs,
            country_indicators,
            country_taxes,
            monthly_weather,
        ),
        *(
            conform_nested_listings,
            conform_flat_listings,
            conform_community_events,
            conform_ticketed_events,
        ),
        *(place_refresh_run, daily_feed_run),
    ],
)
@pytest.mark.parametrize("tables", ["landed"])
def test_job_results_match_for_landed_and_parquet_input(results, sources, job, tables):
    columns, rows = results[job, tables].result()
    expected = connect_duckdb(sources["parquet"]).sql(expected_sql(job)).fetchall()
    start_index = int(columns[0] == "row_no")
    assert rows
    assert_same_rows(
        [row[start_index:] for row in rows], [row[start_index:] for row in expected]
    )


@pytest.mark.parametrize(
    ("job", "path", "content"),
    [
        (daily_feed_run, "community_events/05-03-2024/a.csv", "foo,bar\n1,2\n"),
        (daily_feed_run, "nested_listings/04-03-2024/z.json", '[{"listingId": 1}]'),
        (
            daily_feed_run,
            "flat_listings/04-03-2024/z.xml",
            "<feed><ad><key>1</key></ad></feed>",
        ),
        (place_refresh_run, "city_details/FR.csv", "foo,bar\n1,2\n"),
        (
            place_refresh_run,
            f"weather/6/{CRAWL}/hourly_weather.csv",
            "timezone,humidity_percent\nX,55\n",
        ),
    ],
)
def test_workflow_fails_before_writing_if_any_file_lacks_key_column(
    spark, tmp_path, output, job, path, content
):
    source = write_text_files(
        tmp_path / "landed", SMALL_PLACES | SMALL_FEEDS | {path: content}
    )
    with pytest.raises(InputError, match=f"{path} lacks"):
        job(spark, source, output)
    assert not Path(output).exists()


@pytest.mark.parametrize(
    ("content", "message"),
    [("eventId\n2\n", "lacks event_id"), ("event_id,a\n,1\n", "null key")],
)
def test_feed_without_ids_leaves_event_store_unchanged(
    spark, tmp_path, output, content, message
):
    files = (
        SMALL_PLACES | SMALL_FEEDS | {"community_events/05-03-2024/events.csv": content}
    )
    source = write_text_files(tmp_path / "landed", files)
    publish_events(spark, source, output, feed_dates=[MONDAY])
    with pytest.raises(Exception, match=message):
        publish_events(spark, source, output, feed_dates=[TUESDAY])
    assert [
        row.event_id for row in EventStore(Lake(spark, output)).read().collect()
    ] == ["m1"]


def test_rows_are_numbered_by_date_file_name_and_line_regardless_of_file_size(
    spark, tmp_path
):
    files = {
        "community_events/31-01-2024/part-1.csv": "event_id\n0\n1\n",
        "community_events/31-01-2024/part-2 [big].csv": f"title,event_id\n{'x' * 100_000},2\n",
        "community_events/01-02-2024/part-0.csv": "event_id\n3\n",
    }
    source = write_text_files(tmp_path, files)
    (tmp_path / "community_events/01-02-2024/part-1.csv.gz").write_bytes(
        gzip.compress(b"event_id\n4\n")
    )
    assert [
        row.event_id
        for row in sorted(read_feed(spark, source, "community_events").collect())
    ] == list("01234")


def test_load_feed_day_preserves_order_and_skips_other_dates(spark, tmp_path, output):
    files = SMALL_FEEDS | {
        f"{name}/03-03-2024/cut": '[{"foo,bar' for name in FEED_TABLES
    }
    files["ticketed_events/04-03-2024/a.csv"] = (
        "país,a,a\nSpain,,,,,,7,Plan,,,Text\nSpain\n"
    )
    files["ticketed_events/04-03-2024/b.csv"] = "x\n" + ",".join(["9"] * 30) + "\n"
    source = write_text_files(tmp_path / "landed", files)
    monday_df = load_feed_day(spark, source, output, feed_date=MONDAY).drop("feed_date")
    expected = [
        ("nested", 0, "2", None, None),
        ("nested", 1, None, "b", None),
        ("flat", 0, "x", None, "from XML"),
    ]
    expected += [
        ("community", 0, "1", "Walk", None),
        ("ticketed", 0, "7", "Plan", "Text"),
    ]
    expected += [("ticketed", 1, None, None, None), ("ticketed", 2, "9", "9", "9")]
    for _ in range(2):
        tuesday_df = load_feed_day(spark, source, output, feed_date=TUESDAY)
        assert plain(tuesday_df) == [("flat", TUESDAY, 0, None, None, "from CSV")]
    assert_same_rows(monday_df, expected)


def test_load_feed_day_scans_each_file_once_without_shuffling_records(
    spark, tmp_path, output, monkeypatch
):
    scanned_paths, plans = [], []
    original_scan = Files.scan
    original_write = Lake.write

    def spy_scan(files, reader):
        scanned_paths.extend(files.paths)
        return original_scan(files, reader)

    def spy_write(lake, dataset, df, day):
        plans.append(get_executed_plan(df))
        original_write(lake, dataset, df, day)

    monkeypatch.setattr(Files, "scan", spy_scan)
    monkeypatch.setattr(Lake, "write", spy_write)
    load_feed_day(
        spark,
        write_text_files(tmp_path / "landed", SMALL_FEEDS),
        output,
        feed_date=MONDAY,
    )
    assert sorted(scanned_paths) == [
        "04-03-2024/ads.xml",
        "04-03-2024/events.csv",
        "04-03-2024/feed.json",
    ]
    assert len(plans) == len(FEED_TABLES)
    assert not any(
        "Exchange hashpartitioning" in plan or "Window" in plan for plan in plans
    )


def test_positions_are_contiguous_with_empty_files_null_ids_and_source_row_numbers(
    spark, tmp_path, output
):
    files = {
        "nested_listings/04-03-2024/a.json": '[{"id": 7, "title": "a"}, {"id": 7, "title": "b"}]',
        "nested_listings/04-03-2024/b.json": "[]",
        "nested_listings/04-03-2024/c%20 +.json": '[{"id": null, "title": "c"}]',
        "nested_listings/04-03-2024/d.json": json.dumps(
            {"listings": [{"id": 1, "title": "d", "x": "x" * 100_000}]}
        ),
        "flat_listings/04-03-2024/a.xml": "<feed><ad><id/><title>a</title></ad></feed>",
        "flat_listings/04-03-2024/b.csv": "id,title\n",
        "flat_listings/04-03-2024/c.csv": "id,title\n,b\n\n,c\n",
        "community_events/04-03-2024/a.csv": "row_no,event_id,title\n3,1,c\n1,1,a\n1,1,a\n",
        "community_events/04-03-2024/b.csv": "row_no,event_id,title\n,1,d\n2,1,b\n",
    }
    loaded_df = load_feed_day(
        spark, write_text_files(tmp_path / "landed", files), output, feed_date=MONDAY
    )
    titles_by_feed = {"nested": "abcd", "flat": "abc", "community": "aabcd"}
    expected = [
        (feed, *entry)
        for feed, titles in titles_by_feed.items()
        for entry in enumerate(titles)
    ]
    assert_same_rows(loaded_df.select("feed", "position", "title"), expected)
    for table in FEED_TABLES:
        assert Lake(spark, output).read(
            get_loaded_feed_dataset(table), MONDAY
        ).columns == [*RAW_TABLES[table].names, "position"]


@pytest.mark.parametrize(
    ("path", "content"),
    [
        ("nested_listings/04-03-2024/z.json", '[{"listingId": 1}]'),
        ("flat_listings/04-03-2024/z.xml", "<feed><ad><key>1</key></ad></feed>"),
    ],
)
def test_load_feed_day_fails_before_writing_if_any_file_lacks_ids(
    spark, tmp_path, output, path, content
):
    source = write_text_files(tmp_path / "landed", SMALL_FEEDS | {path: content})
    with pytest.raises(InputError, match=f"{path} lacks id"):
        load_feed_day(spark, source, output, feed_date=MONDAY)
    assert not Path(output).exists()
