"""Tests for file formats, landing zone layouts, dated snapshots and keyed tables."""

import json
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import assert_true, rand

from landfall.runtime.scratch import materialize, new_scratch_path, workspace
from landfall.schemas import INT, TIMESTAMP_NTZ, RAW_TABLES, STRING, build_struct
from landfall.sources import keyed_table
from landfall.sources.csv_files import read_csv, read_csv_by_name, write_csv
from landfall.sources.files import Files
from landfall.sources.json_files import (
    read_json_arrays,
    read_json_lines,
    write_json_arrays,
    write_json_lines,
)
from landfall.sources.lake import Dataset, Lake, IncompleteSnapshotError
from landfall.sources.tables import InputError, validate_tables, read_table
from landfall.sources.text_files import (
    build_file_manifest,
    read_keyed_texts,
    write_files,
)
from landfall.sources.xml_files import read_xml, write_xml
from tests.helpers import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    assert_same_rows,
    plain,
    write_source,
    write_text_files,
)

EDGE_CASE_TEXTS = [
    'a,"b"',
    "a\r\nb",
    "\r",
    "x\n",
    " padded ",
    "back\\",
    '\\"',
    "NA",
    "#1",
    "🎻",
    "007",
    "long " * 20_000,
]
NOTE_SCHEMA = build_struct(id=INT, text=STRING)


def get_file_mtimes(folder, pattern="part-*"):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob(pattern)}


def inject_failure(df):
    """Return the DataFrame with a filter that raises an error when evaluated."""
    return df.filter(assert_true(rand() < 0).isNull())


def test_csv_round_trip_preserves_all_strings_except_empty(spark, output):
    schema = build_struct(text=STRING, id=INT, at=TIMESTAMP_NTZ, last=STRING)
    timestamp = datetime(2022, 9, 11, 0, 30, 0, 123456)
    rows = [
        (text, key, timestamp, text)
        for key, text in enumerate([*EDGE_CASE_TEXTS, None, ""])
    ]
    write_csv(spark.createDataFrame([("stale", 0, None, "")], schema), output)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_csv(spark.createDataFrame(rows, schema), output)
    write_csv(
        spark.createDataFrame(rows, schema), output, single_file=True, mode="overwrite"
    )
    assert len(get_file_mtimes(output)) == 1
    assert_same_rows(
        read_csv(spark, output, schema),
        [(a or None, b, c, d or None) for a, b, c, d in rows],
    )


def test_csv_read_fails_on_header_mismatch(spark, tmp_path):
    root = write_text_files(tmp_path, {"notes.csv": "text,id\n1,2\n"})
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        read_csv(spark, root, NOTE_SCHEMA).collect()


def test_csv_columns_are_resolved_by_header_per_file(spark, tmp_path):
    files = {
        "a b+ñ%/1.csv": 'id,text\r\n1,"x\ny"\r\n2,text\r\n',
        "2.csv": "extra,text,id\n?,NA,3\n",
    }
    files |= {
        "3.csv": "id\n4\n",
        "4.csv": "id,text\n",
        "5.csv": "",
        "6.csv": "x," * 200 + "id\n" + "," * 200 + "5\n",
    }
    df = read_csv_by_name(
        Files.under(spark, write_text_files(tmp_path / "in box", files)), NOTE_SCHEMA
    )
    expected = [
        (1, "x\ny", "a b+ñ%/1.csv"),
        (2, "text", "a b+ñ%/1.csv"),
        (3, "NA", "2.csv"),
        (4, None, "3.csv"),
    ]
    assert_same_rows(
        df.select("id", "text", "file_path"), [*expected, (5, None, "6.csv")]
    )


def test_json_lines_are_split_into_valid_and_rejected_records(spark, tmp_path):
    write_json_lines(
        spark.createDataFrame([(1, "a\nb"), (2, None)], NOTE_SCHEMA),
        str(tmp_path / "written"),
    )
    # Synthetic, intentionally invalid lines, mapped to their expected rejection reasons.
    invalid_lines = {
        '{"id": 3, "text": "cut"': "malformed",
        '{"id": 4} {"id": 5}': "malformed",
        '{"id": "x"}': "misfit",
    }
    write_text_files(
        tmp_path,
        {"more.json": "\n".join([*invalid_lines, "", '{"id": 6, "text": ""}', "[]"])},
    )
    valid_df, rejected_df = read_json_lines(spark, str(tmp_path), NOTE_SCHEMA)
    assert_same_rows(valid_df, [(1, "a\nb"), (2, None), (6, "")])
    assert_same_rows(
        rejected_df.select("line", "reason"),
        [*invalid_lines.items(), ("[]", "malformed")],
    )


def test_json_array_writer_splits_large_partitions_into_multiple_files(spark, output):
    notes_df = spark.range(600).selectExpr(
        "int(id) AS id", "'same' AS text", "IF(id < 10, 'small', 'big') AS folder"
    )
    write_json_arrays(notes_df, output, "folder", "id", rows_per_file=100)
    arrays = [json.loads(path.read_text()) for path in get_file_mtimes(output)]
    assert len(arrays) == 7 and max(map(len, arrays)) < 140
    assert_same_rows(
        read_json_arrays(Files.under(spark, output), NOTE_SCHEMA).select(
            NOTE_SCHEMA.names
        ),
        notes_df.drop("folder"),
    )


def test_xml_files_are_well_formed_and_read_back_trimmed(spark, output):
    texts = {
        'a & <b> "c" 🎻': 'a & <b> "c" 🎻',
        "\xa0x\r\ny\rz ": "x\ny\nz",
        "bell\x07": "bell",
        " ": None,
        None: None,
    }
    texts |= {"007": "007", "</note>]]>": "</note>]]>", "null": "null"}
    write_xml(
        spark.createDataFrame(list(enumerate(texts)), NOTE_SCHEMA).repartition(12),
        output,
        "note",
        "notes",
    )
    assert {
        ElementTree.parse(path).getroot().tag for path in get_file_mtimes(output)
    } == {"notes"}
    assert all(path.read_text().startswith("<?xml") for path in get_file_mtimes(output))
    assert_same_rows(
        read_xml(spark, output, NOTE_SCHEMA, "note"), enumerate(texts.values())
    )


def test_text_files_round_trip_and_appear_in_manifest(spark, output):
    files = [("a/en.f1", " one\r\n🎻\n"), ("a/b c/en.f2", "two"), ("notes.gz", "plain")]
    write_files(spark.createDataFrame(files * 2, "path string, content string"), output)
    assert_same_rows(
        read_keyed_texts(spark, output, r"en\.(\w+)$"),
        [("f1", files[0][1]), ("f2", "two")],
    )
    assert_same_rows(
        build_file_manifest(spark, output),
        [(path, len(text.encode())) for path, text in files],
    )
    assert build_file_manifest(spark, f"{output}/missing").count() == 0
    with pytest.raises(Exception, match="not a plain path"):
        write_files(
            spark.createDataFrame([("../escape", "x")], "path string, content string"),
            output,
        )


def test_landed_files_produce_same_tables_as_parquet(spark, tmp_path):
    code_columns = "geonameid,country_2_code,country_3_code"
    country_columns = "country_name,country_code"
    hourly_template = "timestamp,timezone,{}\n2022-09-11T00:00,X,{}\n"
    source = write_text_files(
        tmp_path,
        {
            "country_details/all.csv": f"{code_columns},name,languages\n1,ES,ESP,Spain,\"{{'es': 'Spanish', 'a': 'b'}}\"\n",
            "city_details/ES.csv": f"name,{code_columns},latitude\nOld,1,ES,ESP,40.5\nNew,1,ES,ESP,40.5\n",
            "place_prices/cities/costs_by_id/7.csv": f'city_name,{country_columns},cost\nLeón,Spain,ESP,"1,204.50"\n',
            "place_prices/countries/costs_by_id/7.csv": f"{country_columns},cost\nSpain,ESP,2\n",
            "country_figures/taxes/sales_tax_rate.csv": "country_code,last,reference\nESP,21,Dec/23\n",
            "lookup_maps/cities_to_show.csv": "city_id,two_digit_postal_code\n1,08\n",
            "daily_weather/12/11-10-2023/days.csv": "date,timezone,sunrise\n2022-09-11,X,2022-09-11T00:30\n",
            "hourly_readings/air_quality/city_id=12/hours.csv": hourly_template.format(
                "european_aqi", 40
            ),
            "hourly_readings/series=hourly_weather/13/hours.csv": hourly_template.format(
                "relativehumidity_2m_percent", 55
            ),
            "nested_listings/04-03-2024/feed.json": json.dumps(
                [{"id": 5, "costs": {"price": 9}}, {"id": 4}], indent=2
            ),
            "flat_listings/04-03-2024/ads.csv": "type,id\nRooms,007\n",
            "community_events/feed_date=2024-03-05/events.csv": 'event_id,unused\n"a\n""b""",1\nc,2\n',
            "ticketed_events/04-03-2024/plans.csv": "country,event_id\nSpain,1\n",
        },
    )

    def read_rows(table, *columns):
        landed_df = read_table(spark, source, table)
        assert landed_df.schema.simpleString() == RAW_TABLES[table].simpleString()
        return plain(
            landed_df.orderBy(*{"row_no"} & set(landed_df.columns), columns[0]).select(
                *columns
            )
        )

    assert read_rows("country_details", "name", "languages") == [
        ("Spain", "{'es': 'Spanish', 'a': 'b'}")
    ]
    assert read_rows("city_details", "name", "latitude") == [
        ("Old", 40.5),
        ("New", 40.5),
    ]
    assert sorted(read_rows("place_prices", "file_path", "city_name", "cost")) == [
        ("cities/costs_by_id/7.csv", "León", "1,204.50"),
        ("countries/costs_by_id/7.csv", None, "2"),
    ]
    assert read_rows("country_figures", "last_figure", "reference_period") == [
        ("21", "Dec/23")
    ]
    assert read_rows("lookup_maps", "map_name", "two_digit_postal_code") == [
        ("cities_to_show", "08")
    ]
    assert read_rows("daily_weather", "city_id", "sunrise") == [
        (12, datetime(2022, 9, 11, 0, 30))
    ]
    assert read_rows(
        "hourly_readings", "city_id", "series", "european_aqi", "humidity_percent"
    ) == [
        (12, "air_quality", 40, None),
        (13, "hourly_weather", None, 55),
    ]
    assert all(
        fetched_at for (fetched_at,) in read_rows("hourly_readings", "fetched_at")
    )
    assert read_rows("nested_listings", "feed_date", "id", "costs.price") == [
        (MONDAY, 5, 9),
        (MONDAY, 4, None),
    ]
    assert read_rows("flat_listings", "feed_date", "id", "ad_type") == [
        (MONDAY, "007", "Rooms")
    ]
    assert read_rows("community_events", "feed_date", "event_id") == [
        (TUESDAY, 'a\n"b"'),
        (TUESDAY, "c"),
    ]
    assert read_rows("ticketed_events", "feed_date", "country") == [(MONDAY, "Spain")]


def test_input_validation_reports_all_errors(spark, tmp_path):
    validate_tables(spark, write_source(tmp_path / "good"), RAW_TABLES)
    spark.range(1).selectExpr("string(id) AS row_no").write.parquet(
        f"{tmp_path}/city_details.parquet"
    )
    with pytest.raises(
        InputError,
        match="row_no is string, not bigint.*geonameid is missing.*pages is missing",
    ):
        validate_tables(spark, str(tmp_path), ["city_details", "pages"])


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_snapshot_round_trips_in_each_format(spark, output, file_format):
    partition_values = ["007", "Côte d'Ivoire", "a/b=c%", "", None]
    rows = [
        (partition_values[key % 5], text, [text, None], key / 7)
        for key, text in enumerate([*EDGE_CASE_TEXTS, "", None])
    ]
    df = spark.createDataFrame(
        rows, "part string, text string, texts array<string>, share double"
    )
    stored_df = Lake(spark, output).store(
        Dataset("notes", file_format, partition_by=("part",)), df, MONDAY
    )
    assert stored_df.dtypes == df.dtypes
    assert_same_rows(stored_df, rows)


def test_rerun_fully_overwrites_only_requested_date_partitions(spark, output):
    lake = Lake(spark, output)
    dataset = Dataset("events", "csv", "feed_date", partition_by=("country",))
    days = [MONDAY, TUESDAY, WEDNESDAY]
    initial_df = spark.createDataFrame(
        [(d, c, 1) for d in days for c in "AB"],
        "feed_date date, country string, run int",
    )
    lake.write_days(dataset, initial_df, days)
    monday_mtimes = get_file_mtimes(f"{output}/events/feed_date={MONDAY}")

    lake.write_days(
        dataset,
        spark.createDataFrame([(MONDAY, "A", 2), (TUESDAY, "A", 2)], initial_df.schema),
        days[1:],
    )
    assert_same_rows(
        lake.read(dataset, *days),
        [(MONDAY, "A", 1), (MONDAY, "B", 1), (TUESDAY, "A", 2)],
    )
    assert get_file_mtimes(f"{output}/events/feed_date={MONDAY}") == monday_mtimes
    assert lake.read(dataset, WEDNESDAY).count() == 0


def test_reading_incomplete_snapshot_raises(spark, output):
    lake = Lake(spark, output)
    dataset = Dataset("numbers")
    lake.write(dataset, spark.range(3), MONDAY)
    with pytest.raises(Exception, match="is not true"):
        lake.write(dataset, inject_failure(spark.range(3)), MONDAY)
    with pytest.raises(IncompleteSnapshotError):
        lake.read(dataset, MONDAY)
    with pytest.raises(IncompleteSnapshotError):
        lake.read(dataset, date(2000, 1, 1))


def test_keyed_table_survives_failed_writes_and_compacts_layers(
    spark, output, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 3)

    def open_table():
        return Lake(spark, output).keyed_table("notes", ["id"])

    assert (
        open_table().read(NOTE_SCHEMA).dtypes == [("id", "int"), ("text", "string")]
        and open_table().read(NOTE_SCHEMA).count() == 0
    )
    for step in range(4):
        open_table().upsert(
            spark.createDataFrame([(0, str(step)), (step + 1, None)], NOTE_SCHEMA),
            label=f"day {step}",
        )
    with pytest.raises(Exception, match="is not true"):
        open_table().replace(inject_failure(open_table().read()), "day 9")

    assert open_table().label == "day 3"
    assert_same_rows(
        open_table().read(), [(0, "3"), (1, None), (2, None), (3, None), (4, None)]
    )
    assert_same_rows(open_table().read(as_of="day 1"), [(0, "1"), (1, None), (2, None)])
    active_layers = {
        Path(name).parent.name for name in open_table().read().inputFiles()
    }
    assert (
        len(active_layers) == 2
    ), "three layers were folded into one before the fourth was added"
    assert not active_layers & {
        Path(name).name for name in open_table().superseded_folders()
    }

    open_table().append(spark.createDataFrame([(9, "new")], NOTE_SCHEMA), "day 4")
    assert open_table().read().count() == 6


def test_buckets_are_read_and_compacted_independently(spark, output, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 2)
    table = Lake(spark, output).keyed_table(
        "notes", ["id"], buckets=keyed_table.BucketSpec("id DIV 10", folders=True)
    )
    table.upsert(
        spark.createDataFrame([(1, "a"), (2, "a"), (11, "quiet")], NOTE_SCHEMA)
    )
    for text in "bcd":
        table.upsert(spark.createDataFrame([(1, text)], NOTE_SCHEMA))
    assert_same_rows(table.read(), [(1, "d"), (2, "a"), (11, "quiet")])
    (unchanged_bucket_file,) = get_file_mtimes(output, "table_bucket=1/part-*")
    unchanged_bucket_file.write_text("damaged on purpose")
    assert_same_rows(table.read(buckets=table.last_written()[1]), [(1, "d"), (2, "a")])


def test_workspace_cleans_up_only_its_own_tables(spark):
    with workspace(spark) as store:
        intermediate_df = store(spark.range(3))
        result_df = materialize(intermediate_df)
    assert (
        result_df.count() == 3
        and not Path(
            intermediate_df.inputFiles()[0].removeprefix("file:")
        ).parent.exists()
    )


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert new_scratch_path(spark, "step").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "step")
