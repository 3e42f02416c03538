"""Tests for stateful jobs: persisted outputs, idempotent reruns and recovery after interruption."""

from pathlib import Path

import pytest

from landfall.plans.daily.expected_sql import DAILY_FEED_RUN_SQL
from landfall.plans.daily.feeds import DAILY_REPORT, daily_feed_run
from landfall.plans.events import expected_sql as events_sql
from landfall.plans.events.catalog import SUBCATEGORY_VOCABULARY, upsert_event_archive
from landfall.plans.events.community import EventStore
from landfall.plans.events.ticketed import (
    REPEATED_EVENT_IDS,
    UNMATCHED_CITIES,
    conform_ticketed_events,
)
from landfall.plans.events.translations import (
    FAILED_TRANSLATIONS,
    TRANSLATION_REQUESTS,
    TranslatorUnavailableError,
    exchange_translation_files,
    translate_new_events,
)
from landfall.plans.housing.documents import build_listing_documents
from landfall.plans.housing.expected_sql import PUBLISH_LISTINGS_SQL
from landfall.plans.housing.feeds import CONFORMED_FLAT
from landfall.plans.housing.publishing import (
    IMAGE_STORE,
    LISTING_STORE,
    ListingStore,
    listing_change_log,
    publish_listings,
)
from landfall.plans.places import expected_sql as places_sql
from landfall.plans.places.cities import CITY_MASTER, city_master
from landfall.plans.places.costs import UNMATCHED_PLACES
from landfall.plans.places.documents import (
    CITY_INDEX_STORE,
    CITY_STORE,
    COUNTRY_STORE,
    city_documents,
    country_documents,
)
from landfall.plans.places.figures import ROWS_PER_TAX
from landfall.plans.places.publishing import place_publish_run
from landfall.plans.places.refresh import place_refresh_run
from landfall.plans.places.tags import CITY_TAGS, COUNTRY_TAGS
from landfall.plans.places.weather import CITIES_PER_SERIES, MONTHLY_WEATHER
from landfall.settings import SNAPSHOT_DATE
from landfall.sources import storage
from landfall.sources.lake import Lake, IncompleteSnapshotError
from landfall.sources.tables import InputError
from tests.helpers import (
    MONDAY,
    THURSDAY,
    TUESDAY,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    plain,
    read_table_rows,
    write_source,
    write_text_files,
)
from tests.odd_tables import FEED_DATES
from tests.plain_decoding import PlainDecoding


class SimulatedInterruption(Exception):
    pass


@pytest.fixture
def stop_before_finishing(monkeypatch):
    """Return a function that makes the next completion marker write fail for a path containing a given substring."""
    original_write_marker = storage.write_marker
    failure_patterns = set()

    def write_marker_or_fail(spark, folder, metadata):
        for pattern in [pattern for pattern in failure_patterns if pattern in folder]:
            failure_patterns.remove(pattern)
            raise SimulatedInterruption(folder)
        original_write_marker(spark, folder, metadata)

    monkeypatch.setattr(storage, "write_marker", write_marker_or_fail)
    return failure_patterns.add


def list_part_files(output, name):
    return set(Path(output, name).rglob("part-*"))


def test_place_refresh_resumes_without_recomputing_completed_datasets(
    spark, sources, output, stop_before_finishing
):
    source, lake = sources["odd"], Lake(spark, output)
    city_master(spark, source, output, snapshot_date=MONDAY, threshold=10**9)
    stop_before_finishing(f"{output}/{MONTHLY_WEATHER.name}/")
    with pytest.raises(SimulatedInterruption):
        place_refresh_run(spark, source, output)
    assert not lake.is_finished(MONTHLY_WEATHER, SNAPSHOT_DATE) and not list_part_files(
        output, CITY_TAGS.name
    )
    master_files = list_part_files(output, CITY_MASTER.name)

    assert_matches_sql(
        place_refresh_run(spark, source, output),
        source,
        places_sql.PLACE_REFRESH_RUN_SQL,
    )
    assert list_part_files(output, CITY_MASTER.name) == master_files
    assert_matches_sql(
        lake.read(CITY_TAGS, SNAPSHOT_DATE), source, places_sql.CITY_TAGS_SQL
    )
    assert_matches_sql(
        lake.read(COUNTRY_TAGS, SNAPSHOT_DATE), source, places_sql.COUNTRY_TAGS_SQL
    )
    all_cities_sql = "SELECT DISTINCT geonameid AS city_id FROM city_details"
    assert_matches_sql(
        lake.read(CITY_MASTER, MONDAY).select("city_id"), source, all_cities_sql
    )

    rows_per_tax_sql = f"SELECT tax_type, count(*) AS row_count FROM ({places_sql.COUNTRY_TAXES_SQL}) GROUP BY 1"
    assert_matches_sql(lake.read(ROWS_PER_TAX, SNAPSHOT_DATE), source, rows_per_tax_sql)
    city_count_sql = f"SELECT count(DISTINCT city_id) AS result FROM ({places_sql.MONTHLY_WEATHER_SQL})"
    assert_matches_sql(
        lake.read(CITIES_PER_SERIES, SNAPSHOT_DATE).select("result"),
        source,
        city_count_sql,
    )
    unmatched_count_sql = f"""SELECT count(*) AS unmatched_places FROM (
        SELECT country_code, city_name FROM place_prices WHERE file_path LIKE 'cities/%'
        EXCEPT SELECT country_code, city_name FROM ({places_sql.BEST_CITY_MATCH_SQL}))"""
    assert_matches_sql(
        lake.read(UNMATCHED_PLACES, SNAPSHOT_DATE), source, unmatched_count_sql
    )

    city_tag_files = list_part_files(output, CITY_TAGS.name)
    country_tag_files = list_part_files(output, COUNTRY_TAGS.name)
    lake.withdraw(MONTHLY_WEATHER, SNAPSHOT_DATE)
    place_refresh_run(spark, source, output)
    assert not list_part_files(output, CITY_TAGS.name) & city_tag_files
    assert list_part_files(output, COUNTRY_TAGS.name) == country_tag_files


def test_documents_are_published_from_snapshot_without_large_raw_tables(
    spark, sources, tmp_path, output
):
    place_refresh_run(spark, sources["odd"], output)
    small_tables = {
        name: read_table_rows(sources["odd"], name)
        for name in ("lookup_maps", "country_details")
    }
    source = write_source(tmp_path / "small", **small_tables)
    cities_df = city_documents(spark, source, output, places_date=SNAPSHOT_DATE)
    assert_matches_sql(cities_df, sources["odd"], places_sql.CITY_DOCUMENTS_SQL)
    countries_df = country_documents(spark, source, output, places_date=SNAPSHOT_DATE)
    assert_matches_sql(countries_df, sources["odd"], places_sql.COUNTRY_DOCUMENTS_SQL)


def test_corrected_feed_overwrites_processed_date_only_when_forced(
    spark, tmp_path, output
):
    def run(*event_ids, **options):
        events = [{"feed_date": MONDAY, "event_id": event_id} for event_id in event_ids]
        daily_feed_run(
            spark,
            write_source(tmp_path / "-".join(event_ids), community_events=events),
            output,
            **options,
        )
        return sorted(
            row.event_id for row in EventStore(Lake(spark, output)).read().collect()
        )

    assert run("1", "2") == run("3") == ["m1", "m2"]
    assert run("3", force=True) == ["m3"]


def test_daily_report_does_not_rescan_raw_or_conformed_feeds(
    spark, tmp_path, output, monkeypatch
):
    input_files_by_dataset = {}
    original_write_days = Lake.write_days

    def record_inputs_and_write(lake, dataset, df, days, **options):
        input_files_by_dataset[dataset] = df.inputFiles()
        original_write_days(lake, dataset, df, days, **options)

    monkeypatch.setattr(Lake, "write_days", record_inputs_and_write)
    # Monday has a duplicate event. Tuesday has no events and one listing with only feed_date set.
    events = [{"feed_date": MONDAY, "event_id": key} for key in "112"]
    listings = [{"feed_date": TUESDAY}]
    report_df = daily_feed_run(
        spark,
        write_source(tmp_path / "raw", community_events=events, flat_listings=listings),
        output,
    )
    expected = [
        (MONDAY, "nested", 0, 0, 0),
        (MONDAY, "flat", 0, 0, 0),
        (MONDAY, "community", 3, 3, 2),
    ]
    expected += [
        (TUESDAY, "nested", 0, 0, 0),
        (TUESDAY, "flat", 1, 0, 0),
        (TUESDAY, "community", 0, 0, 2),
    ]
    assert_same_rows(report_df, expected)
    assert not [
        file
        for file in input_files_by_dataset[DAILY_REPORT]
        if "/raw/" in file or "/conformed/" in file
    ]


def test_overwriting_date_partition_invalidates_stored_row_count(spark, output):
    lake = Lake(spark, output)
    days = [MONDAY, TUESDAY]
    listings_df = spark.createDataFrame(
        [(MONDAY, 1, "a"), (MONDAY, None, None)],
        "feed_date date, city_id long, title string",
    )
    lake.write_days(CONFORMED_FLAT, listings_df, days, counted=True)
    assert lake.row_counts(CONFORMED_FLAT, days) == {MONDAY: 2, TUESDAY: 0}
    lake.write_days(CONFORMED_FLAT, listings_df.dropna(), days)
    assert lake.row_counts(CONFORMED_FLAT, days) == {MONDAY: 1, TUESDAY: 0}
    lake.withdraw(CONFORMED_FLAT, MONDAY)
    with pytest.raises(IncompleteSnapshotError):
        lake.row_counts(CONFORMED_FLAT, days)


@pytest.mark.parametrize("job", [place_refresh_run, daily_feed_run])
def test_workflow_writes_nothing_when_input_is_missing(spark, tmp_path, output, job):
    with pytest.raises(InputError, match="city_details is missing"):
        job(spark, str(tmp_path), output)
    assert not Path(output).exists()


def test_daily_run_produces_same_result_after_interruptions(
    spark, sources, output, stop_before_finishing
):
    source, lake = sources["odd"], Lake(spark, output)
    stop_before_finishing(f"{CONFORMED_FLAT.name}/feed_date={TUESDAY}")
    with pytest.raises(SimulatedInterruption):
        daily_feed_run(spark, source, output)
    assert not Path(output, "documents").exists()
    stop_before_finishing(f"{IMAGE_STORE}/table_version=2")
    with pytest.raises(SimulatedInterruption):
        daily_feed_run(spark, source, output)
    assert {
        (row.last_written, bool(row.images))
        for row in ListingStore(lake).read().collect()
    } == {(MONDAY, True)}

    assert_matches_sql(
        daily_feed_run(spark, source, output), source, DAILY_FEED_RUN_SQL
    )
    store = ListingStore(lake)
    assert_matches_sql(store.read(), source, PUBLISH_LISTINGS_SQL)
    assert store.images.read().count() == store.listings.read().count()
    assert_matches_sql(EventStore(lake).read(), source, events_sql.PUBLISH_EVENTS_SQL)

    files_before_rerun = list_part_files(output, "")
    daily_feed_run(spark, source, output)
    assert list_part_files(output, "") == files_before_rerun


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (publish_listings, PUBLISH_LISTINGS_SQL),
        (upsert_event_archive, events_sql.UPSERT_EVENT_ARCHIVE_SQL),
    ],
    ids=["listings", "archive"],
)
def test_replayed_and_late_feeds_leave_store_unchanged(
    spark, sources, output, job, sql
):
    for days in ([MONDAY, TUESDAY], [TUESDAY, THURSDAY], [MONDAY]):
        stored_df = job(spark, sources["odd"], output, feed_dates=days)
    assert_matches_sql(stored_df, sources["odd"], sql)


def test_translations_are_cached_and_failures_are_retried(spark, tmp_path, output):
    events = [
        {"feed_date": day, "country": "Spain", "event_id": key, "plan_name_es": name}
        for day, key, name in [
            (MONDAY, 1, "uno"),
            (MONDAY, 2, "falla"),
            (TUESDAY, 1, "editado"),
            (TUESDAY, 2, "dos"),
        ]
    ]
    source = write_source(tmp_path, ticketed_events=events)
    request_log = tmp_path / "bill"

    def fake_translator(texts):
        with request_log.open("a") as log_file:
            log_file.writelines(f"{text}\n" for text in texts)
        return [None if text == "falla" else text.upper() for text in texts]

    for _ in range(2):
        translations_df = translate_new_events(
            spark, source, output, translator=fake_translator
        )
        assert_same_rows(
            translations_df, [("f1", "UNO", None, MONDAY), ("f2", "DOS", None, TUESDAY)]
        )
    assert sorted(request_log.read_text().split()) == ["dos", "falla", "uno"]


def test_unavailable_translator_fails_fast_and_writes_failure_report(
    spark, tmp_path, output
):
    events = [
        {"feed_date": MONDAY, "country": "Spain", "event_id": n, "plan_name_es": str(n)}
        for n in range(64)
    ]
    source = write_source(tmp_path, ticketed_events=events)
    call_count = spark.sparkContext.accumulator(0)

    def unavailable_translator(texts):
        call_count.add(1)
        raise ConnectionError("no route")

    with pytest.raises(TranslatorUnavailableError, match="64 events.*no route"):
        translate_new_events(spark, source, output, translator=unavailable_translator)
    assert (
        call_count.value == 2
        and Lake(spark, output).read(FAILED_TRANSLATIONS, MONDAY).count() == 64
    )
    assert translate_new_events(spark, source, output).count() == 64
    assert Lake(spark, output).read(FAILED_TRANSLATIONS, MONDAY).count() == 0


def test_late_arriving_feed_inserts_new_events_into_archive(spark, tmp_path, output):
    events = [
        {"feed_date": day, "event_id": key}
        for day, key in [(MONDAY, 1), (MONDAY, 2), (TUESDAY, 2)]
    ]
    for day in (TUESDAY, MONDAY):
        archive_df = upsert_event_archive(
            spark,
            write_source(tmp_path, ticketed_events=events),
            output,
            feed_dates=[day],
        )
    assert_same_rows(
        archive_df.select("event_id", "feed_date"), [(1, MONDAY), (2, TUESDAY)]
    )


def test_single_city_feed_writes_only_that_city_and_change_log_is_idempotent(
    spark, tmp_path, output
):
    listings = [
        (MONDAY, "a", "28"),
        (MONDAY, "b", "28"),
        (MONDAY, "c", "08"),
        (TUESDAY, "a", "28"),
    ]
    source = write_source(
        tmp_path,
        flat_listings=[
            {
                "feed_date": day,
                "id": key,
                "postcode": postcode,
                "country": "Spain",
                "picture_urls": f"{day}.jpg",
            }
            for day, key, postcode in listings
        ],
        lookup_maps=[
            {
                "map_name": "cities_to_show",
                "city_id": n,
                "two_digit_postal_code": f"{n:02}",
            }
            for n in (8, 28)
        ],
        city_details=[{"geonameid": n, "country_3_code": "ESP"} for n in (8, 28)],
    )
    publish_listings(spark, source, output, feed_dates=[MONDAY])
    for _ in range(2):
        change_log_df = listing_change_log(spark, source, output, feed_dates=[TUESDAY])
        assert_same_rows(
            change_log_df.select("housing_id", "action"),
            [("una", "update"), ("unb", "delete")],
        )
    assert {
        row.city_id
        for row in spark.read.parquet(
            f"{output}/{LISTING_STORE}/table_version=2"
        ).collect()
    } == {28}
    assert_same_rows(
        ListingStore(Lake(spark, output)).read().select("housing_id"),
        [("una",), ("unc",)],
    )


def test_place_publish_requires_complete_snapshot_and_writes_index_last(
    spark, sources, output, stop_before_finishing
):
    source = sources["odd"]
    city_master(spark, source, output)
    with pytest.raises(
        IncompleteSnapshotError, match="for city_costs, monthly_weather"
    ):
        place_publish_run(spark, source, output)
    assert not Path(output, "documents").exists()
    place_refresh_run(spark, source, output)
    stop_before_finishing(f"{CITY_STORE}/")
    with pytest.raises(SimulatedInterruption):
        place_publish_run(spark, source, output)
    assert not Path(output, CITY_INDEX_STORE).exists()

    map_rows = [
        ("maps", key, 0, 0, 0, 0, len(entries))
        for key, entries in PlainDecoding(source).item_map_documents()
    ]
    expected = (
        connect_duckdb(source).sql(places_sql.PLACE_DOCUMENT_SIZES_SQL).fetchall()
        + map_rows
    )
    assert_same_rows(place_publish_run(spark, source, output), expected)


def test_edited_texts_are_retranslated_when_enabled(spark, tmp_path, output):
    names = [
        (MONDAY, 1, "uno"),
        (MONDAY, 2, "dos"),
        (TUESDAY, 1, "editado"),
        (TUESDAY, 2, "dos"),
    ]
    events = [
        {"feed_date": day, "country": "Spain", "event_id": key, "plan_name_es": name}
        for day, key, name in names
    ]
    source = write_source(tmp_path, ticketed_events=events)
    for _ in range(2):
        translations_df = translate_new_events(
            spark, source, output, retranslate_edits=True
        )
        assert_same_rows(
            translations_df,
            [("f1", "[en] editado", None, TUESDAY), ("f2", "[en] dos", None, MONDAY)],
        )


def test_file_exchange_requests_only_missing_translations(spark, tmp_path, output):
    events = [
        {
            "feed_date": MONDAY,
            "country": "Spain",
            "event_id": n,
            "plan_name_es": f"año {n}",
        }
        for n in (1, 2)
    ]
    source = write_source(tmp_path, ticketed_events=events)
    replies_dir = tmp_path / "replies"
    requests = exchange_translation_files(spark, source, output).collect()
    assert len(requests) == 4
    request_by_reply_path = {
        f"{r.field}/en.f1": Path(output, TRANSLATION_REQUESTS, r.path)
        for r in requests
        if r.event_id == "f1"
    }
    write_text_files(
        replies_dir,
        {
            name: request.read_text().upper()
            for name, request in request_by_reply_path.items()
        },
    )

    pending_df = exchange_translation_files(
        spark, source, output, replies=str(replies_dir)
    )
    assert_same_rows(
        pending_df.select("event_id", "character_count"), [("f2", 5), ("f2", 1)]
    )
    latest_request_dir = max(Path(output, TRANSLATION_REQUESTS, str(MONDAY)).iterdir())
    assert [path.name for path in latest_request_dir.glob("*/*")] == ["f2", "f2"]
    translations_df = translate_new_events(spark, source, output)
    assert_same_rows(
        translations_df,
        [("f1", "AÑO 1", None, MONDAY), ("f2", "[en] año 2", None, MONDAY)],
    )


def test_ticketed_events_job_writes_vocabulary_and_reports(spark, sources, output):
    source, lake = sources["odd"], Lake(spark, output)
    conform_ticketed_events(spark, source, output)
    assert_matches_sql(
        lake.read(SUBCATEGORY_VOCABULARY, *FEED_DATES),
        source,
        events_sql.SUBCATEGORY_VOCABULARY_SQL,
    )
    for path in list_part_files(output, SUBCATEGORY_VOCABULARY.name):
        header, *tokens = path.read_text().splitlines()
        assert header == "subcategory" and tokens == sorted(tokens)
    unmatched_cities_df = (
        lake.read(UNMATCHED_CITIES, *FEED_DATES).select("city").distinct()
    )
    assert_matches_sql(
        unmatched_cities_df,
        source,
        f"SELECT city FROM ({events_sql.UNMATCHED_EVENT_CITIES_SQL})",
    )
    duplicate_ids_sql = "SELECT feed_date, event_id FROM ticketed_events GROUP BY ALL HAVING count(event_id) > 1"
    assert_matches_sql(
        lake.read(REPEATED_EVENT_IDS, *FEED_DATES).select("feed_date", "event_id"),
        source,
        duplicate_ids_sql,
    )


def test_publishing_documents_upserts_by_key_without_deleting(spark, tmp_path, output):
    def publish(folder, **names):
        countries = [
            {"country_3_code": code, "name": name, "languages": "{'a': 'A'}"}
            for code, name in names.items()
        ]
        return country_documents(
            spark, write_source(tmp_path / folder, country_details=countries), output
        )

    publish("first", ESP="Spain", NAM="Namibia")
    documents_df = publish("second", ESP="España")
    assert sorted(plain(documents_df.select("country_3_code", "name"))) == [
        ("ESP", "España"),
        ("NAM", "Namibia"),
    ]
    assert Lake(spark, output).keyed_table(
        COUNTRY_STORE, ["country_3_code"]
    ).read().first().languages == {"a": "A"}


def test_unknown_housing_partner_raises(spark):
    with pytest.raises(ValueError, match="unknown housing partner: other"):
        build_listing_documents({"other": spark.range(1)})
