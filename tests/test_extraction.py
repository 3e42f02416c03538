"""Test the decoding jobs against pure Python reference implementations."""

import pytest

from landfall.jobs import JOBS_BY_SUBJECT
from landfall.plans.daily.expected_sql import DAILY_FEED_RUN_SQL
from landfall.plans.daily.feeds import daily_feed_run
from landfall.plans.extraction.partner_feeds import EXTRACTED_ADS, extract_listing_xml
from landfall.plans.extraction.payloads import (
    FAILED_PAYLOADS,
    FailedPayloads,
    classify_payloads,
    unresolved_countries,
)
from landfall.plans.extraction.raw_tables import (
    RAW_TABLES_DIR,
    QUARANTINED_PAYLOADS,
    assemble_raw_tables,
)
from landfall.plans.extraction.scraping import ITEM_PRICES, scrape_item_prices
from landfall.plans.places.costs import country_costs
from landfall.plans.places.documents import country_documents
from landfall.plans.places.expected_sql import (
    COUNTRY_DOCUMENTS_SQL,
    PLACE_REFRESH_RUN_SQL,
)
from landfall.plans.places.figures import country_indicators
from landfall.plans.places.refresh import place_refresh_run
from landfall.settings import SNAPSHOT_DATE
from landfall.sources.lake import Lake
from tests.helpers import (
    MONDAY,
    TUESDAY,
    assert_matches_sql,
    assert_same_rows,
    read_table_rows,
    write_source,
)
from tests.plain_decoding import PlainDecoding, status_of

JOBS = [
    job
    for jobs in JOBS_BY_SUBJECT.values()
    for job in jobs
    if hasattr(PlainDecoding, job.__name__)
]


def failures(source, source_filter=""):
    payloads = (
        p
        for p in read_table_rows(source, "landed_payloads")
        if source_filter in p["source"]
    )
    return [
        (p["payload_id"], p["body"], status_of(p))
        for p in payloads
        if status_of(p) in ("error", "rate_limited")
    ]


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_job_matches_reference_decoder(results, sources, job, tables):
    _, rows = results[job, tables].result()
    assert_same_rows(rows, getattr(PlainDecoding(sources[tables]), job.__name__)())
    assert rows or tables == "empty"


def test_strict_classification_raises_after_quarantining_failures(
    spark, sources, output
):
    with pytest.raises(FailedPayloads):
        classify_payloads(spark, sources["odd"], output, strict=True)
    quarantine_df = Lake(spark, output).read(FAILED_PAYLOADS, SNAPSHOT_DATE)
    assert_same_rows(
        quarantine_df.select("payload_id", "body", "status"), failures(sources["odd"])
    )


def test_decoding_quarantines_failures_and_reports_unresolved_countries(
    spark, sources, output
):
    prices_df = scrape_item_prices(spark, sources["sample"], output)
    lake = Lake(spark, output)
    quarantine_df = lake.read(ITEM_PRICES.quarantine(), SNAPSHOT_DATE)
    assert_same_rows(
        quarantine_df.select("payload_id", "body", "status"),
        failures(sources["sample"], "_prices"),
    )
    unresolved_df = (
        prices_df.filter("country_code IS NULL").groupBy("country_name").count()
    )
    assert unresolved_df.count()
    assert_same_rows(
        lake.read(unresolved_countries(ITEM_PRICES), SNAPSHOT_DATE), unresolved_df
    )


def test_parses_rows_and_cells_without_closing_tags(spark, tmp_path):
    rows_html = "".join(
        f"<tr><td>{n}</td><td><b>Spain</b></td><td>{n}.5</td></tr>"
        for n in range(10_000)
    )
    table_html = f'<table id="t2"><thead><tr><th>Rank</th></tr><tbody>{rows_html}</tbody></table>'
    bodies = [table_html, table_html.replace("</td>", "").replace("</tr>", "")]
    defaults = {"source": "country_prices", "request_key": "7", "http_status": 200}
    payloads = [
        {**defaults, "payload_id": key, "body": body} for key, body in enumerate(bodies)
    ]
    prices_df = scrape_item_prices(
        spark, write_source(tmp_path, landed_payloads=payloads)
    )
    expected = [(n, "Spain", n + 0.5) for n in range(10_000)] * 2
    assert_same_rows(prices_df.select("position", "country_name", "cost"), expected)


def test_decodes_only_requested_feed_dates(spark, sources, output):
    ads_df = extract_listing_xml(
        spark, sources["odd"], output, feed_dates=[MONDAY, TUESDAY]
    )
    expected = [
        ad
        for ad in PlainDecoding(sources["odd"]).extract_listing_xml()
        if ad[2] == MONDAY
    ]
    assert expected
    assert_same_rows(ads_df, expected)
    assert Lake(spark, output).read(EXTRACTED_ADS, TUESDAY).count() == 0


def test_end_to_end_from_payloads_to_datasets_and_documents(spark, sources, output):
    decoder = PlainDecoding(sources["sample"])
    report = {
        name: counts
        for name, *counts in assemble_raw_tables(
            spark, sources["sample"], output
        ).collect()
    }
    raw_dir = f"{output}/{RAW_TABLES_DIR}"
    assert all(
        0 < stored_count == len(read_table_rows(raw_dir, name))
        for name, (stored_count, _) in report.items()
    )
    assert report["place_prices"][1] and sum(report["place_prices"]) == len(
        list(decoder.scrape_item_prices())
    )
    assert sum(report["country_details"]) == len(
        list(decoder.extract_country_details())
    )
    quarantine_df = (
        Lake(spark, output)
        .read(QUARANTINED_PAYLOADS, SNAPSHOT_DATE)
        .filter("page IS NOT NULL")
    )
    assert_same_rows(
        quarantine_df.select("payload_id", "body", "status"),
        failures(sources["sample"]),
    )

    cities = sorted(
        read_table_rows(raw_dir, "city_details"), key=lambda city: city["row_no"]
    )
    assert [tuple(city.values())[1:] for city in cities] == [
        c[2:] for c in decoder.extract_city_details() if c[8]
    ]
    series_df = country_indicators(spark, raw_dir).filter(
        "indicator_type <> 'job_vacancies'"
    )
    expected = [row[1:] for row in decoder.extract_indicator_series()]
    assert_same_rows(
        series_df.select("country_code", "year", "indicator_type", "value"), expected
    )
    prices = [
        (row[3], *row[6:])
        for row in decoder.scrape_item_prices()
        if row[2] == "countries" and row[6]
    ]
    assert_same_rows(
        country_costs(spark, raw_dir).select("cost_id", "country_code", "cost"), prices
    )

    assert_matches_sql(
        place_refresh_run(spark, raw_dir), raw_dir, PLACE_REFRESH_RUN_SQL
    )
    assert_matches_sql(
        country_documents(spark, raw_dir), raw_dir, COUNTRY_DOCUMENTS_SQL
    )
    assert_matches_sql(daily_feed_run(spark, raw_dir), raw_dir, DAILY_FEED_RUN_SQL)
    with pytest.raises(ValueError, match="another output folder"):
        assemble_raw_tables(spark, raw_dir, output)
