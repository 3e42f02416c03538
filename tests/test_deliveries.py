"""Test extraction of the two partner feeds against pure Python reference implementations."""

import csv
import re
from datetime import datetime

import pytest
from pyspark.sql.types import ArrayType, LongType, StructType

from landfall.plans.extraction.deliveries import (
    EXTRACTED_CATALOG,
    EXTRACTED_LISTINGS,
    MALFORMED_LINES,
    extract_nested_listings,
    extract_ticket_catalog,
)
from landfall.plans.housing.feeds import flatten_raw_feed
from landfall.schemas import CATALOG_RECORD, NESTED_LISTINGS, feed_key, drop_fields
from landfall.sources.lake import Lake
from landfall.sources.tables import read_feed
from tests.helpers import (
    assert_same_rows,
    plain,
    get_sample_data_dir,
    read_table_rows,
    write_source,
)
from tests.plain_decoding import get_nested_value, parse_json_object, number

# Synthetic response bodies, most of them intentionally malformed.
EDGE_CASE_BODIES = {
    "nested_feed": [
        '{"listings": [null, 7, {}, {"id": "1", "rank": 1.5, "available": {}, "images": [null, {"categories": [1]}]}]}',
        '{"listings": []}',
        '{"listings": {"id": 1}}',
        '{"listings": [{"id": 1}]} trailing',
        None,
    ],
    "ticket_catalog": [
        '\n\xa0\r"broken header\r\n"a ""b"", c",\\, ,"",,, +7 ,,,,,2.0,,,,9999999999,1.50\n"open\na"b\n"a"b\n,',
        "only a header",
        " \n",
    ],
}


@pytest.fixture(scope="module")
def payloads():
    edge_cases = [
        {"source": source, "body": body}
        for source, bodies in EDGE_CASE_BODIES.items()
        for body in bodies
    ]
    defaults = {
        "request_key": "odd",
        "http_status": 200,
        "fetched_at": datetime(2024, 3, 9, 23, 59),
    }
    rows = read_table_rows(get_sample_data_dir(), "partner_payloads")
    rows += [
        {"payload_id": -key, **defaults, **payload}
        for key, payload in enumerate(edge_cases, start=1)
    ]
    return sorted(rows, key=lambda row: (row["fetched_at"], row["payload_id"]))


def value_if_type_matches(value, data_type):
    if isinstance(data_type, StructType):
        fields = (
            value_if_type_matches(value.get(feed_key(field.name)), field.dataType)
            for field in data_type
        )
        return tuple(fields) if isinstance(value, dict) else None
    if isinstance(data_type, ArrayType):
        return (
            [value_if_type_matches(item, data_type.elementType) for item in value]
            if isinstance(value, list)
            else None
        )
    return get_nested_value(value, "", int if isinstance(data_type, LongType) else str)


def catalog_cell(text, kind):
    value = number((text or "").strip())
    if kind in ("int", "bigint"):
        return (
            int(text)
            if value is not None
            and "." not in text
            and (kind != "int" or abs(value) < 2**31)
            else None
        )
    return value if kind == "double" else text or None


def read_quarantined(spark, output, dataset, payloads):
    fetch_dates = {payload["fetched_at"].date() for payload in payloads}
    return Lake(spark, output).read(dataset, *fetch_dates)


def test_listings_are_extracted_and_written_in_order(spark, tmp_path, output, payloads):
    expected, failed = [], []
    for payload in (
        payload for payload in payloads if payload["source"] == "nested_feed"
    ):
        listings = (
            get_nested_value(parse_json_object(payload["body"]), "listings", list)
            if payload["http_status"] == 200
            else None
        )
        failed += [(payload["payload_id"],)] * (listings is None)
        for position, listing in enumerate(listings or []):
            fields = value_if_type_matches(
                get_nested_value(listing, "", dict) or {},
                drop_fields(NESTED_LISTINGS, "row_no", "feed_date"),
            )
            expected.append(
                (payload["payload_id"], position, payload["fetched_at"].date(), *fields)
            )

    result_df = extract_nested_listings(
        spark, write_source(tmp_path, partner_payloads=payloads), output
    )
    landed_df = read_feed(spark, f"{output}/extracted", "nested_listings")
    assert [row[1:] for row in sorted(plain(landed_df))] == [
        row[2:] for row in expected
    ]
    flattened_rows = sorted(plain(flatten_raw_feed(landed_df)))
    assert_same_rows(
        result_df, [(*key[:2], *row[1:]) for key, row in zip(expected, flattened_rows)]
    )
    quarantine_df = read_quarantined(
        spark, output, EXTRACTED_LISTINGS.quarantine(), payloads
    )
    assert_same_rows(quarantine_df.select("payload_id"), failed)


def test_catalog_lines_are_parsed_by_position_or_quarantined(
    spark, tmp_path, output, payloads
):
    expected, malformed, failed = [], [], []
    for payload in (
        payload for payload in payloads if payload["source"] == "ticket_catalog"
    ):
        body = payload["body"] if payload["http_status"] == 200 else None
        lines = list(filter(str.strip, re.split("[\r\n]", body or "")))
        failed += [(payload["payload_id"],)] * (not lines)
        for position, line in enumerate(lines[1:]):
            key = payload["payload_id"], position, payload["fetched_at"].date()
            if '"' in re.sub(r'(?<![^,])"([^"]|"")*"(?![^,])', "", line):
                malformed.append((*key, line))
            else:
                cells = next(csv.reader([line])) + [None] * len(CATALOG_RECORD)
                expected.append(
                    (
                        *key,
                        *map(
                            catalog_cell,
                            cells,
                            (f.dataType.simpleString() for f in CATALOG_RECORD),
                        ),
                    )
                )

    result_df = extract_ticket_catalog(
        spark, write_source(tmp_path, partner_payloads=payloads), output
    )
    assert_same_rows(result_df, expected)
    assert_same_rows(
        read_quarantined(spark, output, MALFORMED_LINES, payloads), malformed
    )
    assert_same_rows(
        read_quarantined(
            spark, output, EXTRACTED_CATALOG.quarantine(), payloads
        ).select("payload_id"),
        failed,
    )


@pytest.mark.parametrize("job", [extract_nested_listings, extract_ticket_catalog])
def test_empty_input_returns_no_rows(spark, sources, job):
    assert job(spark, sources["empty"]).collect() == []
