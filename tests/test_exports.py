"""Test the nested listing exports against pure Python reference implementations."""

import json
from pathlib import Path

import pytest
from pyspark.sql.types import ArrayType, StructType

from landfall.plans.exchange.exports import (
    EXPORTS,
    flatten_listings_indexed,
    land_nested_feed,
)
from landfall.schemas import IMAGE_SIZES, NESTED_LISTINGS
from landfall.sources.tables import read_table
from tests.helpers import assert_same_rows, read_table_rows
from tests.plain_decoding import get_nested_value


def flatten_fields(value, data_type, path=()):
    """Yield (flattened name, value, type) for a value and all its descendants, without recursing into nulls."""
    yield "_".join(path), value, data_type
    if value is not None and isinstance(data_type, StructType):
        for field in data_type:
            yield from flatten_fields(
                value[field.name], field.dataType, (*path, field.name)
            )
    elif value is not None and isinstance(data_type, ArrayType):
        for index, element in enumerate(value):
            yield from flatten_fields(
                element, data_type.elementType, (*path, str(index))
            )


def tabulated(listing):
    facilities = listing["facilities"]
    images = listing["images"]
    location_paths = [
        *NESTED_LISTINGS["location"].dataType.names[:-1],
        "coordinates.latitude",
        "coordinates.longitude",
    ]
    sizes = [
        (n, size, get_nested_value(image, f"sizes.{size}"))
        for n, image in enumerate(images or [])
        for size in IMAGE_SIZES
    ]
    fields = flatten_fields(listing, NESTED_LISTINGS)
    return (
        *(listing[name] for name in NESTED_LISTINGS.names[:13]),
        *(
            get_nested_value(listing[cost], key)
            for cost in ("costs", "costs_formatted")
            for key in ("price", "deposit", "currency")
        ),
        facilities
        and sorted(
            (name, entry["value"]) for name, entry in facilities.items() if entry
        ),
        images
        and [
            image and (image["original_link"], image["categories"]) for image in images
        ],
        sorted((index, name, *size.values()) for index, name, size in sizes if size),
        *(get_nested_value(listing["location"], path) for path in location_paths),
        sorted(
            name
            for name, value, data_type in fields
            if value is None and isinstance(data_type, StructType)
        ),
    )


@pytest.mark.parametrize("job", [flatten_listings_indexed])
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_flattens_all_non_null_scalar_fields(results, sources, job, tables):
    expected = [
        (listing["row_no"], name, str(value))
        for listing in read_table_rows(sources[tables], "nested_listings")
        for name, value, _ in flatten_fields(listing, NESTED_LISTINGS)
        if name != "row_no" and not isinstance(value, dict | list | None)
    ]
    assert_same_rows(results[job, tables].result()[1], expected)


@pytest.mark.parametrize("job", [land_nested_feed])
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_landed_feed_is_flattened_without_data_loss(results, sources, job, tables):
    assert_same_rows(
        results[job, tables].result()[1],
        map(tabulated, read_table_rows(sources[tables], "nested_listings")),
    )


def test_landed_feed_round_trips_as_pretty_printed_json(spark, sources, output):
    land_nested_feed(spark, sources["odd"], output)
    text = next(
        Path(output, EXPORTS).glob("nested_listings/*04-03-2024/part-*")
    ).read_text()
    assert text.count("\n") > 10 * len(json.loads(text))
    landed_df = read_table(spark, f"{output}/{EXPORTS}", "nested_listings")
    assert_same_rows(landed_df, read_table_rows(sources["odd"], "nested_listings"))
